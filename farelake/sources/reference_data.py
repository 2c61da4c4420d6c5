"""Look up the foreign keys of rides in the reference maps.

Maps may contain duplicate ids and null ids or names. Lookups never drop a ride. They all support
streaming DataFrames, and broadcast a map only if it is small enough.
"""

from collections.abc import Callable, Iterable
from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, row_number

from farelake.operators.sizes import broadcast_if_small, is_small
from farelake.schema import CITIES, LOOKUPS, Lookup, ReferenceMap

KEYS_KNOWN = "map_keys_known"
FIRST_COPY = "is_first_copy"


class ReferenceData:
    """One version of the six reference maps. Each is loaded lazily on first use."""

    def __init__(self, read_map: Callable[[ReferenceMap], DataFrame]):
        self.entries = cache(read_map)

    def names(self, source: ReferenceMap) -> DataFrame:
        """Return (id, name) rows deduplicated by id, keeping the minimum name."""
        grouped_by_id = self._gathered(source).groupBy(
            col(source.id_column).alias("id")
        )
        return grouped_by_id.agg(F.min(source.name_column).alias("name"))

    def with_names(
        self, df: DataFrame, lookups: Iterable[Lookup] = LOOKUPS
    ) -> DataFrame:
        """Add one name column per lookup, without dropping or duplicating rows."""
        for lookup in lookups:
            names_df = self.names(lookup.source).toDF(lookup.key, lookup.silver_name)
            df = df.join(broadcast_if_small(names_df), lookup.key, "left")
        return df

    def with_entries(self, df: DataFrame) -> DataFrame:
        """Left join the maps without deduplicating, yielding one row per combination of matches.

        Extra map columns are included unless their names collide. Cities are joined twice and add
        only their name. Also adds `KEYS_KNOWN`, and `FIRST_COPY`, which is true once per input row.
        """
        reserved_names = {
            KEYS_KNOWN,
            FIRST_COPY,
            *(lookup.silver_name for lookup in LOOKUPS),
        }
        # Per lookup, a column with the matched entry's row number within its id; null if unmatched.
        rank_columns = {lookup: f"_{lookup.key}_entry" for lookup in LOOKUPS}
        for lookup, rank_column in rank_columns.items():
            source = lookup.source
            entries_df = self._gathered(source)
            used_names = reserved_names.union(name.lower() for name in df.columns)
            columns_to_drop = [
                name
                for name in entries_df.columns
                if name not in source.types
                and (source == CITIES or name.lower() in used_names)
            ]
            id_window = Window.partitionBy(source.id_column).orderBy(source.name_column)
            entries_df = entries_df.drop(*columns_to_drop).withColumn(
                rank_column, row_number().over(id_window)
            )
            entries_df = entries_df.withColumnsRenamed(
                {source.id_column: lookup.key, source.name_column: lookup.silver_name}
            )
            df = df.join(broadcast_if_small(entries_df), lookup.key, "left")
        key_checks = (
            f"({lookup.key} IS NULL OR {rank_column} IS NOT NULL)"
            for lookup, rank_column in rank_columns.items()
        )
        is_first_copy = greatest(lit(1), *rank_columns.values()) == 1
        flagged_df = df.withColumns(
            {KEYS_KNOWN: expr(" AND ".join(key_checks)), FIRST_COPY: is_first_copy}
        )
        return flagged_df.drop(*rank_columns.values())

    def with_keys_known(self, df: DataFrame) -> DataFrame:
        """Add `map_keys_known`: whether every non-null foreign key in the row exists in its map."""

        def is_known(lookup: Lookup) -> Column:
            ids_df = (
                self.entries(lookup.source).select(lookup.source.id_column).dropna()
            )
            return col(lookup.key).isNull() | col(lookup.key).isin(ids_df)

        return df.withColumn(KEYS_KNOWN, reduce(and_, map(is_known, LOOKUPS)))

    def by_key_column(self) -> DataFrame:
        """Union all entries with an id as key_column (the ride's column), key_value and name."""
        lookup_dfs = [
            self.entries(lookup.source).select(
                lit(lookup.key).alias("key_column"),
                col(lookup.source.id_column).alias("key_value"),
                col(lookup.source.name_column).alias("name"),
            )
            for lookup in LOOKUPS
        ]
        return reduce(DataFrame.unionByName, lookup_dfs).filter(
            col("key_value").isNotNull()
        )

    def _gathered(self, source: ReferenceMap) -> DataFrame:
        """Return the entries, coalesced to one partition if small so grouping avoids a shuffle."""
        entries_df = self.entries(source)
        return entries_df.coalesce(1) if is_small(entries_df) else entries_df


def unpivot_keys(df: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot non-null foreign keys into rows of `id_columns`, key_column and key_value."""
    key_columns = [lookup.key for lookup in LOOKUPS]
    unpivoted_df = df.unpivot(list(id_columns), key_columns, "key_column", "key_value")
    return unpivoted_df.filter(col("key_value").isNotNull())
