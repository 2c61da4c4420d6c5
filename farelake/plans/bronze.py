"""Bronze layer: typed tables for landed files and live messages, plus their shared staging table."""

from collections import Counter, defaultdict
from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    explode_outer,
    from_json,
    inline,
    lit,
    regexp_replace,
    when,
)
from pyspark.sql.types import DataType, StructField, StructType

from farelake.functions.bands import first_match
from farelake.functions.json import explode_fields
from farelake.schema import INGEST_ORDER, REFERENCE_MAPS, RIDE_FIELDS, ReferenceMap
from farelake.session import run_concurrently
from farelake.sources.decode import decode_files, decode_messages, with_json_elements
from farelake.sources.erasure_list import ErasureList
from farelake.sources.landing import Landing, read_landing
from farelake.sources.order import with_arrival_order, with_file_order
from farelake.sources.reference_data import ReferenceData
from farelake.storage.loads import LoadLog
from farelake.storage.scratch import cached
from farelake.storage.tables import Table
from farelake.streaming.flows import FlowRunner
from farelake.streaming.intake import with_rejection_reason

INITIAL_BACKFILL = "history"

_EXPECTED_TYPES = {source.table: source.types for source in REFERENCE_MAPS}


@dataclass(frozen=True)
class Bronze:
    """The bronze tables stored under one folder.

    No quality rules are applied. Rows are stored as received, with erased passengers' PII redacted.
    """

    spark: SparkSession
    folder: str

    @property
    def flows(self) -> FlowRunner:
        return FlowRunner(self.spark, f"{self.folder}/_flows")

    @property
    def bulk_rides(self) -> Table:
        return Table(self.spark, f"{self.folder}/bulk_rides_bronze")

    @property
    def live_rides(self) -> LoadLog:
        return LoadLog(self.spark, f"{self.folder}/rides_streaming_bronze")

    @property
    def staging(self) -> LoadLog:
        return LoadLog(self.spark, f"{self.folder}/rides_staging")

    @property
    def dead_letters(self) -> LoadLog:
        return LoadLog(self.spark, f"{self.folder}/dead_letters")

    @property
    def erased(self) -> ErasureList:
        return ErasureList(LoadLog(self.spark, f"{self.folder}/erasure_requests"))

    def map_table(self, name: str) -> Table:
        if "/" in name or f"{name}_bronze" in (
            self.bulk_rides.name,
            self.live_rides.name,
        ):
            raise ValueError(f"{name!r} cannot be the name of a reference map")
        return Table(self.spark, f"{self.folder}/{name}_bronze")

    def maps(self) -> ReferenceData:
        """Return the most recently loaded reference data."""
        return ReferenceData(
            lambda source: conform_schema(self.map_table(source.table).read(), source)
        )

    def load_maps(self, landing: Landing) -> dict[str, dict[str, str]]:
        """Overwrite one table per landed reference file and return each file's inferred schema.

        The schema is inferred from the file alone. A malformed file produces an empty table. A map
        with no file is left unchanged, or created empty if it has never been loaded.
        """
        files_df = read_landing(self.spark, landing)
        missing_maps = {
            name: {} for name in _EXPECTED_TYPES if not self.map_table(name).exists()
        }
        with cached(_extract_reference_objects(files_df)) as objects_df:
            schemas = missing_maps | _infer_field_types(objects_df)
            write_jobs = [
                partial(self._store_map, objects_df, *item) for item in schemas.items()
            ]
            run_concurrently(self.spark, write_jobs)
        return schemas

    def load_history(self, landing: Landing) -> None:
        """Overwrite the bulk rides table with the rides in the landed history files."""
        snapshots_df = decode_files(read_landing(self.spark, landing))
        self.bulk_rides.replace(self.erased.blanked(snapshots_df))

    def ingest(self, messages_df: DataFrame) -> None:
        """Decode and append the broker records not consumed by a previous run."""
        table = self.live_rides
        self.flows.append(
            table.name, decode_messages(messages_df), table, self.erased.blanked
        )

    def divert(self, messages_df: DataFrame) -> None:
        """Append new invalid broker records to the dead-letter table with a rejection reason."""
        table = self.dead_letters
        is_rejected = F.col("reason").isNotNull()
        self.flows.append(
            table.name,
            with_rejection_reason(messages_df),
            table,
            self.erased.blanked,
            is_rejected,
        )

    def stage_history(self, landing: Landing, backfill: str = INITIAL_BACKFILL) -> None:
        """Load and stage historical rides, unless this `backfill` name has already been staged."""
        if self.staging.needs(backfill):
            self.load_history(landing)
            self.staging.append(
                backfill, _staged(with_file_order(self.bulk_rides.read()))
            )

    def stage_live(self, messages_df: DataFrame) -> None:
        """Ingest new messages and stage them."""
        self.ingest(messages_df)
        self.flows.append(
            "rides_staging",
            self.live_rides,
            self.staging,
            lambda df: _staged(with_arrival_order(df)),
        )

    def stage(
        self, landing: Landing, messages_df: DataFrame, backfill: str = INITIAL_BACKFILL
    ) -> None:
        """Stage the historical backfill and the live feed concurrently."""
        flows = [
            partial(self.stage_history, landing, backfill),
            partial(self.stage_live, messages_df),
        ]
        run_concurrently(self.spark, flows)

    def _store_map(
        self, objects_df: DataFrame, name: str, types: dict[str, str]
    ) -> None:
        expected_types = _EXPECTED_TYPES.get(name, {"id": "bigint"})
        # Parquet requires at least one column, so use the expected schema if the file has no fields.
        types = types or expected_types
        map_df = objects_df.filter((F.col("map") == name) & F.col("text").isNotNull())
        schema = StructType(
            [StructField(col, DataType.fromDDL(dtype)) for col, dtype in types.items()]
        )
        parsed_df = map_df.select(inline(array(from_json("text", schema))))
        self.map_table(name).replace(
            parsed_df.toDF(*_deduplicate_column_names(types, expected_types))
        )


def conform_schema(df: DataFrame, source: ReferenceMap) -> DataFrame:
    """Cast a map's id and name columns to the expected types, adding missing ones as nulls.

    Ids must be whole numbers, including forms such as 1.0. Any other value becomes null.
    """

    def get_string_column(name: str) -> Column:
        return (F.col(name) if name in df.columns else lit(None)).cast("string")

    decimal_id = get_string_column(source.id_column).try_cast("decimal(38, 18)")
    integer_id = when(decimal_id % 1 == 0, decimal_id.try_cast("bigint"))
    return df.withColumns(
        {
            source.id_column: integer_id,
            source.name_column: get_string_column(source.name_column),
        }
    )


def _extract_reference_objects(files_df: DataFrame) -> DataFrame:
    """Return one (map, text) row per JSON object. A file with no objects yields a null text."""
    objects = F.filter("elements", lambda text: text.startswith("{"))
    return with_json_elements(files_df, F.col("content")).select(
        regexp_replace("file_name", r"(?i)\.json$", "").alias("map"),
        explode_outer(objects).alias("text"),
    )


def _infer_field_types(objects_df: DataFrame) -> dict[str, dict[str, str]]:
    """Infer the narrowest type of every map's fields from their non-null values, in one pass."""

    def all_types_in(*json_types: str) -> Column:
        return bool_and(F.col("json_type").isin("null", *json_types))

    narrowest_type = first_match(
        {
            "string": all_types_in(),
            "bigint": all_types_in("integer"),
            "double": all_types_in("integer", "number"),
            "boolean": all_types_in("boolean"),
        },
        otherwise="string",
    )
    fields_df = explode_fields(objects_df, F.col("text"), "map")
    types_df = fields_df.groupBy("map", "field_name").agg(narrowest_type.alias("type"))
    schemas = defaultdict(dict)
    for name, field, dtype in (
        objects_df.select("map").distinct().join(types_df, "map", "left").collect()
    ):
        schemas[name].update({} if field is None else {field: dtype})
    return {
        name: dict(sorted(types.items())) for name, types in sorted(schemas.items())
    }


def _deduplicate_column_names(
    fields: Collection[str], expected_fields: Collection[str]
) -> list[str]:
    """Add a numeric suffix to unexpected names that collide, since Spark ignores case."""
    name_counts = Counter(field.lower() for field in {*fields, *expected_fields})
    return [
        (
            field
            if field in expected_fields or name_counts[field.lower()] == 1
            else f"{field}_{position}"
        )
        for position, field in enumerate(fields, start=1)
    ]


def _staged(snapshots_df: DataFrame) -> DataFrame:
    return snapshots_df.select(*RIDE_FIELDS, INGEST_ORDER)
