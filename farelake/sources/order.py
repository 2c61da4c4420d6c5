"""Ingest order: a sort key that orders snapshots by arrival.

Snapshots of a ride often share an event time, so the later arrival breaks the tie. History files
sort first, then the staged event log, then live messages.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from farelake.schema import INGEST_ORDER

_ORDER_TYPE = (
    "struct<source int, file string, arrived bigint, shard int, position bigint>"
)


def _with_ingest_order(df: DataFrame, fields_sql: str) -> DataFrame:
    return df.withColumn(INGEST_ORDER, expr(f"struct({fields_sql})").cast(_ORDER_TYPE))


def with_file_order(snapshots_df: DataFrame) -> DataFrame:
    return _with_ingest_order(snapshots_df, "0, file_name, 0, 0, file_position")


def with_log_order(events_df: DataFrame) -> DataFrame:
    return _with_ingest_order(events_df, "1, '', 0, 0, ingest_seq")


def with_arrival_order(snapshots_df: DataFrame) -> DataFrame:
    return _with_ingest_order(
        snapshots_df, "2, '', unix_micros(kafka_timestamp), `partition`, `offset`"
    )
