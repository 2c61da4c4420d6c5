"""Retrying tasks that fail partway, e.g. after executor loss, produces no duplicates."""

from collections import Counter

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit

from farelake.operators.latest import LatestTable
from farelake.operators.ranking import with_running_totals
from farelake.storage.loads import LoadLog
from tests.comparison import count_row_occurrences

ROW_COUNT = 300


def make_fail_once_df(spark, sequence: int = 0) -> DataFrame:
    """Build a DataFrame of numbered rows whose tasks emit all rows, then fail on the first attempt."""

    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    df = spark.range(ROW_COUNT, numPartitions=3).selectExpr(
        "id", "id % 3 AS day", f"{sequence} AS sequence", "0 AS ingest_order"
    )
    return df.mapInArrow(fail_on_first_attempt, df.schema)


def test_log_append_writes_each_row_exactly_once(spark, tmp_path):
    log = LoadLog(spark, f"{tmp_path}/log")
    log.append("load", make_fail_once_df(spark))
    assert count_row_occurrences(log.read(), "id") == Counter(zip(range(ROW_COUNT)))


def test_upsert_keeps_one_row_per_key(spark, tmp_path):
    table = LatestTable(spark, f"{tmp_path}/table", "id", "sequence", "day")
    for sequence in (1, 2):
        table.merge(f"load-{sequence}", make_fail_once_df(spark, sequence))
    assert count_row_occurrences(table.read(), "id", "sequence") == Counter(
        (n, 2) for n in range(ROW_COUNT)
    )


def test_ranks_have_no_gaps_or_duplicates(spark):
    ranked_df = with_running_totals(
        make_fail_once_df(spark), [desc("id")], {"rank": lit(1)}
    )
    assert count_row_occurrences(ranked_df, "id", "rank") == Counter(
        (n, ROW_COUNT - n) for n in range(ROW_COUNT)
    )
