"""Global row numbers and running totals, without moving all rows to a single partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id, zeroifnull

from farelake.storage.scratch import materialize


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column], measures: Mapping[str, Column]
) -> DataFrame:
    """Add each measure's running total as `<name>` and its grand total as `<name>_total`.

    A running total of 1 gives the row number. `order_by` must have no ties. Rows are
    range-partitioned, summed within each partition, and offset by the sums of preceding partitions.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    subtotals_df = partitioned_df.groupBy("_range").agg(
        *(F.sum(v).alias(name) for name, v in measures.items())
    )
    preceding_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # One row per shuffle partition, which bounds the size of both this window and the broadcast.
    offsets_df = subtotals_df.select(
        "_range",
        *(
            zeroifnull(F.sum(name).over(preceding_window)).alias(name)
            for name in measures
        ),
        *(
            F.sum(name).over(Window.partitionBy()).alias(f"{name}_total")
            for name in measures
        ),
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: col(name) + F.sum(value).over(running_window)
        for name, value in measures.items()
    }
    return (
        partitioned_df.join(broadcast(offsets_df), "_range")
        .withColumns(running_totals)
        .drop("_range")
    )
