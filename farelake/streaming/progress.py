"""A queryable log of every run and micro-batch of every flow."""

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc_nulls_first, lit, when, zeroifnull

from farelake.storage import files
from farelake.storage.loads import Counts

_ENTRY_SCHEMA = (
    "flow string, run_id string, entry string, batch_id bigint, outcome string, "
    "started_at timestamp, duration_ms bigint, rows_read bigint, rows_written bigint, "
    "rows_dropped bigint"
)
_ROW_COUNTS = ("rows_read", "rows_written", "rows_dropped")


@dataclass(frozen=True)
class ProgressLog:
    """Stores one JSON file per entry, so concurrent flows never write to the same file."""

    spark: SparkSession
    folder: str

    @contextmanager
    def run(self, flow: str) -> Iterator[Callable[[int, Callable[[], Counts]], None]]:
        """Log the start and end of a run, yielding a function that processes and logs a batch.

        A batch that is replayed after an interruption keeps its original entry.
        """
        run_id = uuid4().hex
        run_start = _now()
        outcome = "failed"

        def write_entry(suffix: str, start: datetime, **fields: object) -> None:
            duration_ms = (_now() - start) // timedelta(milliseconds=1)
            timing = {"started_at": start.isoformat(), "duration_ms": duration_ms}
            entry = json.dumps({"flow": flow, "run_id": run_id, **timing, **fields})
            files.create_text(self.spark, f"{self.folder}/{flow}-{suffix}.json", entry)

        def track_batch(batch_id: int, process_batch: Callable[[], Counts]) -> None:
            start, counts = _now(), process_batch()
            write_entry(
                str(batch_id),
                start,
                entry="batch",
                batch_id=batch_id,
                outcome="succeeded",
                **counts,
            )

        write_entry(run_id, run_start, entry="run")
        try:
            yield track_batch
            outcome = "succeeded"
        finally:
            write_entry(f"{run_id}-end", run_start, entry="end", outcome=outcome)

    def read(self) -> DataFrame:
        """Return one row per run and one per batch, distinguished by `entry`.

        `rows_written` counts rows passed to the flow's tables and `rows_dropped` those filtered
        out. A run row holds the totals of its batches, and is `unfinished` while running or if it
        was killed. A run's input is fixed when it starts, so a batch's `backlog_rows` is the number
        of rows read by later batches in that run. It is null unless the run succeeded.
        """
        paths = [self.folder] if files.exists(self.spark, self.folder) else []
        entries = self.spark.read.schema(_ENTRY_SCHEMA).json(paths)
        run_window = Window.partitionBy("run_id")

        def get_end_value(name: str) -> Column:
            return F.max(when(col("entry") == "end", col(name))).over(run_window)

        run_metrics = {
            "outcome": coalesce(get_end_value("outcome"), lit("unfinished")),
            "duration_ms": get_end_value("duration_ms"),
            **{name: zeroifnull(F.sum(name).over(run_window)) for name in _ROW_COUNTS},
        }
        later_batches_window = run_window.orderBy(
            desc_nulls_first("batch_id")
        ).rowsBetween(Window.unboundedPreceding, -1)
        backlog = zeroifnull(F.sum("rows_read").over(later_batches_window))
        metrics = {
            name: when(col("entry") == "run", value).otherwise(col(name))
            for name, value in run_metrics.items()
        }
        metrics["backlog_rows"] = when(get_end_value("outcome") == "succeeded", backlog)
        return entries.withColumns(metrics).filter("entry != 'end'")


def _now() -> datetime:
    return datetime.now(timezone.utc)
