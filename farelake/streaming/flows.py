"""Triggered flows that process all available data, stop, and later resume from a checkpoint."""

from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if, lit

from farelake.session import storage_defaults
from farelake.storage import files
from farelake.storage.loads import Counts, LoadLog
from farelake.storage.scratch import cached
from farelake.streaming.progress import ProgressLog

# A streaming DataFrame, or a table that is read incrementally by load.
Source = DataFrame | LoadLog


class FlowStoppedError(RuntimeError):
    """Raised when a flow is stopped externally in the middle of a batch."""


@dataclass(frozen=True)
class FlowRunner:
    """Runs named flows and stores their checkpoints and progress log in one folder.

    Each micro-batch is a load. After an interruption, the last one is replayed under the same
    name. If the source has no data yet, an empty load is processed to create the flow's tables.
    A flow's load names sort chronologically.
    """

    spark: SparkSession
    folder: str

    @property
    def progress(self) -> ProgressLog:
        return ProgressLog(self.spark, f"{self.folder}/progress")

    def append(
        self,
        name: str,
        source: Source,
        table: LoadLog,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
        keep: Column | bool = True,
    ) -> None:
        """Apply `transform`, filter by `keep`, and append the result exactly once."""

        def process_load(load: str, batch_df: DataFrame) -> Counts:
            observation = Observation()
            observed_df = transform(batch_df).observe(observation, *_row_counts(keep))
            table.append(load, observed_df.filter(lit(keep)), observation)
            return table.counts(load)

        self.run(name, source, process_load)

    def apply(
        self,
        name: str,
        source: Source,
        handler: Callable[[str, DataFrame], None],
        keep: Column | bool = True,
        columns: Sequence[str] = ("*",),
        output_mode: str = "append",
    ) -> None:
        """Call `handler(load, df)` on each batch, projected to `columns` and filtered by `keep`."""
        is_stream = isinstance(source, DataFrame)

        def process_load(load: str, batch_df: DataFrame) -> Counts:
            with (cached if is_stream else nullcontext)(
                batch_df.select(*columns)
            ) as df:
                handler(load, df.filter(lit(keep)))
                return df.select(*_row_counts(keep)).first().asDict()

        # Select the columns up front: Spark does not prune a stream based on what its sink uses.
        self.run(
            name,
            source.select(*columns) if is_stream else source,
            process_load,
            output_mode,
        )

    def run(
        self,
        name: str,
        source: Source,
        process: Callable[[str, DataFrame], Counts],
        output_mode: str = "append",
    ) -> None:
        """Call `process(load, df)` for each batch and log the row counts it returns.

        Counts are logged before Spark commits the batch, so a restart can't lose or duplicate them.
        """
        is_stream = isinstance(source, DataFrame)
        stream = source if is_stream else source.arrivals()

        def read_batch(df: DataFrame) -> DataFrame:
            return (
                df
                if is_stream
                else source.read_load(*(row.load for row in df.collect()))
            )

        with self.progress.run(name) as track_batch, storage_defaults(self.spark):

            def handle_batch(df: DataFrame, batch_id: int) -> None:
                track_batch(
                    batch_id, lambda: process(f"{name}-{batch_id:08d}", read_batch(df))
                )

            writer = stream.writeStream.outputMode(output_mode).foreachBatch(
                handle_batch
            )
            query = writer.trigger(availableNow=True).start(
                checkpointLocation=self._state(name)
            )
            try:
                query.awaitTermination()
            finally:
                query.stop()
            if self._batches(name, "offsets") != (
                num_committed := self._batches(name, "commits")
            ):
                raise FlowStoppedError(
                    f"flow {name} was stopped before it had caught up"
                )
            if not num_committed:
                process(
                    f"{name}-0",
                    read_batch(self.spark.read.schema(stream.schema).parquet()),
                )

    def _state(self, name: str) -> str:
        return f"{self.folder}/checkpoints/{name}"

    def _batches(self, name: str, log_name: str) -> int:
        """Count the flow's planned ("offsets") or committed ("commits") batches."""
        filenames = files.list_names(self.spark, f"{self._state(name)}/{log_name}")
        return max(
            (int(filename) + 1 for filename in filenames if filename.isdigit()),
            default=0,
        )


def _row_counts(keep: Column | bool) -> list[Column]:
    read = count("*")
    written = count_if(lit(keep))
    return [
        read.alias("rows_read"),
        written.alias("rows_written"),
        (read - written).alias("rows_dropped"),
    ]
