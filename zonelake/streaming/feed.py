"""A Structured Streaming file source backed by a landing directory."""

from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from zonelake.tables import Table

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_UNLIMITED_DURATION = "36500d"


@dataclass(frozen=True)
class Feed:
    """A streaming job's landing directory, checkpoint location (``progress``) and trigger options.

    With an ``interval`` such as '1 minute', the job runs indefinitely. Otherwise it processes the
    available files and stops. In both modes, a restart with the same ``progress`` directory resumes
    from the checkpoint, which must be on storage shared by the cluster. Aggregation state uses
    ``state_partitions`` state stores (default: one per core); the count is fixed on the first run.

    Files modified more than ``max_file_age`` (e.g. '7d') before the newest file are skipped and no
    longer tracked. By default no files expire, at the cost of tracking every file name.
    """

    spark: SparkSession
    landing: str
    progress: str
    files_per_batch: int | None = None
    interval: str | None = None
    state_partitions: int | None = None
    max_file_age: str | None = None

    def read(self, table: Table) -> DataFrame:
        """Read the landing directory as a stream with the table's declared schema."""
        reader = self.spark.readStream.schema(table.schema)
        if self.files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        reader = reader.option("maxFileAge", self.max_file_age or _UNLIMITED_DURATION)
        return reader.parquet(self.landing).select(table.columns)

    def start(
        self, df: DataFrame, sink: Callable[[DataFrame, str], object]
    ) -> StreamingQuery:
        """Start a query that calls ``sink`` with each micro-batch and its write id.

        A micro-batch replayed after a restart keeps its original write id.
        """
        sc = self.spark.sparkContext

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            sink(batch_df, f"{sc.getLocalProperty('sql.streaming.queryId')}_{batch_id}")

        return self._writer(df).foreachBatch(write_batch).start()

    def start_totals(
        self,
        table: Table,
        aggregate: Callable[[DataFrame], DataFrame],
        sink: Callable[[DataFrame], object],
    ) -> StreamingQuery:
        """Run ``aggregate`` in complete mode, passing the full result to ``sink`` on each batch."""
        totals_df = aggregate(
            replace(self, spark=self._session_for_state()).read(table)
        )
        writer = self._writer(totals_df).outputMode("complete")
        return writer.foreachBatch(lambda batch_df, _: sink(batch_df)).start()

    def _session_for_state(self) -> SparkSession:
        """Clone the session to reduce shuffle partitions without affecting other jobs.

        Spark creates one state store per shuffle partition and rewrites each on every micro-batch,
        so a session tuned for batch jobs would create far too many.
        """
        session = self.spark.newSession()
        for name, value in self.spark.conf.getAll.items() - session.conf.getAll.items():
            # Application-level configs cannot be set on a session.
            with suppress(AnalysisException):
                session.conf.set(name, value)
        n_cores = self.spark.sparkContext.defaultParallelism
        session.conf.set(_PARTITIONS_SETTING, self.state_partitions or n_cores)
        return session

    def _writer(self, df: DataFrame) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return df.writeStream.trigger(**trigger).option(
            "checkpointLocation", self.progress
        )
