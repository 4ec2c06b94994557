"""Base class for streaming jobs: directory layout, exactly-once output and checkpoint recovery."""

from abc import ABC, abstractmethod
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starsift.session import temporary_settings
from starsift.sources.files import Files, safe_overwrite_writer
from starsift.streaming.feeds import read_review_stream

# State never expires, so keep it off-heap and upload only the changelog on each commit.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise each state store partition preallocates megabytes of disk, even when nearly empty.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and output tables in one shared ``folder``.

    Restarting with the same folder resumes from the checkpoint. Spark replays the in-flight batch,
    and the output tables skip batches they have already committed, so no rows are lost or
    duplicated. Jobs set no watermark, so late reviews are never dropped.
    """

    output_mode = "append"

    def __init__(self, folder: str):
        self.folder = folder

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's incremental, possibly stateful, transformations."""
        return stream_df

    @abstractmethod
    def store(self, batch_id: int, batch_df: DataFrame) -> bool:
        """Write one micro-batch of :meth:`transform` output. Return False if already committed."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output as of the last committed batch."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Trigger every ``interval`` (e.g. ``"1 minute"``), or process available input and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(self._handle)
            .trigger(**trigger)
        )
        with temporary_settings(
            stream_df.sparkSession, _state_defaults(stream_df.sparkSession)
        ):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input, stop, and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def replay(self, backlog: Iterable[DataFrame]) -> DataFrame:
        """Backfill historical reviews one batch at a time, for order-sensitive jobs.

        Each batch is written to the job's inbox directory and processed before the next. After an
        interruption, rerunning with the same backlog reprocesses only the in-flight batch.
        """
        for index, reviews_df in enumerate(backlog):
            spark = reviews_df.sparkSession
            batch_path = f"{self.folder}/inbox/{index}"
            if Files(spark).exists(f"{self.folder}/inbox/{index + 1}"):
                continue
            if not Files(spark).exists(f"{batch_path}/_SUCCESS"):
                safe_overwrite_writer(reviews_df, batch_path).parquet(batch_path)
            self.catch_up(read_review_stream(spark, f"{self.folder}/inbox/*"))
        return self.result()

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.store(batch_id, batch_df):
            # Spark commits a batch's state only after the batch has been fully consumed.
            batch_df.write.format("noop").mode("overwrite").save()


def _state_defaults(spark: SparkSession) -> dict[str, str]:
    """Return defaults for state settings unset in the session, for a new query to inherit."""
    # Spark cannot coalesce state partitions later, so default to one per core.
    n_cores = spark.sparkContext.defaultParallelism
    defaults = {**_STATE_SETTINGS, "spark.sql.shuffle.partitions": str(n_cores)}
    return {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
