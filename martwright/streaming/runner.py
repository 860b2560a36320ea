"""Read a folder of incoming files as a stream and publish each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from martwright.session import settings
from martwright.sources.tables import SCHEMAS, read_table
from martwright.sources.warehouse import Namespace, Release, publishing

# Late data is always accepted, so there is no watermark and the state must be stored on disk.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamConfig:
    """Input, output and static table locations, plus trigger settings, for a Parquet stream.

    Without an ``interval`` such as "1 minute", a run processes all available files and then
    stops. ``state_partitions`` defaults to the session's shuffle partitions and cannot be changed
    after the first run.
    """

    inbox: str
    target: str
    source: str | None = None
    files_per_batch: int = 1_000
    interval: str | None = None
    state_partitions: int | None = None

    def static_table(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a static raw table to join with the stream."""
        if self.source is None:
            raise ValueError(f"this stream needs a source location that holds {table}")
        return read_table(spark, self.source, table)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the input files as a stream, using the declared schema of the raw ``table``."""
        reader = spark.readStream.schema(SCHEMAS[table])
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            self.inbox, recursiveFileLookup=True
        )

    def start(
        self, changes_df: DataFrame, process_batch: Callable[[Release, DataFrame], None]
    ) -> StreamingQuery:
        """Start or resume the query, passing each batch's new or changed rows to ``process_batch``.

        A batch's writes are published atomically with its id. If the stream stops before Spark
        commits the batch, the replay finds that id and publishes nothing. Reading a batch also
        updates the state store, so ``process_batch`` should consume it fully and only once.
        """

        def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
            spark = batch_df.sparkSession
            stream_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            manifest = Namespace(spark, self.target).manifest
            if manifest.stream_id not in (None, stream_id):
                raise RuntimeError(
                    f"{self.target} was filled by a stream whose progress is lost"
                )
            if manifest.batch_id is not None and manifest.batch_id >= batch_id:
                # The state store commits only after the batch has been fully consumed.
                batch_df.write.format("noop").save(mode="append")
                return
            with publishing(spark, self.target) as release:
                process_batch(release, batch_df)
                release.manifest.stream_id, release.manifest.batch_id = (
                    stream_id,
                    batch_id,
                )

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            changes_df.writeStream.outputMode("update")
            .foreachBatch(publish_batch)
            .trigger(**trigger)
        )
        # A query copies the session config at startup. Values already set there take precedence.
        state_conf = {
            name: changes_df.sparkSession.conf.get(name, v)
            for name, v in STATE_STORE_CONF.items()
        }
        if self.state_partitions:
            state_conf["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        with settings(changes_df.sparkSession, state_conf):
            return writer.start(checkpointLocation=f"{self.target}/_progress")
