"""Streaming job runner that publishes each micro-batch exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rankweave.sources.versions import VersionedFolder

NO_BATCH = -1


@dataclass(frozen=True)
class StreamJob:
    """A stream and a callback that publishes each micro-batch as a version of ``folder``.

    ``publish(batch_df, batch_id)`` must record ``batch_id`` in the version. When Spark replays the
    last batch after a restart, it is published only if its version was not committed. The streaming
    checkpoint is stored in the same folder to keep it consistent with the output.
    """

    stream: DataFrame
    folder: VersionedFolder
    publish: Callable[[DataFrame, int], object]
    output_mode: str = "append"

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Process new input every ``interval`` until the returned query is stopped."""
        return self._writer().trigger(processingTime=interval).start()

    def catch_up(self) -> None:
        """Process all available input, then stop. Publish empty tables if no version exists."""
        self._writer().trigger(availableNow=True).start().awaitTermination()
        if self.folder.latest() is None:
            self.publish(
                self.folder.spark.createDataFrame([], self.stream.schema), NO_BATCH
            )

    def _writer(self) -> DataStreamWriter:
        return (
            self.stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder.root}/_stream")
            .foreachBatch(self._publish_once)
        )

    def _publish_once(self, batch_df: DataFrame, batch_id: int) -> None:
        published_ids = (
            v.info["batch_id"] for v in self.folder.history() if "batch_id" in v.info
        )
        if batch_id > next(published_ids, NO_BATCH):
            self.publish(batch_df, batch_id)
        else:
            # A stateful stream commits its state only if the batch is computed.
            batch_df.write.format("noop").mode("append").save()
