"""Named consumer groups: each reads the same topics at its own pace, and its lag is on record.

A group's place in the topics is the checkpoint of its query, which no other group touches.  Beside it a
keyed table holds, for every micro-batch and topic partition, how much the group had read by then and how much waited.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators.keyed_table import KeyedTable
from postpulse.sources.tables import MESSAGES_SCHEMA
from postpulse.streaming.ingest import topic_stream

PARTITION = ["topic", "partition"]


class ConsumerGroup:
    """Reads the listed topics (comma-separated) from the landed files in ``landed``, from the first message on.

    ``handle`` gets each micro-batch and its number.  ``folder`` is shared by all groups; each has its own part of it.
    """

    def __init__(self, spark: SparkSession, group_id: str, topics: str, landed: str, folder: str,
                 handle: Callable[[DataFrame, int], None] | None = None):
        self.spark = spark
        self.group_id = group_id
        self.topics = sorted({t.strip() for t in topics.split(",") if t.strip()})
        self.landed = landed
        self.handle = handle
        self.checkpoint_dir = f"{folder}/{group_id}/checkpoint"
        self.log = KeyedTable(spark, f"{folder}/{group_id}/lag", "n_read BIGINT, n_waiting BIGINT, last_offset BIGINT",
                              key="topic STRING, partition INT, batch BIGINT", order="written BIGINT", buckets=1)

    def start(self, files_per_trigger: int = 100):
        """Read what is there from where the group stopped, then stop."""
        stream = topic_stream(self.spark, self.landed, files_per_trigger=files_per_trigger)
        return (stream.where(F.col("topic").isin(self.topics)).writeStream.foreachBatch(self.process)
                .option("checkpointLocation", self.checkpoint_dir).trigger(availableNow=True).start())

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Handle one micro-batch and record the lag after it; a repeated one counts once."""
        if self.handle is not None:
            self.handle(batch, batch_id)
        now = batch.groupBy(*PARTITION).agg(F.count("*").alias("n_read"), F.max("offset").alias("last_offset"))
        before = self._progress(batch_id).select(*PARTITION, "n_read", "last_offset")
        read = before.unionByName(now).groupBy(*PARTITION).agg(F.sum("n_read").alias("n_read"), F.max("last_offset").alias("last_offset"))
        self.log.write(self._with_waiting(read).select("*", F.lit(batch_id).alias("batch"), F.lit(batch_id).alias("written")))

    def _progress(self, before: int | None = None) -> DataFrame:
        """What was read of each partition after the last micro-batch, or the last one before a given number."""
        log = self.log.current()
        log = log if before is None else log.where(F.col("batch") < before)
        return log.groupBy(*PARTITION).agg(F.max_by("n_read", "batch").alias("n_read"), F.max("last_offset").alias("last_offset"))

    def _with_waiting(self, read: DataFrame) -> DataFrame:
        """Adds the messages beyond the last offset read; only topic, partition and offset of the files are opened.

        There are few partitions, so what was read of them is sent to every task.
        """
        spark = read.sparkSession
        messages = spark.read.schema(MESSAGES_SCHEMA).parquet(self.landed).where(F.col("topic").isin(self.topics))
        unread = F.col("last_offset").isNull() | (F.col("offset") > F.col("last_offset"))
        waiting = (messages.select(*PARTITION, "offset").join(F.broadcast(read), PARTITION, "left").groupBy(*PARTITION)
                   .agg(F.sum(unread.cast("long")).alias("n_waiting")))
        return waiting.join(read, PARTITION, "left").select(
            *PARTITION, F.coalesce("n_read", F.lit(0)).cast("long").alias("n_read"), "n_waiting", "last_offset")

    def lag(self) -> DataFrame:
        """Messages read and waiting per partition as of now: ``group_id, topic, partition, n_read, n_waiting, last_offset``."""
        return self._with_waiting(self._progress()).select(
            F.lit(self.group_id).alias("group_id"), *PARTITION, "n_read", "n_waiting", "last_offset")
