"""Streaming ingest of several status topics into one keyed table.

Partitions and offsets count within a topic, so they cannot order the messages of
several topics.  The newest message of a post is the one with the greatest broker time,
then topic, partition and offset; that order travels with every row of the table, so
the result does not depend on how the stream is cut into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators import ingest
from postpulse.operators.keyed_table import KeyedTable, buckets_for
from postpulse.operators.scoring import WordSets, score_posts
from postpulse.session import ensure_folder
from postpulse.sources.tables import spread

ORDER = ("timestamp", "topic", "partition", "offset")
REJECTS_SCHEMA = "topic STRING, partition INT, offset BIGINT, reason STRING, value_text STRING, batch_id BIGINT"


class TopicsIngestJob:
    """Upserts the posts of a comma-separated list of topics; rejected messages go to a quarantine table.

    ``expected`` is the number of messages that a new post table should be laid out for.
    """

    def __init__(self, spark: SparkSession, topics: str, words: WordSets | DataFrame, posts_dir: str, quarantine_dir: str,
                 checkpoint_dir: str, expected: int = 0):
        self.spark = spark
        self.topics = tuple(sorted({t.strip() for t in topics.split(",") if t.strip()}))
        self.words = words
        self.posts = KeyedTable(spark, posts_dir, "text STRING, date STRING, score DOUBLE",
                                order="timestamp TIMESTAMP, topic STRING, partition INT, offset BIGINT", buckets=buckets_for(expected))
        self.quarantine_dir = quarantine_dir
        self.checkpoint_dir = checkpoint_dir

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """One micro-batch; a repeated one replaces what it wrote before."""
        parsed = ingest.status_messages(spread(batch), self.topics).persist()
        try:
            bad = parsed.where("reason IS NOT NULL").select("topic", "partition", "offset", "reason", "value_text")
            (bad.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(self.quarantine_dir))
            latest = ingest.latest_per_id(ingest.accepted(parsed), [*ORDER], ["text", "date", *ORDER])
            if isinstance(self.words, WordSets):
                latest = latest.withColumn("score", self.words.score("text"))
            else:
                latest = score_posts(latest, self.words)
            self.posts.write(latest.select("id", "text", "date", "score", *ORDER))
        finally:
            parsed.unpersist()

    def start(self, stream: DataFrame, available_now: bool = True, interval: str = "2 seconds"):
        """Start the query: drain what is available and stop, or run every ``interval``."""
        ensure_folder(self.spark, self.quarantine_dir, REJECTS_SCHEMA, "batch_id")
        writer = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", self.checkpoint_dir)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
        return writer.start()

    def current(self) -> DataFrame:
        """The newest row of every post: ``id, text, date, score``."""
        return self.posts.current()
