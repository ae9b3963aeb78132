"""Streaming ingest of the status topic into keyed tables.

Source: any streaming DataFrame with the Kafka source's columns (``key,
value, topic, partition, offset, timestamp, timestampType``) -- a Kafka
subscription in production, or a folder of landed topic files.

Each micro-batch (``foreachBatch``):

1. parses and validates the status messages; delete notices are dropped
   unapplied unless told otherwise;
2. writes rejected messages to a quarantine table (or fails, in strict
   mode);
3. scores accepted messages and upserts them into the keyed table.

Posts go to a :class:`~postpulse.operators.keyed_table.KeyedTable`, where the message with the
greatest ``seq`` (= partition * 2^40 + offset) is a post's current one, whatever the micro-batches cut and
however often one of them is written.  The table merges its files as it grows.  The quarantine has a partition per
micro-batch, which a repeated one replaces.  The checkpoint lets a stopped query resume where it left off.

With ``apply_deletes`` the job also reads delete notices and withdraws the posts that they name, for good.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.messages import STATUS_TOPIC
from postpulse.functions.text import keyword_words
from postpulse.operators import ingest, keywords as keyword_ops
from postpulse.operators.scoring import WordSets, score_posts
from postpulse.operators.keyed_table import KeyedTable, buckets_for
from postpulse.sources import cells as cells_source
from postpulse.session import ensure_folder
from postpulse.sources.tables import MESSAGES_SCHEMA, spread

QUARANTINE_SCHEMA = "partition INT, offset BIGINT, reason STRING, value_text STRING, batch_id BIGINT"


def topic_stream(spark: SparkSession, path: str | None = None, kafka_servers: str | None = None,
                 topics: str = STATUS_TOPIC, files_per_trigger: int = 100,
                 messages_per_trigger: int = 10_000_000, group: str | None = None) -> DataFrame:
    """The topic as a streaming DataFrame.

    With ``kafka_servers`` it subscribes to the comma-separated ``topics``
    from the earliest offset, splitting topic partitions into at least one
    task per core; otherwise it reads landed topic files from ``path`` (a
    folder or a glob).  The two ``..._per_trigger`` arguments bound a micro-batch, so a first
    start works through a long topic in steps.  ``group`` is the consumer group that Kafka sees.
    """
    if kafka_servers:
        reader = spark.readStream.format("kafka")
        if group:
            reader = reader.option("kafka.group.id", group)
        return (
            reader
            .option("kafka.bootstrap.servers", kafka_servers)
            .option("subscribe", topics)
            .option("startingOffsets", "earliest")
            .option("maxOffsetsPerTrigger", messages_per_trigger)
            .option("minPartitions", spark.sparkContext.defaultParallelism)
            .load()
        )
    return spark.readStream.schema(MESSAGES_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(path)


def scored_batch(batch: DataFrame, sets: WordSets | DataFrame, keywords: DataFrame | list[Row] | None = None,
                 parsed: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(accepted and scored rows, rejected rows) of one micro-batch.

    ``sets`` are the word lists in memory, or the word table itself for
    lists too large for that (scored by a join; a micro-batch is a static
    DataFrame, so the join form works here).  With ``keywords``, only
    accepted messages whose text matches an active keyword are kept -- per
    message, before any upsert; keywords given as rows are matched in place,
    a keyword table by a join.  ``parsed`` may pass an already parsed (and
    cached) batch.
    """
    parsed = parsed if parsed is not None else ingest.status_messages(batch)
    good = ingest.accepted(parsed).select(
        "partition", "offset", "timestamp", "id", "text", "created_at", "date",
        (F.col("partition").cast("bigint") * F.lit(1 << 40) + F.col("offset")).alias("seq"),
    )
    if isinstance(sets, WordSets):
        good = good.withColumn("score", sets.score("text"))
    else:
        good = score_posts(good, sets, key="seq")
    if isinstance(keywords, list):
        words = good.withColumn("_words", keyword_words(F.col("text")))
        good = words.where(F.size(keyword_ops.matched_keywords(F.col("_words"), keywords)) > 0).drop("_words")
    elif keywords is not None:
        good = keyword_ops.matching_posts(good, keywords, key="seq")
    return good, ingest.rejected(parsed)


class IngestJob:
    """Upsert every micro-batch of the topic into a keyed post table, with a quarantine table.

    ``expected`` is the number of messages that a new table should be laid out for.
    """

    def __init__(self, spark: SparkSession, sets: WordSets | DataFrame, table_dir: str, quarantine_dir: str,
                 checkpoint_dir: str, keywords: DataFrame | list[Row] | None = None, strict: bool = False,
                 topic: str = STATUS_TOPIC, apply_deletes: bool = False, expected: int = 0):
        self.spark = spark
        self.topic = topic
        self.sets = sets
        self.posts = KeyedTable(spark, table_dir, "text STRING, date STRING, score DOUBLE", buckets=buckets_for(expected))
        self.apply_deletes = apply_deletes
        self.quarantine_dir = quarantine_dir
        self.checkpoint_dir = checkpoint_dir
        self.keywords = keywords
        self.strict = strict

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """One micro-batch: quarantine the rejects, upsert the latest accepted version of each id."""
        # Parse once; both the quarantine and the upsert read the cached result.  Only rejects need their raw text.
        parsed = ingest.status_messages(spread(batch), (self.topic,)).drop("key", "value").withColumn(
            "value_text", F.when(F.col("reason").isNotNull(), F.col("value_text"))).persist()
        try:
            good, bad = scored_batch(batch, self.sets, self.keywords, parsed=parsed)
            if self.strict:
                first = bad.select("partition", "offset", "reason").first()
                if first is not None:
                    raise ValueError(f"rejected message at partition {first[0]} offset {first[1]}: {first[2]}")
            (
                bad.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id")
                .parquet(self.quarantine_dir)
            )
            latest = ingest.latest_per_id(good, ["seq"], ["text", "date", "score", "seq"])
            notices = ingest.delete_notices(batch).select(F.col("status_id").alias("id")) if self.apply_deletes else None
            self.posts.write(latest, withdrawn=notices)
        finally:
            parsed.unpersist()

    def start(self, stream: DataFrame, available_now: bool = True, interval: str = "2 seconds"):
        """Start the query: drain what is available and stop, or run every ``interval``."""
        ensure_folder(self.spark, self.quarantine_dir, QUARANTINE_SCHEMA, "batch_id")
        writer = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", self.checkpoint_dir)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
        return writer.start()

    def current(self) -> DataFrame:
        """The keyed table's current rows: ``id, text, date, score``."""
        return self.posts.current()

    def quarantine(self) -> DataFrame:
        """Rejected messages: ``partition, offset, reason, value_text``."""
        return self.spark.read.schema(QUARANTINE_SCHEMA).parquet(self.quarantine_dir).drop("batch_id")


class CellIngestJob:
    """Write every micro-batch as cell puts (four text cells per message) into a cell log.

    The newest version of a cell is the one from the latest delivery
    (greatest ``seq``), so replays and any micro-batch cuts give the same
    newest cells.  ``expected`` is the number of messages that a new log should be laid out for.
    """

    def __init__(self, spark: SparkSession, sets: WordSets | DataFrame, cells_dir: str, checkpoint_dir: str, expected: int = 0):
        self.sets = sets
        self.cells = KeyedTable(spark, cells_dir, "value STRING", key="row_key STRING, family STRING, qualifier STRING",
                                buckets=buckets_for(len(cells_source.QUALIFIERS) * expected))
        self.checkpoint_dir = checkpoint_dir

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """One micro-batch: four cell puts per accepted message, versioned by its ``seq``."""
        good, _ = scored_batch(spread(batch), self.sets)
        self.cells.write(cells_source.encode(good, carry=["seq"]))

    def start(self, stream: DataFrame):
        """Start the query; it drains what is available and stops."""
        return (
            stream.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", self.checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )

    def newest(self) -> DataFrame:
        """The newest value of every cell: ``row_key, family, qualifier, value``."""
        return self.cells.current()
