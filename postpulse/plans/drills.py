"""Jobs that exercise the ingest stream: restarts, compaction, a move to another store, repair, labelling.

Each runs the production ingest over the landed topic and returns the keyed table it
leaves.  Those that promise an unchanged table compare it and fail on any difference.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.messages import BAD_FIELDS, STATUS_TOPIC
from postpulse.operators import ingest
from postpulse.operators.repair import repaired_messages
from postpulse.operators.keyed_table import KeyedTable, buckets_for
from postpulse.plans.reference_sql import CURRENT_POSTS_CTE
from postpulse.plans.streams import STREAM_INGEST_POSTS_SQL, landed_topic, stream_ingest_posts
from postpulse.plans.topic import DELETE_NOTICES_CTE, TopicInputs, text_digest
from postpulse.plans.warehouse import labelled_texts, train_classifier, with_positive_share
from postpulse.session import materialize, new_work_dir
from postpulse.streaming.ingest import IngestJob, scored_batch, topic_stream

PARTS = 4
PROBLEMS = ("missing", "unexpected", "text", "date", "score")


def post_differences(got: DataFrame, want: DataFrame) -> DataFrame:
    """``id, date, problem`` of every post that two tables of ``id, text, date, score`` don't agree on.

    Problems are ``missing`` (only in ``want``), ``unexpected`` (only in ``got``), ``text``, ``date`` and
    ``score``, the first that applies; the date is that of ``want`` where it has the post.  Texts are compared
    by their digests and aren't shuffled.
    """
    def side(posts: DataFrame, name: str) -> DataFrame:
        return posts.select("id", F.struct(text_digest().alias("text"), "date", "score").alias(name))

    def differs(column: str) -> Column:
        return ~F.col(f"got.{column}").eqNullSafe(F.col(f"want.{column}"))

    problem = (F.when(F.col("got").isNull(), "missing").when(F.col("want").isNull(), "unexpected")
               .when(differs("text"), "text").when(differs("date"), "date").when(differs("score"), "score"))
    return (side(got, "got").join(side(want, "want"), "id", "full_outer")
            .select("id", F.when(F.col("want").isNull(), F.col("got.date")).otherwise(F.col("want.date")).alias("date"),
                    problem.alias("problem")).where("problem IS NOT NULL"))


def require_same_posts(got: DataFrame, want: DataFrame) -> None:
    """Fail unless both tables hold the same ids with the same text, date and score."""
    wrong = post_differences(got, want).first()
    if wrong is not None:
        raise ValueError(f"tables differ: {wrong}")


def _ingest_job(inputs: TopicInputs, work_dir: str, **options) -> IngestJob:
    return IngestJob(inputs.spark, inputs.sets or inputs.words, f"{work_dir}/posts", f"{work_dir}/quarantine",
                     f"{work_dir}/checkpoint", expected=inputs.n_messages(), **options)


def ingest_in_parts(spark: SparkSession, tables_dir: str, label: str,
                     between: Callable[[IngestJob, int, DataFrame], None], **options) -> IngestJob:
    """Ingest the topic as it lands in parts, stopping the stream after each and resuming from its checkpoint.

    Messages are dealt to parts by a hash, so most redelivered posts lie on both sides of a
    stop and newer messages come before older ones.  ``between`` gets the job, the number
    of the part just read, and the first part's messages.
    """
    inputs = TopicInputs(spark, tables_dir)
    work_dir = new_work_dir(spark, label)
    job = _ingest_job(inputs, work_dir, **options)
    part = F.pmod(F.xxhash64("partition", "offset"), F.lit(PARTS))
    for n in range(PARTS):
        inputs.messages.where(part == n).write.mode("append").parquet(f"{work_dir}/topic")
        job.start(topic_stream(spark, f"{work_dir}/topic")).awaitTermination()
        between(job, n, inputs.messages.where(part == 0))
    return job


def stream_restart_equivalence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed table of an ingest that was stopped, resumed and sent a micro-batch twice; fails if that shows."""
    def redeliver(job: IngestJob, n: int, first: DataFrame) -> None:
        if n == 1:
            job.process(first, 0)

    posts = ingest_in_parts(spark, tables_dir, "restart", redeliver).current()
    require_same_posts(posts, stream_ingest_posts(spark, tables_dir))
    return posts


STREAM_RESTART_EQUIVALENCE_SQL = STREAM_INGEST_POSTS_SQL


def keyed_table_audit(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Posts per date of the topic, and how many of them the stream's keyed table gets wrong.

    ``table_dir`` is the keyed table to check; without it, the topic is first streamed into a new one, with
    stops and restarts.  :func:`post_differences` lists the posts behind the numbers.
    """
    if table_dir is None:
        posts = ingest_in_parts(spark, tables_dir, "audit", lambda job, n, first: None).current()
    else:
        posts = KeyedTable(spark, table_dir, "text STRING, date STRING, score DOUBLE").current()
    topic = materialize(TopicInputs(spark, tables_dir).current())
    rows = topic.select("date", F.lit("none").alias("problem")).union(post_differences(posts, topic).select("date", "problem"))
    return rows.groupBy("date").agg(F.count_if(F.col("problem") == "none").alias("n_posts"),
                                    *(F.count_if(F.col("problem") == p).alias(f"n_{p}") for p in PROBLEMS))


KEYED_TABLE_AUDIT_SQL = "WITH " + CURRENT_POSTS_CTE + """
SELECT date, COUNT(*) AS n_posts, 0::BIGINT AS n_missing, 0::BIGINT AS n_unexpected, 0::BIGINT AS n_text, 0::BIGINT AS n_date,
       0::BIGINT AS n_score
FROM current_posts GROUP BY date
"""


def store_log_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the ingest's appended runs into one while the topic goes on; return the keyed table.

    Compacting twice, or receiving a micro-batch again that was merged before, changes nothing.
    """
    return ingest_in_parts(spark, tables_dir, "compaction", _compact_and_repeat).current()


def _compact_and_repeat(job: IngestJob, n: int, first: DataFrame) -> None:
    if n in (1, 2):
        job.posts.compact()
        job.posts.compact()
        job.process(first, 0)


STORE_LOG_COMPACTION_SQL = STREAM_INGEST_POSTS_SQL


def stream_apply_deletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest posts and authors' delete notices together; return the keyed table without the withdrawn posts.

    A withdrawal holds whether its notice comes before or after the post, and through redeliveries, repeated
    micro-batches, restarts and compactions, which also take withdrawn texts out of the table's files.
    """
    return ingest_in_parts(spark, tables_dir, "deletes", _compact_and_repeat, apply_deletes=True).current()


STREAM_APPLY_DELETES_SQL = "WITH " + CURRENT_POSTS_CTE + "," + DELETE_NOTICES_CTE + """
SELECT id, text, date, score FROM current_posts WHERE id NOT IN (SELECT id FROM notices)
"""


def publish_ingest_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the keyed table elsewhere: publish all current posts as status messages and ingest those.

    Fails if a message is rejected or a post comes back changed.
    """
    inputs = TopicInputs(spark, tables_dir)
    work_dir = new_work_dir(spark, "roundtrip")
    posts = materialize(inputs.current(("text", "date", "score", "created_at")))
    message = F.to_json(F.struct(F.col("id").alias("Id"), F.col("text").alias("Text"), F.col("created_at").alias("CreatedAt")))
    posts.select(
        F.encode("id", "UTF-8").alias("key"), F.encode(message, "UTF-8").alias("value"), F.lit(STATUS_TOPIC).alias("topic"),
        F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
    ).write.parquet(f"{work_dir}/topic")
    job = _ingest_job(inputs, work_dir)
    job.start(topic_stream(spark, f"{work_dir}/topic")).awaitTermination()
    rejected = job.quarantine().first()
    if rejected is not None:
        raise ValueError(f"published message was rejected: {rejected}")
    require_same_posts(job.current(), posts)
    return job.current()


PUBLISH_INGEST_ROUNDTRIP_SQL = STREAM_INGEST_POSTS_SQL


def quarantine_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the topic, repair what was rejected for its fields, and replay it: ``id, text, date, score, replayed``.

    Repaired messages compete with all others by partition and offset, so replaying again changes nothing.
    What can't be repaired is left in the table ``unrepaired`` beside the quarantine.
    """
    inputs = TopicInputs(spark, tables_dir)
    work_dir = new_work_dir(spark, "replay")
    job = _ingest_job(inputs, work_dir)
    job.start(topic_stream(spark, landed_topic(tables_dir))).awaitTermination()
    bad = job.quarantine().where(F.col("reason") == BAD_FIELDS)
    good, unrepaired = scored_batch(repaired_messages(bad), job.sets)
    latest = materialize(ingest.latest_per_id(good, ["seq"], ["text", "date", "score", "seq"]))
    job.posts.write(latest)
    others = job.quarantine().where(F.col("reason") != BAD_FIELDS)
    still_bad = bad.join(unrepaired.select("partition", "offset"), ["partition", "offset"], "left_semi")
    others.unionByName(still_bad).write.parquet(f"{work_dir}/unrepaired")
    repaired = latest.select("id", "seq", F.lit(True).alias("replayed"))
    return (job.posts.latest().where("NOT deleted").join(repaired, ["id", "seq"], "left")
            .select("id", "text", "date", "score", F.coalesce("replayed", F.lit(False)).alias("replayed")))


def stream_classify_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label the live topic's posts with a classifier trained on the labelled posts: ``id, score, predicted``.

    Every micro-batch is labelled with the saved model; a post's label is that of its latest message.
    """
    inputs = TopicInputs(spark, tables_dir)
    work_dir = new_work_dir(spark, "labels")
    model = train_classifier(labelled_texts(spark, tables_dir), f"{work_dir}/model")
    posts = KeyedTable(spark, f"{work_dir}/posts", "score DOUBLE, predicted STRING", buckets=buckets_for(inputs.n_messages()))

    def label(batch: DataFrame, batch_id: int) -> None:
        good, _ = scored_batch(batch, inputs.sets or inputs.words)
        latest = ingest.latest_per_id(good, ["seq"], ["text", "score", "seq"])
        posts.write(with_positive_share(model, latest).select(
            "id", "score", F.when(F.col("positive_share") >= 0.5, "4").otherwise("0").alias("predicted"), "seq"))

    (topic_stream(spark, landed_topic(tables_dir)).writeStream.foreachBatch(label)
     .option("checkpointLocation", f"{work_dir}/checkpoint").trigger(availableNow=True).start().awaitTermination())
    return posts.current()
