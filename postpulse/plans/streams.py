"""Streaming jobs over the topic, run to completion over the landed topic files.

Each job reads the topic as a stream (``readStream``), checkpoints its
progress, and writes its tables under a fresh folder of the shared work
folder; run again with the same ``work_dir`` it resumes from the checkpoint
and processes only new messages.  ``available_now`` drains what is there
and stops; production runs use a processing-time trigger instead.

The returned DataFrame is the job's table after the stream has stopped,
which equals the batch computation of the same report.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from postpulse.plans.topic import (
    DAILY_SENTIMENT_SPLIT_SQL, KEYWORD_DAILY_VOLUME_SQL, TopicInputs,
)
from postpulse.plans.reference_sql import CURRENT_POSTS_CTE, SCORED_CTE, STATUS_CHECKED_CTE, STOP_CTE, terms_expr
from postpulse.plans.topic import _keyword_words_cte
from postpulse.operators import keywords as keyword_ops
from postpulse.session import apply_job_settings, materialize, new_work_dir
from postpulse.sources.tables import read_table, row_count
from postpulse.streaming import ingest as stream_ingest
from postpulse.streaming import views
from postpulse.streaming.groups import ConsumerGroup
from postpulse.streaming.topics import TopicsIngestJob


def landed_topic(tables_dir: str) -> str:
    """Stream source path of the landed topic (a glob naming its file or folder)."""
    return f"{tables_dir.rstrip('/')}/post_messages.parque[t]"


def _setup(spark: SparkSession, tables_dir: str, work_dir: str | None, label: str):
    """Inputs, word lists and work folder of a stream job.

    The word lists are in-memory sets, or the word table itself when they are
    too large for that; jobs then score with a join inside ``foreachBatch``.
    """
    inputs = TopicInputs(spark, tables_dir)
    return inputs, inputs.sets or inputs.words, work_dir or new_work_dir(spark, label)


def stream_ingest_posts(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                        files_per_trigger: int = 100) -> DataFrame:
    """Stream the status topic into the keyed post table; return its current rows.

    Rejected messages go to the quarantine table beside it; delete notices
    are dropped unapplied; every micro-batch is upserted by id.
    """
    inputs, sets, work_dir = _setup(spark, tables_dir, work_dir, "ingest")
    job = stream_ingest.IngestJob(spark, sets, f"{work_dir}/posts", f"{work_dir}/quarantine", f"{work_dir}/checkpoint",
                                  expected=inputs.n_messages())
    stream = stream_ingest.topic_stream(spark, landed_topic(tables_dir), files_per_trigger=files_per_trigger)
    job.start(stream).awaitTermination()
    return job.current()


STREAM_INGEST_POSTS_SQL = "WITH " + CURRENT_POSTS_CTE + "\nSELECT id, text, date, score FROM current_posts\n"


def keyword_stream_ingest(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream ingest keeping only messages whose text matches an active tracked keyword."""
    inputs, sets, work_dir = _setup(spark, tables_dir, work_dir, "keyword_ingest")
    kws = inputs.keywords()
    kws = keyword_ops.small_keyword_table(kws) or kws
    job = stream_ingest.IngestJob(spark, sets, f"{work_dir}/posts", f"{work_dir}/quarantine",
                                  f"{work_dir}/checkpoint", keywords=kws, expected=inputs.n_messages())
    job.start(stream_ingest.topic_stream(spark, landed_topic(tables_dir))).awaitTermination()
    return job.current()


KEYWORD_STREAM_INGEST_SQL = "WITH " + SCORED_CTE + _keyword_words_cte() + """,
matched AS (
  SELECT DISTINCT s.id, s.text, s.date, s.score, s."partition", s."offset"
  FROM scored s JOIN kw_words k
    ON contains(' ' || array_to_string(regexp_extract_all(lower(s.text), '[\\p{L}\\p{N}_]+'), ' ') || ' ', k.pat)
)
SELECT id, text, date, score FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY "partition" DESC, "offset" DESC) AS rn FROM matched
) WHERE rn = 1
"""


def stream_cells_ingest(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the topic into a key-value cell store; return the newest cell of each post field."""
    inputs, sets, work_dir = _setup(spark, tables_dir, work_dir, "cells_ingest")
    job = stream_ingest.CellIngestJob(spark, sets, f"{work_dir}/cells", f"{work_dir}/checkpoint",
                                      expected=inputs.n_messages())
    job.start(stream_ingest.topic_stream(spark, landed_topic(tables_dir))).awaitTermination()
    return job.newest()


STREAM_CELLS_INGEST_SQL = "WITH " + CURRENT_POSTS_CTE + """
SELECT * FROM (
  SELECT id AS row_key, 'tweet-data' AS family, 'id' AS qualifier, id AS value FROM current_posts
  UNION ALL SELECT id, 'tweet-data', 'text', text FROM current_posts
  UNION ALL SELECT id, 'tweet-data', 'date', date FROM current_posts
  UNION ALL SELECT id, 'tweet-data', 'score',
     CASE WHEN score = floor(score) THEN printf('%.1f', score) ELSE CAST(score AS VARCHAR) END FROM current_posts
)
"""


def stream_reject_rate(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Streaming monitor: status messages and rejected ones per UTC arrival hour."""
    TopicInputs(spark, tables_dir)
    work_dir = work_dir or new_work_dir(spark, "reject_rate")
    monitor = views.RejectRateMonitor(spark, f"{work_dir}/result", f"{work_dir}/checkpoint")
    monitor.start(stream_ingest.topic_stream(spark, landed_topic(tables_dir))).awaitTermination()
    return monitor.result()


STREAM_REJECT_RATE_SQL = "WITH " + STATUS_CHECKED_CTE + """
SELECT date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AS hour, COUNT(*) AS n_messages,
       CAST(SUM(CASE WHEN reason IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_rejected
FROM status_checked GROUP BY 1
"""


def _live(spark: SparkSession, tables_dir: str, work_dir: str | None, label: str,
          report: Callable[[TopicInputs], views.Report], keyword_rows: list[Row] | None = None) -> DataFrame:
    inputs, words, work_dir = _setup(spark, tables_dir, work_dir, label)
    live = views.LiveReports(spark, words, {"report": report(inputs)}, work_dir, keyword_rows, inputs.n_messages())
    live.start(stream_ingest.topic_stream(spark, landed_topic(tables_dir))).awaitTermination()
    return live.result("report")


def stream_daily_sentiment(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Daily sentiment split kept current while the topic streams in."""
    return _live(spark, tables_dir, work_dir, "live_daily", lambda inputs: views.daily_sentiment())


STREAM_DAILY_SENTIMENT_SQL = DAILY_SENTIMENT_SPLIT_SQL


def stream_top_terms(spark: SparkSession, tables_dir: str, work_dir: str | None = None, k: int = 200) -> DataFrame:
    """Top terms of negative and positive current posts kept current while the topic streams in."""
    return _live(spark, tables_dir, work_dir, "live_terms", lambda inputs: views.top_terms(inputs.stops(), k))


STREAM_TOP_TERMS_SQL = "WITH " + CURRENT_POSTS_CTE + "," + STOP_CTE + f""",
occ AS (SELECT CASE WHEN score <= 0 THEN 'negative' ELSE 'positive' END AS sentiment,
               unnest({terms_expr('text')}) AS term FROM current_posts),
counts AS (SELECT sentiment, term, COUNT(*) AS n FROM occ WHERE lower(term) NOT IN (SELECT stop FROM stop_words)
           GROUP BY sentiment, term),
ranked AS (SELECT sentiment, CAST(row_number() OVER (PARTITION BY sentiment ORDER BY n DESC, term ASC) AS INTEGER) AS rank,
                  term, n, n / MAX(n) OVER (PARTITION BY sentiment) AS weight FROM counts)
SELECT sentiment, rank, term, n, weight FROM ranked WHERE rank <= 200
"""


def stream_keyword_daily_volume(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Daily per-keyword counts of current posts kept current while the topic streams in."""
    keywords = TopicInputs(spark, tables_dir).keywords()
    rows = keyword_ops.small_keyword_table(keywords)
    return _live(spark, tables_dir, work_dir, "live_keywords", lambda inputs: views.keyword_volume(rows or keywords), rows)


STREAM_KEYWORD_DAILY_VOLUME_SQL = KEYWORD_DAILY_VOLUME_SQL


def stream_topics_ingest(spark: SparkSession, tables_dir: str, topics: str = "feed_street,feed_sweets,feed_noodles",
                         work_dir: str | None = None) -> DataFrame:
    """Stream the listed status topics of ``feed_messages`` into one keyed post table; return its current rows."""
    _, words, work_dir = _setup(spark, tables_dir, work_dir, "topics_ingest")
    job = TopicsIngestJob(spark, topics, words, f"{work_dir}/posts", f"{work_dir}/quarantine", f"{work_dir}/checkpoint",
                          row_count(spark, tables_dir, "feed_messages"))
    job.start(stream_ingest.topic_stream(spark, f"{tables_dir.rstrip('/')}/feed_messages.parque[t]")).awaitTermination()
    return job.current()


# The rules for post_messages, over the listed topics of feed_messages and in their order.
STREAM_TOPICS_INGEST_SQL = "WITH " + (
    SCORED_CTE.replace("post_messages", "feed_messages")
    .replace("topic = 'posts_status'", "topic IN ('feed_street', 'feed_sweets', 'feed_noodles')")
    .replace('"partition", "offset"', 'topic, "partition", "offset"')
    .replace('p."partition", p."offset"', 'p.topic, p."partition", p."offset"')
) + """
SELECT id, text, date, score FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC, topic DESC, "partition" DESC, "offset" DESC) AS rn
  FROM scored
) WHERE rn = 1
"""


def consumer_group_lag(spark: SparkSession, tables_dir: str, topics: str = "feed_street,feed_sweets,feed_noodles",
                       stopped_at: str = "2026-03-16 00:00:00") -> DataFrame:
    """How far two consumer groups have read the feed topics: ``live`` reads all, ``nightly`` stopped on the way.

    The topic lands in two parts: up to each partition's first message of ``stopped_at`` (UTC) or later, and the rest.
    After its lag is taken, ``nightly`` goes on; the job fails unless it reads exactly what
    waited and leaves ``live`` as it was.
    """
    apply_job_settings(spark)
    work_dir = new_work_dir(spark, "groups")
    landed = f"{work_dir}/topic"
    messages = read_table(spark, tables_dir, "feed_messages")
    is_late = F.col("timestamp") >= F.lit(stopped_at).cast("timestamp")
    stops = messages.groupBy("topic", "partition").agg(F.min(F.when(is_late, F.col("offset"))).alias("stop"))
    dated = messages.join(F.broadcast(stops), ["topic", "partition"])
    first = F.coalesce(F.col("offset") < F.col("stop"), F.lit(True))
    live, nightly = (ConsumerGroup(spark, name, topics, landed, f"{work_dir}/groups") for name in ("live", "nightly"))
    dated.where(first).drop("stop").write.parquet(landed)
    for group in (live, nightly):
        group.start().awaitTermination()
    dated.where(~first).drop("stop").write.mode("append").parquet(landed)
    live.start().awaitTermination()

    lag = materialize(live.lag().unionByName(nightly.lag()))
    nightly.start().awaitTermination()
    after = live.lag().unionByName(nightly.lag()).withColumnsRenamed({"n_read": "now_read", "n_waiting": "now_waiting"})
    wrong = lag.join(after, ["group_id", "topic", "partition"]).where(
        (F.col("now_read") != F.col("n_read") + F.col("n_waiting")) | (F.col("now_waiting") != 0)).first()
    if wrong is not None:
        raise ValueError(f"a restarted group missed or repeated messages: {wrong}")
    return lag


CONSUMER_GROUP_LAG_SQL = """
WITH f AS (SELECT topic, "partition", "offset", "timestamp" AS ts FROM feed_messages
           WHERE topic IN ('feed_street', 'feed_sweets', 'feed_noodles')),
stops AS (SELECT topic, "partition", MIN("offset") FILTER (ts >= TIMESTAMPTZ '2026-03-16 00:00:00+00') AS stop FROM f GROUP BY 1, 2)
SELECT 'live' AS group_id, topic, "partition", COUNT(*) AS n_read, CAST(0 AS BIGINT) AS n_waiting, MAX("offset") AS last_offset
FROM f GROUP BY topic, "partition"
UNION ALL
SELECT 'nightly', topic, "partition", COUNT(*) FILTER (stop IS NULL OR "offset" < stop), COUNT(*) FILTER ("offset" >= stop),
       MAX("offset") FILTER (stop IS NULL OR "offset" < stop)
FROM f JOIN stops USING (topic, "partition") GROUP BY topic, "partition"
"""
