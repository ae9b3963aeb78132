"""Live reports over the topic that count each post once, under its latest version.

A redelivered or edited post must move from its old date, sentiment or
terms to its new ones, even when the copies arrive in different
micro-batches days apart.  Streaming aggregations cannot take rows back,
so each micro-batch is first turned into changes:

* its posts are joined to a keyed table of the versions counted so far; a newer version gives a
  retraction of the old one (sign -1) and the new one (sign +1), an older or repeated one gives nothing;
* all reports share these changes; each sums them per report key and adds the sums to its totals;
* then the new versions enter the table of posts.

Totals carry the number of the micro-batch that last changed them.  If one is repeated, totals that it
reached before are left alone, so every change counts once.

The table of posts is sorted by id, and ids grow with time: the join opens the range of ids that the
micro-batch holds, not the whole table.  A separate monitor counts rejected messages per arrival
hour with a plain streaming aggregation.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from postpulse.functions.sentiment import by_sign
from postpulse.functions.text import keyword_words, raw_terms
from postpulse.operators import ingest, keywords as keyword_ops, terms
from postpulse.operators.keyed_table import KeyedTable, buckets_for
from postpulse.operators.scoring import WordSets
from postpulse.sources.tables import spread
from postpulse.streaming.ingest import scored_batch

# Columns that changes can carry, with their types.
PAYLOAD_TYPES = {"date": "string", "score": "double", "text": "string", "keywords": "array<string>"}
# Stands for a missing report key, such as the date of a post without one.
NO_KEY = "\x00"


class Report(NamedTuple):
    """A live report: the columns it needs of a post, signed sums of changes per key, and the result from the totals."""

    payload: tuple[str, ...]
    deltas: Callable[[DataFrame], DataFrame]
    result: Callable[[DataFrame], DataFrame]


# ----------------------------------------------------------------- report deltas

def daily_deltas(changes: DataFrame) -> DataFrame:
    """Signed per-date changes of posts, negatives, positives and the score sum."""
    s = F.col("sign").cast("long")
    return changes.groupBy("date").agg(
        F.sum(s).alias("n_posts"),
        F.sum(s * (F.col("score") <= 0).cast("long")).alias("n_negative"),
        F.sum(s * (F.col("score") > 0).cast("long")).alias("n_positive"),
        F.sum(s * F.col("score")).alias("score_sum"),
    )


def daily_report(deltas: DataFrame) -> DataFrame:
    """The daily split from summed deltas (dates with posts only)."""
    sums = deltas.groupBy("date").agg(*[F.sum(c).alias(c) for c in ("n_posts", "n_negative", "n_positive", "score_sum")])
    return sums.where(F.col("n_posts") > 0).select(
        "date", "n_posts", "n_negative", "n_positive", (F.col("score_sum") / F.col("n_posts")).alias("mean_score")
    )


def term_deltas(stops):
    """Delta function: signed term counts per sentiment, stop words removed."""
    stop_list = terms.as_stop_list(stops)

    def deltas(changes: DataFrame) -> DataFrame:
        occ = changes.select(
            by_sign(F.col("score")).alias("sentiment"), F.col("sign").cast("long").alias("sign"),
            F.explode(raw_terms(F.col("text"))).alias("term"),
        )
        kept = stop_list.drop(occ, "term")
        return kept.groupBy("sentiment", "term").agg(F.sum("sign").alias("n"))

    return deltas


def top_terms_report(k: int = 200):
    """Report function: the top k terms per sentiment from summed term deltas."""
    def report(deltas: DataFrame) -> DataFrame:
        counts = deltas.groupBy("sentiment", "term").agg(F.sum("n").alias("n")).where(F.col("n") > 0)
        return terms.top_terms(counts, "sentiment", k).select("sentiment", "rank", "term", "n", "weight")

    return report


def keyword_deltas(keywords: DataFrame):
    """Delta function: signed post counts per (keyword, date), matching the text of each change."""
    def deltas(changes: DataFrame) -> DataFrame:
        keyed = changes.withColumn("_k", F.concat_ws(":", F.col("id"), F.col("sign").cast("string")))
        matched = keyword_ops.keyword_matches(keyed, keywords, key="_k", carry=["date", "sign"])
        return matched.groupBy("keyword", "date").agg(F.sum(F.col("sign").cast("long")).alias("n_posts"))

    return deltas


def matched_keyword_deltas(changes: DataFrame) -> DataFrame:
    """Signed post counts per (keyword, date) from changes that carry their matched keywords."""
    hits = changes.select("date", F.col("sign").cast("long").alias("sign"), F.explode("keywords").alias("keyword"))
    return hits.groupBy("keyword", "date").agg(F.sum("sign").alias("n_posts"))


def keyword_report(deltas: DataFrame) -> DataFrame:
    """Per (keyword, date) counts from summed deltas (positive counts only)."""
    sums = deltas.groupBy("keyword", "date").agg(F.sum("n_posts").alias("n_posts"))
    return sums.where(F.col("n_posts") > 0)


class Totals:
    """Sums per key, each micro-batch added once.  Keys are the text columns of the sums that are added."""

    def __init__(self, spark: SparkSession, folder: str, sums: DataFrame):
        fields = {f.name: f"`{f.name}` {f.dataType.simpleString()}" for f in sums.schema}
        self.keys = [f.name for f in sums.schema if isinstance(f.dataType, StringType)]
        self.sums = [c for c in fields if c not in self.keys]
        self.table = KeyedTable(spark, folder, ", ".join(fields[c] for c in self.sums), key=", ".join(fields[k] for k in self.keys),
                                order="batch BIGINT")

    def add(self, sums: DataFrame, batch_id: int) -> None:
        """Add sums to the totals of their keys, unless this micro-batch did so before."""
        new = sums.withColumns({k: F.coalesce(k, F.lit(NO_KEY)) for k in self.keys})
        known = self.table.latest().select(*self.keys, "batch", *[F.col(c).alias(f"_{c}") for c in self.sums])
        joined = new.join(known, self.keys, "left").where(F.col("batch").isNull() | (F.col("batch") < batch_id))
        self.table.write(joined.select(
            *self.keys, *[(F.col(c) + F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in self.sums], F.lit(batch_id).alias("batch")))

    def current(self) -> DataFrame:
        return self.table.current().withColumns({k: F.nullif(F.col(k), F.lit(NO_KEY)) for k in self.keys})


class LiveReports:
    """Keeps any number of reports current from one pass over the topic.

    ``words`` are the word lists in memory, or the word table when it is too large for that.
    ``keyword_rows`` (a small keyword table) are needed by reports with the keywords of a post.
    ``expected`` is the number of messages that a new post table should be laid out for.
    """

    def __init__(self, spark: SparkSession, words: WordSets | DataFrame, reports: dict[str, Report], folder: str,
                 keyword_rows: list[Row] | None = None, expected: int = 0):
        self.words = words
        self.reports = reports
        self.keyword_rows = keyword_rows
        self.checkpoint_dir = f"{folder}/checkpoint"
        self.payload = [c for c in PAYLOAD_TYPES if any(c in r.payload for r in reports.values())]
        values = ", ".join(f"{c} {PAYLOAD_TYPES[c]}" for c in self.payload)
        self.posts = KeyedTable(spark, f"{folder}/posts", values, buckets=buckets_for(expected))
        no_changes = spark.createDataFrame([], f"id string, sign int, {values}")
        self.totals = {name: Totals(spark, f"{folder}/{name}", r.deltas(no_changes)) for name, r in reports.items()}

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Turn one micro-batch into changes, add them to every report, then remember its posts."""
        good, _ = scored_batch(spread(batch), self.words)
        if "keywords" in self.payload:
            words = good.withColumn("_words", keyword_words(F.col("text")))
            good = words.withColumn("keywords", keyword_ops.matched_keywords(F.col("_words"), self.keyword_rows))
        latest = ingest.latest_per_id(good, ["seq"], ["seq", *self.payload]).persist()
        try:
            first, last = latest.agg(F.min("id"), F.max("id")).first()
            if first is None:
                return
            changes = self._changes(latest, first, last).persist()
            for name, report in self.reports.items():
                self.totals[name].add(report.deltas(changes), batch_id)
            self.posts.write(latest)
            changes.unpersist()
        finally:
            latest.unpersist()

    def _changes(self, latest: DataFrame, first: str, last: str) -> DataFrame:
        """Signed versions of the posts that are new or newer than what was counted."""
        known = self.posts.latest().where(F.col("id").between(first, last)).select(
            "id", F.col("seq").alias("old_seq"), F.struct(F.lit(-1).alias("sign"), *self.payload).alias("old"))
        newer = latest.join(known, "id", "left").where(F.col("old_seq").isNull() | (F.col("old_seq") < F.col("seq")))
        new = F.struct(F.lit(1).alias("sign"), *self.payload)
        both = F.when(F.col("old").isNull(), F.array(new)).otherwise(F.array("old", new))
        return newer.select("id", F.inline(both))

    def start(self, stream: DataFrame, available_now: bool = True, interval: str = "2 seconds"):
        """Start the query: drain what is available and stop, or run every ``interval``."""
        writer = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", self.checkpoint_dir)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
        return writer.start()

    def result(self, name: str) -> DataFrame:
        """A report as of the last micro-batch."""
        return self.reports[name].result(self.totals[name].current())


def daily_sentiment() -> Report:
    return Report(("date", "score"), daily_deltas, daily_report)


def top_terms(stops, k: int = 200) -> Report:
    return Report(("score", "text"), term_deltas(stops), top_terms_report(k))


def keyword_volume(keywords: DataFrame | list[Row]) -> Report:
    """Posts per keyword and date; rows of a small keyword table are matched once per post, a table by a join."""
    if isinstance(keywords, list):
        return Report(("date", "keywords"), matched_keyword_deltas, keyword_report)
    return Report(("date", "text"), keyword_deltas(keywords), keyword_report)


# ---------------------------------------------------------------- reject monitor

def reject_rate(stream: DataFrame) -> DataFrame:
    """Status messages and rejected ones per UTC arrival hour (a streaming aggregation)."""
    parsed = ingest.status_messages(stream)
    seconds = F.unix_seconds(F.col("timestamp"))
    hour = F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))
    return parsed.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.sum(F.col("reason").isNotNull().cast("long")).alias("n_rejected"),
    )


class RejectRateMonitor:
    """Keeps the per-hour reject counts in a keyed table.

    Each micro-batch writes the hours that it changed, under its number; late messages still count in
    their own hour.  The aggregation state (one row per hour) is checkpointed.
    """

    def __init__(self, spark: SparkSession, result_dir: str, checkpoint_dir: str):
        self.hours = KeyedTable(spark, result_dir, "n_messages BIGINT, n_rejected BIGINT", key="hour TIMESTAMP",
                                order="batch BIGINT", buckets=1)
        self.checkpoint_dir = checkpoint_dir

    def process(self, counts: DataFrame, batch_id: int) -> None:
        """Write the hours that this micro-batch changed."""
        self.hours.write(counts.withColumn("batch", F.lit(batch_id)))

    def start(self, stream: DataFrame, available_now: bool = True, interval: str = "1 minute"):
        """Start the monitor query over the topic stream."""
        writer = (
            reject_rate(stream).writeStream.outputMode("update").foreachBatch(self.process)
            .option("checkpointLocation", self.checkpoint_dir)
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
        return writer.start()

    def result(self) -> DataFrame:
        """The per-hour counts as of the last micro-batch."""
        return self.hours.current()
