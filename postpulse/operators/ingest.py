"""From raw topic messages to scored posts.

The same functions run on a batch read of the landed topic and inside a
streaming micro-batch, so batch and stream results agree by construction.

Rules:

* only the status topic is ingested; delete notices are never applied;
* a message counts when its value is one JSON object with ``Id`` (number or
  string), ``Text`` (string) and ``CreatedAt`` (integer epoch ms) -- see
  :mod:`postpulse.functions.messages`; others are rejected with a reason;
* ``date`` is the UTC day of ``CreatedAt``; ``score`` is the lexicon score;
* per id the message with the greatest (partition, offset) is current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.messages import (
    DELETE_TOPIC, STATUS_TOPIC, epoch_ms_to_day, is_json_object, json_field, json_field_type, json_value, parse_status,
    seq_number, utf8_text,
)
from postpulse.operators.scoring import WordSets, score_posts

SCORED_COLUMNS = ["partition", "offset", "id", "text", "date", "score"]


def status_messages(messages: DataFrame, topics: tuple[str, ...] = (STATUS_TOPIC,)) -> DataFrame:
    """Messages of the status topics with parse results (see ``parse_status``)."""
    return parse_status(messages.where(F.col("topic").isin(*topics)))


def accepted(parsed: DataFrame) -> DataFrame:
    """Status messages that ingest accepts."""
    return parsed.where(F.col("reason").isNull())


def rejected(parsed: DataFrame) -> DataFrame:
    """Rejected status messages: ``partition, offset, reason, value_text``."""
    return parsed.where(F.col("reason").isNotNull()).select("partition", "offset", "reason", "value_text")


def score_messages(messages: DataFrame, polarity_words: DataFrame, sets: WordSets | None = None) -> DataFrame:
    """Every accepted status message scored, one row per delivery.

    Columns: ``partition, offset, id, text, date, score`` plus
    ``created_at``, ``timestamp``, ``author`` (the account id, if any),
    ``reply_to`` (the id of the post it answers, if any), ``day`` and ``seq`` (the total message order).
    """
    good = accepted(status_messages(messages)).select(
        "partition", "offset", "timestamp", "id", "text", "created_at", "author", "reply_to", "date",
        epoch_ms_to_day(F.col("created_at")).alias("day"),
        seq_number(F.col("partition"), F.col("offset")).alias("seq"),
    )
    if sets is not None:
        return good.withColumn("score", sets.score("text"))
    return score_posts(good, polarity_words, key="seq")


def latest_per_id(rows: DataFrame, order: list[str], columns: list[str]) -> DataFrame:
    """Per ``id``, the ``columns`` of the row with the greatest ``order``.

    One aggregation with partial (map-side) merging, so an id delivered
    many times is reduced before the shuffle and never gathered in one task.
    """
    best = F.max_by(F.struct(*columns), F.struct(*order)).alias("_best")
    return rows.groupBy("id").agg(best).select("id", *[F.col(f"_best.{c}").alias(c) for c in columns])


def current_posts(scored: DataFrame, columns: tuple[str, ...] = ("text", "date", "score")) -> DataFrame:
    """Current posts: one row per id, the latest delivery by (partition, offset).

    Reports that need no text ask for ``("date", "score")`` or less: each
    column is then its own ``max_by`` over fixed-width values (the day
    number, the score) ordered by ``seq``, which runs as a hash
    aggregation and keeps the text out of the shuffle.  With text, the
    latest row is carried whole.
    """
    cols = list(columns)
    if "text" in cols:
        return latest_per_id(scored, ["partition", "offset"], cols)
    aggs = []
    if "date" in cols:
        aggs.append(F.max_by("day", "seq").alias("_day"))
    if "score" in cols:
        aggs.append(F.max_by("score", "seq").alias("score"))
    if not aggs:
        return scored.select("id").distinct()
    out = scored.groupBy("id").agg(*aggs)
    if "date" in cols:
        out = out.withColumn("date", F.date_from_unix_date("_day").cast("string"))
    return out.select("id", *cols)


def latest_seq(scored: DataFrame) -> DataFrame:
    """``id, seq`` of each post's latest delivery: a hash aggregation over fixed-width values."""
    return scored.groupBy("id").agg(F.max("seq").alias("seq"))


def delete_notices(messages: DataFrame) -> DataFrame:
    """Delete notices with an integer ``StatusId``: ``status_id`` (as digits), ``timestamp``."""
    notices = messages.where(F.col("topic") == DELETE_TOPIC).withColumn("_text", utf8_text(F.col("value")))
    notices = notices.withColumn("_v", json_value(F.col("_text")))
    is_notice = is_json_object(F.col("_text"), F.col("_v")) & (json_field_type(F.col("_v"), "StatusId") == "BIGINT")
    return notices.where(is_notice).select(json_field(F.col("_v"), "StatusId", "string").alias("status_id"), "timestamp")
