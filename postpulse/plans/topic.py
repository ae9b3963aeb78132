"""Batch jobs over the landed status topic (``post_messages``).

"Current posts" are what the streaming ingest leaves in the keyed table:
one row per post id, from its latest accepted delivery, with the UTC date
and the lexicon score.  Computing them in batch uses exactly the same
operators as the stream, so the reports below equal what the stream would
produce after reading the whole topic.

Each job takes the folder holding the landed tables and returns a
DataFrame; jobs that must leave a table behind write it under the shared
work folder (``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.messages import MS_PER_DAY, MS_PER_HOUR
from postpulse.functions.sentiment import by_sign
from postpulse.functions.text import keyword_words, raw_terms, space_pieces
from postpulse.operators import ingest, keywords, ranking, terms
from postpulse.operators.scoring import WordSets
from postpulse.operators.sizing import broadcast_if_small
from postpulse.plans.reference_sql import CURRENT_POSTS_CTE, SCORED_CTE, STATUS_CHECKED_CTE
from postpulse.session import apply_job_settings, materialize, new_work_dir
from postpulse.sources import lexicon as lexicon_source
from postpulse.sources.tables import read_table, row_count


class TopicInputs:
    """The landed topic and word lists of one tables folder, read once per job."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        apply_job_settings(spark)
        self.spark = spark
        self.tables_dir = tables_dir
        self.messages = read_table(spark, tables_dir, "post_messages")
        self.lexicon = read_table(spark, tables_dir, "lexicon_lines")
        self.words = lexicon_source.polarity_words(self.lexicon)
        self._sets: WordSets | None = None
        self._sets_loaded = False

    @property
    def sets(self) -> WordSets | None:
        """The word lists as in-memory sets, loaded once (None when too large)."""
        if not self._sets_loaded:
            self._sets = WordSets.from_lines(self.lexicon)
            self._sets_loaded = True
        return self._sets

    def n_messages(self) -> int:
        """Messages in the landed topic, which new keyed tables are laid out for."""
        return row_count(self.spark, self.tables_dir, "post_messages")

    def scored(self) -> DataFrame:
        """Every accepted status message, scored."""
        return ingest.score_messages(self.messages, self.words, self.sets)

    def current(self, columns: tuple[str, ...] = ("text", "date", "score")) -> DataFrame:
        """Current posts with the requested columns."""
        return ingest.current_posts(self.scored(), columns)

    def stops(self) -> terms.StopList:
        """The stop words, collected once."""
        return terms.StopList(lexicon_source.stop_words(self.lexicon))

    def keywords(self) -> DataFrame:
        """The active tracked keywords."""
        return keywords.active_keywords(read_table(self.spark, self.tables_dir, "tracked_keywords"))


def topic_current_posts(spark: SparkSession, tables_dir: str,
                        columns: tuple[str, ...] = ("text", "date", "score")) -> DataFrame:
    """Current posts of the topic: ``id`` and the requested columns."""
    return TopicInputs(spark, tables_dir).current(columns)


# ---------------------------------------------------------------- daily split

def daily_sentiment(current: DataFrame) -> DataFrame:
    """Per date: posts, negative (score <= 0), positive (score > 0) and mean score."""
    return current.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.sum((F.col("score") <= 0).cast("long")).alias("n_negative"),
        F.sum((F.col("score") > 0).cast("long")).alias("n_positive"),
        F.avg("score").alias("mean_score"),
    )


def daily_sentiment_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily volume and sentiment split of current posts.

    A post redelivered or edited counts once, under its latest version.
    """
    return daily_sentiment(topic_current_posts(spark, tables_dir, ("date", "score")))


DAILY_SENTIMENT_SPLIT_SQL = "WITH " + CURRENT_POSTS_CTE + """
SELECT date, COUNT(*) AS n_posts,
       CAST(SUM(CASE WHEN score <= 0 THEN 1 ELSE 0 END) AS BIGINT) AS n_negative,
       CAST(SUM(CASE WHEN score > 0 THEN 1 ELSE 0 END) AS BIGINT) AS n_positive,
       AVG(score) AS mean_score
FROM current_posts GROUP BY date
"""


def score_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current posts per score value: the distribution behind the sentiment bars."""
    current = topic_current_posts(spark, tables_dir, ("score",))
    return current.groupBy("score").agg(F.count(F.lit(1)).alias("n_posts"))


SCORE_HISTOGRAM_SQL = "WITH " + CURRENT_POSTS_CTE + """
SELECT score, COUNT(*) AS n_posts FROM current_posts GROUP BY score
"""


def extreme_posts_daily(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Each day's k most positive (``top``) and k most negative (``bottom``) current posts.

    Ties go to the smaller id.  A busy day is ranked in hash buckets of ids
    first, so no day is sorted whole in one task.
    """
    current = materialize(topic_current_posts(spark, tables_dir, ("date", "score")))
    top = ranking.top_k_per_group(current, ["date"], [F.desc("score"), F.asc("id")], k, bucket_key=["id"])
    bottom = ranking.top_k_per_group(current, ["date"], [F.asc("score"), F.asc("id")], k, bucket_key=["id"])
    cols = ["date", "side", F.col("rank").cast("int").alias("rank"), "id", "score"]
    return top.withColumn("side", F.lit("top")).select(*cols).unionByName(
        bottom.withColumn("side", F.lit("bottom")).select(*cols)
    )


EXTREME_POSTS_DAILY_SQL = "WITH " + CURRENT_POSTS_CTE + """,
ranked AS (
  SELECT date, 'top' AS side, CAST(row_number() OVER (PARTITION BY date ORDER BY score DESC, id ASC) AS INTEGER) AS rank, id, score FROM current_posts
  UNION ALL
  SELECT date, 'bottom' AS side, CAST(row_number() OVER (PARTITION BY date ORDER BY score ASC, id ASC) AS INTEGER) AS rank, id, score FROM current_posts
)
SELECT * FROM ranked WHERE rank <= 5
"""


# ------------------------------------------------------------------ deliveries

def scored_messages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every accepted status message scored, one row per delivery, as a table by date.

    Redeliveries and edits are kept: this is the history of what arrived.
    Keeping the greatest (partition, offset) per id gives the current posts.
    """
    inputs = TopicInputs(spark, tables_dir)
    rows = inputs.scored().select(*ingest.SCORED_COLUMNS)
    out_dir = out_dir or new_work_dir(spark, "scored_messages")
    # Rows of a date go to few tasks of even size, so a date has few files.
    rows.hint("rebalance", "date").write.mode("errorifexists").partitionBy("date").parquet(out_dir)
    schema = "partition INT, offset BIGINT, id STRING, text STRING, date STRING, score DOUBLE"
    return spark.read.schema(schema).parquet(out_dir).select(*ingest.SCORED_COLUMNS)


SCORED_MESSAGES_SQL = "WITH " + SCORED_CTE + """
SELECT "partition", "offset", id, text, date, score FROM scored
"""


def ingest_quarantine(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                      strict: bool = False) -> DataFrame:
    """Status messages that ingest rejects, with the reason: the quarantine table of the ingest stream.

    The topic is streamed into the keyed table, and each micro-batch writes
    its rejected messages to the quarantine table beside it.  Reasons:
    ``no_value`` (tombstone), ``not_json`` (not one well-formed JSON object
    after UTF-8 repair) and ``bad_fields`` (Id, Text or CreatedAt missing,
    null or of the wrong type).  With ``strict`` the run fails on the first
    rejection instead.
    """
    from postpulse.plans.streams import landed_topic
    from postpulse.streaming import ingest as stream_ingest

    inputs = TopicInputs(spark, tables_dir)
    work_dir = work_dir or new_work_dir(spark, "ingest")
    job = stream_ingest.IngestJob(spark, inputs.sets or inputs.words, f"{work_dir}/posts", f"{work_dir}/quarantine",
                                  f"{work_dir}/checkpoint", strict=strict, expected=inputs.n_messages())
    job.start(stream_ingest.topic_stream(spark, landed_topic(tables_dir))).awaitTermination()
    return job.quarantine()


INGEST_QUARANTINE_SQL = "WITH " + STATUS_CHECKED_CTE + """
SELECT "partition", "offset", reason, value_text FROM status_checked WHERE reason IS NOT NULL
"""


def text_digest() -> Column:
    """SHA-256 of the text, as 32 bytes."""
    return F.unhex(F.sha2("text", 256)).alias("digest")


def redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts delivered more than once: deliveries, distinct texts, first and last offset.

    Two aggregations: by id and text, then by id.  Both merge partially on the
    map side, and the first spreads a much-repeated id over many tasks.  Texts
    are told apart by their SHA-256, so none is shuffled.
    """
    accepted = ingest.accepted(ingest.status_messages(TopicInputs(spark, tables_dir).messages))
    per_text = accepted.groupBy("id", text_digest()).agg(
        F.count(F.lit(1)).alias("_n"), F.min("offset").alias("_first"), F.max("offset").alias("_last")
    )
    return (
        per_text.groupBy("id")
        .agg(
            F.sum("_n").alias("deliveries"),
            F.count(F.lit(1)).alias("distinct_texts"),
            F.min("_first").alias("first_offset"),
            F.max("_last").alias("last_offset"),
        )
        .where(F.col("deliveries") >= 2)
    )


REDELIVERY_REPORT_SQL = "WITH " + STATUS_CHECKED_CTE.replace("status_checked AS", "status_checked AS") + """,
acc AS (SELECT "offset", json_extract_string(value_text, '$.Id') AS id, json_extract_string(value_text, '$.Text') AS text
        FROM status_checked WHERE reason IS NULL)
SELECT id, COUNT(*) AS deliveries, COUNT(DISTINCT text) AS distinct_texts,
       MIN("offset") AS first_offset, MAX("offset") AS last_offset
FROM acc GROUP BY id HAVING COUNT(*) >= 2
"""


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per post day: messages, messages over a day late, and the largest delay in hours.

    delay = broker timestamp minus CreatedAt; copies count; negative
    delays are kept as they are.
    """
    accepted = ingest.accepted(ingest.status_messages(TopicInputs(spark, tables_dir).messages))
    # An absurd CreatedAt gives a null delay rather than an overflow that fails the job.
    delay = F.try_subtract(F.unix_millis(F.col("timestamp")), F.col("created_at"))
    return (
        accepted.withColumn("_delay", delay)
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("n_messages"),
            F.sum((F.col("_delay") > MS_PER_DAY).cast("long")).alias("n_late"),
            (F.max("_delay") / F.lit(float(MS_PER_HOUR))).alias("max_delay_hours"),
        )
    )


LATE_ARRIVALS_SQL = "WITH " + STATUS_CHECKED_CTE + """,
acc AS (
  SELECT epoch_ms("timestamp") - CAST(json_extract(value_text, '$.CreatedAt') AS BIGINT) AS delay,
         CAST(DATE '1970-01-01' + CAST(floor(CAST(json_extract(value_text, '$.CreatedAt') AS BIGINT) / 86400000.0) AS INTEGER) AS VARCHAR) AS date
  FROM status_checked WHERE reason IS NULL)
SELECT date, COUNT(*) AS n_messages, CAST(SUM(CASE WHEN delay > 86400000 THEN 1 ELSE 0 END) AS BIGINT) AS n_late,
       MAX(delay) / 3600000.0 AS max_delay_hours
FROM acc GROUP BY date
"""


def unapplied_deletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current posts that have delete notices on the delete topic (never applied by ingest)."""
    inputs = TopicInputs(spark, tables_dir)
    notices = (
        ingest.delete_notices(inputs.messages)
        .groupBy(F.col("status_id").alias("id"))
        .agg(F.count(F.lit(1)).alias("n_notices"), F.max("timestamp").alias("last_notice_at"))
    )
    current_ids = inputs.current(()).select("id")
    return notices.join(current_ids, "id", "left_semi")


DELETE_NOTICES_CTE = """
notices AS (
  SELECT json_extract_string(decode(value), '$.StatusId') AS id, "timestamp"
  FROM post_messages
  WHERE topic = 'posts_deletes' AND value IS NOT NULL AND TRY(decode(value)) IS NOT NULL
    AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
    AND json_type(decode(value), '$.StatusId') IN ('UBIGINT', 'BIGINT')
)"""

UNAPPLIED_DELETES_SQL = "WITH " + CURRENT_POSTS_CTE + "," + DELETE_NOTICES_CTE + """
SELECT n.id, COUNT(*) AS n_notices, MAX(n."timestamp") AT TIME ZONE 'UTC' AS last_notice_at
FROM notices n WHERE n.id IN (SELECT id FROM current_posts)
GROUP BY n.id
"""


# ------------------------------------------------------------------- lexicon

def lexicon_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each word-list entry occurs in current posts, including entries that never do.

    Pieces are the current texts split at single spaces; the word table is
    broadcast after a size check, and counts are merged per (word, post)
    and then per word, both with map-side partial aggregation.
    """
    inputs = TopicInputs(spark, tables_dir)
    entries = (
        inputs.lexicon.where(F.col("list").isin(lexicon_source.POSITIVE_LIST, lexicon_source.NEGATIVE_LIST))
        .groupBy(F.col("line").alias("word"))
        .agg(F.max((F.col("list") == lexicon_source.POSITIVE_LIST).cast("int")).alias("_pos"))
        .select("word", F.when(F.col("_pos") == 1, 1.0).otherwise(-1.0).alias("polarity"))
    )
    pieces = inputs.current().select("id", F.explode(space_pieces(F.col("text"))).alias("word")).where(
        F.col("word") != ""
    )
    hits = pieces.join(broadcast_if_small(entries.select("word")), "word", "left_semi")
    per_post = hits.groupBy("word", "id").agg(F.count(F.lit(1)).alias("_n"))
    per_word = per_post.groupBy("word").agg(
        F.sum("_n").alias("n_occurrences"), F.count(F.lit(1)).alias("n_posts")
    )
    return entries.join(per_word, "word", "left").select(
        "word",
        "polarity",
        F.coalesce(F.col("n_occurrences"), F.lit(0)).cast("long").alias("n_occurrences"),
        F.coalesce(F.col("n_posts"), F.lit(0)).cast("long").alias("n_posts"),
    )


LEXICON_COVERAGE_SQL = "WITH " + CURRENT_POSTS_CTE + """,
entries AS (
  SELECT line AS word, CASE WHEN bool_or(list = 'positive') THEN 1.0 ELSE -1.0 END AS polarity
  FROM lexicon_lines WHERE list IN ('positive', 'negative') GROUP BY line
),
cur_pieces AS (SELECT id, unnest(string_split(text, ' ')) AS piece FROM current_posts),
hits AS (SELECT piece AS word, COUNT(*) AS n_occurrences, COUNT(DISTINCT id) AS n_posts
         FROM cur_pieces WHERE piece <> '' GROUP BY piece)
SELECT e.word, e.polarity, CAST(COALESCE(h.n_occurrences, 0) AS BIGINT) AS n_occurrences,
       CAST(COALESCE(h.n_posts, 0) AS BIGINT) AS n_posts
FROM entries e LEFT JOIN hits h ON h.word = e.word
"""


# ------------------------------------------------------------------ keywords

def current_keyword_matches(inputs: TopicInputs) -> DataFrame:
    """``id, date, score, keyword`` for current posts matching an active keyword.

    Keywords are matched per delivery, so post text never crosses a
    shuffle.  With a keyword table of proven small size, each delivery
    carries the array of keywords it matches through one aggregation per
    id (a single pass over the topic); otherwise the matches are joined to
    each post's latest delivery on ``(id, seq)``.
    """
    scored = inputs.scored()
    kws = inputs.keywords()
    rows = keywords.small_keyword_table(kws)
    if rows is None:
        matches = keywords.keyword_matches(scored, kws, key="seq", carry=["id", "date", "score"])
        return matches.join(ingest.latest_seq(scored), ["id", "seq"]).select("id", "date", "score", "keyword")
    with_words = scored.select("id", "seq", "day", "score", keyword_words(F.col("text")).alias("_words"))
    with_hits = with_words.select("id", "seq", "day", "score",
                                  keywords.matched_keywords(F.col("_words"), rows).alias("_kws"))
    latest = with_hits.groupBy("id").agg(
        F.max_by("_kws", "seq").alias("_kws"), F.max_by("day", "seq").alias("_day"), F.max_by("score", "seq").alias("score")
    )
    return latest.select(
        "id", F.date_from_unix_date("_day").cast("string").alias("date"), "score", F.explode("_kws").alias("keyword")
    )


def keyword_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (keyword, date): current posts matching the keyword."""
    matches = current_keyword_matches(TopicInputs(spark, tables_dir))
    return matches.groupBy("keyword", "date").agg(F.count(F.lit(1)).alias("n_posts"))


def keyword_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per keyword: matching current posts, negative and positive counts, mean score."""
    matches = current_keyword_matches(TopicInputs(spark, tables_dir))
    return matches.groupBy("keyword").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.sum((F.col("score") <= 0).cast("long")).alias("n_negative"),
        F.sum((F.col("score") > 0).cast("long")).alias("n_positive"),
        F.avg("score").alias("mean_score"),
    )


_KEYWORD_WORDS_CTE = """,
kw AS (
  SELECT DISTINCT lower(regexp_replace(keyword, {space}, '', 'g')) AS keyword
  FROM tracked_keywords WHERE active
),
kw_words AS (
  SELECT keyword, ' ' || array_to_string(regexp_extract_all(keyword, '[\\p{{L}}\\p{{N}}_]+'), ' ') || ' ' AS pat
  FROM kw WHERE len(regexp_extract_all(keyword, '[\\p{{L}}\\p{{N}}_]+')) > 0
)"""

_KEYWORD_MATCH_CTE = _KEYWORD_WORDS_CTE + """,
post_words AS (
  SELECT id, date, score, ' ' || array_to_string(regexp_extract_all(lower(text), '[\\p{{L}}\\p{{N}}_]+'), ' ') || ' ' AS txt
  FROM current_posts
),
matched AS (
  SELECT k.keyword, p.id, p.date, p.score FROM post_words p JOIN kw_words k ON contains(p.txt, k.pat)
)"""


def _keyword_cte() -> str:
    from postpulse.plans.reference_sql import OUTER_SPACE_REGEX

    return _KEYWORD_MATCH_CTE.format(space=OUTER_SPACE_REGEX)


def _keyword_words_cte() -> str:
    from postpulse.plans.reference_sql import OUTER_SPACE_REGEX

    return _KEYWORD_WORDS_CTE.format(space=OUTER_SPACE_REGEX)


KEYWORD_DAILY_VOLUME_SQL = "WITH " + CURRENT_POSTS_CTE + _keyword_cte() + """
SELECT keyword, date, COUNT(*) AS n_posts FROM matched GROUP BY keyword, date
"""

KEYWORD_SENTIMENT_SQL = "WITH " + CURRENT_POSTS_CTE + _keyword_cte() + """
SELECT keyword, COUNT(*) AS n_posts,
       CAST(SUM(CASE WHEN score <= 0 THEN 1 ELSE 0 END) AS BIGINT) AS n_negative,
       CAST(SUM(CASE WHEN score > 0 THEN 1 ELSE 0 END) AS BIGINT) AS n_positive,
       AVG(score) AS mean_score
FROM matched GROUP BY keyword
"""


# ------------------------------------------------------------------- accounts

def account_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per author account: current posts, sentiment split, mean score and distinct texts.

    One account posting many near-identical promotional texts skews every
    volume and sentiment report; this shows each account's weight.  The
    account is taken from the post's latest delivery.  Two aggregations
    with map-side merging: per (account, text), then per account, so a
    very active account is spread over many tasks before it is summed.  Texts
    are told apart by their SHA-256, so none is shuffled.
    """
    scored = TopicInputs(spark, tables_dir).scored().withColumn("digest", text_digest())
    current = ingest.latest_per_id(scored, ["partition", "offset"], ["digest", "score", "author"])
    per_text = current.groupBy(F.col("author").alias("account"), "digest").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum((F.col("score") <= 0).cast("long")).alias("_neg"),
        F.sum(F.col("score")).alias("_sum"),
    )
    return per_text.groupBy("account").agg(
        F.sum("_n").alias("n_posts"),
        F.sum("_neg").alias("n_negative"),
        (F.sum("_n") - F.sum("_neg")).alias("n_positive"),
        (F.sum("_sum") / F.sum("_n")).alias("mean_score"),
        F.count(F.lit(1)).alias("n_distinct_texts"),
    )


ACCOUNT_SENTIMENT_SQL = "WITH " + SCORED_CTE.replace(
    "json_extract_string(value_text, '$.Text') AS text,",
    "json_extract_string(value_text, '$.Text') AS text, json_extract_string(value_text, '$.User.Id') AS author,",
) + """,
latest AS (
  SELECT author, text, score FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY "partition" DESC, "offset" DESC) AS rn FROM scored
  ) WHERE rn = 1
)
SELECT author AS account, COUNT(*) AS n_posts,
       CAST(SUM(CASE WHEN score <= 0 THEN 1 ELSE 0 END) AS BIGINT) AS n_negative,
       CAST(SUM(CASE WHEN score > 0 THEN 1 ELSE 0 END) AS BIGINT) AS n_positive,
       AVG(score) AS mean_score, COUNT(DISTINCT text) AS n_distinct_texts
FROM latest GROUP BY author
"""


# ------------------------------------------------------------- approximations

def approx_daily_distinct_posts(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct post ids per day on the raw topic, without resolving versions.

    HyperLogLog sketches merge partially per task, so the cost is one pass
    and a tiny shuffle; relative standard error ``rsd``.
    """
    accepted = ingest.accepted(ingest.status_messages(TopicInputs(spark, tables_dir).messages))
    return accepted.groupBy("date").agg(F.approx_count_distinct("id", rsd).cast("double").alias("distinct_posts"))


APPROX_DAILY_DISTINCT_POSTS_SQL = "WITH " + SCORED_CTE + """
SELECT date, CAST(COUNT(DISTINCT id) AS DOUBLE) AS distinct_posts FROM accepted GROUP BY date
"""


def approx_score_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate daily median and 90th percentile of current post scores.

    ``percentile_approx`` keeps a mergeable summary per task; its rank error
    is at most 1/accuracy, and it reports values that occur in the data.
    """
    current = topic_current_posts(spark, tables_dir, ("date", "score"))
    q = F.percentile_approx("score", [0.5, 0.9], accuracy)
    return current.groupBy("date").agg(q.alias("_q")).select(
        "date", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def approx_top_terms(spark: SparkSession, tables_dir: str, support: float = 0.002) -> DataFrame:
    """Frequent terms per sentiment class of current posts, with bounded count error.

    See :func:`postpulse.operators.terms.frequent_terms`.
    """
    inputs = TopicInputs(spark, tables_dir)
    current = inputs.current()
    texts = current.select(by_sign(F.col("score")).alias("sentiment"), "text")
    return terms.frequent_terms(texts, inputs.stops(), "sentiment", support=support)


def class_terms(current: DataFrame) -> DataFrame:
    """Terms of current posts with their sign class: ``sentiment, term`` (one row per occurrence)."""
    return current.select(by_sign(F.col("score")).alias("sentiment"), F.explode(raw_terms(F.col("text"))).alias("term"))


def topic_term_counts(inputs: TopicInputs) -> DataFrame:
    """Term counts of the current posts per sign class."""
    texts = inputs.current().select(by_sign(F.col("score")).alias("sentiment"), "text")
    return terms.term_counts(texts, inputs.stops(), "sentiment")
