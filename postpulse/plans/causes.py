"""Why sentiment moves, what people complain about, and whom the conversation turns to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators import ingest
from postpulse.operators.scoring import token_polarity
from postpulse.operators.terms import StopList
from postpulse.operators.themes import assign_themes, describe_themes, shared_terms
from postpulse.plans.reference_sql import CURRENT_POSTS_CTE, SCORED_CTE
from postpulse.plans.topic import TopicInputs
from postpulse.session import materialize

DAMPING = 0.85
SETTLED = 1e-10


def _with_week_before(daily: DataFrame, keys: list[str], count: str) -> DataFrame:
    """Per date and key, the count of the date (``now``) and of the seven days before it together (``before``)."""
    day = F.to_date("date")
    shifted = daily.select(*keys, F.explode(F.sequence(day, F.date_add(day, 7))).alias("on"), day.alias("_day"), count)
    return shifted.groupBy(*keys, F.col("on").cast("string").alias("date")).agg(
        F.sum(F.when(F.col("on") == F.col("_day"), F.col(count)).otherwise(0)).alias("now"),
        F.sum(F.when(F.col("on") != F.col("_day"), F.col(count)).otherwise(0)).alias("before"))


def sentiment_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each listed word adds to the change of a day's mean score against the seven days before.

    Words are counted per day first, so the week before is a sum over few rows per word.  The
    contributions of a date add up to the change.  Dates without posts, or without any in the week before, are left out.
    """
    inputs = TopicInputs(spark, tables_dir)
    posts = materialize(inputs.current(("text", "date")).where(F.col("date").isNotNull()))
    words = token_polarity(posts.select("id", "text"), inputs.words).where(F.col("polarity") != 0)
    daily = (words.join(posts.select("id", "date"), "id").groupBy("date", F.col("token").alias("word"), "polarity")
             .agg(F.count("*").alias("n")))
    sizes = _with_week_before(posts.groupBy("date").agg(F.count("*").alias("n")), [], "n").where("now > 0 AND before > 0")
    used = _with_week_before(daily, ["word", "polarity"], "n")
    both = used.join(F.broadcast(sizes.select("date", F.col("now").alias("n"), F.col("before").alias("m"))), "date")  # a row per date
    return both.select("date", "word", "polarity", F.col("now").alias("n_now"), F.col("before").alias("n_before"),
                       (F.col("polarity") * (F.col("now") / F.col("n") - F.col("before") / F.col("m"))).alias("contribution"))


SENTIMENT_DRIVERS_SQL = "WITH " + CURRENT_POSTS_CTE + """,
days AS (SELECT CAST(date AS DATE) AS d, COUNT(*) AS n FROM current_posts WHERE date IS NOT NULL GROUP BY 1),
sizes AS (SELECT a.d, a.n, SUM(b.n) AS m FROM days a JOIN days b ON b.d BETWEEN a.d - 7 AND a.d - 1 GROUP BY a.d, a.n),
used AS (SELECT CAST(date AS DATE) AS d, piece AS word, polarity, COUNT(*) AS n
         FROM (SELECT date, unnest(string_split(text, ' ')) AS piece FROM current_posts WHERE date IS NOT NULL) p
         JOIN polarity w ON w.word = p.piece GROUP BY ALL),
both_n AS (SELECT s.d, s.n, s.m, u.word, u.polarity, SUM(CASE WHEN u.d = s.d THEN u.n ELSE 0 END) AS n_now,
                  SUM(CASE WHEN u.d < s.d THEN u.n ELSE 0 END) AS n_before
           FROM sizes s JOIN used u ON u.d BETWEEN s.d - 7 AND s.d GROUP BY ALL)
SELECT CAST(d AS VARCHAR) AS date, word, CAST(polarity AS DOUBLE) AS polarity, CAST(n_now AS BIGINT) AS n_now,
       CAST(n_before AS BIGINT) AS n_before, CAST(polarity AS DOUBLE) * (n_now / n - n_before / m) AS contribution
FROM both_n
"""


def complaint_themes(spark: SparkSession, tables_dir: str, k: int = 20, min_share: float = 0.001, n_terms: int = 10) -> DataFrame:
    """Up to ``k`` themes of the current posts with a score below 0, with typical terms and an example post each.

    Listed words set a post's tone, not its subject, so they are left out like stop words.  Posts that share no
    term with others are counted in a row without a theme.
    """
    inputs = TopicInputs(spark, tables_dir)
    posts = materialize(inputs.current(("text", "score")).where("score < 0"))
    tone = inputs.words.select(F.lower("word").alias("stop"))
    terms = shared_terms(posts, StopList(inputs.stops().frame.select("stop").union(tone).distinct()), min_share)
    return describe_themes(posts, terms, materialize(assign_themes(terms, k)), n_terms)


def influence(links: DataFrame, accounts: DataFrame) -> DataFrame:
    """Share of attention per account: ``account, influence``, adding up to 1.

    ``links`` (``replier, author, n``) pass each account's influence on in proportion to its replies; an account
    without replies passes it on to all.  Rounds go on until no more than ``SETTLED`` moves in
    all.  Each round is a join and an aggregation over the links, whose result is checkpointed.
    """
    n_accounts = accounts.count()
    out = links.groupBy("replier").agg(F.sum("n").alias("out"))
    weights = materialize(links.join(out, "replier").select("replier", "author", (F.col("n") / F.col("out")).alias("weight")))
    ranks = materialize(accounts.join(out.select(F.col("replier").alias("account"), F.lit(True).alias("replies")), "account", "left")
                        .select("account", "replies", F.lit(1.0 / max(n_accounts, 1)).alias("influence")))
    while n_accounts:
        idle = ranks.where("replies IS NULL").agg(F.coalesce(F.sum("influence"), F.lit(0.0))).first()[0]
        got = (weights.join(ranks, F.col("replier") == F.col("account")).groupBy(F.col("author").alias("account"))
               .agg(F.sum(F.col("weight") * F.col("influence")).alias("got")))
        base = (1 - DAMPING + DAMPING * idle) / n_accounts
        new = materialize(ranks.withColumnRenamed("influence", "old").join(got, "account", "left").select(
            "account", "replies", (F.lit(base) + DAMPING * F.coalesce("got", F.lit(0.0))).alias("influence"), "old"))
        ranks = new.drop("old")
        if new.agg(F.sum(F.abs(F.col("influence") - F.col("old")))).first()[0] < SETTLED:
            break
    return ranks.select("account", "influence")


def reply_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts with their posts, the replies they get from others, the mean score of these, and their influence."""
    scored = TopicInputs(spark, tables_dir).scored()
    posts = materialize(ingest.latest_per_id(scored, ["partition", "offset"], ["score", "author", "reply_to"])
                        .where(F.col("author").isNotNull()))
    answered = posts.select(F.col("id").alias("reply_to"), F.col("author").alias("to"))
    replies = (posts.where("reply_to <> '-1'").join(answered, "reply_to").where(F.col("author") != F.col("to"))
               .groupBy(F.col("author").alias("replier"), F.col("to").alias("author"))
               .agg(F.count("*").alias("n"), F.sum("score").alias("score_sum")))
    links = materialize(replies)
    accounts = posts.groupBy(F.col("author").alias("account")).agg(F.count("*").alias("n_posts"))
    heard = links.groupBy(F.col("author").alias("account")).agg(F.sum("n").alias("n_replies"), F.sum("score_sum").alias("score_sum"))
    return accounts.join(heard, "account", "left").join(influence(links, accounts), "account").select(
        "account", "n_posts", F.coalesce("n_replies", F.lit(0)).cast("long").alias("n_replies"),
        (F.col("score_sum") / F.col("n_replies")).alias("mean_reply_score"), "influence")


REPLY_INFLUENCE_SQL = "WITH RECURSIVE " + SCORED_CTE + """,
latest AS (
  SELECT id, score, account, reply_to FROM (
    SELECT s.id, s.score, json_extract_string(c.value_text, '$.User.Id') AS account,
           json_extract_string(c.value_text, '$.InReplyToStatusId') AS reply_to,
           row_number() OVER (PARTITION BY s.id ORDER BY s."partition" DESC, s."offset" DESC) AS rn
    FROM scored s JOIN status_checked c USING ("partition", "offset")
  ) WHERE rn = 1
),
posts AS (SELECT * FROM latest WHERE account IS NOT NULL),
links AS (SELECT a.account AS u, b.account AS v, a.score FROM posts a JOIN posts b ON b.id = a.reply_to WHERE a.account <> b.account),
degrees AS (SELECT u, COUNT(*) AS n FROM links GROUP BY u),
weights AS (SELECT u, v, COUNT(*) / ANY_VALUE(n) AS w FROM links JOIN degrees USING (u) GROUP BY u, v),
accounts AS (SELECT account, COUNT(*) AS n_posts FROM posts GROUP BY account),
total AS (SELECT COUNT(*) AS n FROM accounts),
steps AS (
  SELECT 0 AS k, account, 1.0::DOUBLE / n AS r FROM accounts, total
  UNION ALL
  SELECT k + 1, account, 0.15 / n + 0.85 * (got + idle / n) FROM (
    SELECT s.k, s.account, t.n,
           COALESCE((SELECT SUM(w.w * x.r) FROM weights w JOIN steps x ON x.account = w.u WHERE w.v = s.account), 0) AS got,
           (SELECT COALESCE(SUM(x.r), 0) FROM steps x WHERE x.account NOT IN (SELECT u FROM degrees)) AS idle
    FROM steps s, total t WHERE s.k < 100)
)
SELECT a.account, n_posts, COUNT(l.u) AS n_replies, AVG(l.score) AS mean_reply_score, ANY_VALUE(s.r) AS influence
FROM accounts a LEFT JOIN links l ON l.v = a.account JOIN steps s ON s.account = a.account AND s.k = 100
GROUP BY a.account, n_posts
"""
