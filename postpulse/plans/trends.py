"""Reports that relate current posts to one another: terms on the rise, and reply threads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.functions.text import raw_terms
from postpulse.operators import ingest
from postpulse.operators.components import connected_components
from postpulse.operators.ranking import top_k_per_group
from postpulse.plans.reference_sql import CURRENT_POSTS_CTE, SCORED_CTE, STOP_CTE, terms_expr
from postpulse.plans.topic import TopicInputs
from postpulse.session import materialize

WEEK = 7


def trending_terms(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Per day, the ``k`` terms whose share of posts rose most against the seven days before.

    A post counts once per lower-cased term.  Terms are ranked by the log-likelihood
    ratio of their post counts in the two periods; days without posts in the week
    before have no rows.  Posts are reduced to one count per day and term before any
    comparison, so the window over a term's history holds one row per day.
    """
    inputs = TopicInputs(spark, tables_dir)
    posts = materialize(inputs.current(("text", "date")).select(
        F.unix_date(F.to_date("date")).alias("day"), "date",
        F.array_distinct(F.transform(raw_terms(F.col("text")), F.lower)).alias("terms")).where("day IS NOT NULL"))
    days = materialize(posts.groupBy("day").agg(F.count(F.lit(1)).alias("n")))
    later = days.select(F.explode(F.sequence(F.col("day") + 1, F.col("day") + WEEK)).alias("day"), "n")
    # One row per day.
    totals = F.broadcast(days.join(later.groupBy("day").agg(F.sum("n").alias("m")), "day"))

    found = inputs.stops().drop(posts.select("day", "date", F.explode("terms").alias("term")), "term")
    counts = found.groupBy("day", "date", "term").agg(F.count(F.lit(1)).alias("n_posts"))
    week_before = Window.partitionBy("term").orderBy("day").rangeBetween(-WEEK, -1)
    a, b, n, m = (F.col(c).cast("double") for c in ("n_posts", "n_before", "n", "m"))
    share = (a + b) / (n + m)
    llr = 2 * (a * F.log(a / (n * share)) + F.when(b > 0, b * F.log(b / (m * share))).otherwise(0.0))
    risen = (counts.withColumn("n_before", F.coalesce(F.sum("n_posts").over(week_before), F.lit(0)))
             .join(totals, "day").where(a * m > b * n).withColumn("llr", llr))
    ranked = top_k_per_group(risen, ["date"], [F.desc("llr"), F.asc("term")], k, bucket_key=["term"])
    return ranked.select("date", F.col("rank").cast("int").alias("rank"), "term", "n_posts", "n_before", "llr")


TRENDING_TERMS_SQL = "WITH " + CURRENT_POSTS_CTE + "," + STOP_CTE + f""",
p AS (SELECT CAST(date AS DATE) AS d, list_distinct(list_transform({terms_expr('text')}, lambda t: lower(t))) AS ts
      FROM current_posts WHERE date IS NOT NULL),
days AS (SELECT d, COUNT(*) AS n FROM p GROUP BY d),
c AS (SELECT d, term, COUNT(*) AS a FROM (SELECT d, unnest(ts) AS term FROM p)
      WHERE term NOT IN (SELECT stop FROM stop_words) GROUP BY d, term),
t AS (SELECT x.d, x.n, SUM(y.n) AS m FROM days x JOIN days y ON y.d BETWEEN x.d - 7 AND x.d - 1 GROUP BY x.d, x.n),
j AS (SELECT c.d, c.term, c.a, COALESCE(SUM(o.a), 0) AS b, t.n, t.m
      FROM c JOIN t USING (d) LEFT JOIN c o ON o.term = c.term AND o.d BETWEEN c.d - 7 AND c.d - 1
      GROUP BY c.d, c.term, c.a, t.n, t.m),
s AS (SELECT *, 2 * (a * ln(a / (n * ((a + b) / (n + m)))) + CASE WHEN b > 0 THEN b * ln(b / (m * ((a + b) / (n + m)))) ELSE 0 END) AS llr
      FROM j WHERE a * m > b * n),
r AS (SELECT *, row_number() OVER (PARTITION BY d ORDER BY round(llr, 9) DESC, term) AS rank FROM s)
SELECT CAST(d AS VARCHAR) AS date, CAST(rank AS INTEGER) AS rank, term, a AS n_posts, CAST(b AS BIGINT) AS n_before, llr
FROM r WHERE rank <= 20
"""


def thread_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and sentiment of each conversation: current posts linked by replies, over any number of steps.

    A thread is named by its smallest id.  Posts that answer nothing known and are
    not answered have no row.
    """
    current = materialize(ingest.latest_per_id(
        TopicInputs(spark, tables_dir).scored(), ["partition", "offset"], ["score", "reply_to"]))
    replies = current.select(F.col("id").alias("a"), F.col("reply_to").alias("b")).where("b <> '-1' AND a <> b")
    links = replies.join(current.select(F.col("id").alias("b")), "b", "left_semi")
    members = connected_components(links).withColumnRenamed("node", "id")
    return current.join(members, "id").groupBy(F.col("root").alias("thread_id")).agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.sum((F.col("score") <= 0).cast("long")).alias("n_negative"),
        F.sum((F.col("score") > 0).cast("long")).alias("n_positive"),
        F.avg("score").alias("mean_score"))


THREAD_SENTIMENT_SQL = "WITH RECURSIVE " + SCORED_CTE + """,
latest AS (
  SELECT id, score, reply_to FROM (
    SELECT s.*, json_extract_string(c.value_text, '$.InReplyToStatusId') AS reply_to,
           row_number() OVER (PARTITION BY s.id ORDER BY s."partition" DESC, s."offset" DESC) AS rn
    FROM scored s JOIN status_checked c USING ("partition", "offset")
  ) WHERE rn = 1
),
links AS (SELECT a.id AS u, b.id AS v FROM latest a JOIN latest b ON b.id = a.reply_to WHERE a.reply_to <> '-1' AND a.id <> b.id),
edges AS (SELECT u, v FROM links UNION SELECT v, u FROM links),
reach AS (SELECT u, v FROM edges UNION SELECT r.u, e.v FROM reach r JOIN edges e ON e.u = r.v),
roots AS (SELECT u AS id, MIN(v) AS root FROM reach GROUP BY u)
SELECT root AS thread_id, COUNT(*) AS n_posts, CAST(SUM(CASE WHEN score <= 0 THEN 1 ELSE 0 END) AS BIGINT) AS n_negative,
       CAST(SUM(CASE WHEN score > 0 THEN 1 ELSE 0 END) AS BIGINT) AS n_positive, AVG(score) AS mean_score
FROM latest JOIN roots USING (id) GROUP BY root
"""
