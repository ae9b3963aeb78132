"""Analysis jobs over the warehouse tables (``warehouse_posts``, ``labelled_posts``).

Both tables hand over four string columns: ``tweet_id``, ``tweet_text``,
``tweet_date`` and ``tweet_score``.  Missing values arrive as null or as the
text ``'None'``, and rows may repeat (each repeat counts).

* The **sign rule** (``warehouse_posts``): a score counts only when its
  text is a finite decimal number; zero or below is negative.
* The **label rule** (``labelled_posts``): the text ``'0'`` is negative and
  every other label text is positive.

Only chart-sized results leave Spark: bars, daily counts and the top terms
behind word clouds.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.sentiment import by_label, by_sign, missing_as_null
from postpulse.functions.text import decimal_or_null, raw_terms, space_pieces
from postpulse.operators import terms
from postpulse.operators.scoring import WordSets, score_posts
from postpulse.plans.reference_sql import DECIMAL_REGEX, POLARITY_CTE, STOP_CTE, terms_expr
from postpulse.session import apply_job_settings, materialize, new_work_dir, unique_name
from postpulse.sources import lexicon as lexicon_source
from postpulse.sources.tables import SCHEMAS, read_table, table_path


def register_table(spark: SparkSession, tables_dir: str, name: str, table: str | None = None) -> str:
    """Register a landed table in the catalog as an external table; return its qualified name.

    No data is copied: the catalog entry points at the landed files.
    """
    apply_job_settings(spark)
    table = table or unique_name(f"default.{name}")
    spark.catalog.createTable(table, path=table_path(tables_dir, name), source="parquet",
                              schema=_schema(spark, name))
    return table


def _schema(spark: SparkSession, name: str):
    return spark.createDataFrame([], SCHEMAS[name]).schema


def save_managed(df: DataFrame, table: str) -> DataFrame:
    """Save as a managed table, failing if it exists, and read it back by name."""
    df.write.mode("errorifexists").saveAsTable(table)
    return df.sparkSession.table(table)


def score_buckets(posts: DataFrame) -> DataFrame:
    """``score_text, count``: rows per distinct score text (null group included)."""
    return posts.groupBy(F.col("tweet_score").alias("score_text")).agg(F.count(F.lit(1)).alias("count"))


def sentiment_bars(buckets: DataFrame, classify) -> DataFrame:
    """Roll score buckets up to sentiments: posts, buckets and mean posts per bucket (the bar height)."""
    classed = buckets.withColumn("sentiment", classify(F.col("score_text"))).where(F.col("sentiment").isNotNull())
    return classed.groupBy("sentiment").agg(
        F.sum("count").alias("n_posts"),
        F.count(F.lit(1)).alias("n_buckets"),
        (F.sum("count") / F.count(F.lit(1))).alias("mean_bucket_count"),
    )


def _sign_of_text(score_text):
    return by_sign(decimal_or_null(missing_as_null(score_text)))


def _label_of_text(score_text):
    return by_label(missing_as_null(score_text))


def sign_bars(posts: DataFrame) -> DataFrame:
    """Bar data of a warehouse table under the sign rule."""
    return sentiment_bars(score_buckets(posts), _sign_of_text)


def sign_sentiment_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bar data of the warehouse table: posts per sign class and mean posts per distinct score.

    The table is read through the catalog by its database-qualified name.
    Scores are grouped by their text, so ``'2.0'`` and ``'2'`` are separate
    buckets; null, ``'None'`` and non-numeric buckets are dropped.
    """
    return sign_bars(spark.table(register_table(spark, tables_dir, "warehouse_posts")))


SIGN_SENTIMENT_BARS_SQL = f"""
WITH b AS (SELECT tweet_score AS s, COUNT(*) AS c FROM warehouse_posts GROUP BY tweet_score),
k AS (SELECT CASE WHEN CAST(s AS DOUBLE) <= 0 THEN 'negative' ELSE 'positive' END AS sentiment, c
      FROM b WHERE s IS NOT NULL AND regexp_matches(s, {DECIMAL_REGEX}))
SELECT sentiment, CAST(SUM(c) AS BIGINT) AS n_posts, COUNT(*) AS n_buckets, SUM(c) / COUNT(*) AS mean_bucket_count
FROM k GROUP BY sentiment
"""


def label_sentiment_bars(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Bar data of the labelled table: posts per label class and mean posts per distinct label.

    The loaded table is first saved as a managed table (failing if it
    exists), as the analysis session does.  Only the exact text ``'0'`` is
    negative.
    """
    apply_job_settings(spark)
    saved = save_managed(read_table(spark, tables_dir, "labelled_posts"), table or unique_name("default.labelled_posts"))
    return sentiment_bars(score_buckets(saved), _label_of_text)


LABEL_SENTIMENT_BARS_SQL = """
WITH b AS (SELECT tweet_score AS s, COUNT(*) AS c FROM labelled_posts GROUP BY tweet_score),
k AS (SELECT CASE WHEN s = '0' THEN 'negative' ELSE 'positive' END AS sentiment, c
      FROM b WHERE s IS NOT NULL AND s <> 'None')
SELECT sentiment, CAST(SUM(c) AS BIGINT) AS n_posts, COUNT(*) AS n_buckets, SUM(c) / COUNT(*) AS mean_bucket_count
FROM k GROUP BY sentiment
"""


def label_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per date text in the labelled table (null and ``'None'`` dates dropped)."""
    apply_job_settings(spark)
    posts = read_table(spark, tables_dir, "labelled_posts")
    date = missing_as_null(F.col("tweet_date"))
    return posts.where(date.isNotNull()).groupBy(F.col("tweet_date").alias("date")).agg(
        F.count(F.lit(1)).alias("n_posts")
    )


LABEL_DAILY_VOLUME_SQL = """
SELECT tweet_date AS date, COUNT(*) AS n_posts FROM labelled_posts
WHERE tweet_date IS NOT NULL AND tweet_date <> 'None' GROUP BY tweet_date
"""


def warehouse_daily_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily negative and positive counts of the warehouse table under the sign rule."""
    apply_job_settings(spark)
    posts = read_table(spark, tables_dir, "warehouse_posts")
    sentiment = _sign_of_text(F.col("tweet_score"))
    kept = posts.where(missing_as_null(F.col("tweet_date")).isNotNull()).withColumn("_s", sentiment)
    return kept.where(F.col("_s").isNotNull()).groupBy(F.col("tweet_date").alias("date")).agg(
        F.sum((F.col("_s") == "negative").cast("long")).alias("n_negative"),
        F.sum((F.col("_s") == "positive").cast("long")).alias("n_positive"),
    )


WAREHOUSE_DAILY_SENTIMENT_SQL = f"""
SELECT tweet_date AS date,
       CAST(SUM(CASE WHEN CAST(tweet_score AS DOUBLE) <= 0 THEN 1 ELSE 0 END) AS BIGINT) AS n_negative,
       CAST(SUM(CASE WHEN CAST(tweet_score AS DOUBLE) > 0 THEN 1 ELSE 0 END) AS BIGINT) AS n_positive
FROM warehouse_posts
WHERE tweet_date IS NOT NULL AND tweet_date <> 'None' AND regexp_matches(tweet_score, {DECIMAL_REGEX})
GROUP BY tweet_date
"""


# --------------------------------------------------------------------- terms

class TermInputs:
    """Texts of one analysis table with their class, and the stop words.

    ``posts`` may stand for the landed table.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, rule: str, posts: DataFrame | None = None):
        apply_job_settings(spark)
        self.spark = spark
        lexicon = read_table(spark, tables_dir, "lexicon_lines")
        self.stops = terms.StopList(lexicon_source.stop_words(lexicon))
        if rule == "sign":
            posts = posts if posts is not None else read_table(spark, tables_dir, "warehouse_posts")
            self.cls = "sentiment"
            cls = _sign_of_text(F.col("tweet_score"))
        else:
            posts = posts if posts is not None else read_table(spark, tables_dir, "labelled_posts")
            self.cls = "label"
            value = decimal_or_null(F.col("tweet_score"))
            cls = F.when(value == 0, F.lit("0")).when(value == 4, F.lit("4"))
        self.texts = posts.select(cls.alias(self.cls), F.col("tweet_text").alias("text")).where(
            F.col(self.cls).isNotNull() & F.col("text").isNotNull()
        )

    def counts(self) -> DataFrame:
        """Term counts per class of this table's texts."""
        return terms.term_counts(self.texts, self.stops, self.cls)


def class_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each term per sign class of the warehouse table: ``sentiment, term, n``."""
    return TermInputs(spark, tables_dir, "sign").counts()


_SIGN_TEXTS_CTE = f"""
cls_texts AS (
  SELECT CASE WHEN CAST(tweet_score AS DOUBLE) <= 0 THEN 'negative' ELSE 'positive' END AS cls, tweet_text AS text
  FROM warehouse_posts
  WHERE regexp_matches(tweet_score, {DECIMAL_REGEX}) AND tweet_text IS NOT NULL
)"""

_LABEL_TEXTS_CTE = f"""
cls_texts AS (
  SELECT CASE WHEN CAST(tweet_score AS DOUBLE) = 0 THEN '0' ELSE '4' END AS cls, tweet_text AS text
  FROM labelled_posts
  WHERE regexp_matches(tweet_score, {DECIMAL_REGEX}) AND CAST(tweet_score AS DOUBLE) IN (0, 4)
    AND tweet_text IS NOT NULL
)"""

_COUNTS_CTE = f""",
occ AS (SELECT cls, unnest({terms_expr('text')}) AS term FROM cls_texts),
counts AS (
  SELECT cls, term, COUNT(*) AS n FROM occ
  WHERE lower(term) NOT IN (SELECT stop FROM stop_words) GROUP BY cls, term
)"""

SIGN_COUNTS_CTE = "WITH " + STOP_CTE + "," + _SIGN_TEXTS_CTE + _COUNTS_CTE
LABEL_COUNTS_CTE = "WITH " + STOP_CTE + "," + _LABEL_TEXTS_CTE + _COUNTS_CTE

CLASS_TERM_COUNTS_SQL = SIGN_COUNTS_CTE + "\nSELECT cls AS sentiment, term, n FROM counts\n"


def label_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each term in texts labelled 0 and labelled 4: ``label, term, n``.

    A label counts when its text reads as the number 0 or 4 (``'0.0'`` too).
    """
    return TermInputs(spark, tables_dir, "label").counts()


LABEL_TERM_COUNTS_SQL = LABEL_COUNTS_CTE + "\nSELECT cls AS label, term, n FROM counts\n"


def class_term_fold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class terms with case variants and plurals merged under their commonest spelling."""
    inputs = TermInputs(spark, tables_dir, "sign")
    return terms.term_fold(materialize(inputs.counts()), inputs.cls)


_FOLD_TAIL = """,
lowered AS (SELECT cls, term, n, lower(term) AS lw FROM counts),
forms AS (SELECT DISTINCT cls, lw AS form FROM lowered),
grouped AS (
  SELECT l.cls, l.term, l.n, COALESCE(f.form, l.lw) AS grp
  FROM lowered l LEFT JOIN forms f
    ON f.cls = l.cls AND l.lw LIKE '%s' AND l.lw NOT LIKE '%ss' AND f.form = substr(l.lw, 1, length(l.lw) - 1)
),
folded AS (
  SELECT cls, term, total AS n FROM (
    SELECT cls, term, SUM(n) OVER (PARTITION BY cls, grp) AS total,
           row_number() OVER (PARTITION BY cls, grp ORDER BY n DESC, term ASC) AS rn
    FROM grouped) WHERE rn = 1
)"""

CLASS_TERM_FOLD_SQL = SIGN_COUNTS_CTE + _FOLD_TAIL + "\nSELECT cls AS sentiment, term, CAST(n AS BIGINT) AS n FROM folded\n"


def class_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjacent word pairs per sign class frequent enough together to show as one term.

    The term counts are read three times (totals, first and second word),
    so they are materialized once.
    """
    inputs = TermInputs(spark, tables_dir, "sign")
    return terms.collocations(inputs.texts, materialize(inputs.counts()), inputs.stops, inputs.cls)


_COLLOCATION_TAIL = f""",
raw AS (SELECT cls, {terms_expr('text')} AS ts FROM cls_texts),
idx AS (SELECT cls, ts, unnest(generate_series(1, len(ts) - 1)) AS i FROM raw),
pc AS (
  SELECT cls, ts[i] AS first, ts[i + 1] AS second, COUNT(*) AS c12 FROM idx
  WHERE lower(ts[i]) NOT IN (SELECT stop FROM stop_words) AND lower(ts[i + 1]) NOT IN (SELECT stop FROM stop_words)
  GROUP BY cls, ts[i], ts[i + 1]
),
tot AS (SELECT cls, SUM(n) AS big_n FROM counts GROUP BY cls),
j AS (
  SELECT pc.cls, pc.first, pc.second, CAST(pc.c12 AS DOUBLE) AS c12, CAST(a.n AS DOUBLE) AS c1,
         CAST(b.n AS DOUBLE) AS c2, CAST(tot.big_n AS DOUBLE) AS big_n
  FROM pc JOIN counts a ON a.cls = pc.cls AND a.term = pc.first
          JOIN counts b ON b.cls = pc.cls AND b.term = pc.second
          JOIN tot ON tot.cls = pc.cls
),
p AS (SELECT *, c2 / big_n AS p, c12 / c1 AS p1, (c2 - c12) / (big_n - c1) AS p2 FROM j),
scored AS (
  SELECT cls, first || ' ' || second AS term, CAST(c12 AS BIGINT) AS n,
    CASE WHEN c1 = big_n OR c2 = big_n THEN 0.0 ELSE -2.0 * (
        (c12 * ln(greatest(p, 1e-10)) + (c1 - c12) * ln(greatest(1 - p, 1e-10)))
      + ((c2 - c12) * ln(greatest(p, 1e-10)) + ((big_n - c1) - (c2 - c12)) * ln(greatest(1 - p, 1e-10)))
      - (c12 * ln(greatest(p1, 1e-10)) + (c1 - c12) * ln(greatest(1 - p1, 1e-10)))
      - ((c2 - c12) * ln(greatest(p2, 1e-10)) + ((big_n - c1) - (c2 - c12)) * ln(greatest(1 - p2, 1e-10)))
    ) END AS llr
  FROM p
)"""

CLASS_COLLOCATIONS_SQL = SIGN_COUNTS_CTE + _COLLOCATION_TAIL + "\nSELECT cls AS sentiment, term, n, llr FROM scored WHERE llr > 30\n"


def sign_top_terms(spark: SparkSession, tables_dir: str, k: int = 200) -> DataFrame:
    """The k most frequent terms per sign class with cloud weights (n over the top n)."""
    inputs = TermInputs(spark, tables_dir, "sign")
    return terms.top_terms(inputs.counts(), inputs.cls, k)


SIGN_TOP_TERMS_SQL = SIGN_COUNTS_CTE + """,
ranked AS (
  SELECT cls, CAST(row_number() OVER (PARTITION BY cls ORDER BY n DESC, term ASC) AS INTEGER) AS rank, term, n,
         n / MAX(n) OVER (PARTITION BY cls) AS weight
  FROM counts
)
SELECT cls AS sentiment, rank, term, n, weight FROM ranked WHERE rank <= 200
"""


def _word_clouds(spark: SparkSession, tables_dir: str, rule: str, k: int) -> DataFrame:
    inputs = TermInputs(spark, tables_dir, rule)
    counts = materialize(inputs.counts())
    pairs = terms.collocations(inputs.texts, counts, inputs.stops, inputs.cls).select(inputs.cls, "term", "n")
    return terms.word_cloud(counts, materialize(pairs), inputs.cls, k)


def sign_word_clouds(spark: SparkSession, tables_dir: str, k: int = 200) -> DataFrame:
    """Word-cloud data of the sign classes: top terms and promoted pairs with weights.

    Terms are folded (case variants, plurals), promoted pairs are added as
    terms and their counts taken off their member words.
    """
    return _word_clouds(spark, tables_dir, "sign", k)


def label_word_clouds(spark: SparkSession, tables_dir: str, k: int = 200) -> DataFrame:
    """Word-cloud data of the texts labelled 0 and 4: top terms and promoted pairs with weights."""
    return _word_clouds(spark, tables_dir, "label", k)


def approx_distinct_terms(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated vocabulary size (distinct case-sensitive terms) per sign class.

    HyperLogLog sketches are built per task and merged, so the vocabulary
    itself is never shuffled.
    """
    inputs = TermInputs(spark, tables_dir, "sign")
    occ = inputs.texts.select(inputs.cls, F.explode(raw_terms(F.col("text"))).alias("term"))
    kept = inputs.stops.drop(occ, "term")
    return kept.groupBy(inputs.cls).agg(F.approx_count_distinct("term", rsd).cast("double").alias("distinct_terms"))


# --------------------------------------------------------------- word lists

def _usable_labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    posts = read_table(spark, tables_dir, "labelled_posts")
    return posts.where(F.col("tweet_score").isin("0", "4") & F.col("tweet_text").isNotNull())


def label_word_log_odds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly each space-separated token leans to label 4 over label 0.

    log_odds = ln((n4+1)/(T4+V)) - ln((n0+1)/(T0+V)), with add-one
    smoothing over the V distinct tokens.  The three totals are one small
    aggregate read back as numbers.
    """
    apply_job_settings(spark)
    rows = _usable_labelled(spark, tables_dir)
    tokens = rows.select("tweet_score", F.explode(space_pieces(F.col("tweet_text"))).alias("token")).where(
        F.col("token") != ""
    )
    counts = materialize(tokens.groupBy("token").agg(
        F.sum((F.col("tweet_score") == "0").cast("long")).alias("n0"),
        F.sum((F.col("tweet_score") == "4").cast("long")).alias("n4"),
    ))
    totals = counts.agg(F.sum("n0"), F.sum("n4"), F.count(F.lit(1))).first()
    t0, t4, v = (int(x or 0) for x in totals)
    return counts.select(
        "token", "n0", "n4",
        (F.log((F.col("n4") + 1) / F.lit(float(t4 + v))) - F.log((F.col("n0") + 1) / F.lit(float(t0 + v)))).alias("log_odds"),
    )


LABEL_WORD_LOG_ODDS_SQL = """
WITH r AS (SELECT tweet_score AS lab, tweet_text FROM labelled_posts WHERE tweet_score IN ('0', '4') AND tweet_text IS NOT NULL),
t AS (SELECT lab, unnest(string_split(tweet_text, ' ')) AS token FROM r),
c AS (SELECT token, CAST(SUM(CASE WHEN lab = '0' THEN 1 ELSE 0 END) AS BIGINT) AS n0,
             CAST(SUM(CASE WHEN lab = '4' THEN 1 ELSE 0 END) AS BIGINT) AS n4
      FROM t WHERE token <> '' GROUP BY token),
tt AS (SELECT SUM(n0) AS t0, SUM(n4) AS t4, COUNT(*) AS v FROM c)
SELECT token, n0, n4, ln((n4 + 1) / (t4 + v)) - ln((n0 + 1) / (t0 + v)) AS log_odds FROM c, tt
"""


def sentiment_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the sign of the lexicon score agrees with the 0/4 label: ``label, predicted, n``.

    Each row is scored in place; word lists too large for memory are applied
    by a join on the distinct texts.
    """
    apply_job_settings(spark)
    rows = _usable_labelled(spark, tables_dir)
    lines = read_table(spark, tables_dir, "lexicon_lines")
    words = lexicon_source.polarity_words(lines)
    texts = rows.select(
        F.when(F.col("tweet_score") == "0", "negative").otherwise("positive").alias("label"),
        F.col("tweet_text").alias("text"),
    )
    sets = WordSets.from_lines(lines)
    if sets is not None:
        scored = texts.withColumn("score", sets.score("text"))
    else:
        distinct = texts.select(F.col("text").alias("_key"), "text").distinct()
        scores = score_posts(distinct, words, key="_key").select(F.col("_key").alias("text"), "score")
        scored = texts.join(scores, "text")
    return scored.groupBy("label", by_sign(F.col("score")).alias("predicted")).agg(F.count(F.lit(1)).alias("n"))


SENTIMENT_AGREEMENT_SQL = "WITH " + POLARITY_CTE + """,
r AS (SELECT row_number() OVER () AS rid, tweet_score, tweet_text FROM labelled_posts
      WHERE tweet_score IN ('0', '4') AND tweet_text IS NOT NULL),
p AS (SELECT rid, unnest(string_split(tweet_text, ' ')) AS piece FROM r),
s AS (SELECT p.rid, SUM(COALESCE(w.polarity, 0.0)) AS score FROM p LEFT JOIN polarity w ON w.word = p.piece GROUP BY p.rid)
SELECT CASE WHEN r.tweet_score = '0' THEN 'negative' ELSE 'positive' END AS label,
       CASE WHEN s.score <= 0 THEN 'negative' ELSE 'positive' END AS predicted, COUNT(*) AS n
FROM r JOIN s USING (rid) GROUP BY 1, 2
"""


# ------------------------------------------------------------------ ad hoc SQL

DEFAULT_VIEW_QUERY = """
SELECT source, `tweets.score` AS score_text, COUNT(*) AS count
FROM {view}
GROUP BY source, `tweets.score`
"""


def sql_view(spark: SparkSession, tables_dir: str, query: str = DEFAULT_VIEW_QUERY) -> DataFrame:
    """Register both analysis tables as one named view and run an analyst's SQL on it.

    The view has the columns ``tweets.id``, ``tweets.text``, ``tweets.date``
    and ``tweets.score`` (names containing a dot, quoted with back-ticks in
    SQL) plus ``source``; ``{view}`` in the query is replaced by its name.
    """
    apply_job_settings(spark)
    frames = []
    for name, source in (("warehouse_posts", "warehouse"), ("labelled_posts", "labelled")):
        df = read_table(spark, tables_dir, name)
        frames.append(
            df.select(
                F.col("tweet_id").alias("tweets.id"),
                F.col("tweet_text").alias("tweets.text"),
                F.col("tweet_date").alias("tweets.date"),
                F.col("tweet_score").alias("tweets.score"),
                F.lit(source).alias("source"),
            )
        )
    view = unique_name("tweets")
    frames[0].unionByName(frames[1]).createOrReplaceTempView(view)
    return spark.sql(query.format(view=view))


SQL_VIEW_SQL = """
SELECT 'warehouse' AS source, tweet_score AS score_text, COUNT(*) AS count FROM warehouse_posts GROUP BY tweet_score
UNION ALL
SELECT 'labelled', tweet_score, COUNT(*) FROM labelled_posts GROUP BY tweet_score
"""


# ------------------------------------------------------------------ classifier

TEST_FROM_DATE = "2026-03-25"


def train_classifier(rows: DataFrame, model_dir: str) -> PipelineModel:
    """Fit naive Bayes on hashed word counts of ``text`` for ``label`` (0.0 or 1.0), save it and load it back.

    Training is one distributed aggregation and needs no vocabulary on the driver.
    """
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern="[\\p{L}\\p{N}_'#@-]+", gaps=False, toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=1 << 18),
        NaiveBayes(featuresCol="features", labelCol="label", smoothing=1.0, modelType="multinomial"),
    ])
    pipeline.fit(rows).write().save(model_dir)
    return PipelineModel.load(model_dir)


def labelled_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows for :func:`train_classifier`: texts labelled 0 and 4."""
    return _usable_labelled(spark, tables_dir).select(
        F.col("tweet_text").alias("text"), F.when(F.col("tweet_score") == "4", 1.0).otherwise(0.0).alias("label"))


def with_positive_share(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with ``positive_share``: the model's probability of label 1.0 for their ``text``."""
    share = F.get(vector_to_array(F.col("probability")), 1)
    return model.transform(rows).select(*rows.columns, share.alias("positive_share"))


def label_classifier(spark: SparkSession, tables_dir: str, model_dir: str | None = None,
                     test_from: str = TEST_FROM_DATE) -> DataFrame:
    """Train a text classifier on the 0/4 labelled posts and predict held-out posts.

    Rows dated ``test_from`` or later (a ``yyyy-MM-dd`` date text) are held
    out; all others train (see :func:`train_classifier`), and the model is saved for later scoring.
    Output: one prediction ('0' or '4') per distinct held-out id, from the
    mean positive probability of that id's rows.
    """
    apply_job_settings(spark)
    rows = _usable_labelled(spark, tables_dir).select(
        F.col("tweet_id").alias("id"),
        F.col("tweet_text").alias("text"),
        F.when(F.col("tweet_score") == "4", 1.0).otherwise(0.0).alias("label"),
        F.coalesce(F.col("tweet_date").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & (F.col("tweet_date") >= test_from),
                   F.lit(False)).alias("_test"),
    )
    model = train_classifier(rows.where(~F.col("_test")), model_dir or new_work_dir(spark, "label_model"))
    scored = with_positive_share(model, rows.where(F.col("_test")).select("id", "text"))
    return scored.groupBy("id").agg(F.avg("positive_share").alias("_p")).select(
        "id", F.when(F.col("_p") >= 0.5, "4").otherwise("0").alias("predicted")
    )


# --------------------------------------------------------- analysis building blocks

def count_by_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per score text of the warehouse table; the missing group (null or ``'None'``) is dropped."""
    apply_job_settings(spark)
    buckets = score_buckets(read_table(spark, tables_dir, "warehouse_posts"))
    return buckets.where(missing_as_null(F.col("score_text")).isNotNull()).select(
        F.col("score_text").alias("score"), "count"
    )


COUNT_BY_SCORE_SQL = """
SELECT tweet_score AS score, COUNT(*) AS count FROM warehouse_posts
WHERE tweet_score IS NOT NULL AND tweet_score <> 'None' GROUP BY tweet_score
"""


def count_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per date text of the warehouse table; the missing group is dropped, empty days have no row."""
    apply_job_settings(spark)
    posts = read_table(spark, tables_dir, "warehouse_posts")
    return posts.where(missing_as_null(F.col("tweet_date")).isNotNull()).groupBy(
        F.col("tweet_date").alias("date")
    ).agg(F.count(F.lit(1)).alias("count"))


COUNT_BY_DATE_SQL = """
SELECT tweet_date AS date, COUNT(*) AS count FROM warehouse_posts
WHERE tweet_date IS NOT NULL AND tweet_date <> 'None' GROUP BY tweet_date
"""


def _texts_by_sign(spark: SparkSession, tables_dir: str, positive: bool) -> DataFrame:
    apply_job_settings(spark)
    posts = read_table(spark, tables_dir, "warehouse_posts")
    score = decimal_or_null(F.col("tweet_score"))
    keep = score > 0 if positive else score <= 0
    return posts.where(keep).select(F.col("tweet_text").alias("text"))


def texts_nonpositive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts of warehouse posts whose score is zero or below (the negative word cloud's input)."""
    return _texts_by_sign(spark, tables_dir, positive=False)


def texts_positive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts of warehouse posts whose score is above zero (the positive word cloud's input)."""
    return _texts_by_sign(spark, tables_dir, positive=True)


TEXTS_NONPOSITIVE_SQL = f"""
SELECT tweet_text AS text FROM warehouse_posts
WHERE regexp_matches(tweet_score, {DECIMAL_REGEX}) AND CAST(tweet_score AS DOUBLE) <= 0
"""

TEXTS_POSITIVE_SQL = f"""
SELECT tweet_text AS text FROM warehouse_posts
WHERE regexp_matches(tweet_score, {DECIMAL_REGEX}) AND CAST(tweet_score AS DOUBLE) > 0
"""


def texts_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts of labelled posts whose label reads as the number 0 or 4, with that label."""
    apply_job_settings(spark)
    posts = read_table(spark, tables_dir, "labelled_posts")
    value = decimal_or_null(F.col("tweet_score"))
    label = F.when(value == 0, F.lit("0")).when(value == 4, F.lit("4"))
    return posts.select(label.alias("label"), F.col("tweet_text").alias("text")).where(F.col("label").isNotNull())


TEXTS_BY_LABEL_SQL = f"""
SELECT CASE WHEN CAST(tweet_score AS DOUBLE) = 0 THEN '0' ELSE '4' END AS label, tweet_text AS text
FROM labelled_posts
WHERE regexp_matches(tweet_score, {DECIMAL_REGEX}) AND CAST(tweet_score AS DOUBLE) IN (0, 4)
"""
