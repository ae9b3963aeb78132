"""Terms, folding, collocations, ranking, keywords and heavy hitters (hand-made rows are made up for the tests)."""

import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from postpulse.functions.text import keyword_words, raw_terms
from postpulse.operators import keywords, ranking, sizing, terms
from postpulse.plans.topic import TopicInputs


def test_terms_of_a_text(spark):
    df = spark.createDataFrame([("The chef's café 2021 #tacos",)], "text string")
    assert df.select(raw_terms(F.col("text"))).first()[0] == ["The", "chef", "café", "tacos"]
    stops = spark.createDataFrame([("the",)], "stop string")
    counts = terms.term_counts(df.withColumn("c", F.lit("x")), stops, "c")
    assert sorted(r["term"] for r in counts.collect()) == sorted(["chef", "café", "tacos"])


def test_fold_and_top_terms(spark):
    counts = spark.createDataFrame([("x", "Taco", 1), ("x", "taco", 2), ("x", "tacos", 2), ("x", "glass", 1),
                                    ("x", "fries", 1)], "c string, term string, n long")
    folded = {r["term"]: r["n"] for r in terms.term_fold(counts, "c").collect()}
    assert folded == {"taco": 5, "glass": 1, "fries": 1}
    top = terms.top_terms(terms.term_fold(counts, "c"), "c", k=2).orderBy("rank").collect()
    assert [(r["term"], r["weight"]) for r in top] == [("taco", 1.0), ("fries", 0.2)]


def test_log_likelihood_ratio(spark):
    df = spark.createDataFrame([(10, 10, 10, 100), (10, 10, 1, 100), (100, 5, 5, 100)], "c1 long, c2 long, c12 long, n long")
    got = [r[0] for r in df.select(terms.llr(F.col("c1"), F.col("c2"), F.col("c12"), F.col("n"))).collect()]
    assert math.isclose(got[0], 65.0166, abs_tol=1e-3)
    assert got[1] < 30 and got[2] == 0.0


def test_keyword_matching(spark):
    tracked = spark.createDataFrame([("Food ", True), ("street food", True), ("#foodie", True), ("brunch", False), ("!!", True)],
                                    "keyword string, active boolean").withColumn("added_at", F.current_timestamp())
    kws = keywords.active_keywords(tracked)
    posts = spark.createDataFrame([("1", "#Food!"), ("2", "good food"), ("3", "seafood"), ("4", "foods"),
                                   ("5", "Street  FOOD here"), ("6", "street, food"), ("7", "a foodie"), ("8", "brunch")],
                                  "id string, text string")
    got = sorted((r["id"], r["keyword"]) for r in keywords.keyword_matches(posts, kws).collect())
    assert got == [("1", "food"), ("2", "food"), ("5", "food"), ("5", "street food"), ("6", "food"),
                   ("6", "street food"), ("7", "#foodie")]


def test_bucketed_top_k_equals_plain_window(spark):
    df = spark.range(5000).select(
        (F.col("id") % 3).alias("g"), F.col("id").cast("string").alias("key"), ((F.col("id") * 7919) % 101).alias("v"))
    order = [F.desc("v"), F.asc("key")]
    got = ranking.top_k_per_group(df, ["g"], order, 7, bucket_key=["key"], buckets=16)
    plain = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order))).where("rank <= 7")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, plain.collect()))


def test_frequent_terms_within_error_bound(spark, tables_root):
    inputs = TopicInputs(spark, f"{tables_root}/sf0.01")
    texts = inputs.current().select(F.when(F.col("score") <= 0, "negative").otherwise("positive").alias("c"), "text")
    exact = {(r["c"], r["term"]): r["n"] for r in terms.term_counts(texts, inputs.stops(), "c").collect()}
    totals = {}
    for (c, _t), n in exact.items():
        totals[c] = totals.get(c, 0) + n
    # A sketch this small has to drop terms, so the bound is exercised.
    est = {(r["c"], r["term"]): r["n_est"] for r in terms.frequent_terms(texts, inputs.stops(), "c", support=0.002, tracked=1000).collect()}
    for (c, t), n in exact.items():
        bound = 2.7 * totals[c] / 1000
        if (c, t) in est:
            assert n <= est[(c, t)] <= n + bound
        if n >= 0.002 * totals[c]:
            assert (c, t) in est


def test_common_words_are_joined_apart(spark):
    """A made-up word makes up half of all tokens; with a table too large to broadcast, only other words are shuffled."""
    tokens = spark.range(40_000).selectExpr("id", "if(id % 2 = 0, 'the', concat('w', id)) AS token").unionByName(
        spark.createDataFrame([(-1, None)], "id long, token string"))
    words = spark.range(500).selectExpr("concat('w', id * 3) AS token", "1.0D AS polarity").union(
        spark.createDataFrame([("the", -1.0)], "token string, polarity double"))
    got = sizing.lookup(tokens, words, "token", limit=10)
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "NOT coalesce((token" in plan and "= the" in plan
    assert sorted(map(str, got.collect())) == sorted(map(str, tokens.join(words, "token", "left").collect()))


def test_large_keyword_tables_shuffle_few_grams(spark, monkeypatch):
    table = spark.range(3000).selectExpr("concat('key', id, if(id % 2 = 0, ' word', '')) AS keyword").selectExpr(
        "keyword", "keyword AS key", "size(split(keyword, ' ')) AS n_words")
    posts = spark.range(2000).selectExpr("id", "concat('Key', id * 5, ' word, and key', id, '; other ', id, ' words') AS text")
    want = sorted(map(tuple, keywords.keyword_matches(posts, table).collect()))
    monkeypatch.setattr(keywords, "INLINE_KEYWORD_LIMIT", 10)
    assert sorted(map(tuple, keywords.keyword_matches(posts, table).collect())) == want and len(want) > 1000
    maybe = keywords.known_hashes(table)
    assert table.where(~maybe(F.col("key"))).count() == 0
    assert spark.range(20_000).where(maybe(F.concat(F.lit("no keyword "), "id"))).count() < 100


def test_keyword_filter_extracts_the_words_of_a_text_once(spark):
    posts = spark.createDataFrame([("a", "Taco truck!"), ("b", "truck taco"), ("c", "seafood"), ("d", None)], "id string, text string")
    tracked = spark.createDataFrame([("taco truck", True), ("new taco truck", True), ("food", True)], "keyword string, active boolean")
    rows = keywords.small_keyword_table(keywords.active_keywords(tracked))
    words = posts.withColumn("words", keyword_words(F.col("text")))
    hits = words.where(F.size(keywords.matched_keywords(F.col("words"), rows)) > 0).select("id")
    assert [r.id for r in hits.collect()] == ["a"]
    assert hits._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all") == 1
