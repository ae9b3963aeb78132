"""Estimates within their stated bounds, held-out accuracy, and word-cloud / expansion behaviour."""

import duckdb

from conftest import duck
from postpulse.operators import expansion, terms
from postpulse.plans import topic, warehouse


def test_daily_distinct_posts_within_bound(spark, tables_root):
    tables_dir = f"{tables_root}/sf0.01"
    got = {r["date"]: r["distinct_posts"] for r in topic.approx_daily_distinct_posts(spark, tables_dir).collect()}
    exact = duck(tables_dir, "WITH " + topic.SCORED_CTE + " SELECT date, COUNT(DISTINCT id) AS n FROM accepted GROUP BY date")
    assert set(got) == set(exact["date"])
    for date, n in zip(exact["date"], exact["n"]):
        assert abs(got[date] - n) <= (2 if n < 40 else 0.05 * n)


def test_daily_score_quantiles_within_rank_bound(spark, tables_root):
    tables_dir = f"{tables_root}/sf0.01"
    got = {r["date"]: r for r in topic.approx_score_quantiles(spark, tables_dir).collect()}
    scores = duck(tables_dir, "WITH " + topic.CURRENT_POSTS_CTE + " SELECT date, score FROM current_posts")
    for date, group in scores.groupby("date"):
        values = group["score"].to_numpy()
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            v = got[date][col]
            assert (values < v).mean() <= q + 0.01
            assert (values <= v).mean() >= q - 0.01


def test_distinct_terms_within_five_percent(spark, tables_root):
    tables_dir = f"{tables_root}/sf0.01"
    got = {r["sentiment"]: r["distinct_terms"] for r in warehouse.approx_distinct_terms(spark, tables_dir).collect()}
    exact = duck(tables_dir, warehouse.CLASS_TERM_COUNTS_SQL)
    for sentiment, group in exact.groupby("sentiment"):
        assert abs(got[sentiment] - len(group)) <= 0.05 * len(group)


def test_top_terms_estimate_bound(spark, tables_root):
    tables_dir = f"{tables_root}/sf0.01"
    got = {(r["sentiment"], r["term"]): r["n_est"] for r in topic.approx_top_terms(spark, tables_dir).collect()}
    exact = duck(tables_dir, "WITH " + topic.CURRENT_POSTS_CTE + "," + warehouse.STOP_CTE + f""",
        occ AS (SELECT CASE WHEN score <= 0 THEN 'negative' ELSE 'positive' END AS sentiment,
                       unnest({warehouse.terms_expr('text')}) AS term FROM current_posts)
        SELECT sentiment, term, COUNT(*) AS n FROM occ WHERE lower(term) NOT IN (SELECT stop FROM stop_words)
        GROUP BY sentiment, term""")
    totals = exact.groupby("sentiment")["n"].sum().to_dict()
    for sentiment, term, n in exact.itertuples(index=False):
        t = totals[sentiment]
        if n >= 0.005 * t:
            assert (sentiment, term) in got
        if n < 0.001 * t:
            assert (sentiment, term) not in got
        if (sentiment, term) in got:
            assert abs(got[(sentiment, term)] - n) <= 0.001 * t


def test_label_classifier_held_out_accuracy(spark, tables_root):
    tables_dir = f"{tables_root}/sf0.1"
    pred = warehouse.label_classifier(spark, tables_dir).toPandas()
    labels = duckdb.sql(f"""
        SELECT DISTINCT tweet_id AS id, tweet_score AS label FROM read_parquet('{tables_dir}/labelled_posts.parquet')
        WHERE tweet_score IN ('0', '4') AND tweet_text IS NOT NULL
          AND regexp_matches(tweet_date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') AND tweet_date >= '2026-03-25'""").df()
    assert set(pred["id"]) == set(labels["id"])
    joined = pred.merge(labels.drop_duplicates("id"), on="id")
    assert (joined["predicted"] == joined["label"]).mean() >= 0.70


def test_word_cloud_adds_pairs_and_takes_their_counts_off(spark):
    # Made-up counts: "taco" and "truck" always appear together.
    counts = spark.createDataFrame([("x", "taco", 10), ("x", "Tacos", 2), ("x", "truck", 10), ("x", "rain", 4)],
                                   "c string, term string, n long")
    pairs = spark.createDataFrame([("x", "taco truck", 9)], "c string, term string, n long")
    cloud = {r["term"]: (r["n"], r["kind"]) for r in terms.word_cloud(counts, pairs, "c").collect()}
    assert cloud == {"taco truck": (9, "pair"), "taco": (3, "word"), "truck": (1, "word"), "rain": (4, "word")}


def test_expansion_gives_co_occurring_words_the_polarity_of_their_company(spark):
    # Made-up posts: "zing" only appears beside positive words, "blah" only beside negative ones.
    posts = spark.createDataFrame(
        [(str(i), "good zing great") for i in range(6)] + [(str(10 + i), "bad blah awful") for i in range(6)],
        "id string, text string")
    words = spark.createDataFrame([("good", 1.0), ("great", 1.0), ("bad", -1.0), ("awful", -1.0)], "word string, polarity double")
    got = {r["word"]: r["polarity"] for r in expansion.expand(posts, words, min_posts=3).collect()}
    assert got == {"zing": 1.0, "blah": -1.0}


def test_expansion_keeps_posts_where_they_are(spark):
    """Values per post need no shuffle; a vocabulary that isn't sent to every task gives the same words."""
    posts = spark.createDataFrame([("a", "good zing zing"), ("b", "zing blah"), ("c", "bad blah 7"), ("a", "good zing")], "id string, text string")
    words = spark.createDataFrame([("good", 1.0), ("bad", -1.0)], "word string, polarity double")
    by_post = expansion.post_words(posts, buckets=3)
    assert sorted(map(tuple, by_post.collect())) == [
        ("a", "good"), ("a", "zing"), ("b", "blah"), ("b", "zing"), ("c", "bad"), ("c", "blah")]
    assert "Exchange" not in by_post.groupBy("id").count()._jdf.queryExecution().toString()
    sent, joined = (sorted(map(tuple, expansion.expand(posts, words, broadcast_limit=n).collect())) for n in (100, 0))
    assert sent == joined and [row[:2] for row in sent] == [("blah", -1.0), ("zing", 1.0)]
