"""Group short posts into themes by the terms they share."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, CountVectorizer, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.text import raw_terms
from postpulse.operators.ranking import top_k_per_group
from postpulse.operators.terms import StopList, llr
from postpulse.session import materialize


# Links and account names tell where a post points, not what it is about.
_POINTERS = r"https?://\S+|@\w+"


def shared_terms(posts: DataFrame, stops: StopList, min_share: float) -> DataFrame:
    """``id, term``: each post's different terms in lower case, as far as others share them.

    Stop words, links and account names are left out, and so are terms that only one post or less than
    ``min_share`` of all posts have.  With posts of 20 terms, at most 20 / ``min_share`` different terms remain,
    however many posts there are.
    """
    text = F.lower(F.regexp_replace("text", _POINTERS, " "))
    terms = materialize(stops.drop(posts.select("id", F.explode(F.array_distinct(raw_terms(text))).alias("term")), "term"))
    shared = terms.groupBy("term").agg(F.count("*").alias("n")).where(F.col("n") >= max(2.0, min_share * posts.count()))
    return materialize(terms.join(shared.select("term"), "term").select("id", "term"))


def assign_themes(terms: DataFrame, k: int, seed: int = 1) -> DataFrame:
    """``id, theme``: one of at most ``k`` themes for each post in ``terms`` (see :func:`shared_terms`).

    Rare terms weigh more, and only the direction of a post's weights counts, not its length.
    """
    bags = materialize(terms.groupBy("id").agg(F.sort_array(F.collect_list("term")).alias("terms")))
    if bags.isEmpty():
        return bags.select("id", F.lit(0).alias("theme"))
    counts = CountVectorizer(inputCol="terms", outputCol="counts", vocabSize=(1 << 31) - 1).fit(bags).transform(bags)
    weights = IDF(inputCol="counts", outputCol="weights").fit(counts).transform(counts)
    vectors = materialize(Normalizer(inputCol="weights", outputCol="features").transform(weights).select("id", "features"))
    return KMeans(k=k, seed=seed, maxIter=50, predictionCol="theme").fit(vectors).transform(vectors).select("id", "theme")


def describe_themes(posts: DataFrame, terms: DataFrame, themes: DataFrame, n_terms: int) -> DataFrame:
    """Size, mean score, typical terms and an example of each theme, largest first.

    Terms are ranked by how much more often the theme's posts have them than others (log-likelihood
    ratio).  The example is the post with most of these terms; ties go to the smaller id.  Posts without a theme
    form one row whose theme is null.
    """
    grouped = materialize(posts.select("id", "score").join(themes, "id", "left"))
    sizes = grouped.groupBy("theme").agg(F.count("*").alias("n_posts"), F.avg("score").alias("mean_score"))
    known = materialize(terms.join(themes, "id"))
    in_theme = known.groupBy("theme", "term").agg(F.count("*").alias("n_both"))
    overall = in_theme.groupBy("term").agg(F.sum("n_both").alias("n_term"))
    # At most k rows.
    members = F.broadcast(sizes.where("theme IS NOT NULL").select("theme", "n_posts"))
    total = themes.count()
    typical = (in_theme.join(overall, "term").join(members, "theme")
               .where(F.col("n_both") * total > F.col("n_posts") * F.col("n_term"))
               .withColumn("llr", llr(F.col("n_posts"), F.col("n_term"), F.col("n_both"), F.lit(total))))
    top = materialize(top_k_per_group(typical, ["theme"], [F.desc("llr"), F.asc("term")], n_terms, bucket_key=["term"])
                      .select("theme", "term", "rank"))
    hits = known.join(F.broadcast(top), ["theme", "term"]).groupBy("theme", "id").agg(F.count("*").alias("n"))
    examples = hits.groupBy("theme").agg(F.min_by("id", F.struct(-F.col("n"), "id")).alias("id"))
    texts = posts.select("id", "text").join(F.broadcast(examples), "id").select(
        "theme", F.col("id").alias("example_id"), F.col("text").alias("example"))
    lists = top.groupBy("theme").agg(F.sort_array(F.collect_list(F.struct("rank", "term")))["term"].alias("terms"))
    return (sizes.join(lists, "theme", "left").join(texts, "theme", "left")
            .select("theme", "n_posts", "mean_score", "terms", "example_id", "example")
            .orderBy(F.col("theme").isNull(), F.desc("n_posts"), "theme"))
