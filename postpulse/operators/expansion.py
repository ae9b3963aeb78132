"""Grow the word lists by propagating polarity from listed to unlisted words.

The graph is bipartite: posts on one side, the words they contain on the
other.  Listed words keep their polarity (+1 / -1).  Each round:

1. a post's value is the mean value of its words that have one;
2. an unlisted word's value is the mean value of the posts that contain
   it (only words seen in at least ``min_posts`` posts take part).

Rounds repeat until no unlisted value moves by more than ``tolerance``.  No pairs of words are ever formed, so a word that
occurs in a third of all posts costs no more than any other.

The graph is stored once, bucketed by post.  A round sends the values of the words to the
posts, averages them there and shuffles partial sums per word, so that what it moves grows with the vocabulary and
not with the posts.  A vocabulary too large to be sent to every task is joined by a shuffle of the graph instead.  The value
table is checkpointed every round to keep the plan short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.text import space_pieces
from postpulse.operators.sizing import BROADCAST_ROW_LIMIT, broadcast_if_small
from postpulse.session import new_work_dir, unique_name

# A candidate word: letters, with inner hyphens or apostrophes.
CANDIDATE_PATTERN = "^\\p{L}+([-'’]\\p{L}+)*$"

# Propagation settles within tens of rounds; far more mean that it never will.
MAX_ROUNDS = 500


def post_words(posts: DataFrame, buckets: int) -> DataFrame:
    """Distinct ``(id, word)``: the space-separated pieces of each post that look like words, as a table bucketed by post."""
    spark = posts.sparkSession
    words = F.filter(F.array_distinct(space_pieces(F.col("text"))), lambda piece: piece.rlike(CANDIDATE_PATTERN))
    by_post = posts.select("id", words.alias("words")).repartition(buckets, "id")
    name = f"default.{unique_name('post_words')}"
    (by_post.select("id", F.explode("words").alias("word")).distinct()
     .write.bucketBy(buckets, "id").sortBy("id").option("path", new_work_dir(spark, "post_words")).saveAsTable(name))
    return spark.table(name)


def _checkpoint(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True) if df.sparkSession.sparkContext.getCheckpointDir() else df


def expand(posts: DataFrame, polarity_words: DataFrame, min_posts: int = 1,
           tolerance: float = 1e-2, min_weight: float = 0.0, buckets: int = 8,
           broadcast_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``word, polarity, weight, n_posts, rounds, converged`` for newly found words.

    ``weight`` is the propagated value in [-1, 1]; ``polarity`` its sign.
    Only unlisted words that got a weight, of at least ``min_weight``
    either way, are returned.  Values still moving after ``MAX_ROUNDS``
    rounds are an error, never a result.  A task reads the posts of one of ``buckets``
    buckets.  Up to ``broadcast_limit`` word values are sent to every task.
    """
    edges = post_words(posts, buckets)
    support = edges.groupBy("word").agg(F.count(F.lit(1)).alias("n_posts"))
    seeds = polarity_words.select("word", F.col("polarity").alias("value"))
    candidates = _checkpoint(
        support.where(F.col("n_posts") >= min_posts)
        .join(seeds.select("word"), "word", "left_anti")
        .select("word", "n_posts")
    )
    values = candidates.select("word", F.lit(0.0).alias("value"))
    rounds, converged = 0, False
    while not converged:
        rounds += 1
        if rounds > MAX_ROUNDS:
            raise RuntimeError(f"word values still move after {MAX_ROUNDS} rounds; try a larger tolerance")
        known = seeds.withColumn("listed", F.lit(True)).unionByName(values.withColumn("listed", F.lit(False)))
        post_value = F.avg("value").over(Window.partitionBy("id")).alias("post_value")
        in_posts = edges.where("id IS NOT NULL").join(broadcast_if_small(known, broadcast_limit), "word").select("word", "listed", post_value)
        new_values = in_posts.where("NOT listed").groupBy("word").agg(F.avg("post_value").alias("value"))
        new_values = candidates.select("word").join(new_values, "word", "left").select(
            "word", F.coalesce(F.col("value"), F.lit(0.0)).alias("value")
        )
        new_values = _checkpoint(new_values)
        moved = new_values.alias("n").join(values.alias("o"), "word").agg(
            F.max(F.abs(F.col("n.value") - F.col("o.value")))
        ).first()[0]
        values = new_values
        converged = moved is None or moved <= tolerance
    return (
        values.join(candidates, "word")
        .where((F.col("value") != 0) & (F.abs(F.col("value")) >= min_weight))
        .select(
            "word",
            F.when(F.col("value") > 0, 1.0).otherwise(-1.0).alias("polarity"),
            F.col("value").alias("weight"),
            "n_posts",
            F.lit(rounds).alias("rounds"),
            F.lit(converged).alias("converged"),
        )
    )
