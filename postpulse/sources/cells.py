"""Posts as key-value cells, the layout of a wide-column store.

One post is four text cells under its id as row key, in the family
``tweet-data``: ``id``, ``text``, ``date`` and ``score`` (the double written
with at least one decimal, ``-3.0``).  A dump of such a store has one row
per cell version: ``row_key, family, qualifier, value, version_ts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.messages import utf8_text
from postpulse.functions.text import decimal_or_null, double_text

FAMILY = "tweet-data"
QUALIFIERS = ("id", "text", "date", "score")


def encode(posts: DataFrame, family: str = FAMILY, carry: list[str] | None = None) -> DataFrame:
    """Posts to cells ``row_key, family, qualifier, value``; a null field gives no cell.

    ``carry`` columns (such as a version number) are kept on every cell.
    """
    carry = carry or []
    cells = F.array(
        *[
            F.struct(F.lit(q).alias("qualifier"), (double_text(F.col(q)) if q == "score" else F.col(q)).alias("value"))
            for q in QUALIFIERS
        ]
    )
    return (
        posts.select(F.col("id").alias("row_key"), *carry, F.inline(cells))
        .where(F.col("value").isNotNull())
        .select("row_key", F.lit(family).alias("family"), "qualifier", "value", *carry)
    )


def newest_cells(cells: DataFrame, family: str = FAMILY) -> DataFrame:
    """One row per row key with the newest value of each post qualifier (as text).

    Only ``family`` is read.  A single aggregation on the row key, with one
    ``max_by`` per qualifier, picks the newest version of every cell.
    """
    tweet = cells.where((F.col("family") == family) & F.col("qualifier").isin(*QUALIFIERS))
    text = utf8_text(F.col("value"))

    def newest(q: str):
        hit = F.col("qualifier") == q
        return F.max_by(F.when(hit, text), F.when(hit, F.col("version_ts"))).alias(q)

    return tweet.groupBy("row_key").agg(*[newest(q) for q in QUALIFIERS])


def decode(cells: DataFrame, family: str = FAMILY) -> DataFrame:
    """Typed posts from cells: ``row_key, id, text, date, score``.

    One post per row key that has an ``id`` cell; the id comes from that
    cell even when it differs from the row key.  A score cell that is not a
    finite decimal number gives a null score.
    """
    newest = newest_cells(cells, family)
    return newest.where(F.col("id").isNotNull()).select(
        "row_key", "id", "text", "date", decimal_or_null(F.col("score")).alias("score")
    )
