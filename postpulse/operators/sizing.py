"""Joins with lookup tables of any size.

A table is only broadcast after its row count is proven to be under a
bound.  A larger one is shuffled, apart from its few commonest keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a small lookup table (word lists, keywords, requested keys) that
# may be copied to every task.
BROADCAST_ROW_LIMIT = 1_000_000


def fits(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``limit`` rows (reads at most limit + 1)."""
    return df.limit(limit + 1).count() <= limit


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``F.broadcast(df)`` when its size is proven small, else ``df`` unchanged."""
    return F.broadcast(df) if fits(df, limit) else df


# A key that a sketch finds in more than this share of the rows counts as common; there are at most 1,000 such keys.
COMMON_SHARE = 0.001


def lookup(rows: DataFrame, table: DataFrame, key: str, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Left join of ``rows`` with a lookup table on ``key``, which is unique in ``table``.

    A table of more than ``limit`` rows is shuffled.  Rows with a common key, such as a word that half of
    all texts hold, would then meet in one task; they are joined apart, to a broadcast of just these keys.
    """
    if fits(table, limit):
        return rows.join(F.broadcast(table), key, "left")
    most = int(1 / COMMON_SHARE)
    found = rows.agg(F.count(key).alias("n"), F.expr(f"approx_top_k(`{key}`, {most}, {10 * most})").alias("top")).first()
    common = [item["item"] for item in found["top"] or () if item["count"] > COMMON_SHARE * found["n"]]
    is_common = F.coalesce(F.col(key).isin(common), F.lit(False))
    return (rows.where(is_common).join(F.broadcast(table.where(is_common)), key, "left")
            .unionByName(rows.where(~is_common).join(table.where(~is_common), key, "left")))
