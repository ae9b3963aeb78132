"""Top-k per group without gathering a group into one task.

A plain ``row_number()`` over ``Window.partitionBy(group)`` sorts each whole
group inside a single task; with few groups (two sentiment classes, thirty
days) that is a few tasks holding all the data.  Here each group is first
split into ``buckets`` hash buckets of its rows, the top k of every bucket
are kept, and only those ``k * buckets`` candidates per group are ranked
again.  The result is exact: a row outside its bucket's top k has k better
rows in the same group.  The order must be total (add a unique tie-breaker).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64


def top_k_per_group(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    k: int,
    bucket_key: list[str],
    buckets: int = DEFAULT_BUCKETS,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k within each ``group`` by ``order`` (a total order).

    ``bucket_key`` names the columns that spread a group over buckets,
    usually the row's own key.
    """
    bucket = F.pmod(F.xxhash64(*bucket_key), F.lit(buckets))
    local = Window.partitionBy(*group, "_bucket").orderBy(*order)
    candidates = (
        df.withColumn("_bucket", bucket)
        .withColumn("_local", F.row_number().over(local))
        .where(F.col("_local") <= k)
        .drop("_bucket", "_local")
    )
    final = Window.partitionBy(*group).orderBy(*order)
    return candidates.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)
