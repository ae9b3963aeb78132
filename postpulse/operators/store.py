"""The keyed post store: an append-only log of versions, resolved on read.

Each write is a row ``id, text, date, score, batch_id, seq, deleted``.  The
current row of an id is its version with the greatest ``(batch_id, seq)``;
an id whose current version is a delete marker is absent.  Exact copies
(same ``batch_id`` and ``seq``, e.g. from a replayed batch) count once.

Writes never rewrite history: an upsert, a delete or a rescore appends one
new batch.  Each batch is written with dynamic partition overwrite on
``batch_id``, so writing the same batch again (a retry or a replayed
micro-batch) replaces it instead of duplicating it.

Resolution is a single ``groupBy(id)`` with ``max_by``, which merges
partially before the shuffle: an id with very many versions is reduced on
the map side and never gathered into one task.  Filters on ``id`` are
pushed below the aggregation into the Parquet scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.session import ensure_folder
from postpulse.sources.tables import VERSIONS_SCHEMA

POST_COLUMNS = ["id", "text", "date", "score"]
VERSION_COLUMNS = ["id", "text", "date", "score", "batch_id", "seq", "deleted"]
VERSION_ORDER = ["batch_id", "seq"]


def current_rows(versions: DataFrame, order: list[str] | None = None) -> DataFrame:
    """Current posts of a version log: ``id, text, date, score`` (NaN and nulls kept)."""
    order = order or VERSION_ORDER
    best = F.max_by(F.struct("text", "date", "score", "deleted"), F.struct(*order)).alias("_v")
    return (
        versions.groupBy("id")
        .agg(best)
        .where(~F.col("_v.deleted"))
        .select("id", *[F.col(f"_v.{c}").alias(c) for c in POST_COLUMNS[1:]])
    )


def current_versions(versions: DataFrame, order: list[str] | None = None) -> DataFrame:
    """Current version rows with all version columns, delete markers included."""
    order = order or VERSION_ORDER
    rest = [c for c in VERSION_COLUMNS if c != "id"]
    best = F.max_by(F.struct(*rest), F.struct(*order)).alias("_v")
    return versions.groupBy("id").agg(best).select("id", *[F.col(f"_v.{c}").alias(c) for c in rest])


def version_history(versions: DataFrame) -> DataFrame:
    """Per id: how often it was written and deleted, and whether it is live.

    Copies are removed by a first aggregation on ``(id, batch_id, seq)``,
    which also spreads an id with many versions over many tasks; the second
    aggregation on ``id`` merges partially before its shuffle.
    """
    distinct_versions = versions.groupBy("id", "batch_id", "seq").agg(F.max("deleted").alias("deleted"))
    return distinct_versions.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.min("batch_id").alias("first_batch_id"),
        F.max("batch_id").alias("last_batch_id"),
        F.sum(F.col("deleted").cast("long")).alias("n_deletes"),
        (~F.max_by("deleted", F.struct("batch_id", "seq"))).alias("live"),
    )


def change_feed(versions: DataFrame) -> DataFrame:
    """Per batch, the ids whose state it changed: ``batch_id, id, change, text, date, score``.

    ``change`` is ``insert``, ``update`` or ``delete`` (values null then).  Writing equal
    values again or deleting an absent id is no change.  Versions are first reduced to one
    per id and batch, so an id's history is as long as the number of batches at most.
    """
    values = F.struct("text", "date", "score", "deleted")
    states = versions.groupBy("id", "batch_id").agg(F.max_by(values, "seq").alias("now"))
    before = F.lag("now").over(Window.partitionBy("id").orderBy("batch_id"))
    steps = states.withColumn("old", before).withColumn("was_absent", F.coalesce(F.col("old.deleted"), F.lit(True)))
    gone = F.col("now.deleted")
    change = (F.when(gone & F.col("was_absent"), None).when(gone, "delete").when(F.col("was_absent"), "insert")
              .when(~F.col("now").eqNullSafe(F.col("old")), "update"))
    return steps.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "batch_id", "id", "change", *[F.when(~gone, F.col(f"now.{c}")).alias(c) for c in POST_COLUMNS[1:]])


def delete_markers(keys: DataFrame, batch_id: int) -> DataFrame:
    """Delete markers for the distinct ids in ``keys``, as one batch."""
    return keys.select("id").distinct().select(
        "id",
        F.lit(None).cast("string").alias("text"),
        F.lit(None).cast("string").alias("date"),
        F.lit(None).cast("double").alias("score"),
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        F.lit(0).cast("bigint").alias("seq"),
        F.lit(True).alias("deleted"),
    )


def as_versions(posts: DataFrame, batch_id: int, seq: str | None = None) -> DataFrame:
    """Posts (``id, text, date, score`` [+ seq]) as version rows of one batch."""
    return posts.select(
        *POST_COLUMNS,
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        (F.col(seq) if seq else F.lit(0)).cast("bigint").alias("seq"),
        F.lit(False).alias("deleted"),
    )


class KeyedStore:
    """A landed change log with later batches beside it.

    ``base`` are Parquet paths of earlier versions, which stay as they are; ``log_dir`` receives new
    batches, partitioned by ``batch_id``.  Streams write to a
    :class:`~postpulse.operators.keyed_table.KeyedTable` instead, which also merges its files.
    """

    def __init__(self, spark: SparkSession, log_dir: str, base: list[str] | None = None):
        self.spark = spark
        self.log_dir = log_dir
        self.base = list(base or [])
        self._initialised = False

    def _ensure_log(self) -> None:
        if not self._initialised:
            ensure_folder(self.spark, self.log_dir, VERSIONS_SCHEMA, "batch_id")
            self._initialised = True

    def versions(self) -> DataFrame:
        """Every version, landed or written later."""
        self._ensure_log()
        frames = [self.spark.read.schema(VERSIONS_SCHEMA).parquet(p).select(*VERSION_COLUMNS) for p in [*self.base, self.log_dir]]
        return reduce(DataFrame.unionByName, frames)

    def current(self) -> DataFrame:
        """Current rows: ``id, text, date, score``."""
        return current_rows(self.versions())

    def next_batch_id(self) -> int:
        """The batch id after the greatest one written so far."""
        top = self.versions().agg(F.max("batch_id")).first()[0]
        return 0 if top is None else int(top) + 1

    def write_batch(self, rows: DataFrame) -> None:
        """Write version rows; batches already present in ``rows`` are replaced, others kept."""
        self._ensure_log()
        (
            rows.select(*VERSION_COLUMNS)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(self.log_dir)
        )

    def upsert(self, posts: DataFrame, seq: str | None = None) -> int:
        """Append posts as one new batch; returns its batch id."""
        batch_id = self.next_batch_id()
        self.write_batch(as_versions(posts, batch_id, seq))
        return batch_id

    def delete(self, keys: DataFrame) -> int:
        """Append delete markers for ``keys`` as one new batch; returns its batch id."""
        batch_id = self.next_batch_id()
        self.write_batch(delete_markers(keys, batch_id))
        return batch_id
