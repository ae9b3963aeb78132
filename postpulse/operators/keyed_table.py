"""A keyed table for streams: appended runs, merged level by level, without a shuffle on reads.

Every row carries an order (for messages, their place in the topic), and the row with the
greatest order is a key's current one.  Which rows lie in which file therefore never matters: writing
a micro-batch again, reading a row twice or merging runs in any way gives the same current rows.

* A write adds a run, one file per bucket of keys, sorted by key.  Reads take all runs of a bucket in
  one task, so resolving current rows needs no exchange, and a lookup opens a single bucket and, by the sort
  order and Bloom filters, few row groups in it.
* Runs lie in numbered slots.  When all slots of a level are taken, their runs are merged into one run of the next
  level and the slots are emptied.  A row is thus rewritten once per level, levels grow with the
  logarithm of the number of writes, and so does the number of files.
* Deletes are rows too, without values.  They keep the order up to which they delete, so that no repeated or late
  message brings a key back, and stay in the table for good.

Runs are only emptied after the run that replaces them is complete; a stop in between leaves copies, which
count once.  A read that is under way while its slots are emptied fails and has to be repeated.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUCKETS = 8
SLOTS = 8
# Rows that a task sorts at a time, when it writes or reads a bucket.
ROWS_PER_BUCKET = 500_000
_MARKS = "final BOOLEAN, edit BIGINT, deleted BOOLEAN"
_PLACE = "lane STRING, level INT, slot INT"


def buckets_for(rows: int) -> int:
    """Number of buckets for a table that is expected to hold so many rows."""
    return max(BUCKETS, -(-rows // ROWS_PER_BUCKET))


class KeyedTable:
    """Current rows per key, kept in ``folder``.

    ``key``, ``values`` and ``order`` are column lists like ``id STRING``.
    ``buckets`` is fixed when the table is made; a task reads one bucket, so take
    :func:`buckets_for` the rows that the table will hold.  Processes that write at the same time need a
    ``lane`` each; a lane's runs are merged by its own writer only.
    """

    def __init__(self, spark: SparkSession, folder: str, values: str, key: str = "id STRING", order: str = "seq BIGINT",
                 buckets: int = BUCKETS, lane: str = "stream"):
        self.spark = spark
        self.lane = lane
        self.keys, self.values, self.order = (StructType.fromDDL(c).fieldNames() for c in (key, values, order))
        self.columns = [*self.keys, *self.values, *self.order, "final", "edit", "deleted"]
        self.name = f"default.keyed_{hashlib.sha256(folder.encode()).hexdigest()[:24]}"
        self.schema = StructType.fromDDL(f"{key}, {values}, {order}, {_MARKS}, {_PLACE}")
        self._taken: set[tuple[int, int]] | None = None
        try:
            self.buckets = int(spark.read.text(f"{folder}/buckets").first()[0])
            self._register(folder)
        except AnalysisException:
            self.buckets, self._taken = buckets, set()
            self._register(folder)
            self._empty([(0, 0)])
            spark.createDataFrame([(str(buckets),)], "value string").coalesce(1).write.text(f"{folder}/buckets")

    def _register(self, folder: str) -> None:
        """Make the folder's files known to the session's catalog."""
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema)
        keys = ", ".join(f"`{k}`" for k in self.keys)
        bloom = f"'parquet.bloom.filter.enabled#{self.keys[0]}' = 'true', 'parquet.bloom.filter.adaptive.enabled' = 'true'"
        location = f"{folder}/rows".replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}) USING parquet "
            f"OPTIONS ('partitionOverwriteMode' = 'dynamic', 'parquet.block.size' = '33554432', {bloom}) "
            f"PARTITIONED BY (lane, level, slot) CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {self.buckets} BUCKETS "
            f"LOCATION '{location}'")

    # ------------------------------------------------------------------- reads

    def rows(self) -> DataFrame:
        """Every stored row, with the runs that other processes added."""
        self.spark.catalog.recoverPartitions(self.name)
        self.spark.catalog.refreshTable(self.name)
        # Rows of emptied slots have no edit number.  Written this way, only filters on keys go to the files.
        return self.spark.table(self.name).where(F.coalesce("edit", F.lit(-1)) >= 0)

    def latest(self, rows: DataFrame | None = None) -> DataFrame:
        """The newest row of every key, deletes included."""
        rows = self.rows() if rows is None else rows
        rest = [c for c in self.columns if c not in self.keys]
        newest = F.max_by(F.struct(*rest), F.struct("final", *self.order, "edit", "deleted")).alias("_newest")
        return rows.groupBy(*self.keys).agg(newest).select(*self.keys, *[F.col(f"_newest.{c}").alias(c) for c in rest])

    def current(self) -> DataFrame:
        """Keys and values of all rows that aren't deleted."""
        return self.latest().where(~F.col("deleted")).select(*self.keys, *self.values)

    def get(self, key: str) -> DataFrame:
        """The current row of one key."""
        return self.current().where(F.col(self.keys[0]) == F.lit(key))

    def scan_prefix(self, prefix: str) -> DataFrame:
        """Current rows whose key starts with ``prefix``."""
        return self.current().where(F.col(self.keys[0]).startswith(F.lit(prefix)))

    def get_many(self, keys: DataFrame, listed: int = 1000) -> DataFrame:
        """Current rows of the given keys; repeats and unknown keys do no harm.

        Up to ``listed`` keys are put into the scan's filter; more are joined, which shuffles the keys alone.
        """
        wanted = keys.select(*self.keys).distinct()
        few = wanted.limit(listed + 1).collect() if len(self.keys) == 1 else []
        if few and len(few) <= listed:
            return self.current().where(F.col(self.keys[0]).isin([row[0] for row in few]))
        return self.current().join(wanted, self.keys, "left_semi")

    # ------------------------------------------------------------------ writes

    def is_empty(self) -> bool:
        """Whether this lane has written nothing yet."""
        return not self._slots()

    def write(self, rows: DataFrame, withdrawn: DataFrame | None = None) -> None:
        """Add rows (keys, values, order and perhaps ``deleted``), and remove ``withdrawn`` keys for good."""
        new = self._typed(rows)
        if withdrawn is not None:
            new = new.unionByName(self._markers(withdrawn.select(*self.keys).distinct().withColumn("final", F.lit(True))))
        self._add(new)

    def upsert(self, rows: DataFrame) -> None:
        """Set values of keys from outside the stream; they stand until the stream brings something newer."""
        self._add(rows.select(*self.keys, *self.values).join(self._known(), self.keys, "left")
                  .withColumns({"final": F.lit(False), "edit": F.coalesce("edit", F.lit(0)) + 1, "deleted": F.lit(False)}))

    def delete(self, keys: DataFrame) -> None:
        """Delete keys until something newer is written; unknown keys do no harm."""
        known = self._known().where(~F.col("deleted")).join(keys.select(*self.keys).distinct(), self.keys, "left_semi")
        self._add(self._markers(known.withColumn("edit", F.col("edit") + 1)))

    def _known(self) -> DataFrame:
        return self.latest().select(*self.keys, *self.order, "final", "edit", "deleted").where(~F.col("final")).drop("final")

    def _markers(self, keys: DataFrame) -> DataFrame:
        return self._typed(keys.withColumn("deleted", F.lit(True)))

    def _typed(self, rows: DataFrame) -> DataFrame:
        """All columns of the table in their types; those that are missing are null, marks false or 0."""
        missing = {"final": False, "edit": 0, "deleted": False}
        return rows.select(*[
            (F.col(f"`{c}`") if c in rows.columns else F.lit(missing.get(c))).cast(self.schema[c].dataType).alias(c)
            for c in self.columns])

    def _slots(self) -> set[tuple[int, int]]:
        """Taken slots of this lane, as (level, slot).  After a start they are found by the first row of each."""
        if self._taken is None:
            mine = self.rows().where(F.col("lane") == self.lane)
            places = [dict(part.split("=") for part in row[0].split("/")) for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()]
            found = [mine.where((F.col("level") == int(p["level"])) & (F.col("slot") == int(p["slot"]))).select("level", "slot").limit(1)
                     for p in places if p["lane"] == self.lane]
            self._taken = {(row["level"], row["slot"]) for row in reduce(DataFrame.union, found).collect()} if found else set()
        return self._taken

    def _add(self, rows: DataFrame) -> None:
        self._settle()
        self._put(self._typed(rows).repartition(self.buckets, *self.keys), 0)
        self._settle()

    def _put(self, rows: DataFrame, level: int) -> None:
        slot = min(s for s in range(SLOTS) if (level, s) not in self._slots())
        rows.select(*self.columns, F.lit(self.lane), F.lit(level), F.lit(slot)).write.insertInto(self.name)
        self._slots().add((level, slot))

    def _settle(self) -> None:
        """Merge full levels, the highest first, so that each finds a free slot above it."""
        while full := [n for n in {level for level, _ in self._slots()} if sum(level == n for level, _ in self._slots()) == SLOTS]:
            self._merge({max(full)}, max(full) + 1)

    def _merge(self, levels: set[int], target: int) -> None:
        merged = sorted(place for place in self._slots() if place[0] in levels)
        mine = self.rows().where((F.col("lane") == self.lane) & F.col("level").isin(*levels))
        self._put(self.latest(mine), target)
        self._empty(merged)

    def _empty(self, places: list[tuple[int, int]]) -> None:
        """Replace the runs of slots by a row of nulls."""
        nothing = [None] * len(self.columns)
        (self.spark.createDataFrame([(*nothing, self.lane, *place) for place in places], self.schema).coalesce(1)
         .write.mode("overwrite").insertInto(self.name))
        self._slots().difference_update(places)

    def compact(self) -> None:
        """Merge all runs of this lane into one; no file then holds a value that was replaced or deleted before."""
        if self._slots():
            self._merge({level for level, _ in self._slots()}, max(level for level, _ in self._slots()) + 1)
