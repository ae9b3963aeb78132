"""The keyed table against a dictionary, its files, and its plans."""

import glob
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from postpulse.operators import keyed_table
from postpulse.operators.keyed_table import KeyedTable
from postpulse.session import new_work_dir

ROW = "id string, text string, seq long"


@pytest.fixture
def folder(spark):
    return new_work_dir(spark, "keyed-test")


def table(spark, folder, **options):
    return KeyedTable(spark, folder, "text STRING", **options)


def contents(posts):
    return {r.id: r.text for r in posts.current().collect()}


def stored_texts(folder):
    return {t for f in glob.glob(f"{folder}/rows/**/*.parquet", recursive=True) for t in pq.read_table(f)["text"].to_pylist()} - {None}


def data_files(folder):
    return glob.glob(f"{folder}/rows/**/*.parquet", recursive=True)


def test_writes_deletes_and_restarts_agree_with_a_dictionary(spark, folder, monkeypatch):
    """Random writes, repeated writes, deletes, edits and withdrawals, with merges, compactions and restarts between."""
    monkeypatch.setattr(keyed_table, "SLOTS", 3)
    rng = random.Random(11)
    posts, want, withdrawn, batches = table(spark, folder, buckets=2), {}, set(), []
    for step in range(26):
        ids = [str(i) for i in rng.sample(range(12), 4)]
        keys = spark.createDataFrame([(i,) for i in [*ids[:2], ids[0], "unknown"]], "id string")
        action = rng.choice(["write", "write", "write", "replay", "delete", "upsert", "withdraw", "compact", "restart"])
        if action == "write" or not batches:
            batches.append([(i, f"{step}-{i}", step) for i in ids])
            posts.write(spark.createDataFrame(batches[-1], ROW))
            want |= {i: text for i, text, _ in batches[-1]}
        elif action == "replay":
            posts.write(spark.createDataFrame(rng.choice(batches), ROW))
        elif action == "delete":
            posts.delete(keys)
            want = {i: t for i, t in want.items() if i not in ids[:2]}
        elif action == "upsert":
            posts.upsert(spark.createDataFrame([(i, f"edit {step}") for i in ids[:2]], "id string, text string"))
            want |= dict.fromkeys(ids[:2], f"edit {step}")
        elif action == "withdraw" and len(withdrawn) < 5:
            posts.write(spark.createDataFrame([], ROW), withdrawn=keys)
            withdrawn |= {*ids[:2], "unknown"}
        elif action == "compact":
            posts.compact()
        elif action == "restart":
            spark.sql(f"DROP TABLE {posts.name}")
            posts = table(spark, folder, buckets=5)
            assert posts.buckets == 2
        want = {i: t for i, t in want.items() if i not in withdrawn}
        assert contents(posts) == want, (step, action)
    posts.compact()
    assert stored_texts(folder) == set(want.values())


def test_late_rows_lose_and_withdrawals_come_first_or_last(spark, folder):
    posts = table(spark, folder)
    posts.write(spark.createDataFrame([("a", "new", 9)], ROW), withdrawn=spark.createDataFrame([("b",)], "id string"))
    posts.write(spark.createDataFrame([("a", "old", 3), ("b", "late", 10)], ROW))
    assert contents(posts) == {"a": "new"}
    other = table(spark, folder, lane="desk")
    other.delete(spark.createDataFrame([("a",)], "id string"))
    posts.write(spark.createDataFrame([("a", "new", 9)], ROW))
    posts.compact()
    assert contents(posts) == {}
    posts.write(spark.createDataFrame([("a", "again", 10)], ROW))
    assert contents(posts) == contents(other) == {"a": "again"}


def test_files_stay_few_and_rows_are_rewritten_once_per_level(spark, folder, monkeypatch):
    monkeypatch.setattr(keyed_table, "SLOTS", 4)
    posts, put, levels = table(spark, folder, buckets=1), KeyedTable._put, []
    monkeypatch.setattr(KeyedTable, "_put", lambda self, rows, level: put(self, rows, level) or levels.append(level))
    for step in range(64):
        posts.write(spark.createDataFrame([(f"{step}-{i}", "text", step) for i in range(5)], ROW))
        assert len(data_files(folder)) <= 4 * 4 * 2  # slots of four levels, each with a run and what emptied it
    assert [levels.count(level) for level in range(4)] == [64, 16, 4, 1]
    assert len(contents(posts)) == 320


def plan(df):
    return df._jdf.queryExecution().toString()


def scanned_rows(df):
    """Rows that the file scan handed on when ``df`` was collected."""
    df.sparkSession.conf.set("spark.sql.adaptive.enabled", "false")  # else the scan hides in a stage of the final plan
    try:
        df.collect()
        scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()
    finally:
        df.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")


def test_reads_need_no_exchange_and_lookups_read_few_rows(spark, folder):
    posts = table(spark, folder)
    for part in range(3):
        rows = spark.range(part * 50_000, part * 50_000 + 50_000).select(
            F.lpad(F.col("id").cast("string"), 9, "0").alias("id"), F.lit("text").alias("text"), F.lit(part).alias("seq"))
        posts.write(rows)
    assert "Exchange" not in plan(posts.current())
    key = "000123456"
    assert [r.id for r in posts.get(key).collect()] == [key]
    assert "SelectedBucketsCount: 1 out of 8" in plan(posts.get(key))
    assert scanned_rows(posts.get(key)) <= 50_000 / 8 * 1.2  # one bucket of one of three runs
    assert scanned_rows(posts.scan_prefix("0001234")) <= 50_000
    wanted = spark.createDataFrame([(key,), (key,), ("no such key",)], "id string")
    assert [r.id for r in posts.get_many(wanted).collect()] == [r.id for r in posts.get_many(wanted, listed=0).collect()] == [key]
