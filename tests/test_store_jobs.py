"""Laws of the store jobs on the smallest tables."""

import glob
import json
import tempfile

from pyspark.sql import functions as F

from postpulse.operators.store import KeyedStore, current_rows
from postpulse.plans import store
from postpulse.sources.tables import VERSIONS_SCHEMA, table_path


def _rows(df):
    return sorted(map(tuple, df.select("id", "text", "date", "score").collect()), key=str)


def test_snapshot_plus_later_batches_equals_full_history(spark, tables_root):
    tables_dir = f"{tables_root}/sf0.001"
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    snap_dir = f"{folder}/snapshot"
    store.store_compaction(spark, tables_dir, out_dir=snap_dir)
    snapshot = spark.read.schema(VERSIONS_SCHEMA).parquet(snap_dir).drop("day")
    versions = spark.read.schema(VERSIONS_SCHEMA).parquet(table_path(tables_dir, "post_versions"))
    top = versions.agg(F.max("batch_id")).first()[0]
    # Later batches: a rewrite, a delete and a revival.
    ids = [r["id"] for r in current_rows(versions).orderBy("id").limit(2).collect()]
    later = spark.createDataFrame(
        [(ids[0], "rewritten", "2026-04-01", 5.0, top + 1, 0, False), (ids[1], None, None, None, top + 1, 1, True)],
        VERSIONS_SCHEMA)
    assert _rows(current_rows(snapshot.unionByName(later))) == _rows(current_rows(versions.unionByName(later)))
    with open(glob.glob(f"{snap_dir}/_last_included/*.json")[0]) as f:
        last = json.loads(f.read())
    assert last["batch_id"] == top


def test_merge_twice_equals_once(spark, tables_root):
    tables_dir = f"{tables_root}/sf0.001"
    log = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/log"
    once = _rows(store.merge_into_store(spark, tables_dir, log_dir=log))
    twice = _rows(store.merge_into_store(spark, tables_dir, log_dir=log))
    assert once == twice


def test_delete_twice_equals_once_and_unknown_ids_change_nothing(spark, tables_root):
    tables_dir = f"{tables_root}/sf0.001"
    before = store.store_current(spark, tables_dir)
    keys = before.orderBy("id").limit(3).select("id").unionByName(spark.createDataFrame([("nope",)], "id string"))
    log = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/log"
    once = _rows(store.key_delete(spark, tables_dir, keys, log_dir=log))
    twice = _rows(store.key_delete(spark, tables_dir, keys, log_dir=log))
    assert once == twice and len(once) == before.count() - 3


def test_rescore_writes_new_scores_back(spark, tables_root):
    tables_dir = f"{tables_root}/sf0.001"
    log = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/log"
    rescored = store.rescore_store(spark, tables_dir, log_dir=log)
    after = KeyedStore(spark, log, base=[table_path(tables_dir, "post_versions")]).current()
    new = {r["id"]: r["new_score"] for r in rescored.collect()}
    for r in after.collect():
        if new[r["id"]] is not None:
            assert r["score"] == new[r["id"]]


def test_published_messages_parse_back_to_posts(spark, tables_root):
    tables_dir = f"{tables_root}/sf0.001"
    messages = store.json_publish(spark, tables_dir)
    parsed = messages.select("key", F.from_json("value", "id string, text string, date string, score double").alias("p"))
    posts = {r["id"]: r for r in store.store_current(spark, tables_dir).collect()}
    for r in parsed.collect():
        post = posts[r["key"]]
        assert (r["p"]["id"], r["p"]["text"], r["p"]["date"]) == (post["id"], post["text"], post["date"])
        if post["score"] is not None and post["score"] == post["score"]:
            assert r["p"]["score"] == post["score"]
        else:
            assert r["p"]["score"] is None


def test_managed_table_saves_fail_if_the_table_exists(spark, tables_root):
    import pytest
    from pyspark.errors import AnalysisException

    from postpulse.plans import warehouse
    from postpulse.session import unique_name

    tables_dir = f"{tables_root}/sf0.001"
    name = unique_name("default.labelled_posts")
    warehouse.label_sentiment_bars(spark, tables_dir, table=name)
    with pytest.raises(AnalysisException):
        warehouse.label_sentiment_bars(spark, tables_dir, table=name)
    loaded = unique_name("default.loaded")
    store.warehouse_load(spark, tables_dir, table=loaded)
    with pytest.raises(AnalysisException):
        store.warehouse_load(spark, tables_dir, table=loaded)


def test_snapshot_tells_an_empty_date_from_a_missing_one(spark, tmp_path):
    rows = [("1", "a", "", 1.0, 0, 0, False), ("2", "b", None, 1.0, 0, 1, False)]
    spark.createDataFrame(rows, VERSIONS_SCHEMA).write.parquet(f"{tmp_path}/post_versions.parquet")
    assert {r["id"]: r["date"] for r in store.store_compaction(spark, str(tmp_path)).collect()} == {"1": "", "2": None}


def _csv_files(folder):
    return sorted(glob.glob(f"{folder}/part-*"))


def test_full_export_ascends_by_id_within_and_across_files(spark, tables_root):
    import csv

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/full"
    store.full_csv_export(spark, f"{tables_root}/sf0.01", out_dir=folder)
    ids = []
    files = _csv_files(folder)
    assert len(files) >= 1
    for path in files:
        with open(path, newline="", encoding="utf-8") as f:
            rows = list(csv.reader(f))
        assert rows[0] == ["id", "text", "date", "score"]
        ids.extend(r[0] for r in rows[1:])
    assert ids == sorted(ids, key=lambda i: i.encode("utf-8"))
    assert len(ids) == store.store_current(spark, f"{tables_root}/sf0.01").count()


def test_bounded_export_appends_one_file_per_run(spark, tables_root):
    import csv

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/exports"
    first = store.export_store_csv(spark, f"{tables_root}/sf0.001", export_dir=folder)
    assert len(_csv_files(folder)) == 1
    store.export_store_csv(spark, f"{tables_root}/sf0.001", export_dir=folder)
    files = _csv_files(folder)
    assert len(files) == 2
    for path in files:
        with open(path, newline="", encoding="utf-8") as f:
            rows = list(csv.reader(f))
        assert rows[0] == ["id", "text", "date", "score"] and len(rows) - 1 == first.count()


def test_join_form_scoring_gives_the_same_answers(spark, tables_root, monkeypatch):
    from postpulse.operators.scoring import WordSets
    from postpulse.plans import warehouse
    from postpulse.sources.lexicon import polarity_words
    from postpulse.sources.tables import read_table

    tables_dir = f"{tables_root}/sf0.001"
    words = polarity_words(read_table(spark, tables_dir, "lexicon_lines"))
    current = store.store_current(spark, tables_dir)
    inline = sorted(map(tuple, store.rescore(current, WordSets.load(words)).collect()), key=str)
    joined = sorted(map(tuple, store.rescore(current, words).collect()), key=str)
    assert inline == joined
    before = sorted(map(tuple, warehouse.sentiment_agreement(spark, tables_dir).collect()))
    # Word lists that do not fit in memory are applied by a join instead.
    monkeypatch.setattr(WordSets, "load", staticmethod(lambda *args, **kwargs: None))
    monkeypatch.setattr(WordSets, "from_lines", staticmethod(lambda *args, **kwargs: None))
    after = sorted(map(tuple, warehouse.sentiment_agreement(spark, tables_dir).collect()))
    assert before == after
