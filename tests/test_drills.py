"""Repair and replay of rejected messages, and labels of the live topic."""

import json

import pytest
from pyspark.sql import functions as F

from postpulse.operators.keyed_table import KeyedTable
from postpulse.plans import drills
from postpulse.plans.topic import topic_current_posts
from postpulse.sources.tables import MESSAGES_SCHEMA


def test_replay_repairs_fields_and_keeps_the_newest_message(spark, tables_root, tmp_path):
    # Made-up messages, most with faults a misconfigured producer would make.
    values = [
        {"Id": 1, "Text": "old", "CreatedAt": 0},
        {"ID": 1, "text": "new", "createdat": "86400000"},
        {"payload": {"Id": "2", "Text": "wrapped", "CreatedAt": -1}},
        {"id": 3, "Text": "older", "CreatedAt": 5},
        {"Id": 3, "Text": "newer", "CreatedAt": 5},
        {"id": 4, "iD": 4, "Text": "which id?", "CreatedAt": 5},
        {"Id": 5, "Text": None, "CreatedAt": 5},
        [1],
    ]
    rows = [(None, bytearray(json.dumps(v).encode()), "posts_status", 0, i, None, 0) for i, v in enumerate(values)]
    spark.createDataFrame(rows, MESSAGES_SCHEMA).write.parquet(f"{tmp_path}/post_messages.parquet")
    spark.read.parquet(f"{tables_root}/sf0.001/lexicon_lines.parquet").write.parquet(f"{tmp_path}/lexicon_lines.parquet")
    got = {r["id"]: (r["text"], r["date"], r["replayed"]) for r in drills.quarantine_replay(spark, str(tmp_path)).collect()}
    assert got == {"1": ("new", "1970-01-02", True), "2": ("wrapped", "1969-12-31", True), "3": ("newer", "1970-01-01", False)}


def test_every_current_post_has_a_fitting_label(spark, tables_root):
    tables_dir = f"{tables_root}/sf0.1"
    labels = drills.stream_classify_posts(spark, tables_dir).cache()
    assert labels.count() == topic_current_posts(spark, tables_dir, ()).count()
    for clear, label in ((F.col("score") >= 3, "4"), (F.col("score") <= -3, "0")):
        assert labels.where(clear).agg(F.avg((F.col("predicted") == label).cast("int"))).first()[0] >= 0.6


def test_a_changed_post_is_noticed(spark):
    posts = spark.createDataFrame([("1", "a", None, 1.0)], "id string, text string, date string, score double")
    drills.require_same_posts(posts, posts)
    for other in (posts.withColumn("date", F.lit("")), posts.limit(0)):
        with pytest.raises(ValueError, match="differ"):
            drills.require_same_posts(posts, other)


def test_audit_counts_each_kind_of_damage(spark, tables_root, tmp_path):
    tables_dir = f"{tables_root}/sf0.001"
    topic = topic_current_posts(spark, tables_dir)
    ids = [r["id"] for r in topic.where("text <> ''").orderBy("id").select("id").limit(4).collect()]
    damaged = (topic.where(F.col("id") != ids[0])
               .withColumn("text", F.when(F.col("id") == ids[1], "other").otherwise(F.col("text")))
               .withColumn("date", F.when(F.col("id") == ids[2], None).otherwise(F.col("date")))
               .withColumn("score", F.when(F.col("id") == ids[3], 99.0).otherwise(F.col("score")))
               .union(spark.createDataFrame([("new", "text", None, 0.0)], topic.schema)))
    found = drills.post_differences(damaged, topic).collect()
    assert {(r["id"], r["problem"]) for r in found} == {*zip(ids, ("missing", "text", "date", "score")), ("new", "unexpected")}
    table = KeyedTable(spark, str(tmp_path), "text STRING, date STRING, score DOUBLE")
    table.write(damaged.withColumn("seq", F.lit(1).cast("long")))
    rows = drills.keyed_table_audit(spark, tables_dir, str(tmp_path)).collect()
    assert sum(r["n_posts"] for r in rows) == topic.count()
    assert [sum(r[f"n_{p}"] for r in rows) for p in drills.PROBLEMS] == [1] * 5
