"""Keyed store, cells and CSV on small hand-made rows (all rows are made up for the tests)."""

import glob
import tempfile

from pyspark.sql import functions as F

from postpulse.operators import store as store_ops
from postpulse.operators.keyed_table import KeyedTable
from postpulse.session import new_work_dir
from postpulse.sources import cells, csvfiles

VERSIONS = [
    ("a1", "first", "2021-09-26", 1.0, 0, 0, False), ("a1", "second", "2021-09-26", 2.0, 0, 1, False),
    ("a2", "gone", "2021-09-26", 0.0, 0, 2, False), ("b1", "old", "2021-09-26", 0.0, 0, 3, False),
    ("b1", "new", "2021-09-27", 1.0, 1, 0, False), ("a2", None, None, None, 1, 1, True),
    ("b1", "new", "2021-09-27", 1.0, 1, 0, False),
]
SCHEMA = "id string, text string, date string, score double, batch_id bigint, seq bigint, deleted boolean"


def _versions(spark):
    return spark.createDataFrame(VERSIONS, SCHEMA)


def test_current_rows_latest_version_wins_and_deletes_hide(spark):
    cur = {r["id"]: r["text"] for r in store_ops.current_rows(_versions(spark)).collect()}
    assert cur == {"a1": "second", "b1": "new"}


def test_lookups(spark):
    posts = KeyedTable(spark, new_work_dir(spark, "lookups"), "text STRING, date STRING, score DOUBLE",
                       order="batch_id BIGINT, seq BIGINT")
    posts.write(_versions(spark))
    cur = posts.current()
    assert [r["id"] for r in posts.scan_prefix("a").collect()] == ["a1"]
    keys = spark.createDataFrame([("b1",), ("zz",), ("b1",)], "id string")
    assert [r["id"] for r in posts.get_many(keys).collect()] == ["b1"]
    assert posts.get("a2").count() == 0
    # A filter on another column sees current rows only: the old text never shows through.
    assert cur.where(F.col("text") == "old").count() == 0


def test_version_history_counts_copies_once(spark):
    rows = {r["id"]: r for r in store_ops.version_history(_versions(spark)).collect()}
    assert (rows["b1"]["n_versions"], rows["b1"]["live"]) == (2, True)
    assert (rows["a2"]["n_deletes"], rows["a2"]["live"]) == (1, False)


def test_store_upsert_replay_and_delete(spark):
    log = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/log"
    st = store_ops.KeyedStore(spark, log)
    posts = spark.createDataFrame([("x", "t", "d", 1.0), ("y", "u", "d", 2.0)], "id string, text string, date string, score double")
    batch = st.upsert(posts)
    st.write_batch(store_ops.as_versions(posts, batch))  # the same batch written again
    assert st.versions().count() == 2
    st.delete(spark.createDataFrame([("x",), ("x",), ("nope",)], "id string"))
    assert sorted(r["id"] for r in st.current().collect()) == ["y"]
    st.upsert(posts.where("id = 'x'"))
    assert sorted(r["id"] for r in st.current().collect()) == ["x", "y"]


def test_cells_round_trip_and_decode_rules(spark):
    posts = spark.createDataFrame([("1", "bad awful bad", "2021-09-26", -3.0), ("2", None, "2021-09-27", float("nan"))],
                                  "id string, text string, date string, score double")
    enc = cells.encode(posts)
    got = {(r["row_key"], r["qualifier"]): r["value"] for r in enc.collect()}
    assert got[("1", "score")] == "-3.0" and got[("2", "score")] == "NaN" and ("2", "text") not in got
    dump = enc.select("row_key", "family", "qualifier", F.encode("value", "UTF-8").alias("value"),
                      F.current_timestamp().alias("version_ts"))
    back = {r["id"]: r for r in cells.decode(dump).collect()}
    assert (back["1"]["text"], back["1"]["score"]) == ("bad awful bad", -3.0)
    assert back["2"]["score"] is None  # NaN is not a finite decimal number


def test_cells_decode_id_cell_wins_and_newest_version(spark):
    rows = [("01", "tweet-data", "id", b"1", "2021-01-01 00:00:00"),
            ("01", "tweet-data", "score", b"1.0", "2021-01-01 00:00:00"),
            ("01", "tweet-data", "score", b"+2", "2021-01-02 00:00:00"),
            ("01", "meta", "lang", b"en", "2021-01-01 00:00:00"),
            ("02", "tweet-data", "text", b"no id", "2021-01-01 00:00:00")]
    dump = spark.createDataFrame(rows, "row_key string, family string, qualifier string, value binary, version_ts string") \
        .withColumn("version_ts", F.to_timestamp("version_ts"))
    got = cells.decode(dump).collect()
    assert [(r["row_key"], r["id"], r["score"]) for r in got] == [("01", "1", 2.0)]


def test_csv_round_trip_is_lossless(spark):
    rows = [("1", ' a, "b"\nc ', "2021-09-26", 2.0), ("2", "", None, -3.0), ("3", "x\\", "2021-09-26", 0.0),
            ("4", "a\r\nb", "2021-09-26", 0.0), ("5", None, "d", 1.0), ("6", "\ttab ", "d", 1.0)]
    df = spark.createDataFrame(rows, "id string, text string, date string, score double")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/export"
    csvfiles.write_posts_csv(df, folder)
    csvfiles.write_posts_csv(df, folder)
    back = csvfiles.read_posts_csv(spark, folder).collect()
    assert sorted(map(tuple, back), key=str) == sorted(rows * 2, key=str)


def test_csv_tells_null_from_a_text_like_its_marker(spark):
    df = spark.createDataFrame([("1", " a ", None, 2.0), ("2", "\\N", "", None)], "id string, text string, date string, score double")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/export"
    csvfiles.write_posts_csv(df, folder)
    assert [r[0] for r in spark.read.text(folder).collect()] == ["id,text,date,score", '1," a ",\\N,2.0', '2,\\\\N,"",\\N']
    assert sorted(map(tuple, csvfiles.read_posts_csv(spark, folder).collect())) == sorted(map(tuple, df.collect()))


def test_csv_of_no_posts_is_one_file_with_a_header(spark):
    none = spark.createDataFrame([], "id string, text string, date string, score double")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    csvfiles.write_posts_csv(none, f"{folder}/bounded")
    csvfiles.write_sorted_posts_csv(none, f"{folder}/full")
    for export in ("bounded", "full"):
        assert [r[0] for r in spark.read.text(f"{folder}/{export}").collect()] == ["id,text,date,score"]
        assert csvfiles.read_posts_csv(spark, f"{folder}/{export}").count() == 0


def test_sorted_export_is_cut_into_files_of_a_bounded_size(spark):
    posts = spark.range(1000).selectExpr("CAST(id AS STRING) AS id", "'x' AS text", "'d' AS date", "1.0D AS score")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/export"
    csvfiles.write_sorted_posts_csv(posts, folder, rows_per_file=100)
    assert 5 <= len(glob.glob(f"{folder}/part-*")) <= 10
    assert csvfiles.read_posts_csv(spark, folder).count() == 1000


def test_compaction_keeps_current_rows_and_is_replay_safe(spark):
    plain = store_ops.KeyedStore(spark, new_work_dir(spark, "plain"))
    compacted = KeyedTable(spark, new_work_dir(spark, "compacted"), "text STRING, date STRING, score DOUBLE",
                           order="batch_id BIGINT, seq BIGINT")
    schema = "id string, text string, date string, score double"
    batches = [
        [("x", "one", "d1", 1.0), ("y", "two", "d1", 2.0)],
        [("x", "three", "d2", 3.0)],
        None,  # delete y
        [("z", "four", "d3", 4.0)],
        [("y", "five", "d4", 5.0)],  # revives y
    ]
    for b, rows in enumerate(batches):
        if rows is None:
            versions = store_ops.delete_markers(spark.createDataFrame([("y",)], "id string"), b)
        else:
            versions = store_ops.as_versions(spark.createDataFrame(rows, schema), b)
        plain.write_batch(versions)
        compacted.write(versions)
        if b in (1, 2, 3):
            compacted.compact()
        if b == 3:
            compacted.compact()  # twice, and with a batch that comes again
            compacted.write(versions)
        want = sorted(map(tuple, plain.current().collect()))
        assert sorted(map(tuple, compacted.current().collect())) == want
    compacted.compact()
    assert compacted.rows().count() == 3


def test_bar_rules_on_string_scores(spark):
    from postpulse.plans.warehouse import _label_of_text, _sign_of_text, score_buckets, sentiment_bars

    def bars(scores, rule):
        df = spark.createDataFrame([(str(i), s) for i, s in enumerate(scores)], "tweet_id string, tweet_score string")
        return {r["sentiment"]: (r["n_posts"], r["n_buckets"], round(r["mean_bucket_count"], 4))
                for r in sentiment_bars(score_buckets(df), rule).collect()}

    signed = ["-3.0", "-1.0", "0.0", "0.0", "2.0", "2.0", "2.0", "None", None, "NaN", "2"]
    assert bars(signed, _sign_of_text) == {"negative": (4, 3, 1.3333), "positive": (4, 2, 2.0)}
    # The label rule calls only the text '0' negative, so signed scores are all positive.
    assert bars(signed, _label_of_text) == {"positive": (9, 6, 1.5)}
    labels = ["0", "0", "2", "4", "4", "4", "None", " 0", "0.0"]
    assert bars(labels, _label_of_text) == {"negative": (2, 1, 2.0), "positive": (6, 4, 1.5)}


def test_decoding_encoded_current_posts_gives_them_back(spark, tables_root):
    from postpulse.plans.store import store_current

    posts = store_current(spark, f"{tables_root}/sf0.001")
    dump = cells.encode(posts).select(
        "row_key", "family", "qualifier", F.encode("value", "UTF-8").alias("value"), F.current_timestamp().alias("version_ts")
    )
    back = {r["id"]: (r["text"], r["date"], r["score"]) for r in cells.decode(dump).collect()}
    for r in posts.collect():
        score = None if r["score"] is not None and r["score"] != r["score"] else r["score"]  # NaN reads back as null
        assert back[r["id"]] == (r["text"], r["date"], score)
