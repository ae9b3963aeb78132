"""Message validation, dates and scoring on small hand-made rows (all rows are made up for the tests)."""

from pyspark.sql import functions as F

from postpulse.functions.messages import parse_status
from postpulse.operators.scoring import WordSets, score_posts, token_polarity
from postpulse.sources.lexicon import polarity_words, stop_words

MESSAGES = [
    (b'{"Id":1439000000000000001,"Text":"a","CreatedAt":1632614399999,"User":{"Id":1}}', None, "1439000000000000001", "2021-09-25"),
    (b'{"Id":"2","Text":"a","CreatedAt":1632614400000}', None, "2", "2021-09-26"),
    (b'{"Id":"3","Text":"a","CreatedAt":-1}', None, "3", "1969-12-31"),
    (b'{"Id":"7","Text":"a","CreatedAt":"1632614399999"}', "bad_fields", None, None),
    (b'{"id":1,"text":"a","createdat":1}', "bad_fields", None, None),
    (b'{"Id":1,"Text":"a"}', "bad_fields", None, None),
    (b'{"payload":{"Id":1}}', "bad_fields", None, None),
    (b'{"Id":1,"Text":null,"CreatedAt":1}', "bad_fields", None, None),
    (b'{"Id":1,"Text":5,"CreatedAt":1}', "bad_fields", None, None),
    (b'{"Id":true,"Text":"a","CreatedAt":1}', "bad_fields", None, None),
    (b'{"Id":1,"Text":"a","CreatedAt":1.5}', "bad_fields", None, None),
    (b"{bad", "not_json", None, None),
    (b'[{"Id":1,"Text":"a","CreatedAt":1}]', "not_json", None, None),
    (b'{"Id":1,"Text":"a","CreatedAt":1,"U":{"F":1\xff\xfe}}', "not_json", None, None),
    (None, "no_value", None, None),
]


def test_message_reasons_ids_and_dates(spark):
    rows = [(v, "posts_status", 0, i) for i, (v, *_rest) in enumerate(MESSAGES)]
    df = spark.createDataFrame(rows, "value binary, topic string, partition int, offset bigint")
    got = {r["offset"]: r for r in parse_status(df).collect()}
    for i, (_v, reason, id_, date) in enumerate(MESSAGES):
        assert got[i]["reason"] == reason, i
        if reason is None:
            assert (got[i]["id"], got[i]["date"]) == (id_, date)


def test_invalid_bytes_become_replacement_characters(spark):
    df = spark.createDataFrame([(b'{"a":1\xff}', "posts_status", 0, 0)], "value binary, topic string, partition int, offset bigint")
    assert parse_status(df).first()["value_text"] == '{"a":1�}'


def _lexicon(spark):
    lines = [("positive", 1, "good"), ("positive", 2, "great"), ("positive", 3, "mixed"), ("positive", 4, ""),
             ("negative", 1, "bad"), ("negative", 2, "awful"), ("negative", 3, "mixed"),
             ("stop", 1, " The\t")]
    return spark.createDataFrame(lines, "list string, line_no int, line string")


SCORES = [
    ("good great food", 2.0), ("bad awful bad", -3.0), ("good bad", 0.0), ("Good good, #good", 0.0),
    ("good\ngreat", 0.0), ("good  great ", 2.0), ("mixed", 1.0), ("", 0.0), ("  ", 0.0), (None, None),
]


def test_score_rules_inline_and_join_forms_agree(spark):
    words = polarity_words(_lexicon(spark))
    posts = spark.createDataFrame([(str(i), t) for i, (t, _s) in enumerate(SCORES)], "id string, text string")
    inline = {r["id"]: r["score"] for r in posts.withColumn("score", WordSets.load(words).score("text")).collect()}
    joined = {r["id"]: r["score"] for r in score_posts(posts, words, key="id").collect()}
    for i, (_t, want) in enumerate(SCORES):
        assert inline[str(i)] == want
        if want is not None:
            assert joined[str(i)] == want


def test_token_polarity_sums_to_score_and_keeps_empty_pieces(spark):
    words = polarity_words(_lexicon(spark))
    posts = spark.createDataFrame([("a", "good  bad good"), ("b", "")], "id string, text string")
    rows = token_polarity(posts, words).orderBy("id", "pos").collect()
    assert [(r["id"], r["pos"], r["token"], r["polarity"]) for r in rows] == [
        ("a", 0, "good", 1.0), ("a", 1, "", 0.0), ("a", 2, "bad", -1.0), ("a", 3, "good", 1.0), ("b", 0, "", 0.0)]


def test_score_of_joined_texts_is_sum_of_scores(spark):
    words = polarity_words(_lexicon(spark))
    sets = WordSets.load(words)
    texts = ["good bad bad", "great mixed x", "", "awful"]
    df = spark.createDataFrame([(a, b) for a in texts for b in texts], "a string, b string")
    out = df.withColumn("text", F.concat_ws(" ", "a", "b")).select(
        sets.score("a").alias("sa"), sets.score("b").alias("sb"), sets.score("text").alias("joined")
    )
    for r in out.collect():
        assert r["joined"] == r["sa"] + r["sb"]


def test_stop_words_are_trimmed_and_lower_case(spark):
    assert [r["stop"] for r in stop_words(_lexicon(spark)).collect()] == ["the"]


def test_word_sets_from_lines_equal_those_from_the_word_table(spark, tables_root):
    from postpulse.sources.tables import read_table

    lines = read_table(spark, f"{tables_root}/odd", "lexicon_lines")
    assert WordSets.from_lines(lines) == WordSets.load(polarity_words(lines))
    assert WordSets.from_lines(lines, limit=10) is None
