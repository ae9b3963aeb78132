"""The pipeline's stages on a small table of made-up documents."""

import random

import corpus_pipeline
from postpulse.session import new_work_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, note string"


def test_stages(spark):
    rng = random.Random(8)
    parts = "the and ing tion er ed ou st".split()

    def prose(n):
        return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(n))

    texts = [prose(80) for _ in range(60)]
    leak = prose(30)
    rows = [*texts, texts[5], f"{prose(40)} {leak} {prose(40)}", None, "", "1234 5678", f"mail a.b@example.org {prose(60)}"]
    docs = spark.createDataFrame([(i, t, "en", "s", 0, "n") for i, t in enumerate(rows)], SCHEMA)
    docs = docs.union(docs.filter("doc_id = 3")).union(spark.createDataFrame([(None, prose(50), None, None, None, None)], SCHEMA))
    folder = new_work_dir(spark, "pipeline-test")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs.write.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    kept = docs.collect()
    ids = sorted(r.doc_id for r in kept if r.doc_id is not None)
    assert ids == [*range(60), 65] and len(kept) == 62
    assert next(r.text for r in kept if r.doc_id == 65).startswith("mail <EMAIL> ")
    assert 0 < corpus_pipeline.run(spark, folder).count() <= 62


def test_different_texts_under_one_id_both_stay(spark):
    texts = ["one two three four five six", "a quite different text under the same id", "one two three four five six"]
    docs = spark.createDataFrame([(7, t, "en", "s", 0, "n") for t in texts] + [(3, texts[1], "en", "s", 0, "n")], SCHEMA)
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs.withColumn("class_id", docs.doc_id), "").collect()
    assert sorted({(r.doc_id, r.text) for r in kept}) >= [(3, texts[1]), (7, texts[0])] and 2 <= len(kept) <= 3
    other = docs.filter("doc_id = 7")
    assert sorted(r.text for r in corpus_pipeline.keep_one_of_near_duplicates(spark, other, "").collect()) == sorted(texts[:2])
