"""Jobs over the landed text tables: each reads its whole table and applies one operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.archives import merge_captures, read_captures, write_archives
from postpulse.llm.decontamination import find_leaks
from postpulse.llm.fertility import VOCABULARIES, judge_fertility
from postpulse.llm.language import language_column, train_language_model
from postpulse.llm.licenses import find_licenses
from postpulse.llm.mixing import mix_documents
from postpulse.llm.near_duplicates import near_duplicate_classes
from postpulse.llm.personal_data import KINDS, spans_column
from postpulse.llm.repeats import remove_repeats
from postpulse.llm.url_rules import judge_urls, url_parts
from postpulse.llm.whitening import grid_vector, whiten_vectors
from postpulse.session import materialize, new_work_dir
from postpulse.sources.tables import read_table

# Start of the crawl, in seconds since 1970: 2026-01-01.
FIRST_CAPTURE = 1_767_225_600


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near copies and number of links of every document."""
    return near_duplicate_classes(read_table(spark, tables_dir, "documents")).drop("text_hash")


def split_items(benchmark: DataFrame) -> DataFrame:
    """Question and answer of each test item: its last line is the answer, if it has several."""
    text = F.rtrim(F.coalesce("text", F.lit("")))
    return benchmark.select("item_id", F.regexp_replace(text, r"\n[^\n]*\z", "").alias("question"),
                            F.regexp_extract(text, r"\n([^\n]*)\z", 1).alias("answer"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test items found in the documents, one row per document and item."""
    return find_leaks(read_table(spark, tables_dir, "documents"),
                      split_items(read_table(spark, tables_dir, "benchmark")))


def language_fold(docs: DataFrame) -> DataFrame:
    """Adds ``held_out``: a quarter of the documents, by a hash of their id, that no model learns from."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    return docs.withColumn("held_out", F.coalesce(fold == 2, F.lit(True)))


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, by a model that learnt from three quarters of them."""
    docs = language_fold(read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang"))
    model = train_language_model(docs.filter("not held_out"))
    return (docs.withColumn("guess", language_column(model))
            .select("doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), "guess.score", "guess.bits_per_byte"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts per kind, and all spans as ``kind:start:end``."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", spans_column().alias("found"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return docs.select(
        "doc_id",
        *map(count, KINDS),
        F.sha2(listed(F.filter("found", lambda s: ~s["disguised"])), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"))


def fertility_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, line and token statistics of every document, and whether the quality rules keep it.

    The vocabularies are read from the folder that the environment variable TOKENIZER_DIR names.
    """
    return judge_fertility(read_table(spark, tables_dir, "documents"),
                           [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in VOCABULARIES])


# Which hosts and sections of the web crawl are wanted.
PAGE_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    host, path = url_parts("url")
    pages = read_table(spark, tables_dir, "pages").select("page_id", host.alias("host"), path.alias("path"))
    return (pages.withColumn("found", judge_urls(PAGE_RULES, F.col("host"), F.col("path")))
            .select("page_id", "host", "path", "found.rule", "found.verdict"))


def archived_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, read the archives back and list all captures in order of URL and time.

    The crawl table has no times; pages count as captured one second apart, in the order of their ids.
    """
    pages = read_table(spark, tables_dir, "pages").withColumn(
        "captured_at", F.timestamp_seconds(F.lit(FIRST_CAPTURE) + F.col("page_id")))
    folder = new_work_dir(spark, "archives")
    write_archives(pages, folder)
    return merge_captures(materialize(read_captures(spark, folder))).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents drawn so that sources, languages and topics have flatter token shares, with their probabilities."""
    return mix_documents(read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")).drop("text")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte passages that occur more than once."""
    cut = remove_repeats(read_table(spark, tables_dir, "documents"), length=400, keep_first=False)
    n_removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", n_removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that the documents state or quote, with the place of the best match."""
    return find_licenses(read_table(spark, tables_dir, "documents"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight leading whitened components of every embedding that has only finite entries."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", grid_vector(F.col("embedding")).alias("x"))
    return whiten_vectors(vectors)
