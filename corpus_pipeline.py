"""Turn raw documents into training text: five stages, each written before the next one reads it.

Every stage takes (spark, docs, tables_dir) and returns the documents it keeps with the
columns of ``docs``; the last one adds how the mix was drawn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.decontamination import find_leaks
from postpulse.llm.language import UNKNOWN, language_column, train_language_model
from postpulse.llm.mixing import mix_documents
from postpulse.llm.near_duplicates import near_duplicate_classes
from postpulse.llm.personal_data import mask_personal_data
from postpulse.llm.queries import language_fold, split_items
from postpulse.llm.tables import write_table
from postpulse.sources.tables import read_table

# Text of a known language takes 2 to 4 bits per byte; what takes more is in none of them.
MAX_BITS_PER_BYTE = 6.0


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that have no letter or are in no language that the labelled documents teach."""
    model = train_language_model(language_fold(docs).filter("not held_out"))
    guess = language_column(model)
    return docs.filter((guess["lang"] != UNKNOWN) & (guess["bits_per_byte"] <= MAX_BITS_PER_BYTE))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near copies; documents without an id stay.

    Rows that repeat both id and text are one document.  If different texts share an id, one of them is
    compared with other documents and the others stay.
    """
    classes = near_duplicate_classes(docs).select("doc_id", F.struct("class_id", "text_hash").alias("_class"))
    text_hash = F.xxhash64("text")
    judged = docs.join(classes, "doc_id").filter((F.col("doc_id") == F.col("_class.class_id")) | (text_hash != F.col("_class.text_hash")))
    kept = judged.withColumn("_class", text_hash).dropDuplicates(["doc_id", "_class"]).select(*docs.columns)
    return kept.unionByName(docs.filter("doc_id is null"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark; a document without an id can't be named and stays."""
    leaks = write_table(find_leaks(docs, split_items(read_table(spark, tables_dir, "benchmark"))).select("doc_id"), "leaks")
    return docs.join(leaks, "doc_id", "left_anti")


def mask_private_details(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace addresses, numbers and the like by their kind; the documents stay."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Draw documents so that sources, languages and topics have flatter shares of the tokens."""
    return mix_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_private_details),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
