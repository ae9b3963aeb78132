"""Readers for the landed tables, each with its declared schema.

Declaring the schema keeps jobs stable when files are added and lets the
Parquet scan prune columns and push filters down; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The status and delete topics as a Kafka source delivers them.
MESSAGES_SCHEMA = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
    "timestamp TIMESTAMP, timestampType INT"
)
# The keyed post store as appended micro-batches (one row per write).
VERSIONS_SCHEMA = (
    "id STRING, text STRING, date STRING, score DOUBLE, batch_id BIGINT, seq BIGINT, deleted BOOLEAN"
)
# Dump of a key-value store: one row per cell version.
CELLS_SCHEMA = "row_key STRING, family STRING, qualifier STRING, value BINARY, version_ts TIMESTAMP"
# Analysis tables as the warehouse hands them over: four strings.
WAREHOUSE_SCHEMA = "tweet_id STRING, tweet_text STRING, tweet_date STRING, tweet_score STRING"
# Word lists, one row per file line.
LEXICON_SCHEMA = "list STRING, line_no INT, line STRING"
# Keywords the producer filters on.
KEYWORDS_SCHEMA = "keyword STRING, active BOOLEAN, added_at TIMESTAMP"
# Current posts, as exported and as held in the keyed table.
POSTS_SCHEMA = "id STRING, text STRING, date STRING, score DOUBLE"

SCHEMAS = {
    "post_messages": MESSAGES_SCHEMA,
    "feed_messages": MESSAGES_SCHEMA,
    "post_versions": VERSIONS_SCHEMA,
    "post_cells": CELLS_SCHEMA,
    "warehouse_posts": WAREHOUSE_SCHEMA,
    "labelled_posts": WAREHOUSE_SCHEMA,
    "lexicon_lines": LEXICON_SCHEMA,
    "tracked_keywords": KEYWORDS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Path of a landed table in a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over all cores when the scan yields fewer splits than cores.

    A small file with one row group is read by one task; parsing JSON,
    scoring and term extraction are CPU-heavy, so such input is
    redistributed round-robin first.  Large inputs already have many
    splits and are left alone (no extra shuffle).
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


# Tables whose rows feed CPU-heavy work (JSON parsing, regular expressions,
# scoring); the small lookup tables (word lists, keywords) are read as they are.
HEAVY_TABLES = {"post_messages", "feed_messages", "post_versions", "post_cells", "warehouse_posts", "labelled_posts"}


def row_count(spark: SparkSession, tables_dir: str, name: str) -> int:
    """Rows of a landed table, from the files' footers."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name)).count()


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table (``<tables_dir>/<name>.parquet``); heavy tables are spread over the cores."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    df = reader.parquet(table_path(tables_dir, name))
    return spread(df) if name in HEAVY_TABLES else df
