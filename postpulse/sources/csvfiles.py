"""Lossless CSV export and import of posts.

Format: a header ``id,text,date,score``; comma-separated; fields holding a
comma, quote, CR, LF or outer white space are quoted with quotes doubled; null
is ``\\N``; the empty string is ``""``.  A text that is itself ``\\N`` gets one
more backslash (as do ``\\\\N`` and so on), which reading takes off again.

Lines are built as text, because Spark's CSV writer can't quote a field for its
outer white space without quoting nulls too; so the files are named ``.txt``.

Exports append: every run adds files beside the earlier ones and never
overwrites them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.sources.tables import POSTS_SCHEMA

# Rows per file of a large export; at a few hundred bytes each, a few hundred MB.
ROWS_PER_FILE = 1_000_000

HEADER = "id,text,date,score"
READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "multiLine": "true",
    "mode": "FAILFAST",
}

_NEEDS_QUOTES = r'[",\r\n]|\A[\s\p{Z}\p{Cc}]|[\s\p{Z}\p{Cc}]\z|\A\z'
_LOOKS_NULL = r"\A\\+N\z"


def _change_text(posts: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    """``posts`` with ``change`` made to texts that look like the null marker."""
    return posts.withColumns({name: F.when(F.col(name).rlike(_LOOKS_NULL), change(F.col(name))).otherwise(F.col(name))
                              for name, kind in posts.dtypes if kind == "string"})


def _field(name: str) -> Column:
    """A column's value as it stands in the file."""
    value = F.col(name).cast("string")
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(value.isNull(), "\\N").when(value.rlike(_NEEDS_QUOTES), quoted).otherwise(value)


def _write_lines(posts: DataFrame, path: str, mode: str, empty: bool) -> None:
    """Write one file per partition with rows, each with the header; one file with only the header if there are none."""
    if empty:
        lines = posts.sparkSession.range(1, numPartitions=1).select(F.lit(HEADER).alias("value"))
    else:
        line = F.concat_ws(",", *[_field(name) for name in HEADER.split(",")])
        # The lower 33 bits of this id count the rows of a partition, which is a file.
        first = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0
        escaped = _change_text(posts.select(HEADER.split(",")), lambda text: F.concat(F.lit("\\"), text))
        lines = escaped.select(F.concat(F.when(first, HEADER + "\n").otherwise(""), line).alias("value"))
    lines.write.mode(mode).text(path)


def write_posts_csv(posts: DataFrame, path: str, mode: str = "append", files: int | None = 1) -> None:
    """Write posts as CSV files into ``path``.

    ``files=1`` writes exactly one file (the rows of a bounded export);
    ``files=None`` keeps the DataFrame's partitioning, one file per
    partition, for exports of any size.
    """
    _write_lines(posts if files is None else posts.coalesce(files), path, mode, posts.isEmpty())


def write_sorted_posts_csv(posts: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write posts into a new folder, ascending by id within and across files of about ``rows_per_file``."""
    rows = posts.count()
    files = max(1, -(-rows // rows_per_file))
    _write_lines(posts.repartitionByRange(files, "id").sortWithinPartitions("id"), path, "errorifexists", rows == 0)


def read_posts_csv(spark: SparkSession, path: str, schema: str = POSTS_SCHEMA) -> DataFrame:
    """Read every CSV file of an export folder with the declared schema."""
    rows = spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
    return _change_text(rows, lambda text: F.substring(text, 2, 1 << 30))
