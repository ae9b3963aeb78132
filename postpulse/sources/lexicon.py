"""Word lists: positive, negative and stop words, one row per file line.

Lines are kept exactly as stored for scoring (no trimming, no case
folding), because the scorer compares raw pieces of text.  Stop words are
trimmed and compared ignoring case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.text import strip_outer_space

POSITIVE_LIST = "positive"
NEGATIVE_LIST = "negative"
STOP_LIST = "stop"


def polarity_words(lexicon_lines: DataFrame) -> DataFrame:
    """One row per distinct polarity line: ``word``, ``polarity``.

    A word on both lists is positive (+1.0).  The empty line is left out:
    an empty piece of text never scores.
    """
    lines = lexicon_lines.where(F.col("list").isin(POSITIVE_LIST, NEGATIVE_LIST) & (F.col("line") != ""))
    return lines.groupBy(F.col("line").alias("word")).agg(
        F.when(F.max((F.col("list") == POSITIVE_LIST).cast("int")) == 1, F.lit(1.0))
        .otherwise(F.lit(-1.0))
        .alias("polarity")
    )


def stop_words(lexicon_lines: DataFrame) -> DataFrame:
    """Distinct stop words, trimmed and lower-cased: column ``stop``."""
    stops = lexicon_lines.where(F.col("list") == STOP_LIST).select(
        F.lower(strip_outer_space(F.col("line"))).alias("stop")
    )
    return stops.where(F.col("stop") != "").distinct()


def audit(lexicon_lines: DataFrame) -> DataFrame:
    """One row per distinct polarity line with flags for entries that misbehave.

    ``in_positive``/``in_negative``: which lists hold it; ``n_lines``: how
    many lines carry it; ``polarity``: +1 when positive (positive wins);
    ``outer_space``: leading or trailing white space, so it can never equal
    a trimmed word; ``not_lower``: it has upper-case letters; ``empty``.
    """
    lines = lexicon_lines.where(F.col("list").isin(POSITIVE_LIST, NEGATIVE_LIST))
    word = F.col("word")
    return (
        lines.groupBy(F.col("line").alias("word"))
        .agg(
            F.max((F.col("list") == POSITIVE_LIST).cast("int")).alias("_pos"),
            F.max((F.col("list") == NEGATIVE_LIST).cast("int")).alias("_neg"),
            F.count(F.lit(1)).alias("n_lines"),
        )
        .select(
            word,
            (F.col("_pos") == 1).alias("in_positive"),
            (F.col("_neg") == 1).alias("in_negative"),
            "n_lines",
            F.when(F.col("_pos") == 1, F.lit(1.0)).otherwise(F.lit(-1.0)).alias("polarity"),
            (strip_outer_space(word) != word).alias("outer_space"),
            (F.lower(word) != word).alias("not_lower"),
            (word == "").alias("empty"),
        )
    )
