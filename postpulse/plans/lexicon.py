"""Jobs over the word lists (``lexicon_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators import expansion
from postpulse.plans.reference_sql import OUTER_SPACE_REGEX
from postpulse.session import apply_job_settings, ensure_checkpoint_dir
from postpulse.sources import lexicon as lexicon_source
from postpulse.sources.tables import read_table


# Posts whose words a task sorts at a time.
POSTS_PER_BUCKET = 100_000


def lexicon_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct polarity line with flags for entries that can never match or conflict."""
    apply_job_settings(spark)
    return lexicon_source.audit(read_table(spark, tables_dir, "lexicon_lines"))


LEXICON_AUDIT_SQL = f"""
SELECT line AS word, bool_or(list = 'positive') AS in_positive, bool_or(list = 'negative') AS in_negative,
       COUNT(*) AS n_lines, CASE WHEN bool_or(list = 'positive') THEN 1.0 ELSE -1.0 END AS polarity,
       regexp_replace(line, {OUTER_SPACE_REGEX}, '', 'g') <> line AS outer_space,
       lower(line) <> line AS not_lower, line = '' AS empty
FROM lexicon_lines WHERE list IN ('positive', 'negative') GROUP BY line
"""


def lexicon_expansion(spark: SparkSession, tables_dir: str, min_posts: int = 1) -> DataFrame:
    """Candidate new list entries: unlisted words whose co-occurrence with listed words gives them a polarity.

    Runs over the current posts of the topic; see
    :func:`postpulse.operators.expansion.expand`.
    """
    from postpulse.plans.topic import TopicInputs

    ensure_checkpoint_dir(spark)
    inputs = TopicInputs(spark, tables_dir)
    return expansion.expand(inputs.current(), inputs.words, min_posts=min_posts,
                            buckets=max(8, inputs.n_messages() // POSTS_PER_BUCKET))


def lexicon_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The polarity word table used for scoring: one row per distinct line, positive winning."""
    apply_job_settings(spark)
    return lexicon_source.polarity_words(read_table(spark, tables_dir, "lexicon_lines"))


LEXICON_LOAD_SQL = """
SELECT line AS word, CASE WHEN bool_or(list = 'positive') THEN 1.0 ELSE -1.0 END AS polarity
FROM lexicon_lines WHERE list IN ('positive', 'negative') AND line <> '' GROUP BY line
"""
