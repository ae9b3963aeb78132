"""Lexicon scoring of post text.

score = sum over the space-separated pieces of the text of +1 for a
positive word, -1 for a negative word (positive wins when a word is on both
lists) and 0 otherwise.  Matching is exact.  Repeats count.  Null text has
no score; empty or all-space text scores 0.

Two physical forms compute the same value:

* the **inline form** ships the word lists inside the expression (a hash
  set per task), so scoring is a narrow projection: no shuffle, works in
  streams;
* the **join form** explodes pieces and joins them to the word table.  It
  has no limit on lexicon size and also explains each score token by token.

``WordSets.load`` and ``WordSets.from_lines`` only return the inline form for lexicons under a size
bound; beyond it callers use the join form.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.text import space_pieces
from postpulse.operators.sizing import lookup

# Largest lexicon shipped inside expressions (words).
INLINE_WORD_LIMIT = 50_000


def sql_string(value: str) -> str:
    """A Spark SQL string literal holding exactly ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _in_list(words: tuple[str, ...]) -> str:
    return "(" + ", ".join(sql_string(w) for w in words) + ")" if words else "(NULL)"


@dataclass(frozen=True)
class WordSets:
    """Polarity words held in memory: positives, and negatives that are not positive.

    The lookups are built as one SQL expression, so the word lists cross
    from Python to the JVM in a single call; Catalyst turns the long
    ``IN`` lists into hash sets (``InSet``).
    """

    positive: tuple[str, ...]
    negative: tuple[str, ...]

    @staticmethod
    def load(polarity_words: DataFrame, limit: int = INLINE_WORD_LIMIT) -> "WordSets | None":
        """Collect a word table of at most ``limit`` rows; None when it is larger."""
        rows = polarity_words.limit(limit + 1).collect()
        if len(rows) > limit:
            return None
        pos = tuple(sorted(r["word"] for r in rows if r["polarity"] > 0))
        neg = tuple(sorted(r["word"] for r in rows if r["polarity"] < 0))
        return WordSets(pos, neg)

    @staticmethod
    def from_lines(lexicon_lines: DataFrame, limit: int = INLINE_WORD_LIMIT) -> "WordSets | None":
        """Build the sets from raw word-list lines (at most ``limit`` polarity lines), without a shuffle.

        Same rule as :func:`postpulse.sources.lexicon.polarity_words`: exact
        lines, positive wins, the empty line is left out.
        """
        lines = lexicon_lines.where(F.col("list").isin("positive", "negative") & (F.col("line") != ""))
        rows = lines.select("list", "line").limit(limit + 1).collect()
        if len(rows) > limit:
            return None
        positive = {r["line"] for r in rows if r["list"] == "positive"}
        negative = {r["line"] for r in rows if r["list"] == "negative"} - positive
        return WordSets(tuple(sorted(positive)), tuple(sorted(negative)))

    def piece_polarity_sql(self, piece: str) -> str:
        """SQL for the polarity of one piece (a SQL expression or lambda variable)."""
        return (
            f"CASE WHEN {piece} IN {_in_list(self.positive)} THEN 1.0D "
            f"WHEN {piece} IN {_in_list(self.negative)} THEN -1.0D ELSE 0.0D END"
        )

    def score(self, text_column: str) -> Column:
        """Score of the named text column as a double (null for null text)."""
        pieces = f"split(`{text_column}`, ' ', -1)"
        return F.expr(f"aggregate({pieces}, 0.0D, (acc, piece) -> acc + {self.piece_polarity_sql('piece')})")


def token_polarity(posts: DataFrame, polarity_words: DataFrame, key: str = "id") -> DataFrame:
    """One row per (key, pos) piece of text with its polarity.

    ``pos`` counts from 0 and empty pieces are kept, so a text with k spaces
    gives k + 1 rows; null text gives none.  The word table is broadcast
    when its size is within bounds, otherwise the join shuffles on the
    piece, apart from the commonest ones.
    """
    pieces = posts.select(key, F.posexplode(space_pieces(F.col("text"))).alias("pos", "token"))
    words = polarity_words.where(F.col("word") != "").select(F.col("word").alias("token"), "polarity")
    return lookup(pieces, words, "token").select(key, "pos", "token", F.coalesce(F.col("polarity"), F.lit(0.0)).alias("polarity"))


def score_posts(posts: DataFrame, polarity_words: DataFrame, key: str = "id", out: str = "score") -> DataFrame:
    """Add a score column to rows keyed by ``key`` with a ``text`` column.

    Uses the inline form when the lexicon is small, else sums the join
    form per key.  Keys must be unique in ``posts`` for the join form.
    """
    sets = WordSets.load(polarity_words)
    if sets is not None:
        return posts.withColumn(out, sets.score("text"))
    sums = token_polarity(posts.select(key, "text"), polarity_words, key).groupBy(key).agg(
        F.sum("polarity").alias(out)
    )
    return posts.join(sums, key, "left")
