"""Column expressions over post text: pieces, terms, keyword words, numbers.

Three different notions of "word" are in use, each for its own purpose:

* **pieces** (scoring): the text split at every single space, exact and
  case-sensitive.  ``"good,"`` and ``"Good"`` are not ``"good"``.
* **terms** (word clouds): runs of Unicode letters, digits, underscore and
  inner apostrophes, with a final ``'s`` removed and pure numbers dropped.
* **keyword words** (tracking): lower-cased runs of Unicode letters, digits
  and underscore, so ``#Food!`` contains the word ``food``.

Java regular expressions are Unicode-aware with ``\\p{..}`` classes, which
is why ``\\w`` (ASCII-only in Spark) is never used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Term pattern for word clouds: a letter, digit or underscore, then any of
# those or an apostrophe.
TERM_PATTERN = "[\\p{L}\\p{N}_][\\p{L}\\p{N}_']*"
# Keyword words: letters, digits and underscore only.
WORD_PATTERN = "[\\p{L}\\p{N}_]+"
# A term made only of decimal digits is a number, not a word.
NUMBER_PATTERN = "^\\p{Nd}+$"
# Finite decimal number with an optional sign: 2, -3.0, +1, .5, 2.
DECIMAL_PATTERN = "^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$"
# Unicode white space at either end of a string.
OUTER_SPACE_PATTERN = "(?U)^\\s+|\\s+$"


def space_pieces(text: Column) -> Column:
    """The text split at every single space, keeping empty pieces.

    A text with k spaces has k + 1 pieces; null text gives null.
    """
    return F.split(text, " ", -1)


def strip_outer_space(s: Column) -> Column:
    """Remove Unicode white space (spaces, tabs, no-break spaces...) at both ends."""
    return F.regexp_replace(s, OUTER_SPACE_PATTERN, "")


def raw_terms(text: Column) -> Column:
    """Terms of a text in order, before stop words are removed.

    Runs matching ``TERM_PATTERN``; a final ``'s`` is cut; all-digit terms
    are dropped; case is kept.
    """
    runs = F.regexp_extract_all(text, F.lit(TERM_PATTERN), 0)
    cut = F.transform(runs, lambda t: F.regexp_replace(t, "'s$", ""))
    return F.filter(cut, lambda t: ~t.rlike(NUMBER_PATTERN))


def keyword_words(s: Column) -> Column:
    """Lower-cased words of a text or keyword, in order."""
    return F.regexp_extract_all(F.lower(s), F.lit(WORD_PATTERN), 0)


def decimal_or_null(s: Column) -> Column:
    """The text as a double when it is a finite decimal number, else null.

    ``'-3.0'``, ``'2'`` and ``'+1'`` parse; ``'NaN'``, ``'None'``, ``''``,
    ``'2,0'``, ``'1e3'`` and text with spaces do not.
    """
    return F.when(s.rlike(DECIMAL_PATTERN), s.cast("double"))


def double_text(x: Column) -> Column:
    """A double as text with at least one decimal: ``-3.0``, ``2.0``, ``0.5``.

    Whole numbers are written in plain notation (``10000000.0``); other
    values use the shortest round-trip form; NaN is ``NaN``.
    """
    whole = (x == F.floor(x)) & (F.abs(x) < F.lit(1e15))
    return F.when(whole, F.format_string("%.1f", x)).otherwise(x.cast("string"))
