"""Sentiment classes.

Two rules exist side by side because the two analysis tables carry
different kinds of score:

* the **sign rule** for computed scores: zero or below is ``negative``,
  above zero is ``positive``; there is no neutral class;
* the **label rule** for hand labels: the text ``'0'`` exactly is
  ``negative`` and any other label (``'2'``, ``'4'``, ``'0.0'``) is
  ``positive``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NEGATIVE = "negative"
POSITIVE = "positive"


def by_sign(score: Column) -> Column:
    """``negative`` when score <= 0, ``positive`` when > 0; null stays null."""
    return F.when(score <= 0, F.lit(NEGATIVE)).when(score > 0, F.lit(POSITIVE))


def by_label(label: Column) -> Column:
    """``negative`` for the label text ``'0'``, otherwise ``positive``; null stays null."""
    return F.when(label == "0", F.lit(NEGATIVE)).when(label.isNotNull(), F.lit(POSITIVE))


def missing_as_null(s: Column, sentinel: str = "None") -> Column:
    """The warehouse writes a missing value as the text ``'None'``; read it as null."""
    return F.nullif(s, F.lit(sentinel))
