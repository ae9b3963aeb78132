"""Term statistics behind word clouds.

Input is a DataFrame of texts with a class column (sentiment or label).
Terms come from :func:`postpulse.functions.text.raw_terms`; stop words are
compared ignoring case (pass a :class:`StopList`, or the stop-word
DataFrame).  Every statistic is a ``groupBy`` with partial
aggregation, so a very frequent term is summed on the map side before it is
shuffled.  Stop words and other small lookup tables are broadcast only
after a size check.

* :func:`term_counts` -- occurrences of each term per class;
* :func:`term_fold` -- case variants and plurals merged under their
  commonest spelling;
* :func:`collocations` -- adjacent pairs whose log-likelihood ratio
  (Dunning 1993) shows they belong together;
* :func:`top_terms` -- the k most frequent terms per class with weights;
* :func:`frequent_terms` -- terms above a share of their class, estimated from a sketch.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.text import raw_terms
from postpulse.operators.ranking import top_k_per_group
from postpulse.operators.sizing import broadcast_if_small

# Log-likelihood ratio above which a pair is shown as one term.
COLLOCATION_THRESHOLD = 30.0
# Floor inside logarithms, so that 0 * ln(0) terms vanish.
LOG_FLOOR = 1e-10


# Largest stop list filtered inside the expression (words).
INLINE_STOP_LIMIT = 50_000


class StopList:
    """Stop words (column ``stop``, lower-case) collected once per job when the list is small.

    A small list filters terms inside the expression (``NOT IN``, a hash
    set after optimization): no join and no repeated size checks.  A list
    over the bound stays a DataFrame and is joined (anti join, broadcast
    only when its size is proven small).
    """

    def __init__(self, stops: DataFrame, limit: int = INLINE_STOP_LIMIT):
        from postpulse.operators.scoring import sql_string

        self.frame = stops
        rows = stops.limit(limit + 1).collect()
        self.words = tuple(sorted(r["stop"] for r in rows)) if len(rows) <= limit else None
        self._in_list = "(" + ", ".join(sql_string(w) for w in self.words) + ")" if self.words else None

    def drop(self, df: DataFrame, term: str) -> DataFrame:
        """Rows of ``df`` whose ``term`` column is not a stop word (ignoring case)."""
        if self.words is not None:
            if not self.words:
                return df
            return df.where(F.expr(f"NOT (lower(`{term}`) IN {self._in_list})"))
        small = broadcast_if_small(self.frame)
        return df.join(small, F.lower(F.col(term)) == small["stop"], "left_anti")


def as_stop_list(stops) -> StopList:
    """A :class:`StopList` from a stop list or a stop-word DataFrame."""
    return stops if isinstance(stops, StopList) else StopList(stops)


def _drop_stop(df: DataFrame, term: str, stops) -> DataFrame:
    return as_stop_list(stops).drop(df, term)


def term_counts(texts: DataFrame, stops, cls: str) -> DataFrame:
    """``cls, term, n``: occurrences of each non-stop term in the texts of each class."""
    terms = texts.where(F.col("text").isNotNull()).select(cls, F.explode(raw_terms(F.col("text"))).alias("term"))
    counts = terms.groupBy(cls, "term").agg(F.count(F.lit(1)).alias("n"))
    return _drop_stop(counts, "term", stops)


def term_fold(counts: DataFrame, cls: str) -> DataFrame:
    """Merge spellings: case variants, and a plural into its singular when that occurs.

    Per class, terms are grouped by lower-case form; a form ending in ``s``
    but not ``ss`` joins the form without the ``s`` when that form occurs
    in the class.  Each group shows its commonest spelling (ties to the
    smallest in binary order) with the group's total count.
    """
    groups = spelling_groups(counts, cls).withColumnRenamed("_word", "term")
    joined = counts.join(groups, [cls, "term"])
    return joined.groupBy(cls, "_group").agg(
        F.min_by("term", F.struct((-F.col("n")).alias("_neg_n"), F.col("term").alias("_t"))).alias("term"),
        F.sum("n").alias("n"),
    ).select(cls, "term", "n")


def spelling_groups(counts: DataFrame, cls: str) -> DataFrame:
    """``cls, _word, _group``: the fold group (a lower-case key) of every spelling of a class."""
    lowered = counts.select(cls, F.col("term").alias("_word"), F.lower("term").alias("_lower"))
    forms = lowered.select(F.col(cls).alias("_cls"), F.col("_lower").alias("_form")).distinct()
    singular = F.when(
        F.col("_lower").endswith("s") & ~F.col("_lower").endswith("ss"),
        F.expr("substring(_lower, 1, char_length(_lower) - 1)"),
    )
    withs = lowered.withColumn("_single", singular)
    joined = withs.join(forms, (withs[cls] == forms["_cls"]) & (withs["_single"] == forms["_form"]), "left")
    return joined.select(withs[cls], "_word", F.coalesce(F.col("_form"), F.col("_lower")).alias("_group"))


def _log_l(k: Column, n: Column, x: Column) -> Column:
    floor = F.lit(LOG_FLOOR)
    return k * F.log(F.greatest(x, floor)) + (n - k) * F.log(F.greatest(F.lit(1.0) - x, floor))


def llr(c1: Column, c2: Column, c12: Column, total: Column) -> Column:
    """Dunning's log-likelihood ratio for a pair with counts c1, c2, c12 among N terms."""
    c1, c2, c12, total = (c.cast("double") for c in (c1, c2, c12, total))
    p = c2 / total
    p1 = c12 / c1
    p2 = (c2 - c12) / (total - c1)
    value = F.lit(-2.0) * (
        _log_l(c12, c1, p) + _log_l(c2 - c12, total - c1, p) - _log_l(c12, c1, p1) - _log_l(c2 - c12, total - c1, p2)
    )
    return F.when((c1 == total) | (c2 == total), F.lit(0.0)).otherwise(value)


def adjacent_pairs(texts: DataFrame, cls: str) -> DataFrame:
    """``cls, first, second, c12``: adjacent terms of one text, before stop words are removed."""
    with_terms = texts.where(F.col("text").isNotNull()).select(cls, raw_terms(F.col("text")).alias("_terms"))
    terms = F.col("_terms")
    n_pairs = F.greatest(F.size(terms) - F.lit(1), F.lit(0))
    pairs = F.arrays_zip(F.slice(terms, 1, n_pairs).alias("first"), F.slice(terms, 2, n_pairs).alias("second"))
    exploded = with_terms.select(cls, F.explode(pairs).alias("_p"))
    return exploded.groupBy(cls, F.col("_p.first").alias("first"), F.col("_p.second").alias("second")).agg(
        F.count(F.lit(1)).alias("c12")
    )


def collocations(texts: DataFrame, counts: DataFrame, stops, cls: str,
                 threshold: float = COLLOCATION_THRESHOLD) -> DataFrame:
    """``cls, term, n, llr``: pairs ``'first second'`` with llr above the threshold.

    ``counts`` is the :func:`term_counts` result of the same texts; N is
    the number of kept terms in the class, c1 and c2 the counts of the two
    words, c12 the count of the pair (pairs holding a stop word dropped).
    Classes are few (sentiments, labels), so their totals are sent to every task.
    """
    stops = as_stop_list(stops)
    pairs = _drop_stop(_drop_stop(adjacent_pairs(texts, cls), "first", stops), "second", stops)
    totals = counts.groupBy(cls).agg(F.sum("n").alias("_total"))
    first = counts.select(F.col(cls), F.col("term").alias("first"), F.col("n").alias("_c1"))
    second = counts.select(F.col(cls), F.col("term").alias("second"), F.col("n").alias("_c2"))
    stats = pairs.join(first, [cls, "first"]).join(second, [cls, "second"]).join(F.broadcast(totals), cls)
    scored = stats.withColumn("llr", llr(F.col("_c1"), F.col("_c2"), F.col("c12"), F.col("_total")))
    return scored.where(F.col("llr") > threshold).select(
        cls, F.concat_ws(" ", "first", "second").alias("term"), F.col("c12").alias("n"), "llr"
    )


def top_terms(counts: DataFrame, cls: str, k: int = 200) -> DataFrame:
    """``cls, rank, term, n, weight``: the k most frequent terms per class.

    Ranked by n descending, ties by term in binary order; weight is n over
    the n of rank 1.
    """
    ranked = top_k_per_group(counts, [cls], [F.desc("n"), F.asc("term")], k, bucket_key=["term"])
    return ranked.select(cls, F.col("rank").cast("int").alias("rank"), "term", "n", _weight(cls).alias("weight"))


def _weight(cls: str) -> Column:
    return F.col("n") / F.max("n").over(Window.partitionBy(cls))


def frequent_terms(texts: DataFrame, stops, cls: str, support: float = 0.002, tracked: int = 10_000) -> DataFrame:
    """``cls, term, n_est`` for the terms whose estimated count reaches ``support`` of the class total.

    One frequent-items sketch per class follows ``tracked`` terms.  With T terms in the
    class, an estimate is never too low and at most 2.7 T / ``tracked`` too high, so no
    term of ``support`` or more is missed.
    """
    occurrences = texts.where(F.col("text").isNotNull()).select(cls, F.explode(raw_terms(F.col("text"))).alias("term"))
    k = min(tracked, math.ceil(2 / support))
    sketched = _drop_stop(occurrences, "term", stops).groupBy(cls).agg(
        F.count(F.lit(1)).alias("_total"), F.expr(f"approx_top_k(term, {k}, {tracked})").alias("_top"))
    return sketched.select(cls, "_total", F.inline("_top")).where(F.col("count") >= F.lit(support) * F.col("_total")).select(
        cls, F.col("item").alias("term"), F.col("count").cast("double").alias("n_est"))


def word_cloud(counts: DataFrame, pairs: DataFrame, cls: str, k: int = 200) -> DataFrame:
    """Word-cloud data: folded terms plus promoted pairs, top k per class with weights.

    A promoted pair is shown as one term with its pair count, and that
    count is taken off the (folded) entries of both of its words; entries
    left with zero or less are dropped.  Columns ``cls, rank, term, n,
    weight, kind`` where kind is ``word`` or ``pair``.
    """
    folded = term_fold(counts, cls)
    spelling_group = spelling_groups(counts, cls)
    members = pairs.select(cls, "n", F.explode(F.split("term", " ")).alias("_word"))
    taken = (
        members.join(spelling_group, [cls, "_word"])
        .groupBy(cls, "_group")
        .agg(F.sum("n").alias("_taken"))
    )
    words = (
        folded.join(spelling_group.select(cls, F.col("_word").alias("term"), "_group"), [cls, "term"])
        .join(taken, [cls, "_group"], "left")
        .select(cls, "term", (F.col("n") - F.coalesce(F.col("_taken"), F.lit(0))).alias("n"), F.lit("word").alias("kind"))
        .where(F.col("n") > 0)
    )
    entries = words.unionByName(pairs.select(cls, "term", "n", F.lit("pair").alias("kind")))
    ranked = top_k_per_group(entries, [cls], [F.desc("n"), F.asc("term")], k, bucket_key=["term"])
    return ranked.select(cls, F.col("rank").cast("int").alias("rank"), "term", "n", _weight(cls).alias("weight"), "kind")
