"""Tracked keywords and which posts match them.

A keyword is trimmed and lower-cased; its words are the runs of Unicode
letters, digits and underscore.  A text matches when those words occur as
consecutive words of the lower-cased text: ``#Food!`` matches ``food``,
``seafood`` and ``foods`` do not, and ``street food`` needs both words
next to each other.

Matching is an equi-join, not a scan of every (post, keyword) pair: each
post emits its distinct word n-grams for the n that keywords actually use,
and those are joined to the keyword table on the joined words.  The
keyword table is broadcast when its size is proven small; otherwise the
join shuffles on the n-gram and adaptive execution splits hot n-grams.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.text import keyword_words, strip_outer_space
from postpulse.operators.sizing import broadcast_if_small


def active_keywords(tracked: DataFrame) -> DataFrame:
    """Distinct active keywords: ``keyword`` (trimmed, lower-case), ``key``, ``n_words``.

    ``key`` is the keyword's words joined by single spaces.  Keywords
    without words are left out.
    """
    kw = tracked.where(F.col("active")).select(F.lower(strip_outer_space(F.col("keyword"))).alias("keyword"))
    words = keyword_words(F.col("keyword"))
    return (
        kw.distinct()
        .select("keyword", F.array_join(words, " ").alias("key"), F.size(words).alias("n_words"))
        .where(F.col("n_words") > 0)
    )


def _gram_at(words, n: int):
    return lambda i: F.array_join(F.slice(words, i, n), " ")


def _ngrams(words, lengths: list[int]):
    """Distinct word n-grams of a word array for every n in ``lengths``, joined by single spaces.

    The number of spaces in a gram tells its length, so grams of different
    lengths never collide and one join on the gram string matches all
    keywords at once.
    """
    def grams(words):
        arrays = []
        for n in lengths:
            if n == 1:
                arrays.append(words)
                continue
            starts = F.sequence(F.lit(1), F.size(words) - F.lit(n - 1))
            arrays.append(F.when(F.size(words) >= n, F.transform(starts, _gram_at(words, n)))
                          .otherwise(F.array().cast("array<string>")))
        return F.array_distinct(F.concat(*arrays)) if len(arrays) > 1 else F.array_distinct(arrays[0])

    # The lambda binds the words.  A filter may otherwise hold the expression behind them, and extract them anew for every gram.
    return F.element_at(F.transform(F.array(words), grams), 1)


# Keyword tables up to this size are shipped inside the expression.
INLINE_KEYWORD_LIMIT = 10_000


# Hashes that a large keyword table is told by; one byte each goes to every task.
HASHES = 1 << 22


def known_hashes(keywords: DataFrame) -> Callable[[Column], Column]:
    """A test whether a word gram may be a keyword: never wrong for keywords, and right for most other grams."""
    place = F.pmod(F.xxhash64("key"), F.lit(HASHES)) + 1  # bitmaps number bits and parts from 1
    maps = keywords.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    flags = np.zeros((HASHES // 32768, 32768), dtype=np.uint8)
    for row in maps:
        flags[row["part"] - 1] = np.unpackbits(np.frombuffer(row["bits"], dtype=np.uint8), bitorder="little")
    known = F.lit(bytearray(flags.tobytes()))
    return lambda gram: F.substring(known, (F.pmod(F.xxhash64(gram), F.lit(HASHES)) + 1).cast("int"), F.lit(1)) == F.lit(bytearray(b"\x01"))


def keyword_matches(posts: DataFrame, keywords: DataFrame, key: str = "id",
                    carry: list[str] | None = None) -> DataFrame:
    """``(key, *carry, keyword)`` for each post whose ``text`` matches a keyword.

    ``key`` must be unique in ``posts``; ``carry`` columns ride along so
    that callers need no join back to the posts.  Each post is read once and
    emits its distinct word grams of every keyword length.  A keyword table
    of proven small size is intersected with the grams inside the row (a
    hash-set intersection), so only matching grams are exploded and joined
    to the broadcast keywords.  Of a larger table the row only knows which
    hashes occur: grams with another hash are dropped there, the rest are joined.
    """
    from postpulse.operators.scoring import sql_string

    carry = [c for c in (carry or []) if c != key]
    small = keywords.select("keyword", "key", "n_words").limit(INLINE_KEYWORD_LIMIT + 1).collect()
    if not small:
        return posts.select(key, *carry, F.lit(None).cast("string").alias("keyword")).limit(0)
    # Words are extracted once into a column; the gram lambdas then index that array.
    with_words = posts.select(key, *carry, keyword_words(F.col("text")).alias("_words"))
    if len(small) <= INLINE_KEYWORD_LIMIT:
        lengths = sorted({r["n_words"] for r in small})
        keys = sorted({r["key"] for r in small})
        wanted = F.expr("array(" + ", ".join(sql_string(k) for k in keys) + ")")
        hits = F.array_intersect(_ngrams(F.col("_words"), lengths), wanted)
        kws = F.broadcast(keywords.select("keyword", F.col("key").alias("_gram")))
    else:
        lengths = sorted(r["n_words"] for r in keywords.select("n_words").distinct().collect())
        hits = F.filter(_ngrams(F.col("_words"), lengths), known_hashes(keywords))
        kws = broadcast_if_small(keywords.select("keyword", F.col("key").alias("_gram")))
    grams = with_words.select(key, *carry, F.explode(hits).alias("_gram"))
    # Keywords are distinct and grams are distinct per post, so pairs are unique.
    return grams.join(kws, "_gram").select(key, *carry, "keyword")


def small_keyword_table(keywords: DataFrame, limit: int = INLINE_KEYWORD_LIMIT):
    """The keyword rows when there are at most ``limit`` of them, else None."""
    rows = keywords.select("keyword", "key", "n_words").limit(limit + 1).collect()
    return rows if len(rows) <= limit else None


def matched_keywords(words, rows) -> "F.Column":
    """Array of the keywords (from a small keyword table) whose words occur consecutively in ``words``.

    ``words`` must be a column holding the lower-cased word array.  The
    grams are intersected with the keyword keys as hash sets, and each hit
    maps to the keywords sharing that key.
    """
    from postpulse.operators.scoring import sql_string

    if not rows:
        return F.array().cast("array<string>")
    lengths = sorted({r["n_words"] for r in rows})
    by_key: dict[str, list[str]] = {}
    for r in rows:
        by_key.setdefault(r["key"], []).append(r["keyword"])
    wanted = F.expr("array(" + ", ".join(sql_string(k) for k in sorted(by_key)) + ")")
    mapping = F.expr(
        "map(" + ", ".join(
            f"{sql_string(k)}, array({', '.join(sql_string(v) for v in sorted(vs))})" for k, vs in sorted(by_key.items())
        ) + ")"
    )
    hits = F.array_intersect(_ngrams(words, lengths), wanted)
    return F.flatten(F.transform(hits, lambda h: F.element_at(mapping, h)))


def matching_posts(posts: DataFrame, keywords: DataFrame, key: str = "id") -> DataFrame:
    """Rows of ``posts`` whose text matches at least one keyword."""
    matched = keyword_matches(posts, keywords, key).select(key)
    return posts.join(matched, key, "left_semi")
