"""Language identification by prediction by partial matching (PPM).

For each language the model holds how often a byte followed each context of
three, two, one and no bytes.  A byte that its longest known context has seen
costs the logarithm of its share there; else an escape is paid and the next
shorter context asked, down to one in 256.  (A context of n bytes with d
different successors escapes with probability d / (n + d).)  The counts are
frozen after learning, so the code length of a text under a language is an
exact sum over its bytes, and the language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.words import text_slices
from postpulse.operators.ranking import top_k_per_group

CONTEXT_BYTES = 3
UNKNOWN = "und"

_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[ord("A") : ord("Z") + 1] += 32


def byte_grams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each byte of a slice, itself and the three before it as one number.

    Capitals of ASCII and Latin-1 are made small.  The context of a text's first
    bytes is filled up with spaces.
    """
    small = _FOLDED[data]
    if len(small) > 1:
        tail = small[1:]
        capital = (data[:-1] == 0xC3) & (tail >= 0x80) & (tail <= 0x9E) & (tail != 0x97)
        tail[capital] += 32
    grams = small.astype(np.uint32)
    place = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    for back in range(1, CONTEXT_BYTES + 1):
        before = np.full(len(data), 0x20, dtype=np.uint32)
        before[back:] = small[:-back] if back < len(data) else small[:0]
        before[place < back] = 0x20
        grams |= before << np.uint32(8 * back)
    return grams


@dataclass
class LanguageModel:
    """Frozen code lengths in bits per language and context length."""

    languages: list[str]
    # per context length (0..3) and language: seen grams, their cost, seen contexts, cost of an escape
    tables: list[list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]]
    known: np.ndarray = field(default_factory=lambda: np.zeros(0, dtype=np.uint32))
    known_bits: np.ndarray = field(default_factory=lambda: np.zeros((0, 0), dtype=np.float32))

    def walk(self, grams: np.ndarray) -> np.ndarray:
        """Bits of each gram's last byte under each language, from the longest context down."""
        bits = np.zeros((len(grams), len(self.languages)), dtype=np.float32)
        for column in range(len(self.languages)):
            left = np.arange(len(grams))
            for length in range(CONTEXT_BYTES, -1, -1):
                seen, cost, contexts, escape = self.tables[length][column]
                gram = grams[left] & np.uint32((1 << 8 * (length + 1)) - 1)
                context = gram >> np.uint32(8)
                at = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
                in_context = contexts[at] == context
                to = np.minimum(np.searchsorted(seen, gram), len(seen) - 1)
                found = seen[to] == gram
                bits[left[found], column] += cost[to[found]]
                missed = in_context & ~found
                bits[left[missed], column] += escape[at[missed]]
                left = left[~found]
            bits[left, column] += 8
        return bits

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """As ``walk``, looking up the grams that were seen in learning."""
        if not len(self.known):
            return self.walk(grams)
        at = np.minimum(np.searchsorted(self.known, grams), len(self.known) - 1)
        out = self.known_bits[at]
        new = self.known[at] != grams
        if new.any():
            out[new] = self.walk(grams[new])
        return out


def build_model(counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> LanguageModel:
    """Model from each language's grams and how often each was seen."""
    tables = [[] for _ in range(CONTEXT_BYTES + 1)]
    for grams, n in counts.values():
        for length in range(CONTEXT_BYTES + 1):
            short = grams & np.uint32((1 << 8 * (length + 1)) - 1)
            seen, where = np.unique(short, return_inverse=True)
            count = np.bincount(where, n)
            contexts, where = np.unique(seen >> np.uint32(8), return_inverse=True)
            total, different = np.bincount(where, count), np.bincount(where)
            cost = -np.log2(count / (total + different)[where])
            tables[length].append((seen, cost.astype(np.float32), contexts,
                                   -np.log2(different / (total + different)).astype(np.float32)))
    model = LanguageModel(list(counts), tables)
    if counts:
        known = np.unique(np.concatenate([grams for grams, _ in counts.values()]))
        known_bits = model.walk(known)
        model.known, model.known_bits = known, known_bits
    return model


def train_language_model(
    labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", *, texts_per_language: int = 2000
) -> LanguageModel:
    """Learn from at most ``texts_per_language`` whole texts of each language, picked by a hash of the text.

    Rows with a null language or text teach nothing.  What reaches the Spark driver
    are counts of four-byte sequences, whose number is bounded by the languages'
    spelling and by this sample.
    """
    rows = (labelled.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
            .filter("text is not null and lang is not null"))
    # Rank hashes only; the texts join in after the choice.
    picked = top_k_per_group(rows.select("lang", F.xxhash64("text").alias("h")).distinct(), ["lang"], [F.col("h")],
                             texts_per_language, ["h"]).select("lang", "h")
    last = picked.groupBy("lang").agg(F.max("h").alias("last"))
    sample = (rows.join(F.broadcast(last), "lang").withColumn("h", F.xxhash64("text")).filter("h <= last")
              .groupBy("lang", "h").agg(F.min("text").alias("text")).select("lang", "text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), dtype=object)
            for lang in sorted(set(langs)):
                texts = batch.column("text").filter(pa.array(langs == lang))
                found = [byte_grams(data, offsets) for _, _, data, offsets in text_slices(texts)]
                grams, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.record_batch({"lang": pa.array([lang] * len(grams), pa.string()),
                                       "gram": pa.array(grams.astype(np.int64)), "n": pa.array(n.astype(np.int64))})

    counted = (sample.mapInArrow(count, "lang string, gram long, n long")
               .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    return build_model({lang: (part["gram"].to_numpy().astype(np.uint32), part["n"].to_numpy())
                        for lang, part in counted.groupby("lang", sort=True)})


def language_column(model: LanguageModel, text_col: str = "text"):
    """Column expression: struct of ``lang`` (string), ``score`` and ``bits_per_byte`` (double).

    The score is the winner's share of the probability that the model's languages
    give the text, all equally likely beforehand.  Ties go to the language that is
    first in the alphabet.  Texts that are null or have no letter, and all texts if
    the model has no language, are ``und`` with score 0 and no bits per byte.
    """

    @F.arrow_udf("struct<lang:string,score:double,bits_per_byte:double>")
    def identify(column: pa.Array) -> pa.Array:
        names, scores, rates = [], [], []
        for _, _, data, offsets in text_slices(column):
            size = np.diff(offsets)
            if not len(data) or not model.languages:
                names += [None] * len(size)
                scores += [0.0] * len(size)
                rates += [None] * len(size)
                continue
            grams, where = np.unique(byte_grams(data, offsets), return_inverse=True)
            table = model.bits(grams).astype(np.float64)
            total = np.zeros((len(size), len(model.languages)))
            full = size > 0
            for i in range(len(model.languages)):
                total[full, i] = np.add.reduceat(table[where, i], offsets[:-1][full])
            best = total.argmin(axis=1)
            least = total.min(axis=1)
            share = 1 / np.exp2(np.maximum(least[:, None] - total, -1000)).sum(axis=1)
            names += [model.languages[i] if ok else None for i, ok in zip(best, full)]
            scores += share.tolist()
            rates += (least / np.maximum(size, 1)).tolist()
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(rates, pa.float64())],
            names=["lang", "score", "bits_per_byte"])

    text = F.col(text_col)
    guess = identify(F.when(text.rlike(r"\p{L}"), text))
    return F.when(guess["lang"].isNotNull(), guess).otherwise(
        F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(None).cast("double").alias("bits_per_byte")))
