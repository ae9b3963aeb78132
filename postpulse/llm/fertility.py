"""Quality rules from tokenizer fertility.

Text that a public vocabulary was made for breaks into long, varied tokens.  Noise,
markup and shouted or repeated text does not: it needs more tokens per character,
falls back to single bytes, or uses few distinct tokens.  Three measures are taken:
characters per token, the share of byte-fallback tokens and the entropy of the tokens in
bits, each as the mean over several vocabularies, so that none decides alone.  Since
vocabularies treat languages unequally, texts are judged against bands of their own
language or script, set from the quartiles of all texts.
"""

from __future__ import annotations

import base64
import math
import os
import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.words import text_slices
from postpulse.operators.sizing import broadcast_if_small
from postpulse.session import materialize

VOCABULARIES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")
MEASURES = ("chars_per_token", "fallback_share", "token_entropy")

_WORD = re.compile("[^ \t-\r]+")
_SYMBOLS = "#*$%&|<>"
_WHITE = " \t\n\v\f\r"
# How texts are split before the rank files' merges apply.
_RANKS_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Bytes of text measured at once: more share more words, but take memory.
_SLICE_BYTES = 8 << 20

_METRICS = pa.struct([
    ("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()), ("n_dup_lines", pa.int64()),
    ("n_repeat_words", pa.int64()), ("chars_per_token", pa.float64()), ("fallback_share", pa.float64()),
    ("token_entropy", pa.float64()), ("script", pa.string())])
_METRICS_DDL = ("struct<n_words:long,word_chars:long,n_symbols:long,n_dup_lines:long,n_repeat_words:long,"
                "chars_per_token:double,fallback_share:double,token_entropy:double,script:string>")


def repeated_words(words: list[str]) -> int:
    """Words inside any run of three words that occurs twice or more in the text, the first time included."""
    runs = list(zip(words, words[1:], words[2:]))
    counts = Counter(runs)
    if len(counts) == len(runs):
        return 0
    covered, total = 0, 0
    for i, run in enumerate(runs):
        if counts[run] > 1:
            total += i + 3 - max(i, covered)
            covered = i + 3
    return total


def repeated_lines(text: str) -> int:
    """Lines with a word that are equal to an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(_WHITE)]
    return len(lines) - len(set(lines))


def script_of(text: str) -> str | None:
    """Script of most letters, by the first word of their Unicode names (such as ``LATIN``); null without letters."""
    scripts: Counter[str] = Counter()
    for ch, n in Counter(text).items():
        if ch.isalpha():
            scripts[unicodedata.name(ch, "OTHER").split()[0]] += n
    return min(scripts, key=lambda s: (-scripts[s], s)) if scripts else None


def _is_part_of_character(token: bytes) -> bool:
    try:
        token.decode()
    except UnicodeDecodeError:
        return True
    return False


def load_vocabulary(name: str, data: bytes) -> tuple[Callable[[list[str]], list[list[int]]], list[bool]]:
    """A function from words to their tokens, and for each token whether it stands for less than a character.

    Files named ``.tiktoken`` list byte strings with their ranks, others are SentencePiece models.  Words are
    encoded as they are inside a text, after a space.
    """
    if name.endswith(".tiktoken"):
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}
        model = tiktoken.Encoding(name, pat_str=_RANKS_PATTERN, mergeable_ranks=ranks, special_tokens={})
        partial = [False] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            partial[rank] = _is_part_of_character(token)
        return lambda words: [model.encode_ordinary(f" {w}") for w in words], partial
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_proto=data)
    return lambda words: model.encode(words, num_threads=1), [model.is_byte(i) for i in range(model.vocab_size())]


def number_words(texts: list[list[str]]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct words of some texts, the place in that list of every word in turn, and each text's number of words."""
    known: defaultdict[str, int] = defaultdict(count().__next__)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    places = np.fromiter(map(known.__getitem__, chain.from_iterable(texts)), np.int64, sizes.sum())
    return list(known), places, sizes


class TokenMeter:
    """Token statistics of texts, many at once, so that a word they share is encoded once."""

    def __init__(self, name: str, data: bytes):
        self.encode, is_byte = load_vocabulary(name, data)
        self.is_byte = np.array(is_byte)

    def measure_all(self, distinct: list[str], places: np.ndarray, sizes: np.ndarray) -> list[tuple[float | None, ...]]:
        """Characters per token, share of byte tokens, and entropy of the tokens in bits, of each text of ``number_words``."""
        by_word = self.encode(distinct)
        lengths = np.fromiter(map(len, by_word), np.int64, len(by_word))
        listed = np.fromiter(chain.from_iterable(by_word), np.int64, lengths.sum())
        owners = np.repeat(np.arange(len(sizes)), sizes)
        chars = np.bincount(owners, np.fromiter(map(len, distinct), np.int64, len(distinct))[places], len(sizes))

        # The tokens of all words in turn, each with its text.
        n = lengths[places]
        first = (np.cumsum(lengths) - lengths)[places]
        tokens = listed[np.arange(n.sum()) + np.repeat(first - (np.cumsum(n) - n), n)]
        owners = np.repeat(owners, n)
        totals = np.bincount(owners, minlength=len(sizes))
        in_bytes = np.bincount(owners, self.is_byte[tokens], len(sizes))

        keys = np.sort(owners * len(self.is_byte) + tokens)
        starts = np.flatnonzero(np.diff(keys, prepend=-1))
        uses = np.diff(starts, append=len(keys))
        spread = np.bincount(keys[starts] // len(self.is_byte), uses * np.log2(uses), len(sizes))
        return [(c / t, b / t, max(0.0, math.log2(t) - s / t)) if t else (None, None, None)
                for c, b, s, t in zip(*(x.tolist() for x in (chars, in_bytes, spread, totals)))]

    def measure(self, words: list[str]) -> tuple[float | None, ...]:
        """The same of one text, given by its words."""
        return self.measure_all(*number_words([words]))[0]


def _mean(values: Sequence[float | None]) -> float | None:
    known = [v for v in values if v is not None]
    return sum(known) / len(known) if known else None


def metrics_column(vocabulary_paths: Sequence[str], text_col: str = "text", name_script: Column | None = None) -> Column:
    """Struct of word, line, symbol and token statistics of each whole text; null texts count as empty.

    The script is only named where ``name_script`` is true (everywhere by default).

    The vocabulary files (under 10 MB together) are read here once and sent along with the
    tasks, so executors need no copy of them.
    """
    if sum(map(os.path.getsize, vocabulary_paths)) > 10 << 20:
        raise ValueError(f"vocabularies over 10 MB: {', '.join(vocabulary_paths)}")
    vocabularies = []
    for path in vocabulary_paths:
        with open(path, "rb") as file:
            vocabularies.append((os.path.basename(path), file.read()))
    meters: list[TokenMeter] = []

    @F.arrow_udf(_METRICS_DDL)
    def metrics(column: pa.Array, wanted: pa.Array) -> pa.Array:
        if not meters:
            meters.extend(TokenMeter(*vocabulary) for vocabulary in vocabularies)
        rows = []
        for first, end, _, _ in text_slices(column, _SLICE_BYTES):
            texts = [text or "" for text in column.slice(first, end - first).to_pylist()]
            split = [_WORD.findall(text) for text in texts]
            numbered = number_words(split)
            measures = zip(*(m.measure_all(*numbered) for m in meters))
            for text, words, found, named in zip(texts, split, measures, wanted.slice(first, end - first).to_pylist()):
                rows.append((len(words), sum(map(len, words)), sum(map(text.count, _SYMBOLS)), repeated_lines(text),
                             repeated_words(words), *map(_mean, zip(*found)), script_of(text) if named else None))
        columns = zip(*rows) if rows else [[]] * len(_METRICS)
        return pa.StructArray.from_arrays(
            [pa.array(list(c), f.type) for c, f in zip(columns, _METRICS)], fields=list(_METRICS))

    return metrics(F.col(text_col), F.lit(True) if name_script is None else name_script)


def judge_fertility(
    docs: DataFrame,
    vocabulary_paths: Sequence[str],
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str | None = "lang",
    *,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    fence: float = 3.0,
) -> DataFrame:
    """Token statistics and verdict of every text.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` percent of them inside repeated runs of three.  ``kept``
    is false for those, and for texts outside their group's bands.  A group is a
    language, or a script where the language is null.  A measure's band is its middle
    half over all texts of the group that pass the base rules, widened by ``fence``
    times its width on either side, and by a hundredth of the median at least; more for
    texts under 200 words, whose measures scatter with the root of their length.  Only
    the harmful side counts: few characters per token, much fallback, little entropy.

    Null texts count as empty.  Every row gives one result row, repeated rows and
    null ids too; columns other than the three named are ignored.
    """
    lang = F.col(lang_col).cast("string") if lang_col else F.lit(None).cast("string")
    measured = materialize(
        docs.select(F.col(id_col), lang.alias("lang"), metrics_column(vocabulary_paths, text_col, lang.isNull()).alias("m"))
        .select(id_col, F.coalesce("lang", "m.script", F.lit("")).alias("band"), "m.*"))
    words = F.col("n_words")
    measured = measured.withColumn(
        "base_failed", (words < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * words))
    quartiles = (measured.filter("not base_failed").groupBy("band")
                 .agg(*(F.percentile_approx(m, [0.25, 0.5, 0.75], 10_000).alias(f"q_{m}") for m in MEASURES)))

    def limit(measure: str, sign: int) -> Column:
        q = F.col(f"q_{measure}")
        width = F.greatest(fence * (q[2] - q[0]), 0.01 * q[1]) * F.greatest(F.lit(1.0), F.sqrt(200 / F.greatest(words, F.lit(1))))
        return q[0] - width if sign < 0 else q[2] + width

    inside = ((F.col("chars_per_token") >= limit("chars_per_token", -1))
              & (F.col("fallback_share") <= limit("fallback_share", 1))
              & (F.col("token_entropy") >= limit("token_entropy", -1)))
    # A few languages hold all rows, so the small side is sent along once its size is known.
    quartiles = broadcast_if_small(materialize(quartiles), 10_000)
    return (measured.join(quartiles, "band", "left")
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(False)))
            .select(id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                    F.col("band").alias("band_group"), *MEASURES))
