"""Group the spellings of a word: each points to a much commoner one that a single edit away.

One edit changes the letter counts of a word little: as vectors they differ by a squared
distance of 2 if a letter is replaced and of 1 if one is added.  Distances of whole blocks of words
come from a product of their letter-count matrices (the Gram matrix); only pairs at most 2
apart, of equal or adjacent length, are compared letter by letter.

Blocks come from a division of the alphabet into groups.  Two words that are one edit apart have
a common remainder: the numbers of letters per group that are left when one letter goes from the
longer word, or from both if they are equally long.  So every word is sent to the blocks of its own
numbers and of its remainders, at most one more than there are groups, and meets each near
word in exactly one block.  No text is compared outside its blocks, and a block grows far more slowly than the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.tables import write_table
from postpulse.llm.words import as_long
from postpulse.session import materialize

LETTER_GROUPS = 6
# Vocabulary words per task, on average; each comes with its remainders.
_TASK_WORDS = 20_000
_TILE = 2048
_COLUMNS = 64
_OWN = LETTER_GROUPS
_GROUP_VALUES = np.random.Generator(np.random.PCG64(13)).integers(1, 1 << 63, LETTER_GROUPS, dtype=np.uint64)


def _code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words in a row, and where each word's begin."""
    texts = words.to_pylist()
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
    return np.frombuffer("".join(texts).encode("utf-32-le"), dtype=np.uint32), offsets


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of each word: its own, and one per letter group it has a letter of."""
    for batch in batches:
        if not len(batch):
            continue
        codes, offsets = _code_points(batch.column("word"))
        groups = codes % LETTER_GROUPS
        own = np.add.reduceat(_GROUP_VALUES[groups], offsets[:-1])
        has = np.zeros((len(batch), LETTER_GROUPS), dtype=bool)
        has[np.repeat(np.arange(len(batch)), np.diff(offsets)), groups] = True
        row, without = np.nonzero(has)
        rows = np.concatenate([np.arange(len(batch)), row])
        yield pa.record_batch({
            "block": pa.array(as_long(np.concatenate([own, own[row] - _GROUP_VALUES[without]]))),
            "without": pa.array(np.concatenate([np.full(len(batch), _OWN), without]), pa.int32()),
            # Words of equal numbers share all remainders; they are compared in the first one.
            "first": pa.array(np.concatenate([np.zeros(len(batch), dtype=bool), without == has.argmax(axis=1)[row]])),
            "word": batch.column("word").take(pa.array(rows)), "n": batch.column("n").take(pa.array(rows))})


def _one_edit(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which rows differ by one replaced letter, or by one that only ``right`` has."""
    if left.shape[1] == right.shape[1]:
        return (left != right).sum(axis=1) == 1
    ahead = np.logical_and.accumulate(left == right[:, :-1], axis=1).sum(axis=1)
    behind = np.logical_and.accumulate((left == right[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return ahead + behind >= left.shape[1]


def _letter_counts(words: np.ndarray) -> np.ndarray:
    """Letters of each word, counted in columns that rare letters may share."""
    cells = np.arange(len(words))[:, None] * _COLUMNS + words % _COLUMNS
    kind = np.float32 if words.shape[1] < 1000 else np.float64  # exact up to the squared length
    return np.bincount(cells.reshape(-1), minlength=len(words) * _COLUMNS).reshape(-1, _COLUMNS).astype(kind)


def _near_pairs(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray] | None) -> Iterator[tuple]:
    """Positions of near words, one of ``left`` and one of ``right`` (or of two in ``left``).

    Both sides are words and their letter counts.  Without ``right`` each pair comes once.
    """
    words, counts = left
    others, other_counts = right or left
    squares, other_squares = (counts**2).sum(axis=1), (other_counts**2).sum(axis=1)
    candidates = max(1, (32 << 20) // (8 * others.shape[1]))
    for a in range(0, len(words), _TILE):
        for b in range(a if right is None else 0, len(others), _TILE):
            distances = (squares[a : a + _TILE, None] + other_squares[None, b : b + _TILE]
                         - 2 * (counts[a : a + _TILE] @ other_counts[b : b + _TILE].T))
            i, j = np.nonzero(distances <= 2)
            i, j = i + a, j + b
            if right is None:
                i, j = i[i < j], j[i < j]
            for at in range(0, len(i), candidates):
                some, more = i[at : at + candidates], j[at : at + candidates]
                near = _one_edit(words[some], others[more])
                if near.any():
                    yield some[near], more[near]


def _compare(table: pa.Table) -> pa.Table:
    """Near words within each block of a task: per word their number and the commonest of them."""
    table = table.sort_by([("block", "ascending"), ("word", "ascending")]).combine_chunks()
    blocks, without, n = (table[c].to_numpy() for c in ("block", "without", "n"))
    first = table["first"].to_numpy()
    words = table["word"].combine_chunks()
    codes, offsets = _code_points(words)
    edges = np.concatenate([[0], np.flatnonzero(np.diff(blocks)) + 1, [len(blocks)]])
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for start, end in zip(edges[:-1], edges[1:]):
        if end - start == 1:
            continue
        members, sides = [], []
        for group in range(LETTER_GROUPS + 1):
            rows = start + np.flatnonzero(without[start:end] == group)
            if len(rows):
                length = offsets[rows[0] + 1] - offsets[rows[0]]
                letters = codes[offsets[rows][:, None] + np.arange(length)]
                members.append(rows)
                sides.append((letters, _letter_counts(letters)))
        own = without[members[-1][0]] == _OWN
        for x, rows in enumerate(members):
            if first[rows[0]] and len(rows) > 1:
                found += [(rows[i], rows[j]) for i, j in _near_pairs(sides[x], None)]
            for y in range(x + 1, len(members)):
                # The block's own words are the shorter ones.
                a, b = (y, x) if own and y == len(members) - 1 else (x, y)
                found += [(members[a][i], members[b][j]) for i, j in _near_pairs(sides[a], sides[b])]
    if not found:
        return pa.table({"word": pa.array([], pa.string()), "n_near": pa.array([], pa.int64()),
                         "form": pa.array([], pa.string()), "form_n": pa.array([], pa.int64())})
    left, right = (np.concatenate(side) for side in zip(*found))
    left, right = np.concatenate([left, right]), np.concatenate([right, left])
    order = np.lexsort((right, -n[right], left))  # rows of a block are in order of their words
    left, right = left[order], right[order]
    heads = np.flatnonzero(np.concatenate([[True], np.diff(left) != 0]))
    return pa.table({"word": words.take(pa.array(left[heads])), "n_near": pa.array(np.diff(np.append(heads, len(left)))),
                     "form": words.take(pa.array(right[heads])), "form_n": pa.array(n[right[heads]])})


def _roots(forms: DataFrame) -> DataFrame:
    """Last form that each word leads to.  Counts double with every step, so a chain is short and ends."""
    roots = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = materialize(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                       F.col("next").isNotNull().alias("moved")))
        roots = stepped.drop("moved")
        if stepped.filter("moved").isEmpty():
            return roots


def group_spellings(
    occurrences: DataFrame, word_col: str = "word", *, min_length: int = 5, min_count: int = 3, ratio: int = 2
) -> DataFrame:
    """Every word with the commoner spelling that it varies, if there is one.

    ``occurrences`` has a row per occurrence.  Words of at least ``min_length`` characters that
    occur ``min_count`` times count.  Two are near if one becomes the other when one character is added,
    removed or replaced.  A word's form is its commonest near word (of equally common ones
    the first in code-point order), if that occurs at least ``ratio`` (2 or more) times as often.

    Returns word, form, root (the last form when forms are followed from the word; the word itself
    if it has none), n, n_near (number of near words) and form_n (occurrences of the form).
    Null and empty words are ignored, and so are other columns.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more, so that forms can't lead in circles")
    words = write_table(
        occurrences.filter(F.length(word_col) >= max(1, min_length)).groupBy(F.col(word_col).alias("word"))
        .agg(F.count("*").alias("n")).filter(F.col("n") >= min_count), "words")
    tasks = words.count() // _TASK_WORDS + 1
    placed = words.mapInArrow(_place, "block long, without int, first boolean, word string, n long")
    parts = placed.groupBy(F.pmod("block", F.lit(tasks))).applyInArrow(_compare, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    near = materialize(parts.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
                       .select("word", "n_near", "best.form", (-F.col("best.less")).alias("form_n"))
                       .join(words, "word"))
    common = F.col("form_n") >= ratio * F.col("n")
    roots = _roots(near.filter(common))
    known = near.select("word", "n_near", F.when(common, F.col("form")).alias("form"), F.when(common, F.col("form_n")).alias("form_n"))
    return (words.join(known, "word", "left").join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))
