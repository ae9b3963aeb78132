"""Find training texts that hold test items: BM25 with block-max pruning, then an overlap check.

The test items, not the training texts, are indexed; the index is small and goes
to every task.  Each text is cut into overlapping passages, each long enough to
hold any item whole, and every passage is a query.  Weights are BM25 weights
divided by the score that the item has to reach, so that 1 means a hit.  Items
stand in blocks of similar length, and each term keeps its greatest weight
within a block: only blocks whose sum of greatest weights reaches 1 are scored
item by item.  No candidate above the threshold is lost.  Hits are then verified
on the words themselves, question and answer apart.  Punctuation is no part of a word,
so that an item is found whatever stands around it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.words import Words, hash_bare_words, shingles, text_slices

BLOCK_ITEMS = 64
K1, B = 1.2, 0.75


@dataclass
class ItemIndex:
    """BM25 index of one batch of test items."""

    ids: np.ndarray
    parts: list[list[tuple[int, np.ndarray]]]  # per item: (shingle length, shingles) of question and answer
    wholes: list[tuple[int, np.ndarray, list[slice | None]]]  # per item: the same of all its words, in order, and
    # which of them touch the question and the answer, where these are short
    terms: np.ndarray  # sorted word hashes
    bounds: tuple[np.ndarray, np.ndarray, np.ndarray]  # per term: offsets, block, greatest weight
    postings: tuple[np.ndarray, np.ndarray, np.ndarray]  # per block and term: offsets, item in block, weight
    passage_words: int


def _words_of(texts: list[str]) -> Words:
    data = [t.encode() for t in texts]
    offsets = np.concatenate([[0], np.cumsum([len(d) for d in data])]).astype(np.int64)
    return hash_bare_words(np.frombuffer(b"".join(data), dtype=np.uint8), offsets)


def _runs(words: np.ndarray, size: int) -> np.ndarray:
    return shingles(Words(words, words, words, np.array([0, len(words)])), size)[0]


def build_index(items: pd.DataFrame, retrieve: float, shingle_words: int) -> ItemIndex:
    """Index items (item_id, question, answer); a hit needs ``retrieve`` times an item's score with itself."""
    texts = (items["question"] + "\n" + items["answer"]).tolist()
    sizes = _words_of(texts).counts
    order = np.argsort(sizes, kind="stable")
    items, texts = items.iloc[order], [texts[i] for i in order]
    words = _words_of(texts)
    length = np.maximum(words.counts, 1)
    terms, term = np.unique(words.hashes, return_inverse=True)
    pair, tf = np.unique(words.owners * max(len(terms), 1) + term, return_counts=True)
    item, term = pair // max(len(terms), 1), pair % max(len(terms), 1)
    df = np.bincount(term, minlength=len(terms))
    idf = np.log(1 + (len(texts) - df + 0.5) / (df + 0.5))
    weight = idf[term] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * length[item] / length.mean()))
    weight /= retrieve * np.bincount(item, weight, minlength=len(texts))[item]

    block = item // BLOCK_ITEMS
    n_blocks = (len(texts) - 1) // BLOCK_ITEMS + 1
    key = block * len(terms) + term
    by_key = np.argsort(key, kind="stable")
    key_offsets = np.searchsorted(key[by_key], np.arange(n_blocks * len(terms) + 1))
    postings = (key_offsets, item[by_key] % BLOCK_ITEMS, weight[by_key])
    filled = np.flatnonzero(np.diff(key_offsets))
    greatest = np.maximum.reduceat(weight[by_key], key_offsets[filled]) if len(filled) else np.zeros(0)
    by_term = np.argsort(filled % max(len(terms), 1), kind="stable")
    bounds = (np.searchsorted((filled % max(len(terms), 1))[by_term], np.arange(len(terms) + 1)),
              (filled // max(len(terms), 1))[by_term], greatest[by_term])
    parts, wholes = [], []
    for question, answer in zip(items["question"], items["answer"]):
        both, touching = [], []
        for part in (question, answer):
            own = _words_of([part]).hashes
            size = min(shingle_words, len(own))
            both.append((size, np.unique(_runs(own, size)) if size else own))
            place = slice(-len(own), None) if touching else slice(len(own))
            touching.append(place if 0 < len(own) < 2 * shingle_words else None)
        parts.append(both)
        own = _words_of([question + "\n" + answer]).hashes
        size = min(shingle_words, len(own))
        wholes.append((size, _runs(own, size) if size else own, touching))
    return ItemIndex(items["item_id"].to_numpy(), parts, wholes, terms, bounds, postings, int(length.max()))


def _expand(offsets: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, the positions offsets[key]:offsets[key + 1], with the index of the key they belong to."""
    n = offsets[keys + 1] - offsets[keys]
    owner = np.repeat(np.arange(len(keys)), n)
    return owner, np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(offsets[keys], n)


def _retrieve(index: ItemIndex, words: Words) -> Iterator[tuple[int, int, int, int, float]]:
    """(text, first word, end word, item, score) of every passage and item whose BM25 reaches the threshold."""
    if not len(index.terms) or not len(words.hashes):
        return
    step = index.passage_words
    n_steps = -(-words.counts // step)
    first_step = np.concatenate([[0], np.cumsum(n_steps)])
    within = np.arange(len(words.hashes)) - words.offsets[words.owners]
    passage = first_step[words.owners] + within // step
    term = np.minimum(np.searchsorted(index.terms, words.hashes), len(index.terms) - 1)
    known = index.terms[term] == words.hashes
    # Passage p covers steps p and p + 1, so each word serves its own passage and the one before.
    earlier = known & (within >= step)
    pair = np.unique(np.concatenate([passage[known], passage[earlier] - 1]) * len(index.terms)
                     + np.concatenate([term[known], term[earlier]]))
    passage, term = pair // len(index.terms), pair % len(index.terms)

    offsets, block, greatest = index.bounds
    n_blocks = (len(index.ids) - 1) // BLOCK_ITEMS + 1
    owner, at = _expand(offsets, term)
    bound = np.bincount(passage[owner] * n_blocks + block[at], greatest[at])
    hopeful = np.flatnonzero(bound >= 1 - 1e-9)
    key_offsets, item, weight = index.postings
    for b in np.unique(hopeful % n_blocks):
        chosen = np.isin(passage, hopeful[hopeful % n_blocks == b] // n_blocks)
        mine, mine_term = passage[chosen], term[chosen]
        names, mine = np.unique(mine, return_inverse=True)
        owner, at = _expand(key_offsets, b * len(index.terms) + mine_term)
        scores = np.bincount(mine[owner] * BLOCK_ITEMS + item[at], weight[at])
        for hit in np.flatnonzero(scores >= 1 - 1e-9):
            p = int(names[hit // BLOCK_ITEMS])
            text = int(np.searchsorted(first_step, p, side="right")) - 1
            start = int(words.offsets[text] + (p - first_step[text]) * step)
            yield (text, start, min(start + 2 * step, int(words.offsets[text + 1])),
                   int(b * BLOCK_ITEMS + hit % BLOCK_ITEMS), float(scores[hit]))


def _overlaps(index: ItemIndex, item: int, passage: np.ndarray) -> list[float]:
    """Share of the item's question and answer shingles that the passage holds; 1 for an empty part.

    A short part has so few shingles that one changed word at its edge would hide it.  If half
    of the item's shingles that touch it are there, it is judged together with the other part.
    """
    out = []
    for size, wanted in index.parts[item]:
        found = np.isin(wanted, _runs(passage, size)).mean() if size and len(passage) >= size else float(not size)
        out.append(float(found))
    size, wanted, touching = index.wholes[item]
    if min(out) < 1 and len(passage) >= size:
        found = np.isin(wanted, _runs(passage, size))
        for i, place in enumerate(touching):
            if place and found[place].mean() >= 0.5:
                out[i] = max(out[i], float(found.mean()))
    return out


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    retrieve: float = 0.5,
    overlap: float = 0.8,
    shingle_words: int = 5,
    batch_items: int = 20_000,
) -> DataFrame:
    """Test items held by each text.

    ``items`` has item_id, question and answer.  A passage is retrieved if its BM25
    score reaches ``retrieve`` times the item's score with itself, and counts if it
    holds at least ``overlap`` of the question's word shingles and of the answer's; a
    part of few words may instead reach it together with the other part.
    Returns ``id_col``, item_id, score (BM25 over the item's own), question_overlap
    and answer_overlap, one row per text and item with the best passage.

    Null or empty texts hold nothing, and items without a word are in nothing.  A
    part of an item that has no word counts as found.  Repeated rows give repeated
    results; other columns are ignored.  Items are indexed in batches of
    ``batch_items``, each with its own word frequencies and its own pass over the
    texts, so their number has no limit.
    """
    items = items.select(F.col("item_id").cast("long").alias("item_id"),
                         *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("question", "answer")))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    n_batches = max(1, -(-items.count() // batch_items))
    schema = "id long, item_id long, score double, question_overlap double, answer_overlap double"

    def searcher(index: ItemIndex):
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                best: dict[tuple[int, int], tuple[float, float, float]] = {}
                for first, _, data, offsets in text_slices(batch.column("text")):
                    words = hash_bare_words(data, offsets)
                    for text, start, end, item, score in _retrieve(index, words):
                        question, answer = _overlaps(index, item, words.hashes[start:end])
                        if question >= overlap and answer >= overlap:
                            key = (first + text, item)
                            best[key] = max(best.get(key, (0.0, 0.0, 0.0)), (score * retrieve, question, answer))
                rows = list(best)
                found = np.array([best[r] for r in rows], dtype=np.float64).reshape(-1, 3)
                ids = batch.column("id").take(pa.array([r[0] for r in rows], pa.int64()))
                named = pa.array(index.ids[[r[1] for r in rows]] if rows else [], pa.int64())
                yield pa.record_batch([ids, named, *(pa.array(found[:, i]) for i in range(3))],
                                      names=["id", "item_id", "score", "question_overlap", "answer_overlap"])
        return search

    found = None
    for n in range(n_batches):
        part = items.filter(F.pmod(F.xxhash64("item_id", "question", "answer"), F.lit(n_batches)) == n)
        rows = part.toPandas()
        rows = rows[(rows["question"] + rows["answer"]).str.strip(" \t\n\v\f\r") != ""].dropna()
        if rows.empty:
            continue
        hits = texts.mapInArrow(searcher(build_index(rows, retrieve, shingle_words)), schema)
        found = hits if found is None else found.union(hits)
    if found is None:
        found = docs.sparkSession.createDataFrame([], schema)
    return found.withColumnRenamed("id", id_col)
