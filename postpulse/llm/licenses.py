"""Find licence notices and texts by the Dice coefficient over word bigrams.

A passage (a line, a paragraph or a whole text) and a licence template are compared as
sets of neighbouring word pairs: twice the shared pairs over the sum of both sizes.
A passage of n pairs can only reach the threshold t with templates of n*t/(2-t) to
n*(2-t)/t pairs, and only if enough of its pairs occur in any template at all; nearly
all passages fail that test, which is made on whole batches of texts at once.

A notice inside a sentence fills no passage of its own.  So runs of word pairs of about
a template's size, wherever they start, are compared with that template too.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.license_texts import TEMPLATES
from postpulse.llm.words import Words, hash_bare_words, shingles, text_slices

SCHEMA = "id long, license string, dice double, start_byte long, end_byte long"


def _pairs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    return shingles(words, 2)


def template_pairs(templates: Mapping[str, tuple[str, ...]]) -> list[tuple[str, np.ndarray, int]]:
    """Licence name, sorted different word pairs and number of all word pairs of each template, smallest first.

    The first paragraph of a longer template counts on its own too, so that a header is
    found at the top of a file of any length.
    """
    out = []
    for name, texts in templates.items():
        for text in sorted({part for text in texts for part in (text, text.partition("\n\n")[0])}):
            data = np.frombuffer(text.encode(), dtype=np.uint8)
            pairs = _pairs(hash_bare_words(data, np.array([0, len(data)])))[0]
            out.append((name, np.unique(pairs), len(pairs)))
    return sorted(out, key=lambda t: (len(t[1]), t[0]))


def _passage_bounds(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Start offsets of lines, of paragraphs (between empty lines) and of whole texts, with the end of the slice."""
    ends = np.flatnonzero(data == 0x0A) + 1
    yield np.unique(np.concatenate([offsets, ends]))
    yield np.unique(np.concatenate([offsets, ends[np.isin(ends, ends + 1)]]))
    yield np.unique(offsets)


def _best_window(pairs: np.ndarray, wanted: np.ndarray, starts: np.ndarray, longest: int) -> tuple[float, int, int, int]:
    """Dice coefficient, number of shared pairs, start and end of the run of pairs closest to ``wanted`` that begins at one of ``starts``."""
    order = np.argsort(pairs, kind="stable")
    earlier = np.full(len(pairs), -1)
    same = pairs[order[1:]] == pairs[order[:-1]]
    earlier[order[1:][same]] = order[:-1][same]
    shared = np.isin(pairs, wanted)
    best = (0.0, 0, 0, 0)
    for start in starts.tolist():
        new = earlier[start : start + longest] < start
        n_shared = np.cumsum(new & shared[start : start + longest])
        dice = 2 * n_shared / (np.cumsum(new) + len(wanted))
        end = int(np.argmax(dice))
        if dice[end] > best[0]:
            best = (float(dice[end]), int(n_shared[end]), start, start + end + 1)
        if best[0] == 1:
            break
    return best


def _windows(
    pairs: np.ndarray, at: np.ndarray, hits: np.ndarray, places: np.ndarray,
    known: list[tuple[str, np.ndarray, int]], members: list[np.ndarray], threshold: float,
) -> Iterator[tuple[str, float, int, int, int, int]]:
    """(licence, dice, shared pairs, text, first pair, end pair) of runs of pairs that match a template.

    ``hits`` are the positions of pairs that occur in any template, ``places`` their places among all
    templates' pairs, and ``members`` tells for each template which of those pairs it has.
    """
    owners = np.searchsorted(at, hits, side="right") - 1
    for (name, wanted, length), member in zip(known, members):
        fewest = max(1, int(np.ceil(len(wanted) * threshold / (2 - threshold) - 1e-9)))
        longest = int(length * (2 - threshold) / threshold + 1e-9)
        mine = np.flatnonzero(member[places])
        if len(mine) < fewest:
            continue
        first, last = mine[: len(mine) - fewest + 1], mine[fewest - 1 :]
        first = first[(hits[last] - hits[first] < longest) & (owners[last] == owners[first])]
        starts, texts = hits[first], owners[first]
        i = 0
        while i < len(starts):
            begin, text = int(starts[i]), int(texts[i])
            stop = int(np.searchsorted(starts, min(begin + longest, at[text + 1])))
            dice, n_shared, start, end = _best_window(pairs[begin : min(begin + 2 * longest, at[text + 1])], wanted,
                                                      starts[i:stop] - begin, longest)
            if dice >= threshold:
                yield name, dice, n_shared, text, begin + start, begin + end
                stop = int(np.searchsorted(starts, begin + end))
            i = max(stop, i + 1)


def _closest(matches: list[tuple[str, float, int, int, int]]) -> dict[str, tuple[float, int, int]]:
    """Best match (dice, start, end) of each licence among a text's (licence, dice, shared pairs, start, end).

    Where matches of several licences overlap, as those of two versions do, only the one that
    shares most with its template counts; equally good ones all count.
    """
    if len({name for name, *_ in matches}) > 1:
        taken = np.full(max(end for *_, end in matches), -1)
        names = {name: i for i, name in enumerate(sorted({name for name, *_ in matches}))}
        kept = set()
        for _, group in groupby(sorted(matches, key=lambda m: (-m[2], -m[1])), key=lambda m: (m[2], m[1])):
            free = [m for m in group if np.isin(taken[m[3] : m[4]], (-1, names[m[0]])).all()]
            for name, _, _, start, end in free:
                taken[start:end] = names[name]
            kept.update(free)
        matches = [m for m in matches if m in kept]
    best: dict[str, tuple[float, int, int]] = {}
    for name, dice, _, start, end in matches:
        if dice > best.get(name, (0.0,))[0]:
            best[name] = (dice, start, end)
    return best


def find_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    templates: Mapping[str, tuple[str, ...]] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Licences named or quoted in each text, where, and how closely.

    Returns ``id_col``, license, dice, and the byte range of the best matching passage;
    one row per text and licence, none for texts without a licence.  Where several licences
    fit the same words, only the closest counts.  Of equally good
    passages the first counts, a line before its paragraph, and both before a part of a line.  Case, punctuation and line
    breaks are ignored.  Null and empty texts have no licence; repeated rows repeat their
    results; other columns are ignored.
    """
    known = template_pairs(templates)
    if not known:
        raise ValueError("no licence templates")
    sizes = np.array([len(pairs) for _, pairs, _ in known])
    all_pairs = np.unique(np.concatenate([pairs for _, pairs, _ in known]))
    members = [np.isin(all_pairs, pairs) for _, pairs, _ in known]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matches: dict[int, list[tuple[str, float, int, int, int]]] = defaultdict(list)
            for first, _, data, offsets in text_slices(batch.column("text")):
                hit = np.zeros(0, dtype=bool)
                for bounds in _passage_bounds(data, offsets):
                    if len(bounds) < 2:
                        continue
                    words = hash_bare_words(data, bounds)
                    pairs, at = _pairs(words)
                    if not len(pairs):
                        continue
                    place = np.minimum(np.searchsorted(all_pairs, pairs), len(all_pairs) - 1)
                    hit = all_pairs[place] == pairs
                    hits = np.concatenate([[0], np.cumsum(hit)])
                    # Repeats only raise the number of hits, and a template is no smaller than the smallest.
                    hopeful = np.flatnonzero(2 * np.diff(hits[at]) >= threshold * sizes[0])
                    for p in hopeful:
                        own = np.unique(pairs[at[p] : at[p + 1]])
                        low, high = np.searchsorted(sizes, [len(own) * threshold / (2 - threshold) - 1e-9,
                                                            len(own) * (2 - threshold) / threshold + 1e-9])
                        for name, wanted, _ in known[low:high]:
                            n_shared = int(np.isin(own, wanted, assume_unique=True).sum())
                            dice = 2 * n_shared / (len(own) + len(wanted))
                            if dice >= threshold:
                                row = int(np.searchsorted(offsets, bounds[p], side="right")) - 1
                                matches[first + row].append((name, dice, n_shared, int(bounds[p] - offsets[row]),
                                                             int(bounds[p + 1] - offsets[row])))
                # The last bounds are those of whole texts.
                if hit.any():
                    hit = np.flatnonzero(hit)
                    for name, dice, n_shared, text, start, end in _windows(
                            pairs, at, hit, place[hit], known, members, threshold):
                        row = int(np.searchsorted(offsets, bounds[text], side="right")) - 1
                        word = words.offsets[text] - at[text]
                        matches[first + row].append((name, dice, n_shared, int(words.starts[word + start] - offsets[row]),
                                                     int(words.ends[word + end] - offsets[row])))
            best = {(row, name): match for row, own in matches.items() for name, match in _closest(own).items()}
            found = sorted(best)
            yield pa.record_batch({
                "id": batch.column("id").take(pa.array([r for r, _ in found], pa.int64())),
                "license": pa.array([name for _, name in found], pa.string()),
                **{c: pa.array([best[k][i] for k in found], t) for i, (c, t) in enumerate(
                    [("dice", pa.float64()), ("start_byte", pa.int64()), ("end_byte", pa.int64())])}})

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(scan, SCHEMA).withColumnRenamed("id", id_col)
