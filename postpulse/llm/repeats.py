"""Remove long passages that occur more than once, in whatever documents.

In suffix order, a passage's earlier and later occurrences are the nearest suffixes
with a smaller and a larger text position that share its first ``length`` bytes.  Only
whether they share that many bytes matters here, so suffixes are classed by a hash of
their first ``length`` bytes, and a class's smallest position stands for the previous
occurrence.  No global suffix array is needed, and classes are plain aggregations that
combine before the shuffle, however often a passage occurs.

One hash per byte of the corpus would still be far too much to shuffle.  So each
document is first cut into blocks: every passage of ``length`` bytes names as its anchor
the smallest hash of the ``GRAM`` -byte strings inside it, and neighbouring passages with
the same anchor form a block.  Equal passages have equal anchors, wherever they stand:

* a block whose anchor occurs nowhere else holds no repeat;
* a block that occurs as a whole elsewhere is all repeats;
* of the rest, one copy of each distinct block is cut into cells of ``CELL`` passages, at
  fixed distances from the anchor, and treated alike: a cell that occurs elsewhere is all
  repeats, one whose inner bytes (those common to its passages) do not is none, and only
  the few cells in between are compared passage by passage.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.tables import write_table
from postpulse.llm.words import RangeHash, as_long, text_slices

GRAM = 64
CELL = 32
# A block that makes up more than this share of all that share an anchor is common; there are at most 1,000 such blocks.
COMMON_SHARE = 0.001
# A slice's positions take the low bits of a sort key; longer documents are cut with an overlap.
_POSITION_BITS = 24
_PIECE = 1 << 23


def _least_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` values, by doubling."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def find_blocks(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Blocks of a slice: one array each for the text, the start in
    the text, the number of passages, the anchor's distance from the start, the anchor's
    hash and the hash of the block's bytes."""
    empty = np.zeros(0, dtype=np.int64)
    if len(data) < length:
        return empty, empty, empty, empty, empty.view(np.uint64), empty.view(np.uint64)
    hashes = RangeHash(data)
    places = np.arange(len(data) - GRAM + 1)
    grams = hashes.of(places, places + GRAM)
    low = np.uint64((1 << _POSITION_BITS) - 1)
    anchors = (_least_in_window((grams & ~low) | places.astype(np.uint64), length - GRAM + 1) & low).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(anchors)]
    inside = np.flatnonzero(np.arange(len(anchors)) + length <= offsets[text + 1])
    if not len(inside):
        return empty, empty, empty, empty, empty.view(np.uint64), empty.view(np.uint64)
    cut = np.flatnonzero((np.diff(inside) != 1) | (np.diff(anchors[inside]) != 0) | (np.diff(text[inside]) != 0)) + 1
    first = inside[np.concatenate([[0], cut])]
    last = inside[np.concatenate([cut, [len(inside)]]) - 1]
    return (text[first], first - offsets[text[first]], last - first + 1, anchors[first] - first, grams[anchors[first]],
            hashes.of(first, last + length))


def _pieces(column: pa.Array, length: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Slices of a column (first row, bytes before the piece, bytes, offsets); a very long text comes in several."""
    for first, _, data, offsets in text_slices(column):
        if len(data) <= _PIECE:
            yield first, 0, data, offsets
            continue
        for start in range(0, len(data) - length + 1, _PIECE):
            part = data[start : start + _PIECE + length - 1]
            yield first, start, part, np.array([0, len(part)])


def _blocks_of(length: int):
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, before, data, offsets in _pieces(batch.column("text"), length):
                text, start, n, lead, anchor, cover = find_blocks(data, offsets, length)
                rows = pa.array(first + text)
                yield pa.record_batch({
                    **{c: batch.column(c).take(rows) for c in ("id", "k1", "k2")},
                    "start": pa.array(start + before, pa.int64()), "n": pa.array(n, pa.int32()),
                    "lead": pa.array(lead, pa.int32()), "anchor": pa.array(as_long(anchor)),
                    "cover": pa.array(as_long(cover))})
    return blocks


def _bytes_of(length: int):
    """The bytes of each listed block of a text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                data = batch.column("text")[row].as_py().encode()
                blocks = pa.RecordBatch.from_struct_array(batch.column("blocks")[row].values)
                found = [data[a : a + n + length - 1] for a, n in zip(*(blocks.column(c).to_pylist() for c in ("start", "n")))]
                same = {c: pa.array([batch.column(c)[row].as_py()] * len(found), pa.int64()) for c in ("id", "k1", "k2")}
                yield pa.record_batch({**same, **{c: blocks.column(c) for c in ("start", "n", "lead", "anchor", "cover")},
                                       "bytes": pa.array(found, pa.binary())})
    return cut


def _cells_of(length: int):
    """Cells of each block: passages ``a`` to ``b`` of it, with hashes of all their bytes and of those they share."""

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_all, lead_all = (batch.column(c).to_numpy().astype(np.int64) for c in ("n", "lead"))
            for first, end, data, offsets in text_slices(batch.column("bytes")):
                n, lead = n_all[first:end], lead_all[first:end]
                lowest, highest = -lead // CELL, (n - 1 - lead) // CELL
                many = highest - lowest + 1
                block = np.repeat(np.arange(end - first), many)
                cell = np.arange(len(block)) - np.repeat(np.cumsum(many) - many, many) + lowest[block]
                start = cell * CELL + lead[block]
                a, b = np.maximum(start, 0), np.minimum(start + CELL, n[block]) - 1
                hashes, base = RangeHash(data), offsets[block]
                rows = pa.array(first + block)
                yield pa.record_batch({
                    **{c: batch.column(c).take(rows) for c in ("id", "k1", "k2", "start", "anchor", "cover")},
                    "cell": pa.array(cell, pa.int32()), "a": pa.array(a, pa.int32()), "b": pa.array(b, pa.int32()),
                    "inner": pa.array(as_long(hashes.of(base + start + CELL - 1, base + start + length))),
                    "whole": pa.array(as_long(hashes.of(base + a, base + b + length)))})
    return cells


def _passages_of(length: int):
    """Hashes of the single passages of the listed cells of each block."""

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column("bytes")):
                hashes = RangeHash(data)
                part = batch.column("cells").slice(first, end - first)
                ranges = part.flatten()
                block = np.repeat(np.arange(end - first), part.value_lengths().to_numpy())
                a, b = (ranges.field(i).to_numpy().astype(np.int64) for i in (0, 1))
                n = b - a + 1
                which = np.repeat(block, n)
                at = np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(a, n)
                place = offsets[which] + at
                rows = pa.array(first + which)
                yield pa.record_batch({
                    **{c: batch.column(c).take(rows) for c in ("id", "k1", "k2", "start", "anchor", "cover")},
                    "at": pa.array(at, pa.int32()), "passage": pa.array(as_long(hashes.of(place, place + length)))})
    return passages


def _merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Union of ranges as disjoint, maximal ones in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def repeated_ranges(docs: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """Passages to remove from each text that has any, by the text's keys k1 and k2.

    ``marks`` lists ranges (first and last) of passage starts, in bytes.
    """
    place = "id long, k1 long, k2 long, start long"
    blocks = write_table(docs.select("id", "k1", "k2", "text").mapInArrow(
        _blocks_of(length), f"{place}, n int, lead int, anchor long, cover long"), "repeat-blocks")
    here = F.struct("id", "k1", "k2", "start")
    distinct = blocks.groupBy("anchor", "cover").agg(
        F.count("*").alias("copies"), F.min(F.struct("id", "k1", "k2", "start", "n", "lead")).alias("first"))
    anchors = distinct.groupBy("anchor").agg(F.count("*").alias("covers"), F.sum("copies").alias("uses")).filter("uses > 1")
    shared = write_table(distinct.join(anchors, "anchor"), "repeat-anchors")

    # One copy of each block that shares its anchor with different blocks, with its bytes.
    wanted = (shared.filter("covers > 1").select("anchor", "cover", "first.*").groupBy("k1", "k2")
              .agg(F.collect_list(F.struct("start", "n", "lead", "anchor", "cover")).alias("blocks")))
    pieces = write_table(
        docs.select("id", "k1", "k2", "text").join(wanted, ["k1", "k2"]).dropDuplicates(["k1", "k2"])
        .mapInArrow(_bytes_of(length), f"{place}, n int, lead int, anchor long, cover long, bytes binary"), "repeat-pieces")
    cells = write_table(pieces.mapInArrow(
        _cells_of(length), f"{place}, anchor long, cover long, cell int, a int, b int, inner long, whole long"), "repeat-cells")
    kinds = cells.groupBy("anchor", "cell", "inner", "whole").agg(
        F.count("*").alias("n_whole"), F.min(F.struct("id", "k1", "k2", "start", "cover")).alias("one"))
    mixed = kinds.groupBy("anchor", "cell", "inner").agg(F.count("*").alias("n_kinds"))
    judged = cells.join(kinds.join(mixed, ["anchor", "cell", "inner"]).filter("n_whole > 1 or n_kinds > 1"),
                        ["anchor", "cell", "inner", "whole"])
    is_one = F.col("cover") == F.col("one.cover")
    repeats = judged.filter(~is_one if keep_first else F.col("n_whole") > 1).select("anchor", "cover", "a", "b")

    listed = judged.filter(is_one & (F.col("n_kinds") > 1)).groupBy("anchor", "cover").agg(
        F.collect_list(F.struct("a", "b")).alias("cells"))
    passages = write_table(
        pieces.join(listed, ["anchor", "cover"])
        .mapInArrow(_passages_of(length), f"{place}, anchor long, cover long, at int, passage long"), "repeat-passages")
    position = F.struct("id", "k1", "k2", F.col("start") + F.col("at"))
    classes = passages.groupBy("anchor", "passage").agg(F.count("*").alias("n"), F.min(position).alias("earliest")).filter("n > 1")
    again = passages.join(classes, ["anchor", "passage"])
    if keep_first:
        again = again.filter(position > F.col("earliest"))
    partly = (repeats.union(again.select("anchor", "cover", "at", "at")).groupBy("anchor", "cover")
              .agg(F.collect_set(F.struct("a", "b")).alias("ranges")))

    whole = (here > F.struct("first.id", "first.k1", "first.k2", "first.start")) if keep_first else F.col("copies") > 1
    all_of_it = F.array(F.struct(F.lit(0).alias("a"), (F.col("n") - 1).alias("b")))
    ranges = F.when(whole, all_of_it).otherwise(F.col("ranges"))
    known = (shared.select("anchor", "cover", "copies", "first").join(partly, ["anchor", "cover"], "left")
             .filter((F.col("copies") > 1) | F.col("ranges").isNotNull()))
    # The few common blocks are sent to all tasks; a join by key would put each one's copies in one task.
    total = shared.agg(F.sum("copies")).first()[0] or 0
    common = F.col("copies") > F.lit(total * COMMON_SHARE)
    few = F.broadcast(known.filter(common))
    everywhere = F.broadcast(shared.filter(common).select("anchor", "cover"))
    hits = blocks.join(few, ["anchor", "cover"]).unionByName(
        blocks.join(everywhere, ["anchor", "cover"], "left_anti").join(known.filter(~common), ["anchor", "cover"]))
    return (hits.filter(whole | F.col("ranges").isNotNull()).select("k1", "k2", "start", F.explode(ranges).alias("r"))
            .groupBy("k1", "k2").agg(F.collect_set(F.struct(
                (F.col("start") + F.col("r.a")).alias("first"), (F.col("start") + F.col("r.b")).alias("last"))).alias("marks")))


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, length: int = 400, keep_first: bool = True
) -> DataFrame:
    """Texts without their repeated passages.

    A passage is any string of ``length`` bytes (UTF-8) inside one text; passages may
    overlap.  With ``keep_first`` every byte covered by a passage that occurs earlier
    goes, earlier meaning in a text with a smaller id, or before it in the same text;
    without it, all occurrences go.  Passages are judged on the texts as given.

    Returns a row per input row: ``id_col``, n_bytes, spans (removed byte ranges, end
    exclusive, disjoint and maximal) and kept (the other bytes, joined; a cut may split a
    character, so they are binary).  Null texts count as empty.  Rows that repeat both id and
    text are copies of each other and are treated alike; with ``keep_first`` all of them
    stay.  Null ids come first.  Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    own = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"), F.xxhash64(F.lit(1), id_col, text).alias("k1"),
                      F.xxhash64(F.lit(2), text, id_col).alias("k2"))
    marks = repeated_ranges(own, length, keep_first)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, spans, kept = [], [], []
            for item, found in zip(batch.column("text"), batch.column("marks").to_pylist()):
                data = item.as_py().encode()
                ranges = _merged([(mark["first"], mark["last"] + length) for mark in found or ()])
                edges = [0, *(edge for r in ranges for edge in r), len(data)]
                sizes.append(len(data))
                spans.append([{"start": a, "end": b} for a, b in ranges])
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.record_batch({
                "id": batch.column("id"), "n_bytes": pa.array(sizes, pa.int64()),
                "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                "kept": pa.array(kept, pa.binary())})

    return (own.join(marks, ["k1", "k2"], "left").select("id", "text", "marks")
            .mapInArrow(cut, "id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")
            .withColumnRenamed("id", id_col))
