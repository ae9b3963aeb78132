"""Near-duplicate texts: a Jaccard join on word shingles through a MinHash forest.

Every distinct text has a signature of ``longest_prefix`` MinHash values in each of
``trees`` trees.  A tree is a trie: texts whose signatures begin with the same values lie
under one node.  The search starts with whole signatures, where nearly all neighbours are
true copies, and links those it finds.  Then prefixes are shortened, but only nodes whose
texts aren't all linked yet are searched again.  It stops at the greatest length at which a pair
that is just similar enough shares a node with the target probability.

Sharing a node isn't enough to be linked: pages of one template often do.  The nodes' texts are
therefore compared by sketches first, two bits of each MinHash value, which tell a
similarity of 0.5 from one of 0.8.  Only groups that arise from such links are compared exactly, text by
text, and only exact links count.

Scale: sketches are shuffled for texts that share a node, texts once, to their own group.
A node or group larger than a block is cut into blocks and every pair of blocks is dealt out by
itself, which returns one row per text, never pairs; so none has to fit one task and no link is lost.  Copies of
one text are counted, not compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.tables import write_table
from postpulse.llm.words import hash_words, mix, shingles, text_slices
from postpulse.operators.components import connected_components
from postpulse.session import materialize

_SEEDS = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 4096, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# Texts per task, on average, when sketches are compared.
_TASK_ROWS = 20_000


def prefix_length(threshold: float, recall: float, trees: int, longest: int) -> int:
    """Longest signature prefix that finds a pair at the threshold with the target probability."""
    length = longest
    while length > 1 and 1 - (1 - threshold**length) ** trees < recall:
        length -= 1
    return length


def signatures(column: pa.Array, shingle_words: int, n_hashes: int) -> tuple[np.ndarray, np.ndarray]:
    """MinHash values of each text, cut to 8 bits (texts x hashes), and which texts have a word."""
    rows, filled = [], []
    for first, end, data, offsets in text_slices(column):
        values, bounds = shingles(hash_words(data, offsets), shingle_words)
        has = np.diff(bounds) > 0
        out = np.zeros((end - first, n_hashes), dtype=np.uint8)
        if has.any():
            starts = bounds[:-1][has]
            for i in range(n_hashes):
                # The high half of an odd multiple orders the shingles anew for each seed.
                out[has, i] = mix(np.minimum.reduceat(values * _SEEDS[i], starts)).astype(np.uint8)
        rows.append(out)
        filled.append(has)
    if not rows:
        return np.zeros((0, n_hashes), dtype=np.uint8), np.zeros(0, dtype=bool)
    return np.concatenate(rows), np.concatenate(filled)


def sketches(values: np.ndarray) -> np.ndarray:
    """Two bits of each value, 32 values to a word (texts x words)."""
    padded = np.zeros((len(values), -(-values.shape[1] // 32) * 32), dtype=np.uint64)
    padded[:, : values.shape[1]] = values & 3
    shifts = np.arange(0, 64, 2, dtype=np.uint64)
    return np.bitwise_or.reduce(padded.reshape(len(values), -1, 32) << shifts, axis=2)


def most_differences(threshold: float, n_hashes: int) -> int:
    """Differing values in the sketches of two texts at the threshold; one pair in 30,000 has more."""
    differ = 0.75 * (1 - threshold)
    return int(n_hashes * differ + 4 * (n_hashes * differ * (1 - differ)) ** 0.5)


def _binary(rows: np.ndarray) -> pa.Array:
    """Each row's bytes."""
    rows = np.ascontiguousarray(rows)
    width = rows.shape[1] * rows.itemsize
    return pa.Array.from_buffers(pa.binary(width), len(rows), [None, pa.py_buffer(rows.tobytes())]).cast(pa.binary())


def _join_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Labels after the rows in ``left`` and ``right`` have been linked pair by pair; the smallest label stays."""
    parent = np.arange(labels.max() + 1)
    while len(left):
        a, b = parent[labels[left]], parent[labels[right]]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        apart = parent[labels[left]] != parent[labels[right]]
        left, right = left[apart], right[apart]
    return parent[labels]


def _sketch_linker(most: int):
    """Links groups of texts that share a node and have similar sketches; one row per group that joins another.

    In signature order, each text is compared with the next one, the one after it, and so on to the end of
    the node, unless both are in one group by then.
    """

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by([("part", "ascending"), ("tail", "ascending")]).combine_chunks()
        part, side = table["part"].to_numpy(), table["side"].to_numpy()
        roots, labels = np.unique(table["root"].to_numpy(), return_inverse=True)
        sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), dtype=np.uint64).reshape(len(table), -1)
        start = labels
        rows, step = np.arange(len(table)), 1
        while len(rows := rows[rows + step < len(table)]) and len(rows := rows[part[rows] == part[rows + step]]):
            # Side 0 is a block compared with itself, 1 and 2 are two blocks compared with each other.
            new = rows[(labels[rows] != labels[rows + step]) & ((side[rows] == 0) | (side[rows] != side[rows + step]))]
            bits = sketch[new] ^ sketch[new + step]
            differ = np.bitwise_count((bits | bits >> np.uint64(1)) & np.uint64(0x5555555555555555)).sum(axis=1)
            new = new[differ <= most]
            if len(new):
                labels = _join_labels(labels, new, new + step)
            step += 1
        edges = np.unique(np.stack([start, labels], axis=1)[start != labels], axis=0)
        return pa.table({"a": pa.array(roots[edges[:, 0]], pa.int64()), "b": pa.array(roots[edges[:, 1]], pa.int64())})

    return link


def candidate_groups(reps: DataFrame, *, trees: int, longest: int, shortest: int, most: int, block_rows: int) -> DataFrame:
    """Group (``root``) of each text (``node``) that has a similar sketch under one of its trie nodes.

    ``reps`` has a row per text: rep, signature (``longest`` values of a byte for each tree) and sketch.
    """
    links = groups = None
    for length in sorted({longest, shortest}, reverse=True):
        start = F.col("tree") * longest + 1
        known = reps.select("rep", "signature", F.col("rep").alias("root")) if groups is None else (
            reps.select("rep", "signature").join(groups.withColumnRenamed("node", "rep"), "rep", "left")
            .select("rep", "signature", F.coalesce("root", "rep").alias("root")))
        placed = (known.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))))
                  .select("rep", "root", F.xxhash64("tree", F.substring("signature", start, F.lit(length))).alias("trie"),
                          F.substring("signature", start + length, F.lit(longest - length)).alias("tail")))
        nodes = write_table(placed.groupBy("trie").agg(F.count("*").alias("n"), F.min("root").alias("low"), F.max("root").alias("high"))
                            .filter("low <> high").select("trie", F.ceil(F.col("n") / block_rows).cast("int").alias("n_blocks"), "n"),
                            "near-nodes")
        # Blocks of one node meet in the last pass only; before it, other trees link most of them.
        meets = F.sequence(F.lit(0), F.col("n_blocks") - 1) if length == shortest else F.array("block")
        rows = nodes.agg(F.sum(F.col("n") * (F.col("n_blocks") if length == shortest else 1))).first()[0] or 0
        first, second = F.least("block", "other"), F.greatest("block", "other")
        dealt = (placed.join(nodes, "trie").withColumn("block", F.pmod(F.xxhash64("rep", "trie"), "n_blocks").cast("int"))
                 .withColumn("other", F.explode(meets))
                 .select("rep", "root", "tail", F.xxhash64("trie", first, second).alias("part"),
                         F.when(F.col("block") == F.col("other"), 0).when(F.col("block") < F.col("other"), 1).otherwise(2).alias("side")))
        compared = (dealt.join(reps.select("rep", "sketch"), "rep")
                    .select(F.pmod("part", F.lit(rows // _TASK_ROWS + 1)).alias("task"), "part", "side", "root", "tail", "sketch")
                    .groupBy("task").applyInArrow(_sketch_linker(most), "a long, b long"))
        links = write_table(compared if links is None else links.union(compared), "near-links")
        groups = write_table(connected_components(links), "near-groups")
    return groups


def _similar(left: list[str], right: list[str] | None, shingle_words: int, threshold: float) -> np.ndarray:
    """Which texts of ``left`` reach the threshold with which of ``right`` (or of ``left``)."""
    texts = left if right is None else left + right
    sets = []
    for _, _, data, offsets in text_slices(pa.array(texts, pa.large_string())):
        values, bounds = shingles(hash_words(data, offsets), shingle_words)
        sets += [np.unique(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    sizes = np.array([len(s) for s in sets], dtype=np.float64)
    owner = np.repeat(np.arange(len(sets)), sizes.astype(np.int64))
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    new = np.concatenate([[True], values[1:] != values[:-1]])
    ids = np.cumsum(new) - 1
    shared = np.bincount(ids)[ids] > 1  # a shingle of one text adds to no intersection
    owner, ids = owner[shared], ids[shared]
    n_left = len(left)
    common = np.zeros((n_left, len(texts) - n_left if right is not None else n_left), dtype=np.float32)
    # Intersections are a product of 0/1 matrices, taken over slabs of shingles.
    slab = max(256, (16 << 20) // max(1, 4 * len(texts)))
    cuts = np.unique(ids)
    for at in range(0, len(cuts), slab):
        part = cuts[at : at + slab]
        a, b = np.searchsorted(ids, part[0]), np.searchsorted(ids, part[-1], side="right")
        has = np.zeros((len(texts), len(part)), dtype=np.float32)
        has[owner[a:b], np.searchsorted(part, ids[a:b])] = 1
        common += has[:n_left] @ (has if right is None else has[n_left:]).T
    other = sizes if right is None else sizes[n_left:]
    union = sizes[:n_left, None] + other[None, :] - common
    out = common >= threshold * union - 1e-9
    if right is None:
        np.fill_diagonal(out, False)
    return out


def _local_roots(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Smallest id reachable from each text over the links within one block pair."""
    roots = ids.copy()
    while True:
        least = np.minimum(roots, np.where(linked, roots[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (least == roots).all():
            return roots
        roots = least


def _verifier(shingle_words: int, threshold: float):
    """Compares the texts of one group, or of one pair of its blocks; one row per text."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        first, second = table["first"][0].as_py(), table["second"][0].as_py()
        ids = table["rep"].to_numpy()
        copies = table["n_copies"].to_numpy()
        texts = table["text"].to_pylist()
        if first == second:
            linked = _similar(texts, None, shingle_words, threshold)
        else:
            block = table["block"].to_numpy()
            order = np.argsort(block != first, kind="stable")
            ids, copies = ids[order], copies[order]
            n_left = int((block == first).sum())
            texts = [texts[i] for i in order]
            linked = np.zeros((len(ids), len(ids)), dtype=bool)
            if 0 < n_left < len(ids):
                linked[:n_left, n_left:] = _similar(texts[:n_left], texts[n_left:], shingle_words, threshold)
                linked |= linked.T
        return pa.table({"rep": pa.array(ids, pa.int64()), "root": pa.array(_local_roots(linked, ids), pa.int64()),
                         "links": pa.array(linked @ copies, pa.int64())})

    return compare


def near_duplicate_classes(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.99,
    trees: int = 25,
    longest_prefix: int = 12,
    block_rows: int = 1000,
) -> DataFrame:
    """Class and number of links of every document.

    Two texts are linked if the Jaccard similarity of their sets of word
    shingles reaches ``threshold``; a class is what links connect.  Returns one
    row per distinct id: ``id_col``, ``class_id`` (the smallest id of the class),
    ``n_links`` (linked documents, copies of the same text included) and ``text_hash``
    (``xxhash64`` of the text that was compared).

    Texts under ``shingle_words`` words have one shingle, all their words.  Null
    texts and texts without a word are in no class but their own.  Rows with a
    null id are left out; rows that repeat an id count once, with the smallest
    of its texts.  Other columns are ignored.
    """
    length = prefix_length(threshold, recall, trees, longest_prefix)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).filter("id is not null")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, filled = signatures(batch.column("text"), shingle_words, trees * longest_prefix)
            yield pa.record_batch({
                **{c: batch.column(c) for c in ("id", "k1", "k2")},
                "filled": pa.array(filled), "signature": _binary(values), "sketch": _binary(sketches(values))})

    signed = write_table(
        texts.select("id", "text", F.xxhash64("text").alias("k1"), F.xxhash64(F.lit(1), "text").alias("k2"))
        .mapInArrow(sign, "id long, k1 long, k2 long, filled boolean, signature binary, sketch binary"), "near-signatures")
    one_text = signed.groupBy("id").agg(F.min(F.struct("k1", "k2", "filled")).alias("t")).select("id", "t.*")
    groups = (one_text.filter("filled").groupBy("k1", "k2")
              .agg(F.min("id").alias("rep"), F.count("*").alias("n_copies")))

    # One text per set of copies takes part in the search.
    reps = write_table(groups.join(signed.select(F.col("id").alias("rep"), "k1", "k2", "signature", "sketch"), ["k1", "k2", "rep"])
                       .dropDuplicates(["k1", "k2", "rep"]), "near-texts")
    candidates = candidate_groups(reps, trees=trees, longest=longest_prefix, shortest=length,
                                  most=most_differences(threshold, trees * longest_prefix), block_rows=block_rows)
    sizes = candidates.groupBy("root").agg(F.ceil(F.count("*") / F.lit(block_rows)).cast("int").alias("n_blocks"))
    # A text of a group in n blocks meets each of them: n rows, one for n = 1.
    dealt = (candidates.join(sizes, "root")
             .withColumn("block", F.pmod(F.xxhash64("node"), F.col("n_blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
             .select(F.col("node").alias("rep"), "root", "block", F.least("block", "other").alias("first"),
                     F.greatest("block", "other").alias("second")))
    chosen = dealt.join(reps.select("rep", "n_copies", "k1", "k2"), "rep")
    named = texts.select(F.col("id").alias("rep"), "text", F.xxhash64("text").alias("k1"),
                         F.xxhash64(F.lit(1), "text").alias("k2"))
    with_text = (chosen.join(named, ["rep", "k1", "k2"]).dropDuplicates(["rep", "k1", "k2", "first", "second"])
                 .select("root", "first", "second", "block", "rep", "n_copies", "text"))
    compared = materialize(
        with_text.groupBy("root", "first", "second")
        .applyInArrow(_verifier(shingle_words, threshold), "rep long, root long, links long"))

    roots = connected_components(compared.select(F.col("rep").alias("a"), F.col("root").alias("b")).filter("a <> b"))
    links = compared.groupBy("rep").agg(F.sum("links").alias("links"))
    classes = (groups.join(links, "rep", "left").join(roots.withColumnRenamed("node", "rep"), "rep", "left")
               .select("k1", "k2", F.coalesce("root", "rep").alias("class_id"),
                       (F.coalesce("links", F.lit(0)) + F.col("n_copies") - 1).alias("n_links")))
    own = F.col("filled")
    return (one_text.join(classes, ["k1", "k2"], "left")
            .select(F.col("id").alias(id_col),
                    F.when(own, F.col("class_id")).otherwise(F.col("id")).alias("class_id"),
                    F.when(own, F.col("n_links")).otherwise(F.lit(0)).cast("long").alias("n_links"), F.col("k1").alias("text_hash")))
