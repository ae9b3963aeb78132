"""Mix sources to target weights by iterative proportional fitting, then sample by the fitted probabilities.

The corpus is summed up to one cell per combination of, say, source, language and
topic.  Raking scales the cells' weights to one margin after the other until all
margins have their target shares at once.  A document's weight is then the probability
that it is kept, so the sample's expected token shares are the targets.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.words import hash_words, text_slices
from postpulse.session import materialize

# Values of one margin with a target of their own; all others share one cell value.
MAX_VALUES = 1000
OTHER = "(other)"
ADDED = ("mix_topic", "mix_tokens", "mix_probability", "mix_gap")
SKETCH_SIZE = 64


@dataclass
class Raked:
    """Cells with their tokens and keeping ``probability``, and how far any margin share stayed off its target."""

    cells: pd.DataFrame
    error: float


def rake(cells: pd.DataFrame, targets: Mapping[str, Mapping[str, float]], share: float,
         rounds: int = 200, tolerance: float = 1e-6) -> Raked:
    """Keeping probability per cell such that ``share`` of the tokens stay and each margin meets its targets.

    Probabilities never exceed 1: cells that reach it are held there and the others
    make up for them.  Targets that no mix can meet leave an error, which is returned.
    """
    tokens = cells["tokens"].to_numpy(dtype=np.float64)
    keep = np.full(len(cells), share)
    wanted_total = share * tokens.sum()
    codes, goals = [], []
    for name, shares in targets.items():
        code, values = pd.factorize(cells[name])
        goal = np.array([shares.get(v, 0.0) for v in values], dtype=np.float64)
        codes.append(code)
        goals.append(goal / max(goal.sum(), 1e-300) * wanted_total)
    error = 0.0
    for _ in range(rounds if wanted_total > 0 else 0):
        for code, goal in zip(codes, goals):
            now = np.bincount(code, keep * tokens, minlength=len(goal))
            keep = np.minimum(keep * np.divide(goal, now, out=np.ones_like(goal), where=now > 0)[code], 1.0)
        error = max(np.abs(np.bincount(c, keep * tokens, minlength=len(g)) - g).max() for c, g in zip(codes, goals))
        error /= wanted_total
        if error < tolerance:
            break
    return Raked(cells.assign(probability=keep), float(error))


def tempered_targets(cells: pd.DataFrame, margins: list[str], power: float) -> dict[str, dict[str, float]]:
    """Targets that flatten the corpus: each cell's token share to a power under 1, summed up per margin.

    They come from one reweighted table, so one mix meets all of them.  Cells that stand for
    several bring the sum of their weights in a column ``weight``.
    """
    flat = cells if "weight" in cells else cells.assign(weight=np.power(cells["tokens"].to_numpy(dtype=np.float64), power))
    return {m: (flat.groupby(m)["weight"].sum() / max(flat["weight"].sum(), 1e-300)).to_dict() for m in margins}


def sketch_column(text_col: str = "text") -> Column:
    """Struct of ``tokens`` (words of the whole text) and ``sketch``: shares of hashed words, scaled to length 1."""

    @F.arrow_udf("struct<tokens:long,sketch:array<double>>")
    def sketch(column: pa.Array) -> pa.Array:
        tokens, rows = [np.zeros(0, dtype=np.int64)], [np.zeros((0, SKETCH_SIZE))]
        for first, end, data, offsets in text_slices(column):
            words = hash_words(data, offsets)
            slot = (words.hashes % np.uint64(SKETCH_SIZE)).astype(np.int64) + words.owners * SKETCH_SIZE
            counts = np.sqrt(np.bincount(slot, minlength=(end - first) * SKETCH_SIZE).reshape(-1, SKETCH_SIZE))
            tokens.append(words.counts)
            rows.append(counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-12))
        flat = np.concatenate(rows)
        bounds = pa.array(np.arange(len(flat) + 1, dtype=np.int32) * SKETCH_SIZE, pa.int32())
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(tokens), pa.int64()), pa.ListArray.from_arrays(bounds, pa.array(flat.reshape(-1)))],
            names=["tokens", "sketch"])

    return sketch(F.col(text_col))


def _pooled(column: str, values: list[str]) -> Column:
    return F.when(F.col(column).isin(values), F.col(column)).otherwise(F.lit(OTHER)) if values else F.lit(OTHER)


def mix_documents(
    docs: DataFrame,
    margins: tuple[str, ...] = ("source", "lang"),
    targets: Mapping[str, Mapping[str, float]] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    share: float = 0.5,
    power: float = 0.7,
    n_topics: int = 8,
    seed: int = 1,
    max_gap: float = 0.005,
) -> DataFrame:
    """Sample of ``docs`` whose token shares meet the targets per margin column and per topic.

    Keeps about ``share`` of all tokens (words).  ``targets`` gives shares per value of
    each margin and of ``topic`` ("0", "1", ...); without it the corpus is flattened
    with ``power``.  Topics are clusters of word use, learnt from all texts.
    Returns the kept rows with all their columns and ``mix_topic``, ``mix_tokens``, ``mix_probability`` and
    ``mix_gap`` (columns of these names are replaced).  The gap is the largest difference between a target and the share
    that the mix gives it.  With ``targets`` a gap over ``max_gap`` is an error: no documents, or too few,
    have what is asked for, and a smaller ``share`` may help.

    A margin's ``MAX_VALUES`` largest values and those with a target have cells of their own.
    The rest share one, whose weight is the sum of theirs.
    Nulls count as an empty value.  Rows are drawn by a hash of id and text, so copies of
    a row share its fate and reruns agree.  Texts without a word have no tokens to weigh;
    they are drawn like their cell, or with ``share`` if it is empty.
    """
    n_docs = docs.count()
    if n_docs == 0:
        return docs.withColumns({"mix_topic": F.lit("0"), "mix_tokens": F.lit(0).cast("long"), "mix_probability": F.lit(share),
                                 "mix_gap": F.lit(0.0)})
    docs = docs.drop(*ADDED)
    hashed = F.xxhash64(F.lit(seed), F.col("row")[id_col], F.col("row")[text_col])
    draw = F.pmod(hashed, F.lit(1 << 40)) / F.lit(float(1 << 40))

    def sketched(rows: DataFrame, *columns: Column) -> DataFrame:
        """``columns`` with the tokens, word use and margin values of each row beside them."""
        beside = rows.select(F.struct("*").alias("row"), sketch_column(text_col).alias("s"))
        return beside.select(*columns, F.col("s.tokens").alias("mix_tokens"), array_to_vector("s.sketch").alias("features"),
                             *(F.coalesce(F.col("row")[m].cast("string"), F.lit("")).alias(m) for m in margins))

    slim = materialize(sketched(docs.select(*dict.fromkeys([*margins, text_col]))))
    topics = KMeans(k=n_topics, seed=seed, maxIter=10).fit(slim.select("features")).setPredictionCol("_topic")

    def with_topic(rows: DataFrame) -> DataFrame:
        return topics.transform(rows).withColumn("mix_topic", F.col("_topic").cast("string")).drop("features", "_topic")

    slim = materialize(with_topic(slim).groupBy(*margins, "mix_topic").agg(F.sum("mix_tokens").alias("tokens")))
    values = {m: [r[0] for r in slim.groupBy(m)
                  .agg(F.sum("tokens").alias("n")).orderBy(F.desc("n"), m).limit(MAX_VALUES).collect()] for m in margins}
    # A value with a target of its own is never pooled.
    values = {m: [*dict.fromkeys([*own, *(targets or {}).get(m, {})])] for m, own in values.items()}
    keys = {f"_{m}": _pooled(m, values[m]) for m in margins}
    cells = slim.withColumns(keys).groupBy(*keys, "mix_topic").agg(
        F.sum("tokens").alias("tokens"), F.sum(F.pow("tokens", F.lit(float(power)))).alias("weight")).toPandas()
    names = {**{f"_{m}": m for m in margins}, "mix_topic": "topic"}
    cells = cells.rename(columns=names).sort_values([*names.values()]).reset_index(drop=True)
    raked = rake(cells, targets or tempered_targets(cells, [*names.values()], power), share)
    missing = [f"{m} {v!r}" for m, shares in (targets or {}).items() for v in shares if shares[v] > 0 and v not in set(cells[m])]
    if targets and (raked.error > max_gap or missing):
        raise ValueError(f"no mix meets the targets: shares are off by up to {raked.error:.3f}; without documents: {missing or 'none'}")
    chances = docs.sparkSession.createDataFrame(
        raked.cells.rename(columns={v: k for k, v in names.items()})[[*names, "probability"]])
    drawn = (with_topic(sketched(docs, F.col("row"))).withColumns(keys).join(F.broadcast(chances), [*names], "left")
             .withColumn("mix_probability", F.coalesce("probability", F.lit(share)))
             .withColumn("mix_gap", F.lit(raked.error)).filter(draw < F.col("mix_probability")))
    return drawn.select(*(F.col("row")[c].alias(c) for c in docs.columns), *ADDED)
