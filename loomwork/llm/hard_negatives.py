"""Hard negatives by exact integer scores from subset-sum tables.

Vectors are rounded to whole numbers. For every eight dimensions of an anchor,
a table holds the sums of all 256 subsets of its components. A candidate's
components are cut into bit planes, eight dimensions to a byte, and each byte
looks up one sum; doubling and adding plane by plane gives the exact inner
product. The anchors' nearest rows of their own label are found first, then the
rows of other labels that score close to them, but not too close.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomwork.llm.common import staged

#: Rows and anchors that one task compares, and anchors whose tables are used at once.
ROWS, ANCHORS, STRIP = 16_384, 4_096, 128
#: Blocks that a small table is cut into, so that all cores have work.
LEAST_BLOCKS = 8


def bit_planes(values: np.ndarray, planes: int) -> np.ndarray:
    """Two's complement bits of ``values`` by row, plane (sign first) and eight dimensions, as bytes."""
    planes_down = np.arange(planes - 1, -1, -1)[:, None]
    return np.packbits(((values[:, None, :] >> planes_down) & 1).astype(np.uint8), axis=2)


def subset_sums(anchors: np.ndarray, kind: type) -> np.ndarray:
    """The sum of each subset of eight components, by group of eight, subset and anchor."""
    width = -(-anchors.shape[1] // 8) * 8
    padded = np.zeros((width, len(anchors)), kind)
    padded[:anchors.shape[1]] = anchors.T
    groups = padded.reshape(-1, 8, len(anchors))
    sums = np.zeros((len(groups), 256, len(anchors)), kind)
    for bit in range(8):
        sums[:, 1 << bit:2 << bit] = sums[:, :1 << bit] + groups[:, 7 - bit, None]
    return sums


def inner_products(sums: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Inner products of all anchors (rows) with all candidates (columns)."""
    total = np.zeros((codes.shape[0], sums.shape[2]), sums.dtype)
    for plane in range(codes.shape[1]):
        total += total
        for group, table in enumerate(sums):
            part = table[codes[:, plane, group]]
            if plane:
                total += part
            else:  # the sign's plane counts below zero
                total -= part
    return np.ascontiguousarray(total.T)


def _first(scores: np.ndarray, ids: np.ndarray, places: np.ndarray, most: int) -> np.ndarray:
    """Of ``places``, those of the highest scores, ties by smaller id."""
    if len(places) > most:
        least = np.partition(scores[places], len(places) - most)[len(places) - most]
        places = places[scores[places] >= least]
    return places[np.lexsort((ids[places], -scores[places]))[:most]]


def _matrix(table: pa.Table) -> np.ndarray:
    return table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _compare(planes: int, wide: bool, pick):
    """A task that scores a block of anchors with a block of rows; ``pick`` chooses among each anchor's scores."""
    kind = np.int64 if wide else np.int32

    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if len(anchors) and len(rows):
            labels = np.unique(np.concatenate([anchors["label"].to_numpy(), rows["label"].to_numpy()]), return_inverse=True)[1]
            codes, ids = bit_planes(_matrix(rows), planes), rows["id"].to_numpy()
            keys, wanted, vectors = anchors["id"].to_pylist(), anchors["positives"].to_pylist(), _matrix(anchors)
            for at in range(0, len(anchors), STRIP):
                scores = inner_products(subset_sums(vectors[at:at + STRIP], kind), codes)
                for a, own in enumerate(scores, at):
                    found += pick(keys[a], wanted[a], own, ids, labels[len(anchors):] == labels[a])
        names = ("anchor", "positive", "positive_score", "negative", "negative_score")
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(names, zip(*found) if found else [[]] * 5)})
    return run


def hard_negatives(vectors: DataFrame, anchors: Column, key: str = "vec_id", label: str = "label", vector: str = "embedding",
                   scale: int = 256, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """The hardest rows of other labels for each anchor and each of its positives.

    ``anchors`` says which rows are anchors. Components become
    ``floor(scale * x)``, and a score is the inner product of two rows. An
    anchor's positives are its ``positives`` best other rows of the same label;
    for each, the result lists the ``negatives`` best rows of other labels that
    score between ``low`` and ``high`` percent of the positive. Ties go to the
    smaller key, and fewer rows are returned where there are no more.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows with a null key or label, or
    a vector that is null, empty or holds null or non-finite components, take no
    part; vectors of different lengths aren't compared. Rows that repeat a key
    are one row (the smallest by label, then vector). An empty table gives an
    empty result. Other columns are ignored. Scores that could pass 64 bits
    raise ``OverflowError``.

    Every task compares one block of anchors with one block of rows and returns
    a few rows for each anchor, so no task grows with the table.
    """
    v = F.col(vector)
    usable = (F.size(v) > 0) & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    rows = (vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.coalesce(usable, F.lit(False)))
            .select(F.col(key).alias("id"), F.col(label).alias("label"), F.transform(v, lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
                    F.coalesce(anchors, F.lit(False)).alias("chosen"))
            .groupBy("id").agg(F.min(F.struct("label", "vector", "chosen")).alias("row")).select("id", "row.*"))
    rows = staged(rows.withColumn("width", F.size("vector")), "scaled_vectors")
    size, asked, width, least, most = rows.agg(F.count("*"), F.count_if("chosen"), F.max("width"), F.min(F.array_min("vector")),
                                               F.max(F.array_max("vector"))).first()
    planes = 1 + max((most or 0).bit_length(), (-1 - (least or 0)).bit_length())
    bits = 2 * planes + (width or 1).bit_length()
    if bits > 64:
        raise OverflowError("scores of these vectors don't fit 64 bits")
    row_blocks, anchor_blocks = max(-(-size // ROWS), LEAST_BLOCKS), max(-(-asked // ANCHORS), 1)
    blocks = ["width", "anchor_block", "row_block"]

    def dealt(df: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(count)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))
                .repartition(min(row_blocks * anchor_blocks, 100_000), *blocks).groupBy(*blocks))

    candidates = dealt(rows, "row_block", row_blocks, "anchor_block", anchor_blocks)
    found = "anchor bigint, positive bigint, positive_score bigint, negative bigint, negative_score bigint"

    def searched(chosen: DataFrame, pick) -> DataFrame:
        return (dealt(chosen, "anchor_block", anchor_blocks, "row_block", row_blocks).cogroup(candidates)
                .applyInArrow(_compare(planes, bits > 32, pick), found))

    def nearest(anchor, _, scores, ids, same):
        best = _first(scores, ids, np.flatnonzero(same & (ids != anchor)), positives)
        return [(anchor, int(ids[i]), int(scores[i]), None, None) for i in best]

    def hardest(anchor, wanted, scores, ids, same):
        out = []
        for p in wanted:
            score = p["positive_score"]
            near = np.flatnonzero(~same & (scores >= -(-low * score // 100)) & (scores <= high * score // 100))
            out += [(anchor, p["positive"], score, int(ids[i]), int(scores[i])) for i in _first(scores, ids, near, negatives)]
        return out

    # Columns of their own: a cogroup confuses two sides that share them.
    chosen = rows.where("chosen").select([F.col(c).alias(c) for c in rows.columns])
    no_positives = F.lit(None).cast("array<struct<positive:bigint,positive_score:bigint>>")
    order = Window.partitionBy("anchor").orderBy(F.desc("positive_score"), "positive")
    best = (searched(chosen.withColumn("positives", no_positives), nearest).withColumn("place", F.row_number().over(order))
            .where(F.col("place") <= positives).groupBy("anchor").agg(F.collect_list(F.struct("positive", "positive_score")).alias("positives")))
    best = staged(best, "positives")
    order = Window.partitionBy("anchor", "positive").orderBy(F.desc("negative_score"), "negative")
    return (searched(chosen.join(best, F.col("id") == F.col("anchor")).drop("anchor"), hardest).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= negatives)
            .select(F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("negative").alias("negative_id"),
                    "positive_score", "negative_score"))
