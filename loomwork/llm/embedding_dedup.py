"""Near-duplicate vectors by int8 tile products with per-vector error bounds.

All vectors are compared, tile against tile. A unit vector ``x`` is rounded to
int8 codes with a scale of its own, and the length ``e`` of what rounding lost
is kept. Then ``x.y`` differs from the product of the rounded vectors by at
most ``ex + ey + ex * ey``, so a pair whose rounded product stays below the
threshold by more than that cannot be linked. Only the others are computed
again in double precision.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomwork.llm.common import staged
from loomwork.llm.components import connected_components

#: Vectors of one side of a tile; two sides are in memory at once.
TILE = 16_384
#: Tiles a side that a small table is cut into, so that all cores have work.
LEAST_TILES = 8
STRIP = 256


def quantise(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes, scales and rounding losses of unit vectors (rows of ``x``)."""
    scale = np.abs(x).max(axis=1) / 127
    codes = np.rint(x / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(x - codes * scale[:, None], axis=1)


def unit(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length one in double precision, whatever their magnitude."""
    x = x.astype(np.float64)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def linked_pairs(x: np.ndarray, y: np.ndarray | None, threshold: float):
    """Yield index arrays of the linked pairs between ``x`` and ``y`` (or within ``x``)."""
    inner, y = y is None, x if y is None else y
    (qx, sx, ex), (qy, sy, ey) = quantise(x), quantise(y)
    # Sums of int8 products are exact in single precision up to 2^24.
    kind = np.float32 if x.shape[1] * 127 ** 2 < 2 ** 24 else np.float64
    qx, qy, tiny = qx.astype(kind), qy.astype(kind), 1e-6
    for at in range(0, len(x), STRIP):
        rows = slice(at, at + STRIP)
        product = qx[rows] @ qy[at if inner else 0:].T
        product *= sx[rows, None].astype(kind)
        loss = ex[rows].max()
        least = (threshold - loss - (1 + loss) * ey[at if inner else 0:] - tiny) / sy[at if inner else 0:]
        r, c = np.nonzero(product >= least.astype(kind))
        r, c = r + at, c + (at if inner else 0)
        if inner:
            r, c = r[r < c], c[r < c]
        for k in range(0, len(r), 1 << 18):
            a, b = r[k:k + (1 << 18)], c[k:k + (1 << 18)]
            sure = np.einsum("ij,ij->i", x[a], y[b]) >= threshold
            if sure.any():
                yield a[sure], b[sure]


def _join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root`` after linking the nodes ``a`` and ``b``: every node's smallest known partner."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return root
        low = np.minimum(x, y)[apart]
        np.minimum.at(root, np.maximum(x, y)[apart], low)
        while (root != root[root]).any():
            root = root[root]


def _compare(threshold: float):
    def run(table: pa.Table) -> pa.Table:
        """Link counts and a spanning forest for one pair of blocks: at most a row per vector, however many links."""
        table = table.sort_by([("block", "ascending"), ("id", "ascending")])
        ids, copies, block = (table[c].to_numpy() for c in ("id", "copies", "block"))
        vectors = unit(table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1))
        cut = int(np.searchsorted(block, block[0], "right"))
        alone = table["first"][0].as_py() == table["second"][0].as_py()
        links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        if alone or cut < len(ids):
            for a, b in linked_pairs(vectors[:cut], None if alone else vectors[cut:], threshold):
                b = b if alone else b + cut
                links += np.bincount(a, copies[b], len(ids)).astype(np.int64) + np.bincount(b, copies[a], len(ids)).astype(np.int64)
                root = _join_roots(root, a, b)
        found = links > 0
        return pa.table({"id": ids[found], "links": links[found], "root": ids[root[found]]})
    return run


def linked_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", threshold: float = 0.95) -> DataFrame:
    """Links and components of all vectors by cosine.

    Returns ``key``, ``n_links`` (other vectors linked directly) and
    ``component`` (the smallest key reachable, the row's own included), one row
    per input row. Vectors that are null, empty, zero or hold null or
    non-finite components link with nothing, nor do vectors of different
    lengths. An empty table gives an empty result; other columns are ignored.

    Copies of a vector are compared once and counted by their number. Vectors
    are dealt into blocks, and each pair of blocks is one task of bounded size
    that returns counts and a spanning forest instead of all its pairs.
    """
    v = F.col("vector")
    usable = F.coalesce((F.size(v) > 0) & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
                        & F.exists(v, lambda x: x != 0), F.lit(False))
    rows = staged(vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector"))
                  .withColumn("vector", F.when(usable, v)), "vectors")
    # Adding 0.0 turns -0.0 into 0.0, so that equal vectors are equal bytes too.
    rows = rows.withColumn("vector", F.transform("vector", lambda x: x + F.lit(0.0).cast("float")))
    distinct = staged(rows.where("vector is not null").groupBy("vector").agg(F.min("key").alias("low"), F.count("*").alias("copies"))
                      .withColumn("id", F.monotonically_increasing_id()), "distinct_vectors")
    parts = (distinct.groupBy(F.size("vector").alias("width")).count()
             .withColumn("parts", F.greatest(F.ceil(F.col("count") / TILE), F.least(F.lit(LEAST_TILES), F.col("count")))))
    dealt = (distinct.withColumn("width", F.size("vector")).join(parts.select("width", "parts"), "width")
             .withColumn("block", F.pmod(F.xxhash64("id"), "parts").cast("int")))
    paired = (dealt.select("id", "vector", "copies", "width", "block", F.explode(F.sequence(F.lit(0), (F.col("parts") - 1).cast("int"))).alias("other"))
              .select("id", "vector", "copies", "width", "block", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second")))
    # Tiles are small beside the work they make, so each pair counts as a task.
    tasks = parts.agg(F.sum(F.col("parts") * (F.col("parts") + 1) / 2)).first()[0] or 1
    paired = paired.repartition(int(min(tasks, 100_000)), "width", "first", "second")
    found = staged(paired.groupBy("width", "first", "second").applyInArrow(_compare(threshold), "id bigint, links bigint, root bigint"), "links")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "id")
    classes = (distinct.join(counts, "id", "left").join(roots, "id", "left")
               .select("id", "vector", "low", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("root", "id").alias("root")))
    named = classes.join(classes.groupBy("root").agg(F.min("low").alias("component")), "root").select("vector", "n_links", "component")
    return rows.join(named, "vector", "left").select(F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                                                     F.coalesce("component", "key").alias("component"))
