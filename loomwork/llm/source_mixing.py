"""Mixing sources to target weights by systematic sampling.

Every source gets a number of words by weight. Inside a source, each document
expects the same number of copies; their running sum, moved by one random
offset, crosses a whole number once per copy to emit. So a source takes its
share almost exactly, and copies differ by one at most.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomwork.llm.common import staged, words

#: Documents that one window task ranks; larger sources are ranked in several.
RANKED_TOGETHER = 5_000


def source_targets(sizes: DataFrame, weights: Sequence[int] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has ``source`` and ``size``. Sources in code-point order, null
    last, weigh ``weights``, repeating, and divide ``share`` times all words.
    None gets over ``most`` times its own; what is above goes to the others by
    weight. Filling by weight until a limit is reached means one common level:
    with sources ordered by limit per weight, it is the highest level that any
    of them would get after all before it are full.
    """
    per = sizes.groupBy("source").agg(F.count("*").alias("n"), F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = per.withColumn("weight", F.get(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights)))
    weighed = weighed.withColumn("limit", most * F.col("source_size"))
    fill = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing))
    return (weighed.withColumn("level", left / open_weight).withColumn("level", F.max("level").over(everything))
            .select("source", "n", "source_size", F.least("limit", F.col("weight") * F.col("level")).alias("target")))


def mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", weights: Sequence[int] = (5, 2, 1),
        share: float = 1.5, most: float = 2.0, seed: int = 7) -> DataFrame:
    """How often the mix takes each document.

    Returns ``key``, ``source``, ``size`` (words), ``source_size``, ``target``
    (words wanted from its source) and ``copies``, one row per input row.
    Reruns agree. Null texts have no words, and null sources are one source;
    documents of a source without words are taken no times. An empty table
    gives an empty result; other columns are ignored.

    Documents are ranked by size, so neighbours stand in for each other and
    the words taken stay close to the target. A large source is ranked in
    buckets whose counts are added up, never in one task.
    """
    sizes = staged(docs.select(F.col(key).alias("key"), F.col(source).alias("source"),
                               F.size(words(F.coalesce(F.col(text), F.lit("")))).cast("bigint").alias("size")), "sizes")
    targets = staged(source_targets(sizes, weights, share, most), "targets")
    parts = F.ceil(F.col("n") / RANKED_TOGETHER)
    rows = (sizes.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
            .withColumn("part", F.pmod(F.xxhash64("key", "size"), parts)))
    ahead = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("source", "part").count()
              .select(F.col("source").alias("of"), F.col("part").alias("p"), F.coalesce(F.sum("count").over(ahead), F.lit(0)).alias("start")))
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy("source", "part").orderBy("size", "key")))
    ranked = ranked.join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("p")))
    each = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    offset = F.pmod(F.xxhash64(F.coalesce("source", F.lit("")), F.lit(seed)), F.lit(1 << 32)) / float(1 << 32)
    place = F.col("start") + F.col("rank")
    copies = F.floor(place * each + offset) - F.floor((place - 1) * each + offset)
    return ranked.select(F.col("key").alias(key), F.col("source").alias(source), "size", "source_size", "target",
                         copies.cast("bigint").alias("copies"))


def mixed_documents(docs: DataFrame, text: str = "text", source: str = "source") -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, columns unchanged."""
    numbered = staged(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                                  F.monotonically_increasing_id().alias("row")), "numbered")
    plain = numbered.select("row", F.col(f"doc.`{text}`").alias("text"), F.col(f"doc.`{source}`").alias("source"))
    taken = mix(plain, "row").where("copies > 0").select("row", "copies")
    return numbered.join(taken, "row").select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("doc.*")
