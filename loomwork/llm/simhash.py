"""SimHash near-duplicates by covering locality-sensitive hashing.

A text's fingerprint sums the hash bits of its word shingles. Texts whose
fingerprints differ in at most ``radius`` bits are linked, and linked texts
form groups.

Pairs are found through covering masks. Every fingerprint bit gets one of the
non-zero vectors of ``radius + 1`` bits; mask ``m`` keeps the bits whose vector
has an odd overlap with ``m``. For any ``radius`` differing bits some non-zero
``m`` overlaps evenly with all their vectors, so under that mask both
fingerprints look the same: a pair within the radius always meets in one of
the ``2^(radius+1) - 1`` tables. No pair is missed and no bucket is capped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from loomwork.llm.common import staged
from loomwork.llm.components import connected_components

BITS = 64
# Buckets with more fingerprints than this are divided by a second set of masks.
CROWDED = 256


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """The 64-bit fingerprint of a text; zero for a null text or one without words.

    Words are split at ASCII white space after lower-casing A-Z. A text with
    fewer words than ``shingle`` counts as one shingle. A bit is set when more
    than half of the shingles' XXH64 values have it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(shingle))) if len(words) > shingle else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), seed) for run in runs], dtype=">u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 65536):  # a very long text is unpacked in pieces
        ones += np.unpackbits(hashes[at:at + 65536].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def with_fingerprints(docs: DataFrame, text: str = "text", name: str = "fingerprint", shingle: int = 3) -> DataFrame:
    """``docs`` with the column ``text`` replaced by a bigint fingerprint ``name``."""
    rest = [c for c in docs.columns if c != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(x, shingle) for x in batch.column(0).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(prints.view(np.int64))], names=[*rest, name])

    schema = StructType([*(docs.schema[c] for c in rest), StructField(name, LongType())])
    return docs.select(text, *rest).mapInArrow(run, schema)


def covering_masks(radius: int, bits: list[int]) -> list[int]:
    """Masks over ``bits`` of which one, at least, avoids any ``radius`` of them."""
    size = 1 << (radius + 1)
    vectors = {bit: 1 + k % (size - 1) for k, bit in enumerate(bits)}
    return [sum(1 << bit for bit, v in vectors.items() if (v & m).bit_count() % 2) for m in range(1, size)]


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def _buckets(fp: Column, masks: list[int], table: Column | None = None) -> Column:
    """The (table, masked value) of a fingerprint under each mask."""
    base = F.lit(0) if table is None else table * len(masks)
    return F.explode(F.array(*[F.struct((base + k).cast("int").alias("t"), fp.bitwiseAND(F.lit(_signed(m))).alias("v"))
                               for k, m in enumerate(masks)]))


def fingerprint_links(prints: DataFrame, radius: int = 3, crowded: int = CROWDED) -> DataFrame:
    """All pairs ``a < b`` of distinct fingerprints within ``radius`` bits.

    ``prints`` has one bigint column ``fp`` without repeats, so copies of one
    text meet as a single row. A crowded bucket is divided again: its members
    agree on the masked bits, so covering masks over the remaining bits find
    their links just as surely. What remains in one bucket then differs in
    about 15 bits only, which bounds its size whatever the input.
    """
    masks = covering_masks(radius, list(range(BITS)))
    rows = staged(prints.select("fp", _buckets(F.col("fp"), masks).alias("k")).select("fp", "k.t", "k.v"), "buckets")
    full = rows.groupBy("t", "v").count().where(F.col("count") > 1)
    some = rows.join(full, ["t", "v"])
    second = F.lit(None)
    for t, mask in enumerate(masks):
        free = covering_masks(radius, [b for b in range(BITS) if not mask >> b & 1])
        fine = F.array(*[F.struct(F.lit(k).alias("s"), F.col("fp").bitwiseAND(F.lit(_signed(m))).alias("w"))
                         for k, m in enumerate(free)])
        second = F.when(F.col("t") == t, fine).otherwise(second) if t else F.when(F.col("t") == 0, fine)
    whole = F.array(F.struct(F.lit(-1).alias("s"), F.lit(0).cast("bigint").alias("w")))
    keyed = (some.select("fp", "t", "v", F.explode(F.when(F.col("count") > crowded, second).otherwise(whole)).alias("k"))
             .select("fp", "t", "v", "k.s", "k.w"))
    a, b = keyed.withColumnRenamed("fp", "a"), keyed.withColumnRenamed("fp", "b")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius
    return a.join(b, ["t", "v", "s", "w"]).where((F.col("a") < F.col("b")) & near).select("a", "b").distinct()


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3,
                          radius: int = 3) -> DataFrame:
    """Group the documents whose fingerprints are linked, directly or by way of others.

    Returns one row per input row: ``key``, ``fingerprint`` (bigint) and
    ``group``, the smallest ``key`` of the group (the row's own when nothing is
    near). Texts without words, null ones included, have fingerprint zero and
    are linked like any other. Rows with a null key take part but never name a
    group that has another key. An empty table gives an empty result; other
    columns are ignored.
    """
    rows = staged(with_fingerprints(docs.select(key, text), text, shingle=shingle), "fingerprints")
    firsts = rows.groupBy(F.col("fingerprint").alias("fp")).agg(F.min(key).alias("first"))
    roots = connected_components(fingerprint_links(firsts.select("fp"), radius))
    rooted = firsts.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    groups = rooted.groupBy("root").agg(F.min("first").alias("group"))
    named = rooted.join(groups, "root").select(F.col("fp").alias("fingerprint"), "group")
    return rows.join(named, "fingerprint").select(key, "fingerprint", "group")


def keep_one_per_group(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3,
                       radius: int = 3) -> DataFrame:
    """``docs`` with one row of each group: the one with the smallest key.

    Rows that repeat a key are told apart by a row number of their own, so
    exact repeats leave one row too. All columns are returned unchanged.
    """
    numbered = staged(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                                  F.monotonically_increasing_id().alias("row")), "numbered")
    groups = near_duplicate_groups(numbered.select("row", F.col(f"doc.`{text}`").alias("text"),), "row", "text", shingle, radius)
    ranked = numbered.select("row", F.col(f"doc.`{key}`").alias("key")).join(groups, "row")
    stay = ranked.groupBy("group").agg(F.min(F.struct(F.col("key").isNull(), "key", "row")).alias("best"))
    return numbered.join(stay.select("best.row"), "row", "left_semi").select("doc.*")
