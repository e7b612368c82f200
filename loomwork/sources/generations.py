"""Immutable generation folders with an atomically replaced pointer.

A table such as the catalog state is never updated in place: each run writes
a complete new generation folder, and only after that write succeeds does a
small pointer file move to it. Readers follow the pointer, so they always see
a whole generation, and a failed run leaves the previous one current.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from loomwork.session import shuffles_dropped

POINTER = "_CURRENT"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def new_generation_id(now: dt.datetime | None = None) -> str:
    now = now or dt.datetime.now(dt.timezone.utc)
    return f"g{now.strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:8]}"


def write_generation(df: DataFrame, root: str, table: str, gen_id: str | None = None,
                     partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new generation folder of ``table``; returns its path.

    The pointer is not touched; call ``promote`` once every output of the
    run is written.
    """
    gen_id = gen_id or new_generation_id()
    path = f"{root.rstrip('/')}/{table}/{gen_id}"
    writer = df.write.mode("errorifexists").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with shuffles_dropped(df.sparkSession):
        writer.parquet(path)
    return path


def publish(spark: SparkSession, root: str, tables: dict[str, DataFrame], partition_by: list[str] | None = None) -> dict[str, DataFrame]:
    """Write the tables of one run, then make them current; returns them as written.

    With ``partition_by``, each value of those columns gets a folder of its own.
    No pointer moves before every table is complete, so a failed run changes
    nothing that readers see.
    """
    gen_id = new_generation_id()
    paths = {name: write_generation(df, root, name, gen_id, partition_by) for name, df in tables.items()}
    for name, path in paths.items():
        promote(spark, root, name, path)
    return {name: spark.read.schema(tables[name].schema).parquet(path).select(*tables[name].columns) for name, path in paths.items()}


def _pointers(spark: SparkSession, root: str, table: str) -> list[tuple[int, object]]:
    """Numbered pointer files of a table, the current one last."""
    fs, folder, _ = _fs(spark, f"{root.rstrip('/')}/{table}")
    if not fs.exists(folder):
        return []
    names = [s.getPath() for s in fs.listStatus(folder)]
    return sorted(((int(p.getName()[len(POINTER) + 1:]), p) for p in names if p.getName().startswith(f"{POINTER}.")), key=lambda x: x[0])


def promote(spark: SparkSession, root: str, table: str, gen_path: str) -> None:
    """Point ``table`` at ``gen_path``.

    Pointers are numbered and never replaced: a complete file is renamed to
    the next number, and the highest one counts. A stop at any moment leaves
    the old or the new generation current.
    """
    fs, _, jvm = _fs(spark, root)
    Path = jvm.org.apache.hadoop.fs.Path
    base = f"{root.rstrip('/')}/{table}"
    tmp = Path(f"{base}/.pointer.{uuid.uuid4().hex}")
    out = fs.create(tmp, False)
    out.write(bytearray(gen_path.encode("utf-8")))
    out.close()
    found = _pointers(spark, root, table)
    number = found[-1][0] + 1 if found else 1
    if not fs.rename(tmp, Path(f"{base}/{POINTER}.{number:012d}")):
        raise IOError(f"could not promote {gen_path}")


def past_paths(spark: SparkSession, root: str, table: str) -> Iterator[str]:
    """The generations that were ever current, the latest first."""
    fs, _, jvm = _fs(spark, root)
    for _, pointer in reversed(_pointers(spark, root, table)):
        stream = fs.open(pointer)
        try:
            yield jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine()
        finally:
            stream.close()


def current_path(spark: SparkSession, root: str, table: str) -> str | None:
    return next(past_paths(spark, root, table), None)


def read_current(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    path = current_path(spark, root, table)
    return spark.read.parquet(path) if path else None


def list_generations(spark: SparkSession, root: str, table: str) -> list[str]:
    fs, _, jvm = _fs(spark, root)
    base = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{table}")
    if not fs.exists(base):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(base) if s.isDirectory()]
    return sorted(n for n in names if n.startswith("g"))


def retention_plan(generations: list[str], current: str | None, keep: int = 5) -> list[str]:
    """Generation names to drop: all but the newest ``keep`` and the current one.

    Only a plan: deleting data is left to the operator's own tooling.
    """
    ordered = sorted(generations)
    keep_set = set(ordered[-keep:]) if keep > 0 else set()
    if current:
        keep_set.add(current.rstrip("/").rsplit("/", 1)[-1])
    return [g for g in ordered if g not in keep_set]
