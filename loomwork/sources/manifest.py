"""Raw snapshot runs: manifest validation, text loading and publication.

A run is a folder with one file per raw table plus a manifest that lists the
tables, their files, statuses and row counts. The run is accepted only when
the manifest is complete, publishable and agrees with the files; then it is
written as a new raw generation and the raw pointer moves to it. Any failure
leaves the previous generation current.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwork.sources import generations
from loomwork.tables import RAW_TABLES, as_text

ENTRY_SCHEMA = "table_name string, file string, status string, rows string"


@dataclass
class Manifest:
    run_id: str
    complete: bool
    publishable: bool
    entries: DataFrame  # table_name, file, status, rows (text as written)


def validate(manifest: Manifest, actual_rows: dict[str, int], pointer_run_id: str | None,
             required: Sequence[str] = RAW_TABLES) -> DataFrame:
    """One row per required table: counts, ok flag, first failing reason."""
    spark = manifest.entries.sparkSession
    req = spark.createDataFrame([(t, actual_rows.get(t)) for t in required], "table_name string, actual_rows bigint")
    e = manifest.entries
    dup = e.groupBy("table_name").agg(F.count(F.lit(1)).alias("n"))
    extra = e.join(req.select("table_name"), "table_name", "left_anti").count()
    any_dup = dup.where(F.col("n") > 1).count() > 0
    ent = e.groupBy("table_name").agg(*[F.min(c).alias(c) for c in ("file", "status", "rows")], F.count(F.lit(1)).alias("n"))
    j = req.join(ent, "table_name", "left")
    rows_ok = F.col("rows").rlike(r"^[0-9]+$")
    manifest_rows = F.when(rows_ok, F.col("rows").try_cast("bigint"))
    file_ok = (F.col("file") == F.concat(F.col("table_name"), F.lit(".csv"))) | \
              (F.col("file") == F.concat(F.col("table_name"), F.lit(".parquet")))
    reason = (F.when(F.lit(not manifest.complete), "incomplete")
              .when(F.lit(not manifest.publishable), "not_publishable")
              .when(F.lit(pointer_run_id != manifest.run_id), "run_id_mismatch")
              .when(F.lit(any_dup), "duplicate_table")
              .when(F.lit(extra > 0), "unexpected_table")
              .when(F.col("n").isNull(), "missing_entry")
              .when(~F.col("status").eqNullSafe("ok"), "status")
              .when(~F.coalesce(file_ok, F.lit(False)), "file_name")
              .when(manifest_rows.isNull(), "rows_invalid")
              .when(~manifest_rows.eqNullSafe(F.col("actual_rows")), "rows_mismatch"))
    report = j.select("table_name", "actual_rows", manifest_rows.alias("manifest_rows"),
                      reason.isNull().alias("ok"), reason.alias("reason"))
    all_ok = report.where(~F.col("ok")).count() == 0
    return report.withColumn("accepted", F.lit(all_ok))


def load_run(spark: SparkSession, tables: dict[str, DataFrame], manifest: Manifest, pointer_run_id: str | None,
             output_root: str | None = None) -> DataFrame:
    """Validate a run; when accepted and ``output_root`` is given, write every
    table as text into one new raw generation and promote it."""
    texts = {t: as_text(df) for t, df in tables.items()}
    counts = {t: df.count() for t, df in texts.items()}
    report = validate(manifest, counts, pointer_run_id)
    if output_root and report.where(~F.col("accepted")).count() == 0:
        gen = generations.new_generation_id()
        base = None
        for t, df in texts.items():
            path = generations.write_generation(df, output_root, f"raw/{gen}", f"{t}.parquet")
            base = path.rsplit("/", 1)[0]
        generations.promote(spark, output_root, "raw", base)
    return report


def read_run_csv(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Header-named, all-text CSV of one raw table (quoted multi-line values)."""
    return (spark.read.option("header", True).option("inferSchema", False).option("multiLine", True)
            .option("escape", '"').csv(f"{folder.rstrip('/')}/{table}.csv"))
