"""Table inventories and schema contracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _null_counts(name: str, df: DataFrame) -> DataFrame:
    """(table_name, column_name, position, data_type, null_count, row_count)
    for one table from a single aggregate scan."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count(F.when(F.col(f"`{c}`").isNull(), 1)).alias(f"n{i}") for i, c in enumerate(cols)]
    wide = df.agg(*aggs)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"),
                                 F.lit(types[c]).alias("data_type"), F.col(f"n{i}").alias("null_count"))
                        for i, c in enumerate(cols)])
    return wide.select(F.lit(name).alias("table_name"), F.col("__rows").alias("row_count"),
                       F.explode(entries).alias("e")).select(
        "table_name", "e.column_name", F.col("e.position").cast("int").alias("position"), "e.data_type",
        F.col("e.null_count").cast("bigint").alias("null_count"), F.col("row_count").cast("bigint"))


def source_inventory(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in tables.items():
        part = _null_counts(name, df)
        out = part if out is None else out.unionByName(part)
    return out


CONTRACT_SCHEMA = "table_name string, column_name string, data_type string, nullable boolean"


def relation_contract(spark: SparkSession, tables: dict[str, DataFrame], expected: DataFrame) -> DataFrame:
    """Differences between expected columns and the actual tables."""
    names = [r[0] for r in expected.select("table_name").distinct().collect()]
    present = {n: tables[n] for n in names if n in tables}
    actual = source_inventory(present) if present else spark.createDataFrame(
        [], "table_name string, column_name string, position int, data_type string, null_count bigint, row_count bigint")
    e = expected.select("table_name", "column_name", F.col("data_type").alias("expected_type"), "nullable",
                        F.lit(True).alias("_e"))
    a = actual.select("table_name", "column_name", F.col("data_type").alias("actual_type"), "null_count",
                      F.lit(True).alias("_a"))
    j = e.where(F.col("table_name").isin(list(present) or [""])).join(a, ["table_name", "column_name"], "full_outer")
    in_e, in_a = F.col("_e").isNotNull(), F.col("_a").isNotNull()
    issue = (F.when(in_e & ~in_a, "missing").when(in_a & ~in_e, "extra")
             .when(F.col("expected_type") != F.col("actual_type"), "type")
             .when(~F.col("nullable") & (F.col("null_count") > 0), "nullable"))
    diffs = j.select("table_name", "column_name", issue.alias("issue"), "expected_type", "actual_type") \
        .where(F.col("issue").isNotNull())
    missing_tables = [n for n in names if n not in present]
    if missing_tables:
        gone = spark.createDataFrame([(n,) for n in missing_tables], "table_name string").select(
            "table_name", F.lit(None).cast("string").alias("column_name"), F.lit("missing_table").alias("issue"),
            F.lit(None).cast("string").alias("expected_type"), F.lit(None).cast("string").alias("actual_type"))
        diffs = diffs.unionByName(gone)
    return diffs
