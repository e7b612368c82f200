"""Reading the warehouse's input tables.

Each table is one Parquet dataset named ``<name>.parquet`` under a snapshot
folder. Raw ERP tables are read with every column as text, the way the ERP
export delivers them; configuration and log tables keep their types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The raw ERP snapshot: every column is text, blank means missing.
RAW_TABLES = (
    "erp_style", "erp_style_color", "erp_item", "erp_price_list",
    "erp_item_balance", "catalog_detail", "erp_mill",
)
# Typed configuration, overlay and log tables.
TYPED_TABLES = ("price_rule", "store_tier", "logo_assignment", "content_event", "sync_run")
ALL_TABLES = RAW_TABLES + TYPED_TABLES


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def as_text(df: DataFrame) -> DataFrame:
    """Every column cast to string, names kept."""
    return df.select([F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])


def read_raw(spark: SparkSession, base: str, name: str) -> DataFrame:
    return as_text(read_table(spark, base, name))


class Snapshot:
    """Lazy access to the tables of one snapshot folder.

    DataFrames are created once per name, so a plan that uses a table twice
    shares one scan definition (and Spark can reuse the exchange).
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")  # repeated keys are valid JSON
        self.base = base
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name in RAW_TABLES:
                self._frames[name] = read_raw(self.spark, self.base, name)
            else:
                self._frames[name] = read_table(self.spark, self.base, name)
        return self._frames[name]

    def override(self, name: str, df: DataFrame) -> "Snapshot":
        """Same snapshot with one table replaced (edited copies, test inputs)."""
        other = Snapshot(self.spark, self.base)
        other._frames = dict(self._frames)
        other._frames[name] = df
        return other
