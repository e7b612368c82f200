"""Available stock per item from nightly warehouse balance snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomwork.functions.text import QUANTITY, signed_or_zero


def balance_rows(balance: DataFrame) -> DataFrame:
    """Parse snapshot rows: (item_number, warehouse, snap_date, available).

    Rows whose trans_date is not a yyyy-MM-dd date are dropped; on-hand and
    committed quantities that are blank or malformed count as zero, and
    available stock never goes below zero.
    """
    snap_date = F.when(F.col("trans_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                       F.try_to_date(F.col("trans_date"), "yyyy-MM-dd"))
    available = F.greatest(F.lit(0).cast(QUANTITY),
                           (signed_or_zero("inv_bal") - signed_or_zero("committed")).cast(QUANTITY))
    return (balance
            .select("item_number", "warehouse", snap_date.alias("snap_date"),
                    available.cast(QUANTITY).alias("available"))
            .where(F.col("snap_date").isNotNull()))


def latest_per_warehouse(rows: DataFrame) -> DataFrame:
    """The newest snapshot per (item, warehouse); ties on the date keep the
    smallest available value. One hash aggregate with map-side combine: the
    max of (date, -available) picks both at once."""
    pick = F.max(F.struct(F.col("snap_date"), (-F.col("available")).alias("neg")))
    return (rows.groupBy("item_number", "warehouse")
            .agg(pick.alias("p"))
            .select("item_number", "warehouse", F.col("p.snap_date").alias("snap_date"),
                    (-F.col("p.neg")).cast(QUANTITY).alias("available")))


def stock_available(balance: DataFrame) -> DataFrame:
    """One row per item_number: warehouses counted and summed available stock."""
    latest = latest_per_warehouse(balance_rows(balance))
    return (latest.groupBy("item_number")
            .agg(F.count(F.lit(1)).cast("int").alias("warehouses"),
                 F.sum("available").cast(QUANTITY).alias("stock")))
