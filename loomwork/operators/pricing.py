"""Price lists, brands and per-style attributes from the raw ERP tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomwork.functions.text import MONEY, amount, blank_to_null, exact_amount, strip

# Percent-of-base tiers packed in price-list sale_price, in token order 1..6.
LEVEL_KEYS = ("corp1", "corp2", "corp3", "wholesale", "employee", "msrp")

# Store pricing tier names and the price level each one reads when a catalog
# has no price; MSRP stores and unknown names read no level.
TIER_LEVEL_KEYS = {
    "Level 1 (Corp 1)": "corp1",
    "Level 2 (Corp 2)": "corp2",
    "Level 3 (Corp 3)": "corp3",
    "Wholesale": "wholesale",
    "Employee": "employee",
}


def price_levels(price_list: DataFrame) -> DataFrame:
    """Base price and six percent-of-base level prices per price-list row.

    A level is ``round(base * percent / 100, 2)``; a percent token counts only
    when it is an amount exactly as written.
    """
    base = amount("base_price")
    cols = [strip("item_number").alias("item_number"), base.alias("base")]
    for i, key in enumerate(LEVEL_KEYS, start=1):
        pct = exact_amount(F.split_part(F.col("sale_price"), F.lit(";"), F.lit(i)), "decimal(20,8)")
        level = F.round(base * pct / F.lit(100), 2).try_cast(MONEY)
        cols.append(level.alias(key))
    return (price_list
            .where(F.col("item_number").isNotNull() & (strip("item_number") != ""))
            .select(*cols))


def levels_struct(prefix: str = "") -> F.Column:
    """Pack base and level columns into one struct column ``levels``."""
    return F.struct(F.col(f"{prefix}base").alias("base"),
                    *[F.col(f"{prefix}{k}").alias(k) for k in LEVEL_KEYS])


def brand_lookup(mill: DataFrame) -> DataFrame:
    """One brand per trimmed, non-blank mill code: the smallest description."""
    code = strip("mill_code")
    return (mill.where(F.col("mill_code").isNotNull() & (code != ""))
            .groupBy(code.alias("mill_code"))
            .agg(F.min("description").alias("brand")))


def style_attrs(style: DataFrame, mill: DataFrame) -> DataFrame:
    """Per-style attributes shared by parent and variation rows.

    Repeated style rows are identical copies, so a min per column is a
    deterministic way to keep one.
    """
    one = style.groupBy("style_code").agg(
        *[F.min(c).alias(c) for c in style.columns if c != "style_code"])
    brands = brand_lookup(mill)
    design = blank_to_null("deco_design_id")
    return (one.join(brands, strip(one["mill_code"]) == brands["mill_code"], "left")
            .select(
                one["style_code"],
                one["description"].alias("name"),
                one["item_status"].alias("status"),
                one["mill_code"],
                brands["brand"],
                one["product_code"].alias("category"),
                blank_to_null(one["vend_number"]).alias("vendor_number"),
                F.when(design != "0", design).alias("design_id"),
                blank_to_null(one["street_date"]).alias("street_date")))


def tier_keys(store_tier: DataFrame) -> DataFrame:
    """Store → (tier_name, price level key or null) from the tier table."""
    mapping = F.create_map(*[x for k, v in TIER_LEVEL_KEYS.items() for x in (F.lit(k), F.lit(v))])
    return store_tier.select("fdm4_store", "tier_name",
                             F.try_element_at(mapping, F.col("tier_name")).alias("level_key"))
