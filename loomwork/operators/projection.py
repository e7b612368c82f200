"""Desired catalog rows per store catalog: parents, variations, virtual stores.

Storefront rows come from the per-store catalog JSON (``storeData`` detail
rows); variations come from each colour entry joined to the item master;
virtual stores get the whole sellable item master at retail price.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomwork.functions.text import PRICE, QUANTITY, MONEY, amount, is_whole, strip, with_end
from loomwork.operators.pricing import (LEVEL_KEYS, brand_lookup, levels_struct, price_levels,
                                        style_attrs, tier_keys)
from loomwork.operators.stock import stock_available
from loomwork.session import staged
from loomwork.tables import Snapshot

COLOR_LIST = "array<struct<colorCode:string,customPrice:string>>"
STOREFRONT_SITE = r"^S_"

# Columns of the desired catalog set every downstream operator relies on.
DESIRED_COLUMNS = [
    "fdm4_store", "catalog_id", "sku", "kind", "style_code", "color_code", "size_code",
    "price", "stock", "item_number", "color", "name", "status", "active", "brand",
    "category", "cost", "levels", "price_source",
]
PROJECTION_COLUMNS = ["fdm4_store", "catalog_id", "sku", "kind", "style_code", "color_code",
                      "size_code", "price", "stock"]
LEVELS_TYPE = "struct<base:decimal(12,4)," + ",".join(f"{k}:decimal(12,2)" for k in LEVEL_KEYS) + ">"


@dataclass(frozen=True)
class VirtualStore:
    """A store that sells the whole item master instead of a curated catalog."""
    fdm4_store: str
    catalog_id: str
    stock_override: float | str | None = None


DEFAULT_VIRTUAL_STORES = (VirtualStore("S_009999", "S_009999_main", None),)


def _virtual_codes(virtual_stores: Sequence[VirtualStore]) -> list[str]:
    return sorted({v.fdm4_store for v in virtual_stores})


def storefront_details(detail: DataFrame, virtual_stores: Sequence[VirtualStore] = ()) -> DataFrame:
    """storeData rows of real storefront sites whose JSON parses.

    Adds ``doc``: the detail value parsed once into a VARIANT. Rows are dealt out
    by store, catalog and product first. Few large files then don't hold up the
    parsing, and picks per product need no further shuffle.
    """
    rows = detail.where((F.col("detail_type") == "storeData") & F.col("site_id").rlike(STOREFRONT_SITE))
    codes = _virtual_codes(virtual_stores)
    if codes:
        rows = rows.where(~F.col("site_id").isin(codes))
    keys = ["site_id", "catalog_id", "product_id"]
    # explode() keeps the parsed value: a filter on a plain column would parse the text again.
    parsed = rows.select(*keys, "detail_value").repartition(*keys).select("*", F.explode(F.array(with_end("detail_value"))).alias("parsed"))
    return parsed.where(is_whole(F.col("parsed"))).withColumn("doc", F.try_variant_get("parsed", "$[0]", "variant")).drop("parsed")


def product_price(doc: Column) -> Column:
    return amount(F.try_variant_get(doc, "$.product[0].customPrice", "string"))


def storefront_products(detail: DataFrame, virtual_stores: Sequence[VirtualStore] = ()) -> DataFrame:
    """One row per (store, catalog, product, colour) listed in storefront JSON.

    A product may have thousands of detail rows that list the same colours.
    They meet here, before any join, so the catalog grows with what it lists
    and not with how often. ``catalog_price`` is the lowest positive price of
    the colour, and ``unpriced`` tells whether any entry has none. One row per
    product has ``leads``, with the ``parent_price`` of the smallest detail
    value; its colour is null where that value lists none.
    """
    keys = ["site_id", "catalog_id", "product_id"]
    doc = F.col("doc")
    docs = storefront_details(detail, virtual_stores).where(F.col("product_id").isNotNull()).select(
        *keys, "detail_value", product_price(doc).cast(PRICE).alias("pp"), F.try_variant_get(doc, "$.product[0].color", COLOR_LIST).alias("colors"))
    first = F.row_number().over(Window.partitionBy(*keys).orderBy("detail_value")) == 1
    entries = docs.withColumn("first", first).select(*keys, "pp", "first", F.posexplode_outer("colors").alias("pos", "c"))
    leads = F.col("first") & (F.coalesce("pos", F.lit(0)) == 0)
    price = F.coalesce(amount(F.col("c.customPrice")), F.col("pp"), F.lit(0).cast(PRICE)).cast(PRICE)
    entries = entries.select(*keys, F.col("c.colorCode").alias("color_key"), price.alias("price"), leads.alias("leads"),
                             F.when(leads, F.col("pp")).alias("parent_price"))
    return entries.groupBy(*keys, "color_key").agg(
        F.min(F.when(F.col("price") > 0, F.col("price"))).alias("catalog_price"), F.max(F.col("price") <= 0).alias("unpriced"),
        F.max("leads").alias("leads"), F.max("parent_price").alias("parent_price"))


def project_parents(snap: Snapshot, virtual_stores: Sequence[VirtualStore] = (),
                    attrs: DataFrame | None = None, products: DataFrame | None = None) -> DataFrame:
    """One parent row per (store, catalog, style) listed in storefront JSON.

    Among several detail rows for the same key the smallest value wins; the
    style must exist in the style master.
    """
    attrs = attrs if attrs is not None else style_attrs(snap["erp_style"], snap["erp_mill"])
    products = products if products is not None else storefront_products(snap["catalog_detail"], virtual_stores)
    best = (products.where("leads")
            .select(F.col("site_id").alias("fdm4_store"), "catalog_id", F.col("product_id").alias("sku"), F.col("parent_price").alias("price")))
    return (best.join(attrs, best["sku"] == attrs["style_code"], "inner")
            .select("fdm4_store", "catalog_id", "sku", F.lit("parent").alias("kind"),
                    attrs["style_code"], "name", "status", "brand", "category", "price"))


def enriched_items(snap: Snapshot, stock: DataFrame | None = None) -> DataFrame:
    """Item master with barcode, colour name, brand, price levels and stock.

    Items without a barcode are dropped; an item with several price-list
    rows appears once per row, and the projection later keeps the cheapest.
    """
    item = snap["erp_item"].where(F.col("upc_code").isNotNull() & (F.col("upc_code") != ""))
    colors = snap["erp_style_color"].select(
        F.col("style_code").alias("sc_style"), F.col("color_code").alias("sc_color"),
        F.col("description").alias("color"))
    brands = brand_lookup(snap["erp_mill"])
    levels = price_levels(snap["erp_price_list"]).select(
        F.col("item_number").alias("pl_item"), levels_struct().cast(LEVELS_TYPE).alias("levels"))
    stock = stock if stock is not None else stock_available(snap["erp_item_balance"])
    stock = stock.select(F.col("item_number").alias("st_item"), "stock")
    out = (item
           .join(colors, (item["style_code"] == colors["sc_style"]) & (item["color_code"] == colors["sc_color"]), "left")
           .join(brands, strip(item["mill_code"]) == brands["mill_code"], "left")
           .join(levels, item["item_number"] == levels["pl_item"], "left")
           .join(stock, item["item_number"] == stock["st_item"], "left"))
    return out.select(
        item["item_number"], item["upc_code"], item["style_code"], item["color_code"],
        item["size_code"], "color", brands["brand"], item["product_category"].alias("category"),
        item["active"], item["web_active"],
        amount(item["retail_price"]).alias("retail"), amount(item["sale_price"]).alias("sale"),
        amount(item["def_cost"], MONEY).alias("cost"), "levels", "stock")


def tier_level_price(levels: Column, level_key: Column) -> Column:
    """The level price named by ``level_key`` (null key or level → null)."""
    expr = F.lit(None).cast(PRICE)
    for key in reversed(LEVEL_KEYS):
        if key == "msrp":
            continue
        expr = F.when(level_key == key, levels[key].cast(PRICE)).otherwise(expr)
    return expr


def resolve_price(cp: Column, pp: Column, level: Column, retail: Column, sale: Column):
    """Variation price: positive catalog price, else tier level, else retail;
    a valid positive sale price strictly below that wins.

    Returns (pre_sale_price, final_price, source).
    """
    c = F.coalesce(cp, pp, F.lit(0).cast(PRICE))
    pre = F.when(c > 0, c).otherwise(F.coalesce(level, retail)).cast(PRICE)
    sale_wins = sale.isNotNull() & (sale > 0) & pre.isNotNull() & (sale < pre)
    final = F.when(sale_wins, sale).otherwise(pre).cast(PRICE)
    source = (F.when(sale_wins, "sale").when(c > 0, "catalog").when(level.isNotNull(), "tier")
              .when(retail.isNotNull(), "retail").otherwise("none"))
    return pre, final, source


def _pick_cheapest(df: DataFrame, keys: list[str], payload: list[str]) -> DataFrame:
    """Keep one row per key: lowest pre-sale price (nulls last), then colour,
    size and item number; remaining ties by the other columns (nulls first),
    so the pick is deterministic.

    A key has only a handful of candidates (duplicate colour entries, extra
    price-list rows), so a row_number window — one sort after the shuffle —
    beats a min over a struct, which Spark can only run as a sort-based
    aggregate with an extra map-side sort.
    """
    order = [F.col("pre_price").asc_nulls_last(), F.col("color_code").asc_nulls_first(),
             F.col("size_code").asc_nulls_first(), F.col("item_number").asc_nulls_first()]
    order += [F.col(c).asc_nulls_first() for c in payload if c not in ("item_number", "color_code", "size_code")]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).select(*keys, *payload)


VARIATION_KEYS = ["fdm4_store", "catalog_id", "sku"]
VARIATION_PAYLOAD = ["item_number", "style_code", "color_code", "color", "size_code", "price", "stock",
                     "active", "brand", "category", "cost", "levels", "price_source"]


def stored_items(snap: Snapshot) -> DataFrame:
    """The enriched item master, written once, since all parts of a catalog read it.

    ``shared`` marks barcodes that several item rows have or that are also style
    codes. Only these can clash in a store catalog and need a pick.
    """
    items = enriched_items(snap)
    styles = snap["erp_style"].select(F.col("style_code").alias("same_style")).distinct()
    several = (F.count(F.lit(1)).over(Window.partitionBy("upc_code")) > 1) | F.col("same_style").isNotNull()
    marked = items.join(styles, items["upc_code"] == styles["same_style"], "left").withColumn("shared", several)
    return staged(marked.drop("same_style"), "items")


def _variations(snap: Snapshot, items: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Variation rows in two parts: barcodes that name one thing only, and the ``shared`` ones.

    A barcode of a single item row can occur once in a store catalog, so its
    rows need no pick. Only the others are shuffled once more and can clash with
    a parent.
    """
    tiers = tier_keys(snap["store_tier"]).select(F.col("fdm4_store").alias("t_store"), "level_key")

    def rows(wanted: Column) -> DataFrame:
        joined = (products
                  .join(items.where(wanted), (products["product_id"] == items["style_code"]) & (products["color_key"] == items["color_code"]))
                  .join(tiers, products["site_id"] == tiers["t_store"], "left"))
        level = tier_level_price(F.col("levels"), F.col("level_key"))
        # Where some entries have no price of their own, the lower of both prices counts.
        other, listed = F.coalesce(level, F.col("retail")), F.col("catalog_price")
        listed = F.when(~F.col("unpriced") | other.isNull() | (listed <= other), listed)
        pre, final, source = resolve_price(listed, F.lit(None).cast(PRICE), level, F.col("retail"), F.col("sale"))
        return joined.select(
            F.col("site_id").alias("fdm4_store"), "catalog_id", F.col("upc_code").alias("sku"), "item_number", "style_code",
            "color_code", "color", "size_code", pre.alias("pre_price"), final.alias("price"),
            "stock", "active", "brand", "category", "cost", "levels", source.alias("price_source"))

    return (rows(~F.col("shared")).select(*VARIATION_KEYS, *VARIATION_PAYLOAD),
            _pick_cheapest(rows(F.col("shared")), VARIATION_KEYS, VARIATION_PAYLOAD))


def project_variations(snap: Snapshot, virtual_stores: Sequence[VirtualStore] = DEFAULT_VIRTUAL_STORES,
                       items: DataFrame | None = None) -> DataFrame:
    """Sellable variation rows per store catalog with resolved price and stock.

    ``items`` come from ``stored_items``.
    """
    items = items if items is not None else stored_items(snap)
    products = staged(storefront_products(snap["catalog_detail"], virtual_stores), "storefront_products")
    single, shared = _variations(snap, items, products)
    return single.unionByName(shared)


def _override_literal(v: VirtualStore) -> Column:
    if v.stock_override is None:
        return F.lit(None).cast(QUANTITY)
    return F.lit(str(v.stock_override)).cast(QUANTITY)


def _virtual_parts(virtual_stores: Sequence[VirtualStore], items: DataFrame, attrs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Parents of the virtual stores, and their variations in the two parts of ``_variations``.

    Items are picked per barcode once, then fanned out over the (small,
    caller-given) list of virtual stores with ``explode`` — no join needed.
    """
    sellable = items.where((strip("web_active") == "True") & F.col("retail").isNotNull() & (F.col("retail") > 0))
    sellable = sellable.select("*", F.col("retail").alias("pre_price"), F.col("retail").alias("price"),
                               F.lit("retail").alias("price_source")).withColumnRenamed("upc_code", "sku")
    single = sellable.where(~F.col("shared"))
    picked = _pick_cheapest(sellable.where("shared"), ["sku"], VARIATION_PAYLOAD)
    stores = F.array(*[F.struct(F.lit(v.fdm4_store).alias("fdm4_store"), F.lit(v.catalog_id).alias("catalog_id"),
                                _override_literal(v).alias("stock_override")) for v in virtual_stores])

    def variations(per_upc: DataFrame) -> DataFrame:
        return (per_upc.select("*", F.explode(stores).alias("vs"))
                .select(F.col("vs.fdm4_store").alias("fdm4_store"), F.col("vs.catalog_id").alias("catalog_id"),
                        "sku", F.lit("variation").alias("kind"), "style_code", "color_code", "size_code",
                        "price", F.coalesce(F.col("vs.stock_override"), F.col("stock")).cast(QUANTITY).alias("stock"),
                        "item_number", "color", F.lit(None).cast("string").alias("name"),
                        F.lit(None).cast("string").alias("status"), "active", "brand", "category", "cost",
                        "levels", "price_source"))

    styles = sellable.select(F.col("style_code").alias("s_style")).distinct()
    parent_styles = attrs.join(styles, attrs["style_code"] == styles["s_style"], "left_semi")
    parents = (parent_styles.select("*", F.explode(stores).alias("vs"))
               .select(F.col("vs.fdm4_store").alias("fdm4_store"), F.col("vs.catalog_id").alias("catalog_id"),
                       F.col("style_code").alias("sku"), F.lit("parent").alias("kind"), "style_code",
                       F.lit(None).cast("string").alias("color_code"), F.lit(None).cast("string").alias("size_code"),
                       F.lit(None).cast(PRICE).alias("price"), F.lit(None).cast(QUANTITY).alias("stock"),
                       F.lit(None).cast("string").alias("item_number"), F.lit(None).cast("string").alias("color"),
                       "name", "status", F.lit(None).cast("string").alias("active"), "brand", "category",
                       F.lit(None).cast(MONEY).alias("cost"), F.lit(None).cast(LEVELS_TYPE).alias("levels"),
                       F.lit(None).cast("string").alias("price_source")))
    return parents, variations(single), variations(picked)


def virtual_projection(snap: Snapshot, virtual_stores: Sequence[VirtualStore] = DEFAULT_VIRTUAL_STORES,
                       items: DataFrame | None = None, attrs: DataFrame | None = None) -> DataFrame:
    """Whole sellable item master for each virtual store at retail price.

    ``items`` come from ``stored_items``.
    """
    if not virtual_stores:
        return None
    items = items if items is not None else stored_items(snap)
    attrs = attrs if attrs is not None else style_attrs(snap["erp_style"], snap["erp_mill"])
    parents, single, shared = _virtual_parts(virtual_stores, items, attrs)
    return parents.unionByName(single).unionByName(shared)


def _parents_as_desired(parents: DataFrame) -> DataFrame:
    return parents.select(
        "fdm4_store", "catalog_id", "sku", "kind", "style_code",
        F.lit(None).cast("string").alias("color_code"), F.lit(None).cast("string").alias("size_code"),
        "price", F.lit(None).cast(QUANTITY).alias("stock"), F.lit(None).cast("string").alias("item_number"),
        F.lit(None).cast("string").alias("color"), "name", "status", F.lit(None).cast("string").alias("active"),
        "brand", "category", F.lit(None).cast(MONEY).alias("cost"), F.lit(None).cast(LEVELS_TYPE).alias("levels"),
        F.lit(None).cast("string").alias("price_source"))


def _variations_as_desired(var: DataFrame) -> DataFrame:
    return var.select(
        "fdm4_store", "catalog_id", "sku", F.lit("variation").alias("kind"), "style_code", "color_code",
        "size_code", "price", F.col("stock").cast(QUANTITY).alias("stock"), "item_number", "color",
        F.lit(None).cast("string").alias("name"), F.lit(None).cast("string").alias("status"), "active",
        "brand", "category", "cost", F.col("levels").cast(LEVELS_TYPE).alias("levels"), "price_source")


def desired_set(snap: Snapshot, virtual_stores: Sequence[VirtualStore] = DEFAULT_VIRTUAL_STORES) -> DataFrame:
    """The full desired catalog (parents, variations and virtual stores), with
    the internal columns the pricing, hashing and reporting steps need.

    One row per (store, catalog, sku); a parent wins should a barcode ever
    equal a style code in the same store catalog.
    """
    attrs = style_attrs(snap["erp_style"], snap["erp_mill"])
    items = stored_items(snap)
    # Written once, since parents and both parts of the variations read it.
    products = staged(storefront_products(snap["catalog_detail"], virtual_stores), "storefront_products")
    parents = _parents_as_desired(project_parents(snap, virtual_stores, attrs, products))
    single, shared = map(_variations_as_desired, _variations(snap, items, products))
    shared = shared.join(parents.select(*VARIATION_KEYS), VARIATION_KEYS, "left_anti")
    out = parents.unionByName(single).unionByName(shared)
    if virtual_stores:
        parents, single, shared = _virtual_parts(virtual_stores, items, attrs)
        # Every virtual store has the same parents, so the sku alone tells a clash.
        shared = shared.join(parents.select("sku"), "sku", "left_anti")
        out = out.unionByName(parents).unionByName(single).unionByName(shared)
    return out.select(*DESIRED_COLUMNS)


def catalog_projection(snap: Snapshot, virtual_stores: Sequence[VirtualStore] = DEFAULT_VIRTUAL_STORES) -> DataFrame:
    return desired_set(snap, virtual_stores).select(*PROJECTION_COLUMNS)


# A catalog id that marks a clone or demo catalog of a store.
CLONE_CATALOG = r"(?i)(_0?1|_woo(_1)?|demowebstore|_1)$"


def store_catalog_summary(desired: DataFrame, virtual_stores: Iterable[VirtualStore] = DEFAULT_VIRTUAL_STORES) -> DataFrame:
    """Parents per store catalog, and one suggested catalog per store.

    Virtual catalogs are listed even when they hold no rows. The per-store
    window runs over the already aggregated catalog list (a few rows per store).
    """
    counts = (desired.groupBy("fdm4_store", "catalog_id")
              .agg(F.count_distinct(F.when(F.col("kind") == "parent", F.col("sku"))).alias("products")))
    vs = list(virtual_stores)
    if vs:
        spark = desired.sparkSession
        virtual = spark.createDataFrame([(v.fdm4_store, v.catalog_id) for v in vs],
                                        "fdm4_store string, catalog_id string")
        missing = virtual.join(counts, ["fdm4_store", "catalog_id"], "left_anti") \
                         .select("fdm4_store", "catalog_id", F.lit(0).cast("bigint").alias("products"))
        counts = counts.unionByName(missing)
    rank = F.when(F.col("catalog_id").rlike(CLONE_CATALOG), 1).otherwise(0)
    w = Window.partitionBy("fdm4_store").orderBy(F.col("clone_rank").asc(), F.col("products").desc(),
                                                 F.col("catalog_id").asc())
    return (counts.withColumn("clone_rank", rank.cast("int"))
            .withColumn("suggested", F.row_number().over(w) == 1)
            .select("fdm4_store", "catalog_id", F.col("products").cast("bigint"), "clone_rank", "suggested"))
