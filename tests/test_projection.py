"""Projection operators against their reference SQL on the sf0.01 tables."""

import json

import pytest

from loomwork import reference_sql
from loomwork.operators import pricing, projection, stock
from tests.compare import assert_same_rows


def test_price_levels(snap01, duck01):
    df = pricing.price_levels(snap01["erp_price_list"])
    assert assert_same_rows(df, duck01, reference_sql.load("price_levels")) > 0


def test_stock_available(snap01, duck01):
    df = stock.stock_available(snap01["erp_item_balance"])
    assert assert_same_rows(df, duck01, reference_sql.load("stock_available")) > 0


def test_brand_lookup(snap01, duck01):
    df = pricing.brand_lookup(snap01["erp_mill"])
    assert assert_same_rows(df, duck01, reference_sql.load("brand_lookup")) > 0


def test_style_attrs(snap01, duck01):
    df = pricing.style_attrs(snap01["erp_style"], snap01["erp_mill"])
    assert assert_same_rows(df, duck01, reference_sql.load("style_attrs")) > 0


def test_project_parents(snap01, duck01):
    df = projection.project_parents(snap01)
    assert assert_same_rows(df, duck01, reference_sql.load("project_parents")) > 0


def test_repeated_details_meet_before_the_item_join(spark):
    def value(price, *colors):
        return json.dumps({"product": [{"customPrice": price, "color": [{"colorCode": c, "customPrice": p} for c, p in colors]}]})

    values = [value("7", ("RED", "9"), ("BLU", ""))] * 40 + [value("", ("RED", "4"), ("RED", "0"))] * 40 + [value("1"), "{broken"]
    detail = spark.createDataFrame([("S_1", "main", "A", "storeData", v) for v in values] + [("S_1", "main", "B", "storeData", value("3"))],
                                   "site_id string, catalog_id string, product_id string, detail_type string, detail_value string")
    found = {(r.product_id, r.color_key): (r.catalog_price, r.unpriced, r.parent_price) for r in projection.storefront_products(detail).collect()}
    smallest = min(v for v in values if v != "{broken")
    assert json.loads(smallest)["product"][0]["customPrice"] == ""
    assert found == {("A", "RED"): (4, True, None), ("A", "BLU"): (7, False, None), ("A", None): (1, False, None), ("B", None): (3, False, 3)}


def test_the_item_master_is_enriched_once(snap01):
    files = projection.desired_set(snap01).inputFiles()
    assert files and not any("/erp_item.parquet" in f for f in files)


def test_only_reused_barcodes_are_marked(spark, snap01):
    item = snap01["erp_item"].limit(1).drop("item_number", "upc_code", "style_code")
    named = spark.createDataFrame([("1", "u1", "A"), ("2", "u2", "A"), ("3", "u2", "B"), ("4", "B", "A"), ("5", "", "A"), ("6", None, "A")],
                                  "item_number string, upc_code string, style_code string")
    styles = snap01["erp_style"].limit(1).drop("style_code").crossJoin(spark.createDataFrame([("A",), ("B",), ("B",)], "style_code string"))
    items = projection.stored_items(snap01.override("erp_item", named.crossJoin(item)).override("erp_style", styles))
    assert sorted((r.item_number, r.shared) for r in items.collect()) == [("1", False), ("2", True), ("3", True), ("4", True)]
