"""Edge cases of the operators on small rows built here (values made up for the tests)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loomwork.functions.colors import classify
from loomwork.functions.text import amount, signed_or_zero
from loomwork.operators import overlay, projection, rules, stock
from loomwork.operators.pricing import price_levels


def D(x):
    return None if x is None else Decimal(x)


def test_guarded_amounts(spark):
    df = spark.createDataFrame([(" 24.99 ",), ("24,99",), ("N/A",), ("",), (None,), ("12.5.0",), ("-3",), ("7",)], "v string")
    got = [r[0] for r in df.select(amount("v")).collect()]
    assert got == [D("24.9900"), None, None, None, None, None, None, D("7.0000")]
    signed = [r[0] for r in df.select(signed_or_zero("v")).collect()]
    assert signed[6] == D("-3") and signed[2] == 0 and signed[4] == 0


def test_price_levels_tokens(spark):
    rows = [("1", "10.00", "60;55;x;;40; 100"), ("2", "bad", "60"), (" 3 ", "5", "60;55")]
    df = price_levels(spark.createDataFrame(rows, "item_number string, base_price string, sale_price string"))
    got = {r["item_number"]: r for r in df.collect()}
    one = got["1"]
    assert (one["corp1"], one["corp2"], one["corp3"], one["wholesale"], one["employee"], one["msrp"]) == \
        (D("6.00"), D("5.50"), None, None, D("4.00"), None)
    assert got["2"]["base"] is None and got["2"]["corp1"] is None
    assert got["3"]["corp2"] == D("2.75")


def test_stock_latest_snapshot_rules(spark):
    rows = [("A", "W01", "10", "2", "2026-07-01"), ("A", "W01", "50", "0", "2026-06-30"),
            ("A", "W02", "3", "9", "2026-07-01"),  # over-committed: floors at zero
            ("A", "W03", "8", "", "2026-07-02"), ("A", "W03", "5", "", "2026-07-02"),  # tie: smallest counts
            ("A", "W04", "99", "0", "07/03/2026"),  # unparseable date: ignored
            ("B", "W01", "n/a", "1", "2026-07-01"), ("B", "W01", "n/a", "1", "2026-07-01")]
    df = spark.createDataFrame(rows, "item_number string, warehouse string, inv_bal string, committed string, trans_date string")
    got = {r["item_number"]: (r["warehouses"], r["stock"]) for r in stock.stock_available(df).collect()}
    assert got["A"] == (3, D("13"))
    assert got["B"] == (1, D("0"))


def test_resolve_price_rules(spark):
    cases = [  # cp, pp, level, retail, sale -> pre, final, source
        ("0", "30", None, "20", None, "20", "20", "retail"),      # colour '0' hides the product price
        (None, "30", None, "20", None, "30", "30", "catalog"),
        (None, None, "15", "20", None, "15", "15", "tier"),
        (None, None, None, "20", "20", "20", "20", "retail"),     # sale equal: no markdown
        (None, None, None, "20", "25", "20", "20", "retail"),     # sale above: never raises
        (None, None, None, "20", "12", "20", "12", "sale"),
        (None, None, None, None, "12", None, None, "none"),       # no base price: sale never applies
    ]
    df = spark.createDataFrame([c[:5] for c in cases], "cp string, pp string, lvl string, retail string, sale string")
    def cast(c):
        return F.col(c).cast("decimal(12,4)")

    pre, final, source = projection.resolve_price(cast("cp"), cast("pp"), cast("lvl"), cast("retail"), cast("sale"))
    got = df.select(pre.alias("p"), final.alias("f"), source.alias("s")).collect()
    for row, case in zip(got, cases):
        assert (row["p"], row["f"], row["s"]) == (D(case[5]), D(case[6]), case[7])


RULE_COLS = rules.RULE_COLUMNS


def _rule(rule_id, priority, effect_type, value=None, **kw):
    base = dict(rule_id=rule_id, name=f"r{rule_id}", active=True, stackable=True, cap_at_msrp=False, priority=priority,
                stores=[], store_tiers=[], styles=[], brands=[], categories=[], excl_stores=[], excl_styles=[],
                excl_brands=[], excl_categories=[], effect_type=effect_type, price_level_key=None, basis=None,
                rounding=None, effect_value=None if value is None else Decimal(value), floor_price=None,
                ceiling_price=None, effective_from=None, effective_until=None)
    base.update(kw)
    return base


def _fold(spark, rule_rows, row):
    rs = rules.RuleSet(tuple(sorted(rule_rows, key=lambda r: (r["priority"], r["rule_id"]))))
    levels = "struct<base:decimal(12,4),corp1:decimal(12,2),corp2:decimal(12,2),corp3:decimal(12,2),wholesale:decimal(12,2),employee:decimal(12,2),msrp:decimal(12,2)>"
    df = spark.createDataFrame([row], f"fdm4_store string, tier_name string, style_code string, brand string, "
                                      f"category string, price decimal(12,4), cost decimal(12,2), levels {levels}")
    out = rules.fold_columns(df, rs).select("_rf_price", "_rf_ids").first()
    return out["_rf_price"], list(out["_rf_ids"])


LEVELS = (D("20"), D("12"), D("11"), D("10"), D("9"), D("8"), D("25"))
ROW = ("S_1", "Wholesale", " st1 ", "B", "TEES", D("20"), D("5"), LEVELS)


def test_rule_chain_stacking_and_bounds(spark):
    r1 = _rule(1, 1, "percent", "-10", rounding="99")             # 18 -> 17.99
    r2 = _rule(2, 2, "flat", "5", ceiling_price=Decimal("21"))    # 22.99 -> 21
    r3 = _rule(3, 3, "set_price", "30", cap_at_msrp=True)         # 30 -> msrp 25
    assert _fold(spark, [r1, r2, r3], ROW) == (D("25"), [1, 2, 3])
    r2b = dict(r2, stackable=False)
    assert _fold(spark, [r1, r2b, r3], ROW) == (D("21"), [1, 2])


def test_rule_chain_skips_and_targeting(spark):
    missing_level = _rule(1, 1, "price_level", price_level_key="gold")
    null_value = _rule(2, 2, "flat")
    excl_brand = _rule(3, 3, "set_price", "1", excl_brands=["X"])
    floor_wins = _rule(4, 4, "percent", "-90", floor_price=Decimal("3"), ceiling_price=Decimal("2"))
    assert _fold(spark, [missing_level, null_value, floor_wins], ROW) == (D("3"), [4])
    no_brand = ROW[:3] + (None,) + ROW[4:]
    assert _fold(spark, [excl_brand], no_brand) == (None, [])          # null brand fails a non-empty exclusion
    assert _fold(spark, [excl_brand], ROW) == (D("1"), [3])
    styled = _rule(5, 1, "flat", "1", styles=["ST1"])
    assert _fold(spark, [styled], ROW) == (D("21"), [5])               # style is upper-cased and trimmed
    tiered = _rule(6, 1, "price_level", price_level_key="corp1", store_tiers=["Wholesale"])
    assert _fold(spark, [tiered], ROW) == (D("12"), [6])
    margin = _rule(7, 1, "margin_over_cost", "2.2", rounding="95")
    assert _fold(spark, [margin], ROW) == (D("10.95"), [7])


def test_csv_escape_round_trip(spark):
    # Made-up cell values, including formula-like text.
    values = ["=SUM(A1)", "+1", "-2", "@x", "  =x", "\tx", "\rx", "'quoted", "''x", "plain", "", "a=b"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    out = df.select("v", overlay.csv_escape(F.col("v")).alias("e")).select(
        "v", "e", overlay.csv_unescape(F.col("e")).alias("back")).collect()
    for r in out:
        assert r["back"] == r["v"]
        if r["v"] and (r["v"].lstrip(" \t\r\n")[:1] in "=+-@" or r["v"][0] in "\t\r\n'"):
            assert r["e"].startswith("'")
    assert {r["v"]: r["e"] for r in out}["plain"] == "plain"


def test_colour_words(spark):
    names = ["Black", "White", "NAVY/ white", "Dark Grey", "Light  Blue", "Yellow", "Mystery", "", None]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [tuple(r["c"]) for r in df.select(classify(F.col("n")).alias("c")).collect()]
    assert [g[0] for g in got] == ["dark", "light", "light", "dark", "light", "light", "light", "light", "light"]
    assert got[0][1] == 1 and got[1][1] == 1 and [g[1] for g in got[6:]] == [0, 0, 0] and 0 < got[3][1] < 0.5 < got[5][1]


def test_class_table_keeps_manual_rows(spark):
    from loomwork.operators.color_class import color_class_seed
    colors = spark.createDataFrame([("1", "Black"), ("1", "Black"), ("1", "Jet"), ("2", "White"), ("3", " Navy "), ("", "Red"), ("5", None)],
                                   "color_code string, description string")
    stored = spark.createDataFrame([("2", "Snow", "dark", "manual", None, "ann", None), ("3", "White", "light", "ai", 0.9, "seed", None), ("4", "Tan", "light", "ai", 0.5, "seed", None)],
                                   "color_code string, color_name string, light_dark string, source string, confidence double, updated_by string, updated_at timestamp")
    got = {r.color_code: (r.color_name, r.light_dark, r.source, r.action) for r in color_class_seed(colors, stored, dt.datetime(2026, 9, 1)).collect()}
    assert got == {"1": ("Black", "dark", "name", "added"), "2": ("Snow", "dark", "manual", "kept"),
                   "3": ("Navy", "dark", "name", "refreshed"), "4": ("Tan", "light", "ai", "kept")}


def test_long_color_codes_are_compared_whole(spark):
    from loomwork.operators.content import content_changes
    payload = '{"parent":{"sku":"S1"},"variations":[{"sku":"1","color":"12345"},{"sku":"2","color":"012345"}]}'
    events = spark.createDataFrame([(1, dt.datetime(2026, 9, 1), 5, "s1", payload, "", "")],
                                   "id bigint, received_at timestamp, blog_id int, sku_parent string, payload string, payload_md5 string, fdm4_store string")
    items = spark.createDataFrame([("1", "S1", "12349", "True"), ("2", "S1", "12345", "True")], "upc_code string, style_code string, color_code string, active string")
    assert [(r.change, r.sku) for r in content_changes(events, items).collect()] == [("fix_color", "1")]


def test_content_changes(spark):
    from loomwork.operators.content import content_changes
    payload = ('{"parent":{"sku":"S1"},"variations":[{"sku":"1","color":""},{"sku":" 2 ","color":"7"},{"sku":"3","color":"0009"},'
               '{"sku":"4","color":"0001"},{"sku":"9","color":"0001"}]}')
    events = spark.createDataFrame([(1, dt.datetime(2026, 9, 1), 5, "s1", payload, "", ""), (2, dt.datetime(2026, 9, 2), 5, "s1", payload + " x", "", "")],
                                   "id bigint, received_at timestamp, blog_id int, sku_parent string, payload string, payload_md5 string, fdm4_store string")
    items = [("1", "S1", "0002", "True"), ("2", "S1", "0007", "True"), ("3", "S1", "0008", "True"), ("4", "S1", "0001", "False"),
             ("5", "S1", "0001", " True "), ("6", "S1", "0001", "False"), ("7", "S2", "0001", "True"), ("8", "S2", "0002", "True"), ("", "S3", "0001", "True")]
    got = content_changes(events, spark.createDataFrame(items, "upc_code string, style_code string, color_code string, active string"))
    assert sorted((r.change, r.lane, r.style_code, r.sku or "") for r in got.collect()) == [
        ("add_product", "decide", "S2", ""), ("add_variant", "decide", "S1", "5"), ("fill_color", "auto", "S1", "1"),
        ("fix_color", "review", "S1", "3"), ("remove_variant", "decide", "S1", "9")]


def test_json_validity(spark):
    from loomwork.functions.text import is_json
    good = ['{"a":1}', '{"a":1,"a":2}', "[]", "1", ' {"a":[1,{"b":null}]} ', '"x"']
    bad = ['{"a":1} xyz', '{"a":1}}', '{"a":1}{"b":2}', "", " ", None, '{"a":', "1,2"]
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    df = spark.createDataFrame([(i, t) for i, t in enumerate(good + bad)], "i int, t string")
    assert [r[0] for r in df.orderBy("i").select(is_json("t")).collect()] == [True] * len(good) + [False] * len(bad)


def test_raw_runs_are_refused_or_can_be_read_back(spark, tmp_path):
    from loomwork.sources import generations, manifest
    from loomwork.tables import RAW_TABLES, Snapshot
    tables = {t: spark.createDataFrame([(t, " x ")], "a string, b string") for t in RAW_TABLES}
    rows = [(t, f"{t}.csv", "ok", "1") for t in RAW_TABLES]

    def report(entries, given=tables, root=None):
        m = manifest.Manifest("r1", True, True, spark.createDataFrame(entries, "table_name string, file string, status string, rows string"))
        return {r.table_name: (r.reason, r.accepted) for r in manifest.load_run(spark, given, m, "r1", root).collect()}
    first = RAW_TABLES[0]
    changes = {"status": (first, f"{first}.csv", None, "1"), "file_name": (first, None, "ok", "1"), "rows_invalid": (first, f"{first}.csv", "ok", None),
               "rows_mismatch": (first, f"{first}.csv", "ok", "2")}
    for reason, row in changes.items():
        assert report([row, *rows[1:]])[first] == (reason, False)
    assert report(rows, {t: d for t, d in tables.items() if t != first})[first] == ("rows_mismatch", False)
    twice = report([rows[0], *rows])
    assert len(twice) == len(RAW_TABLES) and twice[first] == ("duplicate_table", False)
    assert all(r == (None, True) for r in report(rows, root=str(tmp_path)).values())
    again = Snapshot(spark, generations.current_path(spark, str(tmp_path), "raw"))
    assert [tuple(again[t].first()) for t in RAW_TABLES] == [(t, " x ") for t in RAW_TABLES]


def test_ndjson_line_numbers_across_splits(spark, tmp_path):
    from loomwork.operators import overlay_batch
    folder = tmp_path / "ndjson"
    folder.mkdir()
    for name in ("a", "b"):
        (folder / f"{name}.ndjson").write_text("".join(f'{{"file": "{name}", "n": {i}}}\n' for i in range(1, 1501)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        df = overlay_batch.read_ndjson(spark, str(folder))
        assert df.rdd.getNumPartitions() > 4
        bad = df.where(F.get_json_object("line", "$.n").cast("long") != F.col("line_number")).count()
        assert df.count() == 3000 and bad == 0
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def _slots(spark, rows):
    schema = ("fdm4_store string, product_style string, garment_color_code string, design_id string, "
              "logo_code string, color_scheme_id string, location string, background string, image_url string, "
              "updated_by string, name_override string, catalog_id string, option_row int, position smallint, "
              "optional boolean, cost_override decimal(12,2), sort_order int, active boolean, updated_at timestamp")
    full = [(s, st, c, "D1", "D1", "", "Front", "", "", "seed", None, None, o, p, False, None, 0, act,
             dt.datetime(2026, 6, 1)) for s, st, c, o, p, act in rows]
    return spark.createDataFrame(full, schema)


def test_style_switch_rules(spark):
    a = _slots(spark, [("S", "A", "01", 1, 1, False), ("S", "A", "01", 1, 2, False),   # primary + companion
                       ("S", "A", "01", 2, 2, False),                                 # companion, no primary
                       ("S", "B", "01", 1, 1, True)])
    cmds = spark.createDataFrame([("S", "A", True), ("S", "B", False), ("S", "B", True)],
                                 "fdm4_store string, product_style string, active boolean")
    new, counts = overlay.style_set_active(a, cmds, "tester")
    got = {(r["product_style"], r["active"]): (r["changed"], r["skipped"]) for r in counts.collect()}
    assert got[("A", True)] == (2, 1)
    assert got[("B", False)] == (1, 0)
    rows = {(r["product_style"], r["option_row"], r["position"]): r["active"] for r in new.collect()}
    assert len(rows) == 4 == new.count()
    assert rows[("A", 1, 1)] and rows[("A", 1, 2)] and not rows[("A", 2, 2)]
    assert rows[("B", 1, 1)] is False   # switching off wins over switching on
