"""Importing an older system's logo rows, on lines made up for the tests."""

import json
from decimal import Decimal

from loomwork.operators.overlay_batch import overlay_import
from tests.test_change_sets import SLOT, T0
from tests.test_designs import DESIGN


def line(position=1, **fields):
    return json.dumps({"fdm4_store": "S_0007", "product_style": "A", "product_color": "Navy", "logo_code": "l1-a", "color_scheme": "red",
                       "location": "Hip", "image": "", "option_row": 1, "position": position} | fields)


def imported(spark, texts):
    art = lambda scheme, name: (1, scheme, name, "PREVIEW")
    designs = spark.createDataFrame([("D1", "0007", "", [art("red", "L1.png")]), ("D2", "", "", [art("red", "L2.png")]), ("D3", "", "", [art("red", "L2.png")])], DESIGN)
    colors = spark.createDataFrame([("A", "0001", " navy"), ("A", "0002", "Gold"), ("A", "0003", "gold"), ("A", "0004", " ")], "style_code string, color_code string, description string")
    old = ("S_0007", "A", "0001", 5, 1, "D9", "D9", "", "Back", True, "dark", None, 3, "", True, "ann", T0, "Crest", "cat")
    lines = spark.createDataFrame([("f", n, text) for n, text in enumerate(texts, 1)], "file string, line_number int, line string")
    report, table = overlay_import(lines, colors, designs, spark.createDataFrame([old], SLOT))
    return {r.line_number: r.reason for r in report.collect()}, {(r.option_row, r.position): r for r in table.collect()}


def test_each_fault_has_its_reason(spark):
    faults = {"invalid_json": line() + " x", "invalid_value": line(product_style=" "), "no_color_code": line(product_color=""),
              "ambiguous_color": line(product_color="GOLD"), "no_design": line(logo_code=None), "ambiguous_design": line(logo_code="L2"),
              "invalid_image_url": line(image="logo.png"), "no_art": line(color_scheme="blue"), "invalid_integer": line("x"), "invalid_cost": line(cost="1.999"),
              "orphaned_companion": line(2)}
    report, table = imported(spark, ["  ", None, *faults.values(), "[1]", line(4), line(option_row=0)])
    assert report == dict(enumerate(faults, 3)) | {14: "invalid_value", 15: "invalid_integer", 16: "invalid_integer"}
    assert set(table) == {(5, 1)}


def test_first_good_line_of_a_slot_wins(spark):
    report, table = imported(spark, [
        line(2, location="early"), line(1, cost="free"), line(None, cost=4.5), line(2, location="late"), line(2), line(1),   # blank position: the primary
        line(3, option_row=5), line(1, option_row="5", color_scheme="blue", image="https://cdn.example.test/a.png")])
    assert report == {1: "orphaned_companion", 2: "invalid_cost", 3: None, 4: None, 5: "duplicate_row", 6: "duplicate_row", 7: None, 8: None}
    assert set(table) == {(1, 1), (1, 2), (5, 1), (5, 3)} and table[1, 2].location == "late"
    assert (table[1, 1].cost_override, table[1, 1].design_id, table[1, 1].logo_code) == (Decimal("4.50"), "D1", "L1-A")
    assert (table[5, 1].name_override, table[5, 1].catalog_id, table[5, 1].color_scheme_id, table[5, 1].optional) == ("Crest", "cat", "BLUE", False)


def test_nothing_to_import(spark):
    report, table = imported(spark, [""])
    assert report == {} and len(table) == 1
