"""Design resolution and slot checks, on designs and slots made up for the tests."""

import pytest

from loomwork.operators import designs as d

DESIGN = "design_id string, customer string, name string, art_files array<struct<art_id:bigint,color_scheme_id:string,file_name:string,resource_type:string>>"


@pytest.fixture(scope="module")
def library(spark):
    art = lambda scheme, name: (1, scheme, name, "PREVIEW")
    return spark.createDataFrame([
        (" D1", "0007", "", [art("red", "art/L1-A.png")]),
        ("D2", "0007 ", "", [art("BLUE", "/x/L1_2.png")]),
        ("D3", " ", "", [art("Red", "L1.png"), art("green", "L1.png")]),
        ("D4", "", "", [art("red", "L1.png"), art(None, "L9.png")]),
        ("D5", "0009", "", [art("green", "L1.png")]),
        ("D6", "", "", []),
        ("D7", "", "", [art("red", "/-.png")]),
    ], DESIGN)


@pytest.mark.parametrize("store, ref, scheme, level, found", [
    ("S_0007", "L1", "RED ", 1, ["D1"]),
    ("S_0007", "L1", "green", 2, ["D1", "D2"]),    # own designs in any scheme before anyone's
    ("S_0001", "L1", "red", 3, ["D3", "D4"]),
    ("S_0001", "L1", "blue", 4, ["D3", "D4"]),     # never another customer's exact one
    ("S_0001", "L9", None, 3, ["D4"]),
    ("S_0001", "L2", "red", None, []),
    ("S_0001", "", "red", None, []),               # a logo without a reference fits nothing
])
def test_candidates_come_from_the_first_level(spark, library, store, ref, scheme, level, found):
    ask = spark.createDataFrame([(store, ref, scheme)] * 2, "fdm4_store string, design_ref string, color_scheme_id string")
    rows = d.design_candidates(ask, d.art_files(library)).collect()
    assert [(r.level, r.candidates, r.resolved) for r in rows] == [(level, found, len(found) == 1)]


SLOT = ("n int, fdm4_store string, product_style string, garment_color_code string, option_row int, position smallint, design_id string, "
        "logo_code string, color_scheme_id string, image_url string, active boolean")


def test_each_reason_in_its_order(spark, library):
    live = spark.createDataFrame([("S_0007", "A", "01", True), ("S_0007", "B", None, False), ("S_0001", "A", "01", True)],
                                 "fdm4_store string, product_style string, garment_color_code string, sold boolean")
    old = spark.createDataFrame([(0, "S_0007", "gone", "01", 1, 1, "D1", "L1", "", "", True), (0, "S_0007", "A", "01", 2, 1, "D1", "L1", "", "", False)], SLOT)
    cases = [
        ("no_store", "S_0002", "A", "01", 1, 1, "D1", "L1", "red", "", True),
        ("no_style", "S_0007", "B", "01", 1, 1, "D1", "L1", "red", "", True),
        ("no_color_code", "S_0007", "A", "02", 1, 1, "D1", "L1", "red", "", True),
        ("no_design", "S_0007", "A", "01", 1, 1, "DX", "L1", "red", "http://x/y", True),
        ("orphaned_companion", "S_0007", "A", "01", 2, 2, "D1", "L1", "red", "http://x/y", True),
        (None, "S_0007", "A", "01", 2, 2, "D1 ", "L1", "red", " ", False),
        (None, "S_0007", "gone", "01", 1, 1, "D1", "l1-Z", "RED", None, True),        # not sold any more, but known
        ("no_art", "S_0007", "A", "01", 1, 1, "D1", "L1", "green", "", True),
        (None, "S_0007", "A", "01", 1, 1, "D1", "L1", "green", "http://x/y", True),    # a picture needs no art
        ("no_art", "S_0001", "A", "01", 1, 1, "D1", "L1", "red", "", True),            # another customer's design
        ("no_art", "S_0001", "A", "01", 1, 1, "D6", "L1", "", "", True),               # no art files at all
        ("no_design", "S_0001", "A", "01", 1, 1, "D4", "L9", "red", "", True),         # that art shows another logo
        (None, "S_0001", "A", "01", 1, 1, "D4", "L", "red", "", True),
    ]
    slots = spark.createDataFrame([(i, *case[1:]) for i, case in enumerate(cases)], SLOT)
    got = {r.n: (r.reason, r.known) for r in d.assignment_validate(slots, old, live, library).collect()}
    assert got == {i: (case[0], case[2] == "gone") for i, case in enumerate(cases)}


def test_color_class_by_name_before_code(spark):
    classes = spark.createDataFrame([("01", "Red", "dark", "ai"), ("02", " RED ", "light", "manual"), ("03", "Old Navy", "both", "ai"), ("03", "Navy", "dark", "ai")],
                                    "color_code string, color_name string, light_dark string, source string")
    colors = spark.createDataFrame([("01", "red"), ("03", "Sky"), ("09", "Sky"), ("01", None)], "color_code string, color string")
    assert [tuple(r) for r in d.color_classes(colors, classes.where("color_name <> 'Navy'")).sort("color_code", "color").collect()] == [
        ("01", None, "dark"), ("01", "red", "light"), ("03", "Sky", "both"), ("09", "Sky", None)]
