"""Exporting the overlay, editing it as text and importing it again; all lines are made up for the tests."""

import pytest

from loomwork.operators import overlay, overlay_csv
from tests.test_change_sets import SLOT, T0, slot
from tests.test_designs import library

VALUES = ["=1+1", "'quoted", "''", " \t@x", "a,b\"c\"", "two\r\nlines\n", "\\", "", None, "\r", "#no comment", " padded "]


@pytest.fixture
def imported(spark, tmp_path, library):
    def run(old, edit=lambda lines: lines, columns=None):
        table = spark.createDataFrame(old, SLOT)
        path = str(tmp_path / "csv")
        overlay.write_csv_export(overlay.csv_export(table, columns or table.columns).coalesce(1), path)
        part = next((tmp_path / "csv").glob("*.csv"))
        (tmp_path / "edited.csv").write_bytes("".join(edit(part.read_bytes().decode().split("\n"))).encode())
        lines = overlay_csv.read_overlay_csv(spark, str(tmp_path / "edited.csv"), table.columns)
        live = spark.createDataFrame([("S_1", "A", "0001", True)], "fdm4_store string, product_style string, garment_color_code string, sold boolean")
        report, new = overlay_csv.csv_import(lines, table, live, library)
        return sorted(report.collect(), key=lambda r: r.line_number), new.collect()
    return run


def row(option_row, **values):
    names = [c.split()[0] for c in SLOT.split(", ")]
    return tuple((dict(zip(names, slot(option_row, 1))) | {"color_scheme_id": "red", "design_id": "D4", "logo_code": "L1", "image_url": "http://x/y", "updated_at": T0.replace(tzinfo=None)} | values).values())


def test_every_value_survives_the_round_trip(imported):
    old = [row(i, location=v, name_override=v) for i, v in enumerate(VALUES, 1)]
    report, new = imported(old, lambda lines: "\n".join(lines))
    assert [r.reason for r in report] == [None] * len(old)
    assert {r.option_row: r.location for r in new} == {i: v or "" for i, v in enumerate(VALUES, 1)}
    changed = {"location", "name_override", "color_scheme_id"}
    names = [c.split()[0] for c in SLOT.split(", ")]
    for got, want in zip(sorted(new, key=lambda r: r.option_row), old):
        assert got.color_scheme_id == "RED" and {n: got[n] for n in names if n not in changed} == {n: v for n, v in zip(names, want) if n not in changed}


def test_first_reason_of_each_line(imported):
    old = [row(1), row(2), row(3, logo_code=" "), row(4, image_url="ftp://x/y"), row(5, design_id="DX"), row(6)]

    def edit(lines):
        head, a, b, *rest, last, end = lines
        faulty = a.replace('"D4"', '"DX"')
        return "\n".join([head, faulty, a, a, faulty, b + ',"more"', ",".join(b.split(",")[:5]), *rest, last.replace('"6"', '"six"'), end])

    report, new = imported(old, edit)
    assert [r.reason for r in report] == ["no_design", None, "duplicate_row", "duplicate_row", "invalid_csv", "invalid_csv", "invalid_value", "invalid_image_url",
                                          "no_design", "invalid_value"]
    assert len(new) == 6


def test_another_header_is_refused(imported):
    with pytest.raises(Exception, match="(?i)header"):
        imported([row(1)], lambda lines: "\n".join([lines[0].replace("design_id", "design"), *lines[1:]]))
