"""Saving overlay slots and compacting scopes, on rows made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from loomwork.operators import change_sets as c
from loomwork.operators.overlay import KEY

T0, T1 = (dt.datetime(2026, 7, d, tzinfo=dt.timezone.utc) for d in (1, 2))
SLOT = ("fdm4_store string, product_style string, garment_color_code string, option_row int, position smallint, design_id string, "
        "logo_code string, color_scheme_id string, location string, optional boolean, background string, cost_override decimal(12,2), "
        "sort_order int, image_url string, active boolean, updated_by string, updated_at timestamp, name_override string, catalog_id string")
COMMAND = ("command_id bigint, change_set_id bigint, verb string, fdm4_store string, product_style string, garment_color_code string, "
           "option_row int, position smallint, design_id string, logo_code string, color_scheme_id string, location string, "
           "cost_override decimal(12,2), image_url string, name_override string, active boolean, expected_updated_at timestamp")


def slot(option_row, position, active=True, name=None, at=T0):
    return ("S_1", "A", "0001", option_row, position, "D1", "D1", "", "Back", True, "dark", None, 3, "", active, "ann", at, name, "cat")


def save(number, option_row, position, active=True, name=None, expected=None, verb="save"):
    return (number, 1, verb, "S_1", "A", "0001", option_row, position, "D2", "D2-A", "1", "Front", None, "", name, active, expected)


def saved(spark, slots, commands):
    old = spark.createDataFrame(slots, SLOT)
    report, table, audit = c.assignment_save(old, spark.createDataFrame(commands, COMMAND), "bo")
    return ({r.command_id: (r.outcome, r.name_after, r.companions_off) for r in report.collect()},
            {(r.option_row, r.position): r for r in table.collect()}, {(r.option_row, r.position): r for r in audit.collect()})


def test_saves_see_earlier_saves(spark):
    slots = [slot(1, 1, name="Crest"), slot(1, 2), slot(1, 3, active=False), slot(2, 1), slot(3, 2)]
    report, table, audit = saved(spark, slots, [
        save(1, 1, 1, expected=T1),              # someone else saved in between
        save(2, 1, 1, expected=T0),              # keeps the name
        save(3, 1, 1, expected=T0),              # its own save was later
        save(4, 1, 1, expected=c.SAVED_AT, name=""),
        save(5, 1, 3),                           # switches a companion on
        save(6, 1, 1, active=False, name="New"),  # and both companions go off
        save(7, 1, 1, active=False),             # none is left to switch off
        save(8, 9, 1, expected=T0),              # no such slot
        save(9, 9, 1),
        save(10, 1, 2, expected=T0),             # changed by its primary
        save(11, 2, 1, verb="delete"),
    ])
    assert report == {1: ("stale", "Crest", 0), 2: ("saved", "Crest", 0), 3: ("stale", "Crest", 0), 4: ("saved", "", 0), 5: ("saved", None, 0),
                      6: ("saved", "New", 2), 7: ("saved", "New", 0), 8: ("stale", None, 0), 9: ("saved", None, 0), 10: ("stale", None, 0)}
    assert len(table) == 6 and table[3, 2].updated_by == "ann" and table[2, 1].design_id == "D1"
    first = table[1, 1]
    assert (first.design_id, first.location, first.optional, first.background, first.sort_order, first.catalog_id, first.active, first.name_override) == \
        ("D2", "Front", False, "", 0, "cat", False, "New")
    assert [table[1, p].active for p in (2, 3)] == [False, False] and table[1, 2].design_id == "D1" and table[9, 1].catalog_id is None
    assert set(audit) == {(1, 1), (1, 2), (1, 3), (9, 1)} and audit[9, 1].verb == "insert" and set(audit[1, 2].changes) == {"active"}


def test_nothing_to_save(spark):
    report, table, audit = saved(spark, [slot(1, 1)], [save(1, 1, 1, verb="delete")])
    assert report == {} and len(table) == 1 and audit == {}


def plain_scopes(commands):
    """Scopes by comparing every command with every other one."""
    columns = {"style": 2, "color": 3, "option_row": 4}
    kind = {v: k for k, verbs in c.SCOPES.items() for v in verbs}
    own = [(s, kind[v], *[x if i < columns[kind[v]] else None for i, x in enumerate(rest)]) for s, v, *rest in commands]
    inside = lambda a, b: a[0] == b[0] and columns[a[1]] >= columns[b[1]] and a[2:2 + columns[b[1]]] == b[2:2 + columns[b[1]]]
    cover = [min((b for b in own if inside(a, b)), key=lambda b: columns[b[1]]) for a in own]
    return {s: cover.count(s) for s in cover}


@pytest.mark.parametrize("seed", [1, 2])
def test_scopes_match_brute_force(spark, seed):
    rng = random.Random(seed)
    verbs = [v for k in ("option_row", "option_row", "color", "style") for v in c.SCOPES[k]]
    commands = [(rng.randrange(6), rng.choice(verbs), rng.choice("ST"), rng.choice("ABCD"), rng.choice("123"), rng.randrange(4)) for _ in range(150)]
    rows = [(s, v, a, b, *((d, e) if v not in c.SCOPES["style"] else (None, None))) for s, v, a, b, d, e in commands]
    got = c.scope_compact(spark.createDataFrame(rows, "change_set_id int, verb string, fdm4_store string, product_style string, garment_color_code string, option_row int"))
    result = {tuple(r[:6]): r.commands for r in got.select("change_set_id", "kind", "fdm4_store", "product_style", "garment_color_code", "option_row", "commands").collect()}
    assert result == plain_scopes(commands) and sum(result.values()) == len(commands)
