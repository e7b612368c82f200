"""Replaying the journal of overlay edits, on rows made up for the tests."""

import datetime as dt
import random

import pytest

from loomwork.operators.journal import apply_previewed, change_set_replay, net_effect
from tests.test_change_sets import COMMAND, SLOT, T0

COMMANDS = COMMAND + ", seq int"
JOURNAL = "journal_id bigint, change_set_id bigint, event_type string, created_at timestamp"


def day(n):
    return dt.datetime(2026, 8, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=n)


def slot(style, color, row, position, active=True):
    return ("S_1", style, color, row, position, "D1", "D1", "", "Back", True, "dark", None, 3, "", active, "ann", T0, None, "cat")


def command(number, change_set, verb, style="A", color=None, row=None, position=None, active=None, expected=None, design="D2"):
    save = (design, "L", "1", "Front") if verb == "save" else (None,) * 4
    return (number, change_set, verb, "S_1", style, color, row, position, *save, None, "", None, active, expected, number)


def replayed(spark, slots, commands, events):
    journal = [(n, s, kind, day(at)) for n, s, kind, at in events]
    report, table, changes = change_set_replay(spark.createDataFrame(slots, SLOT), spark.createDataFrame(commands, COMMANDS), spark.createDataFrame(journal, JOURNAL), "bo")
    return {r.journal_id: (r.outcome, r.slots) for r in report.collect()}, {tuple(r) for r in table.collect()}, changes.collect()


def test_apply_and_undo_leave_everything_as_before(spark):
    slots = [slot("A", "1", 1, 1), slot("A", "1", 1, 2), slot("A", "1", 2, 2, active=False), slot("A", "2", 1, 1), slot("B", "1", 1, 1)]
    commands = [command(1, 5, "save", "A", "1", 1, 1, active=False), command(2, 5, "style_on"), command(3, 5, "delete_color", color="2"),
                command(4, 5, "save", "C", "1", 1, 1, active=True), command(5, 5, "save", "B", "1", 1, 1, active=True, expected=day(0))]
    report, table, changes = replayed(spark, slots, commands, [(1, 5, "apply", 1), (2, 5, "apply", 2), (3, 5, "undo", 3), (4, 5, "undo", 4), (5, 9, "apply", 1), (6, 9, "undo", 2)])
    # The companion went off and on again; the one without a primary stays off; the last save is stale.
    assert report == {1: ("done", 3), 2: ("repeated", 0), 3: ("done", 3), 4: ("not_applied", 0), 5: ("done", 0), 6: ("done", 0)}
    assert table == {tuple(s) for s in (tuple(r) for r in spark.createDataFrame(slots, SLOT).collect())}
    assert {(c.before or c.after).product_style for c in changes} == {"A", "C"} and len(changes) == 4


def test_a_change_in_one_style_refuses_the_whole_undo(spark):
    slots = [slot("A", "1", 1, 1), slot("B", "1", 1, 1), slot("C", "1", 1, 1)]
    commands = [command(1, 1, "style_off", "A"), command(2, 1, "style_off", "B"), command(3, 2, "delete", "B", "1", 1, 1), command(4, 2, "style_off", "C"),
                command(5, 3, "save", "C", "1", 1, 1, active=True)]
    # Set 3 changed C, so set 2 can't be undone, B stays deleted, and so set 1 can't be undone either.
    report, table, _ = replayed(spark, slots, commands, [(1, 1, "apply", 1), (2, 2, "apply", 2), (3, 3, "apply", 3), (4, 2, "undo", 4), (5, 1, "undo", 5), (6, 1, "apply", 6)])
    assert report == {1: ("done", 2), 2: ("done", 2), 3: ("done", 1), 4: ("changed", 0), 5: ("changed", 0), 6: ("repeated", 0)}
    assert {(r[1], r[5], r[14]) for r in table} == {("A", "D1", False), ("C", "D2", True)}


def plain(slots, commands, events):
    """The whole overlay, one event after the other; a slot is its design and whether it is active, with the time it changed."""
    now, applied, report = {s[1:5]: (s[5], s[14], None) for s in slots}, {}, {}
    for number, change_set, kind, at in sorted(events, key=lambda e: (e[3], e[0])):
        own, before = [c for c in commands if c[1] == change_set], dict(now)

        def covered():
            return {k: v for k, v in now.items() for c in own if all(want in (None, have) for want, have in zip(c[4:7], k))}

        if kind == "apply" and change_set in applied:
            report[number] = ("repeated", 0)
            continue
        if kind == "undo" and change_set not in applied:
            report[number] = ("not_applied", 0)
            continue
        if kind == "undo":
            old, left = applied[change_set]
            if covered() != left:
                report[number] = ("changed", 0)
                continue
            for k in set(left) | set(old):
                now.pop(k, None)
                if k in old:
                    now[k] = old[k]
            del applied[change_set]
        else:
            old = covered()
            for c in own:
                verb, style, color, row, position = c[2], *c[4:8]
                if verb == "save":
                    now[style, color, row, position] = (c[8], c[15], at)
                for k in list(now):
                    same_row, same = k[:3] == (style, color, row), k == (style, color, row, position)
                    off = (verb == "style_off" and k[0] == style or verb == "deactivate_color" and k[:2] == (style, color)
                           or verb == "deactivate" and (same or same_row and position == 1) or verb == "save" and same_row and position == 1 and not c[15] and not same)
                    if verb == "delete_color" and k[:2] == (style, color) or verb == "delete" and (same or same_row and position == 1):
                        del now[k]
                    elif off and now[k][1]:
                        now[k] = (now[k][0], False, at)
                    elif verb == "style_on" and k[0] == style and not now[k][1] and (*k[:3], 1) in now:
                        now[k] = (now[k][0], True, at)
            applied[change_set] = {k: v for k, v in before.items() if k in old}, covered()
        report[number] = ("done", sum((before.get(k) or (None,))[:2] != (now.get(k) or (None,))[:2] for k in before.keys() | now.keys()))
    return report, {(*k, *v[:2]) for k, v in now.items()}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_journal_matches_one_event_after_the_other(spark, seed):
    rng = random.Random(seed)
    slots = [slot(s, c, r, p, rng.random() < 0.7) for s in "ABCDEF" for c in "12" for r in (1, 2) for p in (1, 2, 3) if rng.random() < 0.7]
    commands = []
    for n in range(60):
        verb = rng.choice(["save", "save", "deactivate", "delete", "deactivate_color", "delete_color", "style_on", "style_off"])
        color = None if verb.startswith("style") else rng.choice("12")
        row, position = (None, None) if color is None or verb.endswith("color") else (rng.choice([1, 2]), rng.choice([1, 2, 3]))
        commands.append(command(n, rng.randrange(25), verb, rng.choice("ABCDEF"), color, row, position, rng.random() < 0.6 if verb == "save" else None, design=f"N{n}"))
    events = [(n, rng.randrange(25), rng.choice(["apply", "undo"]), rng.randrange(60)) for n in range(150)]
    report, table, _ = replayed(spark, slots, commands, events)
    want, final = plain(slots, commands, events)
    assert report == want and {(*r[1:5], r[5], r[14]) for r in table} == final
    assert {"done", "changed", "repeated", "not_applied"} == {outcome for outcome, _ in want.values()}


def test_preview_shows_each_set_alone(spark):
    overlay = spark.createDataFrame([slot("A", "1", 1, 1), slot("A", "1", 1, 2), slot("B", "1", 1, 1)], SLOT)
    commands = [command(1, 1, "style_off"), command(2, 1, "delete", "B", "1", 1, 1), command(3, 2, "style_off"), command(4, 2, "style_on"),
                command(5, 3, "save", "C", "1", 1, 1, active=True), command(6, 3, "style_off")]
    effect = net_effect(overlay, spark.createDataFrame(commands, COMMANDS), "bo").collect()
    # Set 2 switches everything on again, which changes nothing but the time.
    assert {(r.change_set_id, r.product_style, r.position, r.verb) for r in effect} == {
        (1, "A", 1, "update"), (1, "A", 2, "update"), (1, "B", 1, "delete"), (3, "A", 1, "update"), (3, "A", 2, "update"), (3, "C", 1, "insert")}
    assert len({r.preview_hash for r in effect}) == 2


def test_a_set_is_applied_only_as_previewed(spark):
    overlay = spark.createDataFrame([slot("A", "1", 1, 1), slot("B", "1", 1, 1)], SLOT)
    commands = spark.createDataFrame([command(1, 1, "style_off")], COMMANDS)
    shown = net_effect(overlay, commands, "bo").first().preview_hash
    later = apply_previewed(overlay, commands, shown, "al", day(9))   # by someone else, later
    assert {(r.product_style, r.active, r.updated_by) for r in later.collect()} == {("A", False, "al"), ("B", True, "ann")}
    assert apply_previewed(later, commands, shown, "bo") is None      # nothing is left to switch off
    assert {tuple(r) for r in apply_previewed(later, commands, None, "bo").collect()} == {tuple(r) for r in later.collect()}
