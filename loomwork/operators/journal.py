"""Staged overlay edits: previewing change sets, and replaying the journal that applies and undoes them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomwork.operators.change_sets import SCOPES, is_stale, saved_slot
from loomwork.operators.overlay import DEFAULT_AS_OF, KEY, MAX_COMMAND_ROWS
from loomwork.operators.replay import replay
from loomwork.session import staged

STYLE, PLACE = KEY[:2], KEY[2:]
#: How many columns of a place within its style each verb's scope names.
SCOPE_COLUMNS = {verb: n for n, kind in enumerate(("style", "color", "option_row")) for verb in SCOPES[kind]}
TOUCHED = ("updated_at", "updated_by")


def run_command(slots: dict[tuple, dict], command: dict, style: dict, actor: str, as_of: dt.datetime) -> None:
    """Carry out one command on the slots of its style, by colour, option row and position.

    A save works as in ``assignment_save``, so a stale one changes nothing.
    Deactivating or deleting a primary takes its option row along. Switching a
    style on leaves out companions without a primary. A command that would
    deactivate or delete too many slots is refused.
    """
    verb, place = command["verb"], tuple(command[k] for k in PLACE)
    touched = {"updated_by": actor, "updated_at": as_of}
    scope = place[:SCOPE_COLUMNS[verb]]
    targets = [p for p in slots if p[:len(scope)] == scope]
    if verb == "save":
        if is_stale(slots.get(place), command):
            return
        slots[place] = saved_slot(slots.get(place), style | dict(zip(PLACE, place)), command, touched)
        targets = [p for p in targets if p[2] > 1 and place[2] == 1 and command["active"] is False]
    elif verb == "style_on":
        targets = [p for p in targets if (*p[:2], 1) in slots]
    elif verb in ("deactivate", "delete") and place[2] != 1:
        targets = [p for p in targets if p == place]
    if len(targets) > MAX_COMMAND_ROWS and not verb.startswith("style"):
        return
    for target in targets:
        if verb.startswith("delete"):
            del slots[target]
        elif slots[target]["active"] != (verb == "style_on"):
            slots[target] = slots[target] | touched | {"active": verb == "style_on"}


def _differs(old: dict | None, new: dict | None) -> bool:
    return old is None or new is None or any(old[c] != new[c] for c in old if c not in TOUCHED)


def _replay_style(actor: str):
    def step(rows: Iterator[dict]) -> Iterable[tuple]:
        """One style of a store: its slots come first, then the journal."""
        slots, standing = {}, {}
        for row in rows:
            event = row["event"]
            if event is None:
                slots[tuple(row["slot"][k] for k in PLACE)] = row["slot"]
                continue
            number, before, outcome, conflict = event["change_set_id"], dict(slots), None, False
            applied = standing.get(number)
            if event["event_type"] == "apply" and applied:
                outcome = "repeated"
            elif event["event_type"] == "apply":
                commands = event["commands"] or []
                for command in commands:
                    run_command(slots, command, {k: row[k] for k in STYLE}, actor, event["created_at"])
                scopes = {tuple(c[k] for k in PLACE)[:SCOPE_COLUMNS[c["verb"]]] for c in commands}
                changed = {p: before.get(p) for p in before.keys() | slots.keys() if before.get(p) != slots.get(p)}
                standing[number] = scopes, changed, _inside(slots, scopes)
            elif not applied:
                outcome = "not_applied"
            else:
                scopes, changed, left = applied
                conflict = _inside(slots, scopes) != left
                if not event["refused"]:
                    slots = {p: s for p, s in (slots | changed).items() if s is not None}
                    del standing[number]
            touched = [p for p in before.keys() | slots.keys() if before.get(p) != slots.get(p)]
            yield event["journal_id"], outcome, conflict, sum(_differs(before.get(p), slots.get(p)) for p in touched), None, None, None
            if event["event_type"] == "apply":
                for p in touched:
                    yield event["journal_id"], None, None, None, before.get(p), slots.get(p), None
        for slot in slots.values():
            yield None, None, None, None, None, None, slot
    return step


def _by_style(commands: DataFrame) -> DataFrame:
    """Each change set's commands for one style of a store, in order."""
    fields = [c for c in commands.columns if c not in ("change_set_id", *STYLE, "seq", "command_id")]
    return commands.groupBy("change_set_id", *STYLE).agg(F.array_sort(F.collect_list(F.struct("seq", "command_id", *fields))).alias("commands"))


def _preview_style(actor: str, as_of: dt.datetime):
    def step(rows: Iterator[dict]) -> Iterable[tuple]:
        """One style in one change set: its slots come first, then the commands."""
        slots, before = {}, {}
        for row in rows:
            if row["commands"] is None:
                slots[tuple(row["slot"][k] for k in PLACE)] = row["slot"]
                continue
            before = dict(slots)
            for command in row["commands"]:
                run_command(slots, command, {k: row[k] for k in STYLE}, actor, as_of)
        for p in before.keys() | slots.keys():
            if before.get(p) != slots.get(p) and _differs(before.get(p), slots.get(p)):
                yield row["change_set_id"], before.get(p), slots.get(p)
    return step


def net_effect(assignment: DataFrame, commands: DataFrame, actor: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """What each change set would do to the overlay as it is now, every set on its own.

    One row for each slot that would differ in more than who changed it and
    when: its key, the ``verb`` (insert, update or delete), the row ``before``
    and ``after``, and the set's ``preview_hash``. That hash stands for the whole
    effect, in any order of its rows, and for nothing that a later preview of
    the same effect would change.
    """
    per_style = _by_style(commands)
    slots = per_style.drop("commands").join(assignment.select(*STYLE, F.struct(*assignment.columns).alias("slot")), STYLE)
    kind = slots.schema["slot"].dataType.simpleString()
    events = slots.unionByName(per_style, allowMissingColumns=True)
    effect = staged(replay(events, ["change_set_id", *STYLE], [F.col("commands").isNotNull()], _preview_style(actor, as_of),
                           f"change_set_id bigint, before {kind}, after {kind}"), "net_effect")
    row = F.to_json(F.struct(*[F.col(side).dropFields(*TOUCHED).alias(side) for side in ("before", "after")]))
    part = F.conv(F.substring(F.md5(row), 1, 15), 16, 10).cast("decimal(20,0)")
    hashes = effect.groupBy("change_set_id").agg(F.md5(F.concat_ws("|", F.count("*"), F.sum(part))).alias("preview_hash"))
    verb = F.when(F.col("before").isNull(), "insert").when(F.col("after").isNull(), "delete").otherwise("update")
    return effect.join(hashes, "change_set_id").select(
        "change_set_id", *[F.coalesce(f"after.{k}", f"before.{k}").alias(k) for k in KEY], verb.alias("verb"), "before", "after", "preview_hash")


def apply_previewed(assignment: DataFrame, commands: DataFrame, preview_hash: str | None, actor: str,
                    as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame | None:
    """The overlay after one change set, or None if it would no longer do what its preview showed.

    A set without effect has no hash (None).
    """
    effect = net_effect(assignment, commands, actor, as_of)
    now = effect.select("preview_hash").first()
    if (now and now["preview_hash"]) != preview_hash:
        return None
    return assignment.join(effect.select(*KEY), KEY, "left_anti").unionByName(effect.where("after is not null").select("after.*"))


def _inside(slots: dict[tuple, dict], scopes: set[tuple]) -> dict[tuple, dict]:
    return {p: s for p, s in slots.items() if any(p[:n] in scopes for n in range(3))}


def change_set_replay(assignment: DataFrame, commands: DataFrame, journal: DataFrame, actor: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply and undo change sets in the order of the journal's times, ties by ``journal_id``.

    The outcome of a journal row is ``repeated`` (an apply of a set that stands
    applied), ``not_applied`` (an undo of one that doesn't), ``changed`` (an undo,
    but a slot in the set's scopes is no longer as the apply left it) or
    ``done``. Only the last changes the overlay. An undo gives every slot its row
    from before the apply, so that both together change nothing. ``slots`` counts
    those that differ afterwards, but for who changed them and when.

    Returns the outcomes, the overlay after the last event, and each apply's
    changed slots from before and after it.

    A command stays within one style of a store, so styles are replayed side by
    side. Only a refused undo ties them together: a change in one style refuses
    it in all. At first none is refused; the undos that then meet a change are
    refused in the next replay, until the same ones come out. As an outcome
    depends on earlier ones only, that is what a replay in one go would give,
    after as many rounds as refusals depend on each other.
    """
    spark = assignment.sparkSession
    per_style = _by_style(commands)
    # A set without commands has no style, but its journal rows get an outcome.
    rows = staged(journal.join(per_style, "change_set_id", "left").withColumn("lone_set", F.when(F.col("commands").isNull(), F.col("change_set_id"))), "journal_events")
    slot = F.struct(*assignment.columns).alias("slot")
    slots = assignment.join(per_style.select(*STYLE).distinct(), STYLE, "left_semi").select(*STYLE, slot)
    kind = slots.schema["slot"].dataType.simpleString()
    schema = f"journal_id bigint, outcome string, conflict boolean, slots bigint, before {kind}, after {kind}, slot {kind}"
    refused = spark.createDataFrame([], "journal_id bigint")
    while True:
        told = rows.join(refused.withColumn("refused", F.lit(True)), "journal_id", "left").withColumn("refused", F.coalesce("refused", F.lit(False)))
        only_apply = F.when(F.col("event_type") == "apply", F.col("commands")).alias("commands")
        events = told.select(*STYLE, "lone_set", F.struct("journal_id", "change_set_id", "event_type", "created_at", "refused", only_apply).alias("event"))
        order = [F.col("event.created_at").asc_nulls_first(), F.col("event.journal_id")]
        replayed = staged(replay(events.unionByName(slots, allowMissingColumns=True), [*STYLE, "lone_set"], order, _replay_style(actor), schema), "journal_replay")
        found = replayed.where("conflict").select("journal_id").distinct()
        if found.subtract(refused).union(refused.subtract(found)).isEmpty():
            break
        refused = found
    outcome = F.coalesce(F.max("outcome"), F.when(F.bool_or("conflict"), "changed").otherwise("done"))
    outcomes = replayed.where("conflict is not null").groupBy("journal_id").agg(outcome.alias("outcome"), F.sum("slots").alias("slots"))
    report = journal.join(outcomes, "journal_id").select("journal_id", "change_set_id", "event_type", "outcome", "slots")
    table = assignment.join(per_style.select(*STYLE).distinct(), STYLE, "left_anti").unionByName(replayed.where("slot is not null").select("slot.*"))
    return report, table, replayed.where("before is not null or after is not null").select("journal_id", "before", "after")
