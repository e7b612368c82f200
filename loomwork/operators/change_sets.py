"""Overlay edits that arrive as stored commands: their scopes, and saving them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomwork.operators.overlay import GROUP, KEY, assignment_diff
from loomwork.operators.replay import replay
from loomwork.session import staged

#: What each verb touches, broadest first.
SCOPES = {"style": ["style_on", "style_off"], "color": ["deactivate_color", "delete_color"], "option_row": ["save", "deactivate", "delete"]}
SAVED_AT = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)


def scope_compact(commands: DataFrame) -> DataFrame:
    """The fewest overlay scopes that cover each change set's commands.

    A command touches a style, one of its colours, or an option row of a
    colour. A scope inside a broader one of the same set drops out, and its
    commands count for the broader one, so ``commands`` adds up to the set's
    commands. Columns that a scope's kind doesn't use are null; commands with
    other verbs touch nothing.
    """
    kind = F.coalesce(*[F.when(F.col("verb").isin(verbs), F.lit(name)) for name, verbs in SCOPES.items()])
    style = ["change_set_id", "fdm4_store", "product_style"]
    scopes = (commands.withColumn("kind", kind).where("kind is not null")
              .select(*style, "kind", F.when(F.col("kind") != "style", F.col("garment_color_code")).alias("garment_color_code"),
                      F.when(F.col("kind") == "option_row", F.col("option_row")).alias("option_row"))
              .groupBy(*style, "garment_color_code", "option_row", "kind").agg(F.count("*").alias("commands")))

    def held(name: str, columns: list[str]):
        """Whether the set has a scope of this kind around the row; one shuffle by style serves both."""
        return F.max(F.col("kind") == name).over(Window.partitionBy(*columns))

    broadest = (F.when(F.col("in_style"), "style").when(F.col("in_color") & (F.col("kind") != "style"), "color").otherwise(F.col("kind")))
    return (scopes.repartition(*style).withColumn("in_style", held("style", style))
            .withColumn("in_color", held("color", [*style, "garment_color_code"])).withColumn("kind", broadest)
            .groupBy("change_set_id", "kind", "fdm4_store", "product_style",
                     F.when(F.col("kind") != "style", F.col("garment_color_code")).alias("garment_color_code"),
                     F.when(F.col("kind") == "option_row", F.col("option_row")).alias("option_row"))
            .agg(F.sum("commands").alias("commands")))


#: What a save sets; the rest of a slot gets these values.
SAVED = ["design_id", "logo_code", "color_scheme_id", "location", "cost_override", "image_url", "active"]
UNSAVED = {"optional": False, "background": "", "sort_order": 0}


def is_stale(old: dict | None, save: dict) -> bool:
    """Whether a save expects another state than its slot has."""
    expected = save["expected_updated_at"]
    return expected is not None and (old is None or old["updated_at"] != expected)


def saved_slot(old: dict | None, key: dict, save: dict, touched: dict) -> dict:
    """The slot after a save; a null name keeps the stored one."""
    name = save["name_override"] if save["name_override"] is not None else old and old["name_override"]
    return key | {k: save[k] for k in SAVED} | UNSAVED | {"name_override": name, "catalog_id": old and old["catalog_id"]} | touched


def _save_in_order(as_of: dt.datetime, actor: str):
    def step(rows: Iterator[dict]) -> Iterable[tuple]:
        """One option row: its slots come first, then the commands."""
        slots, changed, touched = {}, set(), {"updated_by": actor, "updated_at": as_of}
        for row in rows:
            position, save = row["position"], row["save"]
            if save is None:
                slots[position] = row["slot"]
                continue
            old, off = slots.get(position), 0
            if is_stale(old, save):
                yield save["command_id"], "stale", old and old["name_override"], 0, None
                continue
            slots[position] = saved_slot(old, {k: row[k] for k in KEY}, save, touched)
            changed.add(position)
            if position == 1 and save["active"] is False:
                for other, slot in slots.items():
                    if other > 1 and slot["active"]:
                        slots[other] = slot | touched | {"active": False}
                        changed.add(other)
                        off += 1
            yield save["command_id"], "saved", slots[position]["name_override"], off, None
        for position in sorted(changed):
            yield None, None, None, None, slots[position]
    return step


def assignment_save(assignment: DataFrame, commands: DataFrame, actor: str,
                    as_of: dt.datetime = SAVED_AT) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply the ``save`` commands in ``command_id`` order.

    A command that expects another ``updated_at`` than its slot has, or a slot
    that is missing, is ``stale`` and changes nothing. Others are ``saved``: a
    null name keeps the stored one, an empty name clears it. Switching a primary
    (position 1) off also switches off the active companions of its option row.

    Returns the outcome of each command, the new table, and an audit row for
    each changed slot. Only option rows that a command touches are replayed,
    each in order, since commands see what earlier ones changed.
    """
    saves = commands.where(F.col("verb") == "save").select(*KEY, F.struct("command_id", "expected_updated_at", "name_override", *SAVED).alias("save"))
    slot = F.struct(*assignment.columns).alias("slot")
    touched = assignment.join(saves.select(*GROUP).distinct(), GROUP, "left_semi").select(*KEY, slot)
    events = touched.unionByName(saves, allowMissingColumns=True)
    schema = f"command_id bigint, outcome string, name_after string, companions_off bigint, slot {touched.schema['slot'].dataType.simpleString()}"
    replayed = staged(replay(events, GROUP, [F.col("save.command_id").asc_nulls_first()], _save_in_order(as_of, actor), schema), "saved_slots")
    changed = replayed.where("slot is not null").select("slot.*")
    new = assignment.join(changed.select(*KEY), KEY, "left_anti").unionByName(changed)
    audit = assignment_diff(assignment.join(changed.select(*KEY), KEY, "left_semi"), changed, actor)
    return replayed.where("command_id is not null").drop("slot"), new, audit.withColumn("at", F.lit(as_of))
