"""Named jobs over what the admin application and the content system store.

Every function takes ``(spark, snapshot_dir)``. A job that changes tables writes
them as new generations under ``root``, a folder of its own if none is given,
and returns what it did.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwork.operators import (assortment, change_sets, designs, impact, journal, ledger, mix, overlay_batch, overlay_csv, projection,
                                quotas, rules, usage)
from loomwork.operators import content_apply as content_changes
from loomwork.operators import json_profile as profile
from loomwork.operators.overlay import DEFAULT_AS_OF
from loomwork.session import scratch_path, staged
from loomwork.sources.generations import publish
from loomwork.tables import Snapshot, read_table

ACTOR = "admin"


def _rows(spark: SparkSession, base: str, table: str, kind: str) -> DataFrame:
    """The rows of one kind of a record table."""
    return read_table(spark, base, table).where(f"{kind} is not null").select(f"{kind}.*")


def _published(spark: SparkSession, root: str | None, name: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Write a job's tables and return the first one, its report."""
    written = publish(spark, root or scratch_path(spark, name), tables)
    return next(iter(written.values()))


def session_replay(spark: SparkSession, base: str) -> DataFrame:
    return usage.session_replay(read_table(spark, base, "conversations"))


def feed_consumer_progress(spark: SparkSession, base: str) -> DataFrame:
    return ledger.feed_consumer_progress(read_table(spark, base, "sync_run"))


def scope_compact(spark: SparkSession, base: str) -> DataFrame:
    return change_sets.scope_compact(_rows(spark, base, "admin_record", "change_command"))


def assignment_save(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Save all staged slots; writes the overlay table and an audit row for each changed slot."""
    report, table, audit = change_sets.assignment_save(read_table(spark, base, "logo_assignment"),
                                                       _rows(spark, base, "admin_record", "change_command"), ACTOR)
    return _published(spark, root, "assignment_save", {"save_report": report, "logo_assignment": table, "overlay_audit": audit})


def change_set_net_effect(spark: SparkSession, base: str) -> DataFrame:
    """Preview every change set that waits to be applied."""
    pending = _rows(spark, base, "admin_record", "change_set").where("status = 'pending'").select("change_set_id")
    commands = _rows(spark, base, "admin_record", "change_command").join(pending, "change_set_id", "left_semi")
    return journal.net_effect(read_table(spark, base, "logo_assignment"), commands, ACTOR).drop("before", "after")


def change_set_replay(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Replay the edit journal; writes the overlay after it, and what each apply changed."""
    report, table, changes = journal.change_set_replay(
        read_table(spark, base, "logo_assignment"), *[_rows(spark, base, "admin_record", kind) for kind in ("change_command", "change_journal")], ACTOR)
    return _published(spark, root, "change_set_replay", {"journal_outcome": report, "logo_assignment": table, "applied_change": changes})


def content_apply(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Apply approved content changes; writes both content tables and each change's outcome."""
    report, products, variants = content_changes.content_apply(*[_rows(spark, base, "content_record", kind) for kind in (
        "content_change", "content_product", "content_variant")])
    return _published(spark, root, "content_apply", {"change_outcome": report, "content_product": products, "content_variant": variants})


def assignment_validate(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Check every staged save alone; also writes the rejected ones with their reason."""
    s = Snapshot(spark, base)
    saves = _rows(spark, base, "admin_record", "change_command").where("verb = 'save'")
    live = staged(designs.live_slots(projection.desired_set(s)), "live_slots")
    checked = staged(designs.assignment_validate(saves, s["logo_assignment"], live, s["design_master"]), "checked_slots")
    return _published(spark, root, "assignment_validate", {
        "slot_check": checked.select("command_id", "known", "reason"), "import_report": checked.where("reason is not null")})


def overlay_import(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Import the older system's logo export; writes each line's result and the new overlay table."""
    s = Snapshot(spark, base)
    lines = _rows(spark, base, "admin_record", "overlay_line").select(F.lit("overlay_line").alias("file"), F.col("line_id").alias("line_number"), "line")
    report, table = overlay_batch.overlay_import(lines, s["erp_style_color"], s["design_master"], s["logo_assignment"], ACTOR)
    return _published(spark, root, "overlay_import", {"import_report": report, "logo_assignment": table}).drop("file")


def csv_import(spark: SparkSession, base: str, path: str, root: str | None = None) -> DataFrame:
    """Import edited overlay CSV files; writes each line's result and the new overlay table."""
    s = Snapshot(spark, base)
    lines = staged(overlay_csv.read_overlay_csv(spark, path, s["logo_assignment"].columns), "csv_lines")
    live = staged(designs.live_slots(projection.desired_set(s)), "live_slots")
    report, table = overlay_csv.csv_import(lines, s["logo_assignment"], live, s["design_master"])
    return _published(spark, root, "csv_import", {"import_report": report, "logo_assignment": table})


def bulk_preview(spark: SparkSession, base: str) -> DataFrame:
    s = Snapshot(spark, base)
    return designs.bulk_preview(projection.desired_set(s), s["logo_assignment"], _rows(spark, base, "config_record", "color_class"), s["design_master"])


def stock_rule_impact(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Also writes the active rules that match no style."""
    s = Snapshot(spark, base)
    report, unmatched = impact.stock_rule_impact(s["erp_style"], _rows(spark, base, "config_record", "stock_rule"), projection.desired_set(s))
    return _published(spark, root, "stock_rule_impact", {"stock_rule_impact": report, "unmatched_stock_rule": unmatched})


def sync_exclusion_impact(spark: SparkSession, base: str) -> DataFrame:
    return impact.sync_exclusion_impact(_rows(spark, base, "config_record", "sync_exclusion"), projection.desired_set(Snapshot(spark, base)))


def color_directory(spark: SparkSession, base: str) -> DataFrame:
    return impact.color_directory(_rows(spark, base, "config_record", "color_class"), projection.desired_set(Snapshot(spark, base)))


def _mix(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """The stores with a product mix, and what they list."""
    return _rows(spark, base, "config_record", "mix_store"), mix.stored_items(_rows(spark, base, "admin_record", "mix_item"))


def mix_candidates(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Replaces the stored candidates as a whole; they are empty once no mix store is active."""
    offered = mix.mix_candidates(projection.desired_set(Snapshot(spark, base)), _mix(spark, base)[0])
    return _published(spark, root, "mix_candidates", {"mix_candidate": offered})


def mix_filter(spark: SparkSession, base: str) -> DataFrame:
    desired = staged(projection.desired_set(Snapshot(spark, base)), "desired_set")
    return mix.mix_filter(desired, *_mix(spark, base)).select(*projection.PROJECTION_COLUMNS)


def mix_drift(spark: SparkSession, base: str) -> DataFrame:
    return mix.mix_drift(staged(projection.desired_set(Snapshot(spark, base)), "desired_set"), *_mix(spark, base))


def storefront_assortment(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Write what every storefront should sell, each store in a folder of its own."""
    s = Snapshot(spark, base)
    desired = staged(projection.desired_set(s), "desired_set")
    kept = mix.mix_filter(desired.where("kind = 'variation'"), *_mix(spark, base))
    sold = assortment.storefront_assortment(
        rules.priced_with_rules(kept, s["store_tier"], rules.load_rules(s["price_rule"])),
        impact.deciding_stock_rules(s["erp_style"], _rows(spark, base, "config_record", "stock_rule")),
        impact.freezes(_rows(spark, base, "config_record", "sync_exclusion")),
        assortment.parent_titles(desired, s["content_event"], [v.fdm4_store for v in projection.DEFAULT_VIRTUAL_STORES]),
        s["logo_assignment"])
    # Few files for each store, and several writers for a large one.
    written = publish(spark, root or scratch_path(spark, "storefront_assortment"),
                      {"storefront_assortment": sold.hint("rebalance", "fdm4_store")}, ["fdm4_store"])
    return written["storefront_assortment"]


def mix_seed(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Give stores that follow the catalog a list of their own; writes the entries, then the modes."""
    stores = _rows(spark, base, "config_record", "mix_store")
    offered = staged(mix.mix_candidates(projection.desired_set(Snapshot(spark, base)), stores), "mix_candidates")
    lists, items, modes = impact.mix_seed(stores, _rows(spark, base, "admin_record", "mix_item"), offered)
    refused = stores.where("active and mode = 'all'").join(lists, "fdm4_store", "left_anti")
    return _published(spark, root, "mix_seed", {"seeded_list": lists, "refused_store": refused, "mix_item": items, "mix_store": modes})


def json_profile(spark: SparkSession, base: str) -> DataFrame:
    """Key paths of every column that holds JSON text."""
    lines = _rows(spark, base, "admin_record", "overlay_line")
    sources = [(read_table(spark, base, t), c, f"{t}.{c}") for t, c in (("catalog_detail", "detail_value"), ("content_event", "payload"), ("sync_run", "payload"))]
    profiles = [profile.json_profile(df, column).select(F.lit(name).alias("source"), "*") for df, column, name in [*sources, (lines, "line", "admin_record.overlay_line.line")]]
    return reduce(DataFrame.union, profiles)


def design_directory(spark: SparkSession, base: str) -> DataFrame:
    return designs.design_directory(read_table(spark, base, "design_master"), read_table(spark, base, "logo_assignment"))


def reservation_expiry(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Settle expired token reservations; writes all reservations and the tokens that days and months then hold."""
    report, table, held = usage.reservation_expiry(_rows(spark, base, "admin_record", "quota_reservation"), DEFAULT_AS_OF)
    return _published(spark, root, "reservation_expiry", {"settlement": report, "quota_reservation": table, "quota_usage": held})


def quota_replay(spark: SparkSession, base: str) -> DataFrame:
    """Decide all reservations anew, whatever became of them."""
    return quotas.quota_replay(_rows(spark, base, "admin_record", "quota_reservation"))
