"""Named jobs: each reads a snapshot folder and returns one result DataFrame.

Every function takes ``(spark, snapshot_dir)`` and uses the documented
default parameters, so a scheduler (or a test) can run any of them by name;
the operators they call take the parameters explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwork.operators import (color_class, content, designs, feeds, ledger, overlay, pricing, projection,
                                reports, retention, rules, state, stock, usage)
from loomwork.sources import inventory
from loomwork.plans import refresh
from loomwork.tables import ALL_TABLES, Snapshot, read_table


def _snap(spark: SparkSession, base: str) -> Snapshot:
    return Snapshot(spark, base)


# Catalog projection -------------------------------------------------------

def price_levels(spark: SparkSession, base: str) -> DataFrame:
    return pricing.price_levels(_snap(spark, base)["erp_price_list"])


def stock_available(spark: SparkSession, base: str) -> DataFrame:
    return stock.stock_available(_snap(spark, base)["erp_item_balance"])


def brand_lookup(spark: SparkSession, base: str) -> DataFrame:
    return pricing.brand_lookup(_snap(spark, base)["erp_mill"])


def style_attrs(spark: SparkSession, base: str) -> DataFrame:
    s = _snap(spark, base)
    return pricing.style_attrs(s["erp_style"], s["erp_mill"])


def project_parents(spark: SparkSession, base: str) -> DataFrame:
    return projection.project_parents(_snap(spark, base))


def project_variations(spark: SparkSession, base: str) -> DataFrame:
    return projection.project_variations(_snap(spark, base)).select(
        "fdm4_store", "catalog_id", "sku", "item_number", "style_code", "color_code", "color",
        "size_code", "price", "stock")


def virtual_catalog_projection(spark: SparkSession, base: str) -> DataFrame:
    return projection.virtual_projection(_snap(spark, base)).select(*projection.PROJECTION_COLUMNS)


def catalog_projection(spark: SparkSession, base: str) -> DataFrame:
    return projection.catalog_projection(_snap(spark, base))


def store_catalog_summary(spark: SparkSession, base: str) -> DataFrame:
    return projection.store_catalog_summary(projection.desired_set(_snap(spark, base)))


# Pricing ------------------------------------------------------------------

def _priced(spark, base):
    s = _snap(spark, base)
    return s, projection.desired_set(s), rules.load_rules(s["price_rule"])


def apply_price_rules(spark: SparkSession, base: str) -> DataFrame:
    s, desired, rs = _priced(spark, base)
    return rules.apply_price_rules(desired, s["store_tier"], rs).select(
        "fdm4_store", "catalog_id", "sku", "base_price", rules.F.col("rule_price").alias("price"),
        "applied_rule_ids")


def rule_candidates(spark: SparkSession, base: str) -> DataFrame:
    s, desired, rs = _priced(spark, base)
    return rules.rule_candidates(desired, s["store_tier"], rs)


def price_check(spark: SparkSession, base: str) -> DataFrame:
    s, desired, rs = _priced(spark, base)
    return rules.price_check(desired, s["store_tier"], rs)


def _preview(spark, base):
    s = _snap(spark, base)
    draft = rules.default_draft_rule(s["price_rule"])
    prev = rules.price_rule_preview(projection.desired_set(s), s["store_tier"], s["price_rule"], draft)
    return s, draft, prev


def price_rule_preview(spark: SparkSession, base: str) -> DataFrame:
    return _preview(spark, base)[2]


def price_delta_summary(spark: SparkSession, base: str) -> DataFrame:
    _, draft, prev = _preview(spark, base)
    return rules.price_delta_summary(prev, draft)


def price_rule_store_impact(spark: SparkSession, base: str) -> DataFrame:
    s, _, prev = _preview(spark, base)
    return rules.price_rule_store_impact(prev, s["store_tier"])


def price_change_topk(spark: SparkSession, base: str) -> DataFrame:
    return rules.price_change_topk(_preview(spark, base)[2])


def rule_validate(spark: SparkSession, base: str) -> DataFrame:
    return rules.rule_validate(_snap(spark, base)["price_rule"])


def rule_dimensions(spark: SparkSession, base: str) -> DataFrame:
    s = _snap(spark, base)
    return rules.rule_dimensions(projection.desired_set(s), s["store_tier"])


# State --------------------------------------------------------------------

def state_hashes(spark: SparkSession, base: str) -> DataFrame:
    return state.state_hashes(refresh.priced_desired(_snap(spark, base)))


def catalog_refresh(spark: SparkSession, base: str) -> DataFrame:
    return refresh.catalog_refresh(_snap(spark, base)).state.select(*state.STATE_COLUMNS)


def state_upsert(spark: SparkSession, base: str) -> DataFrame:
    hashed = refresh.priced_desired(_snap(spark, base))
    return state.upsert(state.empty_state(spark), hashed).select(*state.STATE_COLUMNS)


# Run ledger ---------------------------------------------------------------

def sync_run_status(spark: SparkSession, base: str) -> DataFrame:
    return ledger.sync_run_status(_snap(spark, base)["sync_run"])


def sync_gate(spark: SparkSession, base: str) -> DataFrame:
    return ledger.sync_gate(_snap(spark, base)["sync_run"])


def stale_run_reap(spark: SparkSession, base: str) -> DataFrame:
    return ledger.stale_run_reap(_snap(spark, base)["sync_run"])


def sync_status_verdict(spark: SparkSession, base: str) -> DataFrame:
    return ledger.sync_status_verdict(_snap(spark, base)["sync_run"])


def health_overview(spark: SparkSession, base: str) -> DataFrame:
    return ledger.health_overview(_snap(spark, base)["sync_run"])


# Catalog reports ----------------------------------------------------------

def tier_fallback_usage(spark: SparkSession, base: str) -> DataFrame:
    return reports.tier_fallback_usage(projection.project_variations(_snap(spark, base)))


def product_document(spark: SparkSession, base: str) -> DataFrame:
    return reports.product_document(projection.desired_set(_snap(spark, base)))


def style_counts_by_color(spark: SparkSession, base: str) -> DataFrame:
    return reports.style_counts_by_color(projection.desired_set(_snap(spark, base)))


def list_stores(spark: SparkSession, base: str) -> DataFrame:
    s = _snap(spark, base)
    desired = projection.desired_set(s)
    summary = projection.store_catalog_summary(desired)
    return reports.list_stores(desired, summary, s["store_tier"], s["logo_assignment"])


def list_styles(spark: SparkSession, base: str) -> DataFrame:
    s = _snap(spark, base)
    return reports.list_styles(projection.desired_set(s), s["logo_assignment"])


def detail_diagnostics(spark: SparkSession, base: str) -> DataFrame:
    return reports.detail_diagnostics(_snap(spark, base)["catalog_detail"])


def raw_value_audit(spark: SparkSession, base: str) -> DataFrame:
    s = _snap(spark, base)
    return reports.raw_value_audit({t: s[t] for t, _ in reports.AUDITED_COLUMNS})


def duplicate_upc_report(spark: SparkSession, base: str) -> DataFrame:
    return reports.duplicate_upc_report(_snap(spark, base)["erp_item"])


# Content ------------------------------------------------------------------

def content_state_latest(spark: SparkSession, base: str) -> DataFrame:
    return content.content_state_latest(_snap(spark, base)["content_event"])


def content_event_dedupe(spark: SparkSession, base: str) -> DataFrame:
    return content.content_event_dedupe(_snap(spark, base)["content_event"])


def content_projection(spark: SparkSession, base: str) -> DataFrame:
    s = _snap(spark, base)
    return content.content_projection(projection.desired_set(s), s["content_event"])


def media_backlog(spark: SparkSession, base: str) -> DataFrame:
    return content.media_backlog(_snap(spark, base)["content_event"])


def content_diff(spark: SparkSession, base: str) -> DataFrame:
    s = _snap(spark, base)
    return content.content_changes(s["content_event"], s["erp_item"])


# Logo overlay -------------------------------------------------------------

def overlay_feed_stamp(spark: SparkSession, base: str) -> DataFrame:
    a = _snap(spark, base)["logo_assignment"]
    gen = overlay.overlay_feed_stamp(overlay.empty_generation(a), a)
    return gen.select("kind", "fdm4_store", "product_style", "garment_color_code", "option_row",
                      "position", "row_version", "deleted_at")


def feed_overlay(spark: SparkSession, base: str) -> DataFrame:
    a = _snap(spark, base)["logo_assignment"]
    return overlay.feed_overlay(overlay.overlay_feed_stamp(overlay.empty_generation(a), a))


def assignment_integrity(spark: SparkSession, base: str) -> DataFrame:
    return overlay.assignment_integrity(_snap(spark, base)["logo_assignment"])


def assignment_vocab(spark: SparkSession, base: str) -> DataFrame:
    return overlay.assignment_vocab(_snap(spark, base)["logo_assignment"])


def csv_export(spark: SparkSession, base: str) -> DataFrame:
    return overlay.csv_export(_snap(spark, base)["logo_assignment"])


# Feeds ----------------------------------------------------------------------

def _first_state(spark, base):
    s = _snap(spark, base)
    res = refresh.catalog_refresh(s)
    return s, res


def feed_version(spark: SparkSession, base: str) -> DataFrame:
    return feeds.feed_version(_first_state(spark, base)[1].state)


def feed_products(spark: SparkSession, base: str) -> DataFrame:
    return feeds.feed_products(_first_state(spark, base)[1].state)


def feed_stores(spark: SparkSession, base: str) -> DataFrame:
    s, res = _first_state(spark, base)
    return feeds.feed_stores(res.state, res.summary, s["store_tier"], s["logo_assignment"])


# Usage ----------------------------------------------------------------------

def rate_window(spark: SparkSession, base: str) -> DataFrame:
    return usage.rate_window(read_table(spark, base, "events"))


def usage_rollup(spark: SparkSession, base: str) -> DataFrame:
    return usage.usage_rollup(read_table(spark, base, "events"))


def session_history_budget(spark: SparkSession, base: str) -> DataFrame:
    return usage.session_history_budget(read_table(spark, base, "conversations"))


# Sources ----------------------------------------------------------------------

def source_inventory(spark: SparkSession, base: str) -> DataFrame:
    return inventory.source_inventory({t: read_table(spark, base, t) for t in ALL_TABLES})


# Colour classes, design resolution, retention --------------------------------

def color_classify(spark: SparkSession, base: str) -> DataFrame:
    return color_class.color_classify(_snap(spark, base)["erp_style_color"])


def color_class_seed(spark: SparkSession, base: str) -> DataFrame:
    s = _snap(spark, base)
    classes = s["config_record"].where("color_class is not null").select("color_class.*")
    return color_class.color_class_seed(s["erp_style_color"], classes, overlay.DEFAULT_AS_OF)


def design_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Resolve every logo in use: each slot's (store, design reference of its
    logo code, colour scheme) against the design library."""
    s = _snap(spark, base)
    requests = s["logo_assignment"].select("fdm4_store", designs.logo_ref(F.col("logo_code")).alias("design_ref"), "color_scheme_id")
    return designs.design_candidates(requests, designs.art_files(s["design_master"]))


def retention_prune(spark: SparkSession, base: str) -> DataFrame:
    s = _snap(spark, base)
    return retention.retention_prune({t: s[t] for t in ("sync_run", "content_event", "logo_assignment")})
