"""Ordered, stackable price rules.

Rules live in a small configuration table. They are read once on the driver
(size-checked), ordered by (priority, rule_id) and compiled into column
expressions, one projection per rule, so the whole chain runs inside the JVM
with no Python on the data path.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomwork.functions.text import PRICE, norm_key
from loomwork.operators.pricing import LEVEL_KEYS

# Rules are configuration: refuse a table that is clearly not.
MAX_RULES = 10_000
DEFAULT_AS_OF = dt.date(2026, 8, 15)
ACC = "decimal(28,14)"
EFFECTS = ("percent", "flat", "set_price", "price_level", "margin_over_cost")
LIST_FIELDS = ("stores", "store_tiers", "styles", "brands", "categories",
               "excl_stores", "excl_styles", "excl_brands", "excl_categories")
RULE_COLUMNS = ("rule_id", "name", "active", "stackable", "cap_at_msrp", "priority") + LIST_FIELDS + (
    "effect_type", "price_level_key", "basis", "rounding", "effect_value", "floor_price",
    "ceiling_price", "effective_from", "effective_until")


@dataclass(frozen=True)
class RuleSet:
    """Rules in evaluation order, as plain Python rows."""
    rules: tuple

    @property
    def ids(self) -> list[int]:
        return [r["rule_id"] for r in self.rules]

    def names(self) -> dict[int, str]:
        return {r["rule_id"]: r["name"] for r in self.rules}


def _in_window(r: dict, as_of: dt.date) -> bool:
    lo, hi = r["effective_from"], r["effective_until"]
    return (lo is None or as_of >= lo) and (hi is None or as_of <= hi)


def load_rules(price_rule: DataFrame, as_of: dt.date = DEFAULT_AS_OF, extra_active: Sequence[int] = (),
               ignore: Sequence[int] = ()) -> RuleSet:
    """Rules in force at ``as_of`` (plus ``extra_active`` ones regardless of
    flag and dates), ordered by priority then rule_id."""
    if price_rule.limit(MAX_RULES + 1).count() > MAX_RULES:
        raise ValueError(f"price_rule holds more than {MAX_RULES} rules")
    rows = [r.asDict() for r in price_rule.select(*RULE_COLUMNS).collect()]
    extra, skip = set(extra_active), set(ignore)
    keep = [r for r in rows if r["rule_id"] not in skip
            and (r["rule_id"] in extra or (r["active"] and _in_window(r, as_of)))]
    keep.sort(key=lambda r: (r["priority"], r["rule_id"]))
    return RuleSet(tuple(keep))


def all_rules(price_rule: DataFrame) -> dict[int, dict]:
    return {r["rule_id"]: r.asDict() for r in price_rule.select(*RULE_COLUMNS).collect()}


def _str_array(values) -> Column:
    vals = [v for v in (values or [])]
    if not vals:
        return F.array().cast("array<string>")
    return F.array(*[F.lit(v) for v in vals]).cast("array<string>")


def _dec(v, dtype=PRICE) -> Column:
    return F.lit(None).cast(dtype) if v is None else F.lit(str(Decimal(v))).cast(dtype)


def rule_literal(r: dict) -> Column:
    """One rule as a constant struct (lists normalised: null → empty)."""
    fields = [F.lit(int(r["rule_id"])).cast("bigint").alias("rule_id"),
              F.lit(bool(r["stackable"])).alias("stackable"),
              F.lit(bool(r["cap_at_msrp"])).alias("cap_at_msrp")]
    fields += [_str_array(r[f]).alias(f) for f in LIST_FIELDS]
    fields += [F.lit(r[f]).cast("string").alias(f) for f in ("effect_type", "price_level_key", "basis", "rounding")]
    fields += [_dec(r[f]).alias(f) for f in ("effect_value", "floor_price", "ceiling_price")]
    return F.struct(*fields)


def level_of(levels: Column, key: Column) -> Column:
    """Level price by name ('base', 'corp1' .. 'msrp'); unknown → null."""
    expr = F.when(key == "base", levels["base"].cast(ACC))
    for k in LEVEL_KEYS:
        expr = expr.when(key == k, levels[k].cast(ACC))
    return expr


def rule_matches(r: Column, store: Column, tier: Column, style: Column, brand: Column,
                 category: Column) -> Column:
    """Targeting with SQL three-valued logic: a null brand or category never
    satisfies a non-empty inclusion or exclusion list."""
    def empty(name):
        return F.size(r[name]) == 0

    style_key = norm_key(style)
    return (
        ((empty("stores") & empty("store_tiers")) | F.array_contains(r["stores"], store)
         | F.array_contains(r["store_tiers"], tier))
        & (empty("styles") | F.array_contains(r["styles"], style_key))
        & (empty("brands") | F.array_contains(r["brands"], brand))
        & (empty("categories") | F.array_contains(r["categories"], category))
        & (empty("excl_stores") | ~F.array_contains(r["excl_stores"], store))
        & (empty("excl_styles") | ~F.array_contains(r["excl_styles"], style_key))
        & (empty("excl_brands") | ~F.array_contains(r["excl_brands"], brand))
        & (empty("excl_categories") | ~F.array_contains(r["excl_categories"], category)))


def _const_matches(r: dict, store: Column, tier: Column, style: Column, brand: Column, category: Column) -> Column:
    """``rule_matches`` specialised to one known rule: only non-empty lists
    produce a test, so most rules reduce to one or two comparisons."""
    def lst(name):
        return [v for v in (r[name] or [])]

    cond = F.lit(True)
    stores, tiers = lst("stores"), lst("store_tiers")
    if stores or tiers:
        scope = F.lit(False)
        if stores:
            scope = scope | store.isin(*stores)
        if tiers:
            scope = scope | tier.isin(*tiers)
        cond = cond & scope
    style_key = norm_key(style)
    for name, value in (("styles", style_key), ("brands", brand), ("categories", category)):
        if lst(name):
            cond = cond & value.isin(*lst(name))
    for name, value in (("excl_stores", store), ("excl_styles", style_key), ("excl_brands", brand),
                        ("excl_categories", category)):
        if lst(name):
            cond = cond & ~value.isin(*lst(name))
    return cond


def _const_level(levels: Column, key) -> Column:
    if key == "base" or key in LEVEL_KEYS:
        return levels[key].cast(ACC)
    return F.lit(None).cast(ACC)


def _const_effect(r: dict, v: Column, levels: Column, cost: Column) -> Column:
    basis, value, et = r["basis"], r["effect_value"], r["effect_type"]
    start = v if basis is None or basis == "current" else _const_level(levels, basis)
    val = None if value is None else F.lit(str(Decimal(value))).cast(PRICE)
    if et == "percent" and val is not None:
        factor = F.lit(str(Decimal(1) + Decimal(value) / Decimal(100))).cast("decimal(14,8)")
        return (start * factor).cast(ACC)
    if et == "flat" and val is not None:
        return (start + val).cast(ACC)
    if et == "set_price":
        return F.lit(None).cast(ACC) if val is None else val.cast(ACC)
    if et == "price_level":
        return _const_level(levels, r["price_level_key"])
    if et == "margin_over_cost" and val is not None:
        return F.when(cost > 0, (cost * val).cast(ACC))
    return F.lit(None).cast(ACC)


def _const_bounds(r: dict, v: Column, levels: Column) -> Column:
    zero = F.lit(0).cast(ACC)
    offsets = {"99": "0.01", "95": "0.05", "00": "0.00"}
    if r["rounding"] in offsets:
        v = F.greatest(F.round(v, 0) - F.lit(Decimal(offsets[r["rounding"]])), zero).cast(ACC)
    caps = [v]
    if r["ceiling_price"] is not None:
        caps.append(F.lit(str(Decimal(r["ceiling_price"]))).cast(ACC))
    if r["cap_at_msrp"]:
        caps.append(levels["msrp"].cast(ACC))
    if len(caps) > 1:
        v = F.least(*caps)
    lows = [v, zero]
    if r["floor_price"] is not None:
        lows.insert(1, F.lit(str(Decimal(r["floor_price"]))).cast(ACC))
    return F.greatest(*lows).cast(ACC)


def fold_columns(df: DataFrame, rules: RuleSet, store: str = "fdm4_store", tier: str = "tier_name",
                 style: str = "style_code", brand: str = "brand", category: str = "category",
                 base: str = "price", levels: str = "levels", cost: str = "cost", prefix: str = "_rf") -> DataFrame:
    """Fold the rules into columns ``{prefix}_v``, ``{prefix}_stop``,
    ``{prefix}_ids`` with one projection pair per rule.

    Each rule is known on the driver, so its targeting, effect and bounds are
    compiled to constant-specialised expressions that whole-stage codegen
    fuses into one loop. The running value, stop flag and ids are columns
    re-bound by one projection per rule, so expressions never nest across
    rules; inside a rule the effect appears a few times, which codegen's
    subexpression elimination evaluates once.
    """
    v, stop, ids = f"{prefix}_v", f"{prefix}_stop", f"{prefix}_ids"
    out = df.withColumns({v: F.col(base).cast(ACC), stop: F.lit(False), ids: F.array().cast("array<bigint>")})
    lv, cst = F.col(levels), F.col(cost)
    for r in rules.rules:
        match = _const_matches(r, F.col(store), F.col(tier), F.col(style), F.col(brand), F.col(category))
        res = F.when(~F.col(stop) & match, _const_effect(r, F.col(v), lv, cst))
        applies = res.isNotNull()
        out = out.withColumns({
            v: F.when(applies, _const_bounds(r, res, lv)).otherwise(F.col(v)),
            stop: F.col(stop) | (applies & F.lit(not r["stackable"])),
            ids: F.when(applies, F.concat(F.col(ids), F.array(F.lit(int(r["rule_id"])).cast("bigint"))))
                  .otherwise(F.col(ids)),
        })
    return out.withColumn(f"{prefix}_price", F.when(F.col(base).isNotNull() & (F.size(ids) > 0),
                                                    F.round(F.col(v), 4).try_cast(PRICE)))


def any_rule_matches(rules: RuleSet, store, tier, style, brand, category) -> Column:
    """True when at least one rule's targeting matches (effects not checked)."""
    if not rules.rules:
        return F.lit(False)
    arr = F.array(*[rule_literal(r) for r in rules.rules])
    return F.exists(arr, lambda r: F.coalesce(rule_matches(r, store, tier, style, brand, category), F.lit(False)))


def _with_tier(desired: DataFrame, store_tier: DataFrame) -> DataFrame:
    tiers = store_tier.select(F.col("fdm4_store").alias("t_store"), "tier_name")
    return desired.join(tiers, F.col("fdm4_store") == F.col("t_store"), "left").drop("t_store")


def priced_rows(desired: DataFrame, store_tier: DataFrame) -> DataFrame:
    """Catalog rows with a price, with the store's tier name attached."""
    return _with_tier(desired.where(F.col("price").isNotNull()), store_tier)


def apply_price_rules(desired: DataFrame, store_tier: DataFrame, rules: RuleSet) -> DataFrame:
    """Priced rows with ``base_price`` (pre-rule), ``rule_price`` and the ids applied."""
    rows = priced_rows(desired, store_tier)
    folded = fold_columns(rows, rules)
    return folded.select(
        *rows.columns, F.col("price").alias("base_price"),
        F.coalesce(F.col("_rf_price"), F.col("price")).alias("rule_price"),
        F.col("_rf_ids").alias("applied_rule_ids"))


def priced_with_rules(desired: DataFrame, store_tier: DataFrame, rules: RuleSet) -> DataFrame:
    """Desired rows (all of them) with price replaced by the rule price and
    ``base_price`` holding the pre-rule price; no rule applies to an unpriced row."""
    folded = fold_columns(_with_tier(desired, store_tier), rules)
    no_rules = F.array().cast("array<bigint>")
    return folded.select(
        *[c for c in desired.columns if c != "price"], F.col("price").alias("base_price"),
        F.coalesce("_rf_price", "price").alias("price"),
        F.when(F.col("price").isNotNull(), F.col("_rf_ids")).otherwise(no_rules).alias("applied_rule_ids"))


def rule_candidates(desired: DataFrame, store_tier: DataFrame, rules: RuleSet) -> DataFrame:
    rows = priced_rows(desired, store_tier)
    hit = any_rule_matches(rules, F.col("fdm4_store"), F.col("tier_name"), F.col("style_code"),
                           F.col("brand"), F.col("category"))
    return rows.where(hit).select("fdm4_store", "catalog_id", "sku")


def price_check(desired: DataFrame, store_tier: DataFrame, rules: RuleSet) -> DataFrame:
    applied = apply_price_rules(desired, store_tier, rules)
    names = rules.names()
    if names:
        name_map = F.create_map(*[x for k, v in names.items() for x in (F.lit(k).cast("bigint"), F.lit(v))])
        rule_names = F.transform("applied_rule_ids", lambda i: F.element_at(name_map, i))
    else:
        rule_names = F.array().cast("array<string>")
    return applied.select(
        "fdm4_store", "catalog_id", "sku", "base_price", F.col("rule_price").alias("price"),
        F.size("applied_rule_ids").cast("int").alias("rules_applied"),
        rule_names.cast("array<string>").alias("rule_names"),
        (F.col("rule_price") != F.col("base_price")).alias("changed"))


def default_draft_rule(price_rule: DataFrame) -> int:
    """A rule to preview when none is named: the first inactive one, else the first."""
    row = price_rule.agg(F.min(F.when(~F.col("active"), F.col("rule_id"))).alias("d"),
                         F.min("rule_id").alias("m")).first()
    return row["d"] if row["d"] is not None else row["m"]


def price_rule_preview(desired: DataFrame, store_tier: DataFrame, price_rule: DataFrame, draft_rule_id: int,
                       as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Every priced variation the draft rule targets: the price now and with
    the draft switched on. Current and new prices come from one pass."""
    current_rules = load_rules(price_rule, as_of)
    draft_rules = load_rules(price_rule, as_of, extra_active=[draft_rule_id])
    draft = [r for r in draft_rules.rules if r["rule_id"] == draft_rule_id]
    if not draft:
        raise KeyError(f"no price rule {draft_rule_id}")
    rows = priced_rows(desired.where(F.col("kind") == "variation"), store_tier)
    lit_rule = rule_literal(draft[0])
    targeted = rows.where(F.coalesce(rule_matches(lit_rule, F.col("fdm4_store"), F.col("tier_name"),
                                                  F.col("style_code"), F.col("brand"), F.col("category")),
                                     F.lit(False)))
    folded = fold_columns(fold_columns(targeted, current_rules, prefix="_cur"), draft_rules, prefix="_new")
    out = folded.select(
        "fdm4_store", "catalog_id", "sku", F.col("price").alias("base_price"),
        F.coalesce(F.col("_cur_price"), F.col("price")).alias("current_price"),
        F.coalesce(F.col("_new_price"), F.col("price")).alias("new_price"),
        F.col("levels.msrp").alias("msrp"))
    return out.select(
        "fdm4_store", "catalog_id", "sku", "base_price", "current_price", "new_price",
        (F.col("new_price") - F.col("current_price")).try_cast(PRICE).alias("delta"),
        F.coalesce(F.col("msrp").isNotNull() & (F.col("new_price") > F.col("msrp")), F.lit(False)).alias("above_msrp"))


def price_delta_summary(preview: DataFrame, rule_id: int) -> DataFrame:
    """Exactly one row: a global aggregate (partial aggregation, no key skew)."""
    aff = F.col("delta") != 0
    d = F.when(aff, F.col("delta"))
    return preview.agg(
        F.count(F.lit(1)).alias("candidates"),
        F.count(F.when(aff, 1)).alias("affected"),
        F.count_distinct(F.when(aff, F.col("fdm4_store"))).alias("stores"),
        F.count(F.when(aff & F.col("above_msrp"), 1)).alias("above_msrp"),
        F.round(F.min(d), 4).cast(PRICE).alias("min_delta"),
        F.round(F.max(d), 4).cast(PRICE).alias("max_delta"),
        F.round(F.avg(d), 4).cast(PRICE).alias("avg_delta"),
    ).select(F.lit(rule_id).cast("bigint").alias("rule_id"), "*")


def price_rule_store_impact(preview: DataFrame, store_tier: DataFrame, top: int = 30) -> DataFrame:
    frozen = (store_tier.where(F.col("tier_name") == "MSRP")
                               .select(F.col("fdm4_store").alias("f_store")).distinct())
    per_store = preview.where(F.col("delta") != 0).groupBy("fdm4_store").agg(F.count(F.lit(1)).alias("affected"))
    return (per_store.join(frozen, per_store["fdm4_store"] == frozen["f_store"], "left")
            .select("fdm4_store", "affected", F.col("f_store").isNotNull().alias("frozen"))
            .orderBy(F.col("affected").desc(), F.col("fdm4_store").asc()).limit(top))


def price_change_topk(preview: DataFrame, n: int = 50) -> DataFrame:
    """The n largest absolute deltas (a bounded top-k: TakeOrderedAndProject)."""
    return (preview.where(F.col("delta") != 0)
            .orderBy(F.abs("delta").desc(), "fdm4_store", "catalog_id", "sku").limit(n)
            .select("fdm4_store", "catalog_id", "sku", "current_price", "new_price", "delta"))


def rule_validate(price_rule: DataFrame) -> DataFrame:
    """First failing save-time bound per rule (null when valid)."""
    et, v = F.col("effect_type"), F.col("effect_value")
    fl, ce = F.col("floor_price"), F.col("ceiling_price")
    levels = list(LEVEL_KEYS) + ["base"]
    basis = F.lower(F.trim(F.coalesce(F.col("basis"), F.lit("current"))))
    rounding = F.lower(F.trim(F.coalesce(F.col("rounding"), F.lit("none"))))
    reason = (F.when(~et.isin(*EFFECTS) | et.isNull(), "unknown_effect")
              .when((et == "price_level") & (F.col("price_level_key").isNull()
                                             | ~F.col("price_level_key").isin(*levels)), "level_key")
              .when((et != "price_level") & v.isNull(), "value_required")
              .when(F.abs(v) > 9999999, "value_range")
              .when((et == "set_price") & (v <= 0), "set_price_positive")
              .when((et == "margin_over_cost") & (v <= 0), "margin_positive")
              .when((et == "percent") & ((v <= -100) | (v > 1000)), "percent_range")
              .when(fl.isNotNull() & ((fl < 0) | (fl > 9999999)), "floor_range")
              .when(ce.isNotNull() & ((ce < 0) | (ce > 9999999)), "ceiling_range")
              .when(fl.isNotNull() & ce.isNotNull() & (ce < fl), "ceiling_below_floor")
              .when(et.isin("percent", "flat") & ~basis.isin(*(["current"] + levels)), "basis")
              .when(~rounding.isin("none", "99", "95", "00"), "rounding")
              .when(F.col("effective_until") < F.col("effective_from"), "dates"))
    return price_rule.select("rule_id", reason.isNull().alias("valid"), reason.alias("reason"))


def rule_dimensions(desired: DataFrame, store_tier: DataFrame) -> DataFrame:
    """Distinct brands, categories and tiers with row and store counts."""
    def dim(name, column):
        return (desired.where(F.col(column).isNotNull() & (F.trim(F.col(column)) != ""))
                .groupBy(F.col(column).alias("value"))
                .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("fdm4_store").alias("stores"))
                .select(F.lit(name).alias("dimension"), "value", "rows", "stores"))

    per_store = desired.groupBy("fdm4_store").agg(F.count(F.lit(1)).alias("n"))
    tiers = store_tier.select("fdm4_store", F.col("tier_name").alias("value"))
    tier_dim = (tiers.join(per_store, "fdm4_store", "left")
                .groupBy("value")
                .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
                     F.count(F.when(F.col("n").isNotNull(), F.col("fdm4_store"))).alias("stores"))
                .select(F.lit("tier").alias("dimension"), "value", "rows", "stores"))
    return dim("brand", "brand").unionByName(dim("category", "category")).unionByName(tier_dim)
