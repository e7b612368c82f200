"""Applying approved changes to the content system's products and variants."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomwork.functions.text import norm_key
from loomwork.operators.replay import replay
from loomwork.session import staged

RESULT = "change_id bigint, outcome string, reason string, sku_key string, gone boolean, made boolean, color_code string, color_name string, product_ref string"


def _code(text: str | None) -> str:
    return (text or "").strip(" ")


def _apply_in_order(allow_removals: bool):
    def refusal(change: dict, live: bool, code: str | None) -> str | None:
        """The first reason not to apply a change to a sku in this state."""
        match change["action"]:
            case "color_fill" | "color_fix":
                return "missing" if not live else "changed" if _code(code) != _code(change["before_color_code"]) else None
            case "variant_remove":
                return "not_allowed" if not allow_removals else None if live else "missing"
            case "variant_create":
                return "exists" if live else None if change["has_product"] else "no_product"
        return "unknown_action"

    def step(rows: Iterator[dict]) -> Iterable[tuple]:
        """One sku: the live variant comes first, then the changes."""
        live, gone, made, code, last = False, False, False, None, None
        for row in rows:
            change = row["change"]
            if change is None:
                live, code = True, row["live_code"]
                continue
            reason = refusal(change, live, code)
            if reason is None:
                live, code, last = change["action"] != "variant_remove", change["after_color_code"], change
                gone, made = gone or not live, live and (made or change["action"] == "variant_create")
            yield change["change_id"], "skipped" if reason else "applied", reason, *[None] * 6
        if last:
            yield None, None, None, row["sku_key"], gone, made, code, last["after_color_name"], last["product_ref"]
    return step


def content_apply(changes: DataFrame, products: DataFrame, variants: DataFrame,
                  allow_removals: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply the approved changes, each only if the live value is still what it was planned on.

    New products come first, then the changes of each sku in ``change_id``
    order, each seeing what earlier ones changed. Skus and product references
    compare trimmed and in upper case; of several variants with one sku, the one
    with the lowest id counts.

    Returns ``change_id, action, outcome, reason`` for each approved change, and
    the products and variants afterwards. What is created has no id yet, since
    the content system gives it one; removing a sku removes all its variants.
    """
    approved = changes.where(F.col("status") == "approved").withColumn("ref_key", norm_key("product_ref")).withColumn("sku_key", norm_key("sku"))
    live = products.select(norm_key("product_ref").alias("ref_key")).distinct().withColumn("is_live", F.lit(True))
    first = F.row_number().over(Window.partitionBy("ref_key").orderBy("change_id")) == 1
    created = approved.where(F.col("action") == "product_create").join(live, "ref_key", "left").withColumn("new", F.col("is_live").isNull() & first)
    all_live = live.union(created.where("new").select("ref_key", F.lit(True)))

    order = Window.partitionBy("sku_key").orderBy("variant_id")
    current = (variants.withColumn("sku_key", norm_key("sku")).withColumn("place", F.row_number().over(order)).where("place = 1")
               .select("sku_key", F.col("color_code").alias("live_code"), F.lit(0).cast("bigint").alias("place")))
    others = approved.where(F.col("action") != "product_create").join(all_live.withColumnRenamed("is_live", "has_product"), "ref_key", "left")
    change = F.struct("change_id", "action", "before_color_code", "after_color_code", "after_color_name", "product_ref", "has_product")
    events = (current.join(others.select("sku_key").distinct(), "sku_key", "left_semi")
              .unionByName(others.select("sku_key", change.alias("change")), allowMissingColumns=True))
    replayed = staged(replay(events, ["sku_key"], [F.col("change.change_id").asc_nulls_first()], _apply_in_order(allow_removals), RESULT), "applied_changes")

    made = created.select("change_id", F.when(F.col("new"), "applied").otherwise("skipped").alias("outcome"), F.when(~F.col("new"), "exists").alias("reason"))
    outcomes = approved.select("change_id", "action").join(made.union(replayed.where("change_id is not null").select("change_id", "outcome", "reason")), "change_id")
    new_products = products.unionByName(created.where("new").select("product_ref"), allowMissingColumns=True)
    changed = replayed.where("change_id is null").select("sku_key", "gone", "made", F.col("color_code").alias("to_code"), F.col("color_name").alias("to_name"),
                                                         F.col("product_ref").alias("for_product"))
    held = variants.withColumn("sku_key", norm_key("sku")).withColumn("place", F.row_number().over(order)).join(changed, "sku_key", "left")
    now = F.col("gone").isNotNull() & (F.col("place") == 1)
    kept = (held.where(~F.coalesce("gone", F.lit(False)))
            .withColumn("color_code", F.when(now, F.col("to_code")).otherwise(F.col("color_code")))
            .withColumn("color_name", F.when(now, F.col("to_name")).otherwise(F.col("color_name"))).select(*variants.columns))
    added = (changed.where("made")
             .select(F.col("sku_key").alias("sku"), F.col("for_product").alias("product_ref"), F.col("to_code").alias("color_code"), F.col("to_name").alias("color_name")))
    return outcomes, new_products, kept.unionByName(added, allowMissingColumns=True)
