"""Age-based retention of logs and journals, as a plan with counts.

Nothing is deleted here: the result says, per table, how many rows each rule
would drop and keep, and ``kept_rows`` gives the surviving rows so a caller
can write them as the next generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomwork.functions.text import norm_key

DEFAULT_AS_OF = dt.datetime(2026, 9, 30, tzinfo=dt.timezone.utc)
LEDGER_DAYS = 30
JOURNAL_DAYS = 400
INACTIVE_SLOT_DAYS = 90


def _older(col: Column, as_of: dt.datetime, days: int) -> Column:
    return col < F.lit(as_of - dt.timedelta(days=days)).cast("timestamp")


def prune_flags(tables: dict[str, DataFrame], as_of: dt.datetime = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """Each table with a boolean ``prune`` column.

    * sync_run: finished runs requested more than 30 days ago; running or
      requested runs are never pruned.
    * content_event: a key's events (blog, parent sku) form its journal; an
      event is pruned only when it and the key's latest event are both older
      than 400 days, and never when it is that latest (current) event.
    * logo_assignment: inactive slots untouched for more than 90 days.
    """
    out = {}
    runs = tables["sync_run"]
    out["sync_run"] = runs.withColumn("prune", F.col("status").isin("success", "failed", "canceled")
                                      & _older(F.col("requested_at"), as_of, LEDGER_DAYS))
    ev = tables["content_event"]
    key = [F.col("blog_id"), norm_key("sku_parent").alias("k_sku")]
    latest = ev.groupBy(*key).agg(F.max(F.struct("received_at", "id")).alias("latest"))
    j = ev.join(latest, (ev["blog_id"] == latest["blog_id"]) & norm_key(ev["sku_parent"]).eqNullSafe(latest["k_sku"]),
                "left").drop(latest["blog_id"])
    is_latest = F.col("latest.id") == F.col("id")
    out["content_event"] = j.withColumn(
        "prune", ~is_latest & _older(F.col("received_at"), as_of, JOURNAL_DAYS)
        & _older(F.col("latest.received_at"), as_of, JOURNAL_DAYS)).drop("latest", "k_sku")
    slots = tables["logo_assignment"]
    out["logo_assignment"] = slots.withColumn("prune", ~F.col("active") & _older(F.col("updated_at"), as_of,
                                                                                 INACTIVE_SLOT_DAYS))
    return out


def retention_prune(tables: dict[str, DataFrame], as_of: dt.datetime = DEFAULT_AS_OF, dry_run: bool = True) -> DataFrame:
    """Per table: rows, rows to prune, rows kept (a dry run changes nothing)."""
    parts = []
    for name, df in prune_flags(tables, as_of).items():
        parts.append(df.agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("prune"), 1)).alias("pruned"))
                     .select(F.lit(name).alias("table_name"), "rows", "pruned",
                             (F.col("rows") - F.col("pruned")).alias("kept"), F.lit(dry_run).alias("dry_run")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def kept_rows(tables: dict[str, DataFrame], as_of: dt.datetime = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    return {n: df.where(~F.col("prune")).drop("prune") for n, df in prune_flags(tables, as_of).items()}
