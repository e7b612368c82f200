"""Operations over the sync run ledger: status, gates, reaper, verdicts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_AS_OF = dt.datetime(2026, 9, 30, tzinfo=dt.timezone.utc)
ENVS = ("dev", "prod")


def _ts(v: dt.datetime) -> Column:
    return F.lit(v).cast("timestamp")


def _op() -> Column:
    return F.lower(F.trim(F.col("op")))


def _latest_success_version(cond: Column) -> Column:
    """refresh_version of the success with the greatest finished_at (ties: id)."""
    return F.max(F.when(cond & (F.col("status") == "success") & F.col("finished_at").isNotNull(),
                        F.struct(F.col("finished_at"), F.col("id"), F.col("refresh_version"))))


def runs_until(ledger: DataFrame, as_of: dt.datetime) -> DataFrame:
    return ledger.where(F.col("requested_at") <= _ts(as_of))


def sync_run_status(ledger: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Latest run per (operation, environment), last success, 24-hour failures."""
    since = _ts(as_of - dt.timedelta(hours=24))
    latest = F.max(F.struct(F.col("requested_at"), F.col("id"), F.col("status")))
    ok = _latest_success_version(F.lit(True))
    return (ledger.groupBy(_op().alias("op"), "env")
            .agg(latest.alias("l"),
                 F.max(F.when(F.col("status") == "success", F.col("finished_at"))).alias("last_success_at"),
                 ok.alias("s"),
                 F.count(F.when((F.col("status") == "failed") & (F.col("requested_at") > since)
                                & (F.col("requested_at") <= _ts(as_of)), 1)).alias("failures_24h"),
                 F.count(F.when(F.col("status") == "running", 1)).alias("running"))
            .select("op", "env", F.col("l.id").alias("latest_id"), F.col("l.status").alias("latest_status"),
                    "last_success_at", F.col("s.refresh_version").alias("last_success_version"),
                    "failures_24h", "running"))


def _env_frame(spark) -> DataFrame:
    return spark.createDataFrame([(e,) for e in ENVS], "env string")


def _pull_facts(runs: DataFrame) -> list[Column]:
    """Latest successful pull's version and finish time, as literal columns.

    A single global aggregate row: read once on the driver and inlined, so
    the per-environment frame needs no join with it.
    """
    p = runs.agg(_latest_success_version(_op() == "pull").alias("p")).first()["p"]
    return [F.lit(p["refresh_version"] if p else None).cast("bigint").alias("pull_version"),
            F.lit(p["finished_at"] if p else None).cast("timestamp").alias("pull_finished_at"),
            F.lit(p is not None).alias("has_pull")]


def sync_gate(ledger: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per environment: run a full reconcile only when the latest successful
    pull is newer than the last successful full reconcile. Doubt → no run."""
    runs = runs_until(ledger, as_of)
    full = (runs.where(F.col("env").isin(*ENVS)).groupBy("env")
            .agg(_latest_success_version(_op() == "full-sync").alias("f")))
    envs = _env_frame(ledger.sparkSession).join(full, "env", "left").select("*", *_pull_facts(runs))
    pv, lf, has_full = F.col("pull_version"), F.col("f.refresh_version"), F.col("f").isNotNull()
    run = F.when(pv.isNull(), False).when(~has_full, True).when(lf.isNull(), False).otherwise(pv > lf)
    return envs.select("env", pv.alias("pull_version"), lf.alias("last_full"), run.alias("run"))


def stale_run_reap(ledger: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, cap_minutes: int = 55) -> DataFrame:
    """The ledger after reaping: old rows dropped, stuck runs failed."""
    kept = ledger.where(F.col("requested_at") >= _ts(as_of - dt.timedelta(days=30)))
    stuck = ((F.col("status") == "running") & F.col("started_at").isNotNull()
             & (F.col("started_at") < _ts(as_of - dt.timedelta(minutes=cap_minutes))))
    blank_error = F.col("error").isNull() | (F.trim(F.col("error")) == "")
    return kept.select(
        "id", "op", "env",
        F.when(stuck, "failed").otherwise(F.col("status")).alias("status"),
        "started_at",
        F.when(stuck, F.coalesce(F.col("finished_at"), _ts(as_of))).otherwise(F.col("finished_at")).alias("finished_at"),
        F.when(stuck & blank_error, F.lit(f"reaped: exceeded {cap_minutes}m cap")).otherwise(F.col("error")).alias("error"))


def sync_status_verdict(ledger: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                        stale_after: dt.timedelta = dt.timedelta(hours=2),
                        stuck_after: dt.timedelta = dt.timedelta(minutes=55)) -> DataFrame:
    runs = runs_until(ledger, as_of)
    per_env = (runs.where(F.col("env").isin(*ENVS)).groupBy("env").agg(
        F.max(F.when((F.col("status") == "success") & _op().isin("full-sync", "delta-sync"),
                     F.col("refresh_version"))).alias("synced_version"),
        F.max(F.when((F.col("status") == "success") & _op().isin("full-sync", "delta-sync")
                     & F.col("refresh_version").isNotNull(), 1)).alias("has_synced"),
        F.count(F.when((F.col("status") == "running") & (F.col("started_at") < _ts(as_of - stuck_after)), 1))
        .alias("stuck")))
    envs = _env_frame(ledger.sparkSession).join(per_env, "env", "left").select("*", *_pull_facts(runs))
    pv = F.col("pull_version")
    verdict = (F.when(~F.col("has_pull"), "NO PULL")
               .when(F.coalesce(F.col("stuck"), F.lit(0)) > 0, "STUCK")
               .when(F.col("pull_finished_at") < _ts(as_of - stale_after), "PULL STALE")
               .when(F.col("synced_version").isNull() | (pv > F.col("synced_version")), "LAGGING")
               .otherwise("IN SYNC"))
    return envs.select("env", pv.alias("pull_version"), "synced_version", verdict.alias("verdict"))


def health_overview(ledger: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Operations health metrics as (metric, value) rows from one aggregate."""
    runs = runs_until(ledger, as_of)
    since = _ts(as_of - dt.timedelta(hours=24))
    recent = F.col("requested_at") > since
    agg = runs.agg(
        F.count(F.when((F.col("status") == "success") & recent, 1)).alias("runs_ok_24h"),
        F.count(F.when((F.col("status") == "failed") & recent, 1)).alias("runs_failed_24h"),
        F.count(F.when(F.col("status") == "running", 1)).alias("runs_running"),
        F.count(F.when(F.col("status") == "requested", 1)).alias("runs_requested"),
        F.coalesce(_latest_success_version(_op() == "pull")["refresh_version"], F.lit(0)).cast("bigint")
        .alias("latest_pull_version"),
        F.count(F.lit(1)).alias("ledger_rows"))
    names = ["runs_ok_24h", "runs_failed_24h", "runs_running", "runs_requested", "latest_pull_version", "ledger_rows"]
    pairs = F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).cast("bigint").alias("value")) for n in names])
    return agg.select(F.explode(pairs).alias("m")).select("m.metric", "m.value")


def feed_consumer_progress(ledger: DataFrame) -> DataFrame:
    """How far each environment's storefront has caught up with the catalog feed.

    A successful reconcile (full or delta) reports the version it caught up to.
    ``progress`` is the greatest one and never moves back; ``reached_at`` is when
    it was first reached. A reconcile below an earlier one is a fallback.
    ``behind`` is how many versions the latest successful pull is ahead.

    The greatest earlier version is a running maximum. It is taken within each
    day, and over the days' maxima, so no task reads a whole environment.
    """
    done = (ledger.where((F.col("status") == "success") & F.lower("op").isin("full-sync", "delta-sync")
                         & F.col("refresh_version").isNotNull() & F.col("finished_at").isNotNull())
            .select("env", "id", "finished_at", "refresh_version", F.to_date("finished_at").alias("day")))
    earlier = Window.partitionBy("env", "day").orderBy("finished_at", "id").rowsBetween(Window.unboundedPreceding, -1)
    earlier_days = Window.partitionBy("env").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = done.groupBy("env", "day").agg(F.max("refresh_version").alias("top")).withColumn("top_before", F.max("top").over(earlier_days))
    runs = done.withColumn("so_far", F.max("refresh_version").over(earlier)).join(days, ["env", "day"])
    best = F.min_by(F.struct("refresh_version", "finished_at"), F.struct(-F.col("refresh_version"), "finished_at"))
    pulled = F.max(F.when((F.col("status") == "success") & (F.lower("op") == "pull"), F.col("refresh_version")))
    latest = ledger.agg(pulled).first()[0] or 0
    return (runs.groupBy("env").agg(best.alias("best"), F.count_if(F.col("refresh_version") < F.greatest("so_far", "top_before")).alias("fallbacks"))
            .select("env", F.col("best.refresh_version").alias("progress"), F.col("best.finished_at").alias("reached_at"), "fallbacks",
                    F.greatest(F.lit(latest) - F.col("best.refresh_version"), F.lit(0)).alias("behind")))
