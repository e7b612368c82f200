"""Request usage: per-minute rate caps, daily/monthly totals, session history
budgets and quota reservation settlement."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rate_window(events: DataFrame, cap: int = 1) -> DataFrame:
    """Per user and minute: requests, accepted (first ``cap``) and refused."""
    per = (events.groupBy("user_id", F.date_trunc("minute", F.col("ts")).alias("minute"))
           .agg(F.count(F.lit(1)).alias("requests")))
    accepted = F.least(F.col("requests"), F.lit(cap).cast("bigint"))
    return per.select("user_id", F.col("minute").cast("timestamp_ntz").alias("minute"), "requests",
                      accepted.alias("accepted"), (F.col("requests") - accepted).alias("refused"))


def usage_rollup(events: DataFrame, day_cap: float = 1000, month_cap: float = 1_000_000) -> DataFrame:
    tokens = F.coalesce(F.col("value"), F.lit(0.0)).cast("double")
    day = (events.groupBy("user_id", F.date_trunc("day", F.col("ts")).cast("timestamp_ntz").alias("period_start"))
           .agg(F.count(F.lit(1)).alias("requests"), F.sum(tokens).alias("tokens"))
           .select(F.lit("day").alias("period"), "user_id", "period_start", "requests", "tokens",
                   (F.col("tokens") > day_cap).alias("over_cap")))
    month = (events.groupBy(F.date_trunc("month", F.col("ts")).cast("timestamp_ntz").alias("period_start"))
             .agg(F.count(F.lit(1)).alias("requests"), F.sum(tokens).alias("tokens"))
             .select(F.lit("month").alias("period"), F.lit(None).cast("bigint").alias("user_id"), "period_start",
                     "requests", "tokens", (F.col("tokens") > month_cap).alias("over_cap")))
    return day.unionByName(month)


def session_history_budget(messages: DataFrame, max_rows: int = 20, max_bytes: int = 16384) -> DataFrame:
    """Newest messages per session within a row and a byte budget, oldest first.

    The ``row_number() <= max_rows`` filter lets Spark cut each session to
    its newest ``max_rows`` rows before the shuffle (window group limit), so
    a session with millions of turns still ships only a page; the running
    byte sum then runs over that page.
    """
    order = [F.col("turn").desc(), F.col("role").desc(), F.col("text").desc()]
    w = Window.partitionBy("conv_id").orderBy(*order)
    newest = (messages.select("conv_id", "turn", "role", "text", F.row_number().over(w).alias("rn"))
              .where(F.col("rn") <= max_rows))
    sized = newest.withColumn("bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("int"))
    running = sized.withColumn("cum", F.sum("bytes").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    kept = running.where(F.col("cum") <= max_bytes)
    totals = messages.groupBy("conv_id").agg(F.count(F.lit(1)).alias("total"))
    kept_n = kept.groupBy("conv_id").agg(F.count(F.lit(1)).alias("kept"))
    out = kept.join(kept_n, "conv_id").join(totals, "conv_id")
    return out.select("conv_id", "turn", "role", (F.col("kept") - F.col("rn") + 1).cast("int").alias("position"),
                      "bytes", (F.col("total") > F.col("kept")).alias("truncated"))


#: Turns of a session that are paired in one task.
STRETCH = 1000


def session_replay(messages: DataFrame, max_exchanges: int = 20, max_bytes: int = 16384) -> DataFrame:
    """Newest complete exchanges per session within both budgets, oldest first.

    An exchange is a ``user`` row followed by an ``assistant`` row, both with a
    text, in the order of turn, role and text. Exact repeats of a row count
    once; other rows don't appear and use no budget. The first exchange that
    doesn't fit ends the history, so what is kept is always the newest.

    Sessions are cut into stretches of turns, and the last row of each looks at
    the first one of the next, so a very long session is shared by many tasks.
    """
    stretch = ["conv_id", "stretch"]
    by_text = Window.partitionBy(*stretch).orderBy("turn", "role", "text")
    row = F.struct("turn", "role", "text")
    rows = (messages.select("conv_id", "turn", "role", "text", F.floor(F.col("turn") / STRETCH).alias("stretch"))
            .withColumn("repeated", row.eqNullSafe(F.lag(row).over(by_text))).withColumn("n", F.row_number().over(by_text))
            .where(~F.col("repeated")).select(*stretch, "n", F.struct("turn", "role", F.octet_length("text").cast("bigint").alias("bytes")).alias("row")))
    firsts = rows.groupBy(*stretch).agg(F.min_by("row", "n").alias("first"))
    firsts = firsts.select(*stretch, F.lead("first").over(Window.partitionBy("conv_id").orderBy("stretch")).alias("beyond"))
    pairs = (rows.withColumn("next", F.lead("row").over(Window.partitionBy(*stretch).orderBy("n")))
             .withColumnRenamed("conv_id", "c").withColumnRenamed("stretch", "s")
             .join(firsts, F.col("c").eqNullSafe(F.col("conv_id")) & F.col("s").eqNullSafe(F.col("stretch")))
             .withColumn("next", F.coalesce("next", "beyond"))
             .where("row.role = 'user' and next.role = 'assistant' and row.bytes is not null and next.bytes is not null")
             .select("conv_id", "stretch", "n", F.col("row.turn").alias("user_turn"), F.col("next.turn").alias("assistant_turn"),
                     (F.col("row.bytes") + F.col("next.bytes")).alias("bytes")))
    newest = Window.partitionBy("conv_id").orderBy(F.desc("stretch"), F.desc("n"))
    kept = (pairs.withColumn("place", F.row_number().over(newest)).where(F.col("place") <= max_exchanges)
            .withColumn("total", F.sum("bytes").over(newest.rowsBetween(Window.unboundedPreceding, 0))).where(F.col("total") <= max_bytes))
    oldest = Window.partitionBy("conv_id").orderBy(F.desc("place"))
    return kept.select("conv_id", F.row_number().over(oldest).alias("position"), "user_turn", "assistant_turn", "bytes")


def settled(reservations: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Reservations with ``outcome``, set for those that are still reserved past their expiry at ``as_of``.

    One whose work started may have cost tokens and is ``retained``; others are
    ``released``. An outcome that is there already stays.
    """
    due = (F.col("status") == "reserved") & (F.col("expires_at") < F.lit(as_of.replace(tzinfo=None)).cast("timestamp"))
    outcome = F.when(due, F.when(F.col("started_at").isNotNull(), "retained").otherwise("released"))
    known = F.col("outcome") if "outcome" in reservations.columns else F.lit(None).cast("string")
    return reservations.withColumn("outcome", F.coalesce(known, outcome))


def settlements(reservations: DataFrame) -> DataFrame:
    """What each settled reservation costs."""
    charged = F.when(F.col("outcome") == "retained", F.col("reserved_tokens")).otherwise(0)
    return reservations.where("outcome is not null").select("reservation_id", "user_id", "outcome", charged.alias("charged_tokens"))


def reservation_expiry(reservations: DataFrame, as_of: dt.datetime) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Settle expired reservations and give the tokens of released ones back.

    Returns the settlements, all reservations afterwards (``retained``, or
    ``reconciled`` with no tokens if released; others unchanged), and the tokens
    that each user's days and all users' months (null user) then hold.
    """
    rows = settled(reservations, as_of)
    status = F.when(F.col("outcome") == "released", "reconciled").otherwise(F.coalesce("outcome", "status"))
    after = (rows.withColumn("status", status).withColumn("reserved_tokens", F.when(F.col("outcome") == "released", 0).otherwise(F.col("reserved_tokens")))
             .drop("outcome"))
    days = after.groupBy("user_id", F.date_trunc("day", "created_at").alias("start")).agg(F.sum("reserved_tokens").alias("tokens"))
    months = days.groupBy(F.date_trunc("month", "start").alias("start")).agg(F.sum("tokens").alias("tokens"))
    held = (days.select(F.lit("day").alias("period"), "user_id", "start", "tokens")
            .unionByName(months.select(F.lit("month").alias("period"), F.lit(None).cast("bigint").alias("user_id"), "start", "tokens")))
    return settlements(rows), after, held
