"""Which token reservations the quotas allow, in order of arrival."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomwork.operators.replay import replay
from loomwork.session import staged

MINUTE, DAY = 60_000_000, 86_400_000_000  # in microseconds
DECIDED = "reservation_id bigint, user_id bigint, at bigint, size bigint, reason string, day_tokens bigint"


def _decide(minute_cap: int, day_cap: int):
    def step(rows: Iterator[dict]) -> Iterable[tuple]:
        """One user's day; only what was accepted counts later."""
        minute, requests, tokens = None, 0, 0
        for row in rows:
            size = row["size"]
            if row["at"] // MINUTE != minute:
                minute, requests = row["at"] // MINUTE, 0
            reason = ("invalid" if size is None or size < 1 else "minute" if requests >= minute_cap
                      else "day" if tokens + size > day_cap else "month" if row["month_full"] else None)
            if reason is None:
                requests, tokens = requests + 1, tokens + size
            yield row["reservation_id"], row["user_id"], row["at"], size, reason, tokens
    return step


def _month():
    """First day of the UTC month, whatever the session's time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.col("at") / DAY).cast("int")), "month")


def _with_month_tokens(decided: DataFrame) -> DataFrame:
    """Add the month's accepted tokens after each decision.

    Minutes are summed first, so that only the minutes of a month, not its
    rows, meet in one task; rows are then counted on within their minute.
    """
    accepted = F.when(F.col("reason").isNull(), F.col("size")).otherwise(0)
    rows = decided.withColumn("month", _month()).withColumn("minute", F.floor(F.col("at") / MINUTE)).withColumn("accepted", accepted)
    earlier = Window.partitionBy("month").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = (rows.groupBy("month", "minute").agg(F.sum("accepted").alias("total"))
               .select("minute", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before")))
    so_far = F.sum("accepted").over(Window.partitionBy("minute").orderBy("at", "reservation_id").rowsBetween(Window.unboundedPreceding, 0))
    return rows.join(minutes, "minute").withColumn("month_tokens", F.col("before") + so_far)


def quota_replay(reservations: DataFrame, minute_cap: int = 10, day_cap: int = 100_000, month_cap: int = 2_000_000) -> DataFrame:
    """Decide every reservation by ``created_at``, ties by ``reservation_id``.

    ``reason`` is null if it is accepted, else the first of: ``invalid`` (it asks
    for no tokens), ``minute`` (its user has ``minute_cap`` accepted ones in that
    minute), ``day`` (the user's day would exceed ``day_cap`` tokens), ``month``
    (all users' month would exceed ``month_cap``). Refused ones use no quota, so
    a smaller one may fit later. Also returns the tokens that the user's day and
    the month hold right after the decision. Times are never null; days are UTC.

    Users' days are replayed side by side, at first as if months had no cap. The
    first reservation that takes a month over its cap shows how much room was
    left there: larger ones don't fit from then on. The replay is repeated with
    that known until no month is over. Decisions before that place were right
    and stay, and the room shrinks each time, so few rounds are needed.
    """
    asked = reservations.select("reservation_id", "user_id", F.unix_micros("created_at").alias("at"), F.col("reserved_tokens").alias("size"))
    asked = asked.withColumn("day", F.floor(F.col("at") / DAY)).withColumn("month", _month())
    place = F.struct("at", "reservation_id")
    limit = F.struct(place.alias("place"), (F.lit(month_cap) - F.col("month_tokens") + F.col("size")).alias("room"))
    limits = None
    while True:
        full = F.lit(False)
        events = asked
        if limits is not None:
            events = asked.join(limits.groupBy("month").agg(F.collect_list("limit").alias("limits")), "month", "left")
            full = F.coalesce(F.exists("limits", lambda known: (place >= known["place"]) & (F.col("size") > known["room"])), full)
        events = events.select("reservation_id", "user_id", "day", "at", "size", full.alias("month_full"))
        decided = replay(events, ["user_id", "day"], ["at", "reservation_id"], _decide(minute_cap, day_cap), DECIDED)
        # Written twice, since the sums by minute and the rows both need the replay's result.
        counted = staged(_with_month_tokens(staged(decided, "quota_decisions")), "quota_months")
        over = (counted.where((F.col("reason").isNull()) & (F.col("month_tokens") > month_cap))
                .groupBy("month").agg(F.min_by(limit, place).alias("limit")))
        if over.isEmpty():
            return counted.select("reservation_id", "user_id", "reason", "day_tokens", "month_tokens")
        limits = staged(over if limits is None else limits.union(over), "quota_limits")
