"""Deciding token reservations, on rows made up for the tests."""

import datetime as dt
import random
from collections import Counter

import pytest

from loomwork.operators.quotas import quota_replay

SCHEMA = "reservation_id bigint, user_id bigint, reserved_tokens bigint, created_at timestamp"
START = dt.datetime(2026, 6, 30, 23, 58, tzinfo=dt.timezone.utc)


def decided(spark, rows, **caps):
    return {r.reservation_id: (r.reason, r.day_tokens, r.month_tokens) for r in quota_replay(spark.createDataFrame(rows, SCHEMA), **caps).collect()}


def plain(rows, minute_cap, day_cap, month_cap):
    """One reservation after the other."""
    minutes, days, months, result = Counter(), Counter(), Counter(), {}
    for number, user, size, at in sorted(rows, key=lambda r: (r[3], r[0])):
        minute, day, month = (user, at.replace(second=0, microsecond=0)), (user, at.date()), (at.year, at.month)
        reason = ("invalid" if size is None or size < 1 else "minute" if minutes[minute] >= minute_cap else "day" if days[day] + size > day_cap
                  else "month" if months[month] + size > month_cap else None)
        if reason is None:
            minutes[minute] += 1
            days[day] += size
            months[month] += size
        result[number] = (reason, days[day], months[month])
    return result


def test_refused_reservations_use_no_quota(spark):
    later = [START + dt.timedelta(seconds=s) for s in (0, 1, 2, 3, 60, 61, 62, 120)]
    rows = [(1, 7, 60, later[0]), (2, 7, 0, later[1]), (3, 7, 50, later[1]), (4, 7, 40, later[2]), (5, 7, 1, later[3]),
            (6, 8, 90, later[4]), (7, 8, 30, later[5]), (8, 8, 20, later[6]), (9, 8, 90, later[7])]
    assert decided(spark, rows, minute_cap=2, day_cap=100, month_cap=130) == {
        1: (None, 60, 60), 2: ("invalid", 60, 60), 3: ("day", 60, 60), 4: (None, 100, 100), 5: ("minute", 100, 100),
        6: ("month", 0, 100), 7: (None, 30, 130), 8: ("month", 30, 130), 9: (None, 90, 90)}  # the last one is in July


@pytest.mark.parametrize("seed, month_cap", [(1, 900), (2, 2500), (3, 10 ** 9)])
def test_decisions_match_one_after_the_other(spark, seed, month_cap):
    rng = random.Random(seed)
    # A busy user has a third of the rows, and many rows share a time.
    rows = [(n, 1 if rng.random() < 0.3 else rng.choice([None, 2, 3, 4, 5]), rng.choice([None, -1, 0, *range(1, 60)]),
             START - dt.timedelta(days=1) + dt.timedelta(minutes=rng.randrange(0, 4000, 40), seconds=rng.randrange(3))) for n in range(600)]
    caps = dict(minute_cap=2, day_cap=300, month_cap=month_cap)
    want = plain(rows, **caps)
    assert decided(spark, rows, **caps) == want
    assert {"invalid", "minute", "day"} | ({"month"} if month_cap < 10 ** 9 else set()) <= {reason for reason, *_ in want.values()}


def test_no_reservations(spark):
    assert decided(spark, []) == {}
