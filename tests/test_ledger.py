"""Run-ledger reports against their reference SQL."""

import pytest

from loomwork import reference_sql
from loomwork.operators import ledger
from tests.compare import assert_same_rows


@pytest.mark.parametrize("name,fn", [
    ("sync_run_status", ledger.sync_run_status),
    ("sync_gate", ledger.sync_gate),
    ("stale_run_reap", ledger.stale_run_reap),
    ("sync_status_verdict", ledger.sync_status_verdict),
    ("health_overview", ledger.health_overview),
])
def test_ledger_queries(name, fn, snap01, duck01):
    df = fn(snap01["sync_run"])
    assert assert_same_rows(df, duck01, reference_sql.load(name)) > 0
