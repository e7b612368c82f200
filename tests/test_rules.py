"""Price-rule chain, previews and rule reports against their reference SQL."""

import pytest

from loomwork import reference_sql
from loomwork.operators import projection, rules
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def desired(snap01):
    return projection.desired_set(snap01).cache()


@pytest.fixture(scope="module")
def ruleset(snap01):
    return rules.load_rules(snap01["price_rule"])


def _preview(desired, snap01):
    draft = rules.default_draft_rule(snap01["price_rule"])
    return draft, rules.price_rule_preview(desired, snap01["store_tier"], snap01["price_rule"], draft)


def test_rule_validate(snap01, duck01):
    df = rules.rule_validate(snap01["price_rule"])
    assert assert_same_rows(df, duck01, reference_sql.load("rule_validate")) > 0
