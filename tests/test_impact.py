"""Mix seeding, setting impact and JSON profiles, on rows made up for the tests."""

import pytest
from pyspark.sql import functions as F
from loomwork.operators.json_profile import json_profile


@pytest.fixture(scope="module")
def catalog(spark):
    return spark.createDataFrame([("S_1", "variation", "QT1", "01"), ("S_1", "variation", "qt1 ", "01"), ("S_1", "variation", "QT2", "02"), ("S_2", "variation", "QT1", "01"),
                                  ("S_1", "parent", "QT1", None)], "fdm4_store string, kind string, style_code string, color_code string")


def test_json_profile(spark):
    texts = ['{"a": [{"b": 1}, {"b": "xy"}, {"b": null}], "a": true, "c.d": {}}', ' [1, [2.5, "é\\u00e9"]] ', '"top"', "{} x", "NaN", "[1,]", "", " \n", None, "12", "12"]
    got = json_profile(spark.createDataFrame([(t,) for t in texts], "t string").repartition(3), "t")
    assert {(r.path, r.type): (r.texts, r.occurrences, r.max_length) for r in got.collect()} == {
        ("", "object"): (1, 1, None), ("a", "array"): (1, 1, None), ("a[]", "object"): (1, 3, None), ("a[].b", "number"): (1, 1, None), ("a[].b", "string"): (1, 1, 2),
        ("a[].b", "null"): (1, 1, None), ("a", "boolean"): (1, 1, None), ("c.d", "object"): (1, 1, None), ("", "array"): (1, 1, None), ("[]", "number"): (1, 1, None),
        ("[]", "array"): (1, 1, None), ("[][]", "number"): (1, 1, None), ("[][]", "string"): (1, 1, 2), ("", "string"): (1, 1, 3), ("", "invalid"): (3, 3, None),
        ("", "number"): (2, 2, None)}


def test_json_profile_of_nothing(spark):
    assert json_profile(spark.range(5).select(F.lit(None).cast("string").alias("t")), "t").count() == 0
