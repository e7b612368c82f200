"""Applying approved content changes, on rows made up for the tests."""

from loomwork.operators.content_apply import content_apply

CHANGE = ("change_id bigint, action string, status string, product_ref string, sku string, before_color_code string, "
          "after_color_code string, after_color_name string")


def applied(spark, changes, allow_removals=False):
    products = spark.createDataFrame([(1, " qt1 ", "One")], "product_id bigint, product_ref string, title string")
    variants = spark.createDataFrame([(5, "A ", "QT1", "0009", "Red", "L"), (4, "a", "QT1", None, None, "L"), (6, "B", "QT1", "0002", "Blue", "L")],
                                     "variant_id bigint, sku string, product_ref string, color_code string, color_name string, size_code string")
    report, new_products, new_variants = content_apply(spark.createDataFrame(changes, CHANGE), products, variants, allow_removals)
    return ({r.change_id: r.reason if r.outcome == "skipped" else r.outcome for r in report.collect()},
            sorted(r.product_ref for r in new_products.collect()), sorted((r.sku, r.color_code, r.color_name) for r in new_variants.where("true").collect()))


def test_changes_see_earlier_ones(spark):
    changes = [
        (1, "color_fill", "approved", None, " a", "", "0001", "White"),     # the lowest variant id counts: no colour yet
        (2, "color_fix", "approved", None, "A", None, "0003", "Grey"),      # no longer blank
        (3, "color_fix", "approved", None, "A", " 0001 ", "0003", "Grey"),
        (4, "color_fix", "approved", None, "Z", None, "0003", "Grey"),
        (5, "variant_create", "approved", "QT1", "b", None, "0003", "Grey"),
        (6, "variant_create", "approved", "qt2", "N", None, "0004", "Gold"),  # its product is created by a later change
        (7, "color_fix", "approved", "qt2", "N", "0004", "0005", "Pink"),
        (8, "variant_create", "approved", "QT3", "M", None, "0004", "Gold"),
        (9, "product_create", "approved", "QT2", None, None, None, None),
        (10, "product_create", "approved", "qt2 ", None, None, None, None),
        (11, "product_create", "approved", "QT1", None, None, None, None),
        (12, "variant_remove", "approved", None, "B", None, None, None),
        (13, "color_fix", "proposed", None, "B", "0002", "0003", "Grey"),
    ]
    report, products, variants = applied(spark, changes)
    assert report == {1: "applied", 2: "changed", 3: "applied", 4: "missing", 5: "exists", 6: "applied", 7: "applied", 8: "no_product",
                      9: "applied", 10: "exists", 11: "exists", 12: "not_allowed"}
    assert products == [" qt1 ", "QT2"]
    assert variants == [("A ", "0009", "Red"), ("B", "0002", "Blue"), ("N", "0005", "Pink"), ("a", "0003", "Grey")]


def test_removed_variants_are_gone_for_later_changes(spark):
    report, _, variants = applied(spark, [
        (1, "variant_remove", "approved", None, "a", None, None, None),
        (2, "variant_remove", "approved", None, "a", None, None, None),
        (3, "color_fix", "approved", None, "a", None, "0003", "Grey"),
        (4, "variant_create", "approved", "QT1", "a", None, "0007", "Teal"),
        (5, "variant_remove", "approved", None, "B", None, None, None),
    ], allow_removals=True)
    assert report == {1: "applied", 2: "missing", 3: "missing", 4: "applied", 5: "applied"}
    assert variants == [("A", "0007", "Teal")]
