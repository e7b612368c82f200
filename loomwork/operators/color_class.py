"""Garment colour classes: what a name says, and keeping the class table current."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomwork.functions.colors import REVIEW_BELOW, classify
from loomwork.functions.text import blank_to_null


def color_classify(style_color: DataFrame) -> DataFrame:
    """Every distinct garment colour name with its class and confidence."""
    names = style_color.select(F.col("description").alias("color_name")).where(
        blank_to_null("color_name").isNotNull()).distinct()
    c = classify(F.col("color_name"))
    return names.select("color_name", c["light_dark"].alias("light_dark"), c["confidence"].alias("confidence"),
                        (c["confidence"] < REVIEW_BELOW).alias("needs_review"))


def color_class_seed(style_color: DataFrame, classes: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The class table after a refresh, with what happened to each colour code.

    A code's current name is its most frequent one. Classes set by hand, and
    codes without a name, stay as they are (``kept``). Others follow the
    current name: new codes are ``added``, and a stored class whose name or
    class is outdated is ``refreshed``.
    """
    named = (style_color.select(blank_to_null("color_code").alias("color_code"), blank_to_null("description").alias("name"))
             .where("color_code is not null and name is not null")
             .groupBy("color_code").agg(F.mode("name", True).alias("name")))
    now = named.withColumn("now", classify(F.col("name")))
    both = now.join(classes.withColumn("stored", F.lit(True)), "color_code", "full_outer")
    same = F.col("color_name").eqNullSafe(F.col("name")) & F.col("light_dark").eqNullSafe(F.col("now.light_dark"))
    action = (F.when(F.col("stored").isNull(), "added")
              .when((F.col("source") == "manual") | F.col("name").isNull() | same, "kept").otherwise("refreshed"))
    fresh = {"color_name": F.col("name"), "light_dark": F.col("now.light_dark"), "source": F.lit("name"),
             "confidence": F.col("now.confidence"), "updated_by": F.lit("refresh"), "updated_at": F.lit(as_of).cast("timestamp")}
    return both.withColumn("action", action).select(
        "color_code", *[F.when(F.col("action") == "kept", F.col(k)).otherwise(v).alias(k) for k, v in fresh.items()], "action")
