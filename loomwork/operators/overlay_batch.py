"""Batch overlay work: legacy import, bulk apply and undo."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomwork.functions.text import blank_to_null, is_blank, is_json, norm_key
from loomwork.operators.designs import art_files, design_candidates, logo_ref
from loomwork.operators.overlay import GROUP, KEY, DEFAULT_AS_OF, URL_PATTERN
from loomwork.session import staged

# Legacy NDJSON import ----------------------------------------------------------------

#: Fields of a line. Numbers are read as text, so that junk is reported instead of lost.
IMPORT_SCHEMA = ("fdm4_store string, product_style string, product_color string, logo_code string, color_scheme string, "
                 "location string, image string, option_row string, position string, cost string")
COST_PATTERN = r"^-?[0-9]{1,10}(\.[0-9]{1,2})?$"


def read_ndjson(spark, path: str) -> DataFrame:
    """NDJSON lines with their 1-based line number within each file.

    Numbering stays parallel for files of any size: the lines are
    checkpointed (fixing their partitions), lines are counted per file split,
    and every line adds its index inside its split to the lines before it.
    """
    from loomwork.session import shared_dir
    shared_dir(spark)
    raw = (spark.read.text(path)
           .select(F.input_file_name().alias("file"), F.input_file_block_start().alias("block"),
                   F.monotonically_increasing_id().alias("mono"), F.col("value").alias("line"))
           .checkpoint(eager=True))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = (raw.groupBy("file", "block").agg(F.count(F.lit(1)).alias("n"), F.min("mono").alias("first"))
              .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))))
    number = F.col("before") + F.col("mono") - F.col("first") + 1
    return raw.join(splits, ["file", "block"]).select("file", number.alias("line_number"), "line")


def _whole(column: str, largest: int) -> Column:
    """A whole number from 1; blank counts as 1, anything else is null."""
    text = F.coalesce(blank_to_null(f"row.{column}"), F.lit("1"))
    number = F.when(text.rlike("^[0-9]{1,4}$"), text.try_cast("int"))
    return F.when(number.between(1, largest), number)


def overlay_import(lines: DataFrame, style_color: DataFrame, designs: DataFrame, existing: DataFrame, actor: str = "import",
                   as_of: dt.datetime = DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """Import logo rows of an older system, one JSON object a line.

    ``lines`` has ``file``, ``line_number`` and ``line``; blank lines don't
    count. Colours come as names, and designs as logo codes that the design
    library resolves for the store. ``reason`` is the first that holds, or null:
    ``invalid_json``, ``invalid_value`` (no store or style), ``no_color_code``,
    ``ambiguous_color``, ``no_design``, ``ambiguous_design``,
    ``invalid_image_url``, ``no_art`` (no image, and no art in the colour
    scheme), ``invalid_integer``, ``invalid_cost``, ``orphaned_companion`` (no
    active primary in the overlay or an earlier line) and ``duplicate_row`` (an
    earlier line was imported into the slot).

    Returns each line with its slot and ``reason``, and the new overlay. Imported
    rows overwrite their slot but keep its name and catalog.
    """
    text = lines.where(~is_blank("line")).withColumn("valid", is_json("line")).withColumn("row", F.from_json("line", IMPORT_SCHEMA))
    rows = text.select(
        "file", "line_number", "valid", *[F.trim(f"row.{c}").alias(c) for c in ("fdm4_store", "product_style", "location")],
        F.lower(F.trim("row.product_color")).alias("color_name"), norm_key("row.logo_code").alias("logo_code"),
        F.coalesce(norm_key("row.color_scheme"), F.lit("")).alias("color_scheme_id"), F.coalesce(F.trim("row.image"), F.lit("")).alias("image_url"),
        _whole("option_row", 999).alias("option_row"), _whole("position", 3).cast("smallint").alias("position"), blank_to_null("row.cost").alias("cost"))
    colors = (style_color.where(~is_blank("description")).groupBy(F.col("style_code").alias("product_style"), F.lower(F.trim("description")).alias("color_name"))
              .agg(F.min("color_code").alias("garment_color_code"), (F.min("color_code") != F.max("color_code")).alias("many_colors")))
    rows = rows.join(colors, ["product_style", "color_name"], "left").withColumn("design_ref", logo_ref(F.col("logo_code")))
    found = design_candidates(rows, art_files(designs))
    asked = ["fdm4_store", "design_ref", "color_scheme_id"]
    primaries = existing.where("active and position = 1").select(*GROUP).distinct().withColumn("has_primary", F.lit(True))
    rows = rows.join(found, asked, "left").join(primaries, GROUP, "left")
    choices = F.coalesce(F.size("candidates"), F.lit(0))
    faulty = (F.when(~F.col("valid"), "invalid_json").when(is_blank("fdm4_store") | is_blank("product_style"), "invalid_value")
              .when(F.col("garment_color_code").isNull(), "no_color_code").when(F.col("many_colors"), "ambiguous_color")
              .when(choices < 1, "no_design").when(choices > 1, "ambiguous_design")
              .when((F.col("image_url") != "") & ~F.col("image_url").rlike(URL_PATTERN), "invalid_image_url")
              .when((F.col("image_url") == "") & F.col("level").isin(2, 4), "no_art")
              .when(F.col("position").isNull() | F.col("option_row").isNull(), "invalid_integer")
              .when(~F.col("cost").rlike(COST_PATTERN), "invalid_cost"))
    # Lines of one option row are in order; the first good primary anchors all companions after it.
    place = F.struct("file", "line_number")
    good = F.col("faulty").isNull()
    first_primary = F.min(F.when(good & (F.col("position") == 1), place)).over(Window.partitionBy(*GROUP))
    anchored = good & F.coalesce((F.col("position") == 1) | F.col("has_primary") | (F.col("first_primary") < place), F.lit(False))
    winner = F.min(F.when(F.col("anchored"), place)).over(Window.partitionBy(*KEY))
    reason = F.coalesce("faulty", F.when(~F.col("anchored"), "orphaned_companion").when(place > F.col("winner"), "duplicate_row"))
    judged = staged(rows.withColumn("faulty", faulty).withColumn("first_primary", first_primary).withColumn("anchored", anchored)
                    .withColumn("winner", winner).withColumn("reason", reason).drop("row"), "import_lines")
    kept = existing.select(*KEY, "name_override", "catalog_id")
    imported = judged.where("reason is null").join(kept, KEY, "left").select(
        *KEY, F.col("candidates")[0].alias("design_id"), "logo_code", "color_scheme_id", F.coalesce("location", F.lit("")).alias("location"),
        F.lit("").alias("background"), "image_url", F.lit(actor).alias("updated_by"), "name_override", "catalog_id", F.lit(False).alias("optional"),
        F.col("cost").cast("decimal(12,2)").alias("cost_override"), F.lit(0).alias("sort_order"), F.lit(True).alias("active"),
        F.lit(as_of).cast("timestamp").alias("updated_at"))
    table = existing.join(imported.select(*KEY), KEY, "left_anti").unionByName(imported)
    return judged.select("file", "line_number", *KEY, "reason"), table


# Bulk apply and undo ------------------------------------------------------------------

def bulk_apply(assignment: DataFrame, targets: DataFrame, logo: dict, art: DataFrame, batch_id: str, actor: str,
               as_of: dt.datetime = DEFAULT_AS_OF):
    """Apply one logo as the primary (option row 1, position 1) of many
    (store, style, colour) targets, choosing the design per store with
    ``design_candidates`` over ``art``, the design library's art files; targets
    without exactly one candidate are skipped.

    Returns (new_table, batch_rows) where batch_rows keep the before and after
    row of every written slot, for ``bulk_undo``.
    """
    req = targets.select("fdm4_store", F.lit(logo["design_ref"]).alias("design_ref"),
                         F.lit(logo["color_scheme_id"]).alias("color_scheme_id")).distinct()
    cands = design_candidates(req, art).where(F.col("resolved")).select(
        "fdm4_store", F.col("candidates")[0].alias("design_id"))
    t = targets.select("fdm4_store", "product_style", "garment_color_code").distinct().join(cands, "fdm4_store")
    ts = F.lit(as_of).cast("timestamp")
    after = t.select("fdm4_store", "product_style", "garment_color_code", "design_id",
                     F.lit(logo.get("logo_code", logo["design_ref"])).alias("logo_code"), F.lit(logo["color_scheme_id"]).alias("color_scheme_id"),
                     F.lit(logo.get("location", "")).alias("location"), F.lit(logo.get("background", "")).alias("background"),
                     F.lit(logo.get("image_url", "")).alias("image_url"), F.lit(actor).alias("updated_by"),
                     F.lit(None).cast("string").alias("name_override"), F.lit(None).cast("string").alias("catalog_id"),
                     F.lit(1).cast("int").alias("option_row"), F.lit(1).cast("smallint").alias("position"),
                     F.lit(False).alias("optional"), F.lit(None).cast("decimal(12,2)").alias("cost_override"),
                     F.lit(0).alias("sort_order"), F.lit(True).alias("active"), ts.alias("updated_at"))
    after = after.select(*assignment.columns)
    before = assignment.join(after.select(*KEY), KEY, "left_semi")
    batch_rows = (after.select(*KEY, F.struct(*[c for c in assignment.columns if c not in KEY]).alias("after"))
                  .join(before.select(*KEY, F.struct(*[c for c in assignment.columns if c not in KEY]).alias("before")),
                        KEY, "left")
                  .withColumn("batch_id", F.lit(batch_id)))
    new = assignment.join(after.select(*KEY), KEY, "left_anti").unionByName(after)
    return new, batch_rows


def bulk_undo(current: DataFrame, batch_rows: DataFrame, undone_batches: list[str]):
    """Undo one bulk batch: each slot goes back to its before-row (or away if
    it had none) only while it still equals the recorded after-row.

    Returns (new_table, summary with restored/skipped counts); a batch that
    was already undone is refused (nothing changes).
    """
    batch_id = batch_rows.select("batch_id").first()
    bid = batch_id["batch_id"] if batch_id else None
    spark = current.sparkSession
    if bid in set(undone_batches):
        return current, spark.createDataFrame([(bid, 0, 0, True)],
                                              "batch_id string, restored bigint, skipped bigint, refused boolean")
    values = [c for c in current.columns if c not in KEY]
    cur = current.select(*KEY, F.struct(*values).alias("now"))
    j = batch_rows.join(cur, KEY, "left")
    same = F.col("now").eqNullSafe(F.col("after"))
    decided = j.withColumn("restore", same)
    restore = decided.where("restore")
    back = (restore.where(F.col("before").isNotNull()).select(*KEY, "before.*").select(*current.columns))
    new = current.join(restore.select(*KEY), KEY, "left_anti").unionByName(back)
    summary = decided.agg(F.count(F.when(F.col("restore"), 1)).alias("restored"),
                          F.count(F.when(~F.col("restore"), 1)).alias("skipped")) \
        .select(F.lit(bid).alias("batch_id"), "restored", "skipped", F.lit(False).alias("refused"))
    return new, summary
