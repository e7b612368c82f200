"""Strict import of an overlay CSV that was exported and edited."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomwork.functions.text import is_blank
from loomwork.operators.designs import assignment_validate
from loomwork.operators.overlay import KEY, URL_PATTERN, csv_unescape

#: Columns that every line must fill, and those that are kept in upper case.
REQUIRED = ["fdm4_store", "product_style", "garment_color_code", "design_id", "logo_code", "color_scheme_id"]
UPPER = ["logo_code", "color_scheme_id"]


def read_overlay_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The lines of exported CSV files as text, with ``file``, ``line_number`` and ``malformed``.

    Lines count from 1 below the header; a value with line breaks doesn't end
    its line. A line with more or fewer fields than the header is malformed. A
    file with another header than ``columns`` is refused: reading it fails.
    Each file is read by one task, since only a parser that starts at the top
    knows which line breaks lie inside quotes; exports have many files.
    """
    schema = ", ".join(f"`{c}` string" for c in [*columns, "malformed"])
    lines = (spark.read.schema(schema).option("header", True).option("enforceSchema", False).option("multiLine", True).option("escape", '"')
             .option("lineSep", "\n").option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "malformed").csv(path))
    order = Window.partitionBy("file").orderBy("at")
    restored = [csv_unescape(F.coalesce(F.col(c), F.lit(""))).alias(c) for c in columns]
    return (lines.select(*restored, F.col("malformed").isNotNull().alias("malformed"), F.input_file_name().alias("file"), F.monotonically_increasing_id().alias("at"))
            .withColumn("line_number", F.row_number().over(order)).drop("at"))


def _parsed(column: str, dtype: str) -> Column:
    """A rendered value back in its type; null if it is none."""
    text = F.col(column)
    if dtype == "string":
        return F.upper(text) if column in UPPER else text
    return F.when(text != "", text.try_cast(dtype))


def csv_import(lines: DataFrame, assignment: DataFrame, live: DataFrame, designs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Check each line and overwrite the slots of those that pass.

    ``reason`` is the first that holds, or null: ``invalid_csv`` (too many or
    too few fields), ``invalid_value`` (a required one is blank, or a number,
    date or truth value can't be read), ``invalid_image_url``, ``duplicate_row``
    (an earlier accepted line has the slot), then those of
    ``assignment_validate``.

    Returns the lines with their values and ``reason``, and the new table.
    Texts that were null come back empty, as the export wrote them.
    """
    types = dict(assignment.dtypes)
    values = lines.select("file", "line_number", "malformed", *[_parsed(c, types[c]).alias(c) for c in assignment.columns],
                          F.exists(F.array(*[(F.col(c) != "") & F.col(c).try_cast(types[c]).isNull() for c in assignment.columns]), lambda x: x).alias("unreadable"))
    missing = F.exists(F.array(*[is_blank(c) for c in REQUIRED], *[F.col(c).isNull() for c in KEY]), lambda x: x)
    faulty = (F.when(F.col("malformed"), "invalid_csv").when(missing | F.col("unreadable"), "invalid_value")
              .when(~is_blank("image_url") & ~F.col("image_url").rlike(URL_PATTERN), "invalid_image_url"))
    checked = assignment_validate(values.withColumn("faulty", faulty), assignment, live, designs)
    place = F.struct("file", "line_number")
    passed = F.min(F.when(F.col("faulty").isNull() & F.col("reason").isNull(), place)).over(Window.partitionBy(*KEY))
    reason = F.coalesce("faulty", F.when(place > F.col("passed"), "duplicate_row"), "reason")
    report = checked.withColumn("passed", passed).withColumn("reason", reason).select("file", "line_number", *assignment.columns, "reason")
    accepted = report.where("reason is null").select(*assignment.columns)
    return report, assignment.join(accepted.select(*KEY), KEY, "left_anti").unionByName(accepted)
