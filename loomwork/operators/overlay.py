"""Logo overlay: versioned assignment slots and the set-based edits on them.

An assignment slot is keyed by (store, style, garment colour, option row,
position). Position 1 is the primary logo of an option row; positions 2-3
are companions that only make sense next to an active primary. Every edit
here is a pure function from the current table (plus commands) to the new
table, so a caller can preview, diff, audit and only then write a new
generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomwork.operators.state import allocate_versions

KEY = ["fdm4_store", "product_style", "garment_color_code", "option_row", "position"]
GROUP = ["fdm4_store", "product_style", "garment_color_code", "option_row"]
VALUE_COLUMNS = ["design_id", "logo_code", "color_scheme_id", "location", "background", "image_url",
                 "updated_by", "name_override", "catalog_id", "optional", "cost_override", "sort_order",
                 "active", "updated_at"]
# Scope limit of one edit command: larger scopes are rejected, not truncated.
MAX_COMMAND_ROWS = 2000
URL_PATTERN = r"^https?://[A-Za-z0-9.-]+(:[0-9]+)?(/[^\s#]*)?$"
DEFAULT_AS_OF = dt.datetime(2026, 9, 30, tzinfo=dt.timezone.utc)


def _ts(v: dt.datetime) -> Column:
    return F.lit(v).cast("timestamp")


def _canonical(cols: list[str]) -> Column:
    parts = [F.when(F.col(c).isNull(), F.lit("N")).otherwise(
        F.concat(F.lit("S"), F.octet_length(F.col(c).cast("string")).cast("string"), F.lit(":"),
                 F.col(c).cast("string"))) for c in cols]
    return F.concat_ws("|", *parts)


def row_hash(df: DataFrame) -> Column:
    """Hash of every non-key column except updated_at (change detection)."""
    cols = [c for c in df.columns if c not in KEY and c not in ("updated_at", "row_version", "kind",
                                                                 "deleted_at", "row_hash")]
    return F.md5(_canonical(sorted(cols)))


# Versioned overlay generations ---------------------------------------------

STAMP_EXTRA = ["kind", "row_version", "deleted_at", "row_hash"]


def empty_generation(assignment: DataFrame) -> DataFrame:
    return (assignment.limit(0).withColumn("kind", F.lit("row")).withColumn("row_version", F.lit(0).cast("bigint"))
            .withColumn("deleted_at", F.lit(None).cast("timestamp")).withColumn("row_hash", F.lit(None).cast("string")))


def overlay_feed_stamp(prior: DataFrame, current: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """New overlay generation: changed or new rows get a fresh version, gone
    keys become tombstones with a fresh version, returning keys drop theirs."""
    cur = current.withColumn("row_hash", row_hash(current))
    start = prior.agg(F.max("row_version")).first()[0] or 0
    p = prior.select(*KEY, F.col("kind").alias("p_kind"), F.col("row_version").alias("p_version"),
                     F.col("row_hash").alias("p_hash"), F.col("deleted_at").alias("p_deleted"))
    j = cur.withColumn("_here", F.lit(True)).join(p, KEY, "full_outer")
    here = F.col("_here").isNotNull()
    was_row = F.col("p_kind") == "row"
    needs = F.when(here, ~(was_row & F.col("p_hash").eqNullSafe(F.col("row_hash")))).otherwise(was_row)
    value_cols = [c for c in current.columns if c not in KEY]
    out = j.select(
        *KEY, *value_cols, "row_hash",
        F.when(here, "row").otherwise("tombstone").alias("kind"),
        F.col("p_version").alias("row_version"),
        F.when(here, F.lit(None).cast("timestamp")).when(was_row, _ts(as_of)).otherwise(F.col("p_deleted"))
        .alias("deleted_at"),
        needs.alias("_needs"))
    # Tombstones keep only their key.
    out = out.select(*KEY, *[F.when(F.col("kind") == "row", F.col(c)).alias(c) for c in value_cols],
                     "row_hash", "kind", "row_version", "deleted_at", "_needs")
    return allocate_versions(out, "_needs", int(start), order=KEY).drop("_needs")


def feed_overlay(generation: DataFrame, since_version: int = 0, limit: int = 1000) -> DataFrame:
    """One page of the overlay delta feed (rows and tombstones) by version."""
    rows = generation.where(F.col("row_version") > since_version)
    is_row = F.col("kind") == "row"
    name = F.coalesce(F.nullif(F.col("name_override"), F.lit("")), F.nullif(F.col("logo_code"), F.lit("")),
                      F.col("design_id"))
    page = rows.orderBy("row_version").limit(limit)
    return page.select(
        "fdm4_store", F.col("product_style").alias("style_code"),
        F.nullif(F.col("garment_color_code"), F.lit("")).alias("color_code"), "option_row",
        F.col("position").cast("smallint").alias("position"), "row_version",
        F.when(is_row, F.col("active")).otherwise(F.lit(False)).alias("is_active"),
        F.when(is_row, name).alias("logo_name"),
        F.when(is_row, F.nullif(F.col("location"), F.lit(""))).alias("placement"),
        F.when(is_row, F.col("cost_override")).cast("decimal(12,2)").alias("price"),
        F.when(is_row, F.nullif(F.col("image_url"), F.lit(""))).alias("image_url"))


# Reports --------------------------------------------------------------------

def _option_rows(assignment: DataFrame) -> DataFrame:
    """Per option row: primary state and active companions."""
    return assignment.groupBy(*GROUP).agg(
        F.max(F.when(F.col("position") == 1, 1).otherwise(0)).alias("has_primary"),
        F.max(F.when((F.col("position") == 1) & F.col("active"), 1).otherwise(0)).alias("active_primary"),
        F.count(F.when((F.col("position") > 1) & F.col("active"), 1)).alias("active_companions"))


def assignment_integrity(assignment: DataFrame) -> DataFrame:
    """Per store and overall: counts, bad positions, orphans, latest change."""
    bad = (~F.col("position").between(1, 3)) | (~F.col("option_row").between(1, 999))
    per_row = assignment.groupBy("fdm4_store").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("active"), 1)).alias("active_rows"),
        F.count(F.when(bad, 1)).alias("bad_position"), F.max("updated_at").alias("latest_update"))
    groups = _option_rows(assignment).groupBy("fdm4_store").agg(
        F.sum(F.when(F.col("active_primary") == 0, F.col("active_companions")).otherwise(0)).alias("orphan_companions"),
        F.count(F.when((F.col("has_primary") == 1) & (F.col("active_primary") == 0), 1)).alias("inactive_primary_groups"))
    per_store = per_row.join(groups, "fdm4_store", "left")
    total = per_store.agg(*[F.sum(c).alias(c) for c in ("rows", "active_rows", "bad_position",
                                                         "orphan_companions", "inactive_primary_groups")],
                          F.max("latest_update").alias("latest_update")) \
        .select(F.lit(None).cast("string").alias("fdm4_store"), "*")
    cols = ["fdm4_store", "rows", "active_rows", "bad_position", "orphan_companions", "inactive_primary_groups",
            "latest_update"]
    fix = [F.col("fdm4_store")] + [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols[1:-1]] + \
          [F.col("latest_update")]
    return per_store.select(*fix).unionByName(total.select(*fix))


def assignment_vocab(assignment: DataFrame) -> DataFrame:
    """Placement spellings with usage, grouped case-insensitively."""
    act = assignment.where(F.col("active") & F.col("location").isNotNull() & (F.trim("location") != ""))
    per = act.groupBy("location").agg(
        F.count(F.lit(1)).alias("uses"),
        F.array_sort(F.collect_set(F.when(F.col("background").isNotNull() & (F.trim("background") != ""),
                                          F.col("background")))).alias("backgrounds"))
    per = per.withColumn("group_key", F.lower(F.trim("location")))
    groups = per.groupBy("group_key").agg(
        F.sum("uses").alias("group_uses"),
        F.min(F.struct((-F.col("uses")).alias("neg"), F.col("location").alias("loc"))).alias("c"))
    return per.join(groups, "group_key").select(
        "location", "uses", "group_key", F.col("group_uses").cast("bigint"), F.col("c.loc").alias("canonical"),
        "backgrounds")


# CSV export -----------------------------------------------------------------

CSV_COLUMNS = ["fdm4_store", "product_style", "garment_color_code", "option_row", "position", "design_id",
               "location", "image_url", "active", "name_override", "cost_override"]


def render_text(c: Column, dtype: str) -> Column:
    if dtype == "boolean":
        return F.when(c.isNull(), "").when(c, "true").otherwise("false")
    if dtype == "timestamp":
        return F.coalesce(F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"), F.lit(""))
    return F.coalesce(c.cast("string"), F.lit(""))


def csv_escape(c: Column) -> Column:
    """Guard a text cell against spreadsheet formula execution.

    A leading apostrophe gets one more (so the escape can be undone); a
    leading tab/CR/LF, or = + - @ as the first character after leading
    spaces/tabs/CR/LF, gets one apostrophe in front.
    """
    risky = c.rlike(r"^[\t\r\n]") | c.rlike(r"^[ \t\r\n]*[=+\-@]")
    return F.when(c.startswith("'"), F.concat(F.lit("'"), c)).when(risky, F.concat(F.lit("'"), c)).otherwise(c)


def csv_unescape(c: Column) -> Column:
    """Exact inverse of ``csv_escape`` for escaped cells."""
    return F.when(c.startswith("'"), F.substring(c, 2, 1 << 30)).otherwise(c)


def csv_export(assignment: DataFrame, columns: list[str] = CSV_COLUMNS) -> DataFrame:
    """The overlay as text that spreadsheets don't execute, in slot order. An edited file can
    be imported again if it has all ``columns`` of the table."""
    types = dict(assignment.dtypes)
    cols = [csv_escape(render_text(F.col(c), types[c])).alias(c) for c in columns]
    return assignment.select(*cols, *[F.col(c).alias(f"_o_{c}") for c in KEY]) \
        .orderBy(*[f"_o_{c}" for c in KEY]).select(*columns)


def write_csv_export(export: DataFrame, path: str) -> None:
    """Write the export so that a spreadsheet reads every cell back as it was."""
    (export.write.mode("errorifexists").option("header", True).option("quoteAll", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


# Set-based edits ---------------------------------------------------------------

def _touch(actor: str, as_of: dt.datetime, cond: Column, df: DataFrame, active_value: Column) -> DataFrame:
    return (df.withColumn("updated_by", F.when(cond, F.lit(actor)).otherwise(F.col("updated_by")))
            .withColumn("updated_at", F.when(cond, _ts(as_of)).otherwise(F.col("updated_at")))
            .withColumn("active", F.when(cond, active_value).otherwise(F.col("active"))))


def assignment_deactivate(assignment: DataFrame, commands: DataFrame, actor: str,
                          as_of: dt.datetime = DEFAULT_AS_OF, max_rows: int = MAX_COMMAND_ROWS):
    """Soft-deactivate or delete slots; position 1 takes its option row along.

    Returns (new_table, rejects, audit). A command whose scope exceeds
    ``max_rows`` is rejected whole.
    """
    cmds = commands.withColumn("cmd_id", F.monotonically_increasing_id()).cache()
    c = cmds.select(*[F.col(k).alias(f"c_{k}") for k in KEY], "hard", "cmd_id")
    group_match = [assignment[k] == c[f"c_{k}"] for k in GROUP]
    cond = group_match[0]
    for m in group_match[1:]:
        cond = cond & m
    cond = cond & ((c["c_position"] == 1) | (assignment["position"] == c["c_position"]))
    targets = assignment.select(*KEY, "active").join(c, cond).select(*KEY, "active", "hard", "cmd_id")
    sizes = targets.groupBy("cmd_id").agg(F.count(F.lit(1)).alias("scope"))
    rejected = sizes.where(F.col("scope") > max_rows)
    rejects = cmds.join(rejected, "cmd_id").select(*KEY, "hard", "scope",
                                                   F.lit(f"scope exceeds {max_rows} rows").alias("reason"))
    ok = targets.join(rejected.select("cmd_id"), "cmd_id", "left_anti")
    per_key = ok.groupBy(*KEY).agg(F.max(F.col("hard").cast("int")).alias("hard"))
    j = assignment.join(per_key, KEY, "left")
    kept = j.where(F.coalesce(F.col("hard"), F.lit(0)) == 0)
    soft = F.col("hard").isNotNull() & F.col("active")
    new = _touch(actor, as_of, soft, kept, F.lit(False)).drop("hard")
    audit = (j.where(F.col("hard").isNotNull() & ((F.col("hard") == 1) | F.col("active")))
             .select(*KEY, F.when(F.col("hard") == 1, "delete").otherwise("deactivate").alias("verb"),
                     F.lit(actor).alias("actor"), _ts(as_of).alias("at")))
    return new.select(*assignment.columns), rejects, audit


def color_deactivate(assignment: DataFrame, commands: DataFrame, actor: str,
                     as_of: dt.datetime = DEFAULT_AS_OF, max_rows: int = MAX_COMMAND_ROWS):
    """Deactivate (or delete) every slot of (store, style, colour).

    Returns (new_table_with_touched_flag, rejects)."""
    key3 = ["fdm4_store", "product_style", "garment_color_code"]
    cmds = commands.select(*key3, "hard").distinct()
    scope = assignment.groupBy(*key3).agg(F.count(F.lit(1)).alias("scope"))
    cs = cmds.join(scope, key3, "left")
    rejects = cs.where(F.col("scope") > max_rows).select(*key3, "hard", "scope",
                                                         F.lit(f"scope exceeds {max_rows} rows").alias("reason"))
    good = (cs.where(F.coalesce(F.col("scope"), F.lit(0)) <= max_rows)
                             .groupBy(*key3).agg(F.max(F.col("hard").cast("int")).alias("hard")))
    j = assignment.join(good, key3, "left")
    kept = j.where(F.coalesce(F.col("hard"), F.lit(0)) == 0)
    soft = F.col("hard").isNotNull() & F.col("active")
    new = _touch(actor, as_of, soft, kept.withColumn("touched", soft), F.lit(False))
    return new.select(*assignment.columns, "touched"), rejects


def style_set_active(assignment: DataFrame, commands: DataFrame, actor: str, as_of: dt.datetime = DEFAULT_AS_OF):
    """Switch a store style's slots on or off. Returns (new_table, per-command counts).

    Switching on activates primaries and only those companions whose option
    row has a primary (which is active afterwards); the rest count as skipped.
    """
    key2 = ["fdm4_store", "product_style"]
    cmds = commands.select(*key2, F.col("active").alias("cmd_active")).distinct()
    groups = _option_rows(assignment).select(*GROUP, "has_primary")

    def decide(j):
        off = ~F.col("cmd_active") & F.col("active")
        on_primary = F.col("cmd_active") & ~F.col("active") & (F.col("position") == 1)
        on_comp = F.col("cmd_active") & ~F.col("active") & (F.col("position") > 1)
        change = F.coalesce(off | on_primary | (on_comp & (F.col("has_primary") == 1)), F.lit(False))
        skipped = F.coalesce(on_comp & (F.coalesce(F.col("has_primary"), F.lit(0)) == 0), F.lit(False))
        return j.withColumn("_chg", change).withColumn("_skip", skipped)

    # Counts: every command judged on the current table.
    judged = decide(assignment.join(cmds, key2).join(groups, GROUP, "left"))
    counts = (judged.groupBy(*key2, F.col("cmd_active").alias("active"))
              .agg(F.count(F.when(F.col("_chg"), 1)).alias("changed"), F.count(F.when(F.col("_skip"), 1)).alias("skipped")))
    result = commands.select(*key2, "active").distinct().join(counts, key2 + ["active"], "left").select(
        *key2, "active", F.coalesce("changed", F.lit(0)).cast("bigint").alias("changed"),
        F.coalesce("skipped", F.lit(0)).cast("bigint").alias("skipped"))
    # New table: one command per style; switching off wins over switching on.
    resolved = cmds.groupBy(*key2).agg(F.min(F.col("cmd_active").cast("int")).cast("boolean").alias("cmd_active"))
    applied = decide(assignment.join(resolved, key2, "left").join(groups, GROUP, "left"))
    new = _touch(actor, as_of, F.col("_chg"), applied, ~F.col("active"))
    return new.select(*assignment.columns), result


def live_colors(desired: DataFrame) -> DataFrame:
    """Distinct (store, style, colour) offered as variations."""
    return (desired.where((F.col("kind") == "variation") & F.col("color_code").isNotNull())
            .select("fdm4_store", F.col("style_code").alias("product_style"),
                    F.col("color_code").alias("garment_color_code")).distinct())


def _write_targets(assignment: DataFrame, targets: DataFrame, overwrite: bool, actor: str, as_of: dt.datetime):
    """Decide each target slot: skipped (companion without an active primary
    after the edit), kept (exists, no overwrite) or written. ``targets`` has
    the full assignment columns plus ``src_id``."""
    existing = assignment.select(*KEY, F.lit(True).alias("_exists"))
    t = targets.join(existing, KEY, "left")
    t = t.withColumn("_write_base", ~(F.col("_exists").isNotNull() & F.lit(not overwrite)))
    # Several sources may aim at the same slot in one job: the first source
    # (by its own key) writes, the others count as skipped.
    tie = [F.col(c) for c in ("src_color", "from_style") if c in t.columns] + [F.col(c) for c in VALUE_COLUMNS]
    w = Window.partitionBy(*KEY).orderBy(*[c.asc_nulls_first() for c in tie])
    written_primary = (t.where((F.col("position") == 1) & F.col("_write_base")).withColumn("_n", F.row_number().over(w))
                       .where("_n = 1").select(*GROUP, F.col("active").alias("_wp_active")))
    current_primary = (assignment.where(F.col("position") == 1).select(*GROUP, F.col("active").alias("_cp_active")))
    t = t.join(written_primary, GROUP, "left").join(current_primary, GROUP, "left")
    primary_active = F.coalesce(F.col("_wp_active"), F.col("_cp_active"), F.lit(False))
    outcome = (F.when((F.col("position") > 1) & ~primary_active, "skipped")
               .when(~F.col("_write_base"), "kept").otherwise("written"))
    t = t.withColumn("outcome", outcome)
    t = (t.withColumn("_wr", F.when(F.col("outcome") == "written", F.row_number().over(w)))
         .withColumn("outcome", F.when(F.col("_wr") > 1, F.lit("skipped")).otherwise(F.col("outcome")))
         .drop("_wr"))
    writes = (t.where(F.col("outcome") == "written").select(*assignment.columns)
              .withColumn("updated_by", F.lit(actor)).withColumn("updated_at", _ts(as_of)))
    new = assignment.join(writes.select(*KEY), KEY, "left_anti").unionByName(writes)
    return new, t


def apply_to_colors(assignment: DataFrame, desired: DataFrame, sources: DataFrame, overwrite: bool, actor: str,
                    as_of: dt.datetime = DEFAULT_AS_OF):
    """Fan source slots out to every other live colour of their style.

    Returns (new_table, per-source counts of written, kept, skipped)."""
    src = assignment.join(sources.select(*KEY), KEY, "left_semi").withColumn(
        "src_color", F.col("garment_color_code"))
    colors = live_colors(desired).withColumnRenamed("garment_color_code", "to_color")
    fan = (src.join(colors, ["fdm4_store", "product_style"])
           .where(F.col("to_color") != F.col("src_color"))
           .withColumn("garment_color_code", F.col("to_color")).drop("to_color"))
    new, decided = _write_targets(assignment, fan, overwrite, actor, as_of)
    counts = decided.groupBy("fdm4_store", "product_style", F.col("src_color").alias("garment_color_code"),
                             "option_row", "position").agg(
        F.count(F.when(F.col("outcome") == "written", 1)).alias("written"),
        F.count(F.when(F.col("outcome") == "kept", 1)).alias("kept"),
        F.count(F.when(F.col("outcome") == "skipped", 1)).alias("skipped"))
    result = sources.select(*KEY).join(counts, KEY, "left").select(
        *KEY, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("written", "kept", "skipped")])
    return new.select(*assignment.columns), result


def copy_style(assignment: DataFrame, desired: DataFrame, commands: DataFrame, actor: str,
               as_of: dt.datetime = DEFAULT_AS_OF):
    """Copy a style's slots to another style of the same store, for colours
    live on the target. Returns (new_table, per-command counts, audit)."""
    cmds = commands.select("fdm4_store", "from_style", "to_style", "overwrite")
    src = assignment.join(cmds, (assignment["fdm4_store"] == cmds["fdm4_store"])
                          & (assignment["product_style"] == cmds["from_style"])).drop(cmds["fdm4_store"])
    live = live_colors(desired).select("fdm4_store", F.col("product_style").alias("to_style"),
                                       F.col("garment_color_code").alias("live_color"))
    src = src.join(live, (src["fdm4_store"] == live["fdm4_store"]) & (src["to_style"] == live["to_style"])
                   & (src["garment_color_code"] == live["live_color"]), "left") \
        .drop(live["fdm4_store"]).drop(live["to_style"])
    not_live = src.where(F.col("live_color").isNull())
    targets = src.where(F.col("live_color").isNotNull()).withColumn("product_style", F.col("to_style"))
    # Overwrite is a per-command flag: decide both groups with the same rules.
    decided_all = None
    new = assignment
    for flag in (True, False):
        part = targets.where(F.col("overwrite") == flag)
        new_part, decided = _write_targets(new, part, flag, actor, as_of)
        new = new_part
        decided_all = decided if decided_all is None else decided_all.unionByName(decided, allowMissingColumns=True)
    counts = decided_all.groupBy("fdm4_store", "from_style", "to_style").agg(
        F.count(F.when(F.col("outcome") == "written", 1)).alias("copied"),
        F.count(F.when(F.col("outcome") == "kept", 1)).alias("kept"),
        F.count(F.when(F.col("outcome") == "skipped", 1)).alias("skipped_a"))
    skipped_colors = not_live.groupBy("fdm4_store", "from_style", "to_style").agg(
        F.count(F.lit(1)).alias("skipped_b"))
    result = (commands.select("fdm4_store", "from_style", "to_style").distinct()
              .join(counts, ["fdm4_store", "from_style", "to_style"], "left")
              .join(skipped_colors, ["fdm4_store", "from_style", "to_style"], "left")
              .select("fdm4_store", "from_style", "to_style",
                      F.coalesce("copied", F.lit(0)).cast("bigint").alias("copied"),
                      F.coalesce("kept", F.lit(0)).cast("bigint").alias("kept"),
                      (F.coalesce("skipped_a", F.lit(0)) + F.coalesce("skipped_b", F.lit(0))).cast("bigint")
                      .alias("skipped")))
    audit = (decided_all.where(F.col("outcome") == "written")
             .select(*KEY, F.lit("copy").alias("verb"), F.lit(actor).alias("actor"), _ts(as_of).alias("at")))
    return new.select(*assignment.columns), result, audit


def assignment_diff(old: DataFrame, new: DataFrame, actor: str) -> DataFrame:
    """Per changed slot: verb and {column: {from, to}} of the changed columns."""
    cols = [c for c in old.columns if c not in KEY and c not in ("updated_at", "updated_by")]
    o = old.select(*KEY, *[F.col(c).cast("string").alias(f"o_{c}") for c in cols], F.lit(True).alias("_o"))
    n = new.select(*KEY, *[F.col(c).cast("string").alias(f"n_{c}") for c in cols], F.lit(True).alias("_n"))
    j = o.join(n, KEY, "full_outer")
    has_o, has_n = F.col("_o").isNotNull(), F.col("_n").isNotNull()
    entries = []
    for c in cols:
        frm, to = F.col(f"o_{c}"), F.col(f"n_{c}")
        changed = (F.when(has_o & has_n, ~frm.eqNullSafe(to))
                   .when(has_n, to.isNotNull()).otherwise(frm.isNotNull()))
        entries.append(F.when(changed, F.struct(F.lit(c).alias("k"), F.struct(frm.alias("from"), to.alias("to")).alias("v"))))
    arr = F.filter(F.array(*entries), lambda e: e.isNotNull())
    verb = F.when(has_o & has_n, "update").when(has_n, "insert").otherwise("delete")
    out = j.select(*KEY, verb.alias("verb"), F.lit(actor).alias("actor"), arr.alias("_e"))
    out = out.where((F.col("verb") != "update") | (F.size("_e") > 0))
    return out.select(*KEY, "verb", "actor", F.map_from_entries(
        F.transform("_e", lambda e: F.struct(e["k"], e["v"]))).alias("changes"))


def ownership_coverage(assignment: DataFrame, storefront: DataFrame) -> DataFrame:
    """Per storefront store: are all its logo styles covered by active warehouse styles?"""
    wh = (assignment.where(F.col("active"))
          .select("fdm4_store", F.upper(F.trim("product_style")).alias("style"))
          .where(F.col("style") != "").distinct())
    wh_counts = wh.groupBy("fdm4_store").agg(F.count(F.lit(1)).alias("warehouse_styles"))
    sf = storefront.select("fdm4_store", F.upper("style").alias("style")).distinct()
    missing = (sf.join(wh, ["fdm4_store", "style"], "left_anti").groupBy("fdm4_store")
               .agg(F.array_sort(F.collect_list("style")).alias("missing")))
    totals = sf.groupBy("fdm4_store").agg(F.count(F.lit(1)).alias("storefront_styles"))
    out = totals.join(wh_counts, "fdm4_store", "left").join(missing, "fdm4_store", "left")
    miss = F.coalesce("missing", F.array().cast("array<string>"))
    return out.select("fdm4_store", "storefront_styles",
                      F.coalesce("warehouse_styles", F.lit(0)).cast("bigint").alias("warehouse_styles"),
                      (F.col("storefront_styles") - F.size(miss)).cast("bigint").alias("covered"),
                      miss.alias("missing"), (F.size(miss) == 0).alias("safe"))


OWN_PREFIX = "https://cdn.example.test/"


def image_repoint(assignment: DataFrame, mapping: DataFrame, own_prefix: str = OWN_PREFIX):
    """Replace mirrored image URLs; returns (new_table, per-store counts)."""
    m = mapping.select(F.col("source_url").alias("_src"), F.col("mirrored_url").alias("_dst"))
    j = assignment.join(m, assignment["image_url"] == m["_src"], "left")
    changed = F.col("_dst").isNotNull() & ~F.col("image_url").eqNullSafe(F.col("_dst"))
    j = j.withColumn("_changed", changed).withColumn("image_url", F.coalesce("_dst", "image_url"))
    outside = F.lower("image_url").rlike(r"^https?://") & ~F.col("image_url").startswith(own_prefix)
    counts = j.groupBy("fdm4_store").agg(F.count(F.when(F.col("_changed"), 1)).alias("repointed"),
                                         F.count(F.when(outside, 1)).alias("remaining"))
    return j.select(*assignment.columns), counts
