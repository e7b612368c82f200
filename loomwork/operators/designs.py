"""The design library: which designs a store may use for a logo, and whether their art exists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomwork.functions.text import blank_to_null, is_blank, norm_key
from loomwork.operators.overlay import GROUP, KEY


def logo_ref(code: Column) -> Column:
    """Design reference of a logo code or art file: leading letters and digits
    of its last path part, in upper case ('art/D38346-B.png' → 'D38346')."""
    base = F.regexp_extract(F.coalesce(code, F.lit("")), r"(?s)([^/]*)$", 1)
    return F.upper(F.regexp_extract(base, r"^([A-Za-z0-9]*)", 1))


def store_customer(store: Column) -> Column:
    """Customer number of a store code ('S_000123' → '000123')."""
    return F.when(store.startswith("S_"), F.substring(store, 3, 1 << 20)).otherwise(store)


def art_files(designs: DataFrame) -> DataFrame:
    """One row per design and art file: ``design``, ``owner`` (null: anyone's), ``scheme`` and ``ref``.

    A design without art files has one row, with a null ``ref``.
    """
    return (designs.select(F.trim("design_id").alias("design"), blank_to_null("customer").alias("owner"), F.explode_outer("art_files").alias("art"))
            .select("design", "owner", F.when(F.col("art").isNotNull(), F.coalesce(norm_key("art.color_scheme_id"), F.lit(""))).alias("scheme"),
                    F.when(F.col("art").isNotNull(), logo_ref(F.col("art.file_name"))).alias("ref")))


def design_candidates(requests: DataFrame, art: DataFrame) -> DataFrame:
    """Designs that a store may use for a logo, from the first level that has any.

    The levels: the store's own designs in the exact colour scheme (1) or any
    scheme (2), then designs that nobody owns in the exact (3) or any scheme
    (4). Another customer's design is never a candidate. ``requests`` has
    ``fdm4_store``, ``design_ref`` and ``color_scheme_id``; ``art`` is
    ``art_files``. A request is ``resolved`` if one design is left.
    """
    keys = ["fdm4_store", "design_ref", "color_scheme_id"]
    requests = requests.select(*keys).distinct()
    mine = F.col("owner") == store_customer(F.col("fdm4_store"))
    exact = F.col("scheme") == F.coalesce(norm_key("color_scheme_id"), F.lit(""))
    level = F.when(F.col("ref").isNull(), None).when(mine & exact, 1).when(mine, 2).when(F.col("owner").isNull() & exact, 3).when(F.col("owner").isNull(), 4)
    named = art.where(F.col("ref") != "")
    found = (requests.join(named, F.col("design_ref") == F.col("ref"), "left").withColumn("level", level)
             .groupBy(*keys, "level").agg(F.array_sort(F.collect_set("design")).alias("designs"))
             .groupBy(*keys).agg(F.min_by(F.struct("level", "designs"), "level").alias("best")))
    candidates = F.coalesce("best.designs", F.array().cast("array<string>"))
    return found.select(*keys, F.col("best.level").alias("level"), candidates.alias("candidates"), (F.size(candidates) == 1).alias("resolved"))


def live_slots(desired: DataFrame) -> DataFrame:
    """Stores, styles and colours in the catalog; ``sold`` where there are variations."""
    return (desired.groupBy("fdm4_store", F.col("style_code").alias("product_style"), F.col("color_code").alias("garment_color_code"))
            .agg(F.max(F.col("kind") == "variation").alias("sold")))


def assignment_validate(slots: DataFrame, assignment: DataFrame, live: DataFrame, designs: DataFrame) -> DataFrame:
    """Check logo slots against the live catalog, the overlay and the design library.

    Adds ``known`` (the overlay has the slot) and ``reason``, the first that
    holds or null: ``no_store``, ``no_style`` and ``no_color_code`` (not sold,
    and not known either), ``no_design``, ``orphaned_companion`` (active, but
    its option row has no active primary) and, where no image is given,
    ``no_art`` (not the store's design, or no art in that colour scheme) and
    again ``no_design`` (the art belongs to another logo code). Each slot is
    checked alone. ``live`` is ``live_slots`` of the catalog.
    """
    sold = live.where("sold")
    flagged = (slots.join(live.select("fdm4_store").distinct().withColumn("has_store", F.lit(True)), "fdm4_store", "left")
               .join(sold.select(*GROUP[:2]).distinct().withColumn("has_style", F.lit(True)), GROUP[:2], "left")
               .join(sold.select(*GROUP[:3]).withColumn("has_color", F.lit(True)), GROUP[:3], "left")
               .join(assignment.select(*KEY).distinct().withColumn("has_slot", F.lit(True)), KEY, "left")
               .join(assignment.where("active and position = 1").select(*GROUP).distinct().withColumn("has_primary", F.lit(True)), GROUP, "left")
               .withColumn("wanted", F.struct("fdm4_store", F.trim("design_id").alias("design"), F.coalesce(norm_key("color_scheme_id"), F.lit("")).alias("scheme"),
                                              logo_ref(F.col("logo_code")).alias("ref"))))
    # What the library has is found once for each distinct request.
    art = art_files(designs).select("owner", F.col("design").alias("of"), F.col("scheme").alias("in_scheme"), F.col("ref").alias("file_ref"))
    usable = (F.col("owner").isNull() | (F.col("owner") == store_customer(F.col("wanted.fdm4_store")))) & (F.col("in_scheme") == F.col("wanted.scheme"))
    found = (flagged.select("wanted").distinct().join(art, F.col("wanted.design") == F.col("of")).groupBy(F.col("wanted").alias("request"))
             .agg(F.lit(True).alias("has_design"), F.max(usable).alias("has_art"),
                  F.max(usable & F.col("file_ref").startswith(F.col("wanted.ref"))).alias("has_code")))

    def no(flag: str) -> Column:
        return ~F.coalesce(F.col(flag), F.lit(False))

    unknown, no_image = no("has_slot"), is_blank("image_url")
    reason = (F.when(no("has_store"), "no_store").when(unknown & no("has_style"), "no_style").when(unknown & no("has_color"), "no_color_code")
              .when(no("has_design"), "no_design").when(F.col("active") & (F.col("position") > 1) & no("has_primary"), "orphaned_companion")
              .when(no_image & no("has_art"), "no_art").when(no_image & no("has_code"), "no_design"))
    return (flagged.join(found, F.col("wanted").eqNullSafe(F.col("request")), "left")
            .select(*[flagged[c] for c in slots.columns], (~unknown).alias("known"), reason.alias("reason")))


def usual_logos(assignment: DataFrame) -> DataFrame:
    """The logo that most active primaries of each store wear, ties by smallest code and colour scheme."""
    counts = (assignment.where("active and position = 1").groupBy("fdm4_store", "logo_code", F.col("color_scheme_id").alias("color_scheme"))
              .agg(F.count("*").alias("uses")))
    first = F.min_by(F.struct("logo_code", "color_scheme"), F.struct(-F.col("uses"), "logo_code", "color_scheme"))
    return counts.groupBy("fdm4_store").agg(first.alias("logo")).select("fdm4_store", "logo.*")


def color_classes(colors: DataFrame, classes: DataFrame) -> DataFrame:
    """``colors`` with ``color_class``: light, dark, both, or null if nobody classified the colour.

    A class with the colour's name counts before one with its code; of several,
    a manual one counts, then the one with the smallest code.
    """
    def best(name: str, key: Column) -> DataFrame:
        order = F.struct(F.col("source") != "manual", F.col("color_code"))
        return classes.groupBy(key.alias(f"{name}_key")).agg(F.min_by("light_dark", order).alias(name))

    name = lambda c: F.lower(F.trim(c))
    return (colors.join(best("by_name", name("color_name")), name("color") == F.col("by_name_key"), "left")
            .join(best("by_code", F.col("color_code")), F.col("color_code") == F.col("by_code_key"), "left")
            .select(*[colors[c] for c in colors.columns], F.coalesce("by_name", "by_code").alias("color_class")))


def bulk_preview(desired: DataFrame, assignment: DataFrame, classes: DataFrame, designs: DataFrame, logos: DataFrame | None = None,
                 light_dark: str = "dark", option_row: int = 1) -> DataFrame:
    """What putting each store's logo on its light or dark garments would change.

    One row per live store, style and colour in stores with a logo: the colour's
    class, whether it is targeted, the logo code that the slot wears now and
    would get, and the design for it, if just one fits. ``logos`` has
    ``fdm4_store``, ``logo_code`` and ``color_scheme``; by default each store's
    usual logo.
    """
    logos = logos if logos is not None else usual_logos(assignment)
    wanted = logos.select("fdm4_store", logo_ref(F.col("logo_code")).alias("design_ref"), F.col("color_scheme").alias("color_scheme_id"))
    fitting = design_candidates(wanted, art_files(designs)).where("resolved").select(
        "fdm4_store", "design_ref", F.col("color_scheme_id").alias("color_scheme"), F.col("candidates")[0].alias("design_id"))
    logos = (logos.withColumn("design_ref", logo_ref(F.col("logo_code"))).join(fitting, ["fdm4_store", "design_ref", "color_scheme"], "left")
             .select("fdm4_store", F.upper("logo_code").alias("new_logo_code"), "design_id"))
    sold = (desired.where((F.col("kind") == "variation") & ~is_blank("color_code")).join(logos.select("fdm4_store"), "fdm4_store", "left_semi")
            .groupBy("fdm4_store", "style_code", "color_code").agg(F.min("color").alias("color")))
    worn = (assignment.where(F.col("active") & (F.col("position") == 1) & (F.col("option_row") == option_row))
            .select("fdm4_store", F.col("product_style").alias("style_code"), F.col("garment_color_code").alias("color_code"), F.col("logo_code").alias("was_logo_code")))
    targeted = F.coalesce(F.col("color_class").isin(light_dark, "both"), F.lit(False))
    return (color_classes(sold, classes).join(worn, ["fdm4_store", "style_code", "color_code"], "left").join(logos, "fdm4_store")
            .select("fdm4_store", "style_code", "color_code", "color_class", targeted.alias("targeted"), "was_logo_code", "new_logo_code", "design_id"))


def design_directory(designs: DataFrame, assignment: DataFrame) -> DataFrame:
    """Each design and colour scheme: its owner, where it is worn, its logo references and a picture.

    A design's blank scheme is listed only if it has no other. ``uses`` and
    ``stores`` count active slots. The picture is the image of the slot that was
    updated last, else the design's first PREVIEW or THUMB file. Design ids
    compare trimmed, schemes and file types also in upper case.
    """
    scheme = lambda c: F.coalesce(norm_key(c), F.lit(""))
    kind = norm_key("art.resource_type")
    picture = F.when(kind.isin("PREVIEW", "THUMB") & ~is_blank("art.file_name"), F.struct(kind.alias("kind"), F.col("art.file_name").alias("file")))
    listed = (designs.select("design_id", F.trim("design_id").alias("key"), blank_to_null("customer").alias("customer"), F.explode_outer("art_files").alias("art"))
              .groupBy("design_id", "key", "customer", scheme("art.color_scheme_id").alias("color_scheme"))
              .agg(F.array_sort(F.collect_set(F.nullif(logo_ref(F.col("art.file_name")), F.lit("")))).alias("logo_refs"), F.min(picture)["file"].alias("file"))
              .withColumn("last", F.max("color_scheme").over(Window.partitionBy("design_id")))
              .where("color_scheme <> '' or last = ''"))
    latest = F.min_by("image_url", F.struct(-F.unix_micros("updated_at"), F.col("image_url"))).alias("image")
    url = F.when(~is_blank("image_url"), F.col("image_url"))
    slots = assignment.select(F.trim("design_id").alias("key"), scheme("color_scheme_id").alias("color_scheme"), "fdm4_store", "active", "updated_at", url.alias("image_url"))
    keys = ["key", "color_scheme"]
    images = slots.where("image_url is not null").groupBy(*keys).agg(latest)
    worn = slots.where("active").groupBy(*keys).agg(F.count("*").alias("uses"), F.count_distinct("fdm4_store").alias("stores"))
    return (listed.join(worn, keys, "left").join(images, keys, "left")
            .select("design_id", "color_scheme", "customer", F.coalesce("uses", F.lit(0)).alias("uses"), F.coalesce("stores", F.lit(0)).alias("stores"),
                    "logo_refs", F.coalesce("image", "file").alias("preview")))
