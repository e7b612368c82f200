"""Content (PIM) events: latest state per blog and parent sku, re-send
detection, projection onto catalog parents, media backlog and change plans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomwork.functions.text import blank_to_null, is_json, norm_key, strip

IMAGES = "array<struct<src:string>>"
VARIATIONS = "array<struct<sku:string,color:string,image:struct<src:string>>>"
CONTENT_COLUMNS = ["blog_id", "sku", "fdm4_store", "name", "description", "short_description", "images",
                   "payload_md5", "updated_at", "events"]


def _field(doc: Column, path: str) -> Column:
    return F.coalesce(F.try_variant_get(doc, path, "string"), F.lit(""))


def _non_blank(arr: Column) -> Column:
    return F.filter(arr, lambda s: s.isNotNull() & (F.trim(s) != ""))


def valid_events(events: DataFrame) -> DataFrame:
    """Events whose payload parses, keyed by (blog_id, normalised parent sku)."""
    return (events.withColumn("sku", norm_key("sku_parent"))
            .where(is_json("payload") & F.col("sku").isNotNull() & (F.col("sku") != "")))


def quarantined_events(events: DataFrame) -> DataFrame:
    """Events whose payload is not valid JSON, with their id, for review."""
    return events.where(~is_json("payload")).select("id", "blog_id", "sku_parent", "received_at")


def latest_from_valid(valid: DataFrame) -> DataFrame:
    """Winner per (blog, sku) by (received_at, id); payload parsed once per key.

    ``max_by`` keeps only the current winner per key in the map-side
    aggregation buffer, so a key pushed thousands of times costs no more
    memory than one pushed once.
    """
    win = F.max_by(F.struct("payload", "payload_md5", "fdm4_store", "received_at"),
                   F.struct("received_at", "id"))
    agg = valid.groupBy("blog_id", "sku").agg(win.alias("w"), F.count(F.lit(1)).alias("events"))
    doc = F.parse_json(F.col("w.payload"))
    images = F.transform(F.coalesce(F.try_variant_get(doc, "$.parent.images", IMAGES), F.array().cast(IMAGES)),
                         lambda x: x["src"])
    return agg.select(
        "blog_id", "sku", blank_to_null(F.col("w.fdm4_store")).alias("fdm4_store"),
        _field(doc, "$.parent.name").alias("name"),
        _field(doc, "$.parent.description").alias("description"),
        _field(doc, "$.parent.short_description").alias("short_description"),
        _non_blank(images).alias("images"),
        F.col("w.payload_md5").alias("payload_md5"), F.col("w.received_at").alias("updated_at"),
        F.col("events").cast("bigint").alias("events"),
        F.col("w.payload").alias("payload"))


def content_state_latest(events: DataFrame) -> DataFrame:
    return latest_from_valid(valid_events(events)).select(*CONTENT_COLUMNS)


def content_event_dedupe(events: DataFrame, window_seconds: int = 600) -> DataFrame:
    """Flag re-sent events: same (blog, sku, payload md5) within the window
    after the previous one. Partitioned by that key, so groups stay small."""
    key = [F.col("blog_id"), norm_key("sku_parent"), F.col("payload_md5")]
    w = Window.partitionBy(*key).orderBy("received_at", "id")
    prev = F.lag("received_at").over(w)
    repeat = F.coalesce(prev >= F.col("received_at") - F.expr(f"INTERVAL {int(window_seconds)} SECONDS"), F.lit(False))
    return events.select("id", repeat.alias("repeat"), F.first("id").over(w).alias("first_id"))


def store_content(latest: DataFrame) -> DataFrame:
    """Content per (store, sku): the lowest blog wins."""
    per = latest.where(F.col("fdm4_store").isNotNull())
    return (per.groupBy("fdm4_store", "sku")
            .agg(F.min_by(F.struct("blog_id", "name", "description", "short_description", "images", "payload_md5"),
                          F.col("blog_id")).alias("c"))
            .select("fdm4_store", "sku", "c.*"))


def content_projection(desired: DataFrame, events: DataFrame) -> DataFrame:
    """Parent catalog rows with the content that applies to them (or nulls)."""
    content = store_content(content_state_latest(events)).withColumnRenamed("fdm4_store", "c_store") \
        .withColumnRenamed("sku", "c_sku")
    parents = desired.where(F.col("kind") == "parent").select("fdm4_store", "catalog_id", "sku")
    j = parents.join(content, (parents["fdm4_store"] == content["c_store"])
                     & (norm_key(parents["sku"]) == content["c_sku"]), "left")
    return j.select("fdm4_store", "catalog_id", "sku", "blog_id",
                    F.nullif(F.col("name"), F.lit("")).alias("content_name"),
                    F.nullif(F.col("description"), F.lit("")).alias("content_description"),
                    F.nullif(F.col("short_description"), F.lit("")).alias("content_short_description"),
                    "images", "payload_md5")


def with_parent_content(desired: DataFrame, events: DataFrame) -> DataFrame:
    """Desired rows where parents carry ``content_md5`` (null when none);
    the refresh folds it into the parent's structural hash."""
    proj = content_projection(desired, events).select("fdm4_store", "catalog_id", "sku",
                                                       F.col("payload_md5").alias("content_md5"))
    return desired.join(proj, ["fdm4_store", "catalog_id", "sku"], "left")


def _filename(url: Column) -> Column:
    base = F.regexp_extract(F.regexp_replace(url, r"(?s)[?#].*$", ""), r"(?s)([^/]*)$", 1)
    clean = F.substring(F.regexp_replace(base, r"[^A-Za-z0-9._-]", "_"), 1, 120)
    return F.when(clean == "", F.lit("image")).otherwise(clean)


def media_backlog(events: DataFrame, published: DataFrame | None = None) -> DataFrame:
    """Image URLs still to publish, with owner sku and object key."""
    latest = latest_from_valid(valid_events(events))
    doc = F.parse_json(F.col("payload"))
    parent_imgs = F.transform(F.coalesce(F.try_variant_get(doc, "$.parent.images", IMAGES), F.array().cast(IMAGES)),
                              lambda x: x["src"])
    var_imgs = F.transform(F.coalesce(F.try_variant_get(doc, "$.variations", VARIATIONS),
                                      F.array().cast(VARIATIONS)), lambda x: x["image"]["src"])
    urls = (latest.select("sku", F.explode(F.concat(parent_imgs, var_imgs)).alias("url"))
            .where(F.col("url").isNotNull() & (F.trim("url") != "")))
    if published is not None:
        urls = urls.join(published.select(F.col("url").alias("p_url")), F.col("url") == F.col("p_url"), "left_anti")
    owners = (urls.where(F.col("url").startswith("http"))
              .groupBy("url").agg(F.min("sku").alias("sku")))
    keyed = owners.select("url", "sku", _filename(F.col("url")).alias("filename"))
    keyed = keyed.withColumn("object_key", F.concat(F.lit("products/"), F.col("sku"), F.lit("/"), F.col("filename")))
    dup = keyed.groupBy("object_key").agg(F.count(F.lit(1)).alias("n"))
    return keyed.join(dup, "object_key").select("url", "sku", "filename", "object_key",
                                                (F.col("n") > 1).alias("key_collision"))


def content_changes(events: DataFrame, item: DataFrame) -> DataFrame:
    """What the content system must change to agree with the item master.

    Both sides are reduced to one row per barcode and compared in one outer
    join. Returns ``change``, ``lane``, ``style_code``, ``sku`` (null for a
    product), ``held_color`` and ``wanted_color``. Filling a blank colour is
    safe (lane ``auto``), replacing one needs a look (``review``), and adding
    or removing needs a decision (``decide``). Styles the content system lacks
    altogether are one ``add_product`` each; their variants come with them.
    Inactive items are neither added nor removed.
    """
    latest = latest_from_valid(valid_events(events))
    variations = F.try_variant_get(F.parse_json("payload"), "$.variations", VARIATIONS)
    held = (latest.select(F.col("sku").alias("held_style"), F.explode(variations).alias("v"))
            .select("held_style", norm_key("v.sku").alias("sku"), blank_to_null("v.color").alias("held_color"))
            .where("sku <> ''").groupBy("sku").agg(F.min("held_style").alias("held_style"), F.min("held_color").alias("held_color")))
    wanted = (item.select(norm_key("upc_code").alias("sku"), norm_key("style_code").alias("style_code"), blank_to_null("color_code").alias("wanted_color"),
                          F.coalesce(strip("active") == "True", F.lit(False)).alias("active"))
              .where("sku <> ''").groupBy("sku").agg(F.min("style_code").alias("style_code"), F.min("wanted_color").alias("wanted_color"), F.max("active").alias("active")))
    products = latest.select(F.col("sku").alias("style_code"), F.lit(True).alias("known")).distinct()
    both = held.join(wanted, "sku", "full_outer").withColumn("style_code", F.coalesce("style_code", "held_style")).join(products, "style_code", "left")
    change = (F.when(F.col("active").isNull(), "remove_variant")
              .when(F.col("held_style").isNull() & ~F.col("active"), None)
              .when(F.col("held_style").isNull() & F.col("known").isNull(), "add_product")
              .when(F.col("held_style").isNull(), "add_variant")
              .when(F.col("wanted_color").isNull(), None)
              .when(F.col("held_color").isNull(), "fill_color")
              .when(F.ltrim("held_color", F.lit("0")) != F.ltrim("wanted_color", F.lit("0")), "fix_color"))
    lane = F.when(F.col("change") == "fill_color", "auto").when(F.col("change") == "fix_color", "review").otherwise("decide")
    planned = both.withColumn("change", change).where("change is not null").withColumn("lane", lane)
    whole = F.col("change") == "add_product"
    return planned.select("change", "lane", "style_code", *[F.when(~whole, F.col(c)).alias(c) for c in ("sku", "held_color", "wanted_color")]).distinct()
