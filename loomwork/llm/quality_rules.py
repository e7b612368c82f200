"""Quality rules whose limits come from the corpus itself.

Each document gets a few ratios (symbols, marks, word length, repeated lines
and passages). One mergeable quantile sketch per language, source and ratio
gives the quartiles that are usual there; a document goes when a ratio lies
far outside them. No limit is fixed in advance, so a source of tables or of
verse is judged by its own habits, and a clean source loses nothing.

Everything runs as DataFrame expressions inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomwork.llm.common import bind, staged, words

WINDOW = 8
COUNTS = ("n_words", "word_chars", "n_symbols", "n_marks", "n_dup_lines", "n_lines", "n_repeat_words")
#: Ratio -> the least spread that counts as usual. A ratio that never varies
#: in a source (no symbols at all) must not make its first exception an outlier.
RATIOS = {"symbol_ratio": 0.02, "mark_ratio": 0.03, "word_length": 0.5, "dup_line_ratio": 0.1, "repeat_ratio": 0.1}
#: How many spreads beyond the quartiles a ratio may lie.
REACH = 4.0
#: Documents that a source needs to count as much as its language does as a whole.
EVEN_ROWS = 50
SKETCH_SIZE = 400


def _repeated_words(hashes: Column) -> Column:
    """Words inside 8-word windows that occur more than once in the text.

    ``hashes`` holds one hash per word. Only texts with a repeated window pay
    for sorting the windows; the positions of repeated ones are then added up
    without counting a word twice.
    """
    starts = F.slice(hashes, 1, F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0)))
    windows = F.transform(starts, lambda x, i: F.xxhash64(x, *[F.get(hashes, i + k) for k in range(1, WINDOW)]))

    def positions(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = bind(ordered, lambda s: F.filter(
            s, lambda e, k: (F.get(s, k - 1)["h"] == e["h"]) | (F.get(s, k + 1)["h"] == e["h"])))
        return F.sort_array(F.transform(repeated, lambda e: e["i"]))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(p - F.get(at, k - 1), F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0).cast("bigint"), lambda total, step: total + step)

    return bind(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("bigint"))
                .otherwise(bind(positions(w), covered)))


def with_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the columns of ``COUNTS`` in a struct ``counts``; a null text has none of anything."""
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.withColumn("counts", bind(words(body), lambda w: F.struct(
        F.size(w).cast("bigint").alias("n_words"),
        F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
        F.regexp_count(body, F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        F.regexp_count(body, F.lit(r"[^\p{L}\p{N}\s]")).cast("bigint").alias("n_marks"),
        bind(lines, lambda x: F.struct((F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
                                       F.size(x).cast("bigint").alias("n_lines"))).alias("lines"),
        bind(F.transform(w, lambda x: F.xxhash64(x)), _repeated_words).alias("n_repeat_words"))))
    flat = [F.col(f"counts.lines.{c}" if c in ("n_dup_lines", "n_lines") else f"counts.{c}").alias(c) for c in COUNTS]
    return counted.withColumn("counts", F.struct(*flat))


def _ratios(c: Column) -> dict[str, Column]:
    def share(part: Column, whole: Column) -> Column:
        return F.coalesce(F.try_divide(part.cast("double"), whole.cast("double")), F.lit(0.0))

    return {"symbol_ratio": share(c["n_symbols"], c["word_chars"]), "mark_ratio": share(c["n_marks"], c["word_chars"]),
            "word_length": share(c["word_chars"], c["n_words"]), "dup_line_ratio": share(c["n_dup_lines"], c["n_lines"]),
            "repeat_ratio": share(c["n_repeat_words"], c["n_words"])}


def base_failed(c: Column) -> Column:
    """Under 20 words, or over 30 % of the words inside repeated passages."""
    return (c["n_words"] < 20) | (100 * c["n_repeat_words"] > 30 * c["n_words"])


def usual_ranges(counted: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """The range of each ratio that is usual in a language and source.

    Sketches are built where the rows are and merged, so one row per group is
    all that moves. Documents that fail the base rules don't shape the ranges.
    """
    ratios = _ratios(F.col("counts"))
    per_source = (counted.where(~base_failed(F.col("counts")))
                  .groupBy(F.col(f"`{lang}`").alias("lang"), F.col(f"`{source}`").alias("source"))
                  .agg(F.count("*").alias("n"), *[F.kll_sketch_agg_double(x, F.lit(SKETCH_SIZE)).alias(k) for k, x in ratios.items()]))
    own = F.col("n") / (F.col("n") + EVEN_ROWS)  # a small source leans on its language, without a step
    whole = (per_source.groupBy(F.col("lang").alias("of"))
             .agg(*[F.kll_merge_agg_double(k, F.lit(SKETCH_SIZE)).alias(f"all_{k}") for k in ratios]))
    both = per_source.join(whole, F.col("lang").eqNullSafe(F.col("of")))

    def limits(k: str) -> Column:
        of_source, of_language = (F.kll_sketch_get_quantile_double(F.col(c), F.array(F.lit(0.25), F.lit(0.75))) for c in (k, f"all_{k}"))
        return bind(F.zip_with(of_source, of_language, lambda x, y: own * x + (1 - own) * y), lambda x: bind(F.greatest(x[1] - x[0], F.lit(RATIOS[k])), lambda spread: F.struct(
            (x[0] - REACH * spread).alias("low"), (x[1] + REACH * spread).alias("high"))))

    ranges = both.select(F.col("lang").alias("r_lang"), F.col("source").alias("r_source"),
                         F.struct(*[limits(k).alias(k) for k in RATIOS]).alias("usual"))
    return staged(ranges, "usual_ranges")  # then Spark knows their size, and joins few of them without moving the texts


def judged(counted: DataFrame, ranges: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """``counted`` with booleans ``base_failed`` and ``kept``.

    Only groups all of whose documents fail the base rules have no range.
    """
    c = F.col("counts")
    inside = F.lit(True)
    for k, x in _ratios(c).items():
        inside &= F.coalesce(x.between(F.col(f"usual.{k}.low"), F.col(f"usual.{k}.high")), F.lit(True))
    return (counted.join(ranges, F.col(f"`{lang}`").eqNullSafe(F.col("r_lang")) & F.col(f"`{source}`").eqNullSafe(F.col("r_source")), "left")
            .withColumn("base_failed", base_failed(c)).withColumn("kept", ~F.col("base_failed") & inside)
            .drop("r_lang", "r_source", "usual"))


def quality_report(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                   source: str = "source") -> DataFrame:
    """Counts and verdict for every document.

    Returns ``key``, the counts, ``base_failed`` and ``kept``, one row per
    input row. Null texts count as empty and fail; null languages and sources
    form groups of their own; an empty table gives an empty result. Columns
    beside the four named are ignored.
    """
    plain = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang"), F.col(source).alias("source"))
    counted = staged(with_counts(plain).drop("text"), "counts")
    return (judged(counted, usual_ranges(counted))
            .select(F.col("key").alias(key), "counts.*", "base_failed", "kept"))


def keep_good(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns unchanged.

    Null and short texts go; an empty table gives an empty result.
    """
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                        F.col(f"`{text}`").alias("text"), F.col(f"`{lang}`").alias("lang"), F.col(f"`{source}`").alias("source"))
    # Counting again for the verdict takes less than keeping a copy of every text.
    ranges = usual_ranges(staged(with_counts(whole.drop("doc")).drop("text"), "counts"))
    return judged(with_counts(whole), ranges).where("kept").select("doc.*")
