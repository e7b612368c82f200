"""The text operators applied to the tables of a snapshot folder.

Each function takes ``(spark, folder)``, runs one operator with production
settings over its whole table and returns a compact digest of the result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwork.llm import decontamination, embedding_dedup, license_scan, lm_scoring, packing, personal_data, quality_rules, secret_scan, simhash, source_mixing, warc_bundles
from loomwork.session import scratch_path
from loomwork.tables import read_table


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    report = quality_rules.quality_report(read_table(spark, folder, "documents"))
    return report.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def _tokenizer() -> str:
    """The tokenizer file, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document lies in the packed training windows."""
    pieces = packing.packed_sequences(read_table(spark, folder, "documents"), _tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Unigram and attention-model scores of every document."""
    scored = lm_scoring.score_texts(read_table(spark, folder, "documents"), _tokenizer())
    return scored.withColumnRenamed("unigram_score", "base_score")


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate component of every vector."""
    found = embedding_dedup.linked_vectors(read_table(spark, folder, "embeddings"))
    return found.select("vec_id", "n_links", F.col("component").alias("component_id"),
                        F.coalesce(F.col("vec_id") == F.col("component"), F.lit(False)).alias("kept"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the bundles back and list their records."""
    bundles = scratch_path(spark, "warc")
    index = warc_bundles.write_bundles(warc_bundles.with_revisits(read_table(spark, folder, "pages")), bundles)
    records = warc_bundles.read_records(index, bundles)
    return records.select(F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def _digest(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets found in every document, with a digest of the general shapes."""
    found = secret_scan.find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["kind"].isin(*secret_scan.BASE))
    return found.select("doc_id", *[_count("secrets", k) for k in secret_scan.BASE],
                        F.sha2(_digest(base), 256).alias("base_sha256"), _digest(F.col("secrets")).alias("spans"))


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document, with a digest of the kinds that format decides."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*personal_data.BASE))
    return found.select("doc_id", *[_count("spans", k) for k in personal_data.BASE],
                        F.sha2(_digest(base), 256).alias("base_sha256"), _digest(F.col("spans")).alias("spans"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    found = license_scan.find_licences(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", F.col("n_places").alias("n_base"), "first_word", "last_word",
                        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         F.col("group").alias("component_id"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the training mix takes from every document."""
    taken = source_mixing.mix(read_table(spark, folder, "documents"))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is text of the benchmark, and of which items."""
    found = decontamination.find_benchmark_text(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def run_digest(found: DataFrame) -> DataFrame:
    """Of each text's periodic runs: how many, the one that repeats most often, and digests of all and of the text without them."""
    longer = lambda best, r: F.when(r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best)
    best = F.aggregate("runs", F.get("runs", F.lit(0)), longer)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (found.withColumn("best", best)
            .select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), "best.start", "best.length", "best.period",
                    F.expr("1000 * best.length div best.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
