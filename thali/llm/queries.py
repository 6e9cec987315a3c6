"""Runnable jobs over the text tables of a folder: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thali.llm.decontamination import benchmark_passages
from thali.llm.license_notices import scan_licenses
from thali.llm.mixing import mix_sources
from thali.llm.near_duplicates import near_duplicates
from thali.llm.quality_rules import judge_documents
from thali.llm.personal_data import KINDS, find_personal_data
from thali.llm.repeated_passages import remove_repeated
from thali.llm.resampling import resample
from thali.llm.rows import text_bytes, whole_text
from thali.llm.sharding import numbered, shard_documents
from thali.llm.token_counts import count_tokens
from thali.llm.toxicity import Model, fit, score_documents

TOXIC = 0.7


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document: 3-word shingles, similarity 0.85 or more."""
    found = near_duplicates(read(spark, data_dir), shingle_words=3, similarity=0.85)
    return found.select("doc_id", "n_shingles", "component_id",
                        F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in eight shards of nearly equal bytes, tokens and rows."""
    documents = read(spark, data_dir).select(
        "doc_id", "text", text_bytes().alias("size"), F.crc32(whole_text().cast("binary")).alias("text_crc32"))
    placed = shard_documents(documents).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard").checkpoint()
    return numbered(placed, ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from every document when sources are mixed by weights 5, 2, 1, at most three times each."""
    return mix_sources(read(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies", "rate")


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the line-first quality rules for every document."""
    return judge_documents(read(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "share_left")


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact tokens of every document, and whether it exceeds a context of 512."""
    return count_tokens(read(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))


def held_out():
    """Documents whose labels are never learnt from, so that scores can be measured on them."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_model(spark: SparkSession, data_dir: str) -> Model:
    return fit(read(spark, data_dir), read(spark, data_dir, "labels").where(~held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is toxic, with its toxic passages."""
    scored = score_documents(read(spark, data_dir), toxicity_model(spark, data_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= TOXIC).cast("int").alias("predicted"), "n_passages", "passages")


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance weight of every document towards good texts, and whether the draw keeps it."""
    return resample(read(spark, data_dir), read(spark, data_dir, "labels"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that documents hold, with place and similarity."""
    return benchmark_passages(read(spark, data_dir), read(spark, data_dir, "benchmark"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses when passages of 200 bytes that repeat in the corpus are removed."""
    return remove_repeated(read(spark, data_dir))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document by kind, and the terms near it that reveal it."""
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(F.array(*map(F.lit, KINDS)), s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
    plain = F.transform("terms", lambda t: F.struct(t["start"].alias("start"), t["kind"].alias("kind"), t["end"].alias("end")))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return find_personal_data(read(spark, data_dir)).select(
        "doc_id", *map(count, ["email", "ip", "card", "phone"]), F.sha2(written(F.col("spans")), 256).alias("base_sha256"),
        written(F.sort_array(F.concat("spans", plain))).alias("spans"), F.size("terms").alias("n_terms"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of every document: how many, where, and the labels they carry."""
    places = F.flatten("phrases.places")
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return scan_licenses(read(spark, data_dir)).select(
        "doc_id", "n_words", F.size(places).cast("long").alias("n_base"), F.array_min(places).cast("long").alias("first_word"),
        F.array_max(places).cast("long").alias("last_word"), joined(F.col("phrases.label")).alias("base_labels"),
        joined(F.concat("phrases.label", "notices.label")).alias("labels"), F.col("license_score").alias("score"))
