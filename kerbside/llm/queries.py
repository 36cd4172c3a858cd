"""The corpus jobs over a folder of Parquet tables, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm import (
    byte_tokens, filter_audit, language, licences, mixing, nearest, packing, quality, shingle_join, spelling, toxicity, urls,
)
from kerbside.sources.tables import read_table


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and verdicts of the base and training policies for every document."""
    ledger = quality.rule_ledger(read_table(spark, folder, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality.passes(quality.BASE)).alias("base_failed"),
        quality.passes(quality.TRAINING).alias("kept"),
        "failed",
    )


def packed_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenised document lies in training windows of 4096 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), packing.tokenizer_file())


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicate documents that each document belongs to."""
    return shingle_join.near_duplicate_groups(read_table(spark, folder, "documents"))


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and copied licence notices in every document."""
    return licences.licence_report(read_table(spark, folder, "documents"))


def byte_token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level token ids and of the bytes they decode to."""
    ranks = byte_tokens.rank_file()
    coded = byte_tokens.encode_texts(read_table(spark, folder, "documents").select("doc_id", "text"), ranks)
    kept = coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), "ids")
    return byte_tokens.decode_ids(kept, ranks).withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probabilities of the toxicity categories and the verdict for every document."""
    docs = read_table(spark, folder, "documents")
    return toxicity.toxicity(docs, toxicity.fit_chain(docs, read_table(spark, folder, "labels")))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those that aren't held out."""
    docs = read_table(spark, folder, "documents")
    model = language.fit_languages(docs.where(~language.is_held_out()))
    found = language.languages(docs, model)
    return found.select("doc_id", language.is_held_out().alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector, among all others."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest.nearest(vectors, vectors.where("vec_id % 100 = 0"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, and by which rule."""
    return urls.judge_urls(read_table(spark, folder, "pages"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix that gives every source its share."""
    plan = mixing.mixing_plan(read_table(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five filters removes from the documents, in every order of the filters."""
    return filter_audit.filter_audit(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The frequent words of all documents, grouped by spelling."""
    return spelling.spelling_variants(read_table(spark, folder, "documents"))
