"""Mixing documents of several sources so that each source gets its share of the words.

The words of each source are counted and its share of all words is derived from its
weight. Share over size is how often, on average, a document of the source is taken:
always the whole part of that rate, and once more with a chance equal to the rest,
decided by a hash of its id. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm.groups import numbered, written

#: Weights of the sources in code-point order, repeated as often as needed.
WEIGHTS = (5, 2, 1)

#: No source is asked for more than this many times its own words.
MOST_REPEATS = 3

_WORD = r"[^\x20\x09-\x0D]+"


def document_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source and size, the number of words, of each row; a null text has none."""
    words = F.regexp_count(F.col("text").cast("string"), F.lit(_WORD))
    return docs.select("doc_id", "source", F.coalesce(words, F.lit(0)).cast("long").alias("size"))


def _words_per_weight(sources: DataFrame, most: int) -> float:
    """The words that a unit of weight stands for, once full sources have passed their excess on.

    A source is full at ``most`` times its size. What it can't take raises the level of the
    others, which may fill more of them, so this is repeated until no further source fills.
    Each pass gathers one row.
    """
    level, full_before = 0.0, -1
    while True:
        full = F.col("source_size") * most <= F.col("weight") * level
        row = sources.agg(
            F.sum("source_size").alias("words"),
            F.sum(F.when(full, F.col("source_size") * most).otherwise(0)).alias("placed"),
            F.sum(F.when(full, 0).otherwise(F.col("weight"))).alias("weight"),
            F.count_if(full).alias("full"),
        ).first()
        if row.full == full_before or not row.weight:
            return level
        level, full_before = (row.words - row.placed) / row.weight, row.full


def source_rates(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """source, source_size, target (words to take) and rate (target over size) of each source.

    ``sizes`` has the columns of ``document_sizes``. Sources are weighted in code-point
    order, those without a name last. All targets together are all words there are.
    A source without words has a target and a rate of 0.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    placed = numbered(totals, F.asc_nulls_last("source"))
    weight = F.get(F.array(*map(F.lit, weights)), (F.col("place") % len(weights)).cast("int"))
    sources = written(placed.select("source", "source_size", weight.alias("weight")), "sources")
    level = _words_per_weight(sources, most)
    target = F.least(F.col("source_size") * most, F.col("weight") * F.lit(level)).cast("double")
    rate = F.when(F.col("source_size") > 0, target / F.col("source_size")).otherwise(0.0)
    return sources.select("source", "source_size", target.alias("target"), rate.alias("rate"))


def copies(rate: Column, doc_id: Column, seed: int = 0) -> Column:
    """How often a document is taken at this rate: the same on every run with the same seed."""
    chance = F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 11) * F.lit(2.0**-53)
    return (F.floor(rate) + F.when(chance < rate - F.floor(rate), 1).otherwise(0)).cast("int")


def _with_rates(rows: DataFrame, rates: DataFrame) -> DataFrame:
    """Rows and the rate of their source. Spark broadcasts the sources if their files are small."""
    return rows.join(rates.withColumnRenamed("source", "of_source"), F.col("source").eqNullSafe(F.col("of_source")), "left")


def mixing_plan(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS, seed: int = 0) -> DataFrame:
    """What the mix takes of each document, without its text.

    Takes ``doc_id``, ``source`` and ``text``; other columns are ignored. Returns, for each
    row, doc_id, source, size, source_size, target, rate and copies. Rows that repeat a
    doc_id are taken alike. An empty table gives no rows. Every text is read once.
    """
    sizes = written(document_sizes(docs), "sizes")
    planned = _with_rates(sizes, source_rates(sizes, weights, most))
    columns = ["doc_id", "source", "size", "source_size", "target", "rate"]
    return planned.select(*columns, copies(F.col("rate"), F.col("doc_id"), seed).alias("copies"))


def mixed(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS, seed: int = 0) -> DataFrame:
    """The mix itself: whole documents, each as often as ``mixing_plan`` takes it, all columns kept."""
    rates = source_rates(written(document_sizes(docs), "sizes"), weights, most)
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "source")
    taken = _with_rates(rows, rates).select("row", copies(F.col("rate"), F.col("doc_id"), seed).alias("copies"))
    return taken.where("copies > 0").select(F.explode(F.array_repeat("row", F.col("copies"))).alias("row")).select("row.*")
