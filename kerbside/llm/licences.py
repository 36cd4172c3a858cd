"""Find licence notices in texts, also when they are changed or cut.

Every run of a few words is hashed and joined with the same runs of known
notices. Runs that belong to one copy of a notice keep the same distance between
their places in the text and in the notice, so they gather on one diagonal; an
inserted or lost word moves the rest to a neighbouring diagonal. Neighbouring
diagonals are merged into spans, and a span counts if enough of it agrees. Only
DataFrame functions are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.llm.licence_texts import NOTICES

#: Short phrases that always give their label.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Words in a hashed run.
RUN = 4

#: Diagonals this close together may be one copy with words added or lost.
NEAR = 6

_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    """The words of a text in lower case, separated by single spaces."""
    return F.btrim(F.regexp_replace(F.lower(F.coalesce(text.cast("string"), F.lit(""))), _BETWEEN, " "))


def _runs(words: Column) -> Column:
    """Hashes of all runs of RUN words; null if there are too few words."""
    hashed = F.transform(
        F.sequence(F.lit(0), F.size(words) - RUN), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(RUN)))
    )
    return F.when(F.size(words) >= RUN, hashed)


def phrase_places(docs: DataFrame, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """doc_id, n_words and places: label and first word of every place where a phrase stands."""
    normal = docs.select("doc_id", _words(F.col("text")).alias("normal"))
    has = reduce(lambda a, b: a | b, (F.col("normal").contains(phrase) for phrase in phrases))
    split = normal.select(
        "doc_id",
        F.when(F.col("normal") == "", 0)
        .otherwise(1 + F.length("normal") - F.length(F.replace("normal", F.lit(" "), F.lit(""))))
        .cast("long")
        .alias("n_words"),
        F.when(has, F.split("normal", " ")).alias("words"),
    )

    def found(phrase: str, label: str) -> Column:
        parts = phrase.split(" ")
        same = lambda i: reduce(lambda a, b: a & b, (F.get("words", i + k) == word for k, word in enumerate(parts)))
        starts = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: F.coalesce(same(i), F.lit(False)))
        return F.transform(starts, lambda i: F.struct(F.lit(label).alias("label"), i.cast("long").alias("at")))

    places = F.when(F.col("words").isNotNull(), F.concat(*(found(*item) for item in phrases.items())))
    return split.select("doc_id", "n_words", places.alias("places"))


def notice_runs(spark: SparkSession, notices: dict[str, tuple[str, ...]] = NOTICES) -> DataFrame:
    """The hashed runs of the known notices: a table as small as their texts."""
    rows = [(label, f"{label}/{n}", text) for label, texts in notices.items() for n, text in enumerate(texts)]
    table = spark.createDataFrame(rows, "label string, notice string, text string")
    split = table.select("label", "notice", F.split(_words(F.col("text")), " ").alias("words"))
    return split.select("label", "notice", F.size("words").alias("size"), F.posexplode(_runs(F.col("words"))).alias("notice_at", "run"))


def notice_spans(
    docs: DataFrame, notices: dict[str, tuple[str, ...]] = NOTICES, agreement: float = 0.7, long_enough: int = 16
) -> DataFrame:
    """Copies of notices in the texts: doc_id, label, first_word, last_word and score.

    A span is kept if ``agreement`` of its words lie in matching runs, and they make up
    that share of the notice or are at least ``long_enough`` words. The score is the
    share of the span's words that match.
    """
    words = docs.select("doc_id", F.split(_words(F.col("text")), " ").alias("words"))
    runs = words.select("doc_id", F.posexplode(_runs(F.col("words"))).alias("at", "run"))
    hits = runs.join(F.broadcast(notice_runs(docs.sparkSession, notices)), "run")
    hits = hits.withColumn("diagonal", F.col("at") - F.col("notice_at"))
    own = Window.partitionBy("doc_id", "notice").orderBy("diagonal", "at")
    apart = F.col("diagonal") - F.lag("diagonal").over(own) > NEAR
    placed = (
        hits.withColumn("new", F.coalesce(apart.cast("int"), F.lit(1)))
        .withColumn("span", F.sum("new").over(own))
        .select("doc_id", "label", "notice", "size", "span", "at")
    )
    # A run covers RUN words, less those that the next run covers too.
    following = F.lead("at").over(Window.partitionBy("doc_id", "notice", "span").orderBy("at"))
    covered = F.least(F.lit(RUN), F.coalesce(following - F.col("at"), F.lit(RUN)))
    spans = (
        placed.withColumn("covered", covered)
        .groupBy("doc_id", "label", "notice", "size", "span")
        .agg(
            F.sum("covered").alias("matching"),
            F.min("at").alias("first_word"),
            (F.max("at") + RUN - 1).alias("last_word"),
        )
    )
    length = F.col("last_word") - F.col("first_word") + 1
    score = F.col("matching") / length
    enough = (F.col("matching") >= agreement * F.col("size")) | (F.col("matching") >= long_enough)
    return spans.where(enough & (score >= agreement)).select("doc_id", "label", "first_word", "last_word", score.alias("score"))


def licence_report(docs: DataFrame) -> DataFrame:
    """Licence labels of every whole text, from phrases and from copies of notices.

    Takes ``doc_id`` and ``text`` and ignores other columns. One row per document:
    n_words; n_base: places of phrases; first_word and last_word: the smallest and the
    largest start of those places, else null; base_labels and labels: distinct, sorted
    and joined by commas, from phrases alone and with those of notices; score: 1 with a
    phrase, else that of the best notice, else 0. A null or empty text has no words and no labels.
    """
    found = notice_spans(docs).groupBy("doc_id").agg(F.collect_set("label").alias("added"), F.max("score").alias("best"))
    joined = phrase_places(docs).join(found, "doc_id", "left")
    none = F.array().cast("array<string>")
    base = F.coalesce(F.array_distinct("places.label"), none)
    n_base = F.coalesce(F.size("places"), F.lit(0))
    return joined.select(
        "doc_id",
        "n_words",
        F.when(F.col("places").isNull(), 0).otherwise(n_base).cast("long").alias("n_base"),
        F.array_min("places.at").alias("first_word"),
        F.array_max("places.at").alias("last_word"),
        F.array_join(F.sort_array(base), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union(base, F.coalesce("added", none))), ",").alias("labels"),
        F.when(F.size(base) > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"),
    )
