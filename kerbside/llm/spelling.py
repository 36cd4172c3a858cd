"""Spelling variants: frequent words one letter apart, grouped under the most frequent.

Two words differ by one letter exactly if, at some position, the same letters stand before
it and the same letters behind it. The letters before a position are a node of the trie of
all words, those behind it a node of the trie of all reversed words. Nodes are numbered by
a hash of the letters that lead to them, so no task holds a trie, and words meet in a join on
pairs of node numbers. Skipping a letter on both sides finds replaced letters, skipping one on
one side only finds inserted ones.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm.groups import written

MIN_LETTERS = 5
MIN_COUNT = 3

#: One run in this many loses a letter, which plants misspellings whose origin is known.
SLIP_EVERY = 97

_RUN = "[a-zÀ-ÿ]+"


def _slipped(doc_id: Column, run: Column) -> Column:
    """The run, or in one of ``SLIP_EVERY`` cases, by a hash of document and run, the run without one letter."""
    chance = F.crc32(F.concat_ws(":", F.coalesce(doc_id.cast("string"), F.lit("")), run).cast("binary"))
    at = (chance % F.length(run)).cast("int")
    return F.when(chance % SLIP_EVERY == 0, F.concat(F.substring(run, F.lit(1), at), F.substring(run, at + 2, F.length(run)))).otherwise(run)


def frequent_words(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """word and n, its occurrences in all texts. Only A to Z are lower-cased; null texts have no words."""
    text = F.translate(F.col("text").cast("string"), ascii_uppercase, ascii_lowercase)
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit(_RUN), F.lit(0))).alias("run"))
    words = runs.where(F.length("run") >= min_letters).select(_slipped(F.col("doc_id"), F.col("run")).alias("word"))
    counts = words.groupBy("word").agg(F.count("*").alias("n"))
    return counts.where((F.col("n") >= min_count) & (F.length("word") >= min_letters))


def _node_pairs(words: DataFrame, skipped: int) -> DataFrame:
    """word, n and, for each position, the nodes before and behind it with ``skipped`` letters between.

    ``distinct`` is false where skipping the letter before gives the same word.
    """
    places = words.select("word", "n", F.explode(F.sequence(F.lit(0), F.length("word") - skipped)).alias("at"))
    node = lambda start, length: F.xxhash64(F.substring("word", start, length))
    letter = lambda at: F.substring("word", at, F.lit(1))
    return places.select(
        "word",
        "n",
        node(F.lit(1), F.col("at")).alias("before"),
        node(F.col("at") + 1 + skipped, F.length("word")).alias("behind"),
        ((F.col("at") == 0) | (letter(F.col("at")) != letter(F.col("at") + 1))).alias("distinct"),
    )


def near_words(words: DataFrame) -> DataFrame:
    """word, n, near and near_n of all words one inserted, deleted or replaced letter apart, both ways round.

    Words that share a pair of nodes differ only in one letter, so at most as many meet as
    there are letters.
    """
    skips, whole = _node_pairs(words, 1), _node_pairs(words, 0)
    # Spark takes the pairs of nodes for as small as the stored words and would send them all to the driver to broadcast them.
    other = lambda rows: rows.select("before", "behind", F.col("word").alias("near"), F.col("n").alias("near_n")).hint("merge")
    pair = ["word", "n", "near", "near_n"]
    replaced = skips.join(other(skips), ["before", "behind"]).where("word <> near").select(pair)
    shorter = skips.where("distinct").join(other(whole), ["before", "behind"]).select(pair)
    longer = shorter.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    found = replaced.unionByName(shorter).unionByName(longer)
    return found.where(F.levenshtein("word", "near") == 1)  # in case two nodes have the same number


def _roots(forms: DataFrame) -> DataFrame:
    """word and root, the end of its chain of forms. Every round doubles the length of chain that is done."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        moved = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        roots = written(moved, "roots")


def spelling_variants(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """Every frequent word with the more frequent spelling that it is probably a variant of.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns word, n, n_near (words one
    letter apart), form (the most frequent of these, if at least twice as frequent as the word;
    of equals the first in code-point order; else null), form_n and root: the last word reached
    by going from form to form, the word itself if it has none. Texts that are null or have no
    letters add nothing; repeated rows count each time; an empty table gives no rows.
    """
    words = written(frequent_words(docs, min_letters, min_count), "words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best")
    )
    told = words.join(best, "word", "left").withColumn("form_n", -F.col("best.minus_n"))
    is_form = F.col("form_n") >= 2 * F.col("n")
    told = written(
        told.select(
            "word",
            F.when(is_form, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, F.col("form_n")).alias("form_n"),
        ),
        "forms",
    )
    roots = _roots(told.where("form is not null"))
    return told.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
