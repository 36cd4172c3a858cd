"""What each of several filters removes, in every order in which they could be applied.

Documents are first reduced to the combinations of filters that they fail. For each
combination, a row of a matrix holds 0 for a failed filter and infinity for a passed one;
for each order, a column of a second matrix holds the step at which each filter runs. Their
min-plus product is the step at which an order removes the documents of a combination.
Counting documents by that step gives all other figures.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm.groups import written

#: Conditions under which a text fails, by filter. They are SQL over the columns of ``_measured``.
TEXT_FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct < 50 * n_words",
    "C": "100 * n_capitals > 3 * n_chars",
    "D": "text rlike '[#$%&*|]'",
}

#: Fails every document whose text a document with a smaller id has too.
COPY_FILTER = "E"

FILTERS = "".join(TEXT_FILTERS) + COPY_FILTER
_COPY_BIT = 1 << (len(FILTERS) - 1)

_AUDIT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def _measured(docs: DataFrame) -> DataFrame:
    """doc_id, part, text and what the text filters look at."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"))
    words = rows.withColumn("words", F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), ""))
    return words.select(
        "doc_id",
        "part",
        "text",
        F.size("words").alias("n_words"),
        F.size(F.array_distinct("words")).alias("n_distinct"),
        F.length("text").alias("n_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", "[A-Z]+", ""))).alias("n_capitals"),
    )


def failed_filters(docs: DataFrame) -> DataFrame:
    """doc_id, part, text_id (equal for equal texts) and failed: the text filters that fail, as bits."""
    bits = [F.when(F.expr(fails), 1 << k).otherwise(0) for k, fails in enumerate(TEXT_FILTERS.values())]
    text_id = F.substring(F.unhex(F.sha2("text", 256)), 1, 16)
    return _measured(docs).select("doc_id", "part", text_id.alias("text_id"), sum(bits[1:], bits[0]).alias("failed"))


def failure_patterns(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """part, failed (all filters, as bits) and how many documents, good ones and toxic ones fail just these.

    Copies are not looked up one by one, so no text, however common, gathers its documents
    in one task: all are counted as copies, then those with the smallest id of each text are
    counted back.
    """
    said = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic")
    )
    # Documents without an id come after all others.
    facts = failed_filters(docs).join(said, "doc_id", "left").fillna(2**63 - 1, "doc_id").fillna(0, ["good", "toxic"])
    facts = written(facts, "failed-filters")
    first_ids = facts.groupBy("text_id").agg(F.min("doc_id").alias("doc_id"))
    firsts = facts.join(first_ids, ["text_id", "doc_id"], "left_semi")

    def counted(rows: DataFrame, failed: Column, sign: int) -> DataFrame:
        amounts = {"documents": F.count("*"), "good": F.sum("good"), "toxic": F.sum("toxic")}
        return rows.groupBy("part", failed.alias("failed")).agg(*((sign * n).alias(name) for name, n in amounts.items()))

    as_copy = F.col("failed") + _COPY_BIT
    parts = counted(facts, as_copy, 1).unionByName(counted(firsts, as_copy, -1)).unionByName(counted(firsts, F.col("failed"), 1))
    sums = [F.sum(name).alias(name) for name in ("documents", "good", "toxic")]
    return parts.groupBy("part", "failed").agg(*sums).where("documents > 0")


def removal_steps(failed: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The step at which each order removes each combination of failed filters; infinity if never.

    ``failed`` has a row of booleans for each combination, a column for each filter;
    ``at`` has the step of each filter (row) in each order (column).
    """
    steps = np.full((len(failed), at.shape[1]), np.inf)
    for fails, when in zip(failed.T, at):
        np.minimum(steps, np.where(fails, 0.0, np.inf)[:, None] + when[None, :], out=steps)
    return steps


def audit_orders(patterns: pd.DataFrame) -> pd.DataFrame:
    """Every order and step for the patterns of one part."""
    k = len(FILTERS)
    orders = np.array(list(permutations(range(k))))
    at = np.argsort(orders, axis=1).T + 1  # the inverse of each order
    failed = (patterns["failed"].to_numpy()[:, None] >> np.arange(k)) & 1 == 1
    steps = removal_steps(failed, at)

    def removed(weights: pd.Series) -> np.ndarray:
        """Documents that leave at each step (column) of each order (row)."""
        counts = np.zeros((len(orders), k), np.int64)
        pattern, order = np.nonzero(np.isfinite(steps))
        np.add.at(counts, (order, steps[pattern, order].astype(int) - 1), weights.to_numpy()[pattern])
        return counts

    documents = patterns["documents"].to_numpy()
    out = removed(patterns["documents"])
    failing = documents @ failed
    alone = documents @ (failed & (failed.sum(axis=1) == 1)[:, None])
    shapley = np.zeros(k, np.int64)
    np.add.at(shapley, orders, out)
    return pd.DataFrame(
        {
            "part": patterns["part"].iloc[0],
            "filter_order": np.repeat(["".join(FILTERS[f] for f in order) for order in orders], k),
            "step": np.tile(np.arange(1, k + 1), len(orders)),
            "kept": (documents.sum() - out.cumsum(axis=1)).ravel(),
            "removed": out.ravel(),
            "redundant": (failing[orders] - out).ravel(),
            "unique_fails": alone[orders].ravel(),
            "good_lost": removed(patterns["good"]).ravel(),
            "toxic_lost": removed(patterns["toxic"]).ravel(),
            "shapley": shapley[orders].ravel(),
        }
    )


def filter_audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes at each step of every order, by language.

    ``docs`` has doc_id, text and lang, ``labels`` doc_id, quality and toxic; other columns
    are ignored. For each language (null: empty string), order and step, returns how many
    documents are kept after the step, removed by it, redundant (failing its filter but gone
    before) or fail no other filter, how many good and toxic ones it removes, and shapley:
    what its filter removes, summed over all orders. Null texts count as empty. Rows that
    repeat a doc_id are not copies of each other. An empty table gives no rows.
    """
    # A part has at most 32 patterns, so its group is small at any size of the corpus.
    return failure_patterns(docs, labels).groupBy("part").applyInPandas(audit_orders, _AUDIT)
