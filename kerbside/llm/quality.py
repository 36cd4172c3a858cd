"""Quality rules over whole texts: evaluated once, judged by any policy afterwards.

``rule_ledger`` measures every text and stores which rules it fails as bits of one
number. A policy is a named, versioned set of rules, so a document is kept when
none of the policy's bits is set. Trying another policy, or asking what a single
rule costs, reads the ledger and never the texts. Only DataFrame functions are used.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII white space: what separates words.
SPACE = " \t\n\x0b\f\r"
_SPACES = r"[\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Rule:
    """A rule fails a document when ``fails``, SQL over the measurements, is true. ``bit`` never changes."""

    bit: int
    name: str
    fails: str


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules that a kept document must all pass."""

    name: str
    version: int
    rules: tuple[str, ...]


RULES = (
    Rule(0, "too_few_words", "n_words < 50"),
    Rule(1, "mostly_repeated_words", "100 * n_repeat_words > 50 * n_words"),
    Rule(2, "many_repeated_words", "100 * n_repeat_words > 30 * n_words"),
    Rule(3, "many_symbols", "10 * n_symbols > n_words"),
    Rule(4, "mostly_duplicate_lines", "2 * n_dup_lines > n_lines"),
    Rule(5, "shouting", "100 * n_upper > 30 * word_chars"),
)

#: The least that every policy asks for.
BASE = Policy("base", 1, ("too_few_words", "mostly_repeated_words"))

#: For training text: also no tables of symbols, repeated filler or text in capitals.
TRAINING = Policy("training", 1, tuple(rule.name for rule in RULES))


def policy_mask(policy: Policy, rules: tuple[Rule, ...] = RULES) -> int:
    """The policy's rules as bits."""
    bits = {rule.name: 1 << rule.bit for rule in rules}
    return sum(bits[name] for name in policy.rules)


def _repeat_words(placed: Column) -> Column:
    """Words that lie in a window found more than once, from the sorted (hash, place) of all windows.

    ``placed`` must be a column of the table: an expression would be computed anew for every element.
    """
    repeated = F.filter(
        F.transform(
            placed,
            lambda x, i: F.when(
                (x["gram"] == F.get(placed, i - 1)["gram"]) | (x["gram"] == F.get(placed, i + 1)["gram"]), x["at"]
            ),
        ),
        lambda at: at.isNotNull(),
    )
    starts = F.sort_array(repeated)
    return F.aggregate(
        starts,
        F.struct(F.lit(0).cast("long").alias("words"), F.lit(-3).alias("last")),
        lambda acc, at: F.struct(
            (acc["words"] + F.least(F.lit(3), at - acc["last"])).alias("words"), at.alias("last")
        ),
        lambda acc: acc["words"],
    )


def measured(docs: DataFrame) -> DataFrame:
    """doc_id and the measurements of every whole text, all long.

    n_words; word_chars: code points in words; n_symbols: characters of ``#*$%&|<>``;
    n_upper: capital letters; n_lines: lines with a word; n_dup_lines: those equal to an
    earlier one; n_repeat_words: words in three-word windows found twice or more.
    A null or empty text measures 0 throughout.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    trimmed = docs.select("doc_id", text.alias("text")).withColumn("inner", F.btrim("text", F.lit(SPACE)))
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    split = trimmed.select(
        "doc_id",
        F.when(F.col("inner") == "", F.array().cast("array<string>")).otherwise(F.split("inner", _SPACES)).alias("words"),
        lines.alias("lines"),
    )
    gram = F.transform(
        F.sequence(F.lit(0), F.size("words") - 3),
        lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)),
    )
    parts = split.select(
        "doc_id",
        F.size("words").alias("n_words"),
        F.array_join("words", "").alias("joined"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.when(F.size("words") > 3, gram).alias("grams"),
    )
    repeats = F.size(F.array_distinct("grams")) < F.size("grams")
    placed = F.sort_array(F.transform("grams", lambda gram, at: F.struct(gram.alias("gram"), at.alias("at"))))
    parts = parts.withColumn("placed", F.when(repeats, placed)).drop("grams")
    chars = F.length("joined")
    result = parts.select(
        "doc_id",
        "n_words",
        chars.alias("word_chars"),
        (chars - F.length(F.regexp_replace("joined", r"[#*$%&|<>]+", ""))).alias("n_symbols"),
        (chars - F.length(F.regexp_replace("joined", r"\p{Lu}+", ""))).alias("n_upper"),
        "n_lines",
        "n_dup_lines",
        F.coalesce(_repeat_words(F.col("placed")), F.lit(0)).alias("n_repeat_words"),
    )
    result = result.select("doc_id", *(F.col(c).cast("long") for c in result.columns[1:]))
    # Spark moves no filter below observed rows. Moved down, it would split a text anew for every word.
    return result.observe(f"measured-{uuid.uuid4().hex}", F.count("*").alias("documents"))


def rule_ledger(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The measurements of each document and ``failed``, the bits of the rules it fails.

    Takes ``doc_id`` and ``text`` and ignores other columns. Every row gives one row,
    repeated rows included; an empty table gives none.
    """
    bits = [F.when(F.expr(rule.fails), F.lit(1 << rule.bit)).otherwise(0).cast("long") for rule in rules]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured(docs).withColumn("failed", failed)


def passes(policy: Policy, rules: tuple[Rule, ...] = RULES) -> Column:
    """Whether a ledger row passes all rules of the policy."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(policy, rules))) == 0


def ablations(ledger: DataFrame, policy: Policy, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """What each rule of a policy does: columns rule, failed, only_this and kept_without.

    ``failed`` documents fail the rule, ``only_this`` fail no other rule of the policy,
    and ``kept_without`` would be kept if the rule were dropped. The ledger is first
    reduced to its distinct combinations of bits.
    """
    mask = policy_mask(policy, rules)
    patterns = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count("*").alias("n"))
    used = [rule for rule in rules if rule.name in policy.rules]
    table = F.array(*(F.struct(F.lit(r.name).alias("rule"), F.lit(1 << r.bit).cast("long").alias("bit")) for r in used))
    each = patterns.select("bits", "n", F.inline(table))
    has, alone = F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("bits") == F.col("bit")
    count = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    return each.groupBy("rule").agg(
        count(has).alias("failed"), count(alone).alias("only_this"), count(alone | (F.col("bits") == 0)).alias("kept_without")
    )


def keep_good(docs: DataFrame, policy: Policy = TRAINING) -> DataFrame:
    """The documents that pass the policy, with all their columns.

    The texts are judged where they lie: nothing is shuffled.
    """
    judged = rule_ledger(docs.select(F.struct(*docs.columns).alias("doc_id"), "text"))
    return judged.where(passes(policy)).select("doc_id.*")
