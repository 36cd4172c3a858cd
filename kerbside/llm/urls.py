"""Judge urls by rules for hosts and paths, and by their words where no rule fits.

Host names run words together, so each name is split into the most probable words
(Viterbi over word frequencies). A multinomial naive Bayes model then weighs the words
of host and path. It learns from the urls themselves: those whose host has a word of a
short list of unwanted subjects are examples of what to block, all others of what to allow.
Frequencies and weights of all words stay in tables, so their number isn't limited.
"""

from __future__ import annotations

import re
from math import log

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm.groups import written

#: (host and path, verdict); the longest rule that fits decides.
RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)

#: Words for unwanted subjects: advertising, gambling, adult pages, pills and spam.
UNWANTED = ("ads", "adult", "bet", "bets", "casino", "gambling", "pills", "poker", "porn", "spam", "viagra", "xxx")

#: Letters of the longest word that names are split into.
LONGEST = 24

_LETTERS = re.compile("[a-z]+")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a url; both empty without ``://`` or for null."""
    rest = F.when(F.locate("://", url) > 0, F.expr("substring({0}, locate('://', {0}) + 3)".format("url")))
    host = F.coalesce(F.regexp_extract(rest, r"^([^/?#]*)", 1), F.lit(""))
    path = F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def fitting_rule(rules: tuple[tuple[str, str], ...] = RULES) -> Column:
    """The longest rule whose host is the url's host or a parent of it and whose path begins the url's path."""
    fits = []
    for rule, _ in sorted(rules, key=lambda item: -len(item[0])):
        host, slash, path = rule.partition("/")
        same = (F.col("host") == host) | F.endswith(F.col("host"), F.lit("." + host))
        fits.append(F.when(same & F.startswith(F.col("path"), F.lit(slash + path)), F.lit(rule)))
    return F.coalesce(*fits)


class Splitter:
    """Splits names into words by the most probable path over word frequencies.

    ``total`` is the sum of all frequencies, if ``counts`` has only the words that can occur in the names.
    """

    def __init__(self, counts: dict[str, int], longest: int = LONGEST, total: int | None = None):
        total = (sum(counts.values()) if total is None else total) + 1
        self.cost = {word: -log(n / total) for word, n in counts.items()}
        self.unknown, self.longest = log(total) + 2, longest

    def __call__(self, name: str) -> tuple[str, ...]:
        best, start = [0.0], [0]
        for end in range(1, len(name) + 1):
            # An unknown word costs more the longer it is, but less than its letters one by one.
            options = (
                (best[at] + self.cost.get(name[at:end], self.unknown + 2.0 * (end - at)), at)
                for at in range(max(0, end - self.longest), end)
            )
            cost, at = min(options)
            best.append(cost)
            start.append(at)
        words, end = [], len(name)
        while end:
            words.append(name[start[end] : end])
            end = start[end]
        return tuple(reversed(words))


def word_counts(urls: DataFrame, unwanted: tuple[str, ...] = UNWANTED) -> DataFrame:
    """word and n: how often each word stands by itself in a host or path; unwanted words count at least once.

    Takes host, path and n, the number of pages with that url. A name that joins an unwanted
    word of over three letters with another word found is not a word itself.
    """
    names = F.split(F.concat_ws(" ", "host", F.lower("path")), "[^a-z]+")
    found = urls.select(F.explode(names).alias("word"), "n").where("length(word) > 1")
    seeds = urls.sparkSession.createDataFrame([(word, 0) for word in unwanted], "word string, n long")
    counts = found.unionByName(seeds).groupBy("word").agg(F.greatest(F.sum("n"), F.lit(1)).alias("n"))
    counts = written(counts, "word-counts")
    rests = [
        F.when(cut(F.col("word"), F.lit(bad)), F.expr(rest.format(len(bad))))
        for bad in unwanted
        if len(bad) > 3
        for cut, rest in ((F.endswith, "left(word, length(word) - {})"), (F.startswith, "substring(word, {} + 1)"))
    ]
    if not rests:
        return counts
    parts = counts.select(F.col("word").alias("name"), F.explode(F.array_compact(F.array(*rests))).alias("word"))
    joined = parts.join(counts, "word", "left_semi").select(F.col("name").alias("word")).distinct()
    return counts.join(joined, "word", "left_anti")


def host_words(urls: DataFrame, counts: DataFrame) -> DataFrame:
    """host and words: the words that each host's names are split into.

    A host is joined with the frequencies of all its parts that are words, which is all that splitting it needs.
    """
    total = counts.agg(F.sum("n")).first()[0] or 0
    hosts = urls.select("host").distinct()
    pieces = F.expr(
        "flatten(transform(regexp_extract_all(host, '[a-z]+', 0), name -> flatten(transform(transform("
        f"sequence(1, length(name)), at -> substring(name, at, {LONGEST})), part -> transform("
        "sequence(1, length(part)), size -> left(part, size))))))"
    )
    known = hosts.select("host", F.explode_outer(F.array_distinct(pieces)).alias("word")).join(counts, "word", "left")
    known = known.groupBy("host").agg(F.collect_list(F.when(F.col("n").isNotNull(), F.struct("word", "n"))).alias("known"))

    def run(batches):
        for batch in batches:
            words = []
            for host, found in zip(batch.column("host").to_pylist(), batch.column("known").to_pylist()):
                split = Splitter({item["word"]: item["n"] for item in found}, total=total)
                words.append([word for name in _LETTERS.findall(host) for word in split(name)])
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(words, pa.list_(pa.string()))], ["host", "words"])

    return known.mapInArrow(run, "host string, words array<string>")


def fit_words(words: DataFrame) -> tuple[DataFrame, float]:
    """Naive Bayes weights (word, weight): how much each word speaks for blocking; and the constant.

    Takes the words of each url, n and whether it is an example of what to block (bad).
    """
    good, bad = (F.sum(F.when(F.col("bad") == is_bad, F.col("n")).otherwise(0)) for is_bad in (False, True))
    pages = words.agg(good.alias("good"), bad.alias("bad")).first()
    tally = words.select(F.explode("words").alias("word"), "n", "bad").groupBy("word").agg(good.alias("good"), bad.alias("bad"))
    tally = written(tally, "word-tally")
    sums = tally.agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"), F.count("*").alias("words")).first()
    share = lambda name: F.log((F.col(name) + 1) / F.lit(float((sums[name] or 0) + sums.words)))
    return tally.select("word", (share("bad") - share("good")).alias("weight")), log((pages.bad or 0) + 1) - log((pages.good or 0) + 1)


def judge_urls(
    pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, unwanted: tuple[str, ...] = UNWANTED
) -> DataFrame:
    """page_id, host, path, rule (or null), verdict, words of the host and their score.

    Takes ``page_id`` and ``url`` and ignores other columns. The verdict is the rule's; without
    one, a url with a score above 0 is blocked. A url without host has no words and is allowed.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select(F.col("page_id").cast("long"), host.alias("host"), path.alias("path"))
    urls = written(parts.groupBy("host", "path").agg(F.count("*").alias("n")), "urls")
    split = host_words(urls, word_counts(urls, unwanted))
    words = urls.join(split, "host").select(
        "host", "path", "n", F.array_join("words", " ").alias("host_words"),
        F.arrays_overlap("words", F.array(*map(F.lit, unwanted)).cast("array<string>")).alias("bad"),
        F.concat("words", F.regexp_extract_all(F.lower("path"), F.lit("[a-z]+"), F.lit(0))).alias("words"),
    )
    words = written(words, "url-words")
    weights, constant = fit_words(words)
    sums = words.select("host", "path", F.explode("words").alias("word")).join(weights, "word")
    sums = sums.groupBy("host", "path").agg((F.sum("weight") + constant).alias("score"))
    judged = words.select("host", "path", "host_words").join(sums, ["host", "path"], "left")
    scored = parts.join(judged, ["host", "path"]).withColumn("score", F.coalesce("score", F.lit(0.0)))
    scored = scored.withColumn("rule", fitting_rule(rules))
    verdict = F.when(F.col("score") > 0, "block").otherwise("allow")
    for rule, decision in rules:
        verdict = F.when(F.col("rule") == rule, F.lit(decision)).otherwise(verdict)
    return scored.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "host_words", "score")
