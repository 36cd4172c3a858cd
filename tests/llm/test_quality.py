"""Measurements against a plain Python version, policies and ablations."""

import re

from kerbside.llm import quality


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    grams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, gram in enumerate(grams) if grams.count(gram) > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    joined = "".join(words)
    return (
        len(words), len(joined), len(re.findall(r"[#*$%&|<>]", joined)), len(lines) - len(set(lines)), len(repeated),
    )


TEXTS = [
    None, "", " \n\t ", "one", "a b c", "a b c d a b c", "x x x x x", "a b\na b\n\n \n \na b ", "# * $ & | < > %%",
    "hard space isn't a break", "\U0001f600 é é word", "p q r s\n" * 300, "A B C. " + "w%d " * 50 % tuple(range(50)),
]


def test_measurements_equal_a_plain_version(spark):
    rows = [(i, text, "clash") for i, text in enumerate(TEXTS)] + [(1, "", "again"), (1, "", "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, words string")
    found = quality.rule_ledger(docs).collect()
    assert len(found) == len(rows)
    for row in found:
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == plain(TEXTS[row.doc_id])
        assert bool(row.failed & 1) == (row.n_words < 50)


def test_empty_table_gives_no_rows(spark):
    assert quality.rule_ledger(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_a_policy_keeps_whole_rows(spark):
    good = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(1, good, 5), (2, "short", 6), (3, good.upper(), 7), (4, None, 8)], "doc_id long, text string, failed int")
    assert [tuple(row) for row in quality.keep_good(docs).collect()] == [(1, good, 5)]
    base = quality.keep_good(docs, quality.BASE)
    assert sorted(row.doc_id for row in base.collect()) == [1, 3]


def test_ablations_count_documents_by_rule(spark):
    ledger = spark.createDataFrame([(0,), (0,), (1,), (2,), (3,), (4,)], "failed long")
    found = {row.rule: (row.failed, row.only_this, row.kept_without) for row in quality.ablations(ledger, quality.BASE).collect()}
    assert found == {"too_few_words": (2, 1, 4), "mostly_repeated_words": (2, 1, 4)}
