"""Near words, forms and roots against a comparison of all pairs."""

import random
import re
import zlib
from collections import Counter

from kerbside.llm.spelling import near_words, spelling_variants


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(docs):
    counts = Counter()
    for doc_id, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c < "\x7f" else c for c in run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            counts[run if h % 97 else run[: h % len(run)] + run[h % len(run) + 1 :]] += 1
    words = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    near = {word: [other for other in words if one_apart(word, other)] for word in words}
    forms = {}
    for word, n in words.items():
        best = min(near[word], key=lambda other: (-words[other], other), default=None)
        forms[word] = best if best and words[best] >= 2 * n else None
    rows = {}
    for word, n in words.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows[word] = (forms[word], root, n, len(near[word]), words.get(forms[word]))
    return rows


def test_variants_equal_a_comparison_of_all_pairs(spark):
    """Made-up words over few letters, some of them misspelt on purpose, so that many are near each other."""
    rng = random.Random(4)
    stems = ["".join(rng.choice("abÉé") for _ in range(rng.randint(4, 8))) for _ in range(150)] + ["Market", "MARKÉT", "aaaaaa", "×÷×÷×"]
    docs = [(None, "market markt"), (1, None), (2, ""), (3, "12 !"), (4, "markét " * 3)]
    for i in range(5, 400):
        words = [rng.choice(stems[: rng.randint(1, len(stems))]) for _ in range(60)]
        docs.append((i, "".join(word + rng.choice(" ,1\n") for word in words)))
    docs += [docs[-1], (400, "market " * 20_000)]
    found = spelling_variants(spark.createDataFrame([(*doc, "x") for doc in docs], "doc_id long, text string, word string")).collect()
    expected = plain_variants(docs)
    assert len(found) == len(expected) > 100
    assert {row.word: (row.form, row.root, row.n, row.n_near, row.form_n) for row in found} == expected


def test_each_pair_is_found_once(spark):
    words = ["aaab", "aaaab", "aab", "abab", "baab", "xaaab", "aaabx", "aaac"]
    found = near_words(spark.createDataFrame([(word, 5) for word in words], "word string, n long")).collect()
    assert sorted((row.word, row.near) for row in found) == sorted((a, b) for a in words for b in words if one_apart(a, b))


def test_words_are_not_sent_to_the_driver_to_be_broadcast(spark, scratch, capsys):
    """A small file of words has many pairs of nodes, so its size says little."""
    spark.createDataFrame([("market", 5)], "word string, n long").write.parquet(f"{scratch}/words")
    near_words(spark.read.parquet(f"{scratch}/words")).explain()
    assert "BroadcastExchange" not in capsys.readouterr().out


def test_long_chains_reach_their_end(spark):
    """Each word is more than twice as frequent as the next, which differs in one letter."""
    words = ["aaaaaaa"[: 7 - i] + "b" * i for i in range(8)]
    text = " ".join(" ".join([word] * 3 ** (8 - i)) for i, word in enumerate(words[:7]))
    docs = [(i, text) for i in range(3)]
    found = {row.word: row for row in spelling_variants(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    expected = plain_variants(docs)
    assert {word: row.root for word, row in found.items()} == {word: row[1] for word, row in expected.items()}
    assert found[words[6]].root == words[0]


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], "doc_id long, text string")).collect() == []
