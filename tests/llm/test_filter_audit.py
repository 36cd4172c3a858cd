"""Every order and step against filters that are really applied one after another."""

import random
import re
from itertools import permutations

import numpy as np

from kerbside.llm.filter_audit import filter_audit, removal_steps


def plain_audit(docs, labels):
    """Apply the filters in every order to lists of documents."""
    fails = []
    for doc_id, text, lang in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        copy = any((other or "") == text and i is not None and (doc_id is None or i < doc_id) for i, other, _ in docs)
        failed = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "D": bool(re.search(r"[#$%&*|]", text))}
        failed |= {"C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "E": copy}
        good, toxic = labels.get(doc_id, (0, 0)) if doc_id is not None else (0, 0)
        fails.append((lang or "", {name for name, bad in failed.items() if bad}, good == 1, toxic == 1))
    rows, gone = {}, {}
    for part in {part for part, *_ in fails}:
        mine = [row for row in fails if row[0] == part]
        for order in permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, 1):
                out = [row for row in left if name in row[1]]
                left = [row for row in left if name not in row[1]]
                redundant = sum(name in row[1] for row in mine) - len(out)
                alone = sum(row[1] == {name} for row in mine)
                gone[part, name] = gone.get((part, name), 0) + len(out)
                rows[part, "".join(order), step] = [len(left), len(out), redundant, alone, sum(r[2] for r in out), sum(r[3] for r in out)]
    return {key: (*row, gone[key[0], key[1][key[2] - 1]]) for key, row in rows.items()}


def test_all_orders_equal_filters_applied_in_turn(spark):
    rng = random.Random(2)
    docs = [(1, None, None), (2, "", "en"), (3, " \n", "en"), (4, "", ""), (None, "", "en"), (5, "word " * 30_000, "de")]
    for i in range(10, 150):
        words = [f"w{rng.randrange(rng.choice([40, 4000]))}" for _ in range(rng.choice([20, 230]))]
        text = " ".join(words + ["#"] * rng.randrange(2) + ["LOUD"] * rng.choice([0, 30]))
        docs.append((i, text, rng.choice(["en", "de", None])))
        if i % 3 == 0:
            docs.append((rng.choice([i, 500 - i]), text, rng.choice(["en", "de"])))
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 600, 2)}
    rows = [(*doc, "clash") for doc in docs]
    found = filter_audit(
        spark.createDataFrame(rows, "doc_id long, text string, lang string, part string"),
        spark.createDataFrame([(i, *said) for i, said in labels.items()] + [(None, 1, 1)], "doc_id long, quality int, toxic int"),
    ).collect()
    expected = plain_audit(docs, labels)
    assert len(found) == len(expected) == 3 * 120 * 5
    assert {(row.part, row.filter_order, row.step): tuple(row)[3:] for row in found} == expected


def test_documents_leave_at_their_first_failed_filter():
    at = np.array([[1, 2], [2, 1]])
    steps = removal_steps(np.array([[True, True], [False, True], [False, False]]), at)
    assert steps.tolist() == [[1, 1], [2, 1], [np.inf, np.inf]]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit(docs, labels).collect() == []
    assert filter_audit(spark.createDataFrame([(1, "a", "en")], docs.schema), labels).count() == 600
