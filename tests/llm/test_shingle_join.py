"""Near-duplicate groups against a comparison of all pairs."""

import random
import re
import string

import pyarrow as pa

from kerbside.llm.shingle_join import _small, near_duplicate_groups, without_near_duplicates

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain(rows):
    sets = {doc: shingles(text) for doc, text in rows}
    group = {doc: doc for doc in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {doc: low if own == high else own for doc, own in group.items()}
    return {(doc, len(sets[doc]), group[doc]) for doc in sets}


def made_up_texts():
    """Texts made up for the test: families of edited copies at all lengths, common passages and odd rows."""
    random.seed(5)
    words = [f"w{i}" for i in range(400)]
    common = random.choices(words, k=60)
    texts = [None, "", "  \n", "one", "One", "two words", "a b c d e", "A b\tc d  e", "a b c d", "é É", "é é"]
    for size in (6, 12, 25, 60, 150, 400, 1500):
        for _ in range(4):
            own = random.choices(words, k=size) + common * random.randrange(2)
            for edits in (0, 0, 1, 2, size // 50, size // 35, size // 25):
                copy = list(own)
                for _ in range(edits):
                    copy[random.randrange(len(copy))] = random.choice(words)
                texts.append(" ".join(copy))
    return list(enumerate(texts))


def test_groups_equal_those_of_all_pairs(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(*row, 0) for row in rows], "doc_id long, text string, set_id int").repartition(5)
    assert {tuple(row) for row in near_duplicate_groups(docs).collect()} == plain(rows)


def test_one_document_of_each_group_stays_whole(spark):
    text = " ".join(map(str, range(40)))
    docs = spark.createDataFrame([(3, text, "c"), (1, text + " end", "a"), (2, None, "b"), (4, None, "d")], "doc_id long, text string, component_id string")
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(tuple(row) for row in kept.select("doc_id", "component_id").collect()) == [(1, "a"), (2, "b"), (4, "d")]


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_few_texts_are_held_at_once():
    texts = pa.RecordBatch.from_arrays([pa.array(range(1200))], ["doc_id"])
    parts = list(_small([texts]))
    assert [part.num_rows for part in parts] == [500, 500, 200]
    assert pa.Table.from_batches(parts).column(0).to_pylist() == list(range(1200))
