"""Source targets against a plain version, whole copies, and odd rows."""

import math

from kerbside.llm import mixing

SIZES = {"a": 100, "b": 3000, "c": 20, "d": 0, "": 400, None: 900}


def plain_targets(sizes, weights=(5, 2, 1), most=3):
    """Share out all words by weight; what a full source can't take is shared out again."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    target, left, open_names = dict.fromkeys(names, 0.0), float(sum(sizes.values())), set(names)
    while left > 1e-9 and open_names:
        unit = left / sum(weight[name] for name in open_names)
        for name in open_names:
            target[name] += unit * weight[name]
        left = 0.0
        for name in list(open_names):
            if target[name] >= most * sizes[name]:
                left += target[name] - most * sizes[name]
                target[name] = most * sizes[name]
                open_names.remove(name)
    return target


def test_targets_equal_repeated_sharing(spark):
    rows = [(i, name, size) for i, (name, size) in enumerate(SIZES.items())] + [(99, "b", 0)]
    found = mixing.source_rates(spark.createDataFrame(rows, "doc_id long, source string, size long")).collect()
    expected = plain_targets(SIZES)
    assert len(found) == len(SIZES)
    for row in found:
        assert math.isclose(row.target, expected[row.source], abs_tol=1e-6), row
        assert row.target <= 3 * row.source_size
    assert math.isclose(sum(row.target for row in found), sum(SIZES.values()))


def test_a_source_of_many_documents_comes_near_its_target(spark):
    rows = [(i, "abc"[min(i % 10, 2)], "word " * (1 + i % 30)) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    plan = mixing.mixing_plan(docs).collect()
    for source in "abc":
        mine = [row for row in plan if row.source == source]
        taken = sum(row.copies * row.size for row in mine)
        assert abs(taken - mine[0].target) < 0.1 * mine[0].target
        assert {row.copies for row in mine} <= {math.floor(mine[0].rate), math.floor(mine[0].rate) + 1}
    again = mixing.mixing_plan(docs.repartition(7)).collect()
    assert {row.doc_id: row.copies for row in again} == {row.doc_id: row.copies for row in plan}


def test_the_mix_repeats_whole_rows_as_planned(spark):
    rows = [(1, "a", "one two", 7), (2, "b", "x " * 50, 8), (3, None, None, 9), (None, "a", "", 5), (2, "b", "x " * 50, 8), (4, "b", "y\tz\nz", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, copies int")
    plan = mixing.mixing_plan(docs).collect()
    assert sorted((row.doc_id or 0, row.size) for row in plan) == [(0, 0), (1, 2), (2, 50), (2, 50), (3, 0), (4, 3)]
    found = mixing.mixed(docs)
    assert found.columns == docs.columns
    counts = {}
    for row in found.collect():
        assert tuple(row) in rows
        counts[row.doc_id] = counts.get(row.doc_id, 0) + 1
    planned = {}
    for row in plan:
        planned[row.doc_id] = planned.get(row.doc_id, 0) + row.copies
    assert counts == {doc_id: n for doc_id, n in planned.items() if n}


def test_empty_tables_and_texts(spark):
    empty = spark.createDataFrame([], "doc_id long, source string, text string")
    assert mixing.mixing_plan(empty).collect() == [] and mixing.mixed(empty).collect() == []
    wordless = spark.createDataFrame([(1, "a", None), (2, None, " ")], "doc_id long, source string, text string")
    assert {(row.target, row.copies) for row in mixing.mixing_plan(wordless).collect()} == {(0.0, 0)}
