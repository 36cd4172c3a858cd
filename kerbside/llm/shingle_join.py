"""Near-duplicate documents: an exact Jaccard self-join on sets of word shingles.

Two sets that are similar enough differ in few shingles. If a prefix of each set,
in one global order with rare shingles first, is long enough, the two prefixes
must share something. For rare shingles it is enough to index each one alone. A
frequent shingle would bring together crowds of unrelated documents, so frequent
ones are indexed in pairs: the prefix is extended until, whatever may differ, a
rare shingle or a pair of frequent ones is still shared. Candidates are then
verified on the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm.groups import groups_by_shared_keys, passing_folder, result_only, written, written_to
from kerbside.llm.shingles import mix, shingle_sets

#: Entries of the table that estimates how many documents hold a shingle. One byte each is broadcast.
COUNT_BITS = 24

#: Steps of a frequency level for each doubling of the frequency.
LEVEL_STEPS = 8

#: 64-bit words of a set's parity sketch, which rules out most unequal sets of under 800 shingles.
PARITY_WORDS = 8

#: Bits of the filter that picks the documents to read again for verification.
FILTER_BITS = 25

_BLOCK = 1 << 16

#: Documents whose shingles a task holds at once.
_ROWS = 500


def _set_id(shingles: np.ndarray) -> int:
    """One id for equal sets: 64 bits, from every member."""
    total = mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(mix(np.asarray([total], np.uint64)).view(np.int64)[0])


def _parity(shingles: np.ndarray) -> np.ndarray:
    """For each bit, whether an odd number of members fall on it: sets differ in at least as many members as bits."""
    places = (shingles & np.uint64(64 * PARITY_WORDS - 1)).view(np.int64)
    return np.packbits((np.bincount(places, minlength=64 * PARITY_WORDS) & 1).astype(bool)).view(np.int64)


def _may_be_similar(a: Column, b: Column, percent: int) -> Column:
    """Whether sketches (size, then parities) allow a similarity of ``percent``; never false for similar sets."""
    bits = sum((F.bit_count(F.get(a, F.lit(k)).bitwiseXOR(F.get(b, F.lit(k)))) for k in range(1, PARITY_WORDS + 1)), F.lit(0))
    least = F.greatest(bits.cast("long"), F.abs(F.get(a, F.lit(0)) - F.get(b, F.lit(0))))
    return (100 + percent) * least <= (100 - percent) * (F.get(a, F.lit(0)) + F.get(b, F.lit(0)))


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, few at a time: their shingles take several times the memory of their texts."""
    for batch in batches:
        for at in range(0, batch.num_rows, _ROWS):
            yield batch.slice(at, _ROWS)


def _summaries(docs: DataFrame, width: int) -> DataFrame:
    """Per document its set's id, size and parities; per task how often it met each shingle (hashed to a table)."""

    names = ["doc_id", "set_id", "n_shingles", "block", "counts", "parity"]

    def run(batches):
        counts = np.zeros(1 << COUNT_BITS, np.uint32)
        for batch in _small(batches):
            sets = list(shingle_sets(batch.column(1), width))
            for shingles in sets:  # distinct, but two may share an entry
                np.add.at(counts, (shingles >> np.uint64(64 - COUNT_BITS)).view(np.int64), 1)
            ids = [_set_id(s) if len(s) else None for s in sets]
            sizes = [len(s) for s in sets]
            none = pa.nulls(len(sets))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), none.cast(pa.int32()), none.cast(pa.binary()), pa.array([_parity(s) for s in sets], pa.list_(pa.int64()))],
                names,
            )
        blocks = counts.reshape(-1, _BLOCK)
        for k in range(len(blocks)):
            if blocks[k].any():
                packed = blocks[k].astype("u1" if blocks[k].max() < 256 else "<u4").tobytes()
                none = pa.nulls(1, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [none, none, none, pa.array([k], pa.int32()), pa.array([packed], pa.binary()), pa.nulls(1, pa.list_(pa.int64()))], names
                )

    schema = "doc_id long, set_id long, n_shingles long, block int, counts binary, parity array<long>"
    return docs.mapInArrow(run, schema)


def _level(count: np.ndarray | float) -> np.ndarray:
    """The frequency level of a count, at most 255."""
    return np.minimum(np.round(LEVEL_STEPS * np.log2(np.asarray(count) + 1)), 255)


def _frequency_table(summaries: DataFrame) -> tuple[np.ndarray, float]:
    """The frequency level of each table entry (one byte each), and the mean count of an entry."""

    def run(batches):
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                part = np.frombuffer(packed, "u1" if len(packed) == _BLOCK else "<u4")
                totals[block] = totals.get(block, 0) + part.astype(np.int64)
        if totals:
            levels = [_level(total).astype("u1").tobytes() for total in totals.values()]
            sums = [int(total.sum()) for total in totals.values()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([*totals], pa.int32()), pa.array(levels, pa.binary()), pa.array(sums, pa.int64())],
                ["block", "levels", "total"],
            )

    blocks = summaries.where("block is not null").select("block", "counts").repartition("block")
    table, total = np.zeros((1 << COUNT_BITS) // _BLOCK * _BLOCK, "u1"), 0
    levels = written(blocks.mapInArrow(run, "block int, levels binary, total long"), "frequency-levels")
    for row in levels.collect():  # one byte an entry
        table[row.block * _BLOCK : (row.block + 1) * _BLOCK] = np.frombuffer(row.levels, "u1")
        total += row.total
    return table, total / len(table)


def _pairs_in_cells(shingles: np.ndarray, band: int, needed: int) -> np.ndarray:
    """Keys of pairs of shingles, of which sets with under ``needed`` differences share one.

    Shingles are dealt to cells of about eight; all pairs in a cell are keys. A cell
    of n shingles has a pair in common until n - 1 of them differ.
    """
    cell = (shingles >> np.uint64(8)) % np.uint64(1 << (band - 3))
    order = np.argsort(cell, kind="stable")
    shingles, cell = shingles[order], cell[order]
    starts = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]]))
    ends = np.append(starts[1:], len(cell))
    enough = np.searchsorted(np.cumsum(ends - starts - 1), needed)
    shingles, cell = shingles[: ends[min(enough, len(ends) - 1)]], cell[: ends[min(enough, len(ends) - 1)]]
    keys = []
    for step in range(1, int((ends - starts).max())):
        same = cell[step:] == cell[:-step]
        keys.append(mix(shingles[:-step][same] * np.uint64(0x2545F4914F6CDD1D) + shingles[step:][same] + np.uint64(band)))
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def prefix_keys(shingles: np.ndarray, level: np.ndarray, frequent: int, percent: int) -> np.ndarray:
    """Keys of a set; two sets with a Jaccard similarity of ``percent`` or more share one.

    ``shingles`` is sorted; ``level`` holds each one's frequency level, and those at
    ``frequent`` or above are indexed in pairs. Pairs depend on a size band, and a set
    has keys for every band that a similar set may lie in. Small sets use single shingles.
    """
    size = len(shingles)
    needed = size - -(-percent * size // 100) + 1  # one more than the members a similar set may lack
    order = np.argsort(level, kind="stable")
    rare = int((level < frequent).sum())
    if rare >= needed:
        return shingles[order[:needed]]
    keys = [shingles[order[:rare]]]
    often = np.sort(shingles[order[rare:]])
    low, high = -(-percent * size // 100), size * 100 // percent
    for band in range(low.bit_length() - 1, high.bit_length()):
        if band < 5:
            keys.append(shingles[order[rare:needed]])
        else:
            keys.append(_pairs_in_cells(often, band, needed - rare))
    return np.unique(np.concatenate(keys))


def _postings(docs: DataFrame, table: np.ndarray, mean: float, width: int, percent: int) -> DataFrame:
    """Rows (key, id): the prefix keys of every distinct set, once per task that holds it."""
    shared = docs.sparkSession.sparkContext.broadcast(table)
    # Other shingles share the entry. What they add varies little around the mean, so it hides few frequent ones.
    frequent = int(_level(mean + 4 * mean**0.5 + 16))

    def run(batches):
        levels, seen = shared.value, set()
        for batch in batches:
            keys, ids, held = [], [], 0
            for shingles in shingle_sets(batch.column(0), width):
                if not len(shingles) or (own := _set_id(shingles)) in seen:
                    continue
                seen.add(own)
                found = prefix_keys(shingles, levels[shingles >> np.uint64(64 - COUNT_BITS)], frequent, percent)
                keys.append(found)
                ids.append(np.full(len(found), own, np.int64))
                held += len(found)
                if held > 200_000:
                    yield pa.RecordBatch.from_arrays([np.concatenate(keys).view(np.int64), np.concatenate(ids)], ["key", "id"])
                    keys, ids, held = [], [], 0
            if held:
                yield pa.RecordBatch.from_arrays([np.concatenate(keys).view(np.int64), np.concatenate(ids)], ["key", "id"])

    return docs.select("text").mapInArrow(run, "key long, id long")


def _filter_places(ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The two bits that stand for each id in the filter."""
    mixed = mix(ids.to_numpy().view(np.uint64) + np.uint64(1))
    shift = np.uint64(64 - FILTER_BITS)
    return (mixed >> shift).view(np.int64), (mix(mixed) >> shift).view(np.int64)


def _id_filter(ids: DataFrame) -> np.ndarray:
    """A Bloom filter of the ids in the only column: an array of fixed size, eight bits a byte, built over all tasks."""

    def mark(batches):
        marks = np.zeros(1 << FILTER_BITS, bool)
        for batch in batches:
            for places in _filter_places(batch.column(0)):
                marks[places] = True
        blocks = np.packbits(marks).reshape(-1, _BLOCK)
        used = np.flatnonzero(blocks.any(axis=1))
        packed = pa.array([blocks[k].tobytes() for k in used], pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), packed], ["block", "marks"])

    def unite(batches):
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found[block] = found.get(block, 0) | np.frombuffer(packed, "u1")
        if found:
            packed = pa.array([marks.tobytes() for marks in found.values()], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array([*found], pa.int32()), packed], ["block", "marks"])

    result, schema = np.zeros((1 << FILTER_BITS) // 8, "u1"), "block int, marks binary"
    blocks = written(ids.mapInArrow(mark, schema).repartition("block").mapInArrow(unite, schema), "id-filter")
    for row in blocks.collect():  # the filter's size
        result[row.block * _BLOCK : (row.block + 1) * _BLOCK] = np.frombuffer(row.marks, "u1")
    return result


def _sets(docs: DataFrame, wanted: np.ndarray, width: int) -> DataFrame:
    """Rows (id, shingles): whole sets, under their ids, of the documents that the filter lets through."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def run(batches):
        marks = shared.value
        marked = lambda places: (marks[places >> 3] >> (7 - (places & 7)).astype("u1") & 1).astype(bool)
        for batch in _small(batches):
            first, second = _filter_places(batch.column(0))
            texts = batch.column(1).filter(pa.array(marked(first) & marked(second)))
            sets = [s for s in shingle_sets(texts, width) if len(s)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([_set_id(s) for s in sets], pa.int64()), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                ["id", "shingles"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "id long, shingles array<long>")


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Takes ``doc_id`` (unique) and ``text``; other columns are ignored. Returns one row
    per document: doc_id, n_shingles (size of its set) and component_id, the smallest
    doc_id reachable through similar documents, itself included. Texts without words,
    or null, have no shingles and are linked with nothing, not even each other.
    Documents with equal sets are compared once.
    """
    return result_only(docs.sparkSession, "near-duplicates", lambda: _near_duplicate_groups(docs, width, percent))


def _near_duplicate_groups(docs: DataFrame, width: int, percent: int) -> DataFrame:
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    with passing_folder(docs.sparkSession, "shingle-summaries") as folder:
        summaries = written_to(_summaries(docs, width), folder)
        table, mean = _frequency_table(summaries)
        documents = written(summaries.where("block is null").select("doc_id", "set_id", "n_shingles", "parity"), "documents")
    parities = [F.max(F.get("parity", F.lit(k))).alias(f"parity_{k}") for k in range(PARITY_WORDS)]
    distinct = documents.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n_shingles"), *parities
    )
    distinct = written(distinct, "distinct-sets")
    sketch = F.array("n_shingles", *(f"parity_{k}" for k in range(PARITY_WORDS)))
    sketches = distinct.select(F.col("set_id").alias("id"), sketch.alias("sketch"))

    def verify(pairs: DataFrame) -> DataFrame:
        sketched = lambda c: sketches.select(F.col("id").alias(c), F.col("sketch").alias(f"sketch_{c}"))
        near = _may_be_similar(F.col("sketch_a"), F.col("sketch_b"), percent)
        pairs = written(pairs.join(sketched("a"), "a").join(sketched("b"), "b").where(near).select("a", "b"), "candidates")
        ids = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
        wanted = _id_filter(distinct.join(ids, "set_id", "left_semi").select("doc_id"))
        sets = _sets(docs, wanted, width).repartition("id")  # made and sent once for both sides
        left, right = (sets.select(F.col("id").alias(c), F.col("shingles").alias(f"of_{c}")) for c in "ab")
        both = F.size(F.array_intersect("of_a", "of_b"))
        union = F.size("of_a") + F.size("of_b") - both
        return pairs.join(left, "a").join(right, "b").where(100 * both >= percent * union).select("a", "b")

    found = groups_by_shared_keys(_postings(docs, table, mean, width, percent), verify, lambda a, b: _may_be_similar(a, b, percent), sketches)
    grouped = documents.join(found.withColumnRenamed("id", "set_id"), "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id")
    )
    smallest = grouped.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def without_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """The documents, all columns, with one of each near-duplicate group: that with the smallest id."""
    groups = near_duplicate_groups(docs, width, percent)
    extra = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)
