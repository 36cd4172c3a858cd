"""Approximate nearest neighbours by Euclidean distance, scanning few dimensions of most vectors.

Vectors are grouped into lists around centres, and a query looks into the lists whose
centres are nearest. All vectors are rotated at random, so that the first dimensions of a
difference are a fair sample of all. Within a list the vectors lie in columns, and blocks
of columns are added up one after another: a vector is given up as soon as a hypothesis
test says that its whole distance is larger than that of the best ones so far. Distances of
the vectors that remain are computed exactly, on the vectors as given.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.llm.groups import written

#: Distinct vectors that the centres and the vector length are learned from, at most.
SAMPLE = 20_000

#: Lists at most: so many centres can be learned from the sample.
MOST_LISTS = 1_024

#: Vectors that a task scans together: small lists share a block, large ones are split.
BLOCK = 4_096

#: Queries that a task holds at once.
QUERIES = 50_000

#: How sure the test must be: allowed relative error of a partial distance over d dimensions, times sqrt(d).
CAUTION = 2.1


def _centres(sample: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Cluster centres by k-means."""
    centres = sample[np.linspace(0, len(sample) - 1, count).astype(int)].copy()
    for _ in range(rounds):
        own = _by_distance(sample, centres, 1)[:, 0]
        sizes = np.bincount(own, minlength=count)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, sample)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def _by_distance(vectors: np.ndarray, centres: np.ndarray, count: int) -> np.ndarray:
    """For each vector the numbers of its ``count`` nearest centres, nearest first."""
    steps = [vectors[at : at + 2_048] for at in range(0, max(1, len(vectors)), 2_048)]
    return np.concatenate([np.argsort((centres**2).sum(1) - 2 * step @ centres.T, axis=1)[:, :count] for step in steps])


def probed_share(lists: int) -> float:
    """The share of lists a query looks into. The finer the lists, the less it takes to find nine in ten neighbours."""
    return min(1.0, 1.4 * lists**-0.2)


def _cells(held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each list, by how many vectors it holds, its first block and its number of blocks."""
    blocks, first, number, free = np.maximum(1, -(-held // BLOCK)), np.zeros(len(held), np.int64), 0, BLOCK
    for k, size in enumerate(held):
        if size > free:
            number, free = number + 1, BLOCK
        first[k], free = number, free - size
        if blocks[k] > 1:
            number, free = number + int(blocks[k]) - 1, 0
    return first, blocks


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return np.asarray(column.flatten(), np.float64).reshape(-1, size)


def scan(query: np.ndarray, columns: np.ndarray, exact, count: int, places: np.ndarray | None = None) -> np.ndarray:
    """Places of the vectors that may be among the ``count`` nearest, by partial distances.

    ``columns`` has a row per dimension; ``places`` are those to look at, likely ones first (all, if
    not given). ``exact`` gives the distances of chosen places; it is asked for the first vectors,
    which set the bound to beat.
    """
    places, size = np.arange(columns.shape[1]) if places is None else places, len(columns)
    first, alive = places[: 4 * count], places[4 * count :]
    if not len(alive):
        return first
    bound = np.partition(exact(first), count - 1)[count - 1] ** 2
    partial, done = np.zeros(len(alive)), 0
    step = max(4, size // 8)
    while done < size and len(alive):
        to = min(size, done + step)
        partial += ((columns[done:to, alive] - query[done:to, None]) ** 2).sum(0)
        done, step = to, 2 * step
        slack = 1.0 + 1e-9 if done == size else (1 + CAUTION / np.sqrt(done)) ** 2
        stay = partial * (size / done) <= bound * slack
        alive, partial = alive[stay], partial[stay]
    return np.concatenate([first, alive])


def nearest(vectors: DataFrame, queries: DataFrame, neighbours: int = 10, probed: float | None = None) -> DataFrame:
    """The nearest vectors of every query: query_id, rank (from 1), vec_id and score (the distance).

    Both tables have vec_id and embedding; other columns are ignored. A query's own id is no
    neighbour of it. Ties go to the smaller vec_id; with fewer candidates than ``neighbours``, those
    found are returned. Vectors that are null, all zero, of another length than the most common one, or hold nulls
    or non-finite numbers take no part. ``probed`` is the share of lists a query looks into
    (see :func:`probed_share`): less is faster, more finds more.

    Equal vectors are searched as one. As only the smallest ids among them can be neighbours, that many are kept.
    """
    numbers = F.col("embedding").cast("array<double>")
    fine = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.forall("vector", fine) & F.exists("vector", lambda x: x != 0)
    clean = lambda df: df.select(F.col("vec_id").cast("long"), numbers.alias("vector")).where("vector is not null").where(usable).distinct()
    lengths = clean(vectors).groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").take(1)
    schema = "query_id long, rank int, vec_id long, score double"
    if not lengths:
        return vectors.sparkSession.createDataFrame([], schema)
    size = lengths[0].size
    own = Window.partitionBy("vector").orderBy("vec_id")
    ranked = clean(vectors).where(F.size("vector") == size).withColumn("n", F.row_number().over(own)).where(F.col("n") <= neighbours + 1)
    distinct = ranked.groupBy("vector").agg(F.min("vec_id").alias("id"), F.sort_array(F.collect_list("vec_id")).alias("copies"))
    distinct = written(distinct, "distinct-vectors")
    asked = written(clean(queries).where(F.size("vector") == size).withColumn("query", F.xxhash64("vector")), "query-vectors")

    sample = distinct.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow().column("vector").combine_chunks()
    sample = _matrix(sample, size)
    lists = int(max(1, min(MOST_LISTS, len(sample), np.sqrt(distinct.count()))))
    rng = np.random.Generator(np.random.PCG64(11))
    rotation = np.linalg.qr(rng.standard_normal((size, size)))[0]
    centres = _centres(sample, lists)
    probes = max(1, int(np.ceil((probed_share(lists) if probed is None else probed) * lists)))

    def place(batches):
        for batch in batches:
            if batch.num_rows:
                own = _by_distance(_matrix(batch.column("vector"), size), centres, 1)[:, 0]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own.astype(np.int64))], [*batch.schema.names, "list"])

    placed = distinct.select("id", "vector", "copies").mapInArrow(place, "id long, vector array<double>, copies array<long>, list long")
    placed = written(placed, "listed-vectors")
    held = np.zeros(lists, np.int64)
    for row in placed.groupBy("list").count().collect():  # a row per centre
        held[row.list] = row["count"]
    first, blocks = _cells(held)

    def look(batches):
        """A row for each query and block that it looks into, with its lists there, nearest first.

        A query looks into ``probes`` lists, and into more until they hold enough vectors.
        """
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                some = batch.slice(at, 100)
                order = _by_distance(_matrix(some.column("vector"), size), centres, lists)
                enough = (np.cumsum(held[order], axis=1) <= neighbours).sum(1) + 1
                rows, cells, wanted = [], [], []
                for row, (near, count) in enumerate(zip(order, np.maximum(probes, enough))):
                    by_cell: dict[int, list[int]] = {}
                    for number in near[:count].tolist():
                        for cell in range(first[number], first[number] + blocks[number]):
                            by_cell.setdefault(cell, []).append(number)
                    rows += [row] * len(by_cell)
                    cells += by_cell.keys()
                    wanted += by_cell.values()
                copied = some.take(pa.array(rows, pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [*copied.columns, pa.array(cells, pa.int64()), pa.array(wanted, pa.list_(pa.int64()))], [*copied.schema.names, "cell", "lists"]
                )

    parts = -(-asked.count() // QUERIES)
    numbers = [(k, int(first[k]), int(blocks[k])) for k in range(lists)]
    numbers = distinct.sparkSession.createDataFrame(numbers, "list long, first long, blocks long")
    cells = placed.join(F.broadcast(numbers), "list").select(
        (F.col("first") + F.pmod(F.xxhash64("id"), "blocks")).alias("cell"), "list", "id", "vector", "copies",
        F.explode(F.sequence(F.lit(0), F.lit(max(parts, 1) - 1))).alias("part"),
    )
    looking = asked.dropDuplicates(["query"]).select("query", "vector", F.pmod(F.col("query"), F.lit(max(parts, 1))).cast("int").alias("part"))
    looking = looking.mapInArrow(look, "query long, vector array<double>, part int, cell long, lists array<long>")

    def search(stored: pa.Table, wanted: pa.Table) -> pa.Table:
        found = []
        if stored.num_rows and wanted.num_rows:
            stored = stored.sort_by([("list", "ascending"), ("id", "ascending")])
            given = _matrix(stored.column("vector").combine_chunks(), size)
            ids, own = stored.column("id").to_numpy(), stored.column("list").to_numpy()
            columns = np.ascontiguousarray((given @ rotation).T)
            asked_for = _matrix(wanted.column("vector").combine_chunks(), size)
            each = zip(wanted.column("query").to_pylist(), wanted.column("lists").to_pylist(), asked_for, asked_for @ rotation)
            for query, lists_here, vector, turned in each:
                exact = lambda places: np.sqrt(((given[places] - vector) ** 2).sum(1))
                starts, ends = np.searchsorted(own, lists_here), np.searchsorted(own, lists_here, "right")
                places = np.concatenate([np.arange(start, end) for start, end in zip(starts, ends)])
                if not len(places):
                    continue
                places = scan(turned, columns, exact, min(neighbours + 1, len(places)), places)
                distance = exact(places)
                best = np.lexsort([ids[places], distance])[: neighbours + 1]
                found.append((np.full(len(best), query), places[best], distance[best]))
        query, place, score = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
        copies = stored.column("copies").take(pa.array(place.astype(np.int64)))
        return pa.table({"query": query.astype(np.int64), "score": score.astype(np.float64), "copies": copies})

    key = ["cell", "part"]
    hits = cells.groupBy(*key).cogroup(looking.groupBy(*key)).applyInArrow(search, "query long, score double, copies array<long>")
    hits = hits.select("query", "score", F.explode("copies").alias("vec_id"))
    top = Window.partitionBy("query").orderBy("score", "vec_id")
    hits = hits.withColumn("n", F.row_number().over(top)).where(F.col("n") <= neighbours + 1).drop("n")
    answers = hits.join(asked.select("query", F.col("vec_id").alias("query_id")), "query").where("vec_id <> query_id")
    final = Window.partitionBy("query_id").orderBy("score", "vec_id")
    answers = answers.withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= neighbours)
    return answers.select("query_id", "rank", "vec_id", "score")
