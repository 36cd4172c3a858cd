"""Connected groups of similar rows, found through keys that they share.

Everything here is joins and aggregates, so groups of any size are handled over
the whole cluster. Steps that later ones read several times are written to the
shared checkpoint folder, which also lets a job go on when executors are lost.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.session import work_folder


_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


#: The folder of the steps that :func:`result_only` removes, while it runs.
_STEPS: ContextVar[str | None] = ContextVar("steps", default=None)


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` as Parquet in the shared checkpoint folder, read back."""
    steps = _STEPS.get()
    return written_to(df, f"{steps}/{purpose}-{uuid.uuid4().hex}" if steps else work_folder(df.sparkSession, purpose))


def written_to(df: DataFrame, folder: str) -> DataFrame:
    """``df`` as Parquet in a new folder, read back.

    The write's shuffle files are removed at its end: nothing reads them again, and over
    many steps they would fill the executors' disks. Queries that end meanwhile on the
    same session lose theirs too, and make them anew if they are run again.
    """
    spark = df.sparkSession
    before = spark.conf.get(_REMOVE_SHUFFLES, "false")
    spark.conf.set(_REMOVE_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(folder)
    finally:
        spark.conf.set(_REMOVE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def passing_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """A new work folder for a large step that is read inside the ``with`` block only; removed at its end."""
    folder = work_folder(spark, purpose)
    try:
        yield folder
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def result_only(spark: SparkSession, purpose: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The rows that ``make`` returns, written; all steps that it wrote on the way are removed."""
    result = work_folder(spark, purpose)
    with passing_folder(spark, f"{purpose}-steps") as folder:
        outer = _STEPS.set(folder)
        try:
            return written_to(make(), result)
        finally:
            _STEPS.reset(outer)


def numbered(df: DataFrame, *order: Column) -> DataFrame:
    """``df`` with ``place``, counted from 0 in this order.

    The rows are sorted over all tasks and counted in each; only these counts come together.
    """
    inside = F.monotonically_increasing_id()
    placed = df.orderBy(*order).withColumn("part", F.shiftright(inside, 33)).withColumn("place", inside.bitwiseAND(F.lit((1 << 33) - 1)))
    placed = written(placed, "numbered")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("part").agg(F.count("*").alias("n"))
    offsets = counts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    return placed.join(F.broadcast(offsets), "part").withColumn("place", F.col("place") + F.col("offset")).drop("part", "offset")


def _all_stars(edges: DataFrame) -> bool:
    """Whether every id points at one id only, which itself points at none."""
    roles = edges.select(F.col("a").alias("id"), F.lit(1).alias("out"), F.lit(0).alias("into")).unionByName(
        edges.select(F.col("b").alias("id"), F.lit(0).alias("out"), F.lit(1).alias("into"))
    )
    totals = roles.groupBy("id").agg(F.sum("out").alias("out"), F.max("into").alias("into"))
    return totals.where("out > 1 or (out > 0 and into > 0)").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id each linked id can reach, as columns id and component.

    ``links`` has columns a and b (long); direction and repeats don't matter, and
    ids without links are absent from the result. Each round points every id's
    larger neighbours at its smallest one, then does the same among the ids that
    an id points at, until every group is a star around its smallest id.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = written(edges, "links")
    while not _all_stars(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        outer = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        roots = outer.groupBy("a").agg(F.min("b").alias("low"))
        inner = outer.join(roots, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = written(inner.unionByName(roots.select("a", F.col("low").alias("b"))).distinct(), "links")
    members = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return members.unionByName(edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())


#: With how many members of a key's largest group the ids outside it are compared before they are with all.
PIVOTS = 2


def _open_members(shared: DataFrame, found: DataFrame) -> DataFrame:
    """The rows of keys whose ids lie in several groups, with ``component`` and the key's ``largest`` one."""
    members = shared.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = (
        members.groupBy("key", "component")
        .agg(F.count("*").alias("n"))
        .groupBy("key")
        .agg(F.max_by("component", "n").alias("largest"), F.count("*").alias("components"))
        .where("components > 1")
        .select("key", "largest")
    )
    return members.join(mixed, "key")


def _joined(found: DataFrame, links: DataFrame) -> DataFrame:
    """The groups after further links between them, which are stored."""
    if links.isEmpty():
        return found
    joined = found.select(F.col("id").alias("a"), F.col("component").alias("b"))
    return written(connected_components(joined.unionByName(links)), "groups")


def groups_by_shared_keys(
    postings: DataFrame,
    verify: Callable[[DataFrame], DataFrame],
    plausible: Callable[[Column, Column], Column] | None = None,
    sketches: DataFrame | None = None,
) -> DataFrame:
    """Groups of ids linked directly or through others, as columns id and component.

    ``postings`` has columns key and id (long): ids that may be similar share a key.
    ``verify`` takes candidate pairs (a, b) and returns those that are links. Ids
    without a link are absent from the result. With ``plausible``, only pairs whose
    sketches it accepts become candidates; sketches are a column sketch of the postings
    or, if large, a table (id, sketch) of their own, used for pairs between groups only.

    Comparing all ids under a key with each other would grow with the square of a
    group of copies. So the ids under a key are first compared with the smallest
    one alone, then those still apart with a few other members of the largest group,
    which joins most copies to one group. Only ids still in different groups are then
    compared with each other: no link between groups is missed, and pairs inside a
    group could not change it. Keys that the same ids share count as one.
    """
    by_key = Window.partitionBy("key")
    ordered = by_key.orderBy("id")
    sketch = ["sketch"] if "sketch" in postings.columns else []
    near_first = plausible(F.col("sketch"), F.first("sketch").over(ordered)) if sketch else F.lit(True)
    mixed_id = F.xxhash64("id")
    same_ids = F.xxhash64(
        F.sum(F.shiftrightunsigned(mixed_id, 32)).over(by_key), F.sum(mixed_id.bitwiseAND(F.lit((1 << 32) - 1))).over(by_key)
    )
    shared = (
        postings.withColumn("first_id", F.first("id").over(ordered))
        .withColumn("next_id", F.lead("id").over(ordered))
        .withColumn("near_first", near_first)
        .where("id <> first_id or next_id <> id")
        .select(same_ids.alias("key"), "id", "first_id", "near_first", *sketch)
    )
    spark = postings.sparkSession
    with passing_folder(spark, "all-shared-keys") as folder:
        shared = written_to(shared, folder)
        pairs = shared.where("id <> first_id and near_first").select(F.col("first_id").alias("a"), F.col("id").alias("b")).distinct()
        links = written(verify(pairs), "direct-links")
        shared = written(shared.drop("near_first").distinct(), "shared-keys")
    found = written(connected_components(links), "groups")

    for pivot in range(PIVOTS):
        with passing_folder(spark, "open-keys") as folder:
            apart = written_to(_open_members(shared, found), folder)
            chosen = F.min_by(F.struct("id", *sketch), F.xxhash64("id", F.lit(pivot)))
            pivots = apart.where("component = largest").groupBy("key").agg(chosen.alias("pivot"))
            rest = apart.where("component <> largest").join(pivots, "key")
            if sketch:
                rest = rest.where(plausible(F.col("sketch"), F.col("pivot.sketch")))
            pairs = rest.select(F.least("id", "pivot.id").alias("a"), F.greatest("id", "pivot.id").alias("b")).distinct()
            links = written(verify(pairs).select("a", "b"), "further-links")
        found = _joined(found, links)

    open_members = written(_open_members(shared, found), "open-keys")
    if sketches is not None:
        open_members = open_members.join(sketches, "id")
    one, other = open_members.where("component <> largest").alias("one"), open_members.alias("other")
    apart = one.join(other, "key").where(
        "one.component <> other.component and (other.component = other.largest or one.id < other.id)"
        " and one.id <> one.first_id and other.id <> other.first_id"
    )
    if plausible:
        apart = apart.where(plausible(F.col("one.sketch"), F.col("other.sketch")))
    rest = apart.select(F.least("one.id", "other.id").alias("a"), F.greatest("one.id", "other.id").alias("b")).distinct()
    return _joined(found, written(verify(rest).select("a", "b"), "further-links"))
