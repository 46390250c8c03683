"""Groups of similar items from hash buckets: links, then connected components.

Everything here is DataFrame code, shared by the near-duplicate operators.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agentlens.sources.tables import storage_root

#: Spark removes the shuffle files of a finished query at once if this is on, else when the driver next collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Counts of up to so many runs, 16 bytes each, are sent to every task; more are joined by a shuffle.
BROADCAST_RUNS = 1_000_000


def once(value: Column) -> Column:
    """``value``, worked out once a row: filters on it are not moved below it, where each use would compute it again."""
    return F.explode(F.array(value))


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` stored in the session's shared checkpoint folder, so that a lost executor costs no recomputation."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        conf = df.sparkSession.conf
        folder = conf.get("spark.checkpoint.dir", None) or conf.get("spark.sql.warehouse.dir").rstrip("/") + "/checkpoints"
        context.setCheckpointDir(folder)
    return df.checkpoint()


def stored_table(df: DataFrame) -> DataFrame:
    """``df`` written as a compressed table to the session's shared storage: like ``cut_lineage``, but in less room.

    The last stage runs once, where a checkpoint runs it twice, and the shuffle files of the
    step go as soon as it is written, so a job of many steps holds those of one at a time.
    """
    spark = df.sparkSession
    path = f"{storage_root(spark)}/steps/{uuid.uuid4().hex}"
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links(a, b)``: one row ``(id, group)`` per linked id, ``group`` its smallest id.

    Distributed union-find by alternating star steps: each id hands its larger
    neighbours to its smallest one, then its smaller ones, until every tree is
    a star. The number of rounds grows with the logarithm of the longest path.
    """
    edges = stored_table(links.select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).where("u < v").distinct())
    mark = None
    while True:
        both = edges.select(F.col("u").alias("x"), F.col("v").alias("y")).unionAll(edges.select("v", "u"))
        least = both.groupBy("x").agg(F.least(F.min("y"), F.col("x")).alias("m"))
        large = both.where("y > x").join(least, "x").select(F.col("y").alias("v"), F.col("m").alias("u")).where("u < v").distinct()
        least = large.groupBy("v").agg(F.min("u").alias("m"))
        small = large.join(least, "v")
        edges = stored_table(
            small.select(F.col("u").alias("v"), F.col("m").alias("u")).where("u < v").unionAll(small.select("v", F.col("m").alias("u"))).distinct()
        )
        # Every step keeps the components and never raises a label, so an unchanged edge set is final.
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if now == mark:
            break
        mark = now
    stars = edges.groupBy(F.col("v").alias("id")).agg(F.min("u").alias("group"))
    return stars.unionAll(edges.select(F.col("u").alias("id"), F.col("u").alias("group")).distinct())


def shared_buckets(buckets: DataFrame) -> DataFrame:
    """``bucket, id, hub`` of the buckets that hold more than one item; ``hub`` is the bucket's smallest id.

    ``buckets(bucket, id)`` holds each distinct item once per bucket.
    """
    shared = buckets.groupBy("bucket").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub < last")
    return stored_table(buckets.join(shared.select("bucket", "hub"), "bucket").select("bucket", "id", "hub"))


def pairs_by_rare_runs(apart: DataFrame, runs: DataFrame, threshold: float, alike: Callable[[str, str], Column] | None = None) -> DataFrame:
    """Pairs ``(a, b)`` of ``apart(id, label)`` with different labels whose sets ``runs(id, runs)`` may reach the Jaccard similarity ``threshold``.

    Two such sets have a run in common among the rarest few of each. The smaller one
    shares at least ``2 * threshold / (1 + threshold)`` of its runs, so fewer of its
    runs need to be tried than of the larger one's. Copies of one text with changes of
    their own differ in their rarest runs, so those that lie below the threshold never meet, however many they are.

    ``alike`` drops pairs where they are found, so that they are never stored: it gets the names of two columns
    that hold a struct of the further columns of ``runs``, one for each side.
    """
    more = [c for c in runs.columns if c not in ("id", "runs")]
    wanted = runs.join(apart.select("id", "label").distinct(), "id")
    # A run that is not listed occurs once.
    counts = stored_table(wanted.select(F.explode("runs").alias("run")).groupBy("run").count().where("count > 1"))
    if counts.count() <= BROADCAST_RUNS:
        # The runs then stay where their set is, and only the rarest ones are ever moved.
        counts = F.broadcast(counts)
    taken = wanted.select("id", "label", F.struct(F.lit(0), *more).alias("more"), F.size("runs").alias("size"), F.explode("runs").alias("run"))
    rarity = Window.partitionBy("id").orderBy("count", "run")
    # The small constant guards whole numbers against rounding.
    among = lambda share: F.col("rank") <= F.floor(share * F.col("size") + 1e-6) + 1
    rare = stored_table(
        taken.join(counts, "run", "left").withColumn("count", F.coalesce("count", F.lit(1)))
        .withColumn("rank", F.row_number().over(rarity)).where(among(1 - threshold))
        .select("run", "id", "label", "more", "size", (F.col("size") - F.col("rank") + 1).alias("left"), among((1 - threshold) / (1 + threshold)).alias("few")))
    side = lambda df, name: df.select("run", *(F.col(c).alias(c + name) for c in ("id", "label", "more", "size", "left")))
    return (
        side(rare.where("few"), "1").join(side(rare, "2"), "run").where("label1 != label2 and struct(size1, id1) < struct(size2, id2)")
        # From their first common run on, two sets share at most what is left of the shorter rest.
        .where((1 + threshold) * F.least("left1", "left2") + 1e-6 >= threshold * (F.col("size1") + F.col("size2")))
        .where(F.lit(True) if alike is None else alike("more1", "more2"))
        .select(F.least("id1", "id2").alias("a"), F.greatest("id1", "id2").alias("b")).distinct()
    )


def similar_groups(
    members: DataFrame, verify: Callable[[DataFrame], DataFrame], candidates: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Groups of items linked by ``verify`` among those that share a bucket.

    ``members`` comes from ``shared_buckets``. First each
    item is held against the smallest id of each of its buckets, so a bucket of
    n copies costs n comparisons. What then lies in buckets with more than one
    group goes to ``candidates`` as ``(bucket, id, label)``; it returns the pairs
    still to compare, and must not miss a true link between two labels.
    ``verify`` keeps the true links of the pairs ``(a, b)``. Items without links
    are left out of the result ``(id, group)``.
    """
    first = stored_table(verify(members.where("hub < id").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()))
    groups = stored_table(components(first))

    # Pairs with the hub have been compared already.
    labelled = members.where("id > hub").join(groups, "id", "left").select("bucket", "id", F.coalesce("group", "id").alias("label"))
    mixed = labelled.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    still = stored_table(labelled.join(mixed.select("bucket"), "bucket"))
    rest = stored_table(verify(candidates(still)))
    if rest.isEmpty():
        return groups
    return components(groups.select(F.col("id").alias("a"), F.col("group").alias("b")).unionAll(rest.select("a", "b")))
