"""A Merkle manifest of a dataset: one digest that stands for all its rows, with a proof for each.

The leaves of a source are hashed in runs of three, level by level, up to the source's
subroot; the subroots are hashed alike up to the root. Levels are built in bands of six: a
band meets in groups of at most 729 nodes, and every node of a stored band has its siblings
on the way up and a link to its ancestor in the next band. A recursive query climbs these
links from all leaves at once, appends the siblings and folds the digest that each row has
now. Where the result is not the root, the row has changed.

Digests are lower-case hexadecimal SHA-256; inputs are concatenated as text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demand_analytics.llm.texts import stored

#: Nodes hashed together, and levels built and climbed in one step.
RUN, BAND = 3, 6
GROUP = RUN ** BAND

#: The tree over all sources; names of source trees are empty or begin with "=".
TOP = "/"

#: Recursive queries stop at a number of rows meant for mistakes; here each leaf gives some.
#: Their rows are dealt out evenly after each step, so no partition needs to be split.
CLIMB_SETTINGS = {"spark.sql.cteRecursionRowLimit": "-1", "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "false"}


@dataclass
class Manifest:
    """``leaves`` and ``nodes`` with their links, each source's ``subroots``, and the ``root`` (null without rows)."""

    leaves: DataFrame
    nodes: DataFrame
    subroots: DataFrame
    root: str | None


def digest(*values: Column) -> Column:
    """The digest of a row: each value as its UTF-8 length, a colon and the value; ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]),
                  256)


def _placed(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their ``place`` from 0 in their ``tree`` and its ``size``.

    Rows are sorted over all tasks and numbered there; what stands before a task in a tree
    is added from one count for each task and tree, so a tree may span any number of tasks.
    """
    task = F.shiftright("_number", 33)
    sorted_rows = stored(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn(
        "_number", F.monotonically_increasing_id()), "sorted")
    tree = Window.partitionBy("tree")
    before = tree.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    counts = sorted_rows.groupBy("tree", task.alias("_task")).agg(F.count("*").alias("_n"), F.min("_number").alias("_first"))
    counts = counts.select("tree", "_task", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
                           F.sum("_n").over(tree).alias("size"))
    return sorted_rows.withColumn("_task", task).join(counts, ["tree", "_task"]).withColumn(
        "place", F.col("_number") - F.col("_first") + F.col("_before")).drop("_task", "_number", "_first", "_before")


def _next_level(hashes: Column) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.size(hashes) - 1) / RUN).cast("int"))
    return F.transform(runs, lambda i: F.sha2(F.array_join(F.slice(hashes, i * RUN + 1, F.lit(RUN)), ""), 256))


def _siblings(levels: Column, place: Column) -> Column:
    """For each level below the last, the other nodes of the run, as those before and those after."""

    def at(level: Column, k: Column) -> Column:
        own = F.floor(place / F.pow(F.lit(RUN), k)).cast("int")
        first = own - own % RUN
        return F.struct(F.unhex(F.array_join(F.slice(level, first + 1, own % RUN), "")).alias("before"),
                        F.unhex(F.array_join(F.slice(level, own + 2, first + RUN - own - 1), "")).alias("after"))

    return F.transform(F.slice(levels, 1, F.size(levels) - 1), at)


def _band(nodes: DataFrame, number: int) -> tuple[DataFrame, DataFrame]:
    """Build up to ``BAND`` levels over ``tree``, ``place``, ``size``, ``hash`` and ``entry``.

    Returns the nodes with their siblings and link ``up``, and the nodes of the next band.
    """
    rises = F.size(F.filter(F.array(*[F.lit(RUN ** k) for k in range(BAND)]), lambda width: width < F.col("size")))
    groups = nodes.groupBy("tree", F.floor(F.col("place") / GROUP).alias("group")).agg(
        F.array_sort(F.collect_list(F.struct("place", "hash", "entry"))).alias("members"), F.first("size").alias("size"))
    levels = F.aggregate(F.array_repeat(F.lit(0), rises), F.array(F.col("members.hash")),
                         lambda built, _: F.concat(built, F.array(_next_level(F.element_at(built, -1)))))
    built = stored(groups.select("tree", "group", "size", "members", levels.alias("levels")), "levels")
    done = F.col("size") <= GROUP
    up = F.struct(F.when(done & (F.col("tree") == TOP), None).otherwise(F.col("tree")).alias("tree"),
                  F.when(done, -1).otherwise(number + 1).alias("band"), F.when(done, 0).otherwise(F.col("group")).alias("place"))
    members = built.select("tree", up.alias("up"), F.explode(F.transform("members", lambda m, i: F.struct(
        m["place"].alias("place"), m["hash"].alias("hash"), m["entry"].alias("entry"),
        _siblings(F.col("levels"), i).alias("path")))).alias("m")).select(
        F.struct("tree", F.lit(number).alias("band"), F.col("m.place").alias("place")).alias("node"), "up", "m.hash", "m.entry", "m.path")
    return members, built.select("tree", F.col("group").alias("place"), F.ceil(F.col("size") / GROUP).alias("size"),
                                 F.element_at(F.element_at("levels", -1), 1).alias("hash"), F.lit(None).cast("int").alias("entry"))


def _grown(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All bands over ``nodes``, and ``tree`` and ``hash`` of the roots."""
    bands, roots = [], None
    while True:
        members, above = _band(nodes, len(bands))
        bands.append(members)
        finished = above.where("size = 1").select("tree", "hash")
        roots = finished if roots is None else roots.union(finished)
        nodes = above.where("size > 1")
        if nodes.isEmpty():
            return bands, roots


def build(entries: DataFrame, source: str, order: str, leaf: str) -> Manifest:
    """The manifest over ``entries``, whose columns all stay with their leaves.

    ``source`` names the column of the source (null is a source of its own, and the first),
    ``order`` the one that leaves of a source ascend by (nulls first) and ``leaf`` the one with
    each row's digest. Rows that tie are ordered by digest; equal ones are leaves of their own.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    rows = stored(entries.select(tree.alias("tree"), F.col(order).alias("order"), F.col(leaf).alias("hash"),
                                 F.struct("*").alias("entry")), "leaves")
    (leaves, *inner), subroots = _grown(_placed(rows, "order", "hash").drop("order"))
    subroots = stored(subroots, "subroots")
    over = subroots.select(F.lit(TOP).alias("tree"), F.col("tree").alias("entry"), "hash")
    top, roots = _grown(_placed(over, "entry"))
    # A subroot is the last node of its own tree and a leaf of the tree above.
    source_end = F.struct(F.col("entry").alias("tree"), F.lit(-1).alias("band"), F.lit(0).cast("long").alias("place"))
    nodes = top[0].select(source_end.alias("node"), "up", "path")
    for band in [*inner, *top[1:]]:
        nodes = nodes.union(band.select("node", "up", "path"))
    root = roots.first()
    return Manifest(leaves, stored(nodes, "nodes"), subroots, root and root.hash)


@contextmanager
def _climb_settings(spark: SparkSession) -> Iterator[None]:
    before = {key: spark.conf.get(key) for key in CLIMB_SETTINGS}
    try:
        for key, value in CLIMB_SETTINGS.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


CLIMB_SQL = """
WITH RECURSIVE climb AS (
    SELECT entry, leaf, tree, up, {fold_leaf} AS folded, {append_leaf} AS proof FROM {leaves}
    UNION ALL
    SELECT c.entry, c.leaf, c.tree, n.up, {fold_node}, {append_node}
    FROM climb c JOIN {nodes} n ON c.up.tree = n.node.tree AND c.up.band = n.node.band AND c.up.place = n.node.place
)
SELECT entry, leaf, tree, folded, proof FROM climb WHERE up.tree IS NULL
"""


def _fold(digest_now: str, path: str) -> str:
    return f"aggregate({path}, {digest_now}, (h, s) -> sha2(concat(lower(hex(s.before)), h, lower(hex(s.after))), 256))"


def _append(proof: str, path: str) -> str:
    return f"aggregate({path}, {proof}, (p, s) -> concat(p, s.before, s.after))"


def proofs(manifest: Manifest, now: str, keep: Sequence[str]) -> DataFrame:
    """Climb from every leaf with the digest that its row has ``now`` (a column of the entries).

    Returns the entries' columns to ``keep`` as ``entry``, with ``leaf``, ``subroot``, ``folded``
    (the root as it follows from the digest and the siblings) and ``proof``, the siblings'
    32-byte digests from the leaf up, each run from left to right.
    """
    leaves = manifest.leaves.select(
        F.struct(*[F.col("entry").getField(c).alias(c) for c in keep]).alias("entry"), F.unhex("hash").alias("leaf"),
        F.col("entry").getField(now).alias("now"), F.col("node.tree").alias("tree"), "up", "path")
    spark = leaves.sparkSession
    sql = (CLIMB_SQL.replace("{fold_leaf}", _fold("now", "path")).replace("{append_leaf}", _append("X''", "path"))
           .replace("{fold_node}", _fold("c.folded", "n.path")).replace("{append_node}", _append("c.proof", "n.path")))
    with _climb_settings(spark):
        climbed = stored(spark.sql(sql, leaves=leaves, nodes=manifest.nodes), "proofs")
    subroots = manifest.subroots.select("tree", F.col("hash").alias("subroot"))
    return climbed.join(subroots, "tree").select("entry", F.lower(F.hex("leaf")).alias("leaf"), "subroot", "folded", "proof")
