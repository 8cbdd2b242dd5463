"""A Merkle manifest: one digest for a whole table, and for every row a short proof that it belongs.

Rows are leaves of one tree per group, such as a language, and the groups'
roots are leaves of a tree above them. Every ``fan`` neighbours are hashed into
one node until one node is left.

The trees are stored by content: a record is found by a node's digest and holds
the nodes below it, ``LEVELS`` levels at a time. A proof is read from the root
down. The digits of a leaf's rank say which child comes next, and the children
not taken are collected. Leaves with the same first digits travel as one
request, so only the last step handles a row for every leaf.

All of it is DataFrame functions. Ranks come from a range-partitioned sort and
the partitions' sizes, so a group may hold any share of the rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedstage.session import run_folder

LEVELS = 10  # levels of a tree in one record


def row_digest(*fields: Column) -> Column:
    """SHA-256 of a row's fields, each as its length in UTF-8 bytes, a colon and its text; a null is ``-``."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _saved(table: DataFrame, name: str) -> DataFrame:
    folder = run_folder(table.sparkSession, name)
    table.write.parquet(folder)
    return table.sparkSession.read.parquet(folder)


def _ranked(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``place``, the rank from 0 within the column ``tree``, and ``size``, the tree's number of rows."""
    ordered = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ordered = _saved(ordered.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")), "ordered-leaves")
    parts = ordered.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part")) - F.col("n")
    parts = parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return ordered.join(parts, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop("part", "at", "shift")


@dataclass
class _Tiers:
    """Trees cut into records of ``LEVELS`` levels, the lowest tier first, and every tree's root."""

    records: list[DataFrame]  # digest, levels: the record's nodes, level by level from the bottom
    roots: DataFrame  # tree, digest


@dataclass
class Manifest:
    """The digest of a table, its leaves in order and the records that lead to them."""

    root: str | None  # null for a table without rows
    fan: int
    leaves: DataFrame  # row, tree, place, digest
    trees: _Tiers
    groups: DataFrame  # tree, place in the tree above, digest
    above: _Tiers


def _join_digests(digests: Column) -> Column:
    return F.array_join(digests, "")


def _parents(nodes: Column, fan: int) -> Column:
    runs = F.sequence(F.lit(0), F.ceil(F.size(nodes) / fan).cast("int") - 1)
    return F.transform(runs, lambda i: F.sha2(_join_digests(F.slice(nodes, i * fan + 1, F.lit(fan))), 256))


def _grow(nodes: DataFrame, fan: int) -> _Tiers:
    """Hash the nodes (tree, place, size, digest) upwards until every tree has one left."""
    width, records = fan**LEVELS, []
    while True:
        folds = sum((F.when(F.col("size") > fan**k, 1).otherwise(0) for k in range(LEVELS)), F.lit(0))
        bottom = F.transform(F.array_sort(F.collect_list(F.struct("place", "digest"))), lambda n: n["digest"])
        runs = nodes.groupBy("tree", "size", F.floor(F.col("place") / width).alias("run")).agg(bottom.alias("nodes"))
        levels = F.aggregate(
            F.array_repeat(F.lit(0), folds), F.array("nodes"), lambda done, _: F.concat(done, F.array(_parents(F.element_at(done, -1), fan)))
        )
        tier = _saved(runs.select("tree", "size", "run", levels.alias("levels")).withColumn("digest", F.element_at("levels", -1)[0]), "digest-records")
        records.append(tier.select("digest", "levels"))
        nodes = tier.select("tree", F.col("run").alias("place"), F.ceil(F.col("size") / width).alias("size"), "digest")
        if nodes.where("size > 1").isEmpty():
            return _Tiers(records, nodes.select("tree", "digest"))


def build_manifest(leaves: DataFrame, digest: str, group: str, order: str, fan: int = 2) -> Manifest:
    """The manifest of rows whose digests are in the column ``digest``.

    Each value of ``group`` has its own tree, in which rows ascend by ``order``
    and then by digest; nulls come first in either column, and form one group.
    Repeated rows are leaves of their own. A single leaf is its tree's root.
    """
    rows = leaves.select(
        F.struct(*leaves.columns).alias("row"), F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        F.col(order).alias("order"), F.col(digest).alias("digest"),
    )
    ranked = _ranked(rows, "order", "digest").drop("order")
    trees = _grow(ranked.drop("row"), fan)
    groups = _ranked(trees.roots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), "name")
    above = _grow(groups.drop("name"), fan)
    root = above.roots.first()
    return Manifest(root and root["digest"], fan, ranked.drop("size"), trees, groups.select(F.col("name").alias("tree"), "place", "digest"), above)


def _siblings(levels: Column, place: Column, fan: int) -> Column:
    """What a descent to ``place`` at the record's bottom leaves aside, from the top: the digests left and right of the path."""
    powers = F.array(*[F.lit(fan**k).cast("long") for k in range(LEVELS)])

    def aside(k: Column) -> Column:
        at = F.floor(F.pmod(place, F.lit(fan**LEVELS)) / powers[k]).cast("int")
        digit, nodes = at % fan, levels[k]
        return F.struct(
            _join_digests(F.slice(nodes, at - digit + 1, digit)).alias("left"), _join_digests(F.slice(nodes, at + 2, fan - 1 - digit)).alias("right"),
        )

    return F.transform(F.sequence(F.size(levels) - 2, F.lit(0)), aside)


def _descend(requests: DataFrame, reached: DataFrame, records: DataFrame, fan: int) -> DataFrame:
    """One record further down: ``requests`` (tree, place, …) with the digest found there and the path to it.

    ``reached`` has the records' digests and the paths to them, by tree and run, and the tree's root in ``top``.
    """
    levels, width = F.col("levels"), fan**LEVELS
    found = reached.join(records.dropDuplicates(["digest"]), "digest").drop("digest")
    here = requests.withColumn("run", F.floor(F.col("place") / width)).join(found, ["tree", "run"])
    segment = F.when(F.size(levels) > 1, F.concat("path", _siblings(levels, F.col("place"), fan))).otherwise(F.col("path"))
    digest = levels[0][F.pmod("place", F.lit(width)).cast("int")]
    return here.select(*requests.columns, "top", digest.alias("digest"), segment.alias("path"))


def _walk(requests: DataFrame, roots: DataFrame, tiers: _Tiers, fan: int) -> DataFrame:
    """Requests (tree, place, …) followed from their trees' roots (tree, digest, path) to the bottom."""
    reached = roots.withColumn("run", F.lit(0).cast("long")).withColumn("top", F.col("digest"))
    for tier in range(len(tiers.records) - 1, -1, -1):
        if tier:
            asked = requests.select("tree", F.floor(F.col("place") / fan ** (LEVELS * tier)).alias("place")).distinct()
        else:
            asked = requests
        reached = _descend(asked, reached, tiers.records[tier], fan)
        if tier:
            reached = reached.withColumnRenamed("place", "run")
    return reached


def prove_rows(manifest: Manifest, leaves: DataFrame | None = None) -> DataFrame:
    """(row, digest, group_root, proof): every leaf asked for, or all, with the digests that lead from it to the root.

    ``proof`` lists from the leaf's level upwards what stands ``left`` and
    ``right`` of the path, as joined digests, empty where nothing does.
    ``leaves`` are rows of ``manifest.leaves``.
    """
    spark, fan = manifest.leaves.sparkSession, manifest.fan
    asked = (manifest.leaves if leaves is None else leaves).select("tree", "place", "row")
    names = asked.select(F.col("tree").alias("name")).distinct().join(manifest.groups.withColumnRenamed("tree", "name"), "name")
    start = spark.createDataFrame([("", manifest.root)], "tree string, digest string").withColumn(
        "path", F.array().cast("array<struct<left:string,right:string>>")
    )
    groups = _walk(names.select(F.lit("").alias("tree"), "place", "name"), start, manifest.above, fan)
    roots = groups.select(F.col("name").alias("tree"), "digest", "path")
    return _walk(asked, roots, manifest.trees, fan).select(
        "row", "digest", F.col("top").alias("group_root"), F.reverse("path").alias("proof")
    )


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and a proof lead to; equal to the manifest's root only for an unchanged row."""
    return F.aggregate(proof, leaf, lambda digest, level: F.sha2(F.concat(level["left"], digest, level["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests in a proof, from the leaf's level upwards and from left to right."""
    return F.sha2(_join_digests(F.transform(proof, lambda level: F.concat(level["left"], level["right"]))), 256)
