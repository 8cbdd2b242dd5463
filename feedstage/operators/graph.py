"""Connected components of an undirected graph given as an edge DataFrame.

Every round contracts the graph: each node moves to the neighbour that comes
first in a random order (a hash of the node), unless it comes first itself, and
edges are redrawn between the places their ends moved to. The edges left shrink
by a constant factor per round on average, whatever the graph's shape, until
none are left. The only per-node state is a minimum, so a hub node (one shared
id linked to very many others) is a hot join key handled by adaptive skew-join
splitting, never a list held in one task.

Each round's tables are written and read again. That cuts lineage and gives the
next round their true sizes: Spark estimates a join at the product of its sides,
and a checkpoint keeps that estimate, so over the rounds the number itself would
outgrow the driver's memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedstage.session import run_folder


def _turn(node: str) -> Column:
    return F.struct(F.xxhash64(node).alias("turn"), F.col(node).alias("node"))


def _written(table: DataFrame, folder: str) -> DataFrame:
    """The table written and read again, uncompressed so that its files are about as large as its rows."""
    table.write.option("compression", "none").parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """(node, component): each node labelled with the smallest node id of its component.

    ``edges`` has columns ``src`` and ``dst`` of one type; edges with a null end
    are ignored. ``nodes`` (column ``node``) adds nodes that may have no edges.
    """
    folder = run_folder(edges.sparkSession, "components")
    known = _written(edges.select("src", "dst").where(F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct(), f"{folder}/edges")
    left = known.where(F.col("src") != F.col("dst"))
    moves = []
    while not left.isEmpty():
        both = left.union(left.select("dst", "src"))
        move = _written(both.groupBy(F.col("src").alias("node")).agg(F.min(_turn("dst")).alias("first")).select(
            "node", F.least("first", _turn("node"))["node"].alias("to")
        ), f"{folder}/moves-{len(moves)}")
        moves.append(move)
        left = _written(
            left.join(move.select(F.col("node").alias("src"), F.col("to").alias("a")), "src")
            .join(move.select(F.col("node").alias("dst"), F.col("to").alias("b")), "dst")
            .where(F.col("a") != F.col("b"))
            .select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst"))
            .distinct(), f"{folder}/left-{len(moves)}",
        )
    placed = known.select(F.col("src").alias("node")).union(known.select("dst"))
    if nodes is not None:
        placed = placed.union(nodes.select("node").where(F.col("node").isNotNull()))
    placed = placed.distinct().withColumn("place", F.col("node"))
    if moves:
        # From the last round back, so that a round's nodes are looked up once and not again in every later round.
        last = moves.pop()
        while moves:
            later = last.select(F.col("node").alias("to"), F.col("to").alias("end"))
            last = moves.pop().join(later, "to", "left").select("node", F.coalesce("end", "to").alias("to"))
        placed = placed.join(last, "node", "left").select("node", F.coalesce("to", "place").alias("place"))
    placed = _written(placed, f"{folder}/placed")
    smallest = placed.groupBy("place").agg(F.min("node").alias("component"))
    return placed.join(smallest, "place").select("node", "component")


def account_consolidation_groups(links: DataFrame) -> DataFrame:
    """Accounts grouped through shared consolidation ids.

    ``links`` is (provideraccountid, consolidationid), both trimmed and
    non-blank. Account and consolidation ids are kept apart in the graph by a
    prefix.
    """
    pairs = links.select("provideraccountid", "consolidationid").distinct()
    edges = pairs.select(
        F.concat(F.lit("A:"), "provideraccountid").alias("src"), F.concat(F.lit("C:"), "consolidationid").alias("dst")
    )
    comp = connected_components(edges)
    accounts = comp.where(F.col("node").startswith("A:")).select(
        F.substring("node", 3, 1 << 30).alias("provideraccountid"), "component"
    )
    groups = accounts.groupBy("component").agg(
        F.min("provideraccountid").alias("group_id"), F.count(F.lit(1)).alias("group_size")
    )
    return accounts.join(groups, "component").select("provideraccountid", "group_id", "group_size")


def security_identity_groups(identifiers: DataFrame) -> DataFrame:
    """Cusips grouped through isin and sedol values reported with them.

    ``identifiers`` is (cusip, isin, sedol), trimmed, upper-cased, blanks NULL.
    Each line links its non-blank identifiers; an isin and a sedol with equal
    text are different nodes.
    """
    tagged = identifiers.select(
        F.when(F.col("cusip").isNotNull(), F.concat(F.lit("C:"), "cusip")).alias("c"),
        F.when(F.col("isin").isNotNull(), F.concat(F.lit("I:"), "isin")).alias("i"),
        F.when(F.col("sedol").isNotNull(), F.concat(F.lit("S:"), "sedol")).alias("s"),
    ).distinct().checkpoint(eager=True)
    hub = F.coalesce("c", "i", "s")
    edges = (
        tagged.select(hub.alias("src"), F.col("i").alias("dst"))
        .unionByName(tagged.select(hub.alias("src"), F.col("s").alias("dst")))
        .where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    )
    nodes = tagged.select(F.col("c").alias("node")).where(F.col("node").isNotNull())
    comp = connected_components(edges, nodes)
    cusips = comp.where(F.col("node").startswith("C:")).select(
        F.substring("node", 3, 1 << 30).alias("cusip"), "component"
    )
    groups = cusips.groupBy("component").agg(F.min("cusip").alias("group_id"), F.count(F.lit(1)).alias("n_cusips"))
    return cusips.join(groups, "component").select("cusip", "group_id", "n_cusips")
