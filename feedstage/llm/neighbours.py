"""Find the stored vectors with the largest inner products, by counting hash collisions.

Every vector is projected on a few random lines and each block of vectors keeps
one sorted array per line. A query looks at a window around its own projection
on every line and widens all windows together, until they are as wide as the
distance of its worst neighbour so far asks for. Vectors that lie in many of the
windows at once are verified by their exact inner product. Widening the windows
re-uses the same arrays, so no table is built for each radius. The better the
neighbours that are known, the narrower the windows over the blocks that follow.

Largest inner products become smallest distances by giving every vector one
more coordinate that brings it to the length of the longest.

The vectors are dealt into a fixed number of slices. One task takes a group of
queries through all blocks of a slice, one after the other, and returns each
query's best of the slice; it holds the queries and one block at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICES = 8  # tasks that share the vectors for one group of queries
QUERIES = 4_000  # queries in a group
TOGETHER = 100  # … whose windows are widened together
BLOCK = 2_000  # vectors that are indexed at a time
LINES = 96
STEPS = 250  # windows begin and end at so many places of a sorted array
COLLISIONS = 60  # lines on which a vector must share the query's window to be verified
REACH = 0.93  # half a window's width, in radii: most vectors at that distance collide often enough
FIRST_RADIUS, WIDEN = 0.9, 1.2  # in lengths of the longest vector; by how much a round widens the windows
SLACK = 0.02  # … by which windows are wider, so that rounding never parts equal vectors


def _usable(vector: Column) -> Column:
    """Whether a vector has only finite components, not all zero."""
    size = F.aggregate(vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    return F.coalesce((size > 0) & (size < float("inf")), F.lit(False))


def _matrix(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    """The column ``vector`` in double precision, one vector a row."""
    column = rows["vector"]
    flat = (column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column).flatten()
    return flat.to_numpy(zero_copy_only=False).astype(float).reshape(len(rows), -1)


class _Search:
    """A group of queries on its way through blocks of vectors, with the best ``k`` met so far."""

    def __init__(self, queries: pa.Table, k: int, longest: float):
        self.ids, self.vectors, self.k, self.longest = queries["id"].to_numpy(), _matrix(queries), k, longest
        self.sizes = np.sqrt((self.vectors**2).sum(1))
        self.lines = np.random.default_rng(7).standard_normal((self.vectors.shape[1] + 1, LINES))
        self.places = (self.vectors * (longest / self.sizes)[:, None] @ self.lines[:-1]).T
        self.best = [(self.ids[:0], np.zeros(0)) for _ in self.ids]  # ids and scores, best first
        self.radius = np.full(len(self.ids), np.inf)  # the distance of each query's worst neighbour, once it has k

    def visit(self, block: pa.RecordBatch) -> None:
        """Look for better neighbours among some more vectors."""
        ids, vectors = block["id"].to_numpy(zero_copy_only=False), _matrix(block)
        short = np.sqrt(np.maximum(self.longest**2 - (vectors**2).sum(1), 0))
        places = (np.column_stack([vectors, short]) @ self.lines).T
        order = np.argsort(places, axis=1)
        arrays, steps = np.take_along_axis(places, order, axis=1), np.empty(order.shape, np.uint8)
        step = -(-len(ids) // STEPS)
        np.put_along_axis(steps, order, (np.arange(len(ids)) // step).astype(np.uint8)[None], axis=1)
        self.earlier, self.single = self.best.copy(), vectors.astype(np.float32)
        radius = self.radius.copy()
        for begin in range(0, len(radius), TOGETHER):
            # New queries start with windows that were wide enough for most others.
            known = self.radius[np.isfinite(self.radius)]
            first = np.quantile(known, 0.9) if len(known) else FIRST_RADIUS * self.longest
            waiting = np.arange(begin, min(begin + TOGETHER, len(radius)))
            radius[waiting] = np.where(np.isinf(radius[waiting]), max(first, SLACK * self.longest), radius[waiting])
            self._widen(waiting, radius, ids, vectors, arrays, steps)

    def _widen(
        self, waiting: np.ndarray, radius: np.ndarray, ids: np.ndarray, vectors: np.ndarray, arrays: np.ndarray, steps: np.ndarray,
    ) -> None:
        """Widen the windows of the queries ``waiting`` until no better neighbour is likely to lie outside."""
        step = -(-len(ids) // STEPS)
        while len(waiting):
            reach = REACH * radius[waiting] + SLACK * self.longest
            low, high = (
                np.stack([np.searchsorted(a, p, side) for a, p in zip(arrays, self.places[:, waiting] + sign * reach)], axis=1)
                for sign, side in ((-1, "left"), (1, "right"))
            )
            # A vector lies in a window when it is less than the window's width above its start; smaller steps wrap around.
            starts, widths = (low // step).astype(np.uint8)[:, :, None], (-(-high // step) - low // step).astype(np.uint8)[:, :, None]
            for query, start, width in zip(waiting.tolist(), starts, widths):
                if radius[query] >= 2 * self.longest:  # no vector is farther away
                    near = np.arange(len(ids))
                else:
                    near = np.flatnonzero(np.add.reduce((steps - start < width).view(np.uint8), axis=0, dtype=np.uint8) >= COLLISIONS)
                self._verify(query, ids, vectors, near)
            waiting = waiting[(self.radius[waiting] > radius[waiting]) & (radius[waiting] < 2 * self.longest)]
            radius[waiting] *= WIDEN

    def _verify(self, query: int, ids: np.ndarray, vectors: np.ndarray, near: np.ndarray) -> None:
        """Make the ``k`` best of a query those of earlier blocks and of the vectors ``near`` it in this one."""
        vector, (best_ids, best_scores) = self.vectors[query], self.earlier[query]
        near = near[ids[near] != self.ids[query]]
        # A product in single precision tells most vectors that can't be among the best.
        quick = self.single.take(near, axis=0) @ vector.astype(np.float32)
        least = max(
            best_scores[-1] if len(best_scores) == self.k else -np.inf,
            np.partition(quick, -self.k)[-self.k] if len(near) >= self.k else -np.inf,
        )
        near = near[quick >= least - 1e-4 * self.longest * self.sizes[query]]
        if len(near):
            found, scores = np.concatenate([best_ids, ids[near]]), np.concatenate([best_scores, (vectors[near] * vector).sum(1)])
            first = np.lexsort((found, -scores))[: self.k]
            self.best[query] = found[first], scores[first]
            if len(first) == self.k:
                cosine = scores[first[-1]] / (self.sizes[query] * self.longest)
                self.radius[query] = self.longest * np.sqrt(max(2 - 2 * cosine, 0))

    def result(self, schema: pa.Schema) -> pa.RecordBatch:
        ids, scores = (np.concatenate(column) for column in zip(*self.best))
        asked = np.repeat(self.ids, [len(found) for found, _ in self.best])
        return pa.record_batch([pa.array(c, t) for c, t in zip((asked, ids, scores), schema.types)], schema=schema)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding",
) -> DataFrame:
    """(query_id, rank, id, score): for each query its ``k`` nearest vectors found, by largest inner product.

    Scores are inner products in double precision; ties go to the smaller id.
    A query is not its own neighbour (rows with its id are left out), and gets
    all others if there are fewer than ``k``. Rows with a null id, with a null,
    zero or not entirely finite vector, or with another number of components
    than most have take no part. Of rows that share an id one counts, that with
    the smallest vector.
    """
    spark = vectors.sparkSession

    def cleaned(table: DataFrame) -> DataFrame:
        vector = F.col(vector_column)
        usable = table.where(F.col(id_column).isNotNull() & _usable(vector))
        return usable.groupBy(F.col(id_column).alias("id")).agg(F.min(vector).alias("vector"))

    stored, asked = cleaned(vectors), cleaned(queries)
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    size = F.size("vector")
    facts = stored.groupBy(size.alias("size")).agg(F.count(F.lit(1)).alias("n"), F.max(norm).alias("longest")).orderBy(F.desc("n"), "size").first()
    id_type = vectors.schema[id_column].dataType.simpleString()
    schema = f"query_id {id_type}, {id_column} {id_type}, score double"
    if facts is None:
        return spark.createDataFrame([], f"query_id {id_type}, rank int, {id_column} {id_type}, score double")
    dimensions, longest = facts["size"], facts["longest"]
    groups = -(-asked.count() // QUERIES) or 1

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def dealt(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    left = stored.where(size == dimensions).select("id", "vector", dealt(SLICES).alias("slice"), every(groups).alias("group"), F.lit(1).alias("kind"))
    right = asked.where(size == dimensions).select("id", "vector", every(SLICES).alias("slice"), dealt(groups).alias("group"), F.lit(0).alias("kind"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted: the queries of a group and slice, then the slice's vectors."""
        at, queries, running = None, [], None
        for batch in batches:
            keys = np.stack([batch[c].to_numpy() for c in ("group", "slice", "kind")])
            changes = np.flatnonzero((np.diff(keys) != 0).any(0)) + 1
            for begin, end in pairwise([0, *changes.tolist(), batch.num_rows]):
                if begin == end:
                    continue
                *cell, kind = keys[:, begin].tolist()
                if cell != at:
                    if running:
                        yield running.result(found_schema(batch))
                    at, queries, running = cell, [], None
                if kind == 0:
                    queries.append(batch.slice(begin, end - begin))
                elif queries:
                    running = running or _Search(pa.Table.from_batches(queries), k, longest)
                    for start in range(begin, end, BLOCK):
                        running.visit(batch.slice(start, min(BLOCK, end - start)))
        if running:
            yield running.result(found_schema(batch))

    def found_schema(batch: pa.RecordBatch) -> pa.Schema:
        id_field = batch.schema.field("id").type
        return pa.schema([("query_id", id_field), (id_column, id_field), ("score", pa.float64())])

    rows = left.unionByName(right).repartition("group", "slice").sortWithinPartitions("group", "slice", "kind")
    found = rows.mapInArrow(search, schema)
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), id_column)
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select("query_id", "rank", id_column, "score")
