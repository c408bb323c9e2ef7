"""Nearest neighbours by inner product from vantage-point trees, one for each shard of vectors."""

from __future__ import annotations

import io
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

LEAF = 128
#: What rounding may add to a distance, in parts of the vectors' lengths.
SLACK = 1e-7


@dataclass
class VantageTree:
    """A tree over the different vectors of a shard.

    Largest inner product becomes smallest distance by one more coordinate, which brings all
    vectors of the shard to the same length. A node splits its points at their median distance
    from one of them. Copies of a vector are one point that lists all their ids.
    """

    points: np.ndarray
    ids: np.ndarray
    first: np.ndarray
    nodes: np.ndarray
    bounds: np.ndarray
    length: float

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> VantageTree:
        points, copy = np.unique(vectors, axis=0, return_inverse=True)
        order = np.lexsort((ids, copy.ravel()))
        ids, first = ids[order], np.concatenate(([0], np.cumsum(np.bincount(copy.ravel()))))
        norms = np.einsum("ij,ij->i", points, points)
        longest = norms.max()
        full = np.column_stack((points, np.sqrt(longest - norms)))
        place = np.random.default_rng(0).permutation(len(points))
        nodes: list[tuple[int, int, int, int]] = []
        bounds: list[tuple[float, float]] = []

        def split(low: int, high: int) -> int:
            """Order ``place[low:high]`` into a subtree; -1 for a leaf."""
            if high - low <= LEAF:
                return -1
            own = place[low:high]
            distance = np.linalg.norm(full[own] - full[own[0]], axis=1)
            middle = (high - low) // 2
            near = np.argpartition(distance[1:], middle - 1) + 1
            order = np.concatenate(([0], near))
            place[low:high], distance = own[order], distance[order]
            number = len(nodes)
            nodes.append((low, low + 1 + middle, -1, -1))
            bounds.append((distance[1:1 + middle].max(), distance[1 + middle:].min()))
            nodes[number] = (low, low + 1 + middle, split(low + 1, low + 1 + middle), split(low + 1 + middle, high))
            return number

        split(0, len(points))
        starts, ends = first[:-1][place], first[1:][place]
        moved = np.concatenate([ids[a:b] for a, b in zip(starts, ends)])
        return cls(points[place], moved, np.concatenate(([0], np.cumsum(ends - starts))),
                   np.array(nodes, np.int64).reshape(-1, 4), np.array(bounds).reshape(-1, 2), float(longest))

    def to_bytes(self) -> bytes:
        data = io.BytesIO()
        np.savez(data, points=self.points, ids=self.ids, first=self.first, nodes=self.nodes, bounds=self.bounds,
                 length=self.length)
        return data.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> VantageTree:
        with np.load(io.BytesIO(data)) as arrays:
            return cls(**{name: arrays[name] for name in arrays.files})

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, factor: float) -> pd.DataFrame:
        """``query_id, id, score``: each query's ``k`` best ids of this shard, its own left out."""
        return _Search(self, queries, k + 1, factor).ids(query_ids, k)


@dataclass
class _Search:
    """The best points found so far for many queries that walk a tree together."""

    tree: VantageTree
    queries: np.ndarray
    k: int
    factor: float
    scores: np.ndarray = field(init=False)
    found: np.ndarray = field(init=False)
    squares: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        shape = (len(self.queries), self.k)
        self.scores, self.found = np.full(shape, -np.inf), np.full(shape, -1)
        self.squares = np.einsum("ij,ij->i", self.queries, self.queries) + self.tree.length
        self.visit(0 if len(self.tree.nodes) else -1, 0, len(self.tree.points), np.arange(len(self.queries)))

    def distance(self, own: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self.squares[own] - 2 * scores, 0))

    def compare(self, low: int, high: int, own: np.ndarray) -> np.ndarray:
        """Put the points from ``low`` to ``high`` among the queries' best."""
        scores = self.queries[own] @ self.tree.points[low:high].T
        both = np.hstack((self.scores[own], scores))
        places = np.hstack((self.found[own], np.broadcast_to(np.arange(low, high), scores.shape)))
        best = np.argpartition(-both, self.k - 1, axis=1)[:, :self.k]
        last = np.take_along_axis(both, best, axis=1).min(axis=1)
        level = np.flatnonzero((last > -np.inf) & (np.count_nonzero(both >= last[:, None], axis=1) > self.k))
        if len(level):  # more points are level with the last place than fit: the smallest ids stay
            least = self.tree.ids[self.tree.first[:-1]][places[level]]
            best[level] = np.lexsort((least, -both[level]), axis=1)[:, :self.k]
        self.scores[own] = np.take_along_axis(both, best, axis=1)
        self.found[own] = np.take_along_axis(places, best, axis=1)
        return scores

    def visit(self, node: int, low: int, high: int, own: np.ndarray) -> None:
        """Search a subtree for the queries ``own``: first the half that each query lies in, then
        the other one, unless the triangle inequality shows that nothing better can be there."""
        if not len(own):
            return
        if node < 0:
            self.compare(low, high, own)
            return
        _, middle, inner, outer = self.tree.nodes[node].tolist()
        inner_most, outer_least = self.tree.bounds[node]
        away = self.distance(own, self.compare(low, low + 1, own)[:, 0])
        inside = away * 2 <= inner_most + outer_least
        self.visit(inner, low + 1, middle, own[inside])
        self.visit(outer, middle, high, own[~inside])
        worst = self.distance(own, self.scores.min(axis=1)[own]) + SLACK * np.sqrt(self.squares[own])
        self.visit(outer, middle, high, own[inside & ((outer_least - away) * self.factor <= worst)])
        self.visit(inner, low + 1, middle, own[~inside & ((away - inner_most) * self.factor <= worst)])

    def ids(self, query_ids: np.ndarray, k: int) -> pd.DataFrame:
        """The ids of the points found; of a point's copies, the smallest ones."""
        row, column = np.nonzero(self.found >= 0)
        point = self.found[row, column]
        times = np.minimum(self.tree.first[point + 1] - self.tree.first[point], k + 1)
        at = np.repeat(self.tree.first[point], times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        rows, ids = np.repeat(row, times), self.tree.ids[at]
        scores = np.repeat(np.einsum("ij,ij->i", self.queries[row], self.tree.points[point]), times)
        other = ids != query_ids[rows]
        rows, ids, scores = rows[other], ids[other], scores[other]
        order = np.lexsort((ids, -scores, rows))
        rows, ids, scores = rows[order], ids[order], scores[order]
        rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
        best = rank < k
        return pd.DataFrame({"query_id": query_ids[rows[best]], "id": ids[best], "score": scores[best]})


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, and one that isn't zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 20, key: str = "vec_id",
                       vector: str = "embedding", factor: float = 1.0, shard_rows: int = 16_384,
                       block_rows: int = 4_096) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows of largest inner product with each query.

    ``queries`` is a condition on ``vectors`` that picks the query rows; candidates are all rows
    but the query's own. Vectors that are null, zero, or hold null or non-finite components take
    no part, nor do rows with a null key; of rows with the same key one counts. Vectors meet only
    those of as many components. Ties go to the smaller key, fewer than ``k`` candidates are all
    returned.

    Rows are dealt over shards of about ``shard_rows`` by a hash of their key, so copies of a
    vector spread evenly, and each shard gets a tree. Blocks of about ``block_rows`` queries
    search every shard, and the best of all shards count. Half-spaces of a tree are left out
    where the triangle inequality, its distance multiplied by ``factor``, rules them out: 1 gives
    the exact result, larger factors search less and may miss some.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"),
                          queries.alias("asks")).where(F.col("id").isNotNull() & usable(F.col("vector"))) \
        .groupBy("id").agg(F.min(F.struct("vector", "asks")).alias("row")).select("id", "row.*") \
        .withColumn("width", F.size("vector"))
    counts = rows.agg(F.count("*").alias("rows"), F.count_if("asks").alias("queries")).first()
    shards, blocks = counts["rows"] // shard_rows + 1, counts["queries"] // block_rows + 1

    def build(group: pd.DataFrame) -> pd.DataFrame:
        tree = VantageTree.build(group["id"].to_numpy(), np.stack(group["vector"].to_numpy()))
        return pd.DataFrame({"width": group["width"].iloc[:1], "shard": group["shard"].iloc[:1], "tree": [tree.to_bytes()]})

    trees = rows.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")) \
        .groupBy("width", "shard").applyInPandas(build, "width int, shard int, tree binary") \
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = rows.where("asks").withColumn("block", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int")) \
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))

    def search(tree: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if tree.empty or block.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        return VantageTree.from_bytes(tree["tree"].iloc[0]).search(
            block["id"].to_numpy(), np.stack(block["vector"].to_numpy()), k, factor)

    found = trees.groupBy("width", "shard", "block").cogroup(asked.groupBy("width", "shard", "block")) \
        .applyInPandas(search, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", F.col("id").alias(key), "score")
