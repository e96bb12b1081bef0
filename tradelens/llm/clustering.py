"""Clusters of embeddings around centroids, with exact whole-number arithmetic.

Each round searches the nearest centroid of every vector through a
vantage-point tree, which is built anew from the round's centroids and
broadcast. A node holds one centroid, the vantage point, and splits the others
by their distance from it. A vector visits nodes in the order of their least
possible distance, and stops once none can be as near as the best centroid
found. The bound is inclusive, so equally near centroids are all seen and the
smallest number wins.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.tables import whole_rows, written
from tradelens.llm.vectors import matrix, total

#: Vector entries a search handles at once, for bounded memory.
_BLOCK = 1 << 22


class VantageTree:
    """Nearest centroid by squared Euclidean distance, in whole numbers."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = np.asarray(centroids, np.int64)
        #: Per node: its centroid, and for each child the node and the range of its centroids' distances.
        self.points: list[int] = []
        self.children: list[list[tuple[int, float, float]]] = []
        self._grow(np.arange(len(self.centroids)))

    def _grow(self, members: np.ndarray) -> int:
        node = len(self.points)
        self.points.append(int(members[0]))
        self.children.append([])
        others = members[1:]
        if len(others):
            away = np.sqrt(np.square(self.centroids[others] - self.centroids[members[0]]).sum(1))
            order = np.argsort(away, kind="stable")
            half = (len(others) + 1) // 2
            for part in (order[:half], order[half:]):
                if len(part):
                    reach = (float(away[part].min()), float(away[part].max()))
                    self.children[node].append((self._grow(others[part]), *reach))
        return node

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each vector's nearest centroid, and the squared distance."""
        rows = max(1, _BLOCK // max(len(self.points), x.shape[1]))
        found = [self._search(x[i : i + rows]) for i in range(0, len(x), rows)] or [self._search(x)]
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])

    def _search(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        number, best = np.full(len(x), len(self.points)), np.full(len(x), np.iinfo(np.int64).max)
        bounds = np.full((len(x), len(self.points)), np.inf)
        bounds[:, 0] = 0
        open_ = np.arange(len(x))
        while len(open_):
            nodes = bounds[open_].argmin(1)
            # Distances from the root are rounded; the slack keeps the bound inclusive.
            near = bounds[open_, nodes] <= np.sqrt(best[open_]) * (1 + 1e-9) + 1e-9
            open_, nodes = open_[near], nodes[near]
            for node in np.unique(nodes):
                own = open_[nodes == node]
                squared = np.square(x[own] - self.centroids[self.points[node]]).sum(1)
                wins = (squared < best[own]) | ((squared == best[own]) & (self.points[node] < number[own]))
                best[own[wins]], number[own[wins]] = squared[wins], self.points[node]
                away = np.sqrt(squared)
                for child, least, most in self.children[node]:
                    bounds[own, child] = np.maximum(bounds[own, node], np.maximum(away - most, least - away))
                bounds[own, node] = np.inf
        return number, best


def first_by_hash(table: DataFrame, key: str, vector: str, count: int, salt: str) -> list[list[int]]:
    """The vectors of the ``count`` rows whose salted keys have the smallest SHA-256, in that order.

    Rows with a null key come last, and equal keys follow their vectors.
    """
    name = F.sha2(F.concat(F.lit(salt), F.col(key).cast("string")), 256)
    rows = table.select(name.alias("hash"), F.col(vector).alias("x")).orderBy(F.col("hash").asc_nulls_last(), "x").limit(count)
    return [r.x for r in rows.collect()]


class Clusters(NamedTuple):
    """``rows`` holds ``doc``, ``cluster`` and ``distance`` (squared)."""

    rows: DataFrame
    centroids: np.ndarray


def cluster_vectors(
    table: DataFrame, vector: str, seeds: Sequence[Sequence[int]], rounds: int = 10, carry: Sequence[str] | None = None
) -> Clusters:
    """Assign each vector of whole numbers to one of ``len(seeds)`` clusters.

    Every round assigns all vectors to the nearest centroid (ties: the smaller
    number) and moves each centroid to the floor of its vectors' mean, entry by
    entry. A centroid without vectors stays. Vectors are then assigned once more.

    Vectors must be as long as the seeds, without nulls, and squared distances
    must fit 64 bits. Repeated rows count as often as they occur. An empty
    table gives no rows, whatever the seeds.
    """
    rows = written(whole_rows(table, carry, x=table[vector].cast("array<long>")), "cluster-rows")
    centroids = np.array(seeds, np.int64)
    context = table.sparkSession.sparkContext
    if not len(centroids):
        none = rows.limit(0)
        return Clusters(none.select("doc", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids)
    for _ in range(rounds):
        tree = context.broadcast(VantageTree(centroids))

        def sums(x: np.ndarray) -> np.ndarray:
            """Per cluster: the sum of its vectors, then their number."""
            number, _ = tree.value.nearest(x)
            out = np.zeros((len(tree.value.centroids), x.shape[1] + 1), np.int64)
            for c in np.unique(number):
                own = x[number == c]
                out[c] = [*own.sum(0), len(own)]
            return out

        found = total(rows, "x", sums)
        if found is None:
            break
        used = found[:, -1] > 0
        centroids = centroids.copy()
        centroids[used] = found[used, :-1] // found[used, -1:]

    tree = context.broadcast(VantageTree(centroids))

    @F.arrow_udf("struct<cluster: int, distance: long>")
    def assign(x: pa.Array) -> pa.Array:
        number, squared = tree.value.nearest(matrix(x))
        return pa.StructArray.from_arrays([pa.array(number, pa.int32()), pa.array(squared, pa.int64())], ["cluster", "distance"])

    return Clusters(rows.select("doc", assign("x").alias("a")).select("doc", "a.cluster", "a.distance"), centroids)
