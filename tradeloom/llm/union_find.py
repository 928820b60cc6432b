"""Distributed union-find over an edge table using iterative joins. Edges and components are never collected."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.plans.sizing import has_rows
from tradeloom.plans.workspace import Materializer

# Broadcast threshold for tables of id pairs, and the approximate number of rows written per task.
SMALL_ROWS = 1_000_000


@dataclass(frozen=True)
class Forest:
    """Disjoint-set forest mapping each non-root ``node`` to its ``root``, in at most ``size`` rows."""

    table: DataFrame | None = None
    size: int = 0

    def find(self, rows: DataFrame, node: str, output_col: str) -> DataFrame:
        """Set ``output_col`` to the root of each row's ``node``, which is the smallest id in its component."""
        if self.table is None:
            return rows.withColumn(output_col, F.col(node))
        roots = self.table.toDF("found_node", "found_root").hint(
            "broadcast" if self.size <= SMALL_ROWS else "merge"
        )
        joined = rows.join(roots, F.col(node) == F.col("found_node"), "left")
        return joined.withColumn(output_col, F.coalesce("found_root", node)).drop(
            "found_node", "found_root"
        )

    def union(self, edges: DataFrame, store: Materializer) -> "Forest":
        """Return a forest in which the endpoints ``a`` and ``b`` of every edge share a root.

        Each iteration attaches every root to its smallest neighbour, compresses paths, and rewrites the edges
        to connect the new roots. The number of connected roots at least halves every two iterations.
        """
        forest = self
        edges = store(self._between_roots(edges))
        while n_edges := edges.count():
            new_roots = _materialise_forest(
                edges.groupBy("a").agg(F.min("b")), n_edges, store
            )._compressed(store)
            if forest.table is None:
                forest = new_roots
            else:
                merged = new_roots.find(forest.table, "root", "root").union(
                    new_roots.table
                )
                forest = _materialise_forest(merged, forest.size + n_edges, store)
            edges = store(
                new_roots._between_roots(edges).coalesce(n_edges // SMALL_ROWS + 1)
            )
        return forest

    def _between_roots(self, edges: DataFrame) -> DataFrame:
        """Return the distinct edges between different roots, with the larger in ``a`` and the smaller in ``b``."""
        root_edges = self.find(self.find(edges, "a", "a"), "b", "b").filter(
            F.col("a") != F.col("b")
        )
        return root_edges.select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
        ).distinct()

    def _compressed(self, store: Materializer) -> "Forest":
        """Compress paths by pointer jumping until every node points to a root. Each iteration halves the depth."""
        forest = self
        while has_rows(
            (grandparents := forest.find(forest.table, "root", "above")).filter(
                "above != root"
            )
        ):
            forest = _materialise_forest(
                grandparents.select("node", "above"), forest.size, store
            )
        return forest


def _materialise_forest(parents: DataFrame, size: int, store: Materializer) -> Forest:
    return Forest(
        store(parents.toDF("node", "root").coalesce(size // SMALL_ROWS + 1)), size
    )
