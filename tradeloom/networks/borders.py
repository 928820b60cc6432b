"""All-pairs shortest paths over land borders, by a breadth-first search from all countries at once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.operators.gravity import expand_pair_directions
from tradeloom.plans.frames import union_by_name
from tradeloom.plans.sizing import has_rows, broadcast_if_small
from tradeloom.plans.workspace import materialize

_PATH_KEY = ["origin", "destination"]


def count_border_crossings(gravity: DataFrame) -> DataFrame:
    """Return the minimum number of crossings (``borders``) for each ordered pair of countries connected by land."""
    neighbours = materialize(
        expand_pair_directions(gravity.filter("contig = 1")).select(*_PATH_KEY)
    )
    edges = broadcast_if_small(neighbours.toDF("via", "destination"))
    frontiers = [neighbours]
    while has_rows(frontiers[-1]):
        candidates = (
            frontiers[-1]
            .toDF("origin", "via")
            .join(edges, "via")
            .filter("origin != destination")
        )
        # The graph is undirected, so any already visited candidate must be in the last two frontiers.
        grouped_paths = union_by_name([candidates, *frontiers[-2:]]).groupBy(*_PATH_KEY)
        unvisited = grouped_paths.agg(
            F.every(F.col("via").isNotNull()).alias("is_new")
        ).filter("is_new")
        frontiers.append(materialize(unvisited.select(*_PATH_KEY)))
    return union_by_name(
        frontier.withColumn("borders", F.lit(depth))
        for depth, frontier in enumerate(frontiers, 1)
    )
