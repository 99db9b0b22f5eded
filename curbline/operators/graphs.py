"""Iterative, join-based algorithms that process many graphs at once, such as one per year.

``edges`` has one row per edge, with non-null ``graph``, ``source`` and ``target`` columns and, for weighted
algorithms, a positive ``weight``. Intermediate results are checkpointed to the shared directory to truncate the
lineage, and are deleted at the end.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement, pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.sources.tables import create_small_table
from curbline.sources.workspace import Store, materialize, scratch_tables

_NODE_KEYS = ["graph", "node"]
_STEPS_PER_CHECKPOINT = 8
_MAX_CHECKPOINTS = 200


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute weighted PageRank as ``graph, node, score``. Dangling nodes redistribute their score uniformly.

    That redistribution only rescales the solution, so it is omitted: ``visits = 1 + damping * received`` is solved
    and then normalized to sum to one. Every few steps, the iteration restarts from the combination of its iterates
    with the smallest residual (reduced rank extrapolation), which saves about 75% of the steps. The residual bounds
    the relative error of every score and must fall to ``tolerance``. Only a few sums per graph are collected.
    """
    iterates = [f"visits_{step}" for step in range(_STEPS_PER_CHECKPOINT + 1)]
    deltas = [f"({current} - {previous})" for previous, current in pairwise(iterates)]
    inner_products = [
        F.expr(f"sum({a} * {b})") for a, b in combinations_with_replacement(deltas, 2)
    ]
    weighted_sum = " + ".join(
        f"weights[{step}] * {name}" for step, name in enumerate(iterates[1:])
    )
    spark = edges.sparkSession
    weights_schema = f"graph {dict(edges.dtypes)['graph']}, weights array<double>"

    with scratch_tables(spark, "page-rank") as store:
        transitions = store(_transition_weights(store(edges), damping))
        visits = transitions.filter("own = 1").selectExpr(*_NODE_KEYS, "1D AS visits_0")
        for _ in range(_MAX_CHECKPOINTS):
            for name in iterates[1:]:
                visits = _propagate_visits(visits, transitions, name)
            visits = store(visits)
            solutions = {
                graph: _min_residual_weights(sums)
                for graph, *sums in visits.groupBy("graph")
                .agg(*inner_products)
                .collect()
            }
            weights = create_small_table(
                spark,
                [(graph, coeffs) for graph, (coeffs, _) in solutions.items()],
                weights_schema,
            )
            visits = visits.join(weights, "graph").selectExpr(
                *_NODE_KEYS, f"{weighted_sum} AS visits_0"
            )
            if all(residual <= tolerance for _, residual in solutions.values()):
                with_totals = visits.join(
                    visits.groupBy("graph").agg(F.sum("visits_0").alias("total")),
                    "graph",
                )
                return materialize(
                    with_totals.selectExpr(*_NODE_KEYS, "visits_0 / total AS score"),
                    "scores",
                )
    raise RuntimeError(f"PageRank did not come within {tolerance}")


def _transition_weights(edges: DataFrame, damping: float) -> DataFrame:
    """Compute each edge's damped transition weight (``share``) and add a zero-weight self-loop (``own``) per node."""
    out_weights = edges.groupBy("graph", "source").agg(F.sum("weight").alias("leaving"))
    share = (damping * F.col("weight") / F.col("leaving")).alias("share")
    transitions = edges.join(out_weights, ["graph", "source"]).select(
        "graph", "source", "target", share, F.lit(0)
    )
    self_loops = _nodes(edges).select(*_NODE_KEYS, "node", F.lit(0.0), F.lit(1))
    return transitions.union(self_loops).toDF(*_NODE_KEYS, "target", "share", "own")


def _propagate_visits(
    visits: DataFrame, transitions: DataFrame, output_column: str
) -> DataFrame:
    """Append the next iterate. Self-loops preserve the earlier iterates, and only partial sums are shuffled."""
    iterates = visits.columns[len(_NODE_KEYS) :]
    return (
        transitions.join(visits.hint("shuffle_hash"), _NODE_KEYS)
        .groupBy("graph", "target")
        .agg(
            *[F.expr(f"sum(own * {column})") for column in iterates],
            F.expr(f"1 + sum(share * {iterates[-1]})"),
        )
        .toDF(*visits.columns, output_column)
    )


def _min_residual_weights(inner_products: Sequence[float]) -> tuple[list[float], float]:
    """Return the weights, summing to one, that minimize the norm of the combined step deltas, and that norm."""
    gram = np.zeros((_STEPS_PER_CHECKPOINT, _STEPS_PER_CHECKPOINT))
    upper_indices = np.triu_indices_from(gram)
    gram[upper_indices] = gram.T[upper_indices] = inner_products
    # The deltas are nearly collinear, or even zero, so scale and slightly regularize the Gram matrix.
    gram += np.diag(1e-13 * gram.diagonal() + 1e-60)
    norms = np.sqrt(gram.diagonal())
    weights = np.linalg.solve(gram / np.outer(norms, norms), 1 / norms) / norms
    return (weights / weights.sum()).tolist(), weights.sum() ** -0.5


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute shortest paths between all reachable pairs as ``graph, source, target, length, hops``.

    Ties are broken by fewest hops. Each iteration extends only the paths that the previous one improved.
    """
    path_keys = ["graph", "source", "target"]
    with scratch_tables(edges.sparkSession, "paths") as store:
        paths = store(
            edges.filter("source != target").selectExpr(
                *path_keys, "double(weight) AS length", "1 AS hops"
            )
        )
        out_edges, hops = (
            paths.selectExpr(
                "graph", "source AS target", "target AS next", "length AS weight"
            ),
            1,
        )
        # Each path fans out over all edges leaving its target, so even a small table needs full parallelism.
        num_partitions = int(
            edges.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        while not (frontier := paths.filter(F.col("hops") == hops)).isEmpty():
            hops += 1
            extended = frontier.repartition(num_partitions, "graph", "source").join(
                out_edges, ["graph", "target"]
            )
            candidates = extended.selectExpr(
                "graph", "source", "next AS target", "length + weight AS offer"
            )
            best = (
                paths.unionByName(
                    candidates.filter("source != target"), allowMissingColumns=True
                )
                .groupBy(*path_keys)
                .agg(*[F.min(name).alias(name) for name in ("length", "hops", "offer")])
            )
            best_hops = F.when(
                F.least("length", "offer") == F.col("length"), F.col("hops")
            ).otherwise(hops)
            paths = store(
                best.select(
                    *path_keys,
                    F.least("length", "offer").alias("length"),
                    best_hops.alias("hops"),
                )
            )
        return materialize(paths, "paths")


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute weakly connected components as ``graph, node, component``, each labelled by its smallest node."""
    with scratch_tables(edges.sparkSession, "components") as store:
        edges = store(edges.select("graph", "source", "target"))
        labelled = _nodes(edges).join(
            component_roots(edges.toDF(*_NODE_KEYS, "other"), store, ["graph"]),
            _NODE_KEYS,
            "left",
        )
        return materialize(
            labelled.select(*_NODE_KEYS, F.coalesce("root", "node").alias("component")),
            "components",
        )


def component_roots(
    edges: DataFrame, store: Store, keys: Sequence[str] = ()
) -> DataFrame:
    """Map each ``node`` to the smallest node in its component (``root``), given edges between ``node`` and ``other``.

    Roots themselves are omitted, and ``keys`` identify separate graphs. In each iteration, a node takes its smallest
    neighbour as its parent, that pointer is shortcut to the grandparent, and all other edges are rewired to their
    endpoints' parents (Liu and Tarjan, 2019). Paths shrink geometrically and the edge count never grows. To limit
    skew, high-degree nodes only go through partial aggregations and joins that Spark can split.
    """
    edge_columns = (
        *keys,
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other"),
    )
    edges = edges.select(*edge_columns).filter("node != other")
    while True:
        parents = store(edges.groupBy(*keys, "node").agg(F.min("other").alias("root")))
        with_parents = edges.join(parents, [*keys, "node"]).join(
            parents.toDF(*keys, "other", "onward"), [*keys, "other"], "left"
        )
        rewired = with_parents.selectExpr(
            *keys,
            "if(other = root, node, root) AS node",
            "coalesce(onward, other) AS other",
            "onward IS NOT NULL OR other != root AS moved",
        )
        edges = store(rewired.select(*edge_columns, "moved").filter("node != other"))
        if edges.filter("moved").isEmpty():
            return parents


def _nodes(edges: DataFrame) -> DataFrame:
    return edges.select(
        "graph", F.explode(F.array("source", "target")).alias("node")
    ).distinct()
