"""Near-duplicate detection for embeddings using a forest of random-projection spill trees.

Each tree recursively splits a label's vectors along random directions, assigning vectors near a split to both children
(Dasgupta and Freund, 2008; Liu et al., 2004). For a *branch* too large for one task, the next splits are fitted on a
sample and its vectors are routed through them map-side. A small branch is expanded to its leaves in a single task,
which compares the vectors within each leaf. Candidate matches are then verified in double precision and merged into
connected components.

The trees store int8-quantized *sketches*, which avoids shuffling the full vectors once per tree. Leaf comparisons allow
for the worst-case quantization error, so it causes no false negatives within a leaf.

Identical vectors are deduplicated first. A cluster too dense to split is kept intact and verified in tiles.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.llm.arrays import (
    lengths_to_offsets,
    byte_view,
    offsets_to_parent_indices,
    run_start_mask,
    mix64,
)
from curbline.llm.frames import steps, stored
from curbline.llm.linking import (
    BLOCK_NODES,
    assign_blocks,
    local_connected_components,
    cluster_with_link_counts,
)
from curbline.sources.workspace import Store

_SPLIT_QUANTILES = np.array([0.5, 0.4, 0.6, 0.3, 0.7, 0.15, 0.85])
_MAX_REMAINING_PAIR_FRACTION = 0.9
_SAMPLED_LEVELS = 6
_MAX_SAMPLE_FRACTION = 1 / 8
_SPLIT_DTYPE = np.dtype([("place", "<i8"), ("height", "<f4")])


@dataclass(frozen=True)
class ProjectionForest:
    """Cosine similarity threshold and parameters of the random-projection forest.

    ``spill`` is the overlap on either side of a split, in standard deviations of the projected distance between two
    vectors at the threshold. With the defaults, a split separates about 1 in 75 such pairs, and a pair is missed only
    if every tree separates it. Branches with at most ``task_vectors`` vectors are processed in a single task.
    """

    threshold: float = 0.98
    trees: int = 8
    spill: float = 0.5
    leaf_vectors: int = 256
    task_vectors: int = 2048
    block_vectors: int = BLOCK_NODES

    def __post_init__(self):
        if (
            not -1 <= self.threshold <= 1
            or self.spill < 0
            or min(self.trees, self.leaf_vectors, self.task_vectors) < 1
        ):
            raise ValueError(
                "threshold must be a cosine, spill not negative, and all counts positive"
            )

    def descend(
        self,
        unit_vectors: np.ndarray,
        branch_id: int,
        splits: dict[int, float],
        max_leaf_size: float = math.inf,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Traverse a branch and yield the ID and row indices of each leaf.

        Positions use heap indexing: the branch root is 1, and the children of ``p`` are ``2p`` and ``2p + 1``. If an
        unsplit position has more than ``max_leaf_size`` rows and a useful split exists, it is added to ``splits``.
        """
        margin = self.spill * math.sqrt(2 - 2 * self.threshold)
        stack = [(1, np.arange(len(unit_vectors)))]
        while stack:
            position, rows = stack.pop()
            rng = np.random.default_rng([branch_id % 2**64, position])
            leaf_id = int(rng.integers(2**63))
            if position in splits or len(rows) > max_leaf_size:
                projections = unit_vectors[rows] @ rng.standard_normal(
                    unit_vectors.shape[1]
                )
                if (
                    position not in splits
                    and (split := _find_best_split(projections, margin)) is not None
                ):
                    splits[position] = split
            if position not in splits:
                yield leaf_id, rows
                continue
            children = (
                rows[projections <= splits[position] + margin],
                rows[projections > splits[position] - margin],
            )
            stack += [
                (2 * position + side, child_rows)
                for side, child_rows in enumerate(children)
                if len(child_rows)
            ]


def find_near_duplicate_vectors(
    vectors: DataFrame, forest: ProjectionForest = ProjectionForest()
) -> DataFrame:
    """Cluster near-duplicate embeddings, returning ``vec_id``, ``n_links`` and ``component_id`` for each input row.

    The input needs ``vec_id``, ``embedding`` and ``label`` columns. Two rows are linked if they have the same label and
    dimension and their cosine similarity meets the threshold. ``n_links`` is the number of directly linked rows, and
    ``component_id`` is the smallest ID in the connected component, or null if all of its IDs are null.
    A row has no links if its label is null, or if its vector is null, empty, zero or has a null or non-finite element.
    IDs may be null or duplicated, each row is counted separately, and empty input produces an empty result.
    """
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        "label",
        F.col("embedding").alias("item"),
    )
    rows = rows.withColumn("digest", F.when(_is_valid_vector(), _digest()))
    with steps(vectors.sparkSession, "projections") as store:
        aggs = {
            "copies": F.count("*"),
            "first_id": F.min("vec_id"),
            "label": F.first("label"),
            "item": F.first("item"),
        }
        distinct = (
            rows.dropna(subset="digest")
            .groupBy("digest")
            .agg(*(aggs[name].alias(name) for name in aggs))
        )
        sketched = distinct.withColumn(
            "sketch", F.arrow_udf(sketches, "binary")("item")
        )
        nodes = store(
            sketched.withColumns(
                {"node": F.monotonically_increasing_id(), "bytes": 8 * F.size("item")}
            )
        )
        blocks = assign_blocks(
            _build_candidate_cells(nodes, forest, store),
            nodes,
            forest.block_vectors,
            store,
        )
        clusters = store(
            cluster_with_link_counts(
                nodes.join(blocks, "node"), nodes, cosines, forest.threshold, store
            )
        )
        result = rows.join(clusters, "digest", "left").select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("class_id", "vec_id").alias("component_id"),
        )
        return stored(result, "vector-classes")


def cosines(vectors: pa.Array, left: slice, right: slice) -> np.ndarray:
    unit_vectors = _normalize_rows(vectors)
    return unit_vectors[left] @ unit_vectors[right].T


def sketches(vectors: pa.Array) -> pa.Array:
    """Quantize finite, non-zero vectors to int8, scaling each to a maximum magnitude of 127. Dimensions may vary."""
    values = vectors.flatten().to_numpy().astype(np.float64)
    offsets = lengths_to_offsets(pc.list_value_length(vectors).to_numpy())
    max_abs = np.maximum.reduceat(np.abs(values), offsets[:-1])
    codes = np.rint(values / max_abs[offsets_to_parent_indices(offsets)] * 127).astype(
        np.int8
    )
    return pa.Array.from_buffers(
        pa.binary(),
        len(vectors),
        [None, pa.py_buffer(np.int32(offsets)), pa.py_buffer(codes)],
    )


def decode_sketches(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode equal-length sketches, returning unit vectors and an upper bound on the angular error of each."""
    rows = (
        byte_view(encoded)[0].view(np.int8).reshape(len(encoded), -1).astype(np.float64)
    )
    norms = np.linalg.norm(rows, axis=1)
    max_error = math.sqrt(rows.shape[1]) / 2
    return rows / norms[:, None], np.arcsin(np.minimum(max_error / norms, 1))


def _normalize_rows(vectors: pa.Array) -> np.ndarray:
    rows = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _is_valid_vector() -> Column:
    is_finite = F.forall(
        "item", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    return (
        F.col("label").isNotNull()
        & is_finite
        & F.exists("item", lambda value: value != 0)
    )


def _digest() -> Column:
    """Compute a 128-bit hash of the label and vector."""
    hashes = (
        F.lpad(F.hex(F.xxhash64(F.lit(salt), "label", "item")), 16, "0")
        for salt in range(2)
    )
    return F.unhex(F.concat(*hashes))


def _find_best_split(projections: np.ndarray, margin: float) -> float | None:
    """Return the quantile split that minimizes pairwise comparisons, or None if none reduces them enough."""
    sorted_projections = np.sort(projections)
    candidates = sorted_projections[
        ((len(sorted_projections) - 1) * _SPLIT_QUANTILES).astype(int)
    ]
    left_fractions = np.searchsorted(
        sorted_projections, candidates + margin, "right"
    ) / len(sorted_projections)
    right_fractions = 1 - np.searchsorted(
        sorted_projections, candidates - margin, "right"
    ) / len(sorted_projections)
    pair_fractions = left_fractions**2 + right_fractions**2
    return (
        float(candidates[pair_fractions.argmin()])
        if pair_fractions.min() <= _MAX_REMAINING_PAIR_FRACTION
        else None
    )


def _build_candidate_cells(
    nodes: DataFrame, forest: ProjectionForest, store: Store
) -> DataFrame:
    """Return candidate groups as ``cell`` and ``node``. A cell is a component of a leaf or an unsplittable branch."""
    replicated = nodes.withColumn(
        "tree", F.explode(F.sequence(F.lit(1), F.lit(forest.trees)))
    )
    root = F.xxhash64("tree", "label", F.length("sketch"))
    active = replicated.select(
        root.alias("branch"), "node", F.xxhash64("digest").alias("order"), "sketch"
    )
    cells = []
    while not (
        large := store(
            active.groupBy("branch")
            .count()
            .filter(F.col("count") > forest.task_vectors)
        )
    ).isEmpty():
        splits = store(
            _compute_splits_from_sample(active.join(large, "branch"), forest)
        )
        cells.append(
            _find_leaf_components(active.join(large, "branch", "anti"), forest)
        )
        unsplittable = store(large.join(splits, "branch", "anti"))
        cells.append(
            active.join(unsplittable, "branch").select(
                F.col("branch").alias("cell"), "node"
            )
        )
        active = store(_route_to_branches(active.join(splits, "branch"), forest))
    return reduce(DataFrame.union, cells, _find_leaf_components(active, forest))


def _compute_splits_from_sample(
    members: DataFrame, forest: ProjectionForest
) -> DataFrame:
    """Fit the next levels of splits for each large, splittable branch, using a sample small enough for one task."""

    def fit_splits(sample: pa.Table) -> pa.Table:
        branch_id = sample["branch"][0].as_py()
        splits = {}
        leaf_fraction = max(
            0.75 * forest.task_vectors / sample["count"][0].as_py(),
            0.5**_SAMPLED_LEVELS,
        )
        unit_vectors, _ = decode_sketches(sample["sketch"].combine_chunks())
        leaves = list(
            forest.descend(unit_vectors, branch_id, splits, leaf_fraction * len(sample))
        )
        fitted = pa.table(
            {
                "branch": [branch_id],
                "cuts": [np.array(list(splits.items()), _SPLIT_DTYPE).tobytes()],
            }
        )
        return fitted.slice(0, int(len(leaves) > 1))

    sample_size = F.least(
        F.lit(forest.task_vectors), F.col("count") * _MAX_SAMPLE_FRACTION
    )
    sample = members.filter(
        F.pmod(F.xxhash64("branch", "order"), "count") < sample_size
    )
    return (
        sample.select("branch", "count", "sketch")
        .groupBy("branch")
        .applyInArrow(fit_splits, "branch long, cuts binary")
    )


def _route_to_branches(members: DataFrame, forest: ProjectionForest) -> DataFrame:
    """Route each vector through its current branch's splits to one or more sub-branches."""

    def route(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            branch_ids = batch["branch"].to_numpy()
            order = np.argsort(branch_ids)
            for branch_rows in np.split(
                order, np.flatnonzero(run_start_mask(branch_ids[order]))
            )[1:]:
                branch_batch = batch.select(["node", "order", "sketch"]).take(
                    branch_rows
                )
                splits = dict(
                    np.frombuffer(
                        batch["cuts"][branch_rows[0]].as_py(), _SPLIT_DTYPE
                    ).tolist()
                )
                unit_vectors, _ = decode_sketches(branch_batch["sketch"])
                for leaf_id, rows in forest.descend(
                    unit_vectors, int(branch_ids[branch_rows[0]]), splits
                ):
                    yield branch_batch.take(rows).add_column(
                        0, "branch", pa.array(np.full(len(rows), leaf_id))
                    )

    return members.mapInArrow(
        route, members.select("branch", "node", "order", "sketch").schema
    )


def _find_leaf_components(members: DataFrame, forest: ProjectionForest) -> DataFrame:
    """Expand small branches to their leaves and emit a cell for each non-singleton connected component in a leaf."""

    def compare(branch: pa.Table) -> pa.Table:
        vectors, angular_errors = decode_sketches(branch["sketch"].combine_chunks())
        node_ids = branch["node"].to_numpy()
        cell_ids = []
        member_ids = []
        for leaf_id, rows in forest.descend(
            vectors, branch["branch"][0].as_py(), {}, forest.leaf_vectors
        ):
            max_angle = math.acos(forest.threshold) + 2 * angular_errors[rows].max()
            adjacency = np.triu(
                vectors[rows] @ vectors[rows].T
                >= (math.cos(max_angle) if max_angle < math.pi else -math.inf),
                1,
            )
            roots = local_connected_components(len(rows), *np.nonzero(adjacency))
            is_linked = np.bincount(roots)[roots] > 1
            cell_ids.append(
                mix64(roots[is_linked].astype(np.uint64) + np.uint64(leaf_id)).view(
                    np.int64
                )
            )
            member_ids.append(node_ids[rows[is_linked]])
        return pa.table(
            {"cell": np.concatenate(cell_ids), "node": np.concatenate(member_ids)}
        )

    return (
        members.select("branch", "node", "sketch")
        .groupBy("branch")
        .applyInArrow(compare, "cell long, node long")
    )
