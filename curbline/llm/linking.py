"""Verify similarity links and cluster the nodes of a forest's cells without materializing candidate pairs.

A *node* is a distinct item with its number of ``copies``, and a *cell* is a bucket of nodes produced by one tree.
Cells with the same first node are merged into a *group*, so an item is shuffled to its near-duplicates once instead
of once per tree. Large groups are split into blocks, and each task computes the similarity matrix of a *tile* of one
or two blocks. Two nodes that share several groups are linked only in the lowest-id group, so each link counts once.

Counting links requires every tile of a group. Clustering alone does not: nodes already known to be connected are
marked ``settled`` and are not compared with each other.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.operators.graphs import component_roots
from curbline.sources.workspace import Store

BLOCK_NODES = 256
BLOCK_BYTES = 2 << 20

# Computes the exact similarity matrix between the items in the first slice and those in the second.
Similarity = Callable[[pa.Array, slice, slice], np.ndarray]

_TILE_KEY = ["group", "low", "high"]


def assign_blocks(
    cells: DataFrame, nodes: DataFrame, nodes_per_block: int, store: Store
) -> DataFrame:
    """Return the block assignments (``places``) of each ``node`` in ``cells``.

    Each assignment holds a ``group``, the node's ``block`` and the number of ``blocks`` to compare it with.
    ``nodes`` provides each item's size in ``bytes`` and a ``digest`` that orders the items deterministically.
    """
    members = store(cells.select("cell", "node").join(_with_sort_key(nodes), "node"))
    cell_stats = store(
        members.groupBy("cell").agg(
            F.min("order").alias("group"), F.count("*").alias("size")
        )
    )
    joined = members.join(cell_stats.filter(F.col("size") > 1), "cell")
    grouped = store(joined.select("group", "node", "order", "bytes").distinct())
    return _assign_group_blocks(
        grouped.withColumn("settled", F.lit(False)), nodes_per_block, store
    )


def verify_pairs(
    assignments: DataFrame, similarity: Similarity, threshold: float
) -> DataFrame:
    """Return each link once as ``node, other, similarity``, given rows of ``node, copies, places, item``."""

    def list_links(tile: pa.Table) -> pa.Table:
        tile, left, right, scores = _find_tile_links(tile, similarity, threshold)
        return pa.table(
            {
                "node": tile["node"].take(left),
                "other": tile["node"].take(right),
                "similarity": scores,
            }
        )

    return (
        _replicate_to_tiles(assignments)
        .groupBy(_TILE_KEY)
        .applyInArrow(list_links, "node long, other long, similarity double")
    )


def cluster_with_link_counts(
    assignments: DataFrame,
    nodes: DataFrame,
    similarity: Similarity,
    threshold: float,
    store: Store,
) -> DataFrame:
    """Return each node's ``digest`` and ``n_links``, plus the ``class_id`` and ``class_digest`` of its cluster.

    Each copy of an item links to its other copies and to all copies of similar items. A cluster is a connected
    component, identified by its node with the smallest ``first_id``. Tiles emit only counts and a spanning forest, so
    the row count stays linear in the number of nodes.
    """
    return _assign_clusters(
        store(_count_tile_links(assignments, similarity, threshold)), nodes, store
    )


def cluster_by_connectivity(
    assignments: DataFrame,
    nodes: DataFrame,
    similarity: Similarity,
    threshold: float,
    nodes_per_block: int,
    store: Store,
) -> DataFrame:
    """Return the same clusters as ``cluster_with_link_counts``, without ``n_links``.

    Runs in linear time on a group of near-duplicates. Each block of a large group is first compared with itself and
    the group's first node, and all nodes connected to that node are marked ``settled``. Only the remaining nodes are
    then compared with the whole group, which preserves connectivity.
    """
    assignments = store(assignments)
    star_edges = store(_find_connected_to_first(assignments, similarity, threshold))
    if not star_edges.isEmpty():
        members = assignments.select(
            "node", F.explode("places.group").alias("group")
        ).join(_with_sort_key(nodes), "node")
        flagged = members.join(star_edges, ["group", "node"], "left").withColumn(
            "settled", F.col("other").isNotNull()
        )
        assignments = assignments.drop("places").join(
            _assign_group_blocks(store(flagged), nodes_per_block, store), "node"
        )
    link_counts = _count_tile_links(assignments, similarity, threshold).union(
        star_edges.select("node", "other", F.lit(0))
    )
    return _assign_clusters(store(link_counts), nodes, store).drop("n_links")


def intersection_sizes(
    set_ids: np.ndarray, elements: np.ndarray, num_sets: int, left: slice, right: slice
) -> np.ndarray:
    """Count the elements that each set in ``left`` shares with each *other* set in ``right``.

    Set ``set_ids[i]`` contains ``elements[i]``, a small non-negative integer. There are ``num_sets`` sets in total,
    and each (set, element) pair must be unique.
    """
    is_shared = np.bincount(elements) > 1
    mask = is_shared[elements]
    set_ids = set_ids[mask]
    columns = (np.cumsum(is_shared) - 1)[elements[mask]]
    counts = np.zeros((len(range(num_sets)[left]), len(range(num_sets)[right])))
    num_shared = int(is_shared.sum())
    step = max(1, (1 << 22) // num_sets)
    for start in range(0, num_shared, step):
        membership = np.zeros((num_sets, min(step, num_shared - start)), np.float32)
        in_chunk = columns // step == start // step
        membership[set_ids[in_chunk], columns[in_chunk] - start] = 1
        counts += membership[left] @ membership[right].T
    return counts


def local_connected_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node with the lowest index in its component, given edges ``(left[i], right[i])`` within one task."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _with_sort_key(nodes: DataFrame) -> DataFrame:
    return nodes.select("node", "bytes", F.xxhash64("digest").alias("order"))


def _assign_group_blocks(
    members: DataFrame, nodes_per_block: int, store: Store
) -> DataFrame:
    """Split each group into ``open`` blocks of unsettled nodes, followed by ``closed`` blocks of ``settled`` nodes.

    Open blocks are compared with all blocks, and closed blocks only with open ones.
    """

    def count_blocks(condition: Column) -> Column:
        num_nodes = F.count_if(condition)
        total_bytes = F.sum(F.when(condition, F.col("bytes")))
        return F.least(
            F.greatest(
                F.ceil(num_nodes / nodes_per_block), F.ceil(total_bytes / BLOCK_BYTES)
            ),
            num_nodes,
        )

    is_settled = F.col("settled")
    is_first = F.col("order") == F.col("group")
    block_counts = store(
        members.groupBy("group").agg(
            count_blocks(~is_settled).alias("open"),
            count_blocks(is_settled).alias("closed"),
        )
    )
    block = F.when(is_settled, F.col("open") + F.pmod("order", "closed")).otherwise(
        F.pmod("order", "open")
    )
    blocks_to_compare = F.col("open") + F.when(is_settled, 0).otherwise(F.col("closed"))
    assignment = F.struct(
        "group",
        block.alias("block"),
        blocks_to_compare.alias("blocks"),
        is_first.alias("is_first"),
    )
    candidates = members.join(block_counts, "group").filter(blocks_to_compare > 0)
    return store(
        candidates.groupBy("node").agg(F.collect_list(assignment).alias("places"))
    )


def _find_connected_to_first(
    assignments: DataFrame, similarity: Similarity, threshold: float
) -> DataFrame:
    """For each multi-block ``group``, find every ``node`` connected within its block to the first node, ``other``."""

    def find_reachable(block: pa.Table) -> pa.Table:
        block = block.sort_by([("is_first", "descending"), ("node", "ascending")])
        all_rows = slice(None)
        adjacency = np.triu(
            similarity(block["item"].combine_chunks(), all_rows, all_rows) >= threshold,
            1,
        )
        reachable = block.select(["group", "node"]).filter(
            local_connected_components(len(block), *np.nonzero(adjacency)) == 0
        )
        return reachable.append_column(
            "other", pa.repeat(block["node"][0], len(reachable))
        )

    large_groups = assignments.select("node", "item", F.inline("places")).filter(
        F.col("blocks") > 1
    )
    target_blocks = F.when(
        F.col("is_first"), F.sequence(F.lit(0), F.col("blocks") - 1)
    ).otherwise(F.array("block"))
    blocks = large_groups.withColumn("block", F.explode(target_blocks)).groupBy(
        "group", "block"
    )
    return blocks.applyInArrow(find_reachable, "group long, node long, other long")


def _count_tile_links(
    assignments: DataFrame, similarity: Similarity, threshold: float
) -> DataFrame:
    """For each tile and linked ``node``, return its number of ``links`` and its local component root, ``other``."""

    def count_links(tile: pa.Table) -> pa.Table:
        tile, left, right, _ = _find_tile_links(tile, similarity, threshold)
        copies = tile["copies"].to_numpy()
        links = np.bincount(left, copies[right], len(tile)) + np.bincount(
            right, copies[left], len(tile)
        )
        roots = tile["node"].take(local_connected_components(len(tile), left, right))
        return pa.table(
            {"node": tile["node"], "other": roots, "links": links.astype(np.int64)}
        ).filter(links > 0)

    return (
        _replicate_to_tiles(assignments)
        .groupBy(_TILE_KEY)
        .applyInArrow(count_links, "node long, other long, links long")
    )


def _assign_clusters(
    link_counts: DataFrame, nodes: DataFrame, store: Store
) -> DataFrame:
    node_stats = (
        nodes.select("node", "digest", "copies", "first_id")
        .join(
            link_counts.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        .join(component_roots(link_counts, store), "node", "left")
    )
    derived_columns = {
        "n_links": F.coalesce("links", F.lit(0)) + F.col("copies") - 1,
        "root": F.coalesce("root", "node"),
        "claim": F.struct(
            F.col("first_id").isNull().alias("nameless"), "first_id", "digest"
        ),
    }
    node_stats = store(
        node_stats.withColumns(derived_columns).select("digest", *derived_columns)
    )
    clusters = node_stats.groupBy("root").agg(
        F.min("claim").alias("name"), F.count("*").alias("size")
    )
    cluster_labels = store(clusters.filter(F.col("size") > 1))
    label = F.coalesce("name", "claim")
    labeled = node_stats.join(cluster_labels, "root", "left")
    return labeled.select(
        "digest",
        "n_links",
        label.first_id.alias("class_id"),
        label.digest.alias("class_digest"),
    )


def _replicate_to_tiles(assignments: DataFrame) -> DataFrame:
    """Replicate each item once per block it is compared with, listing its lower-id groups in ``earlier``."""
    memberships = assignments.select(
        "node",
        "copies",
        "item",
        F.col("places.group").alias("groups"),
        F.inline("places"),
    )
    return memberships.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    ).select(
        "group",
        F.least("block", "partner").alias("low"),
        F.greatest("block", "partner").alias("high"),
        "block",
        "node",
        "copies",
        "item",
        F.filter("groups", lambda group: group < F.col("group")).alias("earlier"),
    )


def _find_tile_links(
    tile: pa.Table, similarity: Similarity, threshold: float
) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
    """Return the tile sorted by block, the left and right row indices of its links, and their similarities.

    Pairs that also share a lower-id group are excluded to avoid counting them twice.
    """
    tile = tile.sort_by([("block", "ascending"), ("node", "ascending")])
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    blocks = tile["block"].to_numpy()
    left = slice(0, np.searchsorted(blocks, low, "right"))
    right = slice(np.searchsorted(blocks, high), None)
    scores = similarity(tile["item"].combine_chunks(), left, right)
    adjacency = np.triu(scores >= threshold, 1) if low == high else scores >= threshold
    earlier_groups = tile["earlier"].combine_chunks()
    if adjacency.any() and len(groups := earlier_groups.flatten()):
        set_ids = pc.list_parent_indices(earlier_groups).to_numpy()
        elements = groups.dictionary_encode().indices.to_numpy()
        adjacency &= intersection_sizes(set_ids, elements, len(tile), left, right) == 0
    rows, columns = np.nonzero(adjacency)
    return tile, rows, right.start + columns, scores[adjacency]
