"""Text similarity self-join on the Jaccard similarity of word shingles, using a MinHash LSH forest.

Exact duplicates are collapsed first. Each tree in the forest is a prefix trie over its own band of the signatures,
stored as a table of paths that Spark sorts and groups by prefix (Bawa, Condie and Ganesan, 2005). Prefixes are
shortened until a pair at the threshold collides with the target recall. The length is chosen per text and tree:

- If the subtree under the short prefix is small, all of its texts are candidates. This is cheap, and most texts reach
  the target recall from small subtrees alone. They skip their few oversized subtrees, mostly caused by boilerplate.
- A text with too many oversized subtrees cannot skip them. In those trees it uses the shortest prefix whose subtree is
  small enough, capped at the longest prefix that still meets the target recall, regardless of that subtree's size.

All candidate pairs are then verified on their actual shingles, so no link is ever below the threshold.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbline.llm.arrays import (
    WHITESPACE,
    lengths_to_offsets,
    byte_view,
    hash_substrings,
    offsets_to_parent_indices,
    concat_ranges,
    run_start_mask,
    mix64,
    slices,
    split_words,
)
from curbline.llm.frames import steps, stored, select_texts, text_or_empty
from curbline.llm.linking import (
    BLOCK_NODES,
    assign_blocks,
    cluster_by_connectivity,
    intersection_sizes,
    cluster_with_link_counts,
    verify_pairs,
)
from curbline.sources.workspace import Store

_LEVEL_BYTES = 2


@dataclass(frozen=True)
class MinHashForest:
    """Similarity settings and LSH forest parameters. ``recall`` is the target for a pair exactly at the threshold.

    Texts are lowercased and split on ASCII whitespace. A text with fewer than ``shingle_words`` words, including the
    empty text, is treated as a single shingle.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.9999
    trees: int = 32
    subtree_texts: int = 32
    block_texts: int = BLOCK_NODES

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.shingle_words > 0
        ):
            raise ValueError(
                "threshold must be in (0, 1], recall in (0, 1) and shingle_words positive"
            )
        if self.miss_chance(1) > 1 - self.recall:
            raise ValueError("more trees are needed for this threshold and recall")

    def miss_chance(self, depth: int, skipped_trees: int = 0) -> float:
        """Return the probability that a pair at the threshold collides at ``depth`` in at most ``skipped_trees``."""
        p = self.threshold**depth
        return sum(
            math.comb(self.trees, k) * p**k * (1 - p) ** (self.trees - k)
            for k in range(skipped_trees + 1)
        )

    @property
    def long_depth(self) -> int:
        """The maximum prefix length, up to 16 hashes, that meets the target recall."""
        return next(
            depth
            for depth in range(16, 0, -1)
            if self.miss_chance(depth) <= 1 - self.recall
        )

    @property
    def short_depth(self) -> int:
        return math.ceil(2 * self.long_depth / 3)

    @property
    def spare_trees(self) -> int:
        """The number of arbitrary trees a text can skip, provided it uses the short prefix in all the others."""
        return sum(
            self.miss_chance(self.short_depth, skipped) <= 1 - self.recall
            for skipped in range(1, self.trees)
        )

    def signatures(self, texts: pa.Array) -> pa.Array:
        """Compute each text's signature: its concatenated tree paths, with two bytes of a MinHash per level."""
        words, offsets = _words(texts)
        word_bytes, byte_offsets = byte_view(words)
        columns, offsets = self._shingles(
            hash_substrings(word_bytes, byte_offsets[:-1], np.diff(byte_offsets)),
            offsets,
        )
        hashes = np.zeros(offsets[-1], np.uint64)
        for column in columns:
            hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + column
        hashes = mix64(hashes).astype(np.uint32)
        factors = (
            np.random.default_rng(0).integers(
                2**32, size=self.trees * self.long_depth, dtype=np.uint32
            )
            | 1
        )
        min_hashes = np.column_stack(
            [np.minimum.reduceat(hashes * factor, offsets[:-1]) for factor in factors]
        )
        levels = mix64(min_hashes.astype(np.uint64)).astype("<u2")
        return pa.array([row.tobytes() for row in levels], pa.binary())

    def similarities(self, texts: pa.Array, left: slice, right: slice) -> np.ndarray:
        """Compute the exact Jaccard similarity of each text in ``left`` to each other text in ``right``."""
        words, offsets = _words(texts)
        columns, offsets = self._shingles(
            words.dictionary_encode().indices.to_numpy() + np.int32(1), offsets
        )
        shingle_buffer = pa.py_buffer(np.column_stack(columns))
        shingles = pa.Array.from_buffers(
            pa.binary(4 * self.shingle_words), offsets[-1], [None, shingle_buffer]
        )
        memberships = np.sort(
            offsets_to_parent_indices(offsets) << 32
            | shingles.dictionary_encode().indices.to_numpy()
        )
        text_ids, shingle_ids = np.divmod(
            memberships[run_start_mask(memberships)], 1 << 32
        )
        intersections = intersection_sizes(
            text_ids, shingle_ids, len(texts), left, right
        )
        sizes = np.bincount(text_ids)
        return intersections / (sizes[left, None] + sizes[None, right] - intersections)

    def _shingles(
        self, word_ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Return one array of word ids per shingle position, padded with 0, and each text's shingle offsets."""
        lengths = np.diff(offsets)
        width = self.shingle_words
        text_starts = offsets[:-1] + width * np.arange(len(lengths))
        shingle_counts = np.maximum(lengths - width + 1, 1)
        padded = np.zeros(len(word_ids) + width * len(lengths), word_ids.dtype)
        padded[concat_ranges(text_starts, lengths)] = word_ids
        shingle_starts = concat_ranges(text_starts, shingle_counts)
        return [
            padded[pos:].take(shingle_starts) for pos in range(width)
        ], lengths_to_offsets(shingle_counts)


def find_near_duplicate_clusters(
    docs: DataFrame, forest: MinHashForest = MinHashForest()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``n_links`` (the number of other similar rows) for each row of ``docs``.

    ``class_id`` is the smallest id in the row's connected component, or null if all of its ids are null. The threshold
    is inclusive. Texts are never truncated, and null, empty and blank texts all match each other. Ids may be null or
    duplicated, and each row is counted separately. Empty input returns an empty result.
    """
    with steps(docs.sparkSession, "jaccard") as store:
        doc_digests, nodes, candidates = _find_candidates(docs, forest, store)
        clusters = store(
            cluster_with_link_counts(
                candidates, nodes, forest.similarities, forest.threshold, store
            )
        )
        return stored(
            doc_digests.join(clusters, "digest").select(
                "doc_id", "class_id", "n_links"
            ),
            "text-classes",
        )


def find_similar_pairs(
    docs: DataFrame, forest: MinHashForest = MinHashForest()
) -> DataFrame:
    """Return ``doc_id``, ``other_id`` and ``jaccard`` once per similar pair of distinct texts, by their lowest ids."""
    with steps(docs.sparkSession, "jaccard") as store:
        _, nodes, candidates = _find_candidates(docs, forest, store)
        ids = nodes.select("node", "first_id")
        pairs = verify_pairs(candidates, forest.similarities, forest.threshold)
        pairs_with_ids = pairs.join(ids, "node").join(
            ids.toDF("other", "second_id"), "other"
        )
        id_pair = F.sort_array(F.array("first_id", "second_id"))
        columns = (
            id_pair[0].alias("doc_id"),
            id_pair[1].alias("other_id"),
            F.col("similarity").alias("jaccard"),
        )
        return stored(pairs_with_ids.select(*columns), "similar-texts")


def drop_near_duplicates(
    docs: DataFrame, forest: MinHashForest = MinHashForest()
) -> DataFrame:
    """Keep exactly one row with the smallest id in each near-duplicate cluster, with all columns unchanged."""
    with steps(docs.sparkSession, "jaccard") as store:
        _, nodes, candidates = _find_candidates(docs, forest, store)
        clusters = cluster_by_connectivity(
            candidates,
            nodes,
            forest.similarities,
            forest.threshold,
            forest.block_texts,
            store,
        )
        representatives = clusters.filter(F.col("digest") == F.col("class_digest"))
        representatives = stored(
            representatives.select("digest", F.col("class_id").alias("doc_id")),
            "class-heads",
        )
    keyed_docs = docs.select(
        _digest(),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.struct("*").alias("doc"),
    )
    return _deduplicate_and_join(keyed_docs, representatives).select("doc.*")


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return split_words(pc.utf8_lower(texts), WHITESPACE)


def _digest() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256)).alias("digest")


def _deduplicate_and_join(docs: DataFrame, selected: DataFrame) -> DataFrame:
    """Deduplicate and join in one shuffle, keyed on ``digest`` and ``doc_id`` to avoid skew from repeated texts."""
    join_key = F.concat(
        "digest", F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")
    )
    left, right = (
        df.withColumn("key", join_key).drop("digest", "doc_id")
        for df in (docs, selected)
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return (
        left.withColumn("place", row_number)
        .filter(F.col("place") == 1)
        .join(right, "key")
        .drop("key", "place")
    )


def _find_candidates(
    docs: DataFrame, forest: MinHashForest, store: Store
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return per-row digests, one node per distinct text, and candidate nodes with their text and assigned blocks."""

    def compute_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.drop_columns("text").append_column(
                "signature", forest.signatures(batch["text"])
            )

    texts = select_texts(docs).select(
        "doc_id", _digest(), F.octet_length("text").alias("bytes"), "text"
    )
    signatures = store(
        texts.mapInArrow(
            compute_signatures,
            "doc_id long, digest binary, bytes int, signature binary",
        )
    )
    distinct_texts = signatures.groupBy("digest", "bytes", "signature").agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("first_id")
    )
    nodes = store(distinct_texts.withColumn("node", F.monotonically_increasing_id()))
    blocks = assign_blocks(
        _assign_subtrees(nodes, forest, store), nodes, forest.block_texts, store
    )
    selected = store(
        nodes.join(blocks, "node").selectExpr(
            "digest", "first_id AS doc_id", "node", "copies", "places"
        )
    )
    candidates = _deduplicate_and_join(
        texts.select("digest", "doc_id", F.col("text").alias("item")), selected
    )
    return signatures.select("doc_id", "digest"), nodes, candidates


def _assign_subtrees(
    nodes: DataFrame, forest: MinHashForest, store: Store
) -> DataFrame:
    """Assign each ``node`` to a subtree (``cell``) in each tree. Most singleton subtrees are omitted."""
    path_bytes = _LEVEL_BYTES * forest.long_depth

    def hash_prefix(depth: Column | int) -> Column:
        return F.xxhash64("tree", F.substring("path", 1, _LEVEL_BYTES * depth)).alias(
            "cell"
        )

    paths = nodes.withColumn(
        "tree", F.explode(F.sequence(F.lit(0), F.lit(forest.trees - 1)))
    ).select(
        "node",
        "tree",
        F.substring("signature", 1 + path_bytes * F.col("tree"), path_bytes).alias(
            "path"
        ),
    )
    short_prefixes = paths.select("*", hash_prefix(forest.short_depth))
    subtree_sizes = store(
        short_prefixes.groupBy("cell").count().filter(F.col("count") > 1)
    )
    collisions = store(short_prefixes.join(subtree_sizes, "cell"))
    is_small = F.col("count") <= forest.subtree_texts

    oversized = collisions.filter(~is_small).withColumn(
        "crowded_trees", F.count("*").over(Window.partitionBy("node"))
    )
    depths = F.explode(F.sequence(F.lit(forest.short_depth), F.lit(forest.long_depth)))
    required = oversized.filter(F.col("crowded_trees") > forest.spare_trees).withColumn(
        "depth", depths
    )
    prefixes = store(
        required.select("node", "tree", "depth", hash_prefix(F.col("depth")))
    )
    prefixes_with_counts = prefixes.join(
        store(prefixes.groupBy("cell").count()), "cell"
    )
    eligible = prefixes_with_counts.filter(
        is_small | (F.col("depth") == forest.long_depth)
    )
    shallowest = eligible.groupBy("node", "tree").agg(
        F.min_by("cell", "depth").alias("cell")
    )
    return (
        collisions.filter(is_small)
        .select("cell", "node")
        .union(shallowest.select("cell", "node"))
    )
