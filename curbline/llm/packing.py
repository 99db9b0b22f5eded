"""Pack tokenized documents into training sequences with hierarchical best-fit bin packing.

Each partition packs its own pieces and closes the bins that are nearly full, so most tokens are never shuffled.
Underfilled bins are merged in a tree reduction over the partitions: each node, up to the root, repacks its children's
open bins as items.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbline.llm.arrays import slices
from curbline.llm.frames import stored, select_texts
from curbline.llm.vocabularies import encode, load_encoders

_PIECE_TYPE = pa.struct(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)
_PIECE_SCHEMA = "piece struct<doc_id long, piece int, start long, length long, ids binary>, length long"
_PLACEMENT_SCHEMA = "node long, sequence_id long, offset long, open boolean"
_CHUNK_ROWS, _CHUNK_BYTES = 200_000, 32 << 20


@dataclass(frozen=True)
class PackingTree:
    """Hierarchical bin packer for sequences of ``capacity`` tokens.

    A bin is closed once its fill ratio reaches ``full``. Of the remaining bins, each packing step passes the ``carry``
    emptiest to a parent node with ``fan_in`` children and closes the rest, which bounds the size of every task. This
    wastes little space: best-fit leaves at most one bin half empty, and two fuller bins never fit together.
    """

    capacity: int = 2048
    full: float = 0.995
    fan_in: int = 32
    carry: int = 64

    def __post_init__(self):
        if self.capacity < 1 or self.fan_in < 2 or self.carry < 1:
            raise ValueError(
                "capacity and carry must be at least 1, and fan_in at least 2"
            )

    def pack_partition(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Pack one partition (a leaf of the tree) by ``length`` and yield its rows with placement columns."""
        partition_id = TaskContext.get().partitionId()
        first_bin_id = partition_id << 32
        for chunk in _iter_chunks(batches):
            lengths = chunk["length"].to_numpy()
            bins, offsets = best_fit_decreasing(lengths, self.capacity)
            placements = [
                np.full(len(bins), partition_id),
                first_bin_id + bins,
                offsets,
                self._in_open_bin(bins, lengths),
            ]
            yield from _with_placements(chunk, placements).to_batches()
            first_bin_id += int(bins.max()) + 1

    def pack_node(self, leaf_bins: pa.Table) -> pa.Table:
        """Repack the sequences at an inner node and return their leaf bins with updated placements."""
        sequence_ids, sequence_idx = np.unique(
            leaf_bins["sequence_id"].to_numpy(), return_inverse=True
        )
        lengths = np.bincount(sequence_idx, leaf_bins["length"].to_numpy()).astype(
            np.int64
        )
        bins, offsets = best_fit_decreasing(lengths, self.capacity)
        merged_ids = sequence_ids[np.unique(bins, return_index=True)[1]][bins]
        new_offsets = leaf_bins["offset"].to_numpy() + offsets[sequence_idx]
        placements = [
            leaf_bins["node"],
            merged_ids[sequence_idx],
            new_offsets,
            self._in_open_bin(bins, lengths)[sequence_idx],
        ]
        return _with_placements(leaf_bins.select(["bin", "length"]), placements)

    def _in_open_bin(self, bins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        bin_sizes = np.bincount(bins, lengths)
        emptiest = np.argsort(bin_sizes, kind="stable")[: self.carry]
        return np.isin(bins, emptiest[bin_sizes[emptiest] < self.full * self.capacity])


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    tree: PackingTree = PackingTree(),
    eos_token_id: int = 0,
    payload: Column | str = "ids",
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id``, split texts longer than a sequence, and ``pack`` the pieces.

    Returns ``doc_id``, the zero-based ``piece`` index, its ``start`` and ``length`` in the document's tokens, the
    ``payload``, ``sequence_id`` and ``offset``. The payload is the piece's ``ids``, as little-endian unsigned 32-bit
    integers, or any expression over them. Only a document's first piece can be shorter than a sequence. A null or
    empty text yields one piece containing ``eos_token_id``. Null ids are preserved, duplicate rows are packed
    separately, and empty input returns an empty result.
    """
    encoders = docs.sparkSession.sparkContext.broadcast(load_encoders(tokenizer_file))

    def tokenize_and_split(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for doc_id, text_ids in zip(
            batch["doc_id"].to_pylist(), encode(batch["text"], encoders.value)
        ):
            token_ids = np.append(text_ids, np.uint32(eos_token_id))
            start = 0
            for piece_idx, end in enumerate(
                range(len(token_ids), 0, -tree.capacity)[::-1]
            ):
                rows.append(
                    (
                        doc_id,
                        piece_idx,
                        start,
                        end - start,
                        token_ids[start:end].tobytes(),
                    )
                )
                start = end
        pieces = pa.array(rows, _PIECE_TYPE)
        return pa.record_batch({"piece": pieces, "length": pieces.field("length")})

    def tokenize_and_pack(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return tree.pack_partition(map(tokenize_and_split, slices(batches)))

    packed = select_texts(docs).mapInArrow(
        tokenize_and_pack, f"{_PIECE_SCHEMA}, {_PLACEMENT_SCHEMA}"
    )
    piece = F.struct(
        "piece.doc_id", "piece.piece", "piece.start", "piece.length", payload
    )
    return _merge_bins(
        packed.withColumn("ids", F.col("piece.ids"))
        .withColumn("piece", piece)
        .drop("ids"),
        tree,
    )


def pack(pieces: DataFrame, tree: PackingTree = PackingTree()) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` so that its ``length`` tokens are packed without gaps.

    Every row is packed, including duplicates, and rows of equal length keep their order. Other columns pass through,
    except that an existing ``sequence_id`` or ``offset`` is overwritten. A null length counts as zero, and a length
    that is negative or exceeds the capacity raises an error. Empty input returns an empty result.
    """
    length = F.coalesce(F.col("length").cast("long"), F.lit(0)).alias("length")
    items = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("piece"), length
    )
    schema = StructType(
        items.schema.fields + StructType.fromDDL(_PLACEMENT_SCHEMA).fields
    )
    return _merge_bins(
        items.mapInArrow(lambda batches: tree.pack_partition(batches), schema), tree
    )


def _merge_bins(packed: DataFrame, tree: PackingTree) -> DataFrame:
    """Materialize the locally packed pieces, merge open bins up the tree, and reassign the pieces in those bins."""
    packed = stored(packed, "local-bins")
    open_pieces = packed.filter("open").withColumnRenamed("sequence_id", "bin")
    bins = open_pieces.groupBy("node", "bin").agg(F.sum("length").alias("length"))
    open_bins = bins.selectExpr(
        "*", "bin AS sequence_id", "0L AS `offset`", "true AS open"
    )
    closed_bins = []
    max_node_id = open_pieces.agg(F.max("node")).first()[0]
    while max_node_id is not None:
        parents = open_bins.withColumn(
            "node", F.floor(F.col("node") / tree.fan_in)
        ).groupBy("node")
        repacked = parents.applyInArrow(
            lambda leaf_bins: tree.pack_node(leaf_bins),
            f"bin long, length long, {_PLACEMENT_SCHEMA}",
        )
        repacked = stored(repacked, "merged-bins")
        closed_bins.append(repacked.filter(~F.col("open")))
        open_bins = repacked.filter("open")
        max_node_id = max_node_id // tree.fan_in or None

    bin_mapping = reduce(DataFrame.unionByName, closed_bins, open_bins).selectExpr(
        "bin", "sequence_id", "`offset` AS shift"
    )
    reassigned = open_pieces.join(bin_mapping, "bin").withColumn(
        "offset", F.col("offset") + F.col("shift")
    )
    columns = ["piece.*", "sequence_id", "offset"]
    return (
        packed.filter(~F.col("open")).select(columns).union(reassigned.select(columns))
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per ``sequence_id``, with its ``ids``, ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and offset, placing items longest first into the fullest bin that fits them."""
    if lengths.min() < 0 or lengths.max() > capacity:
        raise ValueError(f"lengths must lie between 0 and {capacity}")
    bins = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    bins_by_space, space_mask, num_bins = (
        defaultdict(list),
        0,
        0,
    )  # Mask bit r is set while some bin has free space r.
    order = np.argsort(-lengths, kind="stable")
    for item_idx, length in zip(order.tolist(), lengths[order].tolist()):
        if fit_mask := space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_space[free_space].pop()
            if not bins_by_space[free_space]:
                space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        bins[item_idx], offsets[item_idx] = bin_id, capacity - free_space
        bins_by_space[free_space - length].append(bin_id)
        space_mask |= 1 << (free_space - length)
    return bins, offsets


def _iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield a partition in chunks large enough to pack efficiently and small enough to fit in memory."""
    buffer, num_rows, num_bytes = [], 0, 0
    for batch in batches:
        buffer.append(batch)
        num_rows = num_rows + len(batch)
        num_bytes = num_bytes + batch.nbytes
        if num_rows >= _CHUNK_ROWS or num_bytes >= _CHUNK_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows, num_bytes = [], 0, 0
    if num_rows:
        yield pa.Table.from_batches(buffer)


def _with_placements(items: pa.Table, placements: list) -> pa.Table:
    return pa.table(
        [*items.columns, *placements],
        [*items.column_names, "node", "sequence_id", "offset", "open"],
    )
