"""Pack documents into training sequences using best-fit decreasing, with optimality bounds.

Pieces are hashed into partitions of bounded size, and each partition is packed independently.
Dual-feasible functions give a lower bound on the sequence count, per partition or globally.
Partitions that exceed their share of the global bound are reshuffled and repacked.
Planning uses only piece lengths, never the tokens themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liveboard.llm.documents import (
    map_batches,
    small_batches,
    iter_text_chunks,
    deduplicate_by_doc_id,
    to_utf8_bytes,
)
from liveboard.llm.encoding import Encoder, extract_merge_ranks
from liveboard.llm.words import counts_to_offsets, concat_ranges
from liveboard.operators.joins import union_all
from liveboard.sources.scratch import keeping, materialize

# Larger chunks contain more repeated words, which reduces the encoding work.
_CHUNK_BYTES = 2 << 20
_PLAN_SCHEMA = (
    "item long, length long, sequence_id long, offset long, gap long, settled boolean"
)


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: Path | str, capacity: int, eos_id: int
) -> DataFrame:
    """Encode documents with a ``tokenizers`` file and split those longer than ``capacity`` tokens.

    Every document ends with ``eos_id``, so a null or empty text is one token. Only a document's
    first piece can be shorter than ``capacity``. The columns are ``doc_id``, ``piece`` (0-based),
    ``start``, ``length`` and ``ids`` (little-endian unsigned 32-bit integers). Input rows are
    deduplicated with ``deduplicate_by_doc_id``.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        (tokenizer_json, extract_merge_ranks(tokenizer_json))
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        encoder = Encoder(*tokenizer_broadcast.value)
        for batch in batches:
            for rows, texts in iter_text_chunks(batch["text"], _CHUNK_BYTES):
                token_ids, bounds = encoder.encode(texts)
                num_full_pieces, remainder = np.divmod(np.diff(bounds), capacity)
                doc_idx = np.repeat(np.arange(len(texts)), num_full_pieces + 1)
                piece_idx = concat_ranges(0, num_full_pieces + 1)
                lengths = np.where(piece_idx == 0, remainder[doc_idx] + 1, capacity)
                starts = remainder[doc_idx] + 1 + piece_idx * capacity - lengths
                offsets = pa.py_buffer(4 * counts_to_offsets(lengths))
                tokens = pa.py_buffer(
                    np.insert(token_ids, bounds[1:], eos_id).astype("<i4", copy=False)
                )
                piece_tokens = pa.Array.from_buffers(
                    pa.large_binary(), len(doc_idx), [None, offsets, tokens]
                )
                yield batch["doc_id"][rows].take(
                    doc_idx
                ), piece_idx, starts, lengths, piece_tokens

    texts = deduplicate_by_doc_id(docs).select(
        "doc_id", to_utf8_bytes("text").alias("text")
    )
    return map_batches(
        texts,
        tokenize_batches,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    partition_pieces: int = 100_000,
    exchanges: int = 3,
) -> DataFrame:
    """Assign each row to a sequence of at most ``capacity`` tokens, based on its ``length``.

    Three columns are added or replaced: ``sequence_id``; ``offset``, contiguous from 0; and ``gap``,
    the most sequences by which the row's partition can exceed the optimum. Duplicate rows are packed
    separately. Rows whose length is null, below 1 or above ``capacity`` get nulls.

    A partition holds about ``partition_pieces`` rows. Partitions with a gap are reshuffled and
    repacked until the sequence count stops improving, at most ``exchanges`` times. Repacking never
    increases the sequence count.
    """
    item_id = F.monotonically_increasing_id().alias("item")
    with small_batches(pieces.sparkSession):
        rows = materialize(pieces.select(item_id, F.struct("*").alias("row")))
    length = F.col("row.length").cast("long")
    is_short = F.coalesce(length.between(1, capacity - 1), F.lit(False))
    short_rows = rows.filter(is_short)
    items = short_rows.select("item", length.alias("length"))
    plan = _build_packing_plan(items, capacity, partition_pieces, exchanges)

    # A full-length piece fills its own sequence, so its tokens are not shuffled.
    full_piece_columns = {
        "sequence_id": F.col("item"),
        "offset": F.lit(0),
        "gap": F.lit(0),
    }
    other_rows = rows.filter(~is_short).withColumns(
        {
            name: F.when(length == capacity, value)
            for name, value in full_piece_columns.items()
        }
    )
    row = F.col("row")
    for name in full_piece_columns:
        row = row.withField(name, F.col(name))
    return (
        short_rows.join(plan, "item")
        .unionByName(other_rows)
        .select(row.alias("row"))
        .select("row.*")
    )


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's bin id (the index of the bin's first piece) and its offset in that bin."""
    bin_ids, offsets = np.empty((2, len(lengths)), np.int64)
    bins_by_free_space: dict[int, list[int]] = {}
    # Bit n is set while some bin has exactly n tokens of free space.
    free_space_mask = 0
    order = np.argsort(-lengths, kind="stable")
    for piece_idx, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        bin_id, free_space = piece_idx, capacity
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        bin_ids[piece_idx], offsets[piece_idx] = bin_id, capacity - free_space
        bins_by_free_space.setdefault(free_space - length, []).append(bin_id)
        free_space_mask |= 1 << free_space - length
    return bin_ids, offsets


def find_best_dual_weights(
    length_counts: np.ndarray, max_steps: int = 32
) -> np.ndarray:
    """Return the dual-feasible function with the tightest lower bound for a length histogram.

    ``length_counts`` covers every length from 0 to the capacity. A dual-feasible function weights
    lengths so that pieces that fit in one sequence never weigh more than a full-length piece.
    Two families are composed (Fekete and Schepers, "New Classes of Fast Lower Bounds for Bin
    Packing Problems", 2001). One rounds lengths down to ``k`` steps. The other ignores pieces below
    a threshold, and treats pieces that leave less free space than the threshold as full.
    """
    capacity = len(length_counts) - 1
    sizes = np.arange(len(length_counts))
    k = np.arange(1, max_steps + 1)[:, None]
    quotient, remainder = np.divmod(sizes * (k + 1), capacity)
    rounded = np.vstack(
        (sizes, np.where(remainder == 0, sizes * k, quotient * capacity))
    )

    thresholds = np.arange(1, (capacity + 1) // 2 + 1)
    cumulative = np.cumsum(rounded * length_counts, axis=1)
    mid_range_weight = (
        cumulative[:, capacity - thresholds] - cumulative[:, thresholds - 1]
    ) / rounded[:, -1:]
    lower_bounds = (
        mid_range_weight
        + length_counts.sum()
        - np.cumsum(length_counts)[capacity - thresholds]
    )
    best_k, threshold_idx = np.unravel_index(lower_bounds.argmax(), lower_bounds.shape)
    out_of_range = [
        sizes < thresholds[threshold_idx],
        sizes > capacity - thresholds[threshold_idx],
    ]
    return np.select(out_of_range, [0, rounded[best_k, -1]], rounded[best_k])


def compute_lower_bound(
    lengths: np.ndarray, capacity: int, weights: np.ndarray | None = None
) -> int:
    """Return a lower bound on the sequence count. ``weights`` defaults to the best for ``lengths``."""
    if weights is None:
        weights = find_best_dual_weights(np.bincount(lengths, minlength=capacity + 1))
    return int(-(-weights[lengths].sum() // weights[capacity]))


def _repack_partition(table: pa.Table, capacity: int, weights: np.ndarray) -> pa.Table:
    """Repack a partition of complete sequences, keeping the old packing if it uses fewer sequences.

    A locally optimal partition can still have free space that another partition could use, so it
    is marked ``settled`` only if it also meets its lower bound under the global ``weights``.
    """
    table = table.sort_by("item")
    column_names = ["item", "length", "sequence_id", "offset"]
    item_ids, lengths, sequence_ids, offsets = (
        table[name].to_numpy() for name in column_names
    )
    bin_ids, new_offsets = best_fit_decreasing(lengths, capacity)
    if np.count_nonzero(new_offsets == 0) <= np.count_nonzero(offsets == 0):
        sequence_ids = item_ids[bin_ids]
        offsets = new_offsets
    num_sequences = np.count_nonzero(offsets == 0)
    gap = num_sequences - compute_lower_bound(lengths, capacity)
    meets_global_bound = num_sequences == compute_lower_bound(
        lengths, capacity, weights
    )
    # Two pieces that exactly fill a sequence are also paired in some globally optimal packing.
    _, sequence_idx, piece_counts = np.unique(
        sequence_ids, return_inverse=True, return_counts=True
    )
    is_exact_pair = (piece_counts == 2) & (
        np.bincount(sequence_idx, lengths) == capacity
    )
    columns = [item_ids, lengths, sequence_ids, offsets, np.full(len(item_ids), gap)]
    return pa.table(
        [*columns, is_exact_pair[sequence_idx] | meets_global_bound],
        [*column_names, "gap", "settled"],
    )


def _shuffle_and_repack(
    pending: DataFrame, length_counts: np.ndarray, num_partitions: int, iteration: int
) -> DataFrame:
    """Hash-partition whole sequences, salted by ``iteration``, and repack each partition."""
    weights = find_best_dual_weights(length_counts)

    def repack(table: pa.Table) -> pa.Table:
        return _repack_partition(table, len(weights) - 1, weights)

    partition_id = F.pmod(
        F.xxhash64("sequence_id", F.lit(iteration)), F.lit(num_partitions)
    )
    partitioned = pending.withColumn("partition", partition_id)
    return partitioned.groupBy("partition").applyInArrow(repack, _PLAN_SCHEMA)


def _build_packing_plan(
    items: DataFrame, capacity: int, partition_pieces: int, exchanges: int
) -> DataFrame:
    pending = items.selectExpr(
        "item", "length", "item AS sequence_id", "0L AS offset", "0L AS gap"
    )
    num_sequences = F.count_if(F.col("offset") == 0)
    settled_dfs = []
    with keeping(items.sparkSession) as materializer:
        for iteration in range(exchanges + 1):
            length_counts, sequence_counts = np.zeros((2, capacity + 1), np.int64)
            for length, *totals in (
                pending.groupBy("length").agg(F.count("*"), num_sequences).collect()
            ):
                length_counts[length], sequence_counts[length] = totals
            if not (
                num_partitions := math.ceil(length_counts.sum() / partition_pieces)
            ):
                break
            packed = materializer(
                _shuffle_and_repack(pending, length_counts, num_partitions, iteration)
            )
            settled_dfs.append(packed.filter("settled"))
            pending = packed.filter("NOT settled")
            if num_partitions == 1 or (
                iteration
                and packed.agg(num_sequences).first()[0] == sequence_counts.sum()
            ):
                break
        return materialize(union_all([*settled_dfs, pending]).drop("length", "settled"))
