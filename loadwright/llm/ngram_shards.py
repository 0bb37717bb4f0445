"""Sharded n-gram storage using compressed, sorted runs of (context, token) pairs.

A context packs the previous token's id into its high 32 bits and the id before that into its low 32
bits (zero for bigrams). N-grams with the same context are therefore contiguous, and each model is
range-partitioned into shards by context. One row holds all n-grams from a batch of texts for one
shard, using a few bytes per n-gram instead of the twenty that a separate row would need.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard

ID_BITS = 32
ID_MASK = (1 << ID_BITS) - 1
# Token id that marks both the start and the end of a text.
BOUNDARY_ID = 0

# Parallel arrays of contexts, tokens and counts.
NgramCounts = tuple[np.ndarray, np.ndarray, np.ndarray]


def trigrams(codes: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the context, token code and text index of every token and end-of-text marker."""
    lengths = codes.value_lengths().to_numpy()
    tokens = np.insert(codes.flatten().to_numpy(), np.cumsum(lengths), BOUNDARY_ID)
    prev_ids = np.roll(tokens & ID_MASK, 1)
    prev2_ids = np.where(prev_ids == BOUNDARY_ID, BOUNDARY_ID, np.roll(prev_ids, 1))
    return (
        prev_ids << ID_BITS | prev2_ids,
        tokens,
        np.repeat(np.arange(len(lengths)), lengths + 1),
    )


def sort_and_group_ngrams(
    contexts: np.ndarray, tokens: np.ndarray, sort_kind: str | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the n-grams and the sorted offset of each distinct n-gram."""
    context_order = np.argsort(contexts, kind=sort_kind)
    ranks = np.cumsum(np.diff(contexts[context_order], prepend=-1) > 0)
    keys = ranks << ID_BITS | tokens[context_order] & ID_MASK
    key_order = np.argsort(keys, kind="stable")
    return context_order[key_order], find_run_starts(keys[key_order])


def compute_shard_starts(
    range_starts: np.ndarray, counts: np.ndarray, n_shards: int
) -> np.ndarray:
    """Compute the first context of each shard so that a model's shards are roughly balanced.

    `counts` holds the token count of each id range in `range_starts`. Contexts that end in a
    frequent token are split across as many shards as needed.
    """
    frequencies = (counts + 1) / (counts + 1).sum()
    cumulative = np.cumsum(frequencies) - frequencies
    quantiles = np.arange(n_shards) / n_shards
    prev_ranges = np.searchsorted(cumulative, quantiles, "right") - 1
    prev2_ranges = (
        np.searchsorted(
            cumulative,
            (quantiles - cumulative[prev_ranges]) / frequencies[prev_ranges],
            "right",
        )
        - 1
    )
    return np.unique(range_starts[prev_ranges] << ID_BITS | range_starts[prev2_ranges])


def split_by_shard(
    keys: np.ndarray, shard_starts: np.ndarray
) -> Iterator[tuple[int, slice]]:
    """Yield the id of each non-empty shard and its slice of the sorted `keys`."""
    offsets = np.append(np.searchsorted(keys, shard_starts), len(keys))
    for shard in np.flatnonzero(np.diff(offsets)):
        yield int(shard), slice(offsets[shard], offsets[shard + 1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values in a sorted, non-negative array."""
    return np.flatnonzero(np.diff(values, prepend=-1))


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Split equal-length integer arrays into byte planes and compress them with Zstandard."""
    planes = (
        np.array(arrays, "<i8")
        .view(np.uint8)
        .reshape(len(arrays), -1, 8)
        .transpose(0, 2, 1)
    )
    compressor = zstandard.ZstdCompressor(level=1).compressobj(planes.size)
    # Flush a block after each byte plane so that each gets its own entropy coding.
    blocks = [
        compressor.compress(plane) + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in np.ascontiguousarray(planes).reshape(8 * len(arrays), -1)
    ]
    return b"".join([*blocks, compressor.flush()])


def unpack_arrays(packed: bytes, n_arrays: int = 1) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(
        n_arrays, 8, -1
    )
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view("<i8")[..., 0]


def pack_counts(contexts: np.ndarray, tokens: np.ndarray, counts: np.ndarray) -> bytes:
    """Serialize sorted, distinct n-grams and their counts, delta-encoding the contexts."""
    high_deltas = np.diff(contexts >> ID_BITS, prepend=0)
    low_deltas = contexts & ID_MASK
    low_deltas[1:] -= np.where(high_deltas[1:] == 0, low_deltas[:-1], 0)
    return pack_arrays(high_deltas << ID_BITS | low_deltas, tokens, counts)


def unpack_counts(packed: bytes) -> NgramCounts:
    deltas, tokens, counts = unpack_arrays(packed, 3)
    low_cumsum = np.cumsum(deltas & ID_MASK)
    reset_offsets = np.maximum.accumulate(
        np.where(deltas > ID_MASK, low_cumsum - (deltas & ID_MASK), 0)
    )
    return np.cumsum(deltas & ~ID_MASK) | low_cumsum - reset_offsets, tokens, counts


def merge_counts(packed: Iterable[bytes]) -> NgramCounts:
    """Merge packed runs into sorted n-grams with summed counts, using O(result size) memory."""

    def merge_runs(runs: list[NgramCounts]) -> NgramCounts:
        contexts, tokens, counts = map(np.concatenate, zip(*runs))
        order, group_starts = sort_and_group_ngrams(contexts, tokens, "stable")
        unique_indices = order[group_starts]
        return (
            contexts[unique_indices],
            tokens[unique_indices],
            np.add.reduceat(counts[order], group_starts),
        )

    unpacked = map(unpack_counts, packed)
    runs, n_pending = [next(unpacked, (np.empty(0, np.int64),) * 3)], 0
    for run in unpacked:
        runs.append(run)
        n_pending += len(run[0])
        if n_pending > 2 * len(runs[0][0]):
            runs, n_pending = [merge_runs(runs)], 0
    return merge_runs(runs) if n_pending else runs[0]
