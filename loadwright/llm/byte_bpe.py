"""Byte-level byte-pair encoding (BPE) and decoding, with tiktoken-compatible token ids.

Text is pre-tokenized into pieces by a regex. Each task batches its uncached pieces into padded
matrices, bucketed by length. In each iteration, every row merges its leftmost lowest-rank pair and
shifts the remaining tokens left. Rows with no mergeable pair are emitted. No shuffle is needed.
"""

import base64
import heapq
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from loadwright.llm.documents import select_texts
from loadwright.llm.splitting import PreTokenizer
from loadwright.llm.tasks import map_texts
from loadwright.llm.token_ids import pack_token_ids, unpack_token_ids
from loadwright.llm.words import WordCache, to_list_array

# The pre-tokenization pattern used by the public 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A row needs up to one iteration per byte, so longer pieces use an equivalent heap-based merge.
MAX_MATRIX_WIDTH = 512
_MATRIX_CELLS = 1 << 20
_NO_MERGE = np.iinfo(np.int32).max


class MergeTable:
    """An open-addressing hash table mapping a pair of adjacent tokens to their merged token."""

    def __init__(self, ranks: Mapping[bytes, int]):
        pairs = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._bits = (3 * len(pairs) + 1).bit_length()
        self._keys = np.full(1 << self._bits, -1, np.int64)
        self._merged = np.full(1 << self._bits, _NO_MERGE, np.int32)
        for key, slot in zip(pairs, self._slots(np.fromiter(pairs, np.int64)).tolist()):
            while self._keys[slot] >= 0:
                slot = (slot + 1) % len(self._keys)
            self._keys[slot], self._merged[slot] = key, pairs[key]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        hashes = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (hashes >> np.uint64(64 - self._bits)).view(np.int64)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or _NO_MERGE if it cannot be merged."""
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = self._slots(keys)
        pending = np.arange(len(keys))
        while len(pending):
            stored_keys = self._keys[slots[pending]]
            pending = pending[(stored_keys >= 0) & (stored_keys != keys[pending])]
            slots[pending] = (slots[pending] + 1) % len(self._keys)
        return self._merged[slots].reshape(left.shape)


class ByteBpe:
    """A byte-level BPE vocabulary. A token's rank is both its id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks, self.pattern = dict(ranks), pattern
        self._byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        self._pairs = MergeTable(ranks)
        id_to_token = {rank: token for token, rank in ranks.items()}
        # The last entry is a null sentinel for all out-of-range ids.
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 2)), pa.binary()
        )

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "ByteBpe":
        """Load a `.tiktoken` file, which has one base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def _merge_rows(
        self, pieces: list[bytes]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Encode pieces of similar length, yielding aligned (piece indices, token ids) arrays."""
        lengths = np.fromiter(map(len, pieces), np.int64)
        # Pad every row by at least one cell, so that every token has a right neighbour.
        byte_mask = np.arange(lengths.max() + 1) < lengths[:, None]
        ids = np.full(byte_mask.shape, _NO_MERGE, np.int32)
        ids[byte_mask] = self._byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        ranks = self._pairs.merged(ids, np.roll(ids, -1, axis=1))
        piece_idx = np.arange(len(pieces))
        while len(piece_idx):
            pos = ranks.argmin(axis=1)
            best = ranks[np.arange(len(pos)), pos]
            if (done := best == _NO_MERGE).any():
                token_mask = ids[done] != _NO_MERGE
                yield np.repeat(piece_idx[done], token_mask.sum(axis=1)), ids[done][
                    token_mask
                ]
                piece_idx, ids, ranks, pos, best = (
                    x[~done] for x in (piece_idx, ids, ranks, pos, best)
                )
            prefix_mask = np.arange(ids.shape[1] - 1) <= pos[:, None]
            ids = np.where(prefix_mask, ids[:, :-1], ids[:, 1:])
            ranks = np.where(prefix_mask, ranks[:, :-1], ranks[:, 1:])
            rows = np.arange(len(pos))
            ids[rows, pos] = best
            ranks[rows, pos] = self._pairs.merged(best, ids[rows, pos + 1])
            ranks[rows, pos - 1] = self._pairs.merged(ids[rows, pos - 1], best)

    def _merge_long(self, piece: bytes) -> list[int]:
        """Encode one piece in O(n log n) time. `ends[start]` is 0 once no token starts there."""
        size = len(piece)
        ends = list(range(1, size + 1))
        starts = list(range(-1, size))
        heap: list[tuple[int, int, int]] = []

        def push_candidate(start: int, end: int) -> None:
            if (rank := self.ranks.get(piece[start:end])) is not None:
                heapq.heappush(heap, (rank, start, end))

        for start in range(size - 1):
            push_candidate(start, start + 2)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = ends[start]
            if 0 < middle < size and ends[middle] == end:
                ends[start], ends[middle], starts[end] = end, 0, start
                if start:
                    push_candidate(starts[start], end)
                if end < size:
                    push_candidate(start, ends[end])
        return [self.ranks[piece[start:end]] for start, end in enumerate(ends) if end]

    def encode_pieces(self, words: list[str]) -> pa.ListArray:
        """Return the token ids of each piece. Pieces already in the vocabulary skip merging."""
        pieces = [word.encode() for word in words]
        lengths = np.fromiter(map(len, pieces), np.int64)
        ranks = np.fromiter(
            (self.ranks.get(piece, _NO_MERGE) for piece in pieces), np.int32
        )
        piece_indices = [np.flatnonzero(ranks != _NO_MERGE)]
        ids = [ranks[ranks != _NO_MERGE]]
        widths = np.where(
            ranks == _NO_MERGE, 1 << np.frexp(lengths - 1)[1].astype(np.int64), 0
        )
        for width in np.unique(widths[(widths > 0) & (widths <= MAX_MATRIX_WIDTH)]):
            bucket = np.flatnonzero(widths == width)
            for batch in np.array_split(
                bucket, 1 + len(bucket) * width // _MATRIX_CELLS
            ):
                for rows, merged_ids in self._merge_rows(
                    [pieces[index] for index in batch]
                ):
                    piece_indices.append(batch[rows])
                    ids.append(merged_ids)
        for index in np.flatnonzero(widths > MAX_MATRIX_WIDTH):
            ids.append(np.array(self._merge_long(pieces[index]), np.int32))
            piece_indices.append(np.full(len(ids[-1]), index))
        token_to_piece = np.concatenate(piece_indices)
        ordered_ids = np.concatenate(ids)[np.argsort(token_to_piece, kind="stable")]
        return to_list_array(
            ordered_ids, np.bincount(token_to_piece, minlength=len(pieces))
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each packed value in `ids` to bytes, or to null if it contains an unknown id."""

        def decode_one(packed: bytes) -> bytes | None:
            tokens = self._tokens.take(
                np.minimum(unpack_token_ids(packed), len(self._tokens) - 1)
            )
            return pc.binary_join(to_list_array(tokens, [len(tokens)]), b"")[0].as_py()

        return pa.array(
            (decode_one(x.as_py()) if x.is_valid else None for x in ids), pa.binary()
        )


def encode(docs: DataFrame, vocabulary: ByteBpe, round_trip: bool = False) -> DataFrame:
    """Tokenize every row into `doc_id`, `n_tokens` and `ids`, including duplicates and null ids.

    `ids` uses the binary format described in `token_ids`. Null or empty text produces no tokens.
    Special tokens are not recognised: their strings are encoded as ordinary text. Text is never
    truncated, and ties between pairs are merged leftmost first. Other columns are ignored, and
    empty input produces empty output.

    `round_trip` adds a `decoded` column in the same pass, avoiding a second Python worker.
    """
    pre_tokenizer = PreTokenizer(vocabulary.pattern)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        cache = WordCache(vocabulary.encode_pieces)
        for batch in batches:
            ids = cache.of_texts(pre_tokenizer.split(batch["text"]))
            arrays = [batch["doc_id"], ids.value_lengths(), pack_token_ids(ids)]
            yield [*arrays, vocabulary.decode(arrays[-1])] if round_trip else arrays

    schema = "doc_id long, n_tokens long, ids binary"
    return map_texts(
        select_texts(docs),
        encode_batches,
        f"{schema}, decoded binary" if round_trip else schema,
    )


def decode_token_ids(ids: Column, vocabulary: ByteBpe) -> Column:
    """Decode packed `ids` to bytes. Return null if `ids` is null or contains an unknown id.

    The result is binary because a slice of a document's tokens may end mid-character.
    """
    return arrow_udf(lambda values: vocabulary.decode(values), "binary")(ids)
