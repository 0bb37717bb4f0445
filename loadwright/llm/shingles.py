"""Word shingles as sets of 64-bit hashes, and their one-permutation MinHash signatures."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a permutation of the 64-bit integers."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def hash_shingles(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted distinct hashes of each text's word n-grams of size `shingle_words`.

    Texts are split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer
    words than that produces one shingle, and a blank text produces none.
    """
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    )
    encoded = word_lists.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_ids = encoded.indices.to_numpy()
    offsets = word_lists.offsets.to_pylist()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[word_ids]
    for start, end in zip(offsets, offsets[1:]):
        # A blank text splits into one empty word.
        word_hashes = hashes[start:end] if vocabulary[word_ids[start]] else hashes[:0]
        n_shingles = max(len(word_hashes) - shingle_words + 1, 1)
        shingles = _splitmix64(word_hashes[:n_shingles])
        for shift in range(1, min(shingle_words, len(word_hashes))):
            shingles = _splitmix64(shingles + word_hashes[shift : shift + n_shingles])
        shingles.sort()
        yield np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )


class MinHasher:
    """One-permutation hashing with optimal densification (Shrivastava, 2017).

    The hash space is split into `bands * rows` bins, and each bin keeps its minimum hash. An empty
    bin probes the others in its own random order, which is the same for every set, and copies the
    first non-empty one. The probability that two sets collide in a bin then equals their Jaccard
    similarity.
    """

    def __init__(self, bands: int, rows: int, seed: int = 0):
        n_bins = bands * rows
        rng = np.random.default_rng(seed)
        self._bands = bands
        self._edges = np.array(
            [(index << 64) // n_bins for index in range(n_bins)], np.uint64
        )
        self._salts = rng.integers(0, 1 << 64, n_bins, np.uint64)
        sort_keys = rng.random((n_bins, n_bins))
        np.fill_diagonal(sort_keys, -1)
        # Entry [s, b] packs the rank of bin s in bin b's probe order as rank * n_bins + s.
        probe_ranks = sort_keys.argsort(axis=0).argsort(axis=0)
        self._probes = (probe_ranks * n_bins + np.arange(n_bins)[:, None]).astype(
            np.int32
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return one shingle hash per bin. `shingles` must be sorted and non-empty."""
        bin_starts = np.searchsorted(shingles, self._edges)
        non_empty = bin_starts < np.append(bin_starts[1:], len(shingles))
        return shingles[
            bin_starts[self._probes[non_empty].min(axis=0) % len(bin_starts)]
        ]

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return the LSH bucket hash of each signature band. An empty set has no buckets."""
        if not len(shingles):
            return np.empty(0, np.int64)
        salted = _splitmix64(self.signature(shingles) ^ self._salts)
        return salted.reshape(self._bands, -1).sum(axis=1).view(np.int64)
