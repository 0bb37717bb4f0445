"""Per-word caching and Arrow list helpers that avoid recomputing results for repeated words."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa

MEMO_BYTES = 32 << 20


def get_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in `folder`, which defaults to $TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split `values` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def sum_per_list(values: np.ndarray, lists: pa.ListArray) -> np.ndarray:
    """Sum `values` per list, given one value for each element of the flattened `lists`."""
    offsets = lists.offsets.to_numpy()
    return np.diff(
        np.append(0, np.cumsum(values, dtype=np.int64))[offsets - offsets[0]]
    )


class WordCache:
    """A per-word cache of `compute` results, cleared whenever it exceeds MEMO_BYTES."""

    def __init__(self, compute: Callable[[list[str]], pa.Array]):
        self._compute = compute
        self._forget()

    def _forget(self) -> None:
        self._words, self._values = pa.array([], pa.string()), self._compute([])

    def of_words(self, words: pa.Array) -> pa.Array:
        """Return the value for each word, computing only the cache misses."""
        n_cached = len(self._words)
        encoded = pa.concat_arrays(
            [self._words, words.cast(pa.string())]
        ).dictionary_encode()
        uncached_words = (
            encoded.dictionary[n_cached:].to_numpy(zero_copy_only=False).tolist()
        )
        values = pa.concat_arrays([self._values, self._compute(uncached_words)])
        self._words, self._values = encoded.dictionary, values
        if self._words.nbytes + values.nbytes > MEMO_BYTES:
            self._forget()
        return values.take(encoded.indices[n_cached:])

    def of_texts(self, words: pa.ListArray) -> pa.ListArray:
        """Concatenate the values of each text's words into one list. The values must be lists."""
        word_values = self.of_words(words.flatten())
        return to_list_array(
            word_values.flatten(),
            sum_per_list(word_values.value_lengths().to_numpy(), words),
        )
