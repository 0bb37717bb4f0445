"""Tokenize documents with a Hugging Face tokenizer, caching the token ids of each distinct word."""

import re
from collections.abc import Iterator
from functools import cache
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from loadwright.llm.documents import select_texts
from loadwright.llm.tasks import map_texts
from loadwright.llm.token_ids import ID_BYTES, pack_token_ids
from loadwright.llm.words import WordCache, to_list_array

_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(128), *range(192, 256)])))
_PUNCTUATION = '.,:;!?)"'
_PLAIN_WORD_PATTERN = re.compile(f"([{_LETTERS}]+)([{_PUNCTUATION}]*)")
_WHITESPACE_PROBE_TEXT = " One  two,\tthree\r\n4 five\v6\f"


def _byte_to_codepoint_table() -> list[int]:
    """Build the byte-level alphabet: visible bytes map to themselves, the rest to 256 and up."""
    extra_codepoints = count(256)
    return [
        byte if byte > 32 and chr(byte).isprintable() else next(extra_codepoints)
        for byte in range(256)
    ]


class _Encoder:
    """Tokenizer wrapper with two fast paths, each enabled only if it matches on probe texts.

    A tokenizer that discards whitespace is run one word at a time (`by_word`). Normalization and
    pre-tokenization dominate the runtime, so if they only lowercase a plain word and split off its
    trailing punctuation, such words are passed directly to the tokenizer's model.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._symbols = _byte_to_codepoint_table()
        per_word_ids = list(
            chain.from_iterable(map(self._in_full, _WHITESPACE_PROBE_TEXT.split()))
        )
        self.by_word = per_word_ids == self._in_full(_WHITESPACE_PROBE_TEXT)
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        probes = [
            *_LETTERS,
            _LETTERS + _PUNCTUATION,
            *[f"It{char}" for char in _PUNCTUATION],
            *added_tokens,
        ]
        self._direct = True
        self._direct = self.encode(probes).to_pylist() == list(
            map(self._in_full, probes)
        )

    def _in_full(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, texts: list[str]) -> pa.ListArray:
        model_tokenize = self._tokenizer.model.tokenize
        ids = []
        offsets = [0]
        encode_punctuation = cache(
            lambda chars: [token.id for token in model_tokenize(chars)]
        )
        for text in texts:
            if self._direct and (word_match := _PLAIN_WORD_PATTERN.fullmatch(text)):
                letters = word_match[1].lower()
                if not letters.isascii():
                    letters = (
                        letters.encode().decode("latin-1").translate(self._symbols)
                    )
                ids += [token.id for token in model_tokenize(letters)]
                ids += encode_punctuation(word_match[2])
            else:
                ids += self._in_full(text)
            offsets.append(len(ids))
        return to_list_array(np.array(ids, np.int32), np.diff(offsets))


def tokenize(docs: DataFrame, tokenizer: Tokenizer, end_id: int) -> DataFrame:
    """Return `doc_id` and packed binary `ids` for every row, including duplicate or null doc ids.

    The ids match encoding the full text with `tokenizer` without special tokens, followed by
    `end_id`. Null text is treated as empty.
    """
    if tokenizer.truncation or tokenizer.padding:
        raise ValueError("the tokenizer must neither truncate nor pad")
    encoder = _Encoder(tokenizer)
    end_bytes = end_id.to_bytes(ID_BYTES, "little")

    def tokenize_blocks(blocks: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        word_cache = WordCache(encoder.encode)
        for block in blocks:
            if encoder.by_word:
                ids = word_cache.of_texts(pc.ascii_split_whitespace(block["text"]))
            else:
                ids = encoder.encode(block["text"].to_pylist())
            yield block["doc_id"], pc.binary_join_element_wise(
                pack_token_ids(ids), end_bytes, b""
            )

    return map_texts(select_texts(docs), tokenize_blocks, "doc_id long, ids binary")
