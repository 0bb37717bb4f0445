import random
from itertools import product
from unicodedata import category

import numpy as np
import pytest
import tiktoken
from pyspark.sql.functions import col

from loadwright.llm import byte_bpe, queries, words
from loadwright.llm.byte_bpe import SPLIT_PATTERN, MAX_MATRIX_WIDTH, ByteBpe
from loadwright.llm.token_ids import unpack_token_ids
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    generate_random_texts,
    sha256,
)
from tests.support import to_multiset


@pytest.fixture(scope="module")
def vocabulary():
    return ByteBpe.from_file(words.get_tokenizer_path("byte_bpe_50k.tiktoken"))


def make_reference_encoder(vocabulary: ByteBpe):
    return tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    ).encode_ordinary


def test_sample_matches_tiktoken_and_round_trips(
    spark, sample, sample_texts, vocabulary
):
    encode = make_reference_encoder(vocabulary)
    ids = {
        doc_id: np.array(encode(text), "<u4") for doc_id, text in sample_texts.items()
    }
    assert to_multiset(queries.byte_bpe_round_trip(spark, str(sample))) == to_multiset(
        (doc_id, len(ids[doc_id]), sha256(ids[doc_id].tobytes()), sha256(text))
        for doc_id, text in sample_texts.items()
    )


def test_edge_case_texts_match_tiktoken_and_round_trip(
    documents, vocabulary, monkeypatch
):
    monkeypatch.setattr(words, "MEMO_BYTES", 1000)
    characters = [char for char in map(chr, range(0x40000)) if category(char) != "Cs"]
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_random_texts([*" \n\t 'sé1!", "ll", "the"], 500),
        "z" * 30_000,
    ]
    texts += ["'s".join(characters), " \n\n".join(characters[:0x3100])]
    encoded_df = byte_bpe.encode(documents(*texts), vocabulary)
    rows = index_by_id(
        encoded_df.withColumn("back", byte_bpe.decode_token_ids(col("ids"), vocabulary))
    )
    encode = make_reference_encoder(vocabulary)
    for doc_id, text in enumerate(text or "" for text in texts):
        assert np.array_equal(unpack_token_ids(rows[doc_id].ids), encode(text)), doc_id
        assert rows[doc_id].back == text.encode()


@pytest.mark.parametrize("seed", range(5))
def test_matrix_and_heap_encoders_merge_leftmost_with_random_vocabulary(seed):
    multi_byte_tokens = [
        bytes(token) for size in (2, 3, 4) for token in product(b"abc", repeat=size)
    ]
    tokens = [bytes([value]) for value in range(256)] + random.Random(seed).sample(
        multi_byte_tokens, 60
    )
    vocabulary = ByteBpe({token: rank for rank, token in enumerate(tokens)})
    pieces = generate_random_texts("aabc", 300) + generate_random_texts(
        "aabc", 40, longest=2 * MAX_MATRIX_WIDTH
    )
    assert vocabulary.encode_pieces(pieces).to_pylist() == list(
        map(make_reference_encoder(vocabulary), pieces)
    )


def test_null_and_unknown_ids_decode_to_null(frame, vocabulary):
    ids_df = frame(
        "ids binary", (None,), (np.array([1, 60_000], "<u4").tobytes(),), (b"",)
    )
    decoded_df = ids_df.select(byte_bpe.decode_token_ids(col("ids"), vocabulary))
    assert to_multiset(decoded_df) == to_multiset([(None,), (None,), (b"",)])
