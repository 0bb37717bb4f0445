import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from loadwright.llm import queries
from loadwright.llm.packing import chunk_documents, number
from loadwright.llm.token_ids import unpack_token_ids
from loadwright.llm.tokenizing import tokenize
from loadwright.llm.words import get_tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, index_by_id, generate_random_texts
from tests.support import to_multiset


def load(name: str = "word_bpe_49k.json") -> Tokenizer:
    return Tokenizer.from_file(str(get_tokenizer_path(name)))


def make_sequential_tokens(size: int) -> bytes:
    return np.arange(size, dtype="<u4").tobytes()


def test_packs_each_sample_token_into_one_unpadded_sequence(
    spark, sample, sample_texts
):
    chunks = (
        queries.packed_sequences(spark, str(sample)).orderBy("sequence_id").collect()
    )
    assert [chunk.sequence_id for chunk in chunks] == list(range(len(chunks)))
    lengths = [chunk.length for chunk in chunks]
    assert lengths == sorted(lengths, reverse=True) and set(lengths) == {
        2**n for n in range(12)
    }

    tokenizer = load()
    chunks_by_doc = defaultdict(list)
    for chunk in sorted(chunks):
        chunks_by_doc[chunk.doc_id].append(chunk)
    for doc_id, text in sample_texts.items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        position = 0
        for chunk in chunks_by_doc[doc_id]:
            assert (chunk.start, chunk.offset, chunk.doc_tokens) == (
                position,
                0,
                len(ids),
            )
            position += chunk.length
            assert chunk.ids_crc32 == zlib.crc32(ids[chunk.start : position].tobytes())
        assert position == len(ids)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_token_ids_match_full_text_encoding(documents, name):
    tokenizer = load(name)
    texts = [*EDGE_CASE_TEXTS, "long text " * 50_000]
    texts += generate_random_texts(
        [*map(chr, range(0x180)), *"aeST.,!)' " * 40], 5000, longest=6
    )
    rows = index_by_id(tokenize(documents(*texts), tokenizer, end_id=7))
    for doc_id, text in enumerate(texts):
        expected_ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert unpack_token_ids(rows[doc_id].ids).tolist() == [*expected_ids, 7]


def test_splits_documents_into_power_of_two_chunks(frame):
    rows = [
        (1, make_sequential_tokens(21)),
        (None, make_sequential_tokens(1)),
        (2, None),
        (3, b""),
        *[(4, make_sequential_tokens(8))] * 2,
    ]
    chunks = number(
        chunk_documents(frame("doc_id long, ids binary", *rows), max_length=8)
    ).collect()
    expected = [
        (1, 0, 8),
        (1, 8, 8),
        (1, 16, 4),
        (1, 20, 1),
        (None, 0, 1),
        (4, 0, 8),
        (4, 0, 8),
    ]
    assert to_multiset(chunk[:3] for chunk in chunks) == to_multiset(expected)
    assert sorted(chunk.sequence_id for chunk in chunks) == list(range(7))
    for chunk in chunks:
        assert (
            chunk.ids
            == make_sequential_tokens(chunk.start + chunk.length)[4 * chunk.start :]
        )


def test_sequence_ids_depend_on_seed_but_not_partitioning(frame, spread_out):
    tokens = frame(
        "doc_id long, ids binary", *[(n, make_sequential_tokens(n)) for n in range(60)]
    )
    chunks = chunk_documents(tokens, 16)
    assert (
        to_multiset(number(chunks))
        == to_multiset(number(chunks.repartition(5)))
        != to_multiset(number(chunks, seed=1))
    )


def test_rejects_settings_that_truncate_or_pad_tokens(documents, frame):
    with pytest.raises(ValueError, match="power of two"):
        chunk_documents(frame("doc_id long, ids binary"), max_length=1000)
    tokenizer = load()
    tokenizer.enable_truncation(77)
    with pytest.raises(ValueError, match="truncate"):
        tokenize(documents("a"), tokenizer, end_id=1)
