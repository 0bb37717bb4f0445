import math
import random
from itertools import product

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from loadwright.llm import queries
from loadwright.llm.token_counts import Unigram, count_tokens
from loadwright.llm.words import get_tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, generate_random_texts
from tests.support import to_multiset

# Appending this protobuf field to a model file overrides its model type with "unigram".
AS_UNIGRAM = b"\x12\x02\x18\x01"
ORDINARY_IDS = range(259, 32_000)


@pytest.fixture(scope="module")
def model_file():
    return get_tokenizer_path("piece_bpe_32k.model")


def make_reference_token_counter(scores: dict[str, float], byte_fallback: bool):
    """Return a token counter for normalized text, using the `tokenizers` Unigram model."""
    byte_tokens = [(f"<0x{value:02X}>", 0.0) for value in range(256)]
    model = models.Unigram(
        [("<unk>", 0.0), *byte_tokens, *scores.items()], 0, byte_fallback
    )
    tokenizer = Tokenizer(model)
    return lambda text: len(tokenizer.encode(text).ids)


def test_sample_counts_match_tokenizers_library(
    spark, sample, sample_texts, model_file
):
    model = SentencePieceProcessor(model_file=str(model_file))
    scores = {
        model.id_to_piece(n): float(np.float32(-math.log(n + 1))) for n in ORDINARY_IDS
    }
    reference_counter = make_reference_token_counter(scores, byte_fallback=True)
    expected = {
        doc_id: reference_counter(model.normalize(text))
        for doc_id, text in sample_texts.items()
    }
    assert to_multiset(queries.token_counts(spark, str(sample))) == to_multiset(
        expected.items()
    )
    bpe_token_count = sum(len(model.encode(text)) for text in sample_texts.values())
    assert sum(expected.values()) == pytest.approx(bpe_token_count, rel=0.02)


def test_edge_case_counts_match_sentencepiece(documents, model_file, sample_texts):
    # SentencePiece sums scores in single precision, so compare one word at a time.
    model = SentencePieceProcessor(model_proto=model_file.read_bytes() + AS_UNIGRAM)
    scores = {model.id_to_piece(n): model.get_score(n) for n in ORDINARY_IDS}
    texts = [None, "", "\x00\U0001f600\n", "ab" * 700, *sample_texts[0].split()]
    vocabulary = Unigram(scores, lambda text: model.normalize(text), byte_fallback=True)
    result = count_tokens(documents(*texts), vocabulary)
    assert to_multiset(result) == to_multiset(
        enumerate(len(model.encode(text or "")) for text in texts)
    )


@pytest.mark.parametrize(
    ("seed", "byte_fallback"), list(product(range(6), [True, False]))
)
def test_tie_breaking_and_unknown_characters_match_tokenizers_library(
    seed, byte_fallback
):
    rng = random.Random(seed)
    pieces = [
        "".join(piece) for size in (1, 2, 3) for piece in product("abé▁", repeat=size)
    ]
    pieces = [piece for piece in pieces if seed % 2 or "▁" not in piece[1:]]
    scores = {
        piece: -float(rng.randint(1, 3)) for piece in pieces if rng.random() < 0.7
    }
    vocabulary = Unigram(scores, str, byte_fallback)
    reference_counter = make_reference_token_counter(scores, byte_fallback)
    for text in [
        *generate_random_texts("aabé▁\U0001f600", 1000, 20),
        *EDGE_CASE_TEXTS[1:9],
        "ab▁" * 20_000,
    ]:
        assert sum(map(vocabulary.count, vocabulary.words(text))) == reference_counter(
            text
        ), text
