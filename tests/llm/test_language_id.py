import random
import string
import zlib
from dataclasses import replace
from statistics import mean

import numpy as np
import pytest

from loadwright.llm import queries
from loadwright.llm.language_id import (
    UNDETERMINED,
    LanguageModel,
    build_codewords,
    identify_languages,
    train,
)
from tests.llm.support import index_by_id
from tests.support import to_multiset

LABELLED_SCHEMA = "doc_id long, text string, lang string"


def generate_synthetic_text(language: int, seed: int) -> str:
    """Generate text in a synthetic language defined by twenty random syllables."""
    language_rng = random.Random(language)
    syllables = [
        "".join(language_rng.choices(string.ascii_lowercase, k=2)) for _ in range(20)
    ]
    text_rng = random.Random(seed)
    return " ".join("".join(text_rng.choices(syllables, k=3)) for _ in range(30))


def test_predicts_language_of_held_out_documents(spark, sample):
    labels = dict(queries.table(spark, str(sample)).select("doc_id", "lang").collect())
    rows = index_by_id(queries.languages(spark, str(sample))).values()
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert (
        mean(row.lang_pred == labels[row.doc_id] for row in rows if row.held_out)
        >= 0.98
    )


def test_learns_many_languages_despite_class_imbalance(frame, documents):
    sizes = [3, *[200] * 10, 900]
    rows = [
        (n, generate_synthetic_text(k, n), f"l{k}")
        for k, size in enumerate(sizes)
        for n in range(size)
    ]
    labelled = frame(
        LABELLED_SCHEMA, *rows, (0, None, "none"), (0, "123", "none"), (0, "abc", None)
    )
    model = train(labelled, per_language=250)
    assert np.array_equal(
        model.weights, train(labelled.repartition(3), per_language=250).weights
    )

    predictions = index_by_id(
        identify_languages(
            documents(*[generate_synthetic_text(k, 5000) for k in range(12)], "zq"),
            model,
        )
    )
    assert [predictions[k].lang_pred for k in range(12)] == [f"l{k}" for k in range(12)]
    # The language with only three training examples and the two-letter text are both ambiguous.
    assert [predictions[k].ambiguous for k in range(13)] == [True, *[False] * 11, True]


@pytest.mark.parametrize(
    ("n_languages", "wrong_bits"), [(4, 1), (6, 7), (12, 6), (100, 9)]
)
def test_decode_corrects_bit_errors(n_languages, wrong_bits):
    codewords = build_codewords(n_languages)
    model = LanguageModel([], codewords, np.empty(0), np.ones(codewords.shape))
    for language, codeword in enumerate(codewords):
        margins = codeword.copy()
        margins[random.Random(language).sample(range(len(codeword)), wrong_bits)] *= -1
        assert model.decode(margins).argmax() == language


def test_decode_downweights_unreliable_bits_per_language():
    codewords = build_codewords(4)
    unweighted = LanguageModel([], codewords, np.empty(0), np.ones(codewords.shape))
    margins = codewords[0].copy()
    reliability = np.ones(codewords.shape)
    margins[0], reliability[0, 0] = -5 * margins[0], 0.1
    assert (
        unweighted.decode(margins).argmax()
        != 0
        == replace(unweighted, trust=reliability).decode(margins).argmax()
    )


def test_handles_non_alphabetic_text_and_single_language_or_empty_models(
    frame, documents
):
    docs = documents(None, "", "12 + ½ \U0001f600", "é" * 300_000)
    unknown = (UNDETERMINED, 0, True)
    predictions = identify_languages(
        docs, train(frame(LABELLED_SCHEMA, (1, "hello", "en")))
    ).drop("doc_id")
    assert to_multiset(predictions) == to_multiset([unknown] * 3 + [("en", 1, False)])
    assert to_multiset(
        identify_languages(docs, train(frame(LABELLED_SCHEMA))).drop("doc_id")
    ) == to_multiset([unknown] * 4)
