"""Tests for language identification using synthetic languages that differ only in their syllables."""

import random

import numpy as np
import pytest

from flightlake.llm.language import train_language_classifier
from tests.llm.corpora import table

SCHEMA = "doc_id long, text string, lang string"
NUM_LANGUAGES = 9


def generate_language_text(language_id: int, seed: int, num_words: int = 30) -> str:
    syllables = random.Random(language_id).sample(
        [c + v for c in "bdgklmnprstñ" for v in "aeiouä"], 14
    )
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def make_labelled_documents(doc_ids):
    return [
        (
            doc_id,
            generate_language_text(doc_id % NUM_LANGUAGES, doc_id),
            f"l{doc_id % NUM_LANGUAGES}",
        )
        for doc_id in doc_ids
    ]


@pytest.fixture(scope="module")
def classifier(spark):
    edge_case_rows = [
        (None, generate_language_text(1, 1), "l1"),
        (2000, None, "l2"),
        (2001, "", "l2"),
        (2002, generate_language_text(3, 1), None),
    ]
    return train_language_classifier(
        table(spark, make_labelled_documents(range(540)) + edge_case_rows * 2, SCHEMA),
        sample_per_language=40,
    )


def test_held_out_accuracy(spark, classifier):
    held_out = make_labelled_documents(range(1000, 1180))
    predictions = classifier.predict(
        table(spark, [row[:2] for row in held_out])
    ).collect()
    assert (
        np.mean(
            [
                row.lang_pred == lang
                for row, (_, _, lang) in zip(predictions, held_out, strict=True)
            ]
        )
        >= 0.99
    )
    assert all(0 < row.score <= 1 and not row.ambiguous for row in predictions)


def test_decode_corrects_bit_errors(classifier):
    for language, codeword in zip(classifier.languages, classifier.codewords):
        corrupted = np.concatenate([-codeword[:4], codeword[4:]])
        assert classifier.decode(corrupted, min_lead=0.1)[0] == language


def test_midpoint_between_codewords_is_ambiguous(classifier):
    language, _, ambiguous = classifier.decode(
        classifier.codewords[:2].mean(axis=0), min_lead=0.1
    )
    assert ambiguous and language in ("l0", "l1")


def test_edge_case_rows(spark, classifier):
    mixed_language_text = (
        f"{generate_language_text(0, 1, 5_000)} {generate_language_text(4, 1, 100_000)}"
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3² 🙂"),
        (None, generate_language_text(2, 7)),
        (5, mixed_language_text),
        *[(6, generate_language_text(5, 7))] * 2,
    ]
    documents_df = table(spark, rows)
    predictions = classifier.predict(documents_df).collect()
    assert [row.lang_pred for row in predictions] == [
        "und",
        "und",
        "und",
        "l2",
        "l4",
        "l5",
        "l5",
    ]
    assert [tuple(row[2:]) for row in predictions[:3]] == [(0, True)] * 3
    identified_df = classifier.keep_identified(documents_df)
    assert identified_df.dtypes == documents_df.dtypes
    assert [row.doc_id for row in identified_df.collect()] == [None, 5, 6, 6]
    assert classifier.predict(table(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "rows, wanted",
    [([], ("und", 0, True)), ([(1, "ba be", "only")], ("only", 1, False))],
)
def test_fewer_than_two_languages(spark, rows, wanted):
    classifier = train_language_classifier(table(spark, rows, SCHEMA))
    assert classifier.predict(table(spark, [(1, "words")])).first()[1:] == wanted
