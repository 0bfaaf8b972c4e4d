"""Tests for the Katz backoff model against a recursive reference implementation."""

import math
from collections import Counter, defaultdict

import pytest

from flightlake.llm.katz import MIN_DISCOUNT, KatzModel, good_turing_discounts
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text, table, words

END = ""

TRAINING_DOCUMENTS = [
    *((doc_id, generate_text(doc_id, 60, 400)) for doc_id in range(40)),
    (40, "again and " * 20_000),
    *EDGE_CASE_ROWS,
]
SCORING_DOCUMENTS = [
    *TRAINING_DOCUMENTS,
    *((doc_id, generate_text(doc_id, 40, 900)) for doc_id in range(100, 120)),
]


class ReferenceKatz:
    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(Counter)
        for text in texts:
            for ngram in self.grams(text):
                for start in range(order):
                    self.after[ngram[start:-1]][ngram[-1]] += 1
        counts_of_counts = [Counter() for _ in range(order)]
        for context, counts in self.after.items():
            counts_of_counts[len(context)].update(counts.values())
        self.discounts = list(map(good_turing_discounts, counts_of_counts))
        self.totals = {
            context: counts.total() for context, counts in self.after.items()
        }

    def grams(self, text):
        tokens = [END] * (self.order - 1) + words(text) + [END]
        return zip(*(tokens[start:] for start in range(self.order)))

    def probability(self, context, word):
        counts = self.after.get(context, {})
        if word in counts:
            discounts = self.discounts[len(context)]
            return (
                counts[word] - discounts[min(counts[word], len(discounts) - 1)]
            ) / self.totals[context]
        leftover_mass = 1 - sum(
            self.probability(context, seen_word) for seen_word in counts
        )
        if not context:
            return leftover_mass / (len(counts) + 1)
        lower_order_leftover_mass = 1 - sum(
            self.probability(context[1:], seen_word) for seen_word in counts
        )
        return (
            leftover_mass
            / lower_order_leftover_mass
            * self.probability(context[1:], word)
        )

    def scores(self, documents):
        scores = defaultdict(float)
        for doc_id, text in documents:
            for ngram, count in Counter(self.grams(text)).items():
                scores[doc_id] += count * math.log10(
                    self.probability(ngram[:-1], ngram[-1])
                )
        return scores


@pytest.fixture(scope="module")
def bigrams(spark):
    return KatzModel.fit(table(spark, TRAINING_DOCUMENTS), frequent=30)


@pytest.mark.parametrize("order, frequent", [(1, 1000), (3, 2), (3, 40)])
def test_scores_match_reference(spark, order, frequent):
    model = KatzModel.fit(table(spark, TRAINING_DOCUMENTS), order, frequent=frequent)
    expected = ReferenceKatz([text for _, text in TRAINING_DOCUMENTS], order).scores(
        SCORING_DOCUMENTS
    )
    assert dict(
        model.score(table(spark, SCORING_DOCUMENTS)).collect()
    ) == pytest.approx(expected, rel=1e-9)


def test_loaded_model_scores_match_reference(spark, bigrams):
    scores_df = KatzModel.load(spark, bigrams.folder).score(
        table(spark, SCORING_DOCUMENTS)
    )
    expected = ReferenceKatz([text for _, text in TRAINING_DOCUMENTS], 2).scores(
        SCORING_DOCUMENTS
    )
    assert dict(scores_df.collect()) == pytest.approx(expected, rel=1e-9)


@pytest.mark.parametrize(
    "context",
    [(END, END), ("w1", "w1"), ("again", "and"), ("never", "w2"), ("never", "seen")],
)
def test_reference_probabilities_sum_to_one(context):
    reference = ReferenceKatz([text for _, text in TRAINING_DOCUMENTS], 3)
    vocabulary = reference.after[()]
    oov_mass = (len(vocabulary) + 1) * reference.probability(context, "unknown")
    assert sum(
        reference.probability(context, word) for word in vocabulary
    ) + oov_mass == pytest.approx(1, abs=1e-9)


def test_good_turing_discounts():
    counts_of_counts = {1: 1000, 2: 300, 3: 150, 4: 90, 5: 60, 6: 40, 7: 30}
    discounts = good_turing_discounts(counts_of_counts)
    assert discounts[1] == pytest.approx(1 - (0.6 - 0.24) / (1 - 0.24))
    assert sum(
        discounts[count] * counts_of_counts[count] for count in range(1, 6)
    ) == pytest.approx(counts_of_counts[1])
    assert set(good_turing_discounts({3: 10})) == {MIN_DISCOUNT}


def test_unigram_baseline_scores(spark, bigrams):
    counts = Counter(
        token for _, text in TRAINING_DOCUMENTS for token in [*words(text), END]
    )
    assert (bigrams.train_tokens, bigrams.vocabulary_size) == (
        counts.total(),
        len(counts),
    )
    tokens_by_doc = defaultdict(list)
    for doc_id, text in SCORING_DOCUMENTS:
        tokens_by_doc[doc_id] += [*words(text), END]
    actual = bigrams.score_unigrams(table(spark, SCORING_DOCUMENTS)).collect()
    assert {row.doc_id for row in actual} == set(tokens_by_doc)
    for doc_id, n_tokens, n_known, base_score in actual:
        train_counts = [counts[token] for token in tokens_by_doc[doc_id]]
        assert (n_tokens, n_known) == (len(train_counts), sum(map(bool, train_counts)))
        smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
        assert base_score == pytest.approx(
            sum(math.log10((count + 0.1) / smoothed_total) for count in train_counts)
        )


def test_empty_input(spark, bigrams):
    assert bigrams.score(table(spark, [])).isEmpty()
    assert dict(
        KatzModel.fit(table(spark, []))
        .score(table(spark, [(1, "any words")]))
        .collect()
    ) == {1: 0}
