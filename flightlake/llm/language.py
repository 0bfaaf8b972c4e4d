"""Language identification with error-correcting output codes.

Each language is assigned a binary codeword. One binary classifier over character n-grams predicts each bit, and
the language with the nearest codeword is chosen, which tolerates a few bit errors. Decoding is loss-weighted
(Escalera, Pujol and Radeva, 2010): each bit is weighted by its training accuracy on the language.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, arrow_udf, col, lit, pmod, xxhash64

from flightlake.llm.batches import Batches, arrow_schema, releasing_memory
from flightlake.llm.tables import text_or_empty

UNDETERMINED = "und"

MAX_LANGUAGES = 512

_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 16
_NUM_BUCKETS = 1 << _BUCKET_BITS

# Prior strength: at this many n-grams, a text has the same weight as the corpus language distribution.
_PRIOR_NGRAMS = 12

# Softmax inverse temperature: how fast a language's score decays with its codeword distance.
_SHARPNESS = 4.0

_PREDICTION_SCHEMA = "lang_pred string, score double, ambiguous boolean"
_MATRIX_ENTRY_SCHEMA = "row long, column long, value long"


@dataclass(frozen=True)
class LanguageClassifier:
    """A fitted language identification model. Create one with `train_language_classifier`."""

    languages: tuple[str, ...]
    codewords: np.ndarray
    """Code matrix of shape (languages, bits), with entries of -1 or 1."""
    weights: np.ndarray
    """Weights of shape (buckets, bits). Their mean over a typical text reaches or exceeds its language's codeword."""
    prior: np.ndarray
    """Prior margin of each bit, before any n-grams are observed."""
    trust: np.ndarray
    """Loss weights of shape (languages, bits). Each language's weights sum to 1."""

    def predict(self, documents: DataFrame, min_lead: float = 0.1) -> DataFrame:
        """Return `doc_id`, `lang_pred`, a `score` from 0 to 1 and an `ambiguous` flag for each row.

        The full text is the only input. A prediction is ambiguous unless its score exceeds the runner-up's by
        at least `min_lead`; ties are broken alphabetically. A text that is null or has no letters is `und`,
        ambiguous and scores 0, as does every text if the model has no languages. Rows are processed
        independently, so null and duplicate ids pass through. Empty input returns an empty DataFrame.
        """
        return documents.select(
            "doc_id", self._prediction(min_lead).alias("found")
        ).select("doc_id", "found.*")

    def keep_identified(self, documents: DataFrame, min_lead: float = 0.1) -> DataFrame:
        """Filter out rows with an ambiguous prediction, leaving the columns unchanged."""
        return documents.filter(~self._prediction(min_lead)["ambiguous"])

    def margins(self, ngrams: np.ndarray) -> np.ndarray:
        """Return each bit classifier's margin for a text's n-grams, clipped to [-1, 1]."""
        total = _PRIOR_NGRAMS * self.prior
        for start in range(0, len(ngrams), _NUM_BUCKETS):
            chunk_weights = self.weights.take(
                ngrams[start : start + _NUM_BUCKETS], axis=0
            )
            total = total + np.ones(len(chunk_weights), np.float32) @ chunk_weights
        return (total / (len(ngrams) + _PRIOR_NGRAMS)).clip(-1, 1)

    def decode(self, margins: np.ndarray, min_lead: float) -> tuple[str, float, bool]:
        """Return the language with the lowest weighted loss, its score, and whether it is ambiguous."""
        distances = (self.trust * np.exp(-self.codewords * margins)).sum(axis=1)
        similarities = np.exp(-_SHARPNESS * distances)
        *_, runner_up, best = 0.0, *sorted((similarities / similarities.sum()).tolist())
        return self.languages[distances.argmin()], best, best - runner_up < min_lead

    def _prediction(self, min_lead: float) -> Column:
        result_type = pa.struct(arrow_schema(_PREDICTION_SCHEMA))

        def classify(ngrams: np.ndarray) -> tuple[str, float, bool]:
            can_classify = len(ngrams) and self.languages
            return (
                self.decode(self.margins(ngrams), min_lead)
                if can_classify
                else (UNDETERMINED, 0.0, True)
            )

        @arrow_udf(_PREDICTION_SCHEMA)
        @releasing_memory
        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            alphabet = _build_alphabet()
            for texts in batches:
                yield pa.array(
                    [classify(_hash_ngrams(text.as_py(), alphabet)) for text in texts],
                    result_type,
                )

        return predict(text_or_empty())


def train_language_classifier(
    labelled: DataFrame, sample_per_language: int = 5_000
) -> LanguageClassifier:
    """Train a classifier on the rows where both `text` and `lang` are non-null.

    Training uses full texts. Languages with more than `sample_per_language` rows are downsampled to about that
    many by a hash of `doc_id`. N-grams are counted on the executors, and only the aggregated counts per
    language are collected. Raises ValueError if there are more than MAX_LANGUAGES labels.
    """
    labelled = labelled.filter(col("lang").isNotNull() & col("text").isNotNull())
    doc_counts = dict(
        sorted(labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not doc_counts:
        return LanguageClassifier((), *np.zeros((4, 0)))

    language_index = array_position(lit(list(doc_counts)), col("lang")) - 1
    is_sampled = (
        pmod(xxhash64("doc_id"), lit(list(doc_counts.values()))[language_index])
        < sample_per_language
    )
    sample = labelled.filter(is_sampled).select(
        language_index.alias("language"), "text"
    )

    codewords = _generate_codewords(len(doc_counts))
    prior = np.average(codewords, axis=0, weights=list(doc_counts.values()))
    weights = _fit_bit_classifiers(_count_ngrams(sample, len(doc_counts)), codewords)
    model = LanguageClassifier(
        tuple(doc_counts), codewords, weights, prior, np.ones_like(codewords)
    )
    accuracy = _compute_bit_accuracy(sample, model)
    return replace(model, trust=accuracy / accuracy.sum(axis=1, keepdims=True))


def _generate_codewords(num_languages: int) -> np.ndarray:
    """Return an exhaustive code for up to six languages, otherwise the best of 100 random balanced codes."""
    if num_languages <= 6:
        splits = np.arange(1, max(2, 1 << (num_languages - 1)))
        return np.where(splits >> np.arange(num_languages)[:, None] & 1, 1.0, -1.0)
    rng = np.random.default_rng(num_languages)
    balanced_code = np.tile(
        np.resize([1.0, -1.0], (num_languages, 1)),
        math.ceil(10 * math.log2(num_languages)),
    )
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(100))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max(),
    )


def _fit_bit_classifiers(counts: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    """Fit naive Bayes for each bit, shifted and scaled so the languages nearest the boundary score -1 and 1."""
    weights = np.zeros((_NUM_BUCKETS, codewords.shape[1]), np.float32)
    if len(codewords) == 1:
        return weights
    freqs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    smoothing = 0.05 * freqs.mean(axis=0) + 0.5 / _NUM_BUCKETS
    for bit, positive in enumerate(codewords.T > 0):
        log_odds = np.log(
            (freqs[positive].mean(axis=0) + smoothing)
            / (freqs[~positive].mean(axis=0) + smoothing)
        )
        mean_log_odds = freqs @ log_odds
        min_positive = mean_log_odds[positive].min()
        max_negative = mean_log_odds[~positive].max()
        weights[:, bit] = (log_odds - (min_positive + max_negative) / 2) / max(
            (min_positive - max_negative) / 2, 0.01
        )
    return weights


def _count_ngrams(sample: DataFrame, num_languages: int) -> np.ndarray:
    def count_partition(batches: Batches) -> Batches:
        counts = defaultdict(lambda: np.zeros(_NUM_BUCKETS, np.int64))
        for language, ngrams in _iter_examples(batches):
            np.add.at(counts[language], ngrams, 1)
        return _to_sparse_entries(counts)

    return _sum_sparse_matrices(
        sample.mapInArrow(count_partition, _MATRIX_ENTRY_SCHEMA),
        (num_languages, _NUM_BUCKETS),
    )


def _compute_bit_accuracy(sample: DataFrame, model: LanguageClassifier) -> np.ndarray:
    """Return the Laplace-smoothed accuracy of each bit classifier on each language's texts."""
    num_languages, num_bits = model.codewords.shape

    def count_correct(batches: Batches) -> Batches:
        counts = defaultdict(lambda: np.zeros(num_bits + 1, np.int64))
        for language, ngrams in _iter_examples(batches):
            counts[language] += [
                *(model.margins(ngrams) * model.codewords[language] > 0),
                1,
            ]
        return _to_sparse_entries(counts)

    correct, totals = np.split(
        _sum_sparse_matrices(
            sample.mapInArrow(count_correct, _MATRIX_ENTRY_SCHEMA),
            (num_languages, num_bits + 1),
        ),
        [num_bits],
        axis=1,
    )
    return (correct + 1) / (totals + 2)


def _iter_examples(batches: Batches) -> Iterator[tuple[int, np.ndarray]]:
    alphabet = _build_alphabet()
    for batch in batches:
        for language, text in zip(batch["language"].to_pylist(), batch["text"]):
            yield language, _hash_ngrams(text.as_py(), alphabet)


def _to_sparse_entries(rows: dict[int, np.ndarray]) -> Batches:
    for row, values in rows.items():
        columns = np.flatnonzero(values)
        yield pa.record_batch(
            {
                "row": np.full(len(columns), row),
                "column": columns,
                "value": values[columns],
            }
        )


def _sum_sparse_matrices(entries: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """Sum the per-partition sparse matrices into a dense matrix on the driver."""
    rows, columns, totals = (
        array.to_numpy()
        for array in entries.groupBy("row", "column").sum("value").toArrow().columns
    )
    matrix = np.zeros(shape)
    matrix[rows, columns] = totals
    return matrix


def _build_alphabet() -> np.ndarray:
    """Map each code point to itself if it is a letter, otherwise to 0. Covers the Unicode planes with letters."""
    code_points = np.arange(0x40000, dtype=np.uint32)
    return code_points * np.char.isalpha(code_points.view("U1"))


def _hash_ngrams(text: str, alphabet: np.ndarray) -> np.ndarray:
    """Hash the lowercased text's character n-grams into buckets, collapsing runs of non-letters to one separator."""
    letters = alphabet.take(
        np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32), mode="clip"
    )
    keep_mask = letters != 0
    if not keep_mask.any():
        return letters[:0]
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[0] = True
    letters = letters[keep_mask]
    # Fibonacci hashing: multiplying by this odd constant, about 2^32 / golden ratio, mixes the high bits well.
    multiplier = np.uint32(0x9E3779B1)
    hashes = [letters * multiplier]
    for length in range(1, _MAX_NGRAM_LENGTH):
        hashes.append((~hashes[-1][:-1] + letters[length:]) * multiplier)
    return np.concatenate(hashes) >> np.uint32(32 - _BUCKET_BITS)
