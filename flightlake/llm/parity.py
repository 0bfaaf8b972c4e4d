"""Parity sketches of shingle sets, and the exact Jaccard comparison that they approximate.

A sketch XORs the hashes of a set's shingles into buckets. Shingles that two sets share cancel out, so the
Hamming distance between two sketches is a lower bound on the size of the symmetric difference.
Each set gets a *bit sketch*, with one bit per bucket, to prune candidate pairs. For each size band in which it
could have a match it also gets a sketch with 64 bits per bucket, to generate candidates: that sketch has more
buckets than matching sets can have differences, so by the pigeonhole principle some buckets must be equal.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, bit_count, greatest, least, lit, zip_with

from flightlake.llm.batches import (
    tokenize_lowercase,
    lengths_to_offsets,
    find_run_starts,
    hash_int64,
)

SKETCH_SCHEMA = "size long, bits array<long>, bands array<struct<band: int, spare: int, keys: array<long>>>"

_SKETCH_BITS = 2048

# With this many extra buckets, even small sets rarely have to use an empty bucket as a join key.
_EXTRA_CELLS = 8


@dataclass(frozen=True)
class JaccardSimilarity:
    """Two texts match if the Jaccard similarity of their word shingles is at least `percent`."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and percent from 1 to 100"
            )

    def sketches(self, texts: pa.Array) -> Iterator[tuple]:
        """Yield one row of `SKETCH_SCHEMA` per text."""
        for shingles in self._hashed_sets(texts):
            size = len(shingles)
            parities = (
                np.bincount(
                    shingles.view(np.int64) % _SKETCH_BITS, minlength=_SKETCH_BITS
                )
                & 1
            )
            # Band b holds the pairs whose larger set has more than 2^(b-1) shingles, and at most 2^b.
            bands = (
                range(
                    (size - 1).bit_length(),
                    (self._largest_partner(size) - 1).bit_length() + 1,
                )
                if size
                else ()
            )
            yield size, np.packbits(parities).view(np.int64), [
                (band, *self._keys(shingles, band)) for band in bands
            ]

    def may_link(self, left: Column, right: Column) -> Column:
        """Return a predicate that is false if the `size` and `bits` of two sets rule out a match."""
        # Unrolling this per array element would make a join's generated code too long for the JVM to compile.
        xor_bit_counts = zip_with(
            left.bits, right.bits, lambda a, b: bit_count(a.bitwiseXOR(b))
        )
        hamming = aggregate(xor_bit_counts, lit(0), lambda acc, x: acc + x)
        size_filter = 100 * least(
            left["size"], right["size"]
        ) >= self.percent * greatest(left["size"], right["size"])
        return size_filter & (
            hamming * (100 + self.percent)
            <= (left["size"] + right["size"]) * (100 - self.percent)
        )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the exact shingle set. A text shorter than a shingle gives one shingle, or none if it has no words."""
        words = text.lower().split()
        return set(
            zip(
                *(words[start:] for start in range(min(self.shingle_words, len(words))))
            )
        )

    def _hashed_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the sorted, deduplicated shingle hashes of each text."""
        words = tokenize_lowercase(texts)
        padding = self.shingle_words - 1
        # Zero-pad each text so that a short text's only shingle doesn't extend into the next text.
        padded = np.insert(
            words.hashes[words.indices], np.repeat(np.cumsum(words.counts), padding), 0
        )
        hashes = hash_int64(padded)
        for shift in range(1, self.shingle_words):
            hashes = hash_int64(hashes[:-1] + padded[shift:])
        for start, count in zip(
            lengths_to_offsets(words.counts + padding).tolist(), words.counts.tolist()
        ):
            sorted_hashes = np.sort(
                hashes[start : start + max(count - padding, min(count, 1))].view(
                    np.uint64
                )
            )
            yield sorted_hashes[find_run_starts(sorted_hashes)]

    def _keys(self, shingles: np.ndarray, band: int) -> tuple[int, np.ndarray]:
        """Return `(num_spare, keys)` such that any matching set shares more than `num_spare` of the join keys.

        All sets order their buckets the same way, non-empty first, so a prefix is enough (prefix filtering).
        """
        size, max_size = len(shingles), 1 << band
        max_diff = self._differences(2 * max_size)
        num_spare = max_diff // 8 + 1 if max_diff else 0
        num_buckets = max_diff + 1 + num_spare + _EXTRA_CELLS if max_diff else 1
        prefix_length = (
            self._differences(size + min(max_size, self._largest_partner(size)))
            + 1
            + num_spare
        )

        bucket_ids = (shingles >> np.uint64(32)) * np.uint64(num_buckets) >> np.uint64(
            32
        )
        keys = np.bitwise_xor.reduceat(shingles, find_run_starts(bucket_ids))
        if len(keys) < prefix_length:
            empty_buckets = np.setdiff1d(
                np.arange(num_buckets, dtype=np.uint64), bucket_ids
            )
            keys = np.concatenate([keys, empty_buckets << np.uint64(8)])
        return num_spare, keys[:prefix_length].view(np.int64) ^ band

    def _differences(self, total_size: int) -> int:
        """Return the maximum symmetric difference of two matching sets whose sizes sum to `total_size`."""
        return total_size * (100 - self.percent) // (100 + self.percent)

    def _largest_partner(self, size: int) -> int:
        return 100 * size // self.percent
