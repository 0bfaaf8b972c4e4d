"""Task-side helpers for extracting, sharding and looking up n-grams.

A corpus has about as many n-grams as words, so one Spark row per n-gram would take several times the size of
the corpus. N-grams are therefore shuffled as *tables*, int64 matrices with one row per field, and each
shard's slice of a table is compressed into a single Spark row, a *packet*.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import Broadcast, SparkContext

from flightlake.llm.batches import (
    Batches,
    tokenize_lowercase,
    lengths_to_offsets,
    find_run_starts,
    hash_int64,
)

PACKET_SCHEMA = "shard int, kind int, data binary"

# Marks the end of each text and pads the context at its start.
BOUNDARY_TOKEN = -1


class PacketKind(IntEnum):
    """Packet payload types, in the order a shard must process them."""

    COUNTS = 0
    """An n-gram's words and count. Stored shards also include the context total within the shard."""
    BACKOFFS = 1
    """A context and its log backoff weight."""
    REQUESTS = 2
    """A tag (the aggregation key) and the words of an n-gram whose value is summed under it."""
    SUMS = 3
    """A tag and its partial sums."""


class Lookup:
    """A lookup table with unique 64-bit keys. The last axis of `values` is aligned with `keys`."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.keys = keys
        self.values = values
        self._index = pd.Index(keys)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the `keys` that are present, and their values."""
        indices = self._index.get_indexer(keys)
        found = indices >= 0
        return found, self.values.take(indices[found], axis=-1)

    def get(self, keys: np.ndarray, default: np.ndarray | float) -> np.ndarray:
        found, values = self.find(keys)
        result = np.full(len(keys), default, self.values.dtype)
        result[found] = values
        return result


class BroadcastLookup(Lookup):
    """A lookup that is broadcast once per executor, regardless of how many task closures reference it."""

    def __init__(
        self, spark_context: SparkContext, keys: np.ndarray, values: np.ndarray
    ):
        super().__init__(keys, values)
        self._arrays = spark_context.broadcast((keys, values))

    def __reduce__(self) -> tuple:
        return _lookup_from_broadcast, (self._arrays,)


def _lookup_from_broadcast(arrays: Broadcast) -> Lookup:
    return Lookup(*arrays.value)


EMPTY_LOOKUP = Lookup(np.zeros(0, np.int64), np.zeros(0, np.int64))


@dataclass(frozen=True)
class Sharding:
    """Hash-partitions n-grams by context. Very frequent contexts are salted across several shards."""

    shards: int
    spreads: Lookup = EMPTY_LOOKUP

    def of(self, ngrams: np.ndarray) -> np.ndarray:
        contexts = hash_contexts(ngrams)
        shard_ids = contexts % self.shards
        is_salted, num_salts = self.spreads.find(contexts)
        shard_ids[is_salted] = (
            shard_ids[is_salted] + hash_int64(ngrams[-1][is_salted]) % num_salts
        ) % self.shards
        return shard_ids


def extract_ngrams(
    texts: pa.Array, order: int, word_codes: Lookup
) -> tuple[np.ndarray, np.ndarray]:
    """Return one n-gram per token, and the token count of each text.

    Words are encoded as their short code if they have one, which compresses far better, and otherwise as their hash.
    """
    words = tokenize_lowercase(texts)
    hashes = np.append(words.hashes, BOUNDARY_TOKEN)
    token_ids = word_codes.get(hashes, hashes)
    rows = [token_ids[np.insert(words.indices, np.cumsum(words.counts), -1)]]
    starts = lengths_to_offsets(words.counts + 1)[:-1]
    for _ in range(order - 1):
        rows.insert(0, np.roll(rows[0], 1))
        rows[0][starts] = token_ids[-1]
    return np.stack(rows), words.counts + 1


def hash_contexts(ngrams: np.ndarray) -> np.ndarray:
    """Hash each n-gram's context (all words except the last)."""
    keys = np.zeros(ngrams.shape[1], np.int64)
    for words in ngrams[:-1]:
        keys = hash_int64(keys + words)
    return keys


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Hash each n-gram. Sorting by the hash groups n-grams that share a context and end in a short-coded word."""
    return hash_contexts(ngrams) + ngrams[-1]


def sum_ngram_counts(ngrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the distinct n-grams with their summed counts."""
    keys = hash_ngrams(ngrams)
    sort_order = np.argsort(keys)
    starts = find_run_starts(keys[sort_order])
    return np.vstack(
        [
            ngrams.take(sort_order[starts], axis=1),
            np.add.reduceat(counts[sort_order], starts),
        ]
    )


def sum_by_tag(tags: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum each row of `values` by tag. Return a table of distinct tags and float64 sums reinterpreted as int64."""
    group_ids, unique_tags = pd.factorize(tags)
    sums = (
        np.bincount(group_ids, row, len(unique_tags)).astype(np.float64).view(np.int64)
        for row in values
    )
    return np.vstack([unique_tags, *sums])


def serialize_packets(
    kind: PacketKind, table: np.ndarray, shard_ids: np.ndarray
) -> pa.RecordBatch:
    """Split `table` into one compressed packet per shard. Byte shuffling helps small integers compress well."""
    sort_order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    starts = find_run_starts(shard_ids[sort_order])
    compressor = zstandard.ZstdCompressor(level=1)
    payloads = []
    for indices in np.split(sort_order, starts)[1:]:
        chunk = table.take(indices, axis=1).astype("<i8", copy=False)
        payloads.append(
            compressor.compress(
                chunk.view(np.uint8)
                .reshape(len(table), -1, 8)
                .transpose(0, 2, 1)
                .copy()
            )
        )
    columns = {
        "shard": shard_ids[sort_order[starts]],
        "kind": np.full(len(starts), int(kind)),
    }
    return pa.record_batch(
        {name: values.astype(np.int32) for name, values in columns.items()}
        | {"data": pa.array(payloads, pa.binary())}
    )


def deserialize_packet(data: bytes, num_fields: int) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(
        num_fields, 8, -1
    )
    return np.stack(list(byte_planes.transpose(1, 0, 2)), axis=-1).view("<i8")[..., 0]


def iter_packets(batches: Batches) -> Iterator[tuple[int, int, bytes]]:
    for batch in batches:
        for shard, kind, data in zip(
            batch["shard"].to_pylist(), batch["kind"].to_pylist(), batch["data"]
        ):
            yield shard, kind, data.as_py()
