"""Task-side Katz backoff: resolve n-gram lookup requests, or forward them to the next lower order."""

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from flightlake.llm.batches import Batches, hash_int64
from flightlake.llm.ngram_shards import (
    EMPTY_LOOKUP,
    PacketKind,
    Lookup,
    Sharding,
    hash_contexts,
    iter_packets,
    hash_ngrams,
    serialize_packets,
    sum_by_tag,
    deserialize_packet,
)

_REQUESTS_PER_TABLE = 1 << 18


@dataclass(frozen=True)
class NgramOrder:
    """Model parameters for one n-gram order, shared by all tasks."""

    n: int
    sharding: Sharding
    discounts: np.ndarray
    unknown: float
    """Probability of an out-of-vocabulary word; for unigrams only."""
    frequent: Lookup
    """Count and context total for each of the most frequent n-grams."""
    spread_totals: Lookup
    spread_backoffs: Lookup = EMPTY_LOOKUP

    def probabilities(self, counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
        discounted = counts - self.discounts.take(counts, mode="clip")
        return np.where(counts > 0, discounted / np.maximum(totals, 1), self.unknown)

    def shard(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Deserialize a shard into n-grams and their counts and totals. Salted contexts use their global total."""
        table = deserialize_packet(data, self.n + 2)
        table[-1] = self.spread_totals.get(hash_contexts(table[: self.n]), table[-1])
        return table[: self.n], table[self.n :]

    def lookup(self, data: bytes) -> Lookup:
        """Index a shard's counts and totals by n-gram hash. Copying them lets the token rows be freed."""
        ngrams, stats = self.shard(data)
        return Lookup(hash_ngrams(ngrams), stats.copy())


# Maps n-gram counts and context totals to the values to sum. Backoff weights are written to the first array.
MeasureFunction = Callable[[NgramOrder, np.ndarray, np.ndarray], list[np.ndarray]]


def probability(
    order: NgramOrder, counts: np.ndarray, totals: np.ndarray
) -> list[np.ndarray]:
    return [order.probabilities(counts, totals)]


def log_probability(
    order: NgramOrder, counts: np.ndarray, totals: np.ndarray
) -> list[np.ndarray]:
    return [np.log10(order.probabilities(counts, totals))]


def route_requests(
    order: NgramOrder, measure: MeasureFunction, requests: np.ndarray
) -> Batches:
    """Resolve requests for frequent n-grams locally and route the rest to their shards."""
    found, stats = order.frequent.find(hash_ngrams(requests[1:]))
    yield _serialize_sums(order, sum_by_tag(requests[0][found], measure(order, *stats)))
    unresolved = requests.compress(~found, axis=1)
    yield serialize_packets(
        PacketKind.REQUESTS, unresolved, order.sharding.of(unresolved[1:])
    )


def back_off(
    order: NgramOrder,
    lower: NgramOrder,
    measure: MeasureFunction,
    width: int,
    batches: Batches,
) -> Batches:
    """Resolve requests per shard, then drop the first word of unseen n-grams and route them to the `lower` order."""
    for sums, unseen in resolve_requests(order, measure, width, batches):
        yield _serialize_sums(lower, sums)
        yield from route_requests(lower, measure, np.delete(unseen, 1, axis=0))


def resolve_requests(
    order: NgramOrder, measure: MeasureFunction, width: int, batches: Batches
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Stream requests against each shard's n-grams, yielding partial sums and the requests that must back off."""
    for _, shard_packets in itertools.groupby(
        iter_packets(batches), lambda packet: packet[0]
    ):
        ngram_stats = Lookup(EMPTY_LOOKUP.keys, np.zeros((2, 0), np.int64))
        backoffs = Lookup(EMPTY_LOOKUP.keys, np.zeros(0))
        for kind, packets in itertools.groupby(shard_packets, lambda packet: packet[1]):
            payloads = (data for _, _, data in packets)
            if kind == PacketKind.COUNTS:
                ngram_stats = order.lookup(next(payloads))
            elif kind == PacketKind.BACKOFFS:
                contexts, weights = deserialize_packet(next(payloads), 2)
                backoffs = Lookup(contexts, weights.view(np.float64))
            elif kind == PacketKind.REQUESTS:
                for requests in _coalesce_packets(payloads, order.n + 1):
                    yield _look_up(order, ngram_stats, backoffs, measure, requests)
            else:
                for sums in _coalesce_packets(payloads, width + 1):
                    yield sum_by_tag(sums[0], sums[1:].view(np.float64)), np.zeros(
                        (order.n + 1, 0), np.int64
                    )


def _look_up(
    order: NgramOrder,
    ngram_stats: Lookup,
    backoffs: Lookup,
    measure: MeasureFunction,
    requests: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    found, matched_stats = ngram_stats.find(hash_ngrams(requests[1:]))
    stats = np.zeros((2, len(found)), np.int64)
    stats[0][found], stats[1][found] = matched_stats
    values = measure(order, *stats)
    unseen = requests.compress(~found, axis=1)
    if order.n > 1:
        contexts = hash_contexts(unseen[1:])
        values[0][~found] = order.spread_backoffs.get(
            contexts, backoffs.get(contexts, 0.0)
        )
    return sum_by_tag(requests[0], values), unseen


def _coalesce_packets(
    payloads: Iterator[bytes], num_fields: int
) -> Iterator[np.ndarray]:
    """Concatenate small packets into tables of bounded size to amortize NumPy call overhead."""
    tables, size = [], 0
    for data in payloads:
        tables.append(deserialize_packet(data, num_fields))
        size += tables[-1].shape[1]
        if size >= _REQUESTS_PER_TABLE:
            yield np.hstack(tables)
            tables, size = [], 0
    if tables:
        yield np.hstack(tables)


def _serialize_sums(order: NgramOrder, sums: np.ndarray) -> pa.RecordBatch:
    return serialize_packets(
        PacketKind.SUMS, sums, hash_int64(sums[0]) % order.sharding.shards
    )
