"""A Katz backoff language model trained on a full corpus, with no count cutoff.

    P(w | h) = c*(h, w) / c(h)             if the n-gram was seen
    P(w | h) = a(h) * P(w | h shortened)   otherwise

c* is the Good-Turing discounted count, and the backoff weight a(h) is computed so that P(. | h) sums to
exactly 1 (Katz, 1987). The probability mass discounted from unigrams is split among V + 1 unknown words,
where V is the vocabulary size.

Counts and weights are stored in sharded tables. Each token's n-gram is looked up in its shard. On a miss,
the backoff weight is applied and the shortened n-gram is routed to its shard at the next lower order. Only a fixed
number of each order's most frequent n-grams are broadcast, which also prevents them from skewing a shard.
"""

import itertools
import math
from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import partial
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log10, nullif, octet_length, pmod

from flightlake.llm.batches import Batches, hash_int64, slice_batches
from flightlake.llm.katz_lookup import (
    MeasureFunction,
    NgramOrder,
    resolve_requests,
    back_off,
    log_probability,
    probability,
    route_requests,
)
from flightlake.llm.ngram_shards import (
    BOUNDARY_TOKEN,
    EMPTY_LOOKUP,
    PACKET_SCHEMA,
    PacketKind,
    Lookup,
    Sharding,
    BroadcastLookup,
    hash_contexts,
    sum_ngram_counts,
    iter_packets,
    hash_ngrams,
    extract_ngrams,
    serialize_packets,
    sum_by_tag,
    deserialize_packet,
)
from flightlake.llm.tables import (
    select_id_and_text,
    get_shuffle_partitions,
    write_and_read_parquet,
)
from flightlake.storage import new_workspace_path

# Good-Turing discounting applies to counts up to this value.
MAX_DISCOUNTED_COUNT = 5

# Minimum discount on every count, so that each context reserves some probability mass for unseen words.
MIN_DISCOUNT = 0.01

TEXT_BYTES_PER_SHARD = 12 << 20

# A task holds about ten copies of a table at peak memory usage, so tables are limited to a few megabytes.
_TEXT_BYTES_PER_TABLE = 3 << 20

_NULL_ID = -(1 << 63)

TableGenerator = Callable[[Batches], Iterator[np.ndarray]]


def good_turing_discounts(spectrum: dict[int, int]) -> np.ndarray:
    """Return the discounts to subtract from counts 0, 1, 2 and so on, given the number of n-grams with each count.

    The last entry applies to all larger counts. If the frequency spectrum is too noisy for Katz's formula to give
    discount ratios in (0, 1], the formula is applied to a smaller range of counts.
    """
    discounts = np.full(MAX_DISCOUNTED_COUNT + 2, MIN_DISCOUNT)
    mass = np.array(
        [count * spectrum.get(count, 0) for count in range(MAX_DISCOUNTED_COUNT + 2)],
        float,
    )
    for max_count in range(MAX_DISCOUNTED_COUNT, 1, -1):
        counts = np.arange(1, max_count + 1)
        if mass[counts].all() and mass[max_count + 1] < mass[1]:
            correction = mass[max_count + 1] / mass[1]
            discount_ratios = (mass[counts + 1] / mass[counts] - correction) / (
                1 - correction
            )
            if ((0 < discount_ratios) & (discount_ratios <= 1)).all():
                discounts[counts] = np.maximum(
                    counts * (1 - discount_ratios), MIN_DISCOUNT
                )
                break
    return discounts


class KatzModel:
    """Katz backoff model, created with `fit` or `load`. Tokens are ASCII-lowercased words plus one end token per text."""

    def __init__(self, spark: SparkSession, folder: str, shards: int, frequent: int):
        self.folder = folder
        self.train_tokens = 0
        self.vocabulary_size = 0
        self._spark = spark
        self._shards = shards
        self._frequent = frequent
        self._orders: list[NgramOrder] = []
        self._codes = EMPTY_LOOKUP

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        order: int = 2,
        folder: str | None = None,
        frequent: int = 1 << 19,
    ) -> Self:
        """Count all n-grams of up to `order` words in the `text` column and write the model tables to a new `folder`.

        Up to `frequent` n-grams of each order are collected and broadcast; this limit does not affect
        results. Null and empty texts count as one end token, duplicate rows are counted each time, and empty
        input gives a model that scores every text as 0.
        """
        if order < 1:
            raise ValueError("order must be positive")
        spark = documents.sparkSession
        texts = select_id_and_text(documents).select("text")
        (total_bytes,) = texts.agg(F.sum(octet_length("text"))).first()
        shards = max(
            get_shuffle_partitions(spark),
            math.ceil((total_bytes or 0) / TEXT_BYTES_PER_SHARD),
        )
        model = cls(
            spark, folder or new_workspace_path(spark, "katz"), shards, frequent
        )
        for n in range(1, order + 1):
            model._write_counts(texts, n)
            model._open_counts(n)
            if n > 1:
                model._write_backoffs(n)
                model._open_backoffs(n)
        settings = {
            "order": lit(order),
            "shards": lit(shards),
            "frequent": lit(frequent),
        }
        write_and_read_parquet(
            spark.range(1, numPartitions=1).withColumns(settings),
            f"{model.folder}/settings",
        )
        return model

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the model that `fit` saved to `folder`."""
        settings = spark.read.parquet(f"{folder}/settings").first()
        model = cls(spark, folder, settings.shards, settings.frequent)
        for n in range(1, settings.order + 1):
            model._open_counts(n)
            if n > 1:
                model._open_backoffs(n)
        return model

    def score(self, documents: DataFrame) -> DataFrame:
        """Return the log10 probability of the full text for each `doc_id`, as `score`.

        A null or empty text is one end token. Rows with the same id, including null, are treated as parts of one
        document and their scores are summed. Empty input gives empty output.
        """
        return self._per_document(
            documents, len(self._orders), log_probability, ["score"]
        )

    def score_unigrams(self, documents: DataFrame, smoothing: float = 0.1) -> DataFrame:
        """Return `n_tokens`, `n_known` (in-vocabulary tokens) and a unigram `base_score` for each `doc_id`.

        The unigram model uses additive `smoothing` and is a baseline for `score`. Edge cases are handled the same way.
        """
        smoothed_total = self.train_tokens + smoothing * (self.vocabulary_size + 1)

        def compute_metrics(
            _: NgramOrder, counts: np.ndarray, __: np.ndarray
        ) -> list[np.ndarray]:
            return [
                np.ones(len(counts)),
                counts > 0,
                np.log10((counts + smoothing) / smoothed_total),
            ]

        sums = self._per_document(
            documents, 1, compute_metrics, ["n_tokens", "n_known", "base_score"]
        )
        return sums.withColumns(
            {name: col(name).cast("long") for name in ("n_tokens", "n_known")}
        )

    def _per_document(
        self,
        documents: DataFrame,
        n: int,
        measure_fn: MeasureFunction,
        output_cols: list[str],
    ) -> DataFrame:
        token_codes = self._codes

        def generate_requests(batches: Batches) -> Iterator[np.ndarray]:
            for batch in slice_batches(batches, _TEXT_BYTES_PER_TABLE):
                ngrams, token_counts = extract_ngrams(batch["text"], n, token_codes)
                yield np.vstack(
                    [
                        np.repeat(
                            batch["doc_id"].fill_null(_NULL_ID).to_numpy(), token_counts
                        ),
                        ngrams,
                    ]
                )

        partial_sums = self._evaluate(
            select_id_and_text(documents), generate_requests, n, measure_fn, output_cols
        )
        doc_id = nullif("tag", lit(_NULL_ID)).alias("doc_id")
        return (
            partial_sums.groupBy("tag")
            .agg(*(F.sum(name).alias(name) for name in output_cols))
            .select(doc_id, *output_cols)
        )

    def _evaluate(
        self,
        source: DataFrame,
        generate_requests: TableGenerator,
        n: int,
        measure_fn: MeasureFunction,
        output_cols: list[str],
    ) -> DataFrame:
        """Return partial sums by `tag` of `measure_fn` over the requested n-grams, backing off from order `n`."""
        orders = self._orders[:n]
        highest_order = self._orders[n - 1]

        def emit_requests(batches: Batches) -> Batches:
            for table in generate_requests(batches):
                yield from route_requests(highest_order, measure_fn, table)

        def resolve_unigrams(batches: Batches) -> Batches:
            for sums, _ in resolve_requests(
                orders[0], measure_fn, len(output_cols), batches
            ):
                yield pa.record_batch(
                    [sums[0], *sums[1:].view(np.float64)], ["tag", *output_cols]
                )

        packets = source.mapInArrow(emit_requests, PACKET_SCHEMA)
        for lower_order, order in reversed(list(itertools.pairwise(orders))):
            partitioned = self._by_shard(
                packets.union(self._table("counts", order.n)).union(
                    self._table("backoffs", order.n)
                )
            )
            packets = partitioned.mapInArrow(
                partial(back_off, order, lower_order, measure_fn, len(output_cols)),
                PACKET_SCHEMA,
            )
        output_schema = ", ".join(
            ["tag long", *(f"{name} double" for name in output_cols)]
        )
        return self._by_shard(packets.union(self._table("counts", 1))).mapInArrow(
            resolve_unigrams, output_schema
        )

    def _write_counts(self, texts: DataFrame, n: int) -> None:
        token_codes, (sharding, _) = self._codes, self._spread_contexts(n)

        def count_ngrams(batches: Batches) -> Batches:
            for batch in slice_batches(batches, _TEXT_BYTES_PER_TABLE):
                ngrams, _ = extract_ngrams(batch["text"], n, token_codes)
                table = sum_ngram_counts(ngrams, np.ones(ngrams.shape[1], np.int64))
                yield serialize_packets(
                    PacketKind.COUNTS, table, sharding.of(table[:n])
                )

        def merge_counts(batches: Batches) -> Batches:
            for shard, packets in itertools.groupby(
                iter_packets(batches), lambda packet: packet[0]
            ):
                table = np.hstack(
                    [deserialize_packet(data, n + 1) for _, _, data in packets]
                )
                table = sum_ngram_counts(table[:n], table[n])
                context_ids, _ = pd.factorize(hash_contexts(table[:n]))
                totals = np.bincount(context_ids, table[n]).astype(np.int64)[
                    context_ids
                ]
                yield serialize_packets(
                    PacketKind.COUNTS,
                    np.vstack([table, totals]),
                    np.full(len(totals), shard),
                )

        write_and_read_parquet(
            self._by_shard(texts.mapInArrow(count_ngrams, PACKET_SCHEMA)).mapInArrow(
                merge_counts, PACKET_SCHEMA
            ),
            f"{self.folder}/counts-{n}",
        )

    def _open_counts(self, n: int) -> None:
        """Derive discounts and frequent n-grams from a count table. N tokens have fewer than sqrt(2N) distinct counts."""

        def compute_spectrum(batches: Batches) -> Batches:
            for _, _, data in iter_packets(batches):
                yield pa.record_batch(
                    list(
                        np.unique(
                            deserialize_packet(data, n + 2)[n], return_counts=True
                        )
                    ),
                    ["times", "grams"],
                )

        table = self._table("counts", n)
        spectrum = dict(
            table.mapInArrow(compute_spectrum, "times long, grams long")
            .groupBy("times")
            .sum("grams")
            .collect()
        )
        discounts = good_turing_discounts(spectrum)
        counts, num_ngrams = (
            np.array(sorted(spectrum.items(), reverse=True), np.int64).reshape(-1, 2).T
        )
        if n == 1:
            self.train_tokens, self.vocabulary_size = int(counts @ num_ngrams), int(
                num_ngrams.sum()
            )
        reserved_mass = (
            discounts.take(counts, mode="clip") @ num_ngrams / self.train_tokens
            if spectrum
            else 1.0
        )
        sharding, totals = self._spread_contexts(n)
        order = NgramOrder(
            n,
            sharding,
            discounts,
            reserved_mass / (self.vocabulary_size + 1),
            EMPTY_LOOKUP,
            totals,
        )
        count_threshold = counts[np.cumsum(num_ngrams) > self._frequent].max(initial=0)

        def select_frequent_ngrams(batches: Batches) -> Batches:
            for _, _, data in iter_packets(batches):
                ngrams, stats = order.shard(data)
                is_frequent = stats[0] > count_threshold
                yield pa.record_batch(
                    [hash_ngrams(ngrams[:, is_frequent]), *stats[:, is_frequent]],
                    ["key", "count", "total"],
                )

        frequent_ngrams = table.mapInArrow(
            select_frequent_ngrams, "key long, count long, total long"
        ).toArrow()
        ranked = frequent_ngrams.sort_by(
            [("count", "descending"), ("key", "ascending")]
        )
        keys, *stats = (column.to_numpy() for column in ranked.columns)
        if n == 1:
            self._codes = BroadcastLookup(
                self._spark.sparkContext, keys, np.arange(len(keys))
            )
            keys = self._codes.values
        self._orders.append(
            replace(
                order,
                frequent=BroadcastLookup(
                    self._spark.sparkContext, keys, np.stack(stats)
                ),
            )
        )

    def _write_backoffs(self, n: int) -> None:
        """Write each context's backoff weight: the probability mass of its unseen words at order n over that at n - 1."""
        order = self._orders[n - 1]
        shards = self._shards
        table = self._table("counts", n)

        def generate_lower_order_requests(batches: Batches) -> Iterator[np.ndarray]:
            for _, _, data in iter_packets(batches):
                ngrams, _ = order.shard(data)
                yield np.vstack([hash_contexts(ngrams), ngrams[1:]])

        def compute_seen_mass(batches: Batches) -> Batches:
            for _, _, data in iter_packets(batches):
                ngrams, stats = order.shard(data)
                contexts, seen_mass = sum_by_tag(
                    hash_contexts(ngrams), probability(order, *stats)
                )
                yield pa.record_batch(
                    [contexts, seen_mass.view(np.float64)], ["tag", "own"]
                )

        def serialize_weights(weights: pa.Table) -> pa.Table:
            contexts = weights["tag"].to_numpy()
            values = weights["weight"].to_numpy()
            return pa.table(
                serialize_packets(
                    PacketKind.BACKOFFS,
                    np.stack([contexts, values.view(np.int64)]),
                    contexts % shards,
                )
            )

        lower_order_mass = self._evaluate(
            table, generate_lower_order_requests, n - 1, probability, ["lower"]
        )
        seen_mass = table.mapInArrow(
            compute_seen_mass, "tag long, own double"
        ).unionByName(lower_order_mass, allowMissingColumns=True)
        weights = seen_mass.groupBy("tag").agg(
            log10((1 - F.sum("own")) / (1 - F.sum("lower"))).alias("weight")
        )
        write_and_read_parquet(
            weights.groupBy(pmod("tag", shards)).applyInArrow(
                serialize_weights, PACKET_SCHEMA
            ),
            f"{self.folder}/backoffs-{n}",
        )

    def _open_backoffs(self, n: int) -> None:
        """Collect the weights of hot contexts for all tasks, since each is stored in one shard but needed in several."""
        hot_contexts = self._orders[n - 1].spread_totals

        def select_hot_weights(batches: Batches) -> Batches:
            for _, _, data in iter_packets(batches):
                contexts, weights = deserialize_packet(data, 2)
                is_hot, _ = hot_contexts.find(contexts)
                yield pa.record_batch(
                    [contexts[is_hot], weights[is_hot].view(np.float64)],
                    ["context", "weight"],
                )

        hot_weights = (
            self._table("backoffs", n)
            .mapInArrow(select_hot_weights, "context long, weight double")
            .toArrow()
        )
        weights = Lookup(*(column.to_numpy() for column in hot_weights.columns))
        self._orders[n - 1] = replace(self._orders[n - 1], spread_backoffs=weights)

    def _spread_contexts(self, n: int) -> tuple[Sharding, Lookup]:
        """Return the sharding for order `n` and the totals of hot contexts, which would exceed a quarter of a shard."""
        if n == 1:
            empty_context = np.zeros(1, np.int64)
            return Sharding(
                self._shards, Lookup(empty_context, empty_context + self._shards)
            ), Lookup(empty_context, empty_context + self.train_tokens)
        lower_ngrams = self._orders[n - 2].frequent
        unigrams = self._orders[0].frequent
        is_hot = (
            4 * self._shards * (lower_ngrams.values[0] / max(self.train_tokens, 1)) > 1
        )
        totals = dict(
            zip(
                hash_int64(lower_ngrams.keys[is_hot]).tolist(),
                lower_ngrams.values[0, is_hot].tolist(),
            )
        )

        # A context's total equals its own n-gram count, except for the start context, which occurs once per text.
        has_code, boundary_code = self._codes.find(np.array([BOUNDARY_TOKEN]))
        if has_code.all():
            totals[hash_contexts(np.tile(boundary_code, (n, 1))).item()] = (
                unigrams.values[0, boundary_code].item()
            )
        else:
            totals.pop(hash_contexts(np.full((n, 1), BOUNDARY_TOKEN)).item(), None)
        contexts, counts = np.array(list(totals.items()), np.int64).reshape(-1, 2).T
        shards_per_context = np.ceil(
            4 * self._shards * (counts / max(self.train_tokens, 1))
        ).clip(1, self._shards)
        return Sharding(
            self._shards, Lookup(contexts, shards_per_context.astype(np.int64))
        ), Lookup(contexts, counts)

    def _table(self, name: str, n: int) -> DataFrame:
        return self._spark.read.schema(PACKET_SCHEMA).parquet(
            f"{self.folder}/{name}-{n}"
        )

    def _by_shard(self, packets: DataFrame) -> DataFrame:
        return packets.repartitionById(
            get_shuffle_partitions(self._spark), "shard"
        ).sortWithinPartitions("shard", "kind")
