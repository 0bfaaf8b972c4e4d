"""Mixes sources to target weights using pivotal sampling (dependent rounding).

A source with a sampling rate of 1.4 needs one copy of each document, plus a second with probability 0.4.
Independent Bernoulli trials would only meet the target in expectation. Instead, probability is transferred
between pairs of undecided documents until one reaches 0 or 1, preserving both their inclusion probabilities
and their expected word count (Deville and Tillé, 1998). This runs as a tree reduction: each node passes at
most one undecided document to the next level, so no task processes more than a small part of a large source.
"""

import itertools
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from flightlake.llm.batches import Batches
from flightlake.llm.tables import stored, text_or_empty, with_partition_offsets
from flightlake.operators.joins import broadcast_if_small

# Approximate number of undecided documents per tree node.
FAN_IN = 64


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle`, round-robin in code point order with nulls last."""
    sources = (
        documents.select("source").distinct().orderBy(col("source").asc_nulls_last())
    )
    # The lower 33 bits of monotonically_increasing_id are the row number within the partition.
    position_cols = {
        "partition": spark_partition_id(),
        "place": monotonically_increasing_id() % (1 << 33),
    }
    indexed = with_partition_offsets(
        stored(sources.withColumns(position_cols), "sources"), lit(1)
    )
    cycle_index = (col("partition_offset") + col("place")) % len(cycle)
    return indexed.select("source", lit(list(cycle))[cycle_index].alias("weight"))


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each row's `doc_id`, `source`, `size` in words, its source's `source_size` and `target`, and `copies`.

    A `fraction` of the total word count is allocated to sources by their `weights` (source, weight). Targets are
    capped at `max_copies` times the source size, and the excess is redistributed by weight. Each source's sampled
    word count is within half a document of its target. The plan is deterministic for the same rows and `seed`,
    regardless of partitioning.

    Null is treated as a regular source, and a source with no weight or no words gets no copies. A null or blank
    text has size 0 and is sampled independently; long texts are counted in full. Ids may be null or duplicated,
    and identical rows are sampled together as one larger document. Empty input returns an empty DataFrame.
    """
    units = _allocate_copies(documents, weights, fraction, max_copies, seed)
    per_row = units.withColumn("row", explode(sequence(lit(1), "rows")))
    return per_row.select(
        "unit.doc_id", "source", "size", "source_size", "target", "copies"
    )


def mix_documents(
    documents: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row unchanged according to `plan_mix`, in a random order that spreads out the copies."""
    plan = (
        _allocate_copies(documents, weights, fraction, max_copies, seed)
        .where("copies > 0")
        .select("unit", "copies")
    )
    rows = documents.select(
        _sampling_unit_key().alias("unit"), struct("*").alias("row")
    ).join(broadcast_if_small(plan), "unit")
    copies = rows.withColumn("copy", explode(sequence(lit(1), "copies")))
    with_sort_key = copies.select(
        "row", xxhash64("unit", "copy", lit(seed)).alias("place")
    )
    return (
        with_sort_key.hint("rebalance", "place")
        .sortWithinPartitions("place")
        .select("row.*")
    )


def compute_source_targets(
    sources: DataFrame, fraction: float, max_copies: int
) -> DataFrame:
    """Add each source's `target` word count, computed from its `source_size` and `weight`.

    The words per unit of weight can only increase as sources reach their cap, so this converges in a few passes.
    """
    cap = max_copies * col("source_size")
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = cap <= words_per_weight * weight
        remaining_words = fraction * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        (next_estimate,) = sources.agg(
            try_divide(remaining_words, F.sum(when(~is_capped, weight)))
        ).first()
        if next_estimate is None or next_estimate <= words_per_weight:
            return sources.withColumn(
                "target", least(cap.cast("double"), words_per_weight * weight)
            )
        words_per_weight = next_estimate


def _sampling_unit_key() -> Column:
    """Return the key that groups identical rows into one sampling unit."""
    return struct("doc_id", "source", xxhash64("text").alias("text_hash"))


def _allocate_copies(
    documents: DataFrame,
    weights: DataFrame,
    fraction: float,
    max_copies: int,
    seed: int,
) -> DataFrame:
    word_count = regexp_count(text_or_empty(), lit(r"\S+")).cast("long")
    doc_sizes = documents.select(
        _sampling_unit_key().alias("unit"), "source", word_count.alias("size")
    )
    units = stored(
        doc_sizes.groupBy("unit", "source", "size").agg(count("*").alias("rows")),
        "sizes",
    )

    unit_words = col("size") * col("rows")
    sizes_and_weights = units.select("source", unit_words.alias("mass")).unionByName(
        weights.select("source", "weight"), True
    )
    sources = sizes_and_weights.groupBy("source").agg(
        F.sum("mass").alias("source_size"),
        count("mass").alias("units"),
        greatest(F.max("weight").cast("double"), lit(0.0)).alias("weight"),
    )
    sources = compute_source_targets(
        stored(sources.where("units > 0"), "source-sizes"), fraction, max_copies
    )

    source_targets = broadcast_if_small(sources.withColumnRenamed("source", "name"))
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    bernoulli_draw = (_deterministic_uniform(seed, 0) < rate % 1).cast("double")
    with_targets = units.join(
        source_targets, col("source").eqNullSafe(col("name"))
    ).drop("name", "weight")
    sampling_cols = {
        "mass": unit_words,
        "chance": when(unit_words > 0, rate % 1).otherwise(bernoulli_draw),
    }
    (max_source_units,) = sources.agg(F.max("units")).first()
    rounded = _round_in_tree(
        with_targets.withColumns(sampling_cols), max_source_units or 0, seed
    )
    return rounded.withColumn(
        "copies", floor(rate) + (col("chance") >= 0.5).cast("long")
    )


def _round_in_tree(undecided: DataFrame, max_source_units: int, seed: int) -> DataFrame:
    """Round every `chance` to 0 or 1, except for at most one per source that remains at the root."""
    decided = undecided.limit(0)
    for level in itertools.count(1):
        unit_hash = xxhash64("unit", lit(seed), lit(-level))
        num_nodes = ceil(col("units") / FAN_IN**level)
        assigned = undecided.withColumns(
            {
                "node": pmod(unit_hash, num_nodes),
                "draw": _deterministic_uniform(seed, level),
            }
        )
        partitioned = assigned.repartition("source", "node").sortWithinPartitions(
            "source", "node", unit_hash, "unit"
        )
        rounded = stored(_round_nodes(partitioned).drop("node", "draw"), "rounded")
        if FAN_IN**level >= max_source_units:
            return decided.unionByName(rounded)
        is_decided = col("chance").isin(0.0, 1.0)
        decided = decided.unionByName(rounded.where(is_decided))
        undecided = rounded.where(~is_decided)


def _round_nodes(partitioned: DataFrame) -> DataFrame:
    schema = to_arrow_schema(partitioned.schema)

    def round_partition(batches: Batches) -> Batches:
        rows = (row for batch in batches for row in batch.to_pylist())
        nodes = itertools.groupby(rows, lambda row: (row["source"], row["node"]))
        for chunk in itertools.batched(
            (row for _, node in nodes for row in _pivotal_sample(node)), 10_000
        ):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    return partitioned.mapInArrow(round_partition, partitioned.schema)


def _pivotal_sample(rows: Iterable[dict]) -> Iterator[dict]:
    """Run sequential pivotal sampling, pairing each undecided row with the one left undecided by earlier steps."""
    pending = []
    for row in rows:
        pending.append(row)
        if len(pending) == 2 and 0 < row["chance"] < 1:
            _apply_pivotal_step(*pending)
        yield from (row for row in pending if not 0 < row["chance"] < 1)
        pending = [row for row in pending if 0 < row["chance"] < 1]
    yield from pending


def _apply_pivotal_step(first: dict, second: dict) -> None:
    """Transfer expected words between two rows until one `chance` is 0 or 1. The expected net transfer is zero."""

    def get_transfer_limits(donor: dict, recipient: dict) -> tuple[float, float]:
        return (
            donor["chance"] * donor["mass"],
            (1 - recipient["chance"]) * recipient["mass"],
        )

    forward = min(get_transfer_limits(first, second))
    backward = min(get_transfer_limits(second, first))
    donor, recipient = (
        (first, second)
        if second["draw"] * (forward + backward) < backward
        else (second, first)
    )
    available, capacity = get_transfer_limits(donor, recipient)
    donor["chance"] = max(available - capacity, 0.0) / donor["mass"]
    recipient["chance"] = 1 - max(capacity - available, 0.0) / recipient["mass"]


def _deterministic_uniform(seed: int, level: int) -> Column:
    """Hash the sampling unit to a uniform value in [0, 1), so task retries produce the same draw."""
    return shiftrightunsigned(xxhash64("unit", lit(seed), lit(level)), 11) / float(
        1 << 53
    )
