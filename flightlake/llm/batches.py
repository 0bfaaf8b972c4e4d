"""Helpers for processing Arrow record batches in Spark tasks."""

import ctypes
import functools
import itertools
import sys
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 4 << 20


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words of multiple texts, concatenated in input order."""

    hashes: np.ndarray
    """The 64-bit hash of each distinct word."""
    indices: np.ndarray
    """The index into `hashes` of each word occurrence."""
    counts: np.ndarray
    """The number of words in each text."""


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema to Arrow. Parsing requires the SparkSession, so call this on the driver."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def rows_to_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(list(rows), pa.struct(schema)))


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema, batch_rows: int = 4096
) -> Batches:
    return (
        rows_to_batch(chunk, schema) for chunk in itertools.batched(rows, batch_rows)
    )


def iter_rows(batches: Batches, chunk_size: int = 256) -> Iterator[tuple]:
    """Yield rows as tuples, materializing at most `chunk_size` rows at a time."""
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, chunk_size).columns
                )
            )


def slice_batches(batches: Batches, max_bytes: int = SLICE_BYTES) -> Batches:
    """Split batches on row boundaries into slices with about `max_bytes` of `text`, to bound task memory."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        starts = find_run_starts((np.cumsum(sizes) - sizes) // max_bytes)
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, stop - start)
        # Arrow would otherwise retain its peak allocation for the lifetime of the worker.
        pa.default_memory_pool().release_unused()


def releasing_memory(
    task: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Decorate a function over a task's batches to release freed memory to the OS when it finishes.

    Spark reuses Python workers, whose allocators would otherwise retain that memory through all later stages.
    """

    @functools.wraps(task)
    def wrapper(batches: Iterator) -> Iterator:
        yield from task(batches)
        pa.default_memory_pool().release_unused()
        # NumPy and the tokenizers allocate through libc. Only glibc can release memory on request.
        if sys.platform == "linux" and hasattr(
            libc := ctypes.CDLL(None), "malloc_trim"
        ):
            libc.malloc_trim(0)

    return wrapper


def tokenize_lowercase(texts: pa.Array) -> TokenizedTexts:
    """Split `texts` into words, lowercasing ASCII letters only. The input must not contain nulls."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = tokens.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    ).view(np.int64)
    indices = encoded.indices.to_numpy()
    offsets = tokens.offsets.to_numpy()
    # Leading or trailing whitespace produces an empty token.
    empty_positions = np.flatnonzero(indices == encoded.dictionary.index("").as_py())
    return TokenizedTexts(
        hashes,
        np.delete(indices, empty_positions),
        np.diff(offsets - np.searchsorted(empty_positions, offsets)),
    )


def hash_int64(values: np.ndarray) -> np.ndarray:
    """Compute a well-mixed, bijective hash of 64-bit integers."""
    # The increment, shifts and multipliers of the SplitMix64 generator.
    bits = values.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits ^= bits >> np.uint64(shift)
        bits *= np.uint64(multiplier)
    bits ^= bits >> np.uint64(31)
    return bits.view(np.int64)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return np.flatnonzero(is_start)


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
