"""A two-level index from URLs to the locations of their captures in archive files.

Captures are sorted by a reversed-host key, so that a domain's pages are contiguous. The sorted lines are
split into gzip blocks, and each index file ends with a sparse directory holding the first key of every block.
A lookup binary-searches the directory, range-reads the candidate blocks, and binary-searches those.
"""

import gzip
import itertools
import json
import sys
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    spark_partition_id,
    split,
    when,
)

from flightlake.functions.columns import ColumnOrName, as_column
from flightlake.llm.batches import Batches, arrow_schema, iter_rows, rows_to_batches
from flightlake.llm.tables import get_shuffle_partitions, write_and_read_parquet
from flightlake.llm.task_files import RangeReader, AtomicTaskFile

CAPTURE_SCHEMA = "url_key string, file string, offset long, length long"

CAPTURES_PER_BLOCK = 256

_INDEX_FILE_SCHEMA = "first_key string, task int, file string, directory_offset long, directory_length long"
_BLOCK_SCHEMA = "file string, offset long, length long, low string, high string"

# Skips the scheme and user info, then captures the host, port, path and query.
_URL_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)(:[^/?#]*)?([^?#]*)\??([^#]*)"


def url_key(url: ColumnOrName) -> Column:
    """Canonicalize a URL into an index key, treating null as empty.

    For example, `https://www.Example.org/a?y=2&x=1#top` becomes `org,example,)/a?x=1&y=2`.
    """
    url = lower(coalesce(as_column(url), lit("")))
    host, port, path, query = (
        regexp_extract(url, _URL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    return concat(
        _host_key(host),
        when(port.isin(":", ":80", ":443"), "").otherwise(port),
        lit(")"),
        when(path == "", "/").otherwise(path),
        when(query == "", "").otherwise(
            concat(lit("?"), array_join(sort_array(split(query, "&")), "&"))
        ),
    )


class CaptureIndex:
    """A capture index stored in `folder`, which must be an absolute path or a URI."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._blocks = f"{folder}/blocks"
        self._manifest = f"{folder}/manifest"

    def write(
        self, captures_df: DataFrame, captures_per_block: int = CAPTURES_PER_BLOCK
    ) -> None:
        """Index CAPTURE_SCHEMA rows. The sort key includes file and offset, so a hot URL is spread across tasks."""
        blocks_path = self._blocks
        schema = arrow_schema(_INDEX_FILE_SCHEMA)
        sort_columns = ("url_key", "file", "offset")

        def write_index_file(batches: Batches) -> Batches:
            file, directory = None, []
            for rows in itertools.batched(iter_rows(batches), captures_per_block):
                file = file or AtomicTaskFile(blocks_path)
                partition_id, first_key = rows[0][:2]
                directory.append(
                    (first_key, *file.append(_compress_block(row[1:] for row in rows)))
                )
            if file:
                location = file.append(_compress_block(directory))
                yield from rows_to_batches(
                    [
                        (
                            directory[0][0],
                            partition_id,
                            file.finish(".cdx.gz"),
                            *location,
                        )
                    ],
                    schema,
                )

        sorted_df = captures_df.repartitionByRange(
            get_shuffle_partitions(self._spark), *sort_columns
        ).sortWithinPartitions(*sort_columns)
        with_partition_id_df = sorted_df.select(
            spark_partition_id().alias("task"), *sort_columns, "length"
        )
        write_and_read_parquet(
            with_partition_id_df.mapInArrow(write_index_file, _INDEX_FILE_SCHEMA),
            self._manifest,
        )

    def captures_of(self, urls_df: DataFrame) -> DataFrame:
        """Return the CAPTURE_SCHEMA rows matching the key of any `url`. Each capture is returned once."""
        key = url_key("url")
        return self._captures_between(
            urls_df.select(key.alias("low")).withColumn(
                "high", concat("low", lit("\0"))
            )
        )

    def captures_under(self, domains_df: DataFrame) -> DataFrame:
        """Return the CAPTURE_SCHEMA rows for each distinct `domain`, including its subdomains."""
        prefix = _host_key(lower(coalesce("domain", lit(""))))
        upper_bound = concat(prefix, lit(chr(sys.maxunicode)))
        return self._captures_between(
            domains_df.select(prefix.alias("low"), upper_bound.alias("high"))
        )

    def _captures_between(self, ranges_df: DataFrame) -> DataFrame:
        """Return the captures with keys in [`low`, `high`). Sorting lets adjacent ranges share reads."""
        blocks_path = self._blocks
        block_schema = arrow_schema(_BLOCK_SCHEMA)
        capture_schema = arrow_schema(CAPTURE_SCHEMA)
        # The manifest has one row for each task that wrote the index.
        manifest = (
            self._spark.read.schema(_INDEX_FILE_SCHEMA)
            .parquet(self._manifest)
            .collect()
        )
        index_files = [
            (first_key, *location) for first_key, _, *location in sorted(manifest)
        ]

        def find_blocks(batches: Batches) -> Iterator[tuple]:
            with RangeReader(blocks_path) as reader:
                read_directory = lru_cache(maxsize=2)(
                    lambda *location: _decompress_block(reader.read(*location))
                )
                for low, high in iter_rows(batches):
                    for _, file, *location in _find_overlapping_entries(
                        index_files, low, high
                    ):
                        for _, offset, length in _find_overlapping_entries(
                            read_directory(file, *location), low, high
                        ):
                            yield file, offset, length, low, high

        def search_blocks(batches: Batches) -> Iterator[tuple]:
            with RangeReader(blocks_path) as reader:
                for location, rows in itertools.groupby(
                    iter_rows(batches), lambda row: row[:3]
                ):
                    entries = _decompress_block(reader.read(*location))
                    for *_, low, high in rows:
                        yield from entries[
                            bisect_left(entries, (low,)) : bisect_left(entries, (high,))
                        ]

        sorted_ranges_df = ranges_df.distinct().orderBy("low")
        candidate_blocks_df = sorted_ranges_df.mapInArrow(
            lambda batches: rows_to_batches(find_blocks(batches), block_schema),
            _BLOCK_SCHEMA,
        )
        partitioned_df = candidate_blocks_df.repartition(
            get_shuffle_partitions(self._spark), "file", "offset"
        )
        sorted_blocks_df = partitioned_df.sortWithinPartitions("file", "offset")
        return sorted_blocks_df.mapInArrow(
            lambda batches: rows_to_batches(search_blocks(batches), capture_schema),
            CAPTURE_SCHEMA,
        )


def _host_key(host: Column) -> Column:
    labels = split(regexp_replace(host, r"^www\d*\.|\.$", ""), r"\.")
    return concat(array_join(reverse(labels), ","), lit(","))


def _find_overlapping_entries(
    entries: Sequence[tuple], low: str, high: str
) -> Sequence[tuple]:
    """Return the entries that may hold keys in [`low`, `high`). Expects sorted `(first_key, ...)` tuples."""
    return entries[
        max(bisect_left(entries, (low,)) - 1, 0) : bisect_left(entries, (high,))
    ]


def _compress_block(entries: Iterable[tuple]) -> bytes:
    return gzip.compress(
        "".join(json.dumps(entry) + "\n" for entry in entries).encode(),
        compresslevel=6,
        mtime=0,
    )


def _decompress_block(block: bytes) -> list[tuple]:
    return list(
        map(
            tuple,
            json.loads(b"[" + b",".join(gzip.decompress(block).splitlines()) + b"]"),
        )
    )
