"""Replay a stored table as a stream in event-time order, to backfill or test a streaming job."""

import math
from collections.abc import Iterator
from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, percentile_approx, unix_seconds

from flightlake.storage import Folder, new_workspace_path

MIN_BATCHES = 3
ROWS_PER_BATCH = 1_000_000_000

# Minimum row count that justifies the overhead of a separate task, file or state store.
MIN_ROWS_PER_TASK = 5_000


class Replay:
    """Splits one or more tables into shared time buckets and streams them one bucket at a time.

    Spark's file source doesn't order files that are written together, so the buckets are staged in a
    single pass without a shuffle, then moved into the source directory one at a time. Each holds up to
    roughly `batch_size` rows, and rows from the same second always share a bucket.

    Pass the `folder` of an interrupted replay to resume it.
    """

    def __init__(
        self,
        *dfs: DataFrame,
        time: str = "msg_time",
        batch_size: int | None = None,
        folder: str | None = None,
    ):
        spark = dfs[0].sparkSession
        folder = folder or new_workspace_path(spark, "replay")
        dfs_with_epoch = [
            df.withColumn("second", unix_seconds(time).cast("double")) for df in dfs
        ]
        seconds_df = reduce(
            DataFrame.union, (df.select("second") for df in dfs_with_epoch)
        )
        row_count, boundaries = _get_count_and_boundaries(seconds_df, MIN_BATCHES)
        num_buckets = max(
            MIN_BATCHES, math.ceil(row_count / (batch_size or ROWS_PER_BATCH))
        )
        if num_buckets > MIN_BATCHES:
            _, boundaries = _get_count_and_boundaries(seconds_df, num_buckets)
        bucketizer = Bucketizer(
            splits=[-math.inf, *boundaries, math.inf],
            inputCol="second",
            outputCol="stretch",
        )

        self.useful_tasks = max(
            1, math.ceil(row_count / num_buckets / MIN_ROWS_PER_TASK)
        )
        rows_per_file = max(
            MIN_ROWS_PER_TASK,
            math.ceil(row_count / num_buckets / spark.sparkContext.defaultParallelism),
        )
        self._tables = [
            _StagedTable(
                bucketizer.transform(df).drop("second"),
                f"{folder}/{index}",
                rows_per_file,
            )
            for index, df in enumerate(dfs_with_epoch)
        ]
        self.streams = [table.stream for table in self._tables]

        # The job may have crashed before processing the last delivered bucket, so mark it as pending again.
        delivered = sorted(
            {
                bucket
                for table in self._tables
                for bucket in table.stretches("delivered")
            }
        )
        staged = {
            bucket for table in self._tables for bucket in table.stretches("staged")
        }
        self._pending = sorted(staged.union(delivered[-1:]))

    def deliveries(self) -> Iterator[int]:
        """Deliver the pending buckets to the streams one at a time, yielding each bucket's index."""
        while self._pending:
            bucket = self._pending.pop(0)
            for table in self._tables:
                table.deliver(bucket)
            yield bucket


class _StagedTable:
    """A table partitioned by time bucket, with each partition under either `staged` or `delivered`."""

    def __init__(self, rows: DataFrame, path: str, rows_per_file: int):
        self._spark = rows.sparkSession
        self._path = path
        self._folder = Folder(self._spark, path)
        if not self._folder.exists("staged/_SUCCESS"):
            writer = rows.withColumn(
                "stretch", col("stretch").cast("int")
            ).write.partitionBy("stretch")
            writer = writer.options(
                maxRecordsPerFile=rows_per_file, partitionOverwriteMode="static"
            )
            writer.parquet(f"{path}/staged", mode="overwrite")
        Folder(self._spark, f"{path}/delivered").create()
        reader = self._spark.readStream.schema(rows.drop("stretch").schema).option(
            "recursiveFileLookup", True
        )
        self.stream = reader.parquet(f"{path}/delivered")

    def stretches(self, subdir: str) -> list[int]:
        names = Folder(self._spark, f"{self._path}/{subdir}").children()
        return [
            int(name.removeprefix("stretch="))
            for name in names
            if name.startswith("stretch=")
        ]

    def deliver(self, bucket: int) -> None:
        if self._folder.exists(f"staged/stretch={bucket}"):
            self._folder.move(f"staged/stretch={bucket}", f"delivered/stretch={bucket}")


def _get_count_and_boundaries(
    seconds_df: DataFrame, num_buckets: int
) -> tuple[int, list[float]]:
    """Return the row count and bucket boundaries. Quantiles avoid skew from traffic peaks or bad timestamps."""
    quantiles = [index / num_buckets for index in range(1, num_buckets)]
    row_count, boundaries = seconds_df.agg(
        count("*"), percentile_approx("second", quantiles, accuracy=100 * num_buckets)
    ).first()
    return row_count, sorted(set(boundaries or [0.0]))
