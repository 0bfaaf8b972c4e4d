"""Parquet write helpers."""

import secrets
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from flightlake.sources.tables import read_parquet

# Hadoop stages a write under this attempt ID, which defaults to 0. With a shared ID, a later write would also
# commit the files left behind by a killed one, duplicating their rows.
_ATTEMPT_ID_KEY = "mapreduce.job.application.attempt.id"


def write_parquet(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "error",
    options: Mapping[str, object] | None = None,
) -> None:
    """Write Parquet. Partition overwrite is dynamic: partitions absent from `rows` are left unchanged."""
    writer = (
        rows.write.mode(mode)
        .options(**(options or {}))
        .option(_ATTEMPT_ID_KEY, 1 + secrets.randbits(30))
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by).option(
            "partitionOverwriteMode", "dynamic"
        )
    writer.parquet(path)


def stored(rows: DataFrame, path: str, mode: str = "error") -> DataFrame:
    """Write `rows` to Parquet and return a DataFrame that reads them back."""
    write_parquet(rows, path, mode=mode)
    return read_parquet(rows.sparkSession, path, rows.schema)
