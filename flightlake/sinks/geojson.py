"""One GeoJSON file per refresh of the live map, written by tasks in parallel.

Each file has one Feature per line, so it can be extended and read without being loaded into memory.
"""

import io
import itertools
import json
import sys
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    lit,
    rtrim,
    substring_index,
    timestamp_seconds,
    unix_seconds,
)
from pyspark.sql.types import StructType

from flightlake.sources.tables import create_empty_df
from flightlake.storage import Folder, MetadataStore

# Pickle these functions by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LATEST_FILENAME = "latest.geojson"

_OPENING = b'{"type":"FeatureCollection","features":['
_CLOSING = b"]}"
_FEATURE_SCHEMA = "geometry struct<coordinates: array<double>>, properties struct<color: string, popup: string>"


class GeoJsonSink:
    """Writes `refreshes/<epoch seconds>.geojson` files in `folder` and copies the latest to LATEST_FILENAME."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = Folder(spark, folder)
        self._newest = MetadataStore(spark, folder, "newest")

    def add(self, features: DataFrame) -> None:
        """Merge (refresh_start, feature) rows into their files, skipping Features whose id is already in the file."""
        folder_uri = self._folder.uri

        def merge_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filesystem, root = fs.FileSystem.from_uri(folder_uri)
            rows = (
                row
                for batch in batches
                for row in zip(*(column.to_pylist() for column in batch.columns))
            )
            for epoch_seconds, group in itertools.groupby(rows, lambda row: row[0]):
                path = f"{root}/refreshes/{epoch_seconds}.geojson"
                _write(
                    filesystem,
                    path,
                    itertools.chain(
                        _read_features(filesystem, path),
                        (feature for _, feature in group),
                    ),
                )
                yield pa.record_batch({"second": [epoch_seconds]})

        lines = features.select(
            unix_seconds("refresh_start").alias("second"), col("feature").cast("binary")
        )
        num_partitions = self._spark.sparkContext.defaultParallelism
        sorted_lines = lines.repartition(num_partitions, "second").sortWithinPartitions(
            "second"
        )
        (latest_refresh,) = (
            sorted_lines.mapInArrow(merge_partition, "second long")
            .agg(F.max("second"))
            .first()
        )
        if latest_refresh is not None and latest_refresh >= self._newest.read().get(
            "second", latest_refresh
        ):
            self._newest.write({"second": latest_refresh})
            filesystem, root = fs.FileSystem.from_uri(folder_uri)
            temp_path = f"{root}/.{uuid.uuid4().hex}"
            filesystem.copy_file(
                f"{root}/refreshes/{latest_refresh}.geojson", temp_path
            )
            filesystem.move(temp_path, f"{root}/{LATEST_FILENAME}")

    def read(self) -> DataFrame:
        """Read all files into one row per Feature, with its file's Feature count as `flights_found`."""
        if self._folder.exists("refreshes"):
            lines = self._spark.read.text(f"{self._folder.path}/refreshes").select(
                "_metadata.file_name", "value"
            )
        else:
            lines = create_empty_df(
                self._spark, StructType.fromDDL("file_name string, value string")
            )
        features = lines.filter(
            ~col("value").isin(_OPENING.decode(), _CLOSING.decode())
        ).select(
            timestamp_seconds(substring_index("file_name", ".", 1).cast("long")).alias(
                "refresh_start"
            ),
            rtrim("value", lit(",")).alias("feature_json"),
        )
        counts = features.groupBy("refresh_start").agg(
            count("*").alias("flights_found")
        )
        parsed = features.join(counts, "refresh_start").withColumn(
            "feature", from_json("feature_json", _FEATURE_SCHEMA)
        )
        return parsed.selectExpr(
            "refresh_start",
            "feature.geometry.coordinates[0] AS lon",
            "feature.geometry.coordinates[1] AS lat",
            "feature.properties.*",
            "flights_found",
            "feature_json",
        )


def _read_features(filesystem: fs.FileSystem, path: str) -> Iterator[bytes]:
    if filesystem.get_file_info(path).is_file:
        with io.BufferedReader(filesystem.open_input_stream(path)) as lines:
            yield from (
                line.rstrip(b",\n")
                for line in lines
                if line.rstrip() not in (_OPENING, _CLOSING)
            )


def _write(filesystem: fs.FileSystem, path: str, features: Iterable[bytes]) -> None:
    """Write Features, deduplicated by id, to a temporary file and rename it, so the map never reads a partial file."""
    folder, seen_ids = path.rpartition("/")[0], set()
    filesystem.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, buffer_size=1 << 16) as file:
        file.write(_OPENING)
        for feature in features:
            if (feature_id := json.loads(feature)["id"]) not in seen_ids:
                file.write((b",\n" if seen_ids else b"\n") + feature)
                seen_ids.add(feature_id)
        file.write(b"\n" + _CLOSING + b"\n")
    filesystem.move(temp_path, path)
