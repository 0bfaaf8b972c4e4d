"""Synthetic message builders and a file-backed topic that tests publish to in batches."""

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from flightlake.schema import TOPIC_RECORD_SCHEMA
from flightlake.sources.topics import FolderTopic
from tests.awkward import MIDNIGHT, epoch_to_datetime


def at(seconds: float):
    """Return the timestamp `seconds` after MIDNIGHT, the base time for the tests."""
    return epoch_to_datetime(MIDNIGHT + seconds)


def state(address: str = "abc123", second: int = 0, **fields) -> dict:
    return {
        "icao24": address,
        "time_position": MIDNIGHT + second,
        "latitude": 50.0,
        "longitude": 8.0,
        **fields,
    }


def make_change_event(op: str, lsn: int, row: dict) -> dict:
    return {"before" if op == "d" else "after": row, "op": op, "source": {"lsn": lsn}}


class Feed(FolderTopic):
    def __init__(self, spark, folder: Path):
        super().__init__(spark, str(folder))
        folder.mkdir()
        self.next_offset = 0

    def add(self, *messages: tuple[float, dict | bytes | None]) -> "Feed":
        """Append (seconds after midnight, value) messages to partition 0 as a single Parquet file."""
        records = [
            {
                "topic": self.name,
                "msg_partition": 0,
                "msg_offset": offset,
                "msg_value": (
                    json.dumps(value).encode() if isinstance(value, dict) else value
                ),
                "msg_time": at(seconds),
            }
            for offset, (seconds, value) in enumerate(messages, self.next_offset)
        ]
        table = pa.Table.from_pylist(records, to_arrow_schema(TOPIC_RECORD_SCHEMA))
        pq.write_table(table, f"{self.path}/{self.next_offset:08d}.parquet")
        self.next_offset += len(records)
        return self
