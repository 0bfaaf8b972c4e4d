"""Tests for Kafka topics, folder-backed topics and record replay."""

import pytest

from flightlake.schema import TOPIC_RECORD_SCHEMA
from flightlake.sources.replay import Replay
from flightlake.sources.tables import read_table
from flightlake.sources.topics import FolderTopic, KafkaTopic, open_topic
from flightlake.streaming.ingest import RawLanding
from flightlake.streaming.job import StreamJob, foreach_batch
from tests.compare import assert_same_rows, rows
from tests.messages import at, state


class BatchTimeRecorder(StreamJob):
    """Streaming job that records the message timestamps in each micro-batch."""

    def writer(self, records_df):
        self.batches = []
        return foreach_batch(
            records_df,
            lambda df, _: self.batches.append(sorted(rows(df.select("msg_time")))),
        )

    def read(self):
        return self.batches


def test_kafka_url_is_parsed_into_source_options(spark):
    topic = open_topic(spark, "kafka://one.invalid:9092,two.invalid:9092/raw_flights")
    options = topic.source_options("latest", batch_size=100)
    assert options["kafka.bootstrap.servers"] == "one.invalid:9092,two.invalid:9092"
    assert (options["subscribe"], options["startingOffsets"]) == (
        "raw_flights",
        "latest",
    )
    assert options["maxOffsetsPerTrigger"] == "100"


def test_kafka_columns_map_to_topic_record_schema(spark):
    kafka_schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    records_df = KafkaTopic.as_records(
        spark.createDataFrame([(b"k", b"v", "raw", 3, 9, at(1), 0)], kafka_schema)
    )
    assert records_df.schema == TOPIC_RECORD_SCHEMA
    assert_same_rows(records_df, [("raw", 3, 9, b"k", b"v", at(1))])


def test_folder_topic_publish_is_idempotent(spark, feed, folder):
    messages_df = feed.add((0, b"x"), (1, None)).read()
    topic = FolderTopic(spark, folder)
    assert [topic.publish(messages_df, "same") for _ in range(2)] == [True, False]
    assert_same_rows(
        topic.read().select("topic", "msg_value"), [("job", b"x"), ("job", None)]
    )


def test_latest_offset_skips_existing_messages_only_on_first_run(spark, feed, folder):
    def run_landing_job():
        return (
            RawLanding(spark, folder)
            .drain(feed.stream("latest", bookmark=f"{folder}/start"))
            .read()
        )

    feed.add((0, b"old"))
    assert run_landing_job().isEmpty()
    feed.add((1, b"sent while the job was down"))
    assert_same_rows(run_landing_job().select("msg_offset"), [(1,)])
    with pytest.raises(ValueError, match="bookmark"):
        feed.stream("latest")


def test_batch_size_limits_micro_batch_input(spark, feed, folder):
    for second in range(3):
        feed.add((second, state()))
    assert list(
        map(
            len,
            BatchTimeRecorder(spark, folder).drain(feed.stream(batch_size=1)).read(),
        )
    ) == [1, 1, 1]


def test_replay_delivers_each_record_once_in_timestamp_order(
    spark, awkward_dir, folder
):
    records_df = read_table(spark, awkward_dir, "flight_messages")
    batches = (
        BatchTimeRecorder(spark, folder).play(Replay(records_df, batch_size=100)).read()
    )
    assert len(batches) == 7
    assert [timestamp for batch in batches for timestamp in batch] == sorted(
        rows(records_df.select("msg_time"))
    )
    assert all(earlier[-1] < later[0] for earlier, later in zip(batches, batches[1:]))


def test_outlier_timestamp_does_not_skew_replay_batch_sizes(spark, feed, folder):
    feed.add((-(10**9), b"from long ago"), *((second, b"") for second in range(59)))
    assert (
        max(
            map(
                len,
                BatchTimeRecorder(spark, folder)
                .play(Replay(feed.read(), batch_size=20))
                .read(),
            )
        )
        <= 22
    )


def test_interrupted_replay_resumes_without_data_loss_or_duplicates(
    spark, feed, folder
):
    records_df = feed.add(*((second, state()) for second in range(9))).read()
    interrupted_replay = Replay(records_df, folder=f"{folder}/replay")
    assert (
        RawLanding(spark, folder).play(interrupted_replay, stop_after=2).read().count()
        < 9
    )
    # Simulate a crash after the last batch is delivered but before it is consumed.
    assert len(list(interrupted_replay.deliveries())) == 1
    for _ in range(2):
        job = RawLanding(spark, folder).play(
            Replay(records_df, folder=f"{folder}/replay")
        )
        assert_same_rows(job.read().drop("landing_day"), records_df)
