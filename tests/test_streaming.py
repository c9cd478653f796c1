from datetime import date, datetime

import pytest

from gleanery.functions.datestamps import utc_now
from gleanery.harvest.target import Target
from gleanery.jobs import streams
from gleanery.sources.clock import WindowStreamReader
from gleanery.sources.tables import TABLE_SCHEMAS
from gleanery.streaming import sinks
from gleanery.streaming.running import run_available_now
from tests.support import pages
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.frames import create_df


class StreamHarness:
    """A file-source stream with its input directory, target tables and checkpoint location."""

    def __init__(self, spark, base_dir, table):
        self.spark = spark
        self.folder = base_dir
        self.table = table
        (base_dir / "in").mkdir()
        self.stream = spark.readStream.schema(TABLE_SCHEMAS[table]).parquet(
            f"{base_dir}/in"
        )
        self.target = Target(spark, f"{base_dir}/out")
        self.aside = Target(spark, f"{base_dir}/aside")
        self.state = f"{base_dir}/state"

    def deliver(self, writer, *rows):
        create_df(self.spark, self.table, rows).write.parquet(
            f"{self.folder}/in", mode="append"
        )
        run_available_now(self.spark, writer)

    def deliver_and_crash(self, writer, last_target: Target, *rows):
        """Fail the micro-batch after all its writes, so that Spark replays it on restart."""

        def write_and_crash(*args):
            Target.write(last_target, *args)
            raise RuntimeError("crash")

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            Exception, match="crash"
        ):
            patch.setattr(last_target, "write", write_and_crash)
            self.deliver(writer, *rows)


@pytest.fixture(autouse=True)
def few_state_partitions(configure):
    configure({"spark.sql.shuffle.partitions": "2"})


def delivery(feed_id, identifier, day):
    timestamp = datetime(2024, 1, day)
    return (
        feed_id,
        "repo",
        "oai_dc",
        identifier,
        timestamp,
        None,
        False,
        None,
        timestamp,
    )


def test_late_rows_never_replace_newer_ones(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "record_feed")
    writer = sinks.upsert_records(
        harness.stream, harness.target, harness.aside, harness.state
    )
    first_batch = delivery(5, "a", 2), delivery(6, "b", 2), delivery(7, None, 2)
    harness.deliver_and_crash(writer, harness.target, *first_batch)
    harness.deliver(
        writer, delivery(9, "a", 1), delivery(4, "a", 2), delivery(8, "b", 2)
    )
    assert sorted(
        collect_rows(harness.target.read().select("identifier", "feed_id"))
    ) == [
        ("a", 5),
        ("b", 8),
    ]
    assert collect_rows(harness.aside.read().select("feed_id")) == [(7,)]


def test_change_is_published_once_despite_replay_and_redelivery(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "record_feed")
    writer = sinks.append_new_changes(harness.stream, harness.target, harness.state)
    harness.deliver_and_crash(writer, harness.target, delivery(1, "a", 9))
    harness.deliver(writer, delivery(2, "a", 9), delivery(3, "a", 1))
    assert sorted(row.datestamp.day for row in harness.target.read().collect()) == [
        1,
        9,
    ]


def test_replayed_batch_is_not_double_counted(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "record_feed")
    writer = sinks.update_daily_counts(harness.stream, harness.target, harness.state)
    harness.deliver_and_crash(writer, harness.target, delivery(1, "a", 1))
    harness.deliver(writer, delivery(2, "b", 1))
    assert collect_rows(harness.target.read().select("change_day", "n_rows")) == [
        (date(2024, 1, 1), 2)
    ]


def test_page_is_written_once_despite_crash_between_writes(spark, tmp_path):
    body = pages.page("ListRecords", [pages.record("a", "2024-01-01")])
    valid = {"response_id": 1, "verb": "ListRecords", "http_status": 200, "body": body}
    malformed = valid | {"response_id": 2, "body": body[:-9]}
    harness = StreamHarness(spark, tmp_path, "responses")
    writer = sinks.append_page_records(
        harness.stream, harness.target, harness.aside, harness.state
    )
    harness.deliver_and_crash(writer, harness.target, valid, malformed)
    harness.deliver(writer, valid, malformed)
    assert collect_rows(harness.target.read().select("response_id", "identifier")) == [
        (1, "a")
    ]
    assert collect_rows(harness.aside.read().select("outcome", "body")) == [
        ("bad_xml", malformed["body"])
    ]


def test_new_checkpoint_is_not_treated_as_replay(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "record_feed")
    harness.deliver(
        sinks.append_new_changes(harness.stream, harness.target, harness.state),
        delivery(1, "a", 1),
    )
    run_available_now(
        spark,
        sinks.append_new_changes(
            harness.stream, harness.target, f"{harness.state}-new"
        ),
    )
    assert harness.target.read().count() == 2
    assert not any(str(tmp_path) in key for key in harness.target.progress)


def test_latest_offset_respects_configured_lag():
    reader = WindowStreamReader(
        {"from": "2024-01-01", "step": "1 day", "lag": str(3 * 86400)}
    )
    latest_offset = datetime.fromisoformat(reader.latestOffset()["datestamp"])
    assert (utc_now() - latest_offset).days in (3, 4) and latest_offset.hour == 0


def test_offset_does_not_rewind_when_run_has_earlier_end(spark, awkward):
    run_ends = ["2024-03-01", "2024-02-28", "2024-05-01"]
    result = streams.stream_records(spark, awkward.folder, run_ends=run_ends)
    assert_same_rows(collect_rows(result), awkward.query(streams.STREAM_RECORDS_SQL)[1])


def test_job_reads_each_file_once_in_place_in_bounded_batches(spark, tmp_path):
    def append_and_run(*feed_ids):
        for feed_id in feed_ids:
            df = create_df(spark, "record_feed", [delivery(feed_id, "a", 1)]).coalesce(
                1
            )
            df.write.parquet(f"{tmp_path}/record_feed.parquet", mode="append")
        options = {"batch_bytes": 1, "out_dir": f"{tmp_path}/out"}
        return (
            streams.stream_daily_changes(spark, str(tmp_path), **options).first().n_rows
        )

    assert [append_and_run(1, 2), append_and_run(), append_and_run(3)] == [2, 2, 3]
    assert list(Target(spark, f"{tmp_path}/out/counts").progress.values()) == [2]


def test_change_deduplication_uses_rocksdb_state_store(spark, tmp_path):
    harness = StreamHarness(spark.newSession(), tmp_path, "record_feed")
    harness.deliver(
        sinks.append_new_changes(harness.stream, harness.target, harness.state),
        delivery(1, "a", 1),
    )
    assert "RocksDBStateStoreProvider" in (tmp_path / "state/offsets/0").read_text()
