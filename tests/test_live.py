"""Streams that keep running: any source, any sink, stopped by their caller."""

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from tests.conftest import data, rows_of, sql_rows
from tributary.plans import producer
from tributary.plans.inputs import decoded, topic
from tributary.schemas import ENVELOPE_SCHEMA, RECORD_FIELDS, VALUE_FIELDS
from tributary.sinks.keyed import current_rows, read_keyed
from tributary.sources.tables import read_table
from tributary.sources.topic import starting_offsets, stream_topic
from tributary.streaming import jobs, live
from tributary.workspace import new_run_dir

ODD = data("odd")


class NotedRows(DataSource):
    """A made-up store that notes its options and the rows it is sent as lines of a file."""

    @classmethod
    def name(cls):
        return "noted"

    def writer(self, schema, overwrite):
        options = dict(self.options)

        class Writer(DataSourceWriter):
            def write(self, rows):
                import uuid

                with open(f"{options['folder']}/{uuid.uuid4().hex}", "w") as out:
                    for row in rows:
                        out.write(json.dumps({"options": options, "row": {k: str(v) for k, v in row.asDict().items()}}) + "\n")
                return WriterCommitMessage()

        return Writer()


def noted(folder):
    return [json.loads(line) for file in sorted(folder.iterdir()) for line in file.read_text().splitlines()]


@pytest.fixture
def store(spark, tmp_path):
    spark.dataSource.register(NotedRows)
    (tmp_path / "noted").mkdir()
    return tmp_path / "noted"


def test_starting_offsets_name_every_partition():
    text = starting_offsets({"a": [2, 0, 1], "b": [0]}, [("a", 0, 17), ("a", 2, 5), ("gone", 0, 3)])
    assert json.loads(text) == {"a": {"0": 17, "1": -2, "2": 5}, "b": {"0": -2}}


def test_saved_offsets_skip_what_was_never_committed(spark):
    commits = spark.createDataFrame([("t", 0, 5, True), ("t", 0, 9, True), ("t", 0, 12, False), ("t", 1, 4, False)],
                                    "topic string, partition int, end_offset long, done boolean")
    commits = commits.withColumn("committed_at", F.when(F.col("done"), F.current_timestamp()))
    assert jobs.saved_offsets(commits) == [("t", 0, 9)]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_the_ingest_goes_on_at_the_moved_topic(spark, name):
    landed = []
    moved = live.topic_move(spark, data(name), land=lambda batch, number: landed.extend(batch.collect()))
    assert rows_of(moved) == sql_rows(data(name), live.TOPIC_MOVE_SQL)
    pending = {(r.partition, r.new_offset) for r in moved.where("pending").collect()}
    assert pending and sorted((r.partition, r.offset) for r in landed) == sorted(pending)


def test_resumed_ingest_lands_in_any_format(spark, store):
    run = new_run_dir(spark, "test_formats")
    commits = read_table(spark, ODD, "ingest_commits")
    live.finish(live.keep_running(jobs.resumed(jobs._topic(spark, ODD), commits, run, jobs.to_table("noted", folder=str(store), keyspace="people"))))
    sent = noted(store)
    assert len(sent) == jobs.checkpoint_resume(spark, ODD).count() and {s["options"]["keyspace"] for s in sent} == {"people"}


def test_a_long_running_keyed_table_is_compacted_by_its_stream(spark):
    run = new_run_dir(spark, "test_compacting")
    rows = [(None, json.dumps({"email": f"{n % 7}@x", "city": str(n)}).encode(), "user_data", 0, n, None, 0) for n in range(40)]
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).repartitionByRange(20, "offset").write.parquet(f"{run}/topic")
    live.finish(live.keep_running(jobs.keyed(stream_topic(spark, f"{run}/topic", 1), run, compact_every=6)))
    table = read_keyed(spark, f"{run}/keyed")
    assert {(r.email, r.city) for r in table.collect()} == {(f"{n % 7}@x", str(n)) for n in range(33, 40)}
    folders = {r[0].rsplit("/", 2)[1] for r in current_rows(spark, f"{run}/keyed").select(F.input_file_name()).collect()}
    assert folders == {"upto=17", "_batch=18", "_batch=19"}


def test_daily_loads_published_live_keep_the_store_current(spark):
    out = live.live_load(spark, data("sf0.001"))
    daily = spark.createDataFrame(producer.load_days(
        spark, read_table(spark, data("sf0.001"), "api_responses"), read_table(spark, data("sf0.001"), "dag_runs"),
        *(f"{new_run_dir(spark, 'test_live')}/{name}" for name in "tq")).drop("run_date").collect())
    last = {}
    for r in sorted(daily.collect(), key=lambda r: (r.fetched_at, r.request_id)):
        if r.email is not None:
            last[r.email] = r
    stored = {r.email: r for r in read_table(spark, data("sf0.001"), "profile_store").collect()}
    found = {r.email: r for r in out.collect()}
    assert found.keys() == last.keys() | stored.keys() and len(found) == out.count() and last.keys() & stored.keys()
    for email, row in found.items():
        if email in last:
            want = last[email]
            assert (row.written_at, row.full_name, row.gender, row.location, row.city, row.country) == (
                want.fetched_at, want.full_name, want.gender, want.location, want.city, want.country)
            assert row.postcode == (int(want.postcode_text) if want.postcode_is_number else None)
            assert row.latitude == pytest.approx(want.latitude, rel=1e-6)
        else:
            assert all(row[c] == stored[email][c] for c in (*VALUE_FIELDS, "written_at"))
    assert set(RECORD_FIELDS) < set(out.columns)
