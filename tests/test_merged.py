"""Appended tables that merge their small files while they grow."""

import math
import os

import pytest

from tests.conftest import data, rows_of
from tributary.plans.inputs import topic
from tributary.schemas import RECORD_FIELDS
from tributary.sinks import merged
from tributary.sinks.merged import MergedTable
from tributary.streaming.bounded import run_available_now
from tributary.streaming.jobs import bounded_backlog, ingest_by_day, ingest_stream, live_compaction
from tributary.workspace import new_run_dir


def batch(spark, *rows):
    return spark.createDataFrame(rows, "day string, n long").selectExpr("cast(day as date) day", "n")


def numbers(table, spark):
    return sorted(r.n for r in table.read(spark).collect())


def test_a_reader_finds_every_committed_row_once(spark, monkeypatch):
    table = MergedTable(new_run_dir(spark, "merged"), batch(spark).schema, merge_every=3, keep_seconds=0)
    assert numbers(table, spark) == []
    table(batch(spark, ("2025-02-01", 1), ("2025-02-02", 2), (None, 3)), 0)
    table(batch(spark, ("2025-02-01", 4)), 1)
    table(batch(spark, ("2025-02-01", 4)), 1)  # replayed after a failure
    before = table.read(spark)
    assert numbers(table, spark) == [1, 2, 3, 4]

    # A merge that is cut off before its version is written changes nothing.
    def fail(*_):
        raise RuntimeError("cut off")

    monkeypatch.setattr(merged, "write_version", fail)
    with pytest.raises(RuntimeError, match="cut off"):
        table.merge(spark)
    monkeypatch.undo()
    assert numbers(table, spark) == [1, 2, 3, 4] and before.count() == 4

    # A restarted writer goes on, merges, and keeps what others wrote.
    old = [r.path for r in table.files(spark).collect()]
    again = MergedTable(table.path, table.schema, merge_every=3, keep_seconds=0)
    again(batch(spark, ("2025-02-01", 5)), 2)
    assert numbers(again, spark) == [1, 2, 3, 4, 5] and before.count() == 4
    assert again.files(spark).groupBy("day_text").count().where("count > 1").isEmpty()
    assert all(os.path.exists(p.removeprefix("file:")) for p in old)
    again(batch(spark), 3)
    again(batch(spark, ("2025-02-02", 6)), 4)
    mine = [r.path for r in again.files(spark).collect() if "batch=4" in r.path]
    again(batch(spark, ("2025-02-02", 7)), 5)
    assert numbers(again, spark) == [1, 2, 3, 4, 5, 6, 7]
    assert mine and not any(os.path.exists(p.removeprefix("file:")) for p in mine)


def test_large_days_keep_several_files(spark):
    limit = 4000
    table = MergedTable(new_run_dir(spark, "merged"), batch(spark).schema, merge_every=2, file_bytes=limit)
    for number in range(4):
        table(spark.range(number * 1500, (number + 1) * 1500).selectExpr("date'2025-02-01' day", "id * 7919 n"), number)
    sizes = [r.bytes for r in table.files(spark).collect()]
    assert 1 < len(sizes) <= math.ceil(sum(sizes) / limit)
    assert numbers(table, spark) == [i * 7919 for i in range(6000)]


def test_stream_merges_as_it_runs(spark):
    folder, run = data("odd"), new_run_dir(spark, "by_day")
    writer, table = ingest_by_day(bounded_backlog(spark, folder, run, 2500), run, merge_every=2)
    run_available_now(writer)
    assert any("merge=" in r.path for r in table.files(spark).collect())
    assert rows_of(table.read(spark).select(*RECORD_FIELDS)) == rows_of(ingest_stream(spark, folder))


def test_days_of_the_merged_table(spark):
    folder = data("odd")
    got = live_compaction(spark, folder, max_rows=4000, merge_every=2)
    want = topic(spark, folder).selectExpr("cast(timestamp as date) day").groupBy("day").count()
    assert rows_of(got.select("day", "messages")) == rows_of(want)
    assert got.where("files <> 1 or bytes <= 0").isEmpty()


def test_a_micro_batch_lands_in_one_file_whatever_its_days(spark):
    table = MergedTable(new_run_dir(spark, "merged"), batch(spark).schema)
    table(spark.range(90).selectExpr("date_add(date'2025-02-01', int(id % 30)) day", "id n").coalesce(1), 0)
    assert table.files(spark).count() == 1
    table.merge(spark)
    assert table.files(spark).select("day_text").distinct().count() == table.files(spark).count() == 30
    assert numbers(table, spark) == list(range(90))


def test_rows_are_written_a_few_times_however_many_merges(spark):
    table = MergedTable(new_run_dir(spark, "merged"), batch(spark).schema, merge_every=1)
    for number in range(8):
        table(batch(spark, ("2025-02-01", number)), number)
    assert numbers(table, spark) == list(range(8))
    # Eight merges of everything so far would write 35 rows or more.
    assert spark.read.parquet(f"{table.path}/data").count() <= 8 * math.log2(8)


def test_streams_share_a_table_and_go_on_after_a_restart(spark):
    table = MergedTable(new_run_dir(spark, "merged"), batch(spark).schema, merge_every=2)
    table(batch(spark, ("2025-02-01", 1)), 0, "a")
    table(batch(spark, ("2025-02-01", 2)), 0, "b")
    table(batch(spark, ("2025-02-02", 3)), 1, "a")  # merges what both have landed
    table(batch(spark, ("2025-02-01", 4)), 2, "a")
    again = MergedTable(table.path, table.schema, merge_every=2)
    for number, stream in ((0, "b"), (1, "a"), (2, "a")):  # all committed before
        again(batch(spark, ("2025-02-01", 99)), number, stream)
    again(batch(spark, ("2025-02-02", 5)), 1, "b")
    assert numbers(again, spark) == [1, 2, 3, 4, 5]
    again.merge(spark)
    assert numbers(again, spark) == [1, 2, 3, 4, 5] and again.files(spark).count() == 2
