"""Streaming jobs: bounded runs, restarts, throttling, keyed upserts and
event-time windows agree with the batch definitions."""

import collections
import datetime

from pyspark.sql import functions as F

from tests.conftest import data, rows_of
from tributary.operators.messages import decode_messages, is_unreadable, unique_messages
from tributary.plans import keyed_reports as K, producer
from tributary.plans.inputs import decoded, topic
from tributary.schemas import ENVELOPE_SCHEMA, RECORD_FIELDS
from tributary.sources.tables import read_table
from tributary.sources.topic import stream_topic
from tributary.streaming import jobs
from tributary.streaming.bounded import run_available_now
from tributary.workspace import new_run_dir

ODD = data("odd")
TOPIC = f"{ODD}/user_topic.parquet"


def test_ingest_keeps_every_row_and_restart_adds_nothing(spark):
    run = new_run_dir(spark, "test_ingest")
    jobs.ingest_topic(stream_topic(spark, TOPIC), run)
    first = spark.read.parquet(f"{run}/table").count()
    query = jobs.ingest_topic(stream_topic(spark, TOPIC), run)
    assert sum(p["numInputRows"] for p in query.recentProgress) == 0
    assert spark.read.parquet(f"{run}/table").count() == first
    assert rows_of(spark.read.parquet(f"{run}/table")) == rows_of(decoded(spark, ODD, keep=()))


def test_throttled_ingest_bounds_batches(spark):
    out = jobs.throttled_ingest(spark, ODD, max_rows=700)
    assert rows_of(out) == rows_of(jobs.ingest_stream(spark, ODD))


def test_stream_dedup_keeps_each_message_once(spark):
    want = decode_messages(unique_messages(topic(spark, ODD)), keep=("partition", "offset", "timestamp"))
    assert rows_of(jobs.stream_dedup(spark, ODD)) == rows_of(want)


def test_stream_upserts_equal_batch_views(spark):
    assert rows_of(jobs.stream_upsert(spark, ODD)) == rows_of(K.table_upsert(spark, ODD))
    assert rows_of(jobs.stream_store_merge(spark, ODD)) == rows_of(K.store_merge(spark, ODD))


def _rows_in(spark, path):
    """Rows landed under ``path`` (0 when a run landed nothing)."""
    import os

    local = path.replace("file:", "")
    if not os.path.isdir(local) or not [f for f in os.listdir(local) if "=" in f or not f.startswith(("_", "."))]:
        return 0
    return spark.read.parquet(path).count()


def test_checkpoint_resume_reads_from_committed_offsets(spark):
    commits = read_table(spark, ODD, "ingest_commits")
    done = {r.partition: r.m for r in commits.where(F.col("committed_at").isNotNull())
            .groupBy("partition").agg(F.max("end_offset").alias("m")).collect()}
    src = decoded(spark, ODD, keep=("partition", "offset"))
    want = [r for r in src.collect() if r.partition not in done or r.offset >= done[r.partition]]
    got = jobs.checkpoint_resume(spark, ODD)
    assert rows_of(got) == rows_of(spark.createDataFrame(want, src.schema))
    # A restart from the old log plus the commits this run logged adds nothing.
    run = new_run_dir(spark, "test_resume")
    run_available_now(jobs.resumed(stream_topic(spark, TOPIC), commits, run))
    log = commits.unionByName(spark.read.parquet(f"{run}/commits").drop("_batch"))
    again = new_run_dir(spark, "test_resume_again")
    run_available_now(jobs.resumed(stream_topic(spark, TOPIC), log, again))
    assert _rows_in(spark, f"{again}/table") == 0


def test_resume_appends_to_the_table_and_filters_in_the_scan(spark):
    run, later = new_run_dir(spark, "test_append"), new_run_dir(spark, "test_append_later")
    commits = read_table(spark, ODD, "ingest_commits")
    run_available_now(jobs.resumed(stream_topic(spark, TOPIC), commits.limit(0), run))
    before = _rows_in(spark, f"{run}/table")
    query = run_available_now(jobs.resumed(stream_topic(spark, TOPIC), commits, later, jobs.to_parts(f"{run}/table")))
    assert _rows_in(spark, f"{run}/table") == before + jobs.checkpoint_resume(spark, ODD).count() > before
    plan = query._jsq.explainInternal(False)
    pushed = plan[plan.index("PushedFilters"):]
    assert "GreaterThanOrEqual(offset," in pushed


def test_rerun_without_records_leaves_no_old_rows(spark):
    day = datetime.date(2025, 3, 1)
    person = ('{"results": [{"name": {"title": "Ms", "first": "A", "last": "B"}, "location": {"street": {"number": 1, "name": "C"},'
              ' "coordinates": {"latitude": "1.5", "longitude": "2.5"}}, "email": "a@example.com"}]}')  # made up for the test
    at = lambda hour: datetime.datetime(2025, 3, 1, hour)
    responses = spark.createDataFrame(
        [(1, "r", 1, day, at(1), 200, person), (2, "r", 1, day, at(1), 200, "no json"), (3, "r", 2, day, at(2), 200, "no json"),
         (4, "r", 3, day, at(3), 200, person)],
        "request_id long, run_id string, try_number int, run_date date, fetched_at timestamp, status int, body string")
    runs = spark.createDataFrame([("r", day, n, "success", at(n)) for n in (1, 2, 3)],
                                 "run_id string, logical_date date, try_number int, state string, started_at timestamp")
    run = new_run_dir(spark, "test_rerun")
    landed = []
    for tries in (1, 2, 3):
        table = producer.load_days(spark, responses, runs.where(F.col("try_number") <= tries), f"{run}/table", f"{run}/rejects")
        rejects = spark.read.parquet(f"{run}/rejects").where("request_id is not null")
        landed.append(([r.request_id for r in table.collect()], sorted(r.request_id for r in rejects.collect())))
    assert landed == [([1], [2]), ([], [3]), ([4], [])]


def test_windowed_counts_equal_batch_counts(spark):
    rows = decoded(spark, ODD, keep=("timestamp",))
    hour = F.date_trunc("hour", "timestamp")
    want = rows.groupBy(hour.alias("window_start")).agg(
        F.count(F.lit(1)).alias("messages"), F.sum(is_unreadable().cast("long")).alias("unreadable"))
    got = jobs.windowed_message_counts(spark, ODD).select("window_start", "messages", "unreadable")
    assert rows_of(got) == rows_of(want)


def test_sessions_match_plain_gap_rule(spark):
    rows = decoded(spark, ODD, keep=("timestamp",)).where(F.col("email").isNotNull()).collect()
    per = collections.defaultdict(list)
    for r in rows:
        per[r.email].append(r.timestamp)
    gap = datetime.timedelta(minutes=30)
    want = set()
    for e, ts in per.items():
        ts.sort()
        start, last, n = ts[0], ts[0], 1
        for t in ts[1:]:
            if t - last < gap:
                last, n = t, n + 1
            else:
                want.add((e, start, last + gap, n))
                start, last, n = t, t, 1
        want.add((e, start, last + gap, n))
    got = {tuple(r) for r in jobs.session_activity(spark, ODD).collect()}
    assert got == want


def test_running_distinct_emails(spark):
    rows = decoded(spark, ODD, keep=("timestamp",)).collect()
    msgs, people = collections.Counter(), collections.defaultdict(set)
    for r in rows:
        d = r.timestamp.date()
        msgs[d] += 1
        e = (r.email or "").strip().lower()
        if e:
            people[d].add(e)
    got = {r.day: (r.messages, r.distinct_emails) for r in jobs.running_distinct_emails(spark, ODD).collect()}
    assert got == {d: (n, len(people[d])) for d, n in msgs.items()}


def test_clean_topic_decodes_to_source_rows(spark):
    out = jobs.clean_topic_publish(spark, ODD)
    back = decode_messages(out.select("value", F.lit(0).alias("offset")), keep=())
    src = decoded(spark, ODD, keep=()).withColumn("email", F.lower(F.regexp_replace("email", r"(?U)^\s+|\s+$", "")))
    src = src.where(F.col("email").isNotNull() & (F.col("email") != ""))
    assert rows_of(back) == rows_of(src.select(*RECORD_FIELDS))


def test_quarantine_reasons(spark):
    got = {(r.partition, r.offset, r.reason) for r in jobs.ingest_quarantine(spark, ODD).collect()}
    assert {r for _, _, r in got} <= set(jobs.QUARANTINE_REASONS)
    t = topic(spark, ODD).select("partition", "offset", "value", F.col("value").cast("string").alias("_text"))
    rows = decode_messages(t, keep=("partition", "offset", "_text"))
    # Every message that is valid UTF-8 but not a JSON object is set aside,
    # and everything set aside for another reason than its bytes decodes
    # to an all-NULL row.
    from tributary.functions.codec import is_json_object

    not_object = {(r.partition, r.offset) for r in rows.where(
        F.is_valid_utf8(F.coalesce("_text", F.lit(""))) & ~is_json_object(F.col("_text"))).collect()}
    all_null = {(r.partition, r.offset) for r in rows.where(is_unreadable()).collect()}
    quarantined = {(p, o) for p, o, _ in got}
    assert not_object <= quarantined
    assert {(p, o) for p, o, r in got if r != "bad_utf8"} <= all_null


def test_end_to_end_load_keeps_latest_response_per_email(spark):
    got = {r.email: r for r in jobs.end_to_end_load(spark, ODD).collect()}
    recs = producer.classify_responses(read_table(spark, ODD, "api_responses"),
                                       keep=("request_id", "fetched_at")).where(F.col("reason").isNull())
    best = {}
    for r in recs.collect():
        if r.email is not None and (r.email not in best or (r.fetched_at, r.request_id) >
                                    (best[r.email].fetched_at, best[r.email].request_id)):
            best[r.email] = r
    assert got.keys() == best.keys()
    for e, r in best.items():
        assert got[e].city == r.city and got[e].full_name == r.full_name


def test_daily_load_is_idempotent_per_date(spark):
    responses, runs = read_table(spark, ODD, "api_responses"), read_table(spark, ODD, "dag_runs")
    days = sorted({r.run_date for r in responses.select("run_date").distinct().collect()})
    run = new_run_dir(spark, "test_daily")
    table, quarantine = f"{run}/t", f"{run}/q"
    producer.load_days(spark, responses, runs, table, quarantine, days=days[::2])
    producer.load_days(spark, responses, runs, table, quarantine, days=days[1::2])
    producer.load_days(spark, responses, runs, table, quarantine, days=days[:3])
    once = producer.daily_load(spark, ODD)
    again = spark.read.parquet(table).select(*once.columns)
    assert rows_of(again) == rows_of(once)


def test_keyed_stream_ignores_batch_boundaries_and_restarts(spark):
    # The topic cut into many small files, read one file per micro-batch.
    run = new_run_dir(spark, "test_keyed_batches")
    topic(spark, ODD).write.option("maxRecordsPerFile", "400").parquet(f"{run}/topic")
    run_available_now(jobs.keyed(stream_topic(spark, f"{run}/topic", 1), run))
    query = run_available_now(jobs.keyed(stream_topic(spark, f"{run}/topic", 1), run))
    assert sum(p["numInputRows"] for p in query.recentProgress) == 0
    from tributary.sinks.keyed import read_keyed

    assert rows_of(read_keyed(spark, f"{run}/keyed")) == rows_of(K.table_upsert(spark, ODD))
    assert spark.read.parquet(f"{run}/keyed").select("_batch").distinct().count() > 5


def test_compacted_keyed_table_reads_the_same(spark):
    from tributary.sinks.keyed import compact_keyed, read_keyed

    run = new_run_dir(spark, "test_compact")
    topic(spark, ODD).write.option("maxRecordsPerFile", "1500").parquet(f"{run}/topic")
    run_available_now(jobs.keyed(stream_topic(spark, f"{run}/topic", 2), run, base=read_table(spark, ODD, "profile_store")))
    before = rows_of(read_keyed(spark, f"{run}/keyed", with_written_at=True))
    upto = compact_keyed(spark, f"{run}/keyed")
    assert upto >= 1
    assert rows_of(read_keyed(spark, f"{run}/keyed", with_written_at=True)) == before
    assert before == rows_of(K.store_merge(spark, ODD))


def _topic_folder(spark, path, rows):
    """A made-up topic: (partition, offset, minutes after midnight, payload)."""
    start = datetime.datetime(2025, 2, 1, tzinfo=datetime.timezone.utc)
    spark.createDataFrame([(None, v, "user_data", p, o, start + datetime.timedelta(minutes=m), 0) for p, o, m, v in rows],
                          ENVELOPE_SCHEMA).coalesce(1).write.parquet(f"{path}/user_topic.parquet")
    return str(path)


def test_late_drops_counted_by_hand(spark, tmp_path):
    rows = [(0, 0, 5, b"{}"), (0, 1, 65, b"{}"), (0, 2, 50, b"{}"), (0, 3, 75, b"{}"), (0, 4, 59, b"{}"), (0, 4, 59, b"{}"), (1, 0, 30, b"{}")]
    found = jobs.late_drop_counts(spark, _topic_folder(spark, tmp_path, rows)).orderBy("window_start").collect()
    assert [(r.messages, r.kept, r.dropped) for r in found] == [(4, 3, 1), (2, 2, 0)]


def test_only_unreadable_payloads_are_carried_along(spark):
    rows = jobs.with_reasons(spark.read.parquet(f"{ODD}/user_topic.parquet"))
    assert rows.columns == ["partition", "offset", "timestamp", "reason", "raw_text", *RECORD_FIELDS]
    assert rows.where("reason is null and raw_text is not null").isEmpty()
    assert not rows.where("reason = 'not_object' and raw_text is not null").isEmpty()


def test_a_clean_topic_has_an_empty_quarantine(spark, tmp_path):
    folder = _topic_folder(spark, tmp_path, [(0, 0, 5, b'{"email": null}')])
    assert jobs.ingest_quarantine(spark, folder).count() == 0
    assert jobs.stream_upsert(spark, folder).count() == 0


def test_throttled_ingest_logs_every_batch(spark, tmp_path):
    folder = _topic_folder(spark, tmp_path, [(0, n, n, b"{}") for n in range(1100)])
    assert jobs.throttled_ingest(spark, folder, max_rows=10).count() == 1100


def test_a_bounded_backlog_is_read_by_several_streams(spark):
    run = new_run_dir(spark, "test_backlogs")
    streams = jobs.bounded_backlogs(spark, ODD, run, max_rows=700)
    assert len(streams) == min(spark.sparkContext.defaultParallelism, -(-topic(spark, ODD).count() // 700))
    staged = spark.read.parquet(f"{run}/backlog")
    files = staged.groupBy("stream", F.input_file_name().alias("file")).count()
    assert files.agg(F.max("count")).first()[0] <= 700
    assert files.select("stream").distinct().count() == len(streams)
    assert rows_of(staged.drop("stream")) == rows_of(topic(spark, ODD))
