"""Reports over a small made-up topic that holds each odd case once."""

import datetime
import tempfile

from tributary.plans import topic_reports as R
from tributary.schemas import ENVELOPE_SCHEMA

T0 = datetime.datetime(2025, 3, 1, 12, 0, 0)


def write_topic(spark, rows):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).write.parquet(f"{folder}/user_topic.parquet")
    return folder


def msg(partition, offset, value, seconds=0, key=None):
    # Made-up envelope rows.
    return (key, value if value is None else value.encode("utf-8"), "user_data", partition, offset,
            T0 + datetime.timedelta(seconds=seconds), 0)


def test_copies_identical_or_not(spark):
    rows = [msg(0, 1, '{"email": "a@x"}'), msg(0, 1, '{"email": "a@x"}'),            # identical copy
            msg(0, 2, '{"email": "b@x"}'), msg(0, 2, '{"email": "b@x"}', seconds=5),  # timestamp differs
            msg(0, 3, None), msg(0, 3, None),                                          # NULL equals NULL
            msg(1, 1, '{"email": "c@x"}', key=b"k"), msg(1, 1, '{"email": "c@x"}'),   # key differs
            msg(1, 2, '{"email": "d@x"}')]
    folder = write_topic(spark, rows)
    got = {(r.partition, r.offset): (r.copies, r.identical) for r in R.exact_duplicate_messages(spark, folder).collect()}
    assert got == {(0, 1): (2, True), (0, 2): (2, False), (0, 3): (2, True), (1, 1): (2, False)}


def test_null_email_causes(spark):
    rows = [msg(0, 1, None), msg(0, 2, "   "), msg(0, 3, "not json"), msg(0, 4, "[1]"),
            msg(0, 5, '{"Email": "a@x"}'), msg(0, 6, "{}"), msg(0, 7, '{"email": null}'),
            msg(0, 8, '{"email": "z@x"}')]
    folder = write_topic(spark, rows)
    got = {r.offset: r.cause for r in R.null_email_rejects(spark, folder).collect()}
    assert got == {1: "unreadable", 2: "unreadable", 3: "unreadable", 4: "unreadable",
                   5: "email_missing", 6: "email_missing", 7: "email_null"}


def test_postcode_kinds(spark):
    rows = [msg(0, 1, '{"postcode": 48217}'), msg(0, 2, '{"postcode": "04711"}'),
            msg(0, 3, '{"postcode": 12.0}'), msg(0, 4, '{"postcode": null}'), msg(0, 5, "{}"),
            msg(0, 6, "oops"), msg(0, 7, '{"postcode": 3000000000}')]
    folder = write_topic(spark, rows)
    got = {r.offset: (r.postcode_kind, r.postcode_text, r.postcode_int) for r in R.postcode_as_text(spark, folder).collect()}
    assert got == {1: ("number", "48217", 48217), 2: ("string", "04711", None), 3: ("number", "12.0", None),
                   4: ("null", None, None), 5: ("null", None, None), 6: ("unreadable", None, None),
                   7: ("number", "3000000000", None)}


def test_schema_drift_counts_names_once_per_message(spark):
    rows = [msg(0, 1, '{"email": "a", "email": "b", "Email": "c"}'), msg(0, 2, "{'city': 'x'} tail"),
            msg(0, 3, "nope")]
    folder = write_topic(spark, rows)
    got = {r.field: (r.messages, r.declared) for r in R.schema_drift_report(spark, folder).collect()}
    assert got == {"email": (1, True), "Email": (1, False), "city": (1, True)}


def test_resume_offsets_rules(spark):
    from tributary.schemas import COMMIT_SCHEMA
    from tributary.streaming import jobs

    rows = [msg(p, o, '{"email": "e%d_%d"}' % (p, o), seconds=o) for p in (0, 1, 2) for o in range(10, 20)]
    rows.append(msg(0, 15, '{"email": "e0_15"}', seconds=15))  # landed twice, stays twice
    folder = write_topic(spark, rows)
    done = datetime.datetime(2025, 3, 2)
    commits = [(0, "user_data", 0, 10, 13, done), (0, "user_data", 0, 10, 13, done),  # logged twice
               (1, "user_data", 0, 13, 15, done), (2, "user_data", 0, 15, 18, None),   # never committed
               (0, "user_data", 1, 10, 12, None)]                                      # nothing committed
    spark.createDataFrame(commits, COMMIT_SCHEMA).write.parquet(f"{folder}/ingest_commits.parquet")
    got = sorted((r.partition, r.offset) for r in jobs.checkpoint_resume(spark, folder).collect())
    want = sorted([(0, o) for o in range(15, 20)] + [(0, 15)] + [(1, o) for o in range(10, 20)]
                  + [(2, o) for o in range(10, 20)])
    assert got == want


def test_quarantine_reason_per_payload(spark):
    from pyspark.sql import functions as F

    from tributary.streaming.jobs import quarantine_reason

    # Made-up payloads, one per reason, and two readable ones.
    payloads = [None, b"\xff\xfe{}", b"  \t ", b"", b'{"a": 1', b"null", b"[1]", b"{}", b'{"email": "x"}']
    df = spark.createDataFrame([(p,) for p in payloads], "value binary")
    got = [r[0] for r in df.select(quarantine_reason(F.col("value"), F.col("value").cast("string"))).collect()]
    assert got == ["null", "bad_utf8", "blank", "blank", "not_object", "not_object", "not_object", None, None]


def test_top_emails_ties_by_binary_order(spark):
    # Made-up e-mails with equal counts: binary order puts "B" before "a" and "z" before "é".
    emails = ["a@x", "B@x", "é@x", "z@x"]
    rows = [msg(0, i * 10 + j, '{"email": "%s"}' % e) for i, e in enumerate(emails) for j in range(2)]
    rows.append(msg(0, 1000, '{"email": "z@x"}'))
    folder = write_topic(spark, rows)
    got = [(r.rank, r.email, r.messages) for r in R.top_emails(spark, folder).orderBy("rank").collect()]
    assert got == [(1, "z@x", 3), (2, "B@x", 2), (3, "a@x", 2), (4, "é@x", 2)]


def test_late_messages_threshold_is_strict(spark):
    rows = [msg(0, 1, "{}", seconds=1000), msg(0, 2, "{}", seconds=400),   # 600 s behind: not reported
            msg(0, 3, "{}", seconds=399), msg(0, 4, "{}", seconds=2000),  # 601 s behind: reported
            msg(1, 1, "{}", seconds=0)]
    folder = write_topic(spark, rows)
    got = [(r.partition, r.offset, r.lateness_seconds) for r in R.late_messages(spark, folder).collect()]
    assert got == [(0, 3, 601.0)]


def test_last_write_takes_the_whole_row(spark):
    from tributary.plans import keyed_reports as K

    rows = [msg(1, 5, '{"email": "a@x", "city": "Old", "country": "C1"}', seconds=10),
            msg(0, 9, '{"email": "a@x", "city": "Mid", "country": "C2"}', seconds=20),
            msg(1, 7, '{"email": "a@x", "country": "C3"}', seconds=20),   # same time, higher partition
            msg(0, 8, '{"email": "A@x", "city": "Other"}', seconds=30),   # another key: case matters
            msg(0, 10, '{"city": "nobody"}', seconds=40)]                 # NULL key: rejected
    folder = write_topic(spark, rows)
    got = {r.email: (r.city, r.country) for r in K.table_upsert(spark, folder).collect()}
    assert got == {"a@x": (None, "C3"), "A@x": ("Other", None)}


def test_history_treats_nan_and_null_as_equal(spark):
    from tributary.plans import history

    rows = [msg(0, 1, '{"email": "a@x", "latitude": NaN, "city": null}', seconds=0),
            msg(0, 2, '{"email": "a@x", "latitude": NaN}', seconds=10),             # same version
            msg(0, 3, '{"email": "a@x", "latitude": 1.5}', seconds=20),             # new version
            msg(0, 3, '{"email": "a@x", "latitude": 1.5}', seconds=20),             # landed twice
            msg(0, 4, '{"email": "a@x", "latitude": 1.5, "city": "C"}', seconds=30)]
    folder = write_topic(spark, rows)
    got = sorted((r.version, r.messages, r.city, r.is_current) for r in history.profile_history(spark, folder).collect())
    assert got == [(1, 2, None, False), (2, 1, None, False), (3, 1, "C", True)]
    changes = {r.version: r.changed_fields for r in history.profile_changes(spark, folder).collect()}
    assert changes == {2: ["latitude"], 3: ["city"]}


def test_store_diff_compares_nan_and_null_as_equal(spark):
    from tributary.plans import keyed_reports as K

    rows = [msg(0, 1, '{"email": "same@x", "full_name": "F", "latitude": NaN, "postcode": 5}'),
            msg(0, 2, '{"email": "moved@x", "full_name": "F", "city": "New"}'),
            msg(0, 3, '{"email": "new@x"}')]
    folder = write_topic(spark, rows)
    store = [("same@x", "F", None, None, None, None, 5, float("nan"), None, T0),
             ("moved@x", "F", None, None, "Old", None, None, None, None, T0),
             ("kept@x", None, None, None, None, None, None, None, None, T0)]
    spark.createDataFrame(store, "email string, full_name string, gender string, location string, city string, "
                                 "country string, postcode int, latitude float, longitude float, written_at timestamp") \
        .write.parquet(f"{folder}/profile_store.parquet")
    got = {r.email: r.change for r in K.store_diff(spark, folder).collect()}
    assert got == {"same@x": "rewritten", "moved@x": "updated", "new@x": "inserted", "kept@x": "unchanged"}


def test_spellings_fold_into_one_person(spark):
    from tributary.plans import keyed_reports as K

    rows = [msg(0, 1, '{"email": "A@x", "city": "one"}', seconds=0),
            msg(0, 2, '{"email": " a@x ", "city": "two"}', seconds=10),
            msg(0, 3, '{"email": "a@x", "city": "three"}', seconds=5),
            msg(0, 4, '{"email": "   "}', seconds=1)]
    folder = write_topic(spark, rows)
    assert [(r.email_norm, r.spellings, r.messages) for r in R.distinct_people(spark, folder).collect()] == [("a@x", 3, 3)]
    assert [(r.email, r.city) for r in K.table_upsert_normalized(spark, folder).collect()] == [("a@x", "two")]
