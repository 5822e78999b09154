"""More reports over the odd tables, recomputed in plain Python from the input rows."""

import collections
import datetime
import json
import math

import pytest

from tests.conftest import data, rows_of
from tests.test_reports import keyed, messages, norm, rows  # fixtures and helpers
from tributary.plans import keyed_reports as K, topic_reports as R
from tributary.plans.inputs import topic
from tributary.sources.tables import read_table

ODD = data("odd")


@pytest.fixture(scope="module")
def payloads(spark):
    return topic(spark, ODD).collect()


def test_payload_sizes_per_day(spark, payloads):
    sizes = collections.defaultdict(list)
    for r in payloads:
        if r.value is not None:
            sizes[r.timestamp.date()].append(len(r.value))
    got = {r.day: r for r in R.payload_size_quantiles(spark, ODD).collect()}
    assert got.keys() == sizes.keys()
    for day, values in sizes.items():
        values, row = sorted(values), got[day]
        assert row.n == len(values)
        for value, q in ((row.p50, 0.5), (row.p99, 0.99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            exact = math.ceil(q * len(values))
            slack = 0 if len(values) <= 100 else 0.01 * len(values)
            assert ranks and min(abs(rank - exact) for rank in ranks) <= slack


def test_invalid_utf8(spark, payloads):
    want = []
    for r in payloads:
        try:
            bytes(r.value or b"").decode()
        except UnicodeDecodeError as error:
            want.append((r.partition, r.offset, r.timestamp, len(r.value), error.start))
    assert want and rows_of(R.invalid_utf8_messages(spark, ODD)) == sorted(want, key=repr)


def test_lost_postcodes_per_country(spark):
    want = collections.defaultdict(collections.Counter)
    for r in R.postcode_classes(spark, ODD).collect():
        if r.postcode_kind != "unreadable":
            lost = r.postcode_kind in ("number", "string") and r.postcode is None
            want[r.country].update(messages=1, lost=lost, **{r.postcode_kind: 1})
    got = R.postcode_loss_report(spark, ODD).collect()
    assert len(got) == len(want)
    for r in got:
        w = want[r.country]
        assert (r.messages, r.numeric, r.textual, r.missing, r.lost) == tuple(w[k] for k in ("messages", "number", "string", "null", "lost"))
        assert r.lost_fraction == pytest.approx(w["lost"] / w["messages"])


def test_people_per_cell(spark, rows):
    places = [(r["latitude"], r["longitude"]) for r in keyed(rows).values()]
    want = collections.Counter((math.floor(a), math.floor(b)) for a, b in places
                               if a is not None and b is not None and abs(a) <= 90 and abs(b) <= 180)
    assert {(r.cell_lat, r.cell_lon): r.profiles for r in K.coordinate_grid_counts(spark, ODD).collect()} == want


def test_one_partition_per_person(spark, messages, payloads):
    value = {(r.partition, r.offset): (r.value, r.timestamp) for r in payloads}
    email = {(r["partition"], r["offset"]): r["email"] for r in messages}
    got = K.rekey_topic(spark, ODD).collect()
    assert len(got) == len(email)
    home = {}
    for r in got:
        place = r.source_partition, r.source_offset
        assert (r.value, r.timestamp) == value[place] and 0 <= r.new_partition < 12
        assert (r.new_key is None) == (email[place] is None)
        if r.new_key is not None:
            assert r.new_key.decode() == email[place].strip().lower()
            assert home.setdefault(bytes(r.new_key), r.new_partition) == r.new_partition


def test_new_emails(spark, rows):
    stored = {r.email for r in read_table(spark, ODD, "profile_store").select("email").collect()}
    first = {}
    for r in rows:
        if r["email"] is not None and r["email"] not in stored:
            first[r["email"]] = min(first.get(r["email"], r["timestamp"]), r["timestamp"])
    got = {r.email: r.first_seen for r in K.approx_new_emails(spark, ODD).collect()}
    assert got.items() <= first.items()
    assert len(got) >= 0.98 * len(first) > 0
