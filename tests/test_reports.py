"""Reports over the odd tables (NULLs, repeated rows, repeated keys),
recomputed here in plain Python from the decoded rows."""

import collections
import datetime
import math
import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from tests.conftest import data, rows_of
from tributary.functions.profile import NAME_GAP, STREET_GAP
from tributary.plans import history, keyed_reports as K, topic_reports as R
from tributary.plans.inputs import current_profiles, decoded
from tributary.schemas import RECORD_FIELDS, VALUE_FIELDS

ODD = data("odd")


@pytest.fixture(scope="module")
def rows(spark):
    """Decoded topic rows with their envelope position, as dicts."""
    df = decoded(spark, ODD, keep=("topic", "partition", "offset", "timestamp"))
    return [r.asDict() for r in df.collect()]


@pytest.fixture(scope="module")
def messages(rows):
    """One row per message (copies landed twice collapse)."""
    seen = {}
    for r in rows:
        seen[(r["topic"], r["partition"], r["offset"])] = r
    return list(seen.values())


def order(r):
    return (r["timestamp"], r["partition"], r["offset"])


def keyed(rows, key=lambda r: r["email"]):
    best = {}
    for r in rows:
        k = key(r)
        if k is not None and (k not in best or order(r) > order(best[k])):
            best[k] = r
    return best


def norm(email):
    if email is None:
        return None
    e = re.sub(r"^\s+|\s+$", "", email).lower()
    return e or None


def same(a, b):
    return a == b or (isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b))


def test_table_upsert(spark, rows):
    want = {e: tuple(r[c] for c in VALUE_FIELDS) for e, r in keyed(rows).items()}
    got = {r.email: tuple(r[c] for c in VALUE_FIELDS) for r in K.table_upsert(spark, ODD).collect()}
    assert got.keys() == want.keys()
    for e in want:
        assert all(same(a, b) for a, b in zip(got[e], want[e])), e


def test_table_upsert_normalized(spark, rows):
    want = keyed(rows, key=lambda r: norm(r["email"]))
    got = {r.email: r for r in K.table_upsert_normalized(spark, ODD).collect()}
    assert got.keys() == want.keys()
    assert all(same(got[e]["city"], want[e]["city"]) for e in want)


def test_top_emails(spark, messages):
    counts = collections.Counter(r["email"] for r in messages if r["email"] is not None)
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:10]
    got = [(r.rank, r.email, r.messages) for r in R.top_emails(spark, ODD).orderBy("rank").collect()]
    assert got == [(i + 1, e, n) for i, (e, n) in enumerate(ranked)]


def test_first_last_seen(spark, messages):
    want = collections.defaultdict(list)
    for r in messages:
        if r["email"] is not None:
            want[r["email"]].append(r)
    got = {r.email: r for r in R.first_last_seen(spark, ODD).collect()}
    assert got.keys() == want.keys()
    for e, ms in want.items():
        g = got[e]
        assert g.first_seen == min(m["timestamp"] for m in ms) and g.last_seen == max(m["timestamp"] for m in ms)
        assert g.messages == len(ms) and g.partitions == len({m["partition"] for m in ms})


def test_distinct_people_and_domains(spark, messages):
    spell, count = collections.defaultdict(set), collections.Counter()
    for r in messages:
        n = norm(r["email"])
        if n:
            spell[n].add(r["email"])
            count[n] += 1
    got = {r.email_norm: (r.spellings, r.messages) for r in R.distinct_people(spark, ODD).collect()}
    assert got == {n: (len(spell[n]), count[n]) for n in spell}
    dom_msgs, dom_people = collections.Counter(), collections.defaultdict(set)
    for r in messages:
        if r["email"] is None:
            continue
        n = re.sub(r"^\s+|\s+$", "", r["email"]).lower()
        d = n.rsplit("@", 1)[1] if "@" in n else None
        dom_msgs[d] += 1
        if n:
            dom_people[d].add(n)
    got = {r.domain: (r.messages, r.people) for r in R.email_domain_counts(spark, ODD).collect()}
    assert got == {d: (dom_msgs[d], len(dom_people[d])) for d in dom_msgs}


def test_daily_message_counts(spark, messages):
    want = collections.defaultdict(lambda: [0, set(), 0])
    for r in messages:
        w = want[(r["timestamp"].date(), r["partition"])]
        w[0] += 1
        if r["email"] is not None:
            w[1].add(r["email"])
        w[2] += all(r[c] is None for c in RECORD_FIELDS)
    got = {(r.day, r.partition): (r.messages, r.distinct_emails, r.unreadable)
           for r in R.daily_message_counts(spark, ODD).collect()}
    assert got == {k: (v[0], len(v[1]), v[2]) for k, v in want.items()}


def test_field_null_rates(spark, rows):
    got = {r.column: (r.rows, r.nulls) for r in R.field_null_rates(spark, ODD).collect()}
    assert got["*"] == (len(rows), sum(all(r[c] is None for c in RECORD_FIELDS) for r in rows))
    for c in RECORD_FIELDS:
        assert got[c] == (len(rows), sum(r[c] is None for r in rows))


def test_coordinate_range_check(spark, rows):
    def problem(r):
        lat, lon = r["latitude"], r["longitude"]
        vals = [v for v in (lat, lon) if v is not None]
        if any(math.isnan(v) for v in vals):
            return "nan"
        if any(math.isinf(v) for v in vals):
            return "infinite"
        if (lat is not None and abs(lat) > 90) or (lon is not None and abs(lon) > 180):
            return "out_of_range"
        return None
    want = sorted((r["partition"], r["offset"], problem(r)) for r in rows if problem(r))
    got = sorted((r.partition, r.offset, r.problem) for r in R.coordinate_range_check(spark, ODD).collect())
    assert got == want


def test_keyed_reports(spark, rows):
    cur = list(keyed(rows).values())
    countries = collections.Counter(r["country"] for r in cur)
    with_pc = collections.Counter(r["country"] for r in cur if r["postcode"] is not None)
    got = {r.country: (r.profiles, r.with_postcode) for r in K.country_counts(spark, ODD).collect()}
    assert got == {c: (n, with_pc[c]) for c, n in countries.items()}
    pairs = collections.Counter((r["country"], r["gender"]) for r in cur)
    got = {(r.country, r.gender): (r.profiles, round(r.share, 9)) for r in K.gender_by_country(spark, ODD).collect()}
    assert got == {k: (n, round(n / countries[k[0]], 9)) for k, n in pairs.items()}


def split_name(fn):
    if fn is None or ". " not in fn:
        return None
    title, rest = fn.split(". ", 1)
    if NAME_GAP not in rest:
        return None
    first, last = rest.split(NAME_GAP, 1)
    return title, first, last


def test_parse_full_name_and_location(spark, rows):
    cur = keyed(rows)
    for r in K.parse_full_name(spark, ODD).collect():
        parts = split_name(cur[r.email]["full_name"])
        assert r.well_formed == (parts is not None)
        if parts:
            assert (r.title, r.first_name, r.last_name) == parts
            assert r.title + ". " + r.first_name + NAME_GAP + r.last_name == cur[r.email]["full_name"]
    for r in K.parse_location(spark, ODD).collect():
        loc = cur[r.email]["location"]
        ok = loc is not None and "," in loc and loc.split(",", 1)[1].startswith(STREET_GAP)
        assert r.well_formed == ok
        if ok:
            assert r.street_number + "," + STREET_GAP + r.street_name == loc
            digits = r.street_number.isascii() and r.street_number.isdigit()
            assert r.street_number_int == (int(r.street_number) if digits and int(r.street_number) < 2**31 else None)


def fold(s):
    return re.sub(r"\s+", " ", unicodedata.normalize("NFC", s).casefold()).strip()


def test_name_match_keys(spark, rows):
    cur = keyed(rows)
    for r in K.name_match_keys(spark, ODD).collect():
        parts = split_name(cur[r.email]["full_name"])
        assert r.name_key == (None if parts is None else fold(parts[1]) + "|" + fold(parts[2]))


def test_name_key_ignores_unicode_form_and_case(spark):
    # Made-up names: composed vs decomposed accents and letter case.
    names = [("a", "Mr. Zoë" + NAME_GAP + "Straße"), ("b", "Mr. ZOË" + NAME_GAP + "STRASSE")]
    df = spark.createDataFrame(names, "email string, full_name string")
    keys = {r.email: r.name_key for r in K.name_keys(df).collect()}
    assert keys["a"] == keys["b"] == "zoë|strasse"


def test_profile_history(spark, messages):
    want = collections.defaultdict(list)
    for r in sorted((m for m in messages if m["email"] is not None), key=order):
        vals = tuple(r[c] for c in VALUE_FIELDS)
        versions = want[r["email"]]
        if not versions or not all(same(a, b) for a, b in zip(versions[-1][0], vals)):
            versions.append([vals, r["timestamp"], 0])
        versions[-1][2] += 1
    got = collections.defaultdict(dict)
    for r in history.profile_history(spark, ODD).collect():
        got[r.email][r.version] = r
    assert got.keys() == want.keys()
    for e, versions in want.items():
        assert sorted(got[e]) == list(range(1, len(versions) + 1))
        for i, (vals, start, n) in enumerate(versions, 1):
            g = got[e][i]
            assert g.valid_from == start and g.messages == n and g.is_current == (i == len(versions))
            assert g.valid_to == (versions[i][1] if i < len(versions) else None)
            assert all(same(a, b) for a, b in zip((g[c] for c in VALUE_FIELDS), vals))
    changes = {(r.email, r.version): r.changed_fields for r in history.profile_changes(spark, ODD).collect()}
    for e, versions in want.items():
        for i in range(1, len(versions)):
            fields = [c for j, c in enumerate(VALUE_FIELDS) if not same(versions[i][0][j], versions[i - 1][0][j])]
            assert changes[(e, i + 1)] == fields
    moves = {(r.email, r.version) for r in history.country_moves(spark, ODD).collect()}
    assert moves == {k for k, v in changes.items() if "country" in v}


def test_store_reports(spark, rows):
    store = {r.email: r.asDict() for r in spark.read.parquet(f"{ODD}/profile_store.parquet").collect()}
    cur = keyed(rows)
    diff = {r.email: r.change for r in K.store_diff(spark, ODD).collect()}
    for e in set(store) | set(cur):
        if e not in store:
            assert diff[e] == "inserted"
        elif e not in cur:
            assert diff[e] == "unchanged"
        else:
            eq = all(same(store[e][c], cur[e][c]) for c in VALUE_FIELDS)
            assert diff[e] == ("rewritten" if eq else "updated")
    merged = {r.email: r for r in K.store_merge(spark, ODD).collect()}
    assert merged.keys() == set(store) | set(cur)
    for e, r in merged.items():
        assert r.written_at == (cur[e]["timestamp"] if e in cur else store[e]["written_at"])
    as_of = max(r["timestamp"] for r in rows)
    stale = {r.email: r.age_days for r in K.stale_profiles(spark, ODD).collect()}
    want = {}
    for e, s in store.items():
        age = (as_of - s["written_at"]) // datetime.timedelta(days=1)
        if e not in cur and age >= 90:
            want[e] = age
    assert stale == want


def test_compacted_topic_replays_to_same_table(spark):
    from tributary.operators.keyed import last_write
    from tributary.operators.messages import decode_messages

    compact = K.topic_compact(spark, ODD)
    again = last_write(decode_messages(compact), "email")
    assert rows_of(again) == rows_of(current_profiles(spark, ODD))


def test_republished_store_decodes_to_stored_values(spark):
    from tributary.operators.messages import decode_messages

    pub = K.store_republish(spark, ODD).select("value", F.lit("t").alias("topic"), F.lit(0).alias("partition"),
                                                F.lit(0).alias("offset"), F.current_timestamp().alias("timestamp"))
    back = decode_messages(pub, keep=()).select("email", *VALUE_FIELDS)
    store = spark.read.parquet(f"{ODD}/profile_store.parquet").select("email", *VALUE_FIELDS)
    assert rows_of(back) == rows_of(store)


def test_approximate_reports_within_bounds(spark, rows, messages):
    per_day = collections.defaultdict(set)
    for r in rows:
        n = norm(r["email"])
        if n:
            per_day[r["timestamp"].date()].add(n)
    est = {r.day: r.distinct_emails_est for r in R.approx_distinct_emails_daily(spark, ODD).collect()}
    assert est.keys() == per_day.keys()
    for d, s in per_day.items():
        assert est[d] == len(s) if len(s) <= 100 else abs(est[d] - len(s)) <= 0.05 * len(s)
    n_all = len(messages)
    counts = collections.Counter(r["email"] for r in messages if r["email"] is not None)
    hh = {r.email: r.est_messages for r in R.heavy_hitter_emails(spark, ODD).collect()}
    assert {e for e, c in counts.items() if c >= 0.01 * n_all} <= set(hh)
    assert all(counts[e] >= 0.009 * n_all and abs(v - counts[e]) <= 0.001 * n_all for e, v in hh.items())
    sample = R.sample_messages(spark, ODD).collect()
    assert abs(len(sample) - 0.01 * n_all) <= 4 * math.sqrt(0.0099 * n_all) + 1
    assert len({(r.partition, r.offset) for r in sample}) == len(sample)


def nearest_rank(values, q):
    values = sorted(values)
    return values[max(1, math.ceil(q * len(values))) - 1]


def test_quantiles_exact_for_small_groups(spark, rows):
    cur = keyed(rows).values()
    lats = collections.defaultdict(list)
    for r in cur:
        if r["country"] is not None and r["latitude"] is not None and math.isfinite(r["latitude"]):
            lats[r["country"]].append(r["latitude"])
    for r in K.approx_latitude_quantiles(spark, ODD).collect():
        v = lats[r.country]
        assert r.n == len(v)
        if len(v) <= 100:
            assert (r.p50, r.p90) == (nearest_rank(v, 0.5), nearest_rank(v, 0.9))


def test_null_email_rejects_causes(spark):
    got = collections.Counter(r.cause for r in R.null_email_rejects(spark, ODD).collect())
    assert set(got) <= {"unreadable", "email_missing", "email_null"}
    total = decoded(spark, ODD, keep=()).where(F.col("email").isNull()).count()
    assert sum(got.values()) == total


def test_postcode_text_law(spark):
    for r in R.postcode_as_text(spark, ODD).collect():
        if r.postcode_int is not None:
            assert r.postcode_kind == "number" and int(r.postcode_text) == r.postcode_int
        if r.postcode_kind in ("null", "unreadable"):
            assert r.postcode_text is None


def test_partition_skew_and_key_consistency(spark, messages):
    per = collections.Counter(r["partition"] for r in messages)
    got = {r.partition: (r.messages, round(r.share, 9)) for r in R.partition_skew(spark, ODD).collect()}
    assert got == {p: (n, round(n / len(messages), 9)) for p, n in per.items()}
    kinds = {r.key_match for r in R.key_consistency(spark, ODD).collect()}
    assert kinds <= {"no_key", "same", "same_normalized", "different"}
    assert sum(r.messages for r in R.key_consistency(spark, ODD).collect()) == len(messages)


def test_fetch_delay(spark):
    from tributary.plans import producer

    src = spark.read.parquet(f"{ODD}/api_responses.parquet").collect()
    per = collections.defaultdict(list)
    for r in src:
        start = datetime.datetime.combine(r.run_date, datetime.time())
        per[r.run_date].append((r.fetched_at - start).total_seconds() / 3600)
    got = {r.run_date: r for r in producer.fetch_delay(spark, ODD).collect()}
    assert got.keys() == per.keys()
    for d, hours in per.items():
        assert got[d].responses == len(hours)
        assert abs(got[d].min_delay_hours - min(hours)) < 1e-6 and abs(got[d].max_delay_hours - max(hours)) < 1e-6


def test_replayed_payloads(spark):
    raw = spark.read.parquet(f"{ODD}/user_topic.parquet").collect()
    msgs = {}
    for r in raw:
        if r.value is not None:
            msgs[(r.topic, r.partition, r.offset)] = r
    by_value = collections.defaultdict(list)
    for r in msgs.values():
        by_value[bytes(r.value)].append(r)
    want = {}
    for group in by_value.values():
        if len(group) >= 2:
            first = min(group, key=lambda r: (r.timestamp, r.partition, r.offset))
            span = (max(r.timestamp for r in group) - min(r.timestamp for r in group)).total_seconds()
            want[(first.partition, first.offset)] = (len(group), round(span, 6))
    got = {(r.first_partition, r.first_offset): (r.occurrences, round(r.span_seconds, 6))
           for r in R.replayed_payloads(spark, ODD).collect()}
    assert got == want


def test_superseded_fetches(spark):
    from tributary.plans import producer

    runs = spark.read.parquet(f"{ODD}/dag_runs.parquet").collect()
    chosen = {}
    for r in runs:
        if r.state == "success" and (r.logical_date not in chosen or r.started_at > chosen[r.logical_date].started_at):
            chosen[r.logical_date] = r
    landed = {(r.run_id, r.try_number) for r in chosen.values()}
    per_day = collections.Counter(r.run_date for r in spark.read.parquet(f"{ODD}/api_responses.parquet").collect()
                                  if (r.run_id, r.try_number) not in landed)
    got = {r.run_date: r.responses for r in producer.superseded_fetches(spark, ODD).collect()}
    assert got == dict(per_day)
