"""Country feeds: every feed rebuilds its country's part of the keyed table."""

import collections

import pytest

from tests.conftest import data, rows_of
from tributary.operators.keyed import last_write
from tributary.operators.messages import decode_messages
from tributary.plans.feeds import publish_feeds, regional_feeds
from tributary.plans.inputs import current_profiles, decoded, topic
from tributary.schemas import RECORD_FIELDS
from tributary.sources.topic import read_topic
from tributary.workspace import new_run_dir


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_entries_match_a_walk_over_each_person(spark, folder):
    people = collections.defaultdict(dict)
    for r in decoded(spark, data(folder)).collect():
        if r.email is not None:
            people[r.email][r.timestamp, r.partition, r.offset] = r.country
    want = collections.Counter()
    for email, countries in people.items():
        before = None
        for place in sorted(countries):
            country = countries[place]
            want[country, email, place, False] += 1
            if before is not None and before[0] != country:
                want[before[0], email, place, True] += 1
            before = (country,)
    feeds = regional_feeds(spark, data(folder))
    assert feeds.columns == ["country", "email", "partition", "offset", "timestamp", "value"]
    got = collections.Counter((r.country, r.email, (r.timestamp, r.partition, r.offset), r.value is None) for r in feeds.collect())
    assert got == want


def test_a_feed_holds_who_lives_there(spark):
    folder = data("sf0.001")
    run = new_run_dir(spark, "feeds")
    feeds = publish_feeds(topic(spark, folder), run)
    profiles = current_profiles(spark, folder).select(*RECORD_FIELDS)
    names = {r.country: r.topic for r in feeds.select("country", "topic").distinct().collect()}
    assert len(set(names.values())) == len(names) > 2
    for country in sorted(names, key=str)[:3]:
        feed = read_topic(spark, f"{run}/feeds/feed={names[country]}")
        last = last_write(feed.withColumn("email", feed.key.cast("string")), "email", values=("value",))
        own = decode_messages(last.where("value is not null"), keep=())
        assert rows_of(own) == rows_of(profiles.where(profiles.country.eqNullSafe(country)))


def test_no_messages(spark):
    assert publish_feeds(topic(spark, data("odd")).limit(0), new_run_dir(spark, "feeds")).isEmpty()
