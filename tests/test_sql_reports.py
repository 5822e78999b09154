"""Reports whose result can be stated in SQL, compared with that SQL."""

import pytest

from tests.conftest import data, rows_of, sql_rows
from tributary.plans import producer, progress, topic_reports

CASES = [
    (progress.consumer_lag, progress.CONSUMER_LAG_SQL),
    (progress.batch_sizes, progress.BATCH_SIZES_SQL),
    (producer.missed_run_dates, producer.MISSED_RUN_DATES_SQL),
    (topic_reports.message_size_stats, topic_reports.MESSAGE_SIZE_STATS_SQL),
    (topic_reports.exact_duplicate_messages, topic_reports.EXACT_DUPLICATE_MESSAGES_SQL),
    (topic_reports.late_messages, topic_reports.LATE_MESSAGES_SQL),
    (producer.response_quarantine, producer.RESPONSE_QUARANTINE_SQL),
    (producer.api_status_summary, producer.API_STATUS_SUMMARY_SQL),
    (producer.coordinate_parse_audit, producer.COORDINATE_PARSE_AUDIT_SQL),
    (producer.run_attempt_summary, producer.RUN_ATTEMPT_SUMMARY_SQL),
    (producer.produce_profiles, producer.PRODUCE_PROFILES_SQL),
    (producer.api_duplicate_people, producer.API_DUPLICATE_PEOPLE_SQL),
    (producer.daily_load, producer.DAILY_LOAD_SQL),
    (producer.all_results_flatten, producer.ALL_RESULTS_FLATTEN_SQL),
    (producer.superseded_fetches, producer.SUPERSEDED_FETCHES_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, folder, job, sql):
    got = rows_of(job(spark, data(folder)))
    want = sql_rows(data(folder), sql)
    assert got == want
