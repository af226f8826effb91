"""Message and stream jobs against the same question asked of DuckDB over the records."""

from __future__ import annotations

import pytest

from oracle import assert_same
from ridelake.streaming import jobs, messages

CASES = [
    (messages.decode_delimited_rides, messages.DECODE_DELIMITED_RIDES_SQL),
    (messages.decode_ride_events, messages.DECODE_RIDE_EVENTS_SQL),
    (messages.conform_ride_versions, messages.CONFORM_RIDE_VERSIONS_SQL),
    (messages.publish_rides_delimited, messages.PUBLISH_RIDES_DELIMITED_SQL),
    (messages.publish_rides_json, messages.PUBLISH_RIDES_JSON_SQL),
    (jobs.running_vendor_count, jobs.RUNNING_VENDOR_COUNT_SQL),
    (jobs.stream_distinct_vendors, jobs.STREAM_DISTINCT_VENDORS_SQL),
    (jobs.minute_counts_expiring, jobs.MINUTE_COUNTS_EXPIRING_SQL),
    (jobs.sliding_vendor_counts_to_topic, jobs.SLIDING_VENDOR_COUNTS_TO_TOPIC_SQL),
    (jobs.tumbling_count_grace, jobs.TUMBLING_COUNT_GRACE_SQL),
    (jobs.minute_hit_counts, jobs.MINUTE_HIT_COUNTS_SQL),
    (jobs.stream_zone_revenue_hourly, jobs.STREAM_ZONE_REVENUE_HOURLY_SQL),
    (jobs.stream_to_table, jobs.STREAM_TO_TABLE_SQL),
    (jobs.branch_records, jobs.BRANCH_BY_AMOUNT_SQL),
    (jobs.zone_count_changelog, jobs.ZONE_COUNT_CHANGELOG_SQL),
    (jobs.stream_dropoff_pickup_join, jobs.STREAM_DROPOFF_PICKUP_JOIN_SQL),
    (jobs.decode_green_events, jobs.DECODE_GREEN_EVENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, job, sql):
    assert_same(job(spark, sf), sf, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)
