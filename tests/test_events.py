"""Batch event jobs against expected-result SQL, with brute-force checks for the approximate ones."""

from __future__ import annotations

import pytest

from quarry.plans import events
from tests.conftest import assert_same, duck_rows

CASES = [
    (events.first_delivery_per_event, events.FIRST_DELIVERY_PER_EVENT_SQL),
    (events.next_user_event, events.NEXT_USER_EVENT_SQL),
    (events.user_running_event_count, events.USER_RUNNING_EVENT_COUNT_SQL),
    (events.purchase_view_attribution, events.PURCHASE_VIEW_ATTRIBUTION_SQL),
    (events.user_sessions, events.USER_SESSIONS_SQL),
    (events.late_event_report, events.LATE_EVENT_REPORT_SQL),
    (events.event_type_one_hot, events.EVENT_TYPE_ONE_HOT_SQL),
    (events.event_properties_flatten, events.EVENT_PROPERTIES_FLATTEN_SQL),
    (events.purchased_item_counts, events.PURCHASED_ITEM_COUNTS_SQL),
    (events.event_funnel_daily, events.EVENT_FUNNEL_DAILY_SQL),
    (events.event_payload_json_scan, events.EVENT_PAYLOAD_JSON_SCAN_SQL),
    (events.bus_quarantine_report, events.BUS_QUARANTINE_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sf01, sql)


def test_daily_unique_users_within_five_percent(spark, sf01):
    got = {r.day: (r.events, r.approx_users) for r in events.daily_unique_users_approx(spark, sf01).collect()}
    want = duck_rows(sf01, f"""WITH {events.EVENTS_SQL}
        SELECT CAST(timezone('UTC', event_timestamp) AS DATE), count(*), count(DISTINCT user_id) FROM events GROUP BY 1""")
    assert len(got) == len(want)
    for day, n, users in want:
        assert got[day][0] == n
        assert abs(got[day][1] - users) <= 0.05 * users
