"""Streaming jobs: final tables against expected-result SQL, restarts, and bounded lateness."""

from __future__ import annotations


import pytest

from quarry.plans.events import EVENTS_SQL
from quarry.streaming import jobs
from tests.conftest import assert_same, duck_rows

CASES = [
    (jobs.realtime_events_load, jobs.REALTIME_EVENTS_LOAD_SQL),
    (jobs.stream_event_dedup, jobs.STREAM_EVENT_DEDUP_SQL),
    (jobs.sliding_event_counts, jobs.SLIDING_EVENT_COUNTS_SQL),
    (jobs.realtime_user_totals, jobs.REALTIME_USER_TOTALS_SQL),
    (jobs.stream_purchases_enriched, jobs.STREAM_PURCHASES_ENRICHED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_final_table_matches_expected_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sf01, sql)


def test_window_counts_close_all_but_the_last_windows(spark, sf01):
    got = {(r.window_start, r.user_id, r.event_type): r.event_count
           for r in jobs.realtime_window_counts(spark, sf01).collect()}
    want = duck_rows(sf01, f"""WITH {EVENTS_SQL}
        SELECT time_bucket(INTERVAL 5 MINUTE, event_timestamp) AS ws, user_id, event_type, count(*)
        FROM events GROUP BY 1, 2, 3""")
    latest = duck_rows(sf01, f"WITH {EVENTS_SQL} SELECT max(event_timestamp) FROM events")[0][0]
    import datetime as dt
    closed = [w for w in want if w[0] + dt.timedelta(minutes=15) <= latest]
    assert len(got) >= len(closed) > 0
    for ws, user, etype, n in closed:
        assert got.get((ws.replace(tzinfo=None) if ws.tzinfo else ws, user, etype)) == n or \
            got.get((ws, user, etype)) == n


def test_streaming_lateness_report_equals_batch_on_closed_hours(spark, sf01):
    import tempfile

    from quarry.plans import events
    base = tempfile.mkdtemp(prefix="quarry-late-")
    target = jobs.StreamTarget(f"{base}/data", f"{base}/checkpoint")
    jobs.run_to_end(jobs.start_late_event_report(spark, jobs.bus_source(sf01), target))
    streamed = {r.hour_start: tuple(r)[1:] for r in spark.read.parquet(target.path).collect()}
    batch = {r.hour_start: tuple(r)[1:] for r in events.late_event_report(spark, sf01).collect()}
    assert streamed and set(streamed) < set(batch)
    for hour, values in streamed.items():
        assert values == batch[hour]
    assert len(batch) - len(streamed) <= 2  # the hours still open at the end of the stream
