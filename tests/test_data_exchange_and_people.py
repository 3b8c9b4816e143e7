"""Jobs across systems and channels: against expected-result SQL, and on small tables built here."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from quarry.operators.incremental import LOAD
from quarry.plans import exchange, history, people, shopping, store_files, stores
from quarry.sources.files import FileStore
from quarry.streaming import searches, topics
from tests.conftest import assert_same

CASES = [
    (exchange.sales_csv_exchange, exchange.SALES_CSV_EXCHANGE_SQL),
    (history.sales_table_merge_history, history.SALES_TABLE_MERGE_HISTORY_SQL),
    (people.customer_erasure, people.CUSTOMER_ERASURE_SQL),
    (shopping.products_bought_together, shopping.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (shopping.customer_cohort_retention, shopping.CUSTOMER_COHORT_RETENTION_SQL),
    (store_files.store_quarantine_repair, store_files.STORE_QUARANTINE_REPAIR_SQL),
    (store_files.store_late_file_replay, store_files.STORE_LATE_FILE_REPLAY_SQL),
    (searches.search_terms_hourly, searches.SEARCH_TERMS_HOURLY_SQL),
    (topics.event_topic_routing, topics.EVENT_TOPIC_ROUTING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sf01, sql)


def test_csv_keeps_every_text_and_number(spark):
    texts = [None, "", " ", "a,b", '"', 'x""y', "\\", "\\N", "\\n", "a\nb", "\\\n", "\r\n", "é ü", "#", " a ", "null"]
    numbers = [float("nan"), float("inf"), -float("inf"), 0.1 + 0.2, 5e-324, None]
    rows = [(i, t, numbers[i % len(numbers)], dt.datetime(2024, 1, 1, 0, 0, 0, i)) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "i int, t string, x double, at timestamp")
    store = FileStore(tempfile.mkdtemp(prefix="quarry-csv-"))
    exchange.write_csv(df, store, "t")
    back = exchange.scan_csv(spark, store, "t", df.schema)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))
    wrong = exchange.scan_csv(spark, store, "t", spark.createDataFrame([], "i int, t int, x double, at timestamp").schema)
    with pytest.raises(Exception, match="MALFORMED"):
        wrong.collect()


def account(customer_id, name, email, day, updated, points=None, country=None):
    return (customer_id, name, email, country, "retail", dt.date(2024, 1, day), points, False, dt.datetime(2024, 2, updated))


ACCOUNTS = ("customer_id string, full_name string, email string, country string, segment string, signup_date date, "
            "loyalty_points long, is_active boolean, updated_at timestamp")


def test_people_are_linked_through_chains(spark):
    # Made-up accounts: C1 and A1 share an email, A1 and C2 a name and day; C3 and C4 share only an empty email.
    database = spark.createDataFrame([
        account("C1", "Ann Lee", "ANN@x.org ", 1, 3, 5), account("C2", "ann  l.", "b@x.org", 2, 9, None, " "),
        account("C3", "Bo", "", 4, 1), account("C4", "Cy", "", 4, 1)], ACCOUNTS)
    app = spark.createDataFrame([account("A1", " Ann L.", "ann@x.org", 2, 5, 7, "SE")], ACCOUNTS)
    store = FileStore(tempfile.mkdtemp(prefix="quarry-people-"))
    rows = {r.master_id: r for r in people.merge_people(database, app, store, "ids").collect()}
    assert set(rows) == {"A1", "C3", "C4"}
    ann = rows["A1"]
    assert (ann.account_count, ann.full_name, ann.email, ann.country, ann.loyalty_points) == (3, "ann  l.", "b@x.org", "SE", 12)
    assert rows["C3"].email is None and rows["C3"].loyalty_points is None
    assert {r.customer_id: r.master_id for r in store.read(spark, "ids").collect()}["C2"] == "A1"


def test_repair_moves_lines_once(spark):
    # Made-up export lines: header, valid, US date, decimal comma, both, impossible date, not a number.
    body = ["h", "T1,2024-11-01,P,C,1,1,N", "T2,11/05/2024,P,C,1,1,N", 'T3,2024-11-01,P,C,"12,50",1,N',
            'T4,11/05/2024,P,C,"-1,5",1,N', "T5,13/45/2024,P,C,1,1,N", "T6,11/05/2024,P,C,N/A,1,N"]
    lines = spark.createDataFrame([("f", i + 1, x) for i, x in enumerate(body)], "file_path string, line_number long, line string")
    store = FileStore(tempfile.mkdtemp(prefix="quarry-repair-"))
    stores.ingest_store_csv(lines, store, "rows", "quarantine")
    for _ in range(2):
        rows = {r.transaction_id: r for r in store_files.repair_quarantine(spark, store, "rows", "quarantine").collect()}
        assert {k: r.repair for k, r in rows.items()} == {"T1": None, "T2": "date", "T3": "amount", "T4": "date,amount"}
        assert sorted(r.line_number for r in store.read(spark, "quarantine").collect()) == [6, 7]
    assert rows["T4"].amount == -1.5 and rows["T4"].transaction_date == dt.date(2024, 11, 5)


def test_late_files_update_their_day_and_old_files_stay(spark):
    line = "T{0},2024-11-0{1},P,C{0},1,1,N".format
    files = {"a": [line(1, 1)], "b": [line(2, 2)], "c": [line(3, 1), line(1, 1)]}  # made up; c is late for day 1
    lines = spark.createDataFrame([(f, i + 2, x) for f, xs in files.items() for i, x in enumerate(xs)],
                                  "file_path string, line_number long, line string")
    landings = spark.createDataFrame([(f, dt.datetime(2024, 11, i + 3)) for i, f in enumerate("abc")],
                                     "file_path string, landed_at timestamp")
    replay = store_files.StoreFileReplay(tempfile.mkdtemp(prefix="quarry-replay-"))

    def days():
        return {r.transaction_date.day: (r.quantity_sum, r.first_landed_at.day, r.last_landed_at.day)
                for r in replay.read(spark).collect()}

    replay.load(lines, landings.where("file_path < 'c'"), 0)
    assert days() == {1: (1, 3, 3), 2: (1, 4, 4)}
    kept = set(replay.totals.rows(spark).inputFiles())
    for number in (1, 1, 2):  # a load applied twice, and its files announced again
        replay.load(lines, landings.where("file_path = 'c'"), number)
        assert days() == {1: (2, 3, 5), 2: (1, 4, 4)}
    assert kept < set(replay.totals.rows(spark).inputFiles())
    assert {r[LOAD] for r in replay.totals.rows(spark).collect()} == {0, 1}


def test_every_version_of_the_sales_table_stays_readable(spark):
    def row(load, day, amount, minute=0):
        return ("T1", 1, dt.date(2024, 1, day), "P", "C", amount, 1, "N", dt.datetime(2024, 2, load, 0, minute))

    raw = spark.createDataFrame(
        [row(1, 1, 5.0), row(2, 1, None), row(3, 2, 7.0), row(3, 2, 8.0, 1), row(3, 2, float("nan"), 1)],
        "transaction_id string, line_no int, transaction_date date, product_id string, customer_id string, "
        "amount double, quantity long, region string, ingested_at timestamp")
    table = history.SalesHistory(FileStore(tempfile.mkdtemp(prefix="quarry-history-")), "sales")
    table.write(raw)
    assert [[r.amount for r in table.as_of(spark, v).collect()] for v in (1, 2, 3)] == [[5.0], [], [8.0]]
    assert sorted((r.version, r.transaction_date.day, float(r.revenue)) for r in table.daily(spark).collect()) == [
        (1, 1, 5.0), (3, 2, 8.0)]
