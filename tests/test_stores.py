"""Store CSV jobs against expected-result SQL, plus made-up lines with every kind of fault."""

from __future__ import annotations

import pytest

from quarry.plans import stores
from tests.conftest import assert_same

CASES = [
    (stores.store_csv_ingest, stores.STORE_CSV_INGEST_SQL),
    (stores.store_file_audit, stores.STORE_FILE_AUDIT_SQL),
    (stores.all_channel_sales, stores.ALL_CHANNEL_SALES_SQL),
    (stores.store_vs_online_daily, stores.STORE_VS_ONLINE_DAILY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sf01, sql)


def test_line_faults(spark):
    # Made-up export lines covering each fault the parser must recognise.
    header = "transaction_id,transaction_date,product_id,customer_id,amount,quantity,region"
    body = [
        "T1,2024-11-01,P1,C1,10.50,2,North",            # valid
        'T2,2024-11-01,P2,,-3,1,"East, Outlet 7"',      # valid: empty customer, quoted comma, refund
        "T3,2024-11-01,P3,C3,10.5,2\r",                  # six fields
        'T4,2024-11-01,"P4,C4,1,1,West',                 # unclosed quote
        'T5,2024-11-01,P5,C5,"12,50",1,West',            # decimal comma
        "T6,11/05/2024,P6,C6,1.00,1,West",               # other date format
        "T7,2024-11-01,P7,C7,N/A,1,West",                # amount not a number
        "T8,2024-02-30,P8,C8,1.00,1,West",               # impossible date
        "",                                              # empty line: skipped
        "T9,2024-11-01,P9,C9,1.00,1.5,",                 # non-integer quantity
        "T10,2024-11-01,P10,C10,7,3,\r",                 # valid, empty region, carriage return
    ]
    rows = [("f.csv", 1, "﻿" + header)] + [("f.csv", i + 2, line) for i, line in enumerate(body)]
    lines = spark.createDataFrame(rows, "file_path string, line_number long, line string")
    parsed = {r.line_number: r for r in stores.parse_store_lines(lines).collect()}
    valid = sorted(n for n, r in parsed.items() if r.reason is None)
    assert valid == [2, 3, 12]
    assert 10 not in parsed
    assert parsed[3].customer_id is None and parsed[3].region == "East, Outlet 7" and parsed[3].amount == -3.0
    assert parsed[12].region is None and parsed[12].quantity == 3
    audit = stores.file_audit(lines).collect()[0]
    assert (audit.data_lines, audit.valid_rows, audit.bad_lines, audit.has_bom, audit.repeats_other) == \
        (10, 3, 7, True, False)
