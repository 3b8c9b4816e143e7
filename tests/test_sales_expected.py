"""Sales jobs against their expected-result SQL in DuckDB, on the sf0.01 tables."""

from __future__ import annotations

import pytest

from quarry.plans import sales
from tests.conftest import assert_same

CASES = [
    (sales.sales_grand_totals, sales.SALES_GRAND_TOTALS_SQL),
    (sales.latest_line_version, sales.LATEST_LINE_VERSION_SQL),
    (sales.refund_lines, sales.REFUND_LINES_SQL),
    (sales.customer_order_sequence, sales.CUSTOMER_ORDER_SEQUENCE_SQL),
    (sales.days_since_previous_order, sales.DAYS_SINCE_PREVIOUS_ORDER_SQL),
    (sales.product_daily_rank, sales.PRODUCT_DAILY_RANK_SQL),
    (sales.customer_region_dense_rank, sales.CUSTOMER_REGION_DENSE_RANK_SQL),
    (sales.top_products_per_region, sales.TOP_PRODUCTS_PER_REGION_SQL),
    (sales.amount_fill_mean, sales.AMOUNT_FILL_MEAN_SQL),
    (sales.amount_standardized, sales.AMOUNT_STANDARDIZED_SQL),
    (sales.lines_with_product, sales.LINES_WITH_PRODUCT_SQL),
    (sales.catalog_sales_coverage, sales.CATALOG_SALES_COVERAGE_SQL),
    (sales.orphan_product_lines, sales.ORPHAN_PRODUCT_LINES_SQL),
    (sales.product_region_grid, sales.PRODUCT_REGION_GRID_SQL),
    (sales.lines_with_customer, sales.LINES_WITH_CUSTOMER_SQL),
    (sales.buying_customers, sales.BUYING_CUSTOMERS_SQL),
    (sales.customer_lifetime_value, sales.CUSTOMER_LIFETIME_VALUE_SQL),
    (sales.customer_feature_table, sales.CUSTOMER_FEATURE_TABLE_SQL),
    (sales.sales_rollup, sales.SALES_ROLLUP_SQL),
    (sales.monthly_category_pivot, sales.MONTHLY_CATEGORY_PIVOT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sf01, sql)
