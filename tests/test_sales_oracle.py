"""Sales reports against their DuckDB statements, on the shared tables and
on the odd copy (nulls, repeated rows and keys)."""

import os

import pytest

from docstage.plans import sales as S
from tests.oracle import compare, duck

REPORTS = [
    "sales_by_product_code", "sales_by_category", "sales_by_brand", "daily_sales", "monthly_sales_by_seller",
    "sales_by_warehouse", "customer_sales_summary", "top_products_per_month", "top_customers_by_revenue",
    "customer_running_revenue", "monthly_sales_growth", "seller_monthly_rank", "customer_month_cohorts",
    "basket_pairs", "discount_tax_summary", "lapsed_customers", "line_arithmetic_mismatch",
    "backdated_invoices", "city_sales", "product_stock_valuation",
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql(spark, data_dir, scale, name):
    folder = os.path.join(data_dir, scale)
    df = getattr(S, name)(spark, folder)
    ok, msg = compare(df, duck(folder), getattr(S, name.upper() + "_SQL"))
    assert ok, msg


def test_reports_from_written_sales_rows(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    written = S.sales_rows(spark, folder)
    assert S.daily_sales(spark, folder, sales=written.limit(0)).count() == 0
    con = duck(folder)
    for name in ("daily_sales", "sales_by_category", "basket_pairs"):
        ok, msg = compare(getattr(S, name)(spark, folder, sales=written), con, getattr(S, name.upper() + "_SQL"))
        assert ok, (name, msg)
