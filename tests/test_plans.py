"""Physical plans of the heavy marts: filters reach the scan, no Python evaluation, no cartesian product."""

import datetime as dt

import pytest

from cartwheel.plans import churn, cohort, monthly, rfm
from cartwheel.sources.tables import RetailSource


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def source(spark, sf001):
    return RetailSource(spark, sf001)


def test_mart_plans_stay_in_the_jvm(source):
    plans = [
        rfm.rfm_snapshot(source.orders(), source.customers(), source.payments(), dt.date(2018, 9, 30)),
        cohort.cohort_retention(source.orders(), source.customers()),
        monthly.delivery_performance_monthly(source.orders()),
        monthly.category_sales_monthly(source.orders(), source.items(), source.products()),
        churn.churn_ml_dataset(source.orders(), source.customers(), source.items(), source.reviews()),
    ]
    for df in plans:
        text = _plan(df)
        assert "CartesianProduct" not in text
        assert "EvalPython" not in text


def test_status_filter_is_pushed_to_the_order_scan(source):
    df = monthly.delivery_performance_monthly(source.orders())
    text = _plan(df)
    assert "PushedFilters: [IsNotNull(order_status), EqualTo(order_status,delivered)]" in text
    assert "order_approved_at" not in text  # unused columns are pruned from the scan
