"""Marts about persons share one join of orders and accounts."""

import datetime as dt

from cartwheel.operators.ranking import materialize
from cartwheel.plans.orders import base_orders, delivered_orders, loose_history_orders, person_orders
from cartwheel.sources.tables import RetailSource
from tests.conftest import normalized

DAY = dt.date(2018, 6, 1)


def test_placed_orders_give_the_same_rows_without_another_join(spark, odd_dir):
    source = RetailSource(spark, odd_dir)
    orders, customers = source.orders(), source.customers()
    placed = materialize(person_orders(orders, customers))
    for function, more in ((delivered_orders, ()), (base_orders, ()), (loose_history_orders, (DAY,))):
        found = function(placed, customers, *more)
        assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
        assert normalized(found.collect()) == normalized(function(orders, customers, *more).collect())
