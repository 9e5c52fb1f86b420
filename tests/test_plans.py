"""Plan checks: every job stays in the JVM and never crosses two inputs without keys."""

import pytest
from stockroom.plans import totals
from tests.conftest import clean_frame
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct",
             "BroadcastNestedLoopJoin")


def test_line_totals_need_no_sort_of_the_lines(spark):
    line = dict(inventory_id="1_A_10", store=1, brand=10, size="1L", sales_price="2.50", sales_dollars="5.00", sales_quantity=2,
                sales_date="2016-01-05", vendor_no=7)
    sales = clean_frame(spark, "sales_log", [line | {"description": text} for text in ("Gin", "Gin", "Dry Gin", None)])
    found = totals.sales_totals(sales)
    assert "SortAggregate" not in found._jdf.queryExecution().executedPlan().toString()
    assert {(r.description, r.quantity, r.lines) for r in found.collect()} == {("Gin", 4, 2), ("Dry Gin", 2, 1), (None, 2, 1)}
