"""Physical plans: filters reach the scan, no Python runs per row, and no
window sorts a whole fact table into one partition."""

from tablewright.operators.versions import current_persons
from tablewright.plans import bank, sales, travel
from tablewright.sources import read_source


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_year_filter_reaches_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    orders = sales.load_orders_rows(read_source(spark, sf001, "order_headers"), 2014)
    text = plan_text(orders)
    assert "GreaterThanOrEqual(ordered_on,2014-01-01)" in text and "LessThan(ordered_on,2015-01-01)" in text


def test_scans_read_only_needed_columns(spark, sf001):
    report = travel.trip_totals(read_source(spark, sf001, "bookings"))
    text = plan_text(report)
    assert "ReadSchema: struct<trip_id:bigint,adults:int,children:int>" in text


def test_no_python_and_no_global_window(spark, sf001):
    r = lambda t: read_source(spark, sf001, t)
    plans = [
        bank.client_activity(r("persons"), r("accounts"), r("payments")),
        current_persons(r("persons")),
        sales.load_lines_rows(r("order_details"), sales.load_orders_rows(r("order_headers"), 2014), r("products")),
        travel.screen_bookings(r("bookings"), r("persons"), r("trips")),
    ]
    for df in plans:
        text = plan_text(df)
        assert "PythonUDF" not in text and "EvalPython" not in text and "ArrowEvalPython" not in text
        assert "Window" not in text
        assert "SinglePartition" not in text
