"""Forecasts, baskets, stock lots, customers at the time, and trips against time and places."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tablewright.operators.sequences import next_known, running_total
from tablewright.plans import capacity, customers, demand, stock_lots
from tests.oracle import assert_same, duck

CASES = {
    "bought_together": (demand.run_sales_bought_together, demand.BOUGHT_TOGETHER_SQL),
    "trace_lots": (stock_lots.run_stock_trace_lots, stock_lots.TRACED_LOTS_SQL),
    "customer_as_of": (customers.run_orders_customer_as_of, customers.ORDERS_WITH_CUSTOMER_SQL),
    "customer_cohorts": (customers.run_sales_customer_cohorts, customers.CUSTOMER_COHORTS_SQL),
    "away_by_day": (capacity.run_travel_away_by_day, capacity.AWAY_BY_DAY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, name, folder):
    job, sql = CASES[name]
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), duck(path), sql)


# -- demand --------------------------------------------------------------------
def test_pairs_of_split_baskets(spark, sf0001, monkeypatch):
    monkeypatch.setattr(demand, "BASKET_PART", 2)
    got = demand.run_sales_bought_together(spark, sf0001, min_orders=1)
    assert_same(got, duck(sf0001), demand.BOUGHT_TOGETHER_SQL.replace(">= 3", ">= 1"))


def test_lift_of_a_pair(spark):
    """100 baskets: 20 hold product 1, 10 hold product 2 and 4 hold both."""
    lines = [(n, 1) for n in range(20)] + [(n, 2) for n in range(16, 26)] + [(n, 3) for n in range(100)] + [(n, 77) for n in range(200)]
    details = spark.createDataFrame(lines + lines[:5], "order_id BIGINT, product_id BIGINT")
    products = spark.createDataFrame([(1,), (2,), (3,)], "product_id BIGINT")
    found = {tuple(r)[:2]: tuple(r)[2:] for r in demand.bought_together(products, details, 1).collect()}
    assert found[(1, 2)] == (4, 20, 10, 2.0) and set(found) == {(1, 2), (1, 3), (2, 3)}


def test_forecast_beats_the_month_before(spark, sf001):
    con = duck(sf001)
    sold = """SELECT p.product_id, coalesce(sum(l.quantity), 0) FROM products p LEFT JOIN (
        SELECT DISTINCT ON (detail_id) d.* FROM order_details d JOIN (
          SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY modified_at DESC) = 1) h
        ON h.order_id = d.order_id WHERE date_trunc('month', h.ordered_on) = DATE '{}') l ON l.product_id = p.product_id GROUP BY 1"""
    for month, before in ((dt.date(2013, 1, 1), dt.date(2012, 12, 1)), (dt.date(2013, 9, 1), dt.date(2013, 8, 1)), (dt.date(2014, 6, 1), dt.date(2014, 5, 1))):
        real, last = (dict(con.execute(sold.format(m)).fetchall()) for m in (month, before))
        forecast = dict(demand.run_sales_forecast_demand(spark, sf001, month).collect())
        assert set(forecast) == set(real) and min(forecast.values()) >= 0
        assert sum(abs(forecast[p] - real[p]) for p in real) < 0.95 * sum(abs(last[p] - real[p]) for p in real)


def test_later_orders_do_not_change_a_forecast(spark, sf0001):
    products, headers, details = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("products", "order_headers", "order_details"))
    month = dt.date(2013, 6, 1)
    later = headers.where(F.col("ordered_on") >= F.lit(month)).select("order_id")
    earlier = headers.join(later, "order_id", "left_anti")
    known = sorted(demand.forecast_demand(products, earlier, details, month).collect())
    assert known == sorted(demand.forecast_demand(products, headers, details, month).collect())
    assert {r.forecast for r in demand.forecast_demand(products, headers, details, dt.date(2011, 6, 1)).collect()} == {0.0}


# -- stock ---------------------------------------------------------------------
def test_lots_are_issued_first_in_first_out(spark, monkeypatch):
    """Receipts of 10 and 5 units, then issues of 4 and 8; and a product issued before it is received."""
    monkeypatch.setattr(stock_lots, "PART_UNITS", 4)
    day = lambda n: dt.datetime(2014, 6, n, 12)
    moves = [(1, 7, 1, 10, day(1)), (1, 7, 2, 5, day(2)), (1, 7, 3, -4, day(3)), (1, 7, 4, -8, day(5)), (1, 8, 5, -3, day(1)), (1, 8, 6, 2, day(4)), (1, 8, 7, 0, day(4))]
    df = spark.createDataFrame(moves, "warehouse_id INT, product_id BIGINT, move_id BIGINT, quantity INT, moved_at TIMESTAMP_NTZ")
    found = {tuple(r)[1:] for r in stock_lots.trace_lots(df, dt.date(2014, 7, 1)).collect()}
    assert found == {(7, 1, 3, 4, 2), (7, 1, 4, 6, 4), (7, 2, 4, 2, 3), (7, 2, None, 3, 29), (8, 6, 5, 2, -3), (8, None, 5, 1, None)}


def test_sequences_cross_their_parts(spark):
    rows = [(g, n // 3, n, (n * 7) % 5 + 1, "x" + str(n) if n % 4 == 3 else None) for g in (1, 2) for n in range(12 + g)]
    df = spark.createDataFrame(rows, "g INT, part INT, n INT, v BIGINT, mark STRING")
    totals = {(r.g, r.n): r.total for r in running_total(df, "v", ["g"], "part", ["n"], "total").collect()}
    marks = {(r.g, r.n): r.mark for r in next_known(df, ["mark"], ["g"], "part", ["n"]).collect()}
    for g, _, n, *_ in rows:
        own = [r for r in rows if r[0] == g]
        assert totals[g, n] == sum(r[3] for r in own if r[2] <= n)
        assert marks[g, n] == next((r[4] for r in own if r[2] >= n and r[4]), None)


def test_carried_values_never_read_a_part_again(spark):
    """A window up to the end of its part reads what is left of it for every row."""
    df = spark.createDataFrame([(1, 1, 1, None)], "g INT, part INT, n INT, mark STRING")
    plan = next_known(df, ["mark"], ["g"], "part", ["n"])._jdf.queryExecution().optimizedPlan().toString()
    assert "unboundedpreceding" in plan and "unboundedfollowing" not in plan


# -- customers -------------------------------------------------------------------
def test_an_order_gets_the_version_of_its_day(spark):
    t = lambda *d: dt.datetime(*d, 15)
    versions = [(1, "A", t(2012, 1, 5)), (1, "B", t(2013, 3, 1)), (1, "B2", t(2013, 3, 1) + dt.timedelta(hours=1)), (2, "C", t(2014, 1, 1))]
    persons = spark.createDataFrame([(p, "F", "L", None, c, "BA", at) for p, c, at in versions], "person_id BIGINT, first_name STRING, last_name STRING, email STRING, city STRING, country_code STRING, modified_at TIMESTAMP_NTZ")
    orders = [(1, dt.date(2013, 2, 28), 1), (2, dt.date(2013, 3, 1), 1), (3, dt.date(2013, 3, 1), 2), (4, dt.date(2013, 3, 1), 9), (5, dt.date(2012, 1, 4), 1)]
    headers = spark.createDataFrame([(*o, None, t(2014, 1, 1)) for o in orders], "order_id BIGINT, ordered_on DATE, customer_id BIGINT, total_due DECIMAL(19,4), modified_at TIMESTAMP_NTZ")
    found = customers.orders_with_customer(headers, persons).collect()
    assert {r.order_id: r.city for r in found} == {1: "A", 2: "B2", 3: None, 4: None, 5: None}


def test_a_quarter_of_the_customers_comes_back(spark):
    """Of four customers of January, one orders again in March; a corrected order counts once."""
    at = dt.datetime(2014, 6, 1)
    orders = [(n, n, dt.date(2013, 1, 3 * n), D(10), at) for n in (1, 2, 3, 4)]
    orders += [(5, 4, dt.date(2013, 3, 31), D(1), at), (5, 4, dt.date(2013, 3, 31), D(7), at + dt.timedelta(1)), (6, 5, dt.date(2013, 3, 1), D(2), at)]
    df = spark.createDataFrame(orders, "order_id BIGINT, customer_id BIGINT, ordered_on DATE, total_due DECIMAL(19,4), modified_at TIMESTAMP_NTZ")
    jan, mar = dt.date(2013, 1, 1), dt.date(2013, 3, 1)
    assert {tuple(r) for r in customers.customer_cohorts(df).collect()} == {(jan, 0, 4, 1.0, 4, D(40)), (jan, 2, 1, 0.25, 1, D(7)), (mar, 0, 1, 1.0, 1, D(2))}


# -- trips -----------------------------------------------------------------------
def test_travellers_away(spark):
    d = lambda n: dt.date(2014, 5, n)
    trips = spark.createDataFrame([(1, d(1), d(3)), (2, d(3), d(4)), (3, d(9), d(9)), (4, d(1), None), (5, d(4), d(1)), (6, d(1), d(9))], "trip_id BIGINT, departs DATE, returns DATE")
    bookings = spark.createDataFrame([(1, 4, 2), (1, 4, 0), (2, 5, 0), (3, 15, 0), (4, 9, 9), (5, 9, 9)], "trip_id BIGINT, adults INT, children INT")
    found = sorted(tuple(r) for r in capacity.away_by_day(trips, bookings).collect())
    assert found == [(d(1), 1, 10, False), (d(2), 1, 10, False), (d(3), 2, 15, True), (d(4), 1, 5, False), (d(9), 1, 15, True)]


def test_bookings_within_capacity_equal_a_sequential_run(spark, sf001):
    got = {(r.trip_id, r.client_id): (r.confirmed, r.free) for r in capacity.run_travel_fill_trips(spark, sf001).collect()}
    con = duck(sf001)
    free = dict(con.execute("SELECT trip_id, capacity FROM trip_capacities").fetchall())
    by_trip = defaultdict(list)
    for trip, client, at, adults, children in con.execute(f"SELECT trip_id, client_id, booked_at, adults, children FROM ({capacity.ACCEPTED_BOOKINGS_SQL}) b").fetchall():
        by_trip[trip].append((at, client, max(0, adults + children)))
    expected = {}
    for trip, requests in by_trip.items():
        left = free.get(trip)
        for _, client, party in sorted(requests):
            fits = left is None or party <= left
            left = left - party if fits and left is not None else left
            expected[trip, client] = (fits, left)
    assert got == expected and {fits for fits, _ in got.values()} == {True, False}


def test_smaller_parties_may_still_fit(spark):
    at = lambda n: dt.datetime(2014, 5, n)
    requests = [(1, 1, at(1), 4, 2), (1, 2, at(2), 5, 0), (1, 3, at(3), 4, 0), (2, 1, at(1), 900, 0), (3, 1, at(1), 0, -1)]
    df = spark.createDataFrame(requests, "trip_id BIGINT, client_id BIGINT, booked_at TIMESTAMP_NTZ, adults INT, children INT")
    places = spark.createDataFrame([(1, 10), (2, None), (3, 0)], "trip_id BIGINT, capacity INT")
    found = {(r.trip_id, r.client_id): (r.confirmed, r.free) for r in capacity.fill_trips(df, places).collect()}
    assert found == {(1, 1): (True, 4), (1, 2): (False, 4), (1, 3): (True, 0), (2, 1): (True, None), (3, 1): (True, 0)}
