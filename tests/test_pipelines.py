"""Worked cases of the pipelines on small tables built here (names and
amounts are made up for the tests)."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F
from tablewright.plans import attendance, bank, people, sales, travel

T0 = dt.datetime(2017, 6, 20, 12, 0, 0)
PERSON_DDL = (
    "person_id BIGINT, title STRING, first_name STRING, middle_name STRING, last_name STRING, contact_name STRING, "
    "job_title STRING, email STRING, phones ARRAY<STRING>, city STRING, country_code STRING, zip STRING, "
    "account_number STRING, card STRUCT<number: STRING, type: STRING, exp_month: INT, exp_year: INT>, "
    "modified_at TIMESTAMP_NTZ"
)


def person(pid, first="F", last="L", contact=None, city="Town", phones=("555-0101",), email=None, card=None, title=None):
    return (pid, title, first, None, last, contact, None, email, list(phones), city, "BA", None, None, card, T0)


def persons_df(spark, rows):
    return spark.createDataFrame(rows, PERSON_DDL)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def split(screened, columns=None):
    """Valid rows of a screened feed, and the others with their reason."""
    valid = screened.where("reason IS NULL")
    return valid.select(*columns) if columns else valid, screened.where("reason IS NOT NULL")


# -- travel ----------------------------------------------------------------------
@pytest.fixture(scope="module")
def travel_tables(spark):
    trips = spark.createDataFrame(
        [
            (2, "A-10", "Lake tour", "20190801", "2019-10-01", D("40.00"), None),
            (8, "A-11", "City walk", "1/10/2019", "15/10/2019", D("80.50"), None),
            (9, "A-12", "Ski week", "20/12/2018", "01/01/2019", D("310.00"), None),
        ],
        "trip_id BIGINT, code STRING, name STRING, departs STRING, returns STRING, price DECIMAL(18,2), description STRING",
    )
    pairs = [(1, 2, 2, 1), (1, 8, 3, 0), (1, 9, 1, 1), (2, 9, 4, 2), (4, 2, 5, 3),
             (6, 8, 2, 2), (7, 9, 1, 0), (8, 8, 6, 1), (8, 2, 3, 0), (10, 8, 1, 4)]
    bookings = spark.createDataFrame(
        [(c, t, T0, T0, a, k) for c, t, a, k in pairs],
        "client_id BIGINT, trip_id BIGINT, booked_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ, adults INT, children INT",
    )
    persons = persons_df(spark, [person(i) for i in range(1, 11)])
    loaded = travel.load_trips_rows(trips)
    accepted, rejected = split(travel.screen_bookings(bookings, persons, trips), travel.BOOKING_COLUMNS)
    return trips, loaded, bookings, accepted, rejected, persons


def test_trip_dates_and_summary(travel_tables):
    _, loaded, _, accepted, rejected, _ = travel_tables
    assert rejected.count() == 0
    s = {r.trip_id: r for r in travel.trip_summary(loaded, accepted).collect()}
    assert (s[2].departs, s[2].returns) == ("01.08.2019", "01.10.2019")
    assert (s[9].departs, s[9].returns) == ("20.12.2018", "01.01.2019")
    assert (s[2].bookings, s[2].adults, s[2].children, s[2].travellers) == (3, 10, 4, 14)
    assert (s[8].bookings, s[8].adults, s[8].children, s[8].travellers) == (4, 12, 7, 19)


def test_discount_and_price_log(travel_tables):
    _, loaded, _, accepted, _, _ = travel_tables
    changed = travel.discount_popular(loaded, accepted)
    assert {r.trip_id: r.price for r in changed.collect()} == {2: D("40.00"), 8: D("72.45"), 9: D("310.00")}
    log = travel.price_log(loaded, changed, travel.popular_trips(loaded, accepted), T0)
    assert rows(log) == [(8, T0, D("80.50"), D("72.45"))]


def test_trip_revenue_reports_discount_without_subtracting(travel_tables):
    _, loaded, _, accepted, _, _ = travel_tables
    r = travel.trip_revenue(loaded, accepted, "A-10 ").collect()
    assert [(x.adult_revenue, x.child_revenue, x.child_discount, x.total) for x in r] == [
        (D("400.00"), D("160.00"), D("80.00"), D("560.00"))
    ]


def test_prune_and_orphan_bookings(spark, travel_tables):
    trips, _, bookings, accepted, _, persons = travel_tables
    kept = travel.prune_clients(persons, accepted)
    assert sorted(r.person_id for r in kept.collect()) == [1, 2, 4, 6, 7, 8, 10]
    # with trips keyed 1, 2 and 3 only the bookings of trip 2 resolve
    trips_123 = spark.createDataFrame([(1,), (2,), (3,)], "trip_id BIGINT")
    ok, bad = split(travel.screen_bookings(bookings, persons, trips_123))
    assert ok.count() == 3 and bad.where(F.col("reason") == "unknown_trip").count() == 7


def test_first_booking_wins(spark, travel_tables):
    trips, _, _, _, _, persons = travel_tables
    later = T0 + dt.timedelta(days=1)
    feed = spark.createDataFrame(
        [(1, 2, later, T0, 1, 1), (1, 2, T0, later, 2, 2), (1, 2, T0, later, 2, 2), (3, 2, T0, T0, 1, None)],
        "client_id BIGINT, trip_id BIGINT, booked_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ, adults INT, children INT",
    )
    ok, bad = split(travel.screen_bookings(feed, persons, trips), travel.BOOKING_COLUMNS)
    assert rows(ok) == [(1, 2, T0, 2, 2)]
    assert sorted(r.reason for r in bad.collect()) == ["already_booked", "missing_children"]


# -- sales and stock ------------------------------------------------------------------
def test_gross_revenue_ignores_discount(spark):
    products = spark.createDataFrame([(1, "P-1", "Bike", "Cycles", D("10.00"))],
                                     "product_id BIGINT, code STRING, name STRING, category STRING, list_price DECIMAL(18,2)")
    lines = spark.createDataFrame(
        [(1, 100, 2, D("10.00"), D("0.50"), D("10.00")), (1, 101, 1, D("12.00"), D("0.00"), D("12.00"))],
        "product_id BIGINT, order_id BIGINT, quantity INT, price DECIMAL(18,2), discount DECIMAL(18,2), amount DECIMAL(18,2)",
    )
    r = sales.sales_by_product(products, lines).first()
    assert (r.quantity, r.revenue) == (3, D("32.00"))
    assert rows(sales.sales_by_code(sales.sales_by_product(products, lines), "p-1 ")) == [(3, D("32.00"))]


def test_stock_adjust(spark):
    products = spark.createDataFrame([(707,), (708,)], "product_id BIGINT")
    moves = spark.createDataFrame(
        [(1, 707, " central ", 200), (1, 707, " central ", 200), (2, 707, "Depot East", 5), (3, 999, "North", 7),
         (4, 708, None, 3)],
        "move_id BIGINT, product_id BIGINT, warehouse STRING, quantity INT",
    )
    stock = sales.initial_stock(products)
    assert stock.count() == 6
    moved, unmatched = sales.matched_moves(stock, moves)
    out = {(r.warehouse_id, r.product_id): r.quantity for r in sales.adjust_stock(stock, moved).collect()}
    assert out[(1, 707)] == 200 and out[(2, 707)] == 0 and out[(3, 707)] == 0 and sum(out.values()) == 200
    assert sorted(r.move_id for r in unmatched.collect()) == [2, 3, 4]


def test_guard_rejects_lost_products(spark):
    products = spark.createDataFrame([(706,), (707,)], "product_id BIGINT")
    assert rows(sales.protect_products(products, products.where("product_id <> 707"))) == [(707,)]


# -- banking ------------------------------------------------------------------------------
def test_client_names_and_emails(spark):
    people_rows = [person(1, contact="Ana Kovac"), person(2, contact="Ana de Luca"), person(3, contact="Ana"),
                   person(4, contact=None, phones=())]
    orders = spark.createDataFrame([(i, dt.date(1996, 5, 1)) for i in range(1, 5)], "customer_id BIGINT, ordered_on DATE")
    out = {r.client_id: r for r in bank.load_clients_rows(persons_df(spark, people_rows), orders, 1996, "x.ba").collect()}
    assert (out[1].first_name, out[1].last_name, out[1].email) == ("Ana", "Kovac", "Ana.Kovac@x.ba")
    assert (out[2].first_name, out[2].last_name, out[2].email) == ("Ana", "de Luca", "Ana.de Luca@x.ba")
    assert (out[3].first_name, out[3].last_name, out[3].email) == ("", "Ana", ".Ana@x.ba")
    assert (out[4].first_name, out[4].email, out[4].phone) == (None, None, None)
    assert {i: r.reason for i, r in out.items()} == {1: None, 2: None, 3: None, 4: "missing_name"}


def test_repeated_emails_and_codes_are_rejected(spark):
    """Of clients with one email and of products with one code, the smallest id is loaded."""
    people_rows = [person(1, contact=None), person(2, contact="ana Kovac"), person(3, contact="Ana Kovac"), person(4, contact="ANA KOVAC")]
    orders = spark.createDataFrame([(i, dt.date(1996, 5, 1)) for i in range(1, 5)], "customer_id BIGINT, ordered_on DATE")
    clients = bank.load_clients_rows(persons_df(spark, people_rows), orders, 1996, "x.ba").collect()
    assert {r.client_id: r.reason for r in clients} == {1: "missing_name", 2: None, 3: "repeated_email", 4: "repeated_email"}

    catalog = [(7, "FR-1 ", "Cycles"), (5, "fr-1", "Cycles"), (6, "FR-1", "Cycles"), (1, "FR-1", None), (8, "FR-2", "Cycles")]
    products = spark.createDataFrame([(i, code, "Frame", sub, "Bikes", D("1.00")) for i, code, sub in catalog],
                                     "product_id BIGINT, product_number STRING, name STRING, subcategory STRING, category STRING, list_price DECIMAL(19,4)")
    headers = spark.createDataFrame([(1, dt.date(2014, 5, 1))], "order_id BIGINT, shipped_on DATE")
    lines = spark.createDataFrame([(1, i) for i, *_ in catalog], "order_id BIGINT, product_id BIGINT")
    offered = sales.load_products_rows(products, headers, lines, 2014).collect()
    assert {r.product_id: r.reason for r in offered} == {5: None, 6: "repeated_code", 7: "repeated_code", 8: None}


def test_open_accounts_one_at_a_time(spark):
    persons = persons_df(spark, [person(1), person(2)])
    requests = spark.createDataFrame(
        [(1, 1, None, "A", "111", D("1.00")), (2, 2, dt.date(2017, 6, 1), "A", "111 ", D("1.00")),
         (3, 9, dt.date(2017, 6, 1), "A", "222", D("1.00")), (4, None, dt.date(2017, 6, 1), "A", "12345678901234567", D("1.00")),
         (5, None, dt.date(2017, 6, 1), "A", "222", D("1.00"))],
        "account_id BIGINT, person_id BIGINT, opened_on DATE, type STRING, number STRING, balance DECIMAL(18,2)",
    )
    ok, bad = bank.open_accounts(requests, persons, dt.date(2017, 6, 20))
    assert sorted((r.account_id, r.opened_on) for r in ok.collect()) == [(1, dt.date(2017, 6, 20)), (5, dt.date(2017, 6, 1))]
    assert {r.account_id: r.reason for r in bad.collect()} == {2: "duplicate_number", 3: "unknown_client", 4: "number_too_long"}


def test_account_summary_shows_na(spark):
    persons = persons_df(spark, [person(1, "Ana", "K"), person(2, "Bo", "L"), person(3, "Cy", "M")])
    accounts = spark.createDataFrame(
        [(10, 1, "77", D("1200.40")), (11, 3, "9", D("-5.00"))],
        "account_id BIGINT, person_id BIGINT, number STRING, balance DECIMAL(18,2)",
    )
    payments = spark.createDataFrame(
        [(7, 11, D("2.50")), (8, 11, D("0.50")), (8, 11, D("0.50"))], "payment_id BIGINT, account_id BIGINT, amount DECIMAL(18,2)"
    )
    out = {r.full_name: (r.account, r.balance, r.total) for r in bank.account_summary(persons, accounts, payments).collect()}
    assert out == {"Ana K": ("77", "1200.40", "N/A"), "Bo L": ("N/A", "N/A", "N/A"), "Cy M": ("9", "-5.00", "3.00")}
    assert [r.full_name for r in bank.account_summary(persons, accounts, payments, "9").collect()] == ["Cy M"]


def test_erase_client(spark):
    persons = persons_df(spark, [person(i) for i in range(1, 6)])
    accounts = spark.createDataFrame([(i, 5 if i in (3, 7) else 1) for i in range(1, 11)], "account_id BIGINT, person_id BIGINT")
    payments = spark.createDataFrame([(1, 3), (2, 4), (3, None)], "payment_id BIGINT, account_id BIGINT")
    ids = spark.createDataFrame([(5,), (99,)], "person_id BIGINT")
    p, a, t = bank.erase_clients(persons, accounts, payments, ids)
    assert (p.count(), a.count(), t.count()) == (4, 8, 2)


# -- attendance and grades ----------------------------------------------------------------------
def test_attendance_report_after_removal(spark):
    # ten made-up students; every one is marked present at three new sessions
    persons = persons_df(spark, [person(100 + i, phones=(f"{i:03d}-555",)) for i in range(10)])
    students = attendance.load_students_rows(persons, 10)
    assert sorted(r.file_no for r in students.collect()) == [f"{i:03d}" for i in range(10)]
    sessions = spark.createDataFrame(
        [(s, dt.date(2014, 6, s), "T", "R", 1) for s in (1, 2, 3)],
        "session_id BIGINT, held_on DATE, teacher STRING, room STRING, subject_id BIGINT",
    )
    subjects = spark.createDataFrame([(1, "DBS", "Databases")], "subject_id BIGINT, code STRING, name STRING")
    marks = attendance.mark_everyone_present(sessions, students)
    assert marks.count() == 30
    req = spark.createDataFrame([(1, 1), (None, 2)], "session_id BIGINT, student_id BIGINT")
    left = attendance.remove_attendance(marks, req)
    report = attendance.attendance_report(left, students, sessions, subjects)
    assert report.count() == 29 and report.where(F.col("subject") != "Databases").count() == 0


def test_grades_once_per_subject_and_student(spark):
    recs = [(1, "DBS", 1, 8, 80), (2, "ALG", 1, 8, 80), (3, "NET", 1, 8, 80), (4, "DBS", 2, 8, 80), (5, "ALG", 5, 7, 70),
            (6, "dbs ", 1, 9, 90), (7, "DBS", 77, 9, 90), (8, "DBS", 3, None, 90)]
    records = spark.createDataFrame(
        [(rid, "grade", sid, code, "S", None, dt.date(2014, 6, 1), None, None, g, p, T0 + dt.timedelta(minutes=rid))
         for rid, code, sid, g, p in recs],
        "record_id BIGINT, kind STRING, student_id BIGINT, subject_code STRING, subject_name STRING, session_id BIGINT, "
        "event_date DATE, teacher STRING, room STRING, grade INT, points INT, recorded_at TIMESTAMP_NTZ",
    )
    persons = persons_df(spark, [person(i) for i in (1, 2, 3, 5)])
    subjects = attendance.load_subjects_rows(records)
    ok, bad = split(people.screen_grades(records, persons, subjects))
    assert ok.count() == 5
    assert sorted(r.reason for r in bad.collect()) == ["already_graded", "missing_grade", "unknown_student"]


# -- cards ---------------------------------------------------------------------------------------
def test_card_search_cases(spark):
    holders = spark.createDataFrame(
        [(1, "Kovac", "Ana", "1", "Vista"), (2, "kovac ", "Bo", "2", "Vista"), (3, "Li", "Ana", "3", "Meridian")],
        "person_id BIGINT, last_name STRING, first_name STRING, card_number STRING, card_type STRING",
    )
    assert sorted(r.person_id for r in people.cards_search(holders, "KOVAC", "Ana").collect()) == [1, 2]
    assert people.cards_search(holders, None, "Ana").count() == 0
    assert people.cards_search(holders, None, "", None).count() == 3
    assert people.cards_search(holders, "", None, "").count() == 3


def test_people_by_title(spark):
    persons = persons_df(spark, [person(1, title="Mr."), person(2, title="MR."), person(3, title="mr"), person(4, title="Mrs."),
                                 person(5)])
    assert sorted(r.person_id for r in people.people_by_title(persons, "Mr.").collect()) == [1, 2]


def test_erase_cards(spark):
    holders = spark.createDataFrame([(1, "11", "V", 1, 2020), (2, "22 ", "V", 1, 2020), (3, None, "V", 1, 2020)],
                                    "person_id BIGINT, card_number STRING, card_type STRING, exp_month INT, exp_year INT")
    req = spark.createDataFrame([("22",), (None,)], "number STRING")
    assert sorted(r.person_id for r in people.erase_cards(holders, req).collect()) == [1, 3]


def test_outer_white_space_of_any_kind_is_ignored(spark):
    """Values made up with tabs and line breaks at their ends."""
    stock = sales.initial_stock(spark.createDataFrame([(1,)], "product_id BIGINT"))
    moves = spark.createDataFrame([(1, 1, "\tCentral\n", 5), (2, 1, "central ", 2)], "move_id BIGINT, product_id BIGINT, warehouse STRING, quantity INT")
    known, unmatched = sales.matched_moves(stock, moves)
    assert unmatched.count() == 0 and sales.adjust_stock(stock, known).where("warehouse_id = 1").first().quantity == 7
    records = spark.createDataFrame([("MAT", "Maths"), ("mat\t", "Maths")], "subject_code STRING, subject_name STRING")
    assert [r.code for r in attendance.load_subjects_rows(records).collect()] == ["MAT"]
