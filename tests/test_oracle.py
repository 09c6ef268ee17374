"""Packaged runs at sf0.01 against their DuckDB statements."""

import pytest

from tablewright.plans import  sales
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def test_sales_by_code_binds_one_code(spark, sf001, con):
    code = con.execute(f"SELECT min(code) FROM ({sales.SALES_BY_PRODUCT_SQL}) r").fetchone()[0]
    got = sales.run_sales_by_code(spark, sf001, code=code.lower() + " ")
    assert_same(got, con, f"SELECT quantity, revenue FROM ({sales.SALES_BY_PRODUCT_SQL}) r WHERE lower(rtrim(code)) = lower('{code}')")
