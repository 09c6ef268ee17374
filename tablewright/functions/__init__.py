"""Column expressions shared by the operators and pipelines.

Every helper returns a :class:`pyspark.sql.Column` built from Spark
built-ins, so it stays inside whole-stage code generation.
"""

from tablewright.functions.text import (
    text_key,
    like_ci,
    equals_ci,
    split_first_space,
    sql_substring,
    join_or_null,
    render_value,
)
from tablewright.functions.money import to_money, to_decimal, decimal_text

__all__ = [
    "text_key",
    "like_ci",
    "equals_ci",
    "split_first_space",
    "sql_substring",
    "join_or_null",
    "render_value",
    "to_money",
    "to_decimal",
    "decimal_text",
]
