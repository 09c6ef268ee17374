"""What every pipeline run shares: its sources, its warehouse and how a
load is validated, written or rejected."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.quality import Validation
from tablewright.sources.raw import read_source
from tablewright.sources.warehouse import Warehouse

log = logging.getLogger("tablewright")

# Run date and change time used by the packaged runs, so that their output
# is reproducible: the day after the last activity in the source feeds.
RUN_DATE = dt.date(2014, 7, 1)
RUN_TIME = dt.datetime(2014, 7, 1, 12, 0, 0)


@dataclass
class Run:
    """One pipeline run: where its sources are read and its tables written."""

    spark: SparkSession
    source_dir: str
    warehouse: Warehouse
    _cache: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def open(cls, spark: SparkSession, job: str, source_dir: str) -> "Run":
        return cls(spark, source_dir, Warehouse.for_job(spark, job, source_dir))

    def source(self, name: str) -> DataFrame:
        """A raw table, read with its declared schema checked."""
        if name not in self._cache:
            self._cache[name] = read_source(self.spark, self.source_dir, name)
        return self._cache[name]

    def report(self, name: str, rows: DataFrame) -> DataFrame:
        """Store a side report (violations, orphans, quarantined rows)."""
        stored = self.warehouse.write(f"reports/{name}", rows)
        log.info("report %s written to %s", name, self.warehouse.table_path(f"reports/{name}"))
        return stored

    def screened(self, table: str, checked: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
        """The valid rows of ``checked``, whose ``reason`` is NULL.

        The rows are computed once, into files beside the table.  The others
        are stored from there as the table's rejects, with ``columns`` (all
        by default) and their reason.
        """
        _, rows = self.warehouse.stage(f"screened/{table}", checked)
        rejected = rows.where("reason IS NOT NULL")
        self.report(f"{table}.rejected", rejected.select(*columns, "reason") if columns else rejected)
        return rows.where("reason IS NULL")


@dataclass
class LoadResult:
    """Outcome of a validated load.

    ``rows`` are the stored rows when the load was written, else the rows
    that were offered; ``violations`` names the failed checks.
    """

    table: str
    rows: DataFrame
    written: bool
    violations: dict[str, DataFrame]

    def change(self, run: Run, rows: DataFrame) -> DataFrame:
        """Make ``rows``, changed ones of this load, the stored table.

        After a refused load they are only returned, and the table stays as it was.
        """
        return run.warehouse.write(self.table, rows) if self.written else rows


def load_table(run: Run, table: str, rows: DataFrame, checks: Callable[[DataFrame], Validation] | None = None) -> LoadResult:
    """Make ``rows`` the stored ``table`` only if every check passes.

    The rows are computed once, into files beside the table; the checks read
    those, and only then are they committed.  On a violation the table stays
    as it was, and each failed check's rows are stored as a report.
    """
    part, offered = run.warehouse.stage(table, rows)
    failed = checks(offered).failures() if checks is not None else {}
    if failed:
        for check, bad in failed.items():
            run.report(f"{table}.{check}", bad)
        log.warning("load of %s rejected: %s", table, ", ".join(sorted(failed)))
        return LoadResult(table, offered, False, failed)
    return LoadResult(table, run.warehouse.commit(table, part, rows.schema), True, {})


def ntz(value: dt.datetime):
    """A wall-clock time as a TIMESTAMP_NTZ literal, independent of the
    session and process time zones."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def year_range(column: str, year: int):
    """``column`` within a calendar year, as a half-open date range so
    Parquet row-group statistics can skip other years."""
    return (F.col(column) >= F.lit(dt.date(year, 1, 1))) & (F.col(column) < F.lit(dt.date(year + 1, 1, 1)))


def most_common(df: DataFrame, column: str, rank: int = 1):
    """The value of ``column`` held by the most rows (ties: smallest value),
    or the ``rank``-th such value.  Used to pick a parameter from the data;
    only ``rank`` rows reach the driver."""
    top = (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("_n"))
        .orderBy(F.desc("_n"), F.col(column))
        .limit(rank)
        .collect()
    )
    return top[rank - 1][0] if len(top) >= rank else None


# -- DuckDB statements of what the packaged runs return ---------------------------
# They read the raw tables as views under their own names, and restate each
# job's rules in SQL, so tests can compare the Spark result with them.
CURRENT_PERSONS_SQL = (
    "SELECT * FROM persons QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY modified_at DESC) = 1"
)
CURRENT_ORDER_HEADERS_SQL = (
    "SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY modified_at DESC) = 1"
)
