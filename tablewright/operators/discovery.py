"""Keys and references found from the data of several tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

#: A set of columns, by the table's name.
ColumnSet = tuple[str, tuple[str, ...]]

#: Rows of a table that rule out most sets of columns at once.
FIRST_ROWS = 2_000

#: Rows of a table that rule out most of the others before all rows are read.
SAMPLE_ROWS = 100_000

#: One in so many values rules out most references before all values are read.
VALUES_SHARE = 16

#: Repeated values of a table's nearly unique columns that are sent to all tasks at most.
SHARED_VALUES = 1_000_000


def scalar_columns(rows: DataFrame) -> list[str]:
    """Columns that hold single values."""
    return [f.name for f in rows.schema.fields if not isinstance(f.dataType, (ArrayType, MapType, StructType))]


def _names(columns: Iterable[str]) -> str:
    return ", ".join(f"`{c}`" for c in columns)


def _entry(number: int, columns: Iterable[str]) -> str:
    """SQL of the number of a set of columns and 96 bits, ``h`` and ``g``, that stand for its values."""
    return f"named_struct('set', {number}, 'h', xxhash64({_names(columns)}), 'g', hash({_names(columns)}))"


def _exploded(tables: Mapping[str, DataFrame], sets: list[ColumnSet], share: int = 1) -> DataFrame:
    """The entry of each set for every row of its table; rows with a NULL in it are left out.

    With ``share``, only one in so many values is taken, with all rows that hold it.
    The entries are written in SQL, since thousands of sets take long to build as columns.
    """
    parts = []
    for name, rows in tables.items():
        entries = []
        for n, (table, columns) in enumerate(sets):
            if table == name:
                taken = " AND ".join(f"`{c}` IS NOT NULL" for c in columns)
                if share > 1:
                    taken += f" AND pmod(xxhash64({_names(columns)}), {share}) = 0"
                entries.append(f"CASE WHEN {taken} THEN {_entry(n, columns)} END")
        if entries:
            parts.append(rows.select(F.explode(F.expr(f"array({', '.join(entries)})")).alias("_e")).where("_e IS NOT NULL").select("_e.*"))
    return reduce(DataFrame.unionByName, parts)


def _repeated(tables: Mapping[str, DataFrame], sets: list[ColumnSet]) -> DataFrame:
    """The entries that two rows share."""
    values = _exploded(tables, sets).groupBy("set", "h", "g").agg(F.count(F.lit(1)).alias("rows"))
    return values.where("rows > 1").select(F.struct("set", "h", "g").alias("shared"))


def repeated_sets(tables: Mapping[str, DataFrame], sets: list[ColumnSet]) -> set[ColumnSet]:
    """The sets of columns in which two rows agree."""
    if not sets:
        return set()
    return {sets[r[0]] for r in _repeated(tables, sets).select("shared.set").distinct().collect()}


def _sharing(rows: DataFrame, sets: dict[int, ColumnSet], shared: DataFrame) -> DataFrame:
    """The rows that agree with another one in any of the numbered sets, each once."""
    entries = F.explode(F.expr(f"array({', '.join(_entry(n, columns) for n, (_, columns) in sets.items())})"))
    own = F.broadcast(shared.where(F.col("shared.set").isin(list(sets))))
    found = rows.withColumn("_row", F.monotonically_increasing_id()).select("*", entries.alias("_entry"))
    return found.join(own, found["_entry"] == own["shared"], "left_semi").dropDuplicates(["_row"]).select(*[f"`{c}`" for c in rows.columns])


#: Rows of each table, and of them those with a value in each column.
Known = Mapping[str, tuple[int, dict[str, int]]]


def known_values(tables: Mapping[str, DataFrame]) -> Known:
    """The number of rows, and of values that are not NULL in each column, counted for all tables together."""
    if not tables:
        return {}
    columns = {name: scalar_columns(rows) for name, rows in tables.items()}
    counts = [
        rows.agg(F.lit(name).alias("table"), F.array(F.count(F.lit(1)), *[F.count(f"`{c}`") for c in columns[name]]).alias("counts"))
        for name, rows in tables.items()
    ]
    found = dict(reduce(DataFrame.unionByName, counts).collect())
    return {name: (found[name][0], dict(zip(columns[name], found[name][1:]))) for name in tables}


def _part(rows: DataFrame, share: int) -> DataFrame:
    """One in ``share`` rows, the same ones each time."""
    return rows.where(F.pmod(F.xxhash64(*[f"`{c}`" for c in scalar_columns(rows)]), F.lit(share)) == 0) if share > 1 else rows


def smallest_keys(tables: Mapping[str, DataFrame], most: int, known: Known | None = None) -> list[ColumnSet]:
    """Sets of at most ``most`` columns that are never NULL, in which no two
    rows agree and which contain no smaller such set.

    ``tables`` hold each row once, and ``known`` are their :func:`known_values`.
    A few rows rule out most sets.  The others are tried by size, those of all
    tables together, first on a part of the rows.  Of those that are left, the
    ones that contain a nearly unique set are tested on the rows that agree in
    it, since no other rows can agree in more columns, and the rest on all rows.
    """
    candidates, few_rows, parts, larger = {}, {}, {}, {}
    for name, (count, values) in (known or known_values(tables)).items():
        candidates[name] = [c for c, n in values.items() if n == count > 0]
        share = max(1, count // SAMPLE_ROWS)
        parts[name] = tables[name]
        if share > 1:
            larger[name] = tables[name]
            parts[name] = _part(tables[name], share).persist()
        few_rows[name] = _part(parts[name], share * max(1, count // share // FIRST_ROWS))
    kept = [parts[name] for name in larger]
    ruled_out = repeated_sets(few_rows, [(name, columns) for name, names in candidates.items() for size in range(1, most + 1) for columns in combinations(names, size)])
    nearly: list[tuple[list[ColumnSet], dict[str, DataFrame]]] = []
    keys: list[ColumnSet] = []
    for size in range(1, most + 1):
        sets = [
            (name, columns)
            for name, names in candidates.items()
            for columns in combinations(names, size)
            if (name, columns) not in ruled_out and not any(table == name and set(key) <= set(columns) for table, key in keys)
        ]
        repeated = repeated_sets(parts, sets)
        left = [one for one in sets if one[0] in larger and one not in repeated]
        for unique, sharing in nearly:
            within = [one for one in left if any(one[0] == table and set(columns) <= set(one[1]) for table, columns in unique)]
            repeated |= repeated_sets(sharing, within)
            left = [one for one in left if one not in within]
        if left:
            shared = _repeated(larger, left).persist()
            kept.append(shared)
            counts = dict(shared.groupBy("shared.set").count().collect())
            repeated |= {left[n] for n in counts}
            few: dict[str, dict[int, ColumnSet]] = {}
            total = dict.fromkeys(larger, 0)
            for n in sorted(counts, key=counts.get):
                total[left[n][0]] += counts[n]
                if size < most and total[left[n][0]] <= SHARED_VALUES:
                    few.setdefault(left[n][0], {})[n] = left[n]
            sharing = {name: _sharing(larger[name], own, shared).persist() for name, own in few.items()}
            kept += sharing.values()
            nearly.append(([one for own in few.values() for one in own.values()], sharing))
        keys += [one for one in sets if one not in repeated]
    for rows in kept:
        rows.unpersist()
    return keys


def _matched(tables: Mapping[str, DataFrame], pairs: list[tuple[ColumnSet, ColumnSet]], share: int = 1) -> dict[tuple[ColumnSet, ColumnSet | None], int]:
    """Rows of each pair's column whose value is in the pair's key, and under None all its rows with a value.

    Each value becomes one row with its count in every column of its type, so
    that the values are sorted out among the tasks only once.  Columns of
    different types share the places for these counts.  ``share`` is that of
    :func:`_exploded`.
    """
    by_type: dict[str, list[tuple[ColumnSet, ColumnSet]]] = {}
    for pair in pairs:
        by_type.setdefault(_type(tables, pair[1]), []).append(pair)
    keys = [list(dict.fromkeys(key for _, key in own)) for own in by_type.values()]
    columns = [list(dict.fromkeys([*first, *[column for column, _ in own]])) for first, own in zip(keys, by_type.values())]
    places = [(of, n) for of, own in enumerate(columns) for n in range(len(own))]
    counts = [f"in_{n}" for n in range(max(map(len, columns)))]
    entries = _exploded(tables, [columns[of][n] for of, n in places], share).select(
        F.array(*[F.lit(of) for of, _ in places])[F.col("set")].alias("type"), F.array(*[F.lit(n) for _, n in places])[F.col("set")].alias("place"), "h", "g"
    )
    values = entries.groupBy("type", "h", "g").agg(*[F.count(F.when(F.col("place") == n, 1)).alias(c) for n, c in enumerate(counts)])
    totals = [F.sum(c).alias(c) for c in counts]
    held = [F.col("type").isin([of for of, own in enumerate(keys) if n < len(own)]) & (F.col(counts[n]) > 0) for n in range(max(map(len, keys)))]
    alike = values.groupBy("type", F.array(F.lit(True), *held).alias("held")).agg(*totals)
    by_key = alike.select("type", F.posexplode("held").alias("key", "is_held"), *counts).where("is_held").groupBy("type", "key").agg(*totals)
    return {(column, [None, *keys[r["type"]]][r["key"]]): r[c] for r in by_key.collect() for column, c in zip(columns[r["type"]], counts)}


def _type(tables: Mapping[str, DataFrame], column: ColumnSet) -> str:
    """The type of a single column."""
    return tables[column[0]].schema[column[1][0]].dataType.simpleString()


def references(tables: Mapping[str, DataFrame], keys: list[ColumnSet], least: float, known: Known | None = None) -> list[tuple[str, str, str, str, float]]:
    """(table, column, parent, its key column, share) where at least the share
    ``least`` of the known values are in a one-column key of another table
    and of the same type.

    ``known`` are the :func:`known_values` of the tables.  A part of the values,
    with all their rows, rules out the pairs that miss too many rows there
    already, and only the columns of the others are compared in all values.
    """
    held = {(name, (c,)): n for name, (_, values) in (known or known_values(tables)).items() for c, n in values.items() if n}
    kind = {column: _type(tables, column) for column in held}
    parents = [key for key in keys if len(key[1]) == 1]
    pairs = [(column, key) for column in held for key in parents if kind[column] == kind[key] and column[0] != key[0]]
    for share in (VALUES_SHARE, 1):
        if pairs:
            rows = _matched(tables, pairs, share)
            missed = {(c, k): (rows.get((c, None)) or 0) - (rows.get((c, k)) or 0) for c, k in pairs}
            pairs = [(c, k) for c, k in pairs if held[c] - missed[c, k] >= least * held[c]]
    return [(c[0], *c[1], k[0], *k[1], (held[c] - missed[c, k]) / held[c]) for c, k in pairs if missed[c, k] < held[c]]
