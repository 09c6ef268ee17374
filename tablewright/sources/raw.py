"""Validated reads of the raw source tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from tablewright.sources.schemas import declared_schema

# Files of a table whose footers are read at the same time.
FOOTER_THREADS = 16


class SchemaMismatch(ValueError):
    """A source file's columns or types differ from the declared schema."""

    def __init__(self, table: str, differences: list[str]):
        self.table = table
        self.differences = differences
        super().__init__(f"{table}: " + "; ".join(differences))


def _strip_nullability(t: DataType) -> DataType:
    if isinstance(t, StructType):
        return StructType([
            type(f)(f.name, _strip_nullability(f.dataType), True) for f in t.fields
        ])
    if isinstance(t, ArrayType):
        return ArrayType(_strip_nullability(t.elementType), True)
    if isinstance(t, MapType):
        return MapType(_strip_nullability(t.keyType), _strip_nullability(t.valueType), True)
    return t


def schema_differences(actual: StructType, declared: StructType) -> list[str]:
    """Differences in column names, order and types, nested fields included.

    Nullability is not compared: Parquet writers mark columns optional
    even when no value is missing.
    """
    diffs = []
    a_names = [f.name for f in actual.fields]
    d_names = [f.name for f in declared.fields]
    if a_names != d_names:
        diffs.append(f"columns {a_names} instead of {d_names}")
    for af, df_ in zip(actual.fields, declared.fields):
        if af.name == df_.name and _strip_nullability(af.dataType) != _strip_nullability(df_.dataType):
            diffs.append(
                f"{af.name} is {af.dataType.simpleString()} instead of {df_.dataType.simpleString()}"
            )
    return diffs


def source_path(folder: str, name: str) -> str:
    """The Parquet dataset of a raw table inside a source folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a raw table from ``folder`` and check it against its declared
    schema.  Each file is checked for itself, since a column that one file
    lacks would be read as NULL from it.  Only footers are read for that; a
    mismatch raises :class:`SchemaMismatch` and nothing is cast."""
    df = spark.read.parquet(source_path(folder, name))
    files = df.inputFiles()
    schemas = [df.schema]
    if len(files) > 1:
        with ThreadPoolExecutor(FOOTER_THREADS) as pool:
            schemas = list(pool.map(lambda file: spark.read.parquet(unquote(file)).schema, files))
    for schema in schemas:
        diffs = schema_differences(schema, declared_schema(name))
        if diffs:
            raise SchemaMismatch(name, diffs)
    return df


def delivery_token(df: DataFrame) -> str:
    """Names the files behind a table as they are now: another file, or
    another file under the same name, gives another token."""
    files = df.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    mark = F.sum(F.xxhash64("file_path", "file_size", "file_modification_time").cast("decimal(38,0)"))
    count, total = files.agg(F.count(F.lit(1)), mark).first()
    return f"files:{count}:{total}"


def read_sources(spark: SparkSession, folder: str, names) -> dict[str, DataFrame]:
    """Read several raw tables; see :func:`read_source`."""
    return {n: read_source(spark, folder, n) for n in names}
