"""A folder of tables with atomic, idempotent writes.

Parquet alone has no transactions, so each table keeps a small manifest
log beside its data.  A write puts its files in a fresh part folder, and
only then commits a new manifest naming the live parts; readers follow the
newest manifest.  A job that fails before the commit leaves the table as it
was, and an append carrying a token that was already committed is skipped,
so a rerun after a stop adds nothing twice.

Paths go through the Hadoop FileSystem of the session, so the same code
works on a local folder, HDFS or an object store.
"""

from __future__ import annotations

import hashlib
import json
import os
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class WarehouseError(RuntimeError):
    """A table could not be read or committed."""


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    In local mode, when the setting is absent, a fresh scratch folder is
    made and set on the session; on a cluster the setting is required,
    because a machine-local folder would not survive the loss of a node.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise WarehouseError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


@dataclass
class _Manifest:
    schema: str
    parts: list[str]
    tokens: list[str]


class Warehouse:
    """Tables stored under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._hconf = spark.sparkContext._jsc.hadoopConfiguration()

    @classmethod
    def for_job(cls, spark: SparkSession, job: str, source_dir: str) -> "Warehouse":
        """The warehouse of one job over one source folder, under the
        session's checkpoint folder.  The same job over the same source
        always gets the same folder, so reruns find their earlier commits."""
        name = source_dir if "://" in source_dir else os.path.abspath(source_dir)
        digest = hashlib.sha1(name.rstrip("/").encode()).hexdigest()[:12]
        return cls(spark, f"{checkpoint_root(spark)}/tablewright/{job}/{digest}")

    # -- file system helpers -------------------------------------------------
    def _path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self, p: str):
        return self._path(p).getFileSystem(self._hconf)

    def is_folder(self, p: str) -> bool:
        """Whether a path is a folder, on any file system of the session."""
        fs = self._fs(p)
        return fs.exists(self._path(p)) and fs.getFileStatus(self._path(p)).isDirectory()

    def _write_new_file(self, p: str, text: str) -> None:
        fs = self._fs(p)
        out = fs.create(self._path(p), False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def _read_file(self, p: str) -> str:
        stream = self._fs(p).open(self._path(p))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def _manifest_dir(self, name: str) -> str:
        return f"{self.table_path(name)}/_manifest"

    def _latest(self, name: str) -> tuple[int, _Manifest] | None:
        d = self._manifest_dir(name)
        fs = self._fs(d)
        if not fs.exists(self._path(d)):
            return None
        seqs = [
            int(s.getPath().getName().split(".")[0])
            for s in fs.listStatus(self._path(d))
            if s.getPath().getName().endswith(".json")
        ]
        if not seqs:
            return None
        for seq in sorted(seqs, reverse=True):
            try:
                doc = json.loads(self._read_file(f"{d}/{seq:010d}.json"))
            except json.JSONDecodeError:  # its writer was stopped before it had committed
                continue
            if doc.get("group") and not fs.exists(self._path(f"{self.root}/{doc['group']}")):
                continue  # written with other tables, of which some were never committed
            return max(seqs), _Manifest(doc["schema"], doc["parts"], doc["tokens"])
        return None

    def _commit(self, name: str, previous: int | None, manifest: _Manifest, group: str | None = None) -> None:
        seq = 0 if previous is None else previous + 1
        doc = json.dumps({"schema": manifest.schema, "parts": manifest.parts, "tokens": manifest.tokens, "group": group})
        try:
            self._write_new_file(f"{self._manifest_dir(name)}/{seq:010d}.json", doc)
        except Exception as exc:  # another writer committed first
            raise WarehouseError(f"concurrent commit on table {name}") from exc

    # -- public API ----------------------------------------------------------
    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return self._latest(name) is not None

    def tokens(self, name: str) -> set[str]:
        latest = self._latest(name)
        return set(latest[1].tokens) if latest else set()

    def read(self, name: str) -> DataFrame:
        latest = self._latest(name)
        if latest is None:
            raise WarehouseError(f"table {name} does not exist in {self.root}")
        m = latest[1]
        schema = StructType.fromJson(json.loads(m.schema))
        if not m.parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*m.parts)

    def _write_part(self, name: str, df: DataFrame) -> str:
        part = f"{self.table_path(name)}/part-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(part)
        return part

    def stage(self, name: str, df: DataFrame) -> tuple[str, DataFrame]:
        """Write ``df`` beside a table, which stays as it is; returns the part and its rows."""
        part = self._write_part(name, df)
        return part, self.spark.read.schema(df.schema).parquet(part)

    def commit(self, name: str, part: str, schema: StructType) -> DataFrame:
        """Make a staged part the whole table and return its rows."""
        latest = self._latest(name)
        self._commit(name, latest[0] if latest else None, _Manifest(schema.json(), [part], []))
        return self.read(name)

    def write(self, name: str, df: DataFrame, token: str | None = None, keep_tokens: bool = False) -> DataFrame:
        """Replace a table with ``df`` in one commit and return the stored rows.

        With a token that the table has already committed, nothing is written.
        ``keep_tokens`` carries the committed tokens over, for rewrites that
        keep the table's content (compactions).
        """
        latest = self._latest(name)
        if token is not None and latest is not None and token in latest[1].tokens:
            return self.read(name)
        part = self._write_part(name, df)
        tokens = list(latest[1].tokens) if keep_tokens and latest is not None else []
        tokens += [token] if token is not None else []
        self._commit(name, latest[0] if latest else None, _Manifest(df.schema.json(), [part], tokens))
        return self.read(name)

    def append(self, name: str, df: DataFrame, token: str) -> DataFrame:
        """Add ``df`` to a table once per token and return the whole table."""
        latest = self._latest(name)
        if latest is not None and token in latest[1].tokens:
            return self.read(name)
        part = self._write_part(name, df)
        if latest is None:
            m = _Manifest(df.schema.json(), [part], [token])
        else:
            old = latest[1]
            m = _Manifest(old.schema, old.parts + [part], old.tokens + [token])
        self._commit(name, latest[0] if latest else None, m)
        return self.read(name)

    def empty(self, name: str) -> DataFrame:
        """Empty a table, keeping its schema; earlier files stay until a
        later clean-up, so an export taken before stays readable."""
        latest = self._latest(name)
        if latest is None:
            raise WarehouseError(f"table {name} does not exist in {self.root}")
        self._commit(name, latest[0], _Manifest(latest[1].schema, [], latest[1].tokens))
        return self.read(name)

    def write_many(self, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several tables, changing all of them or none.

        Files and manifests are written first.  The manifests count only
        once the marker file that they name exists, and it is made last.
        """
        staged, group = {}, f"_groups/{uuid.uuid4().hex}"
        for name, df in tables.items():
            staged[name] = (self._latest(name), self._write_part(name, df), df.schema.json())
        for name, (latest, part, schema) in staged.items():
            self._commit(name, latest[0] if latest else None, _Manifest(schema, [part], []), group)
        self._write_new_file(f"{self.root}/{group}", "")
        return {name: self.read(name) for name in tables}
