"""Tables on shared storage that change together, all or nothing.

A table set is a folder of Parquet tables and numbered manifests::

    <root>/<table>/c=<commit>/<partition folders>/part-*.parquet
    <root>/_manifests/000000000012.json

The highest manifest lists the folders that make up each table, with the
columns they were written with, and the runs that have been applied.  A writer
stages new folders, which nobody reads yet, and then renames one new manifest
into place.  Until that moment every reader sees the old tables; a writer that
stops half-way leaves only folders that no manifest names.  Folders are never
changed, so what a plan still reads is never overwritten.

One writer at a time: a second one that started from the same manifest fails.
Replaced folders stay until someone removes them.
"""

from __future__ import annotations

import json
import re
import uuid
from dataclasses import dataclass, field
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterflow.functions.keys import decimal_text

COMMIT = "c"
_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
_WHOLE = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def hadoop_path(spark: SparkSession, path: str):
    """A Hadoop path and its file system."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = hadoop_path(spark, path)
    return bool(fs.exists(p))


def common_type(a: T.DataType, b: T.DataType) -> T.DataType:
    """The type that holds both: whole numbers as the longest, other differing types as text."""
    if a == b:
        return a
    return T.LongType() if isinstance(a, _WHOLE) and isinstance(b, _WHOLE) else T.StringType()


def as_text(column, kind: T.DataType):
    """A value as text: numbers in decimal, without an exponent."""
    if isinstance(kind, (T.FloatType, T.DoubleType)):
        return decimal_text(column)
    return column.cast("string")


@dataclass
class Staged:
    """Folders written for a table, and the partitions they replace."""

    entries: list[dict]
    replaces: list[list] = field(default_factory=list)


class TableSet:
    """The tables under ``root``; ``partitions`` names each table's partition columns.

    A table without partition columns grows by appending: each commit is a
    partition of its own.
    """

    def __init__(self, spark: SparkSession, root: str, partitions: dict[str, list[str]]):
        self.spark, self.root, self.partitions = spark, root.rstrip("/"), partitions

    # ------------------------------------------------------------ manifests

    def _latest(self) -> tuple[int, dict]:
        folder, fs = hadoop_path(self.spark, f"{self.root}/_manifests")
        if not fs.exists(folder):
            return 0, {"runs": [], "tables": {}}
        names = [s.getPath().getName() for s in fs.listStatus(folder)]
        number = max((int(n[:-5]) for n in names if re.fullmatch(r"\d+\.json", n)), default=0)
        if not number:
            return 0, {"runs": [], "tables": {}}
        text = self.spark.read.text(self._manifest(number), wholetext=True).first()[0]
        return number, json.loads(text)

    def _manifest(self, number: int) -> str:
        return f"{self.root}/_manifests/{number:012d}.json"

    def exists(self) -> bool:
        return self._latest()[0] > 0

    def is_applied(self, run_id: str) -> bool:
        return run_id in self._latest()[1]["runs"]

    def applied_runs(self) -> list[str]:
        return self._latest()[1]["runs"]

    def runs_applied(self) -> int:
        return len(self.applied_runs())

    def entries(self, table: str) -> list[dict]:
        return self._latest()[1]["tables"].get(table, [])

    # ------------------------------------------------------------ reading

    def read(self, table: str, schema: T.StructType | None = None, with_commit: bool = False,
             only: list[list] | None = None) -> DataFrame:
        """The table as the highest manifest has it; ``schema`` gives the columns of a table that may be empty.

        ``only`` lists the values of the partitions to read; by default all are read.
        Folders written with other columns or types are brought together: a
        column that some lack is null there, one with several types takes
        their common one.
        """
        by_schema: dict[str, list[str]] = {}
        wanted = None if only is None else {tuple(v) for v in only}
        for e in self.entries(table):
            if wanted is not None and tuple(e["values"]) not in wanted:
                continue
            by_schema.setdefault(e["schema"], []).append(f"{self.root}/{table}/{e['path']}")
        if not by_schema:
            if schema is None:
                raise ValueError(f"{self.root} has no table {table}")
            return self.spark.createDataFrame([], schema)
        kinds: dict[str, T.DataType] = {}
        parts = []
        for text, paths in by_schema.items():
            written = T.StructType.fromJson(json.loads(text))
            for f in written:
                kinds[f.name] = common_type(kinds.get(f.name, f.dataType), f.dataType)
            parts.append((written, self.spark.read.schema(written.add(COMMIT, "string"))
                          .option("basePath", f"{self.root}/{table}").parquet(*paths)))
        order = (schema.names if schema is not None else list(kinds)) + ([COMMIT] if with_commit else [])
        frames = []
        for written, frame in parts:
            held = {f.name: f.dataType for f in written}
            frames.append(frame.select(*[
                F.lit(None).cast(kinds[c]).alias(c) if c in kinds and c not in held
                else as_text(F.col(c), held[c]).alias(c) if c in kinds and held[c] != kinds[c] and kinds[c] == T.StringType()
                else F.col(c).cast(kinds[c]).alias(c) if c in kinds else F.col(c) for c in order]))
        return reduce(DataFrame.unionByName, frames)

    # ------------------------------------------------------------ writing

    def stage(self, table: str, rows: DataFrame, run_id: str = "") -> Staged:
        """Write rows to a folder of their own; partitions they contain will replace those of the same values."""
        by = self.partitions[table]
        commit = re.sub(r"[^A-Za-z0-9-]", "-", run_id)[:60] + "-" + uuid.uuid4().hex[:12]
        folder = f"{self.root}/{table}/{COMMIT}={commit}"
        writer = rows.write.mode("errorifexists").option("compression", "zstd")
        (writer.partitionBy(*by) if by else writer).parquet(folder)
        schema = T.StructType([T.StructField(f.name, f.dataType) for f in rows.schema]).json()
        if not by:
            return Staged([{"values": [commit], "path": f"{COMMIT}={commit}", "schema": schema}])
        pattern, fs = hadoop_path(self.spark, folder + "/*=*" * len(by))
        entries = []
        for status in fs.globStatus(pattern) or []:
            steps = status.getPath().toString().split("/")[-len(by):]
            values = [unquote(s.split("=", 1)[1]) for s in steps]
            entries.append({"values": [None if v == _NO_VALUE else v for v in values],
                            "path": "/".join([f"{COMMIT}={commit}", *steps]), "schema": schema})
        return Staged(entries)

    def stage_anew(self, table: str, rows: DataFrame, run_id: str = "") -> Staged:
        """Write rows that will replace the whole table."""
        return Staged(self.stage(table, rows, run_id).entries, [e["values"] for e in self.entries(table)])

    def stage_without(self, table: str, doomed: DataFrame, on: list[str], run_id: str = "") -> Staged:
        """Write the partitions that hold doomed rows without them; all others keep their folders.

        ``doomed`` has the columns ``on`` that identify the rows to take out.
        """
        by = self.partitions[table] or [COMMIT]
        rows = self.read(table, with_commit=by == [COMMIT])
        doomed = doomed.select(*on).distinct()
        touched = [list(r) for r in rows.join(doomed, on, "left_semi").select(*by).distinct().toLocalIterator()]
        if not touched:
            return Staged([])
        # No more rows than the table has partitions.
        cells = self.spark.createDataFrame(touched, ", ".join(f"_{c} string" for c in by))
        same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in by])
        rest = (rows.join(F.broadcast(cells), same, "left_semi").join(doomed, on, "left_anti")
                .select(*[c for c in rows.columns if c != COMMIT]))
        return Staged(self.stage(table, rest, run_id).entries, touched)

    def commit(self, staged: dict[str, Staged | list[Staged]], run_id: str | None = None) -> None:
        """Make all staged changes the current tables at once, and note the run as applied."""
        number, manifest = self._latest()
        if run_id is not None:
            if run_id in manifest["runs"]:
                raise ValueError(f"run {run_id} has been applied already")
            manifest["runs"].append(run_id)
        for table, changes in staged.items():
            current = {json.dumps(e["values"]): e for e in manifest["tables"].get(table, [])}
            for change in changes if isinstance(changes, list) else [changes]:
                for values in change.replaces:
                    current.pop(json.dumps(values), None)
                current |= {json.dumps(e["values"]): e for e in change.entries}
            manifest["tables"][table] = list(current.values())
        draft, fs = hadoop_path(self.spark, f"{self.root}/_manifests/_draft-{uuid.uuid4().hex}")
        out = fs.create(draft, False)
        out.write(bytearray(json.dumps(manifest).encode()))
        out.close()
        target, _ = hadoop_path(self.spark, self._manifest(number + 1))
        if fs.exists(target) or not fs.rename(draft, target):
            raise RuntimeError(f"another writer has changed {self.root}; nothing was published")
