"""Warehouse table storage on plain Parquet with commit markers.

A table is a folder of *slices*; a slice is a folder of *attempts*. Every write goes to a fresh attempt folder and
becomes visible only when a ``_COMMITTED`` marker is created after Spark's job has committed. Readers take the newest
committed attempt of every slice and union the slices. This gives:

* atomic replacement of a whole table (one slice, a new attempt per load), so readers never see part of a write and
  a stopped load leaves the previous state in place;
* appends (a new slice per append), for audit logs and append-only facts;
* independently committed pieces such as one slice per year, so a stopped backfill can resume.

A load can also replace several slices with one Spark job (:meth:`TableStore.write_slices`), e.g. the months it touches.
The markers of these slices then say where their rows are.

Nothing is ever deleted or overwritten in place, so a restart never depends on cleaning up after a crash.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

COMMIT_MARKER = "_COMMITTED"
WHOLE = "all"


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """A table without rows, of which Spark knows this when it plans: the first load of a table then skips the joins with it."""
    return spark.createDataFrame([], schema).limit(0)


class TableStore:
    """Tables under one root folder, written through Spark and published with commit markers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    # -- file system helpers -------------------------------------------------------------------------------------
    def _fs(self, path: str):
        p = self._Path(path)
        return p.getFileSystem(self._conf), p

    def _children(self, path: str) -> list[str]:
        fs, p = self._fs(path)
        if not fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())

    def _has(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p))

    def _touch(self, path: str, text: str = "") -> None:
        fs, p = self._fs(path)
        out = fs.create(p, False)
        out.write(text.encode())
        out.close()

    def _text(self, path: str) -> str:
        fs, p = self._fs(path)
        if not fs.getFileStatus(p).getLen():
            return ""
        stream = fs.open(p)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # -- slices and attempts -----------------------------------------------------------------------------------------
    def committed_slices(self, name: str) -> dict[str, str]:
        """Slice name -> path of its newest committed attempt."""
        out = {}
        base = self.table_path(name)
        for s in self._children(base):
            attempts = [a for a in self._children(f"{base}/{s}") if self._has(f"{base}/{s}/{a}/{COMMIT_MARKER}")]
            if attempts:
                newest = f"{base}/{s}/{attempts[-1]}"
                out[s] = self._text(f"{newest}/{COMMIT_MARKER}") or newest
        return out

    def exists(self, name: str) -> bool:
        return bool(self.committed_slices(name))

    def size(self, name: str) -> int:
        """Bytes of a table's visible files."""
        return sum(fs.getContentSummary(p).getLength() for fs, p in map(self._fs, set(self.committed_slices(name).values())))

    def _next_attempt(self, name: str, slice_name: str) -> str:
        base = f"{self.table_path(name)}/{slice_name}"
        seqs = [int(a.split("-", 1)[0]) for a in self._children(base) if a.split("-", 1)[0].isdigit()]
        seq = (max(seqs) + 1) if seqs else 1
        return f"{base}/{seq:08d}-{uuid.uuid4().hex[:8]}"

    def write(
        self,
        name: str,
        df: DataFrame,
        slice_name: str = WHOLE,
        partition_by: Sequence[str] = (),
        before_commit: Callable[[str], None] | None = None,
    ) -> str:
        """Write ``df`` as a new attempt of one slice and publish it. Returns the attempt path."""
        path = self._next_attempt(name, slice_name)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        if before_commit is not None:
            before_commit(path)
        self._touch(f"{path}/{COMMIT_MARKER}")
        return path

    def write_slices(self, name: str, df: DataFrame, by: str, replaced: Sequence[str] = (),
                     before_commit: Callable[[str], None] | None = None) -> list[str]:
        """Write ``df`` in one job and publish each value of the column ``by`` as a slice ``by=value``.

        Slices without rows in ``df`` keep their files, unless they are listed in ``replaced``: these become empty. Slices are
        published one after the other, so a load that stopped between two of them must be run again. Returns the slices written.
        """
        path = f"{self.table_path(name)}.loads/{uuid.uuid4().hex}"
        df.write.partitionBy(by).parquet(path)
        if before_commit is not None:
            before_commit(path)
        written = {s: f"{path}/{s}" for s in self._children(path) if s.startswith(f"{by}=")}
        emptied = sorted(set(replaced) - set(written))
        if emptied:
            df.drop(by).limit(0).write.parquet(f"{path}.empty")
            written |= dict.fromkeys(emptied, f"{path}.empty")
        for slice_name, rows in written.items():
            self._touch(f"{self._next_attempt(name, slice_name)}/{COMMIT_MARKER}", rows)
        return sorted(written)

    # -- surrogate keys ----------------------------------------------------------------------------------------------
    def last_key(self, name: str) -> int:
        """The highest surrogate key that any load of a table has given out; 0 before the first load."""
        return max((int(k) for k in self._children(f"{self.table_path(name)}.keys")), default=0)

    def keep_last_key(self, name: str, key: int) -> None:
        """Remember the highest key of a load. Call it before the load is published: a load that stops in between leaves a gap
        in the keys, never a key that is given out twice."""
        fs, p = self._fs(f"{self.table_path(name)}.keys/{key:020d}")
        fs.mkdirs(p)

    def append(self, name: str, df: DataFrame, before_commit: Callable[[str], None] | None = None) -> str:
        """Append rows as a new slice; every slice of an appended table stays visible. Loads that append at the same time get
        slices of their own."""
        existing = [s for s in self._children(self.table_path(name)) if s.startswith("append-")]
        seq = 1 + max((int(s.split("-")[1]) for s in existing), default=0)
        return self.write(name, df, slice_name=f"append-{seq:08d}-{uuid.uuid4().hex[:8]}", before_commit=before_commit)

    def read(self, name: str, schema: StructType | None = None, slices: Sequence[str] | None = None) -> DataFrame:
        """Union of the newest committed attempt of every slice (or of the chosen slices)."""
        live = self.committed_slices(name)
        paths = [p for s, p in sorted(live.items()) if slices is None or s in slices]
        if not paths:
            if schema is None:
                raise FileNotFoundError(f"table {name} has no committed data under {self.root}")
            return empty_table(self.spark, schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*paths)
