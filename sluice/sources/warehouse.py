"""Path-based Parquet warehouse whose tables change together or not at all.

Every replacement of a table, and every addition to one, goes to a new folder
under ``<root>/versions/``.  Which folders hold a table now is stated by the newest list under
``<root>/lists/``.  A run writes all its tables first and then adds one list,
so a run that fails, or is stopped, leaves every earlier table as it was, and
queries that still read an older version go on undisturbed.  Old versions stay
for rollback; prune them with whatever retention the site uses.  One run at a
time may write to a root.

The root should be a shared filesystem folder (HDFS, a cluster mount or
an object store with atomic rename of files), never a machine-local one.
:func:`default_root` takes it from the session.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared scratch folder, from ``spark.checkpoint.dir``."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return folder.rstrip("/")


def default_root(spark: SparkSession) -> str:
    """Warehouse root under the session's shared folder."""
    return f"{shared_folder(spark)}/sluice-warehouse"


@dataclass
class WriteResult:
    layer: str
    table: str
    n_rows: int
    seconds: float


class Warehouse:
    """Layered tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or default_root(spark)).rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._text = jvm.org.apache.commons.io.IOUtils
        #: Folders of the tables that the run in progress has written, and the views to publish with them.
        self._written: dict[str, list[str]] | None = None
        self._views: dict[str, str] = {}

    # -- paths -------------------------------------------------------------
    def folders(self, layer: str, name: str) -> list[str]:
        """The folders that hold the table now, under the root; within a run, as the run left them."""
        return (self._newest_list()[1] | (self._written or {})).get(f"{layer}/{name}", [])

    def path(self, layer: str, name: str) -> str:
        """The first folder that holds the table; a table in no list lies under its own name."""
        return f"{self.root}/{(self.folders(layer, name) or [f'{layer}/{name}'])[0]}"

    def _fs(self, path: str):
        return self._Path(path).getFileSystem(self._conf)

    def exists(self, layer: str, name: str) -> bool:
        p = self.path(layer, name)
        return bool(self._fs(p).exists(self._Path(p)))

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(layer, name), *[f"{self.root}/{f}" for f in self.folders(layer, name)[1:]])

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        """The rows in some of a table's folders."""
        return self.spark.read.parquet(*[f"{self.root}/{f}" for f in folders])

    # -- writes ------------------------------------------------------------
    def replace(
        self, df: DataFrame, layer: str, name: str, partition_by: Sequence[str] = (), at_once: bool = False
    ) -> WriteResult:
        """Fully replace a table with ``df``; on any failure keep the old one.

        With ``at_once`` the new content shows right away, even within a run
        that fails later; rejected lines are kept so.
        """
        return self._store(df, layer, name, partition_by, [], at_once)

    def add(self, df: DataFrame, layer: str, name: str) -> WriteResult:
        """Add the rows of ``df`` to a table without touching those it has."""
        return self._store(df, layer, name, (), self.folders(layer, name), False)

    def leave_out(self, folders: Sequence[str], layer: str, name: str) -> None:
        """Take the rows of some folders out of a table, without touching the others; the files stay."""
        with self.together():
            self._written[f"{layer}/{name}"] = [f for f in self.folders(layer, name) if f not in folders]

    def _store(
        self, df: DataFrame, layer: str, name: str, partition_by: Sequence[str], others: list[str], at_once: bool
    ) -> WriteResult:
        """Write ``df`` to a new folder that then holds the table together with ``others``."""
        started = time.monotonic()
        token = f"{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"
        folder = f"versions/{token}/{layer}/{name}"
        obs = Observation(f"rows_{layer}_{name}_{token[-8:]}")
        writer = df.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        with self.together():
            try:
                writer.parquet(f"{self.root}/{folder}")
            except Exception:
                self._remove_own(f"{self.root}/{folder}")
                raise
            if at_once:
                self._add_list({f"{layer}/{name}": [*others, folder]})
            else:
                self._written[f"{layer}/{name}"] = [*others, folder]
        return WriteResult(layer, name, int(obs.get.get("n", 0)), time.monotonic() - started)

    @contextmanager
    def together(self) -> Iterator[None]:
        """Tables replaced in this block show at its end, all at once; none does if the block fails."""
        if self._written is not None:  # part of a larger run
            yield
            return
        self._written, self._views = {}, {}
        try:
            yield
            if self._written:
                self._add_list(self._written)
            for view, folder in self._views.items():
                self.spark.sql(f"CREATE OR REPLACE VIEW `{view}` AS SELECT * FROM parquet.`{self.root}/{folder}`")
        finally:
            self._written = None

    def append_batches(
        self, df: DataFrame, layer: str, name: str, batch_column: str
    ) -> int:
        """Write ``df`` into a table partitioned by ``batch_column``.

        Only the batches present in ``df`` are written, and each replaces
        its own earlier copy, so re-running a batch never duplicates rows
        and a run stopped before its commit leaves nothing behind.
        """
        obs = Observation(f"rows_{layer}_{name}_{uuid.uuid4().hex[:8]}")
        (
            df.observe(obs, F.count(F.lit(1)).alias("n"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(batch_column)
            .parquet(self.path(layer, name))
        )
        return int(obs.get.get("n", 0))

    def _newest_list(self) -> tuple[int, dict[str, list[str]]]:
        """Number of the newest list, and the folders of each table in it."""
        fs, lists = self._fs(self.root), self._Path(f"{self.root}/lists")
        names = [status.getPath().getName() for status in fs.listStatus(lists)] if fs.exists(lists) else []
        newest = max((int(name.removesuffix(".json")) for name in names if name.endswith(".json")), default=0)
        if not newest:
            return 0, {}
        stream = fs.open(self._Path(f"{self.root}/lists/{newest}.json"))
        try:
            tables = json.loads(self._text.toString(stream, "UTF-8"))
            return newest, {table: [held] if isinstance(held, str) else held for table, held in tables.items()}
        finally:
            stream.close()

    def _add_list(self, written: dict[str, list[str]]) -> None:
        """Add a list with the tables just written; it counts from the moment it has its name."""
        newest, tables = self._newest_list()
        fs = self._fs(self.root)
        draft = self._Path(f"{self.root}/lists/{uuid.uuid4().hex}.draft")
        final = self._Path(f"{self.root}/lists/{newest + 1}.json")
        stream = fs.create(draft, False)
        try:
            self._text.write(json.dumps(tables | written), stream, "UTF-8")
        finally:
            stream.close()
        if not self._rename(fs, draft, final):
            raise RuntimeError(f"could not publish {final}")

    def _rename(self, fs, source, target) -> bool:
        return fs.rename(source, target)

    def _remove_own(self, path: str) -> None:
        """Delete a folder this run created."""
        p = self._Path(path)
        fs = self._fs(path)
        if fs.exists(p):
            fs.delete(p, True)

    # -- publishing ----------------------------------------------------------
    def publish(self, df: DataFrame, name: str, layer: str = "gold") -> WriteResult:
        """Store a model and expose it as the catalog view ``name``, which lasts as long as the catalog."""
        with self.together():
            result = self.replace(df, layer, name)
            self._views[name] = self._written[f"{layer}/{name}"][0]
        return result


def report_frame(spark: SparkSession, results: Sequence[WriteResult], with_seconds: bool = True) -> DataFrame:
    """Load report rows ``(layer, table_name, n_rows, seconds)``."""
    from sluice.schemas import LOAD_REPORT

    rows = [
        (r.layer, r.table, int(r.n_rows), float(r.seconds) if with_seconds else None)
        for r in results
    ]
    return spark.createDataFrame(rows, LOAD_REPORT)
