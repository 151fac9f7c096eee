"""Saved tables that are replaced atomically and never half-written.

Each save writes a new run folder and then a commit marker; readers take the
newest committed run.  A run stopped part way leaves no marker, so readers
never see it, and rerunning simply commits a fresh run.  Earlier runs stay
on disk for rollback; how long to keep them is an operations decision.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def new_run_id() -> str:
    """A run id that sorts by creation time and is unique across processes."""
    now = time.time()
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime(now))
    return f"r{stamp}{int((now % 1) * 1e6):06d}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Versioned Parquet tables under ``root`` (a folder every executor can reach)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._known: dict[str, str] = {}

    def data_path(self, name: str, run_id: str) -> str:
        return f"{self.root}/{name}/data/{run_id}"

    def _commits(self, name: str) -> str:
        return f"{self.root}/{name}/_commits"

    def save(self, name: str, df: DataFrame, run_id: str | None = None,
             partition_by: list[str] | None = None, note: str = "") -> DataFrame:
        """Write ``df`` as the next version of ``name`` and return the saved rows.

        ``note`` is kept in the commit marker (for example the batch a merge
        applied) and is listed by ``notes``.
        """
        run_id = run_id or new_run_id()
        writer = df.write.mode("errorifexists").format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(self.data_path(name, run_id))
        marker = self.spark.range(0, 1, 1, 1).select(F.lit(f"{run_id}\t{note}").alias("value"))
        marker.write.mode("errorifexists").text(f"{self._commits(name)}/{run_id}")
        if run_id >= self._known.get(name, ""):
            self._known[name] = run_id
        return self.spark.read.parquet(self.data_path(name, run_id))

    def runs(self, name: str) -> list[tuple[str, str]]:
        """(run id, note) of every committed version, oldest first."""
        try:
            rows = (self.spark.read.option("recursiveFileLookup", "true")
                    .text(self._commits(name)).collect())
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return []
            raise
        return sorted(tuple((r[0] + "\t").split("\t")[:2]) for r in rows)

    def notes(self, name: str) -> list[str]:
        return [note for _, note in self.runs(name)]

    def current_run(self, name: str) -> str | None:
        """Newest committed run id; a run committed by this object is known without a scan."""
        if name in self._known:
            return self._known[name]
        markers = self.runs(name)
        if markers:
            self._known[name] = markers[-1][0]
        return markers[-1][0] if markers else None

    def exists(self, name: str) -> bool:
        return self.current_run(name) is not None

    def load(self, name: str, run_id: str | None = None) -> DataFrame:
        """The table as a run saved it, the newest one unless another is named."""
        run_id = run_id or self.current_run(name)
        if run_id is None:
            raise FileNotFoundError(f"no committed version of table {name!r} under {self.root}")
        return self.spark.read.parquet(self.data_path(name, run_id))
