"""Exactly-once result tables for streaming jobs without a transactional table format.

Every micro-batch writes its output to ``<table>/batch_id=<n>``, replacing
that folder if the batch is replayed after a failure.  Structured Streaming
replays a batch with the same id and the same input, so a replay rewrites the
same rows and nothing is counted twice.  Readers assemble the current state:

* :func:`read_latest` keeps, per key, the row of the highest batch id (for
  aggregations in update mode, where a batch carries every changed key);
* :func:`read_last_batch` reads only the newest batch (for outputs that
  replace the whole result each batch, such as a top list);
* :func:`read_all` reads every batch (for appended rows).

:func:`compact_latest` folds the batches of an update-mode table into a
snapshot so readers of the current state stop re-reading old batches.

:class:`MergedTable` is for results that are merged with what is stored: it holds
the merged rows themselves and replaces them as a whole.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"


def batch_folder(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write (or, on replay, rewrite) one batch's rows."""
    df.write.mode("overwrite").parquet(batch_folder(table, batch_id))


def batch_writer(table: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function that writes each batch to ``table``."""

    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(transform(df) if transform else df, table, batch_id)

    return write


def read_all(spark: SparkSession, table: str, schema: str | None = None) -> DataFrame:
    """Every row of every batch, without the batch column."""
    reader = spark.read
    if schema:
        reader = reader.schema(f"{schema}, {BATCH_COLUMN} long")
    return reader.parquet(table).drop(BATCH_COLUMN)


def _latest_snapshot(spark: SparkSession, snapshots: str | None):
    """The newest snapshot (rows with their batch column) and the batch id it covers."""
    if not snapshots:
        return None, None
    try:
        covered = spark.read.parquet(snapshots).agg(F.max(BATCH_COLUMN)).first()[0]
    except AnalysisException:  # no snapshot written yet
        return None, None
    if covered is None:
        return None, None
    rows = spark.read.option("basePath", snapshots).parquet(batch_folder(snapshots, covered))
    return rows, covered


def read_latest(
    spark: SparkSession, table: str, keys: Sequence[str], snapshots: str | None = None
) -> DataFrame:
    """Per key, the row written by the newest batch (a max aggregate, no window).

    With ``snapshots`` (see :func:`compact_latest`) only the newest snapshot
    and the batches after it are read, so reading cost stops growing with
    the number of batches.
    """
    df = spark.read.parquet(table)
    snapshot, covered = _latest_snapshot(spark, snapshots)
    if snapshot is not None:
        df = df.where(F.col(BATCH_COLUMN) > covered).unionByName(snapshot)
    values = [c for c in df.columns if c not in keys and c != BATCH_COLUMN]
    newest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("row")
    )
    return newest.select(*keys, *[F.col(f"row.{c}").alias(c) for c in values])


def read_last_batch(spark: SparkSession, table: str) -> DataFrame:
    """Rows of the newest batch only."""
    df = spark.read.parquet(table)
    last = df.agg(F.max(BATCH_COLUMN)).first()[0]
    return df.where(F.col(BATCH_COLUMN) == last).drop(BATCH_COLUMN)


def compact_latest(
    spark: SparkSession, table: str, keys: Sequence[str], snapshots: str, through: int
) -> None:
    """Fold every batch up to ``through`` into a snapshot of the current rows.

    The snapshot is written to ``<snapshots>/batch_id=<through>``, a folder
    of its own, so nothing being read is overwritten.  Readers passing
    ``snapshots`` to :func:`read_latest` then skip the batches it covers;
    those batch folders may be removed afterwards by the table's retention
    policy.  ``through`` must be a batch the streaming query has committed.
    """
    df = spark.read.parquet(table).where(F.col(BATCH_COLUMN) <= through)
    snapshot, covered = _latest_snapshot(spark, snapshots)
    if snapshot is not None:
        df = df.where(F.col(BATCH_COLUMN) > covered).unionByName(snapshot)
    values = [c for c in df.columns if c not in keys and c != BATCH_COLUMN]
    newest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("row")
    )
    current = newest.select(*keys, *[F.col(f"row.{c}").alias(c) for c in values])
    write_batch(current, snapshots, through)


class MergedTable:
    """A table replaced as a whole, in numbered versions below ``path``.

    The current version is the newest complete one (``version=<n>`` with Spark's
    ``_SUCCESS`` mark), so a write that failed is never read.  Only one query may
    write to a table.  Versions that this object wrote are deleted two versions
    later, when readers of the one before the current have had time to finish.
    """

    def __init__(self, path: str):
        self._path = path.rstrip("/")
        self._written: list[str] = []

    def _numbers(self, spark: SparkSession, mark: str = "") -> list[int]:
        pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{self._path}/version=*{mark}")
        found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
        return [int(str(f.getPath()).split("version=")[-1].split("/")[0]) for f in found or []]

    def current(self, spark: SparkSession) -> str | None:
        """Folder of the current version, an ordinary Parquet table; None before the first."""
        complete = self._numbers(spark, "/_SUCCESS")
        return f"{self._path}/version={max(complete)}" if complete else None

    def read(self, spark: SparkSession) -> DataFrame | None:
        """Rows of the current version; None before the first."""
        folder = self.current(spark)
        return spark.read.parquet(folder) if folder else None

    def replace(self, rows: DataFrame) -> None:
        """Make ``rows``, which may draw on the current version, the next one."""
        spark = rows.sparkSession
        folder = f"{self._path}/version={max(self._numbers(spark), default=-1) + 1}"
        rows.write.parquet(folder)
        self._written.append(folder)
        if len(self._written) > 2:
            old = spark._jvm.org.apache.hadoop.fs.Path(self._written.pop(0))
            old.getFileSystem(spark._jsc.hadoopConfiguration()).delete(old, True)
