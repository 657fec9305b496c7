"""Lake tables addressed by path: scan, replace whole, and the shared folder for job output.

Replacing a Parquet table is staged: the new content is written once to a sibling folder and checked.
Then the old table is moved aside and the new one moved in its place. A job that finds nothing to
publish, or fails at any point, leaves the old table readable. If a process dies between the two moves,
nothing is left at the table's path; readers then use the old table where it stands, and the next
writer moves it back first. With Delta on the session's classpath, ``fmt="delta"`` overwrites in one
atomic commit instead.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


class NothingToPublish(RuntimeError):
    """Raised instead of replacing a table with an empty result."""


def _interrupted(spark: SparkSession, path: str) -> str | None:
    """Where the last table of ``path`` stands if a replacement was interrupted and nothing is at ``path``."""
    target, fs = _hadoop_path(spark, path.rstrip("/"))
    if fs.exists(target) or not fs.exists(target.getParent()):
        return None
    aside = sorted(f.getPath().getName() for f in fs.listStatus(target.getParent())
                   if f.getPath().getName().startswith(f"{target.getName()}.replaced-"))
    return f"{path.rstrip('/').rpartition('/')[0]}/{aside[-1]}" if aside else None


def table_scan(spark: SparkSession, path: str, fmt: str = "parquet", schema: str | None = None) -> DataFrame:
    """Current content of the table at ``path``: after an interrupted replacement, the old one."""
    path = path if "*" in path else _interrupted(spark, path) or path
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables: ``spark.checkpoint.dir``.

    When the setting is present but not yet applied to the context, it is applied, so that
    ``DataFrame.checkpoint`` writes there too."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured and not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    folder = configured or sc.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a location every executor can reach")
    return folder.rstrip("/")


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table is stored at ``path``, or stands aside after an interrupted replacement."""
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p)) or _interrupted(spark, path) is not None


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created in the same run (staging, scratch)."""
    p, fs = _hadoop_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


@dataclass(frozen=True)
class Published:
    """A published table. ``replaced`` is where the table stands that was there before, if any is left."""

    path: str
    n_rows: int
    replaced: str | None = None


# Tables that this process has published, which it may delete once they are replaced.
_own_tables: set[str] = set()


def _rename(spark: SparkSession, old: str, new: str) -> None:
    source, fs = _hadoop_path(spark, old)
    if not fs.rename(source, _hadoop_path(spark, new)[0]):
        raise OSError(f"cannot move {old} to {new}")


def _swap_in(spark: SparkSession, staging: str, path: str) -> str | None:
    """Put the staged table in the place of ``path``; returns where the old one is kept, if it is."""
    if left := _interrupted(spark, path):
        _rename(spark, left, path)
    aside = None
    if table_exists(spark, path):
        aside = f"{path}.replaced-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"  # the last one sorts last
        _rename(spark, path, aside)
    else:
        target, fs = _hadoop_path(spark, path)
        fs.mkdirs(target.getParent())
    try:
        _rename(spark, staging, path)
    except BaseException:
        if aside:
            _rename(spark, aside, path)
        raise
    if aside and path in _own_tables:
        remove_own_folder(spark, aside)
        aside = None
    _own_tables.add(path)
    return aside


def table_overwrite(df: DataFrame, path: str, fmt: str = "parquet", require_rows: bool = True) -> Published:
    """Replace the table at ``path`` with ``df``, whole.

    ``df`` is computed once, into a staging folder beside ``path``, while an observed metric counts
    its rows (no second pass). When ``require_rows`` is set and it is empty, ``NothingToPublish`` is
    raised and the old table is untouched. The staging folder then takes the table's place, or is
    committed to it with Delta. A table
    that this process published is deleted once it is replaced; any other is kept beside ``path``,
    under the name in ``Published.replaced``. Errors propagate, with the old table back in place.
    """
    spark = df.sparkSession
    staging = f"{path.rstrip('/')}.staging-{uuid.uuid4().hex}"
    seen = Observation(f"rows-{uuid.uuid4().hex}")
    try:
        df.observe(seen, F.count(F.lit(1)).alias("n")).write.format("parquet" if fmt == "delta" else fmt).mode("errorifexists").save(staging)
        n = int(seen.get.get("n", 0))
        if require_rows and n == 0:
            raise NothingToPublish(f"nothing to publish to {path}")
        if fmt == "delta":
            spark.read.schema(df.schema).parquet(staging).write.format(fmt).mode("overwrite").save(path)
            return Published(path, n)
        return Published(path, n, _swap_in(spark, staging, path.rstrip("/")))
    finally:
        remove_own_folder(spark, staging)
