"""Session settings and helpers shared by the jobs."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for.  Adaptive execution coalesces small
# shuffle partitions, splits skewed ones and turns joins with a small side
# into broadcast joins at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(app_name: str = "songlens", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with the recommended settings; ``conf`` adds or overrides settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _sql_literal(value) -> str:
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, int):
        return str(value)
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


def literal_table(spark: SparkSession, rows: list[tuple], names: tuple[str, ...]) -> DataFrame:
    """A small fixed table of ints and strings, planned as a local table scan (no Python workers)."""
    values = ", ".join("(" + ", ".join(_sql_literal(v) for v in row) + ")" for row in rows)
    return spark.sql(f"SELECT * FROM VALUES {values} AS t({', '.join(names)})")


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's checkpoint folder, or None when none is set."""
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


_stored = threading.local()  # each streaming batch has its own thread


def shared_folder(spark: SparkSession) -> str:
    """The checkpoint folder, which every executor can reach.

    Without one, a local session gets a temporary folder; a cluster needs
    ``spark.checkpoint.dir``.
    """
    folder = checkpoint_dir(spark)
    if not folder:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="songlens-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the storage that ``path`` names."""
    context = spark.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(context._jsc.hadoopConfiguration()).exists(path)


def store(df: DataFrame) -> DataFrame:
    """Write a derived table to the session's shared folder and read it back.

    Use it for a table that several later steps read: it is computed once, and
    survives the loss of executors.  :func:`release_stored` deletes what this
    process has stored.
    """
    path = f"{shared_folder(df.sparkSession)}/table-{uuid.uuid4()}"
    df.write.parquet(path)
    _paths().append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _paths() -> list[str]:
    return _stored.__dict__.setdefault("paths", [])


def n_stored() -> int:
    """How many tables this thread has stored and not released."""
    return len(_paths())


def release_stored(spark: SparkSession, keep: int = 0) -> None:
    """Delete the tables that this thread stored, but for the first ``keep``.

    Results that still read them must be saved first.
    """
    context, paths = spark.sparkContext, _paths()
    while len(paths) > keep:
        path = context._jvm.org.apache.hadoop.fs.Path(paths.pop())
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables stored within the block when it ends."""
    before = n_stored()
    try:
        yield
    finally:
        release_stored(spark, before)
