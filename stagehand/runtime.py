"""Session-level helpers: the shared work folder, lineage cuts and file-system calls.

Every job that has to materialise an intermediate result (a numbered batch, a
staged table rewrite) writes it below the folder the cluster names in
``spark.checkpoint.dir``. That folder must be on shared storage (HDFS, S3,
ABFS...) so that the data survives the loss of any executor. Only a local-mode
session without that setting falls back to a private temporary folder, since
there the "cluster" is one machine.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session, making it the
    SparkContext's checkpoint directory if it is not already.

    Raises on a cluster session with no ``spark.checkpoint.dir``: writing
    intermediate data to a machine-local folder would lose it with the executor.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a shared folder so that "
                "materialised intermediate results survive executor loss"
            )
        configured = tempfile.mkdtemp(prefix="stagehand-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc._jsc.sc().getCheckpointDir().get()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder name under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/stagehand-{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Used where a result must not be recomputed differently later (sampled range
    bounds, tie order, a snapshot of a table that is about to be rewritten).
    """
    checkpoint_root(df.sparkSession)
    result = df.checkpoint(eager=True)
    if _temporary:
        file = result._jdf.queryExecution().analyzed().rdd().getCheckpointFile()
        if file.isDefined():
            _temporary[-1].append((df.sparkSession, file.get()))
    return result


_temporary: list[list[tuple[SparkSession, str]]] = []


@contextmanager
def temporary_results() -> Iterator[None]:
    """Delete what :func:`materialize` stores inside the block when the block ends.

    For jobs that have written their tables by then. Frames made from such results
    can't be read afterwards.
    """
    _temporary.append([])
    try:
        yield
    finally:
        for spark, path in _temporary.pop():
            remove_own(spark, path)


def filesystem(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path as a Hadoop ``Path``."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = filesystem(spark, path)
    return bool(fs.exists(jpath))


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Names of the entries of ``folder`` matching a glob; empty if the folder is missing."""
    fs, jpath = filesystem(spark, folder.rstrip("/") + "/" + pattern)
    statuses = fs.globStatus(jpath)
    if statuses is None:
        return []
    return sorted(s.getPath().getName() for s in statuses)


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created in the current run (a staging copy)."""
    fs, jpath = filesystem(spark, path)
    fs.delete(jpath, True)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder within its file system."""
    fs, jsource = filesystem(spark, source)
    if not fs.rename(jsource, filesystem(spark, target)[1]):
        raise OSError(f"can't move {source} to {target}")


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read one small control file (a schema or job description) as text."""
    fs, jpath = filesystem(spark, path)
    stream = fs.open(jpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write one small control file; a file that exists is an error."""
    fs, jpath = filesystem(spark, path)
    stream = fs.create(jpath, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
