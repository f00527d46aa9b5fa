"""Session helpers: a shared work folder and small Hadoop file-system calls.

Jobs that cut lineage or keep checkpoints write under the folder the cluster
names in ``spark.checkpoint.dir``.  Only when that is unset and Spark runs in
local mode do we make a private temporary folder (the test setting); on a
cluster an unset value is an error, because a machine-local folder is not
visible to other executors.
"""

from __future__ import annotations

import json
import tempfile
import uuid

from pyspark.sql import SparkSession


#: Folders that this process named and may therefore delete.
_MADE: set[str] = set()


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job outputs, from ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cohortwright-"))
        return sc.getCheckpointDir().rstrip("/")
    raise ValueError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder under the shared work root."""
    path = f"{work_root(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"
    _MADE.add(path)
    return path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of ``path``; empty when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p))


def remove_run_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder that :func:`new_run_dir` named in this session."""
    if path not in _MADE:
        raise ValueError(f"{path} was not made here")
    _MADE.remove(path)
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def rename(spark: SparkSession, old: str, new: str) -> None:
    """Rename a file or folder on its own file system."""
    fs, source = _fs(spark, old)
    if not fs.rename(source, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(new)):
        raise OSError(f"could not rename {old} to {new}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (markers, manifests) through the Hadoop file system.

    The file appears under its name only when it is complete.
    """
    fs, written = _fs(spark, f"{path}.{uuid.uuid4().hex[:12]}")
    out = fs.create(written, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    jvm = spark.sparkContext._jvm
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    how = spark.sparkContext._gateway.new_array(rename, 1)
    how[0] = rename.OVERWRITE
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), conf).rename(
        fs.makeQualified(written), fs.makeQualified(jvm.org.apache.hadoop.fs.Path(path)), how
    )


def read_marker(spark: SparkSession, path: str) -> dict | None:
    """The JSON object in a marker file; None if it is missing or was cut short."""
    if not path_exists(spark, path):
        return None
    try:
        found = json.loads(read_text(spark, path))
    except ValueError:
        return None
    return found if isinstance(found, dict) else None


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def file_listing(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """(path, length, modification time) of every data file under ``path``.

    Used to fingerprint inputs without reading them; hidden files such as
    ``_SUCCESS`` and ``.crc`` are skipped.
    """
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        raise FileNotFoundError(path)
    it = fs.listFiles(p, True)
    out = []
    while it.hasNext():
        st = it.next()
        name = st.getPath().getName()
        if name.startswith("_") or name.startswith("."):
            continue
        out.append((st.getPath().toString(), int(st.getLen()), int(st.getModificationTime())))
    return sorted(out)
