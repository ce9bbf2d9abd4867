"""Where jobs write, and how they write safely.

Jobs write under a *workspace*: the folder named by the ``noisegrid.workspace``
setting, else a ``noisegrid`` folder under the cluster's ``spark.checkpoint.dir``.
Both must be shared storage that every executor and the Spark driver can reach.

Rules kept by every writer here:

* a table is never overwritten while the same job reads it: merged results are
  written to a new folder and read back from there;
* a folder counts as written only once its ``_SUCCESS`` marker exists, so a
  job that stopped half way is detected and the folder is written again.
"""

from __future__ import annotations

import hashlib
import json
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WORKSPACE_CONF = "noisegrid.workspace"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a fully written dataset."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def modified_at(spark: SparkSession, path: str) -> int | None:
    """When a file or folder last changed, in epoch milliseconds; None if it doesn't exist."""
    fs, hpath = _hadoop_path(spark, path)
    return fs.getFileStatus(hpath).getModificationTime() if fs.exists(hpath) else None


def is_partitioned(spark: SparkSession, path: str, column: str) -> bool:
    """Whether a stored dataset is laid out in folders by ``column``."""
    fs, hpath = _hadoop_path(spark, f"{path}/{column}=*")
    return bool(fs.globStatus(hpath))


def file_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly inside a folder; none if it doesn't exist."""
    fs, hpath = _hadoop_path(spark, path)
    return [f.getPath().getName() for f in fs.listStatus(hpath)] if fs.exists(hpath) else []


def copy_folder(spark: SparkSession, source: str, target: str) -> None:
    """Copy a small folder to a new path of the same file system."""
    fs, src = _hadoop_path(spark, source)
    _, dst = _hadoop_path(spark, target)
    spark.sparkContext._jvm.org.apache.hadoop.fs.FileUtil.copy(
        fs, src, fs, dst, False, spark.sparkContext._jsc.hadoopConfiguration())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker or manifest file atomically (write, then rename)."""
    fs, hpath = _hadoop_path(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(path + f".tmp-{uuid.uuid4().hex}")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if fs.exists(hpath):
        fs.delete(hpath, False)
    fs.rename(tmp, hpath)


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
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


def workspace(spark: SparkSession) -> str:
    """Root folder for job outputs, from the session's settings."""
    root = spark.conf.get(WORKSPACE_CONF, None)
    if root:
        return root.rstrip("/")
    ckpt = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not ckpt:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "No shared folder to write to: set spark.checkpoint.dir (or "
                f"{WORKSPACE_CONF}) to storage that all executors can reach.")
        # A single-machine session without a setting (tests, notebooks): its own folder.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="noisegrid-"))
        ckpt = spark.sparkContext.getCheckpointDir()
    return ckpt.rstrip("/") + "/noisegrid"


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job``."""
    return f"{workspace(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def stable_folder(spark: SparkSession, job: str, **identity) -> str:
    """A folder determined by the job and its inputs, so that a job started again
    on the same inputs finds what an earlier, interrupted run already wrote."""
    digest = hashlib.sha1(json.dumps(identity, sort_keys=True, default=str).encode()).hexdigest()
    return f"{workspace(spark)}/{job}/in-{digest[:16]}"


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize(df: DataFrame, path: str, partition_by: list[str] | None = None,
                reuse: bool = False) -> DataFrame:
    """Write ``df`` to ``path`` and return the written copy.

    Reading the copy back cuts the lineage, so later steps (and recomputation
    after a lost executor) start from stable files.  With ``reuse``, a
    complete folder from an earlier run is read instead of written again.
    """
    spark = df.sparkSession
    if not (reuse and is_complete(spark, path)):
        write_parquet(df, path, partition_by)
    return spark.read.schema(df.schema).parquet(path) if not partition_by else \
        spark.read.parquet(path).select(*df.columns)
