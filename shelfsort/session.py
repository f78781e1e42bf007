"""Session helpers: the shared work folder and reliable checkpoints.

Jobs that cut lineage (iterative training) or write intermediate tables use the folder
named by ``spark.checkpoint.dir``. On a cluster that setting must point at shared
storage; only a local-mode session without it gets a fresh private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, configuring Spark to use it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage for this cluster"
            )
        configured = tempfile.mkdtemp(prefix="shelfsort-checkpoint-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint folder for one job's tables."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint: survives executor loss, unlike a local checkpoint."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(stored: DataFrame, key: str) -> DataFrame:
    """A persisted or stored table in at least as many partitions as there are cores.

    Shuffles merge their partitions by size, which leaves small tables in one. That is too few for work that
    takes long for each row. Large tables stay as they are.
    """
    cores = stored.sparkSession.sparkContext.defaultParallelism
    return stored if stored.rdd.getNumPartitions() >= cores else stored.repartition(cores, key)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path`` (empty when it does not exist)."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a JSON dictionary or marker) through Hadoop's file system."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def publish_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Write a small text file that appears under its new name only once it is complete."""
    jvm = spark._jvm
    hidden, final = (jvm.org.apache.hadoop.fs.Path(f"{folder}/{n}") for n in (f"_{name}.part", name))
    write_text(spark, f"{folder}/_{name}.part", text)
    if not final.getFileSystem(spark._jsc.hadoopConfiguration()).rename(hidden, final):
        raise OSError(f"could not publish {folder}/{name}")


def read_text(spark: SparkSession, path: str) -> str:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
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


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``shelfsort`` importable by Python workers (once per SparkContext).

    A zip of the package is written to the shared checkpoint folder and added with
    ``addPyFile``, so executors fetch it from shared storage.
    """
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for d, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(d, f)
                    z.write(full, os.path.relpath(full, root))
    target = f"{checkpoint_dir(spark).rstrip('/')}/shelfsort-{uuid.uuid4().hex[:12]}.zip"
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    out = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path, True)
    try:
        out.write(bytearray(buf.getvalue()))
    finally:
        out.close()
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
