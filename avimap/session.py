"""Session helpers: a local session for tools and the shared work folder."""

from __future__ import annotations

import hashlib
import inspect
import os
import uuid

from pyspark.sql import SparkSession

LOCAL_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.driver.memory": "8g",
}


def local_session(master: str = "local[*]", app: str = "avimap", **conf: str) -> SparkSession:
    """A session for running jobs on one machine (tests, command line)."""
    builder = SparkSession.builder.master(master).appName(app)
    for k, v in {**LOCAL_CONF, **conf}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names, as set on the session.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint directory.
    Jobs keep streaming checkpoints, lineage cuts and intermediate tables
    there, because executors on other machines must see them.
    """
    try:
        value = spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        value = None
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to a folder all executors share"
        )
    return str(value).rstrip("/")


WORKSPACE_CONF = "avimap.workspace"


def work_path(spark: SparkSession, name: str, unique: bool = False) -> str:
    """A path under the shared checkpoint folder for ``name``.

    Paths live in a workspace folder, ``avimap`` unless the session sets
    ``avimap.workspace``; runs that must not share stored tables (such as a
    timing run) use a workspace of their own.
    """
    leaf = f"{name}-{uuid.uuid4().hex[:12]}" if unique else name
    try:
        space = spark.conf.get(WORKSPACE_CONF, "avimap") or "avimap"
    except Exception:
        space = "avimap"
    return os.path.join(checkpoint_root(spark), space, leaf)


def code_digest(*modules) -> str:
    """Short hash of the source of ``modules``.

    Stored intermediate tables are keyed by it as well as by their inputs, so
    a change to the code that builds them never serves an outdated copy.
    """
    h = hashlib.sha1()
    for m in modules:
        try:
            h.update(inspect.getsource(m).encode("utf-8"))
        except (OSError, TypeError):
            h.update(repr(m).encode("utf-8"))
    return h.hexdigest()[:12]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop-compatible) file system."""
    try:
        jvm = spark.sparkContext._jvm
        hp = jvm.org.apache.hadoop.fs.Path(path)
        fs = hp.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(hp))
    except Exception:
        return False


def publish(spark: SparkSession, staged: str, final: str) -> None:
    """Move a fully written folder into place by one rename.

    Concurrent builders of the same table each write their own staging
    folder; the first rename wins and later ones leave the published copy
    untouched, so readers only ever see complete folders.
    """
    jvm = spark.sparkContext._jvm
    src = jvm.org.apache.hadoop.fs.Path(staged)
    dst = jvm.org.apache.hadoop.fs.Path(final)
    fs = src.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(dst):
        fs.rename(src, dst)
