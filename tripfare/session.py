"""Spark session settings and the shared work folder.

Jobs that must persist something (splits, tuned parameters, models, stream
checkpoints and sinks) write below the cluster's shared checkpoint folder,
``spark.checkpoint.dir``.  The setting is read from the session; only when it
is unset (a laptop or a test) is a private folder created and registered.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

from tripfare import __version__

# Settings every job relies on: wall-clock times are rendered in UTC, adaptive
# execution may coalesce shuffle partitions and split skewed join partitions.
JOB_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(
    app_name: str = "tripfare",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(JOB_CONFIG)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_config(spark)
    return spark


def apply_job_config(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the jobs assume to an existing session."""
    for key, value in JOB_CONFIG.items():
        spark.conf.set(key, value)


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs: ``spark.checkpoint.dir``.

    When the session names none, a private folder is created and registered
    as the checkpoint folder, on a local master only; on a cluster the
    setting must name storage every executor sees, and its absence is an
    error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to storage shared by all executors; "
                "jobs keep splits, models and stream checkpoints there"
            )
        root = tempfile.mkdtemp(prefix="tripfare-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and the path as that file system names it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def input_tag(spark: SparkSession, data_dir: str) -> str:
    """A short, stable tag naming the input folder of a job, on any file system."""
    return hashlib.sha1(file_system(spark, data_dir)[1].toString().encode()).hexdigest()[:12]


def input_state(spark: SparkSession, paths: list[str]) -> str:
    """A short tag of the files below ``paths``: it changes with their names, sizes or times."""
    found = []
    for path in paths:
        fs, root = file_system(spark, path)
        files = fs.listFiles(root, True) if fs.exists(root) else None
        while files and files.hasNext():
            status = files.next()
            found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return hashlib.sha1(repr(sorted(found)).encode()).hexdigest()[:12]


def stable_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """The fixed output folder of ``job`` over ``data_dir``; reruns replace it.

    The folder is versioned with the library, so outputs stored by an
    earlier version (whose models or splits may differ) are never reused.
    """
    return f"{work_root(spark)}/tripfare/v{__version__}/{job}/{input_tag(spark, data_dir)}"


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, empty output folder for one run of ``job``."""
    path = f"{work_root(spark)}/tripfare/{job}/run-{uuid.uuid4().hex[:16]}"
    local = _local(path)
    if "://" not in local:
        os.makedirs(local, exist_ok=True)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Spark can read."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))
