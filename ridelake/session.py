"""Session settings and the shared folder that jobs write their tables into."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every ridelake job relies on: UTC session time, ANSI casts and AQE.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Recording the call site of every column expression takes most of the time that a long plan takes to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(app_name: str = "ridelake", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings ridelake expects."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings to an existing session."""
    spark.conf.set("spark.sql.session.timeZone", DEFAULT_CONF["spark.sql.session.timeZone"])
    # Listing a day-partitioned table is a distributed job; one task per core
    # group of folders, not one task per folder.
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism",
                   str(max(8, spark.sparkContext.defaultParallelism)))
    return spark


_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a folder every executor can reach (HDFS,
    an object store).  Only a local-mode session without the setting gets a
    private temporary folder, as tests do.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="ridelake-")
        spark.sparkContext.setCheckpointDir(os.path.join(_LOCAL_ROOTS[app], "rdd"))
    return _LOCAL_ROOTS[app]


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``ridelake`` importable in the Python workers (once per application).

    Jobs that run pandas code on executors reference functions of this package;
    a cluster normally ships it with ``--py-files``, and this does the same at
    run time when the session was started without it.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    if not spark.sparkContext.master.startswith("local"):
        # On a cluster the package is shipped with --py-files or installed on the workers.
        _SHIPPED.add(app)
        return
    import shutil

    package_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="ridelake-pkg-")
    archive = shutil.make_archive(os.path.join(out_dir, "ridelake"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir="ridelake")
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/ridelake/{label}/{uuid.uuid4().hex}"


def named_path(spark: SparkSession, *parts: str) -> str:
    """A stable folder under the shared root, e.g. for a model saved by name."""
    return "/".join([shared_root(spark), "ridelake", *parts])
