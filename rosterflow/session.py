"""Spark session settings and the shared work folder of a job."""

from __future__ import annotations

import atexit
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution (runtime
# coalescing and skew-join splitting) and Arrow for the Python workers.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.mergeSchema": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Plain Java case mapping for lower(); the ICU tables cost a long first call.
    "spark.sql.icu.caseMappings.enabled": "false",
}


def build_session(app_name: str = "rosterflow", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    ship_package(spark)
    return spark


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``rosterflow`` importable on executors that run Python functions.

    The driver may start from any folder, so the package is zipped once per
    context and added with ``addPyFile``.
    """
    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    import zipfile

    root = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="rosterflow-pkg-")
    archive = os.path.join(folder, "rosterflow.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(root):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(base, name)
                    rel = os.path.relpath(full, os.path.dirname(root))
                    zf.write(full, rel)
    sc.addPyFile(archive)
    _SHIPPED.add(key)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job outputs.

    It is the folder the cluster names in ``spark.checkpoint.dir``.  Only a
    local session without one gets a private folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        current = tempfile.mkdtemp(prefix="rosterflow-ckpt-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir() or current
    return current.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    path = f"{root}/rosterflow/{job}/{uuid.uuid4().hex}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


_STAGED: dict[str, object] = {}


def materialize(df, *partition_by):
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Used where one intermediate result feeds several branches of a plan:
    without it every branch would repeat the work, and the plan tree grows
    with each reuse.  Unlike ``checkpoint()``, which computes the data a
    second time to save it, the rows are computed once.  The files live on
    shared storage, so a lost executor does not lose them.  ``release``
    removes them early; the rest go when the process ends.  Readers that want
    one value of the columns ``partition_by`` read only its files.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/rosterflow-stage/{uuid.uuid4().hex}"
    if not _STAGED:
        atexit.register(_release_all)
    _STAGED[path] = spark.sparkContext._jvm
    df.write.option("compression", "zstd").partitionBy(*partition_by).parquet(path)
    staged = spark.read.schema(df.schema).parquet(path)
    staged.staged_path = path
    return staged


def release(*frames) -> None:
    """Remove what ``materialize`` wrote for these frames; nothing may read them any more."""
    for df in frames:
        path = getattr(df, "staged_path", None)
        if path in _STAGED:
            _remove(path)


def _remove(path: str) -> None:
    jvm = _STAGED.pop(path)
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(jvm.org.apache.hadoop.conf.Configuration()).delete(target, True)


def _release_all() -> None:
    for path in list(_STAGED):
        try:
            _remove(path)
        except Exception:  # the JVM has ended already
            return
