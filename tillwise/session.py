"""Spark session settings and shared storage locations.

Jobs write their tables, models and checkpoints below the folder the cluster
names in ``spark.checkpoint.dir``; that folder is shared by all executors, so
lineage cut there survives the loss of any executor.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings that matter at scale: adaptive execution re-plans joins and
# coalesces small shuffle partitions at run time and splits skewed join
# partitions; dates are computed in UTC so day boundaries do not move; the
# streaming state (request ids seen) lives in RocksDB on local disk instead of
# the JVM heap, so it can grow past executor memory.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
    # Checkpoint files go once nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def build_session(
    app_name: str = "tillwise",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the settings above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SCALE_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    The folder named by ``spark.checkpoint.dir`` (or already set on the
    SparkContext) is used as it is.  Only a local-mode session without one gets
    a fresh private folder; a cluster session without one is an error, because a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getConf().get(CHECKPOINT_SETTING, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="tillwise-ckpt-")
        spark.conf.set(CHECKPOINT_SETTING, configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_path(spark: SparkSession, *parts: str) -> str:
    """A location for job outputs below the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    # The SparkContext appends a random sub-folder to the checkpoint dir; keep
    # outputs next to it so reruns of the same session find them again.
    return os.path.join(os.path.dirname(base.rstrip("/")), "tillwise", *parts)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of the session.

    Jobs that run Python on the executors (``mapInPandas``) need the package
    there.  An installed package (a wheel on every node) or one passed with
    ``--py-files`` is used as it is;
    when the package runs from a source checkout it is zipped once per
    application below the shared work folder and added with ``addPyFile``,
    which Spark copies to every executor.
    """
    import tillwise

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(tillwise.__file__))
    submitted = spark.sparkContext.getConf().get("spark.submit.pyFiles", "") or ""
    if "tillwise" in submitted:
        # Passed with --py-files: Spark already serves it to every executor.
        _SHIPPED.add(app)
        return
    if "site-packages" not in package_dir:
        import shutil

        archive_dir = work_path(spark, "pyfiles", app)
        if "://" in archive_dir:
            # A remote store is not writable with local file calls; the zip is
            # made on the driver and addPyFile serves it to the executors.
            archive_dir = tempfile.mkdtemp(prefix="tillwise-pyfiles-")
        os.makedirs(archive_dir, exist_ok=True)
        archive = shutil.make_archive(
            os.path.join(archive_dir, "tillwise"), "zip", os.path.dirname(package_dir), "tillwise"
        )
        spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
