"""Session helpers: a configured local session, UTC time, and shared work folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"


def build_session(master: str = "local[*]", app_name: str = "rivulet",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session tuned for these jobs: UTC, adaptive execution, no web UI."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", UTC)
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def large_input_settings(cores: int, checkpoint_dir: str) -> dict[str, str]:
    """Session settings for very large inputs on a cluster with ``cores`` executor cores.

    Shuffles start with about three partitions per core and adaptive execution coalesces
    them to ~256 MiB each and splits skewed join partitions; scans cut files into 256 MiB
    splits; stream state lives in RocksDB; checkpoints and stream sinks go to the shared
    ``checkpoint_dir``. Pass the result as ``extra`` to ``build_session``.
    """
    return {
        "spark.sql.shuffle.partitions": str(max(200, 3 * cores)),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.checkpoint.dir": checkpoint_dir,
        "spark.sql.session.timeZone": UTC,
    }


def ensure_utc(spark: SparkSession) -> None:
    """Epoch numbers and timestamps in these jobs are UTC; pin the session zone."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream sinks and lineage cuts.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint dir). On a
    cluster it must be set to a shared file system. Only a local-mode session that has
    none gets a fresh private folder, which is then registered on the context.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running stream jobs")
    root = tempfile.mkdtemp(prefix="rivulet-ckpt-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below the checkpoint root for one run of ``job``."""
    return os.path.join(checkpoint_root(spark), "rivulet", job, uuid.uuid4().hex)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` below the checkpoint folder and read it back, so that later steps neither repeat
    its work nor depend on the executors that did it."""
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def delete_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the calling job wrote itself and needs no more."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


_SHIPPED = "rivulet.package.shipped"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers (once per session).

    Jobs that run Python on executors (keyed state, user functions, the replay source) need
    the package there. Installed packages and ``--py-files`` already provide it; otherwise a
    zip of the package is written below the checkpoint folder and added with ``addPyFile``,
    which copies it to every executor.
    """
    if spark.conf.get(_SHIPPED, "false") == "true":
        return
    root = checkpoint_root(spark)
    local = root.startswith("file:") or "://" not in root
    if local:
        import shutil

        package_dir = os.path.dirname(os.path.abspath(__file__))
        target = work_dir(spark, "package").replace("file:", "", 1)
        os.makedirs(target)
        archive = shutil.make_archive(os.path.join(target, "rivulet"), "zip",
                                      root_dir=os.path.dirname(package_dir), base_dir="rivulet")
        spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED, "true")
