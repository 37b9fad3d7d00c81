"""Session helpers: building a session for local runs and locating the shared
folder that jobs use for checkpoints and written tables."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "windsight",
                  shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE and no UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach;
    it is read from the session and never replaced.  Only a local-mode
    session without the setting gets a fresh folder of its own, which is
    then recorded in the session so later calls agree.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; a cluster session needs a shared folder")
        root = tempfile.mkdtemp(prefix="windsight-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A folder under the shared root that no earlier run has used."""
    return f"{shared_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write a frame to a new run folder and read it back.

    Steps that read a result several times share it this way: a lost executor
    costs nothing, and a later call never sees the result of an earlier input,
    as it could with a cached frame.
    """
    path = new_run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def input_state(spark: SparkSession, path: str) -> tuple:
    """Name, size and modification time of every file under ``path``."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(target, True)
    found = []
    while files.hasNext():
        status = files.next()
        found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return tuple(sorted(found))


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers.

    Operators that run Python on executors (grouped pandas functions, Arrow
    batch maps) need it there.  Like ``--py-files``, the package is zipped
    on the driver and handed to ``addPyFile``, once per application; a
    deployment that already ships it through ``spark.submit.pyFiles``
    is left alone.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    submitted = spark.sparkContext.getConf().get("spark.submit.pyFiles", "") or ""
    if "windsight" not in submitted:
        package_dir = os.path.dirname(os.path.abspath(__file__))
        fd, archive = tempfile.mkstemp(prefix="windsight-", suffix=".zip")
        os.close(fd)
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
            for folder, dirs, files in os.walk(package_dir):
                dirs[:] = [d for d in dirs if d != "__pycache__"]
                for name in files:
                    if name.endswith((".py", ".sql")):
                        full = os.path.join(folder, name)
                        rel = os.path.relpath(full, os.path.dirname(package_dir))
                        zf.write(full, rel)
        spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)




def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through Hadoop's file system API."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(conf).exists(jpath)


__all__ = ["build_session", "shared_root", "new_run_folder", "written", "input_state", "path_exists", "ship_package"]
