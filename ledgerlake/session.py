"""Session helpers: building a session and finding shared scratch space."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the pipeline is tuned for.  They are applied only where the session
# does not already define them, so a cluster's own choices win.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A task writes up to this many folders side by side; else it would sort, and spill, all its rows first.
    "spark.sql.maxConcurrentOutputFileWriters": "100",
    "spark.sql.parquet.compression.codec": "zstd",
}


def build_session(master: str = "local[*]", app_name: str = "ledgerlake",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the pipeline expects."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the pipeline's recommended runtime settings where they are unset."""
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)


def shared_root(spark: SparkSession) -> str:
    """Folder for checkpoints and intermediate tables, shared by all executors.

    It is the session's ``spark.checkpoint.dir``.  Only a local-mode session
    without that setting gets a fresh folder of its own; a cluster session
    without it is an error, because a machine-local folder would not be visible
    to the other executors.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local_dir = tempfile.mkdtemp(prefix="ledgerlake-")
    spark.sparkContext.setCheckpointDir(local_dir)
    spark.conf.set("spark.checkpoint.dir", local_dir)
    return local_dir


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder below the shared root for one run."""
    return f"{shared_root(spark)}/ledgerlake/{name}/{uuid.uuid4().hex}"


def table_dir(spark: SparkSession, name: str) -> str:
    """The one folder below the shared root that holds a named table; each load replaces it."""
    return f"{shared_root(spark)}/ledgerlake/tables/{name}"


def local_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


_SHIPPED: dict = {}


def ship_code(spark: SparkSession, *modules) -> None:
    """Make packages importable on executors by adding a zip of each with ``addPyFile``.

    Only Python that runs inside tasks (the rate fetch) needs this; a cluster
    that installs the package on its executors can skip it.  Each package is
    zipped once per session on the driver, which serves it to the executors.
    """
    import importlib
    import zipfile

    for module in modules:
        mod = importlib.import_module(module) if isinstance(module, str) else module
        name = mod.__name__.split(".")[0]
        if name in ("__main__", "builtins") or not getattr(importlib.import_module(name), "__file__", None):
            continue
        key = (id(spark.sparkContext), name)
        if key in _SHIPPED:
            continue
        root_mod = importlib.import_module(name)
        pkg_dir = os.path.dirname(root_mod.__file__)
        parent = os.path.dirname(pkg_dir)
        target = os.path.join(tempfile.mkdtemp(prefix="ledgerlake-code-"), f"{name}.zip")
        with zipfile.ZipFile(target, "w") as zf:
            for folder, _, files in os.walk(pkg_dir):
                for f in files:
                    if f.endswith(".py"):
                        full = os.path.join(folder, f)
                        zf.write(full, os.path.relpath(full, parent))
        spark.sparkContext.addPyFile(target)
        _SHIPPED[key] = target
