"""Where jobs keep their checkpoints and landed tables.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir``.  Only a local-mode session without that setting
(a developer machine or a test) gets a fresh temporary folder; on a cluster a
missing setting is an error, never a machine-local path.
"""

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tributary-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used: a sink and its checkpoint belong
    together, and reusing either with a new partner silently skips data."""
    return f"{work_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def path_is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names a single file (on any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()
