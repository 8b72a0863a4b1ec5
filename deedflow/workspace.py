"""Where jobs put the tables and files they write.

Jobs write under a folder shared by the whole cluster: the one the session names in
``spark.checkpoint.dir``. Nothing is written to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder of the session.

    On a cluster it must be set (``spark.checkpoint.dir`` or ``setCheckpointDir``);
    without it the call fails rather than write to one machine's disk. In local
    mode, where driver and executors share one machine, an unset folder is replaced
    by a new temporary one for the session.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder that every executor can reach")
        import tempfile

        sc.setCheckpointDir(tempfile.mkdtemp(prefix="deedflow-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make the session's checkpoint folder the SparkContext's one, so ``checkpoint()`` works."""
    root = shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for one run of job ``name``."""
    return f"{shared_root(spark)}/deedflow/{name}/{uuid.uuid4().hex}"


def stored(table: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """``table`` written once as Parquet in a new folder and read back, for jobs that use costly rows more than once."""
    folder = fresh_folder(table.sparkSession, name)
    table.write.partitionBy(*partition_by).parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)


def local_path(path: str) -> str:
    """A plain path for ``file:`` URIs; other URIs are returned unchanged."""
    if path.startswith("file://"):
        return path[len("file://") :]
    if path.startswith("file:"):
        return path[len("file:") :]
    return path


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme of the cluster's default file system where it names none."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(p).toString()


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked through the cluster's Hadoop file system."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through the cluster's Hadoop file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of a folder, none if it does not exist."""
    if not path_exists(spark, folder):
        return []
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return [s.getPath().getName() for s in p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(p)]


def new_file(spark: SparkSession, path: str) -> None:
    """Create an empty file; fails if it exists."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).createNewFile(p):
        raise FileExistsError(path)
