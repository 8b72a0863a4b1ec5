"""Published tables of which readers always find one complete version.

Each version is a folder of its own under ``versions``. It counts once an empty file in
``commits`` names it, which is created after the last row is written. Creating one file
either happens or does not, so a run that dies while writing leaves nothing that a reader
sees, and a reader who has opened a version keeps it. Old versions are not removed here.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from deedflow.workspace import file_names, new_file

log = logging.getLogger("deedflow")


def published_folder(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest complete version; None before the first."""
    commits = file_names(spark, f"{root}/commits")
    return f"{root}/versions/{max(commits).split('-')[1]}" if commits else None


def publish(table: DataFrame, root: str) -> str:
    """Write ``table`` as the next version under ``root`` and make it the current one; returns its folder.

    Of two runs that publish at the same time, both versions are complete and the one with
    the larger commit name is read.
    """
    spark = table.sparkSession
    name = uuid.uuid4().hex
    folder = f"{root}/versions/{name}"
    table.write.parquet(folder)
    last = max(file_names(spark, f"{root}/commits"), default="0-")
    new_file(spark, f"{root}/commits/{int(last.split('-')[0]) + 1:012d}-{name}")
    log.info("published %s", folder)
    return folder


def read_published(spark: SparkSession, root: str) -> DataFrame | None:
    """The current version of a published table; None before the first."""
    folder = published_folder(spark, root)
    return spark.read.parquet(folder) if folder else None
