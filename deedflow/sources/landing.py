"""Write fetched bodies as files named after their file name, from the executors.

Each task writes its rows' bodies through ``pyarrow.fs``, which reaches local,
HDFS and object-store folders alike. A body is written to a hidden temporary name
and then moved over the target, so a retried or speculative task leaves either
the old file or the complete new one, never a partial file.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from deedflow.workspace import local_path, qualified

log = logging.getLogger("deedflow")

WRITTEN_SCHEMA = "file_name string, bytes_written bigint"


def _writer(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs as pafs

        filesystem, base = pafs.FileSystem.from_uri(folder) if "://" in folder else (pafs.LocalFileSystem(), folder)
        filesystem.create_dir(base, recursive=True)
        for batch in batches:
            names = batch.column("file_name").to_pylist()
            bodies = batch.column("content").to_pylist()
            sizes = []
            for name, body in zip(names, bodies):
                data = body or b""
                tmp = f"{base}/.{uuid.uuid4().hex}.part"
                with filesystem.open_output_stream(tmp) as out:
                    out.write(data)
                filesystem.move(tmp, f"{base}/{name}")
                sizes.append(len(data))
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), pa.array(sizes, pa.int64())], names=["file_name", "bytes_written"]
            )

    return write


def usable_name() -> Column:
    """Whether a row's file name names a file directly inside a folder."""
    name = F.col("file_name")
    return F.coalesce(~name.contains("/") & ~name.isin("", ".", ".."), F.lit(False))


def write_bodies(landed: DataFrame, folder: str) -> DataFrame:
    """Lazily write each row's ``content`` to ``folder/file_name``; returns what was written.

    File names must be unique in ``landed`` (``land_responses`` guarantees it). A
    name with a '/' would leave the folder and an empty one names no file; ``land``
    reports such rows. A folder without a scheme lies in the default file system.
    """
    target = local_path(qualified(landed.sparkSession, folder))
    return landed.where(usable_name()).select("file_name", "content").mapInArrow(_writer(target), WRITTEN_SCHEMA)


def land(landed: DataFrame, folder: str) -> int:
    """Write every body to ``folder`` and return the number of files written (runs a job).

    Bodies without a usable file name are not written; their number is logged as a warning.
    """
    seen = Observation("landed")
    written = write_bodies(landed.observe(seen, F.count_if(~usable_name()).alias("nameless")), folder).count()
    if seen.get["nameless"]:
        log.warning("%d bodies have no usable file name and were not written to %s", seen.get["nameless"], folder)
    return written
