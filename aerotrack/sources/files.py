"""Listing, moving and removing files in whatever store the session's paths name."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession


class StoredFile(NamedTuple):
    path: str
    size: int


def _resolve(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def list_files(spark: SparkSession, folder: str) -> list[StoredFile]:
    """All data files below ``folder``, sorted by path; none when it does not exist.

    Names that begin with ``_`` or ``.`` are no data. The list holds names only, and stays
    as short as the number of files.
    """
    store, top = _resolve(spark, folder)
    found = []
    if store.exists(top):
        files = store.listFiles(top, True)
        while files.hasNext():
            status = files.next()
            if status.getPath().getName()[0] not in "_.":
                found.append(StoredFile(status.getPath().toString(), status.getLen()))
    return sorted(found)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder within one store; the target must not exist yet."""
    store, old = _resolve(spark, source)
    _, new = _resolve(spark, target)
    store.mkdirs(new.getParent())
    if store.exists(new) or not store.rename(old, new):
        raise FileExistsError(f"{source} was not moved to {target}")


def remove(spark: SparkSession, path: str) -> None:
    """Delete a file or folder that the caller wrote itself."""
    store, target = _resolve(spark, path)
    store.delete(target, True)


def exists(spark: SparkSession, path: str) -> bool:
    store, target = _resolve(spark, path)
    return store.exists(target)
