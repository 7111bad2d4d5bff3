"""Thin access to Hadoop's FileSystem, so paths on any store Spark can reach work.

Needs a classic (non-Connect) session, since it goes through the JVM gateway.
"""

from __future__ import annotations

import os
import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _path(spark: SparkSession, path: str):
    return _jvm(spark).org.apache.hadoop.fs.Path(path)


def filesystem(spark: SparkSession, path: str):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return _path(spark, path).getFileSystem(conf)


def path_of_uri(uri: str) -> str:
    """The path that a file's percent-encoded URI names, as Spark's file metadata reports it."""
    return unquote(uri)


def exists(spark: SparkSession, path: str) -> bool:
    return bool(filesystem(spark, path).exists(_path(spark, path)))


def qualified_uri(spark: SparkSession, path: str) -> str:
    """The fully qualified URI of a path, as Spark's file metadata reports it."""
    fs = filesystem(spark, path)
    return fs.makeQualified(_path(spark, path)).toUri().toString()


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Rename ``src`` to ``dst``; ``dst`` must not exist (Hadoop would nest ``src`` in it)."""
    fs = filesystem(spark, src)
    if fs.exists(_path(spark, dst)):
        raise FileExistsError(dst)
    parent = _path(spark, dst).getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(_path(spark, src), _path(spark, dst)))


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a directory this process created itself (staging output of a failed write)."""
    filesystem(spark, path).delete(_path(spark, path), True)


def unique_name() -> str:
    return uuid.uuid4().hex


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (markers, checkpoints of file sets)."""
    fs = filesystem(spark, path)
    out = fs.create(_path(spark, path), True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def replace_file(spark: SparkSession, src: str, dst: str) -> None:
    """Put the file ``src`` in the place of ``dst``, so that readers find the old or the new one."""
    if src.startswith("file:/") and dst.startswith("file:/"):
        # Hadoop starts processes for each local file that it replaces.
        old, new = (f"/{path.removeprefix('file:').lstrip('/')}" for path in (src, dst))
        os.replace(old, new)
        checksum = lambda path: "{0}/.{2}.crc".format(*path.rpartition("/"))
        if os.path.exists(checksum(old)):
            os.replace(checksum(old), checksum(new))
        return
    jvm = _jvm(spark)
    gateway = spark.sparkContext._gateway
    kind = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = gateway.new_array(kind, 1)
    options[0] = kind.OVERWRITE
    target = filesystem(spark, dst).makeQualified(_path(spark, dst))
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(filesystem(spark, src).makeQualified(_path(spark, src)), target, options)


def read_text(spark: SparkSession, path: str) -> str | None:
    """The content of a small text file, or None where there is none."""
    fs = filesystem(spark, path)
    if not fs.exists(_path(spark, path)):
        return None
    stream = fs.open(_path(spark, path))
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """The names of the folders in a folder, sorted; none where it doesn't exist."""
    if not exists(spark, path):
        return []
    return sorted(s.getPath().getName() for s in filesystem(spark, path).listStatus(_path(spark, path)) if s.isDirectory())


def files(spark: SparkSession, path: str) -> list[str]:
    """The paths of the visible files in a folder, sorted; none where it doesn't exist."""
    if not exists(spark, path):
        return []
    found = filesystem(spark, path).listStatus(_path(spark, path))
    return sorted(s.getPath().toString() for s in found if s.isFile() and s.getPath().getName()[0] not in "._")


def files_of_subfolders(spark: SparkSession, path: str) -> list[str]:
    """The paths of the visible files in the folders of a folder, sorted."""
    store, paths = filesystem(spark, path), _jvm(spark).org.apache.hadoop.fs.FileUtil.stat2Paths
    found = paths(store.listStatus(paths(store.listStatus(_path(spark, path)))))
    return sorted(p for p in (x.toString() for x in found) if p.rpartition("/")[2][0] not in "._")


def copy(spark: SparkSession, src: str, dst: str) -> None:
    """Copy a small file within a store."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    _jvm(spark).org.apache.hadoop.fs.FileUtil.copy(filesystem(spark, src), _path(spark, src), filesystem(spark, dst), _path(spark, dst), False, conf)
