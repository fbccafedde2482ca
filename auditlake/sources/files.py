"""File-system listing through Spark's Hadoop configuration (works for local, HDFS, S3...)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileEntry:
    path: str
    name: str
    is_dir: bool
    modified_ms: int


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_dir(spark: SparkSession, path: str) -> list[FileEntry]:
    """Entries directly under ``path``; empty when the folder does not exist."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        p = status.getPath()
        out.append(FileEntry(p.toString(), p.getName(), bool(status.isDirectory()),
                             int(status.getModificationTime())))
    return out


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs_and_path(spark, path)
    fs.mkdirs(hpath)


def delete(spark: SparkSession, path: str) -> bool:
    """Delete a file or a folder with all it holds; False if there was none."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.delete(hpath, True))


def write_file(spark: SparkSession, path: str, data: bytes) -> None:
    """Create a small file with the given content."""
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.create(hpath, True)
    try:
        stream.write(bytearray(data))
    finally:
        stream.close()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file (a marker or manifest) with the given UTF-8 text."""
    write_file(spark, path, text.encode("utf-8"))


def read_text_file(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, hsrc = _fs_and_path(spark, src)
    jvm = spark.sparkContext._jvm
    return bool(fs.rename(hsrc, jvm.org.apache.hadoop.fs.Path(dst)))
