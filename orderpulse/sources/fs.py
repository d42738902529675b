"""Small file-system helpers over Hadoop's FileSystem API (local, HDFS, object stores)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str, dirs: bool | None = None) -> list[str]:
    """Names of the entries directly under ``path`` (folders only, files only, or both)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    names = []
    for status in fs.listStatus(p):
        if dirs is None or bool(status.isDirectory()) == dirs:
            names.append(status.getPath().getName())
    return sorted(names)


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def move(spark: SparkSession, src: str, dst: str) -> None:
    """Rename ``src`` to ``dst`` (a metadata operation on HDFS and local disks)."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def remove(spark: SparkSession, path: str) -> None:
    """Delete ``path`` with all it holds. Callers pass only what they wrote themselves."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def file_sizes(spark: SparkSession, path: str) -> dict[str, int]:
    """Sizes of the data files under ``path`` (recursive), skipping hidden and marker files."""
    fs, p = _fs(spark, path)
    sizes = {}
    it = fs.listFiles(p, True)
    while it.hasNext():
        status = it.next()
        name = status.getPath().getName()
        if not name.startswith(("_", ".")):
            sizes[status.getPath().toString()] = int(status.getLen())
    return sizes
