"""Small files and folder listings on whatever storage a path names."""

from __future__ import annotations

from pyspark.sql import SparkSession


def file_system(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names in the folder ``path``; none if it doesn't exist."""
    fs, folder = file_system(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new small file; fails if ``path`` exists, so of two writers only one succeeds."""
    fs, target = file_system(spark, path)
    out = fs.create(target, False)
    try:
        out.write(text.encode())
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """The whole text of a small file."""
    row = spark.read.text(path, wholetext=True).first()
    return row[0] if row else ""
