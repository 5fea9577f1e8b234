"""Table access: named input tables, schema-checked loads and replaceable layers."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class SchemaMismatch(ValueError):
    """A file's columns or types differ from the declared schema."""


def read_validated(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` and fail unless the columns of every file are exactly those
    of ``schema`` (names, order and types; nullability is not checked).

    Only footers are read for the check, several at a time.  Merging them would not do: a
    file that lacks a column would be read with NULLs in its place."""
    df = spark.read.parquet(path)
    wanted = [(f.name, f.dataType) for f in schema.fields]

    def check(file: str) -> None:
        found = [(f.name, f.dataType) for f in spark.read.parquet(file).schema.fields]
        if found != wanted:
            raise SchemaMismatch(f"{file}: expected {wanted}, found {found}")

    with ThreadPoolExecutor(16) as pool:
        list(pool.map(check, df.inputFiles() or [path]))
    return df


def layer_path(lake: str, name: str) -> str:
    return f"{lake.rstrip('/')}/{name}"


def new_version(lake: str, name: str, key: str = "") -> str:
    """A path for the next version of a layer; later ones sort behind earlier ones.  ``key``
    tells what the version is made of."""
    return f"{layer_path(lake, name)}/v{time.time_ns():020d}{key and '-'}{key}"


def write_layer(df: DataFrame, lake: str, name: str, key: str = "") -> str:
    """Write ``df`` as the new version of layer ``name`` and return its path.

    Spark marks the version as complete when all of it is there, and only then does it
    replace the one before; a failed write leaves the layer as it was."""
    path = new_version(lake, name, key)
    df.write.parquet(path)
    return path


def _complete(spark: SparkSession, lake: str, name: str) -> list[str]:
    """The paths of a layer's complete versions, oldest first."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{layer_path(lake, name)}/v*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(str(f.getPath().getParent()) for f in found or [])


def current_version(spark: SparkSession, lake: str, name: str) -> str:
    """The path of a layer's latest complete version."""
    found = _complete(spark, lake, name)
    if not found:
        raise FileNotFoundError(f"{lake} has no complete version of {name}")
    return found[-1]


def version_made_of(spark: SparkSession, lake: str, name: str, key: str, *, current: bool = False) -> str | None:
    """The latest complete version with ``key``, None if there is none.  With ``current``
    only the layer's latest version will do."""
    found = _complete(spark, lake, name)
    return next((v for v in reversed(found[-1:] if current else found) if v.endswith(f"-{key}")), None)


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """A text that changes whenever a file under ``paths`` is added, removed or rewritten.
    It is taken from the names, sizes and times of the files; none is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    mark = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    n, total = files.agg(F.count(F.lit(1)), F.sum(mark)).first()
    return f"{n}:{total}"
