"""The layered lake: one dataset per name under ``<root>/<layer>/<name>``.

A dataset is replaced as a whole.  Each write lands in a fresh version folder
``<dataset>/v=<version>`` and becomes visible only when its commit marker
``<dataset>/_commit_<version>`` is created, after all data files are in place.
Readers resolve the newest committed version, so they never see a partly
written dataset, and a failed write leaves the previous version current.
``prune_versions`` removes old versions that the same run wrote; those of earlier
runs are left to the storage's own retention rules.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_COMMIT_PREFIX = "_commit_"

# Versions that this process wrote, by dataset path: the only ones it may remove.
_written: dict[str, set[str]] = {}


def dataset_path(root: str, layer: str, name: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{name}"


def input_path(root: str, name: str) -> str:
    """Path of a raw input table stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def delete_path(spark: SparkSession, path: str) -> None:
    """Delete a folder or file that the caller made itself."""
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)


def source_tag(spark: SparkSession, path: str) -> str:
    """Twelve hex digits that change when any file under ``path`` changes (by name, size or time)."""
    fs, jpath = _fs(spark, path)
    files, found = fs.listFiles(jpath, True), []
    while files.hasNext():
        f = files.next()
        found.append(f"{f.getPath()}:{f.getLen()}:{f.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()[:12]


def committed_versions(spark: SparkSession, path: str) -> list[str]:
    """Committed versions of a dataset, oldest first."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(jpath)]
    return sorted(n[len(_COMMIT_PREFIX):] for n in names if n.startswith(_COMMIT_PREFIX))


def current_version_path(spark: SparkSession, path: str) -> str | None:
    versions = committed_versions(spark, path)
    return f"{path.rstrip('/')}/v={versions[-1]}" if versions else None


def write_dataset(df: DataFrame, path: str, tag: str | None = None) -> str:
    """Replace the dataset at ``path`` with ``df`` and return the new version, which ends in ``tag`` if given.

    Write errors propagate; the commit marker is only created after Spark's
    job commit succeeded, so a failure never changes what readers see.
    """
    spark = df.sparkSession
    version = f"{time.time_ns():020d}-{tag or uuid.uuid4().hex[:12]}"
    target = f"{path.rstrip('/')}/v={version}"
    df.write.mode("errorifexists").parquet(target)
    fs, _ = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{_COMMIT_PREFIX}{version}")
    fs.create(marker, False).close()
    _written.setdefault(path.rstrip("/"), set()).add(version)
    return version


def prune_versions(spark: SparkSession, path: str, keep: int = 1) -> int:
    """Remove versions beyond the newest ``keep`` that this run wrote; returns how many went.

    A version's marker goes before its data, so no reader finds half of it.
    """
    path, old = path.rstrip("/"), committed_versions(spark, path)[:-max(1, keep)]
    own = [v for v in old if v in _written.get(path, ())]
    for version in own:
        delete_path(spark, f"{path}/{_COMMIT_PREFIX}{version}")
        delete_path(spark, f"{path}/v={version}")
    return len(own)


def read_dataset(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read the newest committed version of a dataset."""
    current = current_version_path(spark, path)
    if current is None:
        raise FileNotFoundError(f"no committed dataset at {path}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(current)


def read_dataset_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The dataset, or an empty table of ``schema`` when none was published yet."""
    if current_version_path(spark, path) is None:
        return spark.createDataFrame([], schema)
    return read_dataset(spark, path, schema)


def read_parquet_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A raw Parquet input, or an empty table when the path does not exist.

    Only a missing path counts as empty; any other error propagates.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err.getCondition() or "") or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def read_first_available(readers: Sequence[Callable[[], DataFrame | None]]) -> DataFrame | None:
    """The first input that exists, say a fresh extract before the last landed copy; readers give None for a missing one."""
    return next((df for read in readers if (df := read()) is not None), None)


def publish_if_nonempty(df: DataFrame, guard: DataFrame, path: str) -> bool:
    """Publish ``df`` at ``path`` only when ``guard`` has rows; otherwise keep the old publication.

    ``guard`` is the cleaned places table: with places but no matches an empty
    table is still published.
    """
    if guard.isEmpty():
        return False
    write_dataset(df, path)
    return True


def register_tables(spark: SparkSession, **tables: DataFrame) -> None:
    """Expose DataFrames to ``spark.sql`` under the given names (session-scoped views)."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
