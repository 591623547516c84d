"""Replacing a dataset or a table as a whole without a moment in which it is missing.

New rows go to a fresh place. Only when they are complete does a small record, or a view, point readers
to them; a job that dies before leaves the earlier rows in force. Replaced versions are removed only if
this process wrote them; those of earlier runs are left to the storage's own retention rules.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = "seq long, version string, format string"

#: Folders and tables that this process has written, and may therefore remove.
_made: dict[str, None] = {}


def replace_dataset(df: DataFrame, path: str, fmt: str = "parquet", options: dict | None = None, remove_replaced: bool = False) -> str:
    """Make the rows of ``df`` the content of the dataset at ``path``; returns the new version's folder.

    With ``remove_replaced`` the version before is removed at once, which breaks queries that still
    read it. ``df`` may not read from the dataset itself.
    """
    spark = df.sparkSession
    refuse_own_source(df, path)
    before = current_version(spark, path)
    folder = f"{path}/versions/{uuid.uuid4().hex}"
    _made[folder] = None
    df.write.format(fmt).options(**(options or {})).save(folder)
    seq = before["seq"] + 1 if before else 1
    spark.createDataFrame([(seq, folder, fmt)], COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}/_commits")
    if remove_replaced and before and before["version"] in _made:
        _remove_folder(spark, before["version"])
    return folder


def current_version(spark: SparkSession, path: str) -> T.Row | None:
    """The last finished version of the dataset at ``path``; None before the first."""
    try:
        commits = spark.read.schema(COMMIT_SCHEMA).parquet(f"{path}/_commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return commits.orderBy(F.desc("seq"), F.desc("version")).first()


def read_dataset(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The current rows of a dataset kept by ``replace_dataset``."""
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no finished version of a dataset at {path}")
    reader = spark.read.format(version["format"])
    return (reader.schema(schema) if schema else reader).load(version["version"])


def replace_table(df: DataFrame, name: str, fmt: str = "parquet") -> None:
    """Make the rows of ``df`` what the catalog name ``name`` stands for.

    Each version is a managed table of its own, and ``name`` is a view over the current one, so
    readers find either the earlier rows or the new ones. Queries that still read the version before
    can finish; older ones are dropped. ``name`` must not be a table already.
    """
    spark = df.sparkSession
    version = f"{name}_{uuid.uuid4().hex}"
    df.write.format(fmt).saveAsTable(version)
    older = [table for table in _made if table.rpartition("_")[0] == name][:-1]
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {version}")
    _made[version] = None
    for table in older:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        del _made[table]


def refuse_own_source(df: DataFrame, path: str) -> None:
    """Raise when ``df`` scans ``path`` or a folder in or above it; only the scans' root paths are compared."""
    target = _plain(path)
    for source in map(_plain, source_paths(df)):
        if f"{source}/".startswith(f"{target}/") or f"{target}/".startswith(f"{source}/"):
            raise ValueError(f"refusing to overwrite {path}: the job reads {source}")


def source_paths(df: DataFrame) -> list[str]:
    """The paths given to the file scans of ``df``, without listing the files below them."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    found = []
    for k in range(leaves.size()):
        leaf = leaves.apply(k)
        if leaf.getClass().getSimpleName() == "LogicalRelation" and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation":
            roots = leaf.relation().location().rootPaths()
            found += [roots.apply(n).toString() for n in range(roots.size())]
    return found


def _plain(path: str) -> str:
    """``path`` without a trailing slash and the scheme of local files."""
    path = path.rstrip("/")
    return "/" + path[5:].lstrip("/") if path.startswith("file:") else path


def _remove_folder(spark: SparkSession, folder: str) -> None:
    place = spark._jvm.org.apache.hadoop.fs.Path(folder)
    place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)
    del _made[folder]
