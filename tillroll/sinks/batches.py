"""Loading data in dated batches: append-once datasets and keyed tables kept current by merging.

One job writes all new rows. Their batches are then committed one after another, each by creating one
small file whose name says which batch it is, how many rows it has and which job wrote them. Readers look at committed batches only, so a stopped run restarts at the first batch without a
commit, and a rerun of a finished job changes nothing.

A keyed table first takes its batches in the same way, and then folds them into partitions that hold one
row per key. Readers see committed batches before they are folded, too.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from urllib.parse import quote, unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.dedup import latest_per_key


def _commits(spark: SparkSession, target: str) -> dict[str, tuple[int, str, int]]:
    """Rows, run and running number of each committed batch, the latest commit counting.

    One file per batch (such as a calendar day), so what the driver lists is small.
    """
    hadoop = spark._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(f"{target}/_commits")
    store = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not store.exists(folder):
        return {}
    found = {}
    for name in sorted(path.getName() for path in hadoop.FileUtil.stat2Paths(store.listStatus(folder))):
        if name.count("+") == 3:
            seq, batch, n_rows, run = name.split("+")
            found[unquote(batch)] = int(n_rows), run, int(seq)
    return found


def _committer(spark: SparkSession, target: str) -> Callable[[int, str, int, str], None]:
    """A function that makes one batch count, at once or not at all."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    store = spark._jvm.org.apache.hadoop.fs.FileSystem.newInstance(path(target).toUri(), spark._jsc.hadoopConfiguration())
    store.setWriteChecksum(False)  # the files are empty

    def commit(seq: int, batch: str, n_rows: int, run: str) -> None:
        store.create(path(f"{target}/_commits/{seq:012d}+{quote(batch, safe='')}+{n_rows}+{run}"), False).close()

    return commit


def append_batches(
    df: DataFrame,
    batch_col: str,
    target: str,
    batches_per_job: int | None = None,
    batch_bounds: Callable[[object, object], Column] | None = None,
) -> list:
    """Append ``df`` to the dataset at ``target``, one commit per value of ``batch_col``, in ascending order.

    Committed batches are skipped, unless ``df`` now holds another number of rows for them: then the
    batch's new rows replace the old ones. ``df`` must hold all rows of a batch, not only new ones, and no
    row without a batch. Returns the batches committed.

    All new batches are written in one pass over ``df``; ``batches_per_job`` splits a very long backlog, so
    that a stop costs less. ``batch_bounds(first, last)``, when given, returns a predicate on stored
    columns that holds for every row of batches ``first`` to ``last``; it reaches the scan.
    """
    spark = df.sparkSession
    done = _commits(spark, target)
    found = {r[0]: r[1] for r in df.groupBy(batch_col).count().collect()}
    if None in found:
        raise ValueError(f"{found[None]} rows have no {batch_col}")
    pending = [b for b in sorted(found) if done.get(str(b), (None,))[0] != found[b]]
    seq, commit = max((c[2] for c in done.values()), default=0), _committer(spark, target)
    for first in range(0, len(pending), batches_per_job or max(len(pending), 1)):
        chunk = pending[first : first + (batches_per_job or len(pending))]
        wanted = df.where(F.col(batch_col).isin(chunk))
        if batch_bounds is not None:
            wanted = wanted.where(batch_bounds(chunk[0], chunk[-1]))
        run = uuid.uuid4().hex
        wanted.withColumn("_batch", F.col(batch_col).cast("string")).write.parquet(f"{target}/changes/run={run}")
        for batch in chunk:
            seq += 1
            commit(seq, str(batch), found[batch], run)
    return pending


def read_appended(spark: SparkSession, target: str, schema: T.StructType, after: int = 0) -> DataFrame:
    """The committed rows of a dataset written by ``append_batches``, from commits later than number ``after``."""
    commits = [(batch, run) for batch, (_, run, seq) in _commits(spark, target).items() if seq > after]
    if not commits:
        return spark.createDataFrame([], schema)
    told = T.StructType([T.StructField("_batch", T.StringType()), T.StructField("run", T.StringType())])
    data = spark.read.schema(T.StructType([*schema, *told])).parquet(f"{target}/changes")
    return data.join(F.broadcast(spark.createDataFrame(commits, told)), told.names, "left_semi").select(*schema.names)


FOLD_SCHEMA = "seq long, part string, path string"


def _folds(spark: SparkSession, target: str) -> tuple[int, dict[str, str]]:
    """The last commit that the partitions of a keyed table hold, and each partition's current folder.

    One line per partition (such as a month), so the driver holds a small map.
    """
    try:
        log = spark.read.schema(FOLD_SCHEMA).parquet(f"{target}/_folds")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, {}
    newest = log.groupBy("part").agg(F.max_by("path", "seq").alias("path"), F.max("seq").alias("seq")).collect()
    return max(r["seq"] for r in newest), {r["part"]: r["path"] for r in newest}


def merge_batches(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    batch_col: str,
    target: str,
    part: Column,
    batches_per_job: int | None = None,
) -> list:
    """Upsert ``df`` into the keyed table at ``target``, batch by batch of ``batch_col``.

    Of the stored and the incoming rows of a key the one greatest by ``order`` wins (null lowest, ties to
    the greatest remaining values), which is what applying the batches one after another gives when
    ``order`` starts with the arrival time. Batches are committed as in ``append_batches``.

    The table is split by the text of ``part``, an expression of the key columns such as the month of the
    sales week. Once all batches are committed, the partitions that they touch are written anew; a single
    record then names the new folders. Returns the batches committed.
    """
    spark = df.sparkSession
    schema = T.StructType([f for f in df.schema if f.name != batch_col])
    merged = append_batches(df, batch_col, target, batches_per_job)
    folded, current = _folds(spark, target)
    last = max((c[2] for c in _commits(spark, target).values()), default=0)
    if last == folded:
        return merged
    text = F.coalesce(part.cast("string"), F.lit("none"))
    incoming = read_appended(spark, target, schema, folded)
    touched = sorted(r[0] for r in incoming.select(text).distinct().collect())
    stored = [current[p] for p in touched if p in current]
    rows = incoming.unionByName(spark.read.schema(schema).parquet(*stored)) if stored else incoming
    version = f"{target}/parts/{uuid.uuid4().hex}"
    latest_per_key(rows, keys, order).withColumn("_part", text).write.partitionBy("_part").parquet(version)
    entries = [(last, p, f"{version}/_part={_escape(p)}") for p in touched]
    spark.createDataFrame(entries, FOLD_SCHEMA).coalesce(1).write.mode("append").parquet(f"{target}/_folds")
    return merged


def _escape(value: str) -> str:
    """A partition value as Spark spells it in a folder name."""
    special = set('"#%\'*/:=?\\\x7f{[]^')
    return "".join(f"%{ord(ch):02X}" if ch in special or ord(ch) < 0x20 else ch for ch in value)


def read_merged(spark: SparkSession, target: str, schema: T.StructType, keys: list[str], order: list[str]) -> DataFrame:
    """The current content of a table kept by ``merge_batches``: one row per key of all committed batches."""
    folded, current = _folds(spark, target)
    rows = spark.read.schema(schema).parquet(*current.values()) if current else spark.createDataFrame([], schema)
    if all(seq <= folded for _, _, seq in _commits(spark, target).values()):
        return rows
    return latest_per_key(rows.unionByName(read_appended(spark, target, schema, folded)), keys, order)
