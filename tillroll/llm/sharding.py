"""Shards of equal row counts along a Hilbert curve through the documents' metadata.

Each metadata column is cut into cells of about equally many rows, the cells of a document give its
point in a cube, and the documents are ordered by the Hilbert curve through that cube. Neighbours
on the curve are neighbours in every column, so each run of the order covers a narrow range of all
of them, and readers that filter on any column skip most files by their statistics.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.common import documents, saved
from tillroll.session import run_folder

#: Bits per column: each is cut into 2**BITS cells.
BITS = 5
#: Bytes of rows that a task writes, and the number of tasks from which on they take more.
TASK_BYTES = 64 << 20
MOST_TASKS = 50_000


def _cuts(docs: DataFrame, name: str) -> list:
    """The values of a column at which its cells end, so that cells hold about equally many rows.

    Rows are counted per value and the counts summed up in the order of the whole values. A value more
    frequent than a cell fills cells of its own; null stands before all values.
    """
    counts = docs.groupBy(F.col(name).alias("value")).agg(F.count("*").alias("n")).repartitionByRange("value").sortWithinPartitions("value")
    counts = saved(counts.select("value", "n", F.monotonically_increasing_id().alias("at")), "value-counts").withColumn("task", F.shiftright("at", 33))
    tasks = counts.groupBy("task").agg(F.sum("n").alias("held"))
    # One line per task of the sort.
    tasks = tasks.select("task", (F.sum("held").over(Window.orderBy("task")) - F.col("held")).alias("before"), F.sum("held").over(Window.partitionBy()).alias("total"))
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("task").orderBy("at"))
    ends = counts.join(F.broadcast(tasks), "task").select("value", "n", "total", upto.alias("upto"))
    ends = ends.where(f"upto < total AND (upto << {BITS}) div total > ((upto - n) << {BITS}) div total AND value IS NOT NULL")
    return sorted(r["value"] for r in ends.select("value").collect())


def _cell(column: Column, cuts: list) -> Column:
    """How many of ``cuts`` lie below the column's value."""
    return reduce(lambda a, b: a + b, [F.coalesce((column > F.lit(c)).cast("int"), F.lit(0)) for c in cuts], F.lit(0))


def hilbert_index(cells: list[Column], bits: int = BITS) -> Column:
    """Place on the Hilbert curve of a point given by whole numbers under 2**bits.

    Works on one bit plane after the other: first the point is turned into the curve's own frame,
    then its Gray code is undone, and last the bits of all axes are interleaved.
    """
    n = len(cells)

    def turned(point: Column, plane: Column) -> Column:
        x, low = [point[f"x{i}"] for i in range(n)], plane - 1
        for i in range(n):
            is_set = x[i].bitwiseAND(plane) != 0
            swap = x[0].bitwiseXOR(x[i]).bitwiseAND(low)
            first = F.when(is_set, x[0].bitwiseXOR(low)).otherwise(x[0].bitwiseXOR(swap))
            if i:
                x[i] = F.when(is_set, x[i]).otherwise(x[i].bitwiseXOR(swap))
            x[0] = first
        return F.struct(*(c.alias(f"x{i}") for i, c in enumerate(x)))

    def coded(point: Column) -> Column:
        x = [point["x0"]]
        for i in range(1, n):
            x.append(point[f"x{i}"].bitwiseXOR(x[-1]))
        flips = [F.when(x[-1].bitwiseAND(F.lit(1 << b)) != 0, (1 << b) - 1).otherwise(0) for b in range(1, bits)]
        flip = reduce(lambda a, b: a.bitwiseXOR(b), flips, F.lit(0))
        x = [c.bitwiseXOR(flip) for c in x]
        bit = [F.shiftleft(F.shiftright(c, b).bitwiseAND(F.lit(1)), b * n + n - 1 - i) for b in range(bits) for i, c in enumerate(x)]
        return reduce(lambda a, b: a + b, bit)

    planes = F.array(*(F.lit(1 << b) for b in range(bits - 1, 0, -1)))
    start = F.struct(*(c.cast("int").alias(f"x{i}") for i, c in enumerate(cells)))
    return F.aggregate(planes, start, turned, coded)


def _free(name: str, columns: list[str]) -> str:
    """``name``, with underscores before it until no column is called so."""
    while name.lower() in map(str.lower, columns):
        name = f"_{name}"
    return name


def _layout(rows: DataFrame) -> DataFrame:
    """Which task takes which rows: ``task``, and the number of rows before it, per ``curve`` and ``part``.

    ``rows`` has ``curve``, ``tie`` and ``size``. Cells of more than half a task's bytes are cut into parts by
    ``tie``. The table has at most one line per cell of the cube and one per part, which is half a task.
    """
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    room = max(TASK_BYTES, total // MOST_TASKS)
    cells = rows.groupBy("curve").agg(F.ceil(F.sum("size") * 2 / room).cast("int").alias("parts"))
    parts = rows.join(F.broadcast(cells), "curve").groupBy("curve", "parts", _part().alias("part")).agg(F.count("*").alias("n"), F.sum("size").alias("bytes"))
    order = Window.orderBy("curve", "part")
    parts = parts.select("curve", "parts", "part", (F.sum("n").over(order) - F.col("n")).alias("before"), F.expr(f"int((sum(bytes) OVER (ORDER BY curve, part) - bytes) div {room})").alias("task"))
    return parts.select("curve", "parts", "part", "task", F.min("before").over(Window.partitionBy("task")).alias("before"))


def _part() -> Column:
    return F.pmod("tie", "parts").cast("int")


def write_shards(docs: DataFrame, path: str, by: tuple[str, ...] = ("lang", "source", "n_chars"), shards: int = 8) -> DataFrame:
    """Write ``docs`` as Parquet to the new folder ``path``, and return them as read from there.

    The result has the columns ``document``, ``shard`` and ``slot``. Every shard is a folder of files in
    curve order. Shards are runs of the order and differ by one row at most; ``slot`` counts from 0 within
    a shard. Texts move once, to tasks of about equal bytes. A frequent point of the cube is dealt to
    several tasks by a hash of all columns; only rows that repeat in every column stay together. Nulls
    sort first, repeated rows get places of their own, an empty table gives no rows.
    """
    curve = hilbert_index([_cell(docs[c], _cuts(docs, c)) for c in by])
    wide = [f.name for f in docs.schema.fields if isinstance(f.dataType, (T.StringType, T.BinaryType))]
    size = reduce(lambda a, b: a + b, [F.coalesce(F.octet_length(docs[c]), F.lit(0)).cast("long") for c in wide], F.lit(8 * len(docs.columns)))
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("document"), curve.alias("curve"), F.xxhash64(*docs.columns).alias("tie"), size.alias("size"))
    places = saved(rows.select("curve", "tie", "size"), "curve-places")
    layout = saved(_layout(places), "curve-layout")
    tasks = layout.agg(F.coalesce(F.max("task"), F.lit(0)) + 1).first()[0]
    total = places.count()

    cells = layout.select("curve", "parts").distinct()
    placed = rows.join(F.broadcast(cells), "curve").withColumn("part", _part()).join(F.broadcast(layout.drop("parts")), ["curve", "part"])
    placed = placed.repartitionById(tasks, F.col("task")).sortWithinPartitions("curve", "part", "tie")
    # The lower 33 bits of the number are the row's place in its task.
    rank = F.col("before") + F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    placed = placed.select("document", rank.alias("rank")).withColumn("shard", F.expr(f"int(rank * {shards} div {max(total, 1)})"))
    # The smallest rank of a shard is its number times the total over the shards, rounded up.
    slot = F.col("rank") - F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    names = [_free(n, docs.columns) for n in ("shard", "slot")]
    out = placed.select("document.*", F.col("shard").alias(names[0]), slot.alias(names[1])).sortWithinPartitions(*names)
    out.write.partitionBy(names[0]).parquet(path)
    back = docs.sparkSession.read.schema(out.schema).parquet(path)
    return back.select(F.struct(*(back[c] for c in docs.columns)).alias("document"), back[names[0]].alias("shard"), back[names[1]].alias("slot"))


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard and slot of every document, with the size and checksum of its text as read from the shard."""
    text = F.coalesce("document.text", F.lit(""))
    return write_shards(documents(spark, base_dir), run_folder(spark, "shards")).select(
        "document.doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
