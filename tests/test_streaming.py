"""Streaming jobs over small landed files, stopped and restarted from their checkpoints."""

import datetime as dt
import os
from collections import Counter

from tillroll.sources.tables import SALES_RAW_SCHEMA, SALES_TYPED_SCHEMA
from tillroll.streaming import sales as streams


# Sales rows below are made up for the test.
def _row(item, week, loaded, sales, weight=" 10.5 ", item_type="Dairy"):
    return (item, weight, "Low Fat", "0.1", item_type, 100.0, "OUT000001", 2000, None, "Tier 1", "Grocery Store", sales, week, loaded)


W1, W2 = dt.datetime(2023, 1, 2), dt.datetime(2023, 1, 9)
BATCH_1 = [
    _row("FD1", W1, dt.datetime(2023, 1, 9, 8), 5.0),
    _row("FD1", W1, dt.datetime(2023, 1, 9, 8), 5.0),  # resent copy
    _row("FD2", W1, dt.datetime(2023, 1, 10, 1), None, weight="12,85"),
]
BATCH_2 = [
    _row("FD1", W1, dt.datetime(2023, 1, 9, 8), 5.0),  # the same copy again, in a later file
    _row("FD3", W2, dt.datetime(2023, 1, 16, 3), 2.5, item_type=None),
    _row("FD4", W1, dt.datetime(2023, 3, 1, 0), 1.0),  # arrives 58 days after its week
]


def _land(spark, landing, name, rows):
    spark.createDataFrame(rows, SALES_RAW_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, name))


def _bag(rows):
    return Counter(tuple(r) for r in rows)


def test_ingest_survives_restart(spark, scratch):
    landing, sink, ckpt = (os.path.join(scratch, p) for p in ("landing", "sink", "ckpt"))
    _land(spark, landing, "f1", BATCH_1)
    streams.ingest_typed(spark, landing, sink, ckpt)
    streams.ingest_typed(spark, landing, sink, ckpt)
    _land(spark, landing, "f2", BATCH_2)
    streams.ingest_typed(spark, landing, sink, ckpt)
    got = spark.read.schema(SALES_TYPED_SCHEMA).parquet(sink).collect()
    assert len(got) == len(BATCH_1) + len(BATCH_2)
    assert sorted(r["item_weight"] is None for r in got).count(True) == 1


def test_resent_rows_dropped_across_batches(spark, scratch):
    landing, sink, ckpt = (os.path.join(scratch, p) for p in ("landing", "sink", "ckpt"))
    _land(spark, landing, "f1", BATCH_1)
    streams.drop_resent(spark, landing, sink, ckpt)
    _land(spark, landing, "f2", BATCH_2)
    streams.drop_resent(spark, landing, sink, ckpt)
    got = streams.read_unique(spark, sink).collect()
    assert _bag(got) == _bag(set(BATCH_1 + BATCH_2))


def test_late_rows_routed(spark, scratch):
    landing, main, late, ckpt = (os.path.join(scratch, p) for p in ("landing", "main", "late", "ckpt"))
    _land(spark, landing, "f1", BATCH_1)
    streams.route_late(spark, landing, main, late, ckpt)
    _land(spark, landing, "f2", BATCH_2)
    streams.route_late(spark, landing, main, late, ckpt)
    late_rows = spark.read.parquet(late).collect()
    assert [(r["item_identifier"], r["delay_days"]) for r in late_rows] == [("FD4", 58)]
    assert spark.read.parquet(main).count() == len(BATCH_1) + len(BATCH_2) - 1


def test_type_week_totals_keep_late_rows(spark, scratch):
    landing, result, ckpt = (os.path.join(scratch, p) for p in ("landing", "result", "ckpt"))
    _land(spark, landing, "f1", BATCH_1)
    streams.type_week_totals(spark, landing, result, ckpt)
    _land(spark, landing, "f2", BATCH_2)
    streams.type_week_totals(spark, landing, result, ckpt)
    got = {(r["item_type"], r["recorded_at"]): (r["n_rows"], r["total_sales"]) for r in streams.read_totals(spark, result).collect()}
    assert got == {("Dairy", W1): (5, 16.0), (None, W2): (1, 2.5)}


def test_resent_rows_dropped_whatever_the_order_of_files(spark, scratch):
    """Several files land per round, newest arrivals first; no row is lost and no copy stays."""
    landing, sink, ckpt = (os.path.join(scratch, p) for p in ("landing", "sink", "ckpt"))
    arrivals = [dt.datetime(2023, 1, 9) + dt.timedelta(days=20 * k) for k in range(12)]
    files = [[_row(f"FD{k}", W1, a, None), _row(f"FD{k}", W1, a, float("nan")), _row("FD0", W1, arrivals[0], None)] for k, a in enumerate(arrivals)]
    for turn in (2, 1, 0):
        for k in reversed(range(4 * turn, 4 * turn + 4)):
            _land(spark, landing, f"f{k}", files[k])
        streams.drop_resent(spark, landing, sink, ckpt, max_files_per_trigger=3)
    got = streams.read_unique(spark, sink)
    want = spark.createDataFrame([r for f in files for r in f], SALES_RAW_SCHEMA).distinct()
    assert got.count() == want.count() == 24
    assert got.exceptAll(want).isEmpty()
