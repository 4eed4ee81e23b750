"""Streaming hourly vitals: equal to the batch result, restartable, idempotent."""

from __future__ import annotations

import datetime as dt

from chartwise.sources.tables import SCHEMAS
from chartwise.streaming import hourly_vitals as hv
from tests.oracle import rows_of_spark


def _readings(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["chartevents"])


def _row(stay, charttime, stored, item, value):
    return (1, 1, stay, charttime, stored, item, value, "u")


T0 = dt.datetime(2150, 1, 1, 10, 15)


def _batches():
    h = dt.timedelta(hours=1)
    first = [_row(1, T0, T0, 220045, 80.0), _row(1, T0, T0, 211, 90.0),
             _row(1, T0 + h, T0 + h, 220210, 18.0), _row(2, T0, T0, 220052, 70.0),
             _row(2, T0, T0, 220052, None), _row(2, T0, T0, 999, 1.0)]
    # late readings: charted in earlier hours, stored days later
    second = [_row(1, T0, T0 + 50 * h, 220045, 100.0), _row(2, T0 + 2 * h, T0 + 60 * h, 646, 97.0),
              _row(1, T0 + h, T0 + 70 * h, 220210, 18.0)]
    third = [_row(3, T0 + 30 * h, T0 + 80 * h, 220277, 95.0), _row(1, T0, T0 + 90 * h, 456, 65.0)]
    return [first, second, third]


def test_stream_with_restart_matches_batch(spark, scratch_dir):
    batches = _batches()
    source = f"{scratch_dir}/source"
    out = f"{scratch_dir}/out"
    for i, rows in enumerate(batches[:2]):
        _readings(spark, rows).coalesce(1).write.parquet(f"{source}/{i:03d}")
    hv.run_hourly_vitals_stream(spark, f"{source}/*", out)
    # stop, add a file, restart on the same checkpoint
    _readings(spark, batches[2]).coalesce(1).write.parquet(f"{source}/002")
    result = hv.run_hourly_vitals_stream(spark, f"{source}/*", out)
    everything = _readings(spark, [r for b in batches for r in b])
    assert rows_of_spark(result) == rows_of_spark(hv.batch_hourly_vitals(everything))
    row = result.where("stay_id = 1 AND hour_bucket = '2150-01-01 10:00:00'").first()
    assert row["n_readings"] == 4 and row["avg_hr"] == 90.0 and row["max_hr"] == 100.0
    assert row["avg_map"] == 65.0


def test_replayed_batch_is_not_counted_twice(spark, scratch_dir):
    table = hv.vitals_table(spark, f"{scratch_dir}/table")
    batches = _batches()
    for i in (0, 1, 1, 0):
        table.merge(hv.hourly_partials(_readings(spark, batches[i])), hv.merge_partials, "stream", i)
    expected = hv.batch_hourly_vitals(_readings(spark, batches[0] + batches[1]))
    assert rows_of_spark(hv.read_hourly_vitals(spark, f"{scratch_dir}/table")) == rows_of_spark(expected)
