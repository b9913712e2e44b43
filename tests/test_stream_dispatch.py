"""The daily dispatch stream updates a day already reported when a late or corrected row lands.

The rows are invented for the test.
"""

from __future__ import annotations

from datetime import date, datetime

from gridmill.streaming import dispatch as stream_dispatch

SCHEMA = ("case_id bigint, stage string, quantity string, kind string, name string, initial_time timestamp_ntz, "
          "ts timestamp_ntz, value double, written_at timestamp_ntz")
W0 = datetime(2030, 1, 1, 0)
POWER = ("DA", "ActivePowerVariable", "ThermalStandard")


def _rows(spark, data):
    return spark.createDataFrame(data, SCHEMA)


def _report(spark, root):
    return sorted(tuple(r) for r in stream_dispatch.daily_dispatch_energy_report(spark, root).collect())


def test_late_and_corrected_rows_update_their_day(spark, tmp_path):
    root, landing, cp = str(tmp_path / "sink"), str(tmp_path / "landing"), str(tmp_path / "cp")
    first = [
        (1, *POWER, "G1", W0, datetime(2030, 1, 1, 0), 10.0, datetime(2030, 1, 1, 1)),
        (1, *POWER, "G2", W0, datetime(2030, 1, 1, 5), 5.0, datetime(2030, 1, 1, 1)),
        # look-ahead hour of the window: never realised
        (1, *POWER, "G1", W0, datetime(2030, 1, 2, 3), 99.0, datetime(2030, 1, 1, 1)),
        (1, "DA", "OnVariable", "ThermalStandard", "G1", W0, datetime(2030, 1, 1, 0), 1.0, datetime(2030, 1, 1, 1)),
    ]
    _rows(spark, first).write.mode("append").parquet(landing)
    stream = spark.readStream.schema(SCHEMA).parquet(landing)
    stream_dispatch.start_daily_dispatch_energy(spark, stream, cp, root).awaitTermination()
    assert _report(spark, root) == [(1, date(2030, 1, 1), 15.0, 2)]

    later = [
        # a correction of G1's hour lands later and wins; a repeat of G2's row counts once
        (1, *POWER, "G1", W0, datetime(2030, 1, 1, 0), 12.0, datetime(2030, 1, 3, 0)),
        (1, *POWER, "G2", W0, datetime(2030, 1, 1, 5), 5.0, datetime(2030, 1, 3, 0)),
        (1, *POWER, "G3", datetime(2030, 1, 2), datetime(2030, 1, 2, 1), 7.0,
         datetime(2030, 1, 3, 0)),
    ]
    _rows(spark, later).write.mode("append").parquet(landing)
    stream = spark.readStream.schema(SCHEMA).parquet(landing)
    stream_dispatch.start_daily_dispatch_energy(spark, stream, cp, root).awaitTermination()
    assert _report(spark, root) == [(1, date(2030, 1, 1), 17.0, 2), (1, date(2030, 1, 2), 7.0, 1)]
