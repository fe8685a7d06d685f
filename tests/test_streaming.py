"""Streaming jobs over files that arrive in several micro-batches."""

import datetime as dt
import os
import random
import tempfile

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.readwriter import DataFrameWriter

from ridelens.sources.tables import RAW_TEXT_COLUMNS
from ridelens.streaming import alert_history, fare_alerts, incremental_merge, live_demand


def _line(row_order, ingest, booking_id, zone, status="Completed", time="10:15:00"):
    """A made-up raw booking line; fields not set here are the export's NULL token."""
    row = {c: "null" for c in RAW_TEXT_COLUMNS}
    row.update({"booking_date": "2024-03-05", "booking_time": time, "booking_id": f'"{booking_id}"',
                "status": status, "pickup_zone": zone, "drop_zone": "Z", "vehicle_type": "Auto"})
    return {"row_order": row_order, "ingest_ts": ingest, **row}


def t(hour, minute):
    return dt.datetime(2024, 3, 5, hour, minute)


def _write_files(folder, batches):
    schema = pa.schema([("row_order", pa.int64()), ("ingest_ts", pa.timestamp("us"))]
                       + [(c, pa.string()) for c in RAW_TEXT_COLUMNS])
    for i, lines in enumerate(batches):
        path = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(pa.Table.from_pylist(lines, schema=schema), path)
        os.utime(path, (1_700_000_000 + 100 * i, 1_700_000_000 + 100 * i))


def _run(spark, folder, files_per_batch):
    work = tempfile.mkdtemp(prefix="live-")
    live_demand.start_live_demand(spark, folder, f"{work}/out", f"{work}/ckpt", files_per_batch)
    rows = live_demand.live_demand_result(spark, f"{work}/out").collect()
    return sorted((r.pickup_zone, r.window_start.hour, r.bookings, r.completed, r.cancelled) for r in rows)


def test_earlier_lines_in_later_batches_replace_the_counted_line(spark):
    first = [
        _line(10, t(10, 20), "RB1", "A"),
        _line(11, t(13, 0), "RB2", "A"),                        # arrives too late to count
        _line(12, t(10, 25), "RB3", "A", "Cancelled by Driver"),
        _line(12, t(10, 25), "RB3", "A", "Cancelled by Driver"),  # an exact copy
    ]
    second = [
        _line(5, t(10, 16), "RB1", "B"),    # RB1's true first line: moves from A to B
        _line(3, t(10, 30), "RB2", "A"),    # RB2's first line, on time
        _line(20, t(11, 0), "RB3", "B"),    # later than RB3's counted line: ignored
    ]
    folder = tempfile.mkdtemp(prefix="arrivals-")
    _write_files(folder, [first, second])
    expected = [("A", 10, 2, 1, 1), ("B", 10, 1, 1, 0)]
    assert _run(spark, folder, 1) == expected
    assert _run(spark, folder, None) == expected


def _fares(spark, lines):
    schema = ", ".join(["row_order bigint", "ingest_ts timestamp_ntz", *(f"{c} string" for c in RAW_TEXT_COLUMNS)])
    names = ["row_order", "ingest_ts", *RAW_TEXT_COLUMNS]
    return spark.createDataFrame([tuple(line[n] for n in names) for line in lines], schema)


def _fare_line(row_order, booking_id, day, fare):
    return {**_line(row_order, t(10, 0), booking_id, "A"), "booking_date": f"2024-03-{day:02d}", "fare": str(fare)}


FARE_BATCHES = [
    [_fare_line(100 + i, f"R{i}", 1 + i % 4, 100 + i) for i in range(12)] + [_fare_line(150, "HIGH", 6, 900), _fare_line(151, "MID", 6, 150)],
    [_fare_line(200 + i, f"L{i}", 1, 800 + 9 * i) for i in range(20)],      # late fares raise the fence: MID's alert goes
    [_fare_line(5, "HIGH", 9, 5000), _fare_line(300, "MID", 7, 9999)],      # HIGH's true first line moves it to another day
    [_fare_line(6, "R0", 20, 120)],
]


def _current(spark, state):
    return sorted(map(tuple, fare_alerts.fare_alerts_result(spark, state).collect()))


def test_fare_alerts_do_not_depend_on_batches_or_stops(spark, monkeypatch):
    state, whole = tempfile.mkdtemp(prefix="fares-"), tempfile.mkdtemp(prefix="fares-")
    fare_alerts.process_batch(spark, _fares(spark, sum(FARE_BATCHES, [])), whole, 0)
    write = fare_alerts._write
    for number, lines in enumerate(FARE_BATCHES):
        for stop in range(4 * (number == 2)):  # stop before each write in turn, and replay the batch
            left = iter(range(stop))

            def failing(df, path, batch_id, left=left):
                if next(left, None) is None:
                    raise InterruptedError
                return write(df, path, batch_id)

            monkeypatch.setattr(fare_alerts, "_write", failing)
            with pytest.raises(InterruptedError):
                fare_alerts.process_batch(spark, _fares(spark, lines), state, number)
            monkeypatch.setattr(fare_alerts, "_write", write)
        fare_alerts.process_batch(spark, _fares(spark, lines), state, number)
        if number == 0:
            assert [row[0] for row in _current(spark, state)] == ["HIGH", "MID"]
    assert _current(spark, state) == _current(spark, whole)
    assert [row[:2] for row in _current(spark, state)] == [("HIGH", dt.date(2024, 3, 9))]
    raised = [r.booking_id for r in fare_alerts.emitted_alerts(spark, state).collect()]
    assert len(raised) == len(set(raised)) and {"HIGH", "MID"} <= set(raised)


def _history_day_by_day(lines, days, k):
    """All standing alerts after each arrival day, worked out anew, for comparison."""
    raised, standing = {}, set()
    for today in sorted({line["ingest_ts"].date() for line in lines}):
        known = {}
        for line in sorted(lines, key=lambda x: x["row_order"]):
            if line["ingest_ts"].date() <= today:
                known.setdefault(line["booking_id"].strip('"'), line)
        standing = set()
        for name, line in known.items():
            if "null" in (line["fare"], line["vehicle_type"]):
                continue
            date = dt.date.fromisoformat(line["booking_date"])
            reference = [float(x["fare"]) for x in known.values() if x["fare"] != "null" and x["vehicle_type"] == line["vehicle_type"]
                         and 1 <= (date - dt.date.fromisoformat(x["booking_date"])).days <= days]
            if reference:
                q1, q3 = np.percentile(reference, [25, 75])
                if float(line["fare"]) > q3 + k * (q3 - q1):
                    standing.add(name)
                    raised.setdefault(name, (today, date, line["vehicle_type"], float(line["fare"]), round(q3 + k * (q3 - q1), 6)))
    return {name: (*alert, name not in standing) for name, alert in raised.items()}


@pytest.mark.parametrize("seed", [1, 2])
def test_alert_history_equals_all_alerts_of_each_day(spark, seed):
    r = random.Random(seed)
    lines = []
    for n in range(260):
        day = r.randint(1, 14)
        arrival = day + r.choice((0, 0, 0, 1, 2, 9))
        lines.append({**_fare_line(0, r.choice((f"RB{n}", f"RB{r.randint(0, 259)}")), day, r.choice((r.randint(80, 200), r.randint(80, 900)))),
                      "ingest_ts": dt.datetime(2024, 3, arrival, 9), "vehicle_type": r.choice(("Auto", "Auto", "Mini", "null"))})
    for line, order in zip(lines, r.sample(range(1000), len(lines))):
        line["row_order"] = order
    lines[7]["fare"] = "null"
    want = _history_day_by_day(lines, 4, 0.5)
    assert {alert[-1] for alert in want.values()} == {True, False}
    lines += lines[:20]  # exact repeats change nothing
    for last_days in ((31,), (6, 7, 31)):
        state, done = tempfile.mkdtemp(prefix="history-"), 0
        for number, last in enumerate(last_days):
            batch = _fares(spark, [x for x in lines if done < x["ingest_ts"].day <= last])
            for _ in range(1 + (number == 1)):  # one batch is replayed, as after a stop
                alert_history.process_batch(spark, batch, state, number, 4, 0.5)
            done = last
        got = alert_history.alert_history(spark, state, 4, 0.5).collect()
        assert len(got) == len(want)
        assert {x.booking_id: (x.raised_on, x.booking_date, x.vehicle_type, x.fare, round(x.upper_fence, 6), x.withdrawn) for x in got} == want


def test_merge_takes_lines_that_arrive_later_on_a_committed_day(spark):
    def day(d, hour):
        return dt.datetime(2024, 3, d, hour)

    noon = [_line(1, day(5, 9), "RB1", "A"), _line(4, day(5, 11), "RB2", "A"), _line(9, day(6, 10), "RB3", "A")]
    night = [_line(7, day(6, 20), "RB3", "B"), _line(8, day(6, 21), "RB4", "A"), _line(2, day(6, 22), "RB1", "C"),
             _line(11, day(7, 1), "RB5", "A")]

    def merged(*runs, **options):
        work = tempfile.mkdtemp(prefix="merge-")
        for lines in runs:
            incremental_merge.merge_batches(spark, _fares(spark, lines), f"{work}/table", f"{work}/log", **options)
        return sorted((r.booking_id, r.row_order) for r in
                      incremental_merge.merged_table(spark, f"{work}/table", f"{work}/log").collect())

    want = [("RB1", 1), ("RB2", 4), ("RB3", 7), ("RB4", 8), ("RB5", 11)]
    assert merged(noon + night) == want
    assert merged(noon, noon + night) == want
    assert merged(noon, noon + night, noon + night) == want
    assert merged(*[noon + night] * 3, max_days=1) == want


def test_merge_repeats_a_day_that_was_written_but_not_committed(spark, monkeypatch):
    lines = [_line(i, dt.datetime(2024, 3, 1 + i % 3, 8), f"RB{i % 5}", "A") for i in range(12)]
    work = tempfile.mkdtemp(prefix="merge-")
    paths = f"{work}/table", f"{work}/log"
    incremental_merge.merge_batches(spark, _fares(spark, lines), *paths, max_days=1)
    with monkeypatch.context() as stopped:
        stopped.setattr(DataFrameWriter, "json", lambda *args, **kwargs: (_ for _ in ()).throw(InterruptedError()))
        with pytest.raises(InterruptedError):
            incremental_merge.merge_batches(spark, _fares(spark, lines), *paths, max_days=1)
    for _ in range(3):
        incremental_merge.merge_batches(spark, _fares(spark, lines), *paths, max_days=1)
    once = tempfile.mkdtemp(prefix="merge-")
    incremental_merge.merge_batches(spark, _fares(spark, lines), f"{once}/table", f"{once}/log")
    whole = incremental_merge.merged_table(spark, f"{once}/table", f"{once}/log")
    assert sorted(map(tuple, incremental_merge.merged_table(spark, *paths).collect()), key=str) == sorted(map(tuple, whole.collect()), key=str)
