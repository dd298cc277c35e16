"""Inactivity alerts: the same result for any order of arrival, batching and restart."""

import datetime as dt
import os
import random
import tempfile
from decimal import Decimal

from ledgerlens.sources.tables import INVOICE_LINES_SCHEMA
from ledgerlens.streaming import inactivity


def made_lines():
    """Made-up sales of a few customers with gaps around the 90-day limit, repeated and late deliveries included."""
    rng = random.Random(12)
    start, rows = dt.datetime(2022, 1, 1, 9), []
    for customer in ("1", "2", "3", "4", "5", "6"):
        when = start + dt.timedelta(days=rng.randint(0, 40))
        for k in range(7):
            arrived = when + dt.timedelta(days=rng.choice([1, 1, 60]))
            rows += [(f"{customer}-{k}", f"p{j}", "mug", k + 1, when + dt.timedelta(hours=j), Decimal("2.50"), customer, "France", arrived)
                     for j in range(2)]
            when += dt.timedelta(days=rng.choice([3, 89, 90, 91, 130]), hours=rng.randint(0, 10))
    return rows + [(*r[:8], r[8] + dt.timedelta(days=9)) for r in rows[::5]]


def expected(rows):
    sales = {}
    for r in {r[:8] for r in rows}:
        sales.setdefault(r[6], []).append((r[4], r[3] * r[5]))
    today, out = max(r[4] for r in rows).date(), set()
    for customer, held in sales.items():
        held.sort()
        for i, (when, _) in enumerate(held):
            later = held[i + 1][0] if i + 1 < len(held) else None
            if ((later.date() if later else today) - when.date()).days > 90:
                out.add((customer, when, when.date() + dt.timedelta(days=91), sum(v for _, v in held[:i + 1]), later))
    return out


def run(spark, batches, stop_after):
    """Streams the batches, with a stop in between; returns the alerts and the changes logged on the way."""
    folder = tempfile.mkdtemp(prefix="run-alerts-", dir="/tmp")
    for part in (range(stop_after), range(stop_after, len(batches))):
        for i in part:
            spark.createDataFrame(batches[i], INVOICE_LINES_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"lines/n{i:02d}"))
        inactivity.start_alert_stream(spark, f"{folder}/lines/*", f"{folder}/out", max_files_per_trigger=1).awaitTermination()
    return ({tuple(r) for r in inactivity.read_alerts(spark, f"{folder}/out").collect()},
            inactivity.read_alert_log(spark, f"{folder}/out").collect(), f"{folder}/out")


def test_order_of_arrival_does_not_matter(spark):
    rows = made_lines()
    want = expected(rows)
    assert len(want) > 5
    by_arrival = sorted(rows, key=lambda r: r[8])
    third = len(rows) // 3 + 1
    alerts, log, base = run(spark, [by_arrival[i:i + third] for i in range(0, len(rows), third)], 1)
    assert alerts == want
    assert {r.batch_id for r in log} == {0, 1, 2}  # raised while the stream runs
    assert {r.change for r in log} >= {"raised", "corrected"}

    # The last batch once more, as after a stop before it was marked as done.
    inactivity.update_alerts(spark, spark.createDataFrame(by_arrival[2 * third:], INVOICE_LINES_SCHEMA), 2, base)
    assert {tuple(r) for r in inactivity.read_alerts(spark, base).collect()} == want
    assert len(inactivity.read_alert_log(spark, base).collect()) == len(log)

    backwards = by_arrival[::-1]
    alerts, log, _ = run(spark, [backwards[:third], backwards[third:]], 1)
    assert alerts == want


def test_late_line_withdraws_an_alert(spark):
    def line(day, arrived):
        return (f"i{day}", "p", "mug", 1, dt.datetime(2022, 1, 1) + dt.timedelta(days=day), Decimal("1.00"), "7", "France",
                dt.datetime(2022, 1, 1) + dt.timedelta(days=arrived))

    alerts, log, _ = run(spark, [[line(0, 1), line(120, 121)], [line(60, 130)]], 1)
    assert alerts == set()
    assert [(r.batch_id, r.change) for r in sorted(log, key=lambda r: r.batch_id)] == [(0, "raised"), (1, "withdrawn")]
