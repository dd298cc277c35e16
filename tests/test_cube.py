"""Merged bitmaps count like the lines themselves, for any choice of cells."""

import random

from pyspark.sql import functions as F

from ledgerlens.operators.cube import cube_cells, merged_cells


def test_any_choice_of_cells(spark):
    rng = random.Random(5)
    rows = [(str(rng.randint(1, 60)), rng.choice([None, *map(str, range(200))]), f"2022-0{rng.randint(1, 4)}", rng.choice("ABC"), rng.randint(1, 9))
            for _ in range(800)]
    tx = spark.createDataFrame(rows, "customer_id string, invoice string, order_month string, country string, quantity int").withColumn(
        "revenue", F.col("quantity").cast("decimal(18,4)"))
    segment = {str(i): "high" if i % 3 else "low" for i in range(1, 61)}
    cells = cube_cells(tx, spark.createDataFrame(list(segment.items()), "customer_id string, segment string")).checkpoint()
    some = cells.where("order_month in ('2022-01', '2022-03') and country <> 'B' and segment = 'high'")
    held = [r for r in rows if r[2] in ("2022-01", "2022-03") and r[3] != "B" and segment[r[0]] == "high"]
    found = merged_cells(some, []).first()
    assert (found.customers, found.orders, found.units) == (len({r[0] for r in held}), len({r[1] for r in held} - {None}), sum(r[4] for r in held))
