"""Shares of very large cohorts are rounded once."""

from ledgerlens.operators.cohorts import cohort_matrix_30d, retention_curve


def test_cohort_of_two_million(spark):
    counts = spark.createDataFrame([("2022-01", 0, 2_000_001), ("2022-01", 1, 249_001), ("2022-02", 0, 2_000_000), ("2022-02", 1, 249_000)],
                                   "cohort_month string, cohort_index int, customers long")
    matrix = cohort_matrix_30d(counts)
    found = {(r.cohort_month, r.cohort_index): r.retention_pct for r in matrix.collect()}
    # 249001 / 2000001 = 0.12450044, just above the middle; 0.1245 lies on it and goes to the even digit.
    assert found == {("2022-01", 0): 100.0, ("2022-01", 1): 12.5, ("2022-02", 0): 100.0, ("2022-02", 1): 12.4}
    assert retention_curve(matrix).first().avg_retention_pct == 12.45
