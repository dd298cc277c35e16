"""The whole nightly run: clean, load the star schema, refresh segments, run and publish the analyses.

Every analysis reads the clean table as written, so the raw extract is
cleaned once per run.  The analyses do not depend on each other, and most end in
a few small tasks, so several run at a time.  Outputs go to `<out_dir>/<name>`
as Parquet; the four published tables are also written as headed CSV folders.
The run returns a manifest with one row per output and its row count, read back
from what was written.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import (arrivals, churn, cleaning, cohorts, customers, kpis, leakage, predictions, profiling,
                                  retention, revenue, reversals, rfm, warehouse)
from ledgerlens.plans.snapshots import read_clean_lines
from ledgerlens.session import scratch_path
from ledgerlens.sources.sinks import write_csv, write_parquet
from ledgerlens.sources.tables import read_country_list, read_customer_accounts, read_invoice_lines

AT_A_TIME = 8  # analyses that run side by side

PUBLISHED = ["Customer_Segments", "RFM_Segments", "High_Value_Inactive", "Cohort_Retention"]


def export_analysis_tables(spark: SparkSession, tx: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the four published tables (Parquet and headed CSV); returns their Parquet paths."""
    base = out_dir.rstrip("/")
    cust = customers.customer_metrics(tx).checkpoint(eager=True)
    thr = churn.churn_threshold(churn.purchase_gaps(tx))
    seg = customers.customer_segments(tx, cust, thr).checkpoint(eager=True)
    matrix = cohorts.cohort_matrix_30d(cohorts.cohort_counts_30d(tx)).checkpoint(eager=True)
    tables = {
        "Customer_Segments": seg,
        "RFM_Segments": rfm.rfm_table_quantile(cust),
        "High_Value_Inactive": leakage.high_value_inactive(seg, thr),
        "Cohort_Retention": cohorts.cohort_matrix_wide(matrix),
    }
    paths = {}
    for name, df in tables.items():
        paths[name] = write_parquet(df, f"{base}/{name}")
        write_csv(spark.read.parquet(paths[name]), f"{base}/csv/{name}")
    return paths


def _analyses(tx: DataFrame, raw: DataFrame, accounts: DataFrame, today: dt.date) -> dict[str, Callable[[], DataFrame]]:
    """All analyses by name, each planned when it is called; tables that several of them read are checkpointed here."""
    cust = customers.customer_metrics(tx).checkpoint(eager=True)
    thr = churn.churn_threshold(churn.purchase_gaps(tx)).checkpoint(eager=True)
    seg = customers.customer_segments(tx, cust, thr).checkpoint(eager=True)
    rfm_n = rfm.rfm_table_ntile(tx).checkpoint(eager=True)
    rfm_q = rfm.rfm_table_quantile(cust).checkpoint(eager=True)
    curve = customers.pareto_curve(cust).checkpoint(eager=True)
    matrix = cohorts.cohort_matrix_30d(cohorts.cohort_counts_30d(tx)).checkpoint(eager=True)
    hvi = leakage.high_value_inactive(seg, thr).checkpoint(eager=True)
    leak = leakage.leakage_summary(tx, cust, thr)
    ret = cohorts.cohort_retention(tx)
    summary_q = rfm.rfm_segment_summary_quantile(rfm_q)
    from ledgerlens.operators.rollups import customer_rollup
    rollup = customer_rollup(tx).checkpoint(eager=True)
    return {
        "dataset_overview": lambda: profiling.dataset_overview(raw), "describe_raw_lines": lambda: profiling.describe_raw_lines(raw),
        "missing_report": lambda: profiling.missing_report(raw), "duplicate_report": lambda: profiling.duplicate_report(raw),
        "cancellation_report": lambda: profiling.cancellation_report(raw),
        "nonpositive_report": lambda: profiling.nonpositive_report(raw), "log_histograms": lambda: profiling.log_histograms(raw),
        "schema_report": lambda: profiling.schema_report(tx),
        "late_arrival_impact": lambda: arrivals.late_arrival_impact(arrivals.clean_lines_with_first_arrival(raw)),
        "product_returns": lambda: leakage.product_returns(raw), "basket_size_trend": lambda: revenue.basket_size_trend(tx),
        "customer_recency_trend": lambda: churn.customer_recency_trend(tx),
        "cohort_retention_by_country": lambda: cohorts.cohort_retention_by_country(tx),
        "spend_tier_migration": lambda: customers.spend_tier_migration(tx), "revenue_bridge": lambda: customers.revenue_bridge(tx),
        "positive_stats": lambda: profiling.positive_stats(raw), "late_arrival_report": lambda: profiling.late_arrival_report(raw),
        "preview_lines": lambda: profiling.preview_lines(raw), "cleaning_log": lambda: cleaning.cleaning_log(raw),
        "monthly_revenue_trend": lambda: revenue.monthly_revenue_trend(tx),
        "monthly_active_customers": lambda: revenue.monthly_active_customers(tx),
        "top_countries": lambda: revenue.top_countries(tx), "revenue_by_country": lambda: revenue.revenue_by_country(tx),
        "order_value_stats": lambda: revenue.order_value_stats(tx), "average_order_value": lambda: revenue.average_order_value(tx),
        "revenue_by_weekday": lambda: revenue.revenue_by_weekday(tx), "revenue_by_hour": lambda: revenue.revenue_by_hour(tx),
        "customer_metrics": lambda: cust, "top_customers": lambda: customers.top_customers(tx, today),
        "top_customer_profiles": lambda: customers.top_customer_profiles(cust), "pareto_curve": lambda: curve,
        "pareto_shares": lambda: customers.pareto_shares(curve), "revenue_quartiles": lambda: customers.revenue_quartiles(cust),
        "spend_quartile_behavior": lambda: customers.spend_quartile_behavior(seg),
        "customer_correlations": lambda: customers.customer_correlations(cust),
        "new_vs_returning": lambda: customers.new_vs_returning(tx),
        "rfm_table_ntile": lambda: rfm_n, "rfm_segment_summary": lambda: rfm.rfm_segment_summary(rfm_n),
        "rfm_segment_summary_quantile": lambda: summary_q,
        "rfm_segment_distribution": lambda: rfm.rfm_segment_distribution(rfm_q), "rfm_points": lambda: rfm.rfm_points(rfm_q),
        "top_segments": lambda: rfm.top_segments(summary_q), "revenue_risk_by_segment": lambda: rfm.revenue_risk_by_segment(rfm_n),
        "rfm_segment_history": lambda: rfm.rfm_segment_history(tx), "predict_churn": lambda: predictions.predict_churn(tx),
        "net_cancelled_sales": lambda: reversals.net_cancelled_sales(raw),
        "cohort_retention": lambda: ret, "cohort_pivot": lambda: cohorts.cohort_pivot(ret),
        "cohort_counts_30d": lambda: cohorts.cohort_counts_30d(tx), "retention_curve": lambda: cohorts.retention_curve(matrix),
        "overall_retention": lambda: retention.overall_retention(tx), "monthly_retention": lambda: retention.monthly_retention(tx),
        "monthly_churn": lambda: retention.monthly_churn(tx), "repeat_purchase_rate": lambda: retention.repeat_purchase_rate(tx),
        "customer_lifetime": lambda: retention.customer_lifetime(tx),
        "repeat_purchase_trend": lambda: retention.repeat_purchase_trend(tx),
        "purchase_gaps": lambda: churn.purchase_gaps(tx), "churn_threshold": lambda: thr,
        "status_summary": lambda: churn.status_summary(seg), "recency_histogram": lambda: churn.recency_histogram(cust),
        "revenue_by_status": lambda: leakage.revenue_by_status(tx),
        "lost_high_value_customers": lambda: leakage.lost_high_value_customers(tx, rfm_n, accounts),
        "annual_revenue_loss": lambda: leakage.annual_revenue_loss(tx),
        "monthly_revenue_by_status": lambda: leakage.monthly_revenue_by_status(tx),
        "products_at_risk": lambda: leakage.products_at_risk(tx),
        "reengagement_opportunity": lambda: leakage.reengagement_opportunity(tx),
        "inactive_exposure": lambda: leakage.inactive_exposure(cust, thr, hvi), "leakage_summary": lambda: leak,
        "reengagement_targets": lambda: leakage.reengagement_targets(hvi),
        "high_value_inactive_histogram": lambda: leakage.high_value_inactive_histogram(hvi),
        "key_findings": lambda: kpis.key_findings(cust, customers.pareto_shares(curve, (20,)), leak, thr, hvi,
                                          cohorts.retention_curve(matrix)),
        "executive_kpis": lambda: kpis.executive_kpis(rollup, retention.overall_retention(tx),
                                              retention.repeat_purchase_rate(tx), revenue.average_order_value(tx),
                                              leakage.annual_revenue_loss(tx)),
    }


def run_analysis_suite(spark: SparkSession, data_dir: str, out_dir: str, today: dt.date | None = None) -> DataFrame:
    """Run the whole nightly job in order; returns a manifest (output, path, rows)."""
    base = out_dir.rstrip("/")
    raw = read_invoice_lines(spark, data_dir)
    accounts = read_customer_accounts(spark, data_dir)
    outputs: dict[str, str] = {}

    # Order totals and the latest sale need the lines again, so these are written before.
    lines = read_clean_lines(spark, write_parquet(cleaning.clean_lines(raw), scratch_path(spark, "clean_lines")))
    clean_path = cleaning.write_clean_table(cleaning.full_clean_table(lines), f"{base}/clean_invoice_lines")
    outputs["clean_invoice_lines"] = clean_path
    tx = cleaning.read_clean_table(spark, clean_path)

    star = warehouse.load_star(spark, tx, read_country_list(spark, data_dir), f"{base}/star")
    outputs.update({"dim_customer": star.dim_customer, "dim_product": star.dim_product,
                    "dim_date": star.dim_date, "fact_sales": star.fact_sales})

    # New customers get their account first, so that they have a segment as well.
    rfm_n = rfm.rfm_table_ntile(tx)
    accounts = warehouse.upsert_customer_accounts(accounts, tx, read_country_list(spark, data_dir))
    outputs["customer_accounts"] = write_parquet(rfm.refresh_rfm_segments(accounts, rfm_n),
                                                 f"{base}/customer_accounts")
    accounts_now = spark.read.parquet(outputs["customer_accounts"])

    outputs.update(export_analysis_tables(spark, tx, f"{base}/published"))

    if today is None:
        latest = tx.agg(F.max("invoice_date")).first()[0]
        today = (latest.date() if latest else dt.date(1970, 1, 1)) + dt.timedelta(days=1)
    analyses = _analyses(tx, raw, accounts_now, today)
    with ThreadPoolExecutor(AT_A_TIME) as pool:
        running = {name: pool.submit(inheritable_thread_target(spark)(lambda plan, path: write_parquet(plan(), path)), plan, f"{base}/analyses/{name}")
                   for name, plan in analyses.items()}
        outputs.update({name: written.result() for name, written in running.items()})

    manifest = None
    for name, path in outputs.items():
        part = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("output"), F.lit(path).alias("path"), "rows")
        manifest = part if manifest is None else manifest.unionByName(part)
    return manifest
