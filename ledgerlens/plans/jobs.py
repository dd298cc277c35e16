"""One job per report or load.  Each takes (spark, data_dir) and returns a DataFrame.

`data_dir` holds the source tables as `<name>.parquet`.  Jobs that publish a
table also take `out_dir`; without one they write under a fresh folder in the
session's shared checkpoint folder and return the table as written.

All analyses start from `clean(spark, data_dir)`: the raw lines after the
seven cleaning rules, normalised, with revenue and calendar columns.  Each job
still stands alone: the first one to need the clean lines of an extract writes
them to the shared checkpoint folder, and every later job over the same,
unchanged extract reads that table instead of cleaning again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import (affinity, arrivals, churn, cleaning, cohorts, cube, customers, kpis, leakage, list_prices,
                                  offers, outliers, predictions, profiling, retention, revenue, reversals, rfm, segment_sales,
                                  waiting, warehouse)
from ledgerlens.plans.snapshots import clean_lines_snapshot, note_source, read_clean_lines, source_fingerprint
from ledgerlens.session import checkpoint_root, scratch_path
from ledgerlens.sources.sinks import write_csv, write_parquet
from ledgerlens.sources.tables import (read_country_list, read_csv, read_customer_accounts,
                                       read_invoice_lines, read_product_catalog, table_path)


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_invoice_lines(spark, data_dir)


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean lines of `data_dir`, written once per version of the extract (see `snapshots`)."""
    return clean_lines_snapshot(spark, data_dir)


def shared(df: DataFrame) -> DataFrame:
    """Cut lineage for a table that one job reads several times (customer tables).

    A reliable checkpoint in the shared checkpoint folder: each later read
    starts from the written rows instead of re-running the cleaning, and a
    lost executor does not force a recomputation from the raw extract.
    """
    return df.checkpoint(eager=True)


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return f"{out_dir.rstrip('/')}/{name}" if out_dir else scratch_path(spark, name)


def _new_version(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """A folder of its own for this run's version of a table; earlier versions stay."""
    written_at = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{_out(spark, out_dir, name)}/version={written_at}"


def _publish(spark: SparkSession, df: DataFrame, path: str, partition_by=()) -> DataFrame:
    write_parquet(df, path, partition_by=partition_by)
    return spark.read.parquet(path).select(*df.columns)


# ---------------------------------------------------------------- cleaning and profiling

def clean_invoice_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the raw lines and write the clean table, partitioned by order_month.

    This job always cleans anew; the reports can read its table (see `snapshots`).
    """
    path = _out(spark, out_dir, "clean_invoice_lines")
    checkpoint_root(spark)
    source = source_fingerprint(spark, table_path(data_dir, "invoice_lines"))
    lines = write_parquet(cleaning.clean_lines(raw(spark, data_dir)), scratch_path(spark, "clean_lines"))
    cleaning.write_clean_table(cleaning.full_clean_table(read_clean_lines(spark, lines)), path)
    note_source(spark, path, source)
    return cleaning.read_clean_table(spark, path)


def export_clean_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the clean table as headed CSV files, replacing the last export, and load it from them.

    The files are gzipped: as plain text, the table is many times the size of the extract.
    """
    path = _out(spark, out_dir, "clean_invoice_lines_csv")
    table = cleaning.full_clean_table(clean(spark, data_dir))
    write_csv(table.toDF(*cleaning.CLEAN_CSV_HEADER), path, compression="gzip")
    return read_csv(spark, path, cleaning.CLEAN_SCHEMA)


def cleaning_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cleaning_log(raw(spark, data_dir))


def quarantine_invalid_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tag every raw line with the first rule it fails; write failing lines to a quarantine
    table (partitioned by rule) and passing lines to an accepted table.  Returns both."""
    base = _out(spark, out_dir, "validated_lines")
    tagged = cleaning.quarantine_invalid_lines(raw(spark, data_dir))
    write_parquet(tagged.where("failed_rule is not null"), f"{base}/quarantine", partition_by=["failed_rule"])
    write_parquet(tagged.where("failed_rule is null"), f"{base}/accepted")
    tables = [spark.read.schema(tagged.schema).parquet(f"{base}/{name}").select(*tagged.columns) for name in ("quarantine", "accepted")]
    return tables[0].union(tables[1])


def dataset_overview(spark, data_dir):
    return profiling.dataset_overview(raw(spark, data_dir))


def preview_lines(spark, data_dir, n: int = 5):
    return profiling.preview_lines(raw(spark, data_dir), n)


def describe_raw_lines(spark, data_dir):
    return profiling.describe_raw_lines(raw(spark, data_dir))


def missing_report(spark, data_dir):
    return profiling.missing_report(raw(spark, data_dir))


def duplicate_report(spark, data_dir):
    return profiling.duplicate_report(raw(spark, data_dir))


def cancellation_report(spark, data_dir):
    return profiling.cancellation_report(raw(spark, data_dir))


def nonpositive_report(spark, data_dir):
    return profiling.nonpositive_report(raw(spark, data_dir))


def log_histograms(spark, data_dir, bins: int = 60):
    return profiling.log_histograms(raw(spark, data_dir), bins)


def positive_stats(spark, data_dir):
    return profiling.positive_stats(raw(spark, data_dir))


def schema_report(spark, data_dir):
    return profiling.schema_report(cleaning.full_clean_table(clean(spark, data_dir)))


def late_arrival_report(spark, data_dir):
    return profiling.late_arrival_report(raw(spark, data_dir))


def late_arrival_impact(spark, data_dir):
    """Per order month: revenue known after each number of nights, against the final figure."""
    return arrivals.late_arrival_impact(arrivals.clean_lines_with_first_arrival(raw(spark, data_dir)))


# ---------------------------------------------------------------- revenue

def monthly_revenue_trend(spark, data_dir):
    return revenue.monthly_revenue_trend(clean(spark, data_dir))


def monthly_active_customers(spark, data_dir):
    return revenue.monthly_active_customers(clean(spark, data_dir))


def top_countries(spark, data_dir, n: int = 10):
    return revenue.top_countries(clean(spark, data_dir), n)


def revenue_by_country(spark, data_dir):
    return revenue.revenue_by_country(clean(spark, data_dir))


def order_value_stats(spark, data_dir):
    return revenue.order_value_stats(clean(spark, data_dir))


def average_order_value(spark, data_dir):
    return revenue.average_order_value(clean(spark, data_dir))


def revenue_by_weekday(spark, data_dir):
    return revenue.revenue_by_weekday(clean(spark, data_dir))


def revenue_by_hour(spark, data_dir):
    return revenue.revenue_by_hour(clean(spark, data_dir))


def basket_size_trend(spark, data_dir):
    """Per month: orders and their mean size in lines and units, and the median units."""
    return revenue.basket_size_trend(clean(spark, data_dir))


# ---------------------------------------------------------------- customers

def customer_metrics(spark, data_dir):
    return customers.customer_metrics(clean(spark, data_dir))


def customer_segments(spark, data_dir, out_dir: str | None = None):
    """Customer metrics with status and spend quartile, written as the Customer_Segments table."""
    tx = clean(spark, data_dir)
    seg = customers.customer_segments(tx, shared(customers.customer_metrics(tx)))
    return _publish(spark, seg, _out(spark, out_dir, "Customer_Segments"))


def top_customers(spark, data_dir, today: dt.date | None = None, n: int = 10):
    """Top customers by revenue; `today` defaults to the day after the latest invoice line."""
    tx = clean(spark, data_dir)
    if today is None:
        latest = tx.agg(F.max("invoice_date")).first()[0]
        today = (latest.date() if latest else dt.date(1970, 1, 1)) + dt.timedelta(days=1)
    return customers.top_customers(tx, today, n)


def top_customer_profiles(spark, data_dir, n: int = 10):
    return customers.top_customer_profiles(customers.customer_metrics(clean(spark, data_dir)), n)


def pareto_curve(spark, data_dir):
    return customers.pareto_curve(customers.customer_metrics(clean(spark, data_dir)))


def pareto_shares(spark, data_dir, pcts=(10, 20)):
    curve = customers.pareto_curve(customers.customer_metrics(clean(spark, data_dir)))
    return customers.pareto_shares(curve, pcts)


def revenue_quartiles(spark, data_dir):
    return customers.revenue_quartiles(customers.customer_metrics(clean(spark, data_dir)))


def spend_quartile_behavior(spark, data_dir):
    tx = clean(spark, data_dir)
    return customers.spend_quartile_behavior(
        customers.customer_segments(tx, shared(customers.customer_metrics(tx))))


def spend_tier_migration(spark, data_dir):
    """Customers moving between quarterly spend tiers, per pair of consecutive quarters."""
    return customers.spend_tier_migration(clean(spark, data_dir))


def revenue_bridge(spark, data_dir):
    """Each month's change in revenue, split by what customers did since the month before."""
    return customers.revenue_bridge(clean(spark, data_dir))


def customer_correlations(spark, data_dir):
    return customers.customer_correlations(customers.customer_metrics(clean(spark, data_dir)))


def new_vs_returning(spark, data_dir):
    return customers.new_vs_returning(clean(spark, data_dir))


# ---------------------------------------------------------------- RFM

def rfm_table_ntile(spark, data_dir):
    return rfm.rfm_table_ntile(clean(spark, data_dir))


def rfm_table_quantile(spark, data_dir, out_dir: str | None = None):
    """Quantile RFM scores, written as the RFM_Segments table."""
    table = rfm.rfm_table_quantile(customers.customer_metrics(clean(spark, data_dir)))
    return _publish(spark, table, _out(spark, out_dir, "RFM_Segments"))


def rfm_segment_summary(spark, data_dir):
    return rfm.rfm_segment_summary(rfm.rfm_table_ntile(clean(spark, data_dir)))


def _rfm_quantile(spark, data_dir):
    return rfm.rfm_table_quantile(customers.customer_metrics(clean(spark, data_dir)))


def rfm_segment_summary_quantile(spark, data_dir):
    return rfm.rfm_segment_summary_quantile(_rfm_quantile(spark, data_dir))


def rfm_segment_distribution(spark, data_dir):
    return rfm.rfm_segment_distribution(_rfm_quantile(spark, data_dir))


def rfm_points(spark, data_dir):
    return rfm.rfm_points(_rfm_quantile(spark, data_dir))


def top_segments(spark, data_dir, n: int = 3):
    return rfm.top_segments(rfm.rfm_segment_summary_quantile(_rfm_quantile(spark, data_dir)), n)


def revenue_risk_by_segment(spark, data_dir, churn_days: int = 90):
    return rfm.revenue_risk_by_segment(rfm.rfm_table_ntile(clean(spark, data_dir)), churn_days)


def refresh_rfm_segments(spark, data_dir, out_dir: str | None = None):
    """Write current NTILE segments into a new snapshot of customer_accounts."""
    accounts = read_customer_accounts(spark, data_dir)
    snap = rfm.refresh_rfm_segments(accounts, rfm.rfm_table_ntile(clean(spark, data_dir)))
    return _publish(spark, snap, _new_version(spark, out_dir, "customer_accounts"))


# ---------------------------------------------------------------- cohorts and retention

def cohort_retention(spark, data_dir):
    return cohorts.cohort_retention(clean(spark, data_dir))


def cohort_retention_by_country(spark, data_dir):
    """Monthly cohort retention per home country, to compare how markets keep their buyers."""
    return cohorts.cohort_retention_by_country(clean(spark, data_dir))


def cohort_pivot(spark, data_dir, months: int = 12):
    return cohorts.cohort_pivot(cohorts.cohort_retention(clean(spark, data_dir)), months)


def cohort_counts_30d(spark, data_dir):
    return cohorts.cohort_counts_30d(clean(spark, data_dir))


def cohort_matrix_30d(spark, data_dir, out_dir: str | None = None):
    """Long 30-day cohort matrix; its wide form is written as the Cohort_Retention table."""
    matrix = cohorts.cohort_matrix_30d(cohorts.cohort_counts_30d(clean(spark, data_dir)))
    path = _out(spark, out_dir, "matrix_long")
    write_parquet(matrix, path)
    long = spark.read.parquet(path)
    write_parquet(cohorts.cohort_matrix_wide(long), _out(spark, out_dir, "Cohort_Retention"))
    return long.select("cohort_month", "cohort_index", "retention_pct")


def retention_curve(spark, data_dir, periods: int = 12):
    matrix = cohorts.cohort_matrix_30d(cohorts.cohort_counts_30d(clean(spark, data_dir)))
    return cohorts.retention_curve(matrix, periods)


def overall_retention(spark, data_dir):
    return retention.overall_retention(clean(spark, data_dir))


def monthly_retention(spark, data_dir):
    return retention.monthly_retention(clean(spark, data_dir))


def monthly_churn(spark, data_dir):
    return retention.monthly_churn(clean(spark, data_dir))


def repeat_purchase_rate(spark, data_dir):
    return retention.repeat_purchase_rate(clean(spark, data_dir))


def customer_lifetime(spark, data_dir):
    return retention.customer_lifetime(clean(spark, data_dir))


def repeat_purchase_trend(spark, data_dir):
    return retention.repeat_purchase_trend(clean(spark, data_dir))


# ---------------------------------------------------------------- churn and leakage

def purchase_gaps(spark, data_dir):
    return churn.purchase_gaps(clean(spark, data_dir))


def churn_threshold(spark, data_dir, multiplier: float = 2):
    return churn.churn_threshold(churn.purchase_gaps(clean(spark, data_dir)), multiplier)


def status_summary(spark, data_dir):
    tx = clean(spark, data_dir)
    return churn.status_summary(customers.customer_segments(tx, shared(customers.customer_metrics(tx))))


def customer_recency_trend(spark, data_dir):
    """Per month: days since last purchase of the customers acquired so far, to watch lapsing."""
    return churn.customer_recency_trend(clean(spark, data_dir))


def recency_histogram(spark, data_dir, bins: int = 80):
    return churn.recency_histogram(customers.customer_metrics(clean(spark, data_dir)), bins)


def revenue_by_status(spark, data_dir, churn_days: int = 90):
    return leakage.revenue_by_status(clean(spark, data_dir), churn_days)


def lost_high_value_customers(spark, data_dir, churn_days: int = 90, p: float = 0.75, n: int = 30):
    tx = clean(spark, data_dir)
    return leakage.lost_high_value_customers(tx, rfm.rfm_table_ntile(tx),
                                             read_customer_accounts(spark, data_dir), churn_days, p, n)


def annual_revenue_loss(spark, data_dir):
    return leakage.annual_revenue_loss(clean(spark, data_dir))


def monthly_revenue_by_status(spark, data_dir, churn_days: int = 90):
    return leakage.monthly_revenue_by_status(clean(spark, data_dir), churn_days)


def product_returns(spark, data_dir):
    """Per stock code: units sold against units cancelled, and the return rate."""
    return leakage.product_returns(raw(spark, data_dir))


def products_at_risk(spark, data_dir, churn_days: int = 90, n: int = 20):
    return leakage.products_at_risk(clean(spark, data_dir), churn_days, n)


def reengagement_opportunity(spark, data_dir):
    return leakage.reengagement_opportunity(clean(spark, data_dir))


def _hvi(tx: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Customer metrics, segments, threshold row and high-value inactive customers."""
    cust = shared(customers.customer_metrics(tx))
    thr = churn.churn_threshold(churn.purchase_gaps(tx))
    seg = customers.customer_segments(tx, cust, thr)
    return cust, seg, thr, leakage.high_value_inactive(seg, thr)


def high_value_inactive(spark, data_dir, out_dir: str | None = None):
    """High-value inactive customers, written as the High_Value_Inactive table."""
    _, _, _, hvi = _hvi(clean(spark, data_dir))
    return _publish(spark, hvi, _out(spark, out_dir, "High_Value_Inactive"))


def inactive_exposure(spark, data_dir):
    cust, _, thr, hvi = _hvi(clean(spark, data_dir))
    return leakage.inactive_exposure(cust, thr, hvi)


def leakage_summary(spark, data_dir):
    tx = clean(spark, data_dir)
    cust = shared(customers.customer_metrics(tx))
    return leakage.leakage_summary(tx, cust, churn.churn_threshold(churn.purchase_gaps(tx)))


def reengagement_targets(spark, data_dir, n: int = 15):
    _, _, _, hvi = _hvi(clean(spark, data_dir))
    return leakage.reengagement_targets(hvi, n)


def high_value_inactive_histogram(spark, data_dir, bins: int = 30):
    _, _, _, hvi = _hvi(clean(spark, data_dir))
    return leakage.high_value_inactive_histogram(hvi, bins)


# ---------------------------------------------------------------- KPIs

def key_findings(spark, data_dir):
    tx = clean(spark, data_dir)
    cust, _, thr, hvi = _hvi(tx)
    shares = customers.pareto_shares(customers.pareto_curve(cust), (20,))
    leak = leakage.leakage_summary(tx, cust, thr)
    curve = cohorts.retention_curve(cohorts.cohort_matrix_30d(cohorts.cohort_counts_30d(tx)))
    return kpis.key_findings(cust, shares, leak, thr, hvi, curve)


def executive_kpis(spark, data_dir, churn_days: int = 90):
    from ledgerlens.operators.rollups import customer_rollup

    tx = clean(spark, data_dir)
    return kpis.executive_kpis(shared(customer_rollup(tx)), retention.overall_retention(tx),
                               retention.repeat_purchase_rate(tx), revenue.average_order_value(tx),
                               leakage.annual_revenue_loss(tx), churn_days)


# ---------------------------------------------------------------- warehouse

def _star(spark, data_dir, out_dir):
    base = _out(spark, out_dir, "star")
    tx = clean(spark, data_dir)
    return warehouse.load_star(spark, tx, read_country_list(spark, data_dir), base)


def rfm_segment_history(spark, data_dir, out_dir: str | None = None):
    """Write every customer's RFM segments as dated periods; returns the history as written."""
    return _publish(spark, rfm.rfm_segment_history(clean(spark, data_dir)), _out(spark, out_dir, "rfm_segment_history"))


def product_affinity(spark, data_dir):
    """Products bought together on at least one invoice in a thousand."""
    return affinity.product_affinity(clean(spark, data_dir))


def reengagement_offers(spark, data_dir, n: int = 5):
    """Up to n products to offer to each customer silent for 90 to 365 days."""
    tx = clean(spark, data_dir)
    return offers.reengagement_offers(tx, shared(affinity.product_affinity(tx)), n)


def product_outlier_caps(spark, data_dir):
    return outliers.product_outlier_caps(raw(spark, data_dir))


def revenue_by_segment_at_sale(spark, data_dir):
    tx = clean(spark, data_dir)
    return segment_sales.revenue_by_segment_at_sale(tx, shared(rfm.rfm_segment_history(tx)))


def dashboard_cube(spark, data_dir, out_dir: str | None = None):
    """Write the cells with their customer and order bitmaps; returns the figures of all cells and totals."""
    tx = clean(spark, data_dir)
    cells = cube.cube_cells(tx, shared(rfm.rfm_table_ntile(tx)))
    return cube.dashboard_cube(_publish(spark, cells, _out(spark, out_dir, "dashboard_cells")))


def list_price_leakage(spark, data_dir):
    return list_prices.list_price_leakage(clean(spark, data_dir), read_product_catalog(spark, data_dir))


def time_to_next_order(spark, data_dir):
    return waiting.time_to_next_order(clean(spark, data_dir))


def net_cancelled_sales(spark, data_dir):
    return reversals.net_cancelled_sales(raw(spark, data_dir))


def predict_churn(spark, data_dir):
    return predictions.predict_churn(clean(spark, data_dir))


def build_dim_customer(spark, data_dir, out_dir: str | None = None):
    tx = clean(spark, data_dir)
    return _publish(spark, warehouse.build_dim_customer(tx), _out(spark, out_dir, "dim_customer"))


def build_dim_product(spark, data_dir, out_dir: str | None = None):
    tx = clean(spark, data_dir)
    return _publish(spark, warehouse.build_dim_product(tx), _out(spark, out_dir, "dim_product"))


def build_dim_date(spark, data_dir, out_dir: str | None = None):
    tx = clean(spark, data_dir)
    return _publish(spark, warehouse.build_dim_date(tx), _out(spark, out_dir, "dim_date"))


def build_fact_sales(spark, data_dir, out_dir: str | None = None):
    """Write all dimensions and the fact; return the fact as written."""
    paths = _star(spark, data_dir, out_dir)
    return warehouse.read_fact(spark, paths)


def warehouse_lines(spark, data_dir, out_dir: str | None = None):
    """Load the star schema, then read it back as sales lines."""
    paths = _star(spark, data_dir, out_dir)
    return warehouse.warehouse_lines(warehouse.read_fact(spark, paths),
                                     spark.read.parquet(paths.dim_customer),
                                     spark.read.parquet(paths.dim_product),
                                     spark.read.parquet(paths.dim_country))


def upsert_customer_accounts(spark, data_dir, out_dir: str | None = None):
    """Merge new buying customers into customer_accounts as a new snapshot."""
    accounts = read_customer_accounts(spark, data_dir)
    snap = warehouse.upsert_customer_accounts(accounts, clean(spark, data_dir),
                                              read_country_list(spark, data_dir))
    return _publish(spark, snap, _new_version(spark, out_dir, "customer_accounts"))


# ---------------------------------------------------------------- streaming, incremental and whole runs

def stream_clean_staging(spark, data_dir, out_dir: str | None = None):
    """Stream the raw lines into the staging table (until all present files are read); return it."""
    from ledgerlens.streaming.staging import read_staging, start_staging_stream

    base = _out(spark, out_dir, "staging_run")
    # The stream source takes a folder or a glob; the glob also matches a table stored as one file.
    query = start_staging_stream(spark, table_path(data_dir, "invoice_lines") + "*", f"{base}/staging",
                                 f"{base}/quarantine", f"{base}/_stream_checkpoint")
    query.awaitTermination()
    return read_staging(spark, f"{base}/staging")


def stream_inactivity_alerts(spark, data_dir, out_dir: str | None = None, files_per_batch: int | None = 1):
    """Stream the raw lines and keep the alerts about silent customers; returns the alerts that stand.

    A run with the same `out_dir` goes on with the files that are new; without `files_per_batch` these are one batch.
    """
    from ledgerlens.streaming.inactivity import read_alerts, start_alert_stream

    base = _out(spark, out_dir, "inactivity_alerts")
    start_alert_stream(spark, table_path(data_dir, "invoice_lines") + "*", base, files_per_batch).awaitTermination()
    return read_alerts(spark, base)


def incremental_clean_load(spark, data_dir, out_dir: str | None = None, files_per_batch: int | None = 1):
    """Bring the clean table under `out_dir` up to date; returns it.

    Only extract files that no earlier run with this `out_dir` has read are read: `files_per_batch` at a time, or all at once.
    """
    from ledgerlens.plans.incremental import read_refreshed_table, start_refresh

    base = _out(spark, out_dir, "incremental_run")
    start_refresh(spark, table_path(data_dir, "invoice_lines") + "*", base, files_per_batch).awaitTermination()
    return read_refreshed_table(spark, base)


def export_analysis_tables(spark, data_dir, out_dir: str | None = None):
    """Publish Customer_Segments, RFM_Segments, High_Value_Inactive and Cohort_Retention; return
    one row per table with its row count as written."""
    from ledgerlens.plans.suite import export_analysis_tables as export

    paths = export(spark, clean(spark, data_dir), _out(spark, out_dir, "published"))
    manifest = None
    for name, path in paths.items():
        part = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "rows")
        manifest = part if manifest is None else manifest.unionByName(part)
    return manifest


def run_analysis_suite(spark, data_dir, out_dir: str | None = None):
    """Clean, load the star schema, refresh segments, publish tables and run every analysis."""
    from ledgerlens.plans.suite import run_analysis_suite as run

    return run(spark, data_dir, _out(spark, out_dir, "suite"))
