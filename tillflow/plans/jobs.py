"""Runnable jobs for the silver and gold tables.

Each job takes a session and the folder of raw inputs, builds its table,
writes it below the session's shared work folder and returns it read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.plans import analytics as AN
from tillflow.plans import audits as A
from tillflow.plans import estimates as ES
from tillflow.plans import gold as G
from tillflow.plans import models as MD
from tillflow.plans import silver as S
from tillflow.plans import snapshots as SN
from tillflow.plans.bronze import bronze_layer
from tillflow.plans.raw import RawTables
from tillflow.plans.enrich import enrich_sales, with_staff
from tillflow.plans.layers import Layers, write_table
from tillflow.session import run_folder


def _write(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    return write_table(df, f"{run_folder(spark, name)}/{name}")


def silver_countries_job(spark: SparkSession, raw_root: str) -> DataFrame:
    return _write(spark, "silver_countries", Layers(spark, raw_root).countries)


def silver_cities_job(spark: SparkSession, raw_root: str) -> DataFrame:
    return _write(spark, "silver_cities", Layers(spark, raw_root).cities)


def silver_categories_job(spark: SparkSession, raw_root: str) -> DataFrame:
    return _write(spark, "silver_categories", Layers(spark, raw_root).categories)


def silver_customers_job(spark: SparkSession, raw_root: str) -> DataFrame:
    return _write(spark, "silver_customers", Layers(spark, raw_root).customers)


def silver_employees_job(spark: SparkSession, raw_root: str) -> DataFrame:
    return _write(spark, "silver_employees", Layers(spark, raw_root).employees)


def silver_products_job(spark: SparkSession, raw_root: str) -> DataFrame:
    return _write(spark, "silver_products", Layers(spark, raw_root).products)


def silver_sales_job(spark: SparkSession, raw_root: str) -> DataFrame:
    return _write(spark, "silver_sales", Layers(spark, raw_root).sales)


def silver_cart_lines_job(spark: SparkSession, raw_root: str) -> DataFrame:
    return _write(spark, "silver_cart_lines", Layers(spark, raw_root).cart_lines)


def enriched_sales_job(spark: SparkSession, raw_root: str) -> DataFrame:
    """Write the enriched sales and check that it has exactly one row per silver sale."""
    layers = Layers(spark, raw_root)
    folder = run_folder(spark, "enriched_sales")
    sales = write_table(layers.sales, f"{folder}/silver_sales")
    enriched = write_table(
        enrich_sales(sales, layers.products, layers.categories, layers.employees, layers.customers,
                     layers.cities, layers.countries),
        f"{folder}/enriched_sales",
    )
    expected, got = sales.count(), enriched.count()
    if expected != got:
        raise AssertionError(f"enriched sales has {got} rows for {expected} silver sales")
    return enriched


def _enriched(spark: SparkSession, raw_root: str) -> DataFrame:
    return Layers(spark, raw_root).enriched_sales


def monthly_sales_trend_job(spark: SparkSession, raw_root: str) -> DataFrame:
    return _write(spark, "monthly_sales_trend", G.monthly_sales_trend(Layers(spark, raw_root).priced_sales))


def product_performance_job(spark: SparkSession, raw_root: str) -> DataFrame:
    return _write(spark, "product_performance", G.product_performance(Layers(spark, raw_root).priced_sales))


def top_products_per_category_job(spark: SparkSession, raw_root: str) -> DataFrame:
    return G.top_products_per_category(G.product_performance(Layers(spark, raw_root).priced_sales))


def employee_metrics_job(spark: SparkSession, raw_root: str) -> DataFrame:
    layers = Layers(spark, raw_root)
    return _write(spark, "employee_metrics", G.employee_metrics(with_staff(layers.priced_sales, layers.employees)))


def customer_metrics_job(spark: SparkSession, raw_root: str) -> DataFrame:
    return _write(spark, "customer_metrics", G.customer_metrics(_enriched(spark, raw_root)))


def customer_distribution_job(spark: SparkSession, raw_root: str) -> DataFrame:
    layers = Layers(spark, raw_root)
    return _write(spark, "customer_distribution",
                  G.customer_distribution(layers.customers, layers.cities, layers.countries))


def daily_revenue_by_country_job(spark: SparkSession, raw_root: str) -> DataFrame:
    return G.daily_revenue_by_country(_enriched(spark, raw_root))


def revenue_cube_job(spark: SparkSession, raw_root: str) -> DataFrame:
    return G.revenue_cube(_enriched(spark, raw_root))


def salesperson_monthly_rank_job(spark: SparkSession, raw_root: str) -> DataFrame:
    return G.salesperson_monthly_rank(Layers(spark, raw_root).priced_sales)


def discount_depth_by_category_job(spark: SparkSession, raw_root: str) -> DataFrame:
    return G.discount_depth_by_category(Layers(spark, raw_root).priced_sales)


def employee_tenure_by_city_job(spark: SparkSession, raw_root: str) -> DataFrame:
    layers = Layers(spark, raw_root)
    return G.employee_tenure_by_city(layers.employees, layers.cities)


# ------------------------------------------------------------ audits

def field_parse_audit_job(spark: SparkSession, raw_root: str) -> DataFrame:
    return A.field_parse_audit(RawTables(spark, raw_root).topic_log)


def orphan_reference_report_job(spark: SparkSession, raw_root: str) -> DataFrame:
    layers = Layers(spark, raw_root)
    return A.orphan_reference_report(layers.sales, layers.products, layers.customers, layers.employees,
                                     layers.cities, layers.categories)


def duplicate_key_conflicts_job(spark: SparkSession, raw_root: str) -> DataFrame:
    return A.duplicate_key_conflicts(RawTables(spark, raw_root).topic_log)


def cart_page_audit_job(spark: SparkSession, raw_root: str) -> DataFrame:
    return A.cart_page_audit(RawTables(spark, raw_root).cart_pages)


def zip_code_audit_job(spark: SparkSession, raw_root: str) -> DataFrame:
    return A.zip_code_audit(RawTables(spark, raw_root).city_rows)


def customer_address_quality_job(spark: SparkSession, raw_root: str) -> DataFrame:
    return A.customer_address_quality(RawTables(spark, raw_root).customers_csv)


def message_arrival_heatmap_job(spark: SparkSession, raw_root: str) -> DataFrame:
    return A.message_arrival_heatmap(RawTables(spark, raw_root).topic_log)


def replayed_message_report_job(spark: SparkSession, raw_root: str) -> DataFrame:
    return A.replayed_message_report(RawTables(spark, raw_root).topic_log)


def late_sales_arrivals_job(spark: SparkSession, raw_root: str) -> DataFrame:
    return A.late_sales_arrivals(RawTables(spark, raw_root).topic_log)


def topic_record_counts_job(spark: SparkSession, raw_root: str) -> DataFrame:
    return A.topic_record_counts(RawTables(spark, raw_root).topic_log)


def malformed_message_quarantine_job(spark: SparkSession, raw_root: str) -> DataFrame:
    return _write(spark, "malformed_message_quarantine", A.malformed_messages(RawTables(spark, raw_root).topic_log))


def customer_record_conflicts_job(spark: SparkSession, raw_root: str) -> DataFrame:
    return A.customer_record_conflicts(RawTables(spark, raw_root).customers_csv)


def total_price_mismatch_job(spark: SparkSession, raw_root: str) -> DataFrame:
    layers = Layers(spark, raw_root)
    return A.total_price_mismatch(layers.sales, layers.products)


def product_price_outliers_job(spark: SparkSession, raw_root: str) -> DataFrame:
    return A.product_price_outliers(Layers(spark, raw_root).products)


# ------------------------------------------------------------ analytics

def customer_rfm_scores_job(spark: SparkSession, raw_root: str) -> DataFrame:
    return AN.customer_rfm_scores(Layers(spark, raw_root).priced_sales)


def customer_cohort_retention_job(spark: SparkSession, raw_root: str) -> DataFrame:
    return AN.customer_cohort_retention(Layers(spark, raw_root).priced_sales)


def repeat_purchase_gaps_job(spark: SparkSession, raw_root: str) -> DataFrame:
    return AN.repeat_purchase_gaps(Layers(spark, raw_root).priced_sales)


def basket_size_distribution_job(spark: SparkSession, raw_root: str) -> DataFrame:
    return AN.basket_size_distribution(RawTables(spark, raw_root).cart_pages)


def reconciled_sales_job(spark: SparkSession, raw_root: str) -> DataFrame:
    layers = Layers(spark, raw_root)
    return _write(spark, "reconciled_sales", AN.reconciled_sales(layers.sales, layers.cart_lines))


def channel_mix_by_product_job(spark: SparkSession, raw_root: str) -> DataFrame:
    layers = Layers(spark, raw_root)
    return AN.channel_mix_by_product(AN.reconciled_sales(layers.sales, layers.cart_lines))


def user_cart_sessions_job(spark: SparkSession, raw_root: str) -> DataFrame:
    return AN.user_cart_sessions(RawTables(spark, raw_root).cart_pages)


def product_copurchase_pairs_job(spark: SparkSession, raw_root: str) -> DataFrame:
    return AN.product_copurchase_pairs(Layers(spark, raw_root).cart_lines)


def product_copurchase_components_job(spark: SparkSession, raw_root: str) -> DataFrame:
    pairs = write_table(AN.product_copurchase_pairs(Layers(spark, raw_root).cart_lines),
                        f"{run_folder(spark, 'product_copurchase_components')}/pairs")
    return AN.product_copurchase_components(pairs)


def customer_duplicate_clusters_job(spark: SparkSession, raw_root: str) -> DataFrame:
    return _write(spark, "customer_duplicate_clusters",
                  AN.customer_duplicate_clusters(Layers(spark, raw_root).customers))


def product_snapshot_changes_job(spark: SparkSession, raw_root: str) -> DataFrame:
    lines = RawTables(spark, raw_root).products_csv
    old, new = _snapshot_pair(lines)
    return _write(spark, "product_snapshot_changes",
                  SN.snapshot_changes(S.snapshot_lines(lines, old), S.snapshot_lines(lines, new)))


def _snapshot_pair(lines: DataFrame) -> tuple[str, str]:
    """The previous and the latest snapshot dates; with a single snapshot the previous one is '' and holds no lines."""
    dates = [r["d"] for r in lines.select(S.snapshot_date().alias("d")).filter(F.col("d") != "").distinct()
             .orderBy(F.col("d").desc()).limit(2).collect()]
    return (dates[1] if len(dates) > 1 else ""), dates[0]


def product_snapshot_merge_job(spark: SparkSession, raw_root: str) -> DataFrame:
    lines = RawTables(spark, raw_root).products_csv
    old, new = _snapshot_pair(lines)
    return SN.product_snapshot_merge(spark, lines, f"{run_folder(spark, 'product_snapshot_merge')}/products",
                                     old, new)


def product_price_history_job(spark: SparkSession, raw_root: str) -> DataFrame:
    return SN.product_price_history(spark, RawTables(spark, raw_root).topic_log,
                                    f"{run_folder(spark, 'product_price_history')}/price_history")


def sales_at_price_of_day_job(spark: SparkSession, raw_root: str) -> DataFrame:
    layers = Layers(spark, raw_root)
    return SN.sales_at_price_of_day(layers.priced_sales, layers.raw.topic_log)


def bronze_layer_job(spark: SparkSession, raw_root: str) -> DataFrame:
    return bronze_layer(spark, raw_root, run_folder(spark, "bronze_layer"))


# ------------------------------------------------------------ estimates

def approx_daily_active_customers_job(spark: SparkSession, raw_root: str) -> DataFrame:
    return ES.approx_daily_active_customers(Layers(spark, raw_root).sales)


def approx_distinct_customers_by_product_job(spark: SparkSession, raw_root: str) -> DataFrame:
    return ES.approx_distinct_customers_by_product(Layers(spark, raw_root).priced_sales)


def approx_revenue_percentiles_by_category_job(spark: SparkSession, raw_root: str) -> DataFrame:
    return ES.approx_revenue_percentiles_by_category(Layers(spark, raw_root).priced_sales)


def heavy_hitter_products_job(spark: SparkSession, raw_root: str) -> DataFrame:
    return ES.heavy_hitter_products(Layers(spark, raw_root).sales)


def stratified_sales_sample_job(spark: SparkSession, raw_root: str) -> DataFrame:
    return ES.stratified_sales_sample(_enriched(spark, raw_root))


# ------------------------------------------------------------ models

def customer_segments_kmeans_job(spark: SparkSession, raw_root: str) -> DataFrame:
    return MD.customer_segments_kmeans(Layers(spark, raw_root).priced_sales)


def product_category_classifier_job(spark: SparkSession, raw_root: str) -> DataFrame:
    layers = Layers(spark, raw_root)
    return MD.product_category_classifier(spark, layers.products, layers.categories,
                                          run_folder(spark, "product_category_classifier"))


def customer_churn_risk_job(spark: SparkSession, raw_root: str) -> DataFrame:
    return MD.customer_churn_risk(spark, Layers(spark, raw_root).priced_sales, run_folder(spark, "customer_churn_risk"))


def product_recommendations_job(spark: SparkSession, raw_root: str) -> DataFrame:
    return MD.product_recommendations(Layers(spark, raw_root).sales)


def monthly_revenue_forecast_job(spark: SparkSession, raw_root: str) -> DataFrame:
    return MD.monthly_revenue_forecast(_enriched(spark, raw_root))


def sales_anomaly_flags_job(spark: SparkSession, raw_root: str) -> DataFrame:
    layers = Layers(spark, raw_root)
    return MD.sales_anomaly_flags(layers.sales, layers.products)


# ------------------------------------------------------------ refresh and roll-ups

def medallion_refresh_job(spark: SparkSession, raw_root: str) -> DataFrame:
    """Write silver, enriched and gold tables in layer order; one row of counts per written table."""
    from tillflow.plans.layers import medallion_refresh

    tables = medallion_refresh(spark, raw_root, run_folder(spark, "medallion_refresh"))
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def weekly_active_customers_job(spark: SparkSession, raw_root: str) -> DataFrame:
    """Distinct buying customers per week, merged from daily sketches without re-reading sales."""
    daily = write_table(ES.daily_customer_sketches(Layers(spark, raw_root).sales),
                        f"{run_folder(spark, 'weekly_active_customers')}/daily_sketches")
    return ES.roll_up_active_customers(daily, "week")
