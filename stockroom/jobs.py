"""Runnable jobs: each takes a session and the folder holding the landing tables.

Every job reads the six landing tables under ``root`` (one Parquet data set
per table), builds what it needs of the star schema lazily and returns a
DataFrame; nothing is computed until the caller writes or collects it,
except the few scalar lookups noted in the operators (a latest date, the
stock location) and jobs whose purpose is to write tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.operators import (
    approximate,
    baskets,
    components,
    forecasting,
    load_changes,
    management,
    purchasing,
    quality,
    reports,
    settlement,
    stock_analysis,
    stock_flow,
    suggestions,
    supplier_trend,
)
from stockroom.operators.products import SNAPSHOT_COLUMNS
from stockroom.operators.suppliers import conform_supplier_names as conform_names
from stockroom.operators import constraints
from stockroom.plans import incremental, load, refresh
from stockroom.plans.star import Star
from stockroom.operators.deliveries import effective_rows
from stockroom.session import stored, tune
from stockroom.sources.landing import PRODUCTS, RECEIVED, read_landing


def star(spark: SparkSession, root: str, **options) -> Star:
    tune(spark)
    return Star(read_landing(spark, root), **options)


# -- deliveries and cleaning ---------------------------------------------------
def resolve_feed_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return star(spark, root).deliveries


def conform_supplier_names(spark: SparkSession, root: str) -> DataFrame:
    s = star(spark, root)
    raw = (
        s.product_rows.select("supplier_name")
        .unionByName(s.sent_rows.select("supplier_name"))
        .unionByName(s.received_rows.select("supplier_name"))
    )
    return conform_names(raw, s.masters)


def build_dim_supplier(spark: SparkSession, root: str) -> DataFrame:
    return load.build_table(star(spark, root), "dim_supplier")


def build_dim_location(spark: SparkSession, root: str) -> DataFrame:
    return load.build_table(star(spark, root), "dim_location")


def clean_product_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Accepted product lines; the rejected ones are stored with their raw values."""
    s = star(spark, root)
    load.store_rejects(s.snapshots.rejects, "product_lines")
    return s.accepted_snapshots.select(*SNAPSHOT_COLUMNS)


def build_dim_product(spark: SparkSession, root: str) -> DataFrame:
    return load.build_table(star(spark, root), "dim_product")


def build_dim_date(spark: SparkSession, root: str) -> DataFrame:
    return load.build_table(star(spark, root), "dim_date")


def build_fact_daily_stock(spark: SparkSession, root: str) -> DataFrame:
    return load.build_table(star(spark, root), "fact_daily_stock")


def build_fact_sent_orders(spark: SparkSession, root: str) -> DataFrame:
    return load.build_table(star(spark, root), "fact_sent_purchase_orders")


def build_fact_received_orders(spark: SparkSession, root: str) -> DataFrame:
    return load.build_table(star(spark, root), "fact_received_purchase_orders")


def product_feed_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rejected product lines, stored with their raw values."""
    stored_rejects = load.store_rejects(star(spark, root).snapshots.rejects, "product_lines")
    return stored_rejects.select("FileId", "SnapshotDate", "SKU", "Rules")


def order_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rejected sent and received order lines, stored with their raw values."""
    s = star(spark, root)
    rejects = s.sent.rejects.unionByName(s.received.rejects, allowMissingColumns=True)
    return load.store_rejects(rejects, "order_lines").select(
        "Feed", "FileId", "PurchaseOrderCode", "ProductSKU", "Rules"
    )


# -- wide views ------------------------------------------------------------------
def _registered(spark: SparkSession, root: str) -> Star:
    s = star(spark, root)
    s.register_views()
    return s


def daily_stock_view(spark: SparkSession, root: str) -> DataFrame:
    """The daily-stock view, also registered as ``daily_stock``."""
    return _registered(spark, root).daily_stock


def sent_po_view(spark: SparkSession, root: str) -> DataFrame:
    """The sent-order view, also registered as ``sent_po``."""
    return _registered(spark, root).sent_po


def received_po_view(spark: SparkSession, root: str) -> DataFrame:
    """The received-order view, also registered as ``received_po``."""
    return _registered(spark, root).received_po


# -- the report set ----------------------------------------------------------------
def daily_stock_levels(spark: SparkSession, root: str) -> DataFrame:
    """Daily stock levels, also written as sorted text without a header."""
    report = reports.daily_stock_levels(star(spark, root).daily_stock)
    return load.publish_report(spark, "daily_stock_levels", report).orderBy("FullDate", "SKU")


def weekly_low_stock_detail(spark: SparkSession, root: str) -> DataFrame:
    return reports.weekly_low_stock_detail(star(spark, root).daily_stock)


def weekly_low_stock_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.weekly_low_stock_summary(star(spark, root).daily_stock)


def stock_by_brand(spark: SparkSession, root: str) -> DataFrame:
    s = star(spark, root)
    return reports.stock_by_brand(s.recent_daily_stock(), s.latest_stock_date)


def stock_by_type(spark: SparkSession, root: str) -> DataFrame:
    s = star(spark, root)
    return reports.stock_by_type(s.recent_daily_stock(), s.latest_stock_date)


def stock_by_supplier(spark: SparkSession, root: str) -> DataFrame:
    s = star(spark, root)
    return reports.stock_by_supplier(s.recent_daily_stock(), s.latest_stock_date)


def sent_daily(spark: SparkSession, root: str) -> DataFrame:
    return reports.sent_daily(star(spark, root).sent_po)


def sent_weekly(spark: SparkSession, root: str) -> DataFrame:
    return reports.sent_weekly(star(spark, root).sent_po)


def received_daily(spark: SparkSession, root: str) -> DataFrame:
    return reports.received_daily(star(spark, root).received_po)


def received_monthly(spark: SparkSession, root: str) -> DataFrame:
    return reports.received_monthly(star(spark, root).received_po)


def received_by_supplier(spark: SparkSession, root: str) -> DataFrame:
    return reports.received_by_supplier(star(spark, root).received_po)


def received_by_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.received_by_month(star(spark, root).received_po)


def received_by_supplier_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.received_by_supplier_month(star(spark, root).received_po)


def stock_below_min(spark: SparkSession, root: str) -> DataFrame:
    s = star(spark, root)
    return reports.stock_below_min(s.recent_daily_stock(), s.latest_stock_date)


def stock_value_by_type_supplier(spark: SparkSession, root: str) -> DataFrame:
    s = star(spark, root)
    return reports.stock_value_by_type_supplier(s.recent_daily_stock(), s.latest_stock_date)


def supplier_lead_times(spark: SparkSession, root: str) -> DataFrame:
    return reports.supplier_lead_times(star(spark, root).received_po)


def stock_last_month(spark: SparkSession, root: str) -> DataFrame:
    s = star(spark, root)
    return reports.daily_stock_levels(s.recent_daily_stock(months=1), last_months=1, as_of=s.latest_stock_date)


def sent_last_four_weeks(spark: SparkSession, root: str) -> DataFrame:
    return reports.sent_last_four_weeks(star(spark, root).sent_po)


def received_last_four_weeks(spark: SparkSession, root: str) -> DataFrame:
    return reports.received_last_four_weeks(star(spark, root).received_po)


def received_weekly(spark: SparkSession, root: str) -> DataFrame:
    return reports.received_weekly(star(spark, root).received_po)


def missing_snapshot_dates(spark: SparkSession, root: str) -> DataFrame:
    tune(spark)
    return quality.missing_snapshot_dates(read_landing(spark, root).feed_files)


# -- feed quality --------------------------------------------------------------------
def duplicate_feed_lines(spark: SparkSession, root: str) -> DataFrame:
    tune(spark)
    return quality.duplicate_feed_lines(read_landing(spark, root))


def unresolved_references(spark: SparkSession, root: str) -> DataFrame:
    return _unresolved(star(spark, root))


def _unresolved(s: Star) -> DataFrame:
    return quality.unresolved_references(
        s.product_rows, s.sent_rows, s.received_rows, s.order_products, s.known_suppliers, s.locations
    )


def product_snapshot_gaps(spark: SparkSession, root: str) -> DataFrame:
    return quality.product_snapshot_gaps(star(spark, root).accepted_snapshots)


def late_reported_order_lines(spark: SparkSession, root: str) -> DataFrame:
    s = star(spark, root)
    return quality.late_reported_order_lines(s.sent.accepted, s.received.accepted)


# -- purchasing ------------------------------------------------------------------------
def order_receipt_matching(spark: SparkSession, root: str) -> DataFrame:
    s = star(spark, root)
    return purchasing.order_receipt_matching(s.sent_po, s.received_po)


def latest_business_date(s: Star):
    return s.landing.feed_files.agg(F.max("business_date")).first()[0]


def open_purchase_orders(spark: SparkSession, root: str) -> DataFrame:
    s = star(spark, root)
    return purchasing.open_purchase_orders(s.sent_po, s.received_po, latest_business_date(s))


def unmatched_receipts(spark: SparkSession, root: str) -> DataFrame:
    s = star(spark, root)
    return purchasing.unmatched_receipts(s.sent_po, s.received_po)


def supplier_fill_rate_ranking(spark: SparkSession, root: str) -> DataFrame:
    return purchasing.supplier_fill_rate_ranking(star(spark, root).received_po)


def receipts_by_outlet_month(spark: SparkSession, root: str) -> DataFrame:
    return purchasing.receipts_by_outlet_month(star(spark, root).received_po)


def lead_time_by_product_type(spark: SparkSession, root: str) -> DataFrame:
    return purchasing.lead_time_by_product_type(star(spark, root).received_po)


def reorder_suggestions(spark: SparkSession, root: str) -> DataFrame:
    s = star(spark, root)
    s.keep_stock()
    return purchasing.reorder_suggestions(s.daily_stock, s.sent_po, s.received_po, s.latest_stock_date)


def received_daily_restatements(spark: SparkSession, root: str, cutoff=None) -> DataFrame:
    """Daily receipts before and after the received-order files that arrived after a cutoff.

    The cutoff defaults to midnight of the latest business date of the
    received-order deliveries. Only received-order deliveries are held back;
    products, suppliers and outlets are those of the full load.
    """
    after = star(spark, root)
    files = after.landing.feed_files
    if cutoff is None:
        latest = files.filter(F.col("feed_kind") == RECEIVED).agg(F.max("business_date")).first()[0]
        cutoff = F.lit(latest).cast("timestamp_ntz")
    else:
        cutoff = F.lit(cutoff).cast("timestamp_ntz")
    held_back = (F.col("feed_kind") == RECEIVED) & (F.col("delivered_at") > cutoff)
    before = Star(after.landing.replace(feed_files=files.filter(~held_back)))
    return purchasing.daily_restatements(
        reports.received_daily(before.received_po), reports.received_daily(after.received_po)
    )


# -- stock over time -------------------------------------------------------------------------
def stock_daily_movement(spark: SparkSession, root: str) -> DataFrame:
    return stock_analysis.stock_daily_movement(star(spark, root).daily_stock)


def stockout_days(spark: SparkSession, root: str) -> DataFrame:
    return stock_analysis.stockout_days(star(spark, root).daily_stock)


def product_price_history(spark: SparkSession, root: str) -> DataFrame:
    return stock_analysis.product_price_history(star(spark, root).accepted_snapshots)


def abc_stock_classes(spark: SparkSession, root: str) -> DataFrame:
    s = star(spark, root)
    return stock_analysis.abc_stock_classes(s.recent_daily_stock(), s.latest_stock_date)


def stock_totals_rollup(spark: SparkSession, root: str) -> DataFrame:
    return stock_analysis.stock_totals_rollup(star(spark, root).daily_stock)


def stock_value_trend_weekly(spark: SparkSession, root: str) -> DataFrame:
    return stock_analysis.stock_value_trend_weekly(star(spark, root).daily_stock)


def days_of_cover(spark: SparkSession, root: str) -> DataFrame:
    s = star(spark, root)
    return stock_analysis.days_of_cover(s.daily_stock, s.latest_stock_date)


def stock_level_gap_fill(spark: SparkSession, root: str) -> DataFrame:
    return stock_analysis.stock_level_gap_fill(star(spark, root).daily_stock)


def sample_stock_count(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    s = star(spark, root)
    return stock_analysis.sample_stock_count(s.recent_daily_stock(), fraction, seed, s.latest_stock_date)


# -- sketches and graphs ---------------------------------------------------------------------
def approx_lead_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approximate.approx_lead_time_quantiles(star(spark, root).received_po)


def approx_distinct_skus_by_supplier(spark: SparkSession, root: str) -> DataFrame:
    return approximate.approx_distinct_skus_by_supplier(star(spark, root).sent_po)


def supplier_brand_components(spark: SparkSession, root: str) -> DataFrame:
    return components.supplier_brand_components(star(spark, root).products)


# -- writing the star schema, extracts and reports ------------------------------------------
def load_star_schema(spark: SparkSession, root: str, database: str = "stockroom", on_error: str = "quarantine"):
    return load.load_star_schema(star(spark, root), database, on_error)


def load_audit(spark: SparkSession, root: str) -> DataFrame:
    return load.load_audit(star(spark, root))


def star_constraint_check(spark: SparkSession, root: str, database: str = "stockroom") -> DataFrame:
    """Load the star schema, then check the stored tables against their declared rules."""
    load.load_star_schema(star(spark, root), database)
    return constraints.star_constraint_check(load.read_star(spark, database))


def export_wide_extracts(spark: SparkSession, root: str, database: str = "stockroom") -> DataFrame:
    return load.export_wide_extracts(star(spark, root), database)


def register_external_tables(spark: SparkSession, root: str, database: str = "stockroom") -> DataFrame:
    return load.register_external_tables(star(spark, root), database)


def publish_reports(spark: SparkSession, root: str, database: str = "stockroom_reports") -> DataFrame:
    return load.publish_reports(star(spark, root), database)


# -- management summaries ------------------------------------------------------------------------
def supplier_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """One row per supplier for supplier reviews."""
    return _scorecard(star(spark, root))


def _scorecard(s: Star) -> DataFrame:
    received_files = s.deliveries.filter(F.col("FeedKind") == RECEIVED)
    return management.supplier_scorecard(s.supplier_rows_accepted, s.received.accepted, received_files)


def purchase_spend(spark: SparkSession, root: str) -> DataFrame:
    """What was spent per supplier and month, at the cost prices of the day."""
    s = star(spark, root)
    return management.purchase_spend(s.received_po, s.daily_stock)


def iso_week_summary(spark: SparkSession, root: str) -> DataFrame:
    """Orders, receipts and stock side by side per ISO week."""
    s = star(spark, root)
    return management.iso_week_summary(s.daily_stock, s.sent_po, s.received_po)


def _outlet_stock(spark: SparkSession, root: str, s: Star, stock: DataFrame) -> DataFrame:
    lines = spark.read.parquet(f"{root.rstrip('/')}/outlet_stock_lines.parquet")
    arrived = effective_rows(lines, s.landing.feed_files, PRODUCTS)
    return management.accepted_outlet_stock(stock, arrived, s.locations, s.stock_location)


def stock_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Stock per outlet and date, the central warehouse included."""
    s = star(spark, root)
    return management.stock_by_location(s.daily_stock, _outlet_stock(spark, root, s, s.daily_stock))


# -- stock flow ----------------------------------------------------------------------------------
def stock_flow_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Units that left the warehouse between snapshots, and increases that no receipt explains."""
    s = star(spark, root)
    return stock_flow.stock_flow_reconciliation(s.daily_stock, s.received_po)


def stock_ageing(spark: SparkSession, root: str) -> DataFrame:
    """The latest stock by the day it was received."""
    s = star(spark, root)
    return stock_flow.stock_ageing(s.recent_daily_stock(), s.received_po, s.latest_stock_date)


def minimum_level_proposal(spark: SparkSession, root: str, coverage: int = 95) -> DataFrame:
    """Minimum stock levels from each product's usage and its supplier's lead time."""
    return _minimum_levels(star(spark, root), coverage)


def _minimum_levels(s: Star, coverage: int = 95) -> DataFrame:
    return stock_flow.minimum_level_proposal(s.products, s.daily_stock, _scorecard(s), coverage)


def outlet_replenishment(spark: SparkSession, root: str) -> DataFrame:
    """What to send from the central warehouse to outlets that are low on a product."""
    s = star(spark, root)
    latest = s.recent_daily_stock()
    return stock_flow.outlet_replenishment(latest, _outlet_stock(spark, root, s, latest))


def monthly_stock_account(spark: SparkSession, root: str) -> DataFrame:
    """Opening stock, purchases, closing stock and cost of goods out per month and product type."""
    s = star(spark, root)
    received = s.received_po.filter(F.col("LocationName") == s.stock_location)
    return management.monthly_stock_account(stored(s.daily_stock, "daily-stock"), received)


def supplier_lead_time_trend(spark: SparkSession, root: str, database: str = "stockroom") -> DataFrame:
    """Store one summary per supplier and day of receipt, and answer rolling four-week windows from them."""
    load.ensure_database(spark, database)
    table = load.table_name(database, "supplier_day_summaries")
    supplier_trend.day_summaries(star(spark, root).received_po).write.mode("overwrite").saveAsTable(table)
    return supplier_trend.supplier_lead_time_trend(spark.table(table))


def draft_purchase_orders(spark: SparkSession, root: str, as_of=None, database: str = "stockroom") -> DataFrame:
    """Draft the next purchase orders and write them in the layout of the sent-order feed."""
    s = star(spark, root)
    s.keep_products()
    s.keep_stock()
    return load.write_order_draft(s, _minimum_levels(s), as_of, database)


# -- orders, products and names line by line -----------------------------------------------------
def _keyed_orders(s: Star) -> tuple[DataFrame, DataFrame]:
    """Both order facts with the product code and the dates that their keys stand for."""
    s.keep_order_products()
    out = []
    for fact in (s.fact_sent_purchase_orders, s.fact_received_purchase_orders):
        dates = {c.removesuffix("Key"): F.to_date(F.col(c).cast("string"), "yyyyMMdd") for c in fact.columns if c.endswith("DateKey")}
        out.append(fact.join(s.product_keys, "ProductKey").withColumns(dates))
    return tuple(out)


def settle_purchase_orders(spark: SparkSession, root: str) -> DataFrame:
    """Which received units filled which sent order line, what is missing and what came unordered."""
    return settlement.settle_purchase_orders(*_keyed_orders(star(spark, root)))


def load_product_history(spark: SparkSession, root: str, database: str = "stockroom_history") -> DataFrame:
    """Write the product dimension with its history and both order facts tied to it; return the versions with their lines."""
    s = star(spark, root)
    return load.load_product_history(s.accepted_snapshots, *_keyed_orders(s), database)


def suggest_reference_corrections(spark: SparkSession, root: str, min_similarity: float = 0.4) -> DataFrame:
    """The known name or code that each unresolved one most resembles."""
    s = star(spark, root)
    s.keep_order_products()
    known = {"sku": s.order_products.select("SKU"), "supplier": s.supplier_rows_accepted.select("SupplierName"), "outlet": s.locations.select("LocationName")}
    values = None
    for kind, names in known.items():
        names = names.toDF("Text").select(F.lit(kind).alias("Kind"), "Text")
        values = names if values is None else values.union(names)
    unresolved = stored(_unresolved(s), "unresolved")
    return suggestions.suggest_reference_corrections(unresolved, stored(values, "known-names"), min_similarity)


def products_ordered_together(spark: SparkSession, root: str, min_orders: int = 5) -> DataFrame:
    """Sets of products that are regularly in the same purchase order."""
    return baskets.products_ordered_together(star(spark, root).sent_po, min_orders)


# -- incremental loads -------------------------------------------------------------------------
def delivery_months(feed_files: DataFrame) -> list:
    """Month ends covering the deliveries, one batch boundary per month (a handful of values)."""
    months = feed_files.select(F.date_trunc("month", "delivered_at").alias("m")).distinct().orderBy("m").collect()
    return [F.add_months(F.lit(r["m"]), 1) for r in months]


def _fresh_database(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def append_stock_batch(spark: SparkSession, root: str) -> DataFrame:
    """Apply product deliveries month by month to a new stored stock fact, then return it."""
    s = star(spark, root)
    database = _fresh_database("stockroom_incremental")
    for boundary in delivery_months(s.landing.feed_files):
        up_to = spark.range(1).select(boundary.cast("timestamp_ntz")).first()[0]
        incremental.append_stock_deliveries(
            spark, s.landing.feed_files, s.landing.product_snapshots, s.known_suppliers, up_to, database
        )
    return incremental.stored_stock(spark, database)


def upsert_dim_product(spark: SparkSession, root: str) -> DataFrame:
    """Merge product deliveries month by month into a new stored product dimension, then return it."""
    s = star(spark, root)
    database = _fresh_database("stockroom_incremental")
    for boundary in delivery_months(s.landing.feed_files):
        up_to = spark.range(1).select(boundary.cast("timestamp_ntz")).first()[0]
        incremental.upsert_dim_product(
            spark, s.landing.feed_files, s.landing.product_snapshots, s.known_suppliers, up_to, database
        )
    return incremental.stored_products(spark, database).select(
        "SKU", "ProductKey", "SupplierName", "ProductName", "ProductType", "Brand", "CostPrice", "RetailPrice",
        "MinStockLevel", "IsActive", "LastSnapshotDate",
    )


def refresh_warehouse(spark: SparkSession, root: str, runs: int = 2) -> DataFrame:
    """Refresh a new warehouse as deliveries arrive, in ``runs`` steps of equal time; return what it holds at the end."""
    landing = read_landing(tune(spark), root)
    arrival = F.unix_micros(F.col("delivered_at").cast("timestamp"))
    first, last = landing.feed_files.agg(F.min(arrival), F.max(arrival)).first()
    name = _fresh_database("stockroom_warehouse")
    for run in range(1, runs + 1):
        until = first + (last - first) * run // runs
        arrived = landing.replace(feed_files=landing.feed_files.filter(arrival <= until))
        held = refresh.refresh_warehouse(arrived, name, f"{name}_reports")
    return held


def compare_loads(spark: SparkSession, root: str, before: str | None = None, after: str | None = None) -> DataFrame:
    """Every row of the star schema that deliveries between two points in time added, removed or altered.

    Without ``before``, the first load ends when the latest business day begins; without ``after``, the second has all.
    """
    landing = read_landing(tune(spark), root)
    files = landing.feed_files
    if before is None:
        before = str(files.agg(F.max("business_date")).first()[0])
    loads = []
    for until in (before, after):
        arrived = files if until is None else files.filter(F.col("delivered_at") <= F.lit(until).cast("timestamp_ntz"))
        loads.append(load_changes.load_rows(Star(landing.replace(feed_files=arrived))))
    return load_changes.compare_loads(*loads)


# -- learned estimates ---------------------------------------------------------------------------
def lead_time_prediction(spark: SparkSession, root: str) -> DataFrame:
    s = star(spark, root)
    s.keep_order_products()
    return forecasting.lead_time_prediction(s.received_po)


def short_delivery_risk(spark: SparkSession, root: str) -> DataFrame:
    s = star(spark, root)
    s.keep_order_products()
    open_items = purchasing.open_purchase_orders(s.sent_po, s.received_po, latest_business_date(s))
    return forecasting.short_delivery_risk(open_items, s.received_po)


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    s = star(spark, root)
    return forecasting.demand_forecast(s.daily_stock, s.latest_stock_date)


def product_velocity_segments(spark: SparkSession, root: str) -> DataFrame:
    return forecasting.product_velocity_segments(star(spark, root).daily_stock)
