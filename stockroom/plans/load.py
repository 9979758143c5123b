"""Write the star schema, the extracts and the report set as catalog tables.

Every output is a table managed by the session catalog: a rerun replaces the
table, and Spark, not this code, removes the data it replaces. Executors
write straight to the table folders; nothing passes through the driver but
row counts.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.operators import purchasing, reports
from stockroom.operators.keys import assign_keys
from stockroom.operators.product_history import product_versions, with_version
from stockroom.operators.views import (
    DAILY_STOCK_COLUMNS,
    RECEIVED_PO_COLUMNS,
    SENT_PO_COLUMNS,
    views_from_tables,
)
from stockroom.plans.star import (
    FACT_DAILY_STOCK_COLUMNS,
    FACT_RECEIVED_COLUMNS,
    FACT_SENT_COLUMNS,
    STAR_TABLES,
    Star,
)
from stockroom.session import stored
from stockroom.sources.text import write_extract, write_report, write_sent_orders

# How each fact table is partitioned on disk: stock by day, orders by month.
PARTITIONING = {
    "fact_daily_stock": ("DateKey", None),
    "fact_sent_purchase_orders": ("SentMonth", "SentDateKey"),
    "fact_received_purchase_orders": ("ReceivedMonth", "ReceivedDateKey"),
}
DECLARED_COLUMNS = {
    "fact_daily_stock": FACT_DAILY_STOCK_COLUMNS,
    "fact_sent_purchase_orders": FACT_SENT_COLUMNS,
    "fact_received_purchase_orders": FACT_RECEIVED_COLUMNS,
}
WIDE_VIEWS = {
    "daily_stock": DAILY_STOCK_COLUMNS,
    "received_po": RECEIVED_PO_COLUMNS,
    "sent_po": SENT_PO_COLUMNS,
}


class LoadRejected(ValueError):
    """Raised by a load with on_error='fail' when any input row breaks a rule."""


def ensure_database(spark: SparkSession, database: str) -> None:
    """Create the database if the catalog lacks it.

    A catalog that lives only as long as the session gets a folder named
    after the application, so a later session never meets the folders of
    tables it does not know.
    """
    if spark.catalog.databaseExists(database):
        return
    if spark.conf.get("spark.sql.catalogImplementation", "in-memory") == "in-memory":
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        app = spark.sparkContext.applicationId
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{warehouse}/{database}-{app}.db'")
    else:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")


def table_name(database: str, name: str) -> str:
    return f"{database}.{name}"


def _raw_json(df: DataFrame, keep: set[str]) -> DataFrame:
    raw = [c for c in df.columns if c not in keep]
    return df.select(*keep, F.to_json(F.struct(*raw)).alias("RawValues"))


#: Rejected input rows of each star table that has any of its own. Product lines are judged as soon as theirs are asked for.
REJECTS = {
    "dim_supplier": lambda star: star.supplier_rejects.withColumnRenamed("file_id", "FileId"),
    "dim_location": lambda star: star.location_build.rejects.withColumn("FileId", F.lit(None).cast("bigint")),
    "fact_daily_stock": lambda star: star.snapshots.rejects,
    "fact_sent_purchase_orders": lambda star: star.sent.rejects,
    "fact_received_purchase_orders": lambda star: star.received.rejects,
}


def rejected_rows(star: Star, name: str) -> DataFrame:
    """Rejected input rows of one star table, with rule names and raw values."""
    return _raw_json(REJECTS[name](star).withColumn("TableName", F.lit(name)), {"TableName", "FileId", "Rules"})


def quarantine(star: Star) -> dict[str, DataFrame]:
    """Rejected input rows per star table, with rule names and raw values."""
    return {name: rejected_rows(star, name) for name in REJECTS}


def build_table(star: Star, name: str, database: str = "stockroom") -> DataFrame:
    """Write one star table and the input rows it rejects (``rejected_<name>``); return the stored rows."""
    spark = star.landing.feed_files.sparkSession
    ensure_database(spark, database)
    if name in ("dim_date", "fact_sent_purchase_orders", "fact_received_purchase_orders"):
        star.keep_order_products()
    write_star_table(star.table(name), database, name)
    if name in REJECTS:
        store_rejects(rejected_rows(star, name), name, database)
    return stored_table(spark, database, name)


def store_rejects(rejects: DataFrame, name: str, database: str = "stockroom") -> DataFrame:
    """Write rejected input rows as the table ``rejected_<name>`` and return the stored rows."""
    spark = rejects.sparkSession
    ensure_database(spark, database)
    table = table_name(database, f"rejected_{name}")
    rejects.write.mode("overwrite").saveAsTable(table)
    return spark.table(table)


def load_star_schema(star: Star, database: str = "stockroom", on_error: str = "quarantine") -> DataFrame:
    """Validate every rule, then write the seven star tables and the quarantine table.

    With ``on_error='fail'`` no table is written when any row is rejected.
    The cleaned product and order lines feed several tables, and rejected order
    lines are found by the products, so all these are stored first; so are the
    rejected lines, which are counted and written.
    """
    if on_error not in ("quarantine", "fail"):
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    spark = star.landing.feed_files.sparkSession
    star.keep_lines()
    rejected = {name: stored(df, f"rejected-{name}") for name, df in quarantine(star).items()}
    reject_counts = {name: df.count() for name, df in rejected.items()}
    reject_counts["dim_product"] = reject_counts["fact_daily_stock"]
    reject_counts["dim_date"] = 0
    if on_error == "fail" and any(reject_counts.values()):
        raise LoadRejected(f"rejected input rows per table: {reject_counts}")
    ensure_database(spark, database)
    for name in STAR_TABLES:
        write_star_table(star.table(name), database, name)
    quarantine_rows = None
    for df in rejected.values():
        quarantine_rows = df if quarantine_rows is None else quarantine_rows.unionByName(df)
    quarantine_rows.write.mode("overwrite").saveAsTable(table_name(database, "quarantine"))
    written = [(name, spark.table(table_name(database, name)).count(), reject_counts[name]) for name in STAR_TABLES]
    schema = T.StructType(
        [
            T.StructField("TableName", T.StringType()),
            T.StructField("Rows", T.LongType()),
            T.StructField("RejectedRows", T.LongType()),
        ]
    )
    return spark.createDataFrame(written, schema)


def write_star_table(df: DataFrame, database: str, name: str) -> None:
    writer_df = df
    partition = PARTITIONING.get(name)
    if partition:
        column, day_key = partition
        if day_key is not None:
            writer_df = writer_df.withColumn(column, (F.col(day_key) / 100).cast("int"))
        writer_df.write.mode("overwrite").partitionBy(column).saveAsTable(table_name(database, name))
    else:
        writer_df.write.mode("overwrite").saveAsTable(table_name(database, name))


def read_star(spark: SparkSession, database: str = "stockroom") -> dict[str, DataFrame]:
    """The stored star tables with their declared columns."""
    return {name: stored_table(spark, database, name) for name in STAR_TABLES}


def stored_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    df = spark.table(table_name(database, name))
    return df.select(*DECLARED_COLUMNS[name]) if name in DECLARED_COLUMNS else df


def load_audit(star: Star) -> DataFrame:
    """Exact row counts of the seven star tables and three wide views.

    Surrogate keys do not change a count, so the counts are taken before keys
    are numbered. The cleaned product and order lines feed several of the
    counted tables, so they are persisted while the counts run and released
    afterwards; only the ten counts reach the driver.
    """
    spark = star.landing.feed_files.sparkSession
    counted = {
        "dim_date": star.dim_date,
        "dim_supplier": star.supplier_rows_accepted,
        "dim_location": star.locations,
        "dim_product": star.products,
        "fact_daily_stock": star.stock,
        "fact_sent_purchase_orders": star.sent.accepted,
        "fact_received_purchase_orders": star.received.accepted,
        "daily_stock": star.daily_stock,
        "received_po": star.received_po,
        "sent_po": star.sent_po,
    }
    shared = [star.accepted_snapshots, star.sent.accepted, star.received.accepted]
    for df in shared:
        df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = [(name, df.count()) for name, df in counted.items()]
    finally:
        for df in shared:
            df.unpersist()
    return spark.createDataFrame(rows, "Name string, Rows bigint")


def export_wide_extracts(star: Star, database: str = "stockroom") -> DataFrame:
    """Write the three wide views as comma-separated extracts, one table folder each."""
    star.keep_stock()
    views = {"daily_stock": star.daily_stock, "received_po": star.received_po, "sent_po": star.sent_po}
    return export_views(star.landing.feed_files.sparkSession, views, database)


def export_views(spark: SparkSession, views: dict[str, DataFrame], database: str) -> DataFrame:
    """Write wide views as extracts, whether built from feeds or from stored tables."""
    ensure_database(spark, database)
    rows = []
    for name, df in views.items():
        table = table_name(database, f"extract_{name}")
        write_extract(df, table, WIDE_VIEWS[name])
        rows.append((name, spark.table(table).count()))
    return spark.createDataFrame(rows, "ExtractName string, Rows bigint")


def load_product_history(
    snapshots: DataFrame, sent: DataFrame, received: DataFrame, database: str = "stockroom_history"
) -> DataFrame:
    """Write ``dim_product_history``, one key per product version, and both order facts with the version of their day.

    Sent lines belong to the version of their sent date, received lines to that of their received date. Returns the
    versions with the number of lines of either kind.
    """
    spark = snapshots.sparkSession
    ensure_database(spark, database)
    versions = assign_keys(product_versions(snapshots), "ProductVersionKey", ["SKU", "ValidFrom"])
    history = table_name(database, "dim_product_history")
    versions.write.mode("overwrite").saveAsTable(history)
    versions = spark.table(history)
    for name, lines, date in (("sent", sent, "SentDate"), ("received", received, "ReceivedDate")):
        table = table_name(database, f"fact_{name}_purchase_orders")
        with_version(lines, versions, date, "ProductVersionKey").write.mode("overwrite").saveAsTable(table)
        counted = spark.table(table).groupBy("ProductVersionKey").agg(F.count(F.lit(1)).alias(f"{name.title()}Lines"))
        versions = versions.join(counted, "ProductVersionKey", "left")
    return versions.drop("ProductVersionKey").fillna(0, ["SentLines", "ReceivedLines"])


def write_order_draft(star: Star, minimums: DataFrame, as_of=None, database: str = "stockroom") -> DataFrame:
    """Write what to order on ``as_of`` (the latest stock date) as the table ``purchase_order_draft``; return the lines."""
    spark = star.landing.feed_files.sparkSession
    day = as_of or star.latest_stock_date
    stock = star.daily_stock.filter(F.col("FullDate") == F.lit(day))
    open_items = purchasing.open_purchase_orders(star.sent_po, star.received_po, day)
    codes = star.landing.sent_order_lines.select("purchase_order_code").union(
        star.landing.received_order_lines.select("purchase_order_code")
    )
    draft = stored(
        purchasing.draft_purchase_orders(stored(stock, "stock"), star.products, minimums, open_items, star.dim_supplier, codes),
        "order-draft",
    )
    ensure_database(spark, database)
    write_sent_orders(draft, table_name(database, "purchase_order_draft"))
    return draft


def table_location(spark: SparkSession, table: str) -> str:
    info = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").filter(F.col("col_name") == "Location").first()
    return info["data_type"]


def register_external_tables(star: Star, database: str = "stockroom", external: str = "stockroom_external") -> DataFrame:
    """Register typed tables over the extract folders in a freshly reset database.

    The tables are external: dropping them, or the database, keeps the files.
    """
    spark = star.landing.feed_files.sparkSession
    export_wide_extracts(star, database)
    spark.sql(f"DROP DATABASE IF EXISTS {external} CASCADE")
    ensure_database(spark, external)
    views = {"daily_stock": star.daily_stock, "received_po": star.received_po, "sent_po": star.sent_po}
    rows = []
    for name, df in views.items():
        location = table_location(spark, table_name(database, f"extract_{name}"))
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*WIDE_VIEWS[name]).schema)
        spark.sql(
            f"CREATE TABLE {external}.{name} ({columns}) USING csv "
            f"OPTIONS (header 'true', escape '\"', quote '\"', multiLine 'true', dateFormat 'yyyy-MM-dd') "
            f"LOCATION '{location}'"
        )
        rows.append((name, location, spark.table(f"{external}.{name}").count()))
    return spark.createDataFrame(rows, "TableName string, Location string, Rows bigint")


def publish_reports(star: Star, database: str = "stockroom_reports") -> DataFrame:
    """Write the sixteen reports, each sorted, as comma-separated text in its own table folder."""
    star.keep_stock()
    views = {"daily_stock": star.daily_stock, "received_po": star.received_po, "sent_po": star.sent_po}
    return publish_views(star.landing.feed_files.sparkSession, views, database)


def publish_stored_reports(spark: SparkSession, star_database: str = "stockroom",
                           database: str = "stockroom_reports") -> DataFrame:
    """Write the report set from the star tables a load stored, without reading the feeds again."""
    return publish_views(spark, views_from_tables(read_star(spark, star_database)), database)


def publish_report(spark: SparkSession, name: str, report: DataFrame, database: str = "stockroom_reports") -> DataFrame:
    """Write one report as comma-separated text in its own table folder and return the stored rows."""
    ensure_database(spark, database)
    write_report(report, table_name(database, name))
    return spark.table(table_name(database, name))


def publish_views(spark: SparkSession, views: dict[str, DataFrame], database: str) -> DataFrame:
    """Write every report of the set from the three wide views."""
    ensure_database(spark, database)
    # Every view feeds several reports.
    views = {name: stored(df, name) for name, df in views.items()}
    rows = []
    for name, (view, build) in reports.REPORTS.items():
        table = table_name(database, name)
        write_report(build(views[view]), table)
        rows.append((name, spark.table(table).count()))
    return spark.createDataFrame(rows, "ReportName string, Rows bigint")
