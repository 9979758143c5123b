"""The star schema of one load, built lazily from the landing tables.

``Star`` holds the plan of every cleaned table, dimension, fact and wide view.
Nothing runs until a result is written or collected; each property returns
the same DataFrame object every time, so a report that uses a piece twice
lets Spark reuse the exchange instead of computing it twice.

Reports read the wide views, which are built from the resolved fact lines
without surrogate keys. Keys are numbered only for the stored star tables,
because numbering needs a global sort that no report needs.
"""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.functions.calendar import date_key
from stockroom.operators import views
from stockroom.operators.deliveries import effective_rows, resolve_feed_deliveries
from stockroom.operators.keys import assign_keys
from stockroom.operators.locations import build_dim_location, default_stock_location
from stockroom.operators.orders import clean_received_orders, clean_sent_orders
from stockroom.operators.products import (
    DIM_PRODUCT_COLUMNS,
    SNAPSHOT_COLUMNS,
    clean_product_snapshots,
    latest_product_attributes,
)
from stockroom.operators.suppliers import build_dim_supplier, master_names
from stockroom.session import stored
from stockroom.sources.landing import PRODUCTS, RECEIVED, SENT, SUPPLIERS, Landing

STAR_TABLES = (
    "dim_date",
    "dim_supplier",
    "dim_location",
    "dim_product",
    "fact_daily_stock",
    "fact_sent_purchase_orders",
    "fact_received_purchase_orders",
)
ORDER_PRODUCT_COLUMNS = ("SKU", "ProductName", "ProductType", "Brand")
FACT_DAILY_STOCK_COLUMNS = (
    "StockFactKey", "DateKey", "ProductKey", "SupplierKey", "LocationKey", "CurrentStockLevel",
    "CostPrice", "RetailPrice", "StockValueAtCost", "StockValueAtRetail",
)
FACT_SENT_COLUMNS = (
    "SentPOFactKey", "SentDateKey", "ProductKey", "SupplierKey", "LocationKey", "PurchaseOrderCode",
    "OrderedQty",
)
FACT_RECEIVED_COLUMNS = (
    "ReceivedPOFactKey", "SentDateKey", "ReceivedDateKey", "ProductKey", "SupplierKey", "LocationKey",
    "PurchaseOrderCode", "OrderedQty", "ReceivedQty", "UnfulfilledQty", "LeadTimeDays",
)


class Star:
    """Cleaned feeds, dimensions, facts and wide views of one load."""

    def __init__(self, landing: Landing, stock_location: str | None = None):
        self.landing = landing
        self._stock_location = stock_location

    # -- deliveries and supplier spellings ---------------------------------
    @cached_property
    def deliveries(self) -> DataFrame:
        return resolve_feed_deliveries(self.landing.feed_files)

    def effective(self, table: str, feed_kind: str) -> DataFrame:
        return effective_rows(self.landing.table(table), self.landing.feed_files, feed_kind)

    @cached_property
    def supplier_rows(self) -> DataFrame:
        return self.effective("supplier_feed", SUPPLIERS)

    @cached_property
    def product_rows(self) -> DataFrame:
        return self.effective("product_snapshots", PRODUCTS)

    @cached_property
    def sent_rows(self) -> DataFrame:
        return self.effective("sent_order_lines", SENT)

    @cached_property
    def received_rows(self) -> DataFrame:
        return self.effective("received_order_lines", RECEIVED)

    @cached_property
    def masters(self) -> DataFrame:
        return master_names(self.supplier_rows)

    @cached_property
    def known_suppliers(self) -> DataFrame:
        """Master spellings of suppliers that the supplier dimension accepts; feed lines may name no others."""
        return self.masters.join(self.supplier_rows_accepted.select("SupplierName"), "SupplierName", "left_semi")

    # -- dimensions ---------------------------------------------------------
    @cached_property
    def supplier_build(self):
        return build_dim_supplier(self.supplier_rows)

    @cached_property
    def supplier_rows_accepted(self) -> DataFrame:
        """Accepted suppliers without keys."""
        return build_dim_supplier(self.supplier_rows, with_keys=False).dimension

    @cached_property
    def dim_supplier(self) -> DataFrame:
        return self.supplier_build.dimension

    @cached_property
    def supplier_rejects(self) -> DataFrame:
        return self.supplier_build.rejects

    @cached_property
    def location_build(self):
        return build_dim_location(self.landing.outlet_list, with_keys=False)

    @cached_property
    def locations(self) -> DataFrame:
        """Accepted locations without keys."""
        return self.location_build.dimension

    @cached_property
    def dim_location(self) -> DataFrame:
        return assign_keys(self.locations, "LocationKey", ["LocationName"])

    @cached_property
    def stock_location(self) -> str:
        """Name of the outlet that holds the stock; the central warehouse unless named."""
        if self._stock_location is not None:
            return self._stock_location
        found = [r[0] for r in default_stock_location(self.locations).select("LocationName").limit(2).collect()]
        if len(found) != 1:
            raise ValueError(f"expected exactly one central warehouse among the outlets, found {found}")
        return found[0]

    @cached_property
    def snapshots(self):
        return clean_product_snapshots(self.product_rows, self.known_suppliers)

    @cached_property
    def accepted_snapshots(self) -> DataFrame:
        return self.snapshots.accepted

    @cached_property
    def latest_stock_date(self):
        """The latest snapshot date with an accepted stock line, or None.

        Candidate dates come from the delivery manifest, newest first; each
        check filters the accepted lines to one date, and that filter reaches
        the delivery join, so only one day's lines are cleaned per check
        instead of the whole history.
        """
        candidates = (
            self.deliveries.filter(F.col("FeedKind") == PRODUCTS)
            .select("BusinessDate").distinct().orderBy(F.desc("BusinessDate")).toLocalIterator()
        )
        for row in candidates:
            day = row["BusinessDate"]
            if self.accepted_snapshots.filter(F.col("SnapshotDate") == F.lit(day)).limit(1).count():
                return day
        return None

    @cached_property
    def products(self) -> DataFrame:
        """One row per product with its latest attributes, without keys."""
        return latest_product_attributes(self.accepted_snapshots)

    @cached_property
    def order_products(self) -> DataFrame:
        """The products with what order lines take from them."""
        return self.products.select(*ORDER_PRODUCT_COLUMNS)

    @cached_property
    def dim_product(self) -> DataFrame:
        keyed_suppliers = self.dim_supplier.select("SupplierName", "SupplierKey")
        products = self.products.join(keyed_suppliers, "SupplierName", "left")
        return assign_keys(products, "ProductKey", ["SKU"]).select(*DIM_PRODUCT_COLUMNS)

    # -- fact lines, without keys -------------------------------------------
    @cached_property
    def stock(self) -> DataFrame:
        return views.stock_rows(self.accepted_snapshots, F.lit(self.stock_location))

    @cached_property
    def sent(self):
        return clean_sent_orders(self.sent_rows, self.order_products, self.known_suppliers, self.locations)

    @cached_property
    def received(self):
        return clean_received_orders(self.received_rows, self.order_products, self.known_suppliers, self.locations)

    @cached_property
    def dim_date(self) -> DataFrame:
        return views.dim_date(
            self.accepted_snapshots.select("SnapshotDate"),
            self.sent.accepted.select("SentDate"),
            self.received.accepted.select("SentDate"),
            self.received.accepted.select("ReceivedDate"),
        )

    def keep_lines(self) -> None:
        """Store the cleaned lines and products, for a job that makes several tables of them and of the rejected lines.

        Call it before anything reads order lines: they then take their products from the stored ones.
        """
        self.snapshots = self.snapshots.kept(*SNAPSHOT_COLUMNS, "file_id", "delivered_at")
        self.accepted_snapshots = self.snapshots.accepted
        self.keep_products()
        self.sent = replace(self.sent, accepted=stored(self.sent.accepted, "sent-lines"))
        self.received = replace(self.received, accepted=stored(self.received.accepted, "received-lines"))

    def keep_products(self) -> None:
        """Store the products, for a job that reads order lines more than once: each time needs all of them."""
        self.products = stored(self.products, "products")

    def keep_order_products(self) -> None:
        """As ``keep_products``, for a job that needs products for nothing but order lines: the rest stays unread."""
        products = latest_product_attributes(self.accepted_snapshots, ORDER_PRODUCT_COLUMNS[1:])
        self.order_products = stored(products.select(*ORDER_PRODUCT_COLUMNS), "order-products")

    def keep_stock(self) -> None:
        """Store the stock lines, for a job that reads order lines too.

        Stock lines carry the latest attributes of their product, so the products are taken from them and the product
        feed is cleaned once.
        """
        self.stock = stored(self.stock, "stock")
        self.order_products = stored(self.stock.select(*ORDER_PRODUCT_COLUMNS).distinct(), "order-products")

    # -- wide views -------------------------------------------------------------
    @cached_property
    def daily_stock(self) -> DataFrame:
        return views.daily_stock_view(self.stock)

    def recent_daily_stock(self, months: int = 0) -> DataFrame:
        """The daily-stock view of the latest snapshot date and ``months`` months before it.

        The dates are filtered below everything else, so only their deliveries are cleaned. A product's latest
        attributes are those of its last line in these dates, since none are later.
        """
        day = F.lit(self.latest_stock_date).cast("date")
        dated = F.col("SnapshotDate")
        wanted = (dated > F.add_months(day, -months)) & (dated <= day) if months else dated == day
        return views.daily_stock_view(
            views.stock_rows(self.accepted_snapshots.filter(wanted), F.lit(self.stock_location))
        )

    @cached_property
    def sent_po(self) -> DataFrame:
        return views.sent_po_view(self.sent.accepted)

    @cached_property
    def received_po(self) -> DataFrame:
        return views.received_po_view(self.received.accepted)

    # -- keyed facts ------------------------------------------------------------
    @cached_property
    def product_keys(self) -> DataFrame:
        """``ProductKey, SKU`` as in the product dimension, numbered without its other columns."""
        return assign_keys(self.order_products.select("SKU"), "ProductKey", ["SKU"])

    def _keys(self, df: DataFrame) -> DataFrame:
        supplier_keys = self.dim_supplier.select("SupplierName", "SupplierKey")
        location_keys = self.dim_location.select("LocationName", "LocationKey")
        return (
            df.join(self.product_keys, "SKU", "left")
            .join(supplier_keys, "SupplierName", "left")
            .join(location_keys, "LocationName", "left")
        )

    @cached_property
    def fact_daily_stock(self) -> DataFrame:
        # A line inherits its product's supplier, so it needs no supplier of its own.
        lines = (
            self.stock.withColumn("DateKey", date_key("FullDate"))
            .join(self.dim_product.select("SKU", "ProductKey", "SupplierKey"), "SKU", "left")
            .join(self.dim_location.select("LocationName", "LocationKey"), "LocationName", "left")
        )
        keyed = assign_keys(lines.select(*FACT_DAILY_STOCK_COLUMNS[1:]), "StockFactKey", ["DateKey", "ProductKey"])
        return keyed.select(*FACT_DAILY_STOCK_COLUMNS)

    @cached_property
    def fact_sent_purchase_orders(self) -> DataFrame:
        lines = self._keys(self.sent.accepted.withColumn("SentDateKey", date_key("SentDate")))
        order = [c for c in FACT_SENT_COLUMNS[1:]]
        return assign_keys(lines.select(*order), "SentPOFactKey", order).select(*FACT_SENT_COLUMNS)

    @cached_property
    def fact_received_purchase_orders(self) -> DataFrame:
        lines = self._keys(
            self.received.accepted.withColumns(
                {"SentDateKey": date_key("SentDate"), "ReceivedDateKey": date_key("ReceivedDate")}
            )
        )
        order = [c for c in FACT_RECEIVED_COLUMNS[1:]]
        return assign_keys(lines.select(*order), "ReceivedPOFactKey", order).select(*FACT_RECEIVED_COLUMNS)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def register_views(self) -> None:
        """Register the three wide views under their names for SQL users of the session."""
        self.daily_stock.createOrReplaceTempView("daily_stock")
        self.received_po.createOrReplaceTempView("received_po")
        self.sent_po.createOrReplaceTempView("sent_po")
