"""The raw landing tables: every feed row as delivered, plus the delivery manifest.

Feed columns are text exactly as delivered; only ``file_id`` is typed. Each
table is one Parquet data set under a root folder, named after the table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

LANDING_TABLES = (
    "feed_files",
    "supplier_feed",
    "outlet_list",
    "product_snapshots",
    "sent_order_lines",
    "received_order_lines",
)

# Feed kinds of the delivery manifest.
PRODUCTS = "products"
SENT = "sent_orders"
RECEIVED = "received_orders"
SUPPLIERS = "suppliers"

# Raw columns of each feed table, in delivered order (file_id aside).
PRODUCT_COLUMNS = (
    "sku", "product_name", "description", "condition", "product_type", "brand",
    "supplier_name", "tags", "cost_price", "retail_price", "current_stock_level",
    "date_created_at", "date_discontinued_at", "is_active",
)
SUPPLIER_COLUMNS = (
    "supplier_name", "description", "phone", "email", "fax", "first_line_address",
    "post_code", "city", "state", "country_id",
)
SENT_COLUMNS = (
    "purchase_order_code", "product_sku", "supplier_name", "destination_outlet",
    "sent_date", "ordered_qty",
)
RECEIVED_COLUMNS = (
    "purchase_order_code", "product_sku", "supplier_name", "destination_outlet_id",
    "sent_date", "received_date", "received_qty", "ordered_qty",
)
OUTLET_COLUMNS = ("outlet_name", "outlet_type", "city", "country")

# Header names of each feed file, in file order, and the raw column carrying
# the first header name (a line equal to it there is a repeated header line).
FEED_HEADERS = {
    "product_snapshots": (
        "SKU", "ProductName", "Description", "Condition", "ProductType", "Brand",
        "SupplierName", "Tags", "CostPrice", "RetailPrice", "CurrentStockLevel",
        "DateCreatedAt", "DateDiscontinuedAt", "IsActive",
    ),
    "supplier_feed": (
        "SupplierName", "Description", "Phone", "Email", "Fax", "FirstLineAddress",
        "PostCode", "City", "State", "CountryID",
    ),
    "sent_order_lines": (
        "PurchaseOrderCode", "ProductSKU", "SupplierName", "DestinationOutlet",
        "SentDate", "OrderedQty",
    ),
    "received_order_lines": (
        "PurchaseOrderCode", "ProductSKU", "SupplierName", "DestinationOutletID",
        "SentDate", "ReceivedDate", "ReceivedQty", "OrderedQty",
    ),
}
FEED_RAW_COLUMNS = {
    "product_snapshots": PRODUCT_COLUMNS,
    "supplier_feed": SUPPLIER_COLUMNS,
    "sent_order_lines": SENT_COLUMNS,
    "received_order_lines": RECEIVED_COLUMNS,
}
FEED_KIND_OF_TABLE = {
    "product_snapshots": PRODUCTS,
    "supplier_feed": SUPPLIERS,
    "sent_order_lines": SENT,
    "received_order_lines": RECEIVED,
}


@dataclass(frozen=True)
class Landing:
    """The six landing tables of one load."""

    feed_files: DataFrame
    supplier_feed: DataFrame
    outlet_list: DataFrame
    product_snapshots: DataFrame
    sent_order_lines: DataFrame
    received_order_lines: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **tables: DataFrame) -> Landing:
        values = {name: self.table(name) for name in LANDING_TABLES}
        values.update(tables)
        return Landing(**values)


def read_landing(spark: SparkSession, root: str) -> Landing:
    """Read the six landing tables stored as ``<root>/<table>.parquet``."""
    root = root.rstrip("/")
    return Landing(**{name: spark.read.parquet(f"{root}/{name}.parquet") for name in LANDING_TABLES})
