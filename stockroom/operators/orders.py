"""Sent and received purchase-order lines: cleaned, validated and resolved to the dimensions.

Order lines carry no line number, so repeated lines are all kept. A line's
product, supplier and outlet are resolved by text: the SKU exactly, the
supplier through the master spelling, the outlet by its trimmed name. The
product lookup has one row per product and is joined on SKU; the supplier
and outlet lookups are small and broadcast by the planner.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.functions.parsing import breaks_any, day_first_date, digits_int, is_blank, rule_list, too_long
from stockroom.operators.suppliers import conform

ORDER_HEADER_CODE = "PurchaseOrderCode"
CODE_LENGTH = 100

SENT_LINE_COLUMNS = (
    "PurchaseOrderCode", "SKU", "ProductName", "ProductType", "Brand", "SupplierName",
    "LocationName", "SentDate", "OrderedQty",
)
RECEIVED_LINE_COLUMNS = (
    "PurchaseOrderCode", "SKU", "ProductName", "ProductType", "Brand", "SupplierName",
    "LocationName", "SentDate", "ReceivedDate", "OrderedQty", "ReceivedQty", "UnfulfilledQty",
    "LeadTimeDays",
)


@dataclass(frozen=True)
class OrderLines:
    accepted: DataFrame
    rejects: DataFrame


def _blank_text(c: str) -> Column:
    return is_blank(F.trim(F.col(c)))


def _resolve(
    rows: DataFrame,
    outlet_raw: str,
    products: DataFrame,
    masters: DataFrame,
    locations: DataFrame,
) -> DataFrame:
    lines = rows.filter(~F.col("purchase_order_code").eqNullSafe(ORDER_HEADER_CODE))
    lines = lines.withColumn("PurchaseOrderCode", F.rtrim("purchase_order_code")).withColumn(
        "_outlet", F.trim(F.col(outlet_raw))
    )
    product_lookup = products.select(
        F.col("SKU").alias("_sku"), "ProductName", "ProductType", "Brand"
    ).withColumn("_known_sku", F.lit(True))
    lines = lines.join(product_lookup, F.col("product_sku") == F.col("_sku"), "left")
    lines = conform(lines, "supplier_name", masters)
    location_lookup = locations.select(F.col("LocationName").alias("_loc"))
    lines = lines.join(location_lookup, F.col("_outlet") == F.col("_loc"), "left")
    return lines.withColumns(
        {
            "SKU": F.col("_sku"),
            "LocationName": F.col("_loc"),
        }
    )


def _common_rules(outlet_raw: str, dates: dict[str, str]) -> dict[str, Column]:
    required = (
        is_blank("PurchaseOrderCode")
        | is_blank("product_sku")
        | is_blank("supplier_name")
        | is_blank("_outlet")
    )
    for raw in dates:
        required = required | _blank_text(raw)
    bad_date = F.lit(False)
    for raw, parsed in dates.items():
        bad_date = bad_date | (~_blank_text(raw) & F.col(parsed).isNull())
    return {
        "required": required,
        "length": too_long("PurchaseOrderCode", CODE_LENGTH),
        "sku": ~is_blank("product_sku") & F.col("_known_sku").isNull(),
        "supplier": ~is_blank("supplier_name") & F.col("SupplierName").isNull(),
        "outlet": ~is_blank("_outlet") & F.col("LocationName").isNull(),
        "date": bad_date,
    }


def _quantity_rules(rules: dict[str, Column], quantities: dict[str, str]) -> None:
    for raw in quantities:
        rules["required"] = rules["required"] | _blank_text(raw)
    number = F.lit(False)
    for raw, parsed in quantities.items():
        number = number | (~_blank_text(raw) & F.col(parsed).isNull())
    rules["number"] = number


def clean_sent_orders(
    rows: DataFrame, products: DataFrame, masters: DataFrame, locations: DataFrame
) -> OrderLines:
    """Validate sent lines of effective deliveries (carrying ``business_date``)."""
    lines = _resolve(rows, "destination_outlet", products, masters, locations).withColumns(
        {
            "SentDate": day_first_date("sent_date"),
            "OrderedQty": digits_int("ordered_qty"),
        }
    )
    rules = _common_rules("destination_outlet", {"sent_date": "SentDate"})
    _quantity_rules(rules, {"ordered_qty": "OrderedQty"})
    rules["quantity"] = F.col("OrderedQty") == 0
    broken = breaks_any(rules)
    accepted = lines.filter(~broken).select(
        *SENT_LINE_COLUMNS, "file_id", "business_date", "delivered_at"
    )
    rejects = lines.filter(broken).withColumn("Rules", rule_list(rules)).select(
        F.lit("sent").alias("Feed"),
        F.col("file_id").alias("FileId"),
        "PurchaseOrderCode",
        F.col("product_sku").alias("ProductSKU"),
        "Rules",
        "purchase_order_code", "product_sku", "supplier_name", "destination_outlet", "sent_date", "ordered_qty",
    )
    return OrderLines(accepted=accepted, rejects=rejects)


def clean_received_orders(
    rows: DataFrame, products: DataFrame, masters: DataFrame, locations: DataFrame
) -> OrderLines:
    """Validate goods-received lines of effective deliveries; derive shortfall and lead time."""
    lines = _resolve(rows, "destination_outlet_id", products, masters, locations).withColumns(
        {
            "SentDate": day_first_date("sent_date"),
            "ReceivedDate": day_first_date("received_date"),
            "OrderedQty": digits_int("ordered_qty"),
            "ReceivedQty": digits_int("received_qty"),
        }
    )
    rules = _common_rules("destination_outlet_id", {"sent_date": "SentDate", "received_date": "ReceivedDate"})
    _quantity_rules(rules, {"received_qty": "ReceivedQty", "ordered_qty": "OrderedQty"})
    rules["lead_time"] = F.col("ReceivedDate") < F.col("SentDate")
    broken = breaks_any(rules)
    accepted = (
        lines.filter(~broken)
        .withColumns(
            {
                "UnfulfilledQty": (F.col("OrderedQty") - F.col("ReceivedQty")).cast("int"),
                "LeadTimeDays": F.datediff("ReceivedDate", "SentDate").cast("int"),
            }
        )
        .select(*RECEIVED_LINE_COLUMNS, "file_id", "business_date", "delivered_at")
    )
    rejects = lines.filter(broken).withColumn("Rules", rule_list(rules)).select(
        F.lit("received").alias("Feed"),
        F.col("file_id").alias("FileId"),
        "PurchaseOrderCode",
        F.col("product_sku").alias("ProductSKU"),
        "Rules",
        "purchase_order_code", "product_sku", "supplier_name", "destination_outlet_id", "sent_date",
        "received_date", "received_qty", "ordered_qty",
    )
    return OrderLines(accepted=accepted, rejects=rejects)
