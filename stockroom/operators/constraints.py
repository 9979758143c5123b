"""Declared keys, references and row rules of the star tables, checked as Spark jobs.

Spark's catalog accepts no key or check constraint on file tables, so each
declared rule is evaluated as a distributed check. Every table is read once:
duplicate keys are found with windows partitioned on the key, references
with left joins to the parent's keys, and row rules as column expressions;
one aggregation then counts the violating rows per rule kind.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions.parsing import too_long


@dataclass(frozen=True)
class TableRules:
    primary_key: tuple[str, ...]
    not_null: tuple[str, ...]
    unique: tuple[str, ...] = ()
    foreign_keys: dict[str, tuple[str, str]] = field(default_factory=dict)
    checks: dict[str, str] = field(default_factory=dict)
    lengths: dict[str, int] = field(default_factory=dict)

    def kinds(self) -> list[str]:
        kinds = ["primary_key"]
        if self.unique:
            kinds.append("unique")
        if self.foreign_keys:
            kinds.append("foreign_key")
        kinds.append("not_null")
        if self.checks:
            kinds.append("check")
        if self.lengths:
            kinds.append("length")
        return kinds


# Declared rules of the seven star tables. Checks are SQL conditions a row must meet.
STAR_RULES: dict[str, TableRules] = {
    "dim_date": TableRules(
        primary_key=("DateKey",),
        not_null=("DateKey", "FullDate", "DateName", "DayOfWeek", "DayNameOfWeek", "DayOfYear", "WeekOfYear",
                  "MonthName", "MonthOfYear", "CalendarQuarter", "CalendarYear"),
        checks={
            "day_of_week": "DayOfWeek BETWEEN 1 AND 7",
            "month": "MonthOfYear BETWEEN 1 AND 12",
            "quarter": "CalendarQuarter BETWEEN 1 AND 4",
        },
        lengths={"DateName": 10, "DayNameOfWeek": 10, "MonthName": 10},
    ),
    "dim_supplier": TableRules(
        primary_key=("SupplierKey",),
        not_null=("SupplierKey", "SupplierName"),
        unique=("SupplierName",),
        lengths={"SupplierName": 100, "Description": 255, "Phone": 20, "Email": 100, "Fax": 20,
                 "Address": 255, "PostCode": 10, "City": 50, "Country": 50},
    ),
    "dim_location": TableRules(
        primary_key=("LocationKey",),
        not_null=("LocationKey", "LocationName", "LocationType"),
        unique=("LocationName",),
        lengths={"LocationName": 100, "LocationType": 50, "City": 50, "Country": 50},
    ),
    "dim_product": TableRules(
        primary_key=("ProductKey",),
        not_null=("ProductKey", "SupplierKey", "SKU", "ProductName", "Condition", "ProductType", "Brand",
                  "CostPrice", "RetailPrice", "MinStockLevel", "IsActive"),
        unique=("SKU",),
        foreign_keys={"SupplierKey": ("dim_supplier", "SupplierKey")},
        checks={
            "cost_price": "CostPrice >= 0",
            "retail_price": "RetailPrice >= 0",
            "min_stock": "MinStockLevel >= 0",
            "active_flag": "IsActive IN (0, 1)",
        },
        lengths={"SKU": 20, "ProductName": 255, "Description": 255, "Condition": 20, "ProductType": 50,
                 "Brand": 50, "Tags": 255},
    ),
    "fact_daily_stock": TableRules(
        primary_key=("StockFactKey",),
        not_null=("StockFactKey", "DateKey", "ProductKey", "SupplierKey", "LocationKey", "CurrentStockLevel",
                  "CostPrice", "RetailPrice"),
        unique=("DateKey", "ProductKey"),
        foreign_keys={
            "DateKey": ("dim_date", "DateKey"),
            "ProductKey": ("dim_product", "ProductKey"),
            "SupplierKey": ("dim_supplier", "SupplierKey"),
            "LocationKey": ("dim_location", "LocationKey"),
        },
        checks={
            "level": "CurrentStockLevel >= 0",
            "cost_price": "CostPrice >= 0",
            "retail_price": "RetailPrice >= 0",
        },
    ),
    "fact_sent_purchase_orders": TableRules(
        primary_key=("SentPOFactKey",),
        not_null=("SentPOFactKey", "SentDateKey", "ProductKey", "SupplierKey", "LocationKey", "PurchaseOrderCode",
                  "OrderedQty"),
        foreign_keys={
            "SentDateKey": ("dim_date", "DateKey"),
            "ProductKey": ("dim_product", "ProductKey"),
            "SupplierKey": ("dim_supplier", "SupplierKey"),
            "LocationKey": ("dim_location", "LocationKey"),
        },
        checks={"ordered": "OrderedQty > 0"},
        lengths={"PurchaseOrderCode": 100},
    ),
    "fact_received_purchase_orders": TableRules(
        primary_key=("ReceivedPOFactKey",),
        not_null=("ReceivedPOFactKey", "SentDateKey", "ReceivedDateKey", "ProductKey", "SupplierKey",
                  "LocationKey", "PurchaseOrderCode", "OrderedQty", "ReceivedQty", "LeadTimeDays"),
        foreign_keys={
            "SentDateKey": ("dim_date", "DateKey"),
            "ReceivedDateKey": ("dim_date", "DateKey"),
            "ProductKey": ("dim_product", "ProductKey"),
            "SupplierKey": ("dim_supplier", "SupplierKey"),
            "LocationKey": ("dim_location", "LocationKey"),
        },
        checks={
            "ordered": "OrderedQty >= 0",
            "received": "ReceivedQty >= 0",
            "lead_time": "LeadTimeDays >= 0",
        },
        lengths={"PurchaseOrderCode": 100},
    ),
}


def _any(conditions: list[Column]) -> Column:
    out = F.lit(False)
    for c in conditions:
        out = out | F.coalesce(c, F.lit(False))
    return out


def violation_flags(table: DataFrame, rules: TableRules, tables: dict[str, DataFrame]) -> DataFrame:
    """One boolean column per rule kind: does this row break a rule of that kind?"""
    pk = list(rules.primary_key)
    flags: dict[str, Column] = {
        "primary_key": _any([F.col(c).isNull() for c in pk] + [F.count(F.lit(1)).over(Window.partitionBy(*pk)) > 1])
    }
    if rules.unique:
        flags["unique"] = F.count(F.lit(1)).over(Window.partitionBy(*rules.unique)) > 1
    df = table
    missing = []
    for i, (child, (parent, parent_key)) in enumerate(rules.foreign_keys.items()):
        found = f"_found{i}"
        keys = tables[parent].select(F.col(parent_key).alias(f"_pk{i}")).distinct().withColumn(found, F.lit(True))
        df = df.join(keys, F.col(child) == F.col(f"_pk{i}"), "left")
        missing.append(F.col(child).isNotNull() & F.col(found).isNull())
    if missing:
        flags["foreign_key"] = _any(missing)
    flags["not_null"] = _any([F.col(c).isNull() for c in rules.not_null])
    if rules.checks:
        flags["check"] = _any([~F.expr(cond) for cond in rules.checks.values()])
    if rules.lengths:
        flags["length"] = _any([too_long(c, n) for c, n in rules.lengths.items()])
    return df.select(*[flag.alias(kind) for kind, flag in flags.items()])


def star_constraint_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Violating rows per (table, rule kind) for every rule kind each table declares."""
    results = []
    for name, rules in STAR_RULES.items():
        flags = violation_flags(tables[name], rules, tables)
        counts = flags.agg(*[F.count(F.when(F.col(k), 1)).alias(k) for k in rules.kinds()])
        stack = ", ".join(f"'{k}', `{k}`" for k in rules.kinds())
        results.append(
            counts.selectExpr(f"stack({len(rules.kinds())}, {stack}) AS (RuleKind, Violations)").select(
                F.lit(name).alias("TableName"), "RuleKind", F.col("Violations").cast("bigint")
            )
        )
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out
