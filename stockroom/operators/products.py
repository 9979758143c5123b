"""Daily product feed: typed, cleaned and validated snapshot lines, and the product dimension.

The product feed is the largest table: every daily file repeats the whole
active catalogue. All steps that need lines of one product together (exact
repeat removal, the one-line-per-date check, the latest snapshot per
product) are clustered on the SKU, so one shuffle of the typed lines serves all of
them: a hash partitioning on SKU satisfies every grouping that contains it.
One SKU has at most one accepted line per date, so no SKU can grow into a
hot partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.functions.parsing import (
    NO_DATE,
    apply_defaults,
    breaks_any,
    day_first_date,
    digits_int,
    is_blank,
    money,
    null_text,
    rule_list,
    too_long,
)
from stockroom.operators.suppliers import conform
from stockroom.session import stored
from stockroom.sources.landing import PRODUCT_COLUMNS

PRODUCT_HEADER_SKU = "SKU"
# Prefix of raw feed columns kept beside the cleaned ones.
RAW = "raw_"

# Declared text lengths of product lines and the product dimension.
PRODUCT_LENGTHS = {
    "SKU": 20,
    "ProductName": 255,
    "Description": 255,
    "Condition": 20,
    "ProductType": 50,
    "Brand": 50,
    "Tags": 255,
}

# No feed carries a minimum stock level; every product gets this one.
DEFAULT_MIN_STOCK_LEVEL = 2

# Raw product-feed columns a delivery may omit, and the text they then default to:
# prices and stock 0, active 1.
PRODUCT_FEED_DEFAULTS = {"cost_price": "0", "retail_price": "0", "current_stock_level": "0", "is_active": "1"}

SNAPSHOT_COLUMNS = (
    "SnapshotDate", "SKU", "ProductName", "Description", "Condition", "ProductType", "Brand",
    "SupplierName", "Tags", "CostPrice", "RetailPrice", "CurrentStockLevel", "DateCreatedAt",
    "DateDiscontinuedAt", "IsActive",
)

PRODUCT_ATTRIBUTES = (
    "ProductName", "Description", "Condition", "ProductType", "Brand", "SupplierName", "Tags",
    "CostPrice", "RetailPrice", "IsActive", "DateCreatedAt", "DateDiscontinuedAt",
)

DIM_PRODUCT_COLUMNS = (
    "ProductKey", "SupplierKey", "SKU", "ProductName", "Description", "Condition", "ProductType",
    "Brand", "Tags", "CostPrice", "RetailPrice", "MinStockLevel", "IsActive", "DateCreatedAt",
    "DateDiscontinuedAt",
)


@dataclass(frozen=True)
class SnapshotClean:
    """Accepted lines, all checked lines, and the (SKU, date) pairs that have several distinct lines.

    ``judged`` has a row for every (SKU, date), with whether it is accepted or contradicted.
    """

    accepted: DataFrame
    lines: DataFrame
    contradicted: DataFrame
    judged: DataFrame

    def kept(self, *columns: str) -> SnapshotClean:
        """The same with its accepted lines, of which ``columns`` are read, and contradicted pairs stored.

        For a job that needs both: one pass over the lines and one shuffle make them.
        """
        key = [RAW + "sku", "SnapshotDate"]
        flags = ["_accepted", "_contradicted"]
        wanted = [c for c in columns if c not in ("SKU", "SnapshotDate")]
        rows = stored(self.judged.filter("_accepted OR _contradicted").select(*key, *wanted, *flags), "snapshots")
        return replace(
            self,
            accepted=rows.filter("_accepted").withColumnRenamed(RAW + "sku", "SKU").select("SKU", "SnapshotDate", *wanted),
            contradicted=rows.filter("_contradicted").select(*key, "_contradicted"),
        )

    @cached_property
    def rejects(self) -> DataFrame:
        """Rejected lines with the rules they break and their raw values, once for each file that holds them.

        The contradicted pairs are stored first: the planner then knows their size, and as long as they are few, the
        wide raw lines are read where they lie and only rejected ones are shuffled. The rules are named for those alone.
        """
        key = [RAW + "sku", "SnapshotDate"]
        pairs = stored(self.contradicted, "contradicted-products")
        # Lines without a SKU are rejected anyway; a join by SKU would bring them all to one task.
        named = self.lines.filter(F.col(RAW + "sku") != PRODUCT_HEADER_SKU).join(pairs, key, "left")
        nameless = self.lines.filter(F.col(RAW + "sku").isNull()).withColumn("_contradicted", F.lit(None).cast("boolean"))
        broken = named.unionByName(nameless).filter("_broken OR _contradicted")
        own = F.when(F.col("_contradicted"), F.array(F.lit("duplicate_key"))).otherwise(F.array().cast("array<string>"))
        return broken.select(
            F.col("file_id").alias("FileId"),
            "SnapshotDate",
            F.col(RAW + "sku").alias("SKU"),
            F.array_sort(F.concat(rule_list(line_rules()), own)).alias("Rules"),
            *[RAW + c for c in PRODUCT_COLUMNS],
        ).distinct()


def _optional_date(raw: str):
    text = null_text(raw)
    usable = text.isNotNull() & (text != NO_DATE)
    parsed = F.when(usable, day_first_date(text))
    invalid = usable & parsed.isNull()
    return parsed, invalid


def content_hash(columns: Sequence[str]) -> Column:
    """A hash of the texts in ``columns``; a null counts as other than an empty text, wherever it stands."""
    return F.xxhash64(*columns, *[F.isnull(c) for c in columns])


def clean_product_snapshots(product_rows: DataFrame, masters: DataFrame) -> SnapshotClean:
    """Type, clean, date and validate product lines.

    ``product_rows`` are feed rows of effective product deliveries carrying
    ``business_date``; ``masters`` is the supplier master lookup. A line is
    accepted only when it breaks no rule; all lines of a (date, SKU) that has
    several distinct lines are rejected. Rejects are listed for each file that
    holds them.

    Lines are typed and checked where they are read. What meets by SKU is one hash of the delivered text, which tells
    exact repeats from contradictions, and only those typed columns that the caller reads.
    """
    lines = _checked(apply_defaults(product_rows, PRODUCT_FEED_DEFAULTS), masters)
    # An accepted SKU is the raw text itself (the text NULL is rejected), so the
    # raw column is kept under the cleaned name: the planner then knows the
    # lines are already partitioned by SKU and later groupings and joins on SKU
    # need no further shuffle.
    key = [RAW + "sku", "SnapshotDate"]
    named = lines.filter(F.col(RAW + "sku") != PRODUCT_HEADER_SKU).repartition(RAW + "sku")
    single = F.min("_content") == F.max("_content")
    values = [c for c in SNAPSHOT_COLUMNS if c not in ("SKU", "SnapshotDate")]
    judged = named.groupBy(*key).agg(
        *[F.first(c).alias(c) for c in values],
        F.min("file_id").alias("file_id"),
        F.min("delivered_at").alias("delivered_at"),
        (single & ~F.bool_or("_broken")).alias("_accepted"),
        (~single).alias("_contradicted"),
    )
    accepted = judged.filter("_accepted").select(
        *[F.col(RAW + "sku").alias("SKU") if c == "SKU" else F.col(c) for c in SNAPSHOT_COLUMNS], "file_id", "delivered_at"
    )
    contradicted = named.groupBy(*key).agg((~single).alias("_contradicted")).filter("_contradicted")
    return SnapshotClean(accepted=accepted, lines=lines, contradicted=contradicted, judged=judged)


def _checked(lines: DataFrame, masters: DataFrame) -> DataFrame:
    """Typed lines with their raw values and whether they break a rule by themselves."""
    # The hash stands last: the optimizer lists it anew for every column that is renamed after it.
    lines = lines.select(
        "file_id", "delivered_at", "business_date", *[F.col(c).alias(RAW + c) for c in PRODUCT_COLUMNS],
        content_hash(PRODUCT_COLUMNS).alias("_content"),
    )
    lines = conform(lines, RAW + "supplier_name", masters)
    created, created_bad = _optional_date(RAW + "date_created_at")
    discontinued, discontinued_bad = _optional_date(RAW + "date_discontinued_at")
    typed = lines.select(
        "file_id",
        "delivered_at",
        "_content",
        *[RAW + c for c in PRODUCT_COLUMNS],
        F.col("business_date").alias("SnapshotDate"),
        null_text(RAW + "sku").alias("SKU"),
        F.rtrim(null_text(RAW + "product_name")).alias("ProductName"),
        null_text(RAW + "description").alias("Description"),
        null_text(RAW + "condition").alias("Condition"),
        null_text(RAW + "product_type").alias("ProductType"),
        null_text(RAW + "brand").alias("Brand"),
        "SupplierName",
        null_text(RAW + "tags").alias("Tags"),
        money(RAW + "cost_price").alias("CostPrice"),
        money(RAW + "retail_price").alias("RetailPrice"),
        digits_int(RAW + "current_stock_level").alias("CurrentStockLevel"),
        created.alias("DateCreatedAt"),
        discontinued.alias("DateDiscontinuedAt"),
        digits_int(RAW + "is_active").alias("IsActive"),
        (created_bad | discontinued_bad).alias("_bad_date"),
    )
    return typed.withColumn("_broken", breaks_any(line_rules()))


def line_rules() -> dict[str, Column]:
    """The rules that a typed line can break by itself."""

    def missing_number(raw: str):
        return is_blank(null_text(F.trim(F.col(raw))))

    numbers = (RAW + "cost_price", RAW + "retail_price", RAW + "current_stock_level")
    parsed = {RAW + "cost_price": "CostPrice", RAW + "retail_price": "RetailPrice", RAW + "current_stock_level": "CurrentStockLevel"}
    required = F.lit(False)
    for name in ("SKU", "ProductName", "Condition", "ProductType", "Brand"):
        required = required | is_blank(name)
    for raw in numbers:
        required = required | missing_number(raw)
    number = F.col("IsActive").isNull()
    for raw in numbers:
        number = number | (~missing_number(raw) & F.col(parsed[raw]).isNull())
    length = F.lit(False)
    for name, limit in PRODUCT_LENGTHS.items():
        length = length | too_long(name, limit)
    return {
        "required": required,
        "number": number,
        "flag": F.col("IsActive").isNotNull() & ~F.col("IsActive").isin(0, 1),
        "date": F.col("_bad_date"),
        "supplier": F.col("SupplierName").isNull(),
        "length": length,
    }


def latest_product_attributes(accepted: DataFrame, attributes: Sequence[str] = PRODUCT_ATTRIBUTES) -> DataFrame:
    """One row per SKU with the attributes of its latest snapshot line; only ``attributes`` of the lines are moved."""
    latest = F.max_by(F.struct(*attributes), F.col("SnapshotDate"))
    return accepted.groupBy("SKU").agg(latest.alias("p"), F.max("SnapshotDate").alias("LastSnapshotDate")).select(
        "SKU",
        *[F.col(f"p.{c}").alias(c) for c in attributes],
        F.lit(DEFAULT_MIN_STOCK_LEVEL).alias("MinStockLevel"),
        "LastSnapshotDate",
    )
