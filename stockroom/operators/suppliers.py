"""Supplier master list: canonical spellings and the supplier dimension.

Feeds spell supplier names in other letter case and with padding. A raw
spelling maps to the master spelling that equals it once both are trimmed
and lower-cased; when no master name, or more than one, matches, it maps to
nothing. The master list is small (one row per supplier), so its lookup
table is broadcast; the planner can't tell its size beforehand and would
shuffle every feed line by supplier.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions.parsing import NULL_TEXT, null_text, rule_list, strip, too_long
from stockroom.operators.keys import assign_keys

SUPPLIER_HEADER = "SupplierName"

# Declared text lengths of the supplier dimension.
SUPPLIER_LENGTHS = {
    "SupplierName": 100,
    "Description": 255,
    "Phone": 20,
    "Email": 100,
    "Fax": 20,
    "Address": 255,
    "PostCode": 10,
    "City": 50,
    "Country": 50,
}

# Raw supplier feed column -> dimension column; the state column is dropped.
SUPPLIER_RENAMES = {
    "supplier_name": "SupplierName",
    "description": "Description",
    "phone": "Phone",
    "email": "Email",
    "fax": "Fax",
    "first_line_address": "Address",
    "post_code": "PostCode",
    "city": "City",
    "country_id": "Country",
}


def match_key(c: Column) -> Column:
    """The form in which supplier spellings are compared."""
    return F.lower(strip(c))


def master_names(supplier_rows: DataFrame) -> DataFrame:
    """``match_key, SupplierName``: the master spelling of each key, null when ambiguous."""
    name = strip("supplier_name")
    names = (
        supplier_rows.select(name.alias("name"))
        .filter(F.col("name").isNotNull() & (F.col("name") != NULL_TEXT) & (F.col("name") != ""))
        .distinct()
    )
    return names.groupBy(match_key(F.col("name")).alias("match_key")).agg(
        F.when(F.count(F.lit(1)) == 1, F.min("name")).alias("SupplierName")
    )


def conform(df: DataFrame, raw: str, masters: DataFrame, out: str = "SupplierName") -> DataFrame:
    """Add ``out``: the master spelling of the raw supplier column, null when none."""
    lookup = masters.select(F.col("match_key").alias("_sk"), F.col("SupplierName").alias(out))
    return df.join(F.broadcast(lookup), match_key(F.col(raw)) == F.col("_sk"), "left").drop("_sk")


def conform_supplier_names(raw_names: DataFrame, masters: DataFrame) -> DataFrame:
    """One row per exact raw spelling with its master spelling and how many feed rows carry it.

    ``raw_names`` has one column ``supplier_name`` with one row per feed row.
    """
    counted = (
        raw_names.filter(F.col("supplier_name").isNotNull() & (F.col("supplier_name") != SUPPLIER_HEADER))
        .groupBy(F.col("supplier_name").alias("RawName"))
        .agg(F.count(F.lit(1)).alias("Occurrences"))
    )
    return conform(counted, "RawName", masters).select("RawName", "SupplierName", "Occurrences")


@dataclass(frozen=True)
class SupplierBuild:
    dimension: DataFrame
    rejects: DataFrame


def build_dim_supplier(supplier_rows: DataFrame, with_keys: bool = True) -> SupplierBuild:
    """Clean the effective supplier delivery into the supplier dimension.

    Every value is trimmed and the text ``NULL`` becomes null; exact repeats
    count once. A row is rejected when its name is missing, a value is over
    its length, or another differing row has the same name.
    """
    cleaned = supplier_rows.select(
        "file_id",
        *[null_text(strip(raw)).alias(name) for raw, name in SUPPLIER_RENAMES.items()],
    ).dropDuplicates(list(SUPPLIER_RENAMES.values()))
    same_name = Window.partitionBy("SupplierName")
    rules = {
        "required": F.col("SupplierName").isNull() | (F.col("SupplierName") == ""),
        "length": F.lit(False),
        "conflict": F.count(F.lit(1)).over(same_name) > 1,
    }
    long_value = F.lit(False)
    for name, limit in SUPPLIER_LENGTHS.items():
        long_value = long_value | too_long(name, limit)
    rules["length"] = long_value
    checked = cleaned.withColumn("Rules", rule_list(rules))
    accepted = checked.filter(F.size("Rules") == 0).select(*SUPPLIER_RENAMES.values())
    rejects = checked.filter(F.size("Rules") > 0)
    dimension = assign_keys(accepted, "SupplierKey", ["SupplierName"]) if with_keys else accepted
    return SupplierBuild(dimension=dimension, rejects=rejects)
