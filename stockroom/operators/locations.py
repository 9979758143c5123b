"""Location dimension from the business-supplied outlet list."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.functions.parsing import rule_list, too_long
from stockroom.operators.keys import assign_keys

# Stock sits at the one outlet whose name ends with this, unless the caller names another.
CENTRAL_WAREHOUSE_SUFFIX = "Central Warehouse"


@dataclass(frozen=True)
class LocationBuild:
    dimension: DataFrame
    rejects: DataFrame


def build_dim_location(outlets: DataFrame, with_keys: bool = True) -> LocationBuild:
    """One row per outlet; keys in ascending binary order of the trimmed name."""
    cleaned = outlets.select(
        F.rtrim("outlet_name").alias("LocationName"),
        F.col("outlet_type").alias("LocationType"),
        F.col("city").alias("City"),
        F.col("country").alias("Country"),
    )
    rules = {
        "required": F.col("LocationName").isNull() | (F.col("LocationName") == ""),
        "length": too_long("LocationName", 100) | too_long("LocationType", 50),
    }
    checked = cleaned.withColumn("Rules", rule_list(rules))
    accepted = checked.filter(F.size("Rules") == 0).drop("Rules")
    dimension = assign_keys(accepted, "LocationKey", ["LocationName"]) if with_keys else accepted
    return LocationBuild(dimension=dimension, rejects=checked.filter(F.size("Rules") > 0))


def default_stock_location(locations: DataFrame) -> DataFrame:
    """The outlet(s) whose name ends with the central-warehouse suffix."""
    return locations.filter(F.col("LocationName").endswith(CENTRAL_WAREHOUSE_SUFFIX))
