"""Learned estimates for purchasing: lead times, short deliveries, demand and stock behaviour.

Every model here is fitted by grouped aggregation (or MLlib's distributed
k-means), so training scales with the cluster like any other report:
nothing is collected to the driver but the k-means centres.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.operators import reports
from stockroom.operators.stock_analysis import stock_daily_movement
from stockroom.session import checkpoint_dir

# Receipts sent before this date train the lead-time model; the rest are scored.
LEAD_TIME_CUTOFF = dt.date(2024, 1, 1)
# How many lines of its own a supplier and outlet need to weigh as much as the supplier as a whole.
PRIOR_LINES = 20
MEDIAN_ACCURACY = 10_000


def _median(c: str):
    return F.percentile_approx(c, 0.5, MEDIAN_ACCURACY).cast("double")


def lead_time_prediction(received: DataFrame, cutoff=LEAD_TIME_CUTOFF) -> DataFrame:
    """Predict each later receipt's lead time from what was known when it was sent.

    The absolute error of a constant is smallest at the median, so the model
    predicts a mean of two medians: that of the supplier's lines to the same
    outlet, which weighs more the more lines it has, and that of all the
    supplier's lines. Suppliers without earlier lines get the overall median.
    """
    sent_before = F.col("SentDate") < F.lit(cutoff).cast("date")
    train = received.filter(sent_before)
    test = received.filter(~sent_before)
    by_pair = train.groupBy("SupplierName", "LocationName").agg(
        _median("LeadTimeDays").alias("_pair"), F.count(F.lit(1)).alias("_pair_n")
    )
    by_supplier = train.groupBy("SupplierName").agg(
        _median("LeadTimeDays").alias("_supplier"), F.count(F.lit(1)).alias("_supplier_n")
    )
    overall = train.agg(_median("LeadTimeDays").alias("_all")).first()["_all"]
    scored = test.join(by_pair, ["SupplierName", "LocationName"], "left").join(by_supplier, "SupplierName", "left")
    general = F.coalesce("_supplier", F.lit(overall).cast("double"))
    lines = F.coalesce("_pair_n", F.lit(0))
    prediction = (lines * F.coalesce("_pair", general) + PRIOR_LINES * general) / (lines + PRIOR_LINES)
    return scored.select(
        "PurchaseOrderCode", "SKU", "SentDate", "LeadTimeDays", prediction.alias("PredictedLeadDays")
    )


def short_delivery_risk(open_items: DataFrame, received: DataFrame, prior_weight: float = 10.0) -> DataFrame:
    """Probability that an open item's supplier delivers less than ordered.

    Each supplier's share of short receipts is shrunk towards the overall
    share with ``prior_weight`` pseudo-lines, so a supplier with few receipts
    is scored close to the average.
    """
    short = (F.col("ReceivedQty") < F.col("OrderedQty")).cast("double")
    overall = received.agg(F.avg(short).alias("p")).first()["p"] or 0.0
    per_supplier = received.groupBy("SupplierName").agg(
        F.sum(short).alias("_short"), F.count(F.lit(1)).alias("_lines")
    )
    probability = (F.coalesce("_short", F.lit(0.0)) + F.lit(prior_weight * overall)) / (
        F.coalesce("_lines", F.lit(0)) + F.lit(prior_weight)
    )
    return open_items.join(per_supplier, "SupplierName", "left").select(
        "PurchaseOrderCode", "SKU", "SupplierName", "SentDate", "OutstandingQty",
        F.coalesce("_lines", F.lit(0)).cast("bigint").alias("SupplierReceipts"),
        probability.cast("double").alias("ShortDeliveryProbability"),
    )


def demand_forecast(stock: DataFrame, as_of=None, history_days: int = 28, horizon_days: int = 14) -> DataFrame:
    """Units each product is expected to consume over the next ``horizon_days``.

    Consumption is read from falls in the stock level (rises are deliveries);
    the daily rate over the trailing history, projected over the horizon.
    Products missing from the last file keep their last known level.
    """
    end = reports.as_of_date(stock, "FullDate", as_of)
    moves = stock_daily_movement(stock).filter(
        (F.col("FullDate") > F.date_sub(end, history_days)) & (F.col("FullDate") <= end)
    )
    usage = moves.groupBy("SKU").agg(
        F.sum(F.when(F.col("Change") < 0, -F.col("Change")).otherwise(0)).cast("bigint").alias("UnitsConsumed"),
        F.sum("GapDays").cast("int").alias("DaysObserved"),
    )
    today = stock.filter(F.col("FullDate") <= end).groupBy("SKU").agg(
        F.max_by("CurrentStockLevel", "FullDate").alias("CurrentStockLevel"), F.first(end).alias("AsOf")
    )
    rate = F.when(F.col("DaysObserved") > 0, F.col("UnitsConsumed") / F.col("DaysObserved")).otherwise(F.lit(0.0))
    return today.join(usage, "SKU", "left").select(
        "SKU", "AsOf", "CurrentStockLevel",
        F.coalesce("UnitsConsumed", F.lit(0)).cast("bigint").alias("UnitsConsumed"),
        rate.cast("double").alias("DailyRate"),
        (rate * horizon_days).cast("double").alias("ForecastUnits"),
        F.lit(horizon_days).alias("HorizonDays"),
    )


def product_velocity_segments(stock: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster products by decline rate, volatility and stock-out share with distributed k-means.

    A product with a single snapshot has shown no movement and counts as still.
    """
    moves = stock_daily_movement(stock)
    behaviour = moves.groupBy("SKU").agg(
        (F.sum(F.when(F.col("Change") < 0, -F.col("Change")).otherwise(0)) / F.sum("GapDays")).alias("DeclineRate"),
        F.coalesce(F.stddev_samp("Change"), F.lit(0.0)).alias("Volatility"),
    )
    zeros = stock.groupBy("SKU").agg(F.avg((F.col("CurrentStockLevel") == 0).cast("double")).alias("StockoutShare"))
    # One row per product: fixed once with a reliable checkpoint, so the
    # scaler and every k-means pass read it instead of recomputing the feed.
    checkpoint_dir(stock.sparkSession)
    features = zeros.join(behaviour, "SKU", "left").na.fill(0.0).checkpoint(eager=True)
    assembled = VectorAssembler(
        inputCols=["DeclineRate", "Volatility", "StockoutShare"], outputCol="_raw"
    ).transform(features)
    scaled = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True).fit(assembled).transform(assembled)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="Segment").fit(scaled)
    return model.transform(scaled).select(
        "SKU", "DeclineRate", "Volatility", "StockoutShare", F.col("Segment").cast("int").alias("Segment")
    )
