"""Learned estimates: every product has one row, and predictions beat the plain ones."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from stockroom import jobs
from stockroom.functions.parsing import digits_int, strip


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_lead_time_prediction_beats_the_supplier_mean(spark, root):
    received = jobs.star(spark, root).received_po
    mean = received.filter("SentDate < '2024-01-01'").groupBy("SupplierName").agg(F.avg("LeadTimeDays").alias("mean"))
    plain = received.filter("SentDate >= '2024-01-01'").join(mean, "SupplierName", "left")
    error = plain.agg(F.avg(F.abs(F.col("LeadTimeDays") - F.coalesce("mean", F.lit(0))))).first()[0]
    predicted = jobs.lead_time_prediction(spark, root)
    assert predicted.agg(F.avg(F.abs(F.col("LeadTimeDays") - F.col("PredictedLeadDays")))).first()[0] < error


def test_every_product_has_one_forecast_and_one_segment(spark, root):
    products = sorted(r[0] for r in jobs.star(spark, root).products.select("SKU").collect())
    for job in (jobs.demand_forecast, jobs.product_velocity_segments):
        assert sorted(r["SKU"] for r in job(spark, root).select("SKU").collect()) == products


def test_short_delivery_risk_is_a_probability_for_every_open_item(spark, root):
    scored = jobs.short_delivery_risk(spark, root)
    assert scored.filter("ShortDeliveryProbability BETWEEN 0 AND 1").count() == scored.count() > 0


def test_text_is_read_strictly(spark):
    raw = spark.createDataFrame([("12\n",), (" 12",), ("\tNord ",)], "raw string")
    assert [r[0] for r in raw.select(digits_int("raw")).collect()] == [None, 12, None]
    assert raw.select(strip("raw")).collect()[2][0] == "Nord"
