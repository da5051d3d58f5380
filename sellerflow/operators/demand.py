"""Forecasts of daily unit sales per ASIN.

An ASIN's level is the mean of its daily units, in which a day counts half as much as
one ``half_life`` days later.  Weekdays sell differently, but one ASIN sells too little
to show how, so the share of a weekday is taken from all sales of the scope.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerflow.operators.sales import DailySales
from sellerflow.operators.stock_cover import known_days, units_per_day
from sellerflow.session import stage_table

WEEK = 7


def _weight(age: Column, half_life: float) -> Column:
    """What a day ``age`` days before the last usable one counts; later days count nothing."""
    return F.when(age >= 0, F.pow(F.lit(0.5), age / half_life)).otherwise(0.0)


def forecast_demand(sales: DailySales, half_life: float = 14.0, weekday_prior: float = 1.0) -> DataFrame:
    """Units sold and forecast per scope, ASIN and date: the last week with known sales and the week after it.

    Forecasts for the last known week use only sales before it, those for the coming
    week all sales, so the first tell how good the second are.  ``units_sold`` is NULL
    where a day's sales are not known; such days count nothing in a forecast.
    ``weekday_prior`` is the weight, in days, of the assumption that all weekdays sell alike."""
    per_asin = stage_table(units_per_day(sales), "units-per-day")
    known = stage_table(known_days(sales), "known-days")  # a row per scope and day
    last = known.groupBy("scope").agg(F.max("sold_on").alias("last"))

    # Per scope and forecast date: what a weighted sum of an ASIN's units is multiplied by.
    totals = per_asin.groupBy("scope", "sold_on").agg(F.sum("units").alias("units"))
    history = known.join(totals, ["scope", "sold_on"], "left").fillna(0, ["units"])
    week = F.sequence(F.date_sub("last", WEEK - 1), F.date_add("last", WEEK))
    dates = last.select("scope", "last", F.explode(week).alias("snapshot_date"))
    is_past = F.col("snapshot_date") <= F.col("last")
    until = F.when(is_past, F.date_sub("last", WEEK)).otherwise(F.col("last"))
    weight = _weight(F.date_diff(until, "sold_on"), half_life)
    same = F.date_diff("snapshot_date", "sold_on") % WEEK == 0
    factors = dates.join(history, "scope").groupBy("scope", "last", "snapshot_date").agg(
        F.sum(weight).alias("days"), F.sum(weight * F.col("units")).alias("units"),
        F.sum(F.when(same, weight).otherwise(0.0)).alias("same_days"),
        F.sum(F.when(same, weight * F.col("units")).otherwise(0.0)).alias("same_units"),
        F.max(F.col("sold_on") == F.col("snapshot_date")).alias("is_known"))
    rate = F.try_divide("units", "days")
    weekday = F.try_divide(F.col("same_units") + weekday_prior * rate, (F.col("same_days") + weekday_prior) * rate)
    factors = factors.select(
        "scope", "snapshot_date", "is_known", is_past.alias("is_past"), F.date_diff("last", "snapshot_date").alias("age"),
        F.coalesce(F.try_divide(weekday, F.col("days")), F.lit(0.0)).alias("factor"))

    # One row per ASIN: the weighted sums that forecasts start from, and the last week's units.
    age = F.date_diff("last", "sold_on")
    weighted = lambda start: F.sum(_weight(age - start, half_life) * F.col("units"))
    recent = [F.sum(F.when(age == days, F.col("units")).otherwise(0)) for days in range(WEEK)]
    levels = per_asin.join(last, "scope").groupBy("scope", "asin").agg(
        weighted(WEEK).alias("before"), weighted(0).alias("now"), F.array(*recent).alias("recent"))
    return levels.join(factors, "scope").select(
        "scope", "asin", "snapshot_date",
        F.when(F.col("is_known"), F.get("recent", F.col("age"))).cast("bigint").alias("units_sold"),
        (F.when(F.col("is_past"), F.col("before")).otherwise(F.col("now")) * F.col("factor")).alias("units_forecast"))
