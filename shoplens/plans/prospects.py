"""What each buyer will bring in the coming months."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.labels import date_lit
from shoplens.plans.facts import order_revenue
from shoplens.sources.storage import reliable_checkpoint
from shoplens.tables import Tables

HABITS = ["recent", "earlier", "idle", "pace"]


def _habits(day: Column, months: int) -> Column:
    """How a buyer ordered before ``day``: orders of the last ``months`` months and earlier ones, days since the last, and pace.

    Pace is orders per day since the first one, with an order and half a year added, so that a buyer's first week says little.
    """
    date, near = F.col("order_date"), F.add_months(day, -months)
    known = F.when(date < day, date)
    return F.struct(
        F.log1p(F.count_if((date < day) & (date >= near))).alias("recent"),
        F.log1p(F.count_if(date < near)).alias("earlier"),
        F.log1p(F.datediff(day, F.max(known))).alias("idle"),
        F.log((F.count(known) + 1) / (F.datediff(day, F.min(known)) + 180)).alias("pace"),
    )


def _value_per_order(buyers: DataFrame) -> Column:
    """A buyer's mean order value, drawn towards that of all buyers the fewer orders it rests on.

    The pull weighs as many orders as the spread of values within buyers outweighs the spread between them.
    """
    mean, n = F.col("revenue") / F.col("orders"), F.col("orders")
    s = buyers.agg(
        (F.sum("revenue") / F.sum(n)).alias("mean"),
        (F.sum(F.col("squares") - mean * F.col("revenue")) / F.sum(n - 1)).alias("within"),
        F.var_pop(mean).alias("means"),
        F.avg(1 / n).alias("per_order"),
    ).first()
    if not s.within or s.within <= 0:
        return mean
    between = max(s.means - s.within * s.per_order, 0.01 * s.within)
    pull = s.within / between
    return (F.col("revenue") + F.lit(pull * s.mean)) / (n + F.lit(pull))


def customer_value_forecast(t: Tables, cutoff: str | dt.date = "2023-07-01", months: int = 6) -> DataFrame:
    """Orders and revenue expected of every buyer in the ``months`` months from ``cutoff`` on.

    A Poisson regression, fitted by maximum likelihood, learns how orders follow from a buyer's earlier habits: over the same
    months of the year before, so that season and growth are in it. Buyers weigh less the more they order, or one guest
    account would decide the fit. Where nobody bought that long ago, each buyer repeats its last ``months`` months. No
    order from ``cutoff`` on is read. Revenue is expected orders times value per order.
    """
    now = date_lit(cutoff)
    then = F.add_months(now, -12)
    date, value = F.col("order_date"), F.coalesce(F.col("order_value"), F.lit(0)).cast("double")
    orders = order_revenue(t, "customer_id", "order_date", orders_where=date < now)
    buyers = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(value).alias("revenue"),
        F.sum(value * value).alias("squares"),
        F.count_if(date < then).alias("known"),
        F.count_if((date >= then) & (date < F.add_months(then, months))).cast("double").alias("came"),
        _habits(then, months).alias("then"),
        _habits(now, months).alias("now"),
    )
    buyers = reliable_checkpoint(buyers.join(t.customers.select("customer_id"), "customer_id"))

    vector = VectorAssembler(inputCols=HABITS, outputCol="habits")
    past = vector.transform(buyers.filter("known > 0").select("then.*", "came", (1 / (1 + F.col("known"))).alias("weight")))
    present = buyers.select("customer_id", "now.*", _value_per_order(buyers).alias("value"))
    if past.filter("came > 0").isEmpty():
        expected = present.withColumn("expected_orders", F.expm1("recent"))
    else:
        rates = GeneralizedLinearRegression(
            family="poisson", link="log", featuresCol="habits", labelCol="came", weightCol="weight", regParam=1e-3, predictionCol="expected_orders"
        )
        expected = rates.fit(past).transform(vector.transform(present))
    return expected.select(
        "customer_id", "expected_orders", F.greatest(F.col("expected_orders") * F.col("value"), F.lit(0.0)).alias("expected_revenue")
    )
