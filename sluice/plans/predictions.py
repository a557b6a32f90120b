"""Look ahead: customers who will order again, and units that will be sold.

Both learn from the sales before a date alone, so that a forecast for a past
date can be held against what then happened.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.joins import shuffle_tasks
from sluice.plans import silver as S

#: Months within which a customer returns or not.
RETURN_MONTHS = 3
#: Earlier dates, each ``RETURN_MONTHS`` before the next, whose customers a model learns from.
LEARNED_DATES = 4
#: Years of past sales that a forecast may average; the best one is found on the last year known.
FORECAST_YEARS = (1, 2, 3, 5)

HABITS = ("orders", "recent_orders", "days_away", "days_known")

#: Sales lines for each task that finds the days on which customers bought.
LINES_PER_TASK = 500_000


def months_before(day: dt.date, months: int) -> dt.date:
    """The first of the month, ``months`` before that of ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 - months, 12)
    return dt.date(year, month + 1, 1)


def buying_days(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """``customer_id, day``: the different days with sales lines (same columns) of each of the ``customers``.

    More lines are dealt over more tasks, so that the memory of one doesn't
    grow with them.  A customer's lines are first spread by day; what is left
    of them then lies together, which the steps after this one make use of.
    """
    tasks = max(shuffle_tasks(sales), math.ceil(sales.count() / LINES_PER_TASK))
    known = sales.where("customer_id IS NOT NULL AND day IS NOT NULL")
    days = known.repartition(tasks, "customer_id", "day").distinct().repartition(tasks, "customer_id")
    return days.join(customers.distinct().hint("shuffle_hash"), "customer_id", "left_semi")


def buying_habits(days: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """Each customer's habits as of each date, from the days (``customer_id, day``) before it, and whether they returned.

    Counts and days are given as logarithms.  One pass serves all dates, and a
    customer's habits as of all of them are gathered in one row.
    """
    day = F.col("day")
    count = lambda condition: F.count(F.when(condition, 1))

    def habits(date: dt.date) -> Column:
        as_of = F.lit(date)
        before = day < as_of
        return F.struct(
            as_of.alias("as_of"),
            F.log1p(count(before)).alias("orders"),
            F.log1p(count(before & (day >= F.add_months(as_of, -12)))).alias("recent_orders"),
            F.log1p(F.date_diff(as_of, F.max(F.when(before, day)))).alias("days_away"),
            F.log1p(F.date_diff(as_of, F.min(F.when(before, day)))).alias("days_known"),
            (count(~before & (day < F.add_months(as_of, RETURN_MONTHS))) > 0).alias("returned"),
        )

    customers = days.groupBy("customer_id").agg(F.array(*[habits(date) for date in dates]).alias("habits"))
    return customers.select("customer_id", F.inline("habits")).where("days_away IS NOT NULL")  # others had not ordered yet


def returning_customers(days: DataFrame, as_of: dt.date, known: bool = True) -> DataFrame:
    """``as_of, customer_id, returned, probability`` of every customer with an order before ``as_of``.

    ``as_of`` is the first of a month.  A logistic regression learns from the
    same customers at earlier dates, whose three months had passed by then.
    Where nobody had ordered yet at those dates, the chance is given as one
    half.  ``returned`` is NULL unless the outcome is ``known``.

    The chances are computed from the model's coefficients by plain column
    expressions: the result holds neither the model nor its training data.
    """
    days = days.select("customer_id", "day").distinct()
    vector = VectorAssembler(inputCols=list(HABITS), outputCol="features")
    earlier = [months_before(as_of, RETURN_MONTHS * k) for k in range(1, LEARNED_DATES + 1)]
    past = buying_habits(days.where(F.col("day") < F.lit(as_of)), earlier).checkpoint()
    now = buying_habits(days, [as_of])
    if past.isEmpty():
        probability: Column = F.lit(0.5)
    else:
        learner = LogisticRegression(labelCol="label", regParam=1e-4)
        model = learner.fit(vector.transform(past.withColumn("label", F.col("returned").cast("double"))))
        weighed = [F.lit(float(w)) * F.col(habit) for w, habit in zip(model.coefficients, HABITS)]
        probability = 1 - 1 / (1 + F.exp(sum(weighed[1:], weighed[0]) + F.lit(float(model.intercept))))
    returned = F.col("returned") if known else F.lit(None).cast("boolean")
    return now.select("as_of", "customer_id", returned.alias("returned"), probability.alias("probability"))


def monthly_units(sales: DataFrame) -> DataFrame:
    """``product_number, order_month, units`` of cleansed sales lines with a product, date and quantity."""
    known = sales.where("sls_prd_key IS NOT NULL AND sls_order_dt IS NOT NULL AND sls_quantity IS NOT NULL")
    month = F.trunc("sls_order_dt", "month")
    return known.groupBy(F.col("sls_prd_key").alias("product_number"), month.alias("order_month")).agg(
        F.sum(F.col("sls_quantity").cast("long")).alias("units")
    )


def expected_units(monthly: DataFrame, year: int) -> DataFrame:
    """Units a month that each product sold before ``year`` may be expected to sell, one column for each averaging period.

    A product that is newer than the period is averaged over the months since its first sale.
    """
    start = dt.date(year, 1, 1)
    past = monthly.where(F.col("order_month") < F.lit(start))
    age = F.months_between(F.lit(start), F.min("order_month"))
    means = []
    for years in FORECAST_YEARS:
        within = F.col("order_month") >= F.lit(dt.date(year - years, 1, 1))
        total = F.coalesce(F.sum(F.when(within, F.col("units"))), F.lit(0))
        means.append(F.greatest(total / F.least(age, F.lit(12.0 * years)), F.lit(0.0)).alias(f"mean_{years}"))
    return past.groupBy("product_number").agg(*means)


def by_month(products: DataFrame, monthly: DataFrame, year: int) -> DataFrame:
    """A row for each product and month of ``year``, with the units sold then."""
    months = F.explode(F.array(*[F.lit(dt.date(year, m, 1)) for m in range(1, 13)])).alias("order_month")
    sold = monthly.where(F.year("order_month") == year)
    return products.select("*", months).join(sold, ["product_number", "order_month"], "left").fillna(0, ["units"])


def forecast_units(monthly: DataFrame, year: int, known: bool = True) -> DataFrame:
    """``product_number, order_month, units, forecast`` for each month of ``year`` and product sold before it.

    The averaging period is the one that would have served best in the year
    before, by squared error.  ``units`` is NULL unless the year is ``known``.
    """
    trial = by_month(expected_units(monthly, year - 1), monthly, year - 1)
    errors = trial.agg(*[F.sum((F.col(f"mean_{y}") - F.col("units")) ** 2).alias(str(y)) for y in FORECAST_YEARS]).first()
    best = min(FORECAST_YEARS, key=lambda y: errors[str(y)] or 0.0)
    units = F.col("units") if known else F.lit(None).cast("long")
    rows = by_month(expected_units(monthly, year), monthly, year)
    return rows.select("product_number", "order_month", units.alias("units"), F.col(f"mean_{best}").alias("forecast"))


def predict_returning_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Chances that customers order again in the coming three months, and the same for the three months before."""
    sales = S.silver_sales(spark, folder).select(F.col("sls_cust_id").alias("customer_id"), F.col("sls_order_dt").alias("day"))
    customers = S.silver_customers(spark, folder).select(F.col("cst_id").alias("customer_id"))
    days = buying_days(sales, customers).checkpoint()
    coming = months_before(S.AS_OF, 0)
    return returning_customers(days, months_before(coming, RETURN_MONTHS)).unionByName(returning_customers(days, coming, known=False))


def forecast_product_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Units expected for each product and month of the coming year, and of the past year for proof."""
    monthly = monthly_units(S.silver_sales(spark, folder)).checkpoint()
    coming = months_before(S.AS_OF, 0).year
    return forecast_units(monthly, coming - 1).unionByName(forecast_units(monthly, coming, known=False))
