"""Learned and forecast views over the staging tables.

* ``product_category_prediction`` learns product categories from staged
  product names (MLlib: tokenizer, hashed term frequencies, IDF and naive
  Bayes, all trained with distributed aggregations) and predicts the
  category of sold lines whose product code matches no staged product, from
  the line's description.
* ``daily_sales_forecast`` forecasts daily revenue for the 28 days after the
  last sales day from the weekday profile of the history, recent days first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docstage.plans.sales import sales_frame
from docstage.sources.tables import read_staging

TOKEN_PATTERN = r"[^\p{L}\p{N}]+"


def category_model(products: DataFrame, features: int = 1 << 18, smoothing: float = 1.0):
    """Fit a name -> category classifier on staged products (distinct
    non-null names and categories)."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import IDF, HashingTF, IndexToString, RegexTokenizer, StringIndexer

    train = products.select(F.col("product_name").alias("text"), "category_name") \
        .filter(F.col("text").isNotNull() & (F.trim("text") != "") & F.col("category_name").isNotNull()).distinct()
    label = StringIndexer(inputCol="category_name", outputCol="label").fit(train)
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=TOKEN_PATTERN, toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=features),
        IDF(inputCol="tf", outputCol="features"),
        label,
        NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial"),
        IndexToString(inputCol="prediction", outputCol="predicted_category", labels=label.labels),
    ])
    return pipeline.fit(train)


def predict_categories(model, rows: DataFrame, text_col: str) -> DataFrame:
    """Add predicted_category and confidence (the class probability)."""
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(rows.withColumn("text", F.coalesce(F.col(text_col), F.lit(""))))
    return scored.withColumn("confidence", F.array_max(vector_to_array("probability"))) \
        .drop("text", "tokens", "tf", "features", "rawPrediction", "probability", "prediction")


def product_category_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted category of each sold line whose product code matches no
    staged product, learned from staged product names and categories."""
    products = read_staging(spark, folder, "stg_products")
    model = category_model(products)
    s = sales_frame(spark, folder).filter(F.col("is_item") & F.col("product_id").isNotNull())
    codes = products.select(F.col("product_code").alias("product_id")).filter(F.col("product_id").isNotNull()) \
        .distinct()
    orphans = s.join(codes, "product_id", "left_anti").select(
        "invoice_id", "item_id", "product_id", "item_description")
    return predict_categories(model, orphans, "item_description").select(
        "invoice_id", "item_id", "product_id", "item_description", "predicted_category", "confidence")


def daily_revenue(sales: DataFrame) -> DataFrame:
    """Revenue per day from the first to the last sales day, 0.0 on days
    without sales."""
    daily = sales.filter(F.col("invoice_day").isNotNull()).groupBy(F.col("invoice_day").alias("day")) \
        .agg(F.sum("item_total").alias("revenue"))
    span = daily.agg(F.min("day").alias("a"), F.max("day").alias("b"))
    days = span.select(F.explode(F.sequence("a", "b")).alias("day"))
    return days.join(daily, "day", "left").select("day", F.coalesce("revenue", F.lit(0.0)).alias("revenue"))


def forecast_daily(history: DataFrame, horizon: int = 28, half_life: int = 28) -> DataFrame:
    """Seasonal weekday forecast: each future day gets the weighted mean revenue
    of the same weekday over all of ``history`` (day, revenue), with a band of
    two standard deviations. A day weighs half as much as one ``half_life`` days
    later."""
    # broadcasts below: one row (the last day) and at most seven rows (one per weekday)
    last = history.agg(F.max("day").alias("last_day")).withColumn("_k", F.lit(1))
    weight = F.pow(F.lit(0.5), F.datediff("last_day", "day") / half_life)
    weighed = history.withColumn("_k", F.lit(1)).join(F.broadcast(last), "_k").select(
        F.dayofweek("day").alias("dow"), "revenue", weight.alias("w"))
    mean = F.sum(F.col("w") * F.col("revenue")) / F.sum("w")
    square = F.sum(F.col("w") * F.col("revenue") * F.col("revenue")) / F.sum("w")
    profile = weighed.groupBy("dow").agg(
        mean.alias("mean"), F.sqrt(F.greatest(square - mean * mean, F.lit(0.0))).alias("sd"))
    future = last.select("last_day", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon")) \
        .select(F.date_add("last_day", F.col("horizon")).alias("forecast_day"), "horizon")
    j = future.join(F.broadcast(profile), F.dayofweek("forecast_day") == F.col("dow"), "left")
    mean = F.coalesce("mean", F.lit(0.0))
    sd = F.coalesce("sd", F.lit(0.0))
    return j.select("forecast_day", F.col("horizon").cast("int"), F.col("dow").cast("int").alias("day_of_week"),
                    mean.alias("forecast_revenue"), F.greatest(mean - 2 * sd, F.lit(0.0)).alias("lower"),
                    (mean + 2 * sd).alias("upper"))


def daily_sales_forecast(spark: SparkSession, folder: str, horizon: int = 28) -> DataFrame:
    """Daily revenue forecast for the ``horizon`` days after the last sales day."""
    return forecast_daily(daily_revenue(sales_frame(spark, folder)), horizon)
