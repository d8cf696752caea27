"""Predict how many days pass until a user orders again."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwright.operators.staging import stage

LONGEST_GAP = 30.0
GAP_FEATURES = ["mean_gap", "median_gap", "latest_gap", "gap_spread", "log_orders", "no_gap"]


def gap_features(orders: DataFrame) -> DataFrame:
    """Per user: eval_set and gap of the last order, and what the gaps before it looked like.

    The last order has the highest order_number, then the highest order_id; repeated rows count
    once. ``no_gap`` is 1 without a known earlier gap, and the other features are then 0.
    """
    columns = ["user_id", "order_id", "order_number", "eval_set", "days_since_prior_order"]
    newest = Window.partitionBy("user_id").orderBy(F.desc_nulls_last("order_number"), F.desc_nulls_last("order_id"), *map(F.desc_nulls_last, columns[3:]))
    ranked = orders.distinct().select(*columns, F.row_number().over(newest).alias("age"))
    last, earlier = F.col("age") == 1, F.when(F.col("age") > 1, F.col("days_since_prior_order"))
    users = ranked.groupBy("user_id").agg(
        F.max(F.when(last, F.col("eval_set"))).alias("eval_set"),
        F.max(F.when(last, F.col("days_since_prior_order"))).alias("gap"),
        F.avg(earlier).alias("mean_gap"),
        F.median(earlier).alias("median_gap"),
        F.min_by(earlier, F.when(earlier.isNotNull(), F.col("age"))).alias("latest_gap"),
        F.stddev_pop(earlier).alias("gap_spread"),
        F.log(F.count(F.lit(1)).cast("double")).alias("log_orders"),
    )
    return users.withColumn("no_gap", F.col("mean_gap").isNull().cast("double")).fillna(0.0, GAP_FEATURES)


def next_order_gap(orders: DataFrame) -> DataFrame:
    """(user_id, predicted_days) for users whose last order is a test order, and for train users with an odd id.

    A linear model with Huber loss, which long gaps pull less than squares would, is fitted on train
    users with an even id. Nobody's own last gap is used to predict it. Without any such user the
    mean earlier gap is the prediction. Predictions lie between 0 and 30 days.
    """
    users = stage(gap_features(orders).where(F.col("eval_set").isin("train", "test")))
    train, even = F.col("eval_set") == "train", F.col("user_id") % 2 == 0
    known = VectorAssembler(inputCols=GAP_FEATURES, outputCol="features").transform(users)
    fitting = known.where(train & even & F.col("gap").isNotNull())
    wanted = known.where(~train | ~even)
    if fitting.agg(F.count_distinct("gap")).first()[0] > 1:
        model = LinearRegression(featuresCol="features", labelCol="gap", loss="huber", epsilon=1.35, regParam=1e-3, maxIter=100)
        scored = model.fit(fitting).transform(wanted)
    else:
        scored = wanted.withColumn("prediction", F.col("mean_gap"))
    days = F.least(F.greatest("prediction", F.lit(0.0)), F.lit(LONGEST_GAP))
    return scored.select("user_id", days.alias("predicted_days"))
