"""Learned models over the star schema: forecast bias correction, temperature nowcast, condition classifier.

The two regressions are fitted with plain aggregates (sums and means per
group), so training is a map-side-combined ``groupBy`` whatever the size of
the history, and scoring is a join against a table with one row per group.
The classifier uses Spark MLlib's random forest, which trains from
per-partition statistics without gathering rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import ntz_literal
from ..session import configure
from .star import StarSchema

NOWCAST_TRAIN_UNTIL = dt.datetime(2025, 4, 24)
MIN_BIAS_PAIRS = 10


# ---------------------------------------------------------------- forecast bias correction


def forecast_bias_model(scores: DataFrame, min_pairs: int = MIN_BIAS_PAIRS) -> DataFrame:
    """Per station, the least-squares line ``actual = intercept + slope * forecast``.

    Fitted in one aggregate per station from population (co)variances,
    which Spark computes with numerically stable partial aggregates.  The
    residual sum of squares of the fit is ``n (var(y) - cov(x, y)^2 / var(x))``.
    Stations with fewer than ``min_pairs`` pairs are left out; slope,
    intercept and rmse are null when every forecast is the same.
    """
    pairs = scores.where(F.col("actual_temp").isNotNull() & F.col("forecast_temp").isNotNull())
    x, y = F.col("forecast_temp"), F.col("actual_temp")
    stats = pairs.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg(x).alias("_mx"),
        F.avg(y).alias("_my"),
        F.var_pop(x).alias("_vx"),
        F.var_pop(y).alias("_vy"),
        F.covar_pop(x, y).alias("_cxy"),
    )
    defined = F.col("_vx") > 0
    slope = F.when(defined, F.col("_cxy") / F.col("_vx"))
    residual = F.greatest(F.lit(0.0), F.col("_vy") - F.col("_cxy") * F.col("_cxy") / F.col("_vx"))
    return stats.where(F.col("pairs") >= min_pairs).select(
        "location_id",
        "pairs",
        slope.alias("slope"),
        F.when(defined, F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        F.when(defined, F.sqrt(residual)).alias("rmse"),
    )


def forecast_bias_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-station linear correction of forecast temperature."""
    return forecast_bias_model(StarSchema.from_folder(spark, folder).scored_pairs)


# ---------------------------------------------------------------- next-hour temperature nowcast


def nowcast_examples(hourly: DataFrame, rolling_hours: DataFrame) -> DataFrame:
    """One example per (station, hour) with a rolling row: the hour's mean, its rolling mean and next hour's label.

    The label is the next clock hour's mean when that hour has readings.
    ``last_known`` is the station's latest hourly mean up to this hour, for
    stretches in which even the rolling mean is missing.
    """
    so_far = Window.partitionBy("location_id").orderBy("date_hour")
    now = F.col("smooth_temp").cast("double")
    h = hourly.select(
        "location_id", "date_hour", now.alias("temp_now"), F.last(now, ignorenulls=True).over(so_far).alias("last_known")
    )
    nxt = hourly.select(
        "location_id",
        (F.col("date_hour") - F.expr("INTERVAL 1 HOUR")).alias("date_hour"),
        F.col("smooth_temp").cast("double").alias("label"),
    )
    r = rolling_hours.select("location_id", "date_hour", F.col("rolling_12hr_avg_temp").cast("double").alias("rolling"))
    return (
        r.join(h, ["location_id", "date_hour"], "inner")
        .join(nxt, ["location_id", "date_hour"], "left")
        .withColumn("hour_of_day", F.hour("date_hour"))
    )


def _hour_profile(train: DataFrame, shrink: float) -> DataFrame:
    """Mean next-hour change per (station, hour of day), shrunk toward the all-station mean of that hour."""
    delta = F.col("label") - F.col("temp_now")
    labelled = train.where(F.col("label").isNotNull() & F.col("temp_now").isNotNull())
    pooled = labelled.groupBy("hour_of_day").agg(F.avg(delta).alias("_pooled"))
    station = labelled.groupBy("location_id", "hour_of_day").agg(
        F.sum(delta).alias("_sum"), F.count(F.lit(1)).alias("_n")
    )
    return station.join(pooled, "hour_of_day").select(
        "location_id",
        "hour_of_day",
        ((F.col("_sum") + F.lit(shrink) * F.col("_pooled")) / (F.col("_n") + F.lit(shrink))).alias("adjust"),
    )


def _predict(examples: DataFrame, profile: DataFrame, weight: float) -> DataFrame:
    # An hour without a temperature of its own is carried forward from its rolling mean, or else the last known one.
    return examples.join(profile, ["location_id", "hour_of_day"], "left").withColumn(
        "predicted_temp", F.coalesce("temp_now", "rolling", "last_known") + F.lit(weight) * F.coalesce(F.col("adjust"), F.lit(0.0))
    )


def temperature_nowcast(
    examples: DataFrame,
    train_until: dt.datetime,
    validation_days: int = 5,
    shrink: float = 10.0,
    weights: tuple[float, ...] = (0.0, 0.25, 0.5, 0.75, 1.0),
) -> DataFrame:
    """Predict next hour's mean temperature as the current mean plus a learned diurnal change.

    The model is persistence (carry the current hourly mean forward) plus a
    weighted per-station, per-hour-of-day mean change.  The weight is chosen
    on the last ``validation_days`` of the training period, with weight 0
    (pure persistence) among the candidates, so the model is never worse
    than persistence there; it is then refitted on the whole training period.
    """
    train = examples.where(F.col("date_hour") < ntz_literal(train_until))
    valid_from = train_until - dt.timedelta(days=validation_days)
    fit = train.where(F.col("date_hour") < ntz_literal(valid_from))
    valid = train.where((F.col("date_hour") >= ntz_literal(valid_from)) & F.col("label").isNotNull())
    profile = _hour_profile(fit, shrink)
    scored = valid.join(profile, ["location_id", "hour_of_day"], "left").withColumn(
        "_adj", F.coalesce(F.col("adjust"), F.lit(0.0))
    )
    errors = scored.agg(
        *[F.avg(F.abs(F.col("label") - F.col("temp_now") - F.lit(w) * F.col("_adj"))).alias(f"w{i}")
          for i, w in enumerate(weights)]
    ).first()
    best = min(
        range(len(weights)),
        key=lambda i: (errors[f"w{i}"] if errors[f"w{i}"] is not None else float("inf"), weights[i]),
    )
    if errors[f"w{best}"] is None:
        best = 0
    final = _hour_profile(train, shrink)
    test = examples.where(F.col("date_hour") >= ntz_literal(train_until))
    return _predict(test, final, weights[best]).select("location_id", "date_hour", "predicted_temp")


def temperature_nowcast_report(spark: SparkSession, folder: str, train_until: dt.datetime = NOWCAST_TRAIN_UNTIL) -> DataFrame:
    """Next-hour temperature predictions for every example hour from ``train_until`` on."""
    from .summaries import hourly_means, rolling_means

    star = StarSchema.from_folder(spark, folder)
    hourly = hourly_means(star.actual_latest)
    members = star.dim_datetime.select(F.col("date").alias("date_hour"))
    rolled = rolling_means(hourly).join(members, "date_hour", "left_semi")
    return temperature_nowcast(nowcast_examples(hourly, rolled), train_until)


# ---------------------------------------------------------------- condition classifier

CLASSIFIER_FEATURES = [
    "temp", "feels_like", "temp_min", "temp_max", "pressure", "humidity", "visibility", "wind_speed",
    "wind_degree", "wind_gust", "cloudiness", "rain_1h", "rain_3h", "snow_1h", "snow_3h",
]


def condition_label(col: str = "weather_type"):
    """Condition name as a class label: case and surrounding spaces do not make another class."""
    return F.initcap(F.lower(F.trim(F.col(col))))


def _feature_frame(raw: DataFrame) -> DataFrame:
    """Numeric features with explicit missing-value indicators (rain and snow are null when absent)."""
    cols = []
    for c in CLASSIFIER_FEATURES:
        cols.append(F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(c))
        cols.append(F.col(c).isNull().cast("double").alias(f"{c}_missing"))
    return raw.select("weather_id", "observation_datetime", condition_label().alias("condition"), *cols)


# A task learns from at least this many readings.
READINGS_PER_TASK = 50_000


def _evenly(readings: DataFrame, tasks: int) -> DataFrame:
    """Readings dealt evenly over the tasks by id, however the log is laid out; a small log stays as it is."""
    return readings.repartition(tasks, "weather_id") if tasks > 1 else readings


def condition_classifier(raw_actual: DataFrame, split_at=None, trees: int = 40, depth: int = 10, seed: int = 7):
    """Train a random forest on readings before ``split_at`` and label every reading from then on.

    ``split_at`` defaults to 80% of the way through the observed time span
    (a scalar aggregate), so later readings are always held out, and so are
    those without an observation time.  Returns
    ``weather_id, condition, predicted_condition`` for the held-out readings
    (``condition`` is the observed name, or null where it is missing).

    A log is written in order of time, so the later readings lie in few of its
    files.  Both parts are therefore dealt out anew, or a few tasks would label
    all of them while those tasks have nothing to learn from.  Every task sums
    up every node of the trees, so there is only one for each core.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler

    time = F.col("observation_datetime")
    first, last, readings = raw_actual.agg(F.min(time), F.max(time), F.count("*")).first()
    if split_at is None:
        split_at = first + (last - first) * 0.8
    tasks = min(raw_actual.sparkSession.sparkContext.defaultParallelism, readings // READINGS_PER_TASK)
    earlier = raw_actual.where((time < ntz_literal(split_at)) & F.col("weather_type").isNotNull())
    later = raw_actual.where(time.isNull() | (time >= ntz_literal(split_at)))
    train, test = _feature_frame(_evenly(earlier, tasks)), _feature_frame(_evenly(later, tasks))
    inputs = [c for c in train.columns if c not in ("weather_id", "observation_datetime", "condition")]
    # The names are counted where they lie.
    indexer = StringIndexer(inputCol="condition", outputCol="label", handleInvalid="keep").fit(_feature_frame(earlier))
    assembler = VectorAssembler(inputCols=inputs, outputCol="features")
    # Each reading's place in every tree is kept from level to level, not searched from the root again.
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, labelCol="label",
                                    featuresCol="features", cacheNodeIds=True)
    model = Pipeline(stages=[indexer, assembler, forest]).fit(train)
    labels = indexer.labels
    predicted = model.transform(test)
    to_name = IndexToString(inputCol="prediction", outputCol="predicted_condition", labels=labels)
    return to_name.transform(predicted).select("weather_id", "condition", "predicted_condition")


def condition_classifier_report(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted condition names for the held-out later readings of the raw observation log."""
    configure(spark)
    return condition_classifier(StarSchema.from_folder(spark, folder).sources.raw_actual)



# ---------------------------------------------------------------- bias correction judged on later forecasts


def split_day(scores: DataFrame, fraction: float = 0.8):
    """The day boundary at ``fraction`` of the scored time span (a lazy scalar): earlier pairs train, later pairs test."""
    micros = F.unix_micros(F.col("observation_date").cast("timestamp"))
    at = scores.agg((F.min(micros) + (F.max(micros) - F.min(micros)) * F.lit(fraction)).alias("_at")).scalar()
    return F.date_trunc("day", F.timestamp_micros(at.cast("bigint"))).cast("timestamp_ntz")


def corrected_forecast_error(scores: DataFrame, fraction: float = 0.8, min_pairs: int = MIN_BIAS_PAIRS) -> DataFrame:
    """Fit each station's bias line on earlier pairs and apply it to later forecasts.

    Per station with a defined fit on at least ``min_pairs`` training pairs
    and at least one later pair: the training and test pair counts, the
    fitted line, and the test mean absolute error of the raw and of the
    corrected forecast (``intercept + slope * forecast``).
    """
    usable = scores.where(F.col("actual_temp").isNotNull() & F.col("forecast_temp").isNotNull())
    split = split_day(usable, fraction)
    train = usable.where(F.col("observation_date") < split)
    test = usable.where(F.col("observation_date") >= split)
    fit = forecast_bias_model(train, min_pairs).where(F.col("slope").isNotNull()).select(
        "location_id", F.col("pairs").alias("train_pairs"), "slope", "intercept"
    )
    corrected = F.col("intercept") + F.col("slope") * F.col("forecast_temp")
    return (
        test.join(fit, "location_id")
        .groupBy("location_id", "train_pairs", "slope", "intercept")
        .agg(
            F.count(F.lit(1)).alias("test_pairs"),
            F.avg(F.abs(F.col("actual_temp") - F.col("forecast_temp"))).alias("raw_mae"),
            F.avg(F.abs(F.col("actual_temp") - corrected)).alias("corrected_mae"),
        )
        .select("location_id", "train_pairs", "test_pairs", "slope", "intercept", "raw_mae", "corrected_mae")
    )


def corrected_forecast_error_report(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out forecast error per station before and after its learned bias correction."""
    return corrected_forecast_error(StarSchema.from_folder(spark, folder).scored_pairs)
