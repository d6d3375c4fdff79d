"""Predicts from an install's first day whether the device will return after 72 hours."""

import logging
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count_if,
    lit,
    log1p,
    signum,
    sqrt,
    when,
)

from comeback.functions.bands import BAND_START_SECONDS, in_first_day
from comeback.functions.text import join_fields, format_null
from comeback.functions.times import DAY_SECONDS, HOUR_SECONDS, day_start_seconds
from comeback.operators import installs
from comeback.operators.installs import INSTALL_FIELDS, seconds_since_install
from comeback.operators.source_reports import (
    PAYMENT_ANNOTATION,
    REGISTRATION_ANNOTATION,
)
from comeback.schema import DEVICE_KEY, DEVICE_SOURCE_KEY, SOURCE_FIELDS
from comeback.workspace import checkpoint

logger = logging.getLogger(__name__)

MAX_STEPS = 50
# Feature hashing fixes the model size for any number of apps and sites, and handles unseen ones.
FEATURE_SLOTS = 2**16
# L2 penalty on the summed log loss: a normal prior on each weight with standard deviation 0.35.
PRIOR_PRECISION = 8.0


def build_first_day_profiles(events: DataFrame) -> DataFrame:
    """Return each install's activity metrics for its first 24 hours, and its `label`."""
    is_return = ~col("is_install")
    is_first_day_return = is_return & in_first_day(seconds_since_install())
    hour_bit = call_function(
        "shiftleft", lit(1), (seconds_since_install() / HOUR_SECONDS).cast("int")
    )

    def count_first_day_events(annotation: str) -> Column:
        return count_if(is_first_day_return & (col("event_annotation") == annotation))

    # Keep install events so that the inner join does not drop installs with no returns.
    event_rows = events.select(
        *DEVICE_SOURCE_KEY, "event_time", "event_annotation", "is_install"
    )
    return (
        installs.join_same_source(event_rows, installs.build_attribution(events))
        .groupBy(*INSTALL_FIELDS)
        .agg(
            count_if(is_first_day_return).alias("returns"),
            bit_count(bit_or(when(is_first_day_return, hour_bit).otherwise(0))).alias(
                "active_hours"
            ),
            F.max(
                when(is_first_day_return, seconds_since_install()).otherwise(0)
            ).alias("last_age"),
            count_first_day_events(REGISTRATION_ANNOTATION).alias("registrations"),
            count_first_day_events(PAYMENT_ANNOTATION).alias("payments"),
            F.max(
                (
                    is_return
                    & (seconds_since_install() > BAND_START_SECONDS["ret_72h"])
                ).cast("int")
            ).alias("label"),
        )
    )


def _with_features(profiles: DataFrame) -> DataFrame:
    numeric_features = {
        "x_any_return": signum("returns"),
        "x_returns": log1p("returns"),
        "x_active_hours": log1p("active_hours"),
        "x_last_age": sqrt(col("last_age") / DAY_SECONDS),
        "x_registered": signum("registrations"),
        "x_paid": signum("payments"),
    }
    categorical_features = {
        "x_app": format_null("app_id"),
        "x_network": format_null("network_id"),
        "x_site": join_fields(*map(col, SOURCE_FIELDS)),
    }
    inputs = numeric_features | categorical_features
    hasher = FeatureHasher(
        numFeatures=FEATURE_SLOTS, inputCols=list(inputs), outputCol="features"
    )
    return hasher.transform(profiles.withColumns(inputs)).drop(*inputs)


def train(profiles: DataFrame, model_path: str) -> None:
    """Fit a logistic regression to `profiles` and save it to `model_path`, which must not exist."""
    # One featureless example per class keeps the fit finite if a class is missing from the data.
    labels = profiles.sparkSession.range(2, numPartitions=1)
    pseudo_examples = labels.select(col("id").cast("int").alias("label"))
    training_data = profiles.unionByName(pseudo_examples, allowMissingColumns=True)
    # Without standardization, a rare site is shrunk toward its network instead of being scaled up.
    reg_param = PRIOR_PRECISION / training_data.count()
    model = LogisticRegression(
        regParam=reg_param, standardization=False, maxIter=MAX_STEPS, tol=1e-4
    ).fit(_with_features(training_data))
    if model.summary.totalIterations >= MAX_STEPS:
        logger.warning("The return model has not converged in %d steps", MAX_STEPS)
    model.save(model_path)


def score(profiles: DataFrame, model_path: str) -> DataFrame:
    """Add `score` to `profiles`: the saved model's probability of a return after 72 hours."""
    model = LogisticRegressionModel.load(model_path)
    probability = vector_to_array(col("probability"))[1].alias("score")
    return model.transform(_with_features(profiles)).select(
        *profiles.columns, probability
    )


def backtest(
    events: DataFrame, held_out_from: date, until: date, model_path: str
) -> DataFrame:
    """Train on the installs before `held_out_from`, and score all installs before `until`."""
    profiles = checkpoint(
        build_first_day_profiles(events)
        .where(col("install_time") < day_start_seconds(until))
        .withColumn("held_out", col("install_time") >= day_start_seconds(held_out_from))
    )
    train(profiles.where(~col("held_out")), model_path)
    return score(profiles, model_path).select(*DEVICE_KEY, "held_out", "label", "score")
