"""Train the late-return model on installs with known outcomes and score new installs."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from comeback.functions.times import day_start_seconds
from comeback.models import late_return
from comeback.operators.installs import INSTALL_FIELDS
from comeback.operators.normalize import normalize_events
from comeback.sources.files import creating
from comeback.workspace import checkpoint


def train_late_return(log: DataFrame, installed_before: date, model_path: str) -> None:
    """Train and save a new late-return model on installs before `installed_before`.

    The log should extend at least a week past that date, or the latest installs will appear churned.
    """
    profiles = late_return.build_first_day_profiles(normalize_events(log))
    training_profiles = profiles.where(
        col("install_time") < day_start_seconds(installed_before)
    )
    with creating(log.sparkSession, model_path) as staging_path:
        late_return.train(checkpoint(training_profiles), staging_path)


def score_installs(
    log: DataFrame, installed_from: date, model_path: str, output_path: str
) -> DataFrame:
    """Write late-return probabilities for installs on or after `installed_from` to a new table."""
    profiles = late_return.build_first_day_profiles(normalize_events(log))
    recent_profiles = profiles.where(
        col("install_time") >= day_start_seconds(installed_from)
    )
    with creating(log.sparkSession, output_path) as staging_path:
        late_return.score(recent_profiles, model_path).select(
            *INSTALL_FIELDS, "score"
        ).write.parquet(staging_path)
    return log.sparkSession.read.parquet(output_path)
