"""Train a predictor on earlier years, save it, and score later years with the saved model."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.models.predictors import Predictor


def train_and_score(
    predictor: Predictor,
    trips: DataFrame,
    zones: DataFrame,
    first_scored_year: int,
    output: str,
) -> DataFrame:
    """Train on the source years before ``first_scored_year`` and score the remaining years.

    If the training set is empty, no model is saved and an empty DataFrame is returned.
    """
    is_scored_year = F.col("source_year") >= first_scored_year
    training_trips = predictor.eligible(trips.filter(~is_scored_year), zones)
    if training_trips.isEmpty():
        return training_trips.select(
            *predictor.shown, F.lit(None).cast("double").alias(predictor.prediction)
        )
    predictor.fit(training_trips).write().overwrite().save(
        _model_path(predictor, output)
    )
    return score_with_saved_model(
        predictor, trips.filter(is_scored_year), zones, output
    )


def score_with_saved_model(
    predictor: Predictor, trips: DataFrame, zones: DataFrame, output: str
) -> DataFrame:
    """Score trips with the model that ``train_and_score`` saved under ``output``."""
    return PipelineModel.load(_model_path(predictor, output)).transform(
        predictor.eligible(trips, zones)
    )


def _model_path(predictor: Predictor, output: str) -> str:
    return f"{output}/{predictor.name}_model"
