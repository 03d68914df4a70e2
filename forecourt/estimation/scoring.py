"""Write a model's predictions along with its evaluation metrics against a naive baseline."""

import logging

from pyspark.sql import Column, DataFrame

from forecourt.sources.dataset import Dataset

_log = logging.getLogger(__name__)


def write_predictions_and_score(
    name: str, predictions: DataFrame, dataset: Dataset, *metrics: Column
) -> DataFrame:
    """Overwrite table `name` with the predictions and `<name>_score` with one row of aggregated `metrics`."""
    staged_predictions = dataset.stage(name, predictions)
    staged_score = dataset.stage(
        f"{name}_score", dataset.read(staged_predictions).agg(*metrics)
    )
    dataset.commit({name: staged_predictions, f"{name}_score": staged_score})
    if _log.isEnabledFor(logging.INFO):
        _log.info("Score of %s: %s", name, dataset.read(staged_score).first().asDict())
    return dataset[name]
