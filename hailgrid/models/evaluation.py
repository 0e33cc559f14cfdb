"""Model predictions and their evaluation metrics on held-out trips."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)


class Evaluation(NamedTuple):
    """Held-out predictions with model and baseline scores, which are None if there are no rows."""

    predictions: DataFrame
    metric: str
    model: float | None
    baseline: float | None


def report(predictions_df: DataFrame, metric: str, scores_df: DataFrame) -> Evaluation:
    """Log and return an evaluation from the single (model, baseline) row of ``scores_df``."""
    evaluation = Evaluation(predictions_df, metric, *scores_df.first())
    log.info(
        "held-out %s: model %s, baseline %s",
        metric,
        evaluation.model,
        evaluation.baseline,
    )
    return evaluation
