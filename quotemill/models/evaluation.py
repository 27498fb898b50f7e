"""Compare a model's out-of-sample error with that of a naive baseline."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Evaluation:
    """A model's full output (``rows``), its test row count (``tested``) and both test errors."""

    rows: DataFrame
    tested: int
    model_error: float | None
    naive_error: float | None


def evaluate(
    metric_name: str,
    df: DataFrame,
    is_tested: Column,
    model_error: Column,
    naive_error: Column,
) -> Evaluation:
    """Aggregate the model and baseline errors over the test rows, and log them as ``metric_name``."""
    metrics = df.filter(is_tested).agg(count("*"), model_error, naive_error).first()
    log.info("%s on %d rows: model %s, naive %s", metric_name, *metrics)
    return Evaluation(df, *metrics)
