"""Per-series NumPy kernels for recurrences and long frames that suit window functions poorly."""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SeriesKernel = Callable[..., Mapping[str, np.ndarray]]


def apply_per_series(
    df: DataFrame,
    kernel: SeriesKernel,
    input_cols: Sequence[str],
    output_ddl: str,
    key: str = "ticker",
) -> DataFrame:
    """Apply ``kernel`` to each time series in ``df``, which must be unique on ``key`` and ``date``.

    The kernel receives ``input_cols`` as arrays in date order, with nulls as NaN, and returns one
    array per column of the ``output_ddl`` schema. Outputs shorter than the series are aligned with
    its last rows. A series has at most one row per date, so it fits in a single task.
    """
    key_fields = df.select(key, "date").schema.fields
    schema = StructType(key_fields + StructType.fromDDL(output_ddl).fields)
    arrow_schema = to_arrow_schema(schema)

    def apply_kernel(series: pa.Table) -> pa.Table:
        series = series.sort_by("date")
        results = kernel(*(series[name].to_numpy() for name in input_cols))
        output_length = len(next(iter(results.values())))
        tail = series.slice(series.num_rows - output_length)
        columns = {
            name: pa.array(values, from_pandas=True) for name, values in results.items()
        }
        return pa.table(
            {key: tail[key], "date": tail["date"], **columns}, schema=arrow_schema
        )

    required_cols = dict.fromkeys([key, "date", *input_cols])
    return df.select(*required_cols).groupBy(key).applyInArrow(apply_kernel, schema)


def solve_linear_recurrence(
    values: np.ndarray, decay: float | np.ndarray
) -> np.ndarray:
    """Solve ``sums[t] = decay * sums[t - 1] + values[t]`` along the last axis.

    Uses a vectorized prefix scan: each pass doubles the number of terms in every sum, which avoids
    looping over individual bars.
    """
    sums = np.array(values, dtype=float)
    step = 1
    while step < sums.shape[-1]:
        sums[..., step:] += decay**step * sums[..., :-step]
        step *= 2
    return sums


def exponential_moving_average(values: np.ndarray, alpha: float) -> np.ndarray:
    """Compute the EMA with smoothing factor ``alpha``, seeded with the first value."""
    return solve_linear_recurrence(
        np.concatenate([values[:1], alpha * values[1:]]), 1 - alpha
    )
