"""Feature engineering helpers: rolling means of any length and a robust volatility estimate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, lag, lit, sqrt, try_divide

from quotemill.functions.series import date_ordered_window, expanding_window
from quotemill.functions.values import clip_symmetric

# For normally distributed returns, mean(sqrt(abs(return))) is this constant times sqrt(volatility).
_NORMAL_MEAN_SQRT_ABS = 0.822
_MAX_RETURN = 0.5

MIN_VOLATILITY = 1e-6


def sqrt_abs_return(log_return: Column | str) -> Column:
    """Return the square root of the clipped absolute return, whose mean is robust to a bad tick."""
    return sqrt(F.abs(clip_symmetric(log_return, _MAX_RETURN)))


def robust_volatility(mean_sqrt_abs_return: Column) -> Column:
    """Estimate volatility from a mean of :func:`sqrt_abs_return`. The result is always positive."""
    return greatest(
        (mean_sqrt_abs_return / _NORMAL_MEAN_SQRT_ABS) ** 2, lit(MIN_VOLATILITY)
    )


def with_running_sum(bars: DataFrame, value: Column) -> DataFrame:
    """Add each bar's row ``number`` and the ``running_sum`` of ``value``, which must be non-null."""
    return bars.withColumns(
        {
            "number": count("*").over(expanding_window()),
            "running_sum": F.sum(value).over(expanding_window()),
        }
    )


def running_mean(n_bars: int, skip: int = 0) -> Column:
    """Return the rolling mean over up to ``n_bars`` bars, ending ``skip`` bars ago.

    Requires the columns added by :func:`with_running_sum`. The mean is computed from a difference
    of running sums, so unlike a sliding frame its cost does not depend on the window length.
    """

    def window_delta(name: str) -> Column:
        return lag(name, skip, 0).over(date_ordered_window()) - lag(
            name, skip + n_bars, 0
        ).over(date_ordered_window())

    return try_divide(window_delta("running_sum"), window_delta("number"))
