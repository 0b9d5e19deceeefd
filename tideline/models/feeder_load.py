"""Forecast the number of lines each feeder will send in the next period.

Periods are numbered from the epoch. The load table ``(feeder, period, load)`` is sparse: it omits
periods in which a feeder sent nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    when,
)

from tideline.storage import Location

# Window length, in periods, of the baseline moving average.
BASE_SPAN = 5
# Window lengths of the moving averages used to learn a correction to the baseline.
OTHER_SPANS = (1, 15)

# Strength of the prior that the baseline needs no correction, as a number of training examples.
PRIOR_EXAMPLES = 300

_SPANS = (BASE_SPAN, *OTHER_SPANS)


def build_load_history(loads: DataFrame) -> DataFrame:
    """Return each period's load and the moving averages of the preceding periods.

    The output columns are ``(feeder, period, actual, mean_<span>...)``. Each load is exploded into
    the periods it contributes to, so long idle gaps need no processing. Every period in ``loads``
    gets a row, even if all its values are zero.
    """
    lag = col("ahead")
    exploded = loads.withColumn("ahead", explode(sequence(lit(0), lit(max(_SPANS)))))

    def sum_load(min_lag: int, max_lag: int) -> Column:
        return F.sum(when(lag.between(min_lag, max_lag), col("load")).otherwise(0))

    moving_averages = [
        (sum_load(1, span) / span).alias(f"mean_{span}") for span in _SPANS
    ]
    by_period = exploded.groupBy("feeder", (col("period") + lag).alias("period"))
    return by_period.agg(sum_load(0, 0).alias("actual"), *moving_averages)


@dataclass(frozen=True)
class FeederLoadModel:
    """A moving-average baseline with ridge regression on its residuals.

    An untrained model predicts the baseline.
    """

    weights: tuple[float, ...] = (0.0,) * len(OTHER_SPANS)

    @classmethod
    def fit(cls, history: DataFrame) -> FeederLoadModel:
        """Fit on the rows from ``build_load_history`` that have a full lookback window."""
        first_period = history.agg(F.min("period")).scalar()
        # Variance grows with the count. Without weighting, one busy feeder would dominate the fit.
        sample_weight = 1 / (1 + col(f"mean_{max(_SPANS)}"))
        training_df = history.where(col("period") >= first_period + max(_SPANS)).select(
            (col("actual") - col(f"mean_{BASE_SPAN}")).alias("label"),
            sample_weight.alias("weight"),
            *(
                delta.alias(f"lean_{span}")
                for span, delta in zip(OTHER_SPANS, _moving_average_deltas())
            ),
        )
        count = training_df.count()
        if not count:
            return cls()
        assembler = VectorAssembler(
            inputCols=training_df.columns[2:], outputCol="features"
        )
        ridge = LinearRegression(
            weightCol="weight",
            regParam=PRIOR_EXAMPLES / count,
            fitIntercept=False,
            solver="normal",
        )
        return cls(
            tuple(ridge.fit(assembler.transform(training_df)).coefficients.tolist())
        )

    def predict(self, history: DataFrame) -> DataFrame:
        """Add ``forecast`` to rows from ``build_load_history``, using only their moving averages.

        The correction is clipped to the baseline's standard error. A larger gap between the
        averages indicates a level shift, such as an outage, where older loads would be misleading.
        """
        baseline = col(f"mean_{BASE_SPAN}")
        std_error = sqrt(baseline / BASE_SPAN)
        raw_forecast = baseline + sum(
            weight * delta
            for weight, delta in zip(self.weights, _moving_average_deltas())
        )
        forecast = greatest(
            least(raw_forecast, baseline + std_error), baseline - std_error, lit(0.0)
        )
        return history.withColumn("forecast", forecast)

    def save(self, spark: SparkSession, path: str) -> None:
        Location(spark, f"{path}/weights.json").write_json(self.weights)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeederLoadModel:
        return cls(tuple(Location(spark, f"{path}/weights.json").read_json()))


def _moving_average_deltas() -> list[Column]:
    return [col(f"mean_{span}") - col(f"mean_{BASE_SPAN}") for span in OTHER_SPANS]
