"""Column expressions for net flow, the shifted training label and forecast error metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, greatest, lit

# Double-precision machine epsilon, used as the minimum denominator in percentage errors.
EPSILON = 2.0**-52


def net_flow(departures: Column, arrivals: Column) -> Column:
    """Return departures minus arrivals. A positive flow means the station is losing bikes."""
    return departures - arrivals


def target_offset(flow: Column) -> Column:
    """Aggregate to the absolute value of the minimum flow. Adding it makes flows non-negative."""
    return F.abs(F.min(flow))


def shift_target(flow: Column, offset: int) -> Column:
    """Build the training label, shifting flow away from zero for meaningful percentage errors."""
    return flow + offset


def unshift_prediction(prediction: Column, offset: int) -> Column:
    """Convert a prediction back to the original flow scale."""
    return prediction - offset


def residual(actual: Column, predicted: Column) -> Column:
    """Return the signed error, which is positive when the forecast is too low."""
    return actual - predicted


def mae(actual: Column, predicted: Column) -> Column:
    """Return an aggregate expression for mean absolute error (MAE)."""
    return avg(F.abs(residual(actual, predicted)))


def zero_mae(actual: Column) -> Column:
    """Return an aggregate expression for the MAE of a baseline that always predicts 0."""
    return avg(F.abs(actual))


def mse(actual: Column, predicted: Column) -> Column:
    """Return an aggregate expression for mean squared error (MSE)."""
    return avg(F.pow(residual(actual, predicted), 2))


def shifted_mape(actual: Column, predicted: Column, offset: int) -> Column:
    """Return an aggregate expression for MAPE on the shifted scale, as a fraction."""
    denominator = greatest(F.abs(shift_target(actual, offset)), lit(EPSILON))
    return avg(F.abs(residual(actual, predicted)) / denominator)


def mape(actual: Column, predicted: Column) -> Column:
    """Return an aggregate expression for mean absolute percentage error (MAPE), as a fraction.

    Actual flows of zero can make the result extremely large.
    """
    return shifted_mape(actual, predicted, 0)


def error_metrics(actual: Column, predicted: Column, offset: int) -> list[Column]:
    """Return aggregate expressions aliased as `mae`, `mape` and `shifted_mape`."""
    return [
        mae(actual, predicted).alias("mae"),
        mape(actual, predicted).alias("mape"),
        shifted_mape(actual, predicted, offset).alias("shifted_mape"),
    ]
