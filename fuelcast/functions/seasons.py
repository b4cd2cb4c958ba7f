"""Expected annual and weekly seasonality of list prices."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Amplitude of the annual sine wave, and price multipliers for peak days (Friday and Saturday) and other days.
SEASON_AMPLITUDE = 0.035
PEAK_DAY_FACTOR = 1.01
OTHER_DAY_FACTOR = 0.995


def seasonal_price(base_price: str, date_col: str) -> Column:
    """Adjust a list price for annual and day-of-week seasonality."""
    annual_factor = (
        f"1 + {SEASON_AMPLITUDE}D * sin(2 * pi() * dayofyear({date_col}) / 365)"
    )
    weekday_factor = (
        f"if(dayofweek({date_col}) IN (6, 7), {PEAK_DAY_FACTOR}D, {OTHER_DAY_FACTOR}D)"
    )
    return F.expr(f"{base_price} * ({annual_factor}) * {weekday_factor}")
