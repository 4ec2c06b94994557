"""Column expressions for validating, binning and rounding star ratings."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from starsift.arguments import require_one_of

MIN_STARS, MIDDLE_STARS, MAX_STARS = 1.0, 3.0, 5.0
LOW_STARS, HIGH_STARS = 2.0, 4.0
ROUNDING_MODES = ("binary", "half_up")


def is_finite(stars: Column) -> Column:
    """Check that ``stars`` is finite. Spark orders NaN above infinity, so NaN is rejected too."""
    return (stars > -math.inf) & (stars < math.inf)


def finite_or_null(stars: Column) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return F.when(is_finite(stars), stars)


def clip_stars(stars: Column) -> Column:
    """Clamp a rating to the range [1, 5]."""
    return F.least(F.greatest(stars, F.lit(MIN_STARS)), F.lit(MAX_STARS))


def star_band(stars: Column) -> Column:
    """Bin a rating as ``low`` (<= 2 stars), ``high`` (>= 4 stars) or otherwise ``middle``."""
    return (
        F.when(stars <= LOW_STARS, "low")
        .when(stars >= HIGH_STARS, "high")
        .otherwise("middle")
    )


def round_stars(stars: Column | str, rounding: str = "binary") -> Column:
    """Round a mean rating to one decimal place.

    ``binary`` rounds the exact value of the double with ties to even, as Python does:
    4.25 becomes 4.2 and 4.35 becomes 4.3. ``half_up`` rounds its shortest decimal representation
    with ties away from zero, giving 4.3 and 4.4. Spark's ``bround`` matches neither mode.
    """
    require_one_of(ROUNDING_MODES, rounding=rounding)
    if rounding == "half_up":
        return F.round(stars, 1)
    formatted = F.replace(F.format_number(stars, 1), F.lit(","))
    return F.coalesce(formatted.try_cast("double"), stars)
