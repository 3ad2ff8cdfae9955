"""Column expressions shared by the models.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month numbers of each meteorological season (calendar year, so December
# groups with the January of the same year).
SEASON_MONTHS = [
    ("Winter", (12, 1, 2)),
    ("Spring", (3, 4, 5)),
    ("Summer", (6, 7, 8)),
]
SEASON_OTHERWISE = "Fall"
SEASONS = ["Winter", "Spring", "Summer", "Fall"]

# Wind strength bands: upper bounds (exclusive) in km/h, then the label above them.
WIND_BANDS = [(12, "Calm"), (29, "Breezy"), (50, "Windy"), (75, "Very Windy")]
WIND_OTHERWISE = "Storm"
WIND_STRENGTHS = ["Calm", "Breezy", "Windy", "Very Windy", "Storm"]

# Comfort categories: lower bounds (inclusive) of the score, then the label below them.
COMFORT_BANDS = [(80, "Very Comfortable"), (60, "Comfortable"), (40, "Moderate"),
                 (20, "Uncomfortable")]
COMFORT_OTHERWISE = "Very Uncomfortable"
COMFORT_CATEGORIES = ["Very Comfortable", "Comfortable", "Moderate", "Uncomfortable",
                      "Very Uncomfortable"]

# Comfort score: 100 minus 3 per degree above 25 or below 15, half the wind
# speed and 10 on a rainy day, clamped to [0, 100].
COMFORT_WARM_LIMIT = 25
COMFORT_COOL_LIMIT = 15
COMFORT_PER_DEGREE = 3
COMFORT_PER_WIND = 0.5
COMFORT_RAIN_PENALTY = 10

RAINY_THRESHOLD_MM = 0
HEAVY_RAIN_MM = 10


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def season(date) -> Column:
    m = F.month(col(date))
    expr = None
    for label, months in SEASON_MONTHS:
        expr = (F.when(m.isin(*months), label) if expr is None
                else expr.when(m.isin(*months), label))
    return expr.otherwise(SEASON_OTHERWISE)


def flag(condition: Column) -> Column:
    """1 when the condition holds, else 0 (NULL counts as 0)."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def is_rainy(precipitation) -> Column:
    return flag(col(precipitation) > RAINY_THRESHOLD_MM)


def is_heavy_rain(precipitation) -> Column:
    return flag(col(precipitation) >= HEAVY_RAIN_MM)


def comfort_score(temp_mean, wind_speed, rainy_flag) -> Column:
    """Comfort score in [0, 100]; NULL when any input is NULL, NaN when one is NaN.

    Spark's ``greatest``/``least`` skip NULLs, so the clamp is guarded to
    keep a missing wind reading from scoring a perfect 100.
    """
    t, w, r = col(temp_mean), col(wind_speed), col(rainy_flag)
    raw = (F.lit(100)
           - F.greatest(F.lit(0), t - COMFORT_WARM_LIMIT) * COMFORT_PER_DEGREE
           - F.greatest(F.lit(0), COMFORT_COOL_LIMIT - t) * COMFORT_PER_DEGREE
           - w * COMFORT_PER_WIND
           - F.when(r == 1, F.lit(COMFORT_RAIN_PENALTY)).otherwise(F.lit(0)))
    return F.when(raw.isNull() | F.isnan(raw), raw.cast("double")).otherwise(
        F.greatest(F.lit(0.0), F.least(F.lit(100.0), raw)).cast("double"))


def wind_strength(wind_speed) -> Column:
    """Wind band; a NULL speed falls through to the top band."""
    w = col(wind_speed)
    expr = None
    for bound, label in WIND_BANDS:
        expr = F.when(w < bound, label) if expr is None else expr.when(w < bound, label)
    return expr.otherwise(WIND_OTHERWISE)


def comfort_category(score) -> Column:
    """Comfort band; a NULL score falls through to the bottom band."""
    s = col(score)
    expr = None
    for bound, label in COMFORT_BANDS:
        expr = F.when(s >= bound, label) if expr is None else expr.when(s >= bound, label)
    return expr.otherwise(COMFORT_OTHERWISE)


def month_start(year, month) -> Column:
    return F.make_date(col(year), col(month), F.lit(1))


def midnight(date) -> Column:
    return col(date).cast("timestamp_ntz")


def iso_seconds(ts) -> Column:
    """``YYYY-MM-DDThh:mm:ss`` as written, whatever the session's time zone."""
    return F.translate(F.substring(col(ts).cast("string"), 1, 19), " ", "T")


def month_key(city, year, month) -> Column:
    """``city-YYYY-MM``; NULL if any part is NULL."""
    return F.concat(col(city), F.lit("-"), col(year).cast("string"), F.lit("-"),
                    F.lpad(col(month).cast("string"), 2, "0"))


def day_key(city, date) -> Column:
    """``city-YYYY-MM-DD``; NULL if any part is NULL."""
    return F.concat(col(city), F.lit("-"), col(date).cast("string"))


# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def decimal_text_to_double(text) -> Column:
    """Read decimal text, trimmed of white space, as a double; anything else gives NULL."""
    t = F.regexp_replace(col(text), r"^\s+|\s+$", "")
    return F.when(t.rlike(DECIMAL_TEXT), t.cast("double"))
