"""Report labels, redaction and exact rounding as native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The settlement flag of the register: "JAH" inside a settlement, "EI" outside.
URBAN_RAW = ("JAH", "EI")

# Traffic-volume bands of the deaths-by-density report, in vehicles per day.
DENSITY_BANDS = ("0-2000", "2000-5000", "5000-10000", "10000+")

# Hourly weather classes: dry means no precipitation, windy means a gust of at least 7 m/s.
WINDY_FROM_MS = 7.0

# What weather_class returns; None for a faulty measure.
WEATHER_CLASSES = ("Dry and calm", "Dry and windy", "Rainy and calm", "Rainy and windy", None)

# What a redacted value reads as in the published warehouse.
REDACTED = "#####"


def urban_label(flag: Column) -> Column:
    """``Urban`` for exactly ``JAH``; everything else, NULL included, is ``Rural``."""
    return F.when(flag.eqNullSafe(F.lit("JAH")), "Urban").otherwise("Rural")


def urban_decode(flag: Column) -> Column:
    """``Urban`` for ``JAH``, ``Rural`` for ``EI``, NULL otherwise."""
    return F.when(flag == "JAH", "Urban").when(flag == "EI", "Rural")


def density_band(aadt: Column) -> Column:
    """Band of an annual average daily traffic; negatives fall in the first band, NULL stays NULL."""
    return (F.when(aadt < 2000, "0-2000")
            .when(aadt < 5000, "2000-5000")
            .when(aadt < 10000, "5000-10000")
            .when(aadt >= 10000, "10000+"))


def weather_class(precipitation: Column, wind: Column) -> Column:
    """``Dry``/``Rainy`` and ``calm``/``windy``; negative precipitation (a sensor fault) is NULL."""
    windy = wind >= F.lit(WINDY_FROM_MS)
    calm = wind < F.lit(WINDY_FROM_MS)
    dry = precipitation == F.lit(0.0)
    rainy = precipitation > F.lit(0.0)
    return (F.when(dry & calm, "Dry and calm")
            .when(dry & windy, "Dry and windy")
            .when(rainy & calm, "Rainy and calm")
            .when(rainy & windy, "Rainy and windy"))


def nan_to_null(value: Column) -> Column:
    """NaN becomes NULL, so it never sorts above real numbers or lands in a band."""
    return F.when(~F.isnan(value), value)


def rounded_ratio(n: Column, m: Column, digits: int) -> Column:
    """n / m rounded half up to ``digits`` places in exact integer arithmetic:
    floor((2·n·10^d + m) / (2·m)) / 10^d, NULL when m is 0 or NULL. Rounding the double
    quotient instead would send some ties the wrong way (23/40 to 2 places is 0.58)."""
    scale = 10 ** digits
    exact = "decimal(38,0)"
    n, m = n.cast(exact), m.cast(exact)
    num = (n * F.lit(2 * scale) + m).cast(exact)
    den = F.when(m != 0, (m * F.lit(2)).cast(exact)).otherwise(F.lit(1).cast(exact))
    # num - pmod(num, den) is an exact multiple of den, so the decimal quotient is exact.
    quotient = ((num - F.pmod(num, den)).cast(exact) / den).cast("long")
    return F.when(m != 0, quotient.cast("double") / F.lit(float(scale)))


def redact(_: Column | None = None) -> Column:
    """Replace any value, NULL included, with the redaction marker; nothing of the original
    (length, presence) survives."""
    return F.lit(REDACTED)
