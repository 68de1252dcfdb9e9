"""SQL expressions for measurements: null handling, rounding, thresholds and wind directions."""

from collections.abc import Iterable

from hazeline.functions.sql import total
from hazeline.schema import POLLUTED_PM2_5, RAINY_DAY_MM

WIND_SECTORS = 16


def nan_to_null(value: str) -> str:
    """Replace NaN with null, since Spark orders NaN above every number."""
    return f"nanvl({value}, double(NULL))"


def count_null_cells(columns: Iterable[str]) -> str:
    """Count the nulls across the given columns of a row."""
    return total(f"int({column} IS NULL)" for column in columns)


def round_stable(value: str, decimals: int = 9) -> str:
    """Round off floating-point error so that summation order can't affect a comparison."""
    return f"(rint(({value}) * 1e{decimals}) / 1e{decimals})"


def export_rounded(value: str) -> str:
    """Round to two decimals by scaling and rounding half to even: 0.125 becomes 0.12 and 1.015 becomes 1.01."""
    return f"if(abs({value}) < 1e15, rint({round_stable(value)} * 100) / 100, {value})"


def percentage(numerator: str, denominator: str) -> str:
    """Express a ratio as a percentage; null if the denominator is 0."""
    return f"try_divide(100D * {numerator}, {denominator})"


def is_rainy(precipitation: str = "precipitation_sum") -> str:
    """Check whether daily precipitation meets the rainy-day threshold."""
    return f"{round_stable(precipitation)} >= {RAINY_DAY_MM}"


def is_polluted(pm2_5: str = "pm2_5_mean") -> str:
    """Check whether mean PM2.5 exceeds the pollution threshold."""
    return f"{round_stable(pm2_5)} > {POLLUTED_PM2_5}"


def quantile(value: str, probability: float) -> str:
    """Aggregate a small group to its exact quantile, interpolating linearly at zero-based rank (n - 1) * probability.

    For one day of values, sorting a list is much cheaper than the per-group hash table that `percentile` builds.
    """
    rank = f"((count({value}) - 1) * {probability}D)"
    lower, upper = (
        f"get(sort_array(collect_list({value})), int({round_fn}({rank})))"
        for round_fn in ("floor", "ceil")
    )
    return f"{lower} + ({upper} - {lower}) * ({rank} - floor({rank}))"


def circular_mean(direction: str) -> str:
    """Aggregate directions to the angle of their mean unit vector in [0, 360); null if they cancel out."""
    east = f"avg(sin(radians({direction})))"
    north = f"avg(cos(radians({direction})))"
    angle = round_stable(f"degrees(atan2({east}, {north}))")
    return f"if(hypot({east}, {north}) >= 1e-9, abs(pmod({angle}, 360)), NULL)"


def wind_sector(direction: str, sectors: int = WIND_SECTORS) -> str:
    """Bin a direction into compass sectors, numbered clockwise with sector 0 centred on north."""
    width = 360 / sectors
    return f"int(pmod(floor(({direction} + {width / 2}D) / {width}D), {sectors}))"
