"""US Air Quality Index (AQI) for particulate matter, using the 2024 breakpoints."""

# Breakpoints per category: AQI range, 24-hour PM2.5 range in tenths of ug/m3, and 24-hour PM10 range in ug/m3.
CATEGORIES = {
    "good": ((0, 50), (0, 90), (0, 54)),
    "moderate": ((51, 100), (91, 354), (55, 154)),
    "unhealthy_for_sensitive_groups": ((101, 150), (355, 554), (155, 254)),
    "unhealthy": ((151, 200), (555, 1254), (255, 354)),
    "very_unhealthy": ((201, 300), (1255, 2254), (355, 424)),
    "hazardous": ((301, 500), (2255, 3254), (425, 604)),
}


def _pollutant_subindex(concentration: str, pollutant_idx: int) -> str:
    """Linearly interpolate the sub-index of a truncated concentration, extrapolating beyond the top category."""
    cases = []
    for ranges in reversed(CATEGORIES.values()):
        (aqi_low, aqi_high), (conc_low, conc_high) = ranges[0], ranges[pollutant_idx]
        cases.append(
            f"WHEN {concentration} >= {conc_low} THEN {aqi_low} + ({concentration} - {conc_low}) * {aqi_high - aqi_low} / {conc_high - conc_low}"
        )
    return f"floor(CASE {' '.join(cases)} END + 0.5D)"


def health_index(pm2_5: str = "pm2_5_mean", pm10: str = "pm10_mean") -> str:
    """Compute the daily AQI as the higher of the two sub-indices; null if both means are missing or negative."""
    return f"greatest({_pollutant_subindex(f'floor({pm2_5} * 10 + 1e-9)', 1)}, {_pollutant_subindex(f'floor({pm10})', 2)})"


def health_category(aqi: str) -> str:
    """Map an AQI value to its category name."""
    cases = (
        f"WHEN {aqi} >= {aqi_low} THEN '{name}'"
        for name, ((aqi_low, _), *_) in reversed(CATEGORIES.items())
    )
    return f"CASE {' '.join(cases)} END"
