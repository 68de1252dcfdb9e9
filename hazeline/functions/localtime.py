"""SQL expressions for local dates, hours and formatted timestamps.

Everything is computed from epoch seconds, so results don't depend on the session time zone. A zone is either a fixed
offset such as `+07:00` or an IANA name.
"""

import re
from datetime import datetime, timedelta, timezone
from zoneinfo import ZoneInfo

from hazeline.functions.sql import literal

LOCAL_ZONE = "+07:00"
LOCAL_ZONE_NAME = "Asia/Ho_Chi_Minh"
REPORT_YEAR = 2024

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_HOUR = SECONDS_PER_HOUR * 1_000_000

WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")


def _parse_fixed_offset(zone: str) -> int | None:
    """Return the UTC offset in seconds, or None for a named zone."""
    match = re.fullmatch(r"([+-])(\d\d):(\d\d)", zone)
    if match is None:
        return None
    sign, hours, minutes = match.groups()
    return int(sign + hours) * SECONDS_PER_HOUR + int(sign + minutes) * 60


def _local_epoch_seconds(instant: str, zone: str) -> str:
    offset = _parse_fixed_offset(zone)
    if offset is None:
        return f"unix_seconds(from_utc_timestamp({instant}, {literal(zone)}))"
    return f"(unix_seconds({instant}) + {offset})"


def _epoch_seconds_to_date(local_seconds: str) -> str:
    return f"date_from_unix_date(int(floor({local_seconds} / {SECONDS_PER_DAY})))"


def local_date(instant: str = "obs_time", zone: str = LOCAL_ZONE) -> str:
    """Return the local date of a timestamp."""
    return _epoch_seconds_to_date(_local_epoch_seconds(instant, zone))


def local_month(instant: str = "obs_time", zone: str = LOCAL_ZONE) -> str:
    """Return the first day of a timestamp's local month."""
    return month_start(local_date(instant, zone))


def local_hour(instant: str = "obs_time", zone: str = LOCAL_ZONE) -> str:
    """Return the local hour of day, from 0 to 23."""
    return f"int(pmod({_local_epoch_seconds(instant, zone)}, {SECONDS_PER_DAY}) DIV {SECONDS_PER_HOUR})"


def date_in_zone(instant: str, zone_column: str) -> str:
    """Return the local date of a timestamp using a per-row time zone."""
    return _epoch_seconds_to_date(
        f"unix_seconds(from_utc_timestamp({instant}, {zone_column}))"
    )


def day_start(day: str, zone_column: str) -> str:
    """Return the timestamp at which a local date starts. `zone_column` is a SQL expression."""
    return f"to_utc_timestamp(timestamp_seconds(unix_date({day}) * {SECONDS_PER_DAY}L), {zone_column})"


def time_text(instant: str = "obs_time", zone: str = LOCAL_ZONE) -> str:
    """Format a timestamp with second precision and its UTC offset, e.g. `2024-03-05 14:00:00+07:00`."""
    local_seconds = _local_epoch_seconds(instant, zone)
    suffix = literal(zone)
    if _parse_fixed_offset(zone) is None:
        offset_minutes = f"(({local_seconds} - unix_seconds({instant})) DIV 60)"
        suffix = f"format_string('%s%02d:%02d', if({offset_minutes} < 0, '-', '+'), abs({offset_minutes}) DIV 60, abs({offset_minutes}) % 60)"
    return f"concat(string(timestampadd(SECOND, {local_seconds}, TIMESTAMP_NTZ '1970-01-01 00:00:00')), {suffix})"


def time_bucket(instant: str = "obs_time", hours: int = 1) -> str:
    """Return the index of the epoch-aligned bucket of `hours` hours that contains a timestamp."""
    return f"floor(unix_seconds({instant}) / {hours * SECONDS_PER_HOUR})"


def hour_start(hour_bucket: str) -> str:
    """Return the start timestamp of a one-hour `time_bucket`."""
    return f"timestamp_seconds({hour_bucket} * {SECONDS_PER_HOUR})"


def add_hours(instant: str, hours: int) -> str:
    """Add elapsed hours to a timestamp, regardless of DST or other offset changes."""
    return f"timestamp_micros(unix_micros({instant}) + {hours * MICROS_PER_HOUR}L)"


def hours_between(start: str, end: str) -> str:
    """Return the fractional hours elapsed between two timestamps."""
    return f"((unix_micros({end}) - unix_micros({start})) / {MICROS_PER_HOUR})"


def month_start(day: str = "obs_date") -> str:
    """Truncate a date to the first day of its month."""
    return f"trunc({day}, 'MONTH')"


def week_end(day: str = "obs_date") -> str:
    """Return the Sunday that ends a date's Monday-to-Sunday week."""
    return f"date_add({day}, 6 - weekday({day}))"


def month_label(day: str) -> str:
    """Format a date as a chart label such as `02/2024`."""
    return f"date_format({day}, 'MM/yyyy')"


def year_hours(year: int = REPORT_YEAR, zone: str = LOCAL_ZONE) -> range:
    """Return the start of every hour in a local year, as epoch seconds."""
    offset = _parse_fixed_offset(zone)
    tz = ZoneInfo(zone) if offset is None else timezone(timedelta(seconds=offset))
    start, end = (
        int(datetime(y, 1, 1, tzinfo=tz).timestamp()) for y in (year, year + 1)
    )
    return range(start, end, SECONDS_PER_HOUR)


def hour_index(instant: str, hours: range) -> str:
    """Return the zero-based index of a timestamp in `hours`; null unless it matches one exactly."""
    elapsed_micros = f"(unix_micros({instant}) - {hours.start * 1_000_000}L)"
    in_range = (
        f"{elapsed_micros} >= 0 AND {elapsed_micros} < {len(hours) * MICROS_PER_HOUR}L"
    )
    return f"if({in_range} AND {elapsed_micros} % {MICROS_PER_HOUR} = 0, int({elapsed_micros} DIV {MICROS_PER_HOUR}), NULL)"
