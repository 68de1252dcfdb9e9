"""Test helpers for building small input tables and reading output files."""

import csv
import itertools
import json
import os
from datetime import UTC, date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from hazeline.schema import TABLE_SCHEMAS

NAN = float("nan")
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEATHER_HEADER = "time,temp,prcp,wspd,wdir,pres"
AIR_HEADER = "time,pm10,pm2_5,uv_index,ozone,carbon_monoxide"

_LOCAL_TZ = timezone(7 * HOUR)
_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "ARRAY<DOUBLE>": pa.list_(pa.float64()),
    "ARRAY<STRING>": pa.list_(pa.string()),
}
_id_counter = itertools.count(1)


def parse_local_time(local_time: str) -> datetime:
    """Parse a local time such as `2024-03-05 14:00` into a UTC datetime."""
    return datetime.fromisoformat(local_time).replace(tzinfo=_LOCAL_TZ).astimezone(UTC)


def _make_reading(time: str | datetime, defaults: dict, changes: dict) -> dict:
    timestamp = parse_local_time(time) if isinstance(time, str) else time
    return (
        {
            "seq": next(_id_counter),
            "station_id": 1,
            "obs_time": timestamp,
            "received_at": timestamp,
        }
        | defaults
        | changes
    )


def weather(time: str | datetime, **changes) -> dict:
    """Build a weather reading from valid defaults, overridden by `changes`. Arrival order (`seq`) follows call order."""
    return _make_reading(
        time, {"temp": 25, "prcp": 0, "wspd": 5, "wdir": 90, "pres": 1000}, changes
    )


def air(time: str | datetime, **changes) -> dict:
    """Build an air quality reading from valid defaults, overridden by `changes`."""
    return _make_reading(
        time,
        {"pm10": 200, "pm2_5": 20, "uv_index": 0, "ozone": 30, "carbon_monoxide": 300},
        changes,
    )


def make_archive_row(day: str | date, **measures) -> dict:
    """Build a daily archive row. Omitted measures are null."""
    return {
        "station_id": 1,
        "obs_date": date.fromisoformat(day) if isinstance(day, str) else day,
    } | measures


def make_station(
    station_id: int,
    latitude: float | None = None,
    longitude: float | None = None,
    **extra_fields,
) -> dict:
    """Build a row for the stations table."""
    return {
        "station_id": station_id,
        "latitude": latitude,
        "longitude": longitude,
    } | extra_fields


def make_download(*lines: str, **changes) -> dict:
    """Build a row for a downloaded weather CSV file containing the given lines."""
    metadata = {
        "file_id": next(_id_counter),
        "station_id": 1,
        "dataset": "weather",
        "file_name": "download.csv",
    }
    return metadata | {"csv_text": "\n".join(lines)} | changes


def make_response(start: str, values: list, **changes) -> dict:
    """Build an hourly API response row that uses `values` for all five measures."""
    start_s = int(parse_local_time(start).timestamp())
    metadata = {
        "response_id": next(_id_counter),
        "station_id": 1,
        "fetched_at": parse_local_time("2025-01-01 00:00"),
    }
    time_axis = {
        "start_s": start_s,
        "end_s": start_s + 3600 * len(values),
        "interval_s": 3600,
    }
    measure_arrays = dict.fromkeys(
        ("pm10", "pm2_5", "uv_index", "ozone", "carbon_monoxide"), values
    )
    return metadata | time_axis | measure_arrays | changes


def report(name: str, content: dict | str | None, **changes) -> dict:
    """Build a row for a stored JSON report file."""
    metadata = {
        "file_id": next(_id_counter),
        "run_id": 1,
        "station_id": 1,
        "written_at": parse_local_time("2025-01-01 00:00"),
    }
    text = json.dumps(content) if isinstance(content, dict) else content
    return metadata | {"file_path": f"reports/{name}", "json_text": text} | changes


def add_file(folder: str | Path, table: str, rows: list[dict]) -> None:
    """Append rows to a table as a new Parquet part file."""
    column_defs = (column.split() for column in TABLE_SCHEMAS[table].split(", "))
    schema = pa.schema((name, _ARROW_TYPES[sql_type]) for name, sql_type in column_defs)
    table_dir = Path(folder, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    part_index = len(list(table_dir.iterdir()))
    staging_path = table_dir / "_landing.parquet"
    pq.write_table(pa.Table.from_pylist(rows, schema), staging_path)
    # Streaming sources order files by modification time, so offset it to avoid ties between consecutive writes.
    mtime = staging_path.stat().st_mtime + part_index
    os.utime(staging_path, (mtime, mtime))
    staging_path.rename(table_dir / f"part-{part_index}.parquet")


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write input tables into a folder and return its path."""
    for table, rows in tables.items():
        add_file(folder, table, rows)
    return str(folder)


def read_csv_rows(*path_parts: str) -> list[dict]:
    """Read the rows of all CSV files in a folder, in file name order."""
    rows = []
    for path in sorted(Path(*path_parts).glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def read_json_report(folder: str, station_id: int, name: str) -> dict:
    """Read the named JSON report for a station. Exactly one file must match."""
    (path,) = Path(folder, f"station_id={station_id}", f"report={name}").glob("*.json")
    return json.loads(path.read_text(encoding="utf-8"))
