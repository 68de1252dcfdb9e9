"""SQL expressions for parsing fields, numbers and timestamps from CSV text."""

from hazeline.functions.sql import literal

# Strings treated as missing values, matching the pandas defaults.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Matches a comma and the following field, which may start with a quoted section.
_FIELD_PATTERN = literal(r'\G,("[^"]*+(?:""[^"]*+)*+"?[^,]*+|[^,]*+)')

# Given one field per line, matches the opening quote, then each segment up to an escaped ("") or closing quote.
_QUOTING_PATTERN = literal(r'(?<=\n)"|\G([^"\n]*+)"("?)')

_NUMBER_PATTERN = literal(r"\A[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\z")
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIMESTAMP_PATTERN = literal(
    rf"\A(?!0000)\d{{4}}-\d\d-\d\d[ T]{_HOUR_MINUTE_PATTERN}:[0-5]\d(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?\z"
)


def split_fields(line: str) -> str:
    """Split a CSV line into fields, stripping enclosing double quotes."""
    newline_delimited = (
        rf"regexp_replace(concat(',', {line}), {_FIELD_PATTERN}, '\n$1')"
    )
    unquoted = (
        f"substring(regexp_replace({newline_delimited}, {_QUOTING_PATTERN}, '$1$2'), 2)"
    )
    return (
        rf"""if(contains({line}, '"'), split({unquoted}, '\n'), split({line}, ','))"""
    )


def parse_number(cell: str) -> str:
    """Parse a finite number in decimal or scientific notation, else null. A plain cast would accept `1d` and `inf`."""
    value = f"if({cell} RLIKE {_NUMBER_PATTERN}, try_cast({cell} AS DOUBLE), NULL)"
    # Modulo infinity preserves finite values and turns infinite ones into NaN, so the cell is parsed only once.
    return f"nanvl({value} % double('inf'), double(NULL))"


def is_missing_token(cell: str) -> str:
    """Check whether a cell is empty or a missing-value token."""
    return f"{cell} IN ({', '.join(map(literal, MISSING_TOKENS))})"


def extract_date_text(ts_text: str) -> str:
    """Parse the date prefix of a timestamp string."""
    return f"try_cast(left({ts_text}, 10) AS DATE)"


def extract_offset_text(ts_text: str) -> str:
    """Extract the UTC offset suffix of a timestamp string, i.e. everything after the seconds."""
    return f"substring({ts_text}, 20)"


def parse_timestamp(ts_text: str) -> str:
    """Parse `YYYY-MM-DD HH:MM:SS` with an optional `Z` or offset suffix (default UTC); null if invalid."""

    def parse_two_digits(start: int) -> str:
        return f"int(substring({ts_text}, {start}, 2))"

    local_seconds = f"unix_date({extract_date_text(ts_text)}) * 86400L + {parse_two_digits(12)} * 3600 + {parse_two_digits(15)} * 60 + {parse_two_digits(18)}"
    offset_seconds = f"if(substring({ts_text}, 20, 1) = '-', -60, 60) * ({parse_two_digits(21)} * 60 + {parse_two_digits(24)})"
    return f"if({ts_text} RLIKE {_TIMESTAMP_PATTERN}, timestamp_seconds({local_seconds} - if(length({ts_text}) > 20, {offset_seconds}, 0)), NULL)"
