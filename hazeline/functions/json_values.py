"""Strictly typed accessors for JSON documents stored as VARIANT values."""

from hazeline.functions.sql import literal


def parse_with_sentinel(text: str) -> str:
    """Parse `text` wrapped in the JSON array `[text, "<md5 of text>"]`.

    Spark's parser stops after the first value and ignores trailing content. Finding the sentinel hash as the second
    element proves that there is none.
    """
    return f"""try_parse_json(concat('[', {text}, ',"', md5({text}), '"]'))"""


def extract_json_document(parsed: str, text: str) -> str:
    """Extract the document from a `parse_with_sentinel` result; null unless `text` is exactly one JSON value."""
    return f"if(try_variant_get({parsed}, '$[1]', 'STRING') = md5({text}), variant_get({parsed}, '$[0]'), NULL)"


def get_json_field(document: str, path: str) -> str:
    """Get the value at a dotted path. The result is SQL null only for a missing path, not for a JSON null."""
    return f"try_variant_get({document}, {literal('$.' + path)})"


def is_object(value: str) -> str:
    """Check whether a value is a JSON object."""
    return f"({object_to_map(value)} IS NOT NULL)"


def object_to_map(value: str) -> str:
    """Cast a JSON object to a map; null for any other type."""
    return f"try_cast({value} AS MAP<STRING, VARIANT>)"


def as_string(value: str) -> str:
    """Cast a JSON string to STRING; null for any other type."""
    return f"if(schema_of_variant({value}) = 'STRING', string({value}), NULL)"


def as_integer(value: str) -> str:
    """Cast a JSON integer to BIGINT; null for anything else, including `"5"` and `5.5`."""
    return f"if(schema_of_variant({value}) = 'BIGINT', bigint({value}), NULL)"


def as_number(value: str) -> str:
    """Cast any JSON number to DOUBLE; null for any other type."""
    return f"if(schema_of_variant({value}) RLIKE '^(BIGINT|DECIMAL|DOUBLE)', double({value}), NULL)"
