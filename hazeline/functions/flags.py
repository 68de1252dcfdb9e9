"""SQL expressions for quality flags.

Output tables store flags as rule ids joined by `; `. Hourly rows carry them through shuffles as an integer bitmask
with one bit per rule, which daily rollups aggregate with `bit_or`.
"""

from collections.abc import Sequence

from hazeline.functions.sql import array_of, literal, total

SEPARATOR = "'; '"
MAX_FLAGS = 63


def pack_flags(conditions: Sequence[str]) -> str:
    """Build a bitmask whose n-th bit is set if the n-th condition is true."""
    if len(conditions) > MAX_FLAGS:
        raise ValueError(
            f"A rule set holds at most {MAX_FLAGS} rules, not {len(conditions)}"
        )
    return total(
        f"if({condition}, {1 << position}L, 0L)"
        for position, condition in enumerate(conditions)
    )


def has_flag(bits: str, position: int) -> str:
    """Check whether the bit for the rule at `position` is set."""
    return f"({bits} & {1 << position}L) != 0"


def format_flags(bits: str, rule_ids: Sequence[str], sort: bool = False) -> str:
    """Format a bitmask as a delimited string of rule ids, in rule order or sorted if `sort` is set."""
    ordered_ids = sorted(rule_ids) if sort else rule_ids
    flag_exprs = [
        f"if({has_flag(bits, rule_ids.index(rule_id))}, {literal(rule_id)}, NULL)"
        for rule_id in ordered_ids
    ]
    return f"concat_ws({', '.join([SEPARATOR, *flag_exprs])})"


def split_flags(flags: str) -> str:
    """Split a flag string into an array of rule ids."""
    return f"array_remove(split({flags}, {SEPARATOR}), '')"


def join_sorted_distinct(ids: str) -> str:
    """Deduplicate and sort a string array, then join it with the flag separator."""
    return f"array_join(sort_array(array_distinct({ids})), {SEPARATOR})"


def combine_flags(*flag_exprs: str) -> str:
    """Return the sorted union of several flag strings within a row, treating null as empty."""
    return join_sorted_distinct(
        split_flags(f"concat_ws({SEPARATOR}, {array_of(flag_exprs)})")
    )


def union_flags(flags: str = "qa_flags") -> str:
    """Aggregate a group's flag strings into their sorted union."""
    return join_sorted_distinct(
        split_flags(f"concat_ws({SEPARATOR}, collect_set({flags}))")
    )
