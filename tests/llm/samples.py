"""Small test corpora and helpers. All texts are synthetic."""

from collections.abc import Iterable
from functools import cache
from itertools import accumulate
from random import Random
from string import ascii_lowercase

from pyspark.sql import DataFrame, SparkSession

from hazeline.folders import materialize

# Column names that operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = "kept size shard slot start seed content row row_key chosen_id component_id draw label language a.b".split()


@cache
def _build_vocabulary(letters: str) -> tuple[list[str], list[float]]:
    rng = Random(letters)
    words = ["".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(3000)]
    return words, list(accumulate(1 / rank for rank in range(3, 3003)))


def prose(seed: int, words: int = 120, letters: str = "aeioubdgklmnprst") -> str:
    """Generate random text with Zipf-like word frequencies."""
    vocabulary, cum_weights = _build_vocabulary(letters)
    return " ".join(Random(seed).choices(vocabulary, cum_weights=cum_weights, k=words))


def gibberish(seed: int) -> str:
    """Generate words of random lowercase letters, with the same word lengths as `prose`."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(ascii_lowercase, k=len(word)))
        for word in prose(seed).split()
    )


LONG_TEXT = prose(0, 400_000)

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "one"),
    (5, prose(5)),
    (5, prose(5)),
    (None, prose(6)),
    (None, None),
    (-(2**63), "ünï 語 \U0001f600 \x00"),
    (2**63 - 1, LONG_TEXT),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add `CONFLICTING_COLUMNS`, which must not affect any operator's result."""
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text[, lang[, source]]) rows, adding the conflicting columns."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    df = spark.createDataFrame(
        padded_rows, "doc_id BIGINT, text STRING, lang STRING, source STRING"
    )
    return materialize(
        with_conflicting_columns(
            df.selectExpr("*", "BIGINT(length(text)) AS n_chars")
        ).coalesce(3)
    )


def reference_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component."""
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}
