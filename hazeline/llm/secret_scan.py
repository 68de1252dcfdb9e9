"""Detect credentials and distinguish widely copied examples from potentially live secrets.

Candidates are matched by regex and hashed, then distinct repositories and owners are counted per hash across the
corpus. A value published by many unrelated owners is assumed to come from documentation, while a value with a single
owner may be live. Everything runs as SQL expressions, and only hashes of the values are shuffled or stored.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, length

from hazeline.folders import materialize
from hazeline.frames import join_without_broadcast
from hazeline.functions.sql import to_columns, literal
from hazeline.llm.corpus import IdSet, select_texts


@dataclass(frozen=True)
class Detector:
    """Regex patterns for one credential type: the prefix `lead`, directly followed by the secret `value`.

    Matches are leftmost and non-overlapping per detector. Matches with a value shorter than `min_length` are dropped.
    """

    kind: str
    value: str
    lead: str = ""
    min_length: int = 1


# Always reported, regardless of ownership.
BASE_DETECTORS = (
    Detector(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        6,
    ),
    Detector("access", r"AKIA[A-Z0-9]{16,}"),
    Detector("hex", r"[0-9a-f]{24,}"),
)

# Reported unless classified as an example or a placeholder.
OWNED_DETECTORS = (
    Detector(
        "vendor",
        r"(?<![\w-])(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[\w-]{16,}",
    ),
    Detector("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}"),
    Detector("url_password", r"[^\s/@]{6,}+(?=@)", r"://[^\s/:@]++:"),
    Detector(
        "private_key",
        r"[A-Za-z0-9+/][A-Za-z0-9+/=\s]{30,}[A-Za-z0-9+/=]",
        r"BEGIN [A-Z ]{0,12}PRIVATE KEY-----\s*+",
    ),
)

DETECTORS = (*BASE_DETECTORS, *OWNED_DETECTORS)

_PLACEHOLDER_PATTERN = (
    "(?i)example|sample|changeme|placeholder|redacted|dummy|your_|xxxxx|^(.)\\1*+$"
)

# Key documents by both id and text, so that spans from rows with a duplicate or null id stay separate.
_ROW_ID_COLUMNS = ("doc_id", "row_key")
_ROW_KEY_EXPR = "xxhash64(CAST(doc_id AS BIGINT), coalesce(CAST(text AS STRING), ''))"


def _matches(detector: Detector) -> str:
    """Build a SQL expression for a detector's matches in `text`.

    Spark doesn't return match positions, so each match records `advance`, the distance from the end of the previous
    match to its own end.
    """
    pattern = literal(f"{detector.lead}({detector.value})")
    parts_expr = f"""arrays_zip(
        regexp_extract_all(text, {pattern}, 0), regexp_extract_all(text, {pattern}, 1), split(text, {pattern}))"""
    matches_expr = f"""transform(filter({parts_expr}, part -> part['0'] IS NOT NULL), (part, turn) -> struct(
        {DETECTORS.index(detector)} AS kind_no, turn AS turn, length(part['2']) + length(part['0']) AS advance,
        length(part['0']) AS match_width, IF(length(part['1']) >= {detector.min_length}, part['1'], NULL) AS value))"""
    return f"IF(text RLIKE {pattern}, {matches_expr}, array())"


def _find_candidate_matches(
    docs: DataFrame, repository_expr: str, owner_expr: str
) -> DataFrame:
    """Return one row per match, plus a sentinel row with a null `kind_no` for each input row."""
    texts_df = select_texts(
        docs,
        f"{_ROW_KEY_EXPR} AS row_key",
        f"{repository_expr} AS repository",
        f"{owner_expr} AS owner",
    )
    matches_expr = f"inline(concat(array(NULL), {', '.join(map(_matches, DETECTORS))}))"
    return texts_df.selectExpr(
        *_ROW_ID_COLUMNS, "repository", "owner", matches_expr
    ).selectExpr(
        "* EXCEPT (value)",
        "length(value) AS width",
        "sha2(value, 256) AS value_sha256",
        f"value RLIKE {literal(_PLACEHOLDER_PATTERN)} AS is_placeholder",
    )


def find_secrets(
    docs: DataFrame,
    repository_expr: str = "xxhash64(text)",
    owner_expr: str = "source",
    min_example_repos: int = 10,
    min_example_owners: int = 5,
) -> DataFrame:
    """Return each row's `doc_id`, `row_key` (a hash of id and text) and `secrets`, sorted by start, then detector.

    Each secret has a `kind`, the value's `start` and exclusive `end` in code points, `match_start` (the start of its
    prefix), `value_sha256`, the number of distinct `repositories` and `owners` containing the value, and a `verdict`:

    - `example` if it meets both the `min_example_repos` and `min_example_owners` thresholds;
    - otherwise `placeholder` if it matches a placeholder pattern, such as `changeme`;
    - otherwise `shared` if it has multiple owners, or `owned` if it has at most one. Both are flagged as `live`.

    `repository_expr` and `owner_expr` are SQL expressions. By default each distinct text counts as one repository, so
    mirrors of a leaked file don't cause its key to be classified as an example. Null repositories and owners aren't
    counted. Null or empty text has no secrets. Rows with a null or duplicate `doc_id` are scanned like any other.
    """
    candidates_df = materialize(
        _find_candidate_matches(docs, repository_expr, owner_expr)
    )
    value_counts_df = (
        candidates_df.filter("value_sha256 IS NOT NULL")
        .groupBy("value_sha256")
        .agg(
            *to_columns(
                "count(DISTINCT repository) AS repositories",
                "count(DISTINCT owner) AS owners",
            )
        )
    )
    matches_df = (
        candidates_df.filter("kind_no IS NOT NULL")
        .drop("repository", "owner")
        .distinct()
    )
    end_expr = "sum(advance) OVER (PARTITION BY doc_id, row_key, kind_no ORDER BY turn ROWS UNBOUNDED PRECEDING) AS end"
    verdict_expr = f"""CASE WHEN repositories >= {min_example_repos} AND owners >= {min_example_owners} THEN 'example'
        WHEN is_placeholder THEN 'placeholder' WHEN owners > 1 THEN 'shared' ELSE 'owned' END AS verdict"""
    classified_df = join_without_broadcast(
        matches_df.selectExpr("*", end_expr), value_counts_df, ["value_sha256"]
    ).selectExpr(
        "*",
        "end - width AS start",
        "end - match_width AS match_start",
        f"array({', '.join(literal(detector.kind) for detector in DETECTORS)})[kind_no] AS kind",
        verdict_expr,
        "verdict IN ('shared', 'owned') AS live",
    )
    secret_expr = "struct(start, kind_no, kind, end, value_sha256, repositories, owners, verdict, live, match_start)"
    reported_df = classified_df.filter(
        f"live OR kind_no < {len(BASE_DETECTORS)}"
    ).selectExpr(*_ROW_ID_COLUMNS, f"{secret_expr} AS secret")
    combined_df = (
        candidates_df.filter("kind_no IS NULL")
        .select(*_ROW_ID_COLUMNS)
        .unionByName(reported_df, allowMissingColumns=True)
    )
    aggregated_df = combined_df.groupBy(*_ROW_ID_COLUMNS).agg(
        *to_columns(
            "sort_array(collect_list(secret)) AS secrets",
            "count_if(secret IS NULL) AS repeats",
        )
    )
    return aggregated_df.selectExpr("*", "explode(sequence(1, repeats))").select(
        *_ROW_ID_COLUMNS, "secrets"
    )


def _redact_spans(text_col: str, replacement: str) -> str:
    """Build a SQL expression that replaces each span in `holes` with `replacement`. Spans must be sorted and disjoint.

    Locating a code point requires a scan from the start of the string, so the segments between spans are extracted
    from short chunks instead of the full text.
    """
    chunk_size = 1024
    starts_expr = "concat(array(0L), holes.end)"
    ends_expr = f"concat(holes.start, array(length({text_col})))"
    chunks_expr = f"slice(chunks, INT(a DIV {chunk_size} + 1), INT(b DIV {chunk_size} - a DIV {chunk_size} + 1))"
    segment_expr = f"substring(array_join({chunks_expr}, ''), INT(a % {chunk_size} + 1), INT(b - a))"
    redacted_expr = f"array_join(zip_with({starts_expr}, {ends_expr}, (a, b) -> {segment_expr}), {literal(replacement)})"
    return f"transform(array(regexp_extract_all({text_col}, '(?s).{{1,{chunk_size}}}', 0)), chunks -> {redacted_expr})[0]"


def redact_secrets(
    docs: DataFrame, findings_df: DataFrame, replacement: str = "<SECRET>"
) -> DataFrame:
    """Replace the live secrets reported by `find_secrets` with `replacement`, keeping all rows and columns of `docs`.

    Overlapping or adjacent secrets are merged into one replacement, and `n_chars` is recomputed if present. Examples,
    placeholders and null text are left unchanged. Only affected rows are joined to their spans.
    """
    join_keys = ("row_key", "row_no")
    row_id_expr = "coalesce(BIGINT(doc_id), 0) AS row_no"
    live_spans_df = (
        findings_df.selectExpr("*", row_id_expr, "inline(secrets)")
        .filter("live")
        .select(*join_keys, "start", "end")
        .distinct()
    )
    window_spec = "PARTITION BY row_key, row_no ORDER BY start, end"
    prev_max_end_expr = f"max(end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    merged_spans_df = materialize(
        live_spans_df.selectExpr("*", f"start > {prev_max_end_expr} AS opens")
        .selectExpr("*", f"count_if(opens) OVER ({window_spec}) AS hole_no")
        .groupBy(*join_keys, "hole_no")
        .agg(*to_columns("struct(min(start) AS start, max(end) AS end) AS hole"))
        .groupBy(*join_keys)
        .agg(*to_columns("sort_array(collect_list(hole)) AS holes"))
    )
    affected_keys = IdSet(merged_spans_df.select("row_key"))
    keyed_df = docs.selectExpr(
        "struct(*) AS row", f"{_ROW_KEY_EXPR} AS row_key", row_id_expr
    )
    redacted_text = expr(
        f"IF(holes IS NULL, row.text, {_redact_spans('row.text', replacement)})"
    )
    joined_df = join_without_broadcast(
        affected_keys.keep(keyed_df, "row_key"), merged_spans_df, join_keys, "left"
    )
    redacted_df = joined_df.select(
        col("row").withField("text", redacted_text).alias("row")
    ).select("row.*")
    if "n_chars" in docs.columns:
        redacted_df = redacted_df.withColumn(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return affected_keys.drop(keyed_df, "row_key").select("row.*").union(redacted_df)
