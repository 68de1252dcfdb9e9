"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

Each distinct shingle set is added to the posting list of every (coordinate, value) pair in its signature, and two sets
are candidates if they collide in at least `matches` lists. As in DivideSkip (Li, Lu and Lu, 2008), a set's lists are
sorted by ascending length and only a prefix is merged, since every candidate must appear in that prefix. Longer lists,
such as those from common passages, are skipped and only probed to complete a candidate's collision count.

Lists are merged in two passes, so that the cost of a large duplicate cluster is linear rather than quadratic in its
size. The first pass compares each member with the list's head (its smallest `doc_id`), which connects most clusters.
The second skips pairs that are already connected and compares the rest in bounded-size tiles, so no link that would
change a connected component is missed.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hazeline.folders import materialize
from hazeline.frames import join_without_broadcast, repartition_and_group
from hazeline.functions.sql import to_columns
from hazeline.llm.arrays import (
    ragged_to_lists,
    strings_to_ragged,
    find_words,
    hash_words,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    slices,
    lists_to_ragged,
)
from hazeline.llm.corpus import (
    IdSet,
    map_texts,
    deduplicate_by_id,
    assign_component_ids,
    select_texts,
)

# A posting list ID packs the MinHash value into the high bits and the coordinate index into this many low bits.
_COORDINATE_BITS = 7

# A tile pairs two blocks of a posting list. These are approximate limits on a block's members and shingles.
_BLOCK_MEMBERS = 1024
_SHINGLES_PER_BLOCK = 2_000_000
_TILE_KEYS = ("list_id", "left_block", "right_block")

# Chosen so that arrays of batch size x coordinates fit in the CPU cache.
_SHINGLE_BATCH_SIZE = 1024
_PAIR_BATCH_SIZE = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria: a Jaccard similarity of at least `percent` percent on `shingle_words`-word shingles.

    The false-negative rate is at most `miss_rate` for pairs exactly at the threshold, and far lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 96
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        if not (
            self.shingle_words > 0
            and 0 < self.percent <= 100
            and 0 < self.coordinates <= 1 << _COORDINATE_BITS
        ):
            raise ValueError(f"{self} is out of range")

    @property
    def matches(self) -> int:
        """The highest collision threshold that keeps the false-negative rate within `miss_rate`."""
        n, p = self.coordinates, self.percent / 100
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return max(sum(prob <= self.miss_rate for prob in binomial_cdf), 1)


def _iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes. Non-blank text under `width` words is one shingle."""
    data, offsets = strings_to_ragged(pc.ascii_lower(texts))
    starts, ends, word_offsets = find_words(data, offsets)
    word_counts = np.diff(word_offsets)
    # Zero-pad after each text so that a short text's shingle doesn't extend into the next one.
    word_hashes = np.insert(
        hash_words(data, starts, ends), np.repeat(word_offsets[1:], width), 0
    )
    shingles = np.zeros(len(word_hashes) - width, np.uint64)
    for shift in range(width):
        shingles = mix64(shingles + word_hashes[shift : shift + len(shingles)])
    for start, count in zip(
        (word_offsets[:-1] + width * np.arange(len(word_counts))).tolist(),
        word_counts.tolist(),
    ):
        doc_shingles = np.sort(
            shingles[start : start + max(count - width + 1, min(count, 1))]
        )
        yield np.concatenate(
            [doc_shingles[:1], doc_shingles[1:][doc_shingles[1:] != doc_shingles[:-1]]]
        )


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield each document's shingle count, shingle set digest and MinHash posting list IDs."""
    coordinates = np.arange(similarity.coordinates, dtype=np.uint64)
    permutations = (mix64(coordinates + 1) | 1)[:, None]
    for batch in slices(batches):
        shingle_sets = list(_iter_shingle_sets(batch["text"], similarity.shingle_words))
        signatures = np.full(
            (len(shingle_sets), len(coordinates)), np.iinfo(np.uint64).max, np.uint64
        )
        for signature, shingles in zip(signatures, shingle_sets):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                min_hashes = (
                    permutations * shingles[start : start + _SHINGLE_BATCH_SIZE]
                ).min(axis=1)
                np.minimum(signature, min_hashes, out=signature)
        list_ids = (signatures << _COORDINATE_BITS | coordinates).view(np.int64)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                "set_digest": [
                    hashlib.sha256(shingles).digest()[:16] for shingles in shingle_sets
                ],
                "lists": ragged_to_lists(
                    list_ids.ravel(),
                    np.arange(len(shingle_sets) + 1) * len(coordinates),
                ),
            }
        )


def _compute_shingle_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        shingle_sets = list(_iter_shingle_sets(batch["text"], width))
        shingles = ragged_to_lists(
            np.concatenate(shingle_sets).view(np.int64),
            lengths_to_offsets(
                np.array([len(doc_shingles) for doc_shingles in shingle_sets])
            ),
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": shingles})


def _find_shared_buckets(signatures: DataFrame, min_matches: int) -> DataFrame:
    """Return documents that share at least `min_matches` posting lists with others, with those `lists` shortest first."""
    postings = signatures.selectExpr("doc_id", "explode(lists) AS list_id")
    list_sizes = postings.groupBy("list_id").count().filter("count > 1")
    sorted_lists = to_columns(
        "sort_array(collect_list(struct(count, list_id))).list_id AS lists"
    )
    shared = (
        join_without_broadcast(postings, list_sizes, ["list_id"])
        .groupBy("doc_id")
        .agg(*sorted_lists)
    )
    return join_without_broadcast(
        shared.filter(f"size(lists) >= {min_matches}"),
        signatures.select("doc_id", "n_shingles"),
        ["doc_id"],
    )


def _join_pair_attributes(
    pairs: DataFrame, attributes: DataFrame, column: str
) -> DataFrame:
    for side in ("target", "source"):
        pairs = join_without_broadcast(
            pairs,
            attributes.selectExpr(f"doc_id AS {side}", f"{column} AS {side}_{column}"),
            [side],
        )
    return pairs


def _build_prefix_postings(members: DataFrame, min_matches: int) -> DataFrame:
    """Return the postings in each document's prefix, joined with their list's `head`. Heads themselves are excluded."""
    prefix_expr = (
        f"explode(slice(lists, 1, size(lists) - {min_matches} + 1)) AS list_id"
    )
    postings = members.selectExpr("doc_id", "n_shingles", prefix_expr)
    heads = postings.groupBy("list_id").agg(*to_columns("min(doc_id) AS head"))
    return join_without_broadcast(postings, heads, ["list_id"]).filter("doc_id != head")


def _find_head_links(
    postings: DataFrame,
    members: DataFrame,
    shingle_sets: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return the verified links between each posting list's members and its head."""
    pairs = postings.selectExpr("doc_id AS source", "head AS target").distinct()
    collision_filter = (
        f"size(array_intersect(source_lists, target_lists)) >= {similarity.matches}"
    )
    candidates = (
        _join_pair_attributes(pairs, members, "lists")
        .filter(collision_filter)
        .select("source", "target")
    )
    jaccard_filter = f"""{100 + similarity.percent}L * size(array_intersect(source_shingles, target_shingles))
        >= {similarity.percent}L * (size(source_shingles) + size(target_shingles))"""
    return (
        _join_pair_attributes(candidates, shingle_sets, "shingles")
        .filter(jaccard_filter)
        .select("source", "target")
    )


def _build_unresolved_tiles(postings: DataFrame) -> DataFrame:
    """Split posting lists that span multiple components into blocks, and replicate each member to its block's tiles.

    A list's largest component gets dedicated blocks, numbered after those of the other members, and these are never
    paired with each other. A list contained in a single component produces no tiles.
    """
    load_expr = f"greatest(n_shingles, {_SHINGLES_PER_BLOCK // _BLOCK_MEMBERS})"
    component_loads = postings.groupBy("list_id", "component_id").agg(
        *to_columns(f"sum({load_expr}) AS load")
    )
    layouts = component_loads.groupBy("list_id").agg(
        *to_columns(
            "max(struct(load, component_id)).component_id AS largest",
            f"ceil((sum(load) - max(load)) / {_SHINGLES_PER_BLOCK}) AS outer_blocks",
            f"ceil(max(load) / {_SHINGLES_PER_BLOCK}) AS inner_blocks",
        )
    )
    block_expr = """IF(component_id = largest, outer_blocks + pmod(xxhash64(doc_id), inner_blocks),
        pmod(xxhash64(doc_id), outer_blocks)) AS block"""
    other_block_expr = "explode(sequence(0, outer_blocks + IF(component_id = largest, 0, inner_blocks) - 1)) AS other"
    replicated = join_without_broadcast(
        postings, layouts.filter("outer_blocks > 0"), ["list_id"]
    ).selectExpr("*", block_expr, other_block_expr)
    tile_key_exprs = (
        "least(block, other) AS left_block",
        "greatest(block, other) AS right_block",
    )
    return replicated.selectExpr(
        "list_id", *tile_key_exprs, "block", "doc_id", "component_id"
    )


def _find_tile_candidates(
    tile: pa.Table, similarity: SimilarityConfig, min_matches: int
) -> pa.Table:
    """Return the tile's members that belong to a candidate pair, with each pair recorded in one member's `partners`.

    To avoid duplicates, a pair is emitted only for the first posting list that both documents share.
    """
    doc_ids, components, sizes, blocks = (
        tile[name].to_numpy()
        for name in ("doc_id", "component_id", "n_shingles", "block")
    )
    list_id, left_block, right_block = (tile[name][0].as_py() for name in _TILE_KEYS)
    list_ids, offsets = lists_to_ragged(tile["lists"])
    indices = (offsets_to_row_indices(offsets), list_ids % (1 << _COORDINATE_BITS))
    shape = (len(doc_ids), similarity.coordinates)
    signatures = np.zeros(shape, np.int64)
    ranks = np.full(shape, similarity.coordinates)
    signatures[indices], ranks[indices] = (
        list_ids,
        np.arange(len(list_ids)) - offsets[indices[0]],
    )
    has_posting = ranks < similarity.coordinates
    is_earlier = ranks < ranks[:, [list_id % (1 << _COORDINATE_BITS)]]

    pair_mask = (
        doc_ids[:, None] < doc_ids
        if left_block == right_block
        else blocks[:, None] < blocks
    )
    size_mask = 100 * sizes[:, None] >= similarity.percent * sizes
    left_rows, right_rows = np.nonzero(
        pair_mask & size_mask & size_mask.T & (components[:, None] != components)
    )
    is_candidate = np.zeros(len(left_rows), bool)
    for start in range(0, len(left_rows), _PAIR_BATCH_SIZE):
        chunk = slice(start, start + _PAIR_BATCH_SIZE)
        collisions = (
            signatures[left_rows[chunk]] == signatures[right_rows[chunk]]
        ) & has_posting[left_rows[chunk]]
        is_candidate[chunk] = (collisions.sum(axis=1) >= min_matches) & ~(
            collisions & is_earlier[left_rows[chunk]]
        ).any(axis=1)
    partner_counts = np.bincount(left_rows[is_candidate], minlength=len(doc_ids))
    partners = ragged_to_lists(
        doc_ids[right_rows[is_candidate]], lengths_to_offsets(partner_counts)
    )
    is_paired = (
        partner_counts + np.bincount(right_rows[is_candidate], minlength=len(doc_ids))
        > 0
    )
    return (
        tile.select([*_TILE_KEYS, "doc_id", "component_id"])
        .append_column("partners", partners)
        .filter(is_paired)
    )


def _verify_tile_candidates(tile: pa.Table, threshold_percent: int) -> pa.Table:
    """Return links between components whose candidates pass the exact Jaccard check. Connected pairs are skipped."""
    shingles, offsets = lists_to_ragged(tile["shingles"])
    partners, partner_offsets = lists_to_ragged(tile["partners"])
    shingle_sets = np.split(shingles.view(np.uint64), offsets[1:-1])
    components = tile["component_id"].to_numpy().copy()
    partner_rows = pc.index_in(partners, tile["doc_id"].combine_chunks()).to_numpy()
    links = []
    for left, right in zip(offsets_to_row_indices(partner_offsets), partner_rows):
        if components[left] != components[right]:
            intersection_size = np.count_nonzero(
                shingle_sets[left].take(
                    shingle_sets[left].searchsorted(shingle_sets[right]), mode="clip"
                )
                == shingle_sets[right]
            )
            if (100 + threshold_percent) * intersection_size >= threshold_percent * (
                len(shingle_sets[left]) + len(shingle_sets[right])
            ):
                links.append((components[left], components[right]))
                components[components == components[right]] = components[left]
    sources, targets = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"source": sources, "target": targets})


def _find_remaining_links(
    postings: DataFrame,
    members: DataFrame,
    shingle_sets: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return the verified links between the components currently assigned to the documents in `postings`."""
    tiles = join_without_broadcast(
        _build_unresolved_tiles(postings), members, ["doc_id"]
    )
    min_matches = similarity.matches
    schema = f"{tiles.select(*_TILE_KEYS, 'doc_id', 'component_id').schema.toDDL()}, partners ARRAY<BIGINT>"
    candidates = repartition_and_group(tiles, *_TILE_KEYS).applyInArrow(
        lambda tile: _find_tile_candidates(tile, similarity, min_matches), schema
    )
    return repartition_and_group(
        join_without_broadcast(candidates, shingle_sets, ["doc_id"]), *_TILE_KEYS
    ).applyInArrow(
        lambda tile: _verify_tile_candidates(tile, similarity.percent),
        "source BIGINT, target BIGINT",
    )


def _with_component_id(
    df: DataFrame, components: DataFrame, join_key: str
) -> DataFrame:
    """Add `component_id` by left-joining `join_key` to `member`, falling back to the key itself for unmatched rows."""
    joined = join_without_broadcast(
        df, components.withColumnRenamed("member", join_key), [join_key], "left"
    )
    return joined.selectExpr(
        *df.columns, f"coalesce(component_id, {join_key}) AS component_id"
    )


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster documents into connected components by the Jaccard similarity of their word shingles.

    Text is split on ASCII whitespace, and A to Z are lowercased. Every link is verified against the full sets of 64-bit
    shingle hashes. Returns one row per document with `doc_id`, `n_shingles`, `component_id` (the smallest `doc_id` in
    its component) and `kept` (whether `doc_id` equals `component_id`).

    Text shorter than the shingle width forms a single shingle. Null or blank text has no shingles and is never linked.
    Rows with a null `doc_id` are dropped, and rows sharing a `doc_id` are deduplicated, keeping the greatest text.
    """
    texts = deduplicate_by_id(select_texts(docs))
    schema = "doc_id BIGINT, n_shingles BIGINT, set_digest BINARY, lists ARRAY<BIGINT>"
    signatures = materialize(
        map_texts(texts, partial(_compute_signatures, similarity=similarity), schema)
    )
    representatives = (
        signatures.filter("n_shingles > 0")
        .groupBy("set_digest")
        .agg(*to_columns("min(doc_id) AS leader"))
    )
    exact_groups = materialize(
        join_without_broadcast(
            signatures.drop("lists"), representatives, ["set_digest"], "left"
        ).drop("set_digest")
    )
    duplicate_or_empty_ids = IdSet(
        exact_groups.filter("leader IS DISTINCT FROM doc_id").select("doc_id")
    )

    members = materialize(
        _find_shared_buckets(
            duplicate_or_empty_ids.drop(signatures), similarity.matches
        )
    )
    compute_shingles = partial(_compute_shingle_batches, width=similarity.shingle_words)
    shingle_sets = materialize(
        map_texts(
            IdSet(members.select("doc_id")).keep(texts),
            compute_shingles,
            "doc_id BIGINT, shingles ARRAY<BIGINT>",
        )
    )
    postings = materialize(_build_prefix_postings(members, similarity.matches))
    initial_components = materialize(
        assign_component_ids(
            materialize(_find_head_links(postings, members, shingle_sets, similarity)),
            "member",
        )
    )
    remaining_links = materialize(
        _find_remaining_links(
            _with_component_id(postings, initial_components, "doc_id"),
            members,
            shingle_sets,
            similarity,
        )
    )

    with_representative = exact_groups.selectExpr(
        "doc_id", "n_shingles", "coalesce(leader, doc_id) AS leader"
    )
    grouped = _with_component_id(
        with_representative, initial_components, "leader"
    ).withColumnRenamed("component_id", "group_id")
    return _with_component_id(
        grouped, assign_component_ids(remaining_links, "member"), "group_id"
    ).selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id = component_id AS kept"
    )
