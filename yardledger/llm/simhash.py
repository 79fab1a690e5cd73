"""Near-duplicate detection using SimHash and meet-in-the-middle ball hashing.

Two fingerprints are within Hamming distance ``r`` if and only if flipping at most half that many
bits in each can make them equal. Each distinct fingerprint therefore emits all variants within half
the radius. The variants are shuffled, and fingerprints that collide on one are joined by an edge.

Variants are partitioned by their *route*, the leading ``routed_bits``. A fingerprint's variants
with the same route are shuffled as one row and expanded afterwards: at radius 4, 211 rows represent
2,081 variants. If a large group of near-duplicates would skew a route, its variants are shuffled as
individual rows instead, as all variants are with ``routed_bits=64``. Both give the same result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from yardledger.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
    slice_by_budget,
)
from yardledger.llm.columns import clean_utf8, temp_column_name, with_computed
from yardledger.operators.components import connected_components
from yardledger.operators.joins import lookup_join
from yardledger.runtime import materialize

_SEED = 42
_VARIANT_BATCH_SIZE = 1 << 18
_MAX_BROADCAST_ROUTES = 1 << 20
_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)


@dataclass(frozen=True)
class SimHash:
    """Configuration for SimHash fingerprinting and matching.

    Attributes:
        routed_bits: Minimum number of leading bits used to partition variants. More are used when
            the corpus is large enough that most routes would exceed ``crowd``.
        crowd: Skew threshold, the maximum number of fingerprints per route. Bounds task memory.
    """

    shingle_words: int = 4
    max_distance: int = 4
    routed_bits: int = 20
    crowd: int = 1000

    def __post_init__(self) -> None:
        sizes = (
            self.shingle_words,
            self.max_distance + 1,
            self.routed_bits,
            self.crowd,
        )
        if min(sizes) < 1 or self.routed_bits > 64:
            raise ValueError(f"{self} is out of range.")

    @property
    def max_flips(self) -> int:
        """Half of ``max_distance``, rounded up."""
        return (self.max_distance + 1) // 2


def with_fingerprints(
    docs: DataFrame, shingle_words: int = 4, *, text: str = "text"
) -> DataFrame:
    """Add or replace ``fingerprint``, the bits set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. NULL or blank text gets fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> list:
        return [_majority_bits(*_hash_shingles(texts, shingle_words))]

    return with_computed(
        docs, clean_utf8(text), "fingerprint bigint", lambda: compute_fingerprints
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    config: SimHash = SimHash(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest ID in the fingerprint's connected component. Blank texts are
    matched like any others, and duplicate rows and IDs are preserved. Rows with a NULL ID still
    connect other rows; a group with only NULL IDs has a NULL ``component_id``. Long texts are not
    truncated. Other columns are ignored regardless of name, and empty input returns no rows.
    """
    texts = docs.select(col(doc_id).alias("doc_id"), col(text).alias("text"))
    fingerprints = materialize(
        with_fingerprints(texts, config.shingle_words).drop("text")
    )
    representatives = _find_group_representatives(
        fingerprints.toDF("member", "fingerprint"), config
    )
    return lookup_join(fingerprints, representatives, "fingerprint").withColumnRenamed(
        "leader", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimHash = SimHash(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep only the row with the smallest ID in each near-duplicate group, with all its columns.

    Exactly one row is kept even with duplicate rows or IDs; ties are broken by a hash of the text.
    A row with a NULL ID is kept only if all IDs in its group are NULL. Groups are the same as in
    ``find_near_duplicate_groups``, and the texts are shuffled once.
    """
    id_hash_col = temp_column_name()
    text_hash_col = temp_column_name()
    row_num_col = temp_column_name()
    hashed = docs.withColumns(
        {id_hash_col: xxhash64(doc_id), text_hash_col: xxhash64(text)}
    )
    ids = col(doc_id)
    member = struct(
        ids.isNull().alias("has_no_id"), ids.alias("id"), id_hash_col, text_hash_col
    )
    texts = hashed.select(member.alias("member"), col(text).alias("text"))
    representatives = _find_group_representatives(
        with_fingerprints(texts, config.shingle_words), config
    )
    keys_to_keep = representatives.select(
        f"leader.{id_hash_col}", f"leader.{text_hash_col}"
    ).distinct()
    window = Window.partitionBy(id_hash_col, text_hash_col).orderBy(id_hash_col)
    deduped = hashed.withColumn(row_num_col, row_number().over(window)).filter(
        col(row_num_col) == 1
    )
    return deduped.join(keys_to_keep, [id_hash_col, text_hash_col], "left_semi").drop(
        id_hash_col, text_hash_col, row_num_col
    )


def find_hamming_edges(
    fingerprints: DataFrame, config: SimHash = SimHash()
) -> DataFrame:
    """Given distinct ``fingerprint`` values, return edges between those within the Hamming radius.

    Only a subset of the matching pairs is returned, enough to preserve connectivity. Fingerprints
    that collide on a variant are paired with the smallest of them rather than with each other.
    """
    bits_needed = (8 * fingerprints.count() // config.crowd).bit_length()
    suffix_bits = 64 - max(config.routed_bits, bits_needed)
    explode_flips = f"explode({_to_sql_array(_flip_masks(range(suffix_bits, 64), config.max_flips))}) flips"
    route = expr(f"shiftrightunsigned(fingerprint ^ flips, {suffix_bits}) AS route")
    skewed_routes = materialize(
        fingerprints.groupBy(shiftrightunsigned("fingerprint", suffix_bits))
        .agg(F.min("fingerprint").alias("fingerprint"), count("*").alias("size"))
        .filter(col("size") > config.crowd)
        .selectExpr("fingerprint", explode_flips)
        .select(route)
        .distinct()
    )
    # Set the partition count explicitly, since the input is much smaller than the exploded output.
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    prefix_flips = fingerprints.repartition(num_partitions, "fingerprint").selectExpr(
        "fingerprint", explode_flips
    )
    if not (num_skewed := skewed_routes.count()):
        return _find_pairs_by_route(prefix_flips, suffix_bits, config)

    lookup = (
        broadcast(skewed_routes)
        if num_skewed <= _MAX_BROADCAST_ROUTES
        else skewed_routes
    )
    non_skewed, skewed = (
        lookup_join(prefix_flips.select("*", route), lookup, "route", how).drop("route")
        for how in ("left_anti", "left_semi")
    )
    exploded = _explode_variants(skewed, suffix_bits, config.max_flips)
    return _find_pairs_by_route(non_skewed, suffix_bits, config).union(
        _find_pairs_by_route(exploded, 0, config)
    )


def _explode_variants(
    prefix_flips: DataFrame, suffix_bits: int, max_flips: int
) -> DataFrame:
    """Explode to one row per variant by applying each row's remaining flips to the suffix bits."""
    masks, mask_counts = _remaining_flips(suffix_bits, max_flips)
    count_expr = f"int({_to_sql_array(mask_counts)}[bit_count(flips)])"
    exploded = prefix_flips.selectExpr(
        "*", f"explode(slice({_to_sql_array(masks)}, 1, {count_expr})) AS more"
    )
    return exploded.selectExpr("fingerprint", "flips | more AS flips")


def _find_pairs_by_route(
    prefix_flips: DataFrame, suffix_bits: int, config: SimHash
) -> DataFrame:
    """Repartition ``(fingerprint, flips)`` rows by route and pair the colliding fingerprints."""

    def find_partition_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in _rebatch_by_route(batches, suffix_bits):
            for fingerprints, variants in _expand_variants(
                *rows, suffix_bits, config.max_flips
            ):
                pairs = _find_colliding_pairs(fingerprints, variants, config)
                yield pa.record_batch(
                    [side.view(np.int64) for side in pairs], ["high", "low"]
                )

    route = expr(f"shiftrightunsigned(fingerprint ^ flips, {suffix_bits})")
    partitioned = prefix_flips.repartition(route).sortWithinPartitions(route)
    pairs = partitioned.mapInArrow(find_partition_pairs, "high bigint, low bigint")
    return pairs.filter(f"bit_count(high ^ low) <= {config.max_distance}")


def _find_group_representatives(members: DataFrame, config: SimHash) -> DataFrame:
    """Map each ``fingerprint`` to ``leader``, the smallest ``member`` of its component."""
    fingerprints = materialize(
        members.groupBy("fingerprint").agg(F.min("member").alias("member"))
    )
    edges = materialize(find_hamming_edges(fingerprints, config))
    roots = connected_components(edges).toDF("fingerprint", "root")
    components = lookup_join(fingerprints, roots, "fingerprint").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    representatives = components.groupBy("root").agg(F.min("member").alias("leader"))
    return lookup_join(components, representatives, "root", "inner").select(
        "fingerprint", "leader"
    )


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of shingle hashes and each text's offsets into it."""
    word_counts, normalized = [], []
    for raw in texts.cast(pa.large_binary()).to_pylist():
        words = raw.lower().split()
        word_counts.append(len(words))
        normalized.append(b" ".join([*words, b""]))
    data = b"".join(normalized)
    counts = np.array(word_counts)
    word_starts = np.append(
        0, np.flatnonzero(np.frombuffer(data, np.uint8) == 0x20) + 1
    )
    shingle_counts = np.maximum(counts - shingle_words + 1, counts > 0)
    first_words = concat_ranges(lengths_to_offsets(counts)[:-1], shingle_counts)
    ends = (
        word_starts[
            first_words + np.repeat(np.minimum(counts, shingle_words), shingle_counts)
        ]
        - 1
    )
    bounds = zip(memoryview(word_starts[first_words]), memoryview(ends))
    hashes = (xxh64_intdigest(data[start:end], _SEED) for start, end in bounds)
    return np.fromiter(hashes, np.uint64, len(first_words)), lengths_to_offsets(
        shingle_counts
    )


def _majority_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the bitwise majority of each text's hashes using per-byte histograms."""
    counts = np.diff(offsets)
    bin_offsets = parent_indices(offsets) * 256
    bit_counts = [
        np.bincount(bin_offsets + column, minlength=256 * len(counts)).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for column in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return np.packbits(2 * np.hstack(bit_counts) > counts[:, None]).view(np.int64)


def _flip_masks(bits: range, max_flips: int) -> np.ndarray:
    """Return all masks with up to ``max_flips`` of ``bits`` set, ordered by popcount."""
    subsets = (
        subset for size in range(max_flips + 1) for subset in combinations(bits, size)
    )
    return np.array([sum(1 << bit for bit in subset) for subset in subsets], np.uint64)


def _remaining_flips(suffix_bits: int, max_flips: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix masks and how many are usable after 0 to ``max_flips`` prefix flips."""
    masks = _flip_masks(range(suffix_bits), max_flips)
    return masks, np.searchsorted(
        np.bitwise_count(masks), np.arange(max_flips, -1, -1), "right"
    )


def _to_sql_array(values: np.ndarray) -> str:
    return f"array({', '.join(f'{value}L' for value in values.view(np.int64))})"


def _rebatch_by_route(
    batches: Iterator[pa.RecordBatch], suffix_bits: int
) -> Iterator[np.ndarray]:
    """Regroup sorted batches so that no route is split across batches.

    Yields fingerprints and their *prefix variants*, which have flips in the routed bits only.
    """
    pending = []
    for batch in batches:
        fingerprints, flips = (
            column.to_numpy().view(np.uint64) for column in batch.columns
        )
        rows = np.stack([fingerprints, fingerprints ^ flips])
        last_route_start = np.flatnonzero(run_starts(rows[1] >> suffix_bits))[-1]
        if last_route_start:
            yield np.hstack([*pending, rows[:, :last_route_start]])
            pending = []
        pending.append(rows[:, last_route_start:])
    if pending:
        yield np.hstack(pending)


def _expand_variants(
    fingerprints: np.ndarray,
    prefix_variants: np.ndarray,
    suffix_bits: int,
    max_flips: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Apply the remaining flips to the suffix bits and yield batches of fingerprints and variants.

    Equal variants are always in the same batch.
    """
    masks, mask_counts = _remaining_flips(suffix_bits, max_flips)
    sizes = mask_counts[np.bitwise_count(fingerprints ^ prefix_variants)]
    bounds = np.append(
        np.flatnonzero(run_starts(prefix_variants >> suffix_bits)), len(prefix_variants)
    )
    for routes in slice_by_budget(
        np.diff(lengths_to_offsets(sizes)[bounds]), _VARIANT_BATCH_SIZE
    ):
        rows = slice(bounds[routes.start], bounds[routes.stop])
        variants = (
            np.repeat(prefix_variants[rows], sizes[rows])
            ^ masks[concat_ranges(0, sizes[rows])]
        )
        yield np.repeat(fingerprints[rows], sizes[rows]), variants


def _find_colliding_pairs(
    fingerprints: np.ndarray, variants: np.ndarray, config: SimHash
) -> tuple[np.ndarray, np.ndarray]:
    """Pair the fingerprints that share a variant with its hub, and deduplicate the pairs.

    The hub is the smallest fingerprint within half the radius, rounded down. A pair collides on
    several variants, and is kept only for the one obtained by flipping the most significant
    differing bits in the larger fingerprint. If that variant has an even smaller hub, both
    fingerprints are within the radius of that hub, so by induction they remain connected.
    """
    order = np.argsort(variants)
    is_first = run_starts(variants[order])
    collisions = order[~(is_first & np.append(is_first[1:], True))]
    fingerprints = fingerprints[collisions]
    variants = variants[collisions]
    exceeds_half_radius = (
        np.bitwise_count(fingerprints ^ variants) > config.max_distance // 2
    )
    starts = np.flatnonzero(run_starts(variants))
    min_fingerprints = np.minimum.reduceat(
        np.where(exceeds_half_radius, ~np.uint64(0), fingerprints), starts
    )
    hubs = np.repeat(min_fingerprints, np.diff(starts, append=len(variants)))
    flips = fingerprints ^ variants
    hub_flips = hubs ^ variants
    flips_highest_bits = (np.bitwise_count(flips) == config.max_flips) & (
        hub_flips < flips & -flips
    )
    is_canonical = (hubs < fingerprints) & ((hub_flips == 0) | flips_highest_bits)
    return fingerprints[is_canonical], hubs[is_canonical]
