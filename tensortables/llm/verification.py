"""Near-duplicate verification within candidate groups, without materializing all pairs.

In each group, probe documents (flagged by ``challenges``) are compared with every member of a
different component. The remaining members are not compared with each other. Large groups are split
into tiles of bounded size, which are distributed across tasks.

Tiles are processed in two passes. The first uses only signatures to shortlist documents in pairs
that pass the sequential test. The second fetches only those documents' texts for exact comparison.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tensortables.llm import minhash, segments
from tensortables.llm.minhash import SIGNATURE_SIZE, Screen

# Capacity of one side of a tile. A document's weight is its shingle count plus its signature bytes.
TILE_WEIGHT = 1 << 18

_PAIRS_PER_CHUNK = 1 << 16
_TILE_MEMBER_COLUMNS = [
    "tile",
    "doc_id",
    "band",
    "component",
    "weight",
    "challenges",
    "asks",
    "answers",
]


class MatchConfig(NamedTuple):
    """Near-duplicate matching criteria and the tile size used to partition the work."""

    shingle_words: int
    similarity_percent: int
    screen: Screen
    tile_weight: int


def find_links(
    members: DataFrame, documents: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return enough edges (a, b) to connect all components that share near duplicates.

    ``members`` has columns (group, doc_id, band, component, weight, challenges), plus the group's
    ``total_weight`` and ``challenger_weight``. A pair that collides in a band before ``band`` is
    handled by that band's group. ``documents`` has columns (doc_id, signature, text).
    """
    tile_members = _assign_tiles(members, config.tile_weight)

    def shortlist(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles, bounds in _iter_tile_batches(batches):
            is_candidate = np.zeros(len(tiles), bool)
            for left, right in _iter_candidate_pairs(tiles, bounds, config.screen):
                is_candidate[left] = is_candidate[right] = True
            yield tiles.select(_TILE_MEMBER_COLUMNS).filter(is_candidate)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _verify_candidate_pairs(tiles, bounds, config)
            for tiles, bounds in _iter_tile_batches(batches)
        )

    shortlisted = _collect_tile_members(
        tile_members, documents.drop("text")
    ).mapInArrow(shortlist, tile_members.schema)
    return _collect_tile_members(shortlisted, documents).mapInArrow(
        verify, "a bigint, b bigint"
    )


def _assign_tiles(members: DataFrame, tile_weight: int) -> DataFrame:
    """Replicate each member across one grid column as a target, and each probe across one row."""
    n_rows = F.ceil(F.col("challenger_weight") / tile_weight)
    n_columns = F.ceil(F.col("total_weight") / tile_weight)
    doc_row, doc_column = (F.pmod(F.xxhash64("doc_id"), n) for n in (n_rows, n_columns))

    def make_tile(row: Column, column: Column) -> Column:
        return F.struct(row.alias("row"), column.alias("column"))

    target_tiles = F.transform(
        F.sequence(F.lit(0), n_rows - 1), lambda row: make_tile(row, doc_column)
    )
    other_columns = F.array_remove(F.sequence(F.lit(0), n_columns - 1), doc_column)
    probe_tiles = F.transform(other_columns, lambda column: make_tile(doc_row, column))
    tiles = F.when(F.col("challenges"), F.concat(target_tiles, probe_tiles)).otherwise(
        target_tiles
    )
    assignments = {
        "tile": F.array("group", "row", "column"),
        "asks": F.col("challenges") & (F.col("row") == doc_row),
        "answers": F.col("column") == doc_column,
    }
    return (
        members.select("*", F.inline(tiles))
        .withColumns(assignments)
        .select(*_TILE_MEMBER_COLUMNS)
    )


def _collect_tile_members(members: DataFrame, documents: DataFrame) -> DataFrame:
    # Repartition first, since collect_list gains nothing from map-side partial aggregation.
    joined = members.join(documents, "doc_id").repartition("tile")
    return (
        joined.groupBy("tile")
        .agg(F.collect_list(F.struct("*")).alias("seats"))
        .select("seats")
    )


def _iter_tile_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield (members, tile bounds) for one large tile or several small tiles at a time."""
    for batch in batches:
        members, bounds = segments.flatten(batch["seats"])
        weights = np.add.reduceat(members.field("weight").to_numpy(), bounds[:-1])
        for chunk in segments.chunk_by_size(weights, TILE_WEIGHT):
            members, bounds = segments.flatten(batch["seats"][chunk])
            yield pa.RecordBatch.from_struct_array(members), bounds


def _iter_candidate_pairs(
    members: pa.RecordBatch, bounds: np.ndarray, screen: Screen
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (probe indices, target indices) for the pairs that pass signature screening."""
    band, component, is_group_probe, is_probe, is_target = (
        members[name].to_numpy(zero_copy_only=False)
        for name in ("band", "component", "challenges", "asks", "answers")
    )
    signatures = segments.from_binary_array(members["signature"], np.uint8)[0].reshape(
        -1, SIGNATURE_SIZE
    )
    keys = screen.band_keys(signatures)
    probes = np.flatnonzero(is_probe)
    targets = np.flatnonzero(is_target)
    target_bounds = np.searchsorted(targets, bounds)
    tile_ids = segments.segment_ids(bounds)[probes]
    starts = target_bounds[tile_ids]
    sizes = np.diff(target_bounds)[tile_ids]
    for chunk in segments.chunk_by_size(sizes, _PAIRS_PER_CHUNK):
        left = np.repeat(probes[chunk], sizes[chunk])
        right = targets[segments.ranges(starts[chunk], sizes[chunk])]
        # A pair of probes appears in both orders, so keep only one.
        is_canonical = ~is_group_probe[right] | (component[left] < component[right])
        left = left[is_canonical]
        right = right[is_canonical]
        passed = screen.survivors(signatures, left, right)
        left, right = left[passed], right[passed]
        is_first_collision = (keys[left] == keys[right]).argmax(axis=1) >= band[left]
        yield left[is_first_collision], right[is_first_collision]


def _verify_candidate_pairs(
    members: pa.RecordBatch, bounds: np.ndarray, config: MatchConfig
) -> pa.RecordBatch:
    """Check the exact Jaccard similarity of candidate pairs, skipping those already connected."""
    shingle_sets = minhash.build_shingle_sets([members], config.shingle_words)
    distinct, shingles = segments.factorize(shingle_sets.hashes)
    sizes = shingle_sets.sizes()
    in_probe = np.zeros(len(distinct), bool)
    component_ids, component = np.unique(
        members["component"].to_numpy(), return_inverse=True
    )
    roots = np.arange(len(component_ids))

    def find_matches(probe: int, targets: np.ndarray) -> np.ndarray:
        probe_shingles = shingles[
            shingle_sets.bounds[probe] : shingle_sets.bounds[probe + 1]
        ]
        in_probe[probe_shingles] = True
        is_shared = in_probe[
            shingles[segments.ranges(shingle_sets.bounds[targets], sizes[targets])]
        ]
        in_probe[probe_shingles] = False
        intersection = np.diff(
            segments.sizes_to_bounds(is_shared)[
                segments.sizes_to_bounds(sizes[targets])
            ]
        )
        union = sizes[probe] + sizes[targets] - intersection
        return targets[
            (intersection > 0)
            & (100 * intersection >= config.similarity_percent * union)
        ]

    for left, right in _iter_candidate_pairs(members, bounds, config.screen):
        starts = segments.run_starts(left)
        for probe, targets in zip(left[starts], np.split(right, starts[1:])):
            root = roots[component[probe]]
            matches = find_matches(probe, targets[roots[component[targets]] != root])
            if len(matches):
                roots[np.isin(roots, roots[component[matches]])] = root
    merged = np.flatnonzero(roots != np.arange(len(component_ids)))
    return pa.record_batch(
        {"a": component_ids[merged], "b": component_ids[roots[merged]]}
    )
