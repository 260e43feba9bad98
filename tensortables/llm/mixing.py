"""Mixing sources to target weights, where a document may belong to several sources.

Spark sums the tokens of each membership pattern, the set of sources that a document belongs to. A
min-cost flow then routes the patterns' tokens to the sources' quotas. Each additional pass over a
pattern costs more than the last, so no text is repeated while less-used text could fill the quota.
Finally, Spark orders each pattern's documents by a seeded hash and assigns whole documents to sources.
"""

from collections import Counter, defaultdict, deque
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate, cycle, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tensortables.llm.running_totals import with_exclusive_running_totals
from tensortables.llm.words import word_count
from tensortables.sources.storage import truncate_lineage, create_small_dataframe

MAX_PATTERNS = 200_000

_DOCUMENTS_PER_BUCKET = 1_000
_MAX_BUCKETS = 1 << 20

Source = str | None
SourcePattern = tuple[Source, ...]


class MixResult(NamedTuple):
    """``documents`` has columns (doc_id, sources, size, copies, credited), where ``credited`` lists
    the source each copy is attributed to. ``sources`` has (source, source_size, target, routed).
    """

    documents: DataFrame
    sources: DataFrame


def prepare_mix_input(documents: DataFrame) -> DataFrame:
    """Convert (doc_id, source, text) to the ``mix`` input schema, using word count as the size."""
    return documents.select(
        "doc_id", F.array("source").alias("sources"), word_count("text").alias("size")
    )


def mix(
    documents: DataFrame,
    weights: Mapping[Source, float] | Sequence[float],
    token_fraction: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    max_patterns: int = MAX_PATTERNS,
) -> MixResult:
    """Compute how many times to sample each row of (doc_id, sources, size), ignoring other columns.

    The budget is ``token_fraction`` of all tokens. ``weights`` maps sources to weights (0 if
    omitted); a list is assigned round-robin to the sources in code point order, nulls last. Each
    target is capped at ``max_copies`` times its source's size, and the excess is redistributed to
    the other sources. The tokens a pattern contributes to a source are within one document of the
    routed amount.

    Null is treated as a regular source. A null or negative size counts as 0. Rows without tokens or
    sources are never sampled, duplicate rows are separate documents, and empty input produces an
    empty mix. The result depends only on the rows and the seed. The flow is solved in driver
    memory, so more than ``max_patterns`` patterns raise a ``ValueError``.
    """
    normalized_df = truncate_lineage(
        documents.select(
            "doc_id",
            F.array_sort(F.array_distinct(F.coalesce("sources", F.array()))).alias(
                "sources"
            ),
            F.greatest(F.col("size").cast("bigint"), F.lit(0)).alias("size"),
        )
    )
    pattern_stats = _collect_pattern_stats(normalized_df, max_patterns)
    capacities = {pattern: stats.tokens for pattern, stats in pattern_stats.items()}
    sizes = _source_sizes(capacities)
    if not isinstance(weights, Mapping):
        weights = dict(zip(sizes, cycle(weights)))
    limits = {source: max_copies * size for source, size in sizes.items()}
    targets = allocate_budget(
        Fraction(token_fraction) * sum(capacities.values()), weights, limits
    )
    flow = solve_min_cost_flow(
        capacities, {source: round(targets[source]) for source in sizes}, max_copies
    )

    routed_tokens = Counter()
    for (_, source), tokens in flow.items():
        routed_tokens[source] += tokens
    summary_df = create_small_dataframe(
        documents.sparkSession,
        (
            (source, size, float(targets[source]), routed_tokens[source])
            for source, size in sizes.items()
        ),
        "source string, source_size bigint, target double, routed bigint",
    )
    return MixResult(
        _assign_copies(normalized_df, pattern_stats, flow, max_copies, seed), summary_df
    )


def allocate_budget(
    budget: Fraction, weights: Mapping[Source, float], limits: Mapping[Source, int]
) -> dict[Source, Fraction]:
    """Split a budget by weight, capping each source at its limit and redistributing the excess."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    positive_weights = {
        source: Fraction(weights[source]) for source in limits if weights.get(source)
    }
    remaining_weight = sum(positive_weights.values())
    targets = dict.fromkeys(limits, Fraction(0))
    for source in sorted(
        positive_weights, key=lambda source: limits[source] / positive_weights[source]
    ):
        targets[source] = min(
            budget * positive_weights[source] / remaining_weight, limits[source]
        )
        budget -= targets[source]
        remaining_weight -= positive_weights[source]
    return targets


def solve_min_cost_flow(
    capacities: Mapping[SourcePattern, int],
    quotas: Mapping[Source, int],
    max_passes: int,
) -> Counter[tuple[SourcePattern, Source]]:
    """Return the min-cost maximum flow from patterns to the quotas of their sources.

    The only cost is for consuming a pattern's tokens, and it rises with each pass. The shortest
    augmenting paths therefore end at a pattern with residual capacity in the current pass.
    """
    patterns_by_source = defaultdict(list)
    for pattern in capacities:
        for source in pattern:
            patterns_by_source[source].append(pattern)
    flow = Counter()
    residual = Counter()
    unmet_quota = dict(quotas)
    for _ in range(max_passes):
        residual.update(capacities)
        for source in quotas:
            while unmet_quota[source] and (
                path := _find_augmenting_path(
                    source, patterns_by_source, flow, residual
                )
            ):
                reverse_edges = [
                    (pattern, next_source)
                    for (pattern, _), (_, next_source) in pairwise(path)
                ]
                end_pattern = path[-1][0]
                bottleneck = min(
                    unmet_quota[source],
                    residual[end_pattern],
                    *(flow[edge] for edge in reverse_edges),
                )
                flow.update(dict.fromkeys(path, bottleneck))
                flow.subtract(dict.fromkeys(reverse_edges, bottleneck))
                residual[end_pattern] -= bottleneck
                unmet_quota[source] -= bottleneck
    return +flow


def _find_augmenting_path(
    start: Source,
    patterns_by_source: Mapping[Source, list[SourcePattern]],
    flow: Counter,
    residual: Counter,
) -> list[tuple[SourcePattern, Source]]:
    """Search breadth-first for a pattern with residual capacity and return the path's forward edges."""
    paths, queue = {start: []}, deque([start])
    while queue:
        source = queue.popleft()
        for pattern in patterns_by_source[source]:
            path = [*paths[source], (pattern, source)]
            if residual[pattern]:
                return path
            for neighbor in pattern:
                if neighbor not in paths and flow[pattern, neighbor]:
                    paths[neighbor] = path
                    queue.append(neighbor)
    return []


def _collect_pattern_stats(
    documents: DataFrame, max_patterns: int
) -> dict[SourcePattern, Row]:
    totals_df = documents.groupBy("sources").agg(
        F.sum("size").alias("tokens"), F.count("*").alias("n")
    )
    rows = totals_df.take(max_patterns + 1)
    if len(rows) > max_patterns:
        raise ValueError(
            f"more than max_patterns={max_patterns} combinations of sources occur"
        )
    rows.sort(
        key=lambda row: (
            len(row.sources),
            [_nulls_last_key(source) for source in row.sources],
        )
    )
    return {tuple(row.sources): row for row in rows}


def _source_sizes(capacities: Mapping[SourcePattern, int]) -> dict[Source, int]:
    sizes = Counter()
    for pattern, tokens in capacities.items():
        sizes.update(dict.fromkeys(pattern, tokens))
    return {source: sizes[source] for source in sorted(sizes, key=_nulls_last_key)}


def _nulls_last_key(source: Source) -> tuple[bool, str]:
    return source is None, source or ""


def _assign_copies(
    documents: DataFrame,
    pattern_stats: Mapping[SourcePattern, Row],
    flow: Counter,
    max_copies: int,
    seed: int,
) -> DataFrame:
    """Assign document copies to sources according to the flow.

    The passes over a pattern are concatenated and split into one token range per source. Each copy
    is assigned to the range that contains its midpoint.
    """
    allocation_df = create_small_dataframe(
        documents.sparkSession,
        (
            (
                pattern,
                stats.tokens,
                stats.n,
                list(accumulate(flow[pattern, source] for source in pattern)),
            )
            for pattern, stats in pattern_stats.items()
        ),
        "sources array<string>, tokens bigint, n bigint, stretch_ends array<bigint>",
    )
    hashed_df = documents.join(F.broadcast(allocation_df), "sources").withColumn(
        "draw", F.xxhash64(F.lit(seed), "doc_id")
    )
    n_buckets = F.least(F.ceil(F.col("n") / _DOCUMENTS_PER_BUCKET), F.lit(_MAX_BUCKETS))
    bucket = F.floor((F.col("draw") / 2.0**64 + 0.5) * n_buckets)
    offsets_df = with_exclusive_running_totals(
        hashed_df,
        {"start": F.col("size")},
        ["sources"],
        bucket,
        ["draw", "doc_id", "size"],
    )

    def get_source_index(copy_index: Column) -> Column:
        midpoint = (
            copy_index * F.col("tokens") + F.col("start") + F.shiftright("size", 1)
        )
        return F.array_size(F.filter("stretch_ends", lambda end: end <= midpoint))

    source_indices = F.transform(
        F.lit(list(range(max_copies))).cast("array<int>"), get_source_index
    )
    valid_indices = F.filter(
        source_indices,
        lambda index: (index < F.array_size("sources")) & (F.col("size") > 0),
    )
    credited_sources = F.transform(valid_indices, lambda index: F.col("sources")[index])
    return offsets_df.withColumn("credited", credited_sources).select(
        "doc_id",
        "sources",
        "size",
        F.array_size("credited").alias("copies"),
        "credited",
    )
