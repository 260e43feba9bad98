"""Shared SQL subqueries for cleaned input tables and dense layer scoring."""

_VALID_DEDUP_CLAUSE = """
    WHERE len(features) = 25 AND len(list_filter(features, lambda x: isfinite(x))) = 25
    QUALIFY row_number() OVER (PARTITION BY row_id) = 1
"""

FEATURES = f"(SELECT * FROM feature_rows {_VALID_DEDUP_CLAUSE})"
PAIRED_FEATURES = f"(SELECT * FROM paired_rows {_VALID_DEDUP_CLAUSE})"

FEATURE_MATRIX = f"""(
    SELECT row_number() OVER (ORDER BY row_id) - 1 AS i, count(*) OVER () AS n, * FROM {FEATURES}
)"""

FEATURE_CELLS = f"""(
    SELECT i, row_id, is_train, unnest(range(25))::INT AS j, unnest(features) AS v
    FROM {FEATURE_MATRIX}
)"""

FEATURE_PAIRS = f"""(
    SELECT row_id, a.features AS x, b.features AS y
    FROM {FEATURES} a JOIN {PAIRED_FEATURES} b USING (row_id)
)"""

ENTRIES = "(SELECT DISTINCT ON (vector, pos) * FROM vector_entries WHERE v IS NOT NULL)"

CELLS = "(SELECT DISTINCT * FROM matrix_cells WHERE isfinite(v) AND v != 0)"

SHAPE_IS_VALID = (
    "coalesce(len(list_filter(shape, lambda n: n >= 0)) = len(shape), false)"
)
COUNT_FITS_SHAPE = "coalesce(len(vals) = coalesce(list_product(shape), 1), false)"
IS_WELL_FORMED = (
    f"({SHAPE_IS_VALID} AND {COUNT_FITS_SHAPE} AND list_count(vals) = len(vals))"
)
TENSORS = f"(SELECT * FROM tensors WHERE {IS_WELL_FORMED})"

PIXELS_ARE_VALID = """coalesce(
    len(pixels) = list_product(shape)
    AND len(list_filter(pixels, lambda p: p BETWEEN 0 AND 255)) = len(pixels), false)"""
IMAGES = f"""(
    SELECT DISTINCT ON (image_id) * FROM images
    WHERE len(shape) = 3 AND shape[1] > 0 AND shape[2] > 0 AND shape[3] > 0 AND {PIXELS_ARE_VALID}
)"""

PATCHED_CELLS = f"""(
    SELECT row_id, j, count(*) AS n_patches,
           list_reduce(
               list({{'op': op, 'v': p.v}} ORDER BY issued_at, patch_id),
               lambda cell, patch: {{'op': '', 'v': if(patch.op = 'set', 0, cell.v) + patch.v}},
               {{'op': '', 'v': any_value(f.features[j + 1])::DOUBLE}}
           ).v AS v
    FROM (
        SELECT DISTINCT ON (patch_id) * REPLACE ((j + 25) % 25 AS j) FROM cell_patches
        WHERE op IN ('set', 'add') AND isfinite(v) AND j BETWEEN -25 AND 24
    ) p
    JOIN {FEATURES} f USING (row_id)
    GROUP BY row_id, j
)"""

PATCHED_FEATURES = f"""(
    SELECT row_id, list(coalesce(p.v, c.v::DOUBLE) ORDER BY j) AS features,
           coalesce(sum(n_patches), 0)::BIGINT AS n_patches
    FROM {FEATURE_CELLS} c LEFT JOIN {PATCHED_CELLS} p USING (row_id, j)
    GROUP BY row_id
)"""

LOSS = """(
    ln(list_sum(list_transform(scores, lambda z: exp(z - top_score))))
    + top_score - scores[label + 1]
)"""


def matrix(name: str) -> str:
    """Return a subquery for the finite, non-zero cells of the named matrix."""
    return f"(SELECT i, j, v FROM {CELLS} WHERE matrix = '{name}')"


def vector(name: str) -> str:
    """Return a subquery for the finite entries of the named vector."""
    return f"(SELECT pos, v FROM {ENTRIES} WHERE vector = '{name}' AND isfinite(v))"


def build_scoring_sql(
    source_sql: str, model: str, depth: int, final_sigmoid: bool
) -> str:
    """Build a subquery adding a stored dense model's ``scores``, ``predicted`` and ``top_score``."""
    query = f"(SELECT *, features::DOUBLE[] AS scores FROM {source_sql})"
    for layer in range(1, depth + 1):
        unit_expr = """bias[least(k + 1, len(bias))]
            + list_dot_product(weight[k * len(scores) + 1 : (k + 1) * len(scores)], scores)"""
        if layer < depth or final_sigmoid:
            unit_expr = f"1 / (1 + exp(-({unit_expr})))"
        query = f"""(
            SELECT r.* REPLACE (
                list_transform(range(len(weight) // len(scores)), lambda k: {unit_expr}) AS scores)
            FROM {query} r JOIN (
                SELECT model, any_value(vals) FILTER (name = 'weight') AS weight,
                       any_value(vals) FILTER (name = 'bias') AS bias
                FROM model_params WHERE layer = {layer} GROUP BY model
            ) ON model = '{model}'
        )"""
    return f"""(
        SELECT *, (list_position(scores, list_max(scores)) - 1)::INT AS predicted,
               list_max(scores) AS top_score
        FROM {query}
    )"""


MLP_SCORES = build_scoring_sql(FEATURES, "mlp", depth=2, final_sigmoid=True)
LINEAR_SCORES = build_scoring_sql(FEATURES, "linear", depth=1, final_sigmoid=False)
