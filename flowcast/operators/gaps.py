"""Impute missing values in numeric series.

Each missing value is the midpoint of the previous row's value, which may itself be imputed, and
the next observed value. Between observed values P and N, the k-th missing value is therefore
N + (P - N) / 2^k: 10, _, _, _, 26 gives 10, 18, 22, 24, 26. This closed form avoids recursion.
Leading and trailing gaps remain null, as do gaps between infinities of opposite sign.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, get, lit

from flowcast.functions.columns import quoted
from flowcast.operators import series
from flowcast.operators.series import BLOCK_COLUMN

# SQL templates, where {i} is the index of the column being imputed.
_WEIGHT_SQL = "pow(0.5D, least(_position - _seen_at_{i}, 1074))"
# The first branch keeps a constant series exact. The second handles infinite and very large
# neighbours, provided the weight does not underflow to 0.
_MIDPOINT_SQL = (
    "if(abs(_previous_{i} - _next_{i}) < double('inf'), "
    "_next_{i} + (_previous_{i} - _next_{i}) * WEIGHT, "
    "nanvl(_previous_{i} * WEIGHT + _next_{i} * (1 - WEIGHT), NULL))"
).replace("WEIGHT", _WEIGHT_SQL)
_GAP_FIELDS = (
    "{i} AS measure",
    "int(_position - _seen_at_{i}) AS gap_position",
    "_previous_{i} AS previous_value",
    "_next_{i} AS next_value",
    f"{_MIDPOINT_SQL} AS filled_value",
)


def fill_gaps(
    df: DataFrame,
    cols: Sequence[str],
    partition_by: Sequence[str] = ("zip",),
    order_by: Sequence[str] = ("date", "row_no"),
    in_blocks: bool | None = None,
) -> DataFrame:
    """Cast `cols` to double and impute their interior gaps (null or NaN).

    `order_by` must order the rows of each series without ties. Set `in_blocks` to skip the
    long-series check when its result is already known.
    """
    if not cols:
        return df
    fill_exprs = _expand_templates(
        len(cols), "coalesce(_value_{i}, " + _MIDPOINT_SQL + ")"
    )
    exprs_by_col = dict(zip(cols, fill_exprs, strict=True))
    return _add_neighbours(df, cols, partition_by, order_by, in_blocks).selectExpr(
        *[
            f"{exprs_by_col.get(name, quoted(name))} AS {quoted(name)}"
            for name in df.columns
        ]
    )


def list_gaps(
    df: DataFrame,
    cols: Sequence[str],
    partition_by: Sequence[str] = ("zip",),
    order_by: Sequence[str] = ("date", "row_no"),
    in_blocks: bool | None = None,
) -> DataFrame:
    """Return one row per missing value with its gap position, neighbours and imputed value."""
    gap_structs = ", ".join(
        _expand_templates(len(cols), f"struct({', '.join(_GAP_FIELDS)})")
    )
    return (
        _add_neighbours(df, cols, partition_by, order_by, in_blocks)
        .select(*partition_by, *order_by, expr(f"inline(array({gap_structs}))"))
        .filter("gap_position > 0")
        .withColumn("measure", get(lit(list(cols)), "measure"))
    )


def _expand_templates(num_cols: int, *templates: str, **windows: str) -> list[str]:
    return [
        template.format(i=i, **windows)
        for template in templates
        for i in range(num_cols)
    ]


def _build_window_sql(
    keys: Sequence[str], order_sql: str, frame_end: str | None = None
) -> str:
    frame = f"ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end}" if frame_end else ""
    return f"(PARTITION BY {', '.join(map(quoted, keys))} ORDER BY {order_sql} {frame})"


def _add_neighbours(
    df: DataFrame,
    cols: Sequence[str],
    keys: Sequence[str],
    order_by: Sequence[str],
    in_blocks: bool | None,
) -> DataFrame:
    """Add each row's `_position` in its series and four helper columns for each of `cols`.

    For the i-th column, `_value_i` is the current value and `_next_i` is the next observed value.
    `_previous_i` is the last observed value up to and including the current row, and `_seen_at_i`
    is its position, or 0 if there is none.
    """
    values_df = df.selectExpr(
        "*",
        *[
            f"nanvl(double({quoted(name)}), NULL) AS _value_{i}"
            for i, name in enumerate(cols)
        ],
    )
    if in_blocks is None:
        in_blocks = series.has_long_series(df, keys)
    if not in_blocks:
        numbered = series.add_row_numbers(
            values_df, keys, order_by, "_position", in_blocks=False
        )
        return _add_window_neighbours(numbered, len(cols), keys, order_by)

    blocks = series.split_into_blocks(values_df, keys, order_by)
    numbered = series.number_across_blocks(blocks, keys, order_by, "_position")
    block_neighbours = _add_window_neighbours(
        numbered, len(cols), [*keys, BLOCK_COLUMN], order_by
    )
    cross_block_neighbours = _find_cross_block_neighbours(numbered, len(cols), keys)
    neighbour_exprs = _expand_templates(
        len(cols),
        "_value_{i}",
        "coalesce(_previous_{i}, _before_{i}) AS _previous_{i}",
        "greatest(_seen_at_{i}, _before_at_{i}) AS _seen_at_{i}",
        "coalesce(_next_{i}, _after_{i}) AS _next_{i}",
    )
    joined = series.join_block_summary(block_neighbours, cross_block_neighbours, keys)
    return joined.selectExpr(*map(quoted, df.columns), "_position", *neighbour_exprs)


def _add_window_neighbours(
    numbered: DataFrame, num_cols: int, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    # `lead` reuses the same sort and runs in linear time. An UNBOUNDED FOLLOWING frame would be
    # re-evaluated for every row.
    order_sql = ", ".join(map(quoted, order_by))
    neighbour_exprs = _expand_templates(
        num_cols,
        "last(_value_{i}, true) OVER {so_far} AS _previous_{i}",
        "max(nvl2(_value_{i}, _position, 0)) OVER {so_far} AS _seen_at_{i}",
        "lead(_value_{i}) IGNORE NULLS OVER {in_order} AS _next_{i}",
        so_far=_build_window_sql(keys, order_sql, "CURRENT ROW"),
        in_order=_build_window_sql(keys, order_sql),
    )
    return numbered.selectExpr("*", *neighbour_exprs)


def _find_cross_block_neighbours(
    numbered: DataFrame, num_cols: int, keys: Sequence[str]
) -> DataFrame:
    """For each series and block, find the nearest observed values in earlier and later blocks."""
    boundary_exprs = _expand_templates(
        num_cols,
        "min_by(_value_{i}, nvl2(_value_{i}, _position, NULL)) AS _first_{i}",
        "max_by(_value_{i}, nvl2(_value_{i}, _position, NULL)) AS _last_{i}",
        "max(nvl2(_value_{i}, _position, NULL)) AS _last_at_{i}",
    )
    neighbour_exprs = _expand_templates(
        num_cols,
        "last(_last_{i}, true) OVER {earlier} AS _before_{i}",
        "max(_last_at_{i}) OVER {earlier} AS _before_at_{i}",
        "last(_first_{i}, true) OVER {later} AS _after_{i}",
        earlier=_build_window_sql(keys, BLOCK_COLUMN, "1 PRECEDING"),
        later=_build_window_sql(keys, f"{BLOCK_COLUMN} DESC", "1 PRECEDING"),
    )
    summary = numbered.groupBy(*keys, BLOCK_COLUMN).agg(*map(expr, boundary_exprs))
    return summary.selectExpr(*map(quoted, keys), BLOCK_COLUMN, *neighbour_exprs)
