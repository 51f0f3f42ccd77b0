"""Min-max scaling, first-row selection and unpivoting of metric columns.

Bounds are fitted with one grouped aggregate (partial aggregation on the map
side, so a league holding a third of all rows costs no more than any other)
and joined back; the planner chooses how.  No window is used for
the bounds: a window over ``league`` would put a whole league into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pennant.functions.columns import nan_to_null


def _lo(m: str) -> str:
    return f"__min_{m}"


def _hi(m: str) -> str:
    return f"__max_{m}"


def scale_expr(x: Column, lo: Column, hi: Column) -> Column:
    """(x - lo) / (hi - lo); 0 for a constant metric; null for a null value."""
    return F.when(x.isNull(), F.lit(None).cast("double")).when(hi == lo, F.lit(0.0)).otherwise(
        (x - lo) / (hi - lo)
    )


def fit_bounds(df: DataFrame, metrics: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Min and max of the non-null, non-NaN values of each metric per group."""
    aggs = []
    for m in metrics:
        x = nan_to_null(m)
        aggs += [F.min(x).alias(_lo(m)), F.max(x).alias(_hi(m))]
    return df.groupBy(*by).agg(*aggs)


def apply_bounds(
    df: DataFrame, bounds: DataFrame, metrics: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Scale ``metrics`` of ``df`` in place with fitted ``bounds`` (unclipped)."""
    joined = df.join(bounds, list(by), "left")
    scaled = {m: scale_expr(nan_to_null(m), F.col(_lo(m)), F.col(_hi(m))) for m in metrics}
    drop = [c for m in metrics for c in (_lo(m), _hi(m))]
    return joined.withColumns(scaled).drop(*drop).select(*df.columns)


def minmax_scale(
    df: DataFrame, metrics: Sequence[str], by: Sequence[str] = ("league",),
    fit_on: DataFrame | None = None,
) -> DataFrame:
    """Scale each metric against the whole population of its group.

    ``fit_on`` lets bounds fitted on one population be applied to other rows;
    values outside the bounds are not clipped.
    """
    bounds = fit_bounds(fit_on if fit_on is not None else df, metrics, by)
    return apply_bounds(df, bounds, metrics, by)


def first_match(df: DataFrame, keys: Sequence[str], order_by: str = "row_id") -> DataFrame:
    """The row with the lowest ``order_by`` per key, all columns unchanged.

    Written as a ``min_by`` aggregate rather than a ranked window so that the
    map side keeps only one candidate per key and a hot key is never sorted
    in a single task.
    """
    others = [c for c in df.columns if c not in keys]
    best = F.min_by(F.struct(*[F.col(c) for c in others]), F.col(order_by)).alias("__first")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"__first.{c}") for c in others]).select(
        *df.columns
    )


def metrics_long(
    df: DataFrame, keys: Sequence[str], metrics: Sequence[str],
    extra: dict[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Unpivot ``metrics`` into ``(axis, metric, value)`` rows in axis order.

    Axis numbers start at 1 in the order given.  ``extra`` maps further output
    columns to per-metric source columns that travel with each value, for
    example a league mean beside a team value.
    """
    extra = extra or {}
    entries = []
    for i, m in enumerate(metrics):
        fields = [F.lit(i + 1).alias("axis"), F.lit(m).alias("metric"),
                  F.col(m).cast("double").alias("value")]
        fields += [F.col(src[i]).cast("double").alias(name) for name, src in extra.items()]
        entries.append(F.struct(*fields))
    return df.select(*keys, F.inline(F.array(*entries)))
