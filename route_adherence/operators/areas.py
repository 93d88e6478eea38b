"""Map supervisors to areas.

A visit counts once for every ``area_map`` row of its supervisor, including duplicates, so the
area totals can exceed the overall total.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from route_adherence.functions.measures import COUNT_COLUMNS, sum_columns
from route_adherence.functions.text import clean_name
from route_adherence.operators.joins import lookup, deduplicate_with_weight
from route_adherence.sizing import fits_broadcast, single_partition_if_small

# Fallback label for visits whose supervisor has a missing or blank area.
UNKNOWN_AREA = "Não Identificada"


def area_label(area: Column | str = "area") -> Column:
    """Return the trimmed area name used in reports, or ``UNKNOWN_AREA`` if null or blank."""
    return coalesce(clean_name(area), lit(UNKNOWN_AREA))


def join_areas(
    df: DataFrame,
    area_map: DataFrame,
    *,
    mapped_only: bool = False,
    stored: bool = False,
) -> DataFrame:
    """Join each row to every area of its ``supervisor``, adding ``area`` and ``weight``.

    Rows with an unmapped supervisor default to ``UNKNOWN_AREA``, or are dropped if ``mapped_only``.
    ``stored`` is passed through to ``lookup``.
    """
    areas = deduplicate_with_weight(
        single_partition_if_small(area_map), "supervisor", area_label().alias("area")
    )
    if mapped_only:
        return lookup(df, areas, "supervisor", stored=stored, no_larger_than=area_map)
    joined = lookup(
        df, areas, "supervisor", "left", stored=stored, no_larger_than=area_map
    )
    return joined.fillna({"area": UNKNOWN_AREA, "weight": 1})


def map_counts_to_areas(
    counts: DataFrame,
    area_map: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str] = COUNT_COLUMNS,
    *,
    mapped_only: bool = False,
) -> DataFrame:
    """Join counts to areas and weight the measures, ready to be summed by ``area`` and ``keys``.

    A small ``area_map`` is broadcast to avoid a shuffle. Otherwise the counts are pre-aggregated by supervisor.
    """
    if not fits_broadcast(area_map):
        counts = counts.groupBy(*dict.fromkeys(["supervisor", *keys])).agg(
            *sum_columns(*measures)
        )
    joined = join_areas(counts, area_map, mapped_only=mapped_only)
    return joined.selectExpr(
        "area", *keys, *[f"{name} * weight AS {name}" for name in measures]
    )


def sum_by_area(
    counts: DataFrame,
    area_map: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str] = COUNT_COLUMNS,
    *,
    mapped_only: bool = False,
) -> DataFrame:
    """Sum visits, or pre-aggregated visit counts, by ``area`` and ``keys``."""
    area_counts = map_counts_to_areas(
        counts, area_map, keys, measures, mapped_only=mapped_only
    )
    return area_counts.groupBy("area", *keys).agg(*sum_columns(*measures))
