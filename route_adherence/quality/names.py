"""Detect inconsistent spellings of names used as join or grouping keys."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lower,
    pandas_udf,
    regexp_replace,
    struct,
    trim,
)

from route_adherence.functions.text import WHITE_SPACE
from route_adherence.operators.fuzzy import find_fuzzy_matches
from route_adherence.operators.joins import lookup
from route_adherence.sources.scratch import materialize


def match_unmapped_supervisors(visits: DataFrame, area_map: DataFrame) -> DataFrame:
    """Return supervisors missing from ``area_map``, each with the closest mapped name within edit distance 2."""
    normalized_name = lower(trim("supervisor"))
    visit_counts = visits.groupBy("supervisor").agg(count("*").alias("visit_count"))
    unmapped = materialize(
        visit_counts.join(
            area_map.select("supervisor").distinct(), "supervisor", "left_anti"
        )
    )
    unmapped = unmapped.withColumn("text", normalized_name).where("text != ''")
    mapped_names = area_map.withColumn("candidate", normalized_name).where(
        "candidate != ''"
    )
    candidates = mapped_names.groupBy("candidate").agg(
        F.min("supervisor").alias("suggestion")
    )
    fuzzy_matches = lookup(
        find_fuzzy_matches(
            unmapped.select("text").distinct(), candidates.select("candidate")
        ),
        candidates,
        "candidate",
    )
    best_matches = fuzzy_matches.groupBy("text").agg(
        F.min(struct("distance", "suggestion")).alias("best")
    )
    suggestions = lookup(
        unmapped, best_matches, "text", "left", stored=True, no_larger_than=unmapped
    )
    return suggestions.select(
        "supervisor", "visit_count", "best.suggestion", "best.distance"
    )


def find_collaborator_variants(visits: DataFrame) -> DataFrame:
    """Find names that differ only in case, accents or whitespace, with the most frequent one as ``preferred``."""
    visit_counts = (
        visits.where("collaborator IS NOT NULL")
        .groupBy("collaborator")
        .agg(count("*").alias("visit_count"))
    )
    spellings = materialize(
        visit_counts.withColumn("folded", _normalize_name("collaborator"))
    ).where("folded != ''")
    most_frequent = F.min(struct(-col("visit_count"), "collaborator"))["collaborator"]
    name_groups = spellings.groupBy("folded").agg(
        count("*").alias("spellings"), most_frequent.alias("preferred")
    )
    variants = lookup(
        spellings, name_groups.where("spellings > 1"), "folded", stored=True
    )
    return variants.select(
        "collaborator", "folded", "visit_count", "spellings", "preferred"
    )


def _normalize_name(name_col: str) -> Column:
    """Lowercase a name, strip accents, and trim and collapse whitespace."""

    # Spark has no built-in Unicode decomposition. The UDF processes each distinct spelling once. It is
    # nested so that it is serialized by value and executors do not need this package installed.
    @pandas_udf("string")
    def strip_accents(names: pd.Series) -> pd.Series:
        decomposed = names.str.normalize("NFD")
        combining_marks = [
            char
            for char in set(decomposed.str.cat())
            if unicodedata.category(char).startswith("M")
        ]
        return decomposed.str.translate(dict.fromkeys(map(ord, combining_marks)))

    return trim(
        regexp_replace(lower(strip_accents(name_col)), f"[{WHITE_SPACE}]+", " ")
    )
