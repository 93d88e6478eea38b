"""Default settings for the corpus jobs, shared by the predefined queries and the pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, isnull, lit, when

from route_adherence.llm.mixing import MixPlan, plan_mix
from route_adherence.llm.quality import QualityModel, fit_quality_model
from route_adherence.operators.ordering import with_row_number

# Grades derived from the quality and toxic flags in the labels table.
JUNK, TOXIC, CLEAN = 0, 1, 2

# Training on a bad document costs more than dropping a good one, so require a high probability of being clean.
MIN_CLEAN_PROBABILITY = 0.9

# Mix weights are assigned round-robin to sources sorted by name. The total target is 1.5 times the corpus size.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_VOLUME = 1.5
MAX_REPEATS = 2

# Vocabulary files for encoding training data and for counting tokens.
TRAINING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"


def fit_labelled_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit a model on the grades ``JUNK`` (quality 0), ``TOXIC`` (well written but toxic) and ``CLEAN``."""
    toxicity_grade = when(col("toxic") == 1, TOXIC).when(col("toxic") == 0, CLEAN)
    grade = when(col("quality") == 0, JUNK).when(col("quality") == 1, toxicity_grade)
    return fit_quality_model(docs, labels.select("doc_id", grade.alias("grade")))


def plan_standard_mix(doc_sizes: DataFrame) -> MixPlan:
    """Plan the mix from ``doc_id``, ``source`` and ``size``. Sources get weights in code point order, nulls last."""
    ranked_sources = with_row_number(
        doc_sizes.select("source").distinct(), [], [isnull("source"), "source"]
    )
    weight = lit(list(SOURCE_WEIGHTS))[(col("position") - 1) % len(SOURCE_WEIGHTS)]
    weights = ranked_sources.select("source", weight.alias("weight"))
    return plan_mix(
        doc_sizes,
        array("source"),
        col("size"),
        weights,
        volume=MIX_VOLUME,
        max_repeats=MAX_REPEATS,
    )
