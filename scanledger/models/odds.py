"""A risk model for categorical features, fitted from counts in a single pass over the data.

The predicted log-odds are those of the row's base category plus one effect per additional
factor. Each effect compares a level's observed outcomes with those expected from its rows' base
rates, and is shrunk toward zero by empirical Bayes. Shrinkage is stronger for small levels and
for factors with low between-level variance. Factors without significant variance are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    exp,
    lit,
    log,
    log1p,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from scanledger.operators.joins import lookup_join
from scanledger.session import checkpoint, write_work_table

# Pseudo-count that smooths each base category toward the overall rate.
BASE_PRIOR_ROWS = 2

# Significance threshold for a factor's excess variance, in standard errors.
SIGNIFICANCE = 3


@dataclass(frozen=True)
class OddsModel:
    """A fitted model: the `overall_rate`, and the log-odds `effects` per factor and level."""

    factors: Sequence[str]
    overall_rate: float
    effects: DataFrame

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the probability as `output_col`. Levels unseen in training have zero effect."""
        scored = df.withColumn("_log_odds", _logit(lit(self.overall_rate)))
        for factor in self.factors:
            effects = self.effects.filter(col("_factor") == factor).drop("_factor")
            scored = (
                lookup_join(
                    scored.withColumn("_level", _level(factor)), effects, ["_level"]
                )
                .withColumn("_log_odds", col("_log_odds") + zeroifnull("_effect"))
                .drop("_level", "_effect")
            )
        probability = F.round(1 / (1 + exp(-col("_log_odds"))), 9)
        return scored.select(*df.columns, probability.alias(output_col))


def fit_odds(
    df: DataFrame, label_col: str, base_factor: str, factors: Sequence[str]
) -> OddsModel:
    """Fit a model that predicts the boolean `label_col` from `base_factor` and `factors`."""
    counts = checkpoint(
        df.groupBy(base_factor, *factors).agg(
            count("*").alias("n"), count_if(label_col).alias("hits")
        )
    )
    n, positives = counts.agg(F.sum("n"), F.sum("hits")).first()
    overall_rate = ((positives or 0) + 0.5) / ((n or 0) + 1)

    smoothed_rate = (F.sum("hits") + BASE_PRIOR_ROWS * overall_rate) / (
        F.sum("n") + BASE_PRIOR_ROWS
    )
    counts = counts.withColumn("_level", _level(base_factor))
    base_rates = counts.groupBy("_level").agg(smoothed_rate.alias("rate"))
    base_effects = base_rates.select(
        lit(base_factor).alias("_factor"),
        "_level",
        (_logit(col("rate")) - _logit(lit(overall_rate))).alias("_effect"),
    )
    other_effects = _estimate_shrunk_effects(
        lookup_join(counts, base_rates, ["_level"]), factors
    )
    effects = write_work_table(base_effects.unionByName(other_effects))
    return OddsModel([base_factor, *factors], overall_rate, effects)


def _estimate_shrunk_effects(counts: DataFrame, factors: Sequence[str]) -> DataFrame:
    n = col("n")
    rate = col("rate")
    variance = col("variance")
    level_stats = checkpoint(
        counts.withColumns({factor: _level(factor) for factor in factors})
        .unpivot(["n", "hits", "rate"], list(factors), "_factor", "_level")
        .groupBy("_factor", "_level")
        .agg(
            F.sum(n).alias("n"),
            F.sum("hits").alias("hits"),
            (_deterministic_sum(n * rate) / F.sum(n)).alias("rate"),
            _deterministic_sum(n * rate * (1 - rate)).alias("variance"),
        )
        .filter(variance > 0)
    )
    # Estimate the variance of each factor's true effects by the method of moments.
    excess_variance = _deterministic_sum((col("hits") - n * rate) ** 2 - variance)
    weight = _deterministic_sum(variance**2)
    std_error = sqrt(2 * weight + _deterministic_sum(variance))
    factor_variances = (
        level_stats.groupBy("_factor")
        .agg(
            when(
                excess_variance > SIGNIFICANCE * std_error,
                try_divide(excess_variance, weight),
            ).alias("spread")
        )
        .dropna()
    )
    pseudo_count = 1 / (col("spread") * rate * (1 - rate))
    shrunk_rate = (col("hits") + pseudo_count * rate) / (n + pseudo_count)
    return lookup_join(level_stats, factor_variances, ["_factor"], "inner").select(
        "_factor", "_level", (_logit(shrunk_rate) - _logit(rate)).alias("_effect")
    )


def _level(factor: str) -> Column:
    """Encode a factor's value as a string, treating null as a separate level."""
    return coalesce(concat(lit("="), col(factor).cast("string")), lit("null"))


def _logit(probability: Column) -> Column:
    return log(probability) - log1p(-probability)


def _deterministic_sum(value: Column) -> Column:
    """Sum as decimals, so the result is independent of row order and refits match exactly."""
    return F.sum(value.cast("decimal(38,12)")).cast("double")
