"""Approximate statistics over the full history, using fixed-size, mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
)

from scanledger.functions.text import empty_to_null
from scanledger.functions.times import month_start
from scanledger.reports.reading_time import PROCEDURE_CODE, aggregate_readings
from scanledger.run import DEFAULT_RUN, Run
from scanledger.sources.tables import SIGNED_AT, read_table

QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}

# The relative rank error of a quantile is at most 1 / accuracy.
QUANTILE_ACCURACY = 5000

# HyperLogLog with 2**15 buckets has a standard error of 0.6%.
HLL_PRECISION = 15


def estimate_quantiles(conclusions: DataFrame) -> DataFrame:
    """Compute the exact reading count and approximate duration quantiles per procedure."""
    estimates = percentile_approx(
        "duration_seconds", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        aggregate_readings(conclusions)
        .groupBy(PROCEDURE_CODE)
        .agg(
            count("*").alias("n_studies"),
            *(
                estimates[index].cast("double").alias(name)
                for index, name in enumerate(QUANTILES)
            ),
        )
    )


def estimate_distinct_counts(conclusions: DataFrame, run: Run) -> DataFrame:
    """Estimate distinct studies and patients per modality, both monthly and all-time.

    All-time rows have a null `month_start`. They merge the monthly sketches, so the conclusions
    are read and hashed only once.
    """
    sketch_keys = {
        "approx_studies": empty_to_null("accession_number"),
        "approx_patients": "patient_id",
    }
    month_and_total = explode(array("month_start", lit(None)))
    return (
        conclusions.filter(isnotnull(SIGNED_AT))
        .groupBy(
            "device_type", month_start(run.local_day(SIGNED_AT)).alias("month_start")
        )
        .agg(
            count("*").alias("conclusion_rows"),
            *(
                hll_sketch_agg(key, HLL_PRECISION).alias(name)
                for name, key in sketch_keys.items()
            ),
        )
        .withColumn("month_start", month_and_total)
        .groupBy("device_type", "month_start")
        .agg(
            F.sum("conclusion_rows").alias("conclusion_rows"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in sketch_keys
            ),
        )
    )


def reading_time_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail reading times per procedure, across all reading facilities."""
    return estimate_quantiles(read_table(spark, data_dir, "conclusions"))


def distinct_studies_approx(
    spark: SparkSession, data_dir: str, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Estimate distinct studies and patients per modality, since daily counts are not additive."""
    return estimate_distinct_counts(read_table(spark, data_dir, "conclusions"), run)
