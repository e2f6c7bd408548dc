"""Generate a short comment on each doctor's scorecard and the full message that includes it.

Comments come from a caller-supplied language model. If there is no model or a call fails, the
template for the doctor's progress band is used as a fallback, as recorded in `comment_source`.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    lit,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from scanledger.functions.formatting import (
    MISSING_VALUE_PLACEHOLDER,
    format_figure,
    format_percent,
)
from scanledger.functions.text import empty_to_null, trim_space
from scanledger.marts.ai_reports import read_sources
from scanledger.reports.scorecards import (
    ROSTER_RUN,
    SOURCES,
    compute_doctor_scorecards,
    format_scorecard_columns,
)
from scanledger.run import Run
from scanledger.session import checkpoint
from scanledger.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)

# Takes a batch of prompts and returns one answer per prompt. It runs on executors, so it must be
# picklable.
LanguageModel = Callable[[list[str]], Sequence[str | None]]
PROMPTS_PER_CALL = 32

# Progress band thresholds, as a projected share of the monthly work quota (`norm`).
ON_TRACK_ABOVE = 0.9
BEHIND_BELOW = 0.6

# Band -> (model instruction, fallback template). The template takes the projected percentage and
# the projected shortfall in work units.
BAND_TEMPLATES = {
    "on_track": (
        "Thank the doctor for the result.",
        "At this pace you will reach %1$s of your norm. Thank you for a strong month.",
    ),
    "within_reach": (
        "Encourage the doctor and say how much is missing.",
        "At this pace you will reach %1$s of your norm. %2$s more work units would close the gap.",
    ),
    "behind": (
        "Ask the doctor, kindly but clearly, to look at their pace.",
        "At this pace you will reach only %1$s of your norm, %2$s work units short. "
        "Please look at your schedule.",
    ),
    "unknown": (
        "Say that the plan is incomplete, so no projection can be made.",
        "Your plan for the month is incomplete, so we cannot compare your pace with your norm.",
    ),
}

# The prompt includes only metrics, so no personal names leave the cluster.
PROMPT_TEMPLATE = (
    "Write two to four supportive, specific sentences to a radiologist about their month so far, "
    "with no greeting. Work units done: %s (%s of the norm of %s). "
    "Projected for the month: %s (%s of the norm). %s"
)
MESSAGE_TEMPLATE = """Your figures on %s
%s, %s, post %s
Hours worked: %s of %s (%s)
Norm: %s
Done so far: %s (%s)
At the current pace: %s (%s)

%s"""


def _progress_band() -> Column:
    share = col("projected_share")
    return (
        when(col("projected_pct") == MISSING_VALUE_PLACEHOLDER, "unknown")
        .when(share > ON_TRACK_ABOVE, "on_track")
        .when(share >= BEHIND_BELOW, "within_reach")
        .otherwise("behind")
    )


def _select_by_band(values: dict[str, Column]) -> Column:
    return coalesce(
        *(when(col("band") == band, value) for band, value in values.items())
    )


def _query_model(
    df: DataFrame, model: LanguageModel, parallel_calls: int, batch_size: int
) -> DataFrame:
    """Add each prompt's `answer` and log failures. Checkpointing avoids repeating model calls."""

    def run_inference(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), batch_size):
                chunk = batch.slice(start, batch_size)
                failure = None
                try:
                    answers = pa.array(model(chunk["prompt"].to_pylist()), pa.string())
                    chunk = chunk.append_column("answer", answers)
                except Exception as error:
                    failure = repr(error)
                    chunk = chunk.append_column(
                        "answer", pa.nulls(len(chunk), pa.string())
                    )
                yield chunk.append_column(
                    "failure", pa.array([failure] * len(chunk), pa.string())
                )

    schema = StructType(
        [*df.schema, *StructType.fromDDL("answer string, failure string")]
    )
    responses = checkpoint(
        df.repartition(parallel_calls).mapInArrow(run_inference, schema)
    )
    failure_count, sample_error = responses.agg(
        count("failure"), F.min("failure")
    ).first()
    if failure_count:
        log.warning(
            "the language model failed on %d prompts, for example with %s",
            failure_count,
            sample_error,
        )
    return responses


def generate_commentary(
    scorecards: DataFrame,
    run: Run,
    model: LanguageModel | None = None,
    batch_size: int = PROMPTS_PER_CALL,
    parallel_calls: int = 8,
) -> DataFrame:
    """Return one row per scorecard, with its `band`, `comment` and full `message`."""
    instruction = _select_by_band(
        {band: lit(text) for band, (text, _) in BAND_TEMPLATES.items()}
    )
    metric_columns = (
        "units_text",
        "achieved_pct",
        "norm_text",
        "projected_text",
        "projected_pct",
    )
    df = (
        scorecards.withColumns(format_scorecard_columns(run))
        .withColumn("band", _progress_band())
        .withColumn(
            "prompt", format_string(PROMPT_TEMPLATE, *metric_columns, instruction)
        )
        .withColumn("shortfall", format_figure(col("norm") - col("projected")))
    )
    if model is None:
        df = df.withColumn("answer", lit(None).cast("string"))
    else:
        df = _query_model(df, model, parallel_calls, batch_size)

    model_comment = empty_to_null(trim_space("answer"))
    fallback_comment = _select_by_band(
        {
            band: format_string(template, "projected_pct", "shortfall")
            for band, (_, template) in BAND_TEMPLATES.items()
        }
    )
    message = format_string(
        MESSAGE_TEMPLATE,
        "report_date",
        coalesce("fio", lit(MISSING_VALUE_PLACEHOLDER)),
        coalesce("department", lit(MISSING_VALUE_PLACEHOLDER)),
        format_figure("plan.rate"),
        format_figure("plan.done_hours"),
        format_figure("plan.monthly_hours"),
        format_percent(try_divide("plan.done_hours", "plan.monthly_hours")),
        "norm_text",
        "units_text",
        "achieved_pct",
        "projected_text",
        "projected_pct",
        "comment",
    )
    return df.withColumn("comment", coalesce(model_comment, fallback_comment)).select(
        "medical_employee_id",
        "recipient_id",
        "fio",
        "projected_share",
        "band",
        "comment",
        when(model_comment.isNotNull(), "model")
        .otherwise("fixed_wording")
        .alias("comment_source"),
        message.alias("message"),
    )


def doctor_commentary(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    run: Run = ROSTER_RUN,
    model: LanguageModel | None = None,
    batch_size: int = PROMPTS_PER_CALL,
) -> DataFrame:
    """Add a `model` or fallback comment to each scorecard and export the messages to the outbox."""
    scorecards = compute_doctor_scorecards(
        *read_sources(spark, data_dir, SOURCES, target), run
    )
    commentary = checkpoint(generate_commentary(scorecards, run, model, batch_size))
    Warehouse(spark, target).export(
        "message_outbox", commentary.select("recipient_id", "message"), run
    )
    return commentary
