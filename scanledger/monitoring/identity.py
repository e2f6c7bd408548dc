"""Reconciliation of study identifiers across sources.

Some marts key studies by accession number and others by UID. They disagree when a UID is missing
from a source or is shared by multiple accession numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, when

from scanledger.functions.text import is_non_empty
from scanledger.marts.studies import STUDY_KEY, filter_study_rows
from scanledger.operators.graphs import connected_components
from scanledger.operators.joins import lookup_join
from scanledger.operators.shaping import union_with_label
from scanledger.session import checkpoint
from scanledger.sources.tables import read_tables


def reconcile_uids(
    exams: DataFrame, conclusions: DataFrame, viewer_log: DataFrame
) -> DataFrame:
    """Find UIDs missing an exam or a conclusion, using one aggregation over all three sources."""
    sources = {
        "examined": exams.select("study_uid"),
        "concluded": conclusions.select("study_uid"),
        "was_viewed": viewer_log.select(col("study_iuid").alias("study_uid")),
    }
    has_exam = col("examined")
    has_conclusion = col("concluded")
    gap_type = (
        when(has_exam, "undescribed")
        .when(has_conclusion, "no_exam")
        .otherwise("viewer_only")
    )
    return (
        union_with_label(sources, "source")
        .filter(is_non_empty("study_uid"))
        .groupBy("study_uid")
        .agg(*(bool_or(col("source") == name).alias(name) for name in sources))
        .filter(~(has_exam & has_conclusion))
        .select("study_uid", gap_type.alias("gap"), "was_viewed")
    )


def cluster_accessions(exams: DataFrame, conclusions: DataFrame) -> DataFrame:
    """Cluster accession numbers that are linked, directly or transitively, by shared UIDs.

    Each UID links its accessions to the smallest one (the anchor) instead of pairwise. Only shared
    UIDs produce edges, so the iterative step processes just the few affected studies.
    """
    id_cols = [*STUDY_KEY, "study_uid"]
    id_pairs = exams.select(*id_cols).unionByName(conclusions.select(*id_cols))
    valid_pairs = filter_study_rows(id_pairs).filter(is_non_empty("study_uid"))
    min_accession = F.min("accession_number")
    uids = checkpoint(
        valid_pairs.groupBy("study_uid").agg(
            min_accession.alias("anchor"),
            (F.max("accession_number") != min_accession).alias("is_shared"),
        )
    )
    edges = lookup_join(
        valid_pairs, uids.filter("is_shared"), ["study_uid"], "inner"
    ).select(*STUDY_KEY, "anchor")
    accession_clusters = connected_components(edges).toDF(
        "accession_number", "cluster_id"
    )

    uid_clusters = lookup_join(
        uids.select("anchor").toDF("accession_number"),
        accession_clusters,
        STUDY_KEY,
        "inner",
    )
    count_inputs = {"n_accessions": accession_clusters, "n_uids": uid_clusters}
    cluster_sizes = (
        union_with_label(count_inputs, "counted")
        .groupBy("cluster_id")
        .agg(*(count_if(col("counted") == name).alias(name) for name in count_inputs))
    )
    return lookup_join(accession_clusters, cluster_sizes, ["cluster_id"])


def study_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find study UIDs that appear in any source but are missing an exam or a conclusion."""
    return reconcile_uids(
        *read_tables(spark, data_dir, "exams", "conclusions", "viewer_log")
    )


def study_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accession numbers that are connected by shared study UIDs."""
    return cluster_accessions(*read_tables(spark, data_dir, "exams", "conclusions"))
