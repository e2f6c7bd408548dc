"""The source tables: one Parquet file or folder each, named `<table>.parquet`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from scanledger.operators.joins import prefiltered_semi_join
from scanledger.session import configure_session

SIGNED_AT = "assignment_result_doc_created_date"
READ_START = "assignment_describe_start_date"
READING_FACILITY = "assignment_describe_mu_id"
RESULT_TYPE = "assessment_result_type_code"
AUTHOR_ID = "assignment_result_emp_id"
AUTHOR_NAME = "assignment_result_emp_fio"
AUTHOR_JOB = "assignment_result_emp_job_execution_id"

# Timestamps are in UTC. All but the last three tables may contain duplicate keys and rows.
SCHEMAS = {
    "exams": """
        assignment_conduct_id long, accession_number string, study_uid string, assignment_id long,
        assignment_status string, assignment_mu_id long, assignment_mu_name string,
        conduct_date timestamp_ntz, conduct_mo_name string, conduct_mu_name string,
        research_id long, research_name string, research_subtype_name string, device_type string,
        ae_title string, patient_id long, patient_age long, patient_birth_date date,
        payment_source string, is_contrast boolean, dose_msv double
    """,
    "conclusions": """
        accession_number string, study_uid string, patient_id long, patient_gender string,
        conduct_date timestamp_ntz, assignment_describe_start_date timestamp_ntz,
        assignment_result_doc_created_date timestamp_ntz, assignment_describe_mu_id long,
        assignment_status string, assessment_result_type_code int, assignment_result_emp_id long,
        assignment_result_emp_fio string, assignment_result_emp_job_execution_id long,
        diagnostic_code string, diagnostic_name string, diag_code string, device_type string,
        ae_title string, body_part string, payment_source string, conduct_mo_name string,
        conduct_mu_name string, conduct_district_name string
    """,
    "study_tasks": """
        accession_number string, feed string, created_at timestamp_ntz, ended_at timestamp_ntz,
        status string, action_code string, reading_type_code string, cito string, ae_title string,
        assignment_id long, job_execution_id long, job_name string, comments string
    """,
    "ai_reports": "app_source string, raw_data string, computed_data string",
    "viewer_log": """
        study_iuid string, series_iuid string, opened_at timestamp_ntz, modality string,
        procedure_name string, access_method string
    """,
    "status_changes": """
        event_id string, patient_id long, medical_employee_job_info_id long,
        change_time timestamp_ntz, status string
    """,
    "benefits": """
        patient_id long, start_date date, end_date date, benefit_short_name string,
        benefit_code string, patient_status_id string, status_llo_id string
    """,
    "doctor_verdicts": """
        entry_id long, accession_number string, signed_at timestamp_ntz, entered_at timestamp_ntz,
        verdict string, impression string
    """,
    "chat_messages": "message_id long, chat_id long, sent_at timestamp_ntz, message_text string",
    "staff": """
        medical_employee_id long, record_type string, doctor_id long, fio string, sdate date,
        edate date, cur int, department string, rate double, done_hours double,
        monthly_hours double, start_work date, all_days int, days_done int, sick int,
        recipient_id long
    """,
    "landed_files": """
        file_id long, feed string, file_path string, landed_at timestamp_ntz, body string,
        raw_bytes binary
    """,
    "facilities": """
        lpu_id long, main_lpu_id long, lpu_short_name string, main_lpu_short_name string
    """,
    "tariffs": """
        diagnostic_code string, service_type string, anatomical_areas int,
        coefficient decimal(10,2), valid_from date, valid_to date
    """,
}

# By default a file stream skips a new file whose modification time is over a week old.
ALL_FILES_OPTIONS = {"maxFileAge": "36500d"}

# A hash of a file's path, size and modification time, used for change detection.
FILE_VERSION = "file_version"

# Maximum number of files in a scan's IN filter, which lets Spark prune all other files.
MAX_NAMED_FILES = 10_000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return (
        configure_session(spark)
        .read.schema(SCHEMAS[name])
        .parquet(table_path(data_dir, name))
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_table_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a source table with the schema inferred from its files, for jobs that validate it."""
    return configure_session(spark).read.parquet(table_path(data_dir, name))


def list_table_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """List the `file_version` of each file in a source table without opening the files."""
    reader = (
        configure_session(spark)
        .read.option("recursiveFileLookup", True)
        .format("binaryFile")
    )
    return reader.load(table_path(data_dir, name)).select(
        _file_version().alias(FILE_VERSION)
    )


def read_table_files(
    spark: SparkSession, data_dir: str, name: str, files: DataFrame
) -> DataFrame:
    """Read the given `files` from `list_table_files`, adding `file_version` to each row."""
    df = read_table(spark, data_dir, name).withColumn(FILE_VERSION, _file_version())
    versions = files.select(FILE_VERSION).take(MAX_NAMED_FILES + 1)
    if len(versions) > MAX_NAMED_FILES:
        return prefiltered_semi_join(df, files, [FILE_VERSION])
    version_literals = ", ".join(f"{version}L" for (version,) in versions)
    return df.filter(f"{FILE_VERSION} IN ({version_literals or 'NULL'})")


def _file_version() -> Column:
    metadata_fields = ("file_path", "file_size", "file_modification_time")
    return xxhash64(*(f"_metadata.{field}" for field in metadata_fields))


def repartition_for_parsing(df: DataFrame) -> DataFrame:
    """Repartition `df` before parsing if it has fewer input files than there are cores.

    Text compresses so well that one small file can take minutes to parse. Large tables already
    have enough files and are not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or not 0 < len(df.inputFiles()) < num_cores:
        return df
    return df.repartition(num_cores)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a source table's files, oldest first, at most `files_per_batch` per micro-batch."""
    reader = (
        configure_session(spark)
        .readStream.schema(SCHEMAS[name])
        .options(**ALL_FILES_OPTIONS)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A streaming source path must be a folder or a glob, and the table may be a single file.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))
