"""CSV ingestion and export queries."""

from pyspark.sql import DataFrame, SparkSession

from throng.datasets.census import LAYOUT
from throng.jobs.files import (
    anonymize_files,
    expand_files,
    export_census,
    load_columns,
    load_files,
)
from throng.jobs.outputs import write_table
from throng.plans.anonymize import Summary
from throng.queries.office import ROLE_COLUMNS, SEED, K, TableCatalog
from throng.sources.lines import find_invalid_lines, infer_schemas
from throng.toolkit.folders import new_scratch_path

# Multiplier applied to the input record count for scale tests.
TRIAL_SCALE_FACTOR = 3


def csv_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write the lines that fail file validation to a quarantine table for their senders to fix."""
    lines = TableCatalog(spark, folder).table("census_lines")
    return write_table(
        find_invalid_lines(lines, LAYOUT), new_scratch_path(spark, "quarantine")
    )


def csv_schema_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each delivered file's column names and types to reveal schema drift between deliveries."""
    return infer_schemas(TableCatalog(spark, folder).table("census_lines"))


def csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the census to a CSV directory and read it back."""
    return export_census(
        TableCatalog(spark, folder).census, new_scratch_path(spark, "export")
    )


def load_deliveries(spark: SparkSession, input_path: str) -> DataFrame:
    """Load typed records from the valid CSV files in `input_path` and report the rejected files."""
    return load_files(spark, input_path, new_scratch_path(spark, "load"))


def load_role_columns(spark: SparkSession, input_path: str) -> DataFrame:
    """Load quasi-identifiers and income from the CSV files in `input_path`, ignoring extra columns and column order."""
    return load_columns(
        spark, input_path, ROLE_COLUMNS, new_scratch_path(spark, "load")
    )


def anonymize_deliveries(
    spark: SparkSession, folder: str, input_path: str
) -> DataFrame:
    """Anonymize the CSV files in `input_path` and return the release by group and income, with anonymity metrics."""
    result = anonymize_files(
        spark,
        input_path,
        K,
        new_scratch_path(spark, "anonymized"),
        TableCatalog(spark, folder).taxonomy,
    )
    return _with_summary_metrics(
        result.cells(), result.summary, "initial_k", "final_k", "suppressed_rows"
    )


def expand_deliveries(spark: SparkSession, folder: str, input_path: str) -> DataFrame:
    """Return the CSV records in `input_path`, augmented with synthetic records to the scale test size."""
    codebook = TableCatalog(spark, folder).codebook()
    return expand_files(
        spark,
        input_path,
        new_scratch_path(spark, "expanded"),
        codebook,
        SEED,
        factor=TRIAL_SCALE_FACTOR,
    ).rows


def trial_at_scale(spark: SparkSession, folder: str, input_path: str) -> DataFrame:
    """Expand, write, reload and anonymize the CSV files in `input_path`, and return the resulting groups."""
    catalog = TableCatalog(spark, folder)
    output = new_scratch_path(spark, "trial")
    expand_files(
        spark,
        input_path,
        f"{output}/input",
        catalog.codebook(),
        SEED,
        factor=TRIAL_SCALE_FACTOR,
    )
    result = anonymize_files(
        spark,
        f"{output}/input",
        K,
        f"{output}/result",
        catalog.taxonomy,
        all_or_nothing=True,
    )
    return _with_summary_metrics(
        result.groups(), result.summary, "input_rows", "suppressed_rows"
    )


def _with_summary_metrics(
    df: DataFrame, summary: Summary, *metric_names: str
) -> DataFrame:
    return df.selectExpr(
        "*", *(f"{getattr(summary, name)}L AS {name}" for name in metric_names)
    )
