"""Jobs that load, anonymize and expand census CSV files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from throng.datasets.census import INCOME, LAYOUT, Codebook, build_record_rules
from throng.jobs.outputs import JobResult
from throng.jobs.publish import publish
from throng.operators.synthesis import expand
from throng.plans.anonymize import Anonymization, Strategy, anonymize
from throng.sources.csv_files import read_csv, write_csv
from throng.sources.deliveries import read_by_column_name, read_deliveries
from throng.sources.layout import CsvLayout
from throng.taxonomy import Taxonomy
from throng.toolkit.folders import require_path_absent


def load_files(spark: SparkSession, input_path: str, report_folder: str) -> DataFrame:
    """Load typed records from valid files and list rejected files in `refused` under `report_folder`."""
    ingested = read_deliveries(spark, input_path, LAYOUT)
    ingested.refused.write.json(f"{report_folder}/refused")
    return ingested.records


def load_columns(
    spark: SparkSession, input_path: str, columns: Sequence[str], report_folder: str
) -> DataFrame:
    """Load `columns` by name from files of any layout, reporting rejected files as `load_files` does."""
    ingested = read_by_column_name(spark, input_path, columns)
    ingested.refused.write.json(f"{report_folder}/refused")
    return ingested.records


def anonymize_files(
    spark: SparkSession,
    input_path: str,
    k: int,
    output_folder: str,
    taxonomy: Taxonomy,
    strategy: Strategy | str = Strategy.LAST_VALID,
    all_or_nothing: bool = False,
) -> Anonymization:
    """Make the input records k-anonymous, and write the release, the cut and the reports.

    Nothing is written if `k` cannot be reached. Invalid files are skipped and listed in
    `refused`, or fail the job if `all_or_nothing` is set.
    """
    require_path_absent(spark, output_folder)
    ingested = read_deliveries(spark, input_path, LAYOUT, all_or_nothing)
    ingested.require_some()
    result = anonymize(ingested.records, taxonomy, INCOME, k, strategy).collapsed()
    if ingested.refused_files:
        ingested.refused.write.json(f"{output_folder}/refused")
    publish(result, output_folder, "csv", with_trace=False)
    return result


def expand_files(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    codebook: Codebook,
    seed: int,
    target_rows: int | None = None,
    factor: int | None = None,
    single_file: bool = False,
    layout: CsvLayout = LAYOUT,
) -> JobResult:
    """Add synthetic records to the valid input to reach a target row count, and write the result as CSV.

    The target is `target_rows` or `factor` times the input count; no rows are added if the input already meets it.
    The returned rows include an `origin` column that is not written. `layout` may use different names for the
    census fields, in which case the output uses them too. The job fails if every input file is rejected.
    """
    if (target_rows is None) == (factor is None):
        raise ValueError("give either target_rows or factor")
    if [field.type for field in layout.fields] != [
        field.type for field in LAYOUT.fields
    ]:
        raise ValueError("the layout must have the census fields in their order")
    require_path_absent(spark, output_folder)
    ingested = read_deliveries(spark, input_path, layout)
    ingested.require_some()
    input_count = ingested.record_count
    target_count = factor * input_count if target_rows is None else target_rows
    records = ingested.records.drop("file_name").toDF(*LAYOUT.names)
    expanded = expand(
        records, target_count, build_record_rules(codebook), seed, input_count
    )
    write_csv(
        layout.to_file_columns(expanded.select(LAYOUT.names).toDF(*layout.names)),
        output_folder,
        single_file,
    )
    generated_count = max(target_count - input_count, 0)
    report = {
        "input_rows": input_count,
        "generated_rows": generated_count,
        "refused_files": ingested.refused_files,
    }
    return JobResult(expanded, report)


def export_census(
    census: DataFrame, folder: str, single_file: bool = False
) -> DataFrame:
    """Write the census columns as CSV with the input file header, then read them back with strict parsing."""
    write_csv(LAYOUT.to_file_columns(census), folder, single_file)
    return LAYOUT.from_file_columns(
        read_csv(census.sparkSession, folder, LAYOUT.file_schema, multiline=True)
    )
