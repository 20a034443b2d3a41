"""Input table catalog, schemas and anonymization policy settings."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from throng.datasets.census import INCOME, LAYOUT, QIDS, Codebook
from throng.operators.microdata import Microdata
from throng.sources.documents import flatten_documents, load_taxonomy
from throng.sources.settings import load_codebook, load_cuts
from throng.taxonomy import Cut, Taxonomy

K = 100
SEED = 42
ACTIVE_TAXONOMY = "main"
APPROVED_CUTS = ("coarse", "fine", "regional", "standard")
ROLE_COLUMNS = (*QIDS, INCOME)

# Quasi-identifiers shared by the census and the public register.
REGISTER_QIDS = ("education", "marital_status", "occupation", "native_country", "sex")

# Cap the micro-batch size so that a restart reprocesses one batch rather than the whole backlog.
MAX_BATCH_BYTES = 2**39


def _string_columns_ddl(names: Sequence[str]) -> str:
    return ", ".join(f"{name} string" for name in names)


# Explicit schemas fail fast on schema drift, allow streaming reads, and avoid a schema inference job per read.
SCHEMAS = {
    "census": "record_id bigint, household_id bigint, area_id bigint, "
    + "".join(f"{field.name} {field.type}, " for field in LAYOUT.fields)
    + "surveyed_at timestamp_ntz, received_at timestamp_ntz",
    "census_lines": "file_name string, line_no bigint, line_text string",
    "census_changes": f"change_id bigint, record_id bigint, change_kind string, {_string_columns_ddl(ROLE_COLUMNS)}, "
    "changed_at timestamp_ntz, received_at timestamp_ntz",
    "public_register": f"entry_id bigint, full_name string, area_id bigint, age int, {_string_columns_ddl(REGISTER_QIDS)}",
    "areas": "area_id bigint, parent_id bigint, area_name string",
    "taxonomy_docs": "taxonomy string, body string",
    "cut_nodes": "cut_name string, attribute string, node string",
    "split_plans": "plan_name string, step_no int, attribute string, node string",
    "release_requests": "request_name string, taxonomy string, qids array<string>, "
    "sensitive_column string, requested_k bigint",
    "codebook": "attribute string, code int, label string",
}


class TableCatalog:
    """Reads the tables in `folder`, each stored as a file or directory named `<name>.parquet`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def table(self, table_name: str) -> DataFrame:
        return self.spark.read.load(
            self.path(table_name), "parquet", SCHEMAS.get(table_name)
        )

    def stream(self, table_name: str) -> DataFrame:
        reader = self.spark.readStream.schema(SCHEMAS[table_name]).option(
            "maxBytesPerTrigger", MAX_BATCH_BYTES
        )
        # Use a glob pattern so the path can match either a single file or a directory.
        return reader.parquet(f"{self.folder}/{{{table_name}.parquet}}")

    @cached_property
    def census(self) -> DataFrame:
        return self.table("census")

    @cached_property
    def taxonomy(self) -> Taxonomy:
        return load_taxonomy(self.table("taxonomy_docs"), ACTIVE_TAXONOMY, QIDS)

    def nodes(self, taxonomy_name: str = ACTIVE_TAXONOMY) -> DataFrame:
        documents_df = self.table("taxonomy_docs")
        return flatten_documents(
            documents_df.where(documents_df.taxonomy == taxonomy_name)
        )

    def cuts(self, names: Sequence[str] | None = APPROVED_CUTS) -> dict[str, Cut]:
        return load_cuts(self.table("cut_nodes"), self.taxonomy, names)

    def cut(self, name: str) -> Cut:
        return self.cuts([name])[name]

    def codebook(self) -> Codebook:
        return load_codebook(self.table("codebook"))

    def matched_rows(self) -> Microdata:
        return Microdata.of(self.census, self.taxonomy, INCOME)

    def complete_rows(self) -> Microdata:
        return self.matched_rows().complete()
