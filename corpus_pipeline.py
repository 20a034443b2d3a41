"""Five-stage `throng.llm` pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the directory containing the input tables.

All stages handle empty tables, nulls in any column and texts of any length, and all but the last pass extra
columns through regardless of their names. Null text is treated as empty: it is never toxic or a duplicate, has
no words, and is packed as a single end token. Rows that share an id are deduplicated in the near-duplicate stage,
which breaks ties by smallest id. Rows with a null id are never deduplicated but are otherwise processed normally.
"""

from pyspark.sql import DataFrame, SparkSession

from throng.llm import queries
from throng.llm.mixing import mix_sources, round_robin_weights
from throng.llm.near_duplicates import drop_near_duplicates
from throng.llm.packing import pack_documents
from throng.llm.secrets import redact_secrets
from throng.llm.toxicity import drop_toxic, fit_toxicity
from throng.toolkit.folders import new_scratch_path


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity classifier on the training labels and drop the documents it flags."""
    labels = queries.read_table(spark, sf_dir, "labels").where(~queries.is_held_out())
    return drop_toxic(docs, fit_toxicity(docs, labels))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (Jaccard similarity of at least 80% on five-word shingles)."""
    return drop_near_duplicates(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars`. No documents are dropped."""
    return redact_secrets(docs, length="n_chars")


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Repeated documents keep their original id."""
    return mix_sources(
        docs,
        round_robin_weights(*queries.SOURCE_WEIGHTS),
        queries.MIX_BUDGET,
        queries.MAX_REPEATS,
    )


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return its token ids as pieces, with their positions in the training sequences."""
    return pack_documents(docs, queries.load_corpus_encoder(), queries.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("secrets", without_secrets),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table.

    Each stage's result is written as Parquet under `output_dir` and read back. The default location is a
    scratch path in the shared directory.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
