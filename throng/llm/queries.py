"""Predefined corpus queries and their configuration. Each query takes a Spark session and the table directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from throng.llm.columns import utf8_col
from throng.llm.mixing import plan_mix, round_robin_weights
from throng.llm.near_duplicates import SimilarityConfig, cluster_near_duplicates
from throng.llm.packing import merge_leftovers, pack_partitions
from throng.llm.repeats import remove_repeats
from throng.llm.secrets import RULES, scan_secrets
from throng.llm.tokens import Encoder
from throng.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity
from throng.llm.url_filter import ALLOW, BLOCK, classify_urls
from throng.llm.vector_search import quantize, top_inner_products
from throng.llm.warc import extract_page_id, read_warc, write_warc
from throng.toolkit.folders import new_scratch_path
from throng.toolkit.frames import create_small_df

URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)

NUM_FOLDS = 4
HELD_OUT_FOLD = 2

SHINGLE_WORDS = 4

VECTOR_SCALE = 64
QUERY_STRIDE = 20
NUM_NEIGHBOURS = 20

SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_REPEATS = 2

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
SEQUENCE_TOKENS = 4096


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether `doc_id` is in the held-out fold, whose labels are used only for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == HELD_OUT_FOLD


def load_corpus_encoder() -> Encoder:
    return Encoder.load(TOKENIZER_FILE, END_OF_DOCUMENT, by_word=True)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's match count per rule, a digest of the rule spans, and all spans as kind:start:end."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    kinds = [rule.kind for rule in RULES]
    return scan_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write pages to WARC and read the records back. The archives are new, so any corrupt record raises an error."""
    archive_path = new_scratch_path(spark, "archives")
    write_warc(read_table(spark, folder, "pages"), archive_path)
    corruption_error = F.raise_error(
        F.format_string("%s at byte %d of %s", "fault", "offset", "file")
    )
    return read_warc(spark, archive_path, with_payloads=False).select(
        F.when(F.col("fault").isNull(), extract_page_id(F.col("record_id")))
        .otherwise(corruption_error)
        .alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        extract_page_id(F.col("refers_to")).alias("refers_to"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is kept as the cluster's representative."""
    return cluster_near_duplicates(
        read_table(spark, folder, "documents"), SimilarityConfig(SHINGLE_WORDS)
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_table(spark, folder, "documents")
    model = fit_toxicity(
        docs, read_table(spark, folder, "labels").where(~is_held_out())
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's longest matching rule and verdict. URLs with no match in the filter cascade are allowed."""
    rules = create_small_df(
        spark, URL_RULES, verdict="string", host="string", path="string"
    )
    return classify_urls(read_table(spark, folder, "pages"), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document substring deduplication statistics and a digest of the remaining bytes."""
    num_bytes = F.length(utf8_col("text")).cast("long")
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - F.length("kept")).alias("n_removed"),
        F.size("repeats").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 neighbours of every 20th embedding by quantized inner product, excluding self-matches."""
    vectors = read_table(spark, folder, "embeddings").withColumn(
        "vector", quantize(F.col("embedding"), VECTOR_SCALE)
    )
    return top_inner_products(
        vectors.where(F.col("vec_id") % QUERY_STRIDE == 0), vectors, NUM_NEIGHBOURS
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the word count each document contributes to the training mix, with its source's size and target."""
    plan = plan_mix(
        read_table(spark, folder, "documents"),
        round_robin_weights(*SOURCE_WEIGHTS),
        MIX_BUDGET,
        MAX_REPEATS,
    )
    return plan.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in the packed sequences, with its token IDs replaced by a checksum."""
    pieces = pack_partitions(
        read_table(spark, folder, "documents"), load_corpus_encoder(), SEQUENCE_TOKENS
    )
    checksums = pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )
    return merge_leftovers(checksums, SEQUENCE_TOKENS)
