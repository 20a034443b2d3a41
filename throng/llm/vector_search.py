"""Exact top-k maximum inner product search, with one ball tree per shard of vectors.

Queries are shuffled in blocks, so neither side is ever broadcast or collected. Each block searches the shards in
rounds of increasing size. Results are merged between rounds, and each query's kth score becomes the pruning
threshold for the next shards, which return only results that outrank it.
"""

import io
from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from throng.llm.ball_tree import NO_ID, NO_SCORE, BallTree, BestResults
from throng.llm.columns import quoted_col
from throng.llm.tables import materialize
from throng.llm.tasks import map_groups
from throng.toolkit.frames import top_n_per_group
from throng.toolkit.joins import SizedTable

MAX_SHARD_SIZE = 16_384
MIN_SHARD_SIZE = 1_024
BLOCK_SIZE = 2_048

# Each round multiplies the cumulative number of shards searched per query by this factor.
WAVE_GROWTH = 8

_RESULT_SCHEMA = "query_id bigint, vec_id bigint, loss bigint"


def quantize(vector: Column, scale: int) -> Column:
    """Return floor(scale * x) for each component, or null if the vector is null or has a null or non-finite value."""
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own_id: bool = True,
    vec_id: str = "vec_id",
    vector: str = "vector",
) -> DataFrame:
    """Return up to `k` best candidates per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both tables have an integer id and an integer vector; other columns are not read. Ties go to the smaller
    id. Shorter vectors are zero-padded. Rows are dropped if their id, vector or any component is null, or if
    the vector's norm is so large that a score could overflow 64 bits. Rows are deduplicated by id, keeping
    the lexicographically smallest vector. If either table is empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries, candidates = (
        _prepare_vectors(df, vec_id, vector) for df in (queries, candidates)
    )
    num_cores = queries.df.sparkSession.sparkContext.defaultParallelism
    num_candidates = candidates.figures["rows"]
    num_shards = max(
        ceil(num_candidates / MAX_SHARD_SIZE),
        min(num_cores, num_candidates // MIN_SHARD_SIZE),
        1,
    )
    num_blocks = max(ceil(queries.figures["rows"] / BLOCK_SIZE), 1)
    by_shard = candidates.df.withColumn(
        "shard", F.pmod(F.xxhash64("id"), num_shards)
    ).groupBy("shard")
    trees = materialize(
        map_groups(by_shard, _build_shard_index, "shard bigint, tree binary")
    ).df

    query_df = queries.df.withColumn("block", F.pmod(F.xxhash64("id"), num_blocks))
    top_k = query_df.selectExpr(
        "id AS query_id", "id AS vec_id", "0L AS loss", "0 AS _rank"
    ).limit(0)
    round_start = 0
    while round_start < num_shards:
        round_end = min(max(round_start * WAVE_GROWTH, 1), num_shards)
        cutoffs = top_k.where(F.col("_rank") == k).selectExpr(
            "query_id AS id", "-loss AS floor", "vec_id AS floor_id"
        )
        by_block = query_df.join(cutoffs, "id", "left").groupBy("block")
        packed_blocks = map_groups(
            by_block, _pack_query_block, "block bigint, queries binary"
        )
        # Start blocks at different shards to balance the first round across all of them.
        assignments = (
            packed_blocks.withColumn(
                "turn", F.explode(F.sequence(F.lit(round_start), F.lit(round_end - 1)))
            )
            .select(
                "queries",
                ((F.col("block") + F.col("turn")) % num_shards).alias("shard"),
            )
            .repartition(num_shards, "shard")
        )
        pairs = assignments.join(trees.hint("merge"), "shard")
        hits = pairs.mapInArrow(
            partial(_search, k=k, skip_own_id=skip_own_id), _RESULT_SCHEMA
        )
        top_k = materialize(
            top_n_per_group(
                hits.unionByName(top_k.drop("_rank")), ["query_id"], "loss, vec_id", k
            )
        ).df
        round_start = round_end
    return top_k.selectExpr("query_id", "_rank AS rank", "vec_id", "-loss AS score")


def _prepare_vectors(df: DataFrame, vec_id: str, vector: str) -> SizedTable:
    rows = df.select(
        quoted_col(vec_id).cast("long").alias("id"),
        quoted_col(vector).cast("array<bigint>").alias("vector"),
    )
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    valid_df = rows.where(
        F.col("id").isNotNull() & (squared_norm < 2.0**63 * (1 - 1e-9))
    )
    return materialize(valid_df.groupBy("id").agg(F.min("vector").alias("vector")))


def _build_shard_index(shard: pa.Table) -> pa.Table:
    tree = BallTree.build(shard["id"].to_numpy(), _to_matrix(shard["vector"]))
    return pa.table(
        {"shard": shard["shard"][:1], "tree": [_serialize_arrays(**vars(tree))]}
    )


def _pack_query_block(block: pa.Table) -> pa.Table:
    queries = _serialize_arrays(
        ids=block["id"].to_numpy(),
        vectors=_to_matrix(block["vector"]),
        floors=block["floor"].fill_null(NO_SCORE).to_numpy(),
        floor_ids=block["floor_id"].fill_null(NO_ID).to_numpy(),
    )
    return pa.table({"block": block["block"][:1], "queries": [queries]})


def _search(
    batches: Iterator[pa.RecordBatch], k: int, skip_own_id: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for queries, tree in zip(
            map(_deserialize_arrays, batch["queries"]),
            map(_deserialize_arrays, batch["tree"]),
        ):
            dim = tree["points"].shape[1]
            vectors = queries["vectors"]
            vectors = np.pad(
                vectors[:, :dim], [(0, 0), (0, max(dim - vectors.shape[1], 0))]
            )
            top_k = BestResults(k, queries["floors"], queries["floor_ids"])
            BallTree(**tree).search(
                vectors, top_k, queries["ids"] if skip_own_id else None
            )
            rows, ids, scores = top_k.found()
            yield pa.record_batch(
                {"query_id": queries["ids"][rows], "vec_id": ids, "loss": -scores}
            )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Stack the vectors as zero-padded matrix rows, using the narrowest integer dtype that fits."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros(
        (len(vectors), lengths.max()),
        np.min_scalar_type(-abs(values).max(initial=0) - 1),
    )
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _serialize_arrays(**arrays: np.ndarray) -> bytes:
    np.savez(buffer := io.BytesIO(), **arrays)
    return buffer.getvalue()


def _deserialize_arrays(packed: pa.BinaryScalar) -> dict[str, np.ndarray]:
    return dict(np.load(io.BytesIO(packed.as_py())))
