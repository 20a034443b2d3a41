"""Build connected components of verified matches from LSH buckets, without enumerating every pair in a bucket.

Two texts are a candidate pair if they share a bucket and have similar sketches. Few candidates need verification,
because an edge within an existing component is redundant. The search runs in two passes:

1. For each text, select the top few candidates from its chunk of each bucket and verify them. This takes
   linear time and connects almost all of a near-duplicate cluster, regardless of its size.
2. Keep only buckets that still span multiple components. Texts with a candidate in another component are
   compared in tiles, which verify candidates locally and emit only new edges. Only pairs within a bucket's
   largest component are skipped, so no edge between components is lost.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cache, partial
from itertools import compress, islice
from math import ceil, sqrt
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from throng.llm.columns import quoted_col, utf8_col
from throng.llm.components import connected_components
from throng.llm.tables import materialize, materialize_partitioned, with_rank
from throng.llm.tasks import map_groups, map_rows
from throng.toolkit.frames import aggregate, get_shuffle_partitions
from throng.toolkit.joins import SizedTable, join_lookup, join_sized

PROPOSALS = 3

# Target number of sketches and maximum number of texts per chunk. A tile holds one or two chunks.
CHUNK_SKETCHES = 256
CHUNK_TEXTS = 1024

# To improve parallelism, smaller groups are still split into up to this many chunks of the minimum size.
SPREAD_CHUNKS = 12
MIN_CHUNK_TEXTS = 96

# Approximate limits on the text bytes and pairs that one task verifies at a time.
CONFIRM_BYTES = 16 * 1024 * 1024
CONFIRM_PAIRS = 50_000

_LINK_SCHEMA = "low bigint, high bigint"
_ROW_BATCH_SIZE = 32
_BATCH_GROWTH = 32


@dataclass(frozen=True)
class MatchCriteria:
    """Thresholds and callbacks for filtering and verifying candidate pairs.

    Pairs whose sketches differ in more than `max_distance` bits are rejected. Candidates within `sure_distance`
    rank equally, with ties broken by smallest id. `prepare` preprocesses a UTF-8 text, and `are_links` verifies a
    list of pairs of prepared texts. The optional `may_link` prefilter takes a list of prepared texts and returns a
    square matrix that is false only for definite non-matches. Each tile verifies its closest pairs first, in
    batches that grow up to `pairs_at_once`, and skips pairs that are already connected.
    """

    max_distance: int
    sure_distance: int
    prepare: Callable[[bytes], Any]
    are_links: Callable[[list[tuple]], Iterable[bool]]
    may_link: Callable[[list], np.ndarray] | None = None
    pairs_at_once: int = 1


def build_keyed_texts(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Select an integer `id`, a `text_hash` that distinguishes texts sharing an id, and the UTF-8 `text`."""
    utf8_text = utf8_col(text)
    return docs.select(
        quoted_col(doc_id).cast("long").alias("id"),
        F.xxhash64(utf8_text).alias("text_hash"),
        utf8_text.alias("text"),
    )


def assign_components(
    signatures: DataFrame, texts: DataFrame, test: MatchCriteria
) -> DataFrame:
    """Add `component` (the smallest id reachable through verified matches) and `leads` to `signatures`.

    `signatures` is a materialized table with `id`, `text_hash`, `digest`, `buckets` and `sketch` (a whole number of
    64-bit words). Rows with the same digest match without verification, and only the one with the smallest id is
    searched. Sharing an id does not imply a match, so `leads` flags the rows with the smallest id and digest in
    their component. Rows with a null digest or id never match. `texts` has the schema returned by
    `build_keyed_texts` and is read once.
    """
    valid_signatures = signatures.dropna(subset=["id", "digest"])
    id_ranges = valid_signatures.groupBy("digest").agg(
        F.min("id").alias("first"), F.max("id").alias("last")
    )
    duplicate_digests = materialize(id_ranges.where("first < last").drop("last"))
    rows = join_lookup(signatures, duplicate_digests, ["digest"]).withColumn(
        "first", F.expr("IF(first < id, first, id)")
    )
    nodes = rows.where("id = first AND digest IS NOT NULL")
    digest_checks = nodes.groupBy("id").agg(
        F.expr("min(xxhash64(digest)) < max(xxhash64(digest)) AS differ")
    )
    if materialize(digest_checks.where("differ")).figures["rows"]:
        labelled = join_lookup(
            rows,
            _find_components_with_surrogate_ids(nodes, texts, test),
            ["first", "digest"],
        )
    else:
        components = _search(nodes, texts, test)
        labelled = join_lookup(
            rows, components.select("id AS first", "component"), ["first"]
        )
    is_representative = F.expr("id <=> first AND component IS NULL")
    return labelled.withColumns(
        {"leads": is_representative, "component": F.coalesce("component", "first")}
    ).drop("first")


def hamming_distances(sketches: list[bytes], dtype: type = np.int16) -> np.ndarray:
    """Return the pairwise Hamming distance matrix. `dtype` must be able to hold the sketch length in bits."""
    words = (
        np.frombuffer(b"".join(sketches), np.uint64).reshape(len(sketches), -1).T.copy()
    )
    batches = (
        words[:, start : start + _ROW_BATCH_SIZE, None]
        for start in range(0, len(sketches), _ROW_BATCH_SIZE)
    )
    return np.concatenate(
        [
            np.bitwise_count(batch ^ words[:, None]).sum(axis=0, dtype=dtype)
            for batch in batches
        ]
    )


def _find_components_with_surrogate_ids(
    nodes: DataFrame, texts: DataFrame, test: MatchCriteria
) -> SizedTable:
    """Return `first` (the id), `digest` and `component` for non-representative nodes, allowing multiple digests per id."""
    keys = nodes.groupBy("id", "digest").agg(F.min("text_hash").alias("text_hash"))
    surrogate_ids = materialize(with_rank(keys, F.struct("id", "digest"), "number"))
    id_lookup = surrogate_ids.select("id", "text_hash", "number")
    nodes, texts = (
        join_lookup(df, id_lookup, ["id", "text_hash"], "inner")
        .drop("id")
        .withColumnRenamed("number", "id")
        for df in (nodes, texts)
    )
    components = _search(nodes, texts, test).df.selectExpr(
        "id AS number", "component AS leader"
    )
    members = join_sized(
        components,
        surrogate_ids.select("number", "id AS first", "digest"),
        ["number"],
        "inner",
    )
    members = join_lookup(
        members,
        surrogate_ids.select("number AS leader", "id AS component"),
        ["leader"],
        "inner",
    )
    return materialize(members.select("first", "digest", "component"))


def _search(nodes: DataFrame, texts: DataFrame, test: MatchCriteria) -> SizedTable:
    """Return the `component` of each non-representative `id`. Each id in `nodes` must have a single digest."""
    members = nodes.select("id", F.explode("buckets").alias("bucket"))
    shared_buckets = materialize(
        members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    )
    members = materialize(
        join_lookup(members, shared_buckets, ["bucket"], "inner").distinct()
    ).df
    candidate_ids = materialize(members.select("id").distinct())
    sketches = join_sized(
        nodes.select("id", "text_hash", "sketch"), candidate_ids, ["id"], "left_semi"
    )
    sketches = aggregate(
        sketches,
        ["id", "sketch"],
        "min(text_hash) AS text_hash",
        "count(*) > 1 AS is_repeated",
    )
    sketches = materialize(sketches, "count_if(is_repeated) AS repeated_ids")
    texts = _partition_texts_by_id(texts, sketches)
    sketches = sketches.select("id", "sketch")

    candidate_pairs = _generate_candidate_pairs(
        join_sized(members, sketches, ["id"], "inner"), test
    )
    components = connected_components(
        _verify_candidate_pairs(candidate_pairs, texts, test)
    )
    remaining_candidates = _find_cross_component_candidates(
        join_sized(
            _filter_unresolved_buckets(members, components), sketches, ["id"], "inner"
        ),
        test,
    )
    if not remaining_candidates.figures["rows"]:
        return components
    new_edges = _resolve_remaining_links(remaining_candidates.df, texts, test)
    existing_edges = components.df.selectExpr("component AS low", "id AS high")
    return (
        connected_components(new_edges.df.unionByName(existing_edges))
        if new_edges.figures["rows"]
        else components
    )


def _partition_texts_by_id(texts: DataFrame, sketches: SizedTable) -> SizedTable:
    """Materialize one `text` per `id` and `sketch`, partitioned so that neither pass shuffles texts to join on id."""
    columns = "id", "text", "sketch"
    if sketches.figures["repeated_ids"]:
        # Deduplicate before partitioning so that heavily repeated rows do not cause skew.
        matched_texts = materialize(
            join_sized(texts, sketches, ["id", "text_hash"], "inner").select(*columns)
        )
        return materialize_partitioned(matched_texts.df.dropDuplicates(["id"]))
    # A shuffle join on id alone already gives the required partitioning. Filter out an id's other texts afterwards.
    sketch_lookup = sketches.select("id", "sketch", "text_hash AS wanted_hash")
    partitioned = materialize_partitioned(
        join_sized(texts, sketch_lookup, ["id"], "inner").repartition("id")
    )
    return replace(
        partitioned, df=partitioned.df.where("text_hash = wanted_hash").select(*columns)
    )


def _generate_candidate_pairs(members: DataFrame, test: MatchCriteria) -> SizedTable:
    """Return (`low`, `high`) id pairs for each member and its top candidates within its chunks.

    A near-duplicate has candidates in almost all of its buckets. The per-bucket shortlists are merged before pairs
    are generated, so each text produces at most `PROPOSALS` pairs, regardless of band count or cluster size.
    """
    top_k = PROPOSALS

    def select_top_candidates(chunks: Iterator[tuple]) -> Iterator[tuple]:
        for ids, sketches in chunks:
            ids = np.array(ids)
            distances = hamming_distances(sketches)
            ranks = np.where(
                ids[:, None] == ids,
                test.max_distance + 1,
                np.maximum(distances, test.sure_distance),
            )
            top_indices = np.argsort(ranks, kind="stable")[:, :top_k]
            ranks = np.take_along_axis(ranks, top_indices, axis=1)
            for member_id, *nearest in zip(
                ids.tolist(), ranks.tolist(), ids[top_indices].tolist()
            ):
                if shortlist := [
                    (rank, candidate_id)
                    for rank, candidate_id in zip(*nearest)
                    if rank <= test.max_distance
                ]:
                    yield member_id, shortlist

    chunks = (
        members.withColumn(
            "chunk",
            F.pmod(F.xxhash64("bucket", "id"), F.ceil(F.col("size") / CHUNK_SKETCHES)),
        )
        .repartition("bucket", "chunk")
        .groupBy("bucket", "chunk")
        .agg(F.sort_array(F.collect_list(F.struct("id", "sketch"))).alias("members"))
        .select("members.id", "members.sketch")
    )
    shortlists = map_rows(
        chunks,
        select_top_candidates,
        "id bigint, shortlist array<struct<distance: smallint, partner: bigint>>",
    )
    merged = F.sort_array(F.array_distinct(F.flatten(F.collect_list("shortlist"))))
    top_candidates = (
        shortlists.groupBy("id")
        .agg(F.slice(merged, 1, top_k).alias("shortlist"))
        .select("id", F.inline("shortlist"))
    )
    return materialize(
        top_candidates.selectExpr(
            "least(id, partner) AS low", "greatest(id, partner) AS high"
        )
    )


def _verify_candidate_pairs(
    pairs: SizedTable, texts: SizedTable, test: MatchCriteria
) -> DataFrame:
    """Return the candidate `pairs` that pass verification.

    Pairs are hash-partitioned into a square grid by their two ids. Each text is replicated once per cell that
    needs it, so a text that appears in many pairs neither causes skew nor gets shuffled once per pair.
    """
    num_pairs = pairs.figures["rows"]
    size_ratio = 2 * texts.size / CONFIRM_BYTES
    # A cell holds at most two hash partitions of the texts, and at most two texts per pair.
    grid_size_for_bytes = min(
        size_ratio, sqrt(size_ratio * num_pairs / max(texts.figures["rows"], 1))
    )
    min_cells = max(
        num_pairs / CONFIRM_PAIRS,
        2 * pairs.df.sparkSession.sparkContext.defaultParallelism,
    )
    grid_size = ceil(max(grid_size_for_bytes, sqrt(min_cells)))
    cell_members = (
        pairs.df.withColumn(
            "cell",
            F.pmod(F.xxhash64("low"), grid_size) * grid_size
            + F.pmod(F.xxhash64("high"), grid_size),
        )
        .selectExpr("cell", "stack(2, low, high, high, NULL) AS (id, partner)")
        .groupBy("cell", "id")
        .agg(F.collect_set("partner").alias("partners"))
    )
    return _find_links_by_group(
        cell_members.join(texts.df.hint("merge"), "id"),
        "cell",
        partial(_verify_grid_cell, test=test),
    ).df


def _verify_grid_cell(cell: pa.Table, test: MatchCriteria) -> pa.Table:
    ids = cell["id"].to_pylist()
    prepared = {
        text_id: test.prepare(text.as_py()) for text_id, text in zip(ids, cell["text"])
    }
    pairs = [
        (low, high)
        for low, candidate_ids in zip(ids, cell["partners"].to_pylist())
        for high in candidate_ids
    ]
    return _build_link_table(
        list(
            compress(
                pairs,
                test.are_links(
                    [(prepared[low], prepared[high]) for low, high in pairs]
                ),
            )
        )
    )


def _find_links_by_group(
    members: DataFrame, key: str, verify: Callable[[pa.Table], pa.Table]
) -> SizedTable:
    """Run `verify` on each group and return the resulting edges.

    The partition count is explicit because near-duplicates compress so well that Spark's size-based coalescing
    would use very few tasks.
    """
    spark = members.sparkSession
    num_partitions = max(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return materialize(
        map_groups(
            members.repartition(num_partitions, key).groupBy(key), verify, _LINK_SCHEMA
        )
    )


def _filter_unresolved_buckets(members: DataFrame, components: SizedTable) -> DataFrame:
    """Return the members of buckets that span multiple components.

    `settled_chunks` is the chunk count for the bucket's `largest` component, and `loose_chunks` for the rest.
    """
    members = join_sized(members, components, ["id"]).withColumn(
        "component", F.coalesce("component", "id")
    )
    bucket_stats = aggregate(
        aggregate(members, ["bucket", "component"], "count(*) AS n"),
        ["bucket"],
        "max(struct(n, component)).component AS largest",
        f"ceil(max(n) / {CHUNK_SKETCHES}) AS settled_chunks",
        f"ceil((sum(n) - max(n)) / {CHUNK_SKETCHES}) AS loose_chunks",
    )
    return join_lookup(
        members,
        materialize(bucket_stats.where("loose_chunks > 0")),
        ["bucket"],
        "inner",
    )


def _find_cross_component_candidates(
    members: DataFrame, test: MatchCriteria
) -> SizedTable:
    """Return members with a candidate in another component, merging buckets that share a `largest` component."""

    def filter_tile_members(tiles: Iterator[tuple]) -> Iterator[tuple]:
        for largest, ids, components, sides, sketches in tiles:
            distances = hamming_distances(sketches)
            has_candidate = _build_candidate_mask(
                np.array(components), np.array(sides), distances, test
            ).any(axis=1)
            yield largest, np.array(ids)[has_candidate], np.array(components)[
                has_candidate
            ]

    tiles = (
        _replicate_to_tiles(members, "bucket")
        .repartition("tile")
        .groupBy("tile", "largest")
        .agg(
            F.collect_list(F.struct("id", "component", "side", "sketch")).alias(
                "members"
            )
        )
        .select(
            "largest",
            "members.id",
            "members.component",
            "members.side",
            "members.sketch",
        )
    )
    candidates = map_rows(
        tiles,
        filter_tile_members,
        "largest bigint, id array<bigint>, component array<bigint>",
    )
    return materialize(
        candidates.select(
            "largest", F.inline(F.arrays_zip("id", "component"))
        ).distinct()
    )


def _resolve_remaining_links(
    candidates: DataFrame, texts: SizedTable, test: MatchCriteria
) -> SizedTable:
    """Return enough edges to connect any two components that have a match between their candidates."""

    def chunk_count_sql(condition: str) -> str:
        num_texts = f"count_if({condition})"
        total_bytes = f"sum(IF({condition}, size, 0))"
        min_chunks = f"least({num_texts} / {MIN_CHUNK_TEXTS}, {SPREAD_CHUNKS})"
        return f"ceil(greatest({num_texts} / {CHUNK_TEXTS}, 2 * {total_bytes} / {CONFIRM_BYTES}, {min_chunks}))"

    chunk_counts = aggregate(
        candidates.join(texts.df.select("id", F.length("text").alias("size")), "id"),
        ["largest"],
        f"{chunk_count_sql('component = largest')} AS settled_chunks",
        f"{chunk_count_sql('component != largest')} AS loose_chunks",
    )
    members = join_lookup(
        candidates, materialize(chunk_counts), ["largest"], "inner"
    ).join(texts.df.hint("merge"), "id")
    return _find_links_by_group(
        _replicate_to_tiles(members, "largest"),
        "tile",
        partial(_resolve_tile_links, test=test),
    )


def _resolve_tile_links(tile: pa.Table, test: MatchCriteria) -> pa.Table:
    ids = tile["id"].to_pylist()
    components = tile["component"].to_numpy().copy()
    distances = hamming_distances(tile["sketch"].to_pylist())
    is_candidate = _build_candidate_mask(
        components, tile["side"].to_numpy(), distances, test
    )
    prepare_text = cache(lambda row: test.prepare(tile["text"][row].as_py()))
    edges = []
    if test.may_link and (rows := np.flatnonzero(is_candidate.any(axis=1)).tolist()):
        is_candidate[np.ix_(rows, rows)] &= test.may_link(list(map(prepare_text, rows)))
    left_indices, right_indices = np.nonzero(np.triu(is_candidate))
    distance_order = np.argsort(distances[left_indices, right_indices], kind="stable")
    candidates = zip(
        map(int, left_indices[distance_order]), map(int, right_indices[distance_order])
    )
    unconnected_pairs = (
        (i, j) for i, j in candidates if components[i] != components[j]
    )
    batch_size = 1
    while pairs := list(
        islice(
            unconnected_pairs,
            batch_size := min(_BATCH_GROWTH * batch_size, test.pairs_at_once),
        )
    ):
        for i, j in compress(
            pairs,
            test.are_links([(prepare_text(i), prepare_text(j)) for i, j in pairs]),
        ):
            if components[i] != components[j]:
                edges.append(sorted((ids[i], ids[j])))
                components[components == components[j]] = components[i]
    return _build_link_table(edges)


def _replicate_to_tiles(members: DataFrame, group_key: str) -> DataFrame:
    """Replicate each member to every `tile` that includes its chunk, and add its `side` in that tile.

    Members outside the largest component are hashed into `loose_chunks` chunks, and members inside it into
    `settled_chunks` additional chunks. A tile compares one of the first `loose_chunks` chunks with itself
    (side 0) or with any later chunk (sides -1 and 1).
    """
    member_hash = f"xxhash64({group_key}, id)"
    in_largest = "component = largest"
    chunk = f"IF({in_largest}, loose_chunks + pmod({member_hash}, settled_chunks), pmod({member_hash}, loose_chunks))"
    paired_chunks = (
        f"sequence(0, loose_chunks + IF({in_largest}, 0, settled_chunks) - 1)"
    )
    return members.selectExpr(
        "*", f"{chunk} AS chunk", f"explode({paired_chunks}) AS opposite"
    ).selectExpr(
        "* EXCEPT (chunk, opposite, loose_chunks, settled_chunks)",
        f"struct({group_key}, least(chunk, opposite), greatest(chunk, opposite)) AS tile",
        "tinyint(sign(chunk - opposite)) AS side",
    )


def _build_candidate_mask(
    components: np.ndarray,
    sides: np.ndarray,
    distances: np.ndarray,
    test: MatchCriteria,
) -> np.ndarray:
    """Return a mask of the pairs in a tile that are in different components, on opposite sides and within `max_distance`."""
    return (
        (components[:, None] != components)
        & (sides[:, None] == -sides)
        & (distances <= test.max_distance)
    )


def _build_link_table(pairs: list) -> pa.Table:
    return pa.table(list(np.array(pairs, np.int64).reshape(-1, 2).T), ["low", "high"])
