"""Exact substring deduplication across a corpus, using a suffix array built from a prefix-free parse.

1. Parse each distinct text. Suffixes with a long common prefix start with phrases that end in the same
   trigger, so a phrase with a unique trigger cannot start a repeat, and only its hash is shuffled.
2. Shard the remaining phrases by trigger. Each shard combines the suffix arrays of its dictionary and its
   parse, and flags adjacent suffixes whose common prefix reaches the minimum length.
3. Salt hot triggers across several shards. These shards then exchange one digest per distinct substring
   (a witness), so repeats across shards are still detected.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from throng.llm.columns import bind, quoted_col, utf8_col
from throng.llm.prefix_free import PrefixFreeParser
from throng.llm.tables import materialize
from throng.llm.tasks import arrow_schema, map_groups, map_rows, run_start_mask
from throng.toolkit.frames import unique_column_name
from throng.toolkit.joins import SizedTable, join_lookup, join_salted

MIN_REPEAT_BYTES = 200

# Target number of phrase occurrences sorted per shard.
SHARD_PHRASES = 2048

# A shard's witnesses are larger than its phrases, so they are split into this many times more buckets.
WITNESS_FAN_OUT = 16

_SPAN_ARRAY_TYPE = "array<struct<start: int, end: int>>"
_SPAN_SCHEMA = "text_no bigint, start int, end int"
_SHARD_SCHEMA = f"{_SPAN_SCHEMA}, trigger bigint, part bigint, witnesses binary"
_WITNESS_DTYPE = np.dtype([("digest", "<u8"), ("text_no", "<i8"), ("start", "<i4")])


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    doc_id: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add `repeats`, the maximal (`start`, `end`) byte spans to remove, and `kept`, the remaining bytes.

    A UTF-8 byte is removed if it is part of a substring of length `min_bytes` that also occurs at another position,
    in the same document or another. All occurrences are removed, including the first, and they may overlap. A span
    boundary may split a character; use `make_valid_utf8` to convert `kept` back to text.

    Null text is treated as empty. Duplicate rows count as repeats, so their entire text is removed if long enough.
    IDs may be null or duplicated: they only select which copy of a text is read. Existing `repeats` and `kept`
    columns are overwritten. Texts may be any length, and empty input yields no rows. `docs` is scanned three times,
    or four if the spans are too large to broadcast.
    """
    parsing = PrefixFreeParser(min_bytes)
    digest = F.unhex(F.sha2(utf8_col(text_col), 256))
    rows = docs.select(
        digest.alias("digest"),
        F.xxhash64(quoted_col(doc_id)).alias("copy"),
        utf8_col(text_col).alias("text"),
    )
    texts = _parse_texts(rows, parsing)
    repeated_spans = _find_repeated_spans(rows, _find_shared_phrases(texts), parsing)
    spans = _merge_spans(
        repeated_spans.unionByName(texts.select("text_no", F.inline("sure_repeats")))
    )

    join_key = unique_column_name("digest", docs)
    by_digest = spans.join(
        texts.select("text_no", F.col("digest").alias(join_key)), "text_no"
    ).drop("text_no")
    joined = join_lookup(
        docs.drop("repeats").withColumn(join_key, digest),
        materialize(by_digest),
        [join_key],
    ).drop(join_key)
    joined = joined.withColumn("repeats", F.coalesce("repeats", F.array()))
    return joined.withColumn(
        "kept",
        bind(utf8_col(text_col), lambda body: _remove_spans(body, F.col("repeats"))),
    )


def _parse_texts(rows: DataFrame, parsing: PrefixFreeParser) -> DataFrame:
    """Return a `text_no`, the parse, and the known repeated spans for each distinct text that is long enough."""
    schema = "digest binary, copy bigint, size int, trigger array<bigint>, first array<int>, lead array<int>"
    parsed = map_rows(
        rows,
        partial(_parse, parsing=parsing),
        f"{schema}, sure_repeats {_SPAN_ARRAY_TYPE}",
    )
    shared_columns = (
        F.first(name).alias(name)
        for name in ("size", "trigger", "first", "lead", "sure_repeats")
    )
    full_span = F.array(F.struct(F.lit(0), "size")).cast(_SPAN_ARRAY_TYPE)
    return materialize(
        parsed.groupBy("digest")
        .agg(F.min("copy").alias("copy"), F.count("*").alias("copies"), *shared_columns)
        .withColumn(
            "sure_repeats",
            F.when(F.col("copies") > 1, full_span).otherwise(F.col("sure_repeats")),
        )
        .withColumn("text_no", F.monotonically_increasing_id())
    ).df


def _parse(rows: Iterator[tuple], parsing: PrefixFreeParser) -> Iterator[tuple]:
    for digest, copy_id, text in rows:
        phrase_starts, leads = parsing.phrases(text)
        width = parsing.width
        triggers = [
            xxh3_64_intdigest(text[pos : pos + width])
            for pos in (phrase_starts + leads).tolist()
        ]
        selected, known_repeats = slice(None), []
        if len(set(triggers)) < len(triggers):
            selected, known_repeats = _deduplicate_phrases_within_text(
                text, phrase_starts, leads, parsing
            )
        if triggers:
            hashes = np.array(triggers, np.uint64).astype(np.int64)
            yield digest, copy_id, len(text), hashes[selected], phrase_starts[
                selected
            ], leads[selected], known_repeats


def _deduplicate_phrases_within_text(
    text: bytes, phrase_starts: np.ndarray, leads: np.ndarray, parsing: PrefixFreeParser
) -> tuple[list, list]:
    """Return one phrase index per distinct context, and the spans covered by duplicate contexts.

    Phrases with identical contexts, as in a long run of spaces, are known repeats and need only one representative.
    """
    seen = {}
    contexts = map(
        partial(parsing.context, text), phrase_starts.tolist(), leads.tolist()
    )
    first_indices = [seen.setdefault(context, i) for i, context in enumerate(contexts)]
    is_repeated = np.bincount(first_indices)[first_indices] > 1
    starts = phrase_starts[is_repeated]
    ends = np.minimum(phrase_starts + leads + parsing.depth, len(text))[is_repeated]
    is_span_start = starts > np.append(-1, ends[:-1])
    return list(seen.values()), list(
        zip(starts[is_span_start].tolist(), ends[np.roll(is_span_start, -1)].tolist())
    )


def _find_shared_phrases(texts: DataFrame) -> SizedTable:
    """Return each text's phrases with a non-unique trigger, along with the trigger's salt bucket count (`parts`)."""
    phrases = texts.select(
        "text_no", F.inline(F.arrays_zip("trigger", "first", "lead"))
    )
    counts = (
        texts.select(F.explode("trigger").alias("trigger")).groupBy("trigger").count()
    )
    shared_triggers = counts.where("count > 1").select(
        "trigger", F.ceil(F.col("count") / SHARD_PHRASES).alias("parts")
    )
    by_text = (
        join_salted(phrases, materialize(shared_triggers), ["trigger"], "inner")
        .groupBy("text_no")
        .agg(F.collect_list(F.struct("first", "lead", "parts")).alias("phrases"))
        .join(texts.select("text_no", "digest", "copy"), "text_no")
        .select(
            "digest",
            "copy",
            "text_no",
            "phrases.first",
            "phrases.lead",
            "phrases.parts",
        )
    )
    return materialize(by_text, "nvl(sum(size(first)), 0) AS phrases")


def _find_repeated_spans(
    rows: DataFrame, phrases: SizedTable, parsing: PrefixFreeParser
) -> DataFrame:
    """Return possibly overlapping (`text_no`, `start`, `end`) spans for repeats that start in the given phrases."""

    def extract_contexts(texts: Iterator[tuple]) -> Iterator[tuple]:
        width = parsing.width
        for text, text_no, *columns in texts:
            for first, lead, num_salts in zip(*columns):
                context = parsing.context(text, first, lead)
                yield xxh3_64_intdigest(
                    context[lead : lead + width]
                ) >> 1, num_salts, text_no, first, lead, context

    texts = rows.join(phrases.df.hint("merge"), ["digest", "copy"]).select(
        "text", "text_no", "first", "lead", "parts"
    )
    contexts = map_rows(
        texts,
        extract_contexts,
        "trigger bigint, parts int, text_no bigint, first int, lead int, context binary",
    )
    salt = F.pmod(F.xxhash64("text_no", "first"), "parts")
    shard = F.pmod(
        F.xxhash64("trigger", salt),
        max(ceil(phrases.figures["phrases"] / SHARD_PHRASES), 1),
    )
    search = partial(_search_shard, parsing=parsing, schema=arrow_schema(_SHARD_SCHEMA))
    shard_results = materialize(
        map_groups(contexts.groupBy(shard.alias("shard")), search, _SHARD_SCHEMA)
    ).df
    witness_groups = (
        shard_results.where("witnesses IS NOT NULL")
        .select("trigger", "part", "witnesses")
        .groupBy("trigger", "part")
    )
    cross_shard_spans = map_groups(
        witness_groups, partial(_search_witnesses, parsing=parsing), _SPAN_SCHEMA
    )
    return (
        shard_results.where("witnesses IS NULL")
        .select(cross_shard_spans.columns)
        .unionByName(cross_shard_spans)
    )


def _search_shard(
    shard: pa.Table, parsing: PrefixFreeParser, schema: pa.Schema
) -> pa.Table:
    """Return the shard's repeated spans, plus witnesses for substrings whose trigger is salted across shards."""
    contexts = shard["context"].to_pylist()
    triggers, buckets, text_nos, phrase_starts = (
        shard[name].to_numpy() for name in ("trigger", "parts", "text_no", "first")
    )
    context_ids, offsets, is_first = parsing.sort_suffixes(
        contexts, shard["lead"].to_numpy()
    )
    is_repeated = ~(is_first & np.roll(is_first, -1))
    starts = phrase_starts[context_ids] + offsets
    spans = _build_span_table(
        text_nos[context_ids[is_repeated]], starts[is_repeated], parsing.depth
    )

    is_witness = is_first & (buckets[context_ids] > 1)
    context_ids, offsets = context_ids[is_witness], offsets[is_witness]
    substrings = (
        contexts[i][pos : pos + parsing.depth]
        for i, pos in zip(context_ids.tolist(), offsets.tolist())
    )
    digests = np.frombuffer(
        b"".join(map(xxh3_128_digest, substrings)), np.int64
    ).reshape(-1, 2)
    witnesses = np.rec.fromarrays(
        [digests[:, 0], text_nos[context_ids], starts[is_witness]], _WITNESS_DTYPE
    )
    # One half of the digest selects the bucket; the other half is the comparison key within that bucket.
    triggers = triggers[context_ids]
    buckets = digests[:, 1] % (buckets[context_ids] * WITNESS_FAN_OUT)
    order = np.lexsort((buckets, triggers))
    group_starts = np.flatnonzero(run_start_mask(triggers[order], buckets[order]))
    bundles = [
        bundle.tobytes() for bundle in np.split(witnesses[order], group_starts)[1:]
    ]
    witness_table = pa.table(
        {
            "trigger": triggers[order[group_starts]],
            "part": buckets[order[group_starts]],
            "witnesses": bundles,
        }
    )
    return pa.concat_tables([spans, witness_table], promote_options="default").cast(
        schema
    )


def _search_witnesses(bundles: pa.Table, parsing: PrefixFreeParser) -> pa.Table:
    witnesses = np.frombuffer(
        b"".join(bundles["witnesses"].to_pylist()), _WITNESS_DTYPE
    )
    _, digest_indices, counts = np.unique(
        witnesses["digest"], return_inverse=True, return_counts=True
    )
    repeated = witnesses[counts[digest_indices] > 1]
    return _build_span_table(repeated["text_no"], repeated["start"], parsing.depth)


def _build_span_table(
    text_nos: np.ndarray, starts: np.ndarray, length: int
) -> pa.Table:
    """Build the spans covered by substrings of `length` bytes, merging those with consecutive start offsets."""
    unique_text_nos, text_indices = np.unique(text_nos, return_inverse=True)
    packed_keys = np.sort(text_indices << 32 | starts)
    is_span_start = run_start_mask(packed_keys - np.arange(len(packed_keys)))
    first_keys = packed_keys[is_span_start]
    last_keys = packed_keys[np.roll(is_span_start, -1)]
    return pa.table(
        {
            "text_no": unique_text_nos[first_keys >> 32],
            "start": first_keys.astype(np.int32),
            "end": (last_keys + length).astype(np.int32),
        }
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into one sorted `repeats` array per text."""
    window = Window.partitionBy("text_no").orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("opens").over(window))
        .groupBy("text_no", "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("text_no")
        .agg(F.sort_array(F.collect_list("span")).alias("repeats"))
    )


def _remove_spans(body: Column, spans: Column) -> Column:
    """Return the bytes outside the spans. `array_join` needs strings, so segments are cast without UTF-8 validation."""
    starts = F.array_prepend(spans.end, 0)
    ends = F.array_append(spans.start, F.length(body))
    segments = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(body, start + 1, end - start).cast("string"),
    )
    return F.array_join(segments, "").cast("binary")
