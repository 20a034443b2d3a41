"""Record linkage against an external register, to assess what its holder could re-identify or infer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from throng.functions.literals import quoted
from throng.operators.matching import code_columns, encode
from throng.taxonomy import Taxonomy
from throng.toolkit.frames import aggregate
from throng.toolkit.joins import join_lookup


def link_to_records(
    register: DataFrame,
    records: DataFrame,
    taxonomy: Taxonomy,
    exact_keys: Sequence[str],
    disclosed_columns: Sequence[str],
) -> DataFrame:
    """Add `candidate_count` to each row of `register`, and `disclosed_columns` if the match is unique.

    A candidate has the same `exact_keys` and matches the same node for each taxonomy attribute.
    Nulls and unmatched values never link. Candidates are deduplicated on `disclosed_columns`
    and aggregated per join key first, so the join never multiplies register rows.
    The join keys themselves are not returned.
    """
    join_keys = [*exact_keys, *code_columns(taxonomy).values()]
    quoted_keys = [quoted(name) for name in join_keys]
    quoted_disclosed = [quoted(name) for name in disclosed_columns]
    passthrough_columns = [
        quoted(name)
        for name in register.columns
        if name not in (*exact_keys, *taxonomy.attributes)
    ]
    entries = encode(register, taxonomy).selectExpr(*passthrough_columns, *quoted_keys)
    linkable = (
        encode(records, taxonomy)
        .selectExpr(*quoted_keys, *quoted_disclosed)
        .dropna(subset=quoted_keys)
    )
    candidates = aggregate(
        linkable.distinct(),
        quoted_keys,
        "count(*) AS _candidates",
        *(
            f"IF(count(*) = 1, max({name}), NULL) AS {name}"
            for name in quoted_disclosed
        ),
    )
    return join_lookup(entries, candidates, join_keys).selectExpr(
        *passthrough_columns,
        "nvl(_candidates, 0) AS candidate_count",
        *quoted_disclosed,
    )


def link_to_release(
    register: DataFrame, groups: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Add `candidate_rows`, the number of released rows with an entry's labels, and their `target_share`.

    `register` holds labels in `attributes`, and `groups` is the output of `released_groups`.
    """
    group_stats = aggregate(
        groups,
        [quoted(attribute) for attribute in attributes],
        "sum(row_count) AS candidate_rows",
        "sum(target_rows) / sum(row_count) AS target_share",
    )
    return join_lookup(register, group_stats, attributes).fillna({"candidate_rows": 0})
