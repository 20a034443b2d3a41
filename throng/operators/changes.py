"""Change data capture (CDC) operators for record upserts and deletes.

`changes` has `change_id`, `record_id`, `change_kind`, `changed_at` and the full new row. The latest
change per record, ordered by `changed_at` then `change_id`, takes precedence, so out-of-order and
duplicate events do not affect the result. It is selected by aggregation, with a bounded number of rows
per task. Hot keys are combined map-side, so a heavily updated or duplicated record costs no more than any other.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from throng.functions.literals import quoted
from throng.operators.microdata import Microdata
from throng.taxonomy import Cut
from throng.toolkit.combinations import COMPOSITE_KEY_COLUMN, CompositeKey
from throng.toolkit.frames import aggregate
from throng.toolkit.spread import SkewPartitioner

RECORD_ID = "record_id"
IS_VALID_CHANGE = "(change_kind IN ('upsert', 'delete')) IS TRUE"


def get_invalid_changes(changes: DataFrame) -> DataFrame:
    """Return the changes whose `change_kind` is not exactly 'upsert' or 'delete'."""
    return changes.where(f"NOT ({IS_VALID_CHANGE})")


def merge_changes(
    records: DataFrame, changes: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Apply `changes` and return `record_id`, `columns` and the latest `change_id`, if any, per remaining record."""
    history = build_history(records, changes, columns)
    composite_key = CompositeKey.of(history, columns)
    latest = get_latest_states(
        composite_key.combine(history),
        [COMPOSITE_KEY_COLUMN],
        plan_history_partitioning(records, changes),
    )
    return composite_key.separate(latest.where("is_present")).selectExpr(
        RECORD_ID, *map(quoted, columns), "change_id"
    )


def plan_history_partitioning(
    records: DataFrame, changes: DataFrame
) -> SkewPartitioner:
    """Build a skew-aware partitioner for the output of `build_history`, reading only ids and change kinds."""
    return SkewPartitioner.of(build_history(records, changes, []), [RECORD_ID])


def get_initial_states(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the state of each record before any change is applied."""
    return records.selectExpr(RECORD_ID, "true AS is_present", *map(quoted, columns))


def get_changed_states(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the record state produced by each valid change."""
    return changes.where(IS_VALID_CHANGE).selectExpr(
        RECORD_ID,
        "changed_at",
        "change_id",
        "change_kind = 'upsert' AS is_present",
        *map(quoted, columns),
    )


def build_history(
    records: DataFrame, changes: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return every state of each record. The initial state has a null `change_id`, so it sorts first."""
    return get_changed_states(changes, columns).unionByName(
        get_initial_states(records, columns), allowMissingColumns=True
    )


def get_latest_states(
    history: DataFrame,
    columns: Sequence[str],
    spread: SkewPartitioner = SkewPartitioner(),
) -> DataFrame:
    """Return the latest state of each record in `history`."""
    state_sql = (
        f"struct(changed_at, change_id, is_present, {', '.join(map(quoted, columns))})"
    )
    return spread.aggregate(
        history, [RECORD_ID], f"max({state_sql}) AS state"
    ).selectExpr(RECORD_ID, "state.*")


def compute_transitions(
    history: DataFrame,
    value_sql: str,
    is_old: str = "change_id IS NULL",
    spread: SkewPartitioner = SkewPartitioner(),
) -> DataFrame:
    """Evaluate `value_sql` on each record's latest `is_old` state (`before`) and latest overall state (`after`)."""
    version_sql = "struct(changed_at, change_id)"
    versioned_values = history.selectExpr(
        RECORD_ID,
        f"IF(is_present, {value_sql}, NULL) AS value",
        f"{version_sql} AS version",
        f"{is_old} AS is_old",
    )
    return spread.aggregate(
        versioned_values,
        [RECORD_ID],
        "max_by(value, version) FILTER (WHERE is_old) AS before",
        "max_by(value, version) AS after",
    )


def classify_transitions(transitions: DataFrame) -> DataFrame:
    """Unpivot `transitions` to one row per record and non-null value, with `flow` 'stayed', 'left' or 'joined'."""
    unpivot_sql = "stack(2, IF(before <=> after, 'stayed', 'left'), before, 'joined', nullif(after, before)) AS (flow, value)"
    return (
        transitions.selectExpr(RECORD_ID, unpivot_sql)
        .where("value IS NOT NULL")
        .selectExpr(RECORD_ID, "flow", "value.*")
    )


def group_turnover(
    records: DataFrame, changes: DataFrame, cut: Cut, sensitive: str, k: int
) -> DataFrame:
    """Summarize how `changes` affect each group of complete records under a published cut.

    `status` is 'empty', 'safe', 'broken' if the group fell below `k`, or 'small' if it was already below `k`.
    """
    history = build_history(records, changes, [*cut.taxonomy.attributes, sensitive])
    generalized = Microdata.of(history, cut.taxonomy, sensitive).under(cut)
    group_key_sql = (
        f"IF({generalized.is_complete}, struct({', '.join(generalized.codes)}), NULL)"
    )
    count_conditions = {
        "before_count": "flow != 'joined'",
        "after_count": "flow != 'left'",
        "left_count": "flow = 'left'",
        "joined_count": "flow = 'joined'",
    }
    turnover = aggregate(
        classify_transitions(
            compute_transitions(
                generalized.df,
                group_key_sql,
                spread=plan_history_partitioning(records, changes),
            )
        ),
        generalized.codes,
        *(
            f"count_if({condition}) AS {name}"
            for name, condition in count_conditions.items()
        ),
    )
    status_sql = f"""CASE WHEN after_count = 0 THEN 'empty'
                      WHEN after_count >= {k:d} THEN 'safe'
                      WHEN before_count >= {k:d} THEN 'broken'
                      ELSE 'small' END"""
    return generalized.with_df(turnover).labelled(
        *count_conditions, f"{status_sql} AS status"
    )
