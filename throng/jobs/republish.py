"""Build a second release of changed data that remains anonymous when compared with the first.

Two individually k-anonymous releases can still allow a differencing attack: if one row is deleted from
a group, subtracting the releases reveals its sensitive value. The second release is built so that
each person remains indistinguishable among at least k rows under any comparison of the two:

- It uses the same cut or a coarser one, so each original group is fully contained in one new group, and
  intersecting groups reveals nothing new.
- In each new group, the counts of rows in both releases, only in the first and only in the
  second are each either 0 or at least k.
- A group that loses any rows loses at least k that appear nowhere in the second release. Rows that only
  move provide no protection, as they cancel out when their source and destination groups are summed.

To enforce this, fewer than k additions to a group are deferred to a later release, and too few deletions are
padded by suppressing randomly chosen unchanged rows. Coarser groups need less suppression, so the job selects
the finest cut in the first release's split order that withholds at most a given fraction of the rows.
"""

from collections.abc import Sequence
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame

from throng.errors import UnreachableAnonymity
from throng.functions.draws import random_bits
from throng.functions.literals import literal
from throng.operators.changes import (
    RECORD_ID,
    plan_history_partitioning,
    build_history,
    compute_transitions,
)
from throng.operators.microdata import CLASS, ROWS, VARIANT, Microdata
from throng.operators.releases import expand_release_rows
from throng.plans.anonymize import Anonymization
from throng.plans.order import SplitPlan
from throng.plans.search import STEPS_PER_PASS
from throng.taxonomy import Cut
from throng.toolkit.execution import checkpoint
from throng.toolkit.frames import aggregate, top_n_per_group
from throng.toolkit.joins import SizedTable, join_lookup

_AUDIT_COLUMNS = (
    "row_count",
    "kept_rows",
    "removed_rows",
    "added_rows",
    "withheld_rows",
)


class Republication(NamedTuple):
    """A second release. `groups` is a publisher-only audit of rows kept, removed, added and withheld per group."""

    cut: Cut
    release: DataFrame
    groups: DataFrame


def republish(
    previous: Anonymization,
    records: DataFrame,
    changes: DataFrame,
    seed: int,
    max_withheld: float = 0.05,
) -> Republication:
    """Build the release that follows `previous`, which must be based on one row per record. Keep `seed` secret."""
    k = previous.criterion.k
    sensitive = previous.profiles.sensitive
    transitions = _build_before_after_rows(records, changes, previous.cut, sensitive)
    cut = _find_finest_feasible_cut(transitions, previous.plan, k, max_withheld)
    flows = Microdata(
        _classify_group_transitions(transitions, [cut]).df, transitions.taxonomy
    )
    quotas = SizedTable.of(_compute_group_quotas(flows, k))

    with_quotas_df = join_lookup(flows.df, quotas, flows.codes, "inner")
    candidates_df = with_quotas_df.where(
        "flow = 'stayed' AND kept_rows > 0 OR flow = 'joined' AND added_rows > 0"
    )
    random_order = f"{random_bits(seed, 'cover', RECORD_ID)}, {RECORD_ID}"
    unchanged_df = candidates_df.where("flow = 'stayed' AND cover > 0")
    suppressed_df = top_n_per_group(unchanged_df, flows.codes, random_order, k).where(
        "_rank <= cover"
    )
    weights_df = candidates_df.select(*flows.codes, CLASS, ROWS).union(
        suppressed_df.selectExpr(*flows.codes, CLASS, f"-{ROWS}")
    )

    release_df = expand_release_rows(
        flows.with_df(weights_df).grouped(CLASS),
        sensitive,
        previous.profiles.eligible_rows,
    )
    return Republication(
        cut, release_df, flows.with_df(quotas.df).labelled(*_AUDIT_COLUMNS)
    )


def _build_before_after_rows(
    records: DataFrame, changes: DataFrame, cut: Cut, sensitive: str
) -> Microdata:
    """Return each record's state `before` and `after` the changes: its codes under `cut` and its class, or null."""
    history_df = build_history(records, changes, [*cut.taxonomy.attributes, sensitive])
    generalized = Microdata.of(history_df, cut.taxonomy, sensitive).under(cut)
    released_row_expr = f"IF({generalized.is_complete}, struct({', '.join(generalized.codes)}, {CLASS}), NULL)"
    transitions_df = compute_transitions(
        generalized.df,
        released_row_expr,
        spread=plan_history_partitioning(records, changes),
    )
    return generalized.with_df(
        transitions_df.selectExpr("*", f"1L AS {ROWS}")
    ).checkpoint()


def _classify_group_transitions(
    transitions: Microdata, cuts: Sequence[Cut]
) -> Microdata:
    """Return one row per cut, record and group, labelled 'stayed', 'withdrawn', 'moved' (out) or 'joined'.

    A record whose published values are unchanged under a cut counts as 'stayed'.
    """

    def recode_state(state_column: str) -> str:
        codes = ", ".join(
            f"_image[{state_column}.{code}] AS {code}" for code in transitions.codes
        )
        return f"IF({state_column} IS NULL, NULL, struct({codes}, {state_column}.{CLASS})) AS {state_column}"

    cut_mappings = literal([cut.image for cut in cuts], "array<array<int>>")
    change_type_expr = "CASE WHEN after IS NULL THEN 'withdrawn' WHEN after = before THEN 'stayed' ELSE 'moved' END"
    flows_df = (
        transitions.df.selectExpr(
            "*", f"posexplode({cut_mappings}) AS ({VARIANT}, _image)"
        )
        .selectExpr(
            "* EXCEPT (before, after, _image)",
            recode_state("before"),
            recode_state("after"),
        )
        .selectExpr(
            "*",
            f"stack(2, {change_type_expr}, before, 'joined', nullif(after, before)) AS (flow, cell)",
        )
        .where("cell IS NOT NULL")
        .selectExpr("* EXCEPT (before, after, cell)", "cell.*")
    )
    return Microdata(flows_df, transitions.taxonomy, (VARIANT,))


def _compute_group_quotas(flows: Microdata, k: int) -> DataFrame:
    """Compute the row counts to publish per group. `cover` counts the unchanged rows suppressed to mask removals."""
    flow_types = ("stayed", "withdrawn", "moved", "joined")
    count_exprs = (
        f"sum(IF(flow = '{flow_type}', {ROWS}, 0)) AS {flow_type}_rows"
        for flow_type in flow_types
    )
    return aggregate(flows.df, flows.group_keys, *count_exprs).selectExpr(
        *flows.group_keys,
        f"IF(withdrawn_rows + moved_rows > 0, greatest({k:d} - withdrawn_rows, 0), 0) AS cover",
        f"IF(stayed_rows - cover >= {k:d}, stayed_rows - cover, 0) AS kept_rows",
        f"IF(joined_rows >= {k:d}, joined_rows, 0) AS added_rows",
        "stayed_rows + withdrawn_rows + moved_rows - kept_rows AS removed_rows",
        "kept_rows + added_rows AS row_count",
        "stayed_rows + joined_rows - row_count AS withheld_rows",
        "stayed_rows >= cover AS is_covered",
    )


def _find_finest_feasible_cut(
    transitions: Microdata, plan: SplitPlan, k: int, max_withheld: float
) -> Cut:
    """Return the finest cut within `max_withheld` where every group has enough unchanged rows to mask its removals.

    The root cut is the fallback and is exempt from `max_withheld`.
    """
    transition_counts = transitions.with_df(
        checkpoint(
            aggregate(transitions.df, ["before", "after"], f"sum({ROWS}) AS {ROWS}")
        )
    )
    for steps in batched(range(plan.last_step, -1, -1), STEPS_PER_PASS):
        cuts = [plan.cut_at(step) for step in steps]
        withheld_ratio_expr = (
            "try_divide(sum(withheld_rows), sum(withheld_rows + row_count))"
        )
        metrics_df = aggregate(
            _compute_group_quotas(
                _classify_group_transitions(transition_counts, cuts), k
            ),
            [VARIANT],
            withheld_ratio_expr,
            "bool_and(is_covered)",
        )
        for variant, withheld_ratio, is_covered in sorted(metrics_df.collect()):
            if is_covered and (
                (withheld_ratio or 0) <= max_withheld or steps[variant] == 0
            ):
                return cuts[variant]
    raise UnreachableAnonymity(
        f"fewer than {k} rows are unchanged or withdrawn, so no second release is safe"
    )
