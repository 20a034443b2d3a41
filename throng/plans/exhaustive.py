"""A search that skips unsafe splits instead of stopping at the first one."""

from collections.abc import Sequence
from dataclasses import replace

from throng.errors import UnreachableAnonymity
from throng.operators.microdata import Microdata
from throng.plans.criteria import KAnonymity
from throng.plans.order import Split, SplitPlan
from throng.plans.search import STEPS_PER_PASS, measure_cuts
from throng.taxonomy import Cut

# Maximum number of lookahead splits evaluated individually per pass. The rest are deferred to later passes.
LOOKAHEAD_PER_PASS = 48


def keep_safe_splits(
    data: Microdata, plan: SplitPlan, criterion: KAnonymity, safe_steps: int = 0
) -> SplitPlan:
    """Return the plan with splits that would violate the criterion removed, along with their descendants."""
    return evaluate_next_splits(data, plan, criterion, safe_steps, plan.last_step)[0]


def evaluate_next_splits(
    data: Microdata,
    plan: SplitPlan,
    criterion: KAnonymity,
    safe_steps: int,
    num_splits: int,
) -> tuple[SplitPlan, int]:
    """Evaluate the next `num_splits` splits after the first `safe_steps`, which are known to pass.

    Returns the plan with unsafe splits and their descendants pruned, and the number of accepted steps.
    An unsafe split stays unsafe under every finer cut. Each pass therefore evaluates the next splits
    cumulatively, to accept as many as possible, and the cut's other nodes individually, to prune
    unsafe splits early.
    """
    accepted, pending = list(plan.splits[:safe_steps]), list(plan.splits[safe_steps:])
    cut, target_splits = plan.cut_at(safe_steps), set(pending[:num_splits])
    while batch := [
        split.node for split in pending[:STEPS_PER_PASS] if split in target_splits
    ]:
        lookahead = _split_nodes_in_cut(pending[1:], cut)[:LOOKAHEAD_PER_PASS]
        candidate_cuts = [
            cut.split(*batch[:length]) for length in range(len(batch) + 1)
        ] + [*map(cut.split, lookahead)]
        metrics = measure_cuts(data, [candidate_cuts], criterion)
        is_baseline_safe, *safe_flags = (
            criterion.holds(metrics[0, variant])
            for variant in range(len(candidate_cuts))
        )
        if not is_baseline_safe:
            raise UnreachableAnonymity(
                f"the starting cut fails {criterion}: {metrics[0, 0].asDict()}"
            )

        num_accepted = sum(safe_flags[: len(batch)])
        rejected = {
            node
            for node, is_safe in zip(lookahead, safe_flags[len(batch) :])
            if not is_safe
        }
        rejected.update(batch[num_accepted : num_accepted + 1])
        accepted += pending[:num_accepted]
        cut = candidate_cuts[num_accepted]
        pending = [
            split
            for split in pending[num_accepted:]
            if rejected.isdisjoint(plan.taxonomy.paths[split.node])
        ]
    return replace(plan, splits=(*accepted, *pending)), len(accepted)


def _split_nodes_in_cut(splits: Sequence[Split], cut: Cut) -> list[int]:
    cut_nodes = set(cut.nodes)
    return [split.node for split in splits if split.node in cut_nodes]
