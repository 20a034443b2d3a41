"""A resumable search that checkpoints its progress and can start from a saved cut."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from throng.operators.microdata import Microdata
from throng.plans.anonymize import Anonymization, ProfileCounts
from throng.plans.criteria import KAnonymity
from throng.plans.search import StepSearch
from throng.sources.versions import VersionedStore
from throng.taxonomy import MAX_NODES, Cut, Taxonomy
from throng.toolkit.execution import collect_bounded
from throng.toolkit.frames import create_small_df

log = logging.getLogger(__name__)


class SearchCheckpoint:
    """Persists the cuts reached by a search. Nodes are saved in insertion order, which is used to break ties."""

    def __init__(self, versions: VersionedStore, taxonomy: Taxonomy):
        self.versions = versions
        self.taxonomy = taxonomy
        self._saved = None

    def load(self) -> list[int] | None:
        """Load the latest saved cut, if any, and validate it against the taxonomy."""
        if self.versions.latest() is not None:
            rows = sorted(
                collect_bounded(self.versions.read("cut"), MAX_NODES, "saved cut nodes")
            )
            labels = [(row.attribute, row.node) for row in rows]
            Cut.from_labels(self.taxonomy, labels)
            self._saved = [self.taxonomy.codes[label] for label in labels]
        return self._saved

    def save(self, nodes: Sequence[int]) -> None:
        if nodes != self._saved:
            rows = [
                (position, *self.taxonomy.nodes[node][:2])
                for position, node in enumerate(nodes)
            ]
            cut_df = create_small_df(
                self.versions.spark,
                rows,
                position="int",
                attribute="string",
                node="string",
            )
            self.versions.append(cut=cut_df)
            self._saved = nodes


def resume_search(
    df: DataFrame, initial_cut: Cut, sensitive: str, k: int, checkpoint_folder: str
) -> Anonymization:
    """Resume the search from the checkpoint in `checkpoint_folder`, or start from `initial_cut` if there is none.

    Falls back to the root cut if the starting cut is not k-anonymous on this table. The result counts only
    this run's splits, and the final cut is the same regardless of how often the search was interrupted.
    """
    search_checkpoint = SearchCheckpoint(
        VersionedStore(df.sparkSession, checkpoint_folder), initial_cut.taxonomy
    )
    nodes = search_checkpoint.load() or initial_cut.nodes
    criterion = KAnonymity(k)
    profiles = ProfileCounts.of(
        Microdata.of(df, initial_cut.taxonomy, sensitive), sensitive
    )

    def save_progress(search: StepSearch) -> None:
        if search.passed > 0:
            search_checkpoint.save(search.plan.nodes_at(search.passed))

    search = profiles.search(profiles.plan(nodes), criterion, after_pass=save_progress)
    if search.stop == 0 and not criterion.holds(search.figures[0]):
        log.warning(
            "the saved cut has k = %d, below %d; starting from the roots",
            search.figures[0].k,
            k,
        )
        search = profiles.search(profiles.plan(), criterion, after_pass=save_progress)
    step = search.chosen_step()
    search_checkpoint.save(search.plan.nodes_at(step))
    return Anonymization(profiles, criterion, search.plan.until(step))
