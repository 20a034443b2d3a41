"""Process a batch of release requests with a single scan of the input table."""

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from functools import partial
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame

from throng.functions.literals import literal, quoted
from throng.functions.text import trim_padding
from throng.jobs.outputs import write_table
from throng.jobs.publish import publish
from throng.operators.frequency import frequency_table
from throng.operators.microdata import Microdata
from throng.plans.anonymize import Anonymization, ProfileCounts
from throng.plans.criteria import KAnonymity
from throng.plans.order import SplitPlan
from throng.sources.documents import load_taxonomies
from throng.taxonomy import Taxonomy
from throng.toolkit.execution import checkpoint, collect_bounded, run_concurrently
from throng.toolkit.frames import create_small_df

MAX_REQUESTS = 10_000


class ReleaseRequest(NamedTuple):
    request_name: str
    taxonomy: str | None
    qids: list[str | None] | None
    sensitive_column: str | None
    requested_k: int | None

    def is_valid(
        self,
        taxonomies: Mapping[str, Taxonomy],
        qids: Sequence[str],
        sensitive: Sequence[str],
    ) -> bool:
        """Validate the request. Its sensitive column must be in `sensitive` or `qids`, but not among its own QIDs."""
        if (
            self.taxonomy not in taxonomies
            or not self.qids
            or (self.requested_k or 0) < 1
        ):
            return False
        available_qids = set(qids).intersection(taxonomies[self.taxonomy].attributes)
        return (
            len(set(self.qids)) == len(self.qids)
            and available_qids.issuperset(self.qids)
            and self.sensitive_column in {*sensitive, *qids}.difference(self.qids)
        )


class RequestOutcome(NamedTuple):
    request_name: str
    status: str
    initial_k: int | None = None
    suppressed_rows: int | None = None
    splits: int | None = None
    group_count: int | None = None
    final_k: int | None = None


_OUTCOME_TYPES = dict(
    zip(
        RequestOutcome._fields,
        ("string", "string", "bigint", "bigint", "int", "bigint", "bigint"),
    )
)


def process_requests(
    df: DataFrame,
    requests: DataFrame,
    documents: DataFrame,
    qids: Sequence[str],
    sensitive: Sequence[str],
    folder: str,
) -> DataFrame:
    """Publish each valid, feasible request and return one `RequestOutcome` row per request.

    The status is 'released', 'invalid', or 'refused' if too few rows are complete. Only released
    requests get an output folder, `releases/request=<name>`. Requests run concurrently, and those that
    differ only in k share their counts and scores.
    """
    spark = df.sparkSession
    parsed_requests = [
        ReleaseRequest(*row)
        for row in collect_bounded(
            requests.select(*ReleaseRequest._fields), MAX_REQUESTS, "requests"
        )
    ]
    taxonomies = load_taxonomies(
        documents, sorted({request.taxonomy for request in parsed_requests} - {None})
    )

    outcomes = []
    requests_by_config = defaultdict(list)
    for request in parsed_requests:
        if request.is_valid(taxonomies, qids, sensitive):
            requests_by_config[
                taxonomies[request.taxonomy].select(request.qids),
                request.sensitive_column,
            ].append(request)
        else:
            outcomes.append(RequestOutcome(request.request_name, "invalid"))

    if requests_by_config:
        counts = checkpoint(build_shared_frequency_table(df, requests_by_config))
        actions = [
            partial(_process_request_group, counts, *config, group, folder)
            for config, group in requests_by_config.items()
        ]
        outcomes += [
            outcome
            for group_outcomes in run_concurrently(spark, actions)
            for outcome in group_outcomes
        ]
    return write_table(
        create_small_df(spark, outcomes, **_OUTCOME_TYPES), f"{folder}/outcomes"
    )


def build_shared_frequency_table(
    df: DataFrame, configs: Collection[tuple[Taxonomy, str]]
) -> DataFrame:
    """Build a frequency table that can replace `df` for every (taxonomy, sensitive column) pair in `configs`.

    Only sensitive columns keep their raw values. In other columns, values not found in any taxonomy are
    mapped to null, so free-text entries do not increase the table's cardinality.
    """
    labels_by_attribute = defaultdict(set)
    for taxonomy, _ in configs:
        for node in taxonomy.nodes:
            labels_by_attribute[node.attribute].add(node.label)
    exprs = {
        name: _null_if_unknown(trim_padding(quoted(name)), labels)
        for name, labels in labels_by_attribute.items()
    }
    exprs |= {sensitive: quoted(sensitive) for _, sensitive in configs}
    return frequency_table(
        df.selectExpr(*(f"{expr} AS {quoted(name)}" for name, expr in exprs.items())),
        [*exprs],
    )


def _null_if_unknown(expr: str, labels: set[str]) -> str:
    return f"IF({expr} IN ({', '.join(map(literal, sorted(labels)))}), {expr}, NULL)"


def _process_request_group(
    counts: DataFrame,
    taxonomy: Taxonomy,
    sensitive: str,
    requests: Sequence[ReleaseRequest],
    folder: str,
) -> Sequence[RequestOutcome]:
    profiles = ProfileCounts.of(
        Microdata.of(counts, taxonomy, sensitive, weight="row_count"), sensitive
    )
    handle_request = partial(_process_request, profiles, profiles.plan(), folder)
    return run_concurrently(
        counts.sparkSession, [partial(handle_request, request) for request in requests]
    )


def _process_request(
    profiles: ProfileCounts, plan: SplitPlan, folder: str, request: ReleaseRequest
) -> RequestOutcome:
    row_counts = profiles.eligible_rows, profiles.input_rows - profiles.eligible_rows
    if profiles.eligible_rows < request.requested_k:
        return RequestOutcome(request.request_name, "refused", *row_counts)
    criterion = KAnonymity(request.requested_k)
    result = Anonymization(
        profiles, criterion, plan.until(profiles.search(plan, criterion).chosen_step())
    )
    # The request name comes from input data, so URL-encode it to prevent path traversal.
    output_path = f"{folder}/releases/request={quote(request.request_name, safe='')}"
    report = publish(result, output_path, with_trace=False).report
    return RequestOutcome(
        request.request_name,
        "released",
        *row_counts,
        report["splits"],
        report["group_count"],
        report["final_k"],
    )
