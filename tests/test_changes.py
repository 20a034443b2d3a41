import random
import re
from collections import Counter
from itertools import combinations

import pytest

from tests.support.examples import TREES, random_people, table
from tests.support.model import ReferenceModel
from tests.support.tables import collect_row_counts, sample_folder
from throng import Taxonomy, anonymize
from throng.jobs.maintenance import FrequencyStore, write_merged
from throng.jobs.republish import republish
from throng.queries.updates import republish_after_changes
from throng.sources import versions

TAXONOMY = Taxonomy.from_children(TREES)
COLUMNS = (*TREES, "pay")
RECORDS = [
    {"record_id": record_id, **person}
    for record_id, person in enumerate(random_people(1, 900))
]


def random_changes(count):
    rng = random.Random(count)
    return [
        {
            "change_id": change_id,
            "record_id": rng.choice([7, rng.randrange(1100), rng.randrange(1100)]),
            "change_kind": rng.choices(
                ["upsert", "delete", "UPSERT", None], [10, 5, 1, 1]
            )[0],
            "changed_at": f"2025-01-0{rng.randint(1, 3)}T00:00:00",
            **person,
        }
        for change_id, person in enumerate(random_people(2, count))
    ]


def replay_changes(changes):
    records_by_id = {
        record["record_id"]: record | {"change_id": None} for record in RECORDS
    }
    for change in sorted(
        changes, key=lambda change: (change["changed_at"], change["change_id"])
    ):
        if change["change_kind"] == "upsert":
            records_by_id[change["record_id"]] = change
        elif change["change_kind"] == "delete":
            records_by_id.pop(change["record_id"], None)
    return list(records_by_id.values())


def count_by_columns(rows, columns=COLUMNS):
    return Counter(tuple(row[name] for name in columns) for row in rows)


def create_changes_df(spark, changes):
    return table(
        spark,
        changes,
        change_id="bigint",
        record_id="bigint",
        changed_at="timestamp_ntz",
    )


@pytest.fixture
def records(spark):
    return table(spark, RECORDS + RECORDS[:20], record_id="bigint")


def test_merge_is_idempotent_after_interruption(spark, records, tmp_path, monkeypatch):
    changes = random_changes(300)

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(versions, "create_marker", interrupt)
        write_merged(records, create_changes_df(spark, changes), COLUMNS, str(tmp_path))

    for _ in range(2):
        merged = write_merged(
            records, create_changes_df(spark, changes), COLUMNS, str(tmp_path)
        )
        assert collect_row_counts(merged) == count_by_columns(
            replay_changes(changes), merged.columns
        )
    quarantined = versions.VersionedStore(spark, str(tmp_path)).read_all("quarantine")
    assert quarantined.count() == sum(
        change["change_kind"] in ("UPSERT", None) for change in changes
    )


def test_frequency_store_applies_out_of_order_changes_exactly_once(
    spark, records, tmp_path
):
    changes, seen, before = random_changes(300), [], count_by_columns(RECORDS)
    for batch in (changes[100:], changes[:150], changes):
        store = FrequencyStore(records, COLUMNS, str(tmp_path))
        store.apply(create_changes_df(spark, batch))
        seen += batch
        after = count_by_columns(replay_changes(seen))
        assert collect_row_counts(store.counts()) == Counter(
            (*values, n, n - before[values]) for values, n in after.items()
        )
        before = after


def test_update_does_not_shuffle_unaffected_stored_records(
    spark, records, tmp_path, monkeypatch, capsys
):
    changes = random_changes(300)
    store = FrequencyStore(records, COLUMNS, str(tmp_path))
    store.apply(create_changes_df(spark, changes[:100]))
    monkeypatch.setattr(
        versions.VersionedStore,
        "append",
        lambda _, **tables: [df.explain() for df in tables.values()],
    )
    store.apply(create_changes_df(spark, changes[100:]))
    plan_nodes = re.findall(
        r"Exchange|ShuffledHashJoin|Bucketed: \w+", capsys.readouterr().out
    )
    parent_scan_pairs = [
        (parent, node)
        for parent, node in zip(plan_nodes, plan_nodes[1:])
        if node.startswith("Bucketed")
    ]
    assert parent_scan_pairs == [("ShuffledHashJoin", "Bucketed: true")] * 4


def make_update_delete_scenario(updates_per_group):
    """Build three groups of 400 with cross-group updates and one delete. Unique pay values identify released records."""
    jobs = ["Clerk", "Craft", "Other"]
    people = [{"record_id": n, "job": jobs[n % 3], "pay": str(n)} for n in range(1200)]
    base_change = {"changed_at": "2025-01-01T00:00:00", "change_kind": "upsert"}
    changes = [
        base_change | people[n] | {"change_id": n, "job": jobs[(n + 1) % 3]}
        for n in range(3 * updates_per_group)
    ]
    return people, [
        *changes,
        base_change | people[-1] | {"change_id": -1, "change_kind": "delete"},
    ]


@pytest.mark.parametrize(("movers", "max_withheld"), [(34, 0.05), (100, 1.0)])
def test_cross_group_updates_do_not_count_toward_k_for_a_delete(
    spark, movers, max_withheld
):
    k, (people, changes) = 100, make_update_delete_scenario(movers)
    records = table(spark, people, record_id="bigint")
    taxonomy = TAXONOMY.select(["job"])
    first = anonymize(records, taxonomy, "pay", k)
    second = republish(
        first,
        records,
        create_changes_df(spark, changes),
        seed=7,
        max_withheld=max_withheld,
    )

    generalized_labels = {
        label: taxonomy.labels[node]
        for label, node in zip(taxonomy.labels, second.cut.image)
    }
    before = {(generalized_labels[job], pay) for job, pay in first.release().collect()}
    after = set(collect_row_counts(second.release))
    groups = {job for job, _ in before}
    # For any union of groups, the symmetric difference between releases must be empty or contain at least k people.
    for group_subset in (
        subset for size in (1, 2, 3) for subset in combinations(groups, size)
    ):
        earlier, later = (
            {pay for job, pay in release if job in group_subset}
            for release in (before, after)
        )
        assert len(earlier ^ later) == 0 or len(earlier ^ later) >= k
    reseeded = republish(
        first,
        records,
        create_changes_df(spark, changes),
        seed=8,
        max_withheld=max_withheld,
    )
    assert set(collect_row_counts(reseeded.release)) != after


@pytest.mark.parametrize(
    ("change_count", "max_withheld"), [(3, 0.05), (60, 1.0), (600, 0.05)]
)
def test_releases_differ_by_zero_or_at_least_k_rows_per_group(
    spark, records, change_count, max_withheld
):
    k, changes = 12, random_changes(change_count)
    first = anonymize(records.distinct(), TAXONOMY, "pay", k, "skip_unsafe")
    second = republish(
        first,
        records,
        create_changes_df(spark, changes),
        seed=1,
        max_withheld=max_withheld,
    )
    assert second.cut.splits <= first.cut.splits

    splits = [TAXONOMY.nodes[node][:2] for node in second.cut.splits]
    before = ReferenceModel(RECORDS, TREES, "pay")
    after = ReferenceModel(replay_changes(changes), TREES, "pay")
    released = collect_row_counts(second.release)
    assert released <= after.cells(splits)
    assert released.total() >= (1 - max_withheld) * len(after.complete)

    group_sizes = Counter(row[:-1] for row in released.elements())
    previous_sizes = before.groups(splits)
    audit_rows = second.groups.collect()
    assert {row[:3] for row in audit_rows} >= {*group_sizes, *previous_sizes}
    for row in audit_rows:
        assert all(
            count == 0 or count >= k
            for count in (row.kept_rows, row.removed_rows, row.added_rows)
        )
        assert row.kept_rows + row.removed_rows == previous_sizes[row[:3]]
        assert row.kept_rows + row.added_rows == group_sizes[row[:3]] == row.row_count


def test_republish_without_changes_returns_same_release(spark, records):
    first = anonymize(records.distinct(), TAXONOMY, "pay", 12)
    second = republish(
        first, records, create_changes_df(spark, random_changes(1)).limit(0), seed=1
    )
    assert collect_row_counts(second.release) == collect_row_counts(first.release())


def test_republished_census_preserves_k_anonymity(spark):
    groups = republish_after_changes(spark, sample_folder("sf0.001")).collect()
    assert groups
    for row in groups:
        assert row.row_count >= 100
        assert all(
            count == 0 or count >= 100
            for count in (row.kept_rows, row.removed_rows, row.added_rows)
        )
