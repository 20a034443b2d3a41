import json
from collections import Counter

import pytest

from tests.support.examples import TREES, random_people, table
from tests.support.model import ReferenceModel, build_census_model
from tests.support.tables import collect_row_counts, records, sample_folder
from throng import Cut, InvalidCut, Taxonomy, anonymize, publish
from throng.datasets.census import QIDS
from throng.jobs.periods import publish_per_period
from throng.jobs.publish import publish_under_cut, quarantine_incomplete_rows
from throng.jobs.requests import ReleaseRequest, process_requests
from throng.jobs.resume import SearchCheckpoint, resume_search
from throng.plans import partitioned, search
from throng.queries.office import TableCatalog

TAXONOMY = Taxonomy.from_children(TREES)
PEOPLE = random_people(5, 3000)
MODEL = ReferenceModel(PEOPLE, TREES, "pay")


def read_report(folder):
    return [
        json.loads(line)
        for path in (folder / "report").glob("*.json")
        for line in path.read_text().splitlines()
    ]


def test_publish_writes_release_cut_trace_and_report(spark, tmp_path):
    result = anonymize(table(spark, PEOPLE), TAXONOMY, "pay", 10)
    published = publish(result, str(tmp_path))

    splits = MODEL.search(10)
    assert collect_row_counts(spark.read.parquet(f"{tmp_path}/release")) == MODEL.cells(
        splits
    )
    assert {row[:2] for row in spark.read.parquet(f"{tmp_path}/cut").collect()} == set(
        result.cut.labels
    )
    trace = sorted(spark.read.parquet(f"{tmp_path}/trace").collect())
    assert [row.k for row in trace] == [
        min(MODEL.groups(splits[:step]).values()) for step in range(len(splits) + 1)
    ]
    assert read_report(tmp_path) == [published.report]
    assert published.report["suppressed_rows"] == len(PEOPLE) - len(MODEL.complete)


def test_publish_fails_without_writing_if_release_exists(spark, tmp_path):
    (tmp_path / "release").mkdir()
    with pytest.raises(FileExistsError):
        publish(
            anonymize(table(spark, PEOPLE[:50]), TAXONOMY, "pay", 10), str(tmp_path)
        )
    assert [path.name for path in tmp_path.iterdir()] == ["release"]


def test_fixed_cut_reports_incomplete_rows_and_small_groups_separately(spark, tmp_path):
    cut = Cut.at_depth(TAXONOMY, 2)
    group_sizes = MODEL.groups(
        [TAXONOMY.nodes[node][:2] for node in cut.splits]
    ).values()
    report = publish_under_cut(
        table(spark, PEOPLE), cut, "pay", 30, str(tmp_path)
    ).report
    assert report == {
        "input_rows": len(PEOPLE),
        "incomplete_rows": len(PEOPLE) - len(MODEL.complete),
        "small_group_rows": sum(size for size in group_sizes if size < 30),
        "released_rows": sum(size for size in group_sizes if size >= 30),
        "final_k": min(size for size in group_sizes if size >= 30),
    }


def test_union_of_complete_and_suppressed_rows_equals_input(spark, tmp_path):
    people_df = table(spark, PEOPLE)
    complete_df, report = quarantine_incomplete_rows(
        people_df, TAXONOMY, "pay", str(tmp_path)
    )
    assert collect_row_counts(complete_df) + collect_row_counts(
        spark.read.parquet(f"{tmp_path}/suppressed")
    ) == collect_row_counts(people_df)
    assert report == {"suppressed_rows": len(PEOPLE) - len(MODEL.complete)}


def test_periods_are_searched_independently_across_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(partitioned, "MAX_NODES", 2 * len(TAXONOMY))
    people_by_year = {
        2021: PEOPLE[:5],
        2022: PEOPLE[5:100],
        2023: PEOPLE[100:800],
        2024: PEOPLE[800:],
        None: PEOPLE[:50],
    }
    people_df = table(
        spark,
        [
            person | {"year": year}
            for year in people_by_year
            for person in people_by_year[year]
        ],
        year="int",
    )
    publish_per_period(people_df, "year", TAXONOMY, "pay", 8, str(tmp_path))

    expected = Counter()
    for year in (2022, 2023, 2024):
        model = ReferenceModel(people_by_year[year], TREES, "pay")
        expected.update(
            {(*cell, year): size for cell, size in model.cells(model.search(8)).items()}
        )
    assert collect_row_counts(spark.read.parquet(f"{tmp_path}/release")) == expected
    assert {path.name for path in (tmp_path / "cut").glob("year=*")} == {
        "year=2022",
        "year=2023",
        "year=2024",
    }
    assert [
        entry["year"]
        for entry in read_report(tmp_path)
        if entry["status"] == "too_small"
    ] == [2021]


def test_requests_match_brute_force_and_write_output_only_when_released(
    spark, tmp_path
):
    data_dir = sample_folder("sf0.001")
    catalog = TableCatalog(spark, data_dir)
    outcomes_df = process_requests(
        catalog.census,
        catalog.table("release_requests"),
        catalog.table("taxonomy_docs"),
        QIDS,
        ["income"],
        str(tmp_path),
    )
    outcomes = {row.request_name: row[1:] for row in outcomes_df.collect()}
    requests = [
        ReleaseRequest(**row) for row in records(data_dir, "FROM release_requests")
    ]
    assert len(outcomes) == len(requests)
    assert {outcome[0] for outcome in outcomes.values()} == {
        "released",
        "refused",
        "invalid",
    }

    for name, taxonomy, qids, sensitive_column, k in requests:
        output_dir = tmp_path / "releases" / f"request={name}"
        assert output_dir.exists() == (outcomes[name][0] == "released")
        if outcomes[name] == ("invalid", *[None] * 5):
            continue
        model = build_census_model(data_dir, taxonomy, qids, sensitive_column)
        row_counts = len(model.complete), len(model.rows) - len(model.complete)
        if row_counts[0] < k:
            assert outcomes[name] == ("refused", *row_counts, None, None, None)
        else:
            splits = model.search(k)
            groups = model.groups(splits)
            assert outcomes[name] == (
                "released",
                *row_counts,
                len(splits),
                len(groups),
                min(groups.values()),
            )
            assert collect_row_counts(
                spark.read.parquet(f"{output_dir}/release")
            ) == model.cells(splits)


@pytest.mark.parametrize(
    ("change", "is_valid"),
    [
        ({}, True),
        ({"sensitive_column": "sex"}, True),
        ({"sensitive_column": "job"}, False),
        ({"sensitive_column": "age"}, False),
        ({"sensitive_column": None}, False),
        ({"requested_k": 0}, False),
        ({"requested_k": None}, False),
        ({"taxonomy": "Main"}, False),
        ({"taxonomy": None}, False),
        ({"qids": None}, False),
        ({"qids": []}, False),
        ({"qids": ["job", "job"]}, False),
        ({"qids": ["job", None]}, False),
        ({"qids": ["home"]}, False),
        ({"qids": ["treeless"]}, False),
    ],
)
def test_request_validation(change, is_valid):
    request = ReleaseRequest("name", "main", ["job"], "pay", 1)._replace(**change)
    assert (
        request.is_valid({"main": TAXONOMY}, ["job", "sex", "treeless"], ["pay"])
        == is_valid
    )


def test_resumed_search_finds_same_cut_as_uninterrupted_search(
    spark, tmp_path, monkeypatch
):
    people_df = table(spark, PEOPLE)
    original_save = SearchCheckpoint.save

    def save_and_interrupt(checkpoint, nodes):
        original_save(checkpoint, nodes)
        raise InterruptedError

    monkeypatch.setattr(search, "STEPS_PER_PASS", 3)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SearchCheckpoint, "save", save_and_interrupt)
        resume_search(people_df, Cut(TAXONOMY), "pay", 2, str(tmp_path))

    uninterrupted = anonymize(people_df, TAXONOMY, "pay", 2)
    resumed = resume_search(people_df, Cut(TAXONOMY), "pay", 2, str(tmp_path))
    assert (resumed.cut, resumed.splits) == (
        uninterrupted.cut,
        uninterrupted.splits - 2,
    )
    assert max(resumed.trace().collect()).k == uninterrupted.summary.final_k
    rerun = resume_search(people_df, Cut(TAXONOMY), "pay", 2, str(tmp_path))
    assert (rerun.cut, rerun.splits) == (uninterrupted.cut, 0)
    with pytest.raises(InvalidCut):
        resume_search(people_df, Cut(TAXONOMY.select(["job"])), "pay", 2, str(tmp_path))


def test_search_restarts_from_roots_if_saved_cut_violates_k_anonymity(spark, tmp_path):
    result = resume_search(
        table(spark, PEOPLE), Cut.finest(TAXONOMY), "pay", 50, str(tmp_path)
    )
    assert collect_row_counts(result.release()) == MODEL.cells(MODEL.search(50))
