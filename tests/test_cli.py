import csv
import json
from collections import Counter

import pytest

from tests.support.model import ReferenceModel
from throng.cli import main
from throng.datasets import adult
from throng.datasets.census import LAYOUT, QIDS

# A synthetic census record.
RECORD = "31, Private,50000, Masters,14, Divorced, Sales, Unmarried, Other, Female,0,0,35, Peru,>50K"


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        exit_code = main(list(map(str, args)))
        output = capsys.readouterr()
        return json.loads(output.out) if exit_code == 0 else output.err

    return run_cli


@pytest.fixture
def delivery(tmp_path):
    path = tmp_path / "delivery.csv"
    path.write_text(f"{LAYOUT.header}\n{RECORD}\n{RECORD}\n")
    return path


def read_csv_rows(folder):
    return [
        row
        for path in folder.glob("*.csv")
        for row in csv.DictReader(path.read_text().splitlines())
    ]


def test_expand_then_anonymize_then_measure(run, delivery, tmp_path):
    report = run("expand", delivery, tmp_path / "large", 2000)
    expanded = read_csv_rows(tmp_path / "large")
    assert (report["generated_rows"], len(expanded)) == (1998, 2000)
    assert [",".join(row.values()) for row in expanded].count(RECORD) == 2

    report = run("anonymize", tmp_path / "large", 20, tmp_path / "out")
    model = ReferenceModel(expanded, adult.TREES, "income")
    release = read_csv_rows(tmp_path / "out" / "release")
    assert list(release[0]) == [*QIDS, "income"]
    assert Counter(tuple(row.values()) for row in release) == model.cells(
        model.search(20)
    )
    assert (report["initial_k"], report["suppressed_rows"]) == (
        len(release),
        2000 - len(release),
    )
    assert run("measure", tmp_path / "out" / "release")["k"] == report["final_k"] >= 20


def test_expand_adds_no_rows_when_target_is_below_input_size(run, delivery, tmp_path):
    run("expand", delivery, tmp_path / "same", 1, "--single-file")
    (output_file,) = (tmp_path / "same").glob("*.csv")
    assert output_file.read_text() == delivery.read_text()
    assert "exists already" in run("expand", delivery, tmp_path / "same", 1)


def test_unreachable_k_fails_without_output(run, delivery, tmp_path):
    assert "only 2 rows are complete" in run("anonymize", delivery, 3, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_errors_are_reported_in_one_line(run, delivery, tmp_path):
    (tmp_path / "short.csv").write_text(f"{LAYOUT.header}\n1,2\n")
    errors = {
        "PATH_NOT_FOUND": run("anonymize", tmp_path / "nowhere", 1, tmp_path / "out"),
        "no sound record": run(
            "anonymize", tmp_path / "short.csv", 1, tmp_path / "out"
        ),
        "short.csv has a malformed record": run("measure", tmp_path / "short.csv"),
        "shoe_size": run("measure", delivery, "--qids", "shoe_size"),
    }
    assert all(
        expected in stderr.splitlines()[-1] for expected, stderr in errors.items()
    )


def test_anonymize_table_with_custom_taxonomy(run, tmp_path):
    (tmp_path / "pets.csv").write_text(
        "name,kind,is-ill\nA,cat,y\nB,cat,n\nC,dog,n\nD,dog,n\nE,eel,y\n"
    )
    leaves = [{"parent": kind, "leaves": []} for kind in ("cat", "dog")]
    (tmp_path / "kinds.json").write_text(
        json.dumps({"kind": {"parent": "pet", "leaves": leaves}})
    )

    options = (
        "--qids",
        "kind",
        "--sensitive",
        "is-ill",
        "--taxonomy",
        tmp_path / "kinds.json",
    )
    report = run(
        "anonymize-table", tmp_path / "pets.csv", 2, tmp_path / "out", *options
    )
    assert (report["final_k"], report["suppressed_rows"]) == (2, 1)
    released = sorted(
        tuple(row.values()) for row in read_csv_rows(tmp_path / "out" / "release")
    )
    assert released == [("cat", "n"), ("cat", "y"), ("dog", "n"), ("dog", "n")]
