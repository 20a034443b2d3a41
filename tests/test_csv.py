"""All records in these tests, including the malformed ones, are synthetic."""

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException

from tests.support.examples import table
from tests.support.tables import collect_row_counts
from throng import RefusedDelivery, read_csv, write_csv
from throng.datasets import adult, census
from throng.jobs.files import expand_files
from throng.sources.deliveries import read_by_column_name, read_deliveries
from throng.sources.layout import Field, CsvLayout
from throng.sources.lines import find_invalid_lines, infer_schemas

LAYOUT = CsvLayout(
    (Field("age", "int"), Field("job", "string"), Field("hours-worked", "int"))
)
HEADER = "age,job,hours-worked"

VALID_LINES = {
    "40,Clerk,38": (40, "Clerk", 38),
    '"+7","Notary, public",-2147483648': (7, "Notary, public", -2147483648),
    ',"",000000000002147483647': (None, None, 2147483647),
    "1, null\t,2": (1, " null\t", 2),
    '40, "Korea, South",38': (40, ' "Korea, South"', 38),
    "1,#,": (1, "#", None),
    f'1,"{"long, " * 20_000}",2': (1, "long, " * 20_000, 2),
    ",,": (None, None, None),
}

MALFORMED_LINES = {
    "40,Clerk": ("too_few_fields", None, 2),
    " ": ("too_few_fields", None, 1),
    '40,"Clerk,38': ("too_few_fields", None, 2),
    "40,Clerk,38,": ("too_many_fields", None, 4),
    " 40,Clerk,x": ("bad_integer", "age", 3),
    "40,Clerk,38.0": ("bad_integer", "hours-worked", 3),
    "40,Clerk,2147483648": ("bad_integer", "hours-worked", 3),
    "٤٠,Clerk,38": ("bad_integer", "age", 3),
    "-,Clerk,38": ("bad_integer", "age", 3),
    HEADER: ("bad_integer", "age", 3),
}


def write_files(folder, files):
    for name, lines in files.items():
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(folder)


def create_lines_df(spark, files):
    rows = [
        {"file_name": name, "line_no": line_no, "line_text": line}
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    return table(spark, rows, line_no="bigint")


def test_reports_reason_for_each_invalid_line(spark):
    lines_df = create_lines_df(
        spark,
        {"a": [HEADER, *VALID_LINES, "", *MALFORMED_LINES], "b": ["", *VALID_LINES]},
    )
    errors_by_line = {
        row.line_text: row[2:5]
        for row in find_invalid_lines(lines_df, LAYOUT).collect()
    }
    assert errors_by_line == MALFORMED_LINES | {"": ("bad_header", None, 1)}


def test_single_error_rejects_only_the_affected_delivery(spark, tmp_path):
    rejected_files = {
        f"bad-{i}.csv": [HEADER, "1,a,2", line]
        for i, line in enumerate(MALFORMED_LINES)
    } | {
        "empty Ø.csv": [],
        "marked.csv": [f"\N{BYTE ORDER MARK}{HEADER}", "1,a,2"],
        "headless.csv": ["1,a,2"],
        "late-header.csv": ["", HEADER, "1,a,2"],
        "swapped.csv": ["hours-worked,job,age", "1,a,2"],
        "parts/0.csv": [HEADER, "1,a,2"],
        "parts/1.csv": [HEADER, "1,a"],
    }
    path = write_files(
        tmp_path,
        rejected_files
        | {
            "Ø 100%+.csv": [HEADER, *VALID_LINES, "", *VALID_LINES],
            "bare.csv": [HEADER],
        },
    )

    deliveries = read_deliveries(spark, path, LAYOUT)
    assert collect_row_counts(deliveries.records) == {
        ("Ø 100%+.csv", *values): 2 for values in VALID_LINES.values()
    }
    assert deliveries.record_count == 2 * len(VALID_LINES)
    assert {row.file_name for row in deliveries.refused.collect()} == {
        name.split("/")[0] for name in rejected_files
    }
    with pytest.raises(RefusedDelivery):
        read_deliveries(spark, path, LAYOUT, all_or_nothing=True)


def test_accepts_crlf_and_missing_trailing_newline(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(f"{HEADER}\r\n1,a,2\r\n\r\n3,b,4".encode())
    loaded_df = read_deliveries(spark, str(tmp_path), LAYOUT).records
    assert sorted(row[1:] for row in loaded_df.collect()) == [(1, "a", 2), (3, "b", 4)]


FIELDS = st.lists(
    st.sampled_from(['"', ",", " ", "-", "7", "7", "é", '"7"', '"a,b"']), max_size=2
).map("".join)
LINES = st.tuples(st.just("1") | FIELDS, FIELDS, st.just("") | FIELDS).map(",".join)
FILES = st.tuples(
    st.sampled_from(
        [HEADER, HEADER, HEADER, f"\N{BYTE ORDER MARK}{HEADER}", f"{HEADER} "]
    ),
    LINES,
)


@settings(deadline=None, max_examples=4, phases=[Phase.generate])
@given(st.lists(FILES, min_size=60, max_size=60))
def test_file_is_loaded_iff_no_lines_are_quarantined(spark, tmp_path_factory, contents):
    files = {f"{i}.csv": lines for i, lines in enumerate(contents)}
    deliveries = read_deliveries(
        spark, write_files(tmp_path_factory.mktemp("inbox"), files), LAYOUT
    )
    quarantined_files = {
        row.file_name
        for row in find_invalid_lines(create_lines_df(spark, files), LAYOUT).collect()
    }
    assert {row.file_name for row in deliveries.refused.collect()} == quarantined_files
    assert {
        row.file_name for row in deliveries.records.collect()
    } == files.keys() - quarantined_files


def test_resolves_columns_by_header_per_file(spark, tmp_path):
    valid_files = {
        "a.csv": ["Job,n,sex", '"Notary, public",1.5,F', "", "Job,n,sex"],
        "b.csv": ['"sex",job', '"", ?'],
    }
    rejected_files = {
        "twice.csv": ["job,sex,JOB", "a,b,c"],
        "padded.csv": ["job, sex", "a,b"],
        "narrow.csv": ["job,sex,n", "a,b,c", "a,b"],
        "late.csv": ["", "job,sex", "a,b"],
        "empty.csv": [],
    }
    deliveries = read_by_column_name(
        spark, write_files(tmp_path, valid_files | rejected_files), ["job", "sex"]
    )
    expected = {
        ("a.csv", "Notary, public", "F"): 1,
        ("a.csv", "Job", "sex"): 1,
        ("b.csv", " ?", None): 1,
    }
    assert (collect_row_counts(deliveries.records), deliveries.record_count) == (
        expected,
        3,
    )
    assert {
        row.file_name for row in deliveries.refused.collect()
    } == rejected_files.keys()


def test_expand_files_supports_custom_header_and_fails_if_all_files_are_rejected(
    spark, tmp_path
):
    header = census.LAYOUT.header.replace("-", "_").replace("income", "salary")
    input_dir = write_files(tmp_path / "inbox", {"a.csv": [header, "40" + "," * 14]})
    with pytest.raises(RefusedDelivery):
        expand_files(spark, input_dir, f"{tmp_path}/out", adult.codebook(), 1, factor=5)
    layout = census.LAYOUT.with_header(header)
    expand_files(
        spark,
        input_dir,
        f"{tmp_path}/out",
        adult.codebook(),
        1,
        factor=5,
        layout=layout,
    )
    assert read_deliveries(spark, f"{tmp_path}/out", layout).record_count == 5


def test_validates_whole_file_when_split_across_partitions(
    spark, session_settings, tmp_path
):
    lines = [f"{age},Clerk,1" for age in range(400)]
    path = write_files(
        tmp_path,
        {"good.csv": [HEADER, *lines], "twice.csv": [HEADER, *lines, HEADER, *lines]},
    )
    with session_settings({"spark.sql.files.maxPartitionBytes": "1000"}):
        assert sorted(
            row.age for row in read_deliveries(spark, path, LAYOUT).records.collect()
        ) == list(range(400))
        assert (
            read_deliveries(spark, f"{path}/good.csv", LAYOUT).records.first().file_name
            == "good.csv"
        )


def test_infers_schema_per_file_from_all_well_formed_records(spark):
    files = {
        "a": [
            'n,"big, too",real,text,',
            "1,2,3,4,",
            '"-5",2147483648,1e3, 7,""',
            "x,x",
            "",
            "6,,.5,8,",
        ],
        "b": ["n,real", "seven,99999999999999999999"],
    }
    assert sorted(infer_schemas(create_lines_df(spark, files)).collect()) == [
        ("a", 1, "n", "int", 3, 0),
        ("a", 2, "big, too", "bigint", 2, 1),
        ("a", 3, "real", "double", 3, 0),
        ("a", 4, "text", "string", 3, 0),
        ("a", 5, "", "string", 0, 3),
        ("b", 1, "n", "string", 1, 0),
        ("b", 2, "real", "double", 1, 0),
    ]


@pytest.mark.parametrize("single_file", [False, True])
def test_edge_case_strings_round_trip(spark, tmp_path, single_file):
    texts = [
        " padded\t",
        "  ",
        "null",
        "a,b",
        '"',
        '""',
        'say "x", y',
        "\\",
        '\\"',
        "#",
    ]
    texts += ["a\nb", "a\r\nb", "\r", "\n", "a\0b"]
    texts += ["e\N{COMBINING ACUTE ACCENT}", "x" * 50_000, None, ""]
    df = table(spark, [{"first": text, "last": text} for text in texts]).repartition(3)
    write_csv(df, f"{tmp_path}/out", single_file)

    assert len(list((tmp_path / "out").glob("*.csv"))) == (1 if single_file else 3)
    loaded_df = read_csv(spark, f"{tmp_path}/out", df.schema, multiline=True)
    assert collect_row_counts(loaded_df) == collect_row_counts(df.replace("", None))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_csv(df, f"{tmp_path}/out")


def test_strict_reader_infers_schema(spark, tmp_path):
    df = read_csv(spark, write_files(tmp_path, {"a.csv": [HEADER, "40,Clerk,38.5"]}))
    assert df.dtypes == [("age", "int"), ("job", "string"), ("hours-worked", "double")]


@pytest.mark.parametrize(
    "lines",
    [[HEADER, "1,a,2,3"], [HEADER, "1,a"], [HEADER, "1,a,x"], ["a,b,c", "1,a,2"]],
)
def test_strict_reader_fails_on_errors_in_unselected_columns(spark, tmp_path, lines):
    df = read_csv(spark, write_files(tmp_path, {"a.csv": lines}), LAYOUT.file_schema)
    with pytest.raises((PySparkException, Py4JJavaError), match="FAILED_READ_FILE"):
        df.select("age").collect()
