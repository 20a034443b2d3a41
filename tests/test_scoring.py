import pytest

from tests.support.examples import TREES, random_people, create_education_df, table
from tests.support.model import ReferenceModel
from tests.support.tables import assert_matches_sql, sample_folder
from throng import Microdata, Taxonomy, frequency_table, measure_k, split_scores
from throng.datasets import adult
from throng.operators.frequency import with_row_id
from throng.queries import profiles
from throng.queries.profiles_sql import UNTAGGED_FREQUENCIES

EDUCATION = adult.taxonomy().select(["education"])

# Expected values, computed by hand: row count, entropy, entropy after the split, gain, loss, score.
SCORES = {
    "Any": (34, 0.959687, 0.688096, 0.271591, 18, 0.01508839),
    "Without-Post-Secondary": (16, 0.896038, 0.896038, 0, 0, 0),
    "Post-secondary": (18, 0.503258, 0.503258, 0, 0, 0),
    "Secondary": (16, 0.896038, 0.557480, 0.338558, 9, 0.03761755),
    "Junior-Secondary": (7, 0, 0, 0, 4, 0),
    "Senior-Secondary": (9, 0.991076, 0.899985, 0.091091, 5, 0.01821820),
    "University": (18, 0.503258, 0.401071, 0.102187, 10, 0.01021872),
    "Post-grad": (8, 0, 0, 0, 7, 0),
    "Bachelors": (10, 0.721928, 0, 0.721928, 10, 0.07219281),
    "Elementary": (0, 0, 0, 0, 0, 0),
}


@pytest.mark.parametrize("is_weighted", [False, True])
def test_split_scores_match_worked_example(spark, is_weighted):
    df = (
        frequency_table(create_education_df(spark), ["education", "income"])
        if is_weighted
        else create_education_df(spark)
    )
    microdata = Microdata.of(
        df, EDUCATION, "income", weight="row_count" if is_weighted else None
    )
    scores = {row.node: row[2:] for row in split_scores(microdata).collect()}
    assert len(scores) == len(EDUCATION)
    for node, expected in SCORES.items():
        assert scores[node] == pytest.approx(expected, abs=1e-6)


def test_split_scores_handle_non_leaf_values_null_classes_and_multiclass_data(spark):
    people = random_people(3, 400)
    model = ReferenceModel(people, TREES, "pay")
    for row in split_scores(
        Microdata.of(table(spark, people), Taxonomy.from_children(TREES), "pay")
    ).collect():
        assert row.score == pytest.approx(
            model.score((row.attribute, row.node)), abs=1e-12
        )


def test_measure_k_matches_worked_example(spark):
    counts_df = frequency_table(create_education_df(spark), ["sex", "hours", "income"])
    assert tuple(
        measure_k(counts_df, ["sex", "hours"], weight="row_count").first()
    ) == (3, 8, 7, 0, 34, 0)


def test_measure_k_excludes_rows_with_nulls(spark):
    df = create_education_df(
        spark, extra=(("9th", None, 30, "<=50K"), ("9th", "F", 1, None))
    )
    assert tuple(measure_k(df, ["sex", "hours"], ["income"]).first()) == (
        3,
        8,
        7,
        0,
        34,
        2,
    )
    assert tuple(measure_k(df.where("sex IS NULL"), ["sex"]).first()) == (
        None,
        None,
        0,
        0,
        0,
        1,
    )


def test_frequency_table_counts_raw_values_and_assigns_unique_row_ids(spark):
    folder = sample_folder("sf0.001")
    counts_df = profiles.frequency_table(spark, folder)
    assert_matches_sql(counts_df.drop("row_id"), UNTAGGED_FREQUENCIES, folder)
    for df in (counts_df, with_row_id(counts_df, rebalance=True)):
        assert df.select("row_id").dropna().distinct().count() == counts_df.count()
