"""Small synthetic tables and taxonomy trees for tests."""

import random

from pyspark.sql import DataFrame, SparkSession

from throng.toolkit.frames import create_small_df

# The worked example of top-down specialization from the literature. Each row holds
# education, sex, weekly hours, low-income count and high-income count.
_EDUCATION_ROWS = (
    ("9th", "M", 30, 3, 0),
    ("10th", "M", 32, 4, 0),
    ("11th", "M", 35, 3, 2),
    ("12th", "F", 37, 1, 3),
    ("Bachelors", "F", 42, 2, 4),
    ("Bachelors", "F", 44, 0, 4),
    ("Masters", "M", 44, 0, 4),
    ("Masters", "F", 44, 0, 3),
    ("Doctorate", "F", 44, 0, 1),
)

# Unbalanced trees with a single-child node, an unused branch, a shared label, and labels that need SQL escaping.
TREES = {
    "job": {
        "Any": ["Desk", "Hand", "Other"],
        "Desk": ["Clerk", "Law"],
        "Law": ["Judge's aide", "Notary, public"],
        "Hand": ["Craft"],
        "Craft": ["Kiln & forge", "${env:HOME}", "Back\\slash"],
    },
    "home": {
        "World": ["North", "South", "Moon"],
        "North": ["Ørvenna", "Other"],
        "South": ["Dunes", "Coast", 'The "Cape"'],
        "Moon": ["Near side", "Far side"],
    },
    "sex": {"Any": ["F", "M"]},
}


def table(spark: SparkSession, rows: list[dict], **types: str) -> DataFrame:
    """Create a DataFrame from dict rows. Columns are strings unless overridden in `types`."""
    types = dict.fromkeys(rows[0], "string") | types
    return create_small_df(
        spark, ([row[name] for name in types] for row in rows), **types
    )


def create_education_df(
    spark: SparkSession, copies: int = 1, extra: tuple = ()
) -> DataFrame:
    rows = [
        (education, sex, hours, income)
        for education, sex, hours, low_count, high_count in _EDUCATION_ROWS
        for income in ["<=50K"] * low_count + [">50K"] * high_count
    ]
    return create_small_df(
        spark,
        [*rows * copies, *extra],
        education="string",
        sex="string",
        hours="int",
        income="string",
    )


def random_people(seed: int, count: int, trees: dict = TREES) -> list[dict]:
    """Generate person records with mostly leaf labels, plus some padded, internal, root, unknown and null values."""
    rng = random.Random(seed)

    def sample_value(tree: dict) -> str | None:
        leaves = [
            label
            for labels in tree.values()
            for label in labels
            if label not in tree and "side" not in label
        ]
        leaf = rng.choice(leaves)
        if rng.random() < 0.93:
            return leaf
        internal_label = rng.choice(list(tree)[:3])
        return rng.choice(
            [
                f" {leaf}\t",
                leaf.upper() + "?",
                None,
                "",
                next(iter(tree)),
                internal_label,
            ]
        )

    people = [
        {attribute: sample_value(tree) for attribute, tree in trees.items()}
        for _ in range(count)
    ]
    for person in people:
        high_pay_weight = len(person[next(iter(trees))] or "")
        person["pay"] = rng.choices(
            ["low", "high", " low", None], [10, high_pay_weight, 0.4, 0.4]
        )[0]
    return people
