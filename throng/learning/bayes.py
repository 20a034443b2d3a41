"""A binary naive Bayes classifier on generalized labels, as the recipient of a release might train it.

Counting and scoring run in Spark. The model has one weight per taxonomy node, so counts from a single
pass are enough to fit the models for all cuts.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from throng.functions.literals import literal, array_lookup, quoted
from throng.operators.microdata import (
    CLASS,
    NODE,
    ROWS,
    VARIANT,
    Microdata,
    aggregate_by_variant,
    variant_name_sql,
)
from throng.taxonomy import Cut, Taxonomy

# Clipping bound that keeps probabilities strictly between 0 and 1 in double precision.
MAX_LOG_ODDS = 36


@dataclass(frozen=True)
class Examples:
    """Deduplicated, complete records for binary classification, flagged with `is_positive` and `is_test`."""

    records: Microdata
    key: str
    sensitive: str

    @classmethod
    def of(
        cls,
        df: DataFrame,
        taxonomy: Taxonomy,
        sensitive: str,
        classes: tuple[str, str],
        key: str,
        num_folds: int,
    ) -> Examples:
        """Build examples for the (negative, positive) `classes`. Keys divisible by `num_folds` form the test set."""
        negative, positive = map(literal, classes)
        data = Microdata.of(
            df.where(f"{quoted(sensitive)} IN ({negative}, {positive})"),
            taxonomy,
            sensitive,
        )
        records_df = data.complete().distinct(key).df
        flag_exprs = (
            f"{CLASS} = {positive} AS is_positive",
            f"{quoted(key)} % {num_folds:d} = 0 AS is_test",
        )
        return cls(
            data.with_df(records_df.selectExpr("*", *flag_exprs)), key, sensitive
        )


@dataclass(frozen=True)
class NaiveBayes:
    """A fitted model. The log odds of the positive class are `prior` plus the sum of a record's node weights."""

    prior: float
    weights: Sequence[float]

    @classmethod
    def fit(cls, counts: Sequence[Row], cut: Cut) -> NaiveBayes:
        """Fit with add-one smoothing. Test records only contribute their generalized labels to the vocabulary."""
        taxonomy = cut.taxonomy
        label_counts, totals = Counter(), Counter()
        for row in counts:
            if not row.is_test:
                label_counts[cut.image[row[NODE]], row.is_positive] += row[ROWS]
                totals[taxonomy.paths[row[NODE]][0], row.is_positive] += row[ROWS]
        vocab_sizes = Counter(
            taxonomy.paths[label][0]
            for label in {cut.image[row[NODE]] for row in counts}
        )

        def likelihood(label: int, is_positive: bool) -> float:
            root = taxonomy.paths[label][0]
            return (label_counts[label, is_positive] + 1) / (
                totals[root, is_positive] + max(vocab_sizes[root], 1)
            )

        weights = [
            math.log(likelihood(label, True) / likelihood(label, False))
            for label in cut.image
        ]
        root = taxonomy.roots[0]
        return cls(_log_odds(totals[root, True], totals[root, False]), weights)


def compare_cuts(examples: Examples, cuts: Mapping[str, Cut]) -> DataFrame:
    """Train one model per cut and report its `log_loss` and `accuracy` on the held-out records."""
    cells = examples.records.grouped("is_positive", "is_test").checkpoint()
    counts = _collect_node_counts(cells)
    models = [NaiveBayes.fit(counts, cut) for cut in cuts.values()]
    train_rows = sum(row[ROWS] for row in counts if not row.is_test) // len(cells.codes)

    weights_expr = literal([model.weights for model in models], "array<array<double>>")
    prior_expr = array_lookup((model.prior for model in models), VARIANT, "double")
    scored_df = (
        cells.df.where("is_test")
        .selectExpr("*", f"posexplode({weights_expr}) AS ({VARIANT}, weights)")
        .selectExpr(
            VARIANT,
            ROWS,
            "is_positive",
            f"{_sum_of_weights(prior_expr, 'weights', cells)} AS log_odds",
        )
    )
    metrics_df = aggregate_by_variant(
        scored_df,
        len(cuts),
        f"coalesce(sum({ROWS}), 0) AS test_rows",
        f"sum({ROWS} * log1p(exp(IF(is_positive, -log_odds, log_odds)))) / sum({ROWS}) AS log_loss",
        f"sum(IF(is_positive = (log_odds > 0), {ROWS}, 0)) / sum({ROWS}) AS accuracy",
    )
    return metrics_df.selectExpr(
        f"{variant_name_sql(list(cuts))} AS cut_name",
        f"{train_rows}L AS train_rows",
        "test_rows",
        "log_loss",
        "accuracy",
    )


def predict_held_out(examples: Examples, cut: Cut) -> DataFrame:
    """Train on the cut's labels and predict the positive-class `probability` for each held-out record."""
    records = examples.records.checkpoint()
    model = NaiveBayes.fit(_collect_node_counts(records), cut)
    log_odds = _sum_of_weights(
        literal(model.prior, "double"), literal(model.weights, "array<double>"), records
    )
    return records.df.where("is_test").selectExpr(
        quoted(examples.key),
        f"{CLASS} AS {quoted(examples.sensitive)}",
        f"1 / (1 + exp(-least(greatest({log_odds}, -{MAX_LOG_ODDS}), {MAX_LOG_ODDS}))) AS probability",
    )


def _collect_node_counts(records: Microdata) -> list[Row]:
    """Collect counts by node, class and train/test split. Returns at most four rows per taxonomy node."""
    return records.value_counts("is_positive", "is_test").collect()


def _sum_of_weights(prior_expr: str, weights_expr: str, records: Microdata) -> str:
    return " + ".join(
        [prior_expr, *(f"{weights_expr}[{code}]" for code in records.codes)]
    )


def _log_odds(positives: int, negatives: int) -> float:
    if positives == negatives:
        return 0.0
    if not positives or not negatives:
        return math.copysign(math.inf, positives - negatives)
    return math.log(positives / negatives)
