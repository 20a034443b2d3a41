"""Small synthetic test corpora and reference implementations of the operators."""

import random
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import combinations

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "id digest size rows key copies unit is_kept content first label body state spans redacted _salt a.b".split()


def random_text(rng: random.Random, num_words: int) -> str:
    syllables = [
        "ka",
        "lo",
        "mi",
        "ne",
        "su",
        "tra",
        "vé",
        "zo",
        "qui",
        "ber",
        "ß",
        "dan",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def mutate_words(rng: random.Random, text: str, num_changes: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), num_changes):
        words[i] = random_text(rng, 1)
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (`doc_id`, `text`) rows, with extra columns to expose name collisions."""
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "doc_id long, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(None).cast("string") for name in CONFLICTING_COLUMNS}
    )


def with_task_failures(df: DataFrame) -> DataFrame:
    """Force retries by failing each task's first attempt after it has emitted all its rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("a lost executor, made up for the test")

    base_df = df.drop(*CONFLICTING_COLUMNS)
    return base_df.mapInArrow(fail_first_attempt, base_df.schema)


def shingles(text: str | None, size: int = 5) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, min(len(words), 1)))
    }


def is_link(one: set, other: set) -> bool:
    return not one.isdisjoint(other) and 100 * len(one & other) >= 80 * len(one | other)


def brute_force_components(
    values: Mapping[int, object], is_link: Callable
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component by comparing all pairs."""
    labels = {node: node for node in values}
    for left, right in combinations(values, 2):
        if labels[left] != labels[right] and is_link(values[left], values[right]):
            low, high = sorted((labels[left], labels[right]))
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def brute_force_repeated_spans(
    texts: Sequence[bytes], length: int
) -> list[list[tuple[int, int]]]:
    """Return each text's maximal spans covered by `length`-byte substrings that occur more than once in `texts`."""
    counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    result = []
    for text in texts:
        spans = []
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                spans.append(
                    (spans.pop()[0] if spans and spans[-1][1] >= i else i, i + length)
                )
        result.append(spans)
    return result


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out
