"""Census schema, column roles, and rules for generating and validating records."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from throng.functions.literals import literal
from throng.functions.text import trim_padding
from throng.operators.synthesis import Choice, Integer, Lookup, Rule
from throng.sources.layout import Field, CsvLayout

Codebook = Mapping[str, Mapping[int, str]]

# The order of the quasi-identifiers breaks ties between splits with equal scores.
QIDS = (
    "education",
    "marital_status",
    "occupation",
    "native_country",
    "workclass",
    "relationship",
    "race",
    "sex",
)
INCOME = "income"
LOW_INCOME = "<=50K"
HIGH_INCOME = ">50K"

LAYOUT = CsvLayout(
    (
        Field("age", "int"),
        Field("workclass", "string"),
        Field("fnlwgt", "int"),
        Field("education", "string"),
        Field("education-num", "int"),
        Field("marital_status", "string"),
        Field("occupation", "string"),
        Field("relationship", "string"),
        Field("race", "string"),
        Field("sex", "string"),
        Field("capital-gain", "int"),
        Field("capital-loss", "int"),
        Field("hours-per-week", "int"),
        Field("native_country", "string"),
        Field("income", "string"),
    )
)

# Valid range (inclusive) for each numeric column.
RANGES = {
    "age": (17, 90),
    "fnlwgt": (12_285, 1_484_705),
    "education_num": (1, 16),
    "capital_gain": (0, 99_999),
    "capital_loss": (0, 4_356),
    "hours_per_week": (1, 99),
}

# Below MIN_DEGREE_AGE, the education code must not exceed HIGHEST_EDUCATION_BEFORE_DEGREE.
MIN_DEGREE_AGE = 27
HIGHEST_EDUCATION_BEFORE_DEGREE = 12

# Values of `relationship` that determine `sex`.
SPOUSE_SEX = {"Wife": "Female", "Husband": "Male"}


def build_record_rules(codebook: Codebook) -> dict[str, Rule]:
    """Build the generation rule for each column of a synthetic record, in dependency order."""
    min_code, max_code = RANGES["education_num"]
    rules: dict[str, Rule] = {name: Integer(*bounds) for name, bounds in RANGES.items()}
    rules |= {name: Choice(tuple(codebook[name].values())) for name in (*QIDS, INCOME)}
    return rules | {
        "education_num": Integer(
            min_code,
            f"IF(age < {MIN_DEGREE_AGE}, {HIGHEST_EDUCATION_BEFORE_DEGREE}, {max_code})",
        ),
        "education": Lookup("education_num", codebook["education"]),
        "sex": Lookup("relationship", SPOUSE_SEX, otherwise=rules["sex"]),
    }


def find_rule_violations(df: DataFrame, codebook: Codebook, key: str) -> DataFrame:
    """Return one row per distinct `key` and violated `rule_name`. Nulls do not count as violations."""
    codes = literal(
        {label: code for code, label in codebook.get("education", {}).items()},
        "map<string, int>",
    )
    implied_sex = (
        f"{literal(SPOUSE_SEX, 'map<string, string>')}[{trim_padding('relationship')}]"
    )
    sex = trim_padding("sex")
    checks = {
        name: f"{name} NOT BETWEEN {low} AND {high}"
        for name, (low, high) in RANGES.items()
    } | {
        "education_for_age": f"age < {MIN_DEGREE_AGE} AND education_num > {HIGHEST_EDUCATION_BEFORE_DEGREE}",
        "education_code": f"{codes}[{trim_padding('education')}] != education_num",
        "spouse_sex": f"{implied_sex} != {sex} AND {sex} IN ({', '.join(map(literal, SPOUSE_SEX.values()))})",
    }
    violations = ", ".join(
        f"IF({is_violated}, '{name}', NULL)" for name, is_violated in checks.items()
    )
    return (
        df.selectExpr(key, f"explode(array({violations})) AS rule_name")
        .dropna(subset="rule_name")
        .distinct()
    )
