"""String expressions for trimming values before matching and for parsing CSV fields."""

# Leading and trailing characters up to U+0020. Spark's `trim` removes only spaces by default, and passing
# the control characters as an argument would print them in every query plan.
_PADDING = r"\A[\x00-\x20]++|(?<![\x00-\x20])[\x00-\x20]++\z"

# A comma and the field after it. Possessive quantifiers avoid a stack overflow on long fields.
_FIELD = r',((?:[^,"]++|"[^"]*+"?)*+)'
_INTEGER = r"\A[+-]?[0-9]+\z"
_DECIMAL = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"


def trim_padding(value: str) -> str:
    """Cast the value to a string and trim leading and trailing spaces and control characters."""
    text = f"string({value})"
    return f"IF({text} < '!' OR substr({text}, -1) < '!', regexp_replace({text}, r'{_PADDING}', ''), {text})"


def split_csv_fields(line: str) -> str:
    """Split a line into an array of fields at commas outside double quotes, preserving the quotes."""
    return f"""IF(contains({line}, '"'),
                  regexp_extract_all(',' || {line}, r'{_FIELD}', 1),
                  split({line}, ','))"""


def unquote_field(field: str) -> str:
    """Strip the enclosing quotes from a quoted CSV field and unescape its doubled quotes."""
    return f"""IF({field} LIKE '"%"', replace(substr({field}, 2, length({field}) - 2), '""', '"'), {field})"""


def parse_csv_value(field: str) -> str:
    """Unquote a CSV field, converting empty values (quoted or not) to null."""
    return f"nullif({unquote_field(field)}, '')"


def is_integer(text: str, data_type: str = "int") -> str:
    """Check whether the text is an optional sign followed by ASCII digits and fits in `data_type`."""
    return (
        f"({text} RLIKE r'{_INTEGER}' AND try_cast({text} AS {data_type}) IS NOT NULL)"
    )


def is_decimal(text: str) -> str:
    """Check whether the text is a decimal number, with an optional fraction and exponent."""
    return f"({text} RLIKE r'{_DECIMAL}')"
