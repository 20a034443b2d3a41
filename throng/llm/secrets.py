"""Finding and masking credentials in texts, with built-in expressions alone and without a shuffle.

Rules find the secrets whose form is known. The others give themselves away by being random: a window
slides over every long run of one character class, and where its Shannon entropy is high, that part
of the run is reported, unless the allow-list knows the run to be harmless.
"""

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from math import log2

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from throng.functions.literals import literal, array_lookup, quoted
from throng.toolkit.frames import unique_column_name


@dataclass(frozen=True)
class RegexRule:
    """Leftmost, non-overlapping matches of a Java `pattern`, of which `group` has `min_length` characters."""

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """Runs of `alphabet`, as far as windows of `window` characters reach `min_entropy` bits per character."""

    kind: str
    alphabet: str
    window: int
    min_entropy: float


RULES = (
    RegexRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""",
        6,
        2,
    ),
    RegexRule("access", r"AKIA[A-Z0-9]{16,}"),
    RegexRule("hex", r"[0-9a-f]{24,}"),
)

# Random windows of 24 have about 3.4 bits per character in hexadecimal, and about 4.25 in base64.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 24, 3.0),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 24, 4.0
    ),
)

# Runs that are varied but no secrets: numbers, UUIDs, names or paths made of words, and stand-ins.
ALLOW_LIST = (
    r"^[0-9]+$",
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"^(?:[A-Z]?[a-z]{2,}+|[/_-]++[0-9]*+)++$",
    r"(?i)example|placeholder|abcdefgh|01234567",
)

MASK = "[REDACTED]"

# Entropies are kept as integers in this unit, so that no rounding error builds up as the window slides.
_FIXED_POINT_SCALE = 2**32

# Appending to an array copies it, so running values are built within blocks and then across them.
_BLOCK_SIZE = 256


@dataclass(frozen=True)
class SecretScanner:
    """What to look for. A run in which a pattern of `allow_list` is found is left alone; rules always report."""

    rules: Sequence[RegexRule] = RULES
    character_classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allow_list: Sequence[str] = ALLOW_LIST

    def spans(self, text: str) -> str:
        """SQL for the (`kind`, `start`, `end`) in a text, by start and then in the order of the kinds."""
        found = [(rule.kind, _rule_spans("body", rule)) for rule in self.rules]
        found += [
            (each.kind, self._random_spans("body", each))
            for each in self.character_classes
        ]
        ranked = ", ".join(
            f"transform({spans}, span -> struct(span.start, {rank} AS rank, {literal(kind)} AS kind, span.end))"
            for rank, (kind, spans) in enumerate(found)
        )
        in_order = f"transform(sort_array(concat({ranked})), span -> struct(span.kind, span.start, span.end))"
        return _with_bindings(in_order, body=f"nvl(string({text}), '')")

    def _random_spans(self, text: str, characters: CharacterClass) -> str:
        runs = _regex_matches(
            text, f"[{re.escape(characters.alphabet)}]{{{characters.window},}}"
        )
        is_allowed = (
            " OR ".join(
                f"run.value RLIKE {literal(pattern)}" for pattern in self.allow_list
            )
            or "false"
        )
        candidates = f"filter({runs}, run -> NOT ({is_allowed}))"
        return f"flatten(transform({candidates}, run -> {_high_entropy_spans('run', characters)}))"


def scan_secrets(
    docs: DataFrame, scanner: SecretScanner = SecretScanner(), text: str = "text"
) -> DataFrame:
    """Add `secrets`: the array of (`kind`, `start`, `end`), in code points from 0 with the end left out.

    Every row is scanned on its own and whole, however long, so repeated rows stay repeated, an empty table stays
    empty, and nulls in other columns play no part. A null or empty text has no secrets. Spans with one start come
    in the order of their kinds. A column that is called `secrets` is replaced.
    """
    return docs.withColumn("secrets", F.expr(scanner.spans(quoted(text))))


def redact_secrets(
    docs: DataFrame,
    scanner: SecretScanner = SecretScanner(),
    text: str = "text",
    mask: str = MASK,
    length: str | None = None,
) -> DataFrame:
    """Put `mask` in place of each secret, or of several that overlap. All else, null texts too, is unchanged.

    If a column `length` counts the text's characters, it changes by as many as the text does.
    """
    # What lies before each span, and null if an earlier span reaches into it.
    before = _with_bindings(
        "IF(span.start >= done, substr(original, done + 1, span.start - done), NULL)",
        done="nvl(get(reach, i - 1), 0)",
    )
    parts = f"array_append(transform(spans, (span, i) -> {before}), substr(original, element_at(reach, -1) + 1))"
    masked = _with_bindings(
        f"array_join({parts}, {literal(mask)})",
        reach=_prefix_scan("spans.end", "greatest({}, {})"),
    )
    redacted = _with_bindings(
        f"IF(size(spans) > 0, {masked}, original)",
        original=quoted(text),
        spans=scanner.spans("original"),
    )
    new = unique_column_name("redacted", docs)
    changes = {text: F.col(new)}
    if length:
        changes[length] = F.expr(
            f"{quoted(length)} + nvl(length({new}) - length({quoted(text)}), 0)"
        )
    return docs.withColumn(new, F.expr(redacted)).withColumns(changes).drop(new)


def _rule_spans(text: str, rule: RegexRule) -> str:
    secret = (
        f"regexp_extract(hit.value, {literal(rule.pattern)}, {rule.group:d})"
        if rule.group
        else "hit.value"
    )
    return f"filter({_regex_matches(text, rule.pattern)}, hit -> length({secret}) >= {rule.min_length:d})"


def _regex_matches(text: str, pattern: str) -> str:
    """The array of (`start`, `end`, `value`). Places are the summed lengths of the matches and of their gaps."""
    gaps = f"slice(split({text}, {literal(pattern)}), 1, size(hits))"
    ends = _prefix_scan(
        f"zip_with({gaps}, hits, (gap, hit) -> length(gap) + length(hit))", "{} + {}"
    )
    placed = f"zip_with(hits, {ends}, (hit, to) -> struct(to - length(hit) AS start, to AS end, hit AS value))"
    return _with_bindings(
        f"IF(size(hits) > 0, {placed}, array())",
        hits=f"regexp_extract_all({text}, {literal(pattern)}, 0)",
    )


def _high_entropy_spans(run: str, characters: CharacterClass) -> str:
    """The maximal (`start`, `end`) that windows of high entropy cover in one run.

    A window of w characters has the entropy log2(w) - weight / w, where the weight is the sum of
    c * log2(c) over the counts c of its characters. One step changes two counts, and so two terms.
    """
    window = characters.window
    terms = [
        round(count * log2(count or 1) * _FIXED_POINT_SCALE)
        for count in range(window + 1)
    ]
    growth = [after - before for before, after in pairwise(terms)]
    max_weight = (
        round(window * (log2(window) - characters.min_entropy) * _FIXED_POINT_SCALE)
        + window
    )

    gained = array_lookup(
        growth, "state.counts[entering] - int(entering = leaving)", "bigint"
    )
    lost = array_lookup(growth, "get(state.counts, leaving) - 1", "bigint")
    slide = _with_bindings(
        f"""struct(
            transform(state.counts, (n, symbol) -> n + int(symbol = entering) - int(symbol = leaving)) AS counts,
            weight AS weight,
            IF(opens, array_append(state.closed, struct(state.start, state.end)), state.closed) AS closed,
            IF(opens, to - {window}, state.start) AS start,
            IF(is_high, to, state.end) AS end)""",
        entering="symbols[step]",
        leaving=f"nvl(get(symbols, step - {window}), -1)",
        weight=f"state.weight + {gained} - nvl({lost}, 0)",
        to=f"{run}.start + step + 1",
        is_high=f"step + 1 >= {window} AND weight <= {max_weight}L",
        opens=f"is_high AND to - {window} > state.end",
    )
    before = f"""struct(array_repeat(0, {len(characters.alphabet)}) AS counts, 0L AS weight,
                        CAST(array() AS array<struct<start: int, end: int>>) AS closed, -1 AS start, -1 AS end)"""
    spans = "filter(array_append(state.closed, struct(state.start, state.end)), span -> span.start >= 0)"
    return _with_bindings(
        f"aggregate(sequence(0, size(symbols) - 1), {before}, (state, step) -> {slide}, state -> {spans})",
        symbols=f"transform(split({run}.value, ''), letter -> instr({literal(characters.alphabet)}, letter) - 1)",
    )


def _prefix_scan(values: str, combine: str) -> str:
    """The running results, from 0, of the associative SQL template `combine` over a non-empty array of integers."""

    def scan(items: str, start: str) -> str:
        following = combine.format("element_at(results, -1)", "item")
        return f"aggregate({items}, array({start}), (results, item) -> array_append(results, {following}))"

    block = f"transform(sequence(head, least(head + {_BLOCK_SIZE}, size(numbers)) - 1), i -> numbers[i])"
    return _with_bindings(
        f"flatten(transform(blocks, (block, i) -> slice({scan('block', 'starts[i]')}, 2, {_BLOCK_SIZE})))",
        numbers=values,
        blocks=f"transform(sequence(0, size(numbers) - 1, {_BLOCK_SIZE}), head -> {block})",
        starts=scan(
            f"transform(blocks, block -> aggregate(block, 0, (a, b) -> {combine.format('a', 'b')}))",
            "0",
        ),
    )


def _with_bindings(result: str, **values: str) -> str:
    """`result` with names for values, each computed once. Later values may use the names of earlier ones."""
    for name, value in reversed(values.items()):
        result = f"transform(array({value}), {name} -> {result})[0]"
    return result
