"""Detect credentials in text using regex patterns and data-flow analysis of assignments.

The patterns match well-known credential formats. Other secrets are found by parsing assignments:
a literal is scored by the sensitivity of the variable name it flows into, even through other
variables, concatenation or interpolation, and even if its original name is not sensitive.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.llm import spans
from cartilha.llm.assignments import find_assignments
from cartilha.llm.tasks import (
    apply_text_udf,
    apply_with_temp_column,
    with_struct_fields,
)

MIN_SCORE = 0.5

# Each entry is (regex, minimum secret length). The secret is the last capture group.
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
# A `literal` is assigned directly to a sensitive name. A `propagated` one reaches it indirectly.
SECRET_TYPES = [*PATTERNS, "literal", "propagated"]

# Likelihood that a variable holds a secret if its name contains one of these keywords, either as
# a single word or as two adjacent words.
SENSITIVE_WORDS = {
    1.0: "password passwd passphrase secret apikey privatekey secretkey accesskey",
    0.9: "token credential credentials authorization bearer signingkey encryptionkey masterkey",
    0.7: "pwd pass auth dsn connectionstring sessionid",
    0.4: "key salt cookie signature",
}
# Names ending in one of these words refer to metadata about a secret, not the secret itself.
METADATA_WORDS = frozenset(
    "algorithm count dir enabled endpoint env expiry field file format header hint label len"
    " length message method mode name path policy prompt provider regex size timeout ttl type"
    " uri url user username".split()
)

_SENSITIVITY_BY_WORD = {
    word: score for score, words in SENSITIVE_WORDS.items() for word in words.split()
}
_NAME_WORD_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_PLACEHOLDER_PATTERN = re.compile(
    r"(?is)none|null|undefined|true|false|required|change_?me|redacted|placeholder"
    r"|(?:your|example|dummy)[-_ ].*|(.)\1*|<.*>|[$%#]?[{(].*[})]s?|\$[a-z_]+|https?://[^@]*"
)
# An unquoted word or dotted path is treated as prose or code, not a constant.
_CODE_OR_PROSE_PATTERN = re.compile(r"(?:[^\W\d]|[.-])+[!?]*")
_CHARACTER_CLASS_PATTERNS = [
    re.compile(pattern) for pattern in ("[a-z]", "[A-Z]", "[0-9]", r"[^a-zA-Z0-9]")
]
_FULL_SCORE_LENGTH = 10

# Generic names such as `key` often hold non-secrets, so detection depends on the value. Unlike words
# and identifiers, generated values are long and have frequent character class transitions.
_CLASS_TRANSITION_PATTERN = re.compile(
    r"[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])|[a-z](?=[A-Z](?![a-z]{2}))|[!#$%&*+?@^~](?=[A-Za-z0-9])"
)
_GENERATED_MIN_LENGTH = 16
_GENERATED_MIN_TRANSITIONS = 3
# Minimum sensitivity for a name with any sensitive keyword when its value looks generated.
_GENERATED_SENSITIVITY = 0.7

_RESULT_SCHEMA = """secrets array<struct<
    kind: string, start: int, end: int, name: string, score: double, value_start: int
>>"""


class Secret(NamedTuple):
    """A finding at code points [`start`, `end`), with the sensitive `name` that triggered it, if any.

    A pattern finding spans the whole match. The secret value itself spans [`value_start`, `end`).
    """

    kind: str
    start: int
    end: int
    name: str | None
    score: float
    value_start: int


def find_secrets(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Add a `secrets` column of findings, sorted by start offset and then by SECRET_TYPES order.

    Pattern matches are leftmost, non-overlapping within each kind, and always included. An assigned
    literal is included if it scores at least `min_score` and no pattern matched the same value span.
    A null or empty text gets an empty array.
    """
    return with_struct_fields(docs, _build_secrets_column(min_score))


def redact_secrets(
    docs: DataFrame, replacement: str = "[SECRET]", min_score: float = MIN_SCORE
) -> DataFrame:
    """Replace each secret in `text`, merging overlapping spans. A null text stays null."""

    def redact(df: DataFrame, findings: Column) -> DataFrame:
        value_spans = F.transform(
            findings["secrets"],
            lambda s: F.struct(s["value_start"].alias("start"), s["end"].alias("end")),
        )
        return df.withColumn("text", spans.replace_spans(value_spans, replacement))

    return apply_with_temp_column(docs, _build_secrets_column(min_score), redact)


def _build_secrets_column(min_score: float) -> Column:
    def scan_text(text: str) -> list[Secret]:
        findings = list(_find_pattern_secrets(text))
        matched_spans = {(secret.value_start, secret.end) for secret in findings}
        candidates = (
            secret
            for secret in _find_assigned_secrets(text)
            if secret.score >= min_score
        )
        findings += [
            secret
            for secret in candidates
            if (secret.start, secret.end) not in matched_spans
        ]
        return sorted(
            findings, key=lambda s: (s.start, SECRET_TYPES.index(s.kind), s.end)
        )

    def scan_batch(texts: pa.Array) -> dict:
        return {"secrets": [scan_text(text) for text in texts.to_pylist()]}

    return apply_text_udf(scan_batch, _RESULT_SCHEMA)


def _find_pattern_secrets(text: str) -> Iterator[Secret]:
    for kind, (pattern, min_length) in PATTERNS.items():
        for match in re.finditer(pattern, text):
            *name_groups, value = match.groups()
            if len(value) >= min_length:
                value_start = match.start(match.lastindex)
                yield Secret(
                    kind, *match.span(), next(iter(name_groups), None), 1.0, value_start
                )


def _find_assigned_secrets(text: str) -> Iterator[Secret]:
    """Yield literals that flow into a sensitive variable, scored by its name and resolved value.

    A forward pass folds constants, tracking only the value statistics needed for scoring. A
    backward pass propagates each target's score to its source assignments.
    """
    assignments = find_assignments(text)
    literals = []
    lengths = []
    transitions = []
    char_classes = []
    for _, literal_spans, sources, is_quoted in assignments:
        constant_spans = [
            (start, end)
            for start, end in literal_spans
            if _is_constant(text[start:end], is_quoted)
        ]
        value = "".join(text[start:end] for start, end in constant_spans)
        literals.append(constant_spans)
        lengths.append(
            min(_GENERATED_MIN_LENGTH, len(value) + sum(lengths[s] for s in sources))
        )
        num_transitions = len(_CLASS_TRANSITION_PATTERN.findall(value))
        transitions.append(
            min(
                _GENERATED_MIN_TRANSITIONS,
                num_transitions + sum(transitions[s] for s in sources),
            )
        )
        matched_classes = {
            pattern for pattern in _CHARACTER_CLASS_PATTERNS if pattern.search(value)
        }
        char_classes.append(
            matched_classes.union(*(char_classes[source] for source in sources))
        )

    scores = [
        _score_secret(a.name, *stats)
        for a, *stats in zip(assignments, lengths, transitions, char_classes)
    ]
    targets = list(range(len(assignments)))
    for index in reversed(range(len(assignments))):
        score, target = scores[index], targets[index]
        for source in assignments[index].sources:
            if score > scores[source]:
                scores[source], targets[source] = score, target
        kind = "literal" if target == index else "propagated"
        for start, end in literals[index] if score > 0 else []:
            yield Secret(kind, start, end, assignments[target].name, score, start)


def _score_secret(
    name: str, length: int, num_transitions: int, char_classes: set[re.Pattern]
) -> float:
    sensitivity = _score_name_sensitivity(name)
    if (
        sensitivity
        and length >= _GENERATED_MIN_LENGTH
        and num_transitions >= _GENERATED_MIN_TRANSITIONS
    ):
        sensitivity = max(sensitivity, _GENERATED_SENSITIVITY)
    strength = min(length / _FULL_SCORE_LENGTH, 1) * (0.6 + 0.1 * len(char_classes))
    return sensitivity * strength


def _is_constant(value: str, is_quoted: bool) -> bool:
    return not _PLACEHOLDER_PATTERN.fullmatch(value) and (
        is_quoted or not _CODE_OR_PROSE_PATTERN.fullmatch(value)
    )


def _score_name_sensitivity(name: str) -> float:
    words = [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
    if not words or words[-1] in METADATA_WORDS:
        return 0.0
    bigrams = map("".join, zip(words, words[1:]))
    return max(_SENSITIVITY_BY_WORD.get(word, 0.0) for word in [*words, *bigrams])
