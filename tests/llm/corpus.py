"""Small test corpora. All text is synthetic, including the insults and secrets."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.operators.small import small_table

SYLLABLES = {
    "en": "th ing ou wh ea ed ly sh the and".split(),
    "de": "sch ung ei ch keit ü tz ver der und".split(),
    "nl": "sch ij oe ch heid aa ui ver de en".split(),
    "es": "ción ll ñ os ado que ue rr el y".split(),
    "pt": "ção lh nh os ado que ã ss o e".split(),
    "tlh": "tlh qa gh vam hu ngo jaj wi".split(),
}
INSULTS = "dimwit numbskull blockhead nitwit dunce oaf".split()

# Output and intermediate column names used by the operators, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "score SPANS value _value label mark toxic quality fingerprint signature component_id identity"
    " digest before row count n_words n_tokens copies copy rate columns values start task origin"
    " secrets merit _position _lookup_salt _right_key_0 a.b"
).split()


def prose(seed: int, words: int = 60, lang: str = "en") -> str:
    rng = random.Random(seed)
    tokens = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)
    )
    return " ".join(
        word + rng.choice(["", "", "", "", ",", "."]) for word in tokens
    ).capitalize()


def junk(seed: int, words: int = 60) -> str:
    tokens = prose(seed, words).split()
    variants = [
        " | ".join(tokens),
        "!! ".join(tokens).upper(),
        " ".join(sorted(tokens[:3] * 20)),
    ]
    return variants[seed % len(variants)]


def make_toxic_text(seed: int, words: int = 60) -> str:
    return " ".join([prose(seed, words), *random.Random(seed).choices(INSULTS, k=3)])


def make_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return small_table(spark, list(enumerate(texts)), "doc_id long, text string")


def make_labels_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return small_table(spark, rows, "doc_id long, quality int, toxic int")


def make_benchmark_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return small_table(spark, rows, "item_id long, text string")


EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "123 ?!",
    "a",
    "ÉTÉ İ ß 😀 漢字\x00 é",
    'token = "0123456789abcdef0123456789abcdef"',
    "x" * 30_000,
    prose(0, 40_000),
]
EDGE_CASE_ROWS = [
    *[(doc_id, text, "en") for doc_id, text in enumerate(EDGE_CASE_TEXTS)],
    *[
        (20 + n, prose(n, lang=lang), lang)
        for n, lang in enumerate(["en", "de", "es"] * 4, 1)
    ],
    *[(40, prose(40), "en")] * 3,
    (41, prose(41), "en"),
    (41, junk(42), "de"),
    (43, junk(43), None),
    (None, prose(44), "en"),
    (None, None, None),
    (-(2**63), make_toxic_text(45), "en"),
    (2**63 - 1, prose(40), "en"),
]
EDGE_CASE_LABELS = [
    *[(doc_id, 1, 0) for doc_id in (0, 1, 8, 21, 22, 23, 40, 40)],
    (43, 0, None),
    (-(2**63), None, 1),
    (24, 0, 1),
    (24, 1, 0),
    (None, 0, 1),
    (99, 7, -1),
]
EDGE_CASE_BENCHMARK = [
    (1, prose(41)),
    (1, prose(41)),
    (2, None),
    (3, ""),
    (None, prose(44)),
]


def make_edge_case_documents_df(
    spark: SparkSession, rows: list[tuple] = EDGE_CASE_ROWS
) -> DataFrame:
    df = small_table(spark, rows, "doc_id long, text string, lang string")
    return df.withColumns(
        {name: F.lit(f"own {name}") for name in CONFLICTING_COLUMN_NAMES}
    )
