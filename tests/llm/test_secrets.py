"""Tests for secret detection and redaction. All credentials here are fake."""

import hashlib
import random
import re
import time

import pytest

from cartilha.llm import queries
from cartilha.llm.assignments import find_assignments
from cartilha.llm.secrets import find_secrets, redact_secrets
from tests.llm.corpus import make_documents_df, prose
from tests.support import assert_rows, collect_rows

# Expected findings from assignment analysis for each text, excluding fixed-pattern matches.
EXPECTED_SECRETS_BY_TEXT = {
    "db_pwd = 'c0rrect horse!'": [("literal", "c0rrect horse!")],
    '{"clientSecretValue": "Zx9$kk-01pq"}': [("literal", "Zx9$kk-01pq")],
    "db:\n  pass: t0p$ecret!99\n  port: 5432": [("literal", "t0p$ecret!99")],
    "export SIGNING_KEY=aGVsbG8gd29ybGQx==": [("literal", "aGVsbG8gd29ybGQx==")],
    "é😀 <passphrase>0pen~sesame</passphrase>": [("literal", "0pen~sesame")],
    "deploy --db-pass=Xy7!long-one --fast": [("literal", "Xy7!long-one")],
    "conf['auth'] => `Basic dXNlcjpwdw`": [("literal", "Basic dXNlcjpwdw")],
    'private_key: str = """line 1\nLine 2"""': [("literal", "line 1\nLine 2")],
    'var pwd string = "n0t-My-pa55"': [("literal", "n0t-My-pa55")],
    'pwd := "a\\"quoted\\" 1X"': [("literal", 'a\\"quoted\\" 1X')],
    'url = "db://h?user=u&pwd=Tr0ub4dor!3&x=1"': [("literal", "Tr0ub4dor!3")],
    'a = "Q7!vv"\nb = a\nc = "z2#kL"\npassword = b + c': [
        ("propagated", "Q7!vv"),
        ("propagated", "z2#kL"),
    ],
    'x = "old-Value-1"\nx = "new-Value-2"\nsecret = x': [("propagated", "new-Value-2")],
    'P=mR4!sk2-zz\nDB_PASSWORD="${P}"': [("propagated", "mR4!sk2-zz")],
    "$k = 'Ab3!e'; $k .= 'Zz9?w'; $token = $k;": [
        ("propagated", "Ab3!e"),
        ("propagated", "Zz9?w"),
    ],
    't = "9f!Kq2-b"\nauthorization = f"Bearer {t}"': [
        ("propagated", "9f!Kq2-b"),
        ("literal", "Bearer "),
    ],
    'STRIPE_KEY = "zz_made_up_7hQ2xLp9VbT4mKc8"': [
        ("literal", "zz_made_up_7hQ2xLp9VbT4mKc8")
    ],
    "ssh_key: bm90IGEgcmVhbCBrZXk9Zm9v": [("literal", "bm90IGEgcmVhbCBrZXk9Zm9v")],
    "session_cookie=k3v9q0zt7m2xw5hd8r": [("literal", "k3v9q0zt7m2xw5hd8r")],
    "salt = 'q#Vz!rw ^Lp&xd@Tm~h'": [("literal", "q#Vz!rw ^Lp&xd@Tm~h")],
    'a = "Rk7vwqzp"\nb = "mzt4Hxcb"\nsignature = a + b': [
        ("propagated", "Rk7vwqzp"),
        ("propagated", "mzt4Hxcb"),
    ],
}
NON_SECRET_TEXTS = [
    'sort_key = "created_at_descending"',
    'cache_key = "reports/2024/Summary_v2.json"',
    'key = "showUserProfileSettingsPanel"',
    'signature = "Kind regards, The Help Desk"',
    'key = "a1B2c3"',
    'key_name = "7hQ2xLp9VbT4mKc8"; build = "7hQ2xLp9VbT4mKc8"',
    'greeting = "Hello, w0rld!!"',
    'password_prompt = "Enter 1 password!"',
    'password = os.environ["DB_PASSWORD"]',
    "password = read_secret2(path)",
    'password = "${FROM_THE_VAULT}"',
    'pwd = "<your password>"; secret = "********"',
    'if pwd == "Compared-0nly!": pass',
    'secret = x\nx = "assigned Too late 1"',
    "Here is the secret: patience, and more of it.",
    prose(1, 500),
]


def test_detects_assigned_secrets_and_ignores_non_secrets(spark):
    expected = EXPECTED_SECRETS_BY_TEXT | dict.fromkeys(NON_SECRET_TEXTS, [])
    actual = {
        text: [
            (s["kind"], text[s["start"] : s["end"]])
            for s in secrets
            if s["kind"] in ("literal", "propagated")
        ]
        for _, text, secrets in collect_rows(
            find_secrets(make_documents_df(spark, list(expected)))
        )
    }
    assert actual == expected


def test_secret_spans_match_regex_reference(spark, tmp_path):
    assign_regex = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)"""
    rules = [
        ("assign", re.compile(assign_regex, re.ASCII | re.IGNORECASE), 2, 8),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16),
        ("hex", re.compile("[0-9a-f]+"), 0, 32),
    ]
    fragments = [
        "ToKen=",
        'api_key": "',
        "ſecret=",
        "AKIA",
        "Q7Q7Q7",
        "0123456789abcdef",
        *"f 😀",
    ]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=40)) for seed in range(200)
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        spans = sorted(
            (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
            for rank, (kind, pattern, group, min_length) in enumerate(rules)
            for match in pattern.finditer(text)
            if len(match[group]) >= min_length
        )
        digest = hashlib.sha256(
            ",".join(span for *_, span in spans).encode()
        ).hexdigest()
        expected.append(
            (doc_id, *[sum(s[1] == rank for s in spans) for rank in range(3)], digest)
        )
    assert all(any(row[column] for row in expected) for column in (1, 2, 3))

    make_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows(queries.secret_spans(spark, str(tmp_path)).drop("spans"), expected)


def test_assignment_span_covers_name_and_value(spark, tmp_path):
    make_documents_df(spark, ['😀 Token = "Made-Up-1234"']).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    digest = hashlib.sha256(b"assign:2:23").hexdigest()
    assert_rows(
        queries.secret_spans(spark, str(tmp_path)),
        [(0, 1, 0, 0, digest, "assign:2:23")],
    )


def test_redaction_merges_overlapping_findings(spark):
    texts = [f'😀 token = "x{"ab" * 20}y"; pwd = "N0t real!!"', "nothing here", None]
    assert_rows(
        redact_secrets(make_documents_df(spark, texts)),
        [
            (0, '😀 token = "[SECRET]"; pwd = "[SECRET]"'),
            (1, "nothing here"),
            (2, None),
        ],
    )


@pytest.mark.parametrize(
    "unit",
    [
        "a=",
        'a="',
        "s = s + s\n",
        "<a>",
        'a="b=c" + ',
        "a=(\n",
        "a:b ",
        "a-",
        " ",
        "${a",
    ],
)
def test_lexing_takes_linear_time(unit):
    start_time = time.process_time()
    find_assignments("x=" + unit * 20_000)
    assert time.process_time() - start_time < 5
