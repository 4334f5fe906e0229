"""Tests for secret detection and redaction. All credentials are fake and grant no access."""

import base64
import json
import random
import textwrap
from collections import Counter, defaultdict

from tastemesh.llm.secrets import find_secrets, redact_secrets
from tests.llm import brute_force
from tests.llm.corpus import with_conflicting_columns
from tests.support import create_df, collect_sorted_rows


def create_files_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, rows, "doc_id long, text string, org string, repo string"),
        "secrets",
    )


def test_base_spans_match_brute_force(spark):
    rng = random.Random(11)
    fragment_weights = {
        "token": 3,
        "API_KEY": 1,
        "secret": 2,
        "to\u212aen": 1,
        " ": 1,
        "=": 4,
        ":": 2,
        '"': 1,
    }
    fragment_weights |= {
        "😀": 1,
        "\n": 1,
        "AKIA": 2,
        "Q7ZX4KW": 4,
        "9f3c07be": 6,
        "q": 1,
    }
    texts = [
        "".join(rng.choices(list(fragment_weights), fragment_weights.values(), k=30))
        for _ in range(400)
    ]
    many_hashes = " é ".join(f"{rng.getrandbits(80):020x}" for _ in range(20_000))
    texts += [None, "", "token=secret: q7zx4kw9f3c07be", many_hashes]
    rows = [(doc_id, text, "org", "repo") for doc_id, text in enumerate(texts)]
    rows += [rows[0], (1, texts[2], None, None), (None, texts[3], "other", None)]
    actual = (
        find_secrets(create_files_df(spark, rows), "org", "repo")
        .select("doc_id", "secrets")
        .collect()
    )
    base_kinds = [kind for kind, _, _ in brute_force.BASE_PATTERNS]
    spans = (
        (
            row.doc_id,
            tuple(
                (s.kind, s.start, s.end) for s in row.secrets if s.kind in base_kinds
            ),
        )
        for row in actual
    )
    assert Counter(spans) == Counter(
        (doc_id, brute_force.find_base_spans(text)) for doc_id, text, _, _ in rows
    )


def test_ownership_determines_verdicts_additional_spans_and_redaction(spark):
    example_text = "token=Zq8Wm3Rk9Tx2 and Hy5Nb2Vc8Xz4Lk7Jg3Fd6Sa"
    rows = [
        (doc_id, example_text, f"org{doc_id % 5}", f"repo{doc_id}")
        for doc_id in range(10)
    ]
    rows += [
        (doc_id, "é token=Pw4Ld7Mn2Bv9", "busy", f"repo{doc_id}")
        for doc_id in range(10, 22)
    ]
    rows += [
        (30, "see Ku3Rt8Yp2Wq6Ez9Mx4Nc7Vb.", "one", "repo"),
        (31, "Ku3Rt8Yp2Wq6Ez9Mx4Nc7Vb", None, None),
        (32, "password: your_password_here or Example1Example2Example3", "one", "repo"),
        (
            33,
            "😀 secret='93b7e0c15af2d846' db://me:vT9qLz2wXe@host api_key=Gd5Hs8Jk2Lq7Wn4Rb9Tm3Yx",
            "one",
            "repo",
        ),
        (34, None, "one", "repo"),
    ]
    documents = create_files_df(spark, rows)
    actual = find_secrets(documents, "org", "repo").collect()
    verdicts = {
        row.doc_id: [(s.kind, s.verdict, s.owners, s.repositories) for s in row.secrets]
        for row in actual
    }
    assert verdicts[0] == [("assign", "example", 5, 10)]
    assert verdicts[10] == [("assign", "live", 1, 12)]
    assert verdicts[30] == verdicts[31] == [("opaque", "shared", 2, 2)]
    assert verdicts[32] == [("assign", "placeholder", 1, 1)]
    assert [kind for kind, *_ in verdicts[33]] == [
        "assign",
        "hex",
        "url_password",
        "assign",
    ]

    redacted = redact_secrets(documents, "org", "repo", mask="#")
    assert redacted.columns == documents.columns
    assert collect_sorted_rows(
        redacted.where("doc_id IN (0, 10) OR doc_id >= 30"), "doc_id", "text", "secrets"
    ) == [
        (doc_id, text, "my secrets")
        for doc_id, text in [
            (0, example_text),
            (10, "é token=#"),
            (30, "see #."),
            (31, "#"),
            (32, "password: # or Example1Example2Example3"),
            (33, "😀 secret='#' db://me:#@host api_key=#"),
            (34, None),
        ]
    ]


def test_verdicts_and_additional_spans_match_reference_owner_counts(spark):
    rng = random.Random(22)
    values = [f"{rng.getrandbits(80):020x}" for _ in range(30)] + [
        f"Kz{n}QwRtYuPsDfGhJkLmNv" for n in range(30)
    ]
    occurrences = [
        (
            value,
            rng.choice([None, *"abcdefg"][: rng.choice([1, 3, 8, 8])]),
            f"repo{rng.randrange(3)}",
        )
        for value in values
        for _ in range(rng.choice([1, 4, 15, 60]))
    ]
    repos_by_value = defaultdict(set)
    for value, owner, repository in occurrences:
        repos_by_value[value].add((owner, repository))

    def get_expected_spans(value: str) -> list[tuple]:
        owner_count = len({owner for owner, _ in repos_by_value[value]})
        repo_count = len(repos_by_value[value])
        verdict = (
            "example"
            if owner_count >= 5 and repo_count >= 10
            else "live" if owner_count == 1 else "shared"
        )
        is_suppressed = verdict == "example" and value.startswith("Kz")
        return (
            []
            if is_suppressed
            else [(2, 2 + len(value), verdict, owner_count, repo_count)]
        )

    documents = create_files_df(
        spark,
        [
            (n, f"é {value}.", *repo_key)
            for n, (value, *repo_key) in enumerate(occurrences)
        ],
    )
    actual = [
        spans
        for _, spans in collect_sorted_rows(
            find_secrets(documents, "org", "repo"), "doc_id", "secrets"
        )
    ]
    actual = [
        [(s.start, s.end, s.verdict, s.owners, s.repositories) for s in spans]
        for spans in actual
    ]
    assert actual == [get_expected_spans(value) for value, _, _ in occurrences]
    assert [] in actual and {span[2] for spans in actual for span in spans} == {
        "example",
        "live",
        "shared",
    }


def test_fully_redacts_private_keys_including_long_texts_and_duplicate_rows(spark):
    def make_pem_key(label: str, seed: int, headers: str = "") -> str:
        body = base64.b64encode(
            b"made-up-key-v1" + bytes(12) + random.Random(seed).randbytes(215)
        ).decode()
        return f"-----BEGIN {label}-----\n{headers}{textwrap.fill(body, 64)}\n-----END {label}-----"

    formatters = [
        str,
        json.dumps,
        lambda text: json.dumps(json.dumps(text)),
        lambda text: text.replace("\n", "\r\n    "),
    ]
    key_types = [
        ("OPENSSH PRIVATE KEY", ""),
        ("PRIVATE KEY", ""),
        ("RSA PRIVATE KEY", "Proc-Type: 4,ENCRYPTED\n\n"),
    ]
    formatters.append(lambda text: "é word " * 100_000 + text)
    cases = [
        (
            formatter(make_pem_key(label, seed, headers)),
            formatter(f"-----BEGIN {label}-----\n{headers}#-----END {label}-----"),
        )
        for seed, formatter in enumerate(formatters)
        for label, headers in key_types
    ]
    documents = create_files_df(
        spark,
        [(doc_id, text, "org", "repo") for doc_id, (text, _) in enumerate(cases)] * 2,
    )
    redacted = collect_sorted_rows(
        redact_secrets(documents, "org", "repo", mask="#"), "doc_id", "text"
    )
    assert [text == cases[doc_id][1] or text[-300:] for doc_id, text in redacted] == [
        True
    ] * 2 * len(cases)


def test_empty_table(spark):
    assert find_secrets(create_files_df(spark, []), "org", "repo").count() == 0


def test_repeated_emoji_in_passwords_are_treated_like_other_characters(spark):
    base_secrets = " token=Zq8Wm3Rk9Tx2 AKIAQ7ZX4KWQ7ZX4KW 93b7e0c15af2d846"
    passwords = ["vT9qLz2w😀😀", "vT9qLz2w" + "😀" * 8, "vT9qLz2w" + "xX" * 4]
    rows = [
        (doc_id, f"db://me:{password}@host{base_secrets}", "org", "repo")
        for doc_id, password in enumerate(passwords)
    ]
    secrets_df = find_secrets(create_files_df(spark, rows), "org", "repo")
    base_kinds = ["assign", "access", "hex"]
    assert collect_sorted_rows(secrets_df, "doc_id", "secrets.kind") == [
        (0, ["url_password", *base_kinds]),
        (1, base_kinds),
        (2, base_kinds),
    ]
