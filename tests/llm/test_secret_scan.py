"""All credentials in these tests are fake and built from filler characters."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tallyward.llm import automaton, secret_scan
from tests.llm.corpus import documents, with_conflicting_columns

# Regex equivalents of the generic rules: (pattern, capture group of the secret, minimum secret length).
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}


def scan_texts(spark, texts, **options) -> list[list[tuple]]:
    scanned = secret_scan.find_secrets(
        with_conflicting_columns(documents(spark, texts)), **options
    )
    return [
        list(map(tuple, row.secrets))
        for row in scanned.orderBy("doc_id").select("secrets").collect()
    ]


def test_automaton_matches_reference_regexes(spark):
    rng = random.Random(1)
    parts = [
        "Token",
        "secret",
        "API_KEY",
        "toKen",
        "AKIA",
        "0123abcd",
        "XYZ12345",
        *"==::  '\"é📚\n-",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(120))) for _ in range(3000)]
    texts += [
        None,
        "",
        "a" * 8,
        "a" * 8,
        "token=secret: " + "x" * 20,
        "token" + " " * 3000 + "=" + "x" * 3000,
    ]
    texts.append("é" * 1_500_000 + "f" * 100_000)
    expected = [
        sorted(
            (
                (kind, *match.span(group))
                for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
                for match in re.finditer(pattern, text or "")
                if len(match[group]) >= min_length
            ),
            key=lambda span: span[1],
        )
        for text in texts
    ]
    assert {kind for spans in expected for kind, _, _ in spans} == set(SECRET_PATTERNS)
    assert scan_texts(spark, texts) == expected


def test_detects_known_token_formats(spark):
    tokens = {
        "private_key": "-----BEGIN MADE UP PRIVATE KEY-----",
        "github": "ghp_" + "X" * 36,
        "slack": "xoxb-" + "X" * 20,
        "stripe": "sk_test_" + "X" * 24,
        "google": "AIza" + "X" * 35,
        "jwt": ".".join(["eyJ" + "X" * 9] * 3),
    }
    matches = scan_texts(
        spark,
        [
            f"¿{token} "
            for token in [*tokens.values(), "ghp_short", "the bearer of news"]
        ],
    )
    assert matches == [
        *([(kind, 1, len(token) + 1)] for kind, token in tokens.items()),
        [],
        [],
    ]


def test_redacts_only_secrets_and_merges_overlapping_spans(spark):
    texts = [
        f"é token='{'a' * 16}X' {'b' * 16}",
        f"Bearer {'X' * 24} db://ana:señal@host.invalid",
        "clean",
        None,
    ]
    docs = secret_scan.find_secrets(documents(spark, texts)).orderBy("doc_id")
    redacted = [
        row[0]
        for row in docs.select(
            secret_scan.redact_secrets("text", "secrets", "#")
        ).collect()
    ]
    assert redacted == [
        "é token='#' #",
        "Bearer # db://ana:#@host.invalid",
        "clean",
        None,
    ]


def test_redacts_private_key_including_body(spark):
    header, footer = (
        f"-----{marker} MADE UP PRIVATE KEY-----" for marker in ("BEGIN", "END")
    )
    key = "\n".join([header, "Proc-Type: 4,ENCRYPTED", *["X" * 64] * 25, footer])
    texts = [
        f"é {key} between {key} after",
        f"{header} is how {key} begins",
        f"{header} alone",
        f"and {footer}",
    ]
    docs = secret_scan.find_secrets(documents(spark, texts).coalesce(1)).orderBy(
        "doc_id"
    )
    redacted = [
        row[0]
        for row in docs.select(
            secret_scan.redact_secrets("text", "secrets", "#")
        ).collect()
    ]
    assert redacted == [
        "é # between # after",
        "# is how # begins",
        "# alone",
        f"and {footer}",
    ]


@pytest.mark.parametrize(
    "pattern",
    ["(a|bc)*b", "a{2,4}[^a]?", "(ab*)?c", r"(?i)A(b+|c{3})\w", "a.*c", "((aa)*b)+c"],
)
def test_start_finder_marks_every_match_start(pattern):
    rng = random.Random(2)
    text = "".join(
        char * rng.choice([1, 1, 1, 2, 3, 301])
        for char in rng.choices("aabbcc\n", k=60)
    )
    finder = automaton.compile_start_finder([pattern])
    regex = re.compile(pattern)
    is_match_start = finder.accepts[finder.states(text.encode()[::-1])[::-1], 0]
    assert np.flatnonzero(is_match_start).tolist() == [
        pos for pos in range(len(text)) if regex.match(text, pos)
    ]


def test_equivalent_patterns_compile_to_same_minimal_state_count():
    assert {
        len(automaton.compile_anchored(pattern).transitions)
        for pattern in ("(a|b)*abb", "(a*b*)*a(bb|b{2})")
    } == {5}


@pytest.mark.parametrize("pattern", [r"\bkey", r"(a)\1", "a+?", "a*"])
def test_rejects_patterns_that_are_unsupported_or_match_empty_string(spark, pattern):
    with pytest.raises(ValueError):
        secret_scan.find_secrets(
            documents(spark, []), [secret_scan.SecretRule("odd", pattern)]
        )
