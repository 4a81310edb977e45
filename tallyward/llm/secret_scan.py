"""Detect credentials in text using a single combined deterministic finite automaton (DFA).

All rules are compiled into one transition table. A single reverse pass over the bytes finds every position where a
match of any rule starts, at a per-byte cost independent of the number of rules. Forward matching then runs only from
those few positions to find where each match ends. No shuffle is needed.

Null text is treated as empty and has no secrets. Texts are never truncated. Rows are scanned independently, so
duplicates are preserved and empty input produces empty output. Other columns are preserved unless the output column
has the same name.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    concat,
    greatest,
    lit,
    struct,
    substr,
    when,
)

from tallyward.llm.arrays import lengths_to_offsets, iter_text_chunks
from tallyward.llm.automaton import SEPARATOR, compile_anchored, compile_start_finder
from tallyward.llm.frames import sanitize_text

_SPANS_ARROW_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


@dataclass(frozen=True)
class SecretRule:
    """A detection rule: the prefix pattern ``lead``, the pattern ``secret``, then the literal suffix ``closing``.

    Matches are leftmost-longest and non-overlapping. The reported span covers only the secret, or the prefix too if
    ``reports_lead`` is set. A match whose secret is shorter than ``min_length`` characters is discarded, and its text
    is not rescanned. Prefer ``min_length`` to counted repetition, which multiplies the states of the combined DFA.
    """

    kind: str
    secret: str
    lead: str = ""
    min_length: int = 1
    closing: str = ""
    reports_lead: bool = False


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
GENERIC_RULES = (
    SecretRule(
        "assign",
        lead=r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
        secret=r"[A-Za-z0-9+/_.=-]+",
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=18),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

_PRIVATE_KEY_LABEL_PATTERN = r"[A-Z ]*PRIVATE KEY( BLOCK)?-----"

# Publicly documented formats of common tokens and keys. If a private key has no END line, only its BEGIN line is
# reported.
TOKEN_RULES = (
    SecretRule(
        "private_key",
        rf"-----BEGIN {_PRIVATE_KEY_LABEL_PATTERN}((-?[^-])*-----END {_PRIVATE_KEY_LABEL_PATTERN})?",
    ),
    SecretRule("github", r"(gh[opsur]|github_pat)_\w+", min_length=40),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]+", min_length=24),
    SecretRule("stripe", r"[rs]k_(live|test)_[A-Za-z0-9]+", min_length=24),
    SecretRule("google", r"AIza[\w-]+", min_length=39),
    SecretRule("jwt", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", min_length=32),
    SecretRule("bearer", r"[\w.~+/-]+=*", lead=r"(?i:bearer) +", min_length=24),
    SecretRule(
        "url_password", r"[^\s/@:]+", lead=r"://[^\s/@:]+:", min_length=3, closing="@"
    ),
)

DEFAULT_RULES = GENERIC_RULES + TOKEN_RULES


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """Add or replace the ``secrets`` column: an array of (kind, start, end) structs, sorted by start, then rule.

    Offsets are in code points, and the end is exclusive. Spans from different rules may overlap.
    """
    scanner = _Scanner(rules)

    @arrow_udf("array<struct<kind:string,start:long,end:long>>")
    def secrets(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                spans
                for chunk in iter_text_chunks(texts)
                for spans in scanner.scan(chunk)
            ],
            _SPANS_ARROW_TYPE,
        )

    return docs.withColumn("secrets", secrets(sanitize_text()))


def redact_secrets(
    text: Column | str, secrets: Column | str, mask: str = "[SECRET]"
) -> Column:
    """Replace the ``secrets`` spans in ``text`` with ``mask``, merging overlapping spans. Null text stays null."""

    def redact_span(acc: Column, span: Column) -> Column:
        preceding_text = substr(
            text, (acc["end"] + 1).cast("int"), (span["start"] - acc["end"]).cast("int")
        )
        masked = when(
            span["start"] >= acc["end"], concat(acc["text"], preceding_text, lit(mask))
        )
        return struct(
            masked.otherwise(acc["text"]).alias("text"),
            greatest(acc["end"], span["end"]).alias("end"),
        )

    def append_remainder(acc: Column) -> Column:
        return concat(acc["text"], substr(text, (acc["end"] + 1).cast("int")))

    return aggregate(
        secrets,
        struct(lit("").alias("text"), lit(0).cast("long").alias("end")),
        redact_span,
        append_remainder,
    )


class _Scanner:
    def __init__(self, rules: Sequence[SecretRule]) -> None:
        patterns = [
            f"(?:{rule.lead})(?:{rule.secret}){re.escape(rule.closing)}"
            for rule in rules
        ]
        self._rules = rules
        self._finder = compile_start_finder(patterns)
        self._wholes = [compile_anchored(pattern) for pattern in patterns]
        self._leads = [compile_anchored(rule.lead) for rule in rules]
        if any(dfa.accepts[0, 0] for dfa in self._wholes):
            raise ValueError("a rule must not match the empty text")

    def scan(self, texts: Sequence[bytes]) -> list[list[tuple[str, int, int]]]:
        data = SEPARATOR.join(texts)
        spans: list[list[tuple[str, int, int]]] = [[] for _ in texts]
        text_offsets = lengths_to_offsets([len(text) + 1 for text in texts])
        byte_offset = char_offset = 0
        for start, rule_index, end in sorted(self._matches(data)):
            text_index = text_offsets.searchsorted(start, "right") - 1
            if not spans[text_index]:
                byte_offset = text_offsets[text_index]
                char_offset = 0
            char_offset += len(data[byte_offset:start].decode(errors="ignore"))
            byte_offset = start
            length = len(data[start:end].decode(errors="replace"))
            spans[text_index].append(
                (self._rules[rule_index].kind, char_offset, char_offset + length)
            )
        return spans

    def _matches(self, data: bytes) -> Iterator[tuple[int, int, int]]:
        """Yield (start, rule index, end) for each secret, using byte offsets."""
        states = self._finder.states(data[::-1])[::-1]
        candidate_starts = np.flatnonzero(self._finder.accepts.any(axis=1).take(states))
        candidate_starts = candidate_starts[
            np.frombuffer(data, np.uint8)[candidate_starts] & 0xC0 != 0x80
        ]
        for rule_index, rule in enumerate(self._rules):
            starts = candidate_starts[
                self._finder.accepts[states[candidate_starts], rule_index]
            ]
            cursor = 0
            while cursor < len(starts):
                start = int(starts[cursor])
                end = self._wholes[rule_index].longest_match(data, start)
                secret_end = end - len(rule.closing)
                secret_start = start + self._leads[rule_index].longest_match(
                    data[start:secret_end], 0
                )
                if (
                    len(data[secret_start:secret_end].decode(errors="replace"))
                    >= rule.min_length
                ):
                    yield (
                        start if rule.reports_lead else secret_start
                    ), rule_index, secret_end
                cursor = starts.searchsorted(end)
