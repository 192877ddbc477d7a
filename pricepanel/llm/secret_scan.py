"""Detect and redact credentials in text.

An Aho-Corasick automaton finds the keywords of all rules in one pass, at a cost independent of the
number of keywords. A rule's regular expression is tried only where one of its keywords starts, and
each match must then pass the rule's validator, which verifies the embedded checksum if there is
one. Secrets without a fixed keyword, such as hex strings, are found by character class in a folded
copy of the text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from pricepanel.llm.arrays import apply_text_udf
from pricepanel.llm.secret_rules import RULES, SecretRule
from pricepanel.runtime import repartition_payloads

_SECRETS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Return ``docs`` with a ``secrets`` array, each entry a ``kind`` and a ``[start, end)`` span.

    Spans are zero-based code point offsets and cover the whole match, including any name before the
    value. They are sorted by start, then by position in ``rules``. Each rule reports its leftmost
    non-overlapping matches; spans from different rules may overlap.

    Texts are never truncated, and null and empty texts have no secrets. Each input row produces one
    output row without a shuffle, so duplicate rows get the same result and empty input gives empty
    output.
    """
    scanner = SecretScanner(rules)

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scanner.scan(text or "") for text in _decode_utf8(texts)], _SECRETS_TYPE
        )

    return repartition_payloads(docs).withColumn(
        "secrets", apply_text_udf(scan, from_arrow_type(_SECRETS_TYPE))
    )


def redact_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Replace each ``find_secrets`` span in ``text`` with a placeholder for its kind, as ``<hex>``.

    Overlapping spans are merged and take the kind of the first. Texts without secrets, nulls and
    other columns are unchanged.
    """
    scanner = SecretScanner(rules)

    def iter_redacted_parts(text: str) -> Iterator[str]:
        cursor = 0
        for kind, start, end in scanner.scan(text):
            if start >= cursor:
                yield f"{text[cursor:start]}<{kind}>"
            cursor = max(cursor, end)
        yield text[cursor:]

    def redact(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                text and "".join(iter_redacted_parts(text))
                for text in _decode_utf8(texts)
            ],
            pa.string(),
        )

    return repartition_payloads(docs).withColumn(
        "text", apply_text_udf(redact, "string")
    )


def format_secret_spans(secrets: Column) -> Column:
    """Format secrets as a comma-separated string of ``kind:start:end`` entries."""
    spans = F.transform(
        secrets, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(spans, ",")


class SecretScanner:
    """Compiled secret rules, with one Aho-Corasick automaton per fold table."""

    def __init__(self, rules: Sequence[SecretRule]) -> None:
        self._rules = rules
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self._automata = defaultdict(ahocorasick.Automaton)
        for rule_idx, rule in enumerate(rules):
            automaton = self._automata[rule.fold]
            # Hits are ordered by end offset. Equal-length keywords make that start order too.
            length = min(map(len, rule.keywords))
            for prefix in {
                _fold_text(keyword[:length], rule.fold) for keyword in rule.keywords
            }:
                automaton.add_word(
                    prefix, [*automaton.get(prefix, []), (rule_idx, length)]
                )
        for automaton in self._automata.values():
            automaton.make_automaton()

    def hits(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the rule index and start offset of each keyword hit in ``text``."""
        for fold, automaton in self._automata.items():
            for last_pos, entries in automaton.iter(_fold_text(text, fold)):
                yield from (
                    (rule_idx, last_pos + 1 - length) for rule_idx, length in entries
                )

    def scan(self, text: str) -> list[tuple[str, int, int]]:
        """Return the kind, start and end of each secret in ``text``."""
        secrets = []
        last_match_end = [0] * len(self._rules)
        for rule_idx, start in self.hits(text):
            if start >= last_match_end[rule_idx] and (
                match := self._patterns[rule_idx].match(text, start)
            ):
                last_match_end[rule_idx] = match.end()
                if self._rules[rule_idx].is_valid(match):
                    secrets.append((start, rule_idx, match.end()))
        return [
            (self._rules[rule_idx].kind, start, end)
            for start, rule_idx, end in sorted(secrets)
        ]


def _fold_text(text: str, fold: bytes) -> str:
    """Apply a fold table, replacing each non-ASCII code point with ``?`` to preserve offsets."""
    return text.encode("ascii", "replace").translate(fold).decode("ascii")


def _decode_utf8(texts: pa.Array) -> list[str | None]:
    """Decode texts as UTF-8, substituting replacement characters for invalid bytes."""
    raw = texts.cast(pa.large_binary()).to_pylist()
    return [None if text is None else text.decode(errors="replace") for text in raw]
