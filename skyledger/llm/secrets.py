"""Detect and redact credentials in text.

A single Aho-Corasick pass searches for the keywords of all rules. A rule's regex runs only at the
start of one of its keywords, anchored at that position. Formats that include a checksum are then
validated to filter out false positives. No shuffle is required.
"""

import re
import string
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce

from skyledger.llm import checksums, frames
from skyledger.llm.batches import map_batches, prepare_workers

PLACEHOLDER = "[REDACTED]"

# The prefilter lowercases letters and maps every hex digit to 0, so a run of zeros serves as the
# keyword for secrets that have no prefix.
_PREFILTER_TRANSLATION = bytes(
    ord("0") if chr(byte) in string.hexdigits else byte
    for byte in bytes(range(256)).lower()
)
_FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, value_start: long>>"
)


@dataclass(frozen=True)
class Rule:
    """A secret detection rule. Every match of ``pattern`` must begin with one of ``keywords``.

    The secret is the ``value`` group, which must end the match, or the whole match if there is no
    such group. A match whose secret is shorter than ``shortest`` or fails ``checksum`` is
    discarded, but still consumes the matched text.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    shortest: int = 0
    checksum: Callable[[str], bool] | None = None

    def accepts(self, value: str) -> bool:
        return len(value) >= self.shortest and (
            self.checksum is None or self.checksum(value)
        )


BASE_RULES = (
    Rule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
        r"(?P<value>[A-Za-z0-9+/_.=-]+)",
        shortest=8,
    ),
    Rule("access", ("AKIA",), r"AKIA[A-Z0-9]+", shortest=16),
    Rule("hex", ("0" * 32,), r"[0-9a-f]+", shortest=32),
)
RULES = (
    *BASE_RULES,
    Rule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"\bgh[pousr]_[A-Za-z0-9]{36}\b",
        checksum=checksums.has_base62_crc32,
    ),
    Rule(
        "npm",
        ("npm_",),
        r"\bnpm_[A-Za-z0-9]{36}\b",
        checksum=checksums.has_base62_crc32,
    ),
    Rule(
        "age",
        ("AGE-SECRET-KEY-1",),
        r"AGE-SECRET-KEY-1[02-9AC-HJ-NP-Z]{58}\b",
        checksum=checksums.is_bech32,
    ),
    Rule(
        "card",
        ("card",),
        r"(?i:card(?:[ _]?(?:number|no))?)\W{1,4}(?P<value>[2-6](?:[ -]?\d){12,18})\b",
        checksum=checksums.passes_luhn,
    ),
    Rule(
        "iban",
        ("iban",),
        r"\b(?i:iban)\W{1,4}(?P<value>[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b",
        checksum=checksums.passes_mod97,
    ),
    Rule(
        "private_key",
        ("-----BEGIN ",),
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:(?:[^-]|-(?!-))*+-----END [A-Z ]{0,20}PRIVATE KEY-----|(?:\s+[A-Za-z0-9+/=]{16,})+)",
    ),
    Rule("jwt", ("eyJ",), r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
    Rule("url_password", ("://",), r"://[^\s/:@]*+:(?P<value>[^\s/@\[\]]++)(?=@\w)"),
)


class Finding(NamedTuple):
    """A match as code point offsets, end exclusive. The secret itself begins at ``value_start``."""

    kind: str
    start: int
    end: int
    value_start: int


def _normalize_for_prefilter(text: str) -> str:
    """Normalise text for the prefilter, keeping one character per code point to preserve offsets."""
    return (
        text.encode("ascii", "replace")
        .translate(_PREFILTER_TRANSLATION)
        .decode("ascii")
    )


class _Scanner:
    def __init__(self, rules: Sequence[Rule]):
        self._rules = rules
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        rules_by_keyword = defaultdict(list)
        for rule_idx, rule in enumerate(rules):
            for keyword in rule.keywords:
                rules_by_keyword[_normalize_for_prefilter(keyword)].append(rule_idx)
        self._keywords = ahocorasick.Automaton()
        for keyword, rule_indices in rules_by_keyword.items():
            self._keywords.add_word(keyword, (len(keyword), rule_indices))
        self._keywords.make_automaton()

    def findings(self, text: str) -> list[Finding]:
        matches = []
        resume_offsets = [0] * len(self._rules)
        for last_pos, (length, rule_indices) in self._keywords.iter(
            _normalize_for_prefilter(text)
        ):
            start = last_pos + 1 - length
            for rule_idx in rule_indices:
                match = start >= resume_offsets[rule_idx] and self._patterns[
                    rule_idx
                ].match(text, start)
                if not match:
                    continue
                resume_offsets[rule_idx] = end = match.end()
                value_start = match.start(match.re.groupindex.get("value", 0))
                if (rule := self._rules[rule_idx]).accepts(text[value_start:end]):
                    matches.append(
                        (start, rule_idx, Finding(rule.kind, start, end, value_start))
                    )
        return [finding for _, _, finding in sorted(matches)]

    def redacted(self, text: str) -> str | None:
        """Return the text with its secrets redacted, or None if it contains none."""
        parts, cursor = [], 0
        for start, end in sorted(
            (finding.value_start, finding.end) for finding in self.findings(text)
        ):
            if start >= cursor:
                parts += [text[cursor:start], PLACEHOLDER]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]]) if parts else None


def scan_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Scan the full ``text`` for secrets and return ``doc_id`` and ``findings`` per input row.

    Matches of one rule are leftmost and never overlap. Findings are ordered by start, then by rule,
    and contain offsets but never the secret. A null or empty text has no findings. Duplicate rows
    and null ids are scanned normally, empty input returns no rows, and other columns are ignored.
    """

    def scan_batch(batch: pa.RecordBatch):
        findings = map(_Scanner(rules).findings, batch["text"].to_pylist())
        return {"doc_id": batch["doc_id"], "findings": list(findings)}

    texts_df = docs.select(frames.doc_id(), frames.text_or_empty())
    return map_batches(
        texts_df, scan_batch, f"doc_id long, findings {_FINDINGS_SCHEMA}"
    )


def redact_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Replace every secret in ``text`` with ``PLACEHOLDER``, keeping all rows and columns.

    Overlapping secrets share one placeholder, and ``n_chars``, if present, is recomputed.
    Rows without a secret, including those with null text, are unchanged.
    """
    prepare_workers(docs.sparkSession)

    @arrow_udf("string")
    def redact_texts(texts: pa.Array) -> pa.Array:
        return pa.array(map(_Scanner(rules).redacted, texts.to_pylist()), pa.string())

    updated_cols = {"text": coalesce("clean", "document.text")}
    if "n_chars" in docs.columns:
        redacted_length = F.length("clean").cast(docs.schema["n_chars"].dataType)
        updated_cols["n_chars"] = coalesce(redacted_length, "document.n_chars")
    scanned_df = docs.select(
        frames.pack_row(), redact_texts(frames.text_or_empty()).alias("clean")
    )
    return frames.unpack_row(scanned_df, **updated_cols)
