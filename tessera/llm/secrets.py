"""Find credentials in texts, and weak parts of credentials where they complete each other."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable
from string import ascii_lowercase

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import packed_row, unpacked_row
from tessera.session import ship_package
from tessera.sources.tables import read_table

# Kinds in the order in which spans with one start are listed. The first three are reported wherever they occur.
CERTAIN = ("assign", "access", "hex")
WEAK = ("user", "key", "endpoint")
KINDS = CERTAIN + WEAK

_ASSIGN = re.compile(r"(?ai:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
# Names of an account, bare random strings and addresses of a service.
_USER = re.compile(r"(?ai:user(?:name)?|login|account|client_?id)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9@_.-]{3,})")
_KEY = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{20,}={0,2}(?![A-Za-z0-9+/_=-])")
_ADDRESS = re.compile(r"://[^\s\"'<>]+")
_IN_SCHEME = "0123456789+.-"
_RANDOM = (re.compile("[A-Z]"), re.compile("[a-z]"), re.compile("[0-9]"))

Span = tuple[int, int, int]  # start, index of the kind, end


def _assigns(text: str) -> bool:
    return ":" in text or "=" in text


def certain_spans(text: str) -> list[Span]:
    """Assignments of a secret of 6 or more characters, access key ids, and long hexadecimal strings."""
    assigned = _ASSIGN.finditer(text) if _assigns(text) else ()
    spans = [(m.start(), 0, m.end()) for m in assigned if m.end(1) - m.start(1) >= 6]
    spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(spans)


class _Intervals:
    """Spans that can be asked whether any of them meets an interval."""

    def __init__(self, spans: list[Span]):
        self.starts = sorted(s[0] for s in spans)
        self.reach: list[int] = []
        for start, _, end in sorted(spans):
            self.reach.append(max(end, self.reach[-1] if self.reach else 0))

    def meets(self, low: int, high: int) -> bool:
        before = bisect_right(self.starts, high - 1)
        return before > 0 and self.reach[before - 1] > low


def _endpoints(text: str) -> list[Span]:
    """Addresses with their scheme (a letter, then letters, digits or any of ``+.-``), found from the ``://`` on so that
    a long run of letters is read once."""
    out, free, at = [], 0, text.find("://")
    while at >= 0:
        before = text[free:at]
        scheme = before[len(before.rstrip(ascii_lowercase + _IN_SCHEME)):].lstrip(_IN_SCHEME)
        match = _ADDRESS.match(text, at) if scheme else None
        if match:
            out.append((at - len(scheme), 5, match.end()))
        free = match.end() if match else at + 1
        at = text.find("://", free)
    return out


def linked_spans(text: str, certain: list[Span], scope: int = 200) -> list[Span]:
    """Weak candidates that belong to a credential of several parts.

    An account name or a bare random string counts only if the other part, certain or weak, lies within
    ``scope`` characters; an address needs both. Candidates inside a certain span are left out."""
    found = _Intervals(certain)

    def apart(spans: Iterable[Span]) -> list[Span]:
        return [s for s in spans if not found.meets(s[0], s[2])]

    def weak(kind: int, pattern: re.Pattern) -> list[Span]:
        return apart((m.start(), kind, m.end()) for m in pattern.finditer(text))

    users = weak(3, _USER) if _assigns(text) else []
    names = [s for s in certain if s[1] == 1] + users
    if not names:
        return []
    keys = [s for s in weak(4, _KEY) if all(p.search(text, s[0], s[2]) for p in _RANDOM)]
    secrets = [s for s in certain if s[1] != 1] + keys
    if not secrets:
        return []
    near_name, near_secret = _Intervals(names), _Intervals(secrets)
    out = [s for s in users if near_secret.meets(s[0] - scope, s[2] + scope)]
    out += [s for s in keys if near_name.meets(s[0] - scope, s[2] + scope)]
    if "://" in text:
        out += [s for s in apart(_endpoints(text)) if near_name.meets(s[0] - scope, s[2] + scope)
                and near_secret.meets(s[0] - scope, s[2] + scope)]
    return out


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _every_span(text: str) -> tuple[list[Span], list[Span]]:
    """The certain spans of a text, and all of its spans in order."""
    certain = certain_spans(text)
    return certain, sorted(certain + linked_spans(text, certain))


def _found(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        certain, every = _every_span(text or "")
        rows.append((*(sum(s[1] == kind for s in certain) for kind in range(3)), _listed(certain), _listed(every)))
    return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base", "spans"])


def scan_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``n_assign``, ``n_access``, ``n_hex``, ``base`` (the certain spans) and ``spans`` (with linked weak
    parts), both lists of kind:start:end in code points, by start and kind.

    Each text is scanned whole, on its own, so nothing is shuffled. A null text has no spans; repeated rows
    get equal results. Input columns of these names are replaced."""
    ship_package(docs.sparkSession)
    find = F.pandas_udf(_found, "n_assign long, n_access long, n_hex long, base string, spans string")
    rows = docs.select(packed_row(docs), find(F.col(text)).alias("found"))
    return unpacked_row(rows, {c: F.col(f"found.{c}") for c in ("n_assign", "n_access", "n_hex", "base", "spans")})


def _masked(texts: pd.Series) -> pd.Series:
    def masked(text: str | None) -> str | None:
        out, at = [], 0
        for start, _, end in _every_span(text or "")[1]:
            if end > at:
                out += [text[at:max(start, at)], "[secret]" if start >= at else ""]
                at = end
        return "".join([*out, text[at:]]) if out else text

    return pd.Series([masked(t) for t in texts], dtype=object)


def mask_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every span that :func:`scan_secrets` finds replaced by ``[secret]``, overlapping spans by one.
    Null texts stay null, texts without secrets stay as they are, repeated rows get equal results."""
    ship_package(docs.sparkSession)
    rows = docs.select(packed_row(docs), F.pandas_udf(_masked, "string")(F.col(text)).alias("masked"))
    return unpacked_row(rows, {text: F.col("masked")})


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = scan_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base", 256).alias("base_sha256"), "spans")
