"""Secret scan: credentials in source code and configuration inside documents.

Fixed patterns find the usual forms. Beyond them, assignments are lexed into
pairs of a target name and a literal or another name. Names that stand for
other names are followed to their literal, and each literal is scored by the
most sensitive name it reaches and by how random it looks.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.texts import whole_text

KINDS = ["assign", "access", "hex"]

ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
MIN_ASSIGNED = 12
MIN_ACCESS = 18

#: One assignment: a name, an operator, and a quoted string, a bare value or another name.
#: Values of any length are taken to their end; possessive repeats keep the search linear.
ASSIGNMENT = re.compile(
    r"""(?<![\w.$-])["']?(?P<name>[A-Za-z_$][\w.$-]*+)["']?[ \t]*+(?::=|=>|=(?!=)|:(?!:))[ \t]*+"""
    r"""(?:"{3}(?P<triple>(?:[^"\\]|\\.|"(?!""))++)"{3}|"(?P<double>(?:[^"\\\n]|\\.)++)"|'(?P<single>(?:[^'\\\n]|\\.)++)'|(?P<bare>[^\s"',;(){}\[\]<>]++))""",
    re.ASCII,
)
#: An element of a markup file whose tag names what its text is.
ELEMENT = re.compile(r"<(?P<name>[A-Za-z_][\w.-]*+)>[ \t]*+(?P<text>[^\s<>]++)[ \t]*+</(?P=name)>", re.ASCII)
#: What still belongs to a bare value behind the brackets that end it in source code.
REST = re.compile(r"""[^\s"',;]*+""")
NAME = re.compile(r"[A-Za-z_$][\w.$-]*", re.ASCII)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])", re.ASCII)

#: How sensitive the parts of a target name are; a name counts as its most sensitive part or pair of parts.
SENSITIVE_NAMES = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 1.0, "secret": 1.0, "credential": 0.9, "credentials": 0.9, "apikey": 1.0,
    "api key": 1.0, "access key": 1.0, "private key": 1.0, "signing key": 1.0, "encryption key": 1.0, "token": 0.9, "bearer": 0.9, "auth": 0.7,
}
#: Bits per character at which a literal counts as fully random.
RANDOM_BITS = 3.0
MIN_LITERAL = 8
MIN_SCORE = 0.7


def name_score(name: str) -> float:
    """How sensitive a variable or setting called ``name`` is, from 0 to 1."""
    parts = [p.lower() for p in NAME_PART.findall(name)]
    terms = parts + [f"{a} {b}" for a, b in zip(parts, parts[1:])]
    return max((SENSITIVE_NAMES.get(t, 0.0) for t in terms), default=0.0)


def randomness(literal: str) -> float:
    """From 0 for words, short or templated values to 1 for random strings."""
    if len(literal) < MIN_LITERAL or re.search(r"\s|\$\{|\{\{|%\(|^<", literal):
        return 0.0
    kinds = sum(bool(re.search(p, literal)) for p in ("[a-z]", "[A-Z]", "[0-9]", r"[^A-Za-z0-9]"))
    if kinds < 2 or not re.search("[0-9]", literal):
        return 0.0
    bits = -sum(n / len(literal) * math.log2(n / len(literal)) for n in Counter(literal).values())
    return min(1.0, bits / RANDOM_BITS)


def assigned_secrets(text: str) -> list[tuple[int, int]]:
    """Spans of the literals that reach a sensitive name, directly or through other names."""
    literals: dict[str, list[tuple[int, int, str]]] = {}
    aliases: dict[str, set[str]] = {}
    for m in ASSIGNMENT.finditer(text):
        kind = m.lastgroup
        value = m[kind]
        if kind == "bare" and NAME.fullmatch(value) and randomness(value) < 1:
            aliases.setdefault(value, set()).add(m["name"])
        else:
            literals.setdefault(m["name"], []).append((*m.span(kind), value))
    for m in ELEMENT.finditer(text):
        literals.setdefault(m["name"], []).append((*m.span("text"), m["text"]))
    found = []
    for name, values in literals.items():
        reached, todo = {name}, [name]
        while todo:
            new = aliases.get(todo.pop(), set()) - reached
            reached |= new
            todo += new
        sensitive = max(map(name_score, reached))
        for start, end, value in values:
            if sensitive and sensitive * randomness(value) >= MIN_SCORE:
                bracket = text[end : end + 1] in ("(", "[", "{")
                found.append((start, REST.match(text, end).end() if bracket else end))
    return found


def scan(text: str) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """The spans of the fixed patterns, and those that only the assignments show; sorted by start, then kind.

    A literal that a fixed pattern covers in part is reported whole, so that
    redaction leaves no rest of it.
    """
    lower = text.lower() if "=" in text or ":" in text or "</" in text else ""
    base = [("hex", *m.span()) for m in HEX.finditer(text)]
    if any(word in lower for word in ("passw", "secret", "token", "api")) or "ſ" in text:
        base += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    if "AKIA" in text:
        base += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    added = []
    if lower and any(word.split()[0] in lower for word in SENSITIVE_NAMES):
        added = [("assign", a, b) for a, b in assigned_secrets(text) if not any(s <= a and b <= e for _, s, e in base)]

    def order(span: tuple[str, int, int]) -> tuple[int, int]:
        return span[1], KINDS.index(span[0])

    return sorted(base, key=order), sorted(added, key=order)


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with every span, overlapping ones joined, replaced by ``[REDACTED]``."""
    out, at = [], 0
    for _, start, end in sorted(spans, key=lambda s: s[1]):
        if start >= at:
            out += [text[at:start], "[REDACTED]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


SPANS = "array<struct<kind: string, start: int, end: int>>"


def _scan_batches(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    def named(spans: list[tuple[str, int, int]]) -> list[dict]:
        return [{"kind": k, "start": s, "end": e} for k, s, e in spans]

    for batch in texts:
        found = [scan(t) for t in batch]
        clean = [redact(t, base + added) if base or added else None for t, (base, added) in zip(batch, found)]
        yield pd.DataFrame({"base": [named(b) for b, _ in found], "added": [named(a) for _, a in found], "redacted": pd.Series(clean, dtype=object)})


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the struct column ``secrets``: spans by pattern (base), by assignment (added), and the redacted text.

    Offsets are code points, ends exclusive. The redacted text is null where
    nothing was found. A null text counts as empty. Every row is kept; a
    column that is already called secrets is replaced.
    """
    scanned = F.pandas_udf(_scan_batches, f"base {SPANS}, added {SPANS}, redacted string")
    return docs.withColumn("secrets", scanned(whole_text(text)))


def redact_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """The same rows and columns, with every secret in the text replaced by ``[REDACTED]``."""
    rows = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    clean = find_secrets(rows).withColumn("text", F.coalesce("secrets.redacted", "text"))
    return clean.select(*[F.col("text").alias(c) if c == text else F.col(f"row.`{c}`").alias(c) for c in docs.columns])
