"""Secrets in texts, source code and configuration.

Three fixed patterns find credentials by their form. Beyond them, a lexer reads assignments (``name = "literal"``,
``name: literal``, ``"name": "literal"``, ``name: type = "literal"``, ``name=${OTHER:-literal}``), follows constants from name to
name and through joined literals, wherever in the text they are defined, and scores each literal by how sensitive the
names are that it ends up in.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Words that must be in a lower-cased text for ASSIGN to match.
ASSIGN_WORDS = ("passw", "secret", "token", "api")
KINDS = ("assign", "access", "hex", "named")

LEXEME = re.compile(
    r'''(?P<text>"""(?:[^"\\]|\\.|"(?!""))*"""|"(?:[^"\\\n]|\\.)*"|\'(?:[^\'\\\n]|\\.)*\')'''
    r"""|(?P<default>\$\{(?P<other>\w+):?[-=](?P<literal>[^}\s]+)\})"""
    r"""|(?P<name>[A-Za-z_$][\w$]*(?:[.-][A-Za-z_$][\w$]*)*)"""
    r"""|(?P<sign>:\x20*&?[A-Za-z_][\w.]*(?:[\[<][^\n=]{0,80}[\]>])?\x20*=(?=\x20*["'])|:=|=>|[=:+])"""  # first: a type between the name and its value
    r"""|(?P<bare>[^\s"'=:+,;(){}\[\]]+)|(?P<end>[,;\n(){}\[\]])""",
    re.A | re.S,
)
#: How sensitive a word in a name is.
NAME_WEIGHTS = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "apikey": 1.0, "token": 0.9, "credential": 0.9,
    "credentials": 0.9, "private": 0.6, "access": 0.5, "auth": 0.6, "signing": 0.5, "encryption": 0.5, "key": 0.5, "api": 0.4, "bearer": 0.9, "salt": 0.5,
}
NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
LEAST_SCORE = 0.9
LEAST_CHARS = 6


def name_score(name: str) -> float:
    """Sum of the weights of the words in a name such as ``db_password`` or ``apiKey``, 1 at most."""
    return min(1.0, sum(NAME_WEIGHTS.get(word.lower(), 0.0) for word in set(NAME_WORD.findall(name))))


def assignments(text: str) -> Iterator[tuple[str, list[tuple[str | None, tuple[int, int] | None]]]]:
    """Each assigned name with the parts of its value: a name, the span of a literal, or both if it may be either."""
    target, parts, before, follows = None, [], None, False  # follows: the next lexeme belongs to the value
    for m in LEXEME.finditer(text):
        kind = m.lastgroup
        if kind == "sign" and m[0] == "+":
            follows = target is not None
        elif kind == "sign":
            if before is not None:
                if parts:
                    yield target, parts
                target, parts, follows = before, [], True
            before = None
        elif kind == "end":
            if parts:
                yield target, parts
            target, parts, before, follows = None, [], None, False
        elif kind == "default":
            literal = [(None, m.span("literal"))] if len(m["literal"]) >= LEAST_CHARS else []
            yield m["other"], literal
            if follows:
                parts += literal
            before, follows = None, False
        else:
            quotes = 0 if kind != "text" else 3 if m[0].startswith('"""') and len(m[0]) > 5 else 1
            inner = m[0][quotes : len(m[0]) - quotes]
            if follows:
                start = m.start() + quotes + len(inner) - len(inner.lstrip("\n"))
                literal = inner.strip("\n")
                fits = len(literal) >= LEAST_CHARS and (not re.search(r"\s", literal) if quotes else not parts and re.search(r"\d", literal))
                part = inner if kind == "name" else None, (start, start + len(literal)) if fits else None
                parts += [part] if any(part) else []
                follows = False
            before = inner if kind != "bare" else None
    if parts:
        yield target, parts


def named_literals(text: str) -> list[tuple[int, int]]:
    """Spans of literals that reach a sensitive name directly, through other names or as part of a sum."""
    values: dict[str, list] = {}
    for name, parts in assignments(text):
        values.setdefault(name, []).extend(parts)
    todo = [name for name in values if name_score(name) >= LEAST_SCORE]
    reached, found = set(todo), set()
    while todo:
        for name, span in values[todo.pop()]:
            if name not in values:
                found.add(span)
            elif name not in reached:
                reached.add(name)
                todo.append(name)
    return sorted(found - {None})


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by start and then kind. The pattern kinds never depend on the lexer."""
    spans = []
    low = text.lower()
    if any(word in low for word in ASSIGN_WORDS):
        spans += [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_CHARS]
    if "AKIA" in text:
        spans += [("access", m.start(), m.end()) for m in ACCESS.finditer(text)]
    spans += [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    if ("=" in text or ":" in text) and any(word in low for word in NAME_WEIGHTS):
        spans += [("named", start, end) for start, end in named_literals(text)]
    return sorted(spans, key=lambda x: (x[1], KINDS.index(x[0])))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``secrets``: array of (kind, start, end) for every text; a null text has none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), x, strict=True)) for x in find_secrets(text.as_py() or "")] for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["doc_id", "secrets"])

    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    id_kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_kind}, secrets array<struct<kind: string, start: int, end: int>>")


def secret_digests(found: DataFrame) -> DataFrame:
    """Counts of the pattern kinds, a digest of their spans, and all spans as ``kind:start:end`` joined by commas."""
    joined = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(kind) for kind in KINDS[:3]],
        F.sha2(joined(F.filter("secrets", lambda x: x["kind"] != KINDS[3])).cast("binary"), 256).alias("base_sha256"),
        joined("secrets").alias("spans"),
    )
