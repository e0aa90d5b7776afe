"""Secrets in texts that hold source code, configuration or plain prose.

Two readings of each whole text are combined. Fixed patterns find assignments of
well-known names, access keys and long hexadecimal strings wherever they occur.
An assignment-aware lexer then reads names, operators and literals: a name's
literals are what is assigned to it directly, in a concatenation or through
other constants, and each literal is scored by the most sensitive name it ends
up in. So ``K = "..."`` followed by ``db_password = K`` reports the first literal,
and so does ``K=...`` followed by ``db_password=${K}`` in a configuration file.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from heapq import heapify, heappop, heappush
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from lodgelink.llm.text_columns import with_text_columns

#: Kinds of span, in the order in which spans with one start are listed.
KINDS = ["assign", "access", "hex", "literal"]
NAMED = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")

OPERATOR = re.compile(r":[=-]|=>|(?<![=!<>:+*/%&|^-])[=:](?![=:/])")
NAME = re.compile(r"[A-Za-z_$][\w$.-]*", re.ASCII)
NAME_CHARS = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789_$.-")
#: A quoted literal or an unquoted value; ``${NAME:-`` ends before its default, which is then read as a value of NAME.
VALUE = re.compile(
    r"""[ \t]*(?:"((?:[^"\\\n]|\\.)*+)"|'((?:[^'\\\n]|\\.)*+)'|"""
    r"""(\$\{[\w.-]+(?=:[=-])|(?:\$\{[\w.-]+\}|%\([\w.-]+\)s|\+(?=[\w/=])|[^\s,;"'(){}\[\]<>+])+))"""
)
#: Names in values: $NAME, ${NAME} and %(NAME)s.
REFERENCE = re.compile(r"\$([A-Za-z_]\w*)|\$\{([\w.-]+)|%\(([\w.-]+)\)s", re.ASCII)
PLUS = re.compile(r"[ \t]*\+")
WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+")
#: How strongly a word in a name speaks for (or against) a secret in it.
NAME_WEIGHTS = {
    "password": 3, "passwd": 3, "passphrase": 3, "pwd": 3, "secret": 3, "credential": 3, "credentials": 3,
    "apikey": 3, "token": 2, "auth": 2, "private": 2, "key": 1, "api": 1, "access": 1, "signing": 1, "encryption": 1,
    "count": -3, "length": -3, "limit": -3, "type": -3, "url": -3, "path": -3, "file": -3, "public": -3, "hint": -3,
}


def name_score(name: str) -> int:
    """The sum of its words' weights; 2 or more is a sensitive name."""
    return sum(NAME_WEIGHTS.get(word.lower(), 0) for word in WORD.findall(name))


def looks_random(literal: str) -> bool:
    """Whether a literal can be a secret: 8 or more characters, no blanks, over 2.5 bits a character."""
    n = len(literal)
    if n < 8 or any(c.isspace() for c in literal) or literal.startswith(("$", "{", "<", "%")):
        return False
    return sum(k * log2(n / k) for k in Counter(literal).values()) > 2.5 * n


def name_before(text: str, end: int) -> str:
    """The name that ends before ``end``, past blanks, quotes and closing brackets."""
    while end and text[end - 1] in " \t\"']":
        end -= 1
    start = end
    while start and text[start - 1] in NAME_CHARS:
        start -= 1
    return text[start:end]


def assigned_literals(text: str) -> list[tuple[int, int, str, int]]:
    """(start, end, name, score) of literals that reach a sensitive name."""
    literals, sources = defaultdict(list), defaultdict(set)
    position = 0
    while operator := OPERATOR.search(text, position):
        position = operator.end()
        name = name_before(text, operator.start()).lstrip("$")
        if not name:
            continue
        value = VALUE.match(text, position)
        while value:
            group = value.lastindex
            position = value.end()
            if group == 3:
                sources[name].update(part.lstrip("$") for part in value[3].split("+") if NAME.fullmatch(part))
            sources[name].update(map("".join, REFERENCE.findall(value[group])))
            literals[name].append((value.start(group), value.end(group)))
            more = PLUS.match(text, position)
            value = more and VALUE.match(text, more.end())
    best: dict[str, tuple[int, str]] = {}
    waiting = [(-name_score(name), name, name) for name in literals.keys() | sources.keys()]
    heapify(waiting)
    while waiting and waiting[0][0] <= -2:
        score, target, name = heappop(waiting)
        if name not in best:
            best[name] = (-score, target)
            for source in sources.get(name, ()):
                heappush(waiting, (score, target, source))
    return [
        (start, end, *reversed(best[name]))
        for name, spans in literals.items() if name in best
        for start, end in spans if looks_random(text[start:end])
    ]


def find_secrets(text: str) -> list[dict]:
    """All spans of a text in order; offsets count characters, the end is exclusive.

    A literal is left out only where one span of a fixed pattern covers all of it.
    """
    found = [("assign", *m.span()) for m in NAMED.finditer(text) if len(m[1]) >= 8]
    found += [("access", *m.span()) for m in ACCESS_KEY.finditer(text) if m.end() - m.start() >= 16]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    spans = [{"kind": kind, "start": a, "end": b, "name": None, "score": None} for kind, a, b in found]
    covered = sorted((a, b) for _, a, b in found)
    reached, at = 0, 0
    for start, end, name, score in sorted(assigned_literals(text)):
        while at < len(covered) and covered[at][0] <= start:
            reached = max(reached, covered[at][1])
            at += 1
        if end > reached:
            spans.append({"kind": "literal", "start": start, "end": end, "name": name, "score": score})
    return sorted(spans, key=lambda span: (span["start"], KINDS.index(span["kind"]), span["end"]))


SPANS = T.ArrayType(
    T.StructType()
    .add("kind", "string").add("start", "integer").add("end", "integer").add("name", "string").add("score", "integer")
)


def scan_documents(documents: DataFrame, keep_text: bool = True) -> DataFrame:
    """``documents`` with ``secrets``, the spans that ``find_secrets`` reports in each whole ``text``.

    A null or empty text has none. Every row is kept; a column already named
    ``secrets`` is replaced.
    """

    def make():
        def scan(texts: pa.Array) -> list:
            return [[find_secrets(text or "") for text in texts.to_pylist()]]

        return scan

    return with_text_columns(documents, [("secrets", SPANS)], make, keep_column=keep_text)
