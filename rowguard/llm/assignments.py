"""What source code and configuration assign to sensitive names.

A text is split into strings, names, tags and marks. From these come definitions: a name, and the literals and names that it is set to.
Sensitivity then flows from each name to the constants it uses, wherever in the text those stand, and every literal is judged
by the most sensitive name that it reaches.

Understood are ``name = "..."`` with ``:``, ``:=`` or ``=>`` too, typed names, subscripts (``env["NAME"] = ...``), quoted names,
joined strings, triple quotes, arguments (``set("name", "...")``, ``setName("...")``), XML elements and attributes, and YAML blocks. Strings
that hold assignments themselves, such as connection strings, are read as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

STRING = (
    r'(?<![\w\\])[bfru]{0,2}+(?:"""(?P<triple>(?:[^"\\]|\\.|"(?!""))*+)"""' + r"|'''(?P<triple1>(?:[^'\\]|\\.|'(?!''))*+)'''"
    r'|"(?P<double>(?:[^"\\\n]|\\.)*+)"' + r"|'(?P<single>(?:[^'\\\n]|\\.)*+)')"
)
LEXEME = re.compile(
    rf"(?P<string>{STRING})|(?P<tag><[a-z][^<>]*+>)|(?P<word>[a-z_$][\w$.-]*+)|(?P<mark>:=|=>|[=!<>]=+|[^\w\s])|(?P<line>\n)",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
VALUE = re.compile(rf"[^\S\n]*+(?P<open>\(\s*+)?(?:(?P<string>{STRING})|(?P<bare>[^\s\"',;()<>\[\]{{}}]++))", re.ASCII | re.DOTALL | re.IGNORECASE)
#: Between two parts of one string: a joining mark, a continued line, or only blanks before another quote.
JOINT = re.compile(r"""\s*+(?:[+&]|\.{1,2}(?=\s*+["']))\s*+|[^\S\n]*+(?:\\\n\s*+)?(?=["'])""")
REFERENCE = re.compile(r"\$?\{?([A-Za-z_][\w.-]*+)\}?", re.ASCII)
NEXT_QUOTE = re.compile(r"""\s*+(?=["'])""")
DECLARES = ("var", "let", "val", "const")
TYPE = re.compile(r"(?:\[[^\]\n]*+\])?[^\S\n]*+=(?!=)")
BLOCK_START = re.compile(r"[^\S\n]*+[|>][+-]?[^\S\n]*+\n(?=(?P<indent>\x20++)\S)")
TAG = re.compile(r"<([\w:.-]++)")
NAME_ATTRIBUTE = re.compile(r"""\s(?:name|key|id)\s*+=\s*+["']([^"']++)["']""", re.IGNORECASE)
VALUE_ATTRIBUTE = re.compile(r"""\svalue\s*+=\s*+(?:"([^"]++)"|'([^']++)')""", re.IGNORECASE)
ELEMENT_TEXT = re.compile(r"\s*+(?P<text>[^<]++)</")

NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
#: How much a part of a name says that its value is secret.
SENSITIVE = {
    "password": 3, "passwd": 3, "passphrase": 3, "pwd": 3, "pass": 2, "secret": 3, "credential": 3, "credentials": 3,
    "token": 3, "bearer": 2, "auth": 2, "apikey": 3, "private": 2, "access": 1, "api": 1, "signing": 1, "encryption": 1,
    "key": 1, "salt": 1, "pin": 1,
}
#: Names with such a part hold something about a secret, not the secret.
ABOUT = frozenset("path file filename dir url uri endpoint name label hint help message prompt title type length size count policy ttl".split())
PLACEHOLDERS = re.compile(r"(?i)(true|false|none|null|yes|no|changeme|example|x+|\*+|<.*>|https?://.*)")
#: Texts without a match assign nothing to a name that is sensitive enough.
WORTH_READING = r"(?i)pass|pwd|secret|credential|token|bearer|auth|private|key"
ENOUGH = 4
SHORTEST = 6


class Definition(NamedTuple):
    name: str
    literals: list[tuple[int, int]]
    uses: list[str]


def name_score(name: str) -> int:
    parts = {part.lower() for part in NAME_PART.findall(name)}
    return 0 if parts & ABOUT else sum(SENSITIVE.get(part, 0) for part in parts)


def literal_score(literal: str) -> int:
    """Long literals of mixed characters look made by a machine; those with blanks may be phrases."""
    if len(literal) < SHORTEST or PLACEHOLDERS.fullmatch(literal):
        return -9
    kinds = sum(bool(re.search(kind, literal)) for kind in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    return (len(literal) >= 12) + (kinds >= 2 and " " not in literal)


def content(m: re.Match) -> tuple[int, int]:
    """The span inside the quotes of a matched string."""
    return next(m.span(kind) for kind in ("triple", "triple1", "double", "single") if m[kind] is not None)


def value(text: str, name: str, at: int, end: int) -> Definition:
    """What stands at ``at``: a joined string, names of constants, or a bare word."""
    literals, uses, open_ = [], [], False
    while m := VALUE.match(text, at, end):
        if m["string"] is not None:
            literals.append(content(m))
        elif reference := REFERENCE.fullmatch(m["bare"]):
            uses.append(reference[1])
            if not literals and len(uses) == 1:
                literals.append(m.span("bare"))  # a plain word, unless a constant has this name
        else:
            literals.append(m.span("bare"))
        open_ = open_ or bool(m["open"])
        joint = JOINT.match(text, m.end(), end) or (open_ and NEXT_QUOTE.match(text, m.end(), end))
        if not joint:
            break
        at = joint.end()
    return Definition(name, literals, uses)


def block(text: str, at: int, end: int) -> tuple[int, int] | None:
    """The span of a YAML block that starts on the line after ``at``."""
    m = BLOCK_START.match(text, at, end)
    if not m:
        return None
    start = stop = m.end()
    while stop < end and (text.startswith(m["indent"], stop) or text[stop] == "\n"):
        stop = text.find("\n", stop, end) + 1 or end
    return start + len(m["indent"]), start + len(text[start:stop].rstrip())


def tagged(text: str, m: re.Match, end: int) -> Iterator[Definition]:
    """What an XML element sets: its text, or its attribute ``value``, under the element's name or its attribute ``name``."""
    tag, named = m["tag"], NAME_ATTRIBUTE.search(m["tag"])
    name = named[1] if named else TAG.match(tag)[1]
    if held := VALUE_ATTRIBUTE.search(tag):
        a, b = held.span(held.lastindex)
        yield Definition(name, [(m.start() + a, m.start() + b)], [])
    if inner := ELEMENT_TEXT.match(text, m.end(), end):
        a, b = inner.span("text")
        yield Definition(name, [(a, a + len(text[a:b].rstrip()))], [])


def target(text: str, before: list[re.Match]) -> str | None:
    """The name that an assignment after the lexemes ``before`` sets. Where a type may stand beside it, the more sensitive word is the name."""
    if not before:
        return None
    last, marks = before[-1], [m[0] for m in before]
    if last[0] == "]" and len(before) > 2 and before[-2]["string"]:  # env["NAME"]
        return text[slice(*content(before[-2]))]
    if last["string"]:
        return text[slice(*content(last))]
    names = [last[0]] if last["word"] else []
    if len(marks) > 2 and marks[-3] in DECLARES and before[-2]["word"]:  # var name type
        names.insert(0, marks[-2])
    if ":" in marks[1:]:
        colon = len(marks) - 1 - marks[::-1].index(":")
        if before[colon - 1]["word"] and (colon == len(marks) - 2 or marks[colon + 2] in "[|"):  # name: type
            names.insert(0, marks[colon - 1])
    return max(names, key=name_score, default=None)


def definitions(text: str, start: int, end: int) -> Iterator[Definition]:
    recent: list[re.Match] = []  # of the statement so far; longer ones are not names with types
    for m in LEXEME.finditer(text, start, end):
        mark = m[0]
        if m["tag"]:
            yield from tagged(text, m, end)
            yield from definitions(text, m.start() + 1, m.end())
        elif m["string"]:
            a, b = content(m)
            if ("=" in m[0] or ":" in m[0]) and b - a >= SHORTEST:
                yield from definitions(text, a, b)
            if recent and recent[-1][0] == "(" and len(recent) > 1 and re.match("set|with", recent[-2][0].rpartition(".")[2]):
                yield Definition(recent[-2][0], [(a, b)], [])  # setName("..."); with ("name", "...") this is the name
        elif mark in ("=", ":", ":=", "=>"):
            name = target(text, recent) if mark != ":" else target(text, recent[-1:])
            if name:
                found = block(text, m.end(), end) if mark == ":" else None
                set_to = Definition(name, [found], []) if found else value(text, name, m.end(), end)
                if mark != ":" or not is_type(text, set_to, end):
                    yield set_to
        elif mark == "," and len(recent) > 1 and recent[-1]["string"] and recent[-2][0] == "(":
            yield value(text, text[slice(*content(recent[-1]))], m.end(), end)
        if m["line"] or mark in (",", ";", "{", "}"):
            recent.clear()
        else:
            recent.append(m)
            if len(recent) > 32:
                del recent[:-8]


def is_type(text: str, set_to: Definition, end: int) -> bool:
    """Whether ``name: word`` goes on with ``= value``, so that the word is a type."""
    return bool(set_to.uses) and bool(set_to.literals) and bool(TYPE.match(text, set_to.literals[0][1], end))


def assigned_literals(text: str) -> Iterator[tuple[int, int]]:
    """Spans of literals that reach a sensitive name, directly or through constants. A joined string gives a span per part."""
    found = list(definitions(text, 0, len(text)))
    by_name: dict[str, list[int]] = {}
    for i, d in enumerate(found):
        by_name.setdefault(d.name, []).append(i)
    scores = [name_score(d.name) for d in found]
    reached = [False] * len(found)
    for i in sorted(range(len(found)), key=lambda i: -scores[i]):  # the most sensitive name reaches its constants first
        open_ = [i] if scores[i] else []
        while open_:
            at = open_.pop()
            if reached[at]:
                continue
            reached[at], scores[at] = True, scores[i]
            for used in found[at].uses:
                open_ += by_name.pop(used, ())
    names = {d.name for d in found}
    for d, score in zip(found, scores, strict=True):
        literals = [span for span in d.literals if text[slice(*span)].strip("${}") not in names or not d.uses]
        if score and score + literal_score("".join(text[slice(*span)] for span in literals)) >= ENOUGH:
            yield from literals
