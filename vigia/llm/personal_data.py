"""Personal data in texts, including disguised addresses and numbers.

E-mail and IP addresses, card and phone numbers are found in the text as it
stands. Then small transducers rewrite what people disguise them with:
look-alike letters from other scripts, digits spelled as words (all of them or
some among others), and ``at`` and ``dot``, also in brackets, in place of the
signs. Each rewriting keeps a map of places, so an
identifier found in the rewritten text is reported where it stands in the
source.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.llm.frames import id_and_text, read_documents

KINDS = ("email", "ip", "card", "phone")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Letters of other scripts that look like these Latin ones.
LOOKALIKES = {
    "а": "a", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "ո": "n", "о": "o", "р": "p", "ѕ": "s", "х": "x", "у": "y",
    "А": "A", "В": "B", "С": "C", "Е": "E", "Н": "H", "І": "I", "К": "K", "М": "M", "О": "O", "Р": "P", "Т": "T", "Х": "X",
    "α": "a", "ι": "i", "ν": "v", "ο": "o", "ρ": "p", "Α": "A", "Β": "B", "Ε": "E", "Η": "H", "Ι": "I", "Κ": "K", "Μ": "M", "Ν": "N", "Ο": "O", "Ρ": "P", "Τ": "T", "Χ": "X",
}
# Digits as spelled in English, German, French and Spanish, then signs.
SPELLED_DIGITS = {
    "zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9",
    "null": "0", "eins": "1", "zwei": "2", "drei": "3", "vier": "4", "fünf": "5", "sechs": "6", "sieben": "7", "acht": "8", "neun": "9",
    "zéro": "0", "un": "1", "deux": "2", "trois": "3", "quatre": "4", "cinq": "5", "sept": "7", "huit": "8", "neuf": "9",
    "cero": "0", "uno": "1", "dos": "2", "tres": "3", "cuatro": "4", "cinco": "5", "seis": "6", "siete": "7", "ocho": "8", "nueve": "9",
    "plus": "+", "dot": ".", "point": ".", "punkt": ".", "punto": ".",
}
_DIGIT_WORD = "|".join(sorted(SPELLED_DIGITS, key=len, reverse=True))
SPELLED_RUN = re.compile(rf"(?i)\b(?:{_DIGIT_WORD}|[0-9]+)(?:[ ,-]+(?:{_DIGIT_WORD}|[0-9]+)\b){{3,}}")
SPELLED_ITEM = re.compile(rf"(?i){_DIGIT_WORD}|[0-9]+")
_DIGIT_ONLY = "|".join(sorted((w for w, d in SPELLED_DIGITS.items() if d.isdigit()), key=len, reverse=True))
_NUMBER_DOT = r"\s*+[\[({<]\s*+(?:dot|punkt|point|punto|\.)\s*+[\])}>]\s*+|\s++(?:dot|punkt|point|punto)\s++"
# Numbers of which some digits or dots are disguised; the parts are one item or what stands between two.
MIXED_RUN = re.compile(rf"(?i)\b(?:plus[ -]+)?(?:{_DIGIT_ONLY}|[0-9]+)\b(?:(?:{_NUMBER_DOT}|[ -]|\.)(?:{_DIGIT_ONLY}|[0-9]+)\b)+")
MIXED_PART = re.compile(rf"(?i)(?P<dot>{_NUMBER_DOT})|(?P<plus>plus[ -]+)|(?P<word>{_DIGIT_ONLY})|(?P<number>[0-9]+)")
# A sign takes the white space around it; none starts inside white space, so long white space is read once.
AT_SIGN = r"(?:(?<!\s)\s*+[\[({<]\s*+(?:at|@|arroba)\s*+[\])}>]\s*+|(?<!\s)\s++(?:at|arroba)\s++)"
DOT_SIGN = r"(?:(?<!\s)\s*+[\[({<]\s*+(?:dot|punkt|point|punto|\.)\s*+[\])}>]\s*+|(?<!\s)\s++(?:dot|punkt|punto)\s++)"
_DOMAIN_REST = rf"[A-Za-z0-9-]++(?:(?:\.|{DOT_SIGN})[A-Za-z0-9-]++)++"
DISGUISED_LOCAL = re.compile(rf"(?i)[A-Za-z0-9_%+-]++(?:(?:\.|{DOT_SIGN})[A-Za-z0-9_%+-]++)*+")
DISGUISED_DOMAIN = re.compile(rf"(?i)(?P<at>{AT_SIGN}|@){_DOMAIN_REST}")
# Last parts of domains that are no common words. After an ``at`` without brackets, a written dot may just end a sentence.
DOMAIN_ENDS = frozenset("com net org edu gov info biz io br ch eu fr mx nl pt uk".split())
WORD = re.compile(r"[^\W\d_]+")
SIGN_WORDS = frozenset(("at", "arroba", "dot", "punkt", "punto", "point"))
BRACKETED_SIGN = re.compile(r"[\[({<]\s*[.@]\s*[\])}>]")
EMAIL_SIGN = re.compile(rf"(?i)({AT_SIGN})|{DOT_SIGN}")

Span = tuple[int, int, int]


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """(start, kind, end) of identifiers written plainly, leftmost first within a kind."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        if domain := DOMAIN.match(text, at):
            start = at
            while start > free and text[start - 1] in LOCAL_PART:
                start -= 1
            if start < at:
                free = domain.end()
                found.append((start, 0, free))
        at = text.find("@", at + 1)
    for m in ADDRESS.finditer(text):
        if all(len(p) <= 3 and int(p) <= 255 for p in (part.lstrip("0") or "0" for part in m[0].split("."))):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return found


def _plain_letter(char: str) -> str:
    """The ASCII character that ``char`` looks like, or itself."""
    if char in LOOKALIKES:
        return LOOKALIKES[char]
    if char.isascii() or unicodedata.decomposition(char)[:1] != "<":
        return char
    same = unicodedata.normalize("NFKC", char)
    return same if len(same) == 1 and same.isascii() else char


class Places:
    """Spans (start, end, ...) that lie apart from each other."""

    def __init__(self, spans: Iterable[tuple]):
        ordered = sorted((s[0], s[1]) for s in spans)
        self.starts, self.ends = [s[0] for s in ordered], [s[1] for s in ordered]

    def meet(self, start: int, end: int) -> bool:
        """Whether any of them overlaps the given span."""
        before = bisect_left(self.starts, end)
        return before > 0 and self.ends[before - 1] > start


def _email_changes(text: str) -> list[tuple[int, int, str]]:
    """The disguised signs of e-mail addresses."""
    changes, at = [], 0
    while local := DISGUISED_LOCAL.search(text, at):
        at = local.end()
        domain = DISGUISED_DOMAIN.match(text, at)
        if not domain:
            continue
        at = domain.end()
        signs = list(EMAIL_SIGN.finditer(text, local.start(), at))
        bare = domain["at"].strip().isalpha()
        if bare and signs[-1].start() <= local.end() and text[:at].rpartition(".")[2].lower() not in DOMAIN_ENDS:
            continue
        changes += [(s.start(), s.end(), "@" if s[1] else ".") for s in signs]
    return changes


def _rewritings(text: str) -> list[tuple[int, int, str]]:
    """Places to replace, in order and apart from each other."""
    changes, words = [], WORD.findall(text.lower())
    signs = not SIGN_WORDS.isdisjoint(words) or BRACKETED_SIGN.search(text)
    if signs and DISGUISED_DOMAIN.search(text):
        changes += _email_changes(text)
    spelled = sum(map(SPELLED_DIGITS.__contains__, words))
    taken = Places(changes)
    for m in SPELLED_RUN.finditer(text) if spelled >= 3 else ():
        if taken.meet(m.start(), m.end()):
            continue
        digits = "".join(SPELLED_DIGITS.get(x[0].lower(), x[0]) for x in SPELLED_ITEM.finditer(m[0]))
        if len(WORD.findall(m[0])) >= 3:
            changes.append((m.start(), m.end(), digits))
    if spelled or signs:
        taken = Places(changes)
        for m in MIXED_RUN.finditer(text):
            if not taken.meet(m.start(), m.end()):
                changes += _mixed_changes(text, m.start(), m.end())
    return sorted(changes)


def _mixed_changes(text: str, start: int, end: int) -> list[tuple[int, int, str]]:
    """Rewrite the disguised parts of a number; single digits next to a spelled one join it."""
    parts, changes = list(MIXED_PART.finditer(text, start, end)), []
    for part, after in zip(parts, [*parts[1:], None], strict=True):
        if part["dot"]:
            changes.append((part.start(), part.end(), "."))
        elif part["plus"]:
            changes.append((part.start(), part.end(), "+"))
        else:
            single = after and not after["dot"] and len(part["number"] or "1") == len(after["number"] or "1") == 1
            joins = single and (part["word"] or after["word"]) and text[part.end()] != "."
            if part["word"] or joins:
                changes.append((part.start(), after.start() if joins else part.end(), SPELLED_DIGITS.get(part[0].lower(), part[0])))
    return changes


def disguised_spans(text: str) -> list[Span]:
    """(start, kind, end) in ``text`` of identifiers that show only after rewriting."""
    letters = text
    if not text.isascii():
        odd = {c: p for c in set(text) if (p := _plain_letter(c)) != c}
        if odd:
            letters = text.translate(str.maketrans(odd))
    changes = _rewritings(letters)
    if not changes and letters is text:
        return []
    parts, new_starts, old_starts, old, new = [], [0], [0], 0, 0
    for start, end, value in changes:
        parts += [letters[old:start], value]
        new += start - old
        new_starts += [new, new + len(value)]
        old_starts += [start, end]
        new, old = new + len(value), end
    parts.append(letters[old:])

    def source(place: int, is_end: bool) -> int:
        k = bisect_right(new_starts, place - is_end) - 1
        if k % 2:  # inside a replaced place, all of which belongs to the identifier
            return old_starts[k + 1] if is_end else old_starts[k]
        return old_starts[k] + place - new_starts[k]

    return [(source(a, False), kind, source(b, True)) for a, kind, b in plain_spans("".join(parts))]


def personal_data(docs: DataFrame) -> DataFrame:
    """Find personal data in every text.

    Returns ``doc_id`` and ``spans``, an array of (start, kind, end, plain)
    ordered by start, then kind: places count code points, ends are exclusive,
    ``kind`` is a position in ``KINDS``. Disguised identifiers (not ``plain``)
    are added where no plain one of their kind stands. Null and empty texts
    have no spans; repeated rows and null ids are scanned like others; other
    columns are ignored.
    """

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text in frame["text"]:
                plain = plain_spans(text)
                held = [Places((a, b) for a, k, b in plain if k == kind) for kind in range(len(KINDS))]
                more = [(a, k, b) for a, k, b in disguised_spans(text) if not held[k].meet(a, b)]
                spans = sorted([(*s, True) for s in plain] + [(*s, False) for s in more])
                rows.append([dict(zip(("start", "kind", "end", "plain"), s, strict=True)) for s in spans])
            yield pd.DataFrame({"doc_id": frame["doc_id"], "spans": rows})

    return id_and_text(docs).mapInPandas(scan, "doc_id bigint, spans array<struct<start:int,kind:int,end:int,plain:boolean>>")


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def run_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts and a digest of the plain spans, and all spans."""
    count = lambda kind: F.size(F.filter("spans", lambda s: s["plain"] & (s["kind"] == kind))).cast("bigint")
    return personal_data(read_documents(spark, folder)).select(
        "doc_id",
        *[count(k).alias(f"n_{name}") for k, name in enumerate(KINDS)],
        F.sha2(_listed(F.filter("spans", lambda s: s["plain"])), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )
