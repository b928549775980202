"""Finding personal data: e-mail and IP addresses, card and phone numbers.

Strict formats are always reported. Beyond them, loose generators propose
overlapping candidates in other spellings; boosted trees judge these by format
and context, and those above a calibrated threshold are reported too. The trees
learn from the corpus itself. Strict spans, rewritten into loose spellings and
announced as what they are, are the positive examples. In their place, numbers
and phrases of the same look that are nobody's data (book numbers, sums,
coordinates, scores, part numbers, dates) are the negative ones.
"""

from __future__ import annotations

import random
import re
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .boosting import BoostedTrees
from .textmap import map_texts

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, number of the kind, end

LOCAL_SIGNS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
ANYTHING = re.compile(r"[0-9@]")
ANYTHING_LOOSE = re.compile(r"[0-9@]|[(\[]at[)\]]")

SAMPLE_DOCS = 20_000
SAMPLE_CANDIDATES = 12_000
PRECISION = 0.98  # on held-out candidates, at the chosen threshold
# Loose spellings: other separators, spelled-out signs, missing prefixes.
LOOSE = (
    re.compile(r"(?<![\w.%+-])[\w.%+-]{1,64}(?:@| ?[(\[]at[)\]] ?)[\w-]{1,63}"
               r"(?:(?:\.| ?[(\[]dot[)\]] ?)[\w-]{1,63}){1,8}"),
    re.compile(r"(?<![\w.])[0-9]{1,3}(?:(?:\.| ?[(\[]dot[)\]] ?)[0-9]{1,3}){3}(?![\w.]*[0-9])"),
    re.compile(r"(?<![\w.])[0-9]+(?:[ ./_\u00a0-]{1,2}[0-9]+)*(?!\w)"),
    re.compile(r"(?<![\w.])(?:\+|00)?[0-9(][0-9 ()./\u00a0-]{6,20}[0-9](?!\w)"),
)
CUES = tuple(re.compile(p, re.I) for p in (
    r"mail|contact|write", r"\bip\b|host|server|address", r"card|visa|credit|payment",
    r"phone|call|tel|mobile|fax"))
CUE_WORDS = (("mail", "contact", "write to"), ("ip", "host", "server"), ("card", "visa", "credit card"),
             ("phone", "call", "tel.", "mobile"))
# Ways to group phone numbers: what comes first, then the sizes of the groups.
PHONE_GROUPS = (("", (3, 3, 4)), ("", (3, 4)), ("0", (1, 2, 2, 2, 2)), ("0", (2, 4, 4)), ("0", (3, 7)),
                ("00", (2, 2, 4, 4)), ("00", (2, 3, 3, 3)), ("00", (1, 3, 3, 4)))
OTHER_CUES = re.compile(r"isbn|order|part|item|code|version|section|score|sum|total|worth|paid|"
                        r"position|located|coordinates|article|invoice|[$\u20ac\u00a3#]", re.I)
DATE = re.compile(r"(?:19|20)[0-9]{2}[ ./-]?[01]?[0-9][ ./-]?[0-3]?[0-9](?![0-9])"
                  r"|[0-3]?[0-9][ ./-][01]?[0-9][ ./-](?:19|20)[0-9]{2}(?![0-9])")
CONTEXT_CHARS = 40


def luhn(digits: str) -> bool:
    """Whether the digits' check sum is right."""
    twice = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)
    ones = sum(map(int, digits[-1::-2]))
    return (ones + sum(twice[int(d)] for d in digits[-2::-2])) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> list[Span]:
    """Every @ whose local part and domain are whole; parts never overlap."""
    out, done = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_SIGNS:
            start -= 1
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            done = found.end()
            out.append((start, 0, done))
        at = text.find("@", at + 1)
    return out


def _addresses(text: str) -> list[Span]:
    """Four numbers up to 255 joined by dots; longer chains are read four at a time."""
    out = []
    for found in DOTTED.finditer(text):
        parts, start = found[0].split("."), found.start()
        for i in range(0, len(parts) - 3, 4):
            four = parts[i:i + 4]
            end = start + sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in four):
                out.append((start, 1, end))
            start = end + 1
    return out


def strict_spans(text: str) -> list[Span]:
    """All spans in strict formats, by start and kind; those of one kind never overlap."""
    if not ANYTHING.search(text):
        return []
    spans = _emails(text) + _addresses(text)
    for found in DIGITS.finditer(text):
        digits = _digits(found[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            spans.append((found.start(), 2, found.end()))
    for found in PHONE.finditer(text):
        if 9 <= len(_digits(found[0])) <= 15:
            spans.append((found.start(), 3, found.end()))
    return sorted(spans)


def _cards(text: str, found: re.Match) -> list[Span]:
    """Every stretch of a chain of numbers that could be a card number; they may overlap."""
    groups = [(m.start(), m.end()) for m in re.finditer("[0-9]+", found[0])]
    out = []
    for i, (start, _) in enumerate(groups):
        digits = ""
        for a, b in groups[i:]:
            digits += found[0][a:b]
            if len(digits) > 19:
                break
            if len(digits) >= 12 and luhn(digits):
                out.append((found.start() + start, 2, found.start() + b))
    return out


def candidates(text: str) -> list[Span]:
    """Loosely matching spans of all kinds whose numbers are possible; they may overlap."""
    if not ANYTHING_LOOSE.search(text):
        return []
    out = []
    for kind, loose in enumerate(LOOSE):
        for found in loose.finditer(text):
            if kind == 2:
                out += _cards(text, found) if len(found[0]) >= 12 else []
            elif _possible(found[0], kind):
                out.append((found.start(), kind, found.end()))
    return sorted(out)


def _possible(inside: str, kind: int) -> bool:
    if kind == 0:
        return any(c.isalpha() for c in inside.rpartition("." if "." in inside else "dot")[2])
    if kind == 1:
        return all(int(g) <= 255 for g in re.findall("[0-9]+", inside))
    return 9 <= len(_digits(inside)) <= 15


def features(text: str, span: Span) -> list[float]:
    """Format and context of a candidate."""
    start, kind, end = span
    inside, digits = text[start:end], _digits(text[start:end])
    before = text[max(0, start - CONTEXT_CHARS):start]
    sizes = [len(g) for g in re.findall("[0-9]+", inside)] or [0]
    last_word = re.split(r"[. )\]]", inside)[-1]
    return [kind == 0, kind == 1, kind == 2, kind == 3, len(inside), len(digits), len(sizes),
            max(sizes), min(sizes), sizes[0], sizes[-1], sum(n == 3 for n in sizes[1:]) == len(sizes) - 1,
            sum(n == 4 for n in sizes), sum(n == 2 for n in sizes), inside[0] == "+", inside[:1] == "0",
            "(" in inside, len(re.findall(r"[.]|dot", inside)), inside.count(" "), inside.count("-"),
            digits[:3] in ("978", "979"), bool(DATE.match(inside)), last_word[:1].isupper(), len(last_word),
            bool(CUES[kind].search(before)), bool(OTHER_CUES.search(before)),
            before[-1:].isspace() or not before, text[end:end + 1].isspace() or end == len(text),
            bool(re.match(r"[ ./-]?[0-9]", text[end:end + 2])), bool(re.search(r"[0-9][ ./-]?$", before))]


def loose_spellings(span: str, kind: int) -> list[str]:
    """Other ways in which people write a strict span."""
    if kind == 0:
        name, domain = span.split("@", 1)
        return [f"{name} (at) {domain.replace('.', ' (dot) ')}", f"{name}[at]{domain}",
                f"{name} (at) {domain}"]
    if kind == 1:
        return [span.replace(".", " (dot) "), span.replace(".", "[dot]")]
    if kind == 2:
        digits = _digits(span)
        groups = [digits[i:i + 4] for i in range(0, len(digits), 4)]
        return [digits, *(sign.join(groups) for sign in " -./_")]
    number = span.lstrip("+")
    plain = re.sub("[^0-9]+", " ", number)
    out = [number, "00" + number, plain, *(plain.replace(" ", sign) for sign in ("", ".", "/", "-"))]
    digits = (_digits(number) * 2)[:14]
    for start, sizes in PHONE_GROUPS:
        ends = np.cumsum(sizes).tolist()
        out.append(" ".join([start + digits[:ends[0]], *(digits[a:b] for a, b in zip(ends, ends[1:]))]))
    return out


def lookalikes(chosen: random.Random, span: str, kind: int) -> list[tuple[str, str]]:
    """Phrases that look like personal data of a kind but are not, each with a word before it."""
    def number(size: int) -> str:
        return str(chosen.randint(10 ** (size - 1), 10 ** size - 1))

    if kind == 0:  # a sentence ends and the next one begins without a blank
        name, place = span.split("@", 1)
        place = place.rpartition(".")[0]
        return [("we met", f"{name}{at}{place}.{word}") for at, word in (
            (" (at) ", "Then"), (" (at) ", "It"), ("[at]", "Nobody"))]
    if kind == 1:
        return [(w, " (dot) ".join(number(1) for _ in range(4))) for w in ("section", "version")]
    if kind == 2:
        def checked(digits: str) -> str:
            return next(digits + d for d in "0123456789" if luhn(digits + d))
        codes = [checked(number(size)) for size in (12, 13, 15, 17)]
        cuts = [sorted(chosen.sample(range(1, len(c)), 3)) for c in codes]
        return [(w, "-".join(c[a:b] for a, b in zip([0, *cut], [*cut, None])))
                for w, c, cut in zip(("part", "article", "code", "invoice"), codes, cuts)]
    sums = " ".join([number(chosen.randint(1, 3)), *(chosen.choice(["000", number(3)]) for _ in range(3))])
    year = chosen.randint(1950, 2035)
    return [("ISBN", f"97{chosen.choice('89')}-{number(1)}-{number(2)}-{number(6)}-{number(1)}"),
            ("ISBN", f"97{chosen.choice('89')}-{number(1)}-{number(4)}-{number(4)}-{number(1)}"),
            ("worth", sums), ("total", sums.replace(" ", ".")),
            ("at", f"{number(2)}.{number(4)} {number(chosen.randint(1, 3))}.{number(4)}"),
            ("score", " ".join(f"{number(2)}-{number(2)}" for _ in range(chosen.randint(3, 4)))),
            ("on", f"{year}-{chosen.randint(10, 12)}-{chosen.randint(10, 28)} {chosen.randint(10, 23)}"),
            ("from", f"{year}-{year + 1} {year + 2}"), ("order", number(10)), ("", number(11)),
            ("part", f"{number(4)}.{number(4)}.{number(2)}.{number(2)}")]


def examples(text: str) -> list[list[float]]:
    """Label and features of what the strict spans of a text teach about loose spellings."""
    out = []
    for start, kind, end in strict_spans(text):
        chosen = random.Random(crc32(text[start:end].encode()))
        before, after = text[max(0, start - CONTEXT_CHARS):start], text[end:end + CONTEXT_CHARS]
        cue = chosen.choice(CUE_WORDS[kind])
        rows = [(1.0, cue, s) for s in loose_spellings(text[start:end], kind)]
        for word, phrase in lookalikes(chosen, text[start:end], kind):
            # Now and then the context misleads, and the format has to tell.
            rows.append((0.0, cue if chosen.random() < 0.3 and word not in ("order", "") else word, phrase))
        for label, word, phrase in rows:
            start_ = f"{before} {word} " if word else before
            span = (len(start_), kind, len(start_) + len(phrase))
            changed = start_ + phrase + after
            if span in candidates(changed):
                out.append([label, *map(float, features(changed, span))])
    return out


@dataclass(frozen=True)
class PersonalDataModel:
    """For each kind boosted trees and the score from which a candidate is reported."""

    judges: dict[int, tuple[BoostedTrees, float]] = field(default_factory=dict)

    def accepted(self, text: str, spans: list[Span]) -> list[Span]:
        """The spans that score high enough, those furthest above their threshold first."""
        out = []
        for kind, (trees, threshold) in self.judges.items():
            own = [s for s in spans if s[1] == kind]
            if own:
                scores = trees.score(np.array([features(text, s) for s in own], np.float64))
                out += [(threshold - score, s) for score, s in zip(scores, own) if score >= threshold]
        return [s for _, s in sorted(out)]


def fit_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      sample_docs: int = SAMPLE_DOCS, sample_candidates: int = SAMPLE_CANDIDATES
                      ) -> PersonalDataModel:
    """Learn from the examples in about ``sample_docs`` documents.

    A third of the examples is held out to find, for each kind, the lowest
    threshold with the wanted precision. A kind without enough examples of both
    sorts is reported in strict formats only.
    """
    share = min(1.0, sample_docs / max(docs.count(), 1))
    chosen = docs.filter(F.pmod(F.xxhash64(F.col(id_col), F.lit("sample")), F.lit(1_000_000))
                         < int(share * 1_000_000))

    def start():
        return lambda texts: [pa.array([examples(t) for t in texts],
                                       pa.list_(pa.list_(pa.float64())))]

    found = map_texts(chosen, start, "rows array<array<double>>", id_col, text_col)
    rows = found.select(F.explode("rows").alias("row")).orderBy(F.xxhash64("row"), "row").limit(
        sample_candidates).collect()
    table = np.array([r.row for r in rows]).reshape(len(rows), -1)
    judges = {}
    for kind in range(len(KINDS)) if rows else ():
        own = table[table[:, 1 + kind] == 1]
        if len(own) < 30 or len(np.unique(own[:, 0])) < 2:
            continue
        held = np.arange(len(own)) % 3 == 1
        trees = BoostedTrees.fit(own[~held, 1:], own[~held, 0])
        scores, right = trees.score(own[held, 1:]), own[held, 0]
        order = np.argsort(-scores, kind="stable")
        precise = np.cumsum(right[order]) >= PRECISION * np.arange(1, len(order) + 1)
        judges[kind] = trees, max(0.5, float(scores[order][precise].min(initial=1.0)))
    return PersonalDataModel(judges)


def find_personal_data(docs: DataFrame, model: PersonalDataModel, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Spans of personal data in every text: id, ``strict`` and ``added``.

    Both are lists of (kind, start, end) by start and kind, in code points, end
    exclusive. ``strict`` follows fixed formats; ``added`` holds what the model
    finds elsewhere, without overlaps. Whole texts are read. NULL and empty
    texts have no spans; repeated rows get equal spans; an empty table gives an
    empty result.
    """
    def start():
        def added(text: str, strict: list[Span]) -> list[Span]:
            taken = np.zeros(len(text) + 1, bool)
            for begin, _, end in strict:
                taken[begin:end] = True
            free = [s for s in candidates(text) if not taken[s[0]:s[2]].any()]
            out = []
            for span in model.accepted(text, free) if free else ():
                begin, _, end = span
                if not taken[begin:end].any():
                    taken[begin:end] = True
                    out.append(span)
            return sorted(out)

        def named(spans: list[Span]) -> list[dict]:
            return [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans]

        def work(texts: list[str]) -> list[pa.Array]:
            strict = [strict_spans(t) for t in texts]
            return [pa.array(map(named, strict), span_type),
                    pa.array([named(added(t, s)) for t, s in zip(texts, strict)], span_type)]
        return work

    span_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()),
                                    ("end", pa.int64())]))
    spans = "array<struct<kind: string, start: bigint, end: bigint>>"
    return map_texts(docs, start, f"strict {spans}, added {spans}", id_col, text_col)
