"""Find e-mail addresses, IP addresses, card numbers and phone numbers in whole texts, and mask them.

Exact patterns find the usual forms. A linear-chain conditional random field
over word shapes adds the forms that the patterns miss: national phone numbers,
written-out addresses (``ann (at) example.org``) and the like. It is trained
from a small labelled table and decodes only the stretches of a text around
words with digits or an at sign: it has no features elsewhere.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm import crf

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_NUMBER = re.compile(r"[0-9]+")
_IP = re.compile(r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[^0-9]+")
# Latin letters, digits and the marks of addresses and numbers, with closing marks; or a run of another script.
_SIGN = r"A-Za-z0-9\u00C0-\u024F@._%+()\[\]$#-"
_WORD = re.compile(rf"(?:[{_SIGN}]|(?<=[0-9])/(?=[0-9]))+[,;:!?]*|[^\x00-\x7F\u00C0-\u024F]+")
_NUMBER_FORM = re.compile(r"\+?\(?[0-9][0-9 ()./+-]*[0-9]")
REMEMBERED_WORDS, REMEMBERED_LENGTH = 200_000, 40
_CUE = re.compile(r"[0-9@]|[(\[] ?at ?[)\]]")


def luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            done = domain.end()
            yield start, done
        else:
            done = max(done, start)
        at = text.find("@", max(at + 1, done))


def pattern_spans(text: str | None) -> list[Span]:
    """(start, kind, end) of what the patterns find, leftmost and non-overlapping within each kind, sorted."""
    if not text:
        return []
    found = [(s, 0, e) for s, e in _emails(text)]
    ip_done = card_done = 0
    for number in _NUMBER.finditer(text):
        start = number.start()
        if start >= ip_done and (m := _IP.match(text, start)):
            ip_done = m.end()
            if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split(".")):
                found.append((start, 1, ip_done))
        if start >= card_done and (m := _CARD.match(text, start)):
            card_done = m.end()
            digits = _DIGITS.sub("", m[0])
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append((start, 2, card_done))
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_DIGITS.sub("", m[0])) <= 15]
    return sorted(found)


# Made-up forms for training: 9 stands for a digit, a for a letter. Parts in braces are personal data.
_PERSONAL = {
    "email": ["{aaaa (at) aaaaaa.aaa}", "{aaa.aaaa [at] aaaa.aa}", "{aaaaa99 (at) aaaa (dot) aaa}", "{aaaa.aaa99@aaaaa}",
              "{aa.aaaa.99@aaaa9.aaaaaaa.aaa}", "{aaaa @ aaaaaa.aaa}"],
    "ip": ["{99.99.99.99}", "{99.199.19.119}", "{119.19.9.19}:9999"],
    "card": ["{9999 9999 9999 9999}", "{9999-9999-9999-9999}", "{9999999999999999}", "{9999 999999 99999}"],
    "phone": ["{(999) 999-9999}", "{999-999-9999}", "{999.999.9999}", "{9999 999 9999}", "{+99 99 9999 9999}", "{+9 (999) 999-9999}",
              "{0999/9999999}", "tel. {0999 999999}"],
}
_HARMLESS = ["9999", "9.9", "99%", "$9,999.99", "9999-99-99", "99:99", "99/99/9999", "99 999", "999 999 999", "9 9 9 9", "aaaa99",
             "AAAA9AA99AAA9AA9AAAA", "aaaaa=9a9a99aa9a9a", '"9a99aa99a9a9aa9999a9"', "@aaaaaa", "99-99", "9.", "a9", "999-9-99-999999-9",
             "9999999", "v9.99.9", "9999, 9999, 9999", "aaa@", "99 aaa 9999", "#999999", "9e99", "999999999999999999999999"]


def example_table(rows: int = 500, seed: int = 5) -> list[tuple[str, list[Span]]]:
    """Made-up labelled texts: the forms above between invented words."""
    pick = random.Random(seed)
    letter = lambda: pick.choice("abcdefghijklmnoprstuvwz")
    word = lambda: "".join(letter() for _ in range(pick.randint(2, 9))) + pick.choice(["", "", "", ",", "."])
    fill = lambda form: re.sub("[9aA]", lambda m: {"9": str(pick.randint(0, 9)), "a": letter(), "A": letter().upper()}[m[0]], form)
    forms = [(k, f) for k, fs in enumerate(_PERSONAL.values()) for f in fs]
    table = []
    for i in range(rows):
        text, spans = "", []
        for _ in range(pick.randint(1, 3)):
            text += " ".join(word() for _ in range(pick.randint(0, 4))) + " "
            kind, form = forms[i % len(forms)] if pick.random() < 0.5 else (None, pick.choice(_HARMLESS))
            before, _, rest = form.partition("{")
            inside, _, after = rest.partition("}")
            text += fill(before) if kind is None else before
            if kind is not None:
                filled = re.sub(r"\((at|dot)\)|\[at\]|[9a]", lambda m: m[0] if len(m[0]) > 1 else fill(m[0]), inside)
                spans.append((len(text), kind, len(text) + len(filled)))
                text += filled + fill(after)
            text += pick.choice([" ", ". ", ", "])
        table.append((text + word(), spans))
    return table


def shape(word: str) -> str:
    """Digits as 9, each kind of letter run as one x or X, marks as they are; twenty digits stand for more."""
    if (plain := word.strip(".,;:!?")) in ("(at)", "[at]", "(dot)", "@"):
        return plain
    return re.sub(r"9{20,}", "9" * 20, re.sub(r"x+", "x", re.sub(r"X+", "X", "".join(
        "9" if c.isdecimal() else "X" if c.isupper() else "x" if c.isalpha() else c for c in plain))))


def _facts(word: str) -> tuple[str, ...]:
    form = shape(word)
    digits = sum(c == "9" for c in form)
    return (f"shape {form}", f"digits {digits}", f"signs {''.join(sorted(set(form) - set('9xX')))}",
            f"end {word[-1] if not word[-1].isalnum() else ''}")


@dataclass
class PersonalDataModel:
    """Feature numbers by fact, and the field's weights. Tag 0 is no personal data; each kind has a first and a further tag."""

    numbers: dict[str, int]
    weights: np.ndarray
    steps: np.ndarray

    def features(self, words: list[str], known: dict[str, tuple]) -> np.ndarray:
        return _slots(words, self.numbers, known)


def _slots(words: list[str], numbers: dict[str, int], known: dict[str, tuple]) -> np.ndarray:
    """Feature numbers of each word: its own facts and those of the words beside it."""
    none = len(numbers)
    rows = []
    for word in words:
        row = known.get(word)
        if row is None:
            facts = _facts(word)
            row = tuple([numbers.get(f"{side} {f}", none) for f in facts] for side in ("own", "next", "last"))
            if len(word) <= REMEMBERED_LENGTH:
                known[word] = row
        rows.append(row)
    edge = [none] * 4
    return np.array([own + (rows[i + 1][1] if i + 1 < len(rows) else edge) + (rows[i - 1][2] if i else edge)
                     for i, (own, _, _) in enumerate(rows)], dtype=np.int64).reshape(-1, 12)


def _stretches(text: str) -> Iterator[list[re.Match]]:
    """The words with digits or at signs, with two words before and after; stretches that touch are one."""
    words = list(_WORD.finditer(text))
    starts = [m.start() for m in words]
    near, last = [], -1
    for cue in _CUE.finditer(text):
        i = bisect_right(starts, cue.start()) - 1
        if i + 2 > last:
            near.extend(range(max(last + 1, i - 2), min(len(words), i + 3)))
            last = near[-1]
    start = 0
    for i in range(1, len(near) + 1):
        if i == len(near) or near[i] != near[i - 1] + 1:
            yield [words[j] for j in near[start:i]]
            start = i


def fit_personal_data(table: list[tuple[str, list[Span]]] | None = None) -> PersonalDataModel:
    """Train on labelled texts with (start, kind number, end) spans; by default the example table."""
    sequences, tags = [], []
    for text, spans in table or example_table():
        for stretch in _stretches(text):
            row = []
            for m in stretch:
                hit = next(((s, k) for s, k, e in spans if s < m.end() and m.start() < e), None)
                row.append(0 if hit is None else 1 + 2 * hit[1] + (m.start() > hit[0]))
            sequences.append([m[0] for m in stretch])
            tags.append(np.array(row))
    facts = {f"{side} {f}" for words in sequences for w in words for f in _facts(w) for side in ("own", "next", "last")}
    numbers = {f: i for i, f in enumerate(sorted(facts))}
    known: dict[str, tuple] = {}
    weights, steps = crf.fit([_slots(w, numbers, known) for w in sequences], tags, len(numbers), 1 + 2 * len(KINDS))
    return PersonalDataModel(numbers, weights, steps)


def _trimmed(kind: int, text: str, start: int, end: int) -> tuple[int, str]:
    """Where the span begins without the marks around it, and what it holds: of a number, its digits and their signs only."""
    found = text[start:end]
    if kind == 0:
        start += len(found) - len(found.lstrip("\"'<,;:"))
        return start, found.strip("\"'<>,;:.!?")
    number = max(_NUMBER_FORM.finditer(found), key=lambda m: len(m[0]), default=None)
    return (start + number.start(), number[0]) if number else (start, "")


def _plausible(kind: int, found: str) -> bool:
    digits = _DIGITS.sub("", found)
    if kind == 0:
        return ("@" in found or "at" in found) and sum(c.isalpha() for c in found) > 3
    if kind == 1:
        return bool(_IP.fullmatch(found)) and all(int(p) < 256 for p in found.split("."))
    return 12 <= len(digits) <= 19 and luhn(digits) if kind == 2 else 9 <= len(digits) <= 15


def find_spans(texts: list[str | None], model: PersonalDataModel, known: dict[str, tuple]) -> list[tuple[list[Span], list[Span]]]:
    """For each text the spans of the patterns, and all spans: those and what the field adds beside them."""
    base = [pattern_spans(t) for t in texts]
    stretches = [(i, s) for i, t in enumerate(texts) if t and _CUE.search(t) for s in _stretches(t)]
    tagged = crf.viterbi([model.features([m[0] for m in s], known) for _, s in stretches], model.weights, model.steps)
    added: list[list[Span]] = [[] for _ in texts]
    for (i, stretch), tags in zip(stretches, tagged, strict=True):
        start = 0
        while start < len(tags):
            end = start + 1
            if tags[start]:
                kind = (int(tags[start]) - 1) // 2
                while end < len(tags) and tags[end] == 2 + 2 * kind:
                    end += 1
                at, found = _trimmed(kind, texts[i], stretch[start].start(), stretch[end - 1].end())
                if _plausible(kind, found) and all(e <= at or s >= at + len(found) for s, _, e in base[i]):
                    added[i].append((at, kind, at + len(found)))
            start = end
    return [(b, sorted(b + a)) for b, a in zip(base, added, strict=True)]


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in spans)


def find_personal_data(docs: DataFrame, model: PersonalDataModel | None = None) -> DataFrame:
    """(doc_id, n_email, n_ip, n_card, n_phone, base_spans, spans) for every row.

    Spans read ``kind:start:end`` in code points, end exclusive, by start. The
    counts and ``base_spans`` are of what the patterns find; ``spans`` has
    these and what the model adds. Null and empty texts have none.
    """
    model = model or fit_personal_data()

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, tuple] = {}
        for pdf in batches:
            if len(known) > REMEMBERED_WORDS:
                known.clear()
            found = find_spans(list(pdf["text"]), model, known)
            out = {"doc_id": pdf["doc_id"]}
            for k, kind in enumerate(KINDS):
                out[f"n_{kind}"] = [sum(x[1] == k for x in base) for base, _ in found]
            yield pd.DataFrame(out | {"base_spans": [_listed(b) for b, _ in found], "spans": [_listed(a) for _, a in found]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return docs.select("doc_id", "text").mapInPandas(find, f"doc_id {kind}, {counts}, base_spans string, spans string")


def mask_personal_data(docs: DataFrame, model: PersonalDataModel | None = None) -> DataFrame:
    """``docs`` with each span in ``text`` replaced by its kind, as ``[EMAIL]``; overlapping spans become one."""
    model = model or fit_personal_data()

    def mask(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, tuple] = {}
        for texts in batches:
            if len(known) > REMEMBERED_WORDS:
                known.clear()
            out = []
            for text, (_, spans) in zip(texts, find_spans(list(texts), model, known), strict=True):
                parts, done = [], 0
                for start, kind, end in spans:
                    if start >= done:
                        parts += [text[done:start], f"[{KINDS[kind].upper()}]"]
                    done = max(done, end)
                out.append("".join(parts) + text[done:] if spans else text)
            yield pd.Series(out, dtype=object)

    return docs.withColumn("text", F.pandas_udf(mask, "string")("text"))
