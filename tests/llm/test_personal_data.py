"""The personal data in these texts is made up for the tests."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postlens.llm.personal_data import (
    KINDS, example_table, find_personal_data, find_spans, fit_personal_data, luhn, mask_personal_data, pattern_spans,
)


@pytest.fixture(scope="module")
def model():
    return fit_personal_data()


def plain_spans(text):
    """The definitions word for word, with slow backtracking patterns."""
    digits = lambda s: re.sub("[^0-9]", "", s)
    kinds = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(digits(s)) <= 19 and luhn(digits(s))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    ]
    return sorted((m.start(), k, m.end()) for k, (p, ok) in enumerate(kinds) for m in re.finditer(p, text) if ok(m[0]))


@settings(max_examples=1500, deadline=None)
@given(st.text(alphabet="a1205.@-+ ()_%é", max_size=40) | st.text(alphabet="0147 -.+", max_size=30))
def test_patterns_equal_their_definitions(text):
    assert pattern_spans(text) == plain_spans(text)


def test_long_runs_take_linear_time():
    for text in ("a" * 300_000, "1" * 300_000, "a@" * 100_000, "+1" * 100_000, "1." * 150_000, "9 " * 100_000):
        pattern_spans(text)


def test_held_out_examples(model):
    table = example_table(300, seed=99)
    found = find_spans([t for t, _ in table], model, {})
    right = wrong = missed = 0
    for (text, spans), (_, all_) in zip(table, found, strict=True):
        want = {(s, k, e) for s, k, e in spans if k in (0, 3)}
        got = {(s, k, e) for s, k, e in all_ if k in (0, 3)}
        right, wrong, missed = right + len(want & got), wrong + len(got - want), missed + len(want - got)
    assert right / (right + wrong) > 0.9 and right / (right + missed) > 0.9


def test_find_and_mask(spark, model):
    texts = [None, "", "call (415) 555-0132 or +1 (415) 555-0133, é ann.lee@mail.example.com 10.1.2.3 in 2024",
             "card 4539 1488 0343 6467. Version 4.0 of 12 May 2023", "plain words " * 4000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    rows = {r.doc_id: r for r in find_personal_data(docs, model).collect()}
    assert [tuple(rows[i][f"n_{k}"] for k in KINDS) for i in range(5)] == [(0,) * 4, (0,) * 4, (1, 1, 0, 1), (0, 0, 1, 0), (0,) * 4]
    assert rows[0].spans == rows[1].spans == rows[4].spans == "" and "phone:5:19," in rows[2].spans
    masked = {r.doc_id: r.text for r in mask_personal_data(docs, model).collect()}
    assert masked[2] == "call [PHONE] or [PHONE], é [EMAIL] [IP] in 2024"
    assert masked[3] == "card [CARD]. Version 4.0 of 12 May 2023" and (masked[0], masked[1], masked[4]) == (None, "", texts[4])
    assert find_personal_data(docs.where("false"), model).count() == mask_personal_data(docs.where("false"), model).count() == 0


def test_only_the_number_is_masked(spark):
    """Made-up phone numbers inside other text; the number of an item in an address is none."""
    texts = {
        "https://example.com/item/4155550132/details?page=2": "https://example.com/item/4155550132/details?page=2",
        '{"name":"ann","phone":"415-555-0132","age":7}': '{"name":"ann","phone":"[PHONE]","age":7}',
        "如果您有任何问题请随时拨打我们的电话415-555-0132我们会尽快回复您" * 3: "如果您有任何问题请随时拨打我们的电话[PHONE]我们会尽快回复您" * 3,
        "ы" * 800 + " (415) 555-0132 " + "ы" * 800: "ы" * 800 + " [PHONE] " + "ы" * 800,
    }
    docs = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    assert [r[0] for r in mask_personal_data(docs).collect()] == list(texts.values())
