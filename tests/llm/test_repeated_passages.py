import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postlens.llm import repeated_passages
from postlens.llm.repeated_passages import remove_repeated
from postlens.llm.suffix_order import common, deep_shallow

SCHEMA = "doc_id long, text string, start string, segments string"


def plain(rows):
    """Count every 400-byte string."""
    data = {i: (t or "").encode() for i, t in rows}
    seen = Counter(d[p : p + 400] for d in data.values() for p in range(len(d) - 399))
    out = set()
    for i, d in data.items():
        gone = bytearray(len(d))
        for p in range(len(d) - 399):
            if seen[d[p : p + 400]] > 1:
                gone[p : p + 400] = b"\1" * 400
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.add((i, len(d), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(d, gone) if not g)).hexdigest()))
    return out


@pytest.mark.parametrize("most_segments", [256, 3])
def test_equals_counting_every_string(spark, monkeypatch, most_segments):
    monkeypatch.setattr(repeated_passages, "MOST_SEGMENTS", most_segments)
    pick = random.Random(most_segments)
    filler = lambda n: "".join(pick.choice("abcdeé \n") for _ in range(n))
    passages = [filler(n) for n in (330, 370, 390, 500, 900, 2500)]
    texts = [None, "", "short", "x" * 399, "y" * 400, "z" * 401, "ab" * 700, filler(1500)]
    texts += [texts[-1], texts[-1][:-1], texts[-1][5:] + "!"]
    for _ in range(40):
        parts = [filler(pick.choice([0, 1, 40, 700])) + pick.choice(passages)[pick.randint(0, 30) :] for _ in range(pick.randint(1, 3))]
        texts.append("".join(parts)[: -pick.randint(1, 30)])
    ids = pick.sample(range(-99, 999), len(texts))
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in zip(ids, texts, strict=True)], SCHEMA)
    got = remove_repeated(docs).drop("kept").collect()
    assert {tuple(r) for r in got} == plain(list(zip(ids, texts, strict=True))) and len(got) == len(texts)


def test_equal_strings_have_equal_anchors_across_parts(monkeypatch):
    monkeypatch.setattr(repeated_passages, "PART", 1000)
    pick = random.Random(3)
    text = "".join(pick.choice("abcd") for _ in range(7000)).encode()
    places = []
    for data in (text, b"e" * 123 + text[300:]):
        found = {}
        for anchors, _, starts, before, counts in repeated_passages.segments(np.frombuffer(data, dtype=np.uint8)):
            for anchor, start, ahead, n in zip(anchors, starts, before, counts, strict=True):
                found |= {int(start) + i: (int(anchor), int(ahead) - i) for i in range(n)}
        assert sorted(found) == list(range(len(data) - 399))
        places.append(found)
    assert all(places[0][p] == places[1][p - 300 + 123] for p in range(300, 6601))


@settings(max_examples=400, deadline=None)
@given(st.lists(st.text(alphabet="ab", max_size=40).map(lambda s: b"ab" + s.encode()), min_size=1, max_size=30))
def test_deep_shallow_sorts(strings):
    order, shared = deep_shallow(strings, 2)
    ordered = [strings[i] for i in order]
    assert ordered == sorted(strings) and sorted(order) == list(range(len(strings)))
    assert shared == [0] + [common(a, b) for a, b in zip(ordered, ordered[1:])]


def test_empty_table(spark):
    assert remove_repeated(spark.createDataFrame([], SCHEMA)).count() == 0
