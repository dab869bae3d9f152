import hashlib
import random

from postlens.llm.fingerprints import compare_with_edits

SCHEMA = "doc_id long, text string, bins string, next string"


def likeness(a, b):
    shingles = lambda t: {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := t.split()) else set()
    a, b = shingles(a), shingles(b)
    return len(a & b) / len(a | b) if a | b else 1.0


def test_edits_and_neighbours(spark):
    pick = random.Random(4)
    texts = [" ".join(f"w{pick.randint(0, 9**5)}é" for _ in range(pick.choice([3, 6, 40, 200, 2000]))) for _ in range(60)]
    texts += [None, "", "\t ", "one", texts[3], texts[3], texts[3] + " more", "word " * 30_000, texts[5]]
    rows = [(pick.randint(-9**9, 9**9) * 100 + i, t, "x", "y") for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in compare_with_edits(spark.createDataFrame(rows, SCHEMA)).collect()}
    rows.sort()
    assert len(got) == len(rows)
    prints, errors = {}, []
    for i, (doc_id, text, _, _) in enumerate(rows):
        text, after, row = text or "", rows[(i + 1) % len(rows)][1] or "", got[doc_id]
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        for t, p in ((text, row.fingerprint), (edited, row.edited_fingerprint)):
            assert prints.setdefault(" ".join(t.split()), p) == p and len(p) == (512 if t.split() else 0)
        errors += [row.near_edited - likeness(text, edited), row.near_next - likeness(text, after)]
    long_enough = [e for e in errors if abs(e) > 0.15]
    assert not long_enough and abs(sum(errors) / len(errors)) < 0.02


def test_small_tables(spark):
    assert compare_with_edits(spark.createDataFrame([], SCHEMA)).count() == 0
    (row,) = compare_with_edits(spark.createDataFrame([(7, "ab cd", "", "")], SCHEMA)).collect()
    assert row.near_next == 1.0 and row.edited_sha256 == hashlib.sha256(b"ab ab").hexdigest()
