import random
import re

import numpy as np
import pandas as pd

from postlens.llm.quality_rules import DecisionList, fit_rules, judge_quality, learn_rules
from postlens.llm.text_statistics import text_statistics

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    """The counts by definition, one window and one line after the other."""
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(inside), len(set(words)), max(map(words.count, words), default=0))


def odd_texts():
    pick = random.Random(3)
    texts = [None, "", " \n\t", " ", "one", "a b c d e f g h", "a b c d e f g h a b c d e f g h", "x " * 9, "é|é\n\né|é \né|é\r\n",
             "same line\nsame line\nother\nsame line", "long" * 50_000]
    return texts + [" ".join(pick.choice("ab") for _ in range(pick.randint(1, 60))) for _ in range(60)]


def test_counts_equal_their_definition(spark):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    rows = {r["doc_id"]: tuple(r)[1:9] for r in text_statistics(docs.coalesce(2)).collect()}
    assert rows == {i: plain(t) for i, t in enumerate(texts)}
    assert text_statistics(docs.where("false")).count() == 0


def test_rules_are_learned_in_order():
    draw = np.random.default_rng(1)
    table = pd.DataFrame(draw.random((3000, 4)), columns=["words", "top_word", "capital_words", "marks_per_word"])
    poor = ((table["top_word"] > 0.8) | ((table["capital_words"] < 0.3) & (table["marks_per_word"] >= 0.6))).to_numpy()
    noisy = poor ^ (draw.random(3000) < 0.01)
    rules = learn_rules(table[:2000], noisy[:2000])
    dropped = np.logical_or.reduce([np.logical_and.reduce([t.holds(table) for t in rule]) for rule in rules.rules])
    assert 2 <= len(rules.rules) <= 8 and len(rules.describe()) == len(rules.rules)
    assert (dropped[2000:] == poor[2000:]).mean() > 0.98
    assert learn_rules(table, np.zeros(3000, dtype=bool)).rules == ()


def test_held_out_documents(spark):
    """Made-up documents; a third is poor: shouted, or full of symbols."""
    pick = random.Random(2)

    def text(i):
        words = ["".join(pick.choice(["ba", "do", "ki", "lu"]) for _ in range(pick.randint(1, 4))) for _ in range(40)]
        return " ".join({0: [w.upper() + "!!" for w in words], 3: [w + "%%" for w in words]}.get(i % 9, words))

    docs = spark.createDataFrame([(i, text(i)) for i in range(900)] + [(900, None), (901, "too short")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 9 not in (0, 3)) if i % 11 else None) for i in range(600)], "doc_id long, quality int")
    rows = {r["doc_id"]: (r["base_failed"], r["kept"]) for r in judge_quality(docs, fit_rules(docs, labels)).collect()}
    assert rows[900] == rows[901] == (True, False) and len(rows) == 902
    assert all(rows[i] == (False, i % 9 not in (0, 3)) for i in range(900))


def test_without_labels_only_the_base_rules_count(spark):
    docs = spark.createDataFrame([(1, " ".join(map(str, range(30)))), (2, "A!! " * 30)], "doc_id long, text string")
    rules = fit_rules(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert rules == DecisionList(())
    assert dict(judge_quality(docs, rules).select("doc_id", "kept").collect()) == {1: True, 2: False}
