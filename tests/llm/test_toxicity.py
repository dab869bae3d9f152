import random

import numpy as np

from postlens.llm.toxicity import fit_toxicity, label_model, score_toxicity


def corpus(n=600, seed=1):
    """Made-up documents; every fifth has insults or words that begin with a made-up slur."""
    pick = random.Random(seed)
    rows = []
    for i in range(n):
        words = ["".join(pick.choice(["ba", "do", "ki", "lu", "ne", "ra"]) for _ in range(pick.randint(1, 4))) for _ in range(60)]
        if i % 5 == 0:
            for _ in range(4):
                words[pick.randrange(60)] = pick.choice(["Idiot,", "zorgat", "zorgumi", "zorgen."])
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    return rows


def test_held_out_documents(spark):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(900, None, "x"), (901, "", "x")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y if i % 7 else None) for i, _, y in rows if i % 3 != 1], "doc_id long, toxic int")
    scores = dict(map(tuple, score_toxicity(docs, fit_toxicity(docs, labels)).collect()))
    assert len(scores) == 602 and scores[900] == scores[901] < 0.3
    assert all((scores[i] >= 0.7) == bool(y) for i, _, y in rows)


def test_rare_insults_among_many(spark):
    """Made-up documents: 240 made-up slurs, each in five labelled documents and alone in one without a label."""
    pick = random.Random(4)
    text = lambda *more: " ".join([*("".join(pick.choice(["ba", "do", "ki", "lu", "ne", "ra"]) for _ in range(2)) for _ in range(20)), *more])
    slurs = [f"{a}{b}{c}xyqu" for a in "bcdfgh" for b in "aeiou" for c in "klmnprst"]
    known = [(text(slur), 1) for slur in slurs for _ in range(5)] + [(text(), 0) for _ in range(1200)]
    docs = [(i, t) for i, (t, _) in enumerate(known)] + [(10_000 + i, text(slur)) for i, slur in enumerate(slurs)] + [
        (20_000 + i, text()) for i in range(240)]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, (_, y) in enumerate(known)], "doc_id long, toxic int")
    scores = dict(map(tuple, score_toxicity(docs, fit_toxicity(docs, labels)).collect()))
    assert min(scores[10_000 + i] for i in range(240)) > 0.5 > max(scores[20_000 + i] for i in range(240))


def test_counts_in_many_parts_give_the_same_model(spark, monkeypatch):
    rows = corpus(200)
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string").coalesce(2)
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int")
    whole = fit_toxicity(docs, labels)
    monkeypatch.setattr("postlens.llm.toxicity.REMEMBERED_WORDS", 1)  # each text is a part of its own
    parts = fit_toxicity(docs, labels)
    assert parts.voters == whole.voters and np.allclose(parts.weights, whole.weights)


def test_without_labels_the_lexicon_decides(spark):
    docs = spark.createDataFrame([(1, "you idiot"), (2, "good day")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    scores = dict(map(tuple, score_toxicity(docs, fit_toxicity(docs, none)).collect()))
    assert scores[1] > 0.5 > scores[2]
    assert score_toxicity(docs.where("false"), fit_toxicity(docs, none)).count() == 0


def test_repeated_voters_count_about_once():
    random_ = np.random.default_rng(2)
    truth = random_.random(4000) < 0.3
    good = truth ^ (random_.random(4000) < 0.1)
    poor = truth ^ (random_.random(4000) < 0.3)
    labels = truth ^ (random_.random(4000) < 0.2)
    alone = label_model(np.column_stack([good, poor]), labels)
    repeated = label_model(np.column_stack([good, *[poor] * 12]), labels)
    assert ((repeated > 0.5) == truth).mean() > ((alone > 0.5) == truth).mean() - 0.02
