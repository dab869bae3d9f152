import hashlib
import random
from collections import defaultdict

import pytest

from postlens.llm.prefix_trie import prefix_trie
from postlens.llm.ranges import in_ranges, list_positions, running_totals
from pyspark.sql import functions as F

SCHEMA = "conv_id long, turn int, role string, text string, node string, depth string"


def plain(turns, ids=()):
    """Every prefix of every conversation listed, subtrees walked one by one."""
    talks = {i: [] for i in ids}
    for c, turn, role, text, *_ in turns:
        if c is not None:
            talks.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: tuple(x[2:] for x in sorted(t)) for c, t in talks.items()}
    members, children = defaultdict(list), defaultdict(set)
    for c, said in talks.items():
        for d in range(len(said) + 1):
            members[said[:d]].append(c)
            if d:
                children[said[: d - 1]].add(said[:d])

    def below(node):
        yield node
        for child in children[node]:
            yield from below(child)

    out = set()
    for node, of in list(members.items()):
        ends = ",".join(map(str, sorted(c for c in of if len(talks[c]) == len(node))))
        tree = list(below(node))
        out.add((min(of), len(node), min(members[node[:-1]]) if node else None, len(of), len(children[node]), sum(not children[x] for x in tree),
                 sum((len(members[x]) - 1) * len(x[-1][1]) for x in tree if x), hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("links_per_task", [7, 10**6])
def test_equals_listing_every_prefix(spark, monkeypatch, links_per_task):
    """Made-up conversations, with nulls, repeated turns, a very long one and many equal ones."""
    monkeypatch.setattr("postlens.llm.ranges.LINKS_PER_TASK", links_per_task)
    pick = random.Random(4)
    turns = [(c, t, pick.choice(["user", "assistant", None]), pick.choice(["a", "bé", "", None]), "x", "y")
             for c in range(60) for t in range(pick.randint(0, 6))]
    turns += [(200 + c, t, "user", "same", "x", "y") for c in range(40) for t in (None, 1, 1)]
    turns += [(300, t, "user", str(t % 3), "x", "y") for t in range(300)] + [(None, 1, "user", "lost", "x", "y")]
    ids = [*range(60), 999]
    found = prefix_trie(spark.createDataFrame(turns, SCHEMA), spark.createDataFrame([(i,) for i in ids], "conv_id long")).collect()
    assert len(found) == len(set(map(tuple, found))) and set(map(tuple, found)) == plain(turns, ids)


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_running_totals_of_a_group_in_many_tasks(spark):
    rows = spark.range(5000).select(F.when(F.col("id") < 4000, 1).otherwise(F.col("id") % 7).alias("g"), "id", (F.col("id") % 5).alias("v"))
    summed = running_totals(in_ranges(rows, ["g", "id"]), {"total": F.col("v"), "place": F.lit(1)}, ["g"]).collect()
    seen = defaultdict(lambda: [0, 0])
    for r in sorted(summed, key=lambda r: (r["g"], r["id"])):
        seen[r["g"]][0] += r["v"]
        seen[r["g"]][1] += 1
        assert [r["total"], r["place"]] == seen[r["g"]]
    assert len(summed) == 5000


def test_positions_in_a_shuffled_list(spark, monkeypatch):
    monkeypatch.setattr("postlens.llm.ranges.LINKS_PER_TASK", 100)
    order = random.Random(1).sample(range(900), 900)
    links = spark.createDataFrame(list(zip(order, [*order[1:], None])), "item long, next long")
    assert dict(map(tuple, list_positions(links).collect())) == {x: i for i, x in enumerate(order)}
