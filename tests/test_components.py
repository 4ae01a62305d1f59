"""Connected components against a search, and the passes a long chain needs."""

import random

from txnaudit.operators import components as C


def test_components_of_random_links_and_a_long_chain(spark, monkeypatch):
    rng = random.Random(3)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(180)] + [(1000 + i, 1001 + i) for i in range(400)] + [(7, 7), (None, 3)]
    passes, step = [], C._pass
    monkeypatch.setattr(C, "_pass", lambda x: passes.append(1) or step(x))
    got = {r.node: r.component for r in C.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        if a is not None and a != b:
            x, y = sorted((find(a), find(b)))
            root[y] = x
    assert got == {x: find(x) for x in root}
    assert len(passes) <= 12
