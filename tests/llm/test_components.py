"""Connected components against plain propagation."""

import random

from quarry.llm.components import connected_components


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(100, 130)] + [(200, i) for i in range(190, 215)]
    links += [(rng.randrange(300, 360), rng.randrange(300, 360)) for _ in range(35)] + [(7, 7)]
    root = {x: x for pair in links for x in pair}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    table = spark.createDataFrame(links, "a long, b long")
    got = {r.node: r.root for r in connected_components(table).collect()}
    assert got == {k: v for k, v in root.items() if k != v}
    assert connected_components(table.limit(0)).count() == 0
