"""Connected components against a search that follows every edge."""

import numpy as np

from strata.llm.components import connected_components


def test_components_equal_a_plain_search(spark):
    rng = np.random.default_rng(2)
    path = [(i, i + 1) for i in range(1000, 1040)]
    star = [(5000, 5000 + i) for i in range(1, 200)]
    loose = [tuple(map(int, x)) for x in rng.integers(0, 300, (140, 2))]
    edges = [*path, *star, *loose, loose[0], loose[1][::-1]]
    group = {n: n for edge in edges if edge[0] != edge[1] for n in edge}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if a != b and group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    table = spark.createDataFrame([*edges, (7, 7), (None, 8), (9, None)], "a long, b long")
    got = connected_components(table).collect()
    assert len(got) == len(group) and {r.node: r.component for r in got} == group
    assert connected_components(table.limit(0)).count() == 0
