"""Connected components against a plain search, on chains, hubs and random links."""

import random

from rosterflow.operators.identity import connected_components


def smallest_reachable(nodes, edges):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            least = min(label[a], label[b])
            changed |= label[a] != least or label[b] != least
            label[a] = label[b] = least
    return label


def test_components_of_a_chain_a_hub_and_random_links(spark):
    rng = random.Random(7)
    chain = list(range(300))
    rng.shuffle(chain)
    edges = list(zip(chain, chain[1:]))                                       # one long chain
    edges += [(1500, n) for n in range(1000, 1900)]                           # many neighbours of one node
    edges += [(rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(220)]
    nodes = range(2500)                                                       # some without any link
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node long"),
                               spark.createDataFrame(edges, "a long, b long"))
    assert {r.node: r.component for r in got.collect()} == smallest_reachable(nodes, edges)
