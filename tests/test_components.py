"""Connected components over chains, stars and loops."""

import random

from forgepulse.operators.components import connected_components


def test_components_of_chains_stars_and_loops(spark):
    chain = list(range(100, 300))
    random.Random(1).shuffle(chain)
    edges = [*zip(chain, chain[1:]), *[(7, k) for k in range(8, 40)], (50, 50), (60, None), (None, 61), (8, 7), (8, 7)]
    found = dict(connected_components(spark.createDataFrame(edges, "src long, dst long")).collect())
    assert found == {k: 100 for k in range(100, 300)} | {k: 7 for k in range(7, 40)} | {50: 50}
    assert connected_components(spark.createDataFrame([], "src long, dst long")).collect() == []
