"""Components of random graphs and chains, with links spread over many tasks or held by one."""

import random

import pytest

from chartscope.llm import components


def least_reachable(links):
    least = {n: n for link in links for n in link}
    while True:
        now = dict(least)
        for u, v in links:
            now[u] = now[v] = min(now[u], now[v])
        if now == least:
            return least
        least = now


@pytest.mark.parametrize("links_per_task", [60, 250_000])
def test_components_match_brute_force(spark, monkeypatch, links_per_task):
    monkeypatch.setattr(components, "LINKS_PER_TASK", links_per_task)
    rng = random.Random(5)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    chain = rng.sample(range(1000, 1120), 120)
    links = [(u, v) for u, v in links if u != v] + list(zip(chain[1:], chain[:-1], strict=True))
    links += links[:20] + [(7000 + i, 7000) for i in range(1, 40)]
    rows = spark.createDataFrame([*links, (1, 1), (None, 2), (3, None)], "u long, v long").repartition(5)
    found = [tuple(r) for r in components.connected_components(rows).collect()]
    assert len(found) == len(dict(found))
    assert dict(found) == least_reachable(links)


def test_no_links(spark):
    assert components.connected_components(spark.createDataFrame([], "u long, v long")).count() == 0
