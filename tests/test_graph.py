"""Connected components against a plain union-find, on chains, stars and odd links."""

import random

from clipyard.operators.graph import connected_components


def union_find(links):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            lo, hi = sorted((root(a), root(b)))
            parent[hi] = lo
    return {x: root(x) for x in parent}


def check(spark, links):
    df = spark.createDataFrame(links, "a long, b long")
    got = {r.node: r.label for r in connected_components(df).collect()}
    want = union_find(links)
    assert {k: got.get(k, k) for k in want} == want
    assert set(got) <= set(want)


def test_chain_of_over_two_hundred_links_is_one_group(spark):
    order = list(range(300))
    random.Random(1).shuffle(order)
    check(spark, list(zip(order, order[1:])))


def test_star_random_links_and_odd_rows(spark):
    rng = random.Random(2)
    links = [(500, i) for i in range(40)] + [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(90)]
    check(spark, links + [(7, 7), (None, 3), (3, None), (500, 1), (1, 500)])


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0
