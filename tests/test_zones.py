"""Linked components and congestion zones against a search. Cells and predictions are made up."""

from __future__ import annotations

import random

import pytest

from cellcast.operators.components import connected_components
from cellcast.operators.spatial import cell_adjacency, cell_coordinates, congested_cells, touching_zones


def search(nodes, edges):
    """{node: smallest node it can reach}."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_within_separate_graphs(spark):
    rng = random.Random(2)
    edges = [("x", k, k + 1) for k in range(200)]  # a long chain
    edges += [("y", rng.randrange(150), rng.randrange(150)) for _ in range(90)] + [("y", 7, 7), ("z", 9, k := 3), ("z", k, None)]
    found = connected_components(spark.createDataFrame(edges, "g string, a int, b int"), within=["g"])
    expected = set()
    for g in "xyz":
        pairs = [(a, b) for h, a, b in edges if h == g and b is not None and a != b]
        expected |= {(g, n, r) for n, r in search({n for p in pairs for n in p}, pairs).items()}
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)


def test_zones_follow_chains_of_touching_cells(spark):
    base32 = "0123456789bcdefghjkmnpqrstuvwxyz"
    rng = random.Random(5)
    cells = ["w7k" + a + b for a in base32[:8] for b in base32]
    rows = [(run, slot, c, rng.random()) for run in "rs" for slot in (9, 10) for c in cells]
    rows += [("r", 9, "not a cell!", 0.9)]
    congested = congested_cells(spark.createDataFrame(rows, "run_id string, time_bucket int, geohash string, demand double"), 0.55)
    found = {(r.run_id, r.time_bucket, r.geohash): r.zone for r in touching_zones(congested).collect()}
    touching = [tuple(r) for r in cell_adjacency(cell_coordinates(spark.createDataFrame([(c,) for c in cells], "geohash string"))).collect()]
    for run, slot in {(r[0], r[1]) for r in rows}:
        hot = {c for r, s, c, p in rows if (r, s) == (run, slot) and p >= 0.55}
        expected = search(hot, [(a, b) for a, b in touching if a in hot and b in hot])
        assert {c: z for (r, s, c), z in found.items() if (r, s) == (run, slot)} == expected
    assert len(set(found.values())) < len(found)
