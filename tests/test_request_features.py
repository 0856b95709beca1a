"""Per-request features against their reference SQL, and spatial operators against
brute-force Python."""

import pytest

from cellcast.plans import request_features as rf
from tests.compare import assert_same, duck

CASES = [
    ("daypart_flags", rf.daypart_flags, rf.DAYPART_FLAGS_SQL),
    ("cyclic_harmonics", rf.cyclic_harmonics, rf.CYCLIC_HARMONICS_SQL),
    ("ordinal_encode", rf.ordinal_encode, rf.ORDINAL_ENCODE_SQL),
    ("binary_flags", rf.binary_flags, rf.BINARY_FLAGS_SQL),
    ("median_impute", rf.median_impute, rf.MEDIAN_IMPUTE_SQL),
    ("seasonal_offset_lookup", rf.seasonal_offset_lookup, rf.SEASONAL_OFFSET_LOOKUP_SQL),
    ("seasonal_hour_lookup", rf.seasonal_hour_lookup, rf.SEASONAL_HOUR_LOOKUP_SQL),
    ("centered_rolling_stats", rf.centered_rolling_stats, rf.CENTERED_ROLLING_STATS_SQL),
    ("interaction_features", rf.interaction_features, rf.INTERACTION_FEATURES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, name, job, sql):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), duck(d, sql), ["row_id"])


BASE32 = "0123456789bcdefghjkmnpqrstuvwxyz"


def decode(cell):
    """Plain interval-halving geohash decoder."""
    lat, lon = [-90.0, 90.0], [-180.0, 180.0]
    even = True
    for ch in cell:
        if ch not in BASE32:
            return 0.0, 0.0
        d = BASE32.index(ch)
        for bit in (16, 8, 4, 2, 1):
            rng = lon if even else lat
            mid = (rng[0] + rng[1]) / 2
            if d & bit:
                rng[0] = mid
            else:
                rng[1] = mid
            even = not even
    return (lat[0] + lat[1]) / 2, (lon[0] + lon[1]) / 2


def test_coordinates_known_cells(spark):
    from cellcast.operators.spatial import cell_coordinates

    cells = spark.createDataFrame([("ezs42",), ("u4p000",), ("w7zz!z",)], "geohash string")
    got = {r.geohash: (r.lat, r.lon) for r in cell_coordinates(cells).collect()}
    assert got["ezs42"] == (42.60498046875, -5.60302734375)
    assert got["u4p000"] == (56.25274658203125, 9.8492431640625)
    assert got["w7zz!z"] == (0.0, 0.0)


def test_cluster_profile_small_rows(spark):
    from cellcast.operators import spatial as sp

    slot_means = spark.createDataFrame(
        [("a", 0, 2, 0.2), ("b", 0, 7, 0.4), ("c", 0, 1, 0.9), ("a", 5, 1, None), ("b", 5, 3, 0.5), ("z", 0, 1, 1.0)],
        "geohash STRING, time_bucket INT, n LONG, mean_demand DOUBLE",
    )
    # cell z has no cluster and is left out; a null slot mean counts as a cell but not in the mean
    clusters = spark.createDataFrame([("a", 0), ("b", 0), ("c", 1)], "geohash STRING, cluster INT")
    got = {(r.cluster, r.time_bucket): (r.n_cells, r.mean_demand) for r in sp.cluster_profile(slot_means, clusters).collect()}
    assert set(got) == {(0, 0), (1, 0), (0, 5)}
    assert got[(0, 0)][0] == 2 and abs(got[(0, 0)][1] - 0.3) < 1e-12
    assert got[(1, 0)] == (1, 0.9)
    assert got[(0, 5)][0] == 2 and abs(got[(0, 5)][1] - 0.5) < 1e-12
