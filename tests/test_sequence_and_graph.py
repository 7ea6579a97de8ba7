"""Per-group ordering, sessions and connected components against brute force,
on made-up rows with a hot key."""

import datetime as dt
import random

from pyspark.sql import functions as F

from starforge.operators.graph import connected_components, merge_components
from starforge.operators.incidents import duplicate_incident_groups
from starforge.operators.sequence import session_slices, sessionize, with_previous

T0 = dt.datetime(2024, 1, 1)


def _rows(n=600, seed=3):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        key = "HOT" if rnd.random() < 0.4 else f"k{rnd.randrange(30)}"
        out.append((i, key, T0 + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 20))))
    return out


def test_with_previous_matches_python(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, key string, t timestamp_ntz").repartition(5)
    got = {r.id: r.prev_t for r in with_previous(df, ["key"], ["t", "id"], ["t"]).collect()}
    by_key = {}
    for i, k, t in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        by_key.setdefault(k, []).append((i, t))
    want = {}
    for seq in by_key.values():
        for j, (i, t) in enumerate(seq):
            want[i] = seq[j - 1][1] if j else None
    assert got == want


def test_sessions_match_python(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, key string, t timestamp_ntz")
    sess = sessionize(df, ["key"], "t", "id", 6 * 3600).collect()
    got = {}
    for r in sess:
        got.setdefault(r.session, set()).add(r.id)
    want, by_key = [], {}
    for i, k, t in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        by_key.setdefault(k, []).append((i, t))
    for seq in by_key.values():
        cur = [seq[0][0]]
        for (i0, t0), (i1, t1) in zip(seq, seq[1:]):
            if (t1 - t0).total_seconds() > 6 * 3600:
                want.append(frozenset(cur))
                cur = []
            cur.append(i1)
        want.append(frozenset(cur))
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, want))


def test_sessions_of_a_busy_group_stay_few_rows(spark):
    # made-up requests of one place: 500 within two hours, one exactly an hour after them, one just over an hour later
    times = [T0 + dt.timedelta(seconds=14.4 * i) for i in range(500)]
    times.append(times[-1] + dt.timedelta(hours=1))
    times.append(times[-1] + dt.timedelta(hours=1, microseconds=1))
    df = spark.createDataFrame([(i, "HOT", t) for i, t in enumerate(times)], "id long, key string, t timestamp_ntz")
    slices = session_slices(df, ["key"], "t", "id", 3600).collect()
    assert len(slices) == 4
    assert {(r.session, r.session_rows) for r in slices} == {(0, 501), (501, 1)}


def test_connected_components_on_chains(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, 101), (102, 101), (200, 200)]
    nodes = sorted({x for e in edges for x in e} | {300})
    n = spark.createDataFrame([(x,) for x in nodes], "node long")
    e = spark.createDataFrame(edges, "src long, dst long")
    comp = {r.node: r.component for r in connected_components(n, e).collect()}
    assert all(comp[i] == 0 for i in range(41))
    assert comp[100] == comp[101] == comp[102] == 100
    assert comp[200] == 200 and comp[300] == 300


def test_connected_components_on_a_long_chain(spark):
    # a chain of 500 links in mixed order, whose smallest node stands at one end
    order = list(range(1, 501))
    random.Random(3).shuffle(order)
    chain = [0, *order]
    e = spark.createDataFrame(list(zip(chain, chain[1:])), "src long, dst long")
    n = spark.createDataFrame([(x,) for x in chain], "node long")
    assert {r.component for r in connected_components(n, e).collect()} == {0}


def test_duplicate_incident_groups_brute_force(spark):
    # made-up requests: a few addresses and places, times within hours of each other
    rnd = random.Random(11)
    rows = []
    for i in range(300):
        addr = rnd.choice(["1 MAIN ST", " 1 main  st", "2 ELM AVE", None, None])
        ctype = rnd.choice(["Noise", "Rodent"])
        lat, lon = rnd.choice([(40.70001, -73.90001), (40.70004, -73.90004), (40.8, -73.8), (None, None)])
        t = T0 + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 3))
        rows.append((i, t, ctype, addr, lat, lon))
    df = spark.createDataFrame(
        rows, "src_order long, created_date timestamp_ntz, complaint_type string, incident_address string, "
              "latitude double, longitude double")
    got = {r.src_order: (r.group_id, r.group_size) for r in duplicate_incident_groups(df).collect()}

    def norm(a):
        return " ".join(a.split()).upper() if a else None

    parent = list(range(len(rows)))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a in rows:
        for b in rows:
            if a[0] < b[0] and abs((a[1] - b[1]).total_seconds()) <= 3600:
                same_addr = norm(a[3]) is not None and norm(a[3]) == norm(b[3])
                same_place = (a[2] == b[2] and a[4] is not None and b[4] is not None
                              and round(a[4], 4) == round(b[4], 4) and round(a[5], 4) == round(b[5], 4))
                if same_addr or same_place:
                    parent[find(a[0])] = find(b[0])
    groups = {}
    for r in rows:
        groups.setdefault(find(r[0]), []).append(r[0])
    want = {i: (min(g), len(g)) for g in groups.values() if len(g) > 1 for i in g}
    assert got == want


def test_components_of_random_graphs_and_added_edges(spark):
    rnd = random.Random(11)
    for nodes, links in ((200, 150), (200, 20)):
        edges = [(rnd.randrange(nodes), rnd.randrange(nodes)) for _ in range(links)] + [(nodes + 50, k) for k in range(0, nodes, 9)]
        want = {n: n for e in edges for n in e}
        for _ in want:
            for a, b in edges:
                want[a] = want[b] = min(want[a], want[b])
        some = edges[:links // 2]
        first = spark.createDataFrame(some, "src long, dst long")
        groups = connected_components(first.selectExpr("explode(array(src, dst)) AS node"), first)
        whole = merge_components(groups, spark.createDataFrame(edges[links // 2:], "src long, dst long"))
        found = whole.collect()
        # a new node with nothing but a link to itself needs no row
        assert len(found) == len({r.node for r in found})
        assert {r.node: r.component for r in found} == {n: c for n, c in want.items() if n in {r.node for r in found}}
        assert {n for e in edges if e[0] != e[1] for n in e} <= {r.node for r in found}
