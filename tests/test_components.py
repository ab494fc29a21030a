"""Linked groups against a plain union-find over the same small graph."""

from cardwatch.operators.components import link_groups


def union_find_groups(ids, links):
    parent = {i: i for i in ids}

    def root(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_by_value = {}
    for i, v in links:
        if v is None or i not in parent:
            continue
        if v in first_by_value:
            a, b = root(i), root(first_by_value[v])
            parent[max(a, b)] = min(a, b)
        else:
            first_by_value[v] = i
    members = {}
    for i in ids:
        members.setdefault(root(i), []).append(i)
    return {i: (min(g), len(g)) for g in members.values() for i in g}


def test_link_groups_match_union_find(spark):
    ids = [f"c{n:04d}" for n in range(400)]
    links = []
    # A chain of 300 entities: neighbours share one value each.
    for n in range(299):
        links += [(ids[n], f"chain{n}"), (ids[n + 1], f"chain{n}")]
    # One value shared by many entities, also touching the chain's far end.
    links += [(ids[n], "hot") for n in range(320, 380)] + [(ids[299], "hot")]
    # A small separate pair, null values, a repeated link, and unlinked entities.
    links += [(ids[390], "pair"), (ids[391], "pair"), (ids[392], None), (ids[393], None), (ids[390], "pair")]
    ents = spark.createDataFrame([(i,) for i in ids], "id string")
    lk = spark.createDataFrame(links, "id string, value string")
    got = {r.id: (r.group_id, r.group_size) for r in link_groups(ents, lk).collect()}
    assert got == union_find_groups(ids, links)
