from laketide.operators.graph import subtree_sizes, walk_to_roots


def _brute_descendants(parent):
    children = {}
    for c, p in parent.items():
        if p is not None:
            children.setdefault(p, []).append(c)
    out = {}
    for n in parent:
        seen, stack = set(), list(children.get(n, []))
        while stack:
            c = stack.pop()
            if c in seen:
                continue
            seen.add(c)
            stack.extend(children.get(c, []))
        seen.discard(n)
        out[n] = len(seen)
    return out


def test_subtree_sizes_with_cycles(spark):
    # Made-up reply links: a tree, a chain, a 3-cycle with tails, a self-loop.
    parent = {
        "a": None, "b": "a", "c": "a", "d": "b", "e": "d", "f": "e",
        "x": "z", "y": "x", "z": "y", "t": "x", "u": "t", "s": "s", "r": "s",
    }
    links = spark.createDataFrame(list(parent.items()), "id string, parent string")
    got = {r["id"]: r["descendants"] for r in subtree_sizes(links).collect()}
    assert got == _brute_descendants(parent)


def test_walk_to_roots(spark):
    rows = [
        ("a", None, True, 1, "p1"),
        ("b", "a", False, 1, None),
        ("c", "b", False, 1, None),
        ("d", None, False, 1, None),
        ("e", "d", False, 1, None),
        ("x", "y", False, 1, None),
        ("y", "x", False, 1, None),
        ("w", "x", False, 1, None),
    ]
    nodes = spark.createDataFrame(rows, "id string, next string, end_ok boolean, end_dist int, end_value string")
    got = {r["id"]: (r["dist"], r["value"], r["cyclic"]) for r in walk_to_roots(nodes).collect()}
    assert got["c"] == (3, "p1", False)
    assert got["e"] == (None, None, False)
    assert got["x"][2] and got["w"][2] and got["w"][0] is None
