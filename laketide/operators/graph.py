"""Walks along parent links (reply trees), as rounds of DataFrame joins.

Every node has at most one parent, so the links form trees, possibly with
cycles. ``walk_to_roots`` finds each node's distance to the end of its chain
and the value found there by pointer jumping: each round, every unresolved
node jumps to its current target's target, so a chain of length d resolves
in about log2(d) rounds. Nodes still unresolved once jumps exceed the number
of unresolved nodes lie on, or lead into, a cycle.

``subtree_sizes`` counts each node's descendants. Cycles are cut (their
nodes become roots of separate trees, then share their whole basin), and
the acyclic forest is sized from an Euler tour ranked by the same pointer
jumping, so rounds grow with log(tree size), not with tree depth.

``influence`` ranks the nodes of any weighted graph by the links to them.

Rounds are materialized in the shared checkpoint folder, so the plan does
not grow with the number of rounds and a lost executor costs one round.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laketide.session import cut_lineage, written_once

OPEN, DONE, DEAD = 0, 1, 2


def walk_to_roots(nodes: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Resolve chains of parent links.

    ``nodes`` has columns id, next (the parent node's id, or null at a chain
    end), end_ok (at a chain end: whether the end is valid), end_dist (the
    distance counted at a valid end) and end_value. Returns id, dist (total
    distance, null when the chain ends invalidly or cycles), value (the end
    value, likewise) and cyclic (the chain never ends).
    """
    state = nodes.select(
        "id",
        "next",
        F.when(F.col("next").isNotNull(), F.lit(1).cast("long"))
        .otherwise(F.col("end_dist").cast("long"))
        .alias("dist"),
        F.col("end_value").alias("value"),
        F.when(F.col("next").isNotNull(), F.lit(OPEN))
        .when(F.col("end_ok"), F.lit(DONE))
        .otherwise(F.lit(DEAD))
        .alias("status"),
    )
    state = cut_lineage(state)
    open_count = state.filter(F.col("status") == OPEN).count()
    rounds = 0
    while open_count and rounds < max_rounds:
        rounds += 1
        target = state.select(
            F.col("id").alias("t_id"),
            F.col("next").alias("t_next"),
            F.col("dist").alias("t_dist"),
            F.col("value").alias("t_value"),
            F.col("status").alias("t_status"),
        )
        moving = state.filter(F.col("status") == OPEN).join(target, F.col("next") == F.col("t_id"), "left")
        moved = moving.select(
            "id",
            F.when(F.col("t_status") == OPEN, F.col("t_next")).alias("next"),
            (F.col("dist") + F.col("t_dist")).alias("dist"),
            F.col("t_value").alias("value"),
            F.coalesce(F.col("t_status"), F.lit(DEAD)).alias("status"),
        )
        state = cut_lineage(state.filter(F.col("status") != OPEN).unionByName(moved))
        still_open = state.filter(F.col("status") == OPEN).count()
        # Jumps now span 2**rounds links; past the number of open nodes, an
        # open chain can only be going round a cycle.
        if still_open and (1 << rounds) > still_open and still_open == open_count:
            break
        open_count = still_open
    else:
        if open_count:
            raise RuntimeError(f"{open_count} chains are still open after {max_rounds} rounds")
    return state.select(
        "id",
        F.when(F.col("status") == DONE, F.col("dist")).alias("dist"),
        F.when(F.col("status") == DONE, F.col("value")).alias("value"),
        (F.col("status") == OPEN).alias("cyclic"),
        F.when(F.col("status") == OPEN, F.col("next")).alias("_lands_on"),
    )


def cycle_members(walked: DataFrame) -> DataFrame:
    """Ids on a cycle: after long enough jumps, cyclic chains land on their
    cycle, and jumping is a rotation of each cycle, so every member is hit."""
    return walked.filter("cyclic").select(F.col("_lands_on").alias("id")).distinct()


def _cycle_labels(members: DataFrame, parent_of: DataFrame, max_rounds: int = 64) -> DataFrame:
    """(id, cycle): each cycle member labelled with its cycle's least id."""
    st = members.join(parent_of, "id").select("id", F.col("parent").alias("ptr"), F.least("id", "parent").alias("m"))
    st = cut_lineage(st)
    for _ in range(max_rounds):
        t = st.select(F.col("id").alias("t_id"), F.col("ptr").alias("t_ptr"), F.col("m").alias("t_m"))
        nxt = st.join(t, F.col("ptr") == F.col("t_id")).select(
            "id", F.col("t_ptr").alias("ptr"), F.least("m", "t_m").alias("m")
        )
        nxt = cut_lineage(nxt)
        changed = nxt.join(st.select("id", F.col("m").alias("old")), "id").filter(F.col("m") != F.col("old")).count()
        st = nxt
        if not changed:
            return st.select("id", F.col("m").alias("cycle"))
    raise RuntimeError(f"cycles are still unlabelled after {max_rounds} rounds")


def _sibling_order(forest: DataFrame, buckets: int) -> DataFrame:
    """(id, first_child, next_sibling) with siblings ordered by (bucket, id).

    Siblings are spread over hash buckets: a window within each (parent,
    bucket) finds the next sibling there, and a window over one summary row
    per (parent, bucket) links each bucket to the next. No parent's replies
    meet in one task however many they are.
    """
    sib = forest.filter(F.col("parent").isNotNull()).select(
        "parent", "id", F.pmod(F.xxhash64("id"), F.lit(buckets)).alias("_b")
    )
    in_bucket = Window.partitionBy("parent", "_b").orderBy("id")
    sib = sib.withColumn("_next", F.lead("id").over(in_bucket))
    heads = sib.groupBy("parent", "_b").agg(F.min("id").alias("_head"))
    across = Window.partitionBy("parent").orderBy("_b")
    heads = heads.withColumn("_next_head", F.lead("_head").over(across))
    sib = sib.join(heads, ["parent", "_b"]).select(
        "id", F.coalesce("_next", "_next_head").alias("next_sibling")
    )
    first = heads.groupBy(F.col("parent").alias("id")).agg(
        F.min(F.struct("_b", "_head")).getField("_head").alias("first_child")
    )
    return forest.join(first, "id", "left").join(sib, "id", "left").select("id", "parent", "first_child", "next_sibling")


def _forest_sizes(forest: DataFrame, buckets: int) -> DataFrame:
    """(id, size): descendants in an acyclic forest, by Euler tour.

    Each node has an enter and an exit token; the tour visits a node's
    subtree between them. Ranking the tour (distance to its end) is pointer
    jumping on a list, about log2(tour length) rounds; a node's descendants
    are then (rank(enter) - rank(exit) - 1) / 2.
    """
    order = cut_lineage(_sibling_order(forest, buckets))
    enter = order.select(
        F.concat("id", F.lit("|0")).alias("id"),
        F.when(F.col("first_child").isNotNull(), F.concat("first_child", F.lit("|0")))
        .otherwise(F.concat("id", F.lit("|1")))
        .alias("next"),
    )
    leave = order.select(
        F.concat("id", F.lit("|1")).alias("id"),
        F.when(F.col("next_sibling").isNotNull(), F.concat("next_sibling", F.lit("|0")))
        .when(F.col("parent").isNotNull(), F.concat("parent", F.lit("|1")))
        .alias("next"),
    )
    tokens = enter.unionByName(leave).select(
        "id",
        "next",
        F.lit(True).alias("end_ok"),
        F.lit(0).alias("end_dist"),
        F.lit(None).cast("string").alias("end_value"),
    )
    ranked = walk_to_roots(tokens).select("id", "dist")
    node = F.regexp_replace("id", r"\|[01]$", "")
    pairs = ranked.groupBy(node.alias("node")).agg(
        F.max(F.when(F.col("id").endswith("|0"), F.col("dist"))).alias("_in"),
        F.max(F.when(F.col("id").endswith("|1"), F.col("dist"))).alias("_out"),
    )
    return pairs.select(F.col("node").alias("id"), ((F.col("_in") - F.col("_out") - 1) / 2).cast("long").alias("size"))


def subtree_sizes(links: DataFrame, buckets: int = 256) -> DataFrame:
    """(id, descendants) for nodes (id, parent), parent null or another id.

    Descendants are the nodes reachable through child links, each counted
    once and the node itself excluded; a cycle's members each reach the
    cycle's whole basin. Cycle members are cut from their parents, which
    leaves a forest sized by Euler tour in O(log n) rounds.
    """
    links = cut_lineage(links.select("id", "parent"))
    walked = walk_to_roots(
        links.select(
            "id",
            F.col("parent").alias("next"),
            F.lit(True).alias("end_ok"),
            F.lit(0).alias("end_dist"),
            F.lit(None).cast("string").alias("end_value"),
        )
    )
    members = cut_lineage(cycle_members(walked))
    # Cut every cycle member's parent link: each becomes a root.
    forest = links.join(members.withColumn("_member", F.lit(True)), "id", "left").select(
        "id", F.when(F.col("_member").isNull(), F.col("parent")).alias("parent")
    )
    tree = _forest_sizes(cut_lineage(forest), buckets)

    labels = _cycle_labels(members, links)
    basin = (
        labels.join(tree, "id")
        .groupBy("cycle")
        .agg((F.sum(F.lit(1) + F.col("size")) - 1).alias("basin"))
    )
    on_cycle = labels.join(basin, "cycle").select("id", F.col("basin").alias("_cyc"))
    return tree.join(on_cycle, "id", "left").select(
        "id", F.coalesce("_cyc", "size").cast("long").alias("descendants")
    )


def influence(links: DataFrame, damping: float = 0.85, tolerance: float = 4e-5, steps: int = 8) -> DataFrame:
    """The PageRank of every node: ``node`` and ``influence``, which sums to 1.

    ``links`` has ``source``, ``target`` and ``weight``; a node passes its
    influence on by the weight of its links, or evenly to all nodes if it has
    none. The latter adds the same to all, so it is left out while iterating and
    restored by scaling to a sum of 1. Each round takes ``steps`` steps and
    ends the search once no node changed by more than ``tolerance`` times the
    least value that a node can have: then every value is within about twice
    ``tolerance`` of the solution, as a share of the value itself.
    """
    totals = links.groupBy("source").agg(F.sum("weight").alias("total"))
    shares = links.join(totals, "source").select("source", "target", (damping * F.col("weight") / F.col("total")).alias("share"))
    with written_once(shares, "influence-shares") as shares, ExitStack() as tables:
        nodes = shares.select(F.col("source").alias("node")).union(shares.select("target")).distinct()
        now = tables.enter_context(written_once(nodes.select("node", F.lit(1.0).alias("value"), F.lit(1.0).alias("change")), "influence"))
        least = now.select("node", F.lit(1.0).alias("value"))

        def step(values: DataFrame) -> DataFrame:
            passed_on = shares.join(values, F.col("source") == F.col("node")).select("target", F.col("value") * F.col("share"))
            return least.union(passed_on).groupBy("node").agg(F.sum("value").alias("value"))

        while (now.agg(F.max("change")).first()[0] or 0.0) > tolerance:
            after = now.select("node", "value")
            for _ in range(steps):
                after = step(after)
            change = F.abs(F.col("value") - F.col("before"))
            after = after.join(now.select("node", F.col("value").alias("before")), "node").select("node", "value", change.alias("change"))
            now = tables.enter_context(written_once(after, "influence"))
        return cut_lineage(now.select("node", (F.col("value") / now.agg(F.sum("value")).scalar()).alias("influence")))
