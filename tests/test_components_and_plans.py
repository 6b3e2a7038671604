"""Collaboration components against union-find, and the shape of key plans."""

from __future__ import annotations

from collections import Counter

from reeltally.operators.graph import connected_components
from reeltally.plans import jobs

from tests import brute


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    label = {n: find(n) for n in nodes}
    members = {}
    for n, root in label.items():
        members.setdefault(root, []).append(n)
    smallest = {root: min(ns) for root, ns in members.items()}
    sizes = Counter(label.values())
    return {n: (smallest[label[n]], sizes[label[n]]) for n in nodes}


def test_components_on_a_long_chain(spark):
    # A made-up path graph n0 - n1 - ... - n39 plus a separate pair and a loner.
    names = [f"n{i:02d}" for i in range(40)]
    edges = list(zip(names[1:], names[:-1])) + [("zz", "yy")]
    nodes = spark.createDataFrame([(n,) for n in names + ["yy", "zz", "solo"]], "node string")
    found = connected_components(nodes, spark.createDataFrame(edges, "src string, dst string"))
    got = {r["node"]: (r["component"], r["component_size"]) for r in found.collect()}
    assert got == _union_find(names + ["yy", "zz", "solo"], edges)


def test_collaborator_components_match_union_find(spark, odd):
    recs = brute.credits_records(brute.records(f"{odd}/film_credits.parquet"))
    nodes, edges = set(), []
    for r in recs:
        nodes.add(r["director"])
        stars = [s.strip() for s in r["stars"].split(", ")] if r["stars"] is not None else []
        for s in stars:
            if s:
                nodes.add(s)
                edges.append((r["director"], s))
    expected = _union_find(sorted(nodes), edges)
    got = {r["person"]: (r["component"], r["component_size"]) for r in jobs.collaborator_components_job(spark, odd).collect()}
    assert got == expected


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_have_no_cartesian_product_or_row_udf(spark, medium):
    for job in (jobs.curate_movies_job, jobs.adjusted_roi_by_lead_star_job, jobs.curation_drop_audit_job, jobs.company_genre_allocation_job):
        df = job(spark, medium)
        plan = _plan(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        assert "BatchEvalPython" not in plan


def test_top_k_reports_plan_as_take_ordered(spark, medium):
    for job in (jobs.bar_revenue_by_director_job, jobs.bar_top_movies_job):
        assert "TakeOrderedAndProject" in _plan(job(spark, medium))


def test_index_join_is_broadcast_and_cleaning_is_one_python_step(spark, medium):
    from reeltally.plans.curation import curate_movies
    from reeltally.sources.raw import load_catalog, load_credits, load_index

    df = curate_movies(load_catalog(spark, medium), load_credits(spark, medium), load_index(spark, medium))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "BroadcastHashJoin" in plan
    # One Arrow evaluation per branch: catalog titles, and the credits text columns together.
    assert plan.count("ArrowEvalPython") == 2
