"""Company names, connected groups and table versions against plain versions on made-up rows."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np

from opsight.jobs import tables as table_jobs
from opsight.operators.graphs import connected_groups
from opsight.operators.versions import table_changes
from opsight.plans import companies
from opsight.sources.schemas import LAYOFFS
from opsight.sources.sinks import run_folder
from opsight.sources.tables import read_table


def smallest_reachable(pairs):
    first = {}
    for a, b in pairs:
        for x in (a, b):
            first.setdefault(x, x)
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(first[a], first[b])
            changed |= first[a] != low or first[b] != low
            first[a] = first[b] = low
    return first


def test_connected_groups_match_a_plain_search(spark):
    rng = np.random.default_rng(3)
    chain = [(i, i + 1) for i in range(1000, 1060)]
    star = [(5000, i) for i in range(5001, 5200)]
    loose = [tuple(p) for p in rng.integers(0, 300, (200, 2)).tolist()]
    pairs = [p for p in chain + star + loose if p[0] != p[1]]
    edges = spark.createDataFrame([*pairs, *pairs[:50], (7, 7), (None, 3)], "a long, b long")
    got = connected_groups(edges).collect()
    assert len(got) == len({r.node for r in got})
    assert {r.node: r.first_node for r in got} == smallest_reachable(pairs)
    assert connected_groups(edges.where("a IS NULL")).count() == 0


def edits(a: str, b: str) -> bool:
    """True if one added, removed or replaced character, or none, makes both equal."""
    if len(a) > len(b):
        a, b = b, a
    if a == b:
        return True
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) - len(a) <= 1 and a[i + (len(a) == len(b)) :] == b[i + 1 :]


def test_company_groups_match_all_pairs(spark):
    # Made-up company names with accents, blanks, a missing first letter and an empty name.
    rng = np.random.default_rng(5)
    names = ["".join(rng.choice(list("abö "), rng.integers(0, 7))) for _ in range(150)] + ["Vantorix", "antorix", "VANT ORIX ", "Vantörix"]
    events = spark.createDataFrame([(n, *[None] * 7) for n in names], LAYOFFS)
    folded = {n: n.lower().replace(" ", "") for n in names}
    keys = set(folded.values())
    groups = smallest_reachable([(a, b) for a in keys for b in keys if edits(a, b)])
    members: dict[str, Counter] = {}
    for n in names:
        members.setdefault(groups[folded[n]], Counter())[n] += 1
    expected = set()
    for found in members.values():
        main = min(found, key=lambda n: (-found[n], n))
        expected |= {(n, main, len(found)) for n in found}
    assert {tuple(r) for r in companies.company_aliases(events).collect()} == expected


def test_changes_turn_one_version_into_the_other(spark):
    schema = "a long, b string"
    before = Counter({(1, "x"): 3, (1, None): 2, (None, None): 1, (2, "y"): 1})
    after = Counter({(1, "x"): 1, (1, None): 2, (None, None): 2, (3, "X"): 2})
    changes = table_changes(*(spark.createDataFrame(list(v.elements()), schema) for v in (before, after))).collect()
    for row in changes:
        before[(row.a, row.b)] += row.copies if row.change == "added" else -row.copies
    assert +before == after and len(changes) == 4 and all(r.copies > 0 for r in changes)


def test_fit_rows_and_rows_set_aside_are_the_input(spark, data_root):
    tables_dir, out_dir = os.path.join(data_root, "odd"), run_folder(spark, "quarantine_test")
    table_jobs.quarantine_invalid_rows_to(spark, tables_dir, out_dir)
    for name in ("menu_items", "order_details", "operational_metrics", "customer_feedback"):
        source = read_table(spark, tables_dir, name)
        parts = [read_table(spark, os.path.join(out_dir, part), name) for part in ("fit", "set_aside")]
        assert table_changes(source, parts[0].unionByName(parts[1])).isEmpty()
