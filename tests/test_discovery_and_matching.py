"""Keys, references, similar people and shared orders against brute force, on small rows made up for these tests."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations
from starloom.operators.matching import same_people, smallest_reachable
from starloom.plans.baskets import bought_together


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_people_match_brute_force(spark):
    rng = random.Random(6)
    dates = [dt.date(1900, 1, 1), dt.date(1980, 5, 5), None]
    rows = []
    for n in range(300):
        name = list(rng.choice(["Ann Lee", "Zoë Ångström", "Bo Ek", "Maria Garcia", "A B"]))
        for _ in range(rng.randrange(4)):
            k = rng.randrange(len(name))
            name[k : k + rng.randrange(2)] = rng.choice(["x", "", "ö"])
        first, _, last = "".join(name).partition(" ")
        rows.append((n, first or None, last, rng.choice(dates)))
    known = {n: (f"{first} {last}".upper(), date) for n, first, last, date in rows if first and last and date}
    person = {n: n for n in known}
    links = [(a, b) for a, b in combinations(known, 2) if known[a][1] == known[b][1] and _edits(known[a][0], known[b][0]) <= 2]
    for _ in known:
        for a, b in links:
            person[a] = person[b] = min(person[a], person[b])
    sizes = {p: list(person.values()).count(p) for p in person.values()}
    df = spark.createDataFrame(rows, "cst_id long, first_name string, last_name string, birthdate date")
    got = {r["cst_id"]: (r["person_id"], r["records"]) for r in same_people(df).collect()}
    assert got == {n: (p, sizes[p]) for n, p in person.items() if sizes[p] > 1}
    assert len(got) > 50


def test_a_long_chain_is_one_group(spark):
    edges = spark.createDataFrame([(n, n + 1) for n in range(60)] + [(90, 80)], "a long, b long")
    assert {r["node"]: r["first"] for r in smallest_reachable(edges).collect()} == {**{n: 0 for n in range(61)}, 80: 80, 90: 80}


def test_pairs_of_products_in_split_orders(spark):
    orders = {"o1": "abcdefgh", "o2": "ab", "o3": "a", "O1": "bc", "o4": "ab"}
    lines = [(o, p.upper() + " " * (k % 2)) for o, ps in orders.items() for k, p in enumerate(ps)]
    df = spark.createDataFrame(lines + lines[:5] + [("o9", None), (None, "a")], "sls_ord_num string, sls_prd_key string")
    held = {p: {o for o, ps in orders.items() if p in ps} for p in "abcdefgh"}
    want = {
        (a.upper(), b.upper()): (n, len(held[a]), len(held[b]), n * len(orders) / (len(held[a]) * len(held[b])))
        for a, b in combinations("abcdefgh", 2) if (n := len(held[a] & held[b]))}
    for part in (3, 1_000):
        assert {(r[0], r[1]): tuple(r[2:]) for r in bought_together(df, paired_items=part).collect()} == want
