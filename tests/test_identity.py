"""Linking customers and rep names by similarity, compared with looking at every pair. All names are made up for the test."""

from __future__ import annotations

import random
import re
from itertools import combinations

from builders import inputs, table
from quotaline.operators.similar import similar_pairs
from quotaline.plans.identity import customer_identity
from quotaline.plans.labels import known_reps, rep_label_repair


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def near(a: str, b: str) -> bool:
    return edits(a, b) <= max(len(a), len(b)) // 10


def altered(draws: random.Random, text: str, times: int) -> str:
    letters = list(text)
    for _ in range(times):
        at = draws.randrange(len(letters) + 1)
        letters[at : at + draws.choice([0, 1])] = draws.choice(["", "x", "É"])
    return "".join(letters)


def test_similar_pairs_are_those_of_all_pairs(spark):
    draws = random.Random(5)
    rows = [(0, "p", None), (1, None, "abcdefghijkl"), (2, "p", "")]
    for size in (8, 9, 10, 11, 19, 20, 21, 29, 30, 45, 99):
        text = "".join(draws.choices("abcde", k=size))
        for _ in range(9):
            rows.append((len(rows), draws.choice("ppq"), altered(draws, text, draws.randint(0, 1 + size // 8))))
    found = similar_pairs(spark.createDataFrame(rows, "id int, place string, name string"), "id", "place", "name").collect()
    pairs = combinations([r for r in rows if r[1] and r[2] is not None], 2)
    want = {(a[0], b[0]) for a, b in pairs if a[1] == b[1] and a[2] != b[2] and near(a[2], b[2])}
    assert len(found) == len(want) > 50 and {(r.a, r.b) for r in found} == want


def test_texts_are_cut_into_pieces_only_in_crowded_blocks(spark):
    draws = random.Random(7)
    stems = ["".join(draws.choices("abcde", k=size)) for size in (9, 12, 20, 28, 31, 47)]
    # Block 0 is crowded, the others hold a few texts each.
    rows = [(i, str(max(0, i - 60) // 8), altered(draws, draws.choice(stems), draws.randint(0, 3))) for i in range(180)]
    near_pairs = {(a[0], b[0]) for a, b in combinations(rows, 2) if a[1] == b[1] and a[2] != b[2] and near(a[2], b[2])}
    texts = spark.createDataFrame(rows, "id int, place string, name string")
    for few, pieces in ((8, True), (0, True), (100, False)):
        found = similar_pairs(texts, "id", "place", "name", few_texts=few)
        assert ("explode" in found._jdf.queryExecution().toString()) == pieces
        pairs = [tuple(r) for r in found.collect()]
        assert len(pairs) == len(near_pairs) > 50 and set(pairs) == near_pairs


def test_identities_are_those_of_all_pairs(spark):
    draws = random.Random(9)
    names = ["Escola Aurora Norte", "Livraria Sol", "Instituto Vale Verde de Ensino", "CONSUMER 1", None, " "]
    codes, taxes = ["100-1", "100-2 ", None, ""], ["11.222", "11222", "a9-9", "A99", "777", None, "-", "5", "6", "8"]
    name = lambda: (lambda n: n and altered(draws, n, draws.randint(0, 2)).swapcase())(draws.choice(names))
    a = [{"customer_id": f" 1{i % 12}", "customer_name": name(), "postal_code": draws.choice(codes)} for i in range(14)]
    b = [
        {"customer_id": f"b{i}" if i else " ", "customer_name": name(), "postal_code": draws.choice(codes),
         "individual_tax_id": draws.choice(taxes), "company_tax_id": draws.choice(taxes)}
        for i in range(8)
    ]
    c = [
        {"bill_to_customer_number": draws.choice(["c1", "C1", "c2", "1"]), "bill_to_customer_name": name(),
         "bill_to_location_postal_code": draws.choice(codes), "tax_id": draws.choice(taxes)}
        for i in range(6)
    ]
    invoices = [{"customer_id": f"1{draws.randrange(14)}\t", "tax_id": draws.choice(taxes)} for _ in range(9)]

    people: dict[tuple[str, str], tuple[set, set]] = {}
    plain = lambda text: (text or "").strip(" \t\r\n ").upper()
    tax = lambda text: re.sub("[^0-9A-Z]", "", (text or "").upper())
    records = [("ERP_A", r["customer_id"], r["customer_name"], r["postal_code"], ()) for r in a]
    records += [("ERP_B", r["customer_id"], r["customer_name"], r["postal_code"], (r["individual_tax_id"], r["company_tax_id"])) for r in b]
    records += [("ERP_C", r["bill_to_customer_number"], r["bill_to_customer_name"], r["bill_to_location_postal_code"], (r["tax_id"],)) for r in c]
    for source, number, who, code, ids in records:
        if number.strip():
            named, taxed = people.setdefault((source, number.strip()), (set(), set()))
            named.add((plain(who), plain(code)))
            taxed |= {tax(i) for i in ids} - {""}
    for r in invoices:
        if ("ERP_A", r["customer_id"].strip()) in people and tax(r["tax_id"]):
            people["ERP_A", r["customer_id"].strip()][1].add(tax(r["tax_id"]))
    group = {p: p for p in people}
    for x, y in combinations(people, 2):
        private = any(n.startswith(("CONSUMER", "ECOMMERCE")) or "CASH SALE" in n for p in (x, y) for n, _ in people[p][0])
        close = any(n and m and code and code == other and near(n, m) for n, code in people[x][0] for m, other in people[y][0])
        if not private and (people[x][1] & people[y][1] or close):
            group = {p: group[x] if g == group[y] else g for p, g in group.items()}
    want = set()
    for p in people:
        members = [q for q in people if group[q] == group[p]]
        want.add((*p, *min(members), len(members), len({source for source, _ in members})))
    tables = {"erp_a_customers": a, "erp_b_customers": b, "erp_c_customer_master": c, "erp_a_invoices": invoices}
    got = [tuple(r) for r in customer_identity(inputs(spark, tables)).collect()]
    assert len(got) == len(want) and set(got) == want and 1 < len({w[2:4] for w in want}) < len(want)


def test_misspelt_reps_get_the_rep_meant(spark):
    assert len(known_reps()) == 14
    quota = table(spark, "sales_quota_excel_loaded", [{"sales_rep": r} for r in ("Rep — North B", "Rep — North B", "Rep - North B", None)])
    owners = ["rep — south b ", "Rep — Norh B", "Rep — Souch B", "Rep — Sorth B", "Nobody", "Rep — Cluster Nord", ""]
    contracts = table(spark, "erp_b_rep_contracts", [{"account_owner": owner} for owner in owners])
    got = {r.label: tuple(r)[2:] for r in rep_label_repair(quota, contracts).collect()}
    assert got.pop("Nobody")[2:] == got.pop("")[2:] == ("unknown", None)
    assert got == {
        "Rep — North B": (2, 0, "known", "Rep — North B"),
        "Rep - North B": (1, 1, "repaired", "Rep — North B"),
        "rep — south b ": (1, 0, "repaired", "Rep — South B"),
        "Rep — Norh B": (1, 1, "repaired", "Rep — North B"),
        "Rep — Souch B": (1, 1, "repaired", "Rep — South B"),
        "Rep — Sorth B": (1, 1, "ambiguous", None),  # one letter from both South B and North B
        "Rep — Cluster Nord": (1, 2, "repaired", "Rep — Cluster North"),
    }
