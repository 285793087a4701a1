"""The filter audit on small made-up tables, against running the filters one after another."""

from __future__ import annotations

import itertools
import random

import pytest

from lastmile.llm import filter_audit


def fails(text, smaller_texts):
    words = [w for w in text.replace("\t", " ").replace("\n", " ").split(" ") if w]
    return {
        "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text),
        "D": any(c in "#$%&*|" for c in text), "E": text in smaller_texts}


def test_every_order_equals_filtering_step_by_step(spark):
    rng = random.Random(8)
    texts = ["", None, "ÀÉ É", "x" * 9 + "A", "x" * 8 + "AA"]
    for i in range(150):
        n, pool = rng.choice([20, 99, 100, 150]), rng.choice([40, 5000])
        words = [f"w{rng.randrange(pool)}" for _ in range(n)]
        texts.append(rng.choice([" ", "\n\t "]).join(words + ["CAPITALS" * 20] * (rng.random() < 0.3) + ["a|b"] * (rng.random() < 0.3)))
    texts += [rng.choice(texts) for _ in range(60)]
    docs = [(i, t, rng.choice(["en", "de", "", None])) for i, t in enumerate(texts)]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i in rng.sample(range(len(texts)), 120)}
    found = filter_audit.audit_filters(
        filter_audit.failure_masks(spark.createDataFrame(docs, "doc_id long, text string, lang string")),
        spark.createDataFrame([(i, *m) for i, m in labels.items()], "doc_id long, quality int, toxic int")).collect()
    table, seen = {}, set()
    for i, text, lang in docs:
        table.setdefault(lang or "", []).append((i, fails(text or "", seen)))
        seen.add(text or "")
    expected, shapley = {}, {}
    for part, rows in table.items():
        for order in map("".join, itertools.permutations("ABCDE")):
            left = rows
            for step, f in enumerate(order, 1):
                gone, left = [r for r in left if r[1][f]], [r for r in left if not r[1][f]]
                mark = lambda k: sum(labels.get(i, (0, 0))[k] == 1 for i, _ in gone)
                expected[part, order, step] = (
                    len(left), len(gone), sum(r[1][f] for r in rows) - len(gone), sum(r[1][f] and sum(r[1].values()) == 1 for r in rows), mark(0), mark(1))
                shapley[part, f] = shapley.get((part, f), 0) + len(gone)
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:-1] for r in found} == expected and len(found) == len(expected)
    assert all(r.shapley == shapley[r.part, r.filter_order[r.step - 1]] for r in found)


def test_odd_rows(spark):
    # A repeated row, null ids and repeated labels: none of the five empty texts repeats one with a smaller id but 9.
    docs = spark.createDataFrame([(3, ""), (3, None), (None, ""), (None, ""), (9, "")], "doc_id long, text string").selectExpr("*", "null lang", "1 mask")
    masks = filter_audit.failure_masks(docs)
    assert sorted((r.doc_id or 0, r.mask) for r in masks.collect()) == [(0, 1), (0, 1), (3, 1), (3, 1), (9, 17)]
    labels = spark.createDataFrame([(9, 1, 0), (9, 0, None), (9, None, None)], "doc_id long, quality int, toxic int")
    last = filter_audit.audit_filters(masks, labels).filter("filter_order = 'EBCDA'").orderBy("step").collect()
    assert [(r.kept, r.removed, r.good_lost, r.toxic_lost) for r in last] == [(4, 1, 1, 0), (4, 0, 0, 0), (4, 0, 0, 0), (4, 0, 0, 0), (0, 4, 0, 0)]
    assert filter_audit.audit_filters(filter_audit.failure_masks(docs.limit(0)), labels).count() == 0


@pytest.mark.parametrize("n", range(6))
def test_adjacent_swaps_reach_every_order(n):
    order = list(range(n))
    seen = {tuple(order)}
    for i in filter_audit.adjacent_swaps(n):
        order[i : i + 2] = order[i + 1], order[i]
        seen.add(tuple(order))
    assert seen == set(itertools.permutations(range(n)))
