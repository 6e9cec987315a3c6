"""Corrections of dish names against all pairs, on made-up orders."""

import datetime as dt
import random
from collections import Counter

from thali.operators.dish_names import corrected_orders, dish_name_correction
from thali.plans.warehouse import build_star
from thali.schemas import ORDER_SCHEMA


def distance_one(a, b):
    """Whether one insertion, deletion, substitution or swap of neighbours turns ``a`` into ``b``."""
    letters = set(a + b)
    edits = {a[:i] + a[i + 1:] for i in range(len(a))} | {a[:i] + c + a[i:] for i in range(len(a) + 1) for c in letters}
    edits |= {a[:i] + c + a[i + 1:] for i in range(len(a)) for c in letters}
    return b in edits | {a[:i] + a[i + 1] + a[i] + a[i + 2:] for i in range(len(a) - 1)}


def test_corrections_match_all_pairs(spark, store):
    pick = random.Random(4)
    orders = {"paneer tikka": 2000, "paneer tika": 150, "paner tika": 12, "panr tika": 1, "paneer tikak": 200, "masala dosa": 30,
              "masala dosb": 3, "masala dosc": 4, "masala dosas": 2, "idli": 90, "idly": 2, "": 20, "garlic naan": 5, "garlic nann": 5}
    for _ in range(60):
        word = list(pick.choice(["paneer tikka", "masala dosa"]))
        word[pick.randrange(len(word))] = pick.choice("aeiou")
        orders.setdefault("".join(word), pick.choice([1, 2, 3, 40]))
    day = dt.date(2025, 1, 1)
    spelled = lambda name, k: None if name is None else name.title() if k % 2 else f" {name}"
    rows = [("S", "C", day + dt.timedelta(k), "R", "L", "M", spelled(name, k), None, None, None) for name, n in orders.items() for k in range(n)]
    rows += [("S", "C", day - dt.timedelta(1), "R", "L", "M", None, None, None, None)]
    star = build_star(spark.createDataFrame(rows, ORDER_SCHEMA), store)
    right = {}
    for name, n in sorted(orders.items(), key=lambda x: -x[1]):
        linked = [(-m, other) for other, m in orders.items() if min(len(name), len(other)) >= 6 and other != name
                  and m >= 10 * n and distance_one(name, other)]
        right[name] = right[min(linked)[1]] if linked else name
    found = dish_name_correction(star)
    assert {r.dish_key: (r.corrected_key, r.total_orders) for r in found.collect()} == {n: (right[n], orders[n]) for n in orders}
    assert right["panr tika"] == "paneer tikka" and len({n for n in orders if right[n] != n}) > 10
    after = Counter((r.dish_name or "").lower() for r in corrected_orders(star, found).collect())
    want = Counter({"": 1})
    for name, n in orders.items():
        want[right[name]] += n
    assert after == want
