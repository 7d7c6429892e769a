from __future__ import annotations

import random
from itertools import permutations

import numpy as np

from smogflow.llm.filter_audit import filter_audit, position_counts
from tests.llm.conftest import documents, made_up_text


def plain_audit(rows, good, toxic):
    """The same report by applying the filters one after the other, in every order, to lists of documents."""
    texts = [(i, t or "", s or "") for i, t, s in rows]

    def fails(row):
        i, text, _ = row
        words = [w for w in text.translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
        return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text), "D": any(c in "#$%&*|" for c in text),
                "E": i is not None and any(j is not None and j < i and text == t for j, t, _ in texts)}

    judged, found = [(r[0], r[2], fails(r)) for r in texts], []
    for part in {s for _, _, s in texts}:
        own, removals = [j for j in judged if j[1] == part], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                out, after = [j for j in left if j[2][name]], [j for j in left if not j[2][name]]
                found.append([part, "".join(order), step, len(after), len(out), sum(j[2][name] for j in own) - len(out),
                              sum(j[2][name] and sum(j[2].values()) == 1 for j in own),
                              sum(j[0] in good for j in out), sum(j[0] in toxic for j in out), name])
                removals[name] += len(out)
                left = after
        found = [[*f[:-1], removals[f[-1]]] if f[0] == part else f for f in found]
    return sorted(map(tuple, found))


def test_audit_equals_filtering_in_every_order(spark, odd_rows):
    pick = random.Random(3)
    rows = list(odd_rows)
    for i in range(60):
        text = made_up_text(pick.randint(100, 115), pick.choice([150, 250]))
        text = pick.choice([text, text.upper(), text + " 5%", (text + " ") * 3])
        rows.append((pick.choice([i + 10, i + 10, None]), text, pick.choice(["a", "b", "", None])))
    good, toxic = set(range(10, 70, 2)), set(range(10, 70, 5))
    labels = spark.createDataFrame([(i, int(i in good), int(i in toxic)) for i in range(5, 70)] + [(12, 0, None), (None, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    found = filter_audit(documents(spark, rows, extra="failed"), labels)
    assert sorted(map(tuple, found.collect())) == plain_audit(rows, good, toxic)


def test_audit_of_no_documents(spark):
    assert filter_audit(documents(spark, []), spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


def test_position_counts():
    numbers = np.random.default_rng(1)
    for size in (0, 1, 2, 3, 4, 1000, 4099):
        words = numbers.integers(0, 1 << 32, size, np.uint32)
        assert position_counts(words).tolist() == [int((words >> b & 1).sum()) for b in range(32)]
