from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from smogflow.llm.mixing import mix, mixed_documents
from tests.llm.conftest import documents, made_up_text


def fair_targets(sizes: dict, share: float, most: float) -> dict:
    """Reshares the excess over each limit again and again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    left, targets, free = share * sum(sizes.values()), {}, set(order)
    while free:
        level = left / sum(weights[s] for s in free)
        full = {s for s in free if level * weights[s] >= most * sizes[s]}
        for s in full or free:
            targets[s] = min(most * sizes[s], level * weights[s])
        if not full:
            break
        left -= sum(targets[s] for s in full)
        free -= full
    return targets


@pytest.mark.parametrize("block_words", [7, 256])
def test_targets_are_met_and_no_document_is_taken_more_than_twice(spark, block_words):
    rows = [(i, made_up_text(i, 5 + i * 7 % 90), ["hot", "hot", "b", "c", None][i % 5]) for i in range(200)]
    got = mixed_documents(documents(spark, rows, "taken"), block_words=block_words).collect()
    assert sorted(r.doc_id for r in got) == list(range(200))
    sizes, taken = Counter(), Counter()
    for r in got:
        assert r.size == len(rows[r.doc_id][1].split()) and 0 <= r.taken <= 2 * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
    want = fair_targets(sizes, 1.5, 2.0)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
    assert all(abs(taken[s] - want[s]) <= 0.5 for s in sizes)


def test_every_stretch_of_the_schedule_holds_the_sources_in_proportion(spark):
    rows = [(i, made_up_text(i, 64), "abc"[i % 3]) for i in range(300)]
    pieces, targets = mix(documents(spark, rows), block_words=64)
    goals = {r.source_no: r.target for r in targets.collect()}
    order = sorted({(r.slot, r.source_no) for r in pieces.where("slot is not null").collect()})
    seen = defaultdict(int)
    for n, (_, source) in enumerate(order, 1):
        seen[source] += 1
        if n % 50 == 0:
            assert all(abs(seen[s] / n - g / sum(goals.values())) < 0.12 for s, g in goals.items())


def test_odd_rows_and_reruns(spark, odd_rows):
    docs = documents(spark, odd_rows, "size")
    first, again = (sorted(map(str, mixed_documents(docs).collect())) for _ in range(2))
    assert first == again and len(first) == len(odd_rows)
    assert mixed_documents(docs.limit(0)).count() == 0
    assert [r.taken for r in mixed_documents(docs.where("doc_id < 4")).collect()] == [0, 0, 0]
