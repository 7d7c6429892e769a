from __future__ import annotations

import re
from collections import Counter

from smogflow.llm.line_quality import judge, measures
from tests.llm.conftest import documents, made_up_text


def plain_measures(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(runs)
    repeated = {i + k for i, r in enumerate(runs) if times[r] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(repeated))


def test_measures_follow_their_definition():
    for text in ["", "a a a a", "a b c\na b c\n\n \na b c", "é#|\x1c\xa0<x> *", made_up_text(1, 200), "x y z x y z w x y"]:
        assert measures(text) == plain_measures(text)


def test_lines_repeated_within_a_source_deplete_a_document(spark):
    shared = made_up_text(1000, 40)
    rows = [(i, shared.upper() + f" {i}\n" + made_up_text(i, 60), "a") for i in range(30)]  # mostly its own
    rows += [(100 + i, f"{shared} {i}\n" + made_up_text(i, 20), "a") for i in range(5)]  # mostly shared
    rows += [(200, f"{shared} 5\n" + made_up_text(200, 20), "b")]  # unknown at this source
    rows += [(300 + i, made_up_text(300, 80), "b") for i in range(40)]  # copies of one text count once
    kept = {r.doc_id: r.kept for r in judge(documents(spark, rows, "line")).collect()}
    assert all(kept[i] for i in range(30)) and not any(kept[100 + i] for i in range(5))
    assert kept[200] and all(kept[300 + i] for i in range(40))


def test_repeated_lines_are_caught_in_sources_of_any_size(spark):
    shared = made_up_text(1000, 40)
    rows = [(i, f"{shared}\n" + made_up_text(i, 20), "a") for i in range(25)]
    rows += [(100 + i, made_up_text(100 + i, 60), "a") for i in range(3000)]
    kept = {r.doc_id: r.kept for r in judge(documents(spark, rows)).collect()}
    assert not any(kept[i] for i in range(25)) and all(kept[100 + i] for i in range(3000))


def test_odd_rows(spark, odd_rows):
    got = judge(documents(spark, odd_rows, "content")).collect()
    assert sorted(str(r.doc_id) for r in got) == sorted(str(r[0]) for r in odd_rows)
    assert {r.doc_id: r.kept for r in got} == {1: False, 2: False, 3: False, 4: True, 5: False, 6: True, None: True, 7: True}
    assert judge(documents(spark, odd_rows).limit(0)).count() == 0
