from __future__ import annotations

import re

from smogflow.llm.contamination import find_contamination, find_phrases
from tests.llm.conftest import documents, made_up_text


def runs(text: str | None) -> set:
    words = [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def test_items_inside_documents_of_any_length(spark, odd_rows):
    items = [(i, made_up_text(5000 + i, 5 + 4 * i)) for i in range(20)] + [(50, None), (51, "too short"), (52, ""), (3, made_up_text(5003, 17))]
    rows = list(odd_rows)
    for i, text in items[:20]:
        words = text.split()
        around = made_up_text(i, 20 if i % 2 else 9000)
        rows.append((100 + i, f"{around} {text.upper()}, {around}", "a"))
        rows.append((200 + i, f"{around} {' '.join(words[:len(words) * 9 // 10])} {around}", "a"))
        rows.append((300 + i, f"{around} {' '.join(words[:len(words) // 2])} {around}", "a"))
    rows.append((None, items[7][1], None))
    table = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.containment for r in find_contamination(documents(spark, rows, "hash"), table).collect()}
    want = {(d, i): len(runs(t) & runs(item)) / len(runs(item)) for d, t, _ in rows for i, item in items if runs(item)}
    assert got == {k: v for k, v in want.items() if v >= 0.8} and (None, 7) in got
    assert find_contamination(documents(spark, rows).limit(0), table).count() == 0
    assert find_contamination(documents(spark, rows), table.limit(0)).count() == 0


def test_items_in_scripts_without_spaces(spark):
    items = {1: "水在标准大气压下的沸点是多少度", 2: "日本で一番高い山はどこですか", 3: "ประเทศไทยมีกี่จังหวัด", 4: "水是什么"}
    rows = [(i, f"前面还有别的文字{text}后面也有 and more", "a") for i, text in items.items()] + [(9, "这里只有完全不同的一句话而已", "a")]
    table = spark.createDataFrame(list(items.items()), "item_id long, text string")
    got = sorted((r.doc_id, r.item_id, r.containment) for r in find_contamination(documents(spark, rows), table).collect())
    assert got == [(1, 1, 1.0), (2, 2, 1.0), (3, 3, 1.0)]


def test_items_too_short_for_shingles_are_found_whole(spark, odd_rows):
    items = {1: "Blue whale", 2: "42", 3: "水是什么", 4: "one two three four five", 5: None, 6: " ?! ", 7: "the end of it", 8: "blue, WHALE!"}
    texts = {101: "A blue whale: 42 tons", 102: "blue or whale", 103: "我问水是什么吗", 104: "one two three four five", 105: "142 blue-whale", 106: "the end of"}
    rows = [*odd_rows, *((i, t, "a") for i, t in texts.items()), (101, texts[101], "a")]
    table = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = sorted(tuple(r) for r in find_phrases(documents(spark, rows, "phrase"), table).collect())
    assert found == [(101, 1), (101, 2), (101, 8), (103, 3), (105, 1), (105, 8)]
    assert find_phrases(documents(spark, rows), table.where("item_id = 4")).count() == 0
