from __future__ import annotations

import re

from smogflow.llm.personal_data import BASE_NAMES, find_personal_data, redact_personal_data
from tests.llm.conftest import documents


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text: str) -> list[tuple]:
    count = lambda m: len(re.sub("[^0-9]", "", m))
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= count(m) <= 19 and luhn(re.sub("[^0-9]", "", m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= count(m) <= 15)]
    return [(name, m.start(), m.end()) for name, p, ok in kinds for m in re.finditer(p, text) if ok(m[0])]


# Made up for the test: addresses of reserved domains and numbers that only pass their checks.
TEXTS = [
    "é a@b.co_x@d.example, x@y@z.example.com. me@localhost a.b%c+d@q-r.example..",
    "1.2.3.4.5.6.7.8 and 001.2.3.004 or 256.1.1.1, 1.2.3 and 12.34.56.78x9.9.9.9",
    "4111 1111 1111 1111, 4111-1111-1111-1112, 5 4111111111111111 7, 41111111111111111111 4111 1111  1111 1111",
    "+1 (017) 555-7713 +49.30.1234567- +12 +1234567890123456 ++44 20 7946 0000)",
    "𝄞 4111111111111111 " + "x@y.example " * 90 + "a" * 20_000 + " " + "7" * 20_000 + " +1 222 333 4444",
    "10.0.0.1\n10.0.0.2 " * 150,
]


def test_base_kinds_agree_with_plain_matching(spark):
    docs = documents(spark, [(i, t, "a") for i, t in enumerate(TEXTS)], "spans")
    for r in find_personal_data(docs).collect():
        assert [(s.kind, s.start, s.end) for s in r.spans if s.kind in BASE_NAMES] == plain_spans(TEXTS[r.doc_id])


def test_numbers_confirmed_by_check_digits_or_context(spark):
    rows = [(1, "IBAN GB82 WEST 1234 5698 7654 32 here", "a"), (2, "GB83 WEST 1234 5698 7654 32", "a"),
            (3, "her SSN is 123-45-6789", "a"), (4, "part 123-45-6789", "a")]
    got = {r.doc_id: [s.kind for s in r.spans] for r in find_personal_data(documents(spark, rows)).collect()}
    assert got == {1: ["iban"], 2: [], 3: ["social_security"], 4: []}


def test_context_reaches_across_other_numbers(spark):
    # Made up for the test: numbers that belong to nobody.
    texts = ["SSN: 123-45-6789, 234-56-7890", "123-45-6789, 234-56-7890 (SSN)", "SSN: 123-45-6789, 234-56-7890, 345-67-8901, 456-78-9012",
             "SSN" + " " * 38 + "123-45-6789", "123-45-6789 " * 30 + "SSN"]
    docs = documents(spark, list(zip(range(5), texts, "aaaaa")))
    want = {0: [5, 18], 1: [0, 13], 2: [5, 18, 31], 3: [], 4: [12 * i for i in range(26, 30)]}
    assert {r.doc_id: [s.start for s in r.spans] for r in find_personal_data(docs).collect()} == want
    assert {r.doc_id: r.text.count("<SOCIAL_SECURITY>") for r in redact_personal_data(docs).collect()} == {i: len(w) for i, w in want.items()}


def test_redaction_leaves_the_rest_as_it_is(spark, odd_rows):
    docs = documents(spark, [(i, t, "a") for i, t in enumerate(TEXTS)] + [(r[0], r[1], r[2]) for r in odd_rows], "found")
    masked = redact_personal_data(docs)
    assert masked.columns == docs.columns and masked.count() == docs.count()
    assert not [r for r in find_personal_data(masked).collect() if r.spans]
    one = documents(spark, [(1, "Write a@b.example or +1 222 333 4444, not 1.2.3", "a")])
    assert redact_personal_data(one).first().text == "Write <EMAIL> or <PHONE>, not 1.2.3"


def test_odd_rows(spark, odd_rows):
    got = find_personal_data(documents(spark, odd_rows, "kind")).collect()
    assert len(got) == len(odd_rows) and all(r.spans == [] for r in got)
    assert find_personal_data(documents(spark, odd_rows).limit(0)).count() == 0
