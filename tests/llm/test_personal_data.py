"""Personal data found by form equals a plain search; words beside it lead to identifiers of other forms."""

import re

import pytest

from bourse.llm import personal_data

SCHEMA = "doc_id long, text string, found string, row long"  # with columns named like results
# Addresses and numbers made up for the test.
TEXTS = [
    None, "", "no digits", "a.b@mail.example.com,x@y", "a@b.c.@d.e", "a@b@c.d", ".@x..y", "é" * 5 + " q@r-s.t-u.vé", "x" * 5000 + "@y",
    "10.0.0.1 256.1.1.1 1.2.3.4.5.6.7.8 01.002.3.255", "4111 1111 1111 1111", "4111-1111-1111-1111-1", "1 4111111111111111  4111111111111112",
    "0" * 14, "0" * 19, "0" * 20, "4" * 3000, "+1 (555) 010-9999.", "+1.2.3", "+12 ((( 3456789012 )", "+1+44 20 7946 0018 now +1234567890123456",
    "call +44 20 7946 0018 or mail a@b.cd from 10.1.1.1, 4111111111111111\nthen 7" * 3,
]


def luhn(digits):
    values = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(v - 9 * (v > 9) for v in values) % 10 == 0


def plain(text):
    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    ]
    return sorted((m.start(), k, m.end()) for k, (form, holds) in enumerate(rules) for m in re.finditer(form, text or "") if holds(m))


def test_forms_equal_a_plain_search(spark):
    rows = [(i, t, "x", 1) for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "x", 1), (None, TEXTS[4], "x", 1)]
    got = personal_data.find_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()
    seeds = [(r.doc_id, [(s.start, s.kind, s.end) for s in r.found if s.seed]) for r in got]
    assert sorted(map(str, seeds)) == sorted(str((i, plain(t))) for i, t, *_ in rows)
    assert personal_data.find_personal_data(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.fixture(scope="module")
def letters(spark):
    """Made-up letters: 'Telefon' stands before numbers only, 'the' before anything, 'Durchwahl' once beside what 'Telefon' finds."""
    texts = [f"Ask Ann, Telefon: +49 30 5550{i:03d} in the morning, the {i}{i}{i}12345 way" for i in range(6)]
    texts += ["Her Telefon 030/5550177 rings", "Order 12345678 came", "Durchwahl 030/5550177", "Durchwahl 030/5550178, Telefon 030/5550178"]
    texts += ["Durchwahl 030/5550179, Telefon 030/5550179", "Durchwahl 030/5550180"]
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")


def test_patterns_lead_to_other_forms(letters):
    rows = {r.doc_id: r for r in personal_data.find_personal_data(letters).collect()}
    texts = {r.doc_id: r.text for r in letters.collect()}
    found = {i: [texts[i][s.start : s.end] for s in r.found if not s.seed] for i, r in rows.items()}
    assert found[6] == ["030/5550177"] and found[8] == ["030/5550177"] and found[7] == []
    assert found[11] == ["030/5550180"]  # by a pattern that was learned from what the first one found
    assert not any(found[i] for i in range(6)) and all(s.kind == 3 for r in rows.values() for s in r.found)


def test_plans_have_no_python(letters):
    plan = personal_data.find_forms(letters)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
