"""Searches for personal data and credentials; all of these values are made up for the tests."""

from __future__ import annotations

import random
import re

from labelspark.llm import private_data, secrets

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def expected(text):
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m.group())
            good = {
                "email": True,
                "ip": all(int(part) <= 255 for part in m.group().split(".")) if kind == "ip" else False,
                "card": 13 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }[kind]
            if good:
                out.append((kind, m.start(), m.end()))
    return out


def test_strict_spans(spark):
    texts = [
        "write to jo.doe+x@mail.example.org, or a@b.c@d.e; not a@b or @c.d",
        "漢字 é 10.0.0.1 and 256.1.1.1 and 1.2.3.4.5.6.7.8 and 00010.2.3.4 " + "9" * 50 + ".1.1.1",
        "card 4111 1111 1111 1111, wrong 4111-1111-1111-1112, long " + "4" * 30,
        "call +1 (212) 555-0100 or +44 20 7946 0958. now, +1 2, ++49 30 1234567",
        None,
        "",
        "plain words " * 3000 + "x@y.zz",
        "a." * 5000 + "@",
    ]
    rows = [(i, text, "clash") for i, text in enumerate(texts)] + [(0, texts[0], ""), (None, texts[3], "")]
    found = private_data.find_private_data(spark.createDataFrame(rows, "doc_id long, text string, base string")).collect()
    assert len(found) == len(rows)
    for row in found:
        want = expected(texts[3 if row.doc_id is None else row.doc_id])
        assert [(s.kind, s.start, s.end) for s in row.base] == want
        assert all(a.end <= b.start or b.end <= a.start for a in row.added for b in row.base)


def test_secrets_found_and_false_alarms_removed(spark):
    rows = []
    for i in range(60):
        value = f"{i * 7919:08d}aB3xK9{i * 104729:010d}Qz"
        rows.append((i, f"config api_key = {value} end", "app/settings.py"))
        rows.append((100 + i, f"see documentation/internationalization/page and the word counterrevolutionaries{'s' * (i % 5)}", "doc/readme"))
    rows += [(300, None, None), (301, "", "x"), (0, rows[0][1], rows[0][2])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = secrets.find_secrets(docs).collect()
    assert len(found) == len(rows)
    for row in found:
        assert len(row.secrets) == (row.doc_id < 60)
        for s in row.secrets:
            assert s.start == len("config api_key = ")


def test_added_spans_do_not_depend_on_the_first_documents(spark):
    rows = [(i, f"order 55-{i:04d}-12-{i * 7:04d} shipped") for i in range(400)]
    rows += [(1000 + i, f"mail to user{i}@mail.example.org today") for i in range(300)]
    rows += [(2000 + i, f"mail to user{i}@müller{i}.example today") for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = private_data.find_private_data(docs, sample_rows=100).where("doc_id >= 2000").collect()
    assert [len(row.added) for row in found] == [1] * 5


def test_disguised_data_is_found_and_other_numbers_stay(spark):
    """Made-up addresses and phone numbers, some disguised, among dates, part numbers and measures."""
    rng = random.Random(6)
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    phone = lambda: f"{rng.randint(1, 99)} ({number(3)}) {number(3)}-{number(4)}"
    name = lambda: "".join(rng.choice("abcdefghij") for _ in range(6))
    rows = [(i, f"write to {name()}{rng.choice(['', '.' + name()])}@{name()}.{rng.choice(['org', 'example.org'])} or call +{phone()} today") for i in range(400)]
    rows += [(1000 + i, f"reach {name()} (at) {name()} (dot) org or ring {phone()} today") for i in range(60)]
    rows += [(2000 + i, rng.choice([f"part {number(4)}-{number(4)}-{number(2)} fits", f"on 2020-0{rng.randint(1, 9)}-1{number(1)} 10.30", f"id {number(12)} and x{number(9)}", "look at (at) it"])) for i in range(600)]
    found = private_data.find_private_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    hits = {row.doc_id: {span.kind for span in row.added} for row in found}
    assert sum({"spelled", "number"} <= hits[1000 + i] for i in range(60)) >= 54
    assert sum(bool(hits[2000 + i]) for i in range(600)) <= 12


def test_rare_secrets_after_many_false_alarms(spark):
    rows = [(i, f"see documentation/internationalization/page{i} for more", "doc/readme") for i in range(400)]
    rows += [(1000 + i, f"then they wrote ghp_{i * 7919:08d}aB3xK9{i * 104729:010d}Qz on the wall", "doc/readme") for i in range(6)]
    rows += [(2000, f"password = {'4f9a' * 6}", "doc/readme")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").coalesce(1)
    found = secrets.find_secrets(docs, sample_rows=100).where("size(secrets) > 0").collect()
    assert {row.doc_id for row in found} == {*range(1000, 1006), 2000}


def test_word_letters_come_from_the_corpus(spark):
    docs = spark.createDataFrame([("the garden gate",), ("a garden",), ("Garden!",), ("xkqz",)], "text string")
    found = spark.createDataFrame([("gardenXkqz0123456",), ("0123456789abcdefg",)], "value string")
    counts = {row["value"]: row.word_chars for row in secrets.with_word_chars(found, docs).collect()}
    assert counts == {"gardenXkqz0123456": 6, "0123456789abcdefg": 0}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert private_data.find_private_data(docs).count() == 0
    assert secrets.find_secrets(docs).count() == 0
