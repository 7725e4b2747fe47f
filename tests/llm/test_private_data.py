"""Personal data in very long texts, and the checked kinds against plain Python. All texts are made up for the tests."""

import random
import re

from cirrus.llm import pii

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def valid(kind, value):
    digits = [int(c) for c in value if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def test_texts_that_repeat_a_gazetteer_word(spark):
    many = 100_000
    texts = ["key " * many, "password: " * many, "page = key " * many + "X7", "clé est " * 2001 + "kX93-aa77", "mot de passe " * many + "hunter2"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    model = {"form": {}, "word": {"": 1.0}}  # takes every candidate
    found = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r._private] for r in pii.find_private(docs, model).collect()}
    assert found[0] == ["key"] and found[1] == ["password"] and found[2] == ["X7"] and found[4] == ["hunter2"]
    assert found[3][-1] == "kX93-aa77"
    assert pii.mask_private(docs).count() == len(texts)


def test_checked_kinds_match_plain_search(spark):
    pieces = ["4111 1111 1111 1111", "4111111111111111", "10.0.0.1", "256.1.1.1", "1.2.3.4.5", "a.b+c@d-e.f", "x@y", "@", ".", "+1 (706) 555-3138", "+", "0", " ", "-", "é\U0001f600", "12345678901237", "\n", "jo@mail.example.com"]
    pick = random.Random(4)
    texts = ["".join(pick.choice(pieces) + pick.choice(["", " "]) for _ in range(12)) for _ in range(400)] + ["", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for row in pii.find_private(docs, {"form": {}, "word": {}}).collect():
        wanted = [(m.start(), rank, kind, m.end()) for rank, (kind, form) in enumerate(FORMS.items()) for m in re.finditer(form, texts[row.doc_id] or "") if valid(kind, m[0])]
        assert [tuple(s) for s in row._private] == sorted(wanted), texts[row.doc_id]
