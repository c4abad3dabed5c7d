"""Personal data against Python's regular expressions. All addresses and numbers are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

from mapframes.llm import personal_data
from mapframes.llm.personal_data import document_personal_data, redact_personal_data


def _luhn(hit):
    digits = [int(c) for c in hit if c.isdigit()][::-1]
    return 12 <= len(digits) <= 19 and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


BASE = (
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda h: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda h: all(int(p) <= 255 for p in h.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", _luhn),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda h: 9 <= sum(c.isdigit() for c in h) <= 15),
)


def test_spans_match_plain_search(spark, scratch):
    rng = random.Random(12)
    pieces = ["ann.lee@mail.example.com", "a@b", "@", ".", "x_y", "10.0.0.1", "300.1.2.3", "1.2.3.4.5.6.7.8", "4111 1111 1111 1111", "4111111111111112", "5",
              "-", " ", " ", "+1 (377) 555-0271", "+", "call ", "555-0134-221", "(030) 555 0199", "é𝄞", "\n", "word", "000000000000"]
    rows = [(i, "".join(rng.choices(pieces, k=rng.randint(0, 25)))) for i in range(500)] + [(900, None), (901, "7" * 30000), (902, "a" * 30000 + "@")]
    table = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as span", "2 as features")
    table.write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: r for r in document_personal_data(spark, scratch).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        spans = sorted((m.start(), k, m.end()) for k, (_, p, ok) in enumerate(BASE) if i != 902 for m in re.finditer(p, text or "") if ok(m[0]))
        listed = ",".join(f"{BASE[k][0]}:{a}:{b}" for a, k, b in spans)
        assert [got[i][f"n_{name}"] for name, _, _ in BASE] == [sum(s[1] == k for s in spans) for k in range(4)], text
        assert got[i].base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert set(listed.split(",")) <= set(got[i].spans.split(",")) | {""}
    cleaned = redact_personal_data(table)
    assert cleaned.columns == table.columns and not cleaned.where("text like '%ann.lee@mail%'").count()
    assert redact_personal_data(table.limit(0)).count() == 0


def test_finds_numbers_of_looser_formats(spark, scratch):
    # Numbers made up for the test, in a table that also holds card-like numbers which fail their check.
    found = {"local_phone": ["555-123-4567", "(030) 555-0199", "212 555 0143"], "national_id": ["123-45-6789", "219-09-9999"],
             "bank_account": ["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432"]}
    rows = [(f"{lead}{hit}{tail}", f"{kind}:{len(lead)}:{len(lead + hit)}") for kind, hits in found.items() for hit in hits
            for lead, tail in (("", ""), ("they said ", " and left."), ("call ", ", please"))]
    rows += [(x, "") for x in ("id 000-12-3456", "up to 123.456.789 of them", "DE88 3704 0044 0532 0130 00", "v 1.555.123.4567")]
    rows += [(f"order {i}-{i * 7919 % 10000:04d} and {10**8 + i * 7919}", "") for i in range(300)]
    spark.createDataFrame([(i, text) for i, (text, _) in enumerate(rows)], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: r.spans for r in document_personal_data(spark, scratch).collect()}
    assert [(text, got[i]) for i, (text, _) in enumerate(rows)] == rows


def test_learns_from_the_numbers_of_all_texts(spark, monkeypatch):
    # Made-up numbers in more texts than a fixed number of examples would cover.
    learnt = []
    label = personal_data.label_examples
    monkeypatch.setattr(personal_data, "label_examples", lambda *given: learnt.append(label(*given)) or learnt[0])
    texts = spark.range(50_000).selectExpr("concat('order ', id, ' for 219-09-', lpad(id % 10000, 4, '0')) AS text")
    personal_data.find_personal_data(texts)
    constructed = personal_data._candidates(personal_data._constructed(spark)).count()
    assert learnt[0].agg({"weight": "sum"}).first()[0] == 50_000 + 2.5 * constructed
