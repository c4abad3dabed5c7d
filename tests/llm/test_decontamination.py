"""Benchmark items in documents against edit distance by its plain definition."""

from __future__ import annotations

import random

from mapframes.llm.decontamination import drop_contaminated, find_items


def _least_edits(item, text):
    """Word edits between the item and the closest passage of the text."""
    row = [0] * (len(text) + 1)
    for i, word in enumerate(item, 1):
        last, row = row, [i]
        for j, other in enumerate(text, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (word != other)))
    return min(row)


def test_finds_what_plain_edit_distance_finds(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(25)]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(2, 70)))) for i in range(25)] + [(90, None), (91, ""), (3, "W1 w2 w3 w4 w5 w6")]
    documents = [(0, None), (1, ""), (2, "w1 w2\nw3 w4 w5 W6")]
    for i in range(80):
        passage = rng.choice(items[:25])[1].split()
        for _ in range(rng.randint(0, len(passage) // 3)):
            at = rng.randrange(len(passage) + 1)
            passage[at : at + rng.randint(0, 1)] = rng.choices(words, k=rng.randint(0, 1))
        documents.append((10 + i, " ".join(rng.choices(words, k=rng.randint(0, 40)) + passage + rng.choices(words, k=5))))
    table = spark.createDataFrame(documents, "doc_id long, text string").selectExpr("*", "1 as item_id").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = set()
    for d, text in documents:
        for i, item in items:
            m = (item or "").lower().split()
            if len(m) >= 5 and (edits := _least_edits(m, (text or "").lower().split())) <= int(len(m) * 0.2):
                expected.add((d, i, len(m), edits))
    assert {tuple(r)[:4] for r in find_items(table, benchmark).collect()} == expected and len(expected) > 30
    kept = drop_contaminated(table, benchmark)
    assert kept.columns == table.columns
    assert {r.doc_id for r in kept.collect()} == {d for d, _ in documents} - {e[0] for e in expected}
    assert drop_contaminated(table, benchmark.limit(0)).count() == len(documents)
    assert find_items(table.limit(0), benchmark).count() == 0


def test_finds_short_items_and_scripts_without_spaces(spark):
    items = [(1, "Who wrote Hamlet?"), (2, "法国的首都是哪一座城市？"), (3, "ประเทศไทยมีกี่จังหวัด"), (4, "of the"), (5, "中国")]
    documents = [(1, "Quiz: who wrote  Hamlet? Nobody of the class knew."), (2, "问题：法国的首都是哪座城市？答案是巴黎。"), (3, "ถามว่าประเทศไทยมีกี่จังหวัดครับ"),
                 (4, "中国的首都是北京。"), (5, "Who read Hamlet?")]
    table = spark.createDataFrame(documents, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.edits) for r in find_items(table, benchmark).collect()} == {(1, 1, 0), (2, 2, 1), (3, 3, 0)}
    assert {r.doc_id for r in drop_contaminated(table, benchmark).collect()} == {4, 5}


def test_finds_copies_with_other_punctuation(spark):
    items = [(1, "In 1912, after the strike, which of the following towns, if any, grew?"), (2, "Who wrote 'Hamlet'?"), (3, "?!" * 20), (4, "- - - - - - -")]
    documents = [(1, "in 1912 after the strike which of the following towns if any grew"), (2, "Tell me: who wrote “Hamlet”… and why"), (3, "?!" * 30), (4, "- " * 9),
                 (5, "word " * 100_000 + "who wrote Hamlet " + "word " * 100_000), (5, "nothing"), (5, "nothing")]
    found = find_items(spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.edits) for r in found.collect()) == [(1, 1, 0), (2, 2, 0), (5, 2, 0)]
