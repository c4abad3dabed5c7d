"""Very long texts, repeated rows, clashing column names and empty tables, for operators whose own tests leave them out.

All texts, credentials and addresses here are made up for the tests.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from mapframes.llm.chat import conversation_digests, format_turns, read_turn
from mapframes.llm.licenses import scan_licenses
from mapframes.llm.mixing import mix_documents
from mapframes.llm.near_duplicates import near_duplicates
from mapframes.llm.neighbours import nearest_neighbours
from mapframes.llm.personal_data import find_personal_data
from mapframes.llm.secrets import find_secrets
from mapframes.llm.toxicity import FactorizationMachine, score_toxicity, train

LONG = "plain words " * 100_000


def documents(spark, rows, extra="1 as score"):
    return spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", extra)


def test_toxicity(spark):
    rows = [(i, "you utter zorg" if i % 4 == 0 else "a fine day") for i in range(400)]
    machine = train(documents(spark, rows), spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int"))
    odd = documents(spark, [(1, LONG + "zorg"), (2, "zorg"), (2, "zorg"), (3, None), (4, "")], "doc_id as score")
    got = sorted((r.doc_id, round(r.score, 9)) for r in score_toxicity(odd, machine).collect())
    assert got[1] == got[2] and got[3][1] == got[4][1] and all(0 <= s <= 1 for _, s in got)
    assert got[0][1] > got[3][1] and score_toxicity(odd.limit(0), machine).count() == 0


def test_pairs_of_terms_add_the_product_of_their_factors():
    pick = np.random.default_rng(0)
    machine = FactorizationMachine(np.arange(12))
    machine.values = {"bias": np.array([-0.3]), "weights": pick.normal(size=12), "factors": pick.normal(size=(12, 8))}
    for terms in ([], [3], [1, 4, 7, 11]):
        total = -0.3 + sum(machine.values["weights"][t] for t in terms)
        total += sum(machine.values["factors"][a] @ machine.values["factors"][b] for a, b in itertools.combinations(terms, 2))
        x = machine.table(np.zeros(len(terms), np.int64), np.array(terms, np.int64), 1)
        assert machine.chances(x)[0] == pytest.approx(1 / (1 + math.exp(-total)), rel=1e-5)


def test_license_scan(spark):
    odd = documents(spark, [(1, LONG + "under the MIT license"), (2, "cc by-nc"), (2, "cc by-nc")], "'x' as labels")
    got = sorted((r.doc_id, r.n_words, r.first_word, r.base_labels) for r in scan_licenses(odd).collect())
    assert got == [(1, 200_004, 200_000, "mit"), (2, 3, 0, "cc-by-nc"), (2, 3, 0, "cc-by-nc")]
    assert scan_licenses(odd.limit(0)).count() == 0


def test_chat_format(spark):
    turns = spark.createDataFrame([(1, 0, "user", LONG + "<|im_end|>"), (2, 0, "assistant", "ok"), (2, 0, "assistant", "ok")],
                                  "conv_id long, turn long, role string, text string")
    formatted = format_turns(turns)
    assert sorted(read_turn(r.formatted) for r in formatted.collect()) == sorted((r.role, r.text) for r in turns.collect())
    assert {r.conv_id: (r.n_turns, r.loss_chars) for r in conversation_digests(formatted).collect()} == {1: (1, 0), 2: (2, 4)}
    assert conversation_digests(format_turns(turns.limit(0))).count() == 0


def test_neighbours(spark):
    table = spark.createDataFrame([(i, [1.0, float(i)], 9) for i in range(4)], "vec_id long, embedding array<double>, score int")
    got = nearest_neighbours(table, F.col("vec_id") == 0, k=3).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 1.0), (0, 2, 2, 1.0), (0, 3, 3, 1.0)]
    assert nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_mix_of_repeated_documents(spark):
    table = documents(spark, [(i // 2, "two words") for i in range(40)], "if(doc_id < 10, 'a', 'b') as source")
    got = mix_documents(table).select("document.doc_id", "passes").collect()
    assert len(got) == 40
    assert all(len({r.passes for r in got if r.doc_id == i}) == 1 for i in range(20))


def test_secrets_in_a_long_text(spark):
    text = LONG + "password: hunter2hunter2 " + LONG
    [row] = find_secrets(documents(spark, [(1, text)])).collect()
    assert [(s.start, s.end) for s in row.secrets] == [(len(LONG), len(LONG) + 24)]


def test_near_duplicates_of_long_texts(spark):
    words = [f"w{i}" for i in range(60_000)]
    near = words[:30_000] + ["other"] + words[30_001:]
    table = documents(spark, [(1, " ".join(words)), (2, " ".join(near)), (3, " ".join(words[:40_000]))], "0 as kept")
    assert {r.doc_id: (r.component_id, r.kept) for r in near_duplicates(table).collect()} == {1: (1, True), 2: (1, False), 3: (3, True)}


def test_personal_data_of_repeated_rows(spark):
    rows = find_personal_data(documents(spark, [(1, "write to ann@example.org"), (1, "write to ann@example.org")])).collect()
    assert len(rows) == 2 and rows[0] == rows[1]
    assert (9, 24) in [(s.start, s.end) for s in rows[0].personal_data]
