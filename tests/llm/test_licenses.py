"""License phrases against a plain search, and template regions."""

from __future__ import annotations

import random
import re

from mapframes.llm.licenses import PHRASES, Automaton, scan_licenses


def test_optional_and_replaceable_regions():
    a = Automaton("granted [[free of charge]] to {{2}} persons [[or [[legal]] entities]] only")
    ends = {t: a.match([w.encode() for w in t.split()], 0) for t in (
        "granted to persons only", "granted free of charge to all such persons or entities only now",
        "granted to persons or legal entities only", "granted free to persons only", "granted to one two three persons only",
        "granted to persons")}
    assert list(ends.values()) == [4, 11, 7, None, None, None]


def test_phrases_match_plain_search(spark):
    rng = random.Random(4)
    pieces = ["Under the MIT License", "the mit", "under", "license", "Apache License, Version 2.0", "CC BY-NC", "cc", "by", "nc", "é", "x", "All rights reserved.",
              "GNU General Public License, version 3", "\n", "--"]
    rows = [(i, " ".join(rng.choices(pieces, k=rng.randint(0, 25)))) for i in range(200)] + [(None, "under the mit license"), (7, None)]
    got = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "2 as score").coalesce(1)).collect()
    for (i, text), r in zip(rows, got):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        found = [(k, label) for label, p in PHRASES.items() for k in range(len(words)) if words[k : k + len(p.split())] == p.split()]
        starts = [k for k, _ in found]
        base = ",".join(sorted({label for _, label in found}))
        assert (r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (
            i, len(words), len(found), min(starts, default=None), max(starts, default=None), base)
        assert set(base.split(",")) - {""} <= set(r.labels.split(",")) and 0 <= r.score <= 1
        assert ("mit" in r.labels.split(",")) == ("the mit license" in " ".join(words))
        assert ("gpl-3" in r.labels) == ("gnu general public license version 3" in " ".join(words))
