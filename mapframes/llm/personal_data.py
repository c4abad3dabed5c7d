"""Find personal data in texts: candidate spans, boosted trees and a calibrated threshold.

Generators propose spans, which may overlap. Strict formats with a check of their
own (e-mail and IP addresses, card and phone numbers in full) are taken as they
are. Candidates of looser formats are taken when gradient-boosted trees, which
see their format and the text around them, score them above a threshold. The
trees learn from candidates of the same looser formats, which published number
rules and the words before them label: those of all texts, and constructed ones,
so that no format lacks examples when the texts hold few. Candidates that look
the same to the trees are one example with a weight, so there are few examples
however many texts there are. The threshold is the lowest that keeps the wanted
precision on examples that they have not seen. All of it is DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mapframes.llm.spans import SPAN, count_kind, find_spans, join_spans, none, redact, spans_text, with_text
from mapframes.sinks.extract import materialize

#: So many constructed texts join the examples. They count once for every ``TEXTS_PER_SET`` texts, and once at least.
CONSTRUCTED = 6_000
TEXTS_PER_SET = 20_000
PRECISION = 0.95
AROUND = 24
_LOCAL = "A-Za-z0-9._%+-"
#: Where a match may begin: not inside a run of its first characters, unless the last match ended there.
_AFTER = r"(?:\G|(?<![{}]))"
_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_CUES = "(?i)(?:phone|tel|call|fax|mobile|mail|contact|card|account|iban|ssn|ip|address)"


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, F.lit("[^0-9]"), F.lit(""))


def _is_card(hit: Column) -> Column:
    """12 to 19 digits whose Luhn sum ends in 0."""
    digits = F.reverse(_digits(hit))

    def add(total: Column, at: Column) -> Column:
        digit = F.substring(digits, at, F.lit(1)).cast("int")
        return total + F.when(at % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    count = F.length(digits)
    return F.when(count.between(12, 19), F.aggregate(F.sequence(F.lit(1), count), F.lit(0), add) % 10 == 0).otherwise(False)


def _account_remainder(account: Column) -> Column:
    """ISO 13616: the remainder by 97, which is 1 for a valid account number."""
    plain = F.regexp_replace(account, F.lit("[^A-Z0-9]"), F.lit(""))
    signs = F.split(F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4)), "")

    def add(rest: Column, sign: Column) -> Column:
        return F.when(sign == "", rest).when(sign >= "A", (rest * 100 + F.ascii(sign) - 55) % 97).otherwise((rest * 10 + F.ascii(sign) - 48) % 97)

    return F.aggregate(signs, F.lit(0), add)


#: Kind, pattern, a quick sign that a text may hold it, and the check of a match (None: the trees decide).
GENERATORS: tuple[tuple[str, str, str, Callable[[Column], Column] | None], ...] = (
    ("email", _AFTER.format(_LOCAL) + f"[{_LOCAL}]++@[A-Za-z0-9-]++(?:\\.[A-Za-z0-9-]+)++", "@", lambda hit: F.lit(True)),
    ("ip", _AFTER.format("0-9") + r"[0-9]++(?:\.[0-9]+){3}", r"[0-9]\.[0-9]", lambda hit: hit.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")),
    ("card", _AFTER.format("0-9") + r"[0-9](?:[\x20-]?[0-9])++", r"[0-9][0-9\x20-]{10}", _is_card),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", lambda hit: F.length(_digits(hit)).between(9, 15)),
    ("local_phone", r"(?<![0-9+(])\(?[0-9]{3,4}\)?[\x20./-][0-9]{3}[\x20.-]?[0-9]{3,4}(?![0-9])", r"[0-9]{3}\)?[\x20./-][0-9]{3}", None),
    ("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", r"[0-9]-[0-9]{2}-[0-9]", None),
    ("bank_account", r"(?<![A-Z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20[0-9]{1,3}|[A-Z0-9]{1,3})?(?![A-Z0-9])", r"[A-Z]{2}[0-9]{2}", None),
)
KINDS = [g[0] for g in GENERATORS]
BASE_KINDS = 4
#: What a match of a looser format looks like by the published rules for such numbers. Nine digits in equal groups may be an amount.
_RULES: dict[str, Callable[[Column], Column]] = {
    "local_phone": lambda hit: ~hit.rlike(r"^[0-9]{3}([\x20.])[0-9]{3}\1[0-9]{3}$"),
    "national_id": lambda hit: hit.rlike("^(?!000|666|9[0-9]{2}-[0-4])[0-9]{3}-(?!00)[0-9]{2}-(?!0000)"),
    "bank_account": lambda hit: _account_remainder(hit) == 1,
}
_FEATURES = ["length", "digits", "separators", "groups", "letters", "same", "after_letter", "before_letter", "cue", "rule", "part"]


def _spans(text: Column, kinds: range, checked: bool) -> Column:
    """Matches of some generators; ``checked`` leaves out those that fail their check."""
    parts = []
    for kind in kinds:
        _, pattern, sign, check = GENERATORS[kind]
        parts.append(F.when(text.rlike(sign), find_spans(text, kind, pattern, check if checked else None)).otherwise(none()))
    return join_spans(parts)


def _candidates(texts: DataFrame) -> DataFrame:
    """Every match of a looser format: ``text_key``, ``span``, and its format and context."""
    loose = _spans(F.col("text"), range(BASE_KINDS, len(KINDS)), False)
    candidates = texts.select("text", _text_key().alias("text_key"), F.explode(loose).alias("span"))
    hit, text, start, end = F.col("span.hit"), F.col("text"), F.col("span.start"), F.col("span.end")
    before = F.substring(text, F.greatest(F.lit(1), start - AROUND + 1).cast("int"), F.least(F.lit(AROUND), start).cast("int"))
    after = F.substring(text, (end + 1).cast("int"), F.lit(2))
    rule = F.lit(False)
    for kind, follows in _RULES.items():
        rule = F.when(F.col("span.kind") == KINDS.index(kind), follows(hit)).otherwise(rule)
    part = before.rlike(r"(?:[0-9][.-]|\+[0-9]{1,3}[\x20.-]?)$") | after.rlike("^[.-]?[0-9]")
    count = lambda pattern: F.length(hit) - F.length(F.regexp_replace(hit, F.lit(pattern), F.lit("")))
    values = [F.length(hit), count("[0-9]"), count("[^0-9A-Za-z]"), F.size(F.split(hit, "[^0-9A-Za-z]+")),
              count("[A-Za-z]"), hit.rlike("([0-9])\\1{4}"), before.rlike("[A-Za-z]$"), after.rlike("^[A-Za-z]"), before.rlike(_CUES), rule, part]
    return candidates.select("text_key", "span", *[v.cast("double").alias(f) for v, f in zip(values, _FEATURES)])


def _with_vector(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(rows)


def _text_key() -> Column:
    return F.xxhash64("text", F.length("text"))


def _constructed(spark: SparkSession) -> DataFrame:
    """Texts with random numbers of every looser format, with and without cues, valid or not, whole or part of longer numbers."""
    pick = lambda seed, *of: F.element_at(F.array(*[F.lit(x) if isinstance(x, str) else x for x in of]), (F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(len(of))) + 1).cast("int"))
    digits = lambda seed, n: F.lpad(F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(10**n)).cast("string"), n, "0")
    phone = [F.regexp_replace(digits(1, 10), "^(...)(...)", x) for x in ("$1-$2-", "($1) $2-", "$1 $2 ", "$1.$2.")]
    amount = [F.regexp_replace(digits(1, 9), "^(...)(...)", x) for x in ("$1.$2.", "$1 $2 ")]
    identity = F.regexp_replace(digits(2, 9), "^(...)(..)", "$1-$2-")
    refused = F.concat(pick(3, "000", "666", "900"), F.substring(identity, 4, 8))
    country, number = pick(4, "DE", "FR", "GB", "ES"), F.concat(pick(5, "", "37", "ABCD"), digits(6, 16))
    check = F.lpad((98 - _account_remainder(F.concat(country, F.lit("00"), number))).cast("string"), 2, "0")
    accounts = [F.concat(country, c, number) for c in (check, F.reverse(check))]
    accounts += [F.regexp_replace(x, "(.{4})(?=.)", "$1 ") for x in accounts]
    numbers = pick(7, pick(8, *phone), pick(8, *phone), pick(8, *amount), identity, identity, refused, *accounts)
    before = pick(9, "", "", "and ", "so (", "was: ", "call ", "phone: ", "account ", "12.", "+1 ")
    return spark.range(CONSTRUCTED).select(F.concat(before, numbers, pick(10, "", "", ".", ", then", " or", "-12")).alias("text"))


def label_examples(candidates: DataFrame, texts: int) -> DataFrame:
    """All candidates of so many texts, and constructed ones, with their ``label``; equal ones are one row with their ``weight``."""
    constructed = _candidates(materialize(_constructed(candidates.sparkSession), "constructed"))
    both = candidates.withColumn("weight", F.lit(1.0)).union(constructed.withColumn("weight", F.lit(max(1.0, texts / TEXTS_PER_SET))))
    label = ((F.col("part") == 0) & ((F.col("rule") == 1) | (F.col("cue") == 1))).cast("double").alias("label")
    unseen = (F.pmod("text_key", F.lit(4)) == 0).alias("unseen")
    return both.groupBy(*_FEATURES, label, unseen).agg(F.sum("weight").alias("weight"))


def train_trees(candidates: DataFrame, texts: int) -> tuple[object, float]:
    """Boosted trees for the looser formats, and their threshold, from all candidates of so many texts."""
    rows = _with_vector(materialize(label_examples(candidates, texts), "examples"))
    trees = GBTClassifier(maxIter=10, maxDepth=4, seed=1, weightCol="weight").fit(rows.where("not unseen"))
    scored = trees.transform(rows.where("unseen")).select(F.round(vector_to_array("probability")[1], 2).alias("score"), "label", "weight")
    steps = scored.groupBy("score").agg(F.sum(F.col("label") * F.col("weight")).alias("right"), F.sum("weight").alias("all"))
    down = Window.orderBy(F.desc("score"))
    kept = steps.select("score", (F.sum("right").over(down) / F.sum("all").over(down)).alias("precision"))
    # Without a score that reaches the precision, the most certain candidates are still taken.
    return trees, kept.agg(F.coalesce(F.min(F.when(F.col("precision") >= PRECISION, F.col("score"))), F.max("score"))).first()[0] - 0.005


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Add ``personal_data`` to every document: spans with start, kind (index in ``KINDS``), end and the matched text.

    Positions are code points, ends exclusive; spans of different kinds may
    overlap. Null texts have none. Repeated rows are searched each, and all
    columns stay; one named ``personal_data`` is replaced. An empty table gives an
    empty result.
    """
    candidates = materialize(_candidates(documents), "candidates")
    trees, threshold = train_trees(candidates, documents.count())
    rows = documents.select(F.struct("*").alias("document"), F.coalesce("text", F.lit("")).alias("text"), _text_key().alias("text_key"))
    base = _spans(F.col("text"), range(BASE_KINDS), True)
    columns = [F.col("document")[c].alias(c) for c in documents.columns if c != "personal_data"]
    taken = trees.transform(_with_vector(candidates)).where(vector_to_array("probability")[1] >= threshold)
    added = materialize(taken.select("text_key", "span").distinct().groupBy("text_key").agg(F.collect_list("span").cast(SPAN).alias("added")), "added")
    return rows.join(added, "text_key", "left").select(*columns, F.concat(base, F.coalesce("added", none())).alias("personal_data"))


def redact_personal_data(documents: DataFrame, mark: str = "[PERSONAL]") -> DataFrame:
    """All documents, with ``mark`` in place of personal data."""
    found = find_personal_data(documents.select("text", F.struct("*").alias("document")))
    return with_text(found, documents.columns, redact(F.col("text"), F.col("personal_data"), mark))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of personal data in every document of the documents table."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    spans = F.col("personal_data")
    base = F.filter(spans, lambda s: s["kind"] < BASE_KINDS)
    return found.select(
        "doc_id", *[count_kind(spans, k).alias(f"n_{KINDS[k]}") for k in range(BASE_KINDS)],
        F.sha2(spans_text(base, KINDS), 256).alias("base_sha256"), spans_text(spans, KINDS).alias("spans"))
