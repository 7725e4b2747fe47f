"""Find and mask personal data, with Spark's own functions only.

Four kinds have exact forms and checks: e-mail addresses, IPv4 addresses, payment card numbers (Luhn)
and international phone numbers. They are always found.

Other candidates are only sometimes private: long mixed tokens, grouped numbers, and whatever follows a
word of the gazetteer, such as "password" or "page". Three labelers vote on each or abstain: its format,
the gazetteer word before it, and the characters around it. How reliable each labeler is comes from their
agreement over the corpus (see `votes`). The resulting probabilities then train a span classifier on the
shape of the candidates, which takes the decision. Candidates found by their form and those found by the
word before them are learnt apart, as the same vote says different things about them.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cirrus.llm import votes
from cirrus.sources import storage

# The possessive forms (++) match what the plain ones would, as nothing after them could match less of the
# text. They keep long runs of digits or labels from recursing, and the look-behinds from rescanning them.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

SECRET = r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{20,}+"
NUMBER = r"(?<![0-9A-Za-z+.-])(?:\([0-9]{3}\) ?[0-9]{3}[ -][0-9]{4}|[0-9]{3}-[0-9]{2,3}-[0-9]{4})(?![0-9A-Za-z-])"

KINDS = ("email", "ip", "card", "phone", "secret", "number", "value")
BASE_KINDS = KINDS[:4]
LABELERS = ("format_vote", "gazetteer_vote", "context_vote")

#: Words before a private value, and words before a harmless one, in the languages of the corpus.
PRIVATE_WORDS = (
    "account", "api", "auth", "bearer", "call", "cell", "fax", "iban", "key", "login", "mobile", "passport",
    "password", "phone", "pin", "pwd", "secret", "ssn", "tel", "token", "clave", "contraseña", "teléfono",
    "clé", "mot de passe", "téléphone", "kennwort", "passwort", "schlüssel", "telefon",
)
HARMLESS_WORDS = ("commit", "doi", "figure", "isbn", "issn", "page", "revision", "sha", "version", "article", "seite")
#: Words that may stand between those and the value.
LINKS = ("number", "no", "nr", "code", "is", "número", "es", "numéro", "est", "nummer", "ist")

_CUE = rf"(?iu:{'|'.join(sorted(PRIVATE_WORDS + HARMLESS_WORDS, key=len, reverse=True))})(?![\p{{L}}\p{{N}}_]|-\p{{L}})"
_JOINT = r"[\s\"']{0,4}[:=#.-]?[\s\"']{0,4}"
_GROUPED = r"[+(]?[0-9](?:[ ().\/-]{0,2}[0-9])++(?![\p{L}\p{N}_@])"
_IBAN = r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?(?=[A-Z]*[0-9])[A-Z0-9]{1,3})?(?![\p{L}\p{N}])"
_TOKEN = r"[^\s\"',;.:!?)\]}](?:[^\s\"]*[^\s\"',;.:!?)\]}])?"
_JOINED = r"[\s\"']{0,4}+[:=#.-]?+[\s\"']{0,4}+"
_START = _TOKEN[: _TOKEN.index("(")]
#: A gazetteer word and, as its only group, the value after it: a number in groups, an IBAN or one token. Of several
#: gazetteer words in a row, the last that has something after it counts; repeating a group for them would recurse.
VALUE = (
    rf"(?<![\p{{L}}\p{{N}}]){_CUE}(?!{_JOINED}{_CUE}{_JOINT}{_START}){_JOINT}"
    rf"(?:(?iu:{'|'.join(LINKS)})(?![\p{{L}}\p{{N}}_]){_JOINT})?({_GROUPED}|{_IBAN}|{_TOKEN})"
)


def _luhn(digits: Column) -> Column:
    each = F.transform(F.split(F.reverse(digits), ""), lambda x, i: x.cast("int") * (1 + i % 2))
    return F.aggregate(each, F.lit(0), lambda s, x: s + F.when(x > 9, x - 9).otherwise(x)) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    """The check that a match of the kind's pattern must pass."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _locate(text: Column, pattern: str, matches: Column) -> Column:
    """(start, end, value) of each match, in code points, from the pieces of text between them."""
    gaps = F.transform(F.split(text, pattern), F.length)
    empty = F.array().cast("array<struct<start: int, end: int, value: string>>")

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + pair["gap"]
        end = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(
        F.slice(gaps, 1, F.size(matches)), matches, lambda g, m: F.struct(g.alias("gap"), m.alias("value"))
    )
    located = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), empty.alias("spans")), step, lambda s: s["spans"])
    return F.when(F.size(matches) > 0, located).otherwise(empty)


#: A character that every match has. Texts without it are not searched.
NEEDED = {"email": "@", "phone": "+"}


def _matches(text: Column, kind: str, pattern: str) -> Column:
    every = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.when(text.contains(NEEDED[kind]), every).otherwise(F.array().cast("array<string>")) if kind in NEEDED else every


def _with_spans(texts: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """Add `_<kind>`: the located, valid matches of each pattern in the column `_text`."""
    text = F.col("_text")
    found = texts.withColumns({f"_{k}": _matches(text, k, p) for k, p in patterns.items()})
    found = found.withColumns({f"_{k}": _locate(text, p, F.col(f"_{k}")) for k, p in patterns.items()})
    return found.withColumns({f"_{k}": _keep_valid(k) for k in patterns})


def _keep_valid(kind: str) -> Column:
    if kind == "value":  # the match begins with the gazetteer word
        value = lambda s: F.regexp_extract(s["value"], VALUE, 1)
        return F.transform(
            "_value", lambda s: F.struct((s["end"] - F.length(value(s))).alias("start"), s["end"].alias("end"), value(s).alias("value"))
        )
    return F.filter(f"_{kind}", lambda span: _valid(kind, span["value"]))


def _judge_inputs(kind: Column, value: Column, before: Column, after: Column) -> dict[str, Column]:
    """The labelers' votes on a candidate, and its features for the span classifier."""
    word = F.lower(F.regexp_extract(before, r"([\p{L} ]*\p{L})[^\p{L}]*$", 1))
    word = F.regexp_replace(word, f" +(?:{'|'.join(LINKS)})$", "")
    last = F.substring_index(word, " ", -1)
    marked = before.rlike(r"[=:][ \"']*$")
    gazetteer = F.when(last.isin(*PRIVATE_WORDS) | word.endswith("mot de passe"), 1).when(last.isin(*HARMLESS_WORDS), -1).otherwise(0)
    by_word = kind == "value"
    # a plain word speaks against a value, unless a mark announces it; so does a number of one to three digits
    value_form = (
        F.when(value.rlike(r"^[0-9]{1,3}(?:\.[0-9]{1,3}){0,2}$") | (~marked & value.rlike(r"^[\p{L}'’-]+$")), -1)
        .when(value.rlike(r"[0-9]") & (F.length(value) >= 4), 1)
        .otherwise(0)
    )

    def share(pattern: str) -> Column:
        ratio = 1 - F.length(F.regexp_replace(value, pattern, "")) / F.length(value)
        return F.when(ratio == 0, "none").when(ratio < 0.3, "few").when(ratio < 0.8, "many").otherwise("most")

    return {
        "format_vote": F.when(by_word, value_form)
        .when(value.rlike(r"^(?:[0-9a-f]{32,}|[0-9A-F]{32,}|(?:sk|pk|gh[pousr]|AKIA)[A-Za-z0-9_-]+|\(.*|[0-9]{3}-[0-9]{2}-.*)$"), 1)
        .when(value.rlike(r"[_-]{2}|^[A-Za-z]+(?:[_-][A-Za-z]+)*[_-]?[0-9]{1,4}$"), -1)
        .otherwise(0),
        "gazetteer_vote": gazetteer,
        "context_vote": F.when(marked, 1).when(before.rlike(r"[/#?&.]$"), -1).otherwise(0),
        "features": F.array(
            F.concat(F.lit("kind="), kind),
            F.concat(F.lit("length="), F.least(F.floor(F.length(value) / 8), F.lit(8)).cast("string")),
            F.concat(F.lit("digits="), share("[0-9]")),
            F.concat(F.lit("capitals="), share("[A-Z]")),
            F.concat(F.lit("joints="), share("[_ ().-]")),
            F.concat(F.lit("before="), F.when(before.rlike("[\"'=:]$"), "mark").when(before.rlike(r"\s$"), "space").otherwise("other")),
            F.concat(F.lit("after="), F.when(after.rlike("^[\"']"), "mark").when(after.rlike(r"^(?:\s|$)"), "space").otherwise("other")),
            F.when(by_word, F.concat(F.lit("word="), gazetteer.cast("string"))).otherwise("word"),
            F.when(by_word, F.concat(F.lit("form="), value_form.cast("string"))).otherwise("form"),
        ),
    }


def _around(text: Column, span: Column) -> tuple[Column, Column]:
    start = F.greatest(span["start"] - 30, F.lit(0))
    return text.substr(start + 1, span["start"] - start), text.substr(span["end"] + 1, F.lit(1))


def fit_classifier(docs: DataFrame, text: str = "text") -> dict[str, dict[str, float]]:
    """For candidates found by 'form' and by 'word': log-odds by feature that one is private.

    The key '' holds those before any feature. Without candidates there are none.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(text), F.lit("")).alias("_text"))
    found = _with_spans(texts, {"secret": SECRET, "number": NUMBER, "value": VALUE})
    kinds = F.concat(*(F.transform(f"_{k}", _tagger(k)) for k in KINDS[4:]))
    spans = found.select("_text", F.explode(kinds).alias("_span"))
    before, after = _around(F.col("_text"), F.col("_span"))
    path = storage.shared_work_dir(spark, "private-candidates")
    inputs = spans.select(F.col("_span.kind").alias("kind"), F.col("_span.value").alias("value"), before.alias("before"), after.alias("after"))
    judged = _judge_inputs(*map(F.col, ("kind", "value", "before", "after")))
    inputs.select((F.col("kind") == "value").alias("by_word"), *(c.alias(n) for n, c in judged.items())).write.parquet(path)
    stored = spark.read.parquet(path)
    return {"form": _learn(stored.filter("not by_word")), "word": _learn(stored.filter("by_word"))}


def _learn(judged: DataFrame) -> dict[str, float]:
    p = votes.fit(judged, LABELERS).probability()
    soft = judged.select(p.alias("p"), F.explode(F.concat(F.array(F.lit("")), "features")).alias("feature"))
    sums = {r.feature: (r.yes, r.no) for r in soft.groupBy("feature").agg(F.sum("p").alias("yes"), F.sum(1 - F.col("p")).alias("no")).collect()}
    yes, no = sums.get("", (0.0, 0.0))
    prior = math.log((yes + 1) / (no + 1))
    return {f: prior if f == "" else math.log((a + 1) / (b + 1)) - prior for f, (a, b) in sums.items()}


def _tagger(kind: str):
    return lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"))


def _odds(model: dict[str, float], features: Column) -> Column:
    """The classifier's log-odds; features never seen in training say nothing."""
    table = F.create_map(*(F.lit(x) for f, w in model.items() for x in (f, w)))
    return F.aggregate(features, F.lit(model[""]), lambda s, f: s + F.coalesce(table[f], F.lit(0.0)))


def find_private(docs: DataFrame, model: dict[str, dict[str, float]], text: str = "text", into: str = "_private") -> DataFrame:
    """`docs` with an array column of spans (start, rank, kind, end), by start and then kind.

    Offsets count code points, with the end exclusive. A null text counts as empty and has no spans.
    Spans of the four checked kinds are always there; a further candidate is added when the classifier
    takes it to be private and it overlaps none of them. A value after a gazetteer word is left out where
    another span holds all of it.
    """
    known = F.coalesce(F.col(text), F.lit(""))
    patterns = {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE, "secret": SECRET, "number": NUMBER, "value": VALUE}
    found = _with_spans(docs.withColumn("_text", known), patterns)

    def ranked(kind: str, spans: Column) -> Column:
        return F.transform(
            spans,
            lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), F.lit(kind).alias("kind"), s["end"].alias("end")),
        )

    def private(kind: str) -> Column:
        odds = model["word" if kind == "value" else "form"]

        def test(span: Column) -> Column:
            features = _judge_inputs(F.lit(kind), span["value"], *_around(F.col("_text"), span))["features"]
            apart = ~F.exists("_base", lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))
            return apart & (_odds(odds, features) > 0)

        return F.filter(f"_{kind}", test) if odds else F.slice(f"_{kind}", 1, 0)

    based = found.withColumn("_base", F.concat(*(ranked(k, F.col(f"_{k}")) for k in BASE_KINDS)))
    formed = based.withColumn("_formed", F.concat(*(ranked(k, private(k)) for k in ("secret", "number"))))
    alone = F.filter(private("value"), lambda s: ~F.exists("_formed", lambda f: (f["start"] <= s["start"]) & (s["end"] <= f["end"])))
    spans = F.array_sort(F.concat("_base", "_formed", ranked("value", alone)))
    return formed.withColumn(into, spans).drop("_text", "_base", "_formed", *(f"_{k}" for k in KINDS))


def mask(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets; overlapping spans become one."""

    def step(state: Column, s: Column) -> Column:
        gap = text.substr(state["at"] + 1, s["start"] - state["at"])
        out = F.when(s["start"] >= state["at"], F.concat(state["out"], gap, F.lit("<"), s["kind"], F.lit(">"))).otherwise(state["out"])
        return F.struct(out.alias("out"), F.greatest(state["at"], s["end"]).alias("at"))

    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    masked = F.aggregate(spans, start, step, lambda s: F.concat(s["out"], text.substr(s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, masked).otherwise(text)


def mask_private(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with personal data in the text masked; all other columns are unchanged."""
    found = find_private(docs, fit_classifier(docs, text), text)
    return found.withColumn(text, mask(F.col(text), F.col("_private"))).drop("_private")
