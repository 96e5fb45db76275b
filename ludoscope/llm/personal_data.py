"""Find and mask personal data in texts.

Patterns propose spans: e-mail and IP addresses, payment card and phone numbers,
and credentials. Spans that meet a kind's plain definition always count. The
others (numbers that fail a check, phone numbers without a country code,
spelled-out addresses, credentials) are doubtful, and weak supervision decides:

* Labelers vote on every span: the form of the span itself, a gazetteer of words
  that announce such data, and the characters around it.
* Expectation-maximisation estimates from the votes alone how reliable each
  labeler is and how likely each span is personal.
* With those likelihoods as targets, a logistic classifier is trained on the
  votes and on features of the span, and gives the verdict.

Both run on counts of equal spans, whose number is fixed by the few yes-or-no
votes and features. Everything else is DataFrame operations.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import exp, log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludoscope.session import stored

KINDS = ["email", "ip", "card", "phone", "secret"]

# Possessive quantifiers keep Java's matcher from recursing on long runs, and
# the look-behinds from starting anew at every character of one.
LOCAL = "A-Za-z0-9._%+-"
PATTERNS = {
    "email": rf"(?:(?<![{LOCAL}])|\G)[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
MORE_PATTERNS = {
    "email": r"(?i)(?<![A-Za-z0-9._-])[A-Za-z0-9._-]++ ?[\[(]at[\])] ?[A-Za-z0-9-]++"
             r"(?: ?(?:[\[(]dot[\])]|\.) ?[A-Za-z0-9-]++)++",
    "phone": r"(?<![0-9+(.-])(?<!\) )\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9.-])",
    "secret": r"(?i)\b(?:token|secret|password|passwd|api[_-]?key)[\x22\x27]?\s*+[:=]\s*+"
              r"[\x22\x27]?[A-Za-z0-9_+/=-]{16,}+",
}
#: Cheap tests without which a pattern can't match.
NEEDS = {"email": "@", "phone": "+"}
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"

#: Words that announce personal data, in the corpus's languages.
ANNOUNCING = ("mail|contact|kontakt|contacto|phone|tel|telefon|teléfono|téléphone|call|fax|mobile|"
              "handy|ip|host|server|address|adresse|dirección|card|karte|carte|tarjeta|visa|"
              "token|secret|password|key")
FEATURES = ["well_formed", "announced", "standing_alone", "varied", "long"]
VOTES = FEATURES[:3]


def _matches(text: Column, pattern: str) -> Column:
    """All matches of a pattern in order: start and end (code points) and the match."""
    rx = F.lit(pattern)
    between = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                           F.regexp_extract_all(text, rx, F.lit(0)).alias("match"))
    empty = F.expr("named_struct('at', 0, 'spans', "
                   "cast(array() AS array<struct<start:int,end:int,match:string>>))")

    def add(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["gap"])
        end = start + F.length(x["match"])
        return F.when(x["match"].isNull(), done).otherwise(F.struct(
            end.alias("at"), F.array_append(done["spans"], F.struct(
                start.alias("start"), end.alias("end"), x["match"].alias("match"))).alias("spans")))

    return F.aggregate(between, empty, add)["spans"]


def _well_formed(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]+", "")
    return {
        "email": F.lit(True),
        "ip": match.rlike(rf"^{BYTE}\.{BYTE}\.{BYTE}\.{BYTE}$"),
        "card": F.length(digits).between(13, 19) & F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(9, 15),
    }[kind]


def proposed_spans(text: Column) -> Column:
    """All proposed spans of a text: kind (index), start, end, base and the FEATURES."""
    none = F.expr("cast(array() AS array<struct<start:int,end:int,match:string>>)")

    def described(kind: str, spans: Column, more: bool) -> Column:
        def describe(s: Column) -> Column:
            before = F.substring(text, F.greatest(s["start"] - 39, F.lit(1)),
                                 F.least(s["start"], F.lit(40)))
            after = F.substring(text, s["end"] + 1, F.lit(1))
            well_formed = F.lit(True) if more else _well_formed(kind, s["match"])
            return F.struct(
                F.lit(KINDS.index(kind)).alias("kind"), s["start"], s["end"],
                (F.lit(False) if more else well_formed).alias("base"),
                well_formed.alias("well_formed"),
                F.concat(before, s["match"]).rlike(rf"(?i)\b(?:{ANNOUNCING})\b").alias("announced"),
                (~before.rlike(r"[\p{L}\p{N}_/=.-]$") & ~after.rlike(r"^[\p{L}\p{N}_/=-]"))
                .alias("standing_alone"),
                (F.size(F.array_distinct(F.split(s["match"], ""))) > 5).alias("varied"),
                (s["end"] - s["start"] > 12).alias("long"))
        return F.transform(spans, describe)

    found = []
    for more, patterns in ((False, PATTERNS), (True, MORE_PATTERNS)):
        for kind, pattern in patterns.items():
            possible = F.contains(text, F.lit(NEEDS[kind])) if not more and kind in NEEDS \
                else text.rlike(pattern if more else "[0-9]")
            found.append(described(kind, F.when(possible, _matches(text, pattern)).otherwise(none), more))
    return F.concat(*found)


@dataclass(frozen=True)
class SpanClassifier:
    """Weights of the FEATURES of doubtful spans, and the bias."""

    weights: tuple[float, ...]
    bias: float

    def accepts(self, span: Column) -> Column:
        score = F.lit(self.bias)
        for name, weight in zip(FEATURES, self.weights):
            score = score + F.when(span[name], weight).otherwise(0.0)
        return span["base"] | (score > 0)


def learn_classifier(spans: DataFrame, rounds: int = 50) -> SpanClassifier:
    """Train on ``spans``, one row per proposed span with its FEATURES."""
    groups = [(tuple(int(r[f]) for f in FEATURES), r["n"])
              for r in spans.groupBy(*FEATURES).agg(F.count("*").alias("n")).collect()]
    total = sum(n for _, n in groups)
    # How often each labeler says yes of personal and of other spans, to begin with.
    yes, share = [[0.2, 0.8] for _ in VOTES], 0.5
    likely = [0.5] * len(groups)
    for _ in range(rounds):
        for i, (votes, _) in enumerate(groups):
            odds = log(share / (1 - share)) + sum(
                log(p[1] / p[0]) if v else log((1 - p[1]) / (1 - p[0])) for v, p in zip(votes, yes))
            likely[i] = 1 / (1 + exp(-odds))
        personal = sum(p * n for p, (_, n) in zip(likely, groups))
        share = (personal + 1) / (total + 2)
        for k, pair in enumerate(yes):
            said = [sum((p if c else 1 - p) * n for p, (v, n) in zip(likely, groups) if v[k])
                    for c in (0, 1)]
            pair[0] = (said[0] + 2) / (total - personal + 10)
            pair[1] = (said[1] + 8) / (personal + 10)
    weights, bias = [0.0] * len(FEATURES), 0.0
    for _ in range(rounds * 20):
        slope, slope_bias = [-0.001 * w for w in weights], 0.0
        for (features, n), target in zip(groups, likely):
            score = bias + sum(w for w, f in zip(weights, features) if f)
            error = (target - 1 / (1 + exp(-max(-30.0, min(30.0, score))))) * n / total
            slope = [s + error * f for s, f in zip(slope, features)]
            slope_bias += error
        weights = [w + 2 * s for w, s in zip(weights, slope)]
        bias += 2 * slope_bias
    return SpanClassifier(tuple(weights), bias)


def accepted_spans(proposed: Column, classifier: SpanClassifier) -> Column:
    """The spans that count, by kind and start; doubtful ones never overlap others."""
    base = F.filter(proposed, lambda s: s["base"])
    more = F.filter(proposed, lambda s: ~s["base"] & classifier.accepts(s) & ~F.exists(
        proposed, lambda b: b["base"] & (b["start"] < s["end"]) & (s["start"] < b["end"])))
    return F.array_sort(F.concat(base, more))


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", names[s["kind"]], s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, counts of plain spans per kind, and all spans.

    ``spans`` lists kind:start:end in code points, the end exclusive, by kind and
    start; ``base_sha256`` is the digest of such a list of the plain spans alone.
    Null texts count as empty. Ids may be null or repeated. Other columns are not
    read.
    """
    proposed = _proposed(docs, id_col, text_col)
    classifier = _trained(proposed)
    counts = [F.expr(f"CAST(size(filter(proposed, s -> s.base AND s.kind = {k})) AS long)")
              .alias(f"n_{kind}") for k, kind in enumerate(KINDS[:4])]
    return proposed.select(
        F.col("id").alias(id_col), *counts,
        F.sha2(_listed(F.array_sort(F.filter("proposed", lambda s: s["base"]))), 256).alias("base_sha256"),
        _listed(accepted_spans(F.col("proposed"), classifier)).alias("spans"))


def _proposed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return stored(texts.select("id", proposed_spans(F.col("text")).alias("proposed")), "spans")


def _trained(proposed: DataFrame) -> SpanClassifier:
    return learn_classifier(proposed.select(F.explode("proposed").alias("s")).select("s.*"))


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every span replaced by its kind in capitals, such as ``<EMAIL>``."""
    classifier = _trained(_proposed(docs, text_col, text_col))
    text, names = F.col(text_col), F.array(*[F.lit(f"<{k.upper()}>") for k in KINDS])
    spans = F.array_sort(F.transform(
        accepted_spans(proposed_spans(text), classifier),
        lambda s: F.struct(s["start"], s["end"], s["kind"])))

    def replace(done: Column, s: Column) -> Column:
        # Of overlapping spans the first names the mask, which covers all of them.
        begins = s["start"] >= done["at"]
        part = F.when(begins, F.concat(
            F.substring(text, done["at"] + 1, s["start"] - done["at"]), names[s["kind"]])).otherwise("")
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"),
                        F.concat(done["text"], part).alias("text"))

    masked = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), replace,
                         lambda done: F.concat(done["text"], F.substring(
                             text, done["at"] + 1, F.length(text))))
    return docs.withColumn(text_col, F.when(text.isNotNull(), masked))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
