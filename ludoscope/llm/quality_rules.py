"""Judge the quality of texts by fixed checks and a learned list of rules.

Each text gets a row of plain statistics: words, symbols, repeated lines and
phrases, capitals and the like. From documents labelled good or bad, sequential
covering learns an ordered list of rules, each a short conjunction of thresholds
such as ``symbol_share > 0.08 AND short_share <= 0.3``. A rule grows one condition
at a time on two thirds of the labelled rows, by information gain; the last
conditions are pruned again if the other third says so; documents that it covers
are set aside, and the next rule is learned on the rest. The list ends up as one
Spark conditional expression, so applying it costs no more than a filter.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludoscope.llm.rows import ROW, named, without
from ludoscope.session import stored

SPACE = r"\x20\x09-\x0D"
#: The rules are learned on about this many labelled rows at most.
TRAINING_ROWS = 200_000
#: Thresholds tried per statistic.
CUTS = 32
MAX_CONDITIONS, MAX_RULES = 3, 12
#: Bad documents that a rule has to cover, and its share of bad ones, at least.
MIN_COVER, MIN_PURITY = 10, 0.9

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SHARES = {
    "word_length": "word_chars / n_words",
    "symbol_share": "n_symbols / word_chars",
    "capital_share": "n_capitals / word_chars",
    "mark_share": "n_marks / word_chars",
    "distinct_share": "n_distinct / n_words",
    "repeat_share": "n_repeat_words / n_words",
    "short_share": "n_short / n_words",
    "line_words": "n_words / n_lines",
}

# Words in five-word windows that occur at least twice. Windows are compared by
# 64-bit hash; only if two are equal are they sorted to find their places. The
# one-element arrays bind a value, so that it is computed once.
REPEAT_WORDS = """
transform(array(words), w -> if(size(w) < 5, 0, transform(
  array(transform(sequence(1, size(w) - 4), i -> xxhash64(
    element_at(w, i), element_at(w, i + 1), element_at(w, i + 2),
    element_at(w, i + 3), element_at(w, i + 4)))),
  hashes -> if(size(array_distinct(hashes)) = size(hashes), 0, transform(
    array(array_sort(transform(hashes, (h, i) -> struct(h AS hash, i AS place)))),
    sorted -> transform(
      array(array_sort(transform(filter(sorted, (s, i) ->
          s.hash <=> get(sorted, i - 1).hash OR s.hash <=> get(sorted, i + 1).hash), s -> s.place))),
      places -> aggregate(transform(places, (p, i) -> least(5, coalesce(p - get(places, i - 1), 5))),
                          0, (sum, n) -> sum + n))[0])[0]))[0]))[0]"""


def statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, the COUNTS, base_failed and the SHARES.

    A text is judged whole; null counts as empty. Shares without a whole are 0.
    """
    ws, text = SPACE, F.col("text")
    found = docs.select(F.col(id_col).alias("id"),
                        F.coalesce(text_col, F.lit("")).alias("text")) \
        .withColumn("words", F.regexp_extract_all("text", F.lit(f"[^{ws}]+"), F.lit(0))) \
        .withColumn("lines", F.filter(F.split("text", "\n", -1), lambda line: line.rlike(f"[^{ws}]")))

    def number_of(characters: str) -> Column:
        return F.length(text) - F.length(F.translate(text, characters, ""))

    counted = found.select(
        "id", F.size("words").alias("n_words"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        number_of("#*$%&|<>").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.expr(REPEAT_WORDS).alias("n_repeat_words"),
        number_of("!?;:=_~^").alias("n_marks"),
        F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")).alias("n_capitals"),
        F.size(F.array_distinct("words")).alias("n_distinct"),
        F.size(F.filter("words", lambda w: F.length(w) <= 3)).alias("n_short"),
        F.size("lines").alias("n_lines"))
    return counted.select(
        "id", *[F.col(c).cast("long").alias(c) for c in COUNTS],
        F.expr("n_words < 10 OR 100L * n_repeat_words > 20L * n_words").alias("base_failed"),
        *[F.expr(f"coalesce(try_divide({share.replace(' / ', ', ')}), 0.0)").alias(name)
          for name, share in SHARES.items()])


@dataclass(frozen=True)
class Condition:
    """A threshold on one statistic."""

    name: str
    above: bool
    cut: float

    def __str__(self) -> str:
        return f"{self.name} {'>' if self.above else '<='} {self.cut!r}D"


def _best_condition(rows: DataFrame, cuts: dict[str, list[float]]) -> tuple[Condition, int, int] | None:
    """The condition with the most information gain on ``rows``, and what it covers."""
    # One pass counts good and bad rows per statistic and interval.
    places = [F.expr(f"struct('{name}' AS name, size(filter(array({', '.join(f'{c!r}D' for c in own)}), "
                     f"cut -> {name} > cut)) AS place)") for name, own in cuts.items() if own]
    counts = rows.select("bad", F.explode(F.array(*places)).alias("at")) \
        .groupBy("at.name", "at.place").agg(F.sum("bad"), F.sum(1 - F.col("bad"))).collect()
    best, most = None, 0.0
    for name, values in cuts.items():
        own = {place: (bad, good) for n, place, bad, good in counts if n == name}
        bad_all, good_all = (sum(c[k] for c in own.values()) for k in (0, 1))
        if not bad_all:
            continue
        before = log2(bad_all / (bad_all + good_all))
        bad = good = 0
        for place, cut in enumerate(values):
            bad, good = bad + own.get(place, (0, 0))[0], good + own.get(place, (0, 0))[1]
            for above, b, g in ((False, bad, good), (True, bad_all - bad, good_all - good)):
                gain = b * (log2(b / (b + g)) - before) if b >= MIN_COVER else 0.0
                if gain > most:
                    best, most = (Condition(name, above, cut), b, g), gain
    return best


def learn_rules(labelled: DataFrame) -> list[str]:
    """Rules for bad rows, in order, as SQL conditions on the SHARES.

    ``labelled`` has the SHARES, bad (1 or 0) and an id, which assigns each row to
    growing or pruning. Without enough bad rows there are no rules.
    """
    quantiles = labelled.agg(*[
        F.percentile_approx(n, [k / CUTS for k in range(1, CUTS)], 10_000).alias(n)
        for n in SHARES]).first()
    cuts = {n: sorted(set(quantiles[n] or [])) for n in SHARES}
    if not any(cuts.values()):
        return []
    rest = labelled.withColumn("pruning", F.pmod(F.xxhash64("id", F.lit("fold")), F.lit(3)) == 0)
    rules: list[str] = []
    while len(rules) < MAX_RULES:
        grown: list[Condition] = []
        covered = rest.where("NOT pruning")
        while len(grown) < MAX_CONDITIONS:
            best = _best_condition(covered, cuts)
            if best is None:
                break
            condition, bad, good = best
            grown.append(condition)
            covered = covered.where(str(condition))
            if not good:
                break
        if not grown:
            break
        # What each shorter form of the rule covers of the rows kept for pruning.
        forms = [" AND ".join(map(str, grown[:k])) for k in range(1, len(grown) + 1)]
        seen = rest.where("pruning").agg(*[F.struct(
            F.coalesce(F.sum(F.when(F.expr(f), F.col("bad"))), F.lit(0)).alias("bad"),
            F.count(F.when(F.expr(f), 1)).alias("all")) for f in forms]).first()
        purity = [(s["bad"] + 1) / (s["all"] + 2) for s in seen]
        chosen = max(range(len(forms)), key=lambda k: (purity[k], -k))
        if purity[chosen] < MIN_PURITY:
            break
        rules.append(forms[chosen])
        rest = rest.where(f"NOT ({forms[chosen]})")
    return rules


def training_labels(labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Id and bad (1 or 0) of about TRAINING_ROWS labelled rows at most, by a hash of their id."""
    known = labels.where(f"`{id_col}` IS NOT NULL AND quality IS NOT NULL") \
        .select(F.col(id_col).alias("id"), (F.col("quality") == 0).cast("int").alias("bad"))
    share = min(1.0, TRAINING_ROWS / max(1, known.count()))
    return known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000)


def rules_from_labels(measured: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> list[str]:
    """Rules learned from those rows of ``measured``, made by ``statistics``, that have a label."""
    return learn_rules(stored(measured.where("NOT base_failed").select("id", *SHARES)
                              .join(training_labels(labels, id_col), "id"), "labelled"))


def first_rule(rules: list[str]) -> Column:
    """Number of the first rule that a row meets (from 1), or null."""
    verdict = F.when(F.lit(False), F.lit(0))
    for number, rule in enumerate(rules, 1):
        verdict = verdict.when(F.expr(rule), F.lit(number))
    return verdict


def judged(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, the COUNTS, base_failed, kept and rule.

    ``labels`` has the id and quality (1 good, 0 bad; null rows are not used).
    Rows that fail the base checks or meet a learned rule, whose number ``rule``
    gives, are not kept. Ids may be null (never labelled) or repeated. Other
    columns are not read.
    """
    measured = stored(statistics(docs, id_col, text_col), "statistics")
    rules = rules_from_labels(measured, labels, id_col)
    return measured.withColumn("rule", first_rule(rules)).select(
        F.col("id").alias(id_col), *COUNTS, "base_failed",
        F.expr("NOT base_failed AND rule IS NULL").alias("kept"), "rule")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document and whether it is worth keeping."""
    return judged(spark.read.parquet(f"{folder}/documents.parquet"),
                  spark.read.parquet(f"{folder}/labels.parquet"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that the checks or rules reject."""
    rows = named(docs)
    measured = stored(statistics(rows, ROW), "statistics")
    rules = rules_from_labels(measured.withColumn("id", F.col("id.doc_id")), labels)
    return without(rows, measured.where(F.col("base_failed") | first_rule(rules).isNotNull()).select(F.col("id").alias(ROW)))
