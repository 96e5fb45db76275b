"""Judge web addresses by listed rules and by what pages at similar addresses are like.

Where no rule decides, the quality of the pages' texts does, judged as that of
documents. Per host, paths form a tree of templates. A segment's numbers become wildcards at once; where the children
of a branch hardly ever repeat, the whole segment does. Sibling branches whose
shares of bad pages differ by no more than chance are merged. Each
template's share is smoothed towards its host's and that towards the corpus's, and
templates over one half are blocked. All of this works on counts per template.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludoscope.llm.quality_rules import first_rule, rules_from_labels, statistics, training_labels
from ludoscope.session import stored

RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
         ("allow", "com", "/fr/"), ("block", "com", "/de/")]
#: Judged pages that the smoothing counts as much as.
PRIOR = 5.0
#: A branch with at least so many children, most of them seen once, is variable.
MANY_CHILDREN = 20
#: Branches differ if chance explains their shares once in 20 times or less.
DIFFERENT = 1.96


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; empty without ``://``."""
    url = F.coalesce(url, F.lit(""))
    return (F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), ascii_uppercase, ascii_lowercase),
            F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1))


def matching_rule(rules: list[tuple[str, str, str]]) -> Column:
    """(rule, verdict) of the longest rule that fits columns host and path, or null.

    A rule (verdict, host, path) fits its host and all subdomains.
    """
    found = F.when(F.lit(False), F.struct(F.lit("").alias("rule"), F.lit("").alias("verdict")))
    for verdict, host, path in sorted(rules, key=lambda r: -len(r[1] + r[2])):
        fits = ((F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))) \
            & F.startswith("path", F.lit(path))
        found = found.when(fits, F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")))
    return found


def with_wildcards(seen: DataFrame) -> DataFrame:
    """``seen`` with each shape's template, in which variable segments are wildcards.

    A segment is variable where a branch has many children that hardly repeat. Such a
    wildcard joins the branches behind it, among which the next variable segment may
    show, so the search is repeated until it finds none.
    """
    templates = seen.withColumn("template", F.col("shape"))
    while True:
        segments = templates.groupBy("host", "template").agg(F.sum("n").alias("n")).select(
            "host", "template", "n", F.expr("""explode(transform(sequence(1, size(template)), i ->
                struct(i AS level, slice(template, 1, i - 1) AS parent, element_at(template, i) AS child))) AS at""")) \
            .select("host", "template", "n", "at.*").where("child != '*'")
        variable = stored(
            segments.groupBy("host", "parent", "child").agg(F.sum("n").alias("n")).groupBy("host", "parent")
            .agg(F.count("*").alias("children"), F.count_if(F.col("n") == 1).alias("single"))
            .where((F.col("children") >= MANY_CHILDREN) & (F.col("single") * 2 > F.col("children")))
            .select("host", "parent"), "variable")
        if variable.isEmpty():
            return stored(templates, "templates")
        found = segments.join(variable, ["host", "parent"]).groupBy("host", "template") \
            .agg(F.collect_set("level").alias("levels"))
        templates = stored(templates.join(found, ["host", "template"], "left").withColumn("template", F.expr(
            "transform(template, (s, i) -> if(coalesce(array_contains(levels, i + 1), false), '*', s))"))
            .drop("levels"), "templates")


def learn_templates(seen: DataFrame) -> DataFrame:
    """Whether each (host, shape) is blocked, learned from ``seen``.

    ``seen`` has host, shape (path segments with numbers as wildcards), n, labelled
    and blocked (counts of pages, of judged and of bad ones). Returns host, shape and blocked.
    """
    templates = with_wildcards(seen)

    # Siblings have the same host and parent; each branch is compared with all of them.
    branch = templates.groupBy("host", "template").agg(
        F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked")) \
        .withColumn("parent", F.expr("slice(template, 1, size(template) - 1)"))
    family = branch.groupBy("host", "parent").agg(
        F.sum("labelled").alias("all_labelled"), F.sum("blocked").alias("all_blocked"))
    compared = branch.join(family, ["host", "parent"]).withColumn("share", F.expr(
        "coalesce(try_divide(all_blocked, all_labelled), 0)")).withColumn("alike", F.expr(
            f"abs(blocked - labelled * share) <= {DIFFERENT} * sqrt(labelled * share * (1 - share))"))
    merged = compared.where("alike").groupBy("host", "parent").agg(
        F.sum("labelled").alias("merged_labelled"), F.sum("blocked").alias("merged_blocked"))
    hosts = branch.groupBy("host").agg(F.sum("labelled").alias("host_labelled"),
                                       F.sum("blocked").alias("host_blocked"))
    corpus = hosts.agg(F.expr("(sum(host_blocked) + 1) / (sum(host_labelled) + 2)").alias("corpus_share"))
    judged = compared.join(merged, ["host", "parent"], "left").join(hosts, "host") \
        .withColumn("corpus_share", F.lit(corpus.first()["corpus_share"])) \
        .withColumn("host_share", F.expr(
            f"(host_blocked + {PRIOR} * corpus_share) / (host_labelled + {PRIOR})")) \
        .withColumn("blocked", F.expr(
            f"(if(alike, merged_blocked, blocked) + {PRIOR} * host_share)"
            f" / (if(alike, merged_labelled, labelled) + {PRIOR}) > 0.5"))
    return templates.select("host", "shape", "template").join(
        judged.select("host", "template", "blocked"), ["host", "template"]).drop("template")


def html_text(html: Column) -> Column:
    """The text of a page without scripts, styles, comments and tags, a line per block."""
    text = F.regexp_replace(html, r"(?is)<(script|style)\b.*?(</\1\s*>|\z)|<!--.*?(-->|\z)", " ")
    text = F.regexp_replace(text, r"(?i)</?(p|div|h[1-6]|li|ul|ol|tr|table|br|title|article|section"
                                  r"|nav|header|footer|pre|blockquote)\b[^>]*>", "\n")
    return F.regexp_replace(text, r"</?[A-Za-z!][^>]*>|&#?\w+;", " ")


def with_quality(pages: DataFrame, quality_rules: list[str]) -> DataFrame:
    """page_id and url of ``pages``, and whether the text is bad (null without html)."""
    texts = pages.select(F.struct("page_id", "url", F.col("html").isNotNull().alias("known")).alias("page"),
                         html_text(F.col("html")).alias("text"))
    bad = F.col("base_failed") | first_rule(quality_rules).isNotNull()
    return statistics(texts, "page", "text").select(
        "id.page_id", "id.url", F.when(F.col("id.known"), bad).alias("bad"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], id_col: str = "page_id",
               url_col: str = "url", bad_col: str | None = None) -> DataFrame:
    """Per row of ``pages``: its id, host, path, rule and verdict (allow or block).

    Without a fitting rule, rule is null and the verdict is that of the address's
    template, learned from ``bad_col``: whether a page is bad, or null if unknown. Null and malformed addresses have an empty host and path and are judged
    together. Ids may be null or repeated. Other columns are not read.
    """
    host, path = host_and_path(F.col(url_col))
    split = F.filter(F.split("path", "/"), lambda s: s != "")
    bad = F.col(bad_col) if bad_col else F.lit(None).cast("boolean")
    rows = stored(pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"),
                               bad.alias("bad"))
                  .withColumn("found", matching_rule(rules))
                  .withColumn("shape", F.transform(split, lambda s: F.regexp_replace(s, "[0-9]+", "*")))
                  .withColumn("shape", F.when(F.size("shape") == 0, F.array(F.lit(""))).otherwise(
                      F.col("shape"))), "urls")
    seen = rows.groupBy("host", "shape").agg(
        F.count("*").alias("n"), F.count("bad").alias("labelled"),
        F.count_if("bad").alias("blocked"))
    learned = learn_templates(stored(seen, "shapes"))
    return rows.join(learned, ["host", "shape"], "left").select(
        F.col("id").alias(id_col), "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(F.col("blocked"), "block").otherwise("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages' addresses are allowed or blocked, and by which rule."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    # The labels to learn from are few by their bound, so documents are filtered where they are read.
    chosen = F.broadcast(training_labels(labels).select(F.col("id").alias("doc_id")))
    known = spark.read.parquet(f"{folder}/documents.parquet").join(chosen, "doc_id", "left_semi")
    quality_rules = rules_from_labels(stored(statistics(known), "statistics"), labels)
    pages = with_quality(spark.read.parquet(f"{folder}/pages.parquet"), quality_rules)
    return judge_urls(pages, RULES, bad_col="bad")
