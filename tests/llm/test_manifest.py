"""Merkle manifests against a plain recursion over small made-up tables."""

import hashlib
from unittest import mock

from pyspark.sql import functions as F

from ludoscope.llm import manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def climbed(nodes):
    """Root of a list of hashes, and each one's siblings level by level."""
    proofs, owner = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, at in enumerate(owner):
            start = at - at % 3
            proofs[leaf].append((nodes[start:at], nodes[at + 1:start + 3]))
        nodes = [sha("".join(nodes[k:k + 3])) for k in range(0, len(nodes), 3)]
        owner = [at // 3 for at in owner]
    return nodes[0], proofs


def expected(rows):
    """{(source, id, leaf): (subroot, root, proof)} of (id, source, leaf) rows."""
    groups = {}
    for i, source, leaf in rows:
        groups.setdefault(source, []).append((i is not None, i or 0, leaf))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: climbed([leaf for *_, leaf in sorted(groups[s])]) for s in order}
    root, upper = climbed([trees[s][0] for s in order])
    found = {}
    for s, above in zip(order, upper):
        for (known, i, leaf), proof in zip(sorted(groups[s]), trees[s][1]):
            flat = "".join("".join(a + b) for a, b in proof + above)
            found[s, i if known else None, leaf] = trees[s][0], root, sha(flat)
    return found


def check(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, source string, leaf string") \
        .withColumn("root", F.lit("x")).withColumn("tree", F.lit("y"))
    got = manifest.manifest(df).select(
        "row.source", "row.doc_id", "row.leaf", "subroot", "root", manifest.proof_hash(F.col("proof")),
        manifest.folded(F.col("row.leaf"), F.col("proof")) == F.col("root")).collect()
    assert {tuple(r[:3]): tuple(r[3:6]) for r in got} == expected(rows)
    assert len(got) == len(rows) and all(r[6] for r in got)


def test_equals_plain_recursion(spark):
    rows = [(i, "hot", sha(f"a{i}")) for i in range(100)]
    rows += [(i, s, sha(f"{s}{i}")) for s, n in ((None, 4), ("", 1), ("é", 10), ("z", 9), ("Z", 2)) for i in range(n)]
    rows += [(None, "z", sha("none")), (3, "z", sha("again"))]
    check(spark, rows)
    with mock.patch.multiple(manifest, LEVELS=2, BLOCK=9):  # many blocks and several climbs
        check(spark, rows)


def test_one_row_and_no_rows(spark):
    check(spark, [(1, None, sha("only"))])
    none = spark.createDataFrame([], "doc_id long, source string, leaf string")
    assert manifest.manifest(none).count() == 0


def test_row_hash_tells_null_from_text(spark):
    rows = spark.createDataFrame([(1, "é"), (2, None), (3, ""), (None, "-")], "id long, text string")
    got = [r[0] for r in rows.select(manifest.row_hash("id", "text")).collect()]
    assert got == [sha("1:12:é"), sha("1:2-"), sha("1:30:"), sha("-1:-")]


def test_changed_texts_are_noticed(spark):
    rows = [(i, "s", None, i, f"text {i}", f"text {i}" if i % 3 else "other") for i in range(12)]
    rows += [(12, None, "en", None, None, None), (13, "s", "en", 1, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string, now string")
    got = {r["doc_id"]: r for r in manifest.verified_documents(docs, "now").collect()}
    assert sorted(i for i in got if not got[i]["verified"]) == [0, 3, 6, 9, 13]
    assert got[12]["leaf"] == sha("2:12-2:en--") and got[12]["subroot"] == got[12]["leaf"]
