"""The corpus pipeline as a whole on made-up documents, odd rows included."""

import random

import corpus_pipeline
from ludoscope.session import stored

RNG = random.Random(31)
WORDS = ["".join(RNG.choices("abcdefghij", k=RNG.randint(3, 9))) for _ in range(3000)]


def prose(words):
    return " ".join(RNG.choices(WORDS, k=words))


def folder_of(spark, path, docs, labels, items):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    rows = [(i, t, "en", "made up", len(t or "")) for i, t in docs]
    for name, table in (("documents", spark.createDataFrame(rows, schema)),
                        ("labels", spark.createDataFrame(labels, "doc_id long, quality int, toxic int")),
                        ("benchmark", spark.createDataFrame(items, "item_id long, text string"))):
        table.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_each_stage_drops_its_rows_and_no_others(spark, tmp_path):
    item, twin = prose(40), prose(120)
    docs = [(i, prose(100)) for i in range(20)]
    docs += [(30, twin), (31, twin + " end"), (None, twin), (40, f"{prose(50)} {item} {prose(20)}"),
             (None, item), (None, prose(90)), (50, "short"), (50, prose(90)), (50, prose(80)), (60, None), (61, ""),
             (70, prose(60) + " write to ann.b@mail.example.com today")]  # an invented address
    folder = folder_of(spark, tmp_path / "in", docs, [(i, 1, 0) for i in range(5)], [(1, item)])
    rows = spark.read.parquet(f"{folder}/documents.parquet")
    columns = rows.columns
    sizes = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rows = stored(stage(spark, rows, folder), name)
        assert rows.columns == columns
        sizes.append(rows.count())
    # Short and empty texts go first, then two of three twins, then both holders of the item.
    assert sizes == [len(docs) - 3, len(docs) - 5, len(docs) - 7, len(docs) - 7]
    left = [(r["doc_id"], r["text"]) for r in rows.collect()]
    assert [i for i, _ in left].count(50) == 2 and [i for i, _ in left].count(None) == 1
    assert {i for i, _ in left} == {*range(20), 30, None, 50, 70}
    assert next(t for i, t in left if i == 70).endswith("write to <EMAIL> today")
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() == len({i for i, _ in left})


def test_no_documents(spark, tmp_path):
    assert corpus_pipeline.run(spark, folder_of(spark, tmp_path / "in", [], [], [])).count() == 0
