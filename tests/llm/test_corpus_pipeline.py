"""The cleaning pipeline on small made-up tables with odd rows."""

import os
import random

import corpus_pipeline


def write(spark, folder, documents):
    columns = "doc_id bigint, text string, lang string, row string, p int"
    tables = {
        "documents": (documents, columns),
        "labels": ([(k, int(k % 4 == 1)) for k, *_ in documents], "doc_id bigint, toxic int"),
        "benchmark": ([(1, " ".join(f"item{k}" for k in range(20)))], "item_id bigint, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(2).write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_each_stage_drops_what_it_should(spark, scratch):
    draw = random.Random(7)
    word = lambda: "".join(draw.choices("abcdefgh", k=4))
    clean = [(k, " ".join(word() for _ in range(60)) + " horrid" * (k % 4 == 1), "xx", None, k) for k in range(400)]
    odd = [(1000, None, None, None, 0), (1002, "", "xx", "r", 0), (1004, "123 !", None, None, 0), (1006, clean[0][1], None, None, 0),
           (1008, clean[2][1] + " more", None, None, 0), (1010, " ".join(f"Item{k}" for k in range(20)), "xx", None, 0)]
    write(spark, scratch, clean + odd)
    kept = {row.doc_id: row for row in corpus_pipeline.run(spark, scratch).collect()}
    assert set(kept) == {k for k in range(400) if k % 4 != 1}
    assert all(row.n_tokens == len(row.ids) > 0 for row in kept.values())


def test_no_documents(spark, scratch):
    write(spark, scratch, [])
    assert corpus_pipeline.run(spark, scratch).count() == 0
