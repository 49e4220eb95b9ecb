"""The corpus pipeline over a small folder of made-up documents."""

import random

import corpus_pipeline
from stockroom.llm import bpe
from stockroom.llm.secrets import HIDDEN

ENGLISH = "the river and a stone with cloud paper for green seven light on table winter is music of garden".split()
GERMAN = "der stein und das wasser über ein haus schön mit grüßen nicht auf weg wird für diese zeit".split()


def made_up_documents():
    draw = random.Random(9)
    rows = []
    for k in range(240):
        lang, words = ("en", ENGLISH) if k % 2 else ("de", GERMAN)
        rows.append([k, " ".join(f"{w}{draw.randint(0, 9) if draw.random() < 0.1 else ''}" for w in draw.choices(words, k=60)), lang])
    rows[7][1] += " password = hunter2secret"  # made up for the test
    exact = [[1000 + k, rows[k][1].replace("e", "E"), rows[k][2]] for k in range(5)]
    near = [[2000 + k, rows[k][1] + " end", rows[k][2]] for k in range(10, 14)]
    return rows, exact, near, [[3000, None, "en"], [3001, "", None], [3002, "12 !?", "de"], [3003, "seven " * 6000, "en"]]


def test_each_stage_keeps_what_it_should(spark, tmp_path):
    rows, exact, near, odd = made_up_documents()
    frame = spark.createDataFrame([(*r, "x") for r in rows + exact + near + odd], "doc_id long, text string, lang string, document string")
    frame.write.parquet(str(tmp_path / "documents.parquet"))
    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        if name != "packing":
            assert docs.columns == frame.columns
        kept[name] = {r["doc_id"] for r in docs.collect()}
    clean = {r[0] for r in rows}
    assert kept["language"] == clean | {r[0] for r in exact + near} | {3003}
    assert kept["exact_dedup"] == kept["language"] - {0, 1, 2, 3, 4}
    assert kept["near_dedup"] == kept["exact_dedup"] - {r[0] for r in near}
    assert kept["secrets"] == kept["packing"] == kept["near_dedup"]
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    encoder = bpe.WordEncoder(open(bpe.default_tokenizer(), "rb").read())
    lengths = {}
    for row in packed:
        lengths[row["doc_id"]] = lengths.get(row["doc_id"], 0) + row["length"]
    assert lengths.keys() == kept["packing"]
    assert lengths[8] == len(encoder.encode(rows[8][1])) // 4 + 1
    assert lengths[7] == len(encoder.encode(rows[7][1].replace("password = hunter2secret", HIDDEN))) // 4 + 1


def test_an_empty_table_gives_an_empty_result(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, n_chars int").write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
