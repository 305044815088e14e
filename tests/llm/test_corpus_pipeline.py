"""The whole pipeline on a small corpus made up for this test, insults included, with odd rows and clashing column names."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quarterlens.llm import repeated_lines

WORDS = ["".join(random.Random(i).choices("abcdefghijklmnop", k=7)) for i in range(900)]


def prose(rng, n):
    return " ".join(rng.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng, folder = random.Random(3), tmp_path_factory.mktemp("corpus")
    texts = [prose(rng, 60) for _ in range(300)]
    for i in range(0, 300, 10):
        texts[i] = texts[i].replace(" ", " zumpnik blorkhead zumpnik ", 1)
    quiz = [(i, f"{prose(rng, 25)}?\n{prose(rng, 9)}") for i in range(4)]
    texts += [texts[1], texts[1] + " more", f"{prose(rng, 40)} {quiz[2][1]} {prose(rng, 40)}", None, ""]
    rows = [(i, t, "en", "a", i, 0.5, "x") for i, t in enumerate(texts)]
    save = lambda name, data, schema: spark.createDataFrame(data, schema).write.parquet(str(folder / f"{name}.parquet"))
    save("documents", rows, "doc_id long, text string, lang string, source string, n_chars long, score double, posterior string")
    save("labels", [(i, int(i % 3 > 0), int(i % 10 == 0)) for i in range(250)], "doc_id long, quality int, toxic int")
    save("benchmark", quiz, "item_id long, text string")
    return str(folder), texts


def test_run_drops_what_it_should_and_keeps_the_rest(spark, tables):
    folder, texts = tables
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars", "score", "posterior", "shard", "slot"]
    rows = out.collect()
    found = {r["doc_id"] for r in rows}
    toxic = set(range(0, 300, 10))
    assert found == set(range(305)) - toxic - {300, 301, 302}
    assert all((r["score"], r["posterior"], r["text"]) == (0.5, "x", texts[r["doc_id"]]) for r in rows)


def test_each_stage_keeps_the_columns(spark, tables):
    docs = spark.read.parquet(f"{tables[0]}/documents.parquet").withColumn("leaks", F.lit(1)).withColumn("_hash", F.lit(2))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, tables[0]).columns == docs.columns, name


def test_line_runs_leave_own_columns_alone(spark):
    docs = spark.createDataFrame([(1, "a\nb", "mine"), (2, "a\nb\nc", "too")], "doc_id long, text string, runs string")
    assert {(r["text"], r["runs"]) for r in repeated_lines.drop_repeated_lines(docs).collect()} == {("a\nb", "mine"), ("c", "too")}
