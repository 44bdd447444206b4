"""The whole pipeline on documents made for the test: what goes, what stays, and where it ends up."""

import random

import pyarrow as pa

import corpus_pipeline
from chartscope.llm.queries import tokenizer_path
from chartscope.llm.tokens import text_encoder


def test_documents_pass_once_and_whole(spark, tmp_path):
    rng = random.Random(3)
    words = ["".join(rng.choices(["ka", "to", "mi", "ru", "ne"], k=3)) for _ in range(400)]
    make = lambda n: " ".join(rng.choices(words, k=n))
    clean = [make(rng.choice([20, 80, 300])) for _ in range(120)]
    question, line = make(30), make(12)
    texts = [*clean, clean[5], f"{clean[7]} {make(2)}",  # 120: a copy, 121: a near copy
             f"{make(40)} {question} {make(40)}",  # 122: holds a question
             " ".join("".join(rng.choices("bcdfghjklpqvwxyz", k=8)) for _ in range(200)),  # 123: junk
             f"{line}\n{make(50)}", f"{make(50)}\n{line}", None, ""]  # 125 repeats a line of 124
    lang = [None if i == 123 else "xk" for i in range(len(texts))]
    rows = [(i, t, lang[i], "made up", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted({p.doc_id for p in pieces}) == [*range(120), 124, 125]
    lengths = {i: sum(p.length for p in pieces if p.doc_id == i) for i in (0, 124, 125)}
    encoder = text_encoder(tokenizer_path())
    for i, text in ((0, texts[0]), (124, texts[124]), (125, texts[125].split("\n")[0])):
        assert lengths[i] == len(encoder.encode(pa.array([text]))[0]) + 1  # and the id that ends it
