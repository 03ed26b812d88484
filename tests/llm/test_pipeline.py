"""The stages of the corpus pipeline on made-up documents, with null ids, odd texts, repeats and further columns."""

import os

import corpus_pipeline
from caremart.llm.tokens import SPACED_PIECES, PieceEncoder

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int, secrets string, spans int, row int"
ITEM = "which of the seven rivers runs past the oldest of all the mills"
LONG = " ".join(f"word{k}" for k in range(400))
TEXTS = [(1, "The first text is about a river"), (2, None), (3, ""), (4, "12 34 !"), (None, "The text of nobody"), (None, None),
         (5, LONG), (6, LONG.upper()), (None, LONG), (7, "Repeated row"), (7, "Repeated row"), (8, f"So: {ITEM}? Yes."),
         (None, f"And {ITEM}"), (9, "My password=abcdefgh is é secret"), (10, "token = 12345678"), (11, "é" * 3000)]


def _docs(spark, texts=TEXTS):
    return spark.createDataFrame([(k, t, "en", "web", len(t or ""), "own", 1, 2) for k, t in texts], SCHEMA).repartition(3)


def _texts(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def _stages(spark, folder, texts=TEXTS):
    spark.createDataFrame([(1, ITEM)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = _docs(spark, texts)
    for _, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, folder)
        docs.write.parquet(f"{folder}/{stage.__name__}")
        docs = spark.read.parquet(f"{folder}/{stage.__name__}")
        yield before, docs


def test_each_stage_keeps_what_it_should(spark, scratch):
    results = [(_texts(before), _texts(after) if "text" in after.columns else after, after.columns)
               for before, after in _stages(spark, scratch)]
    lost = [sorted(set(map(str, before)) - set(map(str, after))) for before, after, _ in results[:4]]
    assert all(columns == _docs(spark).columns for *_, columns in results[:4])
    assert lost[0] == sorted(map(str, [(2, None), (3, ""), (4, "12 34 !"), (None, None)]))
    assert lost[1] == sorted(map(str, [(6, LONG.upper()), (None, LONG)])) and results[1][1].count((7, "Repeated row")) == 1
    assert lost[2] == sorted(map(str, [(8, f"So: {ITEM}? Yes."), (None, f"And {ITEM}")]))
    kept = dict(results[3][1])
    assert kept[9] == "My [assign] is é secret" and kept[10] == "[assign]" and len(results[3][1]) == len(results[2][1])
    encoder = PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), SPACED_PIECES)
    pieces = results[4][1].collect()
    for doc_id, text in results[3][1]:
        if doc_id is not None:
            own = sorted((p.start, bytes(p.ids)) for p in pieces if p.doc_id == doc_id)
            assert b"".join(ids for _, ids in own) == encoder.encode(text) + bytes(4)


def test_no_documents_give_no_sequences(spark, scratch):
    assert [after.count() for _, after in _stages(spark, scratch, [])] == [0] * 5
