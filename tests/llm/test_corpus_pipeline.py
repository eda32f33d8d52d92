import sentencepiece

import corpus_pipeline
from fraudlab.llm.pieces import model_bytes
from tests.conftest import sf_dir
from tests.llm.corpus import frame, odd_texts, save


def test_stages_keep_clean_documents_and_their_columns(spark):
    folder = sf_dir("sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = {r.doc_id for r in spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1").collect()}
    before = {r.doc_id for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns
        docs = spark.createDataFrame(after.collect(), after.schema)
        ids = {r.doc_id for r in docs.collect()}
        assert ids <= before and len(ids & good) >= 0.75 * len(before & good), name
        before = ids


def test_run_encodes_what_is_left(spark, scratch):
    library = sentencepiece.SentencePieceProcessor(model_proto=model_bytes())
    rows = corpus_pipeline.run(spark, sf_dir("sf0.001")).collect()
    assert rows and all(list(r.piece_ids) == library.encode(r.text) for r in rows)


def test_odd_documents(spark, scratch):
    folder = save(frame(spark, odd_texts()), scratch)
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    kept = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    assert kept == {5, 6, 7, 8, 11}
