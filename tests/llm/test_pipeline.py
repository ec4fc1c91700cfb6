"""The corpus stages on odd rows and on documents with planted copies and leaks."""

import pytest

import corpus_pipeline
from tests.conftest import sf_dir
from tests.llm.texts import odd_documents


def test_run(spark):
    folder = sf_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == [*docs.columns, "shard", "slot"]
    assert 0 < result.count() < 2 * docs.count()
    assert result.join(docs, docs.columns, "left_anti").isEmpty()


def test_stages_take_odd_rows(spark):
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    odd = spark.createDataFrame([r[:5] for r in odd_documents()], columns)
    for docs in (odd, odd.where("false")):
        for name, stage in corpus_pipeline.STAGES:
            result = stage(spark, docs, sf_dir("sf0.001"))
            assert result.columns[: len(docs.columns)] == docs.columns, name
            assert name == "mixture" or result.count() <= docs.count(), name


def test_planted_copies_and_passages_go(spark, tmp_path):
    """Copies and leaks are made up from given documents; a benchmark item of one common word leaves all alone."""
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    item = "seventeen painted boats drifted past the silent harbour while nobody on shore looked up from lunch"
    spark.createDataFrame([(1, item), (2, "the")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    given = spark.read.parquet(f"{sf_dir('sf0.001')}/documents.parquet").where("length(text) > 300").limit(60).collect()
    texts = {r.text: r for r in given}
    clean = [(i, text, r.lang, r.source, len(text)) for i, (text, r) in enumerate(texts.items())]
    copies = [(1000 + i, *row) for i, *row in clean[:20]]
    leaks = [(2000 + i, f"{text[:150]} {item} {i} {text[::-1]}", *row) for i, text, *row in clean[20:40]]
    docs = spark.createDataFrame(clean + copies + leaks, columns)
    single = {r.doc_id for r in corpus_pipeline.one_of_each_group(spark, docs, str(tmp_path)).collect()}
    assert not single & {c[0] for c in copies}
    kept = {r.doc_id for r in corpus_pipeline.free_of_benchmarks(spark, docs, str(tmp_path)).collect()}
    assert kept == {r[0] for r in clean + copies}


def test_unlabelled_documents_are_an_error(spark):
    docs = spark.createDataFrame([(1, "some text", None, "web", 9)], "doc_id long, text string, lang string, source string, n_chars long")
    with pytest.raises(corpus_pipeline.NoLabelledDocumentsError):
        corpus_pipeline.in_known_languages(spark, docs, "")
