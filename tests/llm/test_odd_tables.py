"""Every corpus operator on an empty table, and on odd rows beside columns named like its own."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from laketide.llm import chat, language, licenses, passages, surrogates

OWN_NAMES = ["document", "n_words", "kept", "spans", "items", "topic", "probability", "blob", "component", "words", "entities", "score"]


@pytest.fixture(params=["empty", "odd"])
def odd_docs(spark, request):
    # Made-up rows: null and blank texts, a repeated row, a row without an id.
    text = " ".join(f"word{i} of" for i in range(200))
    rows = [(1, text, "en", "web"), (1, text, "en", "web"), (2, None, None, None), (3, " \n", "en", ""), (None, text, "de", "web"), (4, text, None, "web")]
    docs = spark.createDataFrame(rows if request.param == "odd" else [], "doc_id bigint, text string, lang string, source string")
    return docs.withColumns({name: F.lit("x") for name in OWN_NAMES})


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES[:-1]])
def test_stages_keep_the_columns(spark, data_dir, odd_docs, stage):
    kept = stage(spark, odd_docs, f"{data_dir}/sf0.001")
    assert kept.columns == odd_docs.columns
    assert len(kept.collect()) <= odd_docs.count()


def test_last_stage_replaces_columns_of_its_names(spark, data_dir, odd_docs):
    mixed = corpus_pipeline.sample_to_targets(spark, odd_docs, f"{data_dir}/sf0.001")
    assert sorted(mixed.columns) == sorted({*odd_docs.columns, "n_tokens"})
    assert all(0 < r["probability"] <= 1 for r in mixed.collect())


@pytest.mark.parametrize("operator", [
    passages.remove_repeated_passages,
    lambda docs: language.predict(docs, language.fit(docs)),
    lambda docs: licenses.find_licenses(docs, licenses.word_rarity(docs)),
    lambda docs: surrogates.replace_personal_data(docs, "key"),
], ids=["passages", "language", "licenses", "surrogates"])
def test_one_row_for_each_document(odd_docs, operator):
    assert len(operator(odd_docs).collect()) == odd_docs.count()


def test_no_conversations(spark):
    assert chat.format_conversations(spark.createDataFrame([], "conv_id bigint, turn int, role string, text string")).collect() == []
