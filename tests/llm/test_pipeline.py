"""The whole corpus pipeline on made-up documents: every document that is
missing from the result is accounted for."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from touchline.llm import language, queries
from touchline.llm.arrow_text import stored

WORDS = {
    "en": "the people of town were walking through streets when weather changed and they went home".split(),
    "de": "die menschen der stadt gingen durch strassen als sich das wetter aenderte und kamen heim".split(),
}
ITEM = "which river runs past the old mill before it reaches the northern sea coast"


@pytest.mark.parametrize("labelled", [True, False])
def test_every_missing_document_is_accounted_for(spark, tmp_path, labelled):
    random.seed(2)
    texts = {k: (lang, " ".join(random.choices(WORDS[lang], k=60))) for k, lang in enumerate(["en", "de"] * 40)}
    copies = {100 + k: texts[k] for k in range(6)}
    leaks = {200 + k: ("en", f"{texts[10 + k][1]} {k} {ITEM}") for k in range(4)}
    wordless = {300: ("en", None), 301: ("de", ""), 302: ("en", "12 34 !!")}
    rows = [
        (k, text, lang if labelled and k % 7 else None, f"src{k % 3}", len(text or ""))
        for k, (lang, text) in (texts | copies | leaks | wordless).items()
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("a", ITEM)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    kept, left = queries.table(spark, str(tmp_path), "documents"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stored(stage(spark, kept, str(tmp_path)), "test")
        assert kept.columns == docs.columns
        left.append({r.doc_id: r for r in kept.collect()})
    clean = set(texts)
    assert set(left[0]) == clean | set(copies) | set(leaks)
    if labelled:  # a missing language is filled with the right one
        assert all(r.lang == (texts | copies | leaks)[k][0] for k, r in left[0].items())
    assert set(left[1]) == clean | set(leaks)
    assert set(left[2]) == clean
    assert set(left[3]) <= clean

    result = corpus_pipeline.run(spark, str(tmp_path))
    taken = result.groupBy("doc_id").agg(F.count("*").alias("copies")).collect()
    assert {r.doc_id for r in taken} == set(left[3])
    assert len(taken) > 0.6 * len(clean)  # the mix leaves documents out only for its target weights


def test_a_wrong_label_gives_way_to_the_language_of_the_text(spark):
    random.seed(3)
    rows = [(k, " ".join(random.choices(WORDS[lang], k=60)), lang) for k, lang in enumerate(["en", "de"] * 40)]
    wrong = {0: "de", 1: "en", 2: "de", 3: None}
    docs = [(k, text, wrong.get(k, lang), f"src{k % 3}") for k, text, lang in rows]
    docs = spark.createDataFrame(docs, "doc_id bigint, text string, lang string, source string")
    model = language.fit_language_model(docs, F.col("doc_id") > 3)
    kept = language.identified_documents(docs, model).collect()
    assert {r.doc_id: r.lang for r in kept} == {k: lang for k, _, lang in rows}
