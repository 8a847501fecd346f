"""From raw documents to token files: the corpus pipeline.

Each stage takes ``(spark, docs, folder)``, works on all that its predecessor
kept, and returns a DataFrame; all but the last return documents with their
columns unchanged. ``run`` writes every stage's result to the cluster's shared
folder and reads it back for the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import decontamination, language, mixing, queries, simhash, token_store
from touchline.llm.arrow_text import stored
from touchline.session import new_work_dir


def keep_identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give documents the language of their text, by which sources are mixed
    later, and drop those without text or letters, whose language can't be told."""
    return language.identified_documents(docs, language.fit_language_model(docs, F.lit(True)))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave one document of each SimHash group (4-word shingles, 4 bits)."""
    return simhash.one_per_group(docs, shingle=4, max_bits=4)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat ten words in a row of a benchmark item."""
    return decontamination.clean_documents(docs, queries.table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Bring domains, languages and sources to their target weights, leaving
    out only documents that the weights have no room for."""
    return mixing.mixed_documents(docs, queries.mix_levels(), weights=queries.MIX_WEIGHTS, budget_share=None)


def write_token_files(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write token ids and report each document's place in the files."""
    path = f"{new_work_dir(spark, 'tokens')}/mix"
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)
    token_store.write_tokens(docs, path, tokenizer, queries.END_ID)
    return token_store.read_tokens(spark, path)


STAGES = [
    ("language identification", keep_identified),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", mix_sources),
    ("token output", write_token_files),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a snapshot folder."""
    docs = queries.table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "pipeline")
    return STAGES[-1][1](spark, docs, folder)
