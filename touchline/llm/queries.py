"""The operators applied to whole tables of a snapshot folder.

Each function takes ``(spark, folder)`` and returns a DataFrame with a row per
document (or page). They hold production parameters and digest columns only;
the work is in the operators' own modules.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import (
    decontamination,
    divergence,
    language,
    merkle,
    mixing,
    neural_lm,
    parsing,
    recompression,
    simhash,
    speculative_bpe,
    suffix_index,
    tag_paths,
    token_store,
)
from touchline.session import new_work_dir

#: The tokenizer used for output, a file in the folder TOKENIZER_DIR names.
TOKENIZER = "word_bpe_49k.json"
END_ID = 2

#: What kind of collection a source is, and the share of the training mix
#: that each kind and language should have. Sources not listed are general web
#: text. The sources of one kind and language share by size.
SOURCE_DOMAINS = {"reference": ["src1", "src2", "src3", "src4"], "forum": ["src5", "src6", "src7"]}
MIX_WEIGHTS = {
    "domain": {"web": 6.5, "reference": 2.0, "forum": 1.5},
    "lang": {"en": 6.0, "de": 1.5, "fr": 1.5, "es": 1.0},
    "source": None,
}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the snapshot folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def id_remainder(divisor: int) -> Column:
    """Remainder of the CRC-32 of the document id as text: a fixed split."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: 4-word shingles, 4 bits."""
    return simhash.near_duplicate_groups(table(spark, folder, "documents"), shingle=4, max_bits=4)


def mix_levels() -> dict[str, Column]:
    """The tree of the training mix: domain, language, source."""
    domain = F.lit("web")
    for name, sources in SOURCE_DOMAINS.items():
        domain = F.when(F.col("source").isin(sources), name).otherwise(domain)
    return {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}


def training_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document enters a mix of half the corpus's tokens."""
    return mixing.mix_documents(table(spark, folder, "documents"), mix_levels(), MIX_WEIGHTS, budget_share=0.5)


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents and the texts they decode to, as digests."""
    encoded = speculative_bpe.encode_documents(table(spark, folder, "documents"), tokenizer_path())
    return speculative_bpe.decode_documents(encoded, tokenizer_path()).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents, read the files back and report
    each document's place, length and checksum in them."""
    path = f"{new_work_dir(spark, 'tokens')}/documents"
    token_store.write_tokens(table(spark, folder, "documents"), path, tokenizer_path(), END_ID)
    return token_store.read_tokens(spark, path)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that repeat ten words of a benchmark item."""
    hits = decontamination.benchmark_hits(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        F.size("hits").cast("bigint").alias("n_hit"),
        F.size("found").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "found"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of the
    labelled ones; ``held_out`` marks the third that was not learned from."""
    docs = table(spark, folder, "documents")
    held_out = id_remainder(3) == 1
    model = language.fit_language_model(docs, ~held_out)
    found = language.identify_languages(docs, model)
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page and its length in code points."""
    texts = tag_paths.extract_main_text(table(spark, folder, "pages"), keep=("url",))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def fingerprint_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, and how like they stay to those of the
    same texts with their last third replaced."""
    return parsing.edit_likeness(table(spark, folder, "documents"))


def repeated_bytes_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur
    anywhere else."""
    cleaned = suffix_index.remove_repeated_bytes(table(spark, folder, "documents"), width=400)
    return cleaned.drop("kept")


def repeated_words_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without sequences of 20 words that an
    earlier place already has."""
    cleaned = recompression.remove_repeated_words(table(spark, folder, "documents"), width=20)
    return cleaned.drop("kept")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of all documents under models learned from four
    fifths of them; ``held_out`` marks the fifth that was not learned from."""
    docs = table(spark, folder, "documents")
    scores = neural_lm.score_documents(docs, F.coalesce(id_remainder(5) != 1, F.lit(True)))
    return scores.withColumn("held_out", ~F.col("learned")).drop("learned")


def manifest_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest digests and proofs of all documents, and whether each still
    leads to the root after the lengths of a seventh of them were changed."""

    def leaf(n_chars: Column) -> Column:
        return merkle.record_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    changed = F.when(id_remainder(7) == 0, leaf(F.col("n_chars") + 1))
    docs = table(spark, folder, "documents").select("doc_id", "lang", leaf(F.col("n_chars")).alias("leaf"), changed.alias("changed"))
    proofs = merkle.manifest(docs, "lang", "doc_id", "leaf", keep=("changed",))
    folded = merkle.fold(F.coalesce("changed", "leaf"), F.col("proof"))
    return proofs.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        merkle.proof_digest(F.col("proof")).alias("proof_sha256"),
        folded.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def source_word_use(spark: SparkSession, folder: str) -> DataFrame:
    """How much the word use of each source differs from the language's other
    sources, and the terms it uses more than its language does."""
    return divergence.source_divergence(table(spark, folder, "documents"), min_docs=10, top=10)
