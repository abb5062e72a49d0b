"""Corpus jobs over a folder of tables: each applies one operator with production parameters."""

from __future__ import annotations

import os
import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martstar.llm import (alignment, decontamination, exact_dedup, lexical, link_trust, near_dedup, packing, pseudonyms, quality,
                          recurrent, repeated_text, toxicity)
from martstar.session import workspace

#: Ids of this tokenizer file close a document with ``END_ID``.
TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 2
#: The two tokenizers whose tokens are aligned.
BYTE_LEVEL_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: A training document is wanted if it is of good quality and not toxic.
GOOD = "quality = 1 and toxic = 0"

URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_json(folder: str | None = None) -> str:
    """The tokenizer as JSON text, from ``folder`` or the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents by equal text in a new digest index; of each group the newest stays."""
    index = exact_dedup.open_index(spark, workspace(spark, "llm", f"digest-index-{uuid.uuid4().hex}"))
    return exact_dedup.deduplicate(_table(spark, folder, "documents"), index)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens in which every source has its share of the corpus."""
    return packing.pack(_table(spark, folder, "documents"), tokenizer_json(), END_ID)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of benchmark items, also with some words changed."""
    return decontamination.find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose sets of four-word shingles have a Jaccard similarity of 0.8 or more."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"), size=4)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents from labelled ones and their source and language; lists those that are kept."""
    docs = _table(spark, folder, "documents")
    model = quality.fit_classifier(docs, _table(spark, folder, "labels"), "doc_id", "text", GOOD)
    return quality.score(docs, model, F.col("source"), F.col("lang")).filter("kept")


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced by pseudonyms of the same format.

    PSEUDONYM_KEY holds the secret key that links pseudonyms between runs; without it, each run has its own.
    """
    return pseudonyms.pseudonymise(_table(spark, folder, "documents"),
                                   os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(16))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by URL rules, and by trust in its host where no rule fits."""
    return link_trust.judge(_table(spark, folder, "pages"), URL_RULES)


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log-likelihood of all whole documents under a recurrent model trained on four fifths of them."""
    return recurrent.score(_table(spark, folder, "documents"))


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages of 400 bytes that occur elsewhere are cut."""
    cut = repeated_text.remove_repeats(_table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["length"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a sentencepiece tokenizer cut every document, and how common its token links are."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(tokenizers, BYTE_LEVEL_FILE), encoding="utf-8") as file:
        byte_level = file.read()
    with open(os.path.join(tokenizers, PIECE_FILE), "rb") as file:
        piece_model = file.read()
    aligned = alignment.align(_table(spark, folder, "documents"), byte_level, piece_model)
    size = alignment.Tokenizers(byte_level, piece_model).sizes[1]
    return alignment.link_support(aligned, alignment.linked_pairs(aligned), size).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for every benchmark item, to see what the corpus says about it."""
    return lexical.rank(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents for toxicity; labels of a fifth of the documents are held out."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    scored = toxicity.score(_table(spark, folder, "documents"), _table(spark, folder, "labels").filter(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
                         "evidence")
