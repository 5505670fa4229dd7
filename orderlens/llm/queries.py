"""Corpus reports over a folder with the tables ``documents`` and ``conversations``.

Each function takes the session and the folder, runs one operator over the
whole table with its production settings, and returns one row per document,
conversation, piece or finding, with digests in place of long results.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.byte_bpe import decode, encode
from orderlens.llm.chat_format import format_chats, read_chats
from orderlens.llm.collocations import collocations
from orderlens.llm.licenses import known_licenses, license_findings
from orderlens.llm.line_dedup import without_shared_lines
from orderlens.llm.merkle import manifest
from orderlens.llm.mixing import alternating_weights, mixed_documents
from orderlens.llm.packing import packed_sequences
from orderlens.llm.passages import without_repeated
from orderlens.llm.pseudonyms import pseudonymised
from orderlens.llm.repetition import repetition_report
from orderlens.llm.similarity_join import similar_groups
from orderlens.llm.syncmers import as_string, fingerprints, likeness
from orderlens.sources.scratch import saved

# Stands in for the secret that a deployment reads from its own store.
EXAMPLE_KEY = "example key, not a secret"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file; the folder defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def chat_digests(records: DataFrame) -> DataFrame:
    """Format chat records, read the formatted texts back, and digest their turns and the text to train on."""
    formatted = format_chats(records)
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learnt = F.array_join("loss_texts", "")
    size = F.length("formatted").cast("bigint").alias("formatted_chars")
    return (read_chats(formatted.withColumn("conv_id", F.struct("conv_id", size, "layout"))).select(
        "conv_id.conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length(learnt).cast("bigint").alias("loss_chars"), F.sha2(learnt, 256).alias("loss_sha256"),
        "conv_id.formatted_chars", "conv_id.layout"))


def edit_likeness(edits: DataFrame) -> DataFrame:
    """Compare fingerprints of documents with those of their edited texts and of the next documents.

    ``edits`` has ``doc_id``, ``text``, ``anchors``, ``edited_text`` and ``next_anchors``.
    """
    return fingerprints(edits, "edited_text", "edited_anchors").select(
        "doc_id", F.length("text").cast("bigint").alias("n_chars"), F.sha2("edited_text", 256).alias("edited_sha256"),
        as_string(F.col("anchors")).alias("fingerprint"), as_string(F.col("edited_anchors")).alias("edited_fingerprint"),
        likeness(F.col("anchors"), F.col("edited_anchors")).alias("near_edited"),
        likeness(F.col("anchors"), F.col("next_anchors")).alias("near_next"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE ids of every text, and the text decoded from them."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    ids = encode(documents(spark, folder), ranks)
    # The ids travel with the document through decoding, which hands them back with the bytes.
    kept = ids.select(F.struct("doc_id", (F.length("ids") / 4).cast("bigint").alias("n_tokens"),
                               F.sha2("ids", 256).alias("ids_sha256")).alias("doc"), "ids")
    return decode(kept, ranks, "doc").select("doc.*", F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least 0.85 on four-word shingles."""
    return similar_groups(documents(spark, folder), width=4, percent=85)


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept."""
    return repetition_report(documents(spark, folder))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 35 words or more that occur elsewhere."""
    return without_repeated(documents(spark, folder)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with personal data replaced by pseudonyms, and how many values were."""
    return pseudonymised(documents(spark, folder), EXAMPLE_KEY, count_col="n_replaced")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence texts and notices found in documents."""
    return license_findings(documents(spark, folder), known_licenses(spark))


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without lines that three or more documents share."""
    docs = documents(spark, folder).withColumn("text", F.coalesce("text", F.lit("")))
    return without_shared_lines(docs, counts=True).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of documents packed into sequences of up to 2048 tokens."""
    packed = packed_sequences(documents(spark, folder), tokenizer_file("word_bpe_49k.json"))
    return packed.select("doc_id", "start", (F.length("ids") / 4).cast("bigint").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix takes that is half as large again as the corpus, by source weights of 5, 2 and 1."""
    sizes = saved(spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).alias("words")))
    mixed = mixed_documents(sizes, alternating_weights(sizes), F.col("words"), share=1.5)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def phrase_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases per language whose words hold together best."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet").select("lang", "text"))


def manifest_digests(rows: DataFrame) -> DataFrame:
    """Manifest of documents with ``leaf`` and ``received``, and a digest of each proof's sibling nodes."""
    return manifest(rows, received_col="received").select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.translate("proof", "* ", ""), 256).alias("proof_sha256"),
        "folded_root", "verified")
