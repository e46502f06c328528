"""The operators of this package over the tables of one data folder.

Each function takes a session and the folder that holds ``documents.parquet``
and the other tables, and returns the operator's whole result in a narrow form.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.contamination import benchmark_hits, hit_words, is_contaminated
from eventlens.llm.licenses import find_licenses
from eventlens.llm.mixing import count_words, mix_sources, rotating_weights
from eventlens.llm.near_duplicates import near_duplicates
from eventlens.llm.quality import apply_quality_rules, fit_line_model
from eventlens.llm.repeats import remove_repeats
from eventlens.llm.secret_scan import KINDS, find_secrets, fit_secret_model
from eventlens.llm.token_counts import count_tokens, read_vocabulary
from eventlens.llm.token_files import read_token_files, write_token_files
from eventlens.llm.toxicity import fit_toxicity, score_toxicity
from eventlens.llm.urls import judge_urls
from eventlens.session import run_location

SOURCE_WEIGHTS = [5, 2, 1]
END_OF_TEXT = 2
URL_RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    sizes = table(spark, folder, "documents").select("doc_id", "source", count_words("text").alias("size"))
    mixed = mix_sources(sizes, rotating_weights(sizes, SOURCE_WEIGHTS))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts that describe each document's text, and whether it is worth keeping."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    model = fit_line_model(documents, table(spark, folder, "labels"))
    return apply_quality_rules(documents, model).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "content_share"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat passages of earlier ones, and a digest of the rest."""
    cleaned = remove_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in each document."""
    found = find_licenses(table(spark, folder, "documents"))
    phrases = F.filter("finds", lambda x: x["phrase"])

    def labels(finds):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(finds, lambda x: x["label"]))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(F.transform(phrases, lambda x: x["first_word"])).alias("first_word"),
        F.array_max(F.transform(phrases, lambda x: x["first_word"])).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(F.col("finds")).alias("labels"),
        F.coalesce(F.array_max(F.transform("finds", lambda x: x["share"])), F.lit(0.0)).alias("score"),
    )


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token ids, read the files back, and describe each document's ids."""
    written = run_location(spark, "token_files")
    write_token_files(table(spark, folder, "documents"), written, tokenizer_file("byte_bpe_50k.json"), end_id=END_OF_TEXT)
    return token_digests(read_token_files(spark, written))


def token_digests(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and the CRC-32 of the ids as little-endian 32-bit integers."""

    def digest(batches):
        for batch in batches:
            tokens = batch.column("tokens")
            ids = tokens.flatten().to_numpy().astype("<u4")
            ends = np.cumsum(tokens.value_lengths().to_numpy())
            starts = np.concatenate([[0], ends])
            crcs = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "start", "n_tokens")), pa.array(crcs, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.mapInArrow(digest, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    judged = judge_urls(table(spark, folder, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "ratio")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document under a vocabulary of 32,000 pieces."""
    vocabulary = read_vocabulary(tokenizer_file("piece_bpe_32k.model"))
    return count_tokens(table(spark, folder, "documents").select("doc_id", "text"), vocabulary).select("doc_id", "n_tokens")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in passages of benchmark items."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    hits = benchmark_hits(documents, table(spark, folder, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        hit_words().alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic. A fifth of the documents, by a hash of their ids, is never learnt from."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_toxicity(documents, table(spark, folder, "labels").where(~held_out))
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and tokens in each document: how many the rules find, and where all of them stand."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    found = find_secrets(documents, fit_secret_model(documents))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    return found.select(
        "doc_id",
        *(F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(listed(F.filter("secrets", lambda x: x["kind"].isin(*KINDS))), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents with equal or nearly equal texts."""
    found = near_duplicates(table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "class_id", "class_links")
