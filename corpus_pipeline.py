"""Turn raw documents into a mixed, clean training corpus of token ids.

Every stage takes a session, the documents that the stage before kept, and the
data folder with the tables it compares them with. All stages but the last
return documents in the columns they came in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.contamination import benchmark_hits, is_contaminated
from eventlens.llm.mixing import count_words, in_mixed_order, mix_sources, rotating_weights
from eventlens.llm.near_duplicates import without_near_duplicates
from eventlens.llm.quality import apply_quality_rules, fit_line_model
from eventlens.llm.queries import END_OF_TEXT, SOURCE_WEIGHTS, table, token_digests, tokenizer_file
from eventlens.llm.storage import stored
from eventlens.llm.text import unused
from eventlens.llm.token_files import read_token_files, write_token_files
from eventlens.session import run_location


def _columns(documents: DataFrame) -> list:
    return [F.col(f"`{name}`") for name in documents.columns]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive, or mostly boilerplate."""
    # Judged on the text alone, so that other columns can have any name.
    judged = docs.select(F.struct(*_columns(docs)).alias("document"), "text")
    model = fit_line_model(docs, table(spark, sf_dir, "labels"))
    return apply_quality_rules(judged, model).where("kept").select("document.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group with equal or nearly equal texts."""
    return without_near_duplicates(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in benchmark items."""
    searched = benchmark_hits(docs.select(F.struct(*_columns(docs)).alias("document"), "text"), table(spark, sf_dir, "benchmark"))
    return searched.where(~is_contaminated()).select("document.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until every source has its share, in mixed order.

    A document at which a source's share ends is kept whole.
    """
    size = unused(docs, "size")
    sized = docs.select(F.struct(*_columns(docs)).alias("document"), "doc_id", "source", count_words("text").alias(size))
    mixed = mix_sources(sized, rotating_weights(docs, SOURCE_WEIGHTS), size=size)
    return in_mixed_order(mixed).select("document.*")


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token ids of all documents to files, and list what the files hold."""
    folder = run_location(spark, "corpus_tokens")
    write_token_files(docs, folder, tokenizer_file("byte_bpe_50k.json"), end_id=END_OF_TEXT)
    return token_digests(read_token_files(spark, folder))


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_copies),
    ("source mixing", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``, each one's result written before the next begins."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
