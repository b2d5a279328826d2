"""The operators applied to whole tables of a folder: each job takes a session and the folder of ``<table>.parquet``.

Vocabulary files are read from the folder that the environment variable
``TOKENIZER_DIR`` names, unless a path is given.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_dir
from .bpe import encode_and_decode, read_vocabulary
from .common import fold, small_batches, stored, table
from .example_votes import VoteModel, fit_votes, vote
from .frequent_lines import drop_frequent_lines
from .language_id import identify_language, train_language_model
from .latent_retrieval import find_benchmark_items
from .ngram_join import similar_documents
from .repeated_spans import remove_repeats
from .rule_ensemble import fit_rules, text_statistics
from .segment_lattice import fit_words, read_pieces, score_texts
from .source_divergence import source_divergence
from .token_alignment import align_tokenizers
from .vantage_trees import nearest_neighbours
from .warc import read_archives, record_number, with_revisits, write_archives

#: Scores from here on count as label 1.
DECISION = 0.3
#: Labelled documents that the toxicity model learns from, a random set of them if there are more.
EXAMPLES = 20_000

#: Plain SQL for ``shared_line_removal``.
SHARED_LINES_SQL = (Path(__file__).parent / "frequent_lines.sql").read_text(encoding="utf-8")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth vector."""
    vectors = table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, verbatim or paraphrased."""
    small_batches(spark)
    return find_benchmark_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def repeated_span_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the 200-byte strings that occur more than once."""
    small_batches(spark)
    return remove_repeats(table(spark, folder, "documents"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out."""
    docs = table(spark, folder, "documents")
    statistics = text_statistics(F.col("text"))
    rows = stored(docs.select("doc_id", *(c.alias(n) for n, c in statistics.items())), "text-statistics")
    held_out = fold("doc_id", 5) == 0
    labels = table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    model = fit_rules(rows.where(~held_out).join(labels, "doc_id"), [*statistics])
    return _decided(rows.select("doc_id", held_out.alias("held_out"), model.score().alias("score")))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a third of the documents is held out."""
    small_batches(spark)
    docs = table(spark, folder, "documents")
    held_out = fold("doc_id", 3) == 1
    model = train_language_model(docs.where(~held_out))
    return identify_language(docs.select("doc_id", held_out.alias("held_out"), "text"), model)


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that ten or more of them share."""
    docs = drop_frequent_lines(table(spark, folder, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def toxicity_model(docs: DataFrame, labels: DataFrame, learn: Column) -> VoteModel:
    """Learn from at most ``EXAMPLES`` labelled documents for which ``learn`` holds."""
    labels = labels.where(learn & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(EXAMPLES)
    return fit_votes(stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "toxicity-examples"))


def text_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document with its nearest examples; a quarter of the labels is held out."""
    small_batches(spark)
    docs = table(spark, folder, "documents")
    held_out = fold("doc_id", 4) == 2
    model = toxicity_model(docs, table(spark, folder, "labels"), ~held_out)
    scored = vote(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return _decided(scored).select("doc_id", "held_out", "score", "predicted", "evidence")


def text_likelihood(spark: SparkSession, folder: str, pieces: str | None = None) -> DataFrame:
    """Language-model score of every document; a seventh of the documents is held out."""
    small_batches(spark)
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 7) == 2
    model = fit_words(docs, ~held_out, read_pieces(pieces or _vocabulary("piece_bpe_32k.model")))
    scores = score_texts(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word n-grams agree to 90 per cent."""
    small_batches(spark)
    return similar_documents(table(spark, folder, "documents"), 3, 90)


def token_round_trip(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    small_batches(spark)
    definition = read_vocabulary(vocabulary or _vocabulary("byte_bpe_50k.json"))
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return encode_and_decode(docs, definition, keep_ids=False).drop("text")


def token_alignment(spark: SparkSession, folder: str, vocabulary: str | None = None, pieces: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece vocabulary fit together in every document."""
    small_batches(spark)
    with open(pieces or _vocabulary("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    return align_tokenizers(table(spark, folder, "documents"), read_vocabulary(vocabulary or _vocabulary("byte_bpe_50k.json")), model)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page as it is read back from WARC archives, in which repeated pages refer to one of them.

    What could not be read is logged beside the records, with its place in the archives.
    """
    small_batches(spark)
    pages = table(spark, folder, "pages").select(F.col("page_id").cast("long").alias("id"), F.col("url").alias("uri"), F.col("html").alias("payload"))
    scan = stored(read_archives(write_archives(with_revisits(pages), run_dir(spark, "archives")), keep_payload=False), "archive-scan")
    return scan.where("problem IS NULL").select(record_number(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                                                record_number(F.col("refers_to")).alias("refers_to"))


def source_word_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in the words of their documents, and which words set them apart."""
    small_batches(spark)
    return source_divergence(table(spark, folder, "documents"))


def _decided(scored: DataFrame) -> DataFrame:
    return scored.withColumn("predicted", (F.col("score") >= DECISION).cast("int"))
