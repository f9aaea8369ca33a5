"""The corpus operators applied to whole tables: each a function of (spark, tables folder)."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.llm import bpe, embedding_links, exact_dedup, html_text, language, license_scan, near_dups, packing, quality, toxicity, vector_codes
from txnscope.llm.common import read_table

VOCABULARY = "byte_bpe_50k.json"


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal documents; of each the one with the largest id stays."""
    return exact_dedup.copies(read_table(spark, folder, "documents"), keep="largest")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page and its length in code points."""
    return html_text.extract_texts(read_table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links between embeddings of cosine 0.9 or more: how many each has, and its connected component."""
    return embedding_links.link_groups(read_table(spark, folder, "embeddings"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four of five folds of the labelled ones."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = toxicity.learn_toxicity(docs, labels.where(_fold(5) != 0))
    scores = toxicity.score_toxicity(docs, model)
    return scores.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace token ids by their CRC-32 as little-endian 32-bit integers."""
    for batch in batches:
        sums = [zlib.crc32(ids.values.to_numpy().astype("<u4").tobytes()) for ids in batch.column("ids")]
        kept = batch.drop_columns(["ids"])
        yield pa.record_batch([*kept.columns[:4], pa.array(sums, pa.int64()), *kept.columns[4:]], names=[*kept.schema.names[:4], "ids_crc32", *kept.schema.names[4:]])


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all documents in training sequences of 2048 tokens, with a checksum of each piece's token ids."""
    pieces = packing.pack_documents(read_table(spark, folder, "documents"), vocabulary_path())
    return pieces.mapInArrow(_checksums, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three of four folds of those with a known language."""
    docs = read_table(spark, folder, "documents")
    found = language.identify_languages(docs, language.learn_profiles(docs.where(_fold(4) != 2)))
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def token_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    trips = bpe.round_trips(read_table(spark, folder, "documents"), vocabulary_path())
    n = (F.octet_length("ids") / 4).cast("long")
    return trips.select("doc_id", n.alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def vector_code_table(spark: SparkSession, folder: str) -> DataFrame:
    """Code of every embedding, its squared error and that of its label, with a digest of the codebooks."""
    codes, books = vector_codes.encode_vectors(read_table(spark, folder, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    code = F.array_join(F.transform("indexes", lambda i: F.lpad(F.lower(F.hex(i)), 2, "0")), "")
    return vector_codes.with_label_errors(codes).select("vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from three of four folds: their documents labelled good, and the rest without labels."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = quality.learn_quality(docs.where(_fold(4) != 2), labels.where(_fold(4) != 2))
    scores = quality.score_quality(docs, model)
    return scores.select("doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents, each named by its smallest id."""
    return near_dups.near_duplicates(read_table(spark, folder, "documents"))


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document names or carries a notice of, and those whose notices it resembles."""
    scan = license_scan.scan_licenses(read_table(spark, folder, "documents"))
    base, added = F.col("places")["label"], F.col("matches")["label"]
    starts = F.col("places")["at"].cast("array<long>")
    share = F.coalesce(F.array_max(F.col("matches")["share"]), F.lit(0.0))
    return scan.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, added)), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(share).alias("score"),
        F.size("similar").cast("long").alias("n_similar"),
        F.array_join(F.array_sort(F.array_distinct(F.col("similar")["label"])), ",").alias("similar_labels"),
    )
