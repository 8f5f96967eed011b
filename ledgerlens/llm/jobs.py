"""The training-data jobs over a folder of tables.

Every job takes the session and the folder that holds ``documents.parquet``
and the other tables.  Jobs that encode text read vocabulary files from
``tokenizers``, a folder that defaults to the environment's TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ledgerlens.llm.additive_quality import fit_quality, score_quality
from ledgerlens.llm.byte_pieces import load_encoding
from ledgerlens.llm.chained_passages import repeated_passages
from ledgerlens.llm.edit_matching import find_benchmark_items
from ledgerlens.llm.importance_resampling import resample
from ledgerlens.llm.license_scan import scan_licenses
from ledgerlens.llm.line_alignment import without_repeated_lines
from ledgerlens.llm.sketch_dedup import near_duplicates
from ledgerlens.llm.token_alignment import align_tokens
from ledgerlens.llm.training_order import write_training_shards
from ledgerlens.llm.unigram_pieces import Vocabulary, decode_ids, encode_texts, load_vocabulary
from ledgerlens.llm.vector_topk import exact_top_k
from ledgerlens.llm.window_packing import pack_documents
from ledgerlens.session import staging_path

MODEL, BYTE_LEVEL = "piece_bpe_32k.model", "byte_bpe_50k.json"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _vocabulary_file(tokenizers: str | None, name: str) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def vocabulary(tokenizers: str | None = None) -> Vocabulary:
    return load_vocabulary(_vocabulary_file(tokenizers, MODEL))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that earlier documents hold, with the
    number of lines deleted and the documents that keep them."""
    return without_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))


def fuzzy_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Long passages that documents share with earlier ones, small edits allowed."""
    return repeated_passages(table(spark, folder, "documents"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices and tags of every document."""
    return scan_licenses(table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best inner products of every twentieth vector with all others."""
    return exact_top_k(table(spark, folder, "embeddings"), "vec_id % 20 = 0")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, up to a tenth of the words edited."""
    return find_benchmark_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, by four-word shingles at 80%."""
    return near_duplicates(table(spark, folder, "documents"))


def piece_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token ids of every document and the text decoded from them; ``lossless``
    says that it equals the original."""
    pieces = vocabulary(tokenizers)
    docs = table(spark, folder, "documents").select("doc_id", "text", F.xxhash64("text").alias("original"))
    return (decode_ids(encode_texts(docs, pieces).drop("text"), pieces)
            .select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids", "text",
                    (F.xxhash64("text") == F.col("original")).alias("lossless")))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, by a model learnt from the labels outside the held-out third."""
    docs = table(spark, folder, "documents")
    return score_quality(docs, fit_quality(docs, table(spark, folder, "labels")))


def training_shards(spark: SparkSession, folder: str, tokenizers: str | None = None,
                    target: str | None = None) -> DataFrame:
    """Write all documents as token shards in training order; one row per
    sequence with its slot.  ``target`` defaults to a new folder beside the
    session's checkpoints."""
    return write_training_shards(table(spark, folder, "documents"), vocabulary(tokenizers),
                                 target or staging_path(spark, "training-shards"))


def target_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn for likeness to the benchmark's words."""
    return resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def packed_windows(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where every piece of every document lies in windows of 1024 tokens, with a
    checksum of its ids."""
    packed = pack_documents(table(spark, folder, "documents"), load_encoding(_vocabulary_file(tokenizers, BYTE_LEVEL)))
    return packed.select("doc_id", "start", F.expr("octet_length(tokens) DIV 4").alias("length"),
                         F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def tokenizer_agreement(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of the byte-level and the piece vocabulary line up in every document."""
    return align_tokens(table(spark, folder, "documents"), load_encoding(_vocabulary_file(tokenizers, BYTE_LEVEL)),
                        SentencePieceProcessor(model_file=_vocabulary_file(tokenizers, MODEL)))
