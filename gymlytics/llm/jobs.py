"""Each corpus operator as a job of (spark, folder) over a snapshot's whole table.

The jobs return one row per document, page or conversation with ids and figures; the operators
in the sibling modules return texts, spans and files as well.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gymlytics.llm.decontamination import find_contamination, item_digest
from gymlytics.llm.mixing import mix_sources
from gymlytics.llm.near_duplicates import near_duplicates
from gymlytics.llm.page_text import main_text
from gymlytics.llm.piece_encoding import decode_pieces, encode_pieces
from gymlytics.llm.quality import judge_quality
from gymlytics.llm.sharding import place_in_shards, with_sizes
from gymlytics.llm.storage import stored
from gymlytics.llm.token_files import read_token_files, write_token_files
from gymlytics.llm.toxicity import fit, labelled_sample, score_toxicity
from gymlytics.llm.vocabulary_alignment import align_vocabularies, count_links, rate_links


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def byte_balanced_shards(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Shard and slot of every document, shards being equal in bytes."""
    sized = with_sizes(table(spark, folder, "documents")).select("doc_id", "size", "text_crc32")
    return (place_in_shards(sized, shards, ["doc_id", "text_crc32"])
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark items."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return find_contamination(docs, table(spark, folder, "benchmark")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        item_digest("items").alias("items_sha256"), "contaminated")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of 150% of the corpus takes."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return judge_quality(table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_stop_words", "n_exclamations", "n_lines")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every document, named by its smallest doc_id."""
    return near_duplicates(table(spark, folder, "documents"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return main_text(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def vocabulary(name: str, tokenizer_dir: str | None) -> str:
    """The path of a tokenizer file, in TOKENIZER_DIR unless a folder is given."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def token_files(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from the written files."""
    return read_token_files(write_token_files(table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json", tokenizer_dir)))


def piece_ids(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of every document's SentencePiece ids, and digest of the text they decode to."""
    model = vocabulary("piece_bpe_32k.model", tokenizer_dir)
    decoded = decode_pieces(encode_pieces(table(spark, folder, "documents").select("doc_id", "text"), model), model)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def vocabulary_links(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How every document's tokens of two vocabularies match, and how usual its matches are in the corpus."""
    files = vocabulary("byte_bpe_50k.json", tokenizer_dir), vocabulary("piece_bpe_32k.model", tokenizer_dir)
    docs = table(spark, folder, "documents").select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = stored(align_vocabularies(docs, *files).withColumn("groups_sha256", digest).drop("text", "groups"), "aligned-tokens")
    return (rate_links(aligned, count_links(aligned, *files), *files, row_col="row")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned without the third of labels that is held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 1
    labels = table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    return (score_toxicity(docs, fit(labelled_sample(docs, labels)))
            .select("doc_id", held_out.alias("held_out"), "score", "predicted"))
