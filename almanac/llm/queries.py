"""Queries that run each corpus operator, with its production settings, on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm import bpe
from almanac.llm.collocations import mine_collocations
from almanac.llm.exact_dedup import exact_duplicate_groups
from almanac.llm.hard_negatives import mine_hard_negatives
from almanac.llm.jaccard import JaccardJoin
from almanac.llm.main_text import extract_main_text, fit_block_classifier
from almanac.llm.packing import chunk_documents, pack_pieces
from almanac.llm.quality import score_quality
from almanac.llm.repeats import remove_repeats
from almanac.llm.sharding import assign_shards, text_size
from almanac.llm.tasks import text_hash
from almanac.llm.top_k import quantize, top_k

NUM_SHARDS = 8


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``pages`` table."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def highest_inner_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 other vectors by inner product for every 20th vector, quantized to steps of 1/64."""
    vectors = read_table(spark, sf_dir, "embeddings").select(
        "vec_id", quantize("embedding", 64).alias("embedding")
    )
    return top_k(vectors.where("vec_id % 20 = 0"), vectors, 20)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score and keep flag, from a model trained without manual labels."""
    scored = score_quality(read_table(spark, sf_dir, "documents"))
    return scored.select("doc_id", F.col("quality_score").alias("score"), "keep")


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a shard and slot across eight shards balanced by bytes, colocating identical texts."""
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        text_size("text").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        text_hash("text").alias("text_key"),
    )
    sharded = assign_shards(docs, NUM_SHARDS, F.col("text_key"), F.col("size"))
    return sharded.drop("text_key").withColumn("grown_shard", F.lit(None).cast("int"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document chunk's position in 2,048-token training sequences, with a checksum of its token ids."""
    return pack_pieces(
        chunk_documents(read_table(spark, sf_dir, "documents")).drop("token_ids")
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return bpe.decode(bpe.encode(read_table(spark, sf_dir, "documents"))).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = read_table(spark, sf_dir, "pages")
    extracted = extract_main_text(pages, fit_block_classifier(pages))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def near_duplicate_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's class and link count at a Jaccard threshold of 0.8 over five-word shingles."""
    return JaccardJoin(read_table(spark, sf_dir, "documents")).link_counts()


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated 200-byte passages and return per-document removal counts and a digest of the remaining text."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return remove_repeats(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, after whitespace normalization."""
    groups = exact_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 2,000 bigram and trigram collocations per language, with the counts used to score them."""
    phrases = mine_collocations(read_table(spark, sf_dir, "documents"))
    return phrases.withColumnsRenamed(
        {"count": "a", "left": "l", "right": "r", "total": "n"}
    )


def training_triples(embeddings: DataFrame) -> DataFrame:
    """Mine five positives with ten hard negatives each for every 100th vector, quantized to steps of 1/256."""
    vectors = embeddings.select(
        "vec_id", "label", quantize("embedding", 256).alias("embedding")
    )
    return mine_hard_negatives(vectors.where("vec_id % 100 = 0"), vectors)


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0
