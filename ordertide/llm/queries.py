"""Predefined corpus queries. Each takes a Spark session and a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality) and
``embeddings`` (vec_id, embedding). Every query processes its full input table.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm import (
    approximate_search,
    byte_pairs,
    hamming_search,
    jaccard_join,
    languages,
    mixing,
    quality,
    sharding,
    substring_dedup,
)
from ordertide.llm.tables import load, repartition_if_small
from ordertide.llm.token_counts import count_tokens
from ordertide.llm.tokenizer_files import tokenizer_path
from ordertide.sources.feeds import feed_path
from ordertide.sources.scratch import new_scratch_path

COUNTING_TOKENIZER = "piece_bpe_32k.model"
ENCODING_RANKS = "byte_bpe_multi_50k.tiktoken"
CONTEXT_TOKENS = 4096
QUALITY_THRESHOLD = 0.7


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity >= 0.85 on 4-word shingles."""
    return jaccard_join.similarity_components(
        _load_documents(spark, data_dir), width=4, threshold=0.85
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshard into 40 shards of equal byte size and return each document's shard and slot."""
    old_layout = sharding.Layout.of_table(spark, feed_path(data_dir, "documents"))
    new_layout = sharding.reshard(
        old_layout, old_layout.equal_capacities(40), new_scratch_path(spark, "shards")
    )
    return new_layout.read().select(
        "doc_id",
        sharding.row_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 35-word windows and return each document's word counts and remaining text hash."""
    cleaned = substring_dedup.remove_repeated_passages(
        _load_documents(spark, data_dir), window=35
    )
    normalized = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s\s+|[\t-\r]", " ")
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2(normalized, 256).alias("kept_sha256")
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th vector, targeting 97% recall."""
    vectors = load(spark, data_dir, "embeddings")
    index = approximate_search.build_index(vectors)
    queries = vectors.filter("vec_id % 20 = 0")
    probes = approximate_search.probes_for_recall(index, queries, k=20, recall=0.97)
    return approximate_search.search(index, queries, k=20, probes=probes)


def hamming_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest other vectors by sign-bit Hamming distance for every 50th vector."""
    codes = hamming_search.sign_codes(load(spark, data_dir, "embeddings"))
    return hamming_search.nearest_codes(codes, codes.filter("vec_id % 50 = 0"), k=10)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document with source weights 3, 1, 2, ... and a 150% budget."""
    docs = _load_documents(spark, data_dir)
    mixed = mixing.mix_sources(docs, weights=(3, 1, 2), budget_share=1.5, max_copies=2)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out a quarter of the labels from training."""
    docs = _load_documents(spark, data_dir)
    held_out = _in_fold(2, folds=4)
    model = quality.fit_quality_model(
        docs, load(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return quality.score_quality(docs, model).select(
        "doc_id", held_out, "score", predicted
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, flagging those that exceed a 4,096-token context."""
    tokenizer = tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    counts = count_tokens(_load_documents(spark, data_dir), tokenizer)
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its ids and decoded text."""
    codec = byte_pairs.BytePairCodec.from_file(
        tokenizer_path(ENCODING_RANKS, tokenizer_dir)
    )
    digests = byte_pairs.round_trip_digests(_load_documents(spark, data_dir), codec)
    return digests.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's main language, holding out a fifth of documents from training."""
    docs = _load_documents(spark, data_dir)
    held_out = _in_fold(0, folds=5)
    model = languages.fit_language_model(docs.filter(~held_out))
    n_spans = F.size("spans").alias("n_spans")
    predictions = languages.identify_languages(docs, model)
    return predictions.select("doc_id", held_out, "lang_pred", "score", n_spans)


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(load(spark, data_dir, "documents"))


def _in_fold(fold: int, folds: int) -> Column:
    doc_fold = F.crc32(F.col("doc_id").cast("string")) % folds
    return doc_fold.eqNullSafe(fold).alias("held_out")
