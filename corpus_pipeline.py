"""From raw documents to token ids: filter, deduplicate, mix and encode a training corpus.

Each stage takes the session, the previous stage's output, and the directory of the input tables.
All but the last preserve their input columns. Every stage accepts nulls in any column and
duplicate rows, and returns an empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm import byte_pairs, jaccard_join, mixing, quality, substring_dedup
from ordertide.llm.queries import ENCODING_RANKS, QUALITY_THRESHOLD
from ordertide.llm.tables import load, repartition_if_small, use_small_batches
from ordertide.llm.tokenizer_files import tokenizer_path
from ordertide.session import build_session
from ordertide.sources.scratch import new_scratch_path
from ordertide.sources.store import Table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``.

    Texts that are null or have no words are dropped. Without usable labels, all rows are kept.
    """
    training_docs = repartition_if_small(load(spark, sf_dir, "documents"))
    model = quality.fit_quality_model(training_docs, load(spark, sf_dir, "labels"))
    scored_df = quality.score_quality(_prepare_input(docs), model)
    min_score = QUALITY_THRESHOLD if model.training_rows else 0
    return _restore_columns(docs, scored_df.filter(F.col("score") >= min_score))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents whose 5-word shingles have a Jaccard similarity of at least 0.8.

    Each group keeps one row, with the smallest id. Documents with no words or a null id never
    match and are always kept.
    """
    deduped_df = jaccard_join.drop_near_duplicates(
        _prepare_input(docs), width=5, threshold=0.8
    )
    return _restore_columns(docs, deduped_df)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every repeated passage of 50 words or more, and update ``n_chars``.

    Documents that lose all their words are dropped. Documents that lose none are unchanged.
    """
    cleaned_df = substring_dedup.remove_repeated_passages(
        _prepare_input(docs), window=50
    )
    result_df = cleaned_df.filter("n_removed = 0 OR n_removed < n_words")
    if "n_chars" in docs.columns:
        result_df = result_df.withColumn(
            "n_chars", F.expr("if(n_removed = 0, n_chars, length(text))")
        )
    return _restore_columns(docs, result_df)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents with source weights 3, 1, 2, ... to a budget of 150% of the word count.

    Each document appears at most twice, with the same id. Documents with no words are excluded.
    """
    mixed_df = mixing.mix_sources(
        _prepare_input(docs), (3, 1, 2), budget_share=1.5, max_copies=2
    )
    return _restore_columns(docs, mixing.repeat_rows(mixed_df))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into ``doc_id, source, token_ids, n_tokens``; null text yields no ids."""
    codec = byte_pairs.BytePairCodec.from_file(tokenizer_path(ENCODING_RANKS))
    encoded_df = byte_pairs.encode(_prepare_input(docs), codec)
    return encoded_df.select("doc_id", "source", "token_ids", "n_tokens")


STAGES = [
    ("quality_filter", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("token_ids", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, writing each result to ``output`` as Parquet.

    ``output`` defaults to a new directory on shared storage. Pass the directory of an interrupted
    run to resume it: stages that were fully written are skipped.
    """
    output = output or new_scratch_path(spark, "corpus")
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        table = Table(spark, output, name)
        if not table.exists():
            table.replace(stage(spark, docs, sf_dir))
        docs = table.read()
    return docs


def main() -> None:
    """Run the pipeline from the command line, and print document and token counts per source."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="the folder for each stage's result; a stopped run resumes"
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    args = parser.parse_args()
    encoded_df = run(build_session("corpus", args.local), args.tables, args.output)
    aggregations = [F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")]
    encoded_df.groupBy("source").agg(*aggregations).orderBy(F.desc("tokens")).show()


def _prepare_input(docs: DataFrame) -> DataFrame:
    """Use small batches, repartition small input and alias passthrough columns to avoid clashes."""
    use_small_batches(docs.sparkSession)
    return repartition_if_small(docs).toDF(*_safe_column_names(docs))


def _restore_columns(docs: DataFrame, result_df: DataFrame) -> DataFrame:
    return result_df.select(*_safe_column_names(docs)).toDF(*docs.columns)


def _safe_column_names(docs: DataFrame) -> list[str]:
    used_cols = ("doc_id", "text", "source", "n_chars")
    return [
        name if name in used_cols else f"carried_{i}"
        for i, name in enumerate(docs.columns)
    ]


if __name__ == "__main__":
    main()
