"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. Results are written to shared storage and read back to truncate
lineage, so losing executors only forces recomputation within the current stage.

Every stage reads the full text, treats null text as empty and a null id like any other id, and returns no rows for
empty input. All stages except the last return the retained rows unchanged, including any extra columns. Duplicate
rows are kept or dropped together, except in deduplication, which keeps one of them.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT [--stages FOLDER]
"""

import json
from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from fleetlake import storage
from fleetlake.llm import mixing, quality_ranker, quality_rules, queries, simhash
from fleetlake.llm.stages import run_stages, count_stage_rows
from fleetlake.session import build_session


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the standard quality policy, including those with null or empty text."""
    return quality_rules.filter_by_policy(docs, quality_rules.STANDARD_POLICY)


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the lowest-scoring documents, as many as the ranker expects to be low quality.

    The ranker is trained on the labelled documents in `sf_dir`, since the rules leave few negative examples in `docs`.
    Nothing is dropped unless the labels include both classes. Documents tied at the cutoff are all kept.
    """
    return quality_ranker.filter_by_quality_score(
        docs, queries.train_ranker(spark, sf_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id from each group of exact or near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=3, max_distance=3)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample `docs` so that each language has its target share of tokens.

    Unlabelled documents are classified by their text. Nothing is upsampled, so the language with the fewest tokens
    relative to its weight determines the output size. Only the surplus is dropped.
    """
    model = mixing.train_domain_model(docs, label="lang")
    return mixing.resample_corpus(
        docs, model, queries.TARGET_WEIGHTS, budget=None, max_rate=1.0
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all of `docs` into training sequences, and return one row per piece with its token ids."""
    return queries.pack_pieces(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("simhash_near_dedup", drop_near_duplicates),
    ("mixing", mix_to_target_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. An empty table produces an empty result."""
    return run_stages(
        spark, STAGES, sf_dir, storage.create_scratch_folder(spark, "stages")
    )


def main() -> None:
    """Run the pipeline from the command line and print each stage's output row count."""
    parser = ArgumentParser(description="Filter, deduplicate, mix and pack a corpus.")
    parser.add_argument(
        "tables", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces as Parquet")
    parser.add_argument(
        "--stages",
        help="folder that keeps each stage's result, so that a stopped run can go on",
    )
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    stages_dir = args.stages or storage.create_scratch_folder(spark, "stages")
    run_stages(spark, STAGES, args.tables, stages_dir).write.parquet(args.output)
    print(json.dumps(count_stage_rows(spark, STAGES, stages_dir)))


if __name__ == "__main__":
    main()
