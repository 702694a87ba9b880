"""Convert raw documents to shuffled training shards: ``python corpus_pipeline.py DATA_DIR OUTPUT``.

Each stage consumes the output of the previous one. Results are checkpointed to shared storage and
read back, so losing an executor recomputes at most part of one stage. With ``--work``, restarting
a failed job also recomputes at most one stage.
"""

import argparse
import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tidevault.llm import recipe
from tidevault.llm.decontamination import remove_contaminated_docs
from tidevault.llm.quality import filter_by_quality
from tidevault.llm.sharding import write_shards
from tidevault.llm.simhash import keep_one_per_group
from tidevault.llm.stages import StageResults, fingerprint_files
from tidevault.session import build_session, create_scratch_path
from tidevault.sources.datasets import Dataset


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of SimHash fingerprints linked by Hamming distance <= 3."""
    return keep_one_per_group(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak an item from the benchmark in ``sf_dir``."""
    return remove_contaminated_docs(docs, recipe.load_benchmark_items(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target mixture of sources, languages and topics."""
    return recipe.fit_balanced_mixture(docs).sample(docs, recipe.SEED)


def shard(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Shuffle documents and write shards to ``folder`` (default: a shared scratch path)."""
    folder = folder or create_scratch_path(spark, "shards")
    return write_shards(docs, folder, recipe.SHARD_COUNT, seed=recipe.SEED)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(
    spark: SparkSession, sf_dir: str, output: str | None = None, work: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` in ``sf_dir`` and return them with shard and slot.

    The final stage writes its own Parquet files, to ``output`` if given, and reads them back.

    A rerun with the same ``work`` directory and input files skips completed stages. Use a new
    directory after changing a stage or its configuration.
    """
    dataset = Dataset(spark, sf_dir)
    docs = dataset.read("documents")
    if work:
        work = f"{work}/{fingerprint_files(spark, map(dataset.path, ['documents', 'benchmark']))}"
    stage_results = StageResults(spark, work or create_scratch_path(spark, "stages"))
    *filter_stages, (_, final_stage) = STAGES
    for name, stage in filter_stages:
        docs = stage_results.get_or_compute(name, partial(stage, spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir, output)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "data_dir", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the shards")
    parser.add_argument(
        "--work", help="a shared folder that keeps finished stages for a rerun"
    )
    args = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tidevault").setLevel(logging.INFO)
    run(build_session("corpus pipeline"), args.data_dir, args.output, args.work)


if __name__ == "__main__":
    main()
