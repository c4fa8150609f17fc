"""Five-stage pipeline that turns raw documents into balanced training shards.

Each stage is a function of ``(spark, docs, sf_dir)``. Its output is checkpointed to Parquet and
read back by the next stage, so losing an executor recomputes at most part of one stage. Every
stage except the last returns the retained documents with the input schema unchanged. Each stage's
operator defines how it handles nulls, empty and long texts, duplicate rows and empty tables.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm.decontamination import drop_contaminated
from skyledger.llm.jaccard import drop_near_duplicates
from skyledger.llm.mixing import compute_damped_weights, mix_sources
from skyledger.llm.plans import read_corpus_table, write_and_index_shards
from skyledger.llm.quality_rules import drop_low_quality
from skyledger.session import build_session
from skyledger.sources.files import StoragePath
from skyledger.sources.workspace import materialise_if_absent, resolve_work_dir


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty, too short, too repetitive or outliers."""
    return drop_low_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text overlaps the ``benchmark`` table in ``sf_dir`` by 5% or more."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample the largest sources and interleave the remaining documents evenly."""
    return mix_sources(docs, compute_damped_weights(docs))


def shard(
    spark: SparkSession, docs: DataFrame, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the ordered documents to 16 shards of equal byte size and return the shard index."""
    return write_and_index_shards(docs, resolve_work_dir(spark, out_dir))


PIPELINE_STAGES = [
    ("quality_rules", apply_quality_rules),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Writes one table per stage and a ``shards-<attempt>`` directory to ``work_dir``. Pass the same
    ``work_dir`` again to resume a failed run after its last completed stage.
    """
    root = StoragePath(spark, resolve_work_dir(spark, work_dir))
    docs = read_corpus_table(spark, sf_dir)
    attempt = 1 + sum(name.startswith("shards-") for name in root.names())
    for name, stage in PIPELINE_STAGES:
        if not (root / name / "_SUCCESS").exists():
            options = {"out_dir": f"{root}/shards-{attempt}"} if stage is shard else {}
            materialise_if_absent(
                stage(spark, docs, sf_dir, **options), f"{root}/{name}"
            )
        docs = spark.read.parquet(f"{root}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "data_dir", help="folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "work_dir", help="folder for the result of each stage and the shards"
    )
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data_dir, arguments.work_dir)
