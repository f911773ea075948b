"""From raw documents to token ids: filter by quality, remove duplicates, mix, and encode.

spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from foldspar.llm import stages
from foldspar.session import build_session
from foldspar.sources.tables import load
from foldspar.storage import run_folder

STAGES = [
    ("quality", stages.keep_good_quality),
    ("exact_dedup", stages.keep_one_of_equal_texts),
    ("near_dedup", stages.keep_one_of_similar_texts),
    ("mixing", stages.mix_sources),
    ("bpe_encoding", stages.encode_texts),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages in order on the ``documents`` table and return the final output.

    Each stage's output is written to Parquet and read back, so losing an executor never recomputes
    an earlier stage. ``output_dir`` defaults to a new directory in shared storage.
    """
    output_dir = output_dir or run_folder(spark, "corpus")
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder, which gets one table per stage")
    args = parser.parse_args()
    run(build_session(), args.tables, args.output)


if __name__ == "__main__":
    main()
