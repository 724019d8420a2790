"""Build training shards from raw documents in five stages of ``dishlake.llm`` operators.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
All stages except the last preserve the input schema. Every stage processes texts without
truncation, passes through extra columns regardless of name, and returns empty output for empty
input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from dishlake.llm.decontamination import drop_contaminated
from dishlake.llm.language import fit_language_model, filter_by_language
from dishlake.llm.mixing import MixSettings, assign_cyclic_weights, mix_sources
from dishlake.llm.queries import read_corpus_table
from dishlake.llm.sharding import reshard_evenly, write_shards
from dishlake.llm.simhash import SimHashSettings, drop_near_duplicates
from dishlake.llm.stages import StageResult, run_stages
from dishlake.session import build_session
from dishlake.sources.scratch import ScratchFolder

NUM_SHARDS = 8


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that cannot be identified as written in the corpus languages.

    Texts that mix those languages are kept. Texts that are null, empty, have no letters, are mostly
    in an unknown script or score equally across languages are dropped. Rows with a null ``lang``
    are classified but excluded from training. Null ids and duplicate rows get no special handling.
    """
    return filter_by_language(docs, fit_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of near duplicates.

    Null and empty texts form one group. Duplicate rows are kept once; rows with a null id are
    dropped.
    """
    settings = SimHashSettings(shingle_words=4, max_distance=4)
    return drop_near_duplicates(docs, ScratchFolder(spark, "near-duplicates"), settings)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table.

    Null and empty texts are kept. Rows that share an id are kept or dropped together; rows with a
    null id are dropped.
    """
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, benchmark_df, ScratchFolder(spark, "leaks"))


def mix_corpus(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to cyclic weights of 1, 2 and 3. Upsampled documents keep their ids.

    A null source sorts last. Null and empty texts contribute no words and are dropped. Each row is
    a separate document, even if its id is null or duplicated. Ties are broken by source sort order.
    """
    settings = MixSettings(shards=NUM_SHARDS)
    return mix_sources(
        docs, assign_cyclic_weights(docs), ScratchFolder(spark, "mix"), settings
    ).documents()


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign documents to shards, rebalance shard sizes, and add ``shard`` and ``slot`` columns.

    Existing columns with those names are overwritten. Every row gets its own slot, including
    duplicates and rows with nulls. A null or empty text counts as one byte.
    """
    initial_shards = write_shards(
        docs, ScratchFolder(spark, "shards").new_path("corpus"), NUM_SHARDS
    )
    return reshard_evenly(initial_shards, NUM_SHARDS).read()


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_corpus),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    output_folder = ScratchFolder(spark, "corpus")
    with ScratchFolder(spark, "corpus-stages") as staging_folder:
        for name, stage in STAGES:
            folder = output_folder if name == STAGES[-1][0] else staging_folder
            docs = folder.keep(stage(spark, docs, sf_dir), name)
    return docs


def prepare(spark: SparkSession, sf_dir: str, output_dir: str) -> list[StageResult]:
    """Like ``run``, but checkpoint each stage in ``output_dir`` so that a rerun resumes from it."""
    return run_stages(spark, STAGES, sf_dir, output_dir)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Prepare training shards from raw documents."
    )
    parser.add_argument(
        "tables", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder, or that of a run to resume")
    args = parser.parse_args()
    for result in prepare(build_session(), args.tables, args.output):
        print(f"{result.name}: {result.row_count} rows in {result.path}")


if __name__ == "__main__":
    main()
