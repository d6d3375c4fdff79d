"""Convert raw documents to packed training sequences using five `comeback.llm` stages.

Each stage takes `(spark, docs, data_dir)` and returns a DataFrame. The output is written to Parquet
and read back by the next stage, which limits recomputation after executor loss to a single stage.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from comeback.llm.frames import materialize_parquet
from comeback.llm.language import drop_unknown_languages, fit_languages
from comeback.llm.mixing import mix_sources
from comeback.llm.near_duplicates import drop_near_duplicates
from comeback.llm.packing import pack_documents
from comeback.llm.quality_rules import drop_low_quality
from comeback.llm.queries import END_ID, SEQUENCE_TOKENS, read_table
from comeback.session import build_session
from comeback.sources.files import staging_folder
from comeback.workspace import get_checkpoint_dir


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or outliers by language and source."""
    return drop_low_quality(docs)


def filter_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that match none of the languages learned from the labelled documents."""
    return drop_unknown_languages(docs, fit_languages(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample and shuffle documents, weighting each source by the square root of its size."""
    return mix_sources(docs, annotate=False)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize each copy and pack its chunks, with token IDs and a checksum, into sequences."""
    return pack_documents(docs, SEQUENCE_TOKENS, END_ID).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("language_id", filter_language),
    ("near_dedup", deduplicate),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the `documents` table and return the packed chunks.

    Intermediate tables are each about as large as the corpus and are deleted after the run.
    """
    *upstream_stages, (last_name, last_stage) = STAGES
    docs = read_table(spark, data_dir, "documents")
    with staging_folder(spark, get_checkpoint_dir(spark)) as staging_dir:
        for name, stage in upstream_stages:
            stage(spark, docs, data_dir).write.parquet(f"{staging_dir}/{name}")
            docs = spark.read.parquet(f"{staging_dir}/{name}")
        return materialize_parquet(last_stage(spark, docs, data_dir), last_name)


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    paths = parser.parse_args()
    run(build_session("corpus pipeline"), paths.data_dir).write.parquet(paths.output)
