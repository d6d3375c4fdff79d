"""Ready-made `(spark, data_dir)` queries that apply each operator to a whole corpus table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from comeback.llm import packing
from comeback.llm.classifier import classify, fit_classifier
from comeback.llm.extraction import extract_articles
from comeback.llm.language import fit_languages, identify_languages
from comeback.llm.mixing import mix_sources
from comeback.llm.near_duplicates import find_near_duplicates
from comeback.llm.page_archives import archive_pages, index_archived_pages
from comeback.llm.quality_rules import assess_quality
from comeback.llm.token_counts import count_tokens
from comeback.llm.warc import read_chunks
from comeback.workspace import new_scratch_path

SEQUENCE_TOKENS = 1024
END_ID = 2
MIN_QUALITY_SCORE = 0.7


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels` or `pages` Parquet table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _is_held_out() -> Column:
    """Flag the 25% of documents held out from training for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text statistics per document and flag outliers by language and source."""
    return assess_quality(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text alone."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(docs, fit_languages(docs.where(~_is_held_out())))
    return predictions.select("doc_id", _is_held_out(), *predictions.columns[1:])


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    articles = extract_articles(read_table(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", length("text").cast("long"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a shuffled corpus of the same size, weighting each source by sqrt(source size)."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed sequences and its token ID checksum."""
    docs = read_table(spark, data_dir, "documents")
    pieces = packing.tokenize_and_split(docs, SEQUENCE_TOKENS, END_ID)
    piece_checksums = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.best_fit_decreasing(
        piece_checksums, SEQUENCE_TOKENS, packing.plan_shards(docs)
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is labelled high quality."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", col("quality").alias("label")
    )
    score = col("probabilities")[1]
    return classify(docs, fit_classifier(docs, labels.where(~_is_held_out()))).select(
        "doc_id",
        _is_held_out(),
        score.alias("score"),
        (score >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def archive_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC files, then read the records back and index them."""
    archive_dir = new_scratch_path(spark, "page_archives")
    archive_pages(read_table(spark, data_dir, "pages"), archive_dir)
    return index_archived_pages(read_chunks(spark, archive_dir))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag those over the training sequence length."""
    counts = count_tokens(read_table(spark, data_dir, "documents"))
    return counts.withColumn("over_limit", col("n_tokens") > SEQUENCE_TOKENS)
