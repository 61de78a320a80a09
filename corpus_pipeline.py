"""Turn raw documents into packed training sequences.

    spark-submit corpus_pipeline.py INPUT_DIR OUTPUT_DIR

``INPUT_DIR`` contains ``documents.parquet``, ``labels.parquet`` and ``benchmark.parquet``. Each
stage reads the full output of the previous one, and all but the last preserve the input schema,
including extra columns. Null text is treated as empty and stays null. Empty input produces empty
output.
"""

import sys
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattahead.llm import decontamination, packing, privacy, quality, simhash
from wattahead.llm.jobs import PRETRAINING_LIMITS
from wattahead.llm.tables import SCHEMAS, in_fold, read_table
from wattahead.session import build_session, output_dir
from wattahead.sources.batches import BatchTable
from wattahead.sources.tables import fingerprint


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with a quality score below 0.7. Keep all rows if there are no labels."""
    model = quality.fit_quality(
        docs, read_table(spark, sf_dir, "labels").filter(~in_fold(2, 4))
    )
    scored = quality.score_quality(_wrap_in_struct(docs), model, threshold=0.7)
    return scored.filter(F.col("predicted") == 1).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the smallest id in each cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark item or a long excerpt from one."""
    items = decontamination.split_items(read_table(spark, sf_dir, "benchmark"))
    return decontamination.drop_contaminated(docs, items)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and terms that could reveal it, updating ``n_chars`` where the text changes."""
    row = F.col("row").withField("text", F.col("sanitized_text"))
    if "n_chars" in docs.columns:
        length = F.length("sanitized_text").cast(docs.schema["n_chars"].dataType)
        row = row.withField("n_chars", length)
    row = F.when(F.size("spans") > 0, row).otherwise(F.col("row"))
    return (
        privacy.sanitize(_wrap_in_struct(docs)).select(row.alias("row")).select("row.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 1,024-token sequences and return the segments with their token ids."""
    segments = packing.pack_examples(docs, PRETRAINING_LIMITS)
    return segments.withColumn("ids_crc32", F.crc32("token_ids"))


STAGES = [
    ("quality_classifier", keep_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages, writing each result to Parquet and reading it back for the next stage.

    A rerun with the same ``out_dir`` resumes after the last completed stage. If any input file
    has changed, all stages run again and their results are written alongside the earlier ones.
    """
    output_root = output_dir(spark, out_dir)
    docs = read_table(spark, sf_dir, "documents")
    input_fingerprint = fingerprint(spark, sf_dir, list(SCHEMAS))
    for name, stage in STAGES:
        stage_table = BatchTable(spark, f"{output_root}/{name}", docs.schema)
        if not stage_table.has(input_fingerprint):
            result = stage(spark, docs, sf_dir)
            replace(stage_table, schema=result.schema).write(result, input_fingerprint)
        docs = spark.read.parquet(stage_table.folder_of(input_fingerprint))
    return docs


def _wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a struct so that result columns cannot overwrite them."""
    return docs.select(F.struct("*").alias("row"), "text")


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(build_session(), *sys.argv[1:])
