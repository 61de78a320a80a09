"""Jobs that run each corpus operator on the full tables in a directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattahead.llm import (
    context_mixing,
    decontamination,
    language,
    packing,
    privacy,
    quality,
    rules,
    simhash,
    token_store,
    unigrams,
)
from wattahead.llm.tables import in_fold, read_table
from wattahead.session import output_dir

PRETRAINING_LIMITS = packing.SequenceLimits(
    tokens=1024, segments=64, loss_tokens=1024, max_padding=16
)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash and the smallest id in its near-duplicate cluster.

    Fingerprints use 3-word shingles and are linked when their Hamming distance is at most 3.
    """
    docs = read_table(spark, data_dir, "documents")
    return simhash.cluster_near_duplicates(docs, shingle_words=3, radius=3)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text only, holding out one fifth from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(0, 5)
    )
    model = language.fit_languages(docs.filter(~F.col("held_out")))
    texts = docs.select("doc_id", "held_out", "text")
    return language.identify_languages(texts, model).drop("text")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rule statistics and whether each document passes the rules and isolation forest."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return rules.apply_rules(docs, labels)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return the pieces with checksums."""
    pieces = packing.pack_examples(
        read_table(spark, data_dir, "documents"), PRETRAINING_LIMITS
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all token ids to ORC, then read them back and return their locations and checksums."""
    path = f"{output_dir(spark, out_dir)}/token_store"
    token_store.write_tokens(read_table(spark, data_dir, "documents"), path)
    return token_store.compute_checksums(token_store.read_tokens(spark, path))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate PII in each document, along with terms from which it could be inferred.

    ``base_sha256`` hashes only the pattern-matched spans; ``spans`` also includes those terms.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return privacy.sanitize(docs).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in privacy.PATTERNS
        ),
        F.sha2(privacy.format_spans(filter_spans(*privacy.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        privacy.format_spans(F.col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from its text only, holding out one quarter of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    model = quality.fit_quality(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    texts = docs.select("doc_id", held_out.alias("held_out"), "text")
    return quality.score_quality(texts, model, threshold=0.7).drop("text")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing benchmark items, with the matched item ids and overlap metrics."""
    items = decontamination.split_items(read_table(spark, data_dir, "benchmark"))
    return decontamination.find_leaks(
        read_table(spark, data_dir, "documents"), items
    ).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").alias("n_items"),
        F.array_join("leaks.item_id", ",").alias("items"),
        F.array_max("leaks.bm25").alias("bm25"),
        F.array_max("leaks.question_overlap").alias("question_overlap"),
        F.array_max("leaks.answer_overlap").alias("answer_overlap"),
        F.array_max("leaks.longest_run").alias("longest_run"),
    )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with context-mixing and unigram models, holding out one seventh."""
    docs = read_table(spark, data_dir, "documents")
    docs = docs.select("doc_id", in_fold(2, 7).alias("held_out"), "text")
    train_docs = docs.filter(~F.col("held_out"))
    scored_docs = context_mixing.score_mixing(
        docs, context_mixing.fit_mixing(train_docs)
    )
    return unigrams.score_unigrams(
        scored_docs, unigrams.count_tokens(train_docs)
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )
