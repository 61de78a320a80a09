"""A baseline unigram language model with add-one smoothing."""

import math
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattahead.llm.batches import (
    as_list,
    bounds,
    map_texts,
    segment_sums,
    iter_slices,
    split_words,
    apply_text_udf,
)
from wattahead.llm.columns import unpack_row, with_struct_fields
from wattahead.llm.tables import text_or_empty
from wattahead.llm.top import top_k_by_count
from wattahead.session import materialize

# End-of-text marker. A space cannot collide with any word.
END_TOKEN = " "

_COMMON_TOKEN_BYTES = 40
_COUNT_BATCH_SIZE = 6 << 20


def count_tokens(docs: DataFrame) -> DataFrame:
    """Count each ``token`` in the corpus: ASCII-lowercased words and one ``END_TOKEN`` per text."""

    def count_batches(batches):
        for batch in batches:
            for chunk in iter_slices(batch["text"], _COUNT_BATCH_SIZE):
                words = split_words(pc.ascii_lower(batch["text"][chunk]))
                tokens = pa.concat_arrays(
                    [words.distinct, pa.array([END_TOKEN], words.distinct.type)]
                )
                counts = np.append(np.bincount(words.codes), len(words.offsets) - 1)
                yield pa.record_batch({"token": tokens, "count": counts})

    partial_counts = map_texts(
        docs.select(text_or_empty().alias("text")),
        count_batches,
        "token string, count long",
    )
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


def score_unigrams(
    docs: DataFrame, counts: DataFrame, common_tokens: int = 300_000
) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``.

    The score sums ``log10((c + 1) / (N + V + 1))`` over a text's tokens, where ``c`` is the token's
    count in ``counts``, ``N`` is the total count and ``V`` is the vocabulary size. A null text is
    scored as a single ``END_TOKEN``.

    Only the ``common_tokens`` most frequent short tokens are broadcast. The rest are looked up
    with a join, which avoids skew from those hot keys. The limit does not affect the result.
    """
    counts = materialize(counts)
    is_end = F.col("token") == END_TOKEN
    totals = counts.agg(
        F.sum("count"), F.count("*"), F.sum(F.when(is_end, F.col("count")))
    ).first()
    total_tokens, vocab_size, end_count = (value or 0 for value in totals)
    short_tokens = counts.filter(F.octet_length("token") <= _COMMON_TOKEN_BYTES)
    top_counts = top_k_by_count(short_tokens, "token", common_tokens).toArrow()
    top_counts = dict(
        zip(as_list(top_counts["token"]), top_counts["count"].to_numpy().tolist())
    )
    counts_bc = docs.sparkSession.sparkContext.broadcast(top_counts)

    def score_common_tokens(texts: pa.Array) -> dict:
        words = split_words(pc.ascii_lower(texts))
        word_counts = np.fromiter(
            map(counts_bc.value.get, as_list(words.distinct), repeat(0)), np.int64
        )
        is_rare = (word_counts == 0)[words.codes]
        rare_tokens = words.distinct.take(words.codes[is_rare])
        log_count_sums = segment_sums(
            np.log10(word_counts + 1)[words.codes], words.offsets
        )
        return {
            "n_tokens": np.diff(words.offsets) + 1,
            "n_known": segment_sums(~is_rare, words.offsets) + (end_count > 0),
            "mass": log_count_sums + math.log10(end_count + 1),
            "rare": pa.ListArray.from_arrays(
                bounds(is_rare)[words.offsets], rare_tokens
            ),
        }

    schema = "n_tokens long, n_known long, mass double, rare array<string>"
    packed = docs.select(
        F.struct("*").withField("text", F.lit("")).alias("row"), "text"
    )
    packed = with_struct_fields(
        packed, apply_text_udf(score_common_tokens, schema)
    ).drop("text")
    scored = materialize(packed.withColumn("number", F.monotonically_increasing_id()))

    rare_counts = scored.select("number", F.explode("rare").alias("token")).join(
        counts, "token"
    )
    rare_scores = rare_counts.groupBy("number").agg(
        F.count("*").alias("rare_known"),
        F.sum(F.log10(F.col("count") + 1)).alias("rare_mass"),
    )
    scored = (
        scored.drop("rare")
        .join(rare_scores, "number", "left")
        .fillna(0, ["rare_known", "rare_mass"])
    )
    log_denominator = math.log10(total_tokens + vocab_size + 1)
    return unpack_row(
        scored,
        n_tokens=F.col("n_tokens"),
        n_known=F.col("n_known") + F.col("rare_known"),
        train_tokens=F.lit(total_tokens).cast("long"),
        base_score=F.col("mass")
        + F.col("rare_mass")
        - F.col("n_tokens") * log_denominator,
    ).drop("text")
