"""Detect credentials in text and filter out false positives with a random forest.

A regex matches every long token and every value assigned to a name such as "password". Most of
these candidates are hashes, identifiers, long words or placeholders. A forest trained on reviewed
findings separates them from real secrets (Saha et al., 2020). It is compiled to a SQL expression,
so a scan is a single pass of built-in Spark functions with no shuffle.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattahead.llm.columns import unpack_row
from wattahead.llm.spans import bind, find_spans, replace_spans, with_slicer
from wattahead.llm.tables import text_or_empty
from wattahead.llm.top import sample_by_hash, top_k_by_count
from wattahead.session import materialize

# Keywords that precede a credential, and keywords that precede a similar but harmless string.
SECRET_WORDS = "password|passwd|pwd|secret|token|key|credential|bearer|auth"
HARMLESS_WORDS = (
    "commit|revision|sha|md5|hash|checksum|digest|etag|uuid|id|version|public"
)
PLACEHOLDERS = (
    r"example|sample|dummy|fake|test|changeme|placeholder|redacted|your|xxx|[$]\{|<.*>"
)
# Path patterns for files that rarely contain live credentials, and for files that often do.
SAMPLE_PATHS = "test|spec|example|sample|fixture|mock|docs?/|readme|[.]md$|[.]lock$"
CONFIG_PATHS = (
    "[.]env|config|settings|secret|credential|deploy|[.](ya?ml|ini|properties|tfvars)$"
)

# Match a short value after a secret keyword, a password in a URL, or any token of 16+ characters.
CANDIDATE_PATTERN = (
    r"(?<![A-Za-z0-9+/_-])(?:"
    r"(?<=[=:][ ]?[\"']?)"
    rf"(?i:(?<=(?:{SECRET_WORDS})[\"']?[ ]?[=:][ ]?[\"']?))[^\s\"'=:][^\s\"',;]{{5,}}+"
    r"|(?<=:)(?<=://[A-Za-z0-9._-]{1,40}:)[^\s@/:]{4,}+(?=@)"
    r"|[A-Za-z0-9+/_-]{16,}+(?:\.[A-Za-z0-9_-]{16,}+)*+={0,2})"
)
CONTEXT_CHARS = 48
REDACTED = "[SECRET]"


class SecretModel(NamedTuple):
    """A dictionary of common words, and one SQL expression per tree over the ``features`` array."""

    dictionary: Sequence[str]
    trees: Sequence[str]


def common_words(docs: DataFrame, vocab_size: int = 5000) -> list[str]:
    """Return the corpus's ``vocab_size`` most frequent words of 3 to 12 ASCII letters, lowercased."""
    words = F.regexp_extract_all(text_or_empty(), F.lit(r"\p{L}{3,}+"), 0)
    raw_counts = docs.select(F.explode(words).alias("word")).groupBy("word").count()
    ascii_counts = raw_counts.filter(F.col("word").rlike("^[A-Za-z]{3,12}$"))
    word_counts = ascii_counts.groupBy(F.lower("word").alias("word")).agg(
        F.sum("count").alias("count")
    )
    return [
        row.word
        for row in top_k_by_count(
            materialize(word_counts), "word", vocab_size
        ).collect()
    ]


def find_candidates(docs: DataFrame, path_col: str | None = None) -> DataFrame:
    """Return candidate secrets as ``doc_id``, ``path``, ``start``, ``end`` and ``candidate``.

    ``before`` and ``after`` hold the surrounding context. Offsets are in code points and ``end`` is
    exclusive. ``path_col`` names an optional file path column. Label some of these rows in an
    ``is_secret`` column to produce training data for :func:`fit_secrets`.
    """
    return docs.select("doc_id", F.inline(_extract_candidates(path_col)))


def candidate_features(
    dictionary: Sequence[str], get_field: Callable[[str], Column] = F.col
) -> dict[str, Column]:
    """Build features from the length, characters, words, ``path`` and context of a ``candidate``.

    ``get_field`` looks up each input by name, by default in the columns of :func:`find_candidates`.
    """
    value, before, after, path = (
        F.coalesce(get_field(name), F.lit(""))
        for name in ("candidate", "before", "after", "path")
    )
    length = F.greatest(F.length(value), F.lit(1))

    def match_ratio(pattern: str) -> Column:
        return (
            F.length(value) - F.length(F.regexp_replace(value, pattern, ""))
        ) / length

    def follows_keyword(keywords: str) -> Column:
        return before.rlike(rf"(?i)(?:{keywords})s?[^a-z]*$")

    features = {
        "length": length,
        "digits": match_ratio("[0-9]"),
        "capitals": match_ratio("[A-Z]"),
        "symbols": match_ratio("[^A-Za-z0-9]"),
        "hexadecimal": match_ratio("[0-9A-Fa-f]"),
        "letter_digit_transitions": match_ratio("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        "case_transitions": match_ratio("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "symbol_transitions": match_ratio(
            r"\p{Alnum}(?=\P{Alnum})|\P{Alnum}(?=\p{Alnum})"
        ),
        "repeats": match_ratio(r"(.)(?=\1)"),
        "dictionary_coverage": match_ratio(
            f"(?i){_build_trie_regex(sorted(set(dictionary)))}"
        ),
        "is_placeholder": value.rlike(f"(?i){PLACEHOLDERS}"),
        "in_sample_path": path.rlike(f"(?i){SAMPLE_PATHS}"),
        "in_config_path": path.rlike(f"(?i){CONFIG_PATHS}"),
        "follows_secret_word": follows_keyword(SECRET_WORDS),
        "follows_harmless_word": follows_keyword(f"(?<![a-z])(?:{HARMLESS_WORDS})"),
        "near_secret_word": F.concat_ws(" ", before, after).rlike(
            f"(?i){SECRET_WORDS}"
        ),
        "near_placeholder": F.concat_ws(" ", before, after).rlike(
            f"(?i){PLACEHOLDERS}"
        ),
        "is_assigned": before.rlike("[=:] ?[\"']?$"),
        "is_quoted": before.rlike("[\"']$") & after.rlike("^[\"']"),
        "is_login": before.endswith(":") & after.startswith("@"),
    }
    return {name: feature.cast("double") for name, feature in features.items()}


def fit_secrets(
    findings: DataFrame,
    dictionary: Sequence[str],
    max_findings: int = 10_000,
    trees: int = 31,
    depth: int = 8,
    seed: int = 42,
) -> SecretModel:
    """Train on ``candidate``, ``before``, ``after`` and ``path``, with ``is_secret`` as the label.

    At most ``max_findings`` distinct findings are used, sampled by hash. Unlabelled findings are
    ignored. If none are labelled, the model classifies every candidate as a secret.
    """
    columns = ["candidate", "before", "after", "path", "is_secret"]
    labelled = (
        findings.select(columns).filter(F.col("is_secret").isNotNull()).distinct()
    )
    sample = sample_by_hash(
        labelled.withColumn("draw", F.xxhash64(*columns)), "draw", max_findings
    )
    features = array_to_vector(F.array(*candidate_features(dictionary).values()))
    label = F.col("is_secret").cast("double")
    sample = materialize(
        sample.select(features.alias("features"), label.alias("label"))
    )
    if sample.isEmpty():
        return SecretModel(dictionary, ["1"])
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed).fit(
        sample
    )
    tree_dumps = (iter(tree.toDebugString.splitlines()[1:]) for tree in forest.trees)
    return SecretModel(dictionary, [_tree_to_sql(lines) for lines in tree_dumps])


def classify_candidates(
    candidates: DataFrame, model: SecretModel, min_score: float = 0.5
) -> DataFrame:
    """Add ``score``, the fraction of trees that classify a candidate as secret, and ``is_secret``."""
    features = F.array(*candidate_features(model.dictionary).values())
    with_features = candidates.withColumn("score", F.array(features))
    scored = with_features.withColumn("score", _forest_scores("score", model)[0])
    return scored.withColumn("is_secret", F.col("score") >= min_score)


def scan_secrets(
    docs: DataFrame, model: SecretModel, path_col: str | None = None
) -> DataFrame:
    """Return ``doc_id``, ``path``, ``start``, ``end``, ``score`` and ``is_secret`` per candidate.

    The result never includes the candidate's text. Texts without candidates, including nulls,
    produce no rows. A null path matches no path pattern. Null ids are preserved, duplicate rows
    produce duplicate findings, and other columns are ignored.
    """
    classified = classify_candidates(find_candidates(docs, path_col), model)
    return classified.select("doc_id", "path", "start", "end", "score", "is_secret")


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    path_col: str | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Add ``n_secrets`` and ``redacted_text``, in which each secret is replaced by ``REDACTED``.

    Secrets are detected as in :func:`scan_secrets`. There is no shuffle, and every row is preserved
    regardless of its id. Texts without secrets, including nulls, are unchanged.
    """

    def build_features(candidate: Column) -> Column:
        return F.array(
            *candidate_features(model.dictionary, candidate.getField).values()
        )

    def flag_if_secret(candidate: Column, score: Column) -> Column:
        return F.when(
            score >= min_score, candidate.withField("replacement", F.lit(REDACTED))
        )

    df = docs.select(
        _extract_candidates(path_col).alias("found"), F.struct("*").alias("row")
    )
    df = df.withColumn("described", F.transform("found", build_features))
    secret_spans = F.array_compact(
        F.zip_with("found", _forest_scores("described", model), flag_if_secret)
    )
    text = F.col("row.text")
    n_secrets = F.zeroifnull(F.array_size("flagged"))
    redacted = F.when(n_secrets > 0, replace_spans(text, F.col("flagged"))).otherwise(
        text
    )
    return unpack_row(
        df.withColumn("flagged", secret_spans),
        n_secrets=n_secrets,
        redacted_text=redacted,
    )


def _extract_candidates(path_col: str | None) -> Column:
    """Return the candidates in ``text`` with their context, or null if there are none."""
    text = text_or_empty()
    path = (F.col(path_col) if path_col else F.lit(None)).cast("string")

    def add_context(spans: Column) -> Column:
        def to_candidate(slicer: Callable, span: Column) -> Column:
            start, end = span["start"], span["end"]
            return F.struct(
                path.alias("path"),
                start.alias("start"),
                end.alias("end"),
                span["value"].alias("candidate"),
                slicer(start - CONTEXT_CHARS, start).alias("before"),
                slicer(end, end + CONTEXT_CHARS).alias("after"),
            )

        candidates = with_slicer(
            text, lambda slicer: F.transform(spans, lambda s: to_candidate(slicer, s))
        )
        return F.when(F.size(spans) > 0, candidates)

    return bind(find_spans(text, CANDIDATE_PATTERN), add_context)


def _forest_scores(features_sql: str, model: SecretModel) -> Column:
    """Return the fraction of trees that vote secret for each feature array in ``features_sql``."""
    votes = " + ".join(model.trees)
    return F.expr(
        f"transform({features_sql}, features -> ({votes}) / {len(model.trees)})"
    )


def _build_trie_regex(words: Sequence[str]) -> str:
    """Build a longest-match regex from sorted words, sharing prefixes to keep matching fast."""
    branches = [
        re.escape(first_char) + _build_trie_regex([word[1:] for word in group])
        for first_char, group in groupby(filter(None, words), lambda word: word[0])
    ]
    if not branches:
        return "" if words else "(?!)"
    return f"(?:{'|'.join(branches)})" + "?" * ("" in words)


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert an MLlib tree's debug string lines to nested SQL conditions that return 0 or 1."""
    line = next(lines).strip()
    if line.startswith("Predict:"):
        return str(round(float(line.removeprefix("Predict:"))))
    feature_index, threshold = re.fullmatch(
        r"If \(feature (\d+) <= (\S+)\)", line
    ).groups()
    left_sql = _tree_to_sql(lines)
    _ = next(lines)
    right_sql = _tree_to_sql(lines)
    return f"if(features[{feature_index}] <= {threshold}D, {left_sql}, {right_sql})"
