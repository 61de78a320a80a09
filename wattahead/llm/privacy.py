"""Detect and redact PII and the terms that disclose it (Sanchez and Batet, 2016).

Masking an address is not enough if a nearby name also identifies its owner. A term ``t``
discloses the fraction ``PMI(c; t) / IC(c)`` of the information in a protected entity ``c``:

    PMI(c; t) = log(N * n(c, t) / (n(c) * n(t)))        IC(c) = log(N / n(c))

Of the corpus's ``N`` documents, ``n(c)`` mention the entity, ``n(t)`` contain the term, and
``n(c, t)`` contain both at any distance. Disclosure is 1 for a term that only occurs with the
entity. A pair seen in only one distinct text may co-occur by chance, so its ``n(t)`` gets add-one
smoothing. Smoothing has less effect on rarer entities: in a large corpus, a term that occurs with
only one address does identify it. The implementation uses only Spark SQL.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattahead.llm.columns import unpack_row
from wattahead.llm.spans import bind, running_max_end, find_spans, replace_spans
from wattahead.llm.tables import text_or_empty
from wattahead.operators.joins import skew_join_summary
from wattahead.session import materialize

# Lookbehinds and possessive quantifiers keep matching linear and avoid stack overflows on long runs.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM_KIND = "term"
SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, replacement: string>>"

_TERM_PATTERN = r"[\p{L}\p{M}]++"
_PREFILTER_CHARS = {"email": "@", "phone": "+"}


@dataclass(frozen=True)
class DisclosurePolicy:
    """Settings for detecting and replacing terms that disclose a protected entity.

    A term is unsafe if it discloses at least ``max_disclosure``. It is then generalised to its
    first ``stem_chars`` letters, or removed if that stem is also unsafe or is the whole term.
    ``more_patterns`` maps additional entity kinds, such as people or diagnoses, to Java regular
    expressions.
    """

    max_disclosure: float = 0.9
    stem_chars: int = 3
    more_patterns: Mapping[str, str] = field(default_factory=dict)


def sanitize(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Add the PII ``spans``, sorted by start and then kind, and the ``sanitized_text``.

    The built-in entities are email addresses, IPv4 addresses, card numbers that pass the Luhn check
    and international phone numbers. In a document that mentions one, every occurrence of a term
    that discloses it becomes a span of kind ``term``. Documents without entities have no spans,
    keep their text (including nulls) and are never shuffled. Each row is evaluated separately and
    counts towards the corpus statistics, regardless of its id.
    """
    detected = docs.select(
        F.struct("*").alias("row"),
        find_entities(text_or_empty(), policy).alias("found"),
    )
    pii_docs = detected.filter(F.size("found") > 0)
    pii_docs = materialize(
        pii_docs.withColumn("number", F.monotonically_increasing_id())
    )

    term_spans = _find_term_spans(
        pii_docs, materialize(_find_unsafe_forms(docs, pii_docs, policy)), policy
    )
    text = F.col("row.text")
    spans = _merge_spans(F.col("found"), F.col("terms"))
    with_spans = pii_docs.join(term_spans, "number", "left").select(
        "row", spans.alias("spans")
    )
    sanitized_docs = with_spans.withColumn(
        "sanitized_text", replace_spans(text, F.col("spans"))
    )
    clean_docs = detected.filter(F.size("found") == 0).select(
        "row", F.array().cast(SPANS_SCHEMA), text
    )
    results = sanitized_docs.union(clean_docs)
    return unpack_row(
        results, spans=F.col("spans"), sanitized_text=F.col("sanitized_text")
    )


def find_entities(
    text: Column, policy: DisclosurePolicy = DisclosurePolicy()
) -> Column:
    """Return a text's protected entities as ``start``, ``rank``, ``end``, ``kind``, ``value``.

    Matches are leftmost and do not overlap within a kind. A match that fails validation is dropped
    without a retry. ``rank`` is the sort order of the kind.
    """

    def find_mentions(
        rank: int, kind: str, pattern: str, search_text: Column
    ) -> Column:
        def to_mention(span: Column) -> Column:
            return F.struct(
                span["start"].alias("start"),
                F.lit(rank).alias("rank"),
                span["end"].alias("end"),
                F.lit(kind).alias("kind"),
                span["value"].alias("value"),
            )

        if kind in _PREFILTER_CHARS:
            search_text = F.when(
                search_text.contains(_PREFILTER_CHARS[kind]), search_text
            ).otherwise("")
        valid_spans = F.filter(
            find_spans(search_text, pattern),
            lambda span: _is_valid(kind, span["value"]),
        )
        return F.transform(valid_spans, to_mention)

    def find_all_mentions(text_with_digits: Column) -> Column:
        ranked_patterns = enumerate({**PATTERNS, **policy.more_patterns}.items())
        mention_arrays = [
            find_mentions(
                rank,
                kind,
                pattern,
                text_with_digits if kind in ("ip", "card") else text,
            )
            for rank, (kind, pattern) in ranked_patterns
        ]
        return F.sort_array(F.concat(*mention_arrays))

    return bind(F.when(text.rlike("[0-9]"), text).otherwise(""), find_all_mentions)


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    parts = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(parts, ",")


def _is_valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$))++$")
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), _passes_luhn(digits)).otherwise(
            False
        )
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _passes_luhn(digits: Column) -> Column:
    def to_luhn_value(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    values = F.transform(
        F.regexp_extract_all(F.reverse(digits), F.lit("."), 0), to_luhn_value
    )
    return F.aggregate(values, F.lit(0), lambda total, value: total + value) % 10 == 0


def _stem(term: Column, policy: DisclosurePolicy) -> Column:
    return F.concat(F.substring(term, 1, policy.stem_chars), F.lit("*"))


def _extract_term_forms(text: Column, policy: DisclosurePolicy) -> Column:
    """Return a text's distinct lowercase terms and their stems, which end in ``*``."""
    terms = F.regexp_extract_all(text, F.lit(_TERM_PATTERN), 0)
    lowercased = F.transform(F.array_distinct(terms), lambda term: F.lower(term))
    return bind(
        lowercased,
        lambda forms: F.array_union(
            forms, F.transform(forms, lambda term: _stem(term, policy))
        ),
    )


def _canonical_entity_name(mention: Column) -> Column:
    """Normalize a mention to a ``kind:value`` key shared by all variants of the entity."""
    digits = F.regexp_replace(mention["value"], "[^0-9]", "")
    value = F.when(mention["kind"].isin("card", "phone"), digits).otherwise(
        mention["value"]
    )
    return F.concat_ws(":", mention["kind"], F.lower(value))


def _entity_mentions(pii_docs: DataFrame) -> DataFrame:
    """Return each document's entities with their document frequency ``n_entity`` and the text hash.

    Entities that occur in exactly the same documents are disclosed by the same terms, so only one
    representative is kept. This avoids joining every entry of a contact directory to every term.
    """
    entity_names = F.array_distinct(F.transform("found", _canonical_entity_name))
    hashed = pii_docs.withColumn("text_hash", F.xxhash64("row.text"))
    mentions = hashed.select(
        "number", "text_hash", F.explode(entity_names).alias("entity")
    )
    doc_set_hashes = [F.bit_xor(F.xxhash64(F.lit(salt), "number")) for salt in range(2)]
    entity_stats = mentions.groupBy("entity").agg(
        F.count("*").alias("n_entity"), F.array(*doc_set_hashes).alias("documents")
    )
    representatives = entity_stats.groupBy("n_entity", "documents").agg(
        F.min("entity").alias("entity")
    )
    return skew_join_summary(mentions, representatives.drop("documents"), ["entity"])


def _find_unsafe_forms(
    docs: DataFrame, pii_docs: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Return the term forms in each document that disclose one of its entities."""
    information_content = F.log(F.lit(docs.count()) / F.col("n_entity"))

    def is_unsafe(n_both: Column, n_form: Column) -> Column:
        # An entity that appears in every document has zero information content, so disclosure is null.
        disclosure = F.try_divide(
            information_content + F.log(n_both / n_form), information_content
        )
        return disclosure >= policy.max_disclosure

    by_form = docs.select(
        F.explode(_extract_term_forms(text_or_empty(), policy)).alias("form")
    ).groupBy("form")
    doc_forms = pii_docs.select(
        "number",
        F.explode(_extract_term_forms(F.col("row.text"), policy)).alias("form"),
    )
    doc_forms = skew_join_summary(
        doc_forms, by_form.agg(F.count("*").alias("n_form")), ["form"]
    )
    # Prune early: n(c, t) <= n(c), so unsafe terms have n(t) <= n(c) * (N / n(c)) ** (1 - max_disclosure).
    may_be_unsafe = is_unsafe(F.col("n_entity"), F.col("n_form"))
    pairs = materialize(
        doc_forms.join(_entity_mentions(pii_docs), "number").filter(may_be_unsafe)
    )

    cooccurrences = pairs.groupBy("entity", "form", "n_entity", "n_form").agg(
        F.count("*").alias("n_both"),
        (F.min("text_hash") == F.max("text_hash")).cast("int").alias("n_unseen"),
    )
    unsafe_pairs = cooccurrences.filter(
        is_unsafe(F.col("n_both"), F.col("n_form") + F.col("n_unseen"))
    )
    matched = skew_join_summary(
        pairs, unsafe_pairs.select("entity", "form"), ["entity", "form"], "left_semi"
    )
    return matched.select("number", "form").distinct()


def _find_term_spans(
    pii_docs: DataFrame, unsafe_forms: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Collect the spans of each document's unsafe terms, with their replacements as ``value``."""
    form, term = F.col("form"), F.col("value")
    has_unsafe_stem = F.bool_or(form.endswith("*")).over(
        Window.partitionBy("number", _stem(form, policy))
    )
    can_use_stem = (F.length(form) > policy.stem_chars) & ~has_unsafe_stem
    span = F.struct(
        "start",
        F.lit(len(PATTERNS) + len(policy.more_patterns)).alias("rank"),
        "end",
        F.lit(TERM_KIND).alias("kind"),
        F.when(F.col("is_vague"), _stem(term, policy))
        .otherwise("[REMOVED]")
        .alias("value"),
    )
    return (
        pii_docs.join(unsafe_forms, "number", "left_semi")
        .select("number", F.inline(find_spans(F.col("row.text"), _TERM_PATTERN)))
        .withColumn("form", F.lower(term))
        .join(unsafe_forms.withColumn("is_vague", can_use_stem), ["number", "form"])
        .groupBy("number")
        .agg(F.collect_list(span).alias("terms"))
    )


def _merge_spans(entity_spans: Column, term_spans: Column) -> Column:
    """Merge a document's entity and term spans, dropping terms contained in an entity."""

    def drop_nested_terms(spans: Column) -> Column:
        return bind(
            running_max_end(spans),
            lambda max_ends: F.filter(
                spans,
                lambda span, i: (span["kind"] != TERM_KIND)
                | (span["end"] > max_ends[i]),
            ),
        )

    def to_output_span(span: Column) -> Column:
        tag = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
        replacement = F.when(span["kind"] == TERM_KIND, span["value"]).otherwise(tag)
        return F.struct(span["kind"], span["start"], span["end"], replacement)

    merged = F.coalesce(F.sort_array(F.concat(entity_spans, term_spans)), entity_spans)
    return F.transform(bind(merged, drop_nested_terms), to_output_span).cast(
        SPANS_SCHEMA
    )
