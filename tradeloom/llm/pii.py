"""Redact PII and the terms that could re-identify it, using only Spark SQL expressions.

A term's disclosure score for an entity is their pointwise mutual information divided by the entity's information
content (Sánchez and Batet, 2016). Both are estimated from the document frequencies of the term, the entity, and
the pair. A score of 1 means that the term only occurs in documents containing that entity, so redacting the entity
alone would not prevent re-identification.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.llm.documents import (
    broadcast_if_small,
    document_key,
    pack_rows,
    unpack_rows,
    text_or_empty,
)
from tradeloom.llm.spans import (
    LETTER,
    extract_digits,
    find_entity_spans,
    empty_spans,
    replace_spans,
    find_pattern_spans,
    whole_word_pattern,
)
from tradeloom.plans.workspace import Materializer, materialize, scratch_tables


def first_letters(word: Column) -> Column:
    """Generalise a word to its three-letter prefix followed by a wildcard."""
    return F.concat(F.left(word, F.lit(3)), F.lit("*"))


@dataclass(frozen=True)
class PiiConfig:
    """Settings for entity detection and the thresholds at which a term counts as revealing.

    Entities are all email addresses, IP addresses, card numbers and phone numbers, plus the given ``names``.
    A word co-occurs with every entity in its document, regardless of distance. It is revealing if it co-occurs with
    an entity in at least ``min_texts`` distinct texts and its disclosure score exceeds ``max_disclosure``.
    ``generalise`` builds a SQL expression that maps a lowercase word to a broader term, such as its parent in a
    taxonomy, or to null if there is none.
    """

    names: Sequence[str] = ()
    min_texts: int = 2
    max_disclosure: float = 0.98
    generalise: Callable[[Column], Column] = first_letters


def sanitise(docs: DataFrame, config: PiiConfig = PiiConfig()) -> DataFrame:
    """Add the sorted ``spans`` of entities and revealing terms, and the ``sanitised`` text with those spans replaced.

    Revealing terms have the span kind ``term`` and are replaced wherever they occur. Spans of different kinds may
    overlap. Null text yields no spans and an empty string. Duplicate rows get identical results.
    """
    joined_df = pack_rows(docs, document_key()).join(
        _build_replacement_maps(docs, find_revealing_terms(docs, config)), "key", "left"
    )
    text = F.coalesce("row.text", F.lit(""))
    pattern = whole_word_pattern(F.array_join(F.map_keys("terms"), "|"))
    term_spans = find_pattern_spans(
        text, pattern, "term", lambda word: F.element_at("terms", word)
    )
    spans = F.concat(
        find_entity_spans(text, config.names),
        F.when(F.col("terms").isNull(), empty_spans()).otherwise(term_spans),
    )
    spans_df = joined_df.withColumn("spans", F.sort_array(spans))
    return unpack_rows(
        spans_df, spans=F.col("spans"), sanitised=replace_spans(text, F.col("spans"))
    )


def find_revealing_terms(docs: DataFrame, config: PiiConfig = PiiConfig()) -> DataFrame:
    """Return each revealing lowercase ``term`` with its maximum ``disclosure`` score and its ``replacement``.

    The replacement is the generalised term, or an empty string if there is none or it is also revealing.
    """
    with scratch_tables(docs.sparkSession) as store:
        scores_df = _compute_disclosure_scores(
            store(_extract_entities_and_words(docs, config)), config, store
        )
        terms_df = scores_df.filter(~F.col("general")).withColumn(
            "broader", config.generalise(F.col("term"))
        )
        suppressed_df = scores_df.filter("general").select(
            F.col("term").alias("broader"), F.lit("").alias("removal")
        )
        replacement = F.coalesce("removal", "broader", F.lit("")).alias("replacement")
        return materialize(
            terms_df.join(suppressed_df, "broader", "left").select(
                "term", "disclosure", replacement
            )
        )


def _extract_entities_and_words(docs: DataFrame, config: PiiConfig) -> DataFrame:
    """Return ``text_hash``, distinct ``entities`` and distinct non-entity ``words`` for each non-empty document."""

    def hash_entity(span: Column) -> Column:
        value = F.when(
            span["kind"].isin("card", "phone"), extract_digits(span["value"])
        ).otherwise(F.lower(span["value"]))
        return F.xxhash64(span["kind"], value)

    spans_df = docs.filter(F.col("text") != "").select(
        "text", find_entity_spans(text_or_empty(), config.names).alias("spans")
    )
    blank_spans = F.transform(
        "spans", lambda span: span.withField("replacement", F.lit(" "))
    )
    words = F.transform(
        _words(replace_spans(F.col("text"), F.col("blanks"))),
        lambda word: F.lower(word),
    )
    return spans_df.withColumn("blanks", blank_spans).select(
        F.xxhash64("text").alias("text_hash"),
        F.array_distinct(F.transform("spans", hash_entity)).alias("entities"),
        F.array_distinct(words).alias("words"),
    )


def _compute_disclosure_scores(
    contents_df: DataFrame, config: PiiConfig, store: Materializer
) -> DataFrame:
    """Return each revealing ``term`` and its ``disclosure`` score, with generalised terms flagged as ``general``.

    The co-occurrence count is bounded by the entity's document frequency. Term-entity pairs are pruned if they would
    not exceed the threshold even at that upper bound.
    """
    total_docs = contents_df.count()

    def compute_disclosure(
        cooccurrence_count: Column, entity_doc_count: Column
    ) -> Column:
        return 1 + F.try_divide(
            F.log2(cooccurrence_count / F.col("with_term")),
            F.log2(total_docs / entity_doc_count),
        )

    def can_exceed_threshold(entity_doc_count: Column) -> Column:
        return (
            compute_disclosure(entity_doc_count, entity_doc_count)
            > config.max_disclosure
        )

    text_entities_df = store(
        _find_recurring_entities(contents_df, total_docs, config, store)
    )
    max_entity_doc_count = text_entities_df.agg(F.max("commonest")).first()[0] or 1
    term_counts_df = (
        _explode_terms(contents_df, config)
        .groupBy("general", "term")
        .agg(F.count("*").alias("with_term"))
    )
    rare_terms_df = store(
        term_counts_df.filter(
            (F.col("with_term") >= config.min_texts)
            & can_exceed_threshold(F.lit(max_entity_doc_count))
        )
    )

    # Spark's skew join optimisation applies to a materialized table, but not to a join directly after an aggregation.
    texts_df = contents_df.drop("entities").join(
        broadcast_if_small(text_entities_df), "text_hash"
    )
    texts_df = store(texts_df.drop("entities").dropDuplicates(["text_hash"]))
    terms_df = _explode_terms(texts_df, config, "text_hash", "commonest").join(
        broadcast_if_small(rare_terms_df), ["general", "term"]
    )
    by_text = terms_df.filter(can_exceed_threshold(F.col("commonest"))).groupBy(
        "text_hash"
    )
    candidates_df = store(
        by_text.agg(
            F.collect_list(F.struct("general", "term", "with_term")).alias("terms")
        )
    )

    pairs = candidates_df.join(
        broadcast_if_small(text_entities_df), "text_hash"
    ).select("copies", "terms", F.inline("entities"))
    pairs = pairs.select("copies", "entity", "with_entity", F.inline("terms")).filter(
        can_exceed_threshold(F.col("with_entity"))
    )
    pairs = pairs.groupBy("general", "term", "with_term", "entity", "with_entity")
    cooccurrences_df = pairs.agg(
        F.sum("copies").alias("together"), F.count("*").alias("texts")
    )
    by_term = cooccurrences_df.filter(F.col("texts") >= config.min_texts).groupBy(
        "general", "term"
    )
    max_scores_df = by_term.agg(
        F.max(compute_disclosure(F.col("together"), F.col("with_entity"))).alias(
            "disclosure"
        )
    )
    return store(max_scores_df.filter(F.col("disclosure") > config.max_disclosure))


def _find_recurring_entities(
    contents_df: DataFrame, total_docs: int, config: PiiConfig, store: Materializer
) -> DataFrame:
    """Return the recurring ``entities`` and the row count (``copies``) for each ``text_hash``.

    ``commonest`` is the highest document frequency among those entities. Entities that occur in exactly the same
    texts have the same disclosure scores, so a repeated list of addresses collapses into a single entity.
    Entities that occur in every document carry no information and are excluded.
    """
    exploded_df = contents_df.select("text_hash", F.explode("entities").alias("value"))
    mentions_df = store(
        exploded_df.groupBy("text_hash", "value").agg(F.count("*").alias("copies"))
    )
    entity_counts_df = mentions_df.groupBy("value").agg(
        F.bit_xor("text_hash").alias("entity"),
        F.sum("copies").alias("with_entity"),
        F.count("*").alias("texts"),
    )
    recurring_df = store(
        entity_counts_df.filter(
            (F.col("texts") >= config.min_texts) & (F.col("with_entity") < total_docs)
        )
    )
    by_text = mentions_df.join(broadcast_if_small(recurring_df), "value").groupBy(
        "text_hash", "copies"
    )
    entities = F.collect_set(F.struct("entity", "with_entity"))
    return by_text.agg(
        entities.alias("entities"), F.max("with_entity").alias("commonest")
    )


def _explode_terms(
    texts_df: DataFrame, config: PiiConfig, *keep_cols: str
) -> DataFrame:
    """Explode each text into one row per word and one per distinct generalised term, flagged as ``general``."""
    generalised_terms = F.array_distinct(
        F.transform("words", lambda word: config.generalise(word))
    )
    levels_df = texts_df.select(
        *keep_cols,
        F.posexplode(F.array("words", generalised_terms)).alias("level", "terms"),
    )
    terms_df = levels_df.select(
        *keep_cols,
        (F.col("level") == 1).alias("general"),
        F.explode("terms").alias("term"),
    )
    return terms_df.filter(F.col("term").isNotNull())


def _build_replacement_maps(docs: DataFrame, terms_df: DataFrame) -> DataFrame:
    """Build a ``terms`` map per document ``key``, from revealing words in their original case to replacements."""
    texts_df = docs.select(document_key().alias("key"), "text")
    words_df = texts_df.select("key", F.explode(_words(F.col("text"))).alias("word"))
    matched_df = words_df.withColumn("term", F.lower("word")).join(
        broadcast_if_small(terms_df), "term"
    )
    entries = F.sort_array(F.collect_set(F.struct("word", "replacement")))
    return broadcast_if_small(
        materialize(
            matched_df.groupBy("key").agg(F.map_from_entries(entries).alias("terms"))
        )
    )


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"{LETTER}+"), 0)
