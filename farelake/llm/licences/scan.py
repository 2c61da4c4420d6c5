"""Scan every paragraph of every document for licence notices using only DataFrame functions.

The classifier predicts each paragraph's licence family. A prediction is confirmed only if the
paragraph also contains most of the bigrams of one of that family's templates, so merely mentioning
a licence does not count. Each document is processed within its own row, so no shuffle is needed.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    coalesce,
    col,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
)

from farelake.llm.columns import (
    collection_literal,
    create_literal_df,
    sanitize_text,
    evaluate_once,
)
from farelake.llm.licences import notices
from farelake.llm.licences.classifier import (
    LicenceClassifier,
    ngrams,
    word_pairs,
    words_in,
)

# A line break ends a paragraph unless it occurs mid-sentence, as in a wrapped licence header.
_PARAGRAPH_BREAK_PATTERN = r"\n(?:(?<![\p{L}\p{N},;]\r?\n)|(?=[^\S\n]*\n))\s*"
_LABELLED_SCHEMA = "family string, text string"


def train_default_classifier(spark: SparkSession) -> LicenceClassifier:
    """Train a classifier for the licence families defined in `notices`."""
    return LicenceClassifier.fit(
        create_literal_df(
            spark, notices.generate_labelled_paragraphs(), _LABELLED_SCHEMA
        )
    )


def scan_licences(
    docs: DataFrame,
    classifier: LicenceClassifier | None = None,
    templates: Sequence[tuple[str, str]] | None = None,
    min_confidence: float = 0.5,
    min_overlap: float = 0.75,
    text_column: str = "text",
) -> DataFrame:
    """Add `notices` and `licences` columns, replacing any existing columns with those names.

    A notice is a paragraph assigned to a known family with at least `min_confidence`. Its fields
    are paragraph (zero-based), family, confidence, overlap and confirmed. Overlap is the largest
    fraction of a template's bigrams found in the paragraph, and a notice is confirmed when it
    reaches `min_overlap`. `templates` holds (family, text) pairs. `licences` lists the confirmed
    families, sorted by name.

    Null or empty text has no notices or licences. Ties between families resolve to the unknown
    class, otherwise to the first family by name. Rows are processed independently, so duplicate
    rows get identical results and empty input produces empty output.
    """
    spark = docs.sparkSession
    classifier = classifier or train_default_classifier(spark)
    template_bigrams = _build_template_bigrams(
        spark, notices.build_notice_templates() if templates is None else templates
    )

    def classify_paragraph(words: Column, index: Column) -> Column:
        known_ngrams = ngrams(words, lambda gram: gram.isin(list(classifier.weights)))
        paragraph_fields = index.alias("paragraph"), words.alias("words")
        return evaluate_once(
            classifier.logits(known_ngrams),
            lambda logits: struct(*paragraph_fields, *classifier.verdict(logits)),
        )

    def is_notice(paragraph: Column) -> Column:
        is_known_family = paragraph["family"] != notices.UNKNOWN
        return is_known_family & (paragraph["confidence"] >= min_confidence)

    def match_templates(paragraph: Column) -> Column:
        def build_notice(overlap: Column) -> Column:
            fields = (
                paragraph[name].alias(name)
                for name in ("paragraph", "family", "confidence")
            )
            confirmed = (overlap >= min_overlap).alias("confirmed")
            return struct(*fields, overlap.alias("overlap"), confirmed)

        return evaluate_once(
            _max_template_overlap(
                paragraph["words"], template_bigrams[paragraph["family"]]
            ),
            build_notice,
        )

    paragraphs = transform(
        split(sanitize_text(text_column), _PARAGRAPH_BREAK_PATTERN), words_in
    )
    detected_notices = transform(
        F.filter(transform(paragraphs, classify_paragraph), is_notice), match_templates
    )
    families = F.filter("notices", lambda notice: notice["confirmed"])["family"]
    licences = sort_array(array_distinct(families))
    return docs.withColumn("notices", detected_notices).withColumn("licences", licences)


def _build_template_bigrams(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> Column:
    """Build a map literal from each family to the distinct bigrams of each of its templates."""
    bigrams_col = array_distinct(
        array_compact(evaluate_once(words_in(col("text")), word_pairs))
    )
    by_family = defaultdict(list)
    for family, bigrams in (
        create_literal_df(spark, templates, _LABELLED_SCHEMA)
        .select("family", bigrams_col)
        .collect()
    ):
        if bigrams:
            by_family[family].append(bigrams)
    return collection_literal(by_family, "map<string, array<array<string>>>")


def _max_template_overlap(words: Column, templates: Column) -> Column:
    def compute_max_overlap(bigrams: Column) -> Column:
        def compute_overlap(template: Column) -> Column:
            return size(array_intersect(bigrams, template)) / size(template)

        return coalesce(array_max(transform(templates, compute_overlap)), lit(0.0))

    return evaluate_once(word_pairs(words), compute_max_overlap)
