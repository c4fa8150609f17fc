"""Detect licence texts and notices by their similarity to templates.

Similarity is the Dice coefficient ``2 * |A & B| / (|A| + |B|)`` of two sets of word bigrams. Words
are runs of letters and digits, lowercased and with "licence" normalised to "license", so comment
markers, punctuation and line breaks are ignored. A notice is usually a small part of a document,
so the whole text and each of its paragraphs, lines and sentences is compared as a *passage*. A
paragraph together with the list of clauses that follows it also counts as a passage.

Two filters prune nearly all comparisons with no false negatives. A passage can reach a coefficient
``d`` only if it has between ``d / (2 - d)`` and ``(2 - d) / d`` times the template's bigram count
(length filter), and only if it contains one of the template's *signature* bigrams (prefix filter).

Long texts are not truncated. Duplicate rows and rows with a null id each get the result for their
text. Empty input returns no rows. Other columns pass through, unless an added column replaces them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.logic import let
from skyledger.llm.corpus import DOC_KEY, select_keyed_texts, with_findings
from skyledger.llm.expressions import create_parameter_df
from skyledger.llm.licence_templates import TEMPLATES
from skyledger.sources.workspace import materialize

MIN_DICE_PERCENT = 80
MAX_TEMPLATE_CHARACTERS = 16_000_000

_SEPARATOR_LINE_PATTERN = r"\n[^\p{L}\p{N}\n]*\n"
_PASSAGE_BREAK_PATTERNS = (
    # A line with no words, unless the next has a bullet or number after the same comment marker.
    r"\n\h*+([^\p{L}\p{N}\s]*+)[^\p{L}\p{N}\n]*+\n(?!\h*+\1\h*+(?:[*-]|\(?\w[.)])\h)",
    # Delimiters for paragraphs, lines, sentences, and sentences within a line.
    _SEPARATOR_LINE_PATTERN,
    r"\n",
    rf"{_SEPARATOR_LINE_PATTERN}|[.!?]\s",
    r"\n|[.!?]\s",
)


def scan_licences(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    percent: int = MIN_DICE_PERCENT,
) -> DataFrame:
    """Add the licences detected in each document, given templates as (licence, text) pairs.

    A passage matches its most similar template if their Dice coefficient is at least
    ``percent / 100``. ``licences`` is the sorted list of matched licences; ``licence`` and ``dice``
    describe the match with the most shared bigrams, so that a grant outranks the "All rights
    reserved" above it. Ties are broken by the higher coefficient, then by the licence that sorts
    first. If nothing matches, as for a null or empty text, the list is empty and the other two
    columns are null. Single-word templates never match.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    if sum(len(text or "") for _, text in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            "the templates are too large to broadcast; scan with a part at a time"
        )
    template_index = materialize(
        _build_template_index(docs.sparkSession, templates, percent)
    )
    signature_bigrams = template_index.select(
        F.array_distinct(F.flatten(F.collect_list("telltales")))
    ).first()[0]

    size_buckets = F.sequence(
        _size_bucket(F.col("fewest")), _size_bucket(F.col("most"))
    )
    bucketed_templates = F.broadcast(
        template_index.drop("telltales").withColumn(
            "size_class", F.explode(size_buckets)
        )
    )
    passage_size = F.size("passage")
    total_size = F.size("passage") + F.size("template")
    overlap = F.size(F.array_intersect("passage", "template"))
    sort_keys = [
        (-2 * overlap / total_size).alias("negated_dice"),
        (-overlap).alias("negated_shared"),
    ]
    matches = (
        _find_candidate_passages(select_keyed_texts(docs), signature_bigrams)
        .join(bucketed_templates, _size_bucket(passage_size) == F.col("size_class"))
        .filter(
            passage_size.between(F.col("fewest"), F.col("most"))
            & (200 * overlap >= percent * total_size)
        )
        .withColumn("match", F.struct(*sort_keys, "licence"))
    )
    best_per_passage = matches.groupBy(*DOC_KEY, "number").agg(
        F.min("match").alias("match")
    )
    ranking_key = F.struct(
        "match.negated_shared", "match.negated_dice", "match.licence"
    )
    findings = best_per_passage.groupBy(*DOC_KEY).agg(
        F.min(ranking_key).alias("best"),
        F.sort_array(F.collect_set("match.licence")).alias("all"),
    )
    return with_findings(
        docs,
        materialize(findings),
        lambda finding: {
            "licence": finding["best"]["licence"],
            "dice": -finding["best"]["negated_dice"],
            "licences": F.coalesce(finding["all"], F.array()),
        },
    )


def _build_template_index(
    spark: SparkSession, templates: Sequence[tuple[str, str]], percent: int
) -> DataFrame:
    """Return each template's bigrams, size bounds for a matching passage, and signature bigrams.

    The bounds are ``fewest`` and ``most``. A match shares at least ``fewest`` bigrams, so it must
    contain one of any ``size - fewest + 1`` template bigrams. The longest are used as the
    signature (``telltales``) because they are the rarest.
    """
    rows = [{"licence": licence, "text": text} for licence, text in templates]
    templates_df = create_parameter_df(spark, rows, "licence string, text string")
    bigram_sets = templates_df.select(
        "licence", let(_tokenize(F.col("text")), _distinct_bigrams).alias("template")
    )

    size = F.size("template")
    min_overlap = F.ceil(size * percent / (200 - percent)).cast("int")
    with_lengths = F.transform(
        "template", lambda bigram: F.struct(F.length(bigram), bigram.alias("bigram"))
    )
    longest_first = F.sort_array(with_lengths, asc=False)["bigram"]
    return bigram_sets.filter(size > 0).withColumns(
        {
            "fewest": min_overlap,
            "most": F.floor(size * (200 - percent) / percent),
            "telltales": F.slice(longest_first, 1, size - min_overlap + 1),
        }
    )


def _find_candidate_passages(
    texts: DataFrame, signature_bigrams: list[str]
) -> DataFrame:
    """Return bigrams (``passage``) and index (``number``) of passages with a signature bigram."""
    first_words = sorted({bigram.split(" ")[0] for bigram in signature_bigrams})

    def has_signature_bigram(words: Column) -> Column:
        def starts_signature_bigram(word: Column, index: Column) -> Column:
            return word.isin(first_words) & _bigram_at(words, word, index).isin(
                signature_bigrams
            )

        return F.size(F.filter(words, starts_signature_bigram)) > 0

    def bigrams_if_candidate(passage: Column) -> Column:
        return let(
            _tokenize(passage),
            lambda words: F.when(has_signature_bigram(words), _distinct_bigrams(words)),
        )

    segments = F.concat(
        F.array("text"),
        *[F.split("text", pattern) for pattern in _PASSAGE_BREAK_PATTERNS],
    )
    passages = F.array_compact(
        F.transform(F.array_distinct(segments), bigrams_if_candidate)
    )
    candidate_texts = texts.filter(let(_tokenize(F.col("text")), has_signature_bigram))
    return candidate_texts.select(
        *DOC_KEY, F.posexplode(passages).alias("number", "passage")
    )


def _tokenize(text: Column) -> Column:
    normalized = F.replace(F.lower(text), F.lit("licence"), F.lit("license"))
    return F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}]+"), 0)


def _distinct_bigrams(words: Column) -> Column:
    bigrams = F.transform(words, lambda word, index: _bigram_at(words, word, index))
    return F.array_distinct(F.array_compact(bigrams))


def _bigram_at(words: Column, word: Column, index: Column) -> Column:
    return F.concat(word, F.lit(" "), F.get(words, index + 1))


def _size_bucket(size: Column) -> Column:
    """Bucket sizes by powers of two, so that a range join on size can run as an equi-join."""
    return F.floor(F.log2(size))
