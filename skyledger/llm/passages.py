"""Remove exact and near-duplicate passages across documents, keeping the first occurrence.

A *window* is 50 consecutive words, with A-Z lowercased. It is a duplicate if an earlier document
has a window whose five-word shingles are at least 80% similar. Documents are ordered by id, nulls
last.

1. For each of a few hash functions, a Cartesian tree groups a text's windows by their MinHash.
   Each group is one row: a *signature* and an interval of window starts.
2. Each group is linked to the earliest document with its signature, so a passage that occurs in a
   million documents produces only a million links.
3. Where enough intervals linked to the same source overlap, both passages are extracted and
   compared.
4. Even earlier documents can contain most of a window's signatures without containing the window.
   Such windows are matched by a fingerprint of all their words, so no exact duplicate is missed.
5. A window with enough links but still no source is compared with the other documents that share
   a pair of its signatures. Each pass tries more candidates, until one matches or none remain.
   Candidates are skipped only if their shingles rule out a match.

Near duplicates are found with high probability, and every reported match is verified. Duplicate
rows count as one document, and repetition within a document is ignored. Null texts and texts
shorter than a window have no passages. Positions are UTF-8 byte offsets.

Long texts are not truncated. Ties on id are broken by text hash. Empty input returns no rows.
Other columns pass through unless an output column has the same name.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.logic import let
from skyledger.llm.compact_windows import (
    build_compact_windows,
    find_candidate_starts,
    select_rarest_tokens,
    find_repeated_tokens,
    iter_flag_runs,
    find_similar_windows,
)
from skyledger.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    apply_findings,
    select_keyed_texts,
    with_findings,
)
from skyledger.llm.expressions import map_span_gaps
from skyledger.llm.placement import STEP_SETTINGS, broadcast_if_small, find_hot_keys
from skyledger.llm.words import (
    SHINGLE_WORDS,
    RaggedArray,
    TokenizedTexts,
    isin_sorted,
    mix64,
    positions_within_rows,
    slice_batches,
    split_words,
    hash_ngrams,
)
from skyledger.operators.skew import get_shuffle_partitions, repartition_for_compute
from skyledger.session import with_defaults
from skyledger.sources.workspace import materialize

_SOURCE_KEY = ["source_id", "source_hash"]
# An interval covers the windows that start in [start, until); its last window ends at ``end``.
_INTERVAL_COLUMNS = ["start", "until", "end"]
_SIGNATURE_SCHEMA = f"{DOC_KEY_SCHEMA}, signature long, start int, until int, end int"
_VERIFIED_MATCH_SCHEMA = (
    f"{DOC_KEY_SCHEMA}, source_id long, source_hash long, start int, until int, end int"
)
_SHINGLE_FIELDS = {
    "excerpt": "long",
    "at": "long",
    "token": "long",
    "recurring_nearby": "long",
}
_SEARCH_FIELDS = {"holders": "long", "probes": "array<long>"}
# The number of candidate sources tried per shingle grows by this factor on each pass.
_SEARCH_EXPANSION_FACTOR = 16
# Pair intervals within fixed-size sections so the cost per word does not grow with text length.
_SECTION_BYTES = 1024


@dataclass(frozen=True)
class MatchSettings:
    window_words: int = 50
    percent: int = 80
    # At 80% similarity, two of four hashes match for 97% of windows, and a passage has many windows.
    hashes: int = 4
    agreeing: int = 2

    def __post_init__(self):
        if self.window_words < SHINGLE_WORDS or not 1 <= self.agreeing <= self.hashes:
            raise ValueError(
                "a window needs a whole shingle, and 1 <= agreeing <= hashes"
            )

    @property
    def window_tokens(self) -> int:
        return self.window_words - SHINGLE_WORDS + 1


def cut_repeated_passages(
    docs: DataFrame, matching: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return all documents, removing from ``text`` any passages found in earlier documents.

    Adds ``passages`` (the removed spans), ``n_cut_words`` (their word count), ``source_ids`` (the
    earlier documents they were found in) and ``shares_passage`` (true for both sides of a match).
    """

    def build_output_columns(finding: Column) -> dict[str, Column]:
        spans = F.coalesce(finding["passages"], F.array())

        def remove_spans(data: Column) -> Column:
            segments = map_span_gaps(
                spans, F.length(data), partial(_extract_substring, data)
            )
            return F.array_join(segments, "")

        def count_removed_words(data: Column) -> Column:
            removed_texts = F.transform(
                spans, lambda span: _extract_span_text(data, span)
            )
            return F.regexp_count(
                F.array_join(removed_texts, " "), F.lit(r"[^\x20\x09-\x0D]+")
            )

        data = F.col("text").cast("binary")
        return {
            "text": F.when(F.size(spans) > 0, let(data, remove_spans)).otherwise(
                F.col("text")
            ),
            "passages": spans,
            "n_cut_words": let(data, count_removed_words).cast("long"),
            "source_ids": F.coalesce(finding["source_ids"], F.array()),
            "shares_passage": finding.isNotNull(),
        }

    with with_defaults(docs.sparkSession, STEP_SETTINGS):
        findings = materialize(
            _merge_passages_by_document(_find_repeated_spans(docs, matching))
        )
    return with_findings(docs, findings, build_output_columns)


def _find_repeated_spans(docs: DataFrame, matching: MatchSettings) -> DataFrame:
    """Find the spans (``start`` to ``end``) that duplicate a source document. Spans may overlap."""
    texts = select_keyed_texts(docs)
    links = _link_to_earliest_source(
        texts, partial(_compute_interval_signatures, matching=matching)
    )
    verified = _with_excerpts(
        texts, materialize(_find_candidate_spans(links, matching.agreeing))
    )
    verified = verified.mapInArrow(
        partial(_verify, matching), f"{_VERIFIED_MATCH_SCHEMA}, is_exact boolean"
    )
    verified = materialize(verified)

    # A window with this many signatures linked elsewhere has too few left to be found as a source.
    min_links = matching.hashes - matching.agreeing + 1
    unmatched = materialize(
        _find_unmatched_windows(links, verified.filter("is_exact"), min_links, matching)
    )
    unmatched = materialize(_with_span_text(texts, unmatched))
    exact_matches = _link_to_earliest_source(
        unmatched, partial(_fingerprint_windows, matching=matching)
    )
    columns = [*DOC_KEY, *_SOURCE_KEY, *_INTERVAL_COLUMNS]
    matches = verified.select(columns).union(exact_matches.select(columns))

    unmatched = materialize(
        _find_unmatched_windows(links, matches, matching.agreeing, matching)
    )
    for new_matches in _search_remaining_sources(texts, links, unmatched, matching):
        matches = matches.union(new_matches.select(columns))
    return matches.drop("until")


def _search_remaining_sources(
    texts: DataFrame, links: DataFrame, unmatched: DataFrame, matching: MatchSettings
) -> Iterator[DataFrame]:
    """Yield, per pass, near matches for unmatched windows in earlier documents sharing signatures.

    A window is dropped after the first pass that finds a source, which avoids all-pairs comparison
    in large clusters of near duplicates. Candidates are tried in a pseudorandom order derived from
    their keys, and only if they contain one of the window's ``probes``.
    """
    doc_sort_key = F.struct(F.col("doc_id").isNull().alias("is_last"), *DOC_KEY)
    location = F.struct(doc_sort_key.alias("holder"), "start")
    spans = materialize(_find_candidate_source_spans(links, unmatched, matching))
    spans = spans.withColumn("until", F.lit(None)).unionByName(
        _clip_to_spans(unmatched, spans)
    )
    span_texts = materialize(
        _with_span_text(texts, materialize(spans)).withColumn("place", location)
    )
    # Only unmatched spans have an ``until``. Deduplicate the rest by text, keeping the earliest.
    queries = (
        span_texts.filter("until IS NOT NULL")
        .select("text", "place", "until")
        .distinct()
    )
    candidates = (
        span_texts.filter("until IS NULL")
        .groupBy("text")
        .agg(F.min("place").alias("place"))
    )
    excerpts = _number_excerpts(
        queries.unionByName(candidates, allowMissingColumns=True)
    )
    queries = excerpts.filter("until IS NOT NULL")
    candidates = excerpts.filter("until IS NULL")
    queries = queries.select(
        "excerpt", "text", "place.holder.*", "place.start", "until"
    )

    windows = materialize(
        _find_candidate_windows(queries, candidates, matching).withColumn(
            "holder", doc_sort_key
        )
    )
    windows = windows.drop(*DOC_KEY)
    postings = materialize(_build_shingle_postings(candidates, windows, matching))
    sources = candidates.select(
        "excerpt", "text", "place.holder.doc_id", "place.holder.text_hash"
    )
    sources = sources.toDF("source_excerpt", "source_text", *_SOURCE_KEY)
    sources = _filter_referenced_excerpts(sources, postings, "source_excerpt")
    queries = _filter_referenced_excerpts(queries, windows, "excerpt")
    search_rank = F.floor(F.col("draw") * F.col("holders"))
    source_sort_key = F.struct(
        F.col("source_id").isNull().alias("is_last"), *_SOURCE_KEY
    )

    min_rank, rank_limit = 0, _SEARCH_EXPANSION_FACTOR
    probe = F.explode("probes").alias("token")
    while not (probes := windows.select("excerpt", probe, "holders")).isEmpty():
        probe_hits = postings.join(
            probes.select("token", "holders").distinct(), "token"
        )
        pairs = (
            probes.distinct()
            .join(
                probe_hits.filter(search_rank.between(min_rank, rank_limit - 1)),
                ["token", "holders"],
            )
            .filter(F.col("source_excerpt") < F.col("excerpt"))
            .select("excerpt", "source_excerpt")
            .distinct()
        )
        text_pairs = repartition_for_compute(
            pairs.join(sources, "source_excerpt"), "excerpt"
        )
        text_pairs = text_pairs.join(queries, "excerpt")
        matches = text_pairs.mapInArrow(
            partial(_verify, matching), f"{_VERIFIED_MATCH_SCHEMA}, is_exact boolean"
        )
        matches = matches.groupBy(doc_sort_key, "start", "until").agg(
            F.min(source_sort_key)
        )
        matches = matches.toDF("matched", "low", "high", "source")
        covers_window = F.expr("holder = matched AND low <= start AND start < high")
        results = windows.join(matches, covers_window, "left").groupBy(windows.columns)
        results = materialize(results.agg(F.min("source").alias("source")))
        yield results.filter("source IS NOT NULL").select(
            "holder.*", "source.*", *_INTERVAL_COLUMNS
        )
        windows = results.filter(
            F.col("source").isNull() & (F.col("holders") > rank_limit)
        ).drop("source")
        min_rank = rank_limit
        rank_limit = rank_limit * _SEARCH_EXPANSION_FACTOR


def _find_candidate_source_spans(
    links: DataFrame, unmatched: DataFrame, matching: MatchSettings
) -> DataFrame:
    """Find the spans in all documents that share a pair of the unmatched windows' signatures."""
    markers = unmatched.select(
        *DOC_KEY, F.col("start").alias("at"), F.col("until").alias("doubt_until")
    )
    sweep_window = (
        Window.partitionBy(*DOC_KEY)
        .orderBy("at")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    target_signatures = materialize(
        links.withColumn("at", F.col("until"))
        .unionByName(markers, allowMissingColumns=True)
        .withColumn("doubt_until", F.max("doubt_until").over(sweep_window))
        .filter(F.col("start") < F.col("doubt_until"))
        .select("signature", *_SOURCE_KEY, "source_start", "source_end")
        .distinct()
    )
    later_occurrences = links.join(
        broadcast_if_small(target_signatures.select("signature")),
        "signature",
        "left_semi",
    )
    first_occurrences = target_signatures.select(
        *_SOURCE_KEY, "signature", "source_start", "source_end", "source_end"
    )
    occurrences = later_occurrences.select(
        *DOC_KEY, "signature", *_INTERVAL_COLUMNS
    ).union(first_occurrences)
    pairs = materialize(_build_signature_pairs(occurrences, matching))
    shared_pairs = materialize(
        pairs.groupBy("pair").count().filter("count > 1").select("pair")
    )
    doc_window = Window.partitionBy(*DOC_KEY).orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        pairs.join(broadcast_if_small(shared_pairs), "pair", "left_semi")
        .withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("stretch", F.count_if("opens").over(doc_window))
        .groupBy(*DOC_KEY, "stretch")
        .agg(
            F.min("start").alias("start"),
            *[F.max(name).alias(name) for name in ("until", "end")],
        )
        .drop("stretch")
    )


def _build_signature_pairs(signatures: DataFrame, matching: MatchSettings) -> DataFrame:
    """Return the intervals where two signatures overlap, with a hash of both as ``pair``.

    If only one matching hash is required, each signature is paired with itself.
    """
    sections = F.sequence(
        *[F.floor(F.col(name) / _SECTION_BYTES) for name in ("start", "until")]
    )
    left = F.col("one.signature")
    right = F.col("other.signature")
    return (
        signatures.withColumn("section", F.explode(sections))
        .repartition(*DOC_KEY, "section")
        .groupBy(*DOC_KEY, "section")
        .agg(F.collect_list(F.struct("signature", *_INTERVAL_COLUMNS)).alias("all"))
        .withColumn("all", F.array_distinct("all"))
        .withColumn("one", F.explode("all"))
        .withColumn("other", F.explode("all"))
        .filter(left < right if matching.agreeing > 1 else left == right)
        .select(
            *DOC_KEY,
            "section",
            F.xxhash64(left, right).alias("pair"),
            *_intersect_intervals(),
        )
        .filter("start < until")
        .filter(F.floor(F.col("start") / _SECTION_BYTES) == F.col("section"))
        .drop("section")
    )


def _clip_to_spans(intervals: DataFrame, spans: DataFrame) -> DataFrame:
    """Intersect each interval with the spans of the same document."""
    join_key = F.struct(*DOC_KEY).alias("key")
    interval = F.struct(*_INTERVAL_COLUMNS)
    keyed_intervals = intervals.select(join_key, interval.alias("one"))
    span_interval = interval.alias("other")
    joined = keyed_intervals.join(spans.select(join_key, span_interval), "key")
    return joined.select("key.*", *_intersect_intervals()).filter("start < until")


def _intersect_intervals() -> list[Column]:
    """Return the intersection of the interval columns ``one`` and ``other``."""
    bound_funcs = zip(_INTERVAL_COLUMNS, (F.greatest, F.least, F.least))
    return [
        func(f"one.{name}", f"other.{name}").alias(name) for name, func in bound_funcs
    ]


def _number_excerpts(excerpts: DataFrame) -> DataFrame:
    """Assign ids so that a query excerpt follows exactly the candidates from earlier documents."""
    ordered = excerpts.orderBy("place.holder", F.col("until").isNull())
    return materialize(ordered.withColumn("excerpt", F.monotonically_increasing_id()))


def _filter_referenced_excerpts(
    excerpts: DataFrame, references: DataFrame, id_column: str
) -> DataFrame:
    """Materialize the excerpts whose ``id_column`` value appears in ``references``."""
    referenced_ids = broadcast_if_small(references.select(id_column).distinct())
    return materialize(excerpts.join(referenced_ids, id_column, "left_semi"))


def _extract_shingles(excerpts: DataFrame, matching: MatchSettings) -> DataFrame:
    """Return one row per shingle of each excerpt, with its hash (``token``) and word offset (``at``)."""

    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            tokens = hash_ngrams(
                split_words(batch["text"], fold_case=True).hashes, SHINGLE_WORDS
            )
            _, nearby_repeats = find_repeated_tokens(tokens, matching.window_tokens)
            location = batch["excerpt"].take(tokens.rows), positions_within_rows(
                tokens.sizes
            )
            yield pa.record_batch(
                [*location, tokens.values.view(np.int64), nearby_repeats],
                list(_SHINGLE_FIELDS),
            )

    return excerpts.select("excerpt", "text").mapInArrow(
        shingle_batches, _to_ddl_schema(_SHINGLE_FIELDS)
    )


def _build_shingle_postings(
    candidates: DataFrame, windows: DataFrame, matching: MatchSettings
) -> DataFrame:
    """Index candidate excerpts by probe shingle, with a ``draw`` in [0, 1) that sets search order."""
    probes = windows.select(F.explode("probes").alias("token"))
    uniform_hash = F.pmod(F.xxhash64("place"), F.lit(2**32)) / 2**32
    return (
        _extract_shingles(candidates, matching)
        .join(broadcast_if_small(probes.distinct()), "token", "left_semi")
        .select("excerpt", "token")
        .distinct()
        .join(
            broadcast_if_small(
                candidates.select("excerpt", uniform_hash.alias("draw"))
            ),
            "excerpt",
        )
        .withColumnRenamed("excerpt", "source_excerpt")
    )


def _find_candidate_windows(
    queries: DataFrame, candidates: DataFrame, matching: MatchSettings
) -> DataFrame:
    """Find the windows that could have a source, based on the shingles in earlier documents.

    A source must contain the window's first and last shingle; ``holders`` is the rarer one's
    frequency. It must also contain one of the ``probes``, whose total frequency is at most that.
    """
    fields = (
        dict.fromkeys(["excerpt", *DOC_KEY], "long")
        | dict.fromkeys(_INTERVAL_COLUMNS, "int")
        | _SEARCH_FIELDS
    )
    shingle_stats = _extract_shingles(
        repartition_for_compute(candidates, "excerpt"), matching
    ).groupBy("token")
    shingle_stats = shingle_stats.agg(
        F.count("*").alias("holders"),
        F.min("excerpt").alias("first"),
        F.max("recurring_nearby").alias("slack"),
    )
    return (
        _extract_shingles(queries, matching)
        .join(shingle_stats, "token")
        .filter(F.col("first") < F.col("excerpt"))
        .repartition("excerpt")
        .groupBy("excerpt")
        .agg(F.collect_list(F.struct("at", "holders", "slack")).alias("old"))
        .join(queries, "excerpt")
        .mapInArrow(partial(_plan_searches, matching), _to_ddl_schema(fields))
    )


def _plan_searches(
    matching: MatchSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield candidate windows and probes, given the shingles seen in earlier documents (``old``)."""
    window_tokens = matching.window_tokens
    percent = matching.percent
    for batch in slice_batches(batches):
        words = split_words(batch["text"], fold_case=True)
        tokens = hash_ngrams(words.hashes, SHINGLE_WORDS)
        hashes = tokens.values.view(np.int64)
        seen_shingles = batch["old"].flatten()
        row_offsets = np.repeat(tokens.bounds[:-1], batch["old"].value_lengths())
        positions = row_offsets + seen_shingles.field("at").to_numpy()
        frequencies, slack = np.zeros((2, len(hashes)), np.int64)
        frequencies[positions], slack[positions] = seen_shingles.field(
            "holders"
        ), seen_shingles.field("slack")

        starts, slack = find_candidate_starts(
            tokens, frequencies > 0, slack, window_tokens, percent
        )
        rarer_endpoints, probes = select_rarest_tokens(
            hashes, frequencies, starts, slack, window_tokens, percent
        )
        probes = pa.ListArray.from_arrays(probes.bounds, probes.values)
        rows = tokens.rows[starts]
        first = starts - tokens.bounds[rows]
        interval = (
            _to_byte_offsets(words, rows, first, first, matching)
            + batch["start"].to_numpy()[rows]
        )
        keys = batch.select(["excerpt", *DOC_KEY]).take(rows)
        columns = [*keys.columns, *interval, frequencies[rarer_endpoints], probes]
        searches = pa.record_batch(
            columns, [*keys.column_names, *_INTERVAL_COLUMNS, *_SEARCH_FIELDS]
        )
        yield searches.filter(interval[0] < batch["until"].to_numpy()[rows])


def _to_ddl_schema(fields: dict[str, str]) -> str:
    return ", ".join(map(" ".join, fields.items()))


def _compute_interval_signatures(
    texts: DataFrame, matching: MatchSettings
) -> DataFrame:
    def minhash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = split_words(batch["text"], fold_case=True)
            tokens = hash_ngrams(words.hashes, SHINGLE_WORDS)
            for seed in mix64(np.arange(1, matching.hashes + 1, dtype=np.uint64)):
                hashes = RaggedArray(mix64(tokens.values ^ seed), tokens.bounds)
                left, centre, right = build_compact_windows(
                    hashes, matching.window_tokens
                )
                rows = tokens.bounds.searchsorted(centre, "right") - 1
                first = (
                    np.maximum(left, centre - matching.window_tokens + 1)
                    - tokens.bounds[rows]
                )
                last = (
                    np.minimum(centre, right - matching.window_tokens)
                    - tokens.bounds[rows]
                )
                interval = _to_byte_offsets(words, rows, first, last, matching)
                yield _build_signature_batch(
                    batch, rows, hashes.values[centre], interval
                )

    return texts.mapInArrow(minhash_batches, _SIGNATURE_SCHEMA)


def _fingerprint_windows(excerpts: DataFrame, matching: MatchSettings) -> DataFrame:
    """Return one row per window in the given intervals, with a hash of all its words as signature."""

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = split_words(batch["text"], fold_case=True)
            windows = hash_ngrams(words.hashes, matching.window_words)
            rows = windows.rows
            starts = positions_within_rows(windows.sizes)
            interval = _to_byte_offsets(words, rows, starts, starts, matching)
            interval += batch["start"].to_numpy()[rows]
            signature_batch = _build_signature_batch(
                batch, rows, windows.values, interval
            )
            yield signature_batch.filter(interval[0] < batch["until"].to_numpy()[rows])

    return excerpts.mapInArrow(fingerprint_batches, _SIGNATURE_SCHEMA)


def _link_to_earliest_source(
    texts: DataFrame, compute_signatures: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Link each interval whose signature occurs in an earlier document to the earliest such source.

    ``source_start`` and ``source_end`` bound all occurrences of the signature in the source. To
    avoid skew, rows with a hot signature are salted across partitions, and their earliest document
    is found by a separate aggregation.
    """
    doc_sort_key = [F.col("doc_id").isNull().alias("is_last"), *map(F.col, DOC_KEY)]
    first = F.min(F.struct(*doc_sort_key, "start"))
    last = F.min(F.struct(*doc_sort_key, (-F.col("end")).alias("negated_end")))
    source = F.struct(
        *[
            F.col("first")[doc_field].alias(source_field)
            for doc_field, source_field in zip(DOC_KEY, _SOURCE_KEY)
        ],
        F.col("first.start").alias("source_start"),
        (-F.col("last.negated_end")).alias("source_end"),
    )
    is_other_doc = ~F.col("source.source_id").eqNullSafe(F.col("doc_id"))
    is_other_doc |= F.col("source.source_hash") != F.col("text_hash")
    is_hot_key = F.col("busy").isNotNull()

    hot_keys = find_hot_keys(texts, compute_signatures, "signature").select(
        F.col("signature").alias("busy")
    )
    signatures = compute_signatures(texts).join(
        hot_keys, F.col("signature") == F.col("busy"), "left"
    )
    salted_window = Window.partitionBy(
        "signature", F.when(is_hot_key, F.hash(*DOC_KEY, "start"))
    )
    links = materialize(
        signatures.withColumns(
            {"first": first.over(salted_window), "last": last.over(salted_window)}
        )
        .select(
            *DOC_KEY, "signature", *_INTERVAL_COLUMNS, "busy", source.alias("source")
        )
        .filter(is_other_doc | is_hot_key)
    )
    hot_key_sources = (
        links.filter(is_hot_key)
        .groupBy("busy")
        .agg(first.alias("first"), last.alias("last"))
    )
    return (
        links.join(
            F.broadcast(hot_key_sources.select("busy", source.alias("holder"))),
            "busy",
            "left",
        )
        .withColumn("source", F.coalesce("holder", "source"))
        .filter(is_other_doc)
        .select(*DOC_KEY, "signature", *_INTERVAL_COLUMNS, "source.*")
    )


def _find_candidate_spans(links: DataFrame, min_matching_hashes: int) -> DataFrame:
    """Find the spans linked to one source in which some window shares enough hashes with it.

    Each window belongs to one interval per hash function, so intervals are merged with a sweep
    line over their endpoints, where the overlap depth is the number of matching hashes.
    """
    sweep_window = Window.partitionBy(*DOC_KEY, *_SOURCE_KEY).orderBy("at", "step")
    running_window = sweep_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    prev_max_end = F.max("end").over(
        sweep_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _explode_interval_endpoints(links, F.lit(1))
        .withColumns(
            {
                "depth": F.sum("step").over(running_window),
                "opens": F.col("at") >= prev_max_end,
            }
        )
        .withColumn("stretch", F.count_if("opens").over(running_window))
        .groupBy(*DOC_KEY, *_SOURCE_KEY, "stretch")
        .agg(
            F.max("depth").alias("depth"),
            *[F.min(name).alias(name) for name in ("start", "source_start")],
            *[F.max(name).alias(name) for name in ("end", "source_end")],
        )
        .filter(F.col("depth") >= min_matching_hashes)
        .drop("stretch", "depth")
    )


def _find_unmatched_windows(
    links: DataFrame, matches: DataFrame, min_links: int, matching: MatchSettings
) -> DataFrame:
    """Find the windows with at least ``min_links`` linked signatures that no match covers.

    Each result row covers windows that start in [start, until) and whose words lie before ``end``.
    """
    weighted = links.select(*DOC_KEY, *_INTERVAL_COLUMNS, F.lit(1).alias("weight"))
    weighted = weighted.union(
        matches.select(*DOC_KEY, *_INTERVAL_COLUMNS, F.lit(-matching.hashes))
    )
    endpoints = _explode_interval_endpoints(weighted, F.col("weight"))
    depth_changes = endpoints.groupBy(*DOC_KEY, "at").agg(
        F.sum("step").alias("step"),
        F.min(F.when(F.col("at") == F.col("until"), F.col("end"))).alias("closing"),
        F.min("end").alias("end"),
    )
    sweep_window = Window.partitionBy(*DOC_KEY).orderBy("at")
    depth = F.sum("step").over(sweep_window)
    return (
        depth_changes.withColumn("is_open", depth >= min_links)
        .withColumn("was_open", depth - F.col("step") >= min_links)
        .filter("is_open != was_open")
        .select(
            *DOC_KEY,
            F.col("at").alias("start"),
            F.lead("at").over(sweep_window).alias("until"),
            F.lead(F.coalesce("closing", "end")).over(sweep_window).alias("end"),
            "is_open",
        )
        .filter("is_open")
        .drop("is_open")
    )


def _explode_interval_endpoints(intervals: DataFrame, weight: Column) -> DataFrame:
    """Emit a row per endpoint with its offset (``at``) and delta (``step``), partitioned by document."""
    endpoints = [("start", weight), ("until", -weight)]
    events = [
        F.struct(F.col(name).alias("at"), delta.alias("step"))
        for name, delta in endpoints
    ]
    return intervals.repartition(*DOC_KEY).select("*", F.inline(F.array(events)))


def _with_excerpts(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add ``text`` and ``source_text`` to each candidate.

    Candidates that need the same source excerpt are salted, and it is extracted once per salt value.
    """
    salted = candidates.withColumn(
        "lane", F.pmod(F.hash(*DOC_KEY), F.lit(get_shuffle_partitions(texts)))
    )
    join_keys = [*_SOURCE_KEY, "source_start", "source_end", "lane"]
    spans = materialize(
        salted.select(join_keys).distinct().toDF(*DOC_KEY, "start", "end", "lane")
    )
    return _with_span_text(texts, salted).join(
        _with_span_text(texts, spans).toDF(*join_keys, "source_text"), join_keys
    )


def _with_span_text(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Add to each span the document's ``text`` between ``start`` and ``end``."""

    def extract_excerpt(df: DataFrame, span: Column) -> DataFrame:
        excerpt = _extract_span_text(F.col("text").cast("binary"), span)
        fields = [span[name].alias(name) for name in spans.columns]
        return df.select(*fields, excerpt.alias("text"))

    return apply_findings(
        texts, spans, extract_excerpt, "inner", {name: F.col(name) for name in DOC_KEY}
    )


def _verify(
    matching: MatchSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare each candidate with its source and yield the intervals of exact and near matches."""
    for batch in slice_batches(batches, ["text", "source_text"]):
        words, source_words = (
            split_words(batch[name], fold_case=True) for name in ("text", "source_text")
        )
        tokens, source_tokens = (
            hash_ngrams(w.hashes, SHINGLE_WORDS) for w in (words, source_words)
        )
        windows, source_windows = (
            hash_ngrams(w.hashes, matching.window_words) for w in (words, source_words)
        )
        matches = []
        for row in range(len(batch)):
            exact_mask = isin_sorted(windows.row(row), np.sort(source_windows.row(row)))
            token_arrays = tokens.row(row), source_tokens.row(row)
            near_mask = find_similar_windows(
                *token_arrays, ~exact_mask, matching.window_tokens, matching.percent
            )
            matches += [(row, *run, True) for run in iter_flag_runs(exact_mask)]
            matches += [
                (row, *run, False)
                for run in iter_flag_runs(near_mask, matching.window_words)
            ]

        rows, first, last, is_exact = np.array(matches, np.int64).reshape(-1, 4).T
        interval = (
            _to_byte_offsets(words, rows, first, last, matching)
            + batch["start"].to_numpy()[rows]
        )
        columns = [
            *batch.select([*DOC_KEY, *_SOURCE_KEY]).take(rows).columns,
            *interval,
            is_exact > 0,
        ]
        yield pa.record_batch(
            columns, [*DOC_KEY, *_SOURCE_KEY, *_INTERVAL_COLUMNS, "is_exact"]
        )


def _merge_passages_by_document(repeated_spans: DataFrame) -> DataFrame:
    """Return merged ``passages`` and ``source_ids`` per document; both are empty if it is only a source."""
    doc_window = Window.partitionBy(*DOC_KEY).orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged = (
        repeated_spans.withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("passage", F.count_if("opens").over(doc_window))
        .groupBy(*DOC_KEY, "passage")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            ),
            F.collect_set("source_id").alias("sources"),
        )
    )
    sources = repeated_spans.select(_SOURCE_KEY).toDF(*DOC_KEY)
    combined = merged.unionByName(sources, allowMissingColumns=True)
    return combined.groupBy(*DOC_KEY).agg(
        F.sort_array(F.collect_list("span")).alias("passages"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("sources")))).alias(
            "source_ids"
        ),
    )


def _to_byte_offsets(
    words: TokenizedTexts,
    rows: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
    matching: MatchSettings,
) -> np.ndarray:
    """Return (start, until, end) byte offsets for the windows starting at words ``first`` to ``last``."""
    first = words.hashes.bounds[rows] + first
    last = words.hashes.bounds[rows] + last
    end = words.ends[last + matching.window_words - 1]
    offsets = np.stack([words.starts[first], words.starts[last + 1], end])
    return (offsets - words.text_bounds[rows]).astype(np.int32)


def _build_signature_batch(
    batch: pa.RecordBatch,
    rows: np.ndarray,
    signatures: np.ndarray,
    interval: np.ndarray,
) -> pa.RecordBatch:
    columns = [
        *batch.select(DOC_KEY).take(rows).columns,
        signatures.view(np.int64),
        *interval,
    ]
    return pa.record_batch(columns, [*DOC_KEY, "signature", *_INTERVAL_COLUMNS])


def _extract_span_text(data: Column, span: Column) -> Column:
    return _extract_substring(data, span["start"] + 1, span["end"] - span["start"])


def _extract_substring(data: Column, first: Column, count: Column) -> Column:
    return F.substring(data, first, count).cast("string")
