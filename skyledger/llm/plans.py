"""Named jobs that run the corpus operators on a data directory, called as ``plan(spark, data_dir)``.

The directory contains the Parquet tables ``documents`` (doc_id, text, lang, source), ``benchmark``
(item_id, text) and ``labels`` (doc_id, quality, toxic).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.corpus import text_or_empty
from skyledger.llm.decontamination import find_contamination
from skyledger.llm.grading import fit_grading_model, grade_documents
from skyledger.llm.jaccard import jaccard_components
from skyledger.llm.licence_scan import scan_licences
from skyledger.llm.mixing import compute_damped_weights, schedule_sources
from skyledger.llm.passages import cut_repeated_passages
from skyledger.llm.quality_rules import judge_quality
from skyledger.llm.resharding import document_size, reshard
from skyledger.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from skyledger.llm.token_counts import length_histogram
from skyledger.sources.tables import table_path
from skyledger.sources.workspace import resolve_work_dir

NUM_SHARDS = 16
TOXIC, POOR, GOOD = range(3)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document match benchmark text, and which items they match."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    contamination = find_contamination(read_corpus_table(spark, data_dir), benchmark)
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur in earlier documents, and report their sources."""
    deduplicated = cut_repeated_passages(read_corpus_table(spark, data_dir))
    return deduplicated.select(
        "doc_id", "shares_passage", "n_cut_words", "source_ids", "passages", "text"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate known credential patterns and high-entropy strings in each document."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    known_kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    return scan_secrets(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ],
        F.sha2(format_spans(filter_by_kind(*known_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def declared_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences that each document declares."""
    scanned = scan_licences(read_corpus_table(spark, data_dir))
    return scanned.select("doc_id", "licence", "dice", "licences")


def balanced_shards(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Reshard the documents into 16 shards balanced by byte size, and return each row's location."""
    return write_and_index_shards(
        read_corpus_table(spark, data_dir), resolve_work_dir(spark, work_dir)
    )


def write_and_index_shards(docs: DataFrame, out_dir: str) -> DataFrame:
    """Write equal-sized shards, then read them back to return each row's location and checksum."""
    return reshard(docs, [1] * NUM_SHARDS, out_dir).docs.select(
        "doc_id",
        document_size().alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each document as toxic, poor or good, and flag those likely to be good as ``kept``."""
    docs = read_corpus_table(spark, data_dir)
    model = fit_grading_model(
        docs, derive_quality_grades(read_corpus_table(spark, data_dir, "labels"))
    )
    graded = grade_documents(docs, model, least_grade=GOOD)
    return graded.select(
        "doc_id", "score", "expected_grade", "tail_probability", "kept"
    )


def derive_quality_grades(labels: DataFrame) -> DataFrame:
    """Combine the ``quality`` and ``toxic`` flags into a grade, or null if a needed flag is missing."""
    quality_grade = F.when(F.col("quality") == 1, GOOD).when(
        F.col("quality") == 0, POOR
    )
    grade = F.when(F.col("toxic") == 1, TOXIC).when(F.col("toxic") == 0, quality_grade)
    return labels.select("doc_id", grade.alias("grade"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in a training order that downweights the largest sources."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "source")
    return schedule_sources(docs, compute_damped_weights(docs))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents it is linked to."""
    return jaccard_components(read_corpus_table(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it is typical of its language and source."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    results = judge_quality(read_corpus_table(spark, data_dir))
    return results.select("doc_id", *count_columns, "base_failed", "kept", "distance")


def token_lengths(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Return the exact token-count histogram, with what each length would retain as a context limit."""
    return length_histogram(read_corpus_table(spark, data_dir), vocabulary)
