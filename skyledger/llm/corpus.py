"""Document keys, and helpers for joining operator results back to the input rows.

Operators work on a narrow projection of the documents and return *findings*: one row for each
document that has a result. Findings are joined to the caller's other columns only in this module.
"""

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.placement import broadcast_if_small
from skyledger.operators.frames import require_columns

DOC_KEY = ["doc_id", "text_hash"]
DOC_KEY_SCHEMA = "doc_id long, text_hash long"


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def key_columns() -> dict[str, Column]:
    return {
        "doc_id": F.col("doc_id").cast("long"),
        "text_hash": F.xxhash64(text_or_empty()),
    }


def select_keyed_texts(docs: DataFrame, **extra_cols: Column) -> DataFrame:
    """Select each document's key, its non-null ``text`` and any extra columns."""
    require_columns(docs, "doc_id", "text")
    columns = key_columns() | {"text": text_or_empty()} | extra_cols
    return docs.select([column.alias(name) for name, column in columns.items()])


def make_temp_column_name() -> str:
    """Return a unique column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def apply_findings(
    docs: DataFrame,
    findings: DataFrame,
    transform: Callable[[DataFrame, Column], DataFrame],
    how: str = "left",
    key: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Join materialised findings to the documents and apply ``transform`` to the result.

    ``transform`` receives the joined rows and the finding as a struct, null for unmatched rows.
    """
    key, temp_name = key or key_columns(), make_temp_column_name()
    # Project the join key into separate columns so that text is not shuffled unless needed later.
    join_keys = {f"{temp_name}_{field}": value for field, value in key.items()}
    conditions = [
        F.col(column).eqNullSafe(F.col(temp_name)[field])
        for column, field in zip(join_keys, key)
    ]
    finding_structs = broadcast_if_small(findings).select(
        F.struct("*").alias(temp_name)
    )
    return transform(
        docs.withColumns(join_keys).join(finding_structs, conditions, how),
        F.col(temp_name),
    ).drop(temp_name, *join_keys)


def with_findings(
    docs: DataFrame,
    findings: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Add columns computed from each document's finding."""
    return apply_findings(
        docs, findings, lambda df, finding: df.withColumns(build_columns(finding))
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join the documents against a materialised table by key, preserving all their columns."""
    return apply_findings(docs, excluded.select(DOC_KEY), lambda df, _: df, "left_anti")
