"""Helpers for reading document text, building document keys and applying keep/drop decisions."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import AnyStr

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.llm.frames import broadcast_if_small, unique_column_name, materialize

_STRETCH_LENGTH = 1 << 16
_SPACE_AFTER_WORD = r"(?<=\S) "


def iter_text_chunks(text: AnyStr) -> Iterator[AnyStr]:
    """Yield consecutive chunks split at word ends, so a very large text never becomes a single list of words."""
    pattern = _SPACE_AFTER_WORD if isinstance(text, str) else _SPACE_AFTER_WORD.encode()
    start = 0
    while len(text) > start + _STRETCH_LENGTH and (
        match := re.compile(pattern).search(text, start + _STRETCH_LENGTH)
    ):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return F.coalesce("text", F.lit("")).cast("binary")


def sanitized_text() -> Column:
    """Return the text with null replaced by an empty string and invalid UTF-8 by the replacement character."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def text_hash() -> Column:
    """Hash the text to distinguish texts with a shared or null id. Rows with equal id and text are one document."""
    return F.xxhash64(text_bytes()).alias("text_hash")


def document_key() -> Column:
    """Return a null-safe join key made of the document id and the text hash."""
    return F.struct(F.col("doc_id").cast("bigint").alias("doc_id"), text_hash())


def row_key() -> Column:
    """Return a surrogate key that is unique even across duplicate rows. It is stable only once materialized."""
    return F.monotonically_increasing_id().alias("row_key")


def filter_kept_documents(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the rows that `decisions` marks as kept, retaining at most one copy of a duplicate row.

    `decisions` holds doc_id, text_hash and kept for every input row.
    """
    key_col = unique_column_name(documents, "document_key")
    kept_col = unique_column_name(documents, "stays")
    by_document = decisions.groupBy(F.struct("doc_id", "text_hash").alias(key_col))
    affected = by_document.agg(
        F.bool_or("kept").alias(kept_col), F.bool_and("kept").alias("untouched")
    )
    affected = materialize(
        affected.filter("NOT untouched").drop("untouched"), "thinned_documents"
    )
    joined = documents.withColumn(key_col, document_key()).join(
        broadcast_if_small(affected), key_col, "left"
    )
    unaffected = joined.filter(F.col(kept_col).isNull())
    deduped = joined.filter(F.col(kept_col)).dropDuplicates([key_col])
    return unaffected.union(deduped).drop(key_col, kept_col)
