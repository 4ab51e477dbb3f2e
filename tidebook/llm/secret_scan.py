"""Detect and redact credentials using only built-in Spark functions.

Each rule's regex is compiled to a Boolean trigram query. An inverted index stores one bitmap per trigram and block
of 64 document ids, so evaluating a query takes a few bitwise operations per block. Each regex then runs only on its
candidate documents; a rule with no required trigrams falls back to a full scan.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.llm.documents import text_hash, sanitized_text
from tidebook.llm.expressions import evaluate_once, prefix_scan
from tidebook.llm.frames import broadcast_if_small, unique_column_name, materialize
from tidebook.llm.trigram_query import (
    MATCH_ALL,
    Query,
    can_match_empty,
    build_trigram_query,
)

_SPANS_TYPE = "array<struct<start: int, rule: int, end: int, kind: string>>"


@dataclass(frozen=True)
class Rule:
    """A detection rule for one kind of secret. The pattern must use regex syntax common to Java and Python.

    Matching is leftmost and non-overlapping. Matches whose capture group `group` is shorter than `min_length`
    characters are then dropped. The reported span covers the whole match.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    def __post_init__(self) -> None:
        if can_match_empty(self.pattern):
            raise ValueError(f"the pattern of {self.kind} can match an empty string")


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
        2,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# Credentials with a documented format.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    Rule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule(
        "web_token",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
    ),
    Rule("url_password", r"://[^\s/:@]+:[^\s/@]{6,}@"),
)
RULES = BASE_RULES + FORMAT_RULES


def build_trigram_index(
    documents: DataFrame, only: Collection[str] | None = None
) -> DataFrame:
    """Build an inverted index of lowercased byte trigrams, with columns `trigram`, `block` and `members` (a bitmap).

    A full index can be stored and reused with any rules; `only` restricts it to the given trigrams.
    Rows with the same id share a bit, which can add false positives but never drops a candidate.
    """
    texts = documents.select(
        _block_id().alias("block"),
        _member_bitmask().alias("member"),
        F.lower(sanitized_text()).cast("binary").alias("bytes"),
    )
    positions = texts.selectExpr(
        "*", "explode(sequence(1, greatest(length(bytes) - 2, 1))) AS place"
    )
    trigrams = positions.selectExpr(
        "string(substring(bytes, place, 3)) AS trigram", "block", "member"
    )
    trigram_filter = (
        F.octet_length("trigram") == 3
        if only is None
        else F.col("trigram").isin(sorted(only))
    )
    return (
        trigrams.filter(trigram_filter)
        .groupBy("trigram", "block")
        .agg(F.bit_or("member").alias("members"))
    )


def find_candidate_blocks(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return each `block` that has a candidate, with `candidates`: one bitmap of matching documents per query."""
    trigrams = sorted(set().union(*(query.trigrams() for query in queries)))
    postings = F.map_from_entries(F.collect_list(F.struct("trigram", "members")))
    blocks = (
        index.filter(F.col("trigram").isin(trigrams))
        .groupBy("block")
        .agg(postings.alias("postings"))
    )

    def evaluate(term: Query | str) -> Column:
        if isinstance(term, str):
            return F.coalesce(F.try_element_at("postings", F.lit(term)), F.lit(0))
        return reduce(
            lambda a, b: a.bitwiseAND(b) if term.needs_all else a.bitwiseOR(b),
            map(evaluate, term.terms),
        )

    block_bitmaps = blocks.select(
        "block",
        F.array(*map(evaluate, queries)).cast("array<bigint>").alias("candidates"),
    )
    return block_bitmaps.filter(F.exists("candidates", lambda bitmap: bitmap != 0))


def scan_secrets(
    documents: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Add `secrets`: an array of (kind, start, end) spans, sorted by start and then by rule order.

    Offsets are in code points, end exclusive. Spans of different kinds may overlap; null and empty texts have none.
    `index` is a stored `build_trigram_index` result for these documents; if omitted, only the postings the rules need
    are built. Each row is verified against its own text, so null ids and duplicate rows are scanned normally. Other
    columns pass through, and empty input returns no rows.
    """
    return _with_spans(documents, "secrets", rules, index)


def redact_secrets(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    marker: str = "[SECRET]",
    index: DataFrame | None = None,
) -> DataFrame:
    """Replace each range of `text` covered by secrets with `marker`. Other texts, including nulls, are unchanged."""
    spans_col = unique_column_name(documents, "found_secrets")
    redacted = F.when(
        F.size(spans_col) > 0, _redact_spans(sanitized_text(), F.col(spans_col), marker)
    ).otherwise(F.col("text"))
    return (
        _with_spans(documents, spans_col, rules, index)
        .withColumn("text", redacted)
        .drop(spans_col)
    )


def _posting_id() -> Column:
    return F.coalesce(F.col("doc_id").cast("bigint"), text_hash())


def _block_id() -> Column:
    return F.shiftright(_posting_id(), 6)


def _member_bitmask() -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), _posting_id().bitwiseAND(63).cast("int")
    )


def _with_spans(
    documents: DataFrame,
    output_col: str,
    rules: Sequence[Rule],
    index: DataFrame | None,
) -> DataFrame:
    queries = [build_trigram_query(rule.pattern) for rule in rules]
    selective_queries = [query for query in queries if query != MATCH_ALL]
    if index is None:
        index = build_trigram_index(
            documents,
            only=set().union(*(query.trigrams() for query in selective_queries)),
        )
    block_col = unique_column_name(documents, "id_block")
    bitmaps_col = unique_column_name(documents, "candidate_bitmaps")
    candidates = materialize(
        find_candidate_blocks(index, selective_queries), "secret_candidates"
    ).toDF(block_col, bitmaps_col)
    joined = documents.withColumn(block_col, _block_id()).join(
        broadcast_if_small(candidates), block_col, "left"
    )

    empty_spans = F.array().cast(_SPANS_TYPE)
    rule_spans = [empty_spans]
    for rule_index, (rule, query) in enumerate(zip(rules, queries, strict=True)):
        has_match = sanitized_text().rlike(rule.pattern)
        if query != MATCH_ALL:
            bitmap = F.coalesce(
                F.get(bitmaps_col, selective_queries.index(query)), F.lit(0)
            )
            has_match = (bitmap.bitwiseAND(_member_bitmask()) != 0) & has_match
        rule_spans.append(
            F.when(
                has_match, _find_rule_spans(sanitized_text(), rule, rule_index)
            ).otherwise(empty_spans)
        )
    sorted_spans = F.transform(
        F.sort_array(F.concat(*rule_spans)),
        lambda span: F.struct(*(span[f].alias(f) for f in ("kind", "start", "end"))),
    )
    return joined.withColumn(output_col, sorted_spans).drop(block_col, bitmaps_col)


def _find_rule_spans(text: Column, rule: Rule, rule_index: int) -> Column:
    """Return a rule's match spans. Spark exposes no match offsets, so use a prefix sum of match and gap lengths."""
    pattern = F.lit(rule.pattern)
    lengths = F.transform(
        F.regexp_extract_all(text, pattern, 0), lambda match: F.length(match)
    )
    offset_deltas = F.zip_with(
        F.split(text, rule.pattern), lengths, lambda gap, length: F.length(gap) + length
    )
    matches = F.arrays_zip(
        prefix_scan(offset_deltas, lambda acc, delta: acc + delta).alias("end"),
        lengths.alias("length"),
        F.regexp_extract_all(text, pattern, rule.group).alias("value"),
    )
    return F.transform(
        F.filter(matches, lambda match: F.length(match["value"]) >= rule.min_length),
        lambda match: F.struct(
            match["end"] - match["length"],
            F.lit(rule_index),
            match["end"],
            F.lit(rule.kind),
        ),
    ).cast(_SPANS_TYPE)


def _redact_spans(text: Column, spans: Column, marker: str) -> Column:
    """Join the gaps between spans with `marker`. Gaps are sliced from UTF-32, which has constant-time indexing."""
    starts = F.concat(F.array(F.lit(0)), prefix_scan(spans["end"], F.greatest))
    ends = F.concat(spans["start"], F.array(F.length(text)))
    gaps = F.filter(
        F.arrays_zip(starts.alias("start"), ends.alias("end")),
        lambda gap, i: (gap["start"] < gap["end"]) | (i == 0) | (i == F.size(spans)),
    )
    # Decoding strips a leading byte order mark, so prepend one to each gap to preserve any in the text.
    bom = F.encode(F.lit("\N{BYTE ORDER MARK}"), "UTF-32")

    def extract_gap(utf32_text: Column, gap: Column) -> Column:
        gap_bytes = F.substring(
            utf32_text, 4 * gap["start"] + 1, 4 * (gap["end"] - gap["start"])
        )
        return F.decode(F.concat(bom, gap_bytes), "UTF-32")

    gap_texts = evaluate_once(
        F.encode(text, "UTF-32"),
        lambda utf32_text: F.transform(gaps, lambda gap: extract_gap(utf32_text, gap)),
    )
    return F.array_join(gap_texts, marker)
