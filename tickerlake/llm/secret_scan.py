"""Incremental secret scanning across document versions. Each distinct text is scanned once per rule version."""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_join,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    explode,
    flatten,
    inline_outer,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from tickerlake.functions.binding import let
from tickerlake.llm.corpus import digest, deduplicate_texts, text_or_empty
from tickerlake.operators.joins import skew_splittable_join
from tickerlake.sources.tables import read_parquet_or_empty

_OFFSET_FIELDS = ("start", "end", "start_byte", "end_byte")
_LEDGER_SCHEMA = (
    "text_id binary, rules array<string>,"
    " findings array<struct<rule:string,start:long,end:long,start_byte:long,end_byte:long>>"
)


@dataclass(frozen=True)
class Rule:
    """A detection rule that reports the leftmost non-overlapping matches of a Java regex.

    Matches whose capture ``group`` is shorter than ``min_length`` are discarded.
    The pattern must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """A fingerprint of the rule. Changing any field produces a new version and triggers a rescan."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
_KEY_LABEL = "[A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
# A key may have header lines or be quoted with escaped newlines. A truncated key matches to the end of its Base64.
_KEY_BODY_AND_FOOTER = rf"(?:[^-]++|-(?!----))*+-----END {_KEY_LABEL}"
_BASE64_LINES = r"(?:(?:\s|\\[nr])*+[A-Za-z0-9+/=]{32,}+)*+"
# Rules for publicly documented key and token formats.
FORMAT_RULES = (
    Rule(
        "private_key",
        f"-----BEGIN {_KEY_LABEL}(?:{_KEY_BODY_AND_FOOTER}|{_BASE64_LINES})",
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule(
        "service_token",
        r"(?<![\w-])(?:gh[opsur]_|glpat-|xox[abprs]-|[rs]k_live_|AIza)[\w-]{20,}",
    ),
    Rule("bearer", r"Bearer [\w.~+/-]{20,}=*"),
    Rule("url_password", r"://[^\s/:@]++:[^\s/@]++@"),
)
RULES = BASE_RULES + FORMAT_RULES


class SecretLedger:
    """An append-only Parquet table recording which rule versions have scanned each text, and their findings.

    It stores content hashes and offsets, never the text itself. Rule versions and their findings are written in
    the same row, so an interrupted run leaves no partial entries. Duplicate entries are deduplicated on read.
    """

    def __init__(
        self, spark: SparkSession, location: str, rules: Sequence[Rule] = RULES
    ):
        self._spark = spark
        self._location = location
        self._rules = list(dict.fromkeys(rules))

    def entries(self) -> DataFrame:
        return read_parquet_or_empty(self._spark, self._location, _LEDGER_SCHEMA)

    def scan(self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Scan and record unseen ``text`` values, then return each row's ``keep`` columns and ``secrets``.

        ``keep`` could be, for example, a path and a revision. Each secret has a ``kind``, ``start`` and ``end``
        offsets in code points, and the equivalent byte offsets. Secrets are sorted by start, then by rule order,
        and different kinds may overlap. Null or empty text has no secrets. Duplicate rows are scanned once and
        each produce an output row.
        """
        self._apply_rules(self._unseen(docs)).write.parquet(self._location, "append")
        hashed_docs = docs.select(*keep, digest(text_or_empty()).alias("text_id"))
        results = skew_splittable_join(
            hashed_docs, self._secrets(), ["text_id"], "left"
        )
        return results.select(*keep, coalesce("secrets", array()).alias("secrets"))

    def _versions(self) -> Column:
        return lit([rule.version for rule in self._rules])

    def _unseen(self, docs: DataFrame) -> DataFrame:
        """Return the distinct texts that still need scanning, with their pending ``rules``."""
        applied_rules = (
            self.entries()
            .groupBy("text_id")
            .agg(flatten(collect_list("rules")).alias("seen"))
        )
        pending_rules = array_except(self._versions(), coalesce("seen", array()))
        texts = deduplicate_texts(docs).join(applied_rules, "text_id", "left")
        return texts.select("text_id", "text", pending_rules.alias("rules")).filter(
            size("rules") > 0
        )

    def _apply_rules(self, texts: DataFrame) -> DataFrame:
        """Apply the pending rules, deriving match offsets from a running total of gap and match lengths."""
        matches = flatten(array_compact(array(*map(_matches, self._rules))))
        window = (
            Window.partitionBy("text_id", "rule")
            .orderBy("place")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        end = F.sum(col("gap") + col("length")).over(window)
        end_byte = F.sum(col("gap_bytes") + col("bytes")).over(window)
        offsets = dict(
            zip(
                _OFFSET_FIELDS,
                (end - col("length"), end, end_byte - col("bytes"), end_byte),
            )
        )
        return (
            texts.select("text_id", "rules", inline_outer(matches))
            .withColumns(offsets)
            .groupBy("text_id", "rules")
            .agg(
                collect_list(
                    when(col("is_secret"), struct("rule", *_OFFSET_FIELDS))
                ).alias("findings")
            )
        )

    def _secrets(self) -> DataFrame:
        """Return the findings of the current rule versions, for the few texts that have any."""
        kinds = lit([rule.kind for rule in self._rules])

        def add_sort_key(finding: Column) -> Column:
            rank = array_position(self._versions(), finding["rule"]).cast("int")
            return struct(
                finding["start"].alias("start"),
                rank.alias("rank"),
                finding.alias("finding"),
            )

        def to_secret(ranked_finding: Column) -> Column:
            offsets = (
                ranked_finding["finding"][name].alias(name) for name in _OFFSET_FIELDS
            )
            return struct(
                element_at(kinds, ranked_finding["rank"]).alias("kind"), *offsets
            )

        findings = self.entries().select(
            "text_id", explode("findings").alias("finding")
        )
        current = findings.select(
            "text_id", add_sort_key(col("finding")).alias("ranked")
        ).filter("ranked.rank > 0")
        sorted_findings = sort_array(collect_set("ranked"))
        return current.groupBy("text_id").agg(
            transform(sorted_findings, to_secret).alias("secrets")
        )


def redact(text: Column, secrets: Column, mask: str = "[REDACTED]") -> Column:
    """Replace each run of overlapping or adjacent secrets with ``mask``. Null text stays null."""

    def apply_mask(fields: Column) -> Column:
        content = fields["content"]
        starts = fields["starts"]
        ends = fields["ends"]

        # With starts and ends sorted independently, any gap between an end and the next start contains no secret.
        def extract_gap(end: Column, index: Column) -> Column:
            is_boundary = (index == 0) | (index == size(ends) - 1)
            return when(
                is_boundary | (starts[index] > end),
                substring(content, end + 1, starts[index] - end),
            )

        return array_join(transform(ends, extract_gap).cast("array<string>"), mask)

    starts, ends = (
        sort_array(secrets[name].cast("array<int>"))
        for name in ("start_byte", "end_byte")
    )
    # Use byte offsets because locating a code point requires a scan from the start of the text.
    mask_inputs = struct(
        text.cast("binary").alias("content"),
        concat(starts, array(octet_length(text))).alias("starts"),
        concat(array(lit(0)), ends).alias("ends"),
    )
    return when(size(secrets) > 0, let(mask_inputs, apply_mask)).otherwise(text)


def _matches(rule: Rule) -> Column:
    """Return the length of each match and its preceding gap, or null if the rule is not pending or has no match."""
    text, pattern = col("text"), lit(rule.pattern)
    segments = arrays_zip(
        split(text, rule.pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("match"),
        regexp_extract_all(text, pattern, rule.group).alias("value"),
    )

    def get_lengths(segment: Column, index: Column) -> Column:
        return struct(
            lit(rule.version).alias("rule"),
            index.alias("place"),
            length(segment["gap"]).alias("gap"),
            length(segment["match"]).alias("length"),
            octet_length(segment["gap"]).alias("gap_bytes"),
            octet_length(segment["match"]).alias("bytes"),
            (length(segment["value"]) >= rule.min_length).alias("is_secret"),
        )

    return when(
        array_contains("rules", rule.version) & text.rlike(rule.pattern),
        transform(segments, get_lengths),
    )
