"""Detect benchmark contamination in training text using single-pass Aho-Corasick matching."""

from collections.abc import Iterable, Sequence
from functools import partial
from math import ceil

import ahocorasick
import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, pmod, xxhash64

from tickerlake.llm.corpus import map_rows, utf8_of
from tickerlake.llm.spans import SPANS, from_structs, merge_spans
from tickerlake.sources.scratch import materialize

# Limit on total pattern size per broadcast automaton, which uses about 40 bytes of memory per pattern byte.
MAX_PATTERN_BYTES = 2**23

# Lowercases A-Z and maps non-alphanumeric ASCII bytes to spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
_FINDINGS_SCHEMA = f"n_words long, n_hit long, item_ids array<string>, word_spans {SPANS}, spans {SPANS}"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 10,
    item_texts: Sequence[str] = ("text",),
    keep: Sequence[str] = ("doc_id",),
    max_pattern_bytes: int = MAX_PATTERN_BYTES,
) -> DataFrame:
    """Find word n-grams shared with benchmark items. Items shorter than ``ngram_size`` must match in full.

    ``benchmark`` has an ``item_id`` and the ``item_texts`` columns, such as a question and its answer. Words are
    runs of ASCII letters, digits and non-ASCII characters, compared with A-Z lowercased.

    Returns the ``keep`` columns, ``n_words``, the matched word count ``n_hit``, the distinct ``item_ids`` as
    sorted strings, and the merged matches as word offsets (``word_spans``) and as code point offsets into the
    original text (``spans``). Items without words match nothing; items with a null id match but are not listed.
    A benchmark exceeding ``max_pattern_bytes`` is sharded across several scans, with the same result. Null or
    empty text has no words, an empty benchmark matches nothing, and duplicate rows are preserved.
    """
    texts = explode(array(*map(utf8_of, item_texts)))
    passages = benchmark.select(
        col("item_id").cast("string"), texts.alias("passage")
    ).distinct()
    [(total_bytes,)] = passages.agg(F.sum(F.length("passage") + 2)).collect()
    n_shards = max(1, ceil((total_bytes or 0) * ngram_size / max_pattern_bytes))

    passthrough_columns = list(dict.fromkeys([*keep, "text"]))
    findings = docs.select(
        *passthrough_columns,
        array().cast("array<string>").alias("item_ids"),
        array().cast(SPANS).alias("word_spans"),
    )
    scan_args = [utf8_of(), col("item_ids"), col("word_spans")]
    for shards_left in reversed(range(n_shards)):
        shard = passages.filter(
            pmod(xxhash64("item_id", "passage"), lit(n_shards)) == shards_left
        ).collect()
        scan = partial(
            _scan_text,
            docs.sparkSession.sparkContext.broadcast(
                _build_automaton(shard, ngram_size)
            ),
        )
        findings = map_rows(
            findings,
            passthrough_columns if shards_left else keep,
            scan,
            scan_args,
            _FINDINGS_SCHEMA,
        )
        if shards_left:
            findings = materialize(findings, "contamination")
    return findings


def _join_and_pad_words(words: list[bytes]) -> str:
    """Join and pad words with single spaces so that only whole words match. Each byte decodes to one character."""
    return f" {b' '.join(words).decode('latin-1')} "


def _build_automaton(
    passages: Iterable[tuple[str | None, bytes]], ngram_size: int
) -> ahocorasick.Automaton:
    """Build an automaton that maps each n-gram to its word count and the ids of the items containing it."""
    ids_by_pattern: dict[str, set[str | None]] = {}
    for item_id, passage in passages:
        words = bytes(passage).translate(_NORMALIZATION_TABLE).split()
        for start in range(max(1, len(words) - ngram_size + 1) if words else 0):
            ids_by_pattern.setdefault(
                _join_and_pad_words(words[start : start + ngram_size]), set()
            ).add(item_id)
    automaton = ahocorasick.Automaton()
    for pattern, item_ids in ids_by_pattern.items():
        automaton.add_word(pattern, (pattern.count(" ") - 1, tuple(item_ids - {None})))
    automaton.make_automaton()
    return automaton


def _scan_text(
    automaton: Broadcast,
    text: bytes,
    earlier_items: list[str],
    earlier_spans: list[dict],
) -> tuple:
    normalized = text.translate(_NORMALIZATION_TABLE)
    words = normalized.split()
    padded = _join_and_pad_words(words)
    item_ids = set(earlier_items)
    match_spans = from_structs(earlier_spans)
    char_offset = word_offset = 0
    for match_end, (length, matched_ids) in (
        automaton.value.iter(padded) if len(automaton.value) else ()
    ):
        word_offset += padded.count(" ", char_offset, match_end)
        char_offset = match_end
        match_spans.append((word_offset - length, word_offset))
        item_ids.update(matched_ids)
    word_spans = merge_spans(match_spans)
    n_hit = sum(end - start for start, end in word_spans)
    return (
        len(words),
        n_hit,
        sorted(item_ids),
        word_spans,
        _to_code_point_spans(normalized, word_spans),
    )


def _to_code_point_spans(
    normalized: bytes, word_spans: list[tuple[int, int]]
) -> list[tuple[int, int]]:
    """Convert word spans to code point spans in the original text. Relies on normalization preserving byte offsets."""
    if not word_spans:
        return []
    byte_values = np.frombuffer(normalized, np.uint8)
    word_boundaries = np.flatnonzero(
        np.diff(byte_values != 32, prepend=False, append=False)
    )
    code_point_offsets = np.concatenate(([0], np.cumsum(byte_values & 0xC0 != 0x80)))
    offsets = code_point_offsets[word_boundaries].tolist()
    return [(offsets[2 * start], offsets[2 * end - 1]) for start, end in word_spans]
