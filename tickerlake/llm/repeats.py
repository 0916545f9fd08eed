"""Exact substring deduplication using the maximal repeats of a sharded enhanced suffix array.

A *window* is ``min_bytes`` consecutive bytes of a text, and its *anchor* is its minimizer: the minimum hash of
the shorter substrings inside it. Equal windows have equal anchors, so only suffixes whose first window has a
repeated anchor are sorted, and partitioning them by anchor keeps every longest common prefix (LCP) interval of
at least ``min_bytes`` in one shard. Each anchor is assigned to the shard of the longest text that contains it,
so a passage can be shuffled once, as a contiguous slice.

Word-level repeats are found the same way, in the same pass. For these, a text is encoded as one 64-bit hash per
word, so a symbol has a ``width`` of eight bytes instead of one. Suffixes start only at symbol boundaries, and
all offsets and lengths are in bytes of the encoded text (called a ``spelling`` in column names).

Two limits bound task size. Neither changes which bytes count as repeated, only how a repeat is reported:

- A repeat is split where it crosses a multiple of ``SECTION_BYTES`` in a very long text.
- An anchor too frequent for one task is a hot key. Spark groups its windows by digest instead, and each
  repeated window forms its own group in ``Repeats.crowded``.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    ceil,
    col,
    collect_list,
    concat_ws,
    explode,
    first,
    floor,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    size,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from tickerlake.llm.arrays import find_run_starts, rolling_hash, rolling_min
from tickerlake.llm.corpus import (
    parse_arrow_schema,
    digest,
    deduplicate_texts,
    slice_batches,
    map_rows,
    text_or_empty,
    to_record_batch,
    utf8_of,
    working_tables,
)
from tickerlake.llm.spans import SPANS, from_structs, merge_spans
from tickerlake.llm.suffix_array import (
    branching_classes,
    maximal_intervals,
    sort_suffixes,
)
from tickerlake.operators.joins import skew_splittable_join
from tickerlake.sources.scratch import materialize

SECTION_BYTES = 2**17
# Maximum number of suffixes a task sorts for one anchor. The target shard size is a quarter of this.
MAX_SUFFIXES = 2**20
# Text that a shard only reads for comparisons uses far less memory than suffixes do.
_BYTES_PER_SUFFIX = 128
# Symbol width in bytes for the byte-level and word-level encodings.
_BYTE, _WORD = 1, 8
_IS_SPACE = bytes(bytes([byte]).isspace() for byte in range(256))

_ANCHORS_SCHEMA = "struct<width:int,n_bytes:long,anchor:array<long>,first:array<long>,windows:array<long>,places:array<long>>"
_TAILS_SCHEMA = (
    "width int, min_bytes int, shard long, node long, copies int,"
    " offset long, bytes binary, firsts array<long>, counts array<long>"
)
_INTERVAL_TREES_SCHEMA = (
    "width int, trees array<struct<prefix:binary, suffixes:array<struct<node:long,start:long>>,"
    " repeats:array<struct<length:long,first:int,last:int>>>>, covered array<struct<node:long,start:long,end:long>>"
)


@dataclass(frozen=True)
class Repeats:
    """The repeats found in a corpus. Across the four tables, distinct texts are identified by ``node``."""

    docs: DataFrame
    nodes: DataFrame
    forests: DataFrame
    crowded: DataFrame
    min_words: int | None = None

    def occurrences(self) -> DataFrame:
        """Return ``group_id``, ``length``, ``doc_id`` and ``start`` for each occurrence of a byte-level repeat.

        Repeats can be nested, so the result can be far larger than the interval trees it is expanded from.
        """
        forests, hot_windows = (
            df.filter(col("width") == _BYTE) for df in (self.forests, self.crowded)
        )
        trees = forests.select(inline("trees")).select(
            "prefix", "suffixes", inline("repeats")
        )
        members = array_distinct(
            F.slice("suffixes", col("first") + 1, col("last") - col("first") + 1)
        )
        group_id = concat_ws("-", F.hex("prefix"), "length", "first").alias("group_id")
        groups = trees.select(group_id, "length", inline(members)).union(
            hot_windows.select(
                F.hex("window"), col("end") - col("start"), "node", "start"
            )
        )
        doc_nodes = skew_splittable_join(
            self._addressed(["doc_id"]), self.nodes, ["text_id"]
        )
        return skew_splittable_join(groups, doc_nodes, ["node"]).select(
            "group_id", "length", "doc_id", "start"
        )

    def removed(self, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Remove repeats from each document, returning ``n_bytes``, the merged ``spans`` and the ``remainder``.

        All occurrences are removed, including the first. A span may split a multi-byte character, so the
        remainder is binary rather than a string.

        With ``min_words``, also return ``n_shared_words`` and ``shared_spans``: the number of words in passages
        shared with another document, and their merged byte ranges in the text. These do not affect what is removed.
        """
        # Windows that start less than one window length apart overlap, so each bin collapses into one span.
        window_bins = self.crowded.groupBy(
            "width", "node", floor(col("start") / (col("end") - col("start")))
        )
        window_spans = window_bins.agg(
            F.min("start").alias("start"), F.max("end").alias("end")
        )
        tree_spans = self.forests.select("width", inline("covered"))
        covered = tree_spans.union(window_spans.select(tree_spans.columns))
        spans_by_node = covered.groupBy("node").agg(
            collect_list(when(col("width") == _BYTE, struct("start", "end"))).alias(
                "covered"
            ),
            collect_list(when(col("width") == _WORD, struct("start", "end"))).alias(
                "_shared"
            ),
        )
        lookup = spans_by_node.join(self.nodes, "node").drop("node")
        docs_with_spans = skew_splittable_join(
            self._addressed([*keep, "text"]), lookup, ["text_id"], "left"
        )
        schema = f"n_bytes long, spans {SPANS}, remainder binary"
        if self.min_words is None:
            return map_rows(
                docs_with_spans,
                keep,
                _remove_spans,
                [utf8_of(), col("covered")],
                schema,
            )
        return map_rows(
            docs_with_spans,
            keep,
            lambda text, repeated, shared: (
                *_remove_spans(text, repeated),
                *_locate_words(text, shared),
            ),
            [utf8_of(), col("covered"), col("_shared")],
            f"{schema}, n_shared_words long, shared_spans {SPANS}",
        )

    def _addressed(self, columns: Sequence[str]) -> DataFrame:
        return self.docs.select(
            *dict.fromkeys(columns), digest(text_or_empty()).alias("text_id")
        )


def find_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    max_suffixes: int = MAX_SUFFIXES,
    min_words: int | None = None,
) -> Repeats:
    """Find the maximal repeats of at least ``min_bytes`` in the UTF-8 bytes of ``text``.

    Repeats never cross document boundaries, but may overlap or occur within one document. Duplicate rows count
    as copies, and ids are ignored. Null text is treated as empty, and empty input yields no repeats.

    With ``min_words``, also find passages of at least that many words shared by two documents, regardless of
    their byte length or the whitespace between words.
    """
    window_sizes = (
        {_BYTE: min_bytes}
        if min_words is None
        else {_BYTE: min_bytes, _WORD: _WORD * min_words}
    )
    with working_tables(docs.sparkSession, "repeats") as save:
        nodes = save(_distinct_texts_with_anchors(docs, window_sizes))
        anchors = nodes.select("node", "copies", inline("spellings")).select(
            "node",
            "copies",
            "width",
            "n_bytes",
            inline(arrays_zip("anchor", "first", "windows", "places")),
        )
        shards = _assign_shards(save(_repeated_anchors(anchors)), max_suffixes)
        ranges = (
            skew_splittable_join(anchors, shards, ["width", "anchor"])
            .groupBy("node")
            .agg(
                sort_array(
                    collect_list(struct("width", "first", "windows", "shard"))
                ).alias("ranges")
            )
            .join(nodes.select("node", "copies", "text_id"), "node")
        )
        tails = save(
            _extract_tails(
                deduplicate_texts(docs).join(ranges, "text_id"), window_sizes
            )
        )
        return Repeats(
            docs,
            materialize(nodes.select("node", "text_id"), "repeat-texts"),
            materialize(
                _build_interval_trees(tails.filter("shard IS NOT NULL")), "repeat-trees"
            ),
            materialize(
                _repeated_windows(tails.filter("shard IS NULL")), "repeat-windows"
            ),
            min_words,
        )


def _encode_word_hashes(texts: pa.Array, width: int) -> list[bytes]:
    if width == _BYTE:
        return texts.to_pylist()
    return [
        b"".join(map(xxhash.xxh3_64_digest, text.split())) for text in texts.to_pylist()
    ]


def _distinct_texts_with_anchors(
    docs: DataFrame, window_sizes: dict[int, int]
) -> DataFrame:
    """Return one row, with anchors, per distinct text that is at least one window long.

    The ``node`` ids are non-deterministic, so the result must be materialized before use.
    ``window_sizes`` maps each symbol width to its window size in bytes.
    """
    names = [f"spelling_{width}" for width in window_sizes]
    schema = ", ".join(
        ["text_id binary", *(f"{name} {_ANCHORS_SCHEMA}" for name in names)]
    )

    def compute_batch_anchors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            anchors = [
                _compute_anchors(
                    _encode_word_hashes(batch["text"], width), width, min_bytes
                )
                for width, min_bytes in window_sizes.items()
            ]
            yield pa.record_batch(
                [batch["text_id"], *anchors], names=["text_id", *names]
            )

    text_anchors = (
        docs.select(digest(text_or_empty()).alias("text_id"), utf8_of().alias("text"))
        .mapInArrow(compute_batch_anchors, schema)
        .select(
            "text_id",
            F.filter(array(*names), lambda encoding: size(encoding.anchor) > 0).alias(
                "spellings"
            ),
        )
        .filter(size("spellings") > 0)
    )
    # Cap at two copies: that already makes the whole text a repeat, and more add nothing to the suffix array.
    copies = least(F.count("*"), lit(2)).cast("int").alias("copies")
    distinct_texts = text_anchors.groupBy("text_id").agg(
        copies, first("spellings").alias("spellings")
    )
    return distinct_texts.withColumn("node", monotonically_increasing_id())


def _compute_anchors(texts: list[bytes], width: int, min_bytes: int) -> pa.StructArray:
    """Compute the anchors of each text. Short texts are hashed in batches of about ``SECTION_BYTES``."""
    offsets = [range(0, len(text) - min_bytes + 1, SECTION_BYTES) for text in texts]
    length = SECTION_BYTES + min_bytes - width
    sections = [
        (row, pos, memoryview(text)[pos : pos + length])
        for row, text in enumerate(texts)
        for pos in offsets[row]
    ]
    batch_ids = np.cumsum([len(section) for _, _, section in sections]) // SECTION_BYTES
    bounds = [*np.unique(batch_ids, return_index=True)[1], len(sections)]
    runs = [
        _anchor_runs(*zip(*sections[low:high]), width, min_bytes)
        for low, high in pairwise(bounds)
    ]
    rows, *columns = np.hstack([np.empty((5, 0), np.int64), *runs])
    starts = pa.array(np.searchsorted(rows, np.arange(len(texts) + 1)), pa.int32())
    sizes = [
        pa.array([width] * len(texts), pa.int32()),
        pa.array(list(map(len, texts)), pa.int64()),
    ]
    return pa.StructArray.from_arrays(
        [
            *sizes,
            *(pa.ListArray.from_arrays(starts, pa.array(column)) for column in columns),
        ],
        ["width", "n_bytes", "anchor", "first", "windows", "places"],
    )


def _anchor_runs(
    rows: Sequence[int],
    offsets: Sequence[int],
    sections: Sequence[memoryview],
    width: int,
    min_bytes: int,
) -> np.ndarray:
    """Find the runs of consecutive windows that share an anchor.

    Returns each run's row index, anchor, start offset, length in bytes and number of anchor positions.
    """
    window_symbols = min_bytes // width
    anchor_symbols = max(1, window_symbols // 3)
    position_mask = np.uint64(2**32 - 1)
    bounds = np.cumsum([0, *map(len, sections)]) // width
    hashes = rolling_hash(
        np.frombuffer(b"".join(sections), f"<u{width}"), anchor_symbols
    )
    packed_keys = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    minima = rolling_min(packed_keys, window_symbols - anchor_symbols + 1)
    # Exclude windows that cross a section boundary.
    section_minima = [
        minima[low : high - window_symbols + 1]
        for low, high in pairwise(bounds.tolist())
    ]
    minimizers = np.concatenate(section_minima)
    section_starts = np.cumsum([0, *map(len, section_minima)])
    change_points = find_run_starts(minimizers)
    anchors = hashes[minimizers[change_points] & position_mask].view(np.int64)
    runs = np.union1d(
        find_run_starts(anchors), np.searchsorted(change_points, section_starts[:-1])
    )
    section_ids = np.searchsorted(section_starts, change_points[runs], "right") - 1
    starts = np.take(offsets, section_ids) + width * (
        change_points[runs] - section_starts[section_ids]
    )
    n_windows = np.diff(change_points[runs], append=len(minimizers))
    n_positions = np.diff(runs, append=len(change_points))
    return np.stack(
        [
            np.take(rows, section_ids),
            anchors[runs],
            starts,
            width * n_windows,
            n_positions,
        ]
    )


def _repeated_anchors(anchors: DataFrame) -> DataFrame:
    """Return anchors that occur more than once, with their task ``load`` and a key for the longest text's section."""
    section = floor(col("first") / SECTION_BYTES)
    longest_tail = least("n_bytes", (section + 1) * SECTION_BYTES) - col("first")
    load = col("copies") * (col("windows") + floor(longest_tail / _BYTES_PER_SUFFIX))
    section_key = shiftleft(col("n_bytes").cast("long"), 32) + F.hash(
        "node", "width", section
    )
    return (
        anchors.groupBy("width", "anchor")
        .agg(
            F.sum(col("places") * col("copies")).alias("places"),
            F.sum(load).alias("load"),
            F.max(section_key).alias("home"),
        )
        .filter("places > 1")
    )


def _assign_shards(anchors: DataFrame, max_suffixes: int) -> DataFrame:
    """Assign a ``shard`` to each anchor, or null for hot anchors whose load exceeds ``max_suffixes``."""
    within_limit = col("load") <= max_suffixes
    shard_counts = anchors.groupBy("home").agg(
        ceil(4 * F.sum(when(within_limit, col("load"))) / max_suffixes).alias("shards")
    )
    shard = when(
        within_limit, xxhash64("home", pmod(xxhash64("anchor"), col("shards")))
    )
    return skew_splittable_join(anchors, shard_counts, ["home"]).select(
        "width", "anchor", shard.alias("shard")
    )


def _extract_tails(texts: DataFrame, window_sizes: dict[int, int]) -> DataFrame:
    schema = parse_arrow_schema(_TAILS_SCHEMA)

    def extract_batch_tails(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            rows = batch.select(["node", "copies", "ranges"]).to_pylist()
            for width, min_bytes in window_sizes.items():
                encoded = zip(rows, _encode_word_hashes(batch["text"], width))
                tails = [
                    tail
                    for row, text in encoded
                    for tail in _iter_shard_tails(text, width, min_bytes, **row)
                ]
                yield to_record_batch(tails, schema)

    return texts.select("node", "copies", utf8_of().alias("text"), "ranges").mapInArrow(
        extract_batch_tails, _TAILS_SCHEMA
    )


def _iter_shard_tails(
    text: bytes, width: int, min_bytes: int, node: int, copies: int, ranges: list[dict]
) -> Iterator[tuple]:
    """Yield each shard's slice of each region, from the symbol before its first suffix to the region's end."""
    for region in _group_adjacent_ranges(
        [run for run in ranges if run["width"] == width]
    ):
        end = region[-1]["first"] + region[-1]["windows"] + min_bytes - width
        runs_by_shard: dict[int | None, list[dict]] = {}
        for run in region:
            runs_by_shard.setdefault(run["shard"], []).append(run)
        for shard, runs in runs_by_shard.items():
            offset = max(runs[0]["first"] - width, region[0]["first"])
            range_starts = [run["first"] - offset for run in runs]
            counts = [run["windows"] for run in runs]
            yield width, min_bytes, shard, node, copies, offset, text[
                offset:end
            ], range_starts, counts


def _group_adjacent_ranges(ranges: list[dict]) -> list[list[dict]]:
    """Group adjacent ranges into regions, splitting at hot anchors and section boundaries.

    No repeat extends across a gap between ranges, because the next window occurs only once.
    """
    regions: list[list[dict]] = []
    next_window = None
    for run in ranges:
        is_hot = run["shard"] is None
        if is_hot or run["first"] != next_window or run["first"] % SECTION_BYTES == 0:
            regions.append([])
        regions[-1].append(run)
        next_window = None if is_hot else run["first"] + run["windows"]
    return regions


def _build_interval_trees(tails: DataFrame) -> DataFrame:
    schema = parse_arrow_schema(_INTERVAL_TREES_SCHEMA)

    def build_shard_trees(shard: pa.Table) -> pa.Table:
        rows = shard.to_pylist()
        width = rows[0]["width"]
        min_bytes = rows[0]["min_bytes"]
        return pa.Table.from_batches(
            [to_record_batch([(width, *_scan_shard(rows, width, min_bytes))], schema)]
        )

    return tails.groupBy("width", "shard").applyInArrow(
        build_shard_trees, _INTERVAL_TREES_SCHEMA
    )


def _scan_shard(
    distinct_tails: list[dict], width: int, min_bytes: int
) -> tuple[list[tuple], list[tuple]]:
    """Return one shard's LCP interval trees and the spans covered by their repeats."""
    tails = [tail for tail in distinct_tails for _ in range(tail["copies"])]
    doc_keys = [
        (tail["node"], copy)
        for tail in distinct_tails
        for copy in range(tail["copies"])
    ]
    data = b"".join(tail["bytes"] for tail in tails)
    bounds = np.cumsum([0, *(len(tail["bytes"]) for tail in tails)])
    nodes, offsets = (
        np.array([tail[column] for tail in tails]) for column in ("node", "offset")
    )
    range_starts = np.array(
        [
            base + start
            for base, tail in zip(bounds.tolist(), tails)
            for start in tail["firsts"]
        ]
    )
    counts = np.array([count for tail in tails for count in tail["counts"]])
    symbols = np.frombuffer(data, f"<u{width}")
    prev_symbols = np.roll(symbols, 1).astype(np.int64 if width == _WORD else np.int32)
    prev_symbols[bounds[:-1] // width] = -1 - np.arange(len(tails))

    trees, covered = [], {}
    for members in branching_classes(
        symbols,
        range_starts // width,
        counts // width,
        prev_symbols,
        min_bytes // width,
    ):
        starts = width * members
        ends = bounds[np.searchsorted(bounds, starts, "right")]
        sorted_suffixes, lcp = sort_suffixes(
            data, list(zip(starts.tolist(), ends.tolist()))
        )
        starts = np.array([start for start, _ in sorted_suffixes])
        tail_ids = np.searchsorted(bounds, starts, "right") - 1
        # Byte-level repeats can match at any other position; word-level repeats must match in another document.
        origins = (
            [doc_keys[tail_id] for tail_id in tail_ids.tolist()]
            if width == _WORD
            else sorted_suffixes
        )
        aligned_lcp = [length - length % width for length in lcp]
        repeats, max_lengths = maximal_intervals(
            aligned_lcp, prev_symbols[starts // width].tolist(), origins, min_bytes
        )
        suffixes = list(
            zip(
                nodes[tail_ids].tolist(),
                (starts - bounds[tail_ids] + offsets[tail_ids]).tolist(),
            )
        )
        trees.append(
            (
                xxhash.xxh3_128_digest(data[starts[0] : starts[0] + min_bytes]),
                suffixes,
                repeats,
            )
        )
        for (node, start), length in zip(suffixes, max_lengths):
            if length:
                covered.setdefault(node, []).append((start, start + length))
    return trees, [
        (node, *span) for node, spans in covered.items() for span in merge_spans(spans)
    ]


def _repeated_windows(tails: DataFrame) -> DataFrame:
    """Return every occurrence of each repeated window in the ranges of hot anchors."""
    position = explode(sequence(lit(0), col("counts")[0].cast("int") - 1, "width"))
    start = col("offset") + col("place")
    window_hash = substring(
        digest(substring("bytes", col("place") + 1, col("min_bytes"))), 1, 16
    )
    windows = tails.withColumn("place", position).select(
        "width",
        "min_bytes",
        "node",
        "copies",
        start.alias("start"),
        window_hash.alias("window"),
    )
    is_shared = (F.min("node") < F.max("node")) | (F.max("copies") > 1)
    is_repeated = when(col("width") == _WORD, is_shared).otherwise(F.sum("copies") > 1)
    repeated = (
        windows.groupBy("width", "window")
        .agg(is_repeated.alias("is_repeated"))
        .filter("is_repeated")
    )
    return skew_splittable_join(windows, repeated, ["width", "window"]).select(
        "width",
        "window",
        "node",
        "start",
        (col("start") + col("min_bytes")).alias("end"),
    )


def _remove_spans(
    text: bytes, covered: list[dict] | None
) -> tuple[int, list[tuple[int, int]], bytes]:
    spans = merge_spans(from_structs(covered))
    bounds = [0, *(offset for span in spans for offset in span), len(text)]
    return (
        len(text),
        spans,
        b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2])),
    )


def _locate_words(
    text: bytes, encoded_spans: list[dict] | None
) -> tuple[int, list[tuple[int, int]]]:
    """Convert spans of the word-level encoding to a word count and byte ranges in the original text."""
    runs = [
        (start // _WORD, end // _WORD)
        for start, end in merge_spans(from_structs(encoded_spans))
    ]
    if not runs:
        return 0, []
    is_space = np.frombuffer((b" " + text + b" ").translate(_IS_SPACE), bool)
    starts, ends = np.flatnonzero(is_space[1:] != is_space[:-1]).reshape(-1, 2).T
    return sum(end - start for start, end in runs), [
        (int(starts[start]), int(ends[end - 1])) for start, end in runs
    ]
