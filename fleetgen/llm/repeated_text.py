"""Exact substring deduplication: remove every long byte string that repeats in the corpus.

A window is a string of ``min_length`` bytes. The corpus is too large to index on one machine, so
equal windows are shuffled to the same group and matched in many small Burrows-Wheeler indexes:

1. A window's anchor (minimizer) is the minimum hash of its half-length substrings. Equal windows
   have equal anchors, so a window whose anchor occurs only once does not need to be indexed.
2. Windows are grouped by their anchor's ``home``, the minimum ID of the chunks that contain it. The
   anchors of a copied passage share that chunk, so the passage is shuffled as a single segment.
3. Each task indexes whole groups of segments and emits the duplicate windows.
4. The group of a hot anchor is split to limit skew. Each part also emits a 128-bit fingerprint of
   every distinct window, to detect duplicates that occur only once in each of several parts.

Passages shared between documents are found the same way, using words instead of bytes.
"""

import math
from collections.abc import Generator, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_set,
    expr,
    get,
    greatest,
    lit,
    log2,
    make_valid_utf8,
    pmod,
    size,
    sort_array,
    struct,
    substring,
    xxhash64,
    zip_with,
)

from fleetgen.llm.batches import (
    iter_rows,
    map_rows,
    lengths_to_offsets,
    ragged_indices,
    ship_with_package,
)
from fleetgen.llm.burrows_wheeler import window_equivalence_classes
from fleetgen.llm.hashing import GOLDEN_RATIO_64, word_hashes
from fleetgen.llm.tables import (
    ROW_KEY,
    repartition_and_sort,
    let,
    row_key,
    get_shuffle_partitions,
    materialize,
    text_or_empty,
)

# Long texts are processed in chunks of this many windows, which bounds the segment size.
WINDOWS_PER_CHUNK = 4096
INDEX_BYTES = 1 << 19
BUCKET_WINDOWS = 1 << 19

_SCAN_BYTES = 1 << 16
_POSITION_SCHEMA = "id_hash long, text_hash long, first long"
_FINGERPRINT_RECORD_DTYPE = np.dtype(
    [("fingerprint", "S16"), ("place", "<i8", 3), ("is_reported", "?")]
)


def remove_repeated_substrings(
    docs: DataFrame,
    min_length: int = 400,
    max_group: int = 128,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that occurs more than once.

    Texts are read as UTF-8 bytes. Substrings never cross documents, but may repeat or overlap
    within one. All occurrences are removed, including the first, so no tie-breaking is needed.
    A group with more than about ``max_group`` occurrences of an anchor is split, which does not
    affect the result.

    Returns one row per row of ``docs``: ``doc_id``, ``n_bytes``, the maximal ``removed`` spans as
    ``(start, end)``, ``n_removed``, the remaining ``kept_bytes``, and those bytes decoded as
    ``text``, where a partially removed character becomes U+FFFD.

    Byte matching can miss a copied passage that has short words or was rewrapped. Setting
    ``passage_words`` appends a ``shared_passages`` column: the maximal ``(start, end)`` spans, in
    word offsets, covered by sequences of that many words that also occur in another row. Words are
    split on ASCII whitespace, with A to Z lowercased. These spans do not affect what is removed.

    Null text is treated as empty, and texts shorter than ``min_length`` are unchanged. Duplicate
    rows count as copies of each other. Null IDs are preserved, empty input gives empty output, and
    other columns are ignored.
    """
    if min_length < 1:
        raise ValueError("min_length must be at least 1.")
    if passage_words is not None and passage_words < 1:
        raise ValueError("passage_words must be at least 1.")
    windows_by_column = {"removed": _ByteWindows(min_length)}
    if passage_words:
        windows_by_column["shared_passages"] = _WordWindows(passage_words)
    texts = docs.select(
        *row_key(), "doc_id", text_or_empty().cast("binary").alias("bytes")
    )
    annotated = texts
    for name, windows in windows_by_column.items():
        annotated = annotated.join(
            _find_repeated_spans(texts, windows, max_group), ROW_KEY, "left"
        )
        annotated = annotated.withColumn(
            name, let(coalesce("spans", array()), _merge_spans)
        ).drop("spans")
    deduped = annotated.withColumn(
        "kept_bytes", let(col("bytes"), partial(_remove_spans, col("removed")))
    )
    return deduped.select(
        "doc_id",
        F.length("bytes").cast("long").alias("n_bytes"),
        "removed",
        (F.length("bytes") - F.length("kept_bytes")).cast("long").alias("n_removed"),
        "kept_bytes",
        make_valid_utf8(col("kept_bytes").cast("string")).alias("text"),
        *(["shared_passages"] if passage_words else []),
    )


@dataclass
class _Occurrences:
    """The positions of a segment. Identical segments are indexed once, weighted by their count."""

    count: int = 0
    is_split: bool = False
    places: set[tuple[int, int, int]] = field(default_factory=set)

    def is_in_several_rows(self) -> bool:
        """Return whether the segment occurs in more than one row.

        Duplicate rows share a key, so they appear as one position counted multiple times.
        """
        return (
            self.count > len(self.places)
            or len({position[:2] for position in self.places}) > 1
        )


class _ByteWindows:
    """Windows of ``length`` bytes. A window is repeated if it also occurs at any other position."""

    def __init__(self, length: int):
        self.length, self.gram = length, (length + 1) // 2

    def split(self, text: bytes) -> bytes:
        return text

    def join(self, tokens: bytes) -> bytes:
        return tokens

    def symbols(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        return np.frombuffer(b"".join(texts), np.uint8), lengths_to_offsets(
            [len(text) for text in texts]
        )

    def owners(self, places: np.ndarray) -> np.ndarray:
        return places

    def classes(self, symbols: np.ndarray) -> np.ndarray:
        return window_equivalence_classes(symbols, self.length)

    def repeated(
        self,
        classes: np.ndarray,
        segment_ids: np.ndarray,
        occurrences: list[_Occurrences],
    ) -> np.ndarray:
        counts = np.array([entry.count for entry in occurrences])
        return np.bincount(classes, counts[segment_ids])[classes] > 1


class _WordWindows:
    """Windows of ``length`` words. A window is repeated if it also occurs in another row."""

    def __init__(self, length: int):
        # A quarter-length n-gram is selective enough, and shorter anchors mean fewer runs to shuffle.
        self.length, self.gram = length, (length + 3) // 4

    def split(self, text: bytes) -> list[bytes]:
        return text.split()

    def join(self, tokens: list[bytes]) -> bytes:
        return b" ".join(tokens)

    def symbols(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        return word_hashes(pa.array(texts, pa.large_binary()))

    def owners(self, places: np.ndarray) -> np.ndarray:
        return places[:, : len(ROW_KEY)]

    def classes(self, symbols: np.ndarray) -> np.ndarray:
        return window_equivalence_classes(
            pa.array(symbols).dictionary_encode().indices.to_numpy(), self.length
        )

    def repeated(
        self,
        classes: np.ndarray,
        segment_ids: np.ndarray,
        occurrences: list[_Occurrences],
    ) -> np.ndarray:
        owners = self.owners(np.array([min(entry.places) for entry in occurrences]))
        is_shared = np.array([entry.is_in_several_rows() for entry in occurrences])
        return _has_several_owners(classes, owners[segment_ids], is_shared[segment_ids])


_Windows = _ByteWindows | _WordWindows


def _find_repeated_spans(
    texts: DataFrame, windows: _Windows, max_group: int
) -> DataFrame:
    """Return the key of each text with repeated windows and the sorted ``spans`` they cover."""
    anchors = materialize(
        texts.drop("doc_id").mapInArrow(
            ship_with_package(partial(_find_anchor_runs, windows=windows)),
            f"{_POSITION_SCHEMA}, n_windows int, anchor long, recurs boolean",
        )
    )
    anchor_groups = materialize(_assign_anchor_groups(anchors, max_group))
    (n_split_windows,) = (
        anchor_groups.filter("n_parts > 1")
        .selectExpr("zeroifnull(sum(n_routed))")
        .first()
    )
    n_buckets = max(
        get_shuffle_partitions(texts), math.ceil(n_split_windows / BUCKET_WINDOWS)
    )
    # Every join reads the same columns of texts, so Spark shuffles them only once.
    segments = map_rows(
        texts.join(_route_runs_to_groups(anchors, anchor_groups), ROW_KEY),
        partial(_extract_segments, windows=windows),
        f"group long, is_split boolean, bytes binary, {_POSITION_SCHEMA}",
    )
    index_results = map_rows(
        repartition_and_sort(segments, "group"),
        partial(_index_groups, windows=windows, n_buckets=n_buckets),
        f"bucket long, witnesses binary, {_POSITION_SCHEMA}, n_windows int",
    )
    repeats = map_rows(
        repartition_and_sort(index_results, "bucket"),
        partial(_merge_index_results, windows=windows),
        f"{_POSITION_SCHEMA}, n_windows int",
    )
    span = expr(
        f"named_struct('start', first, 'end', first + n_windows + {windows.length - 1})"
    )
    return repeats.groupBy(*ROW_KEY).agg(sort_array(collect_set(span)).alias("spans"))


def _find_anchor_runs(
    batches: Iterable[pa.RecordBatch], windows: _Windows
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one row per run of consecutive windows that share an anchor."""
    scanner = _AnchorScanner(windows)
    for batch in batches:
        runs, chunks, n_bytes = [], [], 0
        for id_hash, text_hash, text in iter_rows([batch]):
            tokens = windows.split(text)
            for start in range(0, len(tokens) - windows.length + 1, WINDOWS_PER_CHUNK):
                chunk = windows.join(
                    tokens[start : start + WINDOWS_PER_CHUNK + windows.length - 1]
                )
                chunks.append((id_hash, text_hash, start, chunk))
                if (n_bytes := n_bytes + len(chunk)) >= _SCAN_BYTES:
                    runs.append(scanner.runs(chunks))
                    chunks, n_bytes = [], 0
        if chunks:
            runs.append(scanner.runs(chunks))
        if runs:
            columns = [np.concatenate(column) for column in zip(*runs, strict=True)]
            yield pa.record_batch(
                columns, names=[*ROW_KEY, "first", "n_windows", "anchor", "recurs"]
            )


class _AnchorScanner:
    """Compute anchors with a polynomial rolling hash. Collisions only add windows to an index."""

    def __init__(self, windows: _Windows):
        self._length = windows.length
        self._gram = windows.gram
        self._symbols = windows.symbols
        max_symbols = _SCAN_BYTES + WINDOWS_PER_CHUNK + windows.length
        self._powers = np.cumprod(np.full(max_symbols, GOLDEN_RATIO_64))
        self._inverses = np.cumprod(
            np.full(max_symbols, pow(int(GOLDEN_RATIO_64), -1, 2**64), np.uint64)
        )

    def runs(self, chunks: list[tuple]) -> list[np.ndarray]:
        """Return the chunks' runs as columns. ``recurs`` flags an anchor repeated within its run."""
        id_hashes, text_hashes, chunk_starts, texts = zip(*chunks, strict=True)
        symbols, offsets = self._symbols(texts)
        padded = np.insert(symbols, 0, 0)
        prefix_sums = np.cumsum(padded * self._inverses[: len(padded)])
        gram_hashes = (
            prefix_sums[self._gram :] - prefix_sums[: -self._gram]
        ) * self._powers[: len(padded) - self._gram]
        anchors = gram_hashes
        covered = 1
        width = self._length - self._gram + 1
        while step := min(covered, width - covered):
            anchors = np.minimum(anchors[:-step], anchors[step:])
            covered = covered + step

        window_ends = offsets[1:] - self._length + 1
        is_boundary = np.concatenate([[True], anchors[1:] != anchors[:-1], [True]])
        is_boundary[offsets[:-1]] = is_boundary[window_ends] = True
        boundaries = np.flatnonzero(is_boundary)
        starts = boundaries[:-1]
        chunk_idx = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        recurs = np.logical_or.reduceat(
            (gram_hashes[width - 1 :] == anchors) & ~is_boundary[:-1], starts
        )
        columns = [
            np.array(id_hashes)[chunk_idx],
            np.array(text_hashes)[chunk_idx],
            np.array(chunk_starts)[chunk_idx] + starts - offsets[chunk_idx],
            np.diff(boundaries).astype(np.int32),
            anchors[starts].view(np.int64),
            recurs,
        ]
        is_within_chunk = starts < window_ends[chunk_idx]
        return [column[is_within_chunk] for column in columns]


def _chunk_id() -> Column:
    return xxhash64(*ROW_KEY, expr(f"first div {WINDOWS_PER_CHUNK}"))


def _assign_anchor_groups(anchors: DataFrame, max_group: int) -> DataFrame:
    """Return each repeated anchor with its ``home`` chunk ID, ``n_parts`` and window count."""
    count = expr("sum(IF(recurs, 2, 1))")
    # Round up to a power of two so adjacent anchors with similar counts are split the same way.
    log2_parts = greatest(ceil(log2(count / max_group)), lit(0))
    anchor_groups = anchors.groupBy("anchor").agg(
        count.alias("count"),
        F.min(_chunk_id()).alias("home"),
        F.pow(2, log2_parts).cast("long").alias("n_parts"),
        F.sum("n_windows").alias("n_routed"),
    )
    return anchor_groups.filter("count > 1")


def _route_runs_to_groups(anchors: DataFrame, anchor_groups: DataFrame) -> DataFrame:
    """Collect each document's runs that have a repeated anchor, along with their target groups."""
    group = xxhash64("home", "n_parts", pmod(_chunk_id(), "n_parts"))
    route = struct(
        "first", "n_windows", group.alias("group"), expr("n_parts > 1 AS is_split")
    )
    routes = sort_array(collect_set(route)).alias("routes")
    return anchors.join(anchor_groups, "anchor").groupBy(*ROW_KEY).agg(routes)


def _extract_segments(
    batches: Iterable[pa.RecordBatch], windows: _Windows
) -> Iterator[tuple]:
    """Yield one segment per range of consecutive windows in a chunk routed to the same group."""
    for id_hash, text_hash, _, text, routes in iter_rows(batches):
        ranges = []
        for route in routes:
            start = route["first"]
            target = (route["group"], route["is_split"])
            end = start + route["n_windows"]
            if (
                ranges
                and ranges[-1][1:] == (start, target)
                and start % WINDOWS_PER_CHUNK
            ):
                start = ranges.pop()[0]
            ranges.append((start, end, target))
        tokens = windows.split(text)
        for start, end, target in ranges:
            segment = windows.join(tokens[start : end + windows.length - 1])
            yield *target, segment, id_hash, text_hash, start


def _index_groups(
    batches: Iterable[pa.RecordBatch], windows: _Windows, n_buckets: int
) -> Iterator[tuple]:
    """Buffer whole groups until ``INDEX_BYTES`` is reached, then index them and yield results."""
    segments, n_bytes, current_group = {}, 0, None
    for group, is_split, text, *position in iter_rows(batches):
        if group != current_group and n_bytes >= INDEX_BYTES:
            yield from _find_repeats_in_index(segments, windows, n_buckets)
            segments, n_bytes = {}, 0
        current_group = group
        if text not in segments:
            segments[text], n_bytes = _Occurrences(), n_bytes + len(text)
        entry = segments[text]
        entry.count += 1
        entry.is_split |= is_split
        entry.places.add(tuple(position))
    if segments:
        yield from _find_repeats_in_index(segments, windows, n_buckets)


def _find_repeats_in_index(
    segments: dict[bytes, _Occurrences], windows: _Windows, n_buckets: int
) -> Iterator[tuple]:
    """Yield one index's runs of repeated windows, then bucketed fingerprints for split groups."""
    symbols, offsets = windows.symbols(list(segments))
    occurrences = list(segments.values())
    segment_ids, window_offsets = ragged_indices(np.diff(offsets) - windows.length + 1)
    starts = offsets[segment_ids] + window_offsets
    classes = windows.classes(symbols)[starts]
    is_repeated = windows.repeated(classes, segment_ids, occurrences)

    boundaries = np.flatnonzero(
        (window_offsets == 0) | np.diff(is_repeated, prepend=False)
    )
    runs = np.column_stack(
        [
            segment_ids[boundaries],
            window_offsets[boundaries],
            np.diff(boundaries, append=len(window_offsets)),
        ]
    )
    for segment_id, start, n_windows in runs[is_repeated[boundaries]].tolist():
        for id_hash, text_hash, segment_start in occurrences[segment_id].places:
            yield id_hash ^ text_hash, None, id_hash, text_hash, segment_start + start, n_windows

    split_idx = np.flatnonzero(
        np.array([entry.is_split for entry in occurrences])[segment_ids]
    )
    distinct_idx = split_idx[np.unique(classes[split_idx], return_index=True)[1]]
    # A window not yet known to repeat needs one fingerprint record per position.
    emit_idx = np.union1d(distinct_idx, split_idx[~is_repeated[split_idx]])
    n_positions = np.array([len(entry.places) for entry in occurrences])
    window_idx, position_idx = ragged_indices(
        np.where(is_repeated[emit_idx], 1, n_positions[segment_ids[emit_idx]])
    )
    emit_idx = emit_idx[window_idx]
    positions = np.array(
        [position for entry in occurrences for position in entry.places]
    )
    symbol_bytes = symbols.tobytes()
    width = windows.length * symbols.itemsize
    digests = b"".join(
        xxhash.xxh3_128_digest(symbol_bytes[byte_offset : byte_offset + width])
        for byte_offset in (starts[emit_idx] * symbols.itemsize).tolist()
    )
    records = np.empty(len(emit_idx), _FINGERPRINT_RECORD_DTYPE)
    records["fingerprint"] = np.frombuffer(digests, "S16")
    records["place"] = positions[
        lengths_to_offsets(n_positions)[segment_ids[emit_idx]] + position_idx
    ]
    records["place"][:, -1] += window_offsets[emit_idx]
    records["is_reported"] = is_repeated[emit_idx]
    buckets = np.frombuffer(digests, "<i8")[::2] % n_buckets
    order = np.argsort(buckets)
    unique_buckets, counts = np.unique(buckets, return_counts=True)
    for bucket, (start, end) in zip(
        unique_buckets.tolist(), pairwise(lengths_to_offsets(counts)), strict=True
    ):
        yield bucket, records[order[start:end]].tobytes(), None, None, None, None


def _merge_index_results(
    batches: Iterable[pa.RecordBatch], windows: _Windows
) -> Iterator[tuple]:
    """Yield the runs found by each index, plus windows whose fingerprints match across indexes."""
    for _, rows in groupby(iter_rows(batches), itemgetter(0)):
        buffer = bytearray()
        flush_threshold = BUCKET_WINDOWS * _FINGERPRINT_RECORD_DTYPE.itemsize
        for _, records, *run in rows:
            if records is None:
                yield tuple(run)
                continue
            buffer += records
            if len(buffer) > flush_threshold:
                buffer = yield from _flush_fingerprint_records(buffer, windows)
                flush_threshold = max(flush_threshold, 2 * len(buffer))
        if buffer:
            yield from _flush_fingerprint_records(buffer, windows)


def _flush_fingerprint_records(
    held: bytearray, windows: _Windows
) -> Generator[tuple, None, bytearray]:
    """Yield unreported repeats from the buffer ``held`` and return the records still needed."""
    records = np.frombuffer(held, _FINGERPRINT_RECORD_DTYPE)
    _, first_idx, classes = np.unique(
        records["fingerprint"], return_index=True, return_inverse=True
    )
    owners = windows.owners(records["place"])
    is_repeated = _has_several_owners(classes, owners, records["is_reported"])
    is_new = is_repeated & ~records["is_reported"]
    yield from ((*position, 1) for position in records["place"][is_new].tolist())
    records["is_reported"] = is_repeated
    return bytearray(
        records[np.union1d(first_idx, np.flatnonzero(~is_repeated))].tobytes()
    )


def _has_several_owners(
    classes: np.ndarray, owners: np.ndarray, is_known_repeat: np.ndarray
) -> np.ndarray:
    """Flag windows whose equivalence class has multiple distinct owners or a known repeat.

    An owner is a position for byte windows and a row key for word windows.
    """
    representatives = np.empty(classes.max() + 1, np.int64)
    representatives[classes] = np.arange(len(classes))
    is_repeat = is_known_repeat | (owners != owners[representatives[classes]]).any(
        axis=1
    )
    return np.bincount(classes, is_repeat)[classes] > 0


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. Both starts and ends must be in ascending order."""
    opening = F.filter(
        spans, lambda span, i: (i == 0) | (get(spans, i - 1).end < span.start)
    )
    closing = F.filter(
        spans,
        lambda span, i: (i == size(spans) - 1) | (span.end < get(spans, i + 1).start),
    )
    return zip_with(opening, closing, lambda first, last: struct(first.start, last.end))


def _remove_spans(spans: Column, text: Column) -> Column:
    """Return the bytes outside ``spans``. Casts between binary and string preserve the bytes."""

    def slice_bytes(start: Column, end: Column) -> Column:
        return substring(text, (start + 1).cast("int"), (end - start).cast("int")).cast(
            "string"
        )

    starts = array_prepend(spans.end, 0)
    ends = array_append(spans.start, F.length(text))
    return array_join(zip_with(starts, ends, slice_bytes), "").cast("binary")
