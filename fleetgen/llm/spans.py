"""Extract, format and mask text spans. Offsets are in code points; ends are exclusive."""

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    make_valid_utf8,
    size,
    sort_array,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from fleetgen.llm.batches import apply_text_udf, ship_with_package
from fleetgen.llm.tables import text_or_empty


def extract_spans(
    find_spans: Callable[[str], list[tuple]], prefilter: str, span_type: pa.StructType
) -> Column:
    """Apply ``find_spans`` to each text matching the ``prefilter`` regex; others get no spans.

    The prefilter is a single finite-automaton pass that lets most texts skip the Python code.
    """

    def scan(texts: pa.Array) -> pa.Array:
        spans = [()] * len(texts)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, prefilter)
        ).to_pylist():
            spans[row] = find_spans(texts[row].as_py())
        return pa.array(spans, pa.list_(span_type))

    return apply_text_udf(
        scan, from_arrow_type(pa.list_(span_type)), make_valid_utf8(text_or_empty())
    )


class Coverage:
    """Track which characters of a text are covered by the spans added so far."""

    def __init__(self, text: str):
        self._covered = bytearray(len(text))

    def add(self, start: int, end: int) -> None:
        self._covered[start:end] = b"\x01" * (end - start)

    def includes(self, start: int, end: int) -> bool:
        return self._covered.find(0, start, end) < 0


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    formatted = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(formatted, ",")


def with_masked_text(docs: DataFrame, spans: Column) -> DataFrame:
    """Replace each ``(start, end, label)`` span in ``text`` with ``[label]``.

    Overlapping spans are merged into one mask. If present, ``n_chars`` is updated to the new
    length. Texts without spans are unchanged and never leave the JVM.
    """

    def mask(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts, spans, strict=True)
        masked = [_mask(t.as_py(), s.as_py()) if t.is_valid else None for t, s in rows]
        return pa.array(masked, pa.string())

    has_spans = size(spans) > 0
    to_mask = when(has_spans, make_valid_utf8("text"))
    masked = arrow_udf(ship_with_package(mask), "string")(to_mask, sort_array(spans))
    result = docs.withColumn("text", coalesce(masked, "text"))
    if "n_chars" not in docs.columns:
        return result
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return result.withColumn(
        "n_chars", when(has_spans, length).otherwise(col("n_chars"))
    )


def _mask(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['label']}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
