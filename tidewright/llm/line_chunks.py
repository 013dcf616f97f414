"""Content-defined chunking of a text's lines, as column expressions using built-in Spark functions.

Every line is hashed, and a rolling hash combines the last ``window`` line hashes. A chunk ends at each line whose
rolling hash is lower than those of the ``reach`` lines on either side. Boundaries therefore depend only on a few
neighbouring lines, so a passage is chunked the same way wherever it appears. These chunks have more than ``reach``
lines (unless the whole text is too short) and ``2 * reach + 1`` on average. Chunks with fewer than two non-blank lines
are ignored.

The chunks at either end of a passage also include surrounding lines, so they do not match, and a short passage may have
no other chunks. *Edge chunks* cover these lines: for each line, the shortest run of lines with more than
``passage_words`` words that starts there, and the shortest that ends there. Edge chunks depend only on their own lines,
and those inside any run of that many words cover it from its first word to its last. A line with that many words is an
edge chunk by itself.

A *span* packs a run of lines into one long: the 1-based first line number in the high 32 bits and the line count in the
low 32 bits.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    array_prepend,
    array_repeat,
    array_union,
    coalesce,
    element_at,
    flatten,
    get,
    least,
    lit,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tidewright.llm.runtime import bind_once

MIN_LINES = 2

_NUMBER_BITS = 32


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for grouping lines into chunks. Set ``passage_words`` to ``None`` to disable edge chunks."""

    window: int = 2
    reach: int = 1
    passage_words: int | None = 50

    def __post_init__(self) -> None:
        if not 1 <= self.window <= 64 or self.reach < 1:
            raise ValueError("window must be 1 to 64 and reach at least 1")
        if self.passage_words is not None and self.passage_words < 0:
            raise ValueError("passage_words cannot be negative")

    def spans(self, lines: Column) -> Column:
        """Return the distinct chunk spans for an array of lines."""
        chunks = F.filter(
            self._between_boundaries(lines),
            lambda span: size(F.filter(slice_by_span(lines, span), is_non_blank))
            >= MIN_LINES,
        )
        return (
            chunks
            if self.passage_words is None
            else array_union(chunks, self._edge_chunks(lines))
        )

    def _between_boundaries(self, lines: Column) -> Column:
        rolling_hashes = bind_once(
            transform(lines, lambda line: xxhash64(line)), self._rolling_hashes
        )

        def to_spans(boundaries: Column) -> Column:
            return zip_with(
                array_prepend(boundaries, 1),
                array_append(boundaries, size(lines) + 1),
                _encode_span,
            )

        return bind_once(bind_once(rolling_hashes, self._after_local_minima), to_spans)

    def _rolling_hashes(self, hashes: Column) -> Column:
        """Compute a cyclic polynomial hash (buzhash): the XOR of the window's line hashes, each rotated by its lag."""

        def rotate_lagged_hash(index: Column, lag: int) -> Column:
            value = coalesce(get(hashes, index - lag), lit(0))
            return shiftleft(value, lag).bitwiseOR(shiftrightunsigned(value, 64 - lag))

        return transform(
            hashes,
            lambda line_hash, index: reduce(
                lambda acc, lag: acc.bitwiseXOR(rotate_lagged_hash(index, lag)),
                range(1, self.window),
                line_hash,
            ),
        )

    def _after_local_minima(self, rolling_hashes: Column) -> Column:
        """Return the starting line number of every chunk except the first."""

        def next_line_if_local_min(current_hash: Column, index: Column) -> Column:
            neighbours = [
                get(rolling_hashes, index + offset)
                for offset in range(-self.reach, self.reach + 1)
                if offset
            ]
            in_bounds = (index >= self.reach) & (
                index + 1 + self.reach < size(rolling_hashes)
            )
            return when(in_bounds & (current_hash < least(*neighbours)), index + 2)

        return array_compact(transform(rolling_hashes, next_line_if_local_min))

    def _edge_chunks(self, lines: Column) -> Column:
        n_words = self.passage_words + 1

        # Cap each line's word count at the chunk size, since further words cannot move a boundary.
        def repeat_line_number(line: Column, index: Column) -> Column:
            return array_repeat(index + 1, size(split(line, r"\S+", n_words + 1)) - 1)

        def build_spans(word_to_line: Column) -> Column:
            def span_if_line_aligned(first: Column, word_index: Column) -> Column:
                before, last, after = (
                    get(word_to_line, word_index + offset)
                    for offset in (-1, n_words - 1, n_words)
                )
                return when(
                    ~(before.eqNullSafe(first) & after.eqNullSafe(last)),
                    _encode_span(first, last + 1),
                )

            return array_compact(
                array_distinct(transform(word_to_line, span_if_line_aligned))
            )

        return bind_once(flatten(transform(lines, repeat_line_number)), build_spans)


def span_start(span: Column) -> Column:
    """Return the 1-based number of a span's first line."""
    return shiftright(span, _NUMBER_BITS).cast("int")


def size_of(span: Column) -> Column:
    """Return the number of lines in a span."""
    return span.bitwiseAND((1 << _NUMBER_BITS) - 1).cast("int")


def span_stop(span: Column) -> Column:
    """Return the exclusive end line number of a span."""
    return span_start(span) + size_of(span)


def slice_by_span(line_values: Column, span: Column) -> Column:
    """Return the elements of a per-line array that fall within ``span``.

    Avoids Spark's ``slice``, which copies the whole array when used inside a lambda and so is quadratic on long texts.
    """
    starts = array_repeat(span_start(span), size_of(span))
    return transform(
        starts, lambda first, offset: element_at(line_values, first + offset)
    )


def outside(line_values: Column, spans: Column) -> Column:
    """Return the elements of a per-line array not covered by ``spans``, which must be sorted and disjoint."""
    gap_starts = array_prepend(transform(spans, span_stop), 1)
    gap_stops = array_append(transform(spans, span_start), size(line_values) + 1)
    return flatten(
        transform(
            zip_with(gap_starts, gap_stops, _encode_span),
            lambda gap: slice_by_span(line_values, gap),
        )
    )


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent ``spans`` and return them in ascending order.

    With starts and stops sorted independently, there is a gap wherever a start is greater than the previous stop.
    """

    def merge_sorted(starts: Column, stops: Column) -> Column:
        merged_starts = F.filter(
            starts,
            lambda first, index: coalesce(first > get(stops, index - 1), lit(True)),
        )
        merged_stops = F.filter(
            stops,
            lambda stop, index: coalesce(get(starts, index + 1) > stop, lit(True)),
        )
        return zip_with(merged_starts, merged_stops, _encode_span)

    sorted_starts, sorted_stops = (
        sort_array(transform(spans, get_bound)) for get_bound in (span_start, span_stop)
    )
    return bind_once(
        sorted_starts,
        lambda starts: bind_once(
            sorted_stops, lambda stops: merge_sorted(starts, stops)
        ),
    )


def is_non_blank(text: Column) -> Column:
    """Return whether ``text`` contains any character other than ASCII whitespace."""
    return text.rlike(r"\S")


def _encode_span(first: Column, stop: Column) -> Column:
    # Store the size, not the stop: the JVM hashes a long by XORing its halves, so nearby line numbers would often collide.
    return shiftleft(first.cast("long"), _NUMBER_BITS) + (stop - first)
