"""N-best segmentation over piece lattices, using a forward Viterbi pass followed by a backward A* search.

If no piece contains the two bytes on either side of a position, every path passes through that position. Such positions
split a text into *spans*, mostly words, whose lattices are independent and are computed once per distinct span in a
batch.

A span's *margin* is the score difference between its best and second-best paths. A text's N best paths only need to
deviate from the best path within the N - 1 spans with the smallest margins, because those alone give N paths at least
as good as any path that deviates elsewhere. The search therefore covers only those spans, and is exact for any text
length.
"""

from __future__ import annotations

import heapq
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidewright.llm.kernels.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    flag_run_starts,
    to_list_array,
    to_struct_array,
)
from tidewright.llm.kernels.pieces import SCORE_UNIT, SEPARATOR, SentencePieceModel
from tidewright.llm.kernels.text import WordBatch, split_into_words, to_utf8_bytes

_UNREACHABLE_SCORE = -(1 << 60)
_SPAN_BOUNDARY = -1


class Lattice:
    """The lattices of several spans after the forward pass. Nodes are byte positions and edges are matching pieces."""

    def __init__(self, model: SentencePieceModel, spans: pa.Array) -> None:
        self.model = model
        data, offsets = to_utf8_bytes(spans)
        data = np.insert(np.frombuffer(data, np.uint8), offsets[1:], SEPARATOR)
        self.node_offsets = offsets + np.arange(len(offsets))
        self.first, self.last = self.node_offsets[:-1], self.node_offsets[1:] - 1
        self.start, self.piece = (
            np.concatenate(parts) for parts in zip(*model.matches(data))
        )

        self.best = np.full(len(data), _UNREACHABLE_SCORE)
        self.second_best = self.best.copy()
        self.best_piece = np.zeros(len(data), np.int32)
        self.best[self.first] = 0
        depth = (
            self.start
            - self.first[offsets_to_row_indices(self.node_offsets)[self.start]]
        )
        order = np.argsort(
            depth.astype(np.min_scalar_type(depth.max(initial=0))), kind="stable"
        )
        for edges in np.split(order, np.flatnonzero(flag_run_starts(depth[order]))[1:]):
            self._relax(self.start[edges], self.piece[edges])

    def _relax(self, start: np.ndarray, piece: np.ndarray) -> None:
        """Relax edges that start at the same offset within their spans, which ensures no two share an end node."""
        end = start + self.model.lengths[piece]
        score = self.model.scores[piece]
        current = self.best[end]
        candidate = self.best[start] + score
        runner_up = np.maximum(
            np.minimum(current, candidate), self.second_best[start] + score
        )
        self.second_best[end] = np.maximum(self.second_best[end], runner_up)
        improved = np.flatnonzero(candidate > current)
        self.best[end[improved]], self.best_piece[end[improved]] = (
            candidate[improved],
            piece[improved],
        )

    def best_paths(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the piece IDs on each span's best path, and the per-span offsets into them."""
        on_path = np.zeros(len(self.best), bool)
        node, first = self.last, self.first
        while len(node):
            on_path[node] = True
            node = node - self.model.lengths[self.best_piece[node]]
            node, first = node[node > first], first[node > first]
        ends = np.flatnonzero(on_path)
        return self.best_piece[ends], np.searchsorted(ends, self.node_offsets)


class BackwardSearch:
    """A* search through consecutive spans of a lattice, from end to start.

    A partial path is ranked by its own score plus the forward score of the node it has reached. This heuristic is
    exact, so paths are completed in score order and no worse path is expanded.
    """

    def __init__(self, lattice: Lattice) -> None:
        lengths = lattice.model.lengths[lattice.piece]
        scores = lattice.model.scores[lattice.piece]
        boundaries = lattice.last[:-1]
        edges = np.hstack(
            [
                [lattice.start + lengths, lattice.start, lattice.piece, scores],
                [
                    boundaries + 1,
                    boundaries,
                    np.full_like(boundaries, _SPAN_BOUNDARY),
                    np.zeros_like(boundaries),
                ],
            ]
        )
        ends, *columns = edges[:, np.argsort(edges[0], kind="stable")]
        self.edges = list(zip(*(column.tolist() for column in columns)))
        self.edge_offsets = np.searchsorted(
            ends, np.arange(len(lattice.best) + 1)
        ).tolist()
        prefix_scores = lengths_to_offsets(lattice.best[lattice.last])[
            offsets_to_row_indices(lattice.node_offsets)
        ]
        self.forward = (prefix_scores + lattice.best).tolist()
        self.node_offsets = lattice.node_offsets.tolist()

    def paths(
        self, first_span: int, stop_span: int
    ) -> Iterator[tuple[int, list[list[int]]]]:
        """Yield each path's score gap to the best path and its pieces per span, best first."""
        if first_span == stop_span:
            yield 0, []
            return
        goal = self.node_offsets[first_span]
        end = self.node_offsets[stop_span] - 1

        # Break ties by proximity to the goal; otherwise equal estimates would be explored breadth first.
        counter = itertools.count()
        heap = [(-self.forward[end], end, next(counter), 0, None)]
        while heap:
            negated_total, node, _, score, tail = heapq.heappop(heap)
            if node == goal:
                yield self.forward[end] + negated_total, _split_at_span_boundaries(tail)
                continue
            for start, piece, edge_score in self.edges[
                self.edge_offsets[node] : self.edge_offsets[node + 1]
            ]:
                estimate = score + edge_score + self.forward[start]
                heapq.heappush(
                    heap,
                    (
                        -estimate,
                        start,
                        next(counter),
                        score + edge_score,
                        (piece, tail),
                    ),
                )


def n_best_segmentations(
    model: SentencePieceModel, n_best: int, texts: pa.Array
) -> pa.Array:
    """Return up to ``n_best`` segmentations per text as structs of ``score`` and ``ids``, best first."""
    spans = _split_into_spans(model, texts)
    lattice = Lattice(model, spans.vocabulary)
    best_scores = row_sums(
        lattice.best[lattice.last][spans.ids], spans.offsets
    ).tolist()
    pieces, piece_offsets = lattice.best_paths()
    n_pieces = np.diff(piece_offsets)[spans.ids]
    best_ids = pieces[concat_ranges(piece_offsets[spans.ids], n_pieces)]
    id_offsets = lengths_to_offsets(n_pieces)

    margins = (lattice.best - lattice.second_best)[lattice.last][spans.ids]
    ambiguous_spans = _select_smallest_margins(margins, spans.offsets, n_best - 1)
    search = BackwardSearch(
        Lattice(model, spans.vocabulary.take(spans.ids[ambiguous_spans]))
    )
    id_ranges = np.column_stack(
        [id_offsets[ambiguous_spans], id_offsets[ambiguous_spans + 1]]
    ).tolist()
    ambiguous_offsets = np.searchsorted(ambiguous_spans, spans.offsets).tolist()
    text_offsets = id_offsets[spans.offsets].tolist()

    paths, scores, path_offsets = [], [], [0]
    for text_index, (first_span, stop_span) in enumerate(
        itertools.pairwise(ambiguous_offsets)
    ):
        for score_gap, replacements in itertools.islice(
            search.paths(first_span, stop_span), n_best
        ):
            parts, cursor = [], text_offsets[text_index]
            for (start, stop), replacement in zip(
                id_ranges[first_span:stop_span], replacements
            ):
                parts += [best_ids[cursor:start], replacement]
                cursor = stop
            paths.append(
                np.concatenate(
                    [*parts, best_ids[cursor : text_offsets[text_index + 1]]],
                    dtype=np.int32,
                )
            )
            scores.append((best_scores[text_index] - score_gap) * SCORE_UNIT)
        path_offsets.append(len(paths))

    ids = to_list_array(
        np.concatenate(paths), lengths_to_offsets([len(path) for path in paths])
    )
    return to_list_array(
        to_struct_array(score=np.array(scores), ids=ids), np.array(path_offsets)
    )


def _split_into_spans(model: SentencePieceModel, texts: pa.Array) -> WordBatch:
    texts = texts.fill_null("").cast(pa.string())
    data, offsets = to_utf8_bytes(
        pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
        )
    )
    values = np.frombuffer(data, np.uint8).astype(np.uint16)
    return split_into_words(
        data, offsets, ~model.may_join.take(256 * values[:-1] + values[1:])
    )


def _select_smallest_margins(
    margins: np.ndarray, offsets: np.ndarray, count: int
) -> np.ndarray:
    """Return the sorted indices of each text's ``count`` smallest margins, skipping spans with only one path."""
    selected = [np.zeros(0, np.int64)]
    for start, stop in itertools.pairwise(offsets.tolist()):
        text_margins = margins[start:stop]
        cutoff = (
            np.partition(text_margins, count)[count]
            if count < len(text_margins)
            else -_UNREACHABLE_SCORE
        )
        indices = np.flatnonzero(text_margins <= min(cutoff, -_UNREACHABLE_SCORE // 2))
        selected.append(
            start + indices[np.argsort(text_margins[indices], kind="stable")[:count]]
        )
    return np.sort(np.concatenate(selected))


def _split_at_span_boundaries(tail: tuple | None) -> list[list[int]]:
    pieces_by_span = [[]]
    while tail:
        piece, tail = tail
        if piece == _SPAN_BOUNDARY:
            pieces_by_span.append([])
        else:
            pieces_by_span[-1].append(piece)
    return pieces_by_span
