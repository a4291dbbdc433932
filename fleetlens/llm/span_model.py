"""A semi-Markov conditional random field (CRF) for span tagging (Sarawagi and Cohen, 2004).

Each line is segmented into single non-entity tokens, which score 0, and entities of up to `MAX_TOKENS` tokens.
Scoring an entity as a whole allows span-level features such as shape, digit count and checksum. Dynamic programming
jointly selects the boundaries and entity kinds with the highest total score.
"""

from __future__ import annotations

import re
import warnings
import zlib
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from fleetlens.llm.arrays import GOLDEN_GAMMA, bounds_of, mix64

MAX_TOKENS = 18
# Matches a digit, "@", "[at]" or "(at)". If every training span of a kind contains an anchor, only segments
# containing one are considered for that kind.
ANCHOR = r"[0-9@]|[\[(][Aa][Tt][\])]"

_TOKEN = re.compile(r"[^\W_]+|\S|\n")
_FEATURE_BITS = 18
_STARTS_PER_BATCH = 4096


class Span(NamedTuple):
    """An entity span, with end-exclusive offsets in code points."""

    kind: str
    start: int
    end: int


Example = tuple[str, Sequence[Span]]


def luhn_sum(digits: str) -> int:
    """Compute the Luhn checksum, which is a multiple of ten for a valid card number."""
    return sum(map(int, digits[::-2])) + sum(
        sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2]
    )


class Tokens:
    """A tokenised text, padded with line breaks, that provides features for its candidate segments."""

    def __init__(self, text: str) -> None:
        matches = list(_TOKEN.finditer(f"\n\n{text}\n\n"))
        self.starts, self.ends = (np.array([match.span() for match in matches]) - 2).T
        token_features = {
            token: _extract_token_features(token)
            for token in {match[0] for match in matches}
        }
        columns = np.array([token_features[match[0]] for match in matches]).T
        self._word, *self._shapes = columns[:4].astype(np.uint64)
        self._has_leading_zero, n_digits, luhn, shifted_luhn, *flags = columns[4:]
        self._spaced = np.append(True, self.starts[1:] > self.ends[:-1]).astype(
            np.uint64
        )

        anchors = np.searchsorted(
            self.ends, [match.start() for match in re.finditer(ANCHOR, text)], "right"
        )
        self._anchors = bounds_of(np.bincount(anchors, minlength=len(matches)))
        self._digits = bounds_of(n_digits)
        self._breaks, self._words, self._large, self._signs = map(bounds_of, flags)
        # Which digits Luhn doubles depends on where the span ends, so keep a prefix sum for each parity.
        self._luhn = np.stack(
            [
                bounds_of(np.where(self._digits[1:] % 2 == parity, luhn, shifted_luhn))
                for parity in (0, 1)
            ]
        )

    def __len__(self) -> int:
        return len(self.starts)

    def has_anchor(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        return self._anchors[end] > self._anchors[first]

    def segments(
        self, first_tokens: np.ndarray, allow_unanchored: bool
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the first token, exclusive end and hashed features of each segment starting at `first_tokens`.

        Segments must contain an anchor unless `allow_unanchored` is set.
        """
        indices = np.minimum(
            first_tokens[:, None] + np.arange(MAX_TOKENS), len(self) - 1
        )
        is_single_line = self._breaks[indices + 1] == self._breaks[first_tokens, None]
        is_valid = is_single_line & (
            allow_unanchored | self.has_anchor(first_tokens[:, None], indices + 1)
        )
        first = np.broadcast_to(first_tokens[:, None], is_valid.shape)[is_valid]
        end = indices[is_valid] + 1

        spacing = self._spaced[indices] * (np.arange(MAX_TOKENS) > 0)
        position_hashes = mix64(np.arange(1, MAX_TOKENS + 1, dtype=np.uint64))
        fine_shape, medium_shape, coarse_shape = (
            np.cumsum((2 * shape[indices] + spacing) * position_hashes, axis=1)[
                is_valid
            ]
            for shape in self._shapes
        )
        n_digits, n_words, has_large_number, n_symbols = (
            np.minimum(prefix_sum[end] - prefix_sum[first], cap)
            for prefix_sum, cap in (
                (self._digits, 24),
                (self._words, 4),
                (self._large, 1),
                (self._signs, 8),
            )
        )
        parity = self._digits[end] % 2
        passes_luhn = (
            (self._luhn[parity, end] - self._luhn[parity, first]) % 10 == 0
        ) & (n_digits >= 13)
        token_type = self._shapes[1]
        space_before = self._spaced
        templates = [
            (np.zeros_like(first),),
            (end - first,),
            (fine_shape, passes_luhn),
            (fine_shape, self._has_leading_zero[first]),
            (medium_shape,),
            (medium_shape, has_large_number),
            (medium_shape, n_digits, passes_luhn),
            (coarse_shape,),
            (n_digits, passes_luhn, n_words > 0),
            (n_digits, self._has_leading_zero[first], n_words > 0),
            (n_words, n_symbols),
            (token_type[first], token_type[end - 1]),
            (space_before[first], token_type[first - 1], token_type[first]),
            (space_before[first], space_before[first - 1], token_type[first - 2]),
            (space_before[end], token_type[end - 1], token_type[end]),
            (space_before[end], space_before[end + 1], token_type[end + 1]),
            (self._word[first - 1],),
            (self._word[first - 2], token_type[first - 1]),
        ]
        return (
            first,
            end,
            np.column_stack(
                [_hash_features(index, parts) for index, parts in enumerate(templates)]
            ),
        )


@dataclass(frozen=True)
class SpanModel:
    """CRF parameters: a weight per hashed feature and kind, and transition weights between adjacent entity kinds.

    The `unanchored` kinds require scoring all segments, which is much slower than scoring only anchored ones.
    """

    kinds: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray
    unanchored: tuple[str, ...] = ()

    @classmethod
    def fit(
        cls,
        examples: Sequence[Example],
        kinds: Sequence[str],
        epochs: int = 3,
        learning_rate: float = 0.5,
    ) -> SpanModel:
        """Maximise the likelihood of short labelled lines with AdaGrad. Warn if a span matches no candidate segment."""
        n_kinds = len(kinds)
        has_anchor = re.compile(ANCHOR).search
        unanchored = {
            kind
            for text, spans in examples
            for kind, start, end in spans
            if not has_anchor(text[start:end])
        }
        weights = np.zeros((1 << _FEATURE_BITS, n_kinds), np.float32)
        model = cls(
            tuple(kinds),
            weights,
            np.zeros((n_kinds, n_kinds)),
            tuple(kind for kind in kinds if kind in unanchored),
        )
        lattices = [
            _Lattice(examples[start : start + 32], model)
            for start in range(0, len(examples), 32)
        ]
        if n_skipped := sum(lattice.left_out for lattice in lattices):
            warnings.warn(
                f"Left out {n_skipped} spans that are not 1 to {MAX_TOKENS} whole tokens of one line"
            )
        weight_sq_sum = np.full_like(model.weights, 0.1)
        transition_sq_sum = np.full_like(model.transitions, 0.1)
        for lattice in lattices * epochs:
            weight_grad, transition_grad = lattice.gradient(model)
            weight_sq_sum[lattice.slots] += weight_grad**2
            model.weights[lattice.slots] += (
                learning_rate * weight_grad / np.sqrt(weight_sq_sum[lattice.slots])
            )
            transition_sq_sum += transition_grad**2
            model.transitions[:] += (
                learning_rate * transition_grad / np.sqrt(transition_sq_sum)
            )
        return model

    def scores(self, features: np.ndarray, has_anchor: np.ndarray) -> np.ndarray:
        scores = sum(
            self.weights.take(feature_ids, axis=0) for feature_ids in features.T
        )
        scores[
            np.ix_(~has_anchor, [kind not in self.unanchored for kind in self.kinds])
        ] = -np.inf
        return scores

    def tag(self, text: str) -> list[Span]:
        """Return the entities in the highest-scoring segmentation, from left to right."""
        tokens, candidates = Tokens(text), []
        # Prune segments that cannot outscore non-entity tokens even with the best transitions on both sides.
        min_score = -2 * self.transitions.max(initial=0)
        for start in range(0, len(tokens), _STARTS_PER_BATCH):
            first_tokens = np.arange(start, min(start + _STARTS_PER_BATCH, len(tokens)))
            first, end, features = tokens.segments(first_tokens, bool(self.unanchored))
            scores = self.scores(features, tokens.has_anchor(first, end))
            rows, kinds = np.nonzero(scores > min_score)
            candidates += zip(
                end[rows].tolist(),
                first[rows].tolist(),
                kinds.tolist(),
                scores[rows, kinds].tolist(),
            )
        best_segments = viterbi_decode(candidates, self.transitions)
        starts = tokens.starts.tolist()
        ends = tokens.ends.tolist()
        return [
            Span(self.kinds[kind], starts[first], ends[end - 1])
            for end, first, kind in best_segments
        ]


class _Path(NamedTuple):
    total: float
    segment: tuple[int, int, int] | None
    before: _Path | None


def viterbi_decode(
    candidates: list[tuple[int, int, int, float]], transitions: np.ndarray
) -> list[tuple[int, int, int]]:
    """Select the non-overlapping segments with the highest total score from (end, first, kind, score) candidates."""
    best_ends = [-1]
    best_paths = [_Path(0.0, None, None)]
    paths_by_end: dict[int, dict[int, _Path]] = {}
    for end, first, kind, score in sorted(candidates):
        prev_path = best_paths[bisect_left(best_ends, first) - 1]
        total = prev_path.total
        for prev_kind, adjacent_path in paths_by_end.get(first, {}).items():
            if adjacent_path.total + transitions[prev_kind, kind] > total:
                prev_path = adjacent_path
                total = adjacent_path.total + transitions[prev_kind, kind]
        path = _Path(total + score, (end, first, kind), prev_path)
        best_by_kind = paths_by_end.setdefault(end, {})
        if kind not in best_by_kind or path.total > best_by_kind[kind].total:
            best_by_kind[kind] = path
        if path.total > best_paths[-1].total:
            best_ends.append(end)
            best_paths.append(path)

    segments, path = [], best_paths[-1]
    while path.segment:
        segments.append(path.segment)
        path = path.before
    return segments[::-1]


class _Lattice:
    """All segmentations of a mini-batch, indexed by (first token, example, length - 1, kind).

    Training keeps all lattices in memory. To save space, indices are downcast, features are stored as indices into
    `slots`, and labels are stored only for the few segments that are entities.
    """

    def __init__(self, examples: Sequence[Example], model: SpanModel) -> None:
        tokens = Tokens("\n".join(text for text, _ in examples))
        kinds = model.kinds
        offsets = bounds_of([len(text) + 1 for text, _ in examples])
        bounds = np.searchsorted(tokens.starts, offsets)
        first, end, features = tokens.segments(
            np.arange(len(tokens)), bool(model.unanchored)
        )
        self._has_anchor = tokens.has_anchor(first, end)
        example_ids = np.searchsorted(bounds, first, "right") - 1
        self._cells = _downcast_indices(
            np.stack([first - bounds[example_ids], example_ids, end - first - 1])
        )
        self._shape = int(np.diff(bounds).max()), len(examples), MAX_TOKENS, len(kinds)
        self.slots, slot_indices = np.unique(features.ravel(), return_inverse=True)
        self._slot_numbers = _downcast_indices(slot_indices.reshape(features.shape))

        char_ranges = zip(tokens.starts[first].tolist(), tokens.ends[end - 1].tolist())
        row_by_range = {char_range: row for row, char_range in enumerate(char_ranges)}
        labels = {
            row: kinds.index(kind)
            for offset, (_, spans) in zip(offsets.tolist(), examples)
            for kind, start, stop in spans
            if (row := row_by_range.get((offset + start, offset + stop))) is not None
        }
        self.left_out = sum(len(set(spans)) for _, spans in examples) - len(labels)
        self._labelled = labels
        self._observed_pairs = np.zeros((len(kinds), len(kinds)))
        kind_by_end = {end[row]: kind for row, kind in labels.items()}
        for row, kind in labels.items():
            if first[row] in kind_by_end:
                self._observed_pairs[kind_by_end[first[row]], kind] += 1

    def gradient(self, model: SpanModel) -> tuple[np.ndarray, np.ndarray]:
        """Compute observed minus expected counts for `slots` and transitions using the forward-backward algorithm."""
        n_steps, n_examples, max_length, n_kinds = self._shape
        cells = tuple(self._cells.astype(np.intp))
        slot_indices = self._slot_numbers.astype(np.intp)
        potentials = np.zeros(self._shape)
        potentials[cells] = np.exp(
            model.scores(self.slots[slot_indices], self._has_anchor).astype(np.float64)
        )
        # Label 0 is a non-entity token, whose transition potential to every kind is 1.
        transition_potentials = np.vstack([np.ones(n_kinds), np.exp(model.transitions)])

        forward, backward = np.zeros((2, n_steps + max_length, n_examples, n_kinds + 1))
        forward[0, :, 0] = backward[n_steps] = 1
        incoming, outgoing = np.zeros((2, n_steps, n_examples, n_kinds))
        for pos in range(n_steps):
            forward[pos + 1, :, 0] = forward[pos].sum(axis=1)
            incoming[pos] = forward[pos] @ transition_potentials
            forward[pos + 1 : pos + 1 + max_length, :, 1:] += incoming[
                pos
            ] * potentials[pos].swapaxes(0, 1)
        for pos in reversed(range(n_steps)):
            outgoing[pos] = np.einsum(
                "elk,lek->ek",
                potentials[pos],
                backward[pos + 1 : pos + 1 + max_length, :, 1:],
            )
            backward[pos] = (
                backward[pos + 1, :, :1] + outgoing[pos] @ transition_potentials.T
            )

        (pos, example_ids, length_indices), normalisers = cells, backward[0, :, :1]
        expected = (
            incoming[pos, example_ids]
            * potentials[cells]
            * backward[pos + length_indices + 1, example_ids, 1:]
        )
        observed = np.zeros_like(expected)
        observed[list(self._labelled), list(self._labelled.values())] = 1
        errors = np.repeat(
            (observed - expected / normalisers[example_ids]).T,
            slot_indices.shape[1],
            axis=1,
        )
        weight_grad = np.column_stack(
            [
                np.bincount(slot_indices.ravel(), error, len(self.slots))
                for error in errors
            ]
        )
        expected_pairs = (
            np.einsum("tej,tek->jk", forward[:n_steps, :, 1:] / normalisers, outgoing)
            * transition_potentials[1:]
        )
        return weight_grad, self._observed_pairs - expected_pairs


def _downcast_indices(indices: np.ndarray) -> np.ndarray:
    return indices.astype(np.min_scalar_type(indices.max(initial=0)))


def _extract_token_features(token: str) -> tuple[int, ...]:
    """Return hashes of the word and its shape at three granularities, followed by its counts, Luhn sums and flags."""
    word = token.lower()
    is_number = token.isascii() and token.isdigit()
    if not token.isalnum() or word in ("at", "dot"):
        shapes = word, word, word
    elif is_number:
        shapes = f"number {min(len(token), 20)}", "number", "run"
    else:
        shapes = (
            ("word", "word", "run")
            if token.isalpha()
            else (f"code {min(len(token), 5)}", "code", "run")
        )
    digits = token[:32] if is_number else ""
    return (
        *(zlib.crc32(feature.encode()) for feature in (word, *shapes)),
        digits.startswith("0"),
        len(digits),
        luhn_sum(digits),
        luhn_sum(f"{digits}0"),
        token == "\n",
        token.isalpha(),
        int(digits or 0) > 255,
        not token.isalnum(),
    )


def _hash_features(template_id: int, parts: Sequence[np.ndarray]) -> np.ndarray:
    hashes = np.full(len(parts[0]), template_id + 1, np.uint64)
    for part in parts:
        hashes = hashes * GOLDEN_GAMMA + part.astype(np.uint64)
    return (mix64(hashes) >> np.uint64(64 - _FEATURE_BITS)).astype(np.int32)
