r"""Pre-tokenize text for byte pair encoding (BPE) without a regular expression.

The pre-tokens, or pieces, are the matches of the standard byte-level split pattern:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point gets a character class that encodes the pattern's limited lookahead, reducing the
pattern to a finite automaton. Each class is a state transition function, and function composition
is associative, so a parallel prefix scan computes the state before every code point at once.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc

from casemart.llm.batches import to_binary_array, to_code_points

# Character classes. LAST_BLANK and LAST_SPACE precede a non-whitespace character. APOSTROPHE_1 and
# APOSTROPHE_2 precede a one-letter and a two-letter contraction suffix, respectively.
LETTER, DIGIT, SYMBOL, BLANK, LAST_BLANK, LAST_SPACE, APOSTROPHE_1, APOSTROPHE_2 = (
    range(8)
)

# Automaton states, named for what the current piece can still accept.
NOTHING, LETTERS, DIGITS, SYMBOLS, BLANKS, ANY_RUN, ONE_LETTER, TWO_LETTERS = range(8)

# English contraction suffixes.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# The code points with the Unicode property White_Space.
WHITE_SPACE = (
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)


@dataclass(frozen=True)
class PreTokenizer:
    """The automaton's lookup tables. A class id is also the id of its transition function."""

    classes: np.ndarray
    begins_piece: np.ndarray
    composed: np.ndarray
    final_state: np.ndarray
    reset: int

    def piece_offsets(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of all pieces of the UTF-8 texts in `data` at `offsets`."""
        if not len(data):
            return np.zeros(1, np.int64)
        char_offsets = np.flatnonzero((data & 0xC0) != 0x80)
        last_indices = np.searchsorted(char_offsets, offsets[offsets > 0]) - 1
        classes = self._classify(to_code_points(data.tobytes().decode()), last_indices)
        transitions = classes.copy()
        transitions[last_indices] = self.reset
        prev_states = np.roll(self.final_state.take(self._scan(transitions)), 1)
        is_piece_start = self.begins_piece.take(
            prev_states * np.uint8(len(self.begins_piece)) + classes
        )
        return np.append(char_offsets.take(np.flatnonzero(is_piece_start)), len(data))

    def _classify(
        self, code_points: np.ndarray, last_indices: np.ndarray
    ) -> np.ndarray:
        """Return the class of each code point. Lookahead never crosses a text boundary."""
        classes = self.classes.take(code_points)
        has_next = np.ones(len(code_points), bool)
        has_next[last_indices] = False

        is_blank = classes == BLANK
        is_last_blank = is_blank & has_next & ~np.roll(is_blank, -1)
        classes += is_last_blank * np.uint8(LAST_BLANK - BLANK)
        classes += (is_last_blank & (code_points == ord(" "))) * np.uint8(
            LAST_SPACE - LAST_BLANK
        )

        apostrophes = np.flatnonzero(code_points == ord("'"))
        for suffix in CONTRACTIONS:
            positions = apostrophes
            for letter in suffix:
                positions = positions[has_next[positions]] + 1
                positions = positions[code_points[positions] == ord(letter)]
            classes[positions - len(suffix)] = (
                APOSTROPHE_1 if len(suffix) == 1 else APOSTROPHE_2
            )
        return classes

    def _scan(self, transitions: np.ndarray) -> np.ndarray:
        """Run an inclusive prefix scan: compose adjacent pairs, recurse, then fill even indices."""
        if len(transitions) < 2:
            return transitions
        pair_prefixes = self._scan(self._compose(transitions[:-1:2], transitions[1::2]))
        prefixes = transitions.copy()
        prefixes[1::2] = pair_prefixes
        prefixes[2::2] = self._compose(
            pair_prefixes[: (len(transitions) - 1) // 2], transitions[2::2]
        )
        return prefixes

    def _compose(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self.composed.take(first * np.uint16(len(self.composed)) + second)


def build_pretokenizer() -> PreTokenizer:
    """Build lookup tables for the automaton and all compositions of its transition functions."""
    transition_table = np.array(
        [
            [_transition(state, char_class) for char_class in range(8)]
            for state in range(8)
        ]
    )
    transitions = [*map(tuple, transition_table[:, :, 0].T), (NOTHING,) * 8]
    base_transitions = list(transitions)
    for first in transitions:
        for second in base_transitions:
            if _compose_transitions(first, second) not in transitions:
                transitions.append(_compose_transitions(first, second))
    composed = [
        [
            transitions.index(_compose_transitions(first, second))
            for second in transitions
        ]
        for first in transitions
    ]
    return PreTokenizer(
        classes=_code_point_classes(),
        begins_piece=transition_table[:, :, 1].astype(bool),
        composed=np.array(composed, np.uint8),
        final_state=np.array(
            [transition[NOTHING] for transition in transitions], np.uint8
        ),
        reset=len(base_transitions) - 1,
    )


def _compose_transitions(first: tuple, second: tuple) -> tuple:
    return tuple(second[state] for state in first)


def _transition(state: int, char_class: int) -> tuple[int, bool]:
    """Return the next state and whether a code point of this class starts a new piece."""
    if char_class == LETTER and state in (ONE_LETTER, TWO_LETTERS):
        return (ONE_LETTER if state == TWO_LETTERS else NOTHING), False
    if char_class in (APOSTROPHE_1, APOSTROPHE_2) and state not in (SYMBOLS, ANY_RUN):
        return (ONE_LETTER if char_class == APOSTROPHE_1 else TWO_LETTERS), True
    if char_class == BLANK:
        return BLANKS, state != BLANKS
    if char_class in (LAST_BLANK, LAST_SPACE):
        return (ANY_RUN if char_class == LAST_SPACE else NOTHING), True
    next_state = {LETTER: LETTERS, DIGIT: DIGITS}.get(char_class, SYMBOLS)
    return next_state, state not in (next_state, ANY_RUN)


def _code_point_classes() -> np.ndarray:
    """Classify every code point using Arrow's Unicode tables, which are newer than Python's."""
    code_points = np.r_[0:0xD800, 0xE000:0x110000].astype("<u4")
    data = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    offsets = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    characters = to_binary_array(data, offsets).cast("string")
    classes = np.full(0x110000, SYMBOL, np.uint8)
    classes[code_points[np.asarray(pc.utf8_is_alpha(characters))]] = LETTER
    classes[code_points[np.asarray(pc.utf8_is_numeric(characters))]] = DIGIT
    classes[list(WHITE_SPACE)] = BLANK
    return classes
