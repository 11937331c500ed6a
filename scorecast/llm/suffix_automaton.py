"""A suffix automaton for vectorized longest-match parsing of many byte strings."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

# Pads a lane past the end of its text. This byte never occurs in UTF-8.
PADDING = 0xFF


@dataclass(frozen=True)
class SuffixAutomaton:
    """Accepts exactly the substrings of a reference text, using fewer than two states and three edges per byte."""

    reference_length: int
    edges: np.ndarray

    @classmethod
    def of(cls, reference: bytes) -> "SuffixAutomaton":
        """Build the automaton online, byte by byte (Blumer et al., 1985). ``edges`` rows are (state, byte, target)."""
        transitions: list[dict[int, int]] = [{}]
        suffix_links, max_lengths, last = [-1], [0], 0
        for byte in reference:
            state, last = last, len(transitions)
            transitions.append({})
            suffix_links.append(0)
            max_lengths.append(max_lengths[state] + 1)
            while state >= 0 and byte not in transitions[state]:
                transitions[state][byte] = last
                state = suffix_links[state]
            if state < 0:
                continue
            target = suffix_links[last] = transitions[state][byte]
            if max_lengths[target] > max_lengths[state] + 1:
                clone = len(transitions)
                transitions.append(dict(transitions[target]))
                suffix_links.append(suffix_links[target])
                max_lengths.append(max_lengths[state] + 1)
                suffix_links[target] = suffix_links[last] = clone
                while state >= 0 and transitions[state].get(byte) == target:
                    transitions[state][byte] = clone
                    state = suffix_links[state]
        edges = [
            (state, byte, target)
            for state, outgoing in enumerate(transitions)
            for byte, target in outgoing.items()
        ]
        return cls(len(reference), np.array(edges, np.int32).reshape(-1, 3))

    def count_phrases(self, lanes: np.ndarray) -> np.ndarray:
        """Count the phrases in each column (lane) of a byte matrix.

        A phrase is the longest match in the reference from the current position, or a single unmatched byte.
        """
        byte_to_column, transitions = self._parser
        phrase_counts = np.zeros(lanes.shape[1], np.int32)
        state = np.zeros(lanes.shape[1], np.int32)
        for row in lanes:
            state += byte_to_column.take(row)
            state = transitions.take(state)
            phrase_counts += state & 1
            state >>= 1
        return phrase_counts

    @cached_property
    def _parser(self) -> tuple[np.ndarray, np.ndarray]:
        """The byte-to-column mapping and a dense transition table in which a mismatch restarts at the root.

        Each entry packs the next state's row offset with a flag in the lowest bit that marks the start of a phrase.
        """
        states, symbols, targets = self.edges.T
        alphabet = np.unique(symbols)
        width = len(alphabet) + 2
        byte_to_column = np.ones(256, np.int32)
        byte_to_column[alphabet], byte_to_column[PADDING] = np.arange(2, width), 0
        from_root = states == 0
        restart_row = np.ones(width, np.int32)
        restart_row[byte_to_column[symbols[from_root]]] += (
            targets[from_root] * width << 1
        )
        restart_row[byte_to_column[PADDING]] = 0
        transitions = np.tile(restart_row, (targets.max(initial=0) + 1, 1))
        transitions[states[~from_root], byte_to_column[symbols[~from_root]]] = (
            targets[~from_root] * width << 1
        )
        return byte_to_column, transitions.ravel()
