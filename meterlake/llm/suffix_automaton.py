"""Greedy longest-match parsing of texts against a sample text, using a suffix automaton."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Below this many active texts, a scalar loop is faster than a vectorised step.
_MIN_LANES = 24


@dataclass(frozen=True)
class SuffixAutomaton:
    """The minimal automaton that recognises every substring of a sample (Blumer et al., 1985).

    It has fewer than two states and three ``edges`` (state, byte, next state) per sample byte.
    """

    sample_bytes: int
    states: int
    edges: np.ndarray

    @classmethod
    def of(cls, sample: bytes) -> SuffixAutomaton:
        transitions: list[dict[int, int]] = [{}]
        suffix_link, max_len, last = [-1], [0], 0

        def add_state(outgoing: dict[int, int], link: int, length: int) -> int:
            transitions.append(outgoing)
            suffix_link.append(link)
            max_len.append(length)
            return len(transitions) - 1

        for byte in sample:
            state, last = last, add_state({}, 0, max_len[last] + 1)
            while state >= 0 and byte not in transitions[state]:
                transitions[state][byte] = last
                state = suffix_link[state]
            if state < 0:
                continue
            target = suffix_link[last] = transitions[state][byte]
            if max_len[target] > max_len[state] + 1:
                clone = add_state(
                    dict(transitions[target]), suffix_link[target], max_len[state] + 1
                )
                suffix_link[target] = suffix_link[last] = clone
                while state >= 0 and transitions[state][byte] == target:
                    transitions[state][byte] = clone
                    state = suffix_link[state]

        edges = [
            (state, *edge)
            for state, out in enumerate(transitions)
            for edge in out.items()
        ]
        return cls(
            len(sample), len(transitions), np.array(edges, np.int32).reshape(-1, 3)
        )

    def count_phrases(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Count the phrases in the greedy longest-match parse of each text.

        A byte missing from the sample counts as its own phrase. Texts are processed in lockstep,
        one byte per step.
        """
        table, byte_to_symbol, start = self._table()
        symbols = byte_to_symbol[data]
        order = np.argsort(-np.diff(offsets), kind="stable")
        starts = offsets[order]
        lengths = np.diff(offsets)[order].tolist()
        states = np.full(len(order), start, np.int32)
        phrase_counts = np.zeros(len(order), np.int32)

        consumed = 0
        for n_lanes in range(len(order), _MIN_LANES, -1):
            offset = starts[:n_lanes]
            state = states[:n_lanes]
            count = phrase_counts[:n_lanes]
            for step in range(consumed, lengths[n_lanes - 1]):
                entry = table.take(state + symbols[step:].take(offset))
                count += entry & 1
                np.right_shift(entry, 1, out=state)
            consumed = lengths[n_lanes - 1]

        entries = memoryview(table)
        for lane, (offset, length) in enumerate(zip(starts[:_MIN_LANES], lengths)):
            entry, count = int(states[lane]) << 1, 0
            for symbol in symbols[offset + consumed : offset + length].tobytes():
                entry = entries[(entry >> 1) + symbol]
                count += entry & 1
            phrase_counts[lane] += count
        return phrase_counts[np.argsort(order)]

    def _table(self) -> tuple[np.ndarray, np.ndarray, int]:
        """Return a dense transition table, the byte-to-column mapping and the start row's offset.

        Each entry is twice the offset of the next row, plus one if a new phrase begins. The last
        row has no edges of its own, so every transition from it begins a phrase.
        """
        source, byte, target = self.edges.T
        alphabet = np.unique(byte)
        byte_to_symbol = np.full(256, min(len(alphabet), 255), np.uint8)
        byte_to_symbol[alphabet] = np.arange(len(alphabet))
        width = len(alphabet) + 1
        no_match_offset = self.states * width

        restart_offsets = np.full(width, no_match_offset, np.int32)
        restart_offsets[byte_to_symbol[byte[source == 0]]] = target[source == 0] * width
        table = np.tile(2 * restart_offsets + 1, self.states + 1)
        table[source * width + byte_to_symbol[byte]] = 2 * target * width
        return table, byte_to_symbol, no_match_offset
