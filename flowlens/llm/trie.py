"""A double-array trie (Aoe, 1989) with vectorized NumPy traversal from many text positions at once."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby

import numpy as np

_ALPHABET_SIZE = 256
_ROOT = 0


@dataclass(frozen=True)
class DoubleArrayTrie:
    """Maps byte strings to integer values.

    State ``s`` has a transition on byte ``b`` to ``t = base[s] + b`` if and only if ``check[t] == s``. ``value[t]``
    is the key's value at a terminal state, and -1 otherwise.
    """

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, entries: Mapping[bytes, int]) -> "DoubleArrayTrie":
        """Builds a trie, giving each state the first base where all its transitions fit. Keys must be non-empty."""
        base, check, value = {}, {}, {}
        occupied = bytearray([1] * _ALPHABET_SIZE)
        # States with many transitions are harder to place, so track a separate search position per fan-out.
        resume_at: dict[int, int] = {}
        stack = [(_ROOT, 0, sorted(entries))]
        while stack:
            state, depth, keys = stack.pop()
            if keys and len(keys[0]) == depth:
                value[state], keys = entries[keys[0]], keys[1:]
            children = {
                byte: list(group)
                for byte, group in groupby(keys, key=lambda key: key[depth])
            }
            if not children:
                continue
            min_byte, slot = min(children), resume_at.get(len(children), 0)
            while True:
                occupied.extend(
                    bytes(
                        max(
                            0,
                            slot + 3 * _ALPHABET_SIZE - len(occupied),
                            _ALPHABET_SIZE * any(occupied[-_ALPHABET_SIZE:]),
                        )
                    )
                )
                slot = occupied.find(0, slot + 1)
                if not any(occupied[slot - min_byte + byte] for byte in children):
                    break
            base[state], resume_at[len(children)] = slot - min_byte, slot
            for byte, group in children.items():
                occupied[base[state] + byte], check[base[state] + byte] = 1, state
                stack.append((base[state] + byte, depth + 1, group))

        def to_dense_array(slots: Mapping[int, int], fill_value: int) -> np.ndarray:
            array = np.full(len(occupied) + _ALPHABET_SIZE, fill_value, np.int32)
            array[list(slots)] = list(slots.values())
            return array

        return cls(
            to_dense_array(base, 0),
            to_dense_array(check, -1),
            to_dense_array(value, -1),
        )

    def matches(
        self, text: np.ndarray, limits: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yields each length from 1 up, with the start positions and values of the matching keys of that length.

        Args:
            text: The text as an array of bytes.
            limits: The maximum end offset of a match starting at each position.
        """
        starts = np.arange(len(text))
        states = np.full(len(text), _ROOT)
        length = 0
        while len(starts):
            next_states = self.base[states] + text[starts + length]
            has_transition = self.check[next_states] == states
            starts = starts[has_transition]
            states = next_states[has_transition]
            length = length + 1
            values = self.value[states]
            yield length, starts[values >= 0], values[values >= 0]
            in_bounds = starts + length < limits[starts]
            starts = starts[in_bounds]
            states = states[in_bounds]
