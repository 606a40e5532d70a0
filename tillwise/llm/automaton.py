"""Cross-parsing with suffix automata: greedily split a text, left to right, into the longest phrases in a reference."""

from collections.abc import Sequence

import numpy as np

from tillwise.llm import ragged

# Texts are split into blocks of this size so that parsing is vectorised across all blocks, one byte per step.
BLOCK_BYTES = 1024
# A table entry packs a transition's target state (high bits) and input byte (low bits). 256 marks an empty slot.
_BYTE_BITS, _FREE = 9, 256


def build_suffix_automaton(reference: bytes) -> list[dict[int, int]]:
    """Return the transitions of the suffix automaton (Blumer et al., 1985), whose paths from state 0 are the substrings."""
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0

    def add_state(
        state_transitions: dict[int, int], suffix_link: int, length: int
    ) -> int:
        transitions.append(state_transitions)
        suffix_links.append(suffix_link)
        lengths.append(length)
        return len(transitions) - 1

    for symbol in reference:
        state = last
        last = add_state({}, 0, lengths[last] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = transitions[state][symbol]
        if lengths[target] > lengths[state] + 1:
            suffix_links[last] = suffix_links[target] = add_state(
                dict(transitions[target]), suffix_links[target], lengths[state] + 1
            )
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = suffix_links[last]
                state = suffix_links[state]
    return transitions


def _compute_row_displacements(transitions: Sequence[dict[int, int]]) -> list[int]:
    """Assign each state's row a distinct table offset so that no transitions collide (Tarjan and Yao, 1979)."""
    displacements, occupied, offset = [], set(), 0
    for row in transitions:
        while any(offset + byte in occupied for byte in row):
            offset += 1
        occupied.update(offset + byte for byte in row)
        displacements.append(offset)
        offset += 1
    return displacements


class TextBlocks:
    """A batch of texts split into blocks. `columns[i]` holds byte i of every block that has one, longest block first."""

    def __init__(
        self, data: np.ndarray, offsets: np.ndarray, block_bytes: int = BLOCK_BYTES
    ):
        blocks_per_text = -(-np.diff(offsets) // block_bytes)
        text_idx, block_idx = ragged.expand_ranges(
            np.zeros_like(blocks_per_text), blocks_per_text
        )
        self.data = data
        self.offsets = ragged.counts_to_offsets(blocks_per_text)
        self.continues = np.append(block_idx > 0, False)
        self.starts = offsets[text_idx] + block_idx * block_bytes
        self.stops = np.minimum(offsets[text_idx + 1], self.starts + block_bytes)
        longest_first = np.argsort(self.starts - self.stops, kind="stable")
        self.rank, starts = np.argsort(longest_first), self.starts[longest_first]
        active_counts = (
            len(starts) - np.cumsum(np.bincount(self.stops - self.starts))[:-1]
        )
        self.columns = [
            data[step:].take(starts[:count]) for step, count in enumerate(active_counts)
        ]


class SuffixAutomaton:
    """Suffix automaton of one reference, stored in about 15 bytes per reference byte regardless of alphabet size.

    The transition table uses row displacement compression: sparse rows are interleaved, and a state's ID is the offset
    of its row. Each entry stores its input byte as a check value to distinguish it from entries of other rows.
    """

    def __init__(self, reference: bytes):
        # Parsing starts in a state with no transitions. Bytes missing from the reference also lead to this state.
        transitions = [*build_suffix_automaton(reference), {}]
        displacements = _compute_row_displacements(transitions)
        entries = [_FREE] * (displacements[-1] + 256)
        for offset, row in zip(displacements, transitions):
            for byte, target in row.items():
                entries[offset + byte] = displacements[target] << _BYTE_BITS | byte
        dtype = np.int32 if len(entries) << _BYTE_BITS < 2**31 else np.int64
        self.table = np.array(entries, dtype)
        self._start = displacements[-1]
        self._after_first_byte = np.array(
            [displacements[transitions[0].get(byte, -1)] for byte in range(256)], dtype
        )

    def _step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next states and a mask of where a new phrase starts."""
        entries = self.table.take(states + symbols)
        is_new_phrase = (entries & (2**_BYTE_BITS - 1)) != symbols
        entries >>= _BYTE_BITS
        return (
            entries + is_new_phrase * (self._after_first_byte.take(symbols) - entries),
            is_new_phrase,
        )

    def _read(self, state: int, block: bytes) -> tuple[int, int]:
        """Parse one block and return the final state and the number of phrases that start in it."""
        table, n_phrases = memoryview(self.table), 0
        for byte in block:
            state, expected = divmod(table[state + byte], 2**_BYTE_BITS)
            if expected != byte:
                state = int(self._after_first_byte[byte])
                n_phrases = n_phrases + 1
        return state, n_phrases

    def _carry_over(
        self, blocks: TextBlocks, end_states: np.ndarray, counts: np.ndarray
    ) -> None:
        """Correct the counts of independently parsed blocks in place, as if each resumed from the previous block's state.

        The independent and resumed parses usually converge quickly, and only the bytes up to that point are re-read. If
        they never converge, as in a long repetition, the subsequent blocks are parsed sequentially.
        """
        active_blocks = np.flatnonzero(blocks.continues)
        unconverged = {}
        positions = blocks.starts[active_blocks]
        state_pairs = np.stack(
            [np.full_like(active_blocks, self._start), end_states[active_blocks - 1]]
        )
        while len(active_blocks):
            state_pairs, (independent_starts, resumed_starts) = self._step(
                state_pairs, blocks.data[positions]
            )
            counts[active_blocks] += (
                resumed_starts.astype(counts.dtype) - independent_starts
            )
            differs = state_pairs[0] != state_pairs[1]
            at_end = positions + 1 == blocks.stops[active_blocks]
            unconverged.update(
                zip(
                    active_blocks[differs & at_end].tolist(),
                    state_pairs[1, differs & at_end].tolist(),
                )
            )
            is_active = differs & ~at_end
            active_blocks = active_blocks[is_active]
            positions = positions[is_active] + 1
            state_pairs = state_pairs[:, is_active]
        block = -1
        for first_block, state in sorted(unconverged.items()):
            if first_block > block:
                block = first_block
                while state != end_states[block] and blocks.continues[block + 1]:
                    block += 1
                    block_data = blocks.data[
                        blocks.starts[block] : blocks.stops[block]
                    ].tobytes()
                    state, counts[block] = self._read(state, block_data)

    def phrase_counts(self, blocks: TextBlocks) -> np.ndarray:
        """Return the number of phrases in each text. The result is independent of the block size."""
        states = np.full(len(blocks.starts), self._start, self.table.dtype)
        counts = np.zeros_like(states)
        for column in blocks.columns:
            states[: len(column)], is_new_phrase = self._step(
                states[: len(column)], column
            )
            counts[: len(column)] += is_new_phrase
        counts = counts[blocks.rank]
        self._carry_over(blocks, states[blocks.rank], counts)
        return ragged.row_sums(counts, blocks.offsets)
