"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE produces.

Transitions are labelled with tokens. Construction starts from a single state with a self-loop for
every byte, then applies each merge ``left + right`` in order (Berglund, Martens and van der Merwe,
"Constructing a BPE Tokenization DFA", 2024):

1. For each path ``left``, ``right``, add a direct ``left + right`` transition to the same target.
2. Redirect ``left`` transitions to a new copy of their target state with no ``right`` transition.

All transitions with the same label share a target state, and each string matches exactly one path.
Encoding a word finds that path; decoding concatenates the labels along it.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence

import numpy as np

from shelfcast.llm.arrays import offsets_from_sizes

_PAGE_BITS = 1024

# Maximum word length for vectorized encoding. The few longer words are encoded one at a time.
_LOCKSTEP_BYTES = 256


class _TransitionTable:
    """Paged bitmaps of each state's missing transitions. Pages are shared copy-on-write."""

    def __init__(self, n_columns: int):
        self.rows = [[0] * (n_columns // _PAGE_BITS + 1)]
        self.pages = [0]

    def lacks(self, state: int, column: int) -> bool:
        page, bit = divmod(column, _PAGE_BITS)
        return bool(self.pages[self.rows[state][page]] >> bit & 1)

    def copy_without(self, state: int, start: int, end: int) -> int:
        """Copy ``state`` without the transitions in columns [start, end) and return the new id."""
        row = list(self.rows[state])
        for page in range(start // _PAGE_BITS, (end - 1) // _PAGE_BITS + 1):
            low = max(start - page * _PAGE_BITS, 0)
            high = min(end - page * _PAGE_BITS, _PAGE_BITS)
            self.pages.append(self.pages[row[page]] | (1 << high) - (1 << low))
            row[page] = len(self.pages) - 1
        self.rows.append(row)
        return len(self.rows) - 1

    def as_arrays(self) -> tuple[np.ndarray, np.ndarray]:
        bitmap = b"".join(
            page.to_bytes(_PAGE_BITS // 8, "little") for page in self.pages
        )
        pages = np.frombuffer(bitmap, np.uint8).reshape(len(self.pages), -1)
        return np.array(self.rows, np.int32), pages


class _LabelMatcher:
    """Table-driven Aho-Corasick matcher that finds the labels ending at the current byte.

    ``longest[node]`` is the longest matching label, and ``shorter[label]`` is the next longest.
    """

    def __init__(self, labels: Mapping[bytes, int], n_labels: int):
        prefixes = {label[:end] for label in labels for end in range(len(label) + 1)}
        prefixes = sorted(prefixes, key=len)
        children = defaultdict(list)
        for node, prefix in enumerate(prefixes[1:], 1):
            children[prefix[:-1]].append((*divmod(prefix[-1], 16), node))

        rows, pages = [], [[0] * 16]
        failure_links = [0] * len(prefixes)
        longest = [0] * len(prefixes)
        shorter = [0] * n_labels
        for node, prefix in enumerate(prefixes):
            failure_row = rows[failure_links[node]] if node else [0] * 16
            row = list(failure_row)
            for high_nibble, low_nibble, child in children.pop(prefix, ()):
                failure_links[child] = pages[failure_row[high_nibble]][low_nibble]
                if row[high_nibble] == failure_row[high_nibble]:
                    pages.append(list(pages[row[high_nibble]]))
                    row[high_nibble] = len(pages) - 1
                pages[row[high_nibble]][low_nibble] = child
            rows.append(row)
            longest[node] = labels.get(prefix, longest[failure_links[node]])
            if prefix in labels:
                shorter[labels[prefix]] = longest[failure_links[node]]
        self._rows = np.array(rows, np.int32)
        self._pages = np.array(pages, np.int32)
        self.longest = np.array(longest, np.int32)
        self.shorter = np.array(shorter, np.int32)

    def step(self, node, byte):
        return self._pages[self._rows[node, byte >> 4], byte & 15]


class TokenAutomaton:
    """Tokenization DFA built from a byte-level ``vocabulary`` and ``merges`` in priority order."""

    def __init__(
        self, vocabulary: Mapping[bytes, int], merges: Sequence[tuple[bytes, bytes]]
    ):
        n_labels = max(vocabulary.values()) + 1
        alphabet = [vocabulary[bytes([byte])] for byte in range(256)]
        merge_rules = [
            (vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges
        ]

        # Assign each label a contiguous column range: its own column, then those of the labels that
        # extend it in later merges. Removing the range also removes those future transitions.
        width = [1] * n_labels
        for left, _, merged in reversed(merge_rules):
            width[left] += width[merged]
        column_offsets = offsets_from_sizes(
            [width[label] for label in alphabet]
        ).tolist()
        start = dict(zip(alphabet, column_offsets))
        end = dict(zip(alphabet, column_offsets[1:]))

        transitions = _TransitionTable(column_offsets[-1])
        target = dict.fromkeys(alphabet, 0)
        for left, right, merged in merge_rules:
            if merged in start or left not in start or right not in start:
                raise ValueError(
                    "Each merge must make a new token out of two earlier ones."
                )
            if (
                left in target
                and right in target
                and not transitions.lacks(target[left], start[right])
            ):
                target[merged] = target[right]
                target[left] = transitions.copy_without(
                    target[left], start[right], end[right]
                )
            start[merged], end[merged] = end[left] - width[merged], end[left]
            end[left] = start[merged]

        def to_lookup_array(values: Mapping[int, int]) -> np.ndarray:
            return np.array(
                [values.get(label, 0) for label in range(n_labels)], np.int32
            )

        self._rows, self._pages = transitions.as_arrays()
        self._column = to_lookup_array(start)
        self._target = to_lookup_array(target)
        self._length = to_lookup_array(
            {label: len(token) for token, label in vocabulary.items()}
        )
        reachable_labels = {
            token: label for token, label in vocabulary.items() if label in target
        }
        self._matcher = _LabelMatcher(reachable_labels, n_labels)

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty words, returning flat token ids and per-word offsets into them."""
        # For each byte, track the DFA state for the word prefix before it, and the last label on
        # the path for the prefix that includes it.
        state, last_label = np.zeros((2, len(data)), np.int32)
        is_token_end = np.zeros(len(data), bool)
        first_indices = offsets[:-1]
        last_indices = offsets[1:] - 1
        is_long = last_indices - first_indices >= _LOCKSTEP_BYTES
        self._walk_all(
            data,
            first_indices[~is_long],
            last_indices[~is_long],
            state,
            last_label,
            is_token_end,
        )
        for first, last in zip(
            first_indices[is_long].tolist(), last_indices[is_long].tolist()
        ):
            self._walk_one(data, first, last, state, last_label, is_token_end)
        token_ends = np.flatnonzero(is_token_end)
        return last_label[token_ends], np.searchsorted(token_ends, offsets)

    def _lacks_arc(self, state, label):
        column = self._column[label]
        page = self._rows[state, column // _PAGE_BITS]
        return (
            self._pages[page, (column & _PAGE_BITS - 1) >> 3] >> (column & 7) & 1 != 0
        )

    def _walk_all(
        self, data, first_indices, last_indices, state, last_label, is_token_end
    ) -> None:
        pos = first_indices
        last = last_indices
        node = np.zeros(len(first_indices), np.int32)
        while pos.size:
            node = self._matcher.step(node, data[pos])
            pending, label = pos, self._matcher.longest[node]
            while pending.size:
                last_label[pending] = label
                is_rejected = self._lacks_arc(
                    state[pending + 1 - self._length[label]], label
                )
                pending = pending[is_rejected]
                label = self._matcher.shorter[label[is_rejected]]
            has_next = pos < last
            pos = pos[has_next] + 1
            last = last[has_next]
            node = node[has_next]
            state[pos] = self._target[last_label[pos - 1]]

        pos, first = last_indices, first_indices
        while pos.size:
            is_token_end[pos] = True
            pos = pos - self._length[last_label[pos]]
            pos, first = pos[pos >= first], first[pos >= first]

    def _walk_one(
        self, data, first: int, last: int, state, last_label, is_token_end
    ) -> None:
        node = current_state = 0
        for pos, byte in enumerate(data[first : last + 1].tobytes(), first):
            state[pos] = current_state
            node = self._matcher.step(node, byte)
            label = self._matcher.longest[node]
            while self._lacks_arc(state[pos + 1 - self._length[label]], label):
                label = self._matcher.shorter[label]
            last_label[pos], current_state = label, self._target[label]

        while last >= first:
            is_token_end[last] = True
            last -= self._length[last_label[last]]
