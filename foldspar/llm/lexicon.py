"""Fuzzy term matching using a trie and Levenshtein automata.

A word's automaton has one bit vector per edit count: bit ``i`` of vector ``e`` is set if the input
read so far is within ``e`` edits of the word's first ``i`` characters. The automaton and the trie
are traversed together, and a branch is pruned when no active states remain. All words in a batch
are processed together, one trie level at a time. Transposing two adjacent characters counts as one
edit, as in Schulz and Mihov's automata with transpositions.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from foldspar.llm.arrays import lengths_to_offsets, spread

MAX_TERM_LENGTH = 29

# Minimum term length for each allowed edit; shorter terms would give too many false positives.
_EDIT_LENGTH_THRESHOLDS = (5, 8)
MAX_EDITS = len(_EDIT_LENGTH_THRESHOLDS)
_TRAVERSAL_BATCH_SIZE = 1024


def allowed_edits(term: str) -> int:
    return sum(len(term) >= min_length for min_length in _EDIT_LENGTH_THRESHOLDS)


class Trie:
    """An array-backed trie, ordered by depth and then by prefix so that siblings are contiguous."""

    def __init__(self, terms: Sequence[str]):
        if not all(0 < len(term) <= MAX_TERM_LENGTH for term in terms):
            raise ValueError(f"a term must have 1 to {MAX_TERM_LENGTH} letters")
        prefixes = {term[:end] for term in terms for end in range(len(term) + 1)} | {""}
        nodes = {
            prefix: i for i, prefix in enumerate(sorted(sorted(prefixes), key=len))
        }
        self._alphabet = np.unique(_code_points("\0" + "".join(terms)))
        self._letter = self._letters("".join(prefix[-1:] or "\0" for prefix in nodes))
        parents = np.array([nodes[prefix[:-1]] for prefix in nodes if prefix], int)
        self._children = np.bincount(parents, minlength=len(nodes))
        self._first_child = 1 + lengths_to_offsets(self._children)

        self._term, self._own_edits = np.full((2, len(nodes)), -1)
        # Maximum edits allowed by any term in a node's subtree, per word length; -1 if none can match.
        self._edits = np.full((len(nodes), MAX_TERM_LENGTH + MAX_EDITS + 2), -1)
        for term_idx, term in enumerate(terms):
            edits = allowed_edits(term)
            self._term[nodes[term]], self._own_edits[nodes[term]] = term_idx, edits
            path = [nodes[term[:end]] for end in range(len(term) + 1)]
            lengths = slice(len(term) - edits, len(term) + edits + 1)
            self._edits[path, lengths] = np.maximum(self._edits[path, lengths], edits)

    def nearest(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each word's closest term and the edit distance to it.

        The index is -1 if no term matches within its allowed edits. Ties go to the lowest index.
        """
        radix = int(self._term.max()) + 2
        best_keys = np.full(len(words), (MAX_EDITS + 1) * radix)
        for start in range(0, len(words), _TRAVERSAL_BATCH_SIZE):
            word_idx, term_idx, edits = self._matches(
                words[start : start + _TRAVERSAL_BATCH_SIZE]
            )
            np.minimum.at(best_keys, start + word_idx, edits * radix + term_idx + 1)
        return best_keys % radix - 1, best_keys // radix

    def _letters(self, text: str) -> np.ndarray:
        """Map each character to its alphabet index, or to 0 if it appears in no term."""
        code_points = _code_points(text)
        indices = self._alphabet.searchsorted(code_points) % len(self._alphabet)
        return indices * (self._alphabet[indices] == code_points)

    def _matches(self, words: Sequence[str]) -> np.ndarray:
        words = [word[: MAX_TERM_LENGTH + MAX_EDITS + 1] for word in words]
        lengths = np.array([len(word) for word in words])
        char_word_idx, char_offset = spread(lengths)
        char_masks = np.zeros((len(words), len(self._alphabet)), np.int64)
        np.add.at(
            char_masks, (char_word_idx, self._letters("".join(words))), 2 << char_offset
        )

        word_idx = np.flatnonzero(self._edits[0, lengths] >= 0)
        node = np.zeros_like(word_idx)
        matches = [np.empty((3, 0), np.int64)]
        state = np.repeat(
            (2 << np.arange(MAX_EDITS + 1))[:, None] - 1, len(word_idx), axis=1
        )
        transpositions = np.zeros_like(state[1:])
        while len(word_idx):
            parent, child = spread(self._children[node])
            word_idx = word_idx[parent]
            node = self._first_child[node][parent] + child
            length = lengths[word_idx]
            parent_states = state.take(parent, axis=1), transpositions.take(
                parent, axis=1
            )
            state, transpositions = _step_automaton(
                *parent_states, char_masks[word_idx, self._letter[node]]
            )
            state &= (2 << length) - 1
            active = np.flatnonzero(
                (state == 0).sum(axis=0) <= self._edits[node, length]
            )
            word_idx, node = word_idx[active], node[active]
            state = state.take(active, axis=1)
            transpositions = transpositions.take(active, axis=1)
            edits = (state >> length[active] == 0).sum(axis=0)
            is_match = edits <= self._own_edits[node]
            matches.append(
                np.stack(
                    [word_idx[is_match], self._term[node[is_match]], edits[is_match]]
                )
            )
        return np.concatenate(matches, axis=1)


def _step_automaton(
    state: np.ndarray, transpositions: np.ndarray, match_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Advance the automaton by one character, as a match, insertion, substitution or deletion.

    ``transpositions`` holds the pending states that are reached if this character completes a
    transposition started by the previous one.
    """
    next_state = state << 1 & match_mask
    next_state[1:] |= transpositions & match_mask << 1
    for edits in range(1, len(state)):
        next_state[edits] |= (
            state[edits - 1] | (state[edits - 1] | next_state[edits - 1]) << 1
        )
    return next_state, state[:-1] << 2 & match_mask


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
