"""Byte-pair encoding (BPE) by left-to-right backtracking, without applying merges to the full text.

A token sequence is a valid encoding if and only if every adjacent pair is the encoding of its own concatenated text:
the first merge across a token boundary would also occur in that pair alone. Each prefix of a text therefore has only
one sequence of compatible tokens, and the search never needs to revisit a position that has already failed.
"""

from collections.abc import Mapping
from functools import lru_cache
from itertools import pairwise
from math import inf

import ahocorasick

PAIR_CACHE_SIZE = 1 << 18


class BacktrackingEncoder:
    """Linear-time encoder that splits text into vocabulary tokens from ``scores`` and single characters."""

    def __init__(self, scores: Mapping[str, float]):
        self._scores = scores
        self._shorter = {
            token: self._longest_prefix(token) for token in scores if len(token) > 1
        }
        self._automaton = ahocorasick.Automaton()
        for token in self._shorter:
            self._automaton.add_word(token, token)
        self._automaton.make_automaton()
        self._compatible = lru_cache(PAIR_CACHE_SIZE)(self.survives_merging)

    def split(self, text: str) -> list[str]:
        """Tokenize by choosing the longest token compatible with the previous one, backtracking if there is none."""
        longest = self._longest_matches(text)
        is_compatible = self._compatible
        failed_bitset = bytearray(len(text) // 8 + 1)
        tokens, position, candidate = [""], 0, longest[0]
        while candidate:
            end = position + len(candidate)
            if not failed_bitset[end >> 3] >> (end & 7) & 1 and is_compatible(
                tokens[-1], candidate
            ):
                tokens.append(candidate)
                position, candidate = end, longest[end]
            elif len(candidate) > 1:
                candidate = self._shorter[candidate]
            else:
                failed_bitset[position >> 3] |= 1 << (position & 7)
                candidate = tokens.pop()
                position -= len(candidate)
        return tokens[1:]

    def survives_merging(self, left: str, right: str) -> bool:
        """Check whether BPE on two concatenated tokens reproduces them. Score ties go to the leftmost pair."""
        get_score = self._scores.get
        symbols = [*left, *right]
        pair_scores = [
            get_score(first + second, -inf) for first, second in pairwise(symbols)
        ]
        while pair_scores and (best_score := max(pair_scores)) > -inf:
            index = pair_scores.index(best_score)
            symbols[index] += symbols.pop(index + 1)
            del pair_scores[index]
            if index:
                pair_scores[index - 1] = get_score(
                    symbols[index - 1] + symbols[index], -inf
                )
            if index < len(pair_scores):
                pair_scores[index] = get_score(
                    symbols[index] + symbols[index + 1], -inf
                )
        return symbols == ([left, right] if left else [right])

    def _longest_matches(self, text: str) -> list[str]:
        """Return the longest token starting at each position, followed by an empty sentinel.

        The automaton yields matches in order of end position, so longer matches overwrite shorter ones.
        """
        longest = [*text, ""]
        for end_index, token in self._automaton.iter(text) if self._shorter else ():
            longest[end_index + 1 - len(token)] = token
        return longest

    def _longest_prefix(self, token: str) -> str:
        prefixes = (token[:length] for length in range(len(token) - 1, 1, -1))
        return next(filter(self._scores.__contains__, prefixes), token[0])
