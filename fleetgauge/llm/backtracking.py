"""Linear-time, left-to-right tokenization that exactly matches byte-pair encoding (BPE).

A token sequence is a valid BPE encoding if and only if each adjacent pair is the BPE encoding of
its own characters, so every prefix of a text has exactly one valid sequence. The splitter tries the
longest token at each position, then shorter ones, and backtracks when none is compatible with the
previous token. A position that fails once can never be a token boundary and is marked in a bitset.
"""

from collections.abc import Mapping
from functools import lru_cache
from itertools import pairwise
from math import inf

import ahocorasick

_PAIR_CACHE_SIZE = 2**18


class BacktrackingSplitter:
    """Tokenizes text with a BPE vocabulary in which the highest-scoring pair merges first."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        self._scores = scores
        reachable = {
            token for token in scores if len(token) > 1 and self.merge(token) == [token]
        }
        self._matcher = ahocorasick.Automaton()
        self._shorter = {}
        for token in reachable:
            self._matcher.add_word(token, (len(token) - 1, token))
            prefixes = (token[:length] for length in range(len(token) - 1, 1, -1))
            self._shorter[token] = next(
                (p for p in prefixes if p in reachable), token[0]
            )
        self._matcher.make_automaton()
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

    def merge(self, text: str) -> list[str]:
        """Run reference BPE: repeatedly merge the highest-scoring pair, leftmost first on ties."""
        tokens = list(text)
        while len(tokens) > 1:
            scores = [
                self._scores.get(left + right, -inf) for left, right in pairwise(tokens)
            ]
            best_score = max(scores)
            if best_score == -inf:
                break
            i = scores.index(best_score)
            tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
        return tokens

    def split(self, text: str) -> list[str]:
        """Return the same tokens as ``merge``. An out-of-vocabulary character is its own token."""
        if len(text) < 2 or not self._shorter:
            return list(text)
        longest_match = list(text)
        for last_index, (offset, token) in self._matcher.iter(text):
            longest_match[last_index - offset] = token

        is_compatible = self._compatible
        text_length = len(text)
        failed_bitset = bytearray(text_length // 8 + 1)
        tokens, position, token = [], 0, longest_match[0]
        while True:
            end = position + len(token)
            is_viable = not failed_bitset[end >> 3] >> (end & 7) & 1
            if is_viable and (not tokens or is_compatible(tokens[-1], token)):
                tokens.append(token)
                if end == text_length:
                    return tokens
                position, token = end, longest_match[end]
            elif len(token) > 1:
                token = self._shorter[token]
            else:
                failed_bitset[position >> 3] |= 1 << (position & 7)
                token = tokens.pop()
                position -= len(token)

    def _stay_apart(self, left: str, right: str) -> bool:
        return self.merge(left + right) == [left, right]
