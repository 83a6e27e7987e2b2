"""Suffix automaton over a set of passages (Blumer et al., 1985), used to compute matching statistics."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

_WORD_BITS = 32
_SEPARATOR = None


def global_word_position(doc_id: int, word_idx: int) -> int:
    """Pack a document id and word index into one integer that orders all words in the corpus."""
    return (doc_id << _WORD_BITS) + word_idx


class SuffixAutomaton(NamedTuple):
    """Parallel lists of each state's transitions, suffix link, longest match length and earliest end position."""

    arcs: list[dict]
    links: list[int]
    lengths: list[int]
    first_ends: list[int]

    @classmethod
    def build(cls, passages: Iterable[tuple[int, Sequence[int]]]) -> "SuffixAutomaton":
        """Build from (start position, words) pairs in ascending position order. Matches never cross passages."""
        arcs = [{}]
        links = [-1]
        lengths = [0]
        first_ends = [0]
        last = 0
        for start, words in passages:
            for position, word in enumerate([*words, _SEPARATOR], start):
                state, last = last, len(arcs)
                arcs.append({})
                links.append(0)
                lengths.append(lengths[state] + 1)
                first_ends.append(position)
                while (
                    state >= 0
                    and (target := arcs[state].setdefault(word, last)) == last
                ):
                    state = links[state]
                if state < 0:
                    continue
                if lengths[target] == lengths[state] + 1:
                    links[last] = target
                    continue
                clone = len(arcs)
                arcs.append(arcs[target].copy())
                links.append(links[target])
                lengths.append(lengths[state] + 1)
                first_ends.append(first_ends[target])
                links[target] = links[last] = clone
                while state >= 0 and arcs[state][word] == target:
                    arcs[state][word] = clone
                    state = links[state]
        return cls(arcs, links, lengths, first_ends)

    def repeated_spans(
        self, start: int, words: Sequence[int], min_words: int
    ) -> list[list[int]]:
        """Return the maximal spans of ``words`` covered by matches of at least ``min_words`` that occur earlier.

        ``start`` is the global position of the first word. Spans are zero-based, end-exclusive offsets into ``words``.
        """
        arcs, links, lengths, first_ends = self
        spans, state, match_length = [], 0, 0
        for end, word in enumerate(words, 1):
            position = start + end - 1
            while not (
                (target := arcs[state].get(word)) and first_ends[target] < position
            ):
                if not state:
                    break
                state = links[state]
                match_length = lengths[state]
            else:
                state, match_length = target, match_length + 1
            if match_length >= min_words:
                if spans and spans[-1][1] >= end - match_length:
                    spans[-1][1] = end
                else:
                    spans.append([end - match_length, end])
        return spans
