"""Suffix automaton over an integer sequence, with matching statistics queries."""

from collections.abc import Iterable, Iterator


class SuffixAutomaton:
    """Recognizes every substring of a reference sequence, using at most two states per symbol."""

    def __init__(self, reference: Iterable[int]):
        transitions = [{}]
        suffix_link = [-1]
        length = [0]
        first_end = [-1]
        last = 0
        for position, symbol in enumerate(reference):
            state, last = last, len(transitions)
            transitions.append({})
            suffix_link.append(0)
            length.append(position + 1)
            first_end.append(position)
            while state >= 0 and symbol not in transitions[state]:
                transitions[state][symbol] = last
                state = suffix_link[state]
            if state < 0:
                continue
            target = suffix_link[last] = transitions[state][symbol]
            if length[target] > length[state] + 1:
                clone = len(transitions)
                transitions.append(transitions[target].copy())
                suffix_link.append(suffix_link[target])
                length.append(length[state] + 1)
                first_end.append(first_end[target])
                suffix_link[target] = suffix_link[last] = clone
                while state >= 0 and transitions[state][symbol] == target:
                    transitions[state][symbol] = clone
                    state = suffix_link[state]
        self._states = transitions, suffix_link, length, first_end

    def matching_statistics(
        self, symbols: Iterable[int], limit: int
    ) -> Iterator[tuple[int, int]]:
        """Find the longest substring ending at each symbol that also occurs in the reference.

        Yields the match length, capped at ``limit``, and the end position of the match's first
        occurrence in the reference.
        """
        transitions, suffix_link, length, first_end = self._states
        state = match_length = 0
        for symbol in symbols:
            while state and symbol not in transitions[state]:
                state = suffix_link[state]
                match_length = length[state]
            state = transitions[state].get(symbol, 0)
            if state and match_length < limit:
                match_length += 1
            elif state and length[suffix_link[state]] == limit:
                state = suffix_link[state]
            yield match_length, first_end[state]
