"""A minimised automaton of words, and the words in it that one edit turns into each other."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from os.path import commonprefix


class Acceptor:
    """The smallest deterministic automaton that accepts exactly ``words`` (distinct, ascending), which it also numbers.

    A state is a number; ``moves`` leads by letter to the next state and tells how many
    words from this state on come before those of that letter.
    """

    def __init__(self, words: list[str]):
        self.ends: list[bool] = []
        self.moves: list[dict[str, tuple[int, int]]] = []
        self._words: list[int] = []  # accepted from each state on
        self._known: dict[tuple, int] = {}
        path: list[tuple[bool, dict[str, int]]] = [(False, {})]  # of the word before; its states can still change
        before = ""
        for word in words:
            self._settle(path, before, len(commonprefix([before, word])))
            path += [(False, {}) for _ in word[len(path) - 1 :]]
            path[-1] = (True, path[-1][1])
            before = word
        self._settle(path, before, 0)
        self.start = self._state(*path[0])

    def _settle(self, path: list, word: str, keep: int) -> None:
        """Number the last states of ``path``; those from which the same is accepted get one number."""
        while len(path) > keep + 1:
            state = self._state(*path.pop())
            path[-1][1][word[len(path) - 1]] = state

    def _state(self, end: bool, moves: dict[str, int]) -> int:
        key = (end, *moves.items())
        if key not in self._known:
            self._known[key] = len(self.ends)
            words, numbered = int(end), {}
            for letter, state in moves.items():
                numbered[letter] = (state, words)
                words += self._words[state]
            self.ends.append(end)
            self.moves.append(numbered)
            self._words.append(words)
        return self._known[key]

    def one_edit_apart(self) -> Iterator[tuple[int, int]]:
        """Numbers of words that one inserted, deleted or replaced letter turns into each other.

        This walks the composition of the automaton, a transducer that makes one edit,
        and the automaton again. A state of it is what both words have reached. Before the edit that is the same
        state; the edit lets one word read a letter more or both a different one; after it
        both read alike. Of equal letters in a row the last one is the letter more, so each
        pair comes once. The longer word comes first.
        """
        unedited = [(self.start, 0)]
        while unedited:
            state, number = unedited.pop()
            steps = {letter: (to, number + skipped) for letter, (to, skipped) in self.moves[state].items()}
            unedited += steps.values()
            edited = [(*step, state, number, letter) for letter, step in steps.items()]
            edited += [(*one, *two, "") for one, two in combinations(steps.values(), 2)]
            while edited:
                one, n, two, m, barred = edited.pop()
                if self.ends[one] and self.ends[two]:
                    yield n, m
                ahead, beside = self.moves[one], self.moves[two]
                for letter in ahead.keys() & beside.keys() - {barred}:
                    (to, skipped), (other, passed) = ahead[letter], beside[letter]
                    edited.append((to, n + skipped, other, m + passed, ""))
