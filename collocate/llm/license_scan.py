"""Licence scan: templates with optional and replaceable regions, run as automata over words."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame

from collocate.llm.license_templates import PHRASES, TEMPLATES
from collocate.llm.texts import map_texts, words

_MARKUP = re.compile(r"<<(optional|end|any (\d+))>>")


class TokenAutomaton:
    """Accepts the word sequences that a template allows.

    A state is a position in the template. A word leads on from a state if the template has it
    there, or if a replaceable region stands there; the start of an optional or replaceable
    region also leads to its end without a word.
    """

    def __init__(self, markup: str) -> None:
        self.expected: list[bytes | None] = []  # the word after each state; None for any word
        self.leaps: dict[int, set[int]] = {}    # states reached without a word
        open_regions: list[int] = []
        text_from = 0
        for mark in [*_MARKUP.finditer(markup), None]:
            self.expected += words(markup[text_from:mark.start() if mark else None])
            here = len(self.expected)
            if mark is None:
                break
            text_from = mark.end()
            if mark[1] == "optional":
                open_regions.append(here)
            elif mark[1] == "end":
                self.leaps.setdefault(open_regions.pop(), set()).add(here)
            else:
                end = here + int(mark[2])
                self.expected += [None] * int(mark[2])
                for state in range(here, end):
                    self.leaps.setdefault(state, set()).add(end)
        self.accept = len(self.expected)
        self.begin = self._closed({0})
        if self.accept in self.begin or open_regions or any(s < self.accept and self.expected[s] is None for s in self.begin):
            raise ValueError("a template must begin with wording and close its regions")
        self.first_words = {self.expected[s] for s in self.begin}

    def _closed(self, states: set[int]) -> frozenset[int]:
        todo, found = list(states), set(states)
        while todo:
            new = self.leaps.get(todo.pop(), set()) - found
            found |= new
            todo += new
        return frozenset(found)

    def match(self, text: list[bytes], start: int) -> int | None:
        """The end of the longest accepted run of words from ``start``, exclusive."""
        states, longest = self.begin, None
        for at in range(start, len(text)):
            states = self._closed({s + 1 for s in states if s < self.accept and self.expected[s] in (text[at], None)})
            if not states:
                break
            if self.accept in states:
                longest = at + 1
        return longest


class LicenseScanner:
    """All automata, started only where a word can begin one of them."""

    def __init__(self, templates: dict[str, str]) -> None:
        self.by_word: dict[bytes, list[tuple[str, TokenAutomaton]]] = {}
        for label, markup in templates.items():
            automaton = TokenAutomaton(markup)
            for word in automaton.first_words:
                self.by_word.setdefault(word, []).append((label, automaton))

    def find(self, text: list[bytes]) -> Iterator[tuple[str, int, int]]:
        """Label, start and end of every place where a template matches."""
        if self.by_word.keys().isdisjoint(text):
            return
        for start, word in enumerate(text):
            for label, automaton in self.by_word.get(word, ()):
                if (end := automaton.match(text, start)) is not None:
                    yield label, start, end


def scan_licenses(docs: DataFrame, templates: dict[str, str] | None = None) -> DataFrame:
    """``doc_id``, ``n_words`` and the licence wordings of each whole text.

    ``matches`` lists label, start and end (exclusive, in words from 0) of every place where a
    template fits, in order of start and label; ``covered`` counts the words inside any of them.
    ``templates`` maps labels to markup and defaults to short phrases and licence texts. A null or
    empty text has no words and no matches. Repeated rows and repeated matches stay.
    """
    markup = PHRASES | TEMPLATES if templates is None else templates

    def make():
        scanner = LicenseScanner(markup)

        def scan(text: str | None) -> tuple:
            found = words(text)
            matches = sorted(scanner.find(found), key=lambda m: (m[1], m[0], m[2]))
            covered, upto = 0, 0
            for _, start, end in matches:
                covered += max(0, end - max(start, upto))
                upto = max(upto, end)
            return len(found), matches, covered

        return scan

    return map_texts(docs, make, "n_words long, matches array<struct<label:string,start:long,end:long>>, covered long")
