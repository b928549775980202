"""Matching words against a lexicon while allowing for misspellings.

The lexicon is a trie. A Levenshtein automaton runs through it: a state is the
set of trie nodes that the letters read so far can reach, each with the fewest
edits. States and their transitions are built when first needed, so a word
costs one look-up per letter, and most words leave the lexicon after a few.
"""

from __future__ import annotations

MAX_STATES = 200_000


def allowed_edits(term: str) -> int:
    """Short words may not differ at all; long ones by two letters."""
    return 0 if len(term) < 5 else 1 if len(term) < 8 else 2


class FuzzyLexicon:
    """Finds lexicon terms within their allowed number of edits, and stems exactly.

    Any letter may differ, the first one too. A term that ends in ``*`` is a
    stem: it matches every word that begins with it.
    """

    def __init__(self, weights: dict[str, float]):
        self.weights = weights
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, str] = {}
        self.stems: dict[int, str] = {}
        self.most = [0]  # edits allowed to any term below each node
        for term in sorted(weights):
            node, edits = 0, 0 if term.endswith("*") else allowed_edits(term)
            self.most[0] = max(self.most[0], edits)
            for letter in term.rstrip("*"):
                node = self.children[node].setdefault(letter, len(self.children))
                if node == len(self.children):
                    self.children.append({})
                    self.most.append(0)
                self.most[node] = max(self.most[node], edits)
            (self.stems if term.endswith("*") else self.ends)[node] = term
        self._forget()

    def _forget(self) -> None:
        self.states: list[tuple[tuple[int, int], ...]] = [self._close({0: 0})]
        self.numbers = {self.states[0]: 0}
        self.steps: list[dict[str, int]] = [{}]

    def _close(self, nodes: dict[int, int]) -> tuple[tuple[int, int], ...]:
        """Add the nodes reached by leaving out letters of a term."""
        todo = list(nodes)
        while todo:
            node = todo.pop()
            edits = nodes[node] + 1
            for child in self.children[node].values() if edits <= self.most[node] else ():
                if edits <= self.most[child] and nodes.get(child, edits + 1) > edits:
                    nodes[child] = edits
                    todo.append(child)
        return tuple(sorted(nodes.items()))

    def _step(self, state: int, letter: str) -> int:
        nodes: dict[int, int] = {}

        def reach(node: int, edits: int) -> None:
            if edits <= self.most[node] and nodes.get(node, edits + 1) > edits:
                nodes[node] = edits

        for node, edits in self.states[state]:
            for other, child in self.children[node].items():
                if other == letter:
                    reach(child, edits)
                else:
                    reach(child, edits + 1)  # another letter
            reach(node, edits + 1)  # a letter too many
        found = self._close(nodes)
        number = self.numbers.setdefault(found, len(self.states))
        if number == len(self.states):
            self.states.append(found)
            self.steps.append({})
        self.steps[state][letter] = number
        return number

    def match(self, word: str) -> tuple[str, int] | None:
        """The closest term and its number of edits, or None."""
        if len(self.states) > MAX_STATES:
            self._forget()
        state, stem = 0, None
        for letter in word:
            following = self.steps[state].get(letter)
            state = self._step(state, letter) if following is None else following
            nodes = self.states[state]
            if not nodes:
                break
            for node, edits in nodes if self.stems else ():
                if not edits and node in self.stems:
                    stem = self.stems[node]
        found = [(edits, self.ends[node]) for node, edits in self.states[state]
                 if node in self.ends and edits <= allowed_edits(self.ends[node])]
        if found and (not stem or min(found)[0] == 0):
            return min(found)[1], min(found)[0]
        return (stem, 0) if stem else None
