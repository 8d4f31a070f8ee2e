"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE produces.

Construction starts with one state that accepts any sequence of base symbols. Each merge `a b -> ab`
adds an arc `ab` parallel to every path `a b`, and a copy of the state after `a` with no arc for `b`
(Berglund, Martens and van der Merwe, "Constructing a BPE tokenization DFA", CIAA 2024).
Every word has exactly one accepting path, whose arc labels are the word's tokens.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from claimloom.llm.arrays import lengths_to_offsets

NONE = -1
# A dense state-by-token transition table would have billions of cells. Rows are split into
# copy-on-write pages instead: a cloned state shares all unmodified pages with its source state.
ARC_PAGE_BITS = 10
ARC_PAGE = 2**ARC_PAGE_BITS
TRIE_PAGE_BITS = 4
TRIE_PAGE = 2**TRIE_PAGE_BITS

Merge = tuple[int, int, int]


class Automaton:
    """BPE tokenization DFA for base token ids `symbols` and ordered (left, right, merged) merges.

    Each merge must combine previously defined tokens and produce a new token.
    """

    def __init__(self, symbols: Sequence[int], merges: Sequence[Merge]):
        builder = _AutomatonBuilder(symbols, merges)
        expansions = {token: (index,) for index, token in enumerate(symbols)}
        for left, right, merged in merges:
            # A merge is unreachable if an earlier merge always consumes one of its inputs.
            if (
                left in expansions
                and right in expansions
                and builder.add(left, right, merged)
            ):
                expansions[merged] = expansions[left] + expansions[right]
        self._targets, self._columns, self._arc_rows, self._arc_pages = builder.tables()
        self._tokens, self._trie_rows, self._trie_pages = _build_trie(
            expansions, len(symbols)
        )

    def follow(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the next state for each (state, token) pair, or NONE. The initial state is 0."""
        columns = self._columns.take(tokens)
        pages = _gather_cells(self._arc_rows, states, columns >> ARC_PAGE_BITS)
        cells = _gather_cells(self._arc_pages, pages, (columns & (ARC_PAGE - 1)) >> 3)
        return np.where((cells >> (columns & 7)) & 1, self._targets.take(tokens), NONE)

    def encode(
        self, text: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize consecutive non-empty words, returning token ids and per-word token offsets.

        `text` holds indices into `symbols`. All words advance in lockstep, one symbol per step. A
        cursor matches arc labels through the trie; when it matches an outgoing arc of its state, a
        new cursor starts from that arc's target. Each position is reached by exactly one arc.
        """
        offsets = lengths_to_offsets(lengths)
        is_interior = np.ones(len(text) + 1, bool)
        is_interior[offsets] = False
        token_by_end = np.empty(len(text) + 1, np.uint32)
        backpointers = np.empty(len(text) + 1, np.int64)

        starts = positions = offsets[:-1]
        states = nodes = np.zeros(len(lengths), np.int32)
        while len(positions):
            symbols = text[positions]
            positions = positions + 1
            pages = _gather_cells(self._trie_rows, nodes, symbols >> TRIE_PAGE_BITS)
            nodes = _gather_cells(self._trie_pages, pages, symbols & (TRIE_PAGE - 1))
            tokens = self._tokens.take(nodes)
            matched = np.flatnonzero(tokens != NONE)
            targets = self.follow(states[matched], tokens[matched])
            valid_arcs = np.flatnonzero(targets != NONE)
            accepted = matched[valid_arcs]
            targets = targets[valid_arcs]
            ends = positions[accepted]
            token_by_end[ends], backpointers[ends] = tokens[accepted], starts[accepted]

            active = np.flatnonzero((nodes != NONE) & is_interior[positions])
            unfinished = np.flatnonzero(is_interior[ends])
            ends = ends[unfinished]
            targets = targets[unfinished]
            starts = np.concatenate([starts[active], ends])
            positions = np.concatenate([positions[active], ends])
            states = np.concatenate([states[active], targets])
            nodes = np.concatenate([nodes[active], np.zeros(len(ends), np.int32)])

        on_path = np.zeros(len(text) + 1, bool)
        ends = offsets[1:]
        while len(ends):
            on_path[ends] = True
            ends = backpointers[ends]
            ends = ends[is_interior[ends]]
        return token_by_end[on_path], np.cumsum(on_path)[offsets]


class _AutomatonBuilder:
    """Incremental builder for the DFA's transition tables.

    All arcs for a token share a target state, so each state's row is just a bitmap of the tokens
    that have an arc. Columns are ordered so that a token is followed by all its right extensions
    from later merges. These inherit its arcs, so disallowing a token clears one column range.
    """

    EMPTY_PAGE, FULL_PAGE = 0, 1

    def __init__(self, symbols: Sequence[int], merges: Sequence[Merge]):
        self._widths = dict.fromkeys(symbols, 1)
        for left, right, merged in merges:
            if merged in self._widths or not (
                left in self._widths and right in self._widths
            ):
                raise ValueError(
                    f"token {merged} is not made once, from earlier tokens"
                )
            self._widths[merged] = 1
        for left, _, merged in reversed(merges):
            self._widths[left] += self._widths[merged]

        offsets = lengths_to_offsets(
            [self._widths[symbol] for symbol in symbols]
        ).tolist()
        self._columns = dict(zip(symbols, offsets))
        self._ends = dict(zip(symbols, offsets[1:]))
        self._targets = dict.fromkeys(symbols, 0)
        self._pages = [0, 2**ARC_PAGE - 1]
        shape = len(merges) + 1, offsets[-1] // ARC_PAGE + 1
        self._rows = np.full(shape, self.FULL_PAGE, np.int32)
        self._states = 1

    def add(self, left: int, right: int, merged: int) -> bool:
        """Apply a merge and return True, or return False if the DFA has no path `left right`."""
        mid_state = self._targets[left]
        excluded_range = (self._columns[right], self._ends[right])
        page, bit = divmod(self._columns[right], ARC_PAGE)
        if not self._pages[self._rows[mid_state, page]] >> bit & 1:
            return False
        self._targets[merged] = self._targets[right]
        self._ends[merged] = self._ends[left]
        self._columns[merged] = self._ends[left] = (
            self._ends[left] - self._widths[merged]
        )
        self._targets[left] = self._copy_without(mid_state, *excluded_range)
        return True

    def tables(self) -> tuple[np.ndarray, ...]:
        """Return each token's target and column, the rows of used states, and the bitmap pages."""
        tokens = list(self._targets)
        used_states, states = np.unique(
            [0, *self._targets.values()], return_inverse=True
        )
        targets = np.full(max(self._widths) + 1, NONE, np.int32)
        columns = np.zeros_like(targets)
        targets[tokens], columns[tokens] = states[1:], [
            self._columns[token] for token in tokens
        ]
        bitmap = b"".join(
            page.to_bytes(ARC_PAGE // 8, "little") for page in self._pages
        )
        pages = np.frombuffer(bitmap, np.uint8).reshape(len(self._pages), -1)
        return targets, columns, self._rows[used_states], pages

    def _copy_without(self, state: int, start: int, end: int) -> int:
        row = self._rows[self._states]
        row[:] = self._rows[state]
        first_page = start // ARC_PAGE
        last_page = (end - 1) // ARC_PAGE
        row[first_page + 1 : last_page] = self.EMPTY_PAGE
        for page in {first_page, last_page}:
            low = max(start - page * ARC_PAGE, 0)
            high = min(end - page * ARC_PAGE, ARC_PAGE)
            self._pages.append(self._pages[row[page]] & ~((1 << high) - (1 << low)))
            row[page] = len(self._pages) - 1
        self._states += 1
        return self._states - 1


def _gather_cells(
    table: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Return `table[rows, columns]` using flat indexing, which is faster in NumPy."""
    return table.take(rows * table.shape[1] + columns)


def _build_trie(
    expansions: dict[int, tuple[int, ...]], num_symbols: int
) -> tuple[np.ndarray, ...]:
    """Build a trie of arc labels rooted at 0. Return each node's token and paged child tables."""
    children: dict[tuple[int, int], int] = {}
    token_by_node = {}
    for token, expansion in expansions.items():
        node = 0
        for symbol in expansion:
            node = children.setdefault((node, symbol), len(children) + 1)
        token_by_node[node] = token
    # The last entry is a sentinel, so looking up node NONE (-1) returns NONE.
    tokens = np.full(len(children) + 2, NONE, np.int32)
    tokens[list(token_by_node)] = list(token_by_node.values())

    parents, symbols = np.array(list(children)).T
    rows = np.zeros((len(children) + 1, num_symbols // TRIE_PAGE + 1), np.int32)
    cells = np.ravel_multi_index((parents, symbols // TRIE_PAGE), rows.shape)
    rows.flat[cells] = np.unique(cells, return_inverse=True)[1] + 1
    pages = np.full((rows.max() + 1, TRIE_PAGE), NONE, np.int32)
    pages[rows.flat[cells], symbols % TRIE_PAGE] = list(children.values())
    return tokens, rows, pages
