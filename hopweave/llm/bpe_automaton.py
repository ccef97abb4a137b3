"""A deterministic finite automaton that accepts exactly the token sequences produced by byte-pair encoding.

The construction follows Berglund, Martens and van der Merwe (2024). It starts with one state that loops on
every base symbol, and applies one rewrite per merge ``u v -> w``, in rank order:

* wherever an arc ``u`` is followed by an arc ``v``, a new arc ``w`` spans both;
* arcs ``u`` are redirected to a copy of their target that has no arc ``v``.

All arcs with the same label lead to the same state, so the transition table stores a target per token and, per state,
the labels that have no arc. Labels are numbered so that a token's later extensions directly follow it.
Each rewrite then removes one range of labels, which also covers the arcs that later rewrites would derive.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

from hopweave.llm.arrays import lengths_to_offsets

# A symbol is a byte value, plus WORD_END if it is the last byte of its word.
WORD_END = 256
N_SYMBOLS = 512
# With fewer unfinished words than this, a scalar loop per word is faster than the vectorised loop.
MIN_VECTORIZED_WORDS = 8


class TokenAutomaton(NamedTuple):
    """The transition table, plus a trie of reversed tokens for looking up the tokens that end at a byte.

    A state is the index of its first table cell; the arc for ``token`` is cell ``state + label[token]`` and
    leads to ``target[token]``. ``gaps`` lists the starts and ends of the cell ranges that have no arc.
    ``shorter[token]`` is the longest token that is a proper suffix of ``token``.
    """

    label: np.ndarray
    target: np.ndarray
    gaps: np.ndarray
    length: np.ndarray
    shorter: np.ndarray
    trie_edges: pd.Index
    trie_tokens: np.ndarray


def _without_arcs(gaps: array, start: int, end: int) -> array:
    """Return a copy of a state's gaps with the label range ``[start, end)`` merged in."""
    lo = bisect_left(gaps, start)
    hi = bisect_right(gaps, end)
    return (
        gaps[:lo]
        + array("i", [start] * (1 - lo % 2) + [end] * (1 - hi % 2))
        + gaps[hi:]
    )


def _suffix_trie(
    token_symbols: dict[int, tuple[int, ...]], n_tokens: int
) -> tuple[np.ndarray, pd.Index, np.ndarray]:
    """Return ``shorter``, the edge keys (edge ``i`` leads to node ``i + 1``), and each node's longest token match."""
    shorter = np.zeros(n_tokens, np.int32)
    edges = {}
    tokens = [0]
    for token, symbols in sorted(
        token_symbols.items(), key=lambda entry: len(entry[1])
    ):
        node = 0
        for symbol in reversed(symbols):
            parent = node
            node = edges.setdefault(node * N_SYMBOLS + symbol, len(tokens))
            if node == len(tokens):
                tokens.append(tokens[parent])
        shorter[token], tokens[node] = tokens[node], token
    return shorter, pd.Index(list(edges)), np.array(tokens, np.int32)


def compile_merges(
    base_tokens: Sequence[int], merges: Sequence[tuple[int, int, int]]
) -> TokenAutomaton:
    """Build the automaton from each symbol's token id and the ``(left, right, merged)`` merges in rank order."""
    tokens = [*base_tokens, *(merged for *_, merged in merges)]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    if len(ranks) < len(tokens) or any(
        ranks.get(part, len(tokens)) > ranks[rule[2]]
        for rule in merges
        for part in rule
    ):
        raise ValueError("Each merge must make a new token from tokens made before it.")
    n_tokens = max(tokens) + 1
    subtree_size = [1] * n_tokens
    for left, _, merged in reversed(merges):
        subtree_size[left] += subtree_size[merged]

    label = [0] * n_tokens
    state_after = [array("i")] * n_tokens
    for token, offset in zip(
        base_tokens,
        lengths_to_offsets([subtree_size[token] for token in base_tokens]).tolist(),
    ):
        label[token] = offset
    token_symbols = {token: (symbol,) for symbol, token in enumerate(base_tokens)}
    for left, right, merged in merges:
        if (
            left in token_symbols
            and right in token_symbols
            and bisect_right(state_after[left], label[right]) % 2 == 0
        ):
            token_symbols[merged], state_after[merged] = (
                token_symbols[left] + token_symbols[right],
                state_after[right],
            )
            state_after[left] = _without_arcs(
                state_after[left], label[right], label[right] + subtree_size[right]
            )
        subtree_size[left] -= subtree_size[merged]
        label[merged] = label[left] + subtree_size[left]

    states = {b"": 0}
    target = [
        states.setdefault(gaps.tobytes(), len(states) * n_tokens)
        for gaps in state_after
    ]
    dtype = np.min_scalar_type(-len(states) * n_tokens - 1)
    gaps = np.concatenate(
        [
            np.frombuffer(packed, np.intc).astype(dtype) + state
            for packed, state in states.items()
        ]
    )
    length = np.array([len(token_symbols.get(token, ())) for token in range(n_tokens)])
    trie = _suffix_trie(token_symbols, n_tokens)
    return TokenAutomaton(
        np.array(label, dtype), np.array(target, dtype), gaps, length, *trie
    )


def _longest_tokens(
    automaton: TokenAutomaton, data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Find the longest token ending at each byte. WORD_END keeps a match from extending into the previous word."""
    symbols = data.astype(np.int64)
    symbols[offsets[1:] - 1] += WORD_END
    deepest = nodes = (
        automaton.trie_edges.get_indexer(np.arange(N_SYMBOLS))[symbols] + 1
    )
    positions, depth = np.arange(len(symbols)), 1
    while len(positions):
        nodes = (
            automaton.trie_edges.get_indexer(
                nodes * N_SYMBOLS + symbols[positions - depth]
            )
            + 1
        )
        matched = np.flatnonzero(nodes)
        positions = positions[matched]
        nodes = nodes[matched]
        depth = depth + 1
        deepest[positions] = nodes
    return automaton.trie_tokens[deepest]


def encode_words(
    automaton: TokenAutomaton, data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode non-empty words, returning the token ids and per-word offsets.

    Each prefix of a word matches exactly one path, so exactly one of the tokens ending at a byte has
    an arc from the state where it starts. A forward pass finds that arc for every byte, and the word's full
    path is recovered by backtracking from its end.
    """
    label, target, gaps, length, shorter = automaton[:5]
    arcs = _longest_tokens(automaton, data, offsets)
    states = np.zeros(len(data), target.dtype)

    def is_arc_missing(positions, tokens):
        return (
            gaps.searchsorted(
                states[positions - length[tokens]] + label[tokens], "right"
            )
            & 1
        )

    positions, ends = offsets[:-1], offsets[1:]
    while len(positions) >= MIN_VECTORIZED_WORDS:
        unresolved = positions
        while len(
            unresolved := unresolved[
                np.flatnonzero(is_arc_missing(unresolved, arcs[unresolved]))
            ]
        ):
            arcs[unresolved] = shorter[arcs[unresolved]]
        states[positions] = target[arcs[positions]]
        unfinished = positions + 1 < ends
        positions, ends = positions[unfinished] + 1, ends[unfinished]
    for start, end in zip(positions, ends):
        for position in range(start, end):
            token = arcs[position]
            while is_arc_missing(position, token):
                token = shorter[token]
            arcs[position], states[position] = token, target[token]

    on_path = np.zeros(len(data), bool)
    starts, positions = offsets[:-1], offsets[1:] - 1
    while len(positions):
        on_path[positions] = True
        positions = positions - length[arcs[positions]]
        starts, positions = starts[positions >= starts], positions[positions >= starts]
    return arcs[on_path], lengths_to_offsets(on_path)[offsets]
