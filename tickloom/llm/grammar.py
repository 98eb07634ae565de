"""Probabilistic automaton inference from example strings by state merging (ALERGIA).

The examples are counted in a prefix tree. Starting from the root, each node is merged into a
confirmed state if a Hoeffding test cannot distinguish their suffix distributions; otherwise it
becomes a new confirmed state. See Carrasco and Oncina, "Learning Stochastic Regular Grammars by
Means of a State Merging Method" (1994).
"""

import math
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

_END_SYMBOL = ""
# Pseudocount for smoothing each state's estimates towards the pooled symbol frequencies.
_SMOOTHING = 4.0


@dataclass(eq=False)
class _Node:
    counts: Counter = field(default_factory=Counter)
    children: dict[str, "_Node"] = field(default_factory=dict)


class ProbabilisticAutomaton:
    """A deterministic automaton that assigns a probability to every string over an alphabet."""

    def __init__(
        self, examples: Iterable[str], alphabet: str, significance: float = 0.05
    ):
        """Train on one or more examples. A higher ``significance`` merges fewer states."""
        states = _merge_states(_build_prefix_tree(examples), significance)
        state_ids = {state: state_id for state_id, state in enumerate(states)}
        fallback_state = max(states, key=lambda state: state.counts.total())
        pooled_counts = sum((state.counts for state in states), Counter())
        symbols = [*alphabet, _END_SYMBOL]
        prior = {
            s: (pooled_counts[s] + 0.1) / (pooled_counts.total() + 0.1 * len(symbols))
            for s in symbols
        }
        self.moves = []
        for state in states:
            total = state.counts.total() + _SMOOTHING
            self.moves.append(
                {
                    symbol: (
                        state_ids[state.children.get(symbol, fallback_state)],
                        math.log2(
                            total / (state.counts[symbol] + _SMOOTHING * prior[symbol])
                        ),
                    )
                    for symbol in symbols
                }
            )

    def bits(self, string: str) -> float:
        """Return the negative log2 probability of a string over the alphabet."""
        state, total = 0, 0.0
        for symbol in (*string, _END_SYMBOL):
            state, cost = self.moves[state][symbol]
            total += cost
        return total


def _build_prefix_tree(examples: Iterable[str]) -> _Node:
    root = _Node()
    for example in sorted(examples):
        node = root
        for symbol in example:
            node.counts[symbol] += 1
            node = node.children.get(symbol) or node.children.setdefault(
                symbol, _Node()
            )
        node.counts[_END_SYMBOL] += 1
    return root


def _merge_states(root: _Node, significance: float) -> list[_Node]:
    """Merge or confirm frontier nodes, most frequent first, and return the confirmed states."""
    hoeffding_factor = math.sqrt(math.log(2 / significance) / 2)
    confirmed = {root: None}
    while frontier := [
        (state, symbol)
        for state in confirmed
        for symbol, child in state.children.items()
        if child not in confirmed
    ]:
        parent, symbol = max(frontier, key=lambda edge: edge[0].counts[edge[1]])
        node = parent.children[symbol]
        candidates = sorted(confirmed, key=lambda state: -_likelihood(state, node))
        match = next(
            (
                state
                for state in candidates
                if _is_compatible(state, node, hoeffding_factor)
            ),
            None,
        )
        if match:
            parent.children[symbol] = match
            _fold_subtree(match, node)
        else:
            confirmed[node] = None
    return list(confirmed)


def _likelihood(state: _Node, node: _Node) -> float:
    """Return the log-likelihood of a node's outgoing symbols under a state's distribution."""
    total = state.counts.total()
    return sum(
        n * math.log(state.counts[s] / total + 1e-4) for s, n in node.counts.items()
    )


def _is_compatible(state: _Node, node: _Node, hoeffding_factor: float) -> bool:
    stack = [(state, node)]
    while stack:
        left, right = stack.pop()
        n_left = left.counts.total()
        n_right = right.counts.total()
        tolerance = hoeffding_factor * (n_left**-0.5 + n_right**-0.5)
        if tolerance >= 1:
            continue
        for symbol in left.counts.keys() | right.counts.keys():
            if (
                abs(left.counts[symbol] / n_left - right.counts[symbol] / n_right)
                > tolerance
            ):
                return False
        stack += [
            (left.children[s], child)
            for s, child in right.children.items()
            if s in left.children
        ]
    return True


def _fold_subtree(state: _Node, node: _Node) -> None:
    """Merge the counts in ``node``'s subtree into the corresponding paths from ``state``."""
    stack = [(state, node)]
    while stack:
        target, source = stack.pop()
        target.counts.update(source.counts)
        for symbol, child in source.children.items():
            if symbol in target.children:
                stack.append((target.children[symbol], child))
            else:
                target.children[symbol] = child
