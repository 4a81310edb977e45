"""Compile multiple regular expressions into one minimal deterministic finite automaton (DFA) over bytes.

Patterns may use ASCII literals, classes, groups, alternation, greedy quantifiers and ``(?i)``. A negated class or a
dot also matches every byte of a non-ASCII character. Anchors, lookarounds and backreferences are rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from re import _parser as syntax

import numpy as np

# This byte never occurs in UTF-8 and no pattern matches it, so it prevents matches from spanning concatenated texts.
SEPARATOR = b"\xff"

MAX_STATES = 50_000

_MATCHABLE_BYTES = frozenset(range(SEPARATOR[0]))
_LANE_BYTES = 256
_CHARACTER_CLASSES = {
    "DIGIT": rb"\d",
    "NOT_DIGIT": rb"\D",
    "SPACE": rb"\s",
    "NOT_SPACE": rb"\S",
    "WORD": rb"\w",
    "NOT_WORD": rb"\W",
}


@dataclass(frozen=True)
class Automaton:
    """A DFA with start state 0, where ``transitions[state, byte_classes[byte]]`` is the next state.

    ``accepts[state, i]`` is true if ``state`` accepts pattern ``i``. No match is reachable from the ``dead`` state.
    """

    byte_classes: bytes
    transitions: np.ndarray
    accepts: np.ndarray
    dead: int | None

    def states(self, data: bytes) -> np.ndarray:
        """Return the DFA state after each byte.

        The input is split into lanes that run in lockstep, each from a speculative start state. A mispredicted
        lane is rerun only until it converges with its previous trace, which usually happens within a word.
        """
        num_lanes = -(-len(data) // _LANE_BYTES)
        classes = np.frombuffer(
            data.translate(self.byte_classes).ljust(num_lanes * _LANE_BYTES, b"\0"),
            np.uint8,
        )
        classes = np.ascontiguousarray(classes.reshape(num_lanes, _LANE_BYTES).T)
        table = self.transitions.ravel()
        num_classes = self.transitions.shape[1]
        trace = np.full((_LANE_BYTES, num_lanes), -1, np.int32)
        start_states = np.zeros(num_lanes, np.int32)
        active_lanes = np.arange(num_lanes)
        while len(active_lanes):
            lane_states = start_states[active_lanes]
            for step_states, step_classes in zip(trace, classes):
                lane_states = table.take(
                    lane_states * num_classes + step_classes.take(active_lanes)
                )
                has_changed = lane_states != step_states.take(active_lanes)
                if not has_changed.all():
                    active_lanes = active_lanes[has_changed]
                    lane_states = lane_states[has_changed]
                    if not len(active_lanes):
                        break
                step_states[active_lanes] = lane_states
            active_lanes = np.flatnonzero(trace[-1, :-1] != start_states[1:]) + 1
            start_states[active_lanes] = trace[-1, active_lanes - 1]
        return trace.T.ravel()[: len(data)]

    def longest_match(self, data: bytes, start: int) -> int | None:
        """Return the end offset of the first pattern's longest match at ``start``, or None if there is no match."""
        state = 0
        end = start if self.accepts.item(0, 0) else None
        for position in range(start, len(data)):
            state = self.transitions.item(state, self.byte_classes[data[position]])
            if state == self.dead:
                break
            if self.accepts.item(state, 0):
                end = position + 1
        return end


def compile_anchored(pattern: str) -> Automaton:
    """Compile a DFA that matches one pattern forward from a given position."""
    nfa = _NFA(backward=False)
    return _minimize_dfa(*nfa.subsets([nfa.add_pattern(pattern)]))


def compile_start_finder(patterns: Sequence[str]) -> Automaton:
    """Compile a DFA that scans a text backward and accepts a pattern at each position where a match starts."""
    nfa = _NFA(backward=True)
    nfa.moves[0].append((frozenset(range(256)), 0))
    return _minimize_dfa(
        *nfa.subsets([nfa.add_pattern(pattern) for pattern in patterns])
    )


class _NFA:
    """An NFA built by Thompson's construction. State 0 is the start; each ``_add`` method returns its end state."""

    def __init__(self, backward: bool) -> None:
        self.backward = backward
        self.moves: list[list[tuple[frozenset[int], int]]] = [[]]
        self.free_moves: list[list[int]] = [[]]

    def add_pattern(self, pattern: str) -> int:
        parsed = syntax.parse(pattern.encode("ascii"))
        return self._add_sequence(parsed, self._new_state(0), parsed.state.flags)

    def _new_state(self, *epsilon_sources: int) -> int:
        self.moves.append([])
        self.free_moves.append([])
        for source in epsilon_sources:
            self.free_moves[source].append(len(self.moves) - 1)
        return len(self.moves) - 1

    def _add_sequence(self, nodes: Sequence[tuple], state: int, flags: int) -> int:
        for opcode, argument in list(nodes)[:: -1 if self.backward else 1]:
            if opcode is syntax.BRANCH:
                state = self._new_state(
                    *[
                        self._add_sequence(branch, state, flags)
                        for branch in argument[1]
                    ]
                )
            elif opcode is syntax.SUBPATTERN:
                _, add_flags, del_flags, subpattern = argument
                state = self._add_sequence(
                    subpattern, state, (flags | add_flags) & ~del_flags
                )
            elif opcode is syntax.MAX_REPEAT:
                state = self._add_repeat(*argument, state, flags)
            else:
                target = self._new_state()
                self.moves[state].append(
                    (_resolve_byte_set(opcode, argument, flags), target)
                )
                state = target
        return state

    def _add_repeat(
        self,
        min_count: int,
        max_count: int,
        subpattern: Sequence[tuple],
        state: int,
        flags: int,
    ) -> int:
        for _ in range(min_count):
            state = self._add_sequence(subpattern, state, flags)
        if max_count == syntax.MAXREPEAT:
            loop_state = self._new_state(state)
            self.free_moves[self._add_sequence(subpattern, loop_state, flags)].append(
                loop_state
            )
            return loop_state
        exit_states = [state]
        for _ in range(max_count - min_count):
            exit_states.append(self._add_sequence(subpattern, exit_states[-1], flags))
        return self._new_state(*exit_states)

    def _closure(self, states: Iterable[int]) -> frozenset[int]:
        visited, stack = set(), list(states)
        while stack:
            if (state := stack.pop()) not in visited:
                visited.add(state)
                stack += self.free_moves[state]
        return frozenset(visited)

    def subsets(
        self, final_states: Sequence[int]
    ) -> tuple[bytes, np.ndarray, np.ndarray]:
        """Convert the NFA to a DFA by subset construction over byte equivalence classes."""
        byte_sets = dict.fromkeys(
            [
                _MATCHABLE_BYTES,
                *(byte_set for edges in self.moves for byte_set, _ in edges),
            ]
        )
        membership = np.array(
            [[value in byte_set for byte_set in byte_sets] for value in range(256)]
        )
        _, representative_bytes, classes = np.unique(
            membership, axis=0, return_index=True, return_inverse=True
        )
        subsets = [self._closure([0])]
        subset_ids, transitions = {subsets[0]: 0}, []
        for subset in subsets:
            edges = [edge for state in subset for edge in self.moves[state]]
            for byte in representative_bytes.tolist():
                next_subset = self._closure(
                    target for byte_set, target in edges if byte in byte_set
                )
                if next_subset not in subset_ids:
                    subset_ids[next_subset] = len(subsets)
                    subsets.append(next_subset)
                transitions.append(subset_ids[next_subset])
            if len(subsets) > MAX_STATES:
                raise ValueError(
                    f"the patterns need more than {MAX_STATES} states; use fewer counted repeats"
                )
        accepts = np.array(
            [
                [final_state in subset for final_state in final_states]
                for subset in subsets
            ],
            bool,
        )
        return (
            classes.astype(np.uint8).tobytes(),
            np.reshape(transitions, (len(subsets), -1)),
            accepts,
        )


def _resolve_byte_set(opcode: object, argument: object, flags: int) -> frozenset[int]:
    if opcode is syntax.LITERAL:
        return _resolve_byte_set(syntax.RANGE, (argument, argument), flags)
    if opcode is syntax.RANGE:
        values = bytes(range(argument[0], argument[1] + 1))
        return _MATCHABLE_BYTES & frozenset(
            values + values.swapcase() if flags & re.IGNORECASE else values
        )
    if opcode is syntax.NOT_LITERAL:
        return _MATCHABLE_BYTES - _resolve_byte_set(syntax.LITERAL, argument, flags)
    if opcode is syntax.ANY:
        return _MATCHABLE_BYTES if flags & re.DOTALL else _MATCHABLE_BYTES - {ord("\n")}
    if opcode is syntax.CATEGORY:
        category = re.compile(
            _CHARACTER_CLASSES[str(argument).removeprefix("CATEGORY_")]
        )
        return frozenset(
            value for value in _MATCHABLE_BYTES if category.match(bytes([value]))
        )
    if opcode is syntax.IN:
        members = frozenset().union(
            *(
                _resolve_byte_set(*item, flags)
                for item in argument
                if item[0] is not syntax.NEGATE
            )
        )
        return (
            _MATCHABLE_BYTES - members if argument[0][0] is syntax.NEGATE else members
        )
    raise ValueError(f"a finite automaton cannot match {str(opcode).lower()}")


def _minimize_dfa(
    byte_classes: bytes, transitions: np.ndarray, accepts: np.ndarray
) -> Automaton:
    """Minimize a DFA with Moore's algorithm: partition states by accepted patterns and transitions until stable."""
    blocks = np.zeros(len(transitions), np.int64)
    num_blocks = 0
    while True:
        signatures = np.column_stack([accepts, blocks, blocks[transitions]])
        _, first_states, blocks = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
        if len(first_states) == num_blocks:
            break
        num_blocks = len(first_states)
    representatives = np.sort(first_states)
    table = np.searchsorted(representatives, first_states[blocks])[
        transitions[representatives]
    ].astype(np.int32)
    dead_states = np.flatnonzero(
        (table == np.arange(num_blocks)[:, None]).all(axis=1)
        & ~accepts[representatives].any(axis=1)
    )
    return Automaton(
        byte_classes,
        table,
        accepts[representatives],
        int(dead_states[0]) if len(dead_states) else None,
    )
