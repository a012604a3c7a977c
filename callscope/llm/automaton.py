"""One deterministic automaton for many rules, driven byte by byte.

A rule is a sequence of steps.  Each step is a set of bytes that may appear
once, at most once, any number of times, or at least once.  The steps of all
rules form one nondeterministic automaton, which subset construction makes
deterministic and partition refinement makes minimal.  The result is one array
with a row of 256 transitions per state.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

Step = tuple[frozenset[int], int, bool]  # bytes, smallest number, whether more may follow


def one_of(chars: str | bytes, least: int = 1, more: bool = False) -> Step:
    """A step that takes ``least`` or more of ``chars`` if ``more``, else exactly that many.

    With ``least`` 0 and no ``more`` the byte is optional.
    """
    return frozenset(chars.encode() if isinstance(chars, str) else chars), least, more


def word(text: str, any_case: bool = False) -> list[Step]:
    return [one_of(c.lower() + c.upper() if any_case else c) for c in text]


@dataclass(frozen=True)
class Automaton:
    """``moves[state * 256 + byte]`` is the next state, times 256; state 0 starts and state 1 is dead.

    ``accepts[state]`` holds the rules that have just matched.  States that
    accept come last, from ``accepting`` (times 256) on.
    """

    moves: list[int]
    accepts: list[frozenset[int]]
    accepting: int


def _graph(rules: Sequence[Sequence[Step]]):
    """Byte moves, free moves and accepting nodes of the nondeterministic automaton."""
    moves: list[tuple[frozenset[int], int] | None] = []
    loops: list[frozenset[int]] = []
    free: list[list[int]] = []

    def node() -> int:
        moves.append(None)
        loops.append(frozenset())
        free.append([])
        return len(moves) - 1

    starts, ends = [], {}
    for rule, steps in enumerate(rules):
        at = node()
        starts.append(at)
        for chars, least, more in steps:
            for _ in range(least):
                moves[at] = (chars, node())
                at = moves[at][1]
            if more:
                # A node of its own keeps the loop apart from what follows.
                loop = node()
                free[at].append(loop)
                loops[loop] = chars
                at = node()
                free[loop].append(at)
            elif least == 0:
                after = node()
                free[at].append(after)
                moves[at] = (chars, after)
                at = after
        ends[at] = rule
    return moves, loops, free, starts, ends


def compile_rules(rules: Sequence[Sequence[Step]], anywhere: bool) -> Automaton:
    """Automaton of all ``rules``; with ``anywhere`` a match may begin at every byte.

    No rule may match the empty text.
    """
    moves, loops, free, starts, ends = _graph(rules)

    def closed(nodes) -> frozenset[int]:
        found, open_ = set(nodes), list(nodes)
        while open_:
            for n in free[open_.pop()]:
                if n not in found:
                    found.add(n)
                    open_.append(n)
        return frozenset(found)

    start = closed(starts)
    sets, table = {start: 0, frozenset(): 1}, []
    queue = [start, frozenset()]
    for state in queue:
        row = []
        for byte in range(256):
            to = [moves[n][1] for n in state if moves[n] and byte in moves[n][0]]
            to += [n for n in state if byte in loops[n]]
            then = closed(to) | start if anywhere else closed(to)
            if then not in sets:
                sets[then] = len(queue)
                queue.append(then)
            row.append(sets[then])
        table.append(row)
    accepts = [frozenset(ends[n] for n in state if n in ends) for state in queue]
    return _smallest(table, accepts)


def _smallest(table: list[list[int]], accepts: list[frozenset[int]]) -> Automaton:
    """Merge the states that no text can tell apart."""
    # The start and dead states keep the numbers 0 and 1.
    group = {}
    block = [group.setdefault((a, s if s < 2 else 2), len(group)) for s, a in enumerate(accepts)]
    while True:
        group = {}
        finer = [group.setdefault((block[s], tuple(block[t] for t in row)), len(group))
                 for s, row in enumerate(table)]
        if len(group) == len(set(block)):
            break
        block = finer
    first = {}
    for state, b in enumerate(block):
        first.setdefault(b, state)
    kept = sorted(first.values(), key=lambda s: (bool(accepts[s]), s))  # stable: 0 and 1 stay in front
    number = {block[s]: n for n, s in enumerate(kept)}
    return Automaton([number[block[t]] * 256 for s in kept for t in table[s]], [accepts[s] for s in kept],
                     256 * sum(not accepts[s] for s in kept))


def matched_rules(machine: Automaton, text: bytes) -> set[int]:
    """Rules that match anywhere, in one pass over ``text``."""
    moves, accepting, state, seen = machine.moves, machine.accepting, 0, set()
    for byte in text:
        state = moves[state + byte]
        if state >= accepting:
            seen.add(state)
    return {rule for state in seen for rule in machine.accepts[state >> 8]}


def longest_match(machine: Automaton, text: bytes, start: int) -> int:
    """End of the longest match that begins at ``start``, or -1."""
    state, found = 0, -1
    for at in range(start, len(text)):
        state = machine.moves[state + text[at]]
        if state == 256:
            break
        if state >= machine.accepting:
            found = at + 1
    return found
