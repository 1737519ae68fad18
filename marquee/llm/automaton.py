"""Regular expressions as one minimal deterministic automaton over bytes.

Rules are parsed to trees, joined into one nondeterministic automaton, made
deterministic by subset construction and minimised. The result is a flat
transition array that numpy steps through for thousands of stretches of text at
once. Supported: characters, escapes, classes, groups, ``|``, ``?``, ``*``,
``+`` and ``{m}``, ``{m,}``, ``{m,n}``.
"""

from __future__ import annotations

import re

import numpy as np

ESCAPES = {"d": "0-9", "w": "0-9A-Za-z_", "s": " \t\n\r\f\v"}


def parse(pattern: str):
    """The tree of a pattern: ("set", bytes), ("cat", parts), ("alt", parts) or ("rep", part, least, most)."""
    parts = re.findall(r"\[(?:\\.|[^\]])+\]|\{\d+(?:,\d*)?\}|\\x[0-9a-fA-F]{2}|\\.|.", pattern, re.S)

    def members(text: str) -> frozenset:
        text = re.sub(r"\\([dws])", lambda m: ESCAPES[m[1]], text)
        items = [x if len(x) == 1 else chr(int(x[2:], 16)) if x[1] == "x" and len(x) == 4 else x[1]
                 for x in re.findall(r"\\x[0-9a-fA-F]{2}|\\.|.", text, re.S)]
        found, i = set(), 0
        while i < len(items):
            if i + 2 < len(items) and items[i + 1] == "-":
                found.update(range(ord(items[i]), ord(items[i + 2]) + 1))
                i += 3
            else:
                found.add(ord(items[i]))
                i += 1
        return frozenset(found)

    def either():
        options = [sequence()]
        while parts and parts[0] == "|":
            parts.pop(0)
            options.append(sequence())
        return ("alt", options) if len(options) > 1 else options[0]

    def sequence():
        items = []
        while parts and parts[0] not in "|)":
            part = parts.pop(0)
            if part == "(":
                item = either()
                parts.pop(0)
            else:
                item = ("set", members(part[1:-1] if part[0] == "[" and len(part) > 1 else part))
            while parts and (parts[0] in "?*+" or re.fullmatch(r"\{.+\}", parts[0])):
                times = parts.pop(0)
                least, _, most = {"?": "0,1", "*": "0,", "+": "1,"}.get(times, times[1:-1]).partition(",")
                item = ("rep", item, int(least), int(most) if most else None if "," in times or times in "*+" else int(least))
            items.append(item)
        return ("cat", items)

    return either()


def reverse(tree):
    """The tree that matches the same strings read backwards."""
    kind = tree[0]
    if kind == "set":
        return tree
    if kind == "rep":
        return ("rep", reverse(tree[1]), *tree[2:])
    parts = [reverse(x) for x in tree[1]]
    return (kind, parts[::-1] if kind == "cat" else parts)


def required(tree):
    """The tree without an optional part at its end."""
    if tree[0] == "cat" and tree[1][-1][0] == "rep" and not tree[1][-1][2]:
        return ("cat", tree[1][:-1])
    return tree


def earliest(tree):
    """The tree without what an open repetition at its end can add, so each match ends as early as it can."""
    if tree[0] == "cat":
        return ("cat", [*tree[1][:-1], earliest(tree[1][-1])])
    if tree[0] == "rep" and tree[3] is None and tree[2]:
        return ("cat", [tree[1]] * tree[2])
    return tree


class Automaton:
    """The minimal deterministic automaton of several trees.

    ``search``: a match may begin at any byte, so a state accepts rule r where a
    match of r ends. Otherwise matches begin at the first byte only. States are
    multiples of ``width``, the start is 0 + ``start``, and accepting states come last.
    """

    def __init__(self, trees: list, search: bool):
        empty: list[list[int]] = []
        moves: list[tuple[frozenset, int] | None] = []

        def state() -> int:
            empty.append([])
            moves.append(None)
            return len(empty) - 1

        def build(tree, at: int) -> int:
            if tree[0] == "set":
                moves[at] = (tree[1], state())
                return moves[at][1]
            if tree[0] == "cat":
                for part in tree[1]:
                    inner = state()
                    empty[at].append(inner)
                    at = build(part, inner)
                return at
            if tree[0] == "alt":
                end = state()
                for part in tree[1]:
                    inner = state()
                    empty[at].append(inner)
                    empty[build(part, inner)].append(end)
                return end
            _, part, least, most = tree
            at = build(("cat", [part] * least), at)
            end = state()
            if most is None:
                again = state()
                empty[at].append(again)
                inner = state()
                empty[again] += [inner, end]
                empty[build(part, inner)].append(again)
                return end
            for _ in range(most - least):
                empty[at].append(end)
                inner = state()
                empty[at].append(inner)
                at = build(part, inner)
            empty[at].append(end)
            return end

        first = state()
        ends = {}
        for rule, tree in enumerate(trees):
            inner = state()
            empty[first].append(inner)
            ends[build(tree, inner)] = rule

        def closure(states) -> frozenset:
            seen, todo = set(states), list(states)
            while todo:
                for x in empty[todo.pop()]:
                    if x not in seen:
                        seen.add(x)
                        todo.append(x)
            return frozenset(x for x in seen if moves[x] or x in ends)

        # Bytes that no rule tells apart share a column.
        sets = sorted({m[0] for m in moves if m}, key=sorted)
        kinds: dict[tuple, int] = {}
        self.columns = np.array([kinds.setdefault(tuple(b in s for s in sets), len(kinds)) for b in range(256)], np.int32)
        sample = [int(np.flatnonzero(self.columns == k)[0]) for k in range(len(kinds))]

        start = closure([first])
        number, rows, todo = {start: 0}, [], [start]
        for now in todo:
            row = []
            for byte in sample:
                after = closure([moves[x][1] for x in now if moves[x] and byte in moves[x][0]])
                after = after | start if search else after
                if after not in number:
                    number[after] = len(number)
                    todo.append(after)
                row.append(number[after])
            rows.append(row)
        table = np.array(rows)
        accepts = np.array([sum(1 << r for r in {ends[x] for x in s if x in ends}) for s in todo], np.int64)

        # Merge states until only those that differ in what follows are apart.
        _, block = np.unique(accepts, return_inverse=True)
        while True:
            _, finer = np.unique(np.column_stack([block, block[table]]), axis=0, return_inverse=True)
            finer = finer.ravel()
            if finer.max() == block.max():
                break
            block = finer
        _, one = np.unique(block, return_index=True)
        order = np.argsort(accepts[one] != 0, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.width = len(kinds)
        self.table = place[block[table[one[order]]]] * self.width
        self.steps = self.table.ravel().astype(np.int32)
        self.accepts = accepts[one[order]]
        self.start = int(place[block[0]]) * self.width
        self.accepting = int((self.accepts == 0).sum()) * self.width
        # The same table for plain loops over single texts; a state nothing leads out of ends them.
        self.rows = (self.table[:, self.columns] // self.width).tolist()
        self.dead = next((i for i, r in enumerate(self.table) if (r == i * self.width).all() and not self.accepts[i]), -1)

    def scan(self, data: np.ndarray, lanes: int = 8192) -> tuple[np.ndarray, np.ndarray]:
        """Positions after which a rule's match ends, and the bit set of those rules.

        The array is cut into equal stretches that advance together. Each first
        assumes the start state; stretches whose predecessor ended elsewhere run
        again until they meet the states already known.
        """
        lanes = max(1, min(lanes, len(data) // 64))
        depth = -(-len(data) // lanes)
        padded = np.full(lanes * depth, 0xFF, np.uint8)
        padded[: len(data)] = data
        columns = np.ascontiguousarray(self.columns[padded].reshape(lanes, depth).T)
        states = np.empty((depth, lanes), np.int32)
        entry = np.full(lanes, self.start, np.int32)
        now = entry
        for j in range(depth):
            now = self.steps[now + columns[j]]
            states[j] = now
        while True:
            true = np.concatenate([[np.int32(self.start)], states[-1, :-1]])
            wrong = np.flatnonzero(true != entry)
            if not len(wrong):
                break
            entry = true
            now = true[wrong]
            for j in range(depth):
                now = self.steps[now + columns[j, wrong]]
                if (now == states[j, wrong]).all():
                    break
                states[j, wrong] = now
        at, lane = np.nonzero(states >= self.accepting)
        where = lane * depth + at + 1
        order = np.argsort(where)
        return where[order], self.accepts[states[at, lane][order] // self.width]

    def longest(self, text: bytes, start: int, end: int, step: int = 1) -> int | None:
        """The farthest end of a match that begins at ``start`` and stays before ``end``; step -1 reads backwards."""
        rows, accepts, dead = self.rows, self.accepts, self.dead
        state, found = self.start // self.width, None
        while start != end:
            state = rows[state][text[start if step == 1 else start - 1]]
            if state == dead:
                break
            start += step
            if accepts[state]:
                found = start
        return found

    def first_end(self, text: bytes, start: int) -> int | None:
        """Where the first match that lies at or after ``start`` can end at the earliest."""
        rows, state, least = self.rows, self.start // self.width, self.accepting // self.width
        for i in range(start, len(text)):
            state = rows[state][text[i]]
            if state >= least:
                return i + 1
        return None
