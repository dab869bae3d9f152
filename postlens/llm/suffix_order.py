"""Order strings with long common prefixes: multikey quicksort to a shallow depth, blind tries below it."""

from __future__ import annotations

SHALLOW = 12


def common(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    n = min(len(a), len(b))
    differing = int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])
    return n - (differing.bit_length() + 7) // 8


def deep_shallow(strings: list[bytes], depth: int = 0) -> tuple[list[int], list[int]]:
    """Sorted order of ``strings``, and each one's common prefix with the one before it (0 for the first).

    The strings must agree on their first ``depth`` bytes.
    """
    order: list[int] = []
    shared: list[int] = []
    stack = [(list(range(len(strings))), depth, 0)]
    while stack:
        rows, at, before = stack.pop()
        if len(rows) == 1 or at >= depth + SHALLOW:
            for row, prefix in _blind_trie(strings, rows) if len(rows) > 1 else [(rows[0], 0)]:
                order.append(row)
                shared.append(max(prefix, before) if len(order) > 1 else 0)
                before = 0
            continue
        byte = {row: strings[row][at] if at < len(strings[row]) else -1 for row in rows}
        pivot = byte[rows[len(rows) // 2]]
        parts = [[r for r in rows if byte[r] < pivot], [r for r in rows if byte[r] == pivot], [r for r in rows if byte[r] > pivot]]
        deeper = [at, at + 1 if pivot >= 0 else depth + SHALLOW, at]
        found = [(part, d) for part, d in zip(parts, deeper, strict=True) if part]
        stack.extend((part, d, at if i else before) for i, (part, d) in reversed(list(enumerate(found))))
    return order, shared


def _blind_trie(strings: list[bytes], rows: list[int]) -> list[tuple[int, int]]:
    """The rows in sorted order with their common prefixes.

    An inner node holds only the depth at which its strings part and the bytes
    that lead on. A string is led down blindly, compared once with the leaf it
    ends at, and hung in where they part. A leaf is a list of equal strings.
    """
    byte = lambda s, at: s[at] if at < len(s) else -1
    root: list | tuple = [rows[0]]
    for row in rows[1:]:
        string, node = strings[row], root
        while isinstance(node, tuple):
            node = node[1].get(byte(string, node[0])) or next(iter(node[1].values()))
        other = strings[node[0]]
        parting = common(string, other)
        if parting == len(string) == len(other):
            node.append(row)
            continue
        above, node = None, root
        while isinstance(node, tuple) and node[0] < parting:
            above, node = node, node[1][byte(string, node[0])]
        if isinstance(node, tuple) and node[0] == parting:
            node[1][byte(string, parting)] = [row]
            continue
        new = (parting, {byte(other, parting): node, byte(string, parting): [row]})
        if above is None:
            root = new
        else:
            above[1][byte(string, above[0])] = new
    out, stack = [], [(root, 0)]
    while stack:
        node, before = stack.pop()
        if isinstance(node, tuple):
            children = [node[1][b] for b in sorted(node[1])]
            stack.extend((child, node[0] if i else before) for i, child in reversed(list(enumerate(children))))
        else:
            out.append((node[0], before))
            out.extend((row, len(strings[row])) for row in node[1:])
    return out
