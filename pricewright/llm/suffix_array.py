"""Suffix array of a byte string in linear time, by grouping suffixes on their Lyndon prefix.

First, suffixes are grouped by their first byte. The groups are processed from the highest to the
lowest. Each suffix of a group points to the last suffix before it that lies in a lower group. That
one continues with the group's prefix, once or several times, so it moves behind the others of its
own group, the more repeats the further. In the end a group holds the suffixes that share a Lyndon
prefix. Second, the suffixes are written in their final order: from each one that is placed, the
pointers lead to those that take the next free places of their groups. No renaming, no recursion.
"""

from __future__ import annotations


def suffix_array(text: bytes) -> list[int]:
    """Starts of all suffixes of ``text`` in ascending order, a shorter one before its extensions."""
    n = len(text) + 1  # the empty suffix comes first
    order = sorted(range(n - 1), key=text.__getitem__)
    order.insert(0, n - 1)
    place, group, size = [0] * n, [0] * n, [0] * n
    start = 0
    for at, suffix in enumerate(order):
        if at < 2 or text[suffix] != text[order[at - 1]]:
            start = at
        place[suffix], group[suffix] = at, start
        size[start] += 1

    previous = [-1] * n
    end = n - 1
    while end > 0:
        first = group[order[end]]
        if first == end:  # one suffix, so one at most moves: the usual case
            suffix = order[end]
            lower = suffix - 1
            while lower >= 0 and group[lower] >= first:
                lower = previous[lower]
            previous[suffix] = lower
            end -= 1
            if lower >= 0 and size[group[lower]] > 1:
                size[group[lower]] -= 1
                last, here = group[lower] + size[group[lower]], place[lower]
                order[here], order[last] = order[last], lower
                place[order[here]], place[lower] = here, last
                group[lower], size[last] = last, 1
            continue
        repeats: dict[int, int] = {}
        for suffix in sorted(order[first:end + 1]):
            lower = suffix - 1
            while lower >= 0 and group[lower] >= first:
                lower = previous[lower]
            previous[suffix] = lower
            if lower >= 0:
                repeats[lower] = repeats.get(lower, 0) + 1
        for times in sorted(set(repeats.values()), reverse=True):
            moved: dict[int, list[int]] = {}
            for suffix, count in repeats.items():
                if count == times:
                    moved.setdefault(group[suffix], []).append(suffix)
            for old, suffixes in moved.items():
                for suffix in suffixes:
                    size[old] -= 1
                    last, here = old + size[old], place[suffix]
                    order[here], order[last] = order[last], suffix
                    place[order[here]], place[suffix] = here, last
                new = old + size[old]
                for suffix in suffixes:
                    group[suffix] = new
                size[new] = len(suffixes)
        end = first - 1

    final, free, placed = [n - 1] + [-1] * (n - 1), list(range(n)), [False] * n
    placed[n - 1] = True
    for at in range(n):
        suffix = final[at] - 1
        while suffix >= 0 and not placed[suffix]:
            final[free[group[suffix]]] = suffix
            free[group[suffix]] += 1
            placed[suffix] = True
            suffix = previous[suffix]
    return final[1:]
