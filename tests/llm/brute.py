"""Plain versions of the operators, for small tables."""

import re
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SPACE = " \t\n\r\x0b\x0c"


def lower(t):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t)


def least(ids):
    return min((i for i in ids if i is not None), default=None)


def classes(ids, links):
    """The least id of each row's component, links being pairs of row numbers."""
    root = list(range(len(ids)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        root[find(a)] = find(b)
    groups = defaultdict(list)
    for i in range(len(ids)):
        groups[find(i)].append(ids[i])
    return [least(groups[find(i)]) for i in range(len(ids))]


def shingles(t):
    w = WORD.findall(lower(t or ""))
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} - {()}


def near_duplicates(docs):
    sets = [shingles(t) for _, t in docs]
    links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and sets[j]
             and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    return [(d, len(s), c) for (d, _), s, c in zip(docs, sets, classes([d for d, _ in docs], links))]


def shared_lines(docs, min_docs=5, min_chars=40):
    holders = defaultdict(set)
    order = lambda d: (d is not None, d or 0)
    for d, t in docs:
        for line in (t or "").split("\n"):
            if len(lower(line.strip(SPACE))) >= min_chars:
                holders[lower(line.strip(SPACE))].add(order(d))
    last = {k: max(v) for k, v in holders.items() if len(v) >= min_docs}
    return [(d, "\n".join(x for x in (t or "").split("\n")
                          if last.get(lower(x.strip(SPACE)), order(d)) == order(d))) for d, t in docs]


def without_passages(docs, width):
    words = [WORD.findall(t or "") for _, t in docs]
    count = Counter(tuple(w[i:i + width]) for w in words for i in range(len(w) - width + 1))
    out = []
    for (d, _), w in zip(docs, words):
        gone = {i + k for i in range(len(w) - width + 1) if count[tuple(w[i:i + width])] > 1 for k in range(width)}
        out.append((d, " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out
