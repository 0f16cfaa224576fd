"""Plain-Python versions of the corpus operators, to compare whole results with."""

import hashlib
import re
from collections import defaultdict

SPACE = " \t\n\x0b\x0c\r"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def exact_copies(rows):
    """rows: (doc_id, text). Gives doc_id -> (keep_id, size, kept, digest); ids are distinct."""
    groups = defaultdict(list)
    for doc, text in rows:
        groups["".join(c for c in text or "" if c not in SPACE)].append((-len(text or ""), doc))
    out = {}
    for squeezed, members in groups.items():
        keep = min(members)[1]
        for _, doc in members:
            out[doc] = (keep, len(members), doc == keep, sha(squeezed))
    return out


def repeated_lines(rows, least=20, documents=3):
    """Gives doc_id -> (lines, dropped, digest of the rest)."""
    key = lambda line: line.strip(SPACE).translate(LOWER)
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= least:
                holders[key(line)].add(doc)
    out = {}
    for doc, text in rows:
        lines = (text or "").split("\n")
        stays = [x for x in lines if len(holders[key(x)]) < documents or doc == max(holders[key(x)])]
        out[doc] = (len(lines), len(lines) - len(stays), sha("\n".join(stays)))
    return out


def contamination(rows, items, size=13):
    """Gives doc_id -> (words, hit, items, digest of items, contaminated)."""
    windows = defaultdict(set)
    for item, text in items:
        own = words(text)
        for k in range(max(1, len(own) - size + 1) if own else 0):
            windows[tuple(own[k : k + size])].add(str(item))
    sizes = {len(w) for w in windows}
    out = {}
    for doc, text in rows:
        own, hit, found = words(text), set(), set()
        for n in sizes:
            for k in range(len(own) - n + 1):
                if (w := tuple(own[k : k + n])) in windows:
                    hit.update(range(k, k + n))
                    found |= windows[w]
        out[doc] = (len(own), len(hit), len(found), sha(",".join(sorted(found))), bool(hit) and 20 * len(hit) >= len(own))
    return out


def prefix_trie(conversations):
    """conversations: id -> (role, text) of each turn. Gives one tuple for each distinct run of first turns."""
    members, ends, below = defaultdict(list), defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
        ends[tuple(turns)].append(conv)
    for node in members:
        if node:
            below[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[child] for child in below[node]) if below[node] else 1
        points = len(node[-1][1]) if node else 0
        saved[node] = (len(members[node]) - 1) * points + sum(saved[child] for child in below[node])
    return {
        (min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(below[node]),
         leaves[node], saved[node], sha(",".join(map(str, sorted(ends[node])))))
        for node, own in members.items()
    }


def word_runs(words, shortest=6, rounds=4):
    """(start, length, period) of each run, from trying every period."""
    found = {}
    for period in range(1, len(words) // rounds + 1):
        place = 0
        while place + period < len(words):
            start = place
            while place + period < len(words) and words[place] == words[place + period]:
                place += 1
            if place > start and place + period - start >= max(shortest, rounds * period):
                found.setdefault((start, place + period), period)
            place += place == start
    return sorted(((a, b - a, period) for (a, b), period in found.items()), key=lambda run: (run[0], run[2]))


def collapsed(words, runs):
    """The words that no run holds after its first round."""
    gone = {k for start, length, period in runs for k in range(start + period, start + length)}
    return " ".join(word for k, word in enumerate(words) if k not in gone)
