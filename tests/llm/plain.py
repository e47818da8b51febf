"""Slow, plain versions of the corpus operators, one document or pair at a time."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def ascii_lower(text: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def last_if_none(doc_id):
    return (doc_id is None, doc_id or 0)


def exact_duplicates(rows):
    """rows: (doc_id, text); gives (doc_id, keep_id, group_size, kept, text_sha256)."""
    groups: dict[str, list] = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(SPACE, " ", text or ""), []).append(doc_id)
    out = []
    for text, ids in groups.items():
        keep = min(ids, key=last_if_none)
        out += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    return out


def base_licenses(text):
    """(n_words, n_base, first_word, last_word, base_labels)."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text or ""))
    found = []
    for phrase, label in (("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved")):
        parts = phrase.split()
        found += [(k, label) for k in range(len(words)) if words[k : k + len(parts)] == parts]
    places = [k for k, _ in found]
    return len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in found}))


def base_secrets(text):
    """(n_assign, n_access, n_hex, base_sha256)."""
    text = text or ""
    key = "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in w) for w in ("password", "passwd", "secret", "token", "api_?key"))
    spans = []
    for order, (kind, pattern, group, least) in enumerate((
        ("assign", f"""({key})["']?\\x20*[:=]\\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    )):
        spans += [(m.start(), order, m.end(), kind) for m in re.finditer(pattern, text) if len(m.group(group)) >= least]
    spans.sort()
    written = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)
    kinds = Counter(s[3] for s in spans)
    return kinds["assign"], kinds["access"], kinds["hex"], hashlib.sha256(written.encode()).hexdigest()


def base_statistics(text):
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)."""
    text = text or ""
    words = re.findall(WORD, text)
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    times = Counter(windows)
    repeated = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(5)}
    n = len(words)
    return n, sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated), n < 10 or 100 * len(repeated) > 20 * n


def shingles(text, size):
    words = re.findall(WORD, ascii_lower(text or ""))
    if 0 < len(words) < size:
        return {tuple(words)}
    return {tuple(words[k : k + size]) for k in range(len(words) - size + 1)}


def similar_groups(rows, size, percent):
    """(doc_id, n_shingles, component_id) by comparing the documents that share a shingle."""
    sets = [(doc_id, shingles(text, size)) for doc_id, text in rows]
    leader = {i: i for i, _ in sets}

    def top(i):
        while leader[i] != i:
            i = leader[i]
        return i

    holders: dict[tuple, list[int]] = {}
    for k, (_, a) in enumerate(sets):
        common = Counter(j for s in a for j in holders.get(s, ()))
        for j, both in common.items():
            if 100 * both >= percent * (len(a) + len(sets[j][1]) - both):
                x, y = sorted((top(sets[k][0]), top(sets[j][0])))
                leader[y] = x
        for s in a:
            holders.setdefault(s, []).append(k)
    return [(i, len(s), top(i)) for i, s in sets]


def cut_repeats(rows, length=100):
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256)."""
    texts = [(last_if_none(i), i, (text or "").encode()) for i, text in rows]
    first: dict[bytes, tuple] = {}
    for when, _, text in texts:
        for k in range(len(text) - length + 1):
            window = text[k : k + length]
            first[window] = min(first.get(window, (when, k)), (when, k))
    out = []
    for when, i, text in texts:
        gone = bytearray(len(text))
        for k in range(len(text) - length + 1):
            if first[text[k : k + length]] < (when, k):
                gone[k : k + length] = b"\1" * length
        kept = bytes(b for b, g in zip(text, gone) if not g)
        out.append((i, len(text), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest()))
    return out
