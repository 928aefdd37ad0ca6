"""Phrase mining written out plainly, for comparison."""

from __future__ import annotations

import re
from collections import Counter, defaultdict


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def best_phrases(rows, min_count, limit):
    """Rows (lang, rank, phrase, a, l, r, n, score) from (text, lang) rows, by counting every phrase."""
    counts = defaultdict(Counter)
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                counts[lang if lang is not None else "und"].update(
                    tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        longest = Counter()
        for phrase, a in f.items():
            if len(phrase) == 3 and a >= min_count:
                for part in (phrase[:2], phrase[1:]):
                    longest[part] = max(longest[part], a)
        found = []
        for phrase, a in f.items():
            if len(phrase) > 1 and a >= min_count and 100 * longest[phrase] < 50 * a:
                cuts = [(10 ** 6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                found.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        n = sum(a for phrase, a in f.items() if len(phrase) == 1)
        out += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:limit], 1)]
    return sorted(out)
