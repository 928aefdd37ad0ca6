"""The audit of sources written out plainly, for comparison."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from plain_phrases import ascii_lower


def source_audit(rows, min_docs, top):
    """Rows (lang, source, part, item, value, rank) from (text, lang, source) rows, word by word."""
    counts, in_docs, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for row in rows:
        text, lang, source = (x or "" for x in row)
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text))
        groups[lang].add(source)
        in_docs[lang].update(set(words))
        counts[lang, source].update(words)
    out = []
    for lang, sources in groups.items():
        kept = [w for w, n in in_docs[lang].items() if n >= min_docs]

        def shares(count):
            total = sum(count[w] for w in kept)
            return {w: 1 + 10 ** 9 * (count[w] + 1) // (total + len(kept)) for w in kept}

        q = shares(sum((counts[lang, s] for s in sources), Counter()))
        share = {s: shares(counts[lang, s]) for s in sources}
        for s in sources:
            pairs = [(-sum((share[s][w] - share[t][w]) ** 2 // share[t][w] for w in kept), t.encode()) for t in sources - {s}]
            terms = [(-((p - q[w]) ** 2 // q[w]), w.encode()) for w, p in share[s].items() if counts[lang, s][w] and p > q[w]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item.decode(), -v, i) for i, (v, item) in enumerate(found, 1)]
    return sorted(out)
