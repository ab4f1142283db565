"""Phrase counts and scores against a plain count of every phrase."""

import random
import re
from collections import Counter, defaultdict

import pytest

from faultline.llm import phrase_trie, phrases


def plain_phrases(docs, least, covered_percent, top):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            own = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(own)
            counts[lang].update(tuple(own[i : i + n]) for n in (1, 2, 3, 4) for i in range(len(own) - n + 1))
    rows = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in candidates.items():
            inside = any(100 * b >= covered_percent * a for q, b in candidates.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q))))
            if not inside:
                score, _, l, r = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(found)[:top], 1):
            rows.append((lang, rank, p.decode(), -a, l, r, words[lang], -score))
    return sorted(rows)


@pytest.mark.parametrize("entries, burst", [(1_000_000, 4096), (50, 3)])
def test_phrases_match_a_plain_count(spark, monkeypatch, entries, burst):
    """Also with memory for a few phrases only, so that subtrees burst and are handed over early."""
    monkeypatch.setattr(phrases, "MOST_ENTRIES", entries)
    monkeypatch.setattr(phrases, "MOST_WORDS", 100)
    for module in (phrase_trie, phrases):
        monkeypatch.setattr(module, "BURST", burst)
    rng = random.Random(12)
    words = ["Größe", "a", "b", "the", "The", "of", "x" * 200, "x" * 199 + "y", "中文", "new", "york", "-", "3"]
    docs = [("en", None), ("en", ""), (None, "New York, new york. new york\tcity"), ("de", " \n. ,"), ("en", "a b " * 3000)]
    for k in range(120):
        marks = [" ", " ", " ", "  ", ", ", ".\n", "\x0b"]
        docs.append((["en", "de", None][k % 3], "".join(rng.choice(words) + rng.choice(marks) for _ in range(rng.randrange(80)))))
    table = spark.createDataFrame([(k, *d, "own") for k, d in enumerate(docs)], "doc_id long, lang string, text string, count string").repartition(3)
    rows = phrases.mine_phrases(table, least=5, top=40).collect()
    assert sorted(tuple(r) for r in rows) == plain_phrases(docs, 5, 80, 40)


def test_no_texts_have_no_phrases(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], "lang string, text string")).isEmpty()
    assert phrases.mine_phrases(spark.createDataFrame([("en", None), (None, "a b")], "lang string, text string")).isEmpty()
