"""The audit of sources against a plain version, on texts made up for the test."""

import random
import re
from collections import Counter, defaultdict

import pytest

from millstream.llm import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "text string, lang string, source string, item int, value string, number int"


def plain(rows, documents, top):
    count, found, groups = defaultdict(Counter), Counter(), set()
    for text, lang, source in ((a or "", b or "", c or "") for a, b, c, *_ in rows):
        own = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text))
        count[lang, source] += own
        count[lang, None] += own
        found.update((lang, term) for term in own)
        groups.add((lang, source))
    out = set()
    for lang, source in groups:
        terms = [term for (own, term), n in found.items() if own == lang and n >= documents]

        def shares(key):
            total = sum(count[key][t] for t in terms) + 5 * len(terms)
            return {t: 1 + 10**9 * (count[key][t] + 5) // total for t in terms}

        own, usual = shares((lang, source)), shares((lang, None))
        pairs = [(-sum(abs(own[t] - p) for t, p in shares(g).items()), g[1]) for g in groups if g[0] == lang and g[1] != source]
        above = [(usual[t] - own[t], t) for t in terms if count[lang, source][t] and own[t] > usual[t]]
        for part, items in (("pair", sorted(pairs)), ("term", sorted(above)[:top])):
            out |= {(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return out


@pytest.mark.parametrize("nodes", [4, 1 << 16])
def test_sources_are_compared_exactly(spark, monkeypatch, nodes):
    monkeypatch.setattr(source_divergence, "NODES", nodes)
    rng = random.Random(2)
    words = ["Red", "rED", "blue", "één", "ÉÉN", "日本", "a", "b1c", "x_y", "don't", "green", "sea", "tree"]
    rows = [
        (" ".join(rng.choice(words[rng.randint(0, 6) :]) for _ in range(rng.randint(0, 30))), rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "s3", "s4", "s5", None]))
        for _ in range(400)
    ]
    rows += [(None, "fr", "s1"), ("", "fr", "s2"), ("rare words", "fr", "s3"), ("1 2 3", "es", None)]
    docs = spark.createDataFrame([(*row, 1, "mine", 2) for row in rows], SCHEMA).repartition(4)
    found = source_divergence.audit_sources(docs, documents=5, top=3)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    rows_found = [tuple(r) for r in found.collect()]
    assert set(rows_found) == plain(rows, 5, 3) and len(rows_found) == len(set(rows_found))
    assert source_divergence.audit_sources(docs.limit(0)).count() == 0
