"""Benchmark items and languages found by plain versions of the same rules; all texts are made up for the test."""

import random
from collections import Counter

from millstream.llm import contamination, language_id

WORDS = ["river", "stone", "q3", "blue,", "machine", "of", "the", "lantern", "walks", "ünder", "7", "glass"]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def damaged(rng, text, edits):
    chars = list(text)
    for _ in range(edits):
        at = rng.randrange(len(chars))
        rng.choice([lambda: chars.pop(at), lambda: chars.insert(at, "z"), lambda: chars.__setitem__(at, "y")])()
    return "".join(chars)


def least_edits(passage, text):
    """The smallest edit distance of a passage to any part of a text."""
    row = [0] * (len(text) + 1)
    for i, own in enumerate(passage, 1):
        above, row = row, [i]
        for j, other in enumerate(text, 1):
            row.append(min(above[j - 1] + (own != other), above[j] + 1, row[-1] + 1))
    return min(row)


def plain_matches(texts, items):
    found = set()
    for doc, text in texts:
        text = contamination.level(text or "")
        for key, item in items:
            own = contamination.passages(contamination.level(item or ""))
            edits = [(least_edits(p, text), len(p) // contamination.CHARACTERS_PER_EDIT) for p in own]
            held = [e for e, budget in edits if e <= budget]
            if own and 2 * len(held) >= len(own):
                found.add((doc, key, sum(held)))
    return found


def test_items_agree_with_full_edit_distances(spark):
    rng = random.Random(11)
    items = [(k, prose(rng, n)) for k, n in enumerate((4, 9, 12, 25, 40))] + [(90, ""), (91, None), (92, "Lantern   of THE\nriver stone " * 2)]
    texts = [(0, None), (1, ""), (2, prose(rng, 60))]
    for _, item in items:
        for edits in (0, 2, 5, 9):
            if item:
                texts.append((len(texts), prose(rng, 5) + " " + damaged(rng, item, edits) + " " + prose(rng, 5)))
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    expected = plain_matches(texts, items)
    assert len(expected) > 12
    assert {tuple(r) for r in contamination.find_items(docs, bench).collect()} == expected


def test_short_items_are_whole_words(spark):
    texts = ["nothing else", "say no more", "no", "x-no.", "no1", "piano", "我不知道", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(1, "No"), (2, "不知")], "item_id long, text string")
    assert {tuple(r) for r in contamination.find_items(docs, bench).collect()} == {(1, 1, 0), (2, 1, 0), (3, 1, 0), (6, 2, 0)}


def grams(text):
    """All n-grams of a text as code points, with 0 at the edges of words."""
    points = [0, *(ord(c) if c.isalpha() else 0 for c in text.lower()), 0]
    found = Counter()
    for before, here, after in zip(points, points[1:], points[2:]):
        if here:
            found.update([(here,), (here, after), (before, here, after)])
        elif after:
            found[here, after] += 1
    return found


def ranked(counts):
    order = sorted(counts, key=lambda gram: (-counts[gram], len(gram), gram))
    return {gram: rank for rank, gram in enumerate(order[: language_id.PROFILE_SIZE])}


def test_a_word_edge_is_no_letter():
    found, counts = language_id.gram_counts(language_id.letters([" a a"])[0])
    assert counts.tolist() == [2, 2, 2, 2]
    assert dict(zip(found.tolist(), counts.tolist(), strict=True))[ord("a")] == 2


def test_languages_agree_with_plain_profiles(spark):
    rng = random.Random(12)
    speech = {lang: ["".join(rng.choices(letters, k=rng.randint(1, 8))) for _ in range(150)] for lang, letters in
              {"aa": "aeioustrnl", "bb": "aeiouzkvß", "cc": "бвгдаеиоу"}.items()}
    train = [(" ".join(rng.choices(words, k=200)), lang) for lang, words in speech.items() for _ in range(4)]
    asked = [" ".join(rng.choices(speech[rng.choice(list(speech))], k=rng.randint(1, 30))) + rng.choice(["", " 12", "!"]) for _ in range(40)]
    asked += ["a", "aeio zk", "", "12", None]
    profiles = {lang: ranked(sum((grams(t) for t, own in train if own == lang), Counter())) for lang in speech}
    expected = []
    for text in asked:
        own, size = ranked(grams(text or "")), language_id.PROFILE_SIZE
        far = {lang: sum(abs(rank - p[g]) if g in p else size for g, rank in own.items()) for lang, p in profiles.items()}
        lang = min(far, key=lambda name: (far[name], name))
        expected.append((text, lang, round(1 - far[lang] / (len(own) * size), 9)) if own else (text, "und", 0.0))
    learned = language_id.learn_profiles(spark.createDataFrame(train, "text string, lang string"))
    found = language_id.predict_language(spark.createDataFrame([(t,) for t in asked], "text string"), learned).collect()
    assert Counter((r["text"], r["lang_pred"], round(r["score"], 9)) for r in found) == Counter(expected)
