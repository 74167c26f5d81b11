"""Line removal against a plain version, on rows made up for the test."""

from collections import defaultdict

import pytest

from millstream.llm import repeated_lines

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, kept string, place int, key string"  # the last three clash with the operator's names
NOTICE = "All rights reserved."
TEXTS = [
    (5, f"first\n{NOTICE}\nlast line of five"),
    (3, f"\t {NOTICE.upper()}\x0b \n\n\n{NOTICE}\nonly here, only here"),
    (9, f"{NOTICE}\n{NOTICE}\n"),
    (9, f"another text of nine\n{NOTICE}"),
    (9, f"{NOTICE}\n{NOTICE}\n"),
    (7, "ÉTÉ à la plage\nété à la plage\n123456789"),
    (8, "Été à la plage\nÉTÉ à la plage\n123456789\nonly here, only here"),
    (10, None),
    (11, ""),
    (None, NOTICE),
    (None, None),
]


def plain(rows, length, documents):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    seen = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            if i is not None and len(key(line)) >= length:
                seen[key(line)].add(i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        left = [x for x in lines if i is None or len(seen[key(x)]) < documents or min(seen[key(x)]) == i]
        out.append((i, "\n".join(left), len(lines), len(lines) - len(left)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("frequent", [1, 1_000])
@pytest.mark.parametrize("documents", [2, 3])
def test_repeated_lines_go_but_in_the_first_document(spark, monkeypatch, frequent, documents):
    monkeypatch.setattr(repeated_lines, "FREQUENT", frequent)
    docs = spark.createDataFrame([(i, text, "mine", 1, "k") for i, text in TEXTS], SCHEMA)
    found = repeated_lines.remove_repeated_lines(docs, documents=documents)
    assert found.columns == ["doc_id", "text", "place", "key", "kept", "n_lines", "n_dropped"]
    rows = [(r["doc_id"], r["kept"], r["n_lines"], r["n_dropped"]) for r in found.collect()]
    assert sorted(rows, key=repr) == plain(TEXTS, 10, documents)


def test_a_long_text_and_an_empty_table(spark):
    text = "\n".join(f"line number {i % 7_000}" for i in range(50_000))
    docs = spark.createDataFrame([(1, "line number 17\nline number 6999"), (2, text)], "doc_id long, text string")
    found = {r["doc_id"]: r for r in repeated_lines.remove_repeated_lines(docs).collect()}
    assert found[2]["n_dropped"] == text.split("\n").count("line number 17") + text.split("\n").count("line number 6999")
    assert found[1]["n_dropped"] == 0 and "line number 17\n" not in found[2]["kept"]
    assert repeated_lines.remove_repeated_lines(docs.limit(0)).count() == 0
