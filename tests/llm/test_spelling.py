"""Spelling groups against all pairs of words.  The words are made up for the test."""

import random
import re
from collections import Counter

from starforge.llm import spelling


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def all_pairs(counts: dict[str, int]) -> list[tuple]:
    form, near = {}, {w: [x for x in counts if x != w and one_edit_apart(w, x)] for w in counts}
    for w, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        if best and counts[best] >= 2 * counts[w]:
            form[w] = best
    found = []
    for w in counts:
        root = w
        while root in form:
            root = form[root]
        found.append((w, form.get(w), root, counts[w], len(near[w]), counts.get(form.get(w))))
    return found


def in_order(rows) -> list[tuple]:
    return sorted((tuple(r) for r in rows), key=lambda r: r[0])


def test_groups_equal_all_pairs(spark):
    rng = random.Random(5)
    counts = {}
    for _ in range(60):
        word, n = "".join(rng.choices("abcdé", k=rng.randint(5, 9))), 6000
        while n >= 3:
            counts[word] = n
            n //= rng.choice([1, 2, 3, 10]) or 1
            at = rng.randrange(len(word))
            changed = rng.choice([word[:at] + word[at + 1:], word[:at] + rng.choice("abcdé") + word[at:], word[:at] + "d" + word[at + 1:]])
            if changed in counts or len(changed) < 5:
                break
            word = changed
    counts |= {"aaaaa": 7, "aaaaaa": 14, "aaaaaaa": 28, "ü" * 3000: 5, "ü" * 3001: 50}
    words = spark.createDataFrame([*counts.items(), ("aaaab", 2)], "word string, n long")
    found = in_order(spelling.group_variants(words).collect())
    assert found == in_order(all_pairs(counts))
    assert any(r[1] and r[1] != r[2] for r in found)


def test_word_counts_of_odd_texts(spark):
    texts = ["Straße straße STRAßE", None, "", "naïve-naïve x×y÷zäöü 日本語abcde", "Éclair éclair", "a" * 300_000 + " tiny", "12345 ,;!"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    expected = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", (t or "").encode().lower().decode()) if len(w) >= 5)
    assert {r.word: r.n for r in spelling.count_words(docs).collect()} == expected


def test_empty_table(spark):
    words = spelling.count_words(spark.createDataFrame([], "text string"))
    assert spelling.group_variants(words).collect() == []
