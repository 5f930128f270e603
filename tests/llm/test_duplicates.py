"""Near duplicates and repeated lines against brute force. All texts are made up for the tests."""

import random

from vaultline.llm.line_dedup import within_one_edit, without_repeated_lines
from vaultline.llm.near_dups import near_duplicates

WORDS = [a + b + c for a in "bdfgk" for b in "aeiou" for c in ("lan", "mor", "nit", "pud", "res")]


def prose(rng, n):
    return [rng.choice(WORDS) for _ in range(n)]


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words))
        words[at : at + rng.choice((0, 1, 1))] = prose(rng, rng.choice((0, 1)))
    return words


def classes(texts):
    """The smallest number each text is linked to, from comparing all pairs."""
    sets = [{tuple(t[i : i + 5]) for i in range(max(1, len(t) - 4))} for t in texts]
    least = list(range(len(texts)))

    def root(i):
        while least[i] != i:
            i = least[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if 5 * len(a & sets[j]) >= 4 * len(a | sets[j]):
                x, y = sorted((root(i), root(j)))
                least[y] = x
    return [root(i) for i in range(len(texts))]


def test_near_duplicate_classes_equal_all_pairs(spark):
    rng = random.Random(11)
    base, opening = prose(rng, 140), prose(rng, 90)
    texts = [edited(rng, base, k % 9) for k in range(150)]  # many just below the threshold
    texts += [opening + prose(rng, 60) for _ in range(100)] + [opening + prose(rng, k) for k in range(10, 30)]
    texts += [edited(rng, texts[k], 1) for k in range(0, 250, 10)]
    rng.shuffle(texts)
    docs = spark.createDataFrame([(i, " ".join(t), 0) for i, t in enumerate(texts)], "doc_id long, text string, component int")
    got = {r.doc_id: r.class_id for r in near_duplicates(docs).collect()}
    assert [got[i] for i in range(len(texts))] == classes(texts)
    assert 20 < len(set(got.values())) < len(texts)


def lines_left(texts, min_words=10):
    """What stays of each text when lines are taken in order, each compared with all that stayed."""
    kept, seen, out = [], set(), []
    for text in texts:
        rest = []
        for line in text.split("\n"):
            words = line.split()
            if words and (tuple(words) in seen or len(words) >= min_words and any(
                    len(k) >= min_words and within_one_edit(words, k) for k in kept)):
                seen.add(tuple(words))
                continue
            if words:
                kept.append(words)
                seen.add(tuple(words))
            rest.append(line)
        out.append("\n".join(rest))
    return out


def test_lines_equal_brute_force(spark):
    rng = random.Random(3)
    lines = [prose(rng, rng.choice((3, 10, 11, 12, 30))) for _ in range(60)]
    for _ in range(240):  # chains of small changes
        lines.append(edited(rng, rng.choice(lines), rng.choice((0, 1, 1, 2))))
    rng.shuffle(lines)
    texts = ["\n".join(" ".join(w) + " " * (k % 2) for w in lines[k : k + 6]) for k in range(0, 300, 6)]
    names = "doc_id long, text string, gone int, of int, lines_dropped string, line int, row int"
    docs = spark.createDataFrame([(i, t, i, 2, "x", 3, 4) for i, t in enumerate(texts)], names).repartition(5)
    got = {r.doc_id: r for r in without_repeated_lines(docs).collect()}
    assert [got[i].text for i in range(len(texts))] == lines_left(texts)
    assert all((r.gone, r.of, r.line, r.row) == (i, 2, 3, 4) for i, r in got.items())


def test_only_neighbours_of_kept_lines_go(spark):
    words = [f"w{k}" for k in range(12)]
    chain = [" ".join(["x"] * k + words[k:]) for k in range(6)]
    (row,) = without_repeated_lines(spark.createDataFrame([(1, "\n".join(chain))], "doc_id long, text string")).collect()
    assert row.text.split("\n") == chain[::2] and row.lines_dropped == 3
