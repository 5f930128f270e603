"""Corpus operators against brute force on small rows, odd ones included. All texts are made up for the tests."""

import os
import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from vaultline.llm import exact_dedup, line_dedup, mixing, near_dups, neighbours, packing, pii, quality, token_counts, toxicity

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "pu", "ra") for b in ("dor", "fen", "gis", "hul", "jat", "kem")]


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice("abcdefgh") for _ in range(n))


def frame(spark, texts, **more):
    rows = [(i, t, *(v[i] for v in more.values())) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string" + "".join(f", {k} string" for k in more))


ODD = [None, "", " \n\t", prose(1, 60), prose(1, 60), prose(1, 59) + " other", prose(2, 3), prose(3, 3000), "é ß　字", "x" * 5000]


def test_mix_meets_targets_with_whole_copies(spark):
    sources = ["a", "b", None]
    docs = frame(spark, [prose(i, 5 + i % 90) for i in range(300)] + [None, ""], source=[sources[i % 3] for i in range(302)])
    sizes = mixing.word_sizes(docs)
    rows = mixing.mix(sizes, mixing.source_targets(sizes)).collect()
    assert len(rows) == 302 and all(r.taken == r.copies * r.size <= 3 * r.size for r in rows)
    source, total = {r.doc_id: sources[r.doc_id % 3] for r in rows}, sum(r.size for r in rows)
    for name, weight in zip(sources, (5, 2, 1)):
        own = [r for r in rows if source[r.doc_id] == name]
        assert own[0].target == pytest.approx(min(total * weight / 8, 3 * own[0].source_size), rel=1e-6)
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, abs=10)


def test_capped_source_passes_its_excess_on(spark):
    sizes = spark.createDataFrame([(1, "a", 10), (2, "b", 100), (3, "c", 90)], "doc_id long, source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert got == pytest.approx({"a": 30, "b": 170 * 2 / 3, "c": 170 / 3})


def test_neighbours_rank_by_inner_product(spark):
    rng = random.Random(5)
    rows = [(i, [rng.gauss(0, 1) * (1 + i % 3) for _ in range(8)]) for i in range(60)] + [(60, None), (61, [0.0] * 8), (62, [float("nan")] * 8)]
    rows += [(63, rows[1][1]), (64, rows[1][1])]
    got = defaultdict(list)
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    for r in neighbours.nearest(vectors, "vec_id % 20 = 0", k=5, probes=32).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    usable, hits = {i: v for i, v in rows if i not in (60, 61, 62)}, 0
    assert set(got) == {0, 20, 40}
    for q, found in got.items():
        score = {i: sum(a * b for a, b in zip(v, usable[q])) for i, v in usable.items() if i != q}
        assert found == sorted(found, key=lambda i: (-score[i], i)) and len(found) == 5
        hits += len(set(found) & set(sorted(score, key=lambda i: (-score[i], i))[:5]))
    assert hits >= 14


def test_neighbours_are_found_beside_vectors_of_other_lengths(spark):
    import numpy as np

    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[7] *= 5
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in neighbours.nearest(rows, "vec_id % 20 = 0").collect()}
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    best = {(q, int(i)) for q in range(0, 1000, 20) for i in np.argsort(-scores[q])[:20]}
    assert len(found & best) >= 0.9 * len(best)


def test_personal_data_has_places_in_code_points(spark):
    docs = frame(spark, ["é a@b.c_d@e.fr 1.2.3.4.5.6.7.8 300.1.1.1", "4111 1111 1111 1111 +1 (988) 555-2485 or 4111111111111112", None, "7 " * 3000])
    rows = {r.doc_id: r for r in pii.personal_data(docs).collect()}
    assert rows[0].spans.startswith("email:2:7,email:7:14,ip:15:22,ip:23:30") and (rows[0].n_email, rows[0].n_ip) == (2, 2)
    assert rows[1].spans.startswith("card:0:19,phone:20:37") and (rows[1].n_card, rows[1].n_phone) == (1, 1)
    assert rows[2].spans == "" and rows[3].n_card == 0


def test_redaction_is_learnt_from_every_span(spark):
    # Made up for the test: very many words with a digit, and one address.
    span = "named_struct('start', 0, 'end', length({0}), 'match', {0}, 'before', '', 'after', '', 'known', {1}) AS s"
    spans = spark.range(400_000).selectExpr(span.format("concat('w', id % 10)", "false"))
    known = spark.range(1).selectExpr(span.format("'anna@example.org'", "true"))
    redacted = pii.learn_redaction(spans.unionByName(known))
    assert [r.s.match for r in spans.limit(5).unionByName(known).where(redacted).collect()] == ["anna@example.org"]


def test_near_duplicates_are_linked(spark):
    texts = ODD + [prose(9, 400), prose(9, 400) + " end", prose(9, 380)]
    rows = {r.doc_id: r for r in near_dups.near_duplicates(frame(spark, texts)).collect()}
    assert [rows[i].class_id for i in range(len(texts))] == [0, 1, 2, 3, 3, 3, 6, 7, 8, 9, 10, 10, 10]
    assert [r.doc_id for r in rows.values() if not r.kept and r.class_size == 3]


def test_a_passage_repeated_in_one_copy_does_not_hide_it(spark):
    texts = [f"{prose(k, 1000)} {' '.join([prose(-k, 16)] * times)}" for k in range(1, 5) for times in (1, 200)]
    rows = {r.doc_id: r.class_id for r in near_dups.near_duplicates(frame(spark, texts)).collect()}
    assert rows == {i: i - i % 2 for i in range(8)}


def test_signatures_estimate_similarity():
    import numpy as np

    left, right = np.arange(1, 301, dtype=np.uint64), np.arange(101, 401, dtype=np.uint64)
    same = near_dups.signature(left, np.ones(300), 2000) == near_dups.signature(right, np.ones(300), 2000)
    assert same.mean() == pytest.approx(0.5, abs=0.05)


def test_disguised_insults_are_restored_and_scored(spark):
    texts = [prose(i, 80) + (" grumbold " if i % 4 == 0 else " ") + prose(-i, 20) for i in range(200)]
    docs = frame(spark, [*texts, "such a grumb0ld", "g r u m b o l d", None, ""])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    rows = {r.doc_id: r for r in toxicity.toxicity_scores(docs, labels).collect()}
    assert all(rows[i].predicted == (i % 4 == 0) for i in range(200))
    assert [rows[i].predicted for i in range(200, 204)] == [1, 1, 0, 0]


def test_insults_are_found_in_spaced_out_text(spark):
    texts = [prose(i, 80) + (" grumbold " if i % 4 == 0 else " ") + prose(-i, 20) for i in range(200)]
    hidden = ["g r u m b 0 l d", "9-r-u-m-8-0-1-d", " ".join("yougrumbold"), " ".join(prose(5, 9).replace(" ", "") + "grumb0ld" + "kador" * 9)]
    clean = [" ".join(prose(6, 12).replace(" ", "")), "1 2 3 4 5 6 7 8 9"]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    rows = {r.doc_id: r for r in toxicity.toxicity_scores(frame(spark, texts + hidden + clean), labels).collect()}
    assert [rows[i].predicted for i in range(200, 206)] == [1, 1, 1, 1, 0, 0]


def test_calibration_holds_for_nearly_separate_evidence():
    import numpy as np

    for seed in range(40):
        rng = np.random.default_rng(seed)
        clean = np.where(rng.random(9000) < 0.002, rng.uniform(5, 15, 9000), 0.0)
        evidence = np.concatenate([clean, rng.gamma(4, 12, 900) + 8])
        slope, offset = toxicity._calibrate(evidence, np.repeat([0.0, 1.0], [9000, 900]))
        assert 0.1 < slope < 10 and offset < -2, seed


def test_token_totals_at_every_limit(spark):
    lengths = [0, 3, 3, 10, 2000, 5000]
    rows = token_counts.length_histogram(spark.createDataFrame([(n,) for n in lengths], "tokens long")).collect()
    assert sorted(r.context_limit for r in rows) == sorted(set(lengths))
    for r in rows:
        assert r.tokens_truncated == sum(min(n, r.context_limit) for n in lengths)
        assert r.documents_within == sum(n <= r.context_limit for n in lengths)
        assert r.tokens_within == sum(n for n in lengths if n <= r.context_limit)


def test_packed_pieces_hold_every_token_once(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ODD + [prose(i, 20 * i) for i in range(1, 60)] + ["it's 5² <|endoftext|> Σίσυφος"]
    rows = packing.pack(frame(spark, texts), path).collect()
    library, seats = Tokenizer.from_file(path), defaultdict(list)
    for i, text in enumerate(texts):
        ids, at = [*library.encode(text or "", add_special_tokens=False).ids, 1], 0
        for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start):
            part = b"".join(x.to_bytes(4, "little") for x in ids[at : at + r.length])
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(part))
            at += r.length
            seats[r.sequence_id].append((r.offset, r.length))
        assert at == len(ids)
    for pieces in seats.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))]
        assert sum(n for _, n in pieces) <= packing.WINDOW


def test_repeated_lines_match_brute_force(spark):
    rng, lines = random.Random(3), [prose(i, 12 + i % 5).split() for i in range(8)]
    texts = []
    for _ in range(30):
        own = []
        for line in rng.sample(lines, 3):
            line, k = list(line), rng.randrange(len(line))
            change = rng.choice("keep cut add swap".split())
            line[k : k + (change in ("cut", "swap"))] = [rng.choice(WORDS)] if change in ("add", "swap") else []
            own.append(" ".join(line))
        texts.append("\n".join(own))
    got = {(r.doc_id, r.line) for r in line_dedup.repeated_lines(frame(spark, texts + ODD)).collect()}
    long = [((i, k), t.split()) for i, text in enumerate(texts + ODD) for k, t in enumerate((text or "").split("\n")) if len(t.split()) >= 10]
    kept, gone = [], set()
    for place, line in long:  # a line goes if one that stayed is as good as equal
        if any(line_dedup.within_one_edit(x, line) for x in kept):
            gone.add(place)
        else:
            kept.append(line)
    assert got == gone
    rest = line_dedup.without_repeated_lines(frame(spark, texts + ODD)).collect()
    assert len(rest) == len(texts) + len(ODD) and sum(r.lines_dropped for r in rest) == len(got)


def test_short_lines_go_only_as_exact_repeats(spark):
    texts = ["Free to share.\n\nfirst own line\nyes", "Free to share.\n\nsecond own line\nyes", "yes\n \nFree to  share.\nyes", "Free to share"]
    rows = {r.doc_id: r for r in line_dedup.without_repeated_lines(frame(spark, texts)).collect()}
    assert [rows[i].text for i in range(4)] == [texts[0], "\nsecond own line", " ", texts[3]]
    assert [rows[i].lines_dropped for i in range(4)] == [0, 2, 3, 0]


def test_exact_duplicates_ignore_runs_of_blanks(spark):
    texts = ["a  b", "a\n\tb", "a b ", None, "", "c", "a b"]
    rows = {r.doc_id: r for r in exact_dedup.exact_duplicates(frame(spark, texts)).collect()}
    assert [rows[i].keep_id for i in range(7)] == [0, 0, 2, 3, 3, 5, 0]
    assert [rows[i].group_size for i in range(7)] == [3, 3, 1, 2, 2, 1, 3]


def test_radix_trie_counts_every_string():
    rng, trie = random.Random(1), exact_dedup.RadixTrie()
    keys = [bytes(rng.choices(b"ab", k=rng.randrange(7))) for _ in range(500)]
    for i, key in enumerate(keys):
        trie.insert(key, i)
    assert {k: (owner, n) for k, owner, n in trie.items()} == {k: (keys.index(k), n) for k, n in Counter(keys).items()}


def test_quality_rules_tell_junk_from_prose(spark):
    texts = [prose(i, 100) if i % 3 else (prose(i, 5).upper() + "!! ") * 20 for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)], "doc_id long, quality int")
    rows = quality.quality_scores(frame(spark, [*texts, None]), labels).collect()
    assert len(rows) == 301
    assert all(r.predicted == (r.doc_id % 3 > 0) for r in rows if r.held_out and r.doc_id < 300)


def test_pipeline_stages_treat_documents_without_id_alike(spark, tmp_path):
    import corpus_pipeline

    rows = [(i, prose(i, 80) + (" grumbold " if i % 4 == 0 else " ") + prose(-i, 20), "a") for i in range(200)]
    rows += [(None, prose(i, 90 + i % 7) + (" grumbold" if i == 300 else ""), "a") for i in range(300, 306)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    left = sorted(r[1] for r in rows if r[0] is None and "grumbold" not in r[1])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        assert sorted(r.text for r in docs.where("doc_id IS NULL").collect()) == left, name
        assert docs.count() == 155, name
    pieces = corpus_pipeline.pack_sequences(spark, docs, str(tmp_path))
    assert pieces.where("doc_id IS NULL AND start = 0").count() == len(left)


def test_empty_tables(spark):
    docs, labels = frame(spark, []), spark.createDataFrame([], "doc_id long, toxic int, quality int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for result in (near_dups.near_duplicates(docs), exact_dedup.exact_duplicates(docs), line_dedup.without_repeated_lines(docs),
                   pii.personal_data(docs), toxicity.toxicity_scores(docs, labels), quality.quality_scores(docs, labels),
                   neighbours.nearest(vectors, "vec_id % 20 = 0"), packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")),
                   token_counts.length_histogram(docs.select(F.col("doc_id").alias("tokens")))):
        assert result.count() == 0
    sizes = mixing.word_sizes(docs.withColumn("source", F.lit("a")))
    assert mixing.mix(sizes, mixing.source_targets(sizes)).count() == 0
