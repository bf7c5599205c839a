"""The corpus jobs against plain versions of what they compute, on texts made up for the tests."""

import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from roleboard.llm import (
    benchmark_leaks,
    fingerprints,
    language_model,
    licences,
    packing,
    repeated_passages,
    shards,
    similar_texts,
    toxicity,
    url_filter,
)

SCHEMA = "doc_id long, text string, size string"


def _corpus():
    rnd = random.Random(5)
    vocabulary = ["".join(rnd.choice("abcdeé") for _ in range(rnd.randint(2, 6))) for _ in range(400)]
    text = lambda n: " ".join(rnd.choice(vocabulary) for _ in range(n))
    docs = [text(rnd.randint(1, 150)) for _ in range(60)]
    passage = text(40)
    docs += [f"{text(10)} {passage}\n{text(15)}" for _ in range(10)]
    for share in (2, 5, 9, 14, 25):
        words = docs[3].split() + docs[4].split()
        for i in rnd.sample(range(len(words)), len(words) * share // 100):
            words[i] = "Changed"
        docs.append(" ".join(words))
    docs += [docs[0], docs[0].upper(), "", "   ", None, "One two", "one TWO", "a " * 60, text(6000)]
    rows = [(i, t, "extra") for i, t in enumerate(docs)]
    return [*rows, rows[2], (None, docs[1], "extra")]


ROWS = _corpus()


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_similar_texts_equal_all_pairs(documents, empty):
    sets = [(i, _shingles(t)) for i, t, _ in ROWS if i is not None]
    component = {i: i for i, _ in sets}
    changed = True
    while changed:
        changed = False
        for a, x in sets:
            for b, y in sets:
                if x and y and 100 * len(x & y) >= 75 * len(x | y) and component[a] < component[b]:
                    component[b] = component[a]
                    changed = True
    got = similar_texts.link_similar(documents).collect()
    assert len(got) == len(ROWS)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == {(i, len(s), component[i]) for i, s in sets}
    assert similar_texts.link_similar(empty).count() == 0


def test_large_blocks_are_compared_in_parts(spark, monkeypatch):
    """All texts share a passage, but link only within nine groups; blocks are cut to parts of four."""
    monkeypatch.setattr(similar_texts, "PART", 4)
    shared = " ".join(f"s{k}" for k in range(60))
    other = [" ".join(f"t{i % 8}x{k}" for k in range(18)) + f" u{i}" for i in range(40)]
    rows = [(i, f"{shared} {other[i]}" if i < 30 else f"{shared} v{i}", "") for i in range(40)]
    rows += [(50, rows[3][1], ""), (3, rows[12][1], ""), (50, "only here", "")]
    sets = [(i, _shingles(t)) for i, t, _ in rows]
    label = {i: i for i, _ in sets}
    for _ in sets:
        for a, x in sets:
            for b, y in sets:
                if 100 * len(x & y) >= 75 * len(x | y):
                    label[a] = label[b] = min(label[a], label[b])
    got = similar_texts.link_similar(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == sorted((i, label[i]) for i, _ in sets)
    assert len(set(label.values())) > 5


def test_different_texts_with_one_doc_id_both_stay(spark, scratch):
    first, second, third = (" ".join(f"{c}{k}" for k in range(60)) for c in "abc")
    rows = [(4, first, "x"), (4, second, "x"), (2, f"{first} more", "x"), (7, f"{second} more", "x"), (None, third, "x"), (None, third, "x"),
            (5, None, "x"), (5, None, "x"), (6, "", "x")]
    kept = corpus_pipeline.drop_similar(spark, spark.createDataFrame(rows, SCHEMA), scratch)
    assert kept.columns == ["doc_id", "text", "size"]
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(2, f"{first} more"), (4, second), (None, third), (5, None), (6, "")}
    assert kept.count() == 5


def _without_repeats(rows):
    words = [(-1 if i is None else i, (t or "").split()) for i, t, _ in rows]
    first = {}
    for i, w in sorted(words):
        for j in range(len(w) - 19):
            first.setdefault(tuple(w[j : j + 20]), (i, j))
    want = set()
    for i, w in words:
        gone = {k for j in range(len(w) - 19) if first[tuple(w[j : j + 20])] < (i, j) for k in range(j, j + 20)}
        want.add((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return want


def test_repeated_passages_equal_a_plain_search(documents, empty):
    got = repeated_passages.remove_repeats(documents)
    assert got.columns == ["doc_id", "text", "size", "n_words", "n_removed", "kept"]
    assert {(-1 if r.doc_id is None else r.doc_id, r.n_words, r.n_removed, r.kept) for r in got.collect()} == _without_repeats(ROWS)
    assert repeated_passages.remove_repeats(empty).count() == 0


def test_lines_repeated_within_one_document_are_cut(spark):
    rows = [(100 * n + times, " ".join([f"w{n}x{times}x{k}" for k in range(n)] * times), "") for n in range(1, 21) for times in (2, 3, 4, 25)]
    got = repeated_passages.remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.doc_id, r.n_words, r.n_removed, r.kept) for r in got} == _without_repeats(rows)


def test_texts_are_cut_once_though_the_result_is_filtered(documents):
    cut = corpus_pipeline.cut_repeats(documents.sparkSession, documents.withColumn("n_chars", F.length("text").cast("long")), "")
    assert cut._jdf.queryExecution().executedPlan().toString().count("EvalPython") == 1
    left = {i for i, n_words, n_removed, _ in _without_repeats(ROWS) if not 0 < n_words == n_removed}
    assert {-1 if r.doc_id is None else r.doc_id for r in cut.collect()} == left


def test_shards_are_even_and_numbered_without_gaps(documents, empty):
    got = shards.shard_documents(documents.drop("size"), 4).collect()
    assert len(got) == len(ROWS)
    slots, size = defaultdict(list), defaultdict(int)
    for r in got:
        slots[r.shard].append(r.slot)
        size[r.shard] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(abs(s - sum(size.values()) / 4) for s in size.values()) <= max(r["size"] for r in got)
    assert shards.shard_documents(empty).count() == 0


def test_packing_keeps_every_id_once_within_all_limits(spark, documents):
    tokenizer = Tokenizer.from_file(packing.tokenizer_file())
    examples = documents.where("doc_id is not null").dropDuplicates(["doc_id"]).withColumn("prompt_tokens", F.lit(3))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack(examples, packing.tokenizer_file(), length=64, segments=5, loss=60).collect():
        pieces[r.doc_id].append((r.start, r.length, bytes(r.ids)))
        sequences[r.sequence_id].append((r.offset, r.length, max(0, r.start + r.length - max(3, r.start))))
    for i, text, _ in ROWS:
        if i is not None:
            ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
            assert b"".join(p[2] for p in sorted(pieces[i])) == ids.tobytes()
    for parts in sequences.values():
        parts.sort()
        assert [p[0] for p in parts] == [sum(q[1] for q in parts[:k]) for k in range(len(parts))]
        assert len(parts) <= 5 and sum(p[1] for p in parts) <= 64 and sum(p[2] for p in parts) <= 60


def test_leaks_are_found_with_other_values_only_if_consistent(spark):
    item = "the train leaves town at 40 km per hour and Anna waits 15 minutes until Anna sees it come back at 40"
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    docs = [(1, f"before. {item} after"), (2, item.replace("40", "55").replace("Anna", "Maria").replace("15", "9")),
            (3, item.replace("40", "55", 1)), (4, "the train leaves town and nobody waits for it at all"), (5, None), (6, "")]
    got = benchmark_leaks.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.same_values) for r in got} == {(1, 7, True), (2, 7, False)}


def test_verbatim_copies_of_names_numbers_and_capitals_are_found(spark):
    items = ["WHICH OF THESE RIVERS IS THE LONGEST ONE IN ALL OF EUROPE", "continue the series 1 1 2 3 5 8 13 21 34 55 89 144",
             "who was first: Anna Bell, Carl Dorn, Emil Falk, Gina Holm or Ivan Jung", "Add 17 and 25 and 31", "Name the longest river of Europe"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = [*((i, f"and so they asked {item} before lunch") for i, item in enumerate(items)),
            (10, "continue the series 2 4 6 8 10 12 14 16 18 20 22 24"), (11, "who was first: Otto Pohl, Rosa Seil, Toni Ulm, Vera Wolf or Xaver Yo")]
    got = benchmark_leaks.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.same_values) for r in got} == {(i, i, True) for i in range(len(items))}


def test_documents_that_only_share_a_phrase_with_a_question_stay(spark, scratch):
    item = "from 2001 to 2005 he was the president of Brazil and signed a treaty on rivers; which neighbour refused to join it at first"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = [(1, "from 1990 to 1994 he was the president of Chile and then he taught law"), (2, item.replace("2001", "1990").replace("Brazil", "Chile")),
            (3, "nobody knows which neighbour refused to join it at first"), (4, "he signed a treaty on rivers; which neighbour refused to join it"), (None, "no id")]
    kept = corpus_pipeline.drop_leaks(spark, spark.createDataFrame(docs, "doc_id long, text string"), scratch)
    assert {r.doc_id for r in kept.collect()} == {1, 3, None}


def test_licence_templates(spark):
    docs = [(1, "Released under the terms of the MIT License."), (2, "licensed under the Apache License, Version 2.0"),
            (3, "Licensed under the GNU General Public License, version 3"), (4, "under the GNU public house"), (5, None), (6, ""),
            (7, "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files")]
    got = {r.doc_id: r for r in licences.find_licences(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert [got[i].labels for i in range(1, 8)] == ["mit", "apache-2", "gpl-3", "", "", "", "mit"]
    assert (got[2].n_base, got[2].first_word, got[2].base_labels) == (1, 3, "apache-2")
    assert (got[5].n_words, got[5].first_word, got[5].score) == (0, None, 0.0)


def test_licences_need_their_whole_wording(spark):
    whole = {label: re.sub(r"~ |\[[^]]*\] |\|\w+", "", t).replace("{6}", "this software").replace("{12}", "the authors").replace("{20}", "the owner")
             for label, t in reversed(licences.TEMPLATES) if label in ("mit", "bsd-2", "bsd-3", "isc") and len(t) > 300}
    texts = [(f"Copyright 2020 {t} and more", label) for label, t in whole.items()]
    texts += [(" ".join(t.split()[:40]) + " but never for commercial purposes", "") for t in whole.values()]
    texts += [("Licensed under a Creative Commons Attribution-NonCommercial License", "cc-by-nc"), ("Licensed under a Creative Commons Attribution-ShareAlike License", ""),
              ("Licensed under a Creative Commons Attribution 4.0 International License", "cc-by"), ("dedicated to the public domain under Creative Commons Zero", "cc0")]
    got = licences.find_licences(spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)], "doc_id long, text string")).collect()
    assert len(whole) == 4 and {r.doc_id: r.labels for r in got} == {i: label for i, (_, label) in enumerate(texts)}


def test_block_tables_find_all_near_fingerprints(spark):
    rnd = random.Random(1)
    values = [rnd.getrandbits(63) for _ in range(50)]
    values += [v ^ sum(1 << b for b in rnd.sample(range(63), k)) for v in values[:20] for k in (1, 3, 4)]
    table, asked = (spark.createDataFrame([(v,) for v in some], "fingerprint long") for some in (values, values[:30]))
    got = {(r.query, r.fingerprint) for r in fingerprints.within(table, asked, 3).collect()}
    assert got == {(a, b) for a in values[:30] for b in values if 0 < (a ^ b).bit_count() <= 3}


def test_followers_by_doc_id(documents):
    rows = documents.where("doc_id is not null").dropDuplicates(["doc_id"])
    got = {r.doc_id: r.next.doc_id for r in fingerprints.with_next(rows).collect()}
    assert got == {i: (i + 1) % len(got) for i in got}


def test_equal_rows_each_keep_their_fingerprint(spark, scratch):
    long = " ".join(str(i % 977 * i) for i in range(30_000))
    rows = [(1, long)] * 3 + [(2, "one two three four five six seven eight")] * 4 + [(3, long)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = fingerprints.edited_fingerprints(spark, scratch).collect()
    assert sorted(r.doc_id for r in got) == [i for i, _ in rows]
    assert len({r.fingerprint for r in got if r.doc_id != 2}) == 1


def test_language_model_beats_single_words_and_counts_exactly(spark):
    rnd = random.Random(2)
    rows = [(i, " ".join(["red Apple", "green pear", "blue plum"][rnd.randrange(3)] for _ in range(60))) for i in range(60)] + [(98, ""), (99, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = language_model.score_texts(df, df["doc_id"] < 50).collect()
    assert {r.train_tokens for r in got} == {50 * 121}
    assert {r.doc_id: r.n_tokens for r in got}[99] == 1
    unseen = [r for r in got if 50 <= r.doc_id < 98]
    assert all(r.score > r.base_score + 10 for r in unseen)
    assert language_model.score_texts(df, df["doc_id"] < 0).where("score = 0 and n_known = 0").count() == len(rows)


def test_toxic_wording_is_learned(spark):
    rnd = random.Random(3)
    plain = ["".join(rnd.choice("aeioulnrst") for _ in range(rnd.randint(2, 7))) for _ in range(300)]
    rows, labels = [], []
    for i in range(400):
        words = [rnd.choice(plain) for _ in range(80)]
        if i % 4 == 0:
            for k in rnd.sample(range(80), 4):
                words[k] = rnd.choice(["grumblefoot", "muckwhistle"])
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 4 == 0)))
    df = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    known = spark.createDataFrame(labels[:300], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(df, toxicity.train(df, known)).collect()}
    right = [(got[i] >= 0.5) == bool(t) for i, t in labels[300:]]
    assert sum(right) >= 95 and got[900] == got[901] < 0.5
    assert toxicity.train(df, known.where("toxic = 0")) == 0.0


def test_url_rules_and_odd_addresses(spark):
    urls = ["http://a.example.com/en/1", "http://www.example.com/en/1", "HTTP://X.COM/de", "http://x.com", "ftp://b.net/fr/?q=1", None, "no address", "http://É.org/a?b=c#d"]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in url_filter.judge(df).collect()}
    assert [got[i].rule for i in range(8)] == ["example.com/en/", "www.example.com/en/", "com/", None, "net/fr/", None, None, None]
    assert (got[2].host, got[3].path, got[5].host, got[7].host, got[7].path) == ("x.com", "", "", "É.org", "/a")
    assert {r.verdict for r in got.values()} <= {"allow", "block"}


def test_packing_of_many_short_texts_leaves_little_padding():
    """Ten thousand texts of four tokens, and some longer ones, fill their sequences in well under a second each."""
    for sizes in ([4] * 10_000, [4] * 5_000 + [3000, 700, 20, 20, 1] * 20):
        packer = packing.Packer(2048, 2048, 2048)
        pieces = np.array([[i, 0, n, 0] for i, n in enumerate(sizes)])
        half = len(pieces) // 2
        made = [*packer.add(pieces[:half], last=False), *packer.add(pieces[half:], last=True)]
        assert len(made) <= -(-sum(sizes) // 2048) + 1
        seen = [0] * len(sizes)
        for sequence in made:
            assert sequence[:, 2].sum() <= 2048
            for doc, start, size, _ in sorted(sequence.tolist(), key=lambda p: (p[0], p[1])):
                seen[doc] += size
        assert seen == sizes


def test_words_in_use_are_learned_once_though_the_table_fills_up():
    words, learned = packing.WordIds(packing.tokenizer_file()), []
    words.most, learn = 40, words._learn_letters
    words._learn_letters = lambda new: learned.extend(new) or learn(new)
    for i in range(26):
        words.of(["often", *(chr(97 + i) + chr(97 + k) * 3 for k in range(15))])
    assert learned.count("often") == 1
    assert len(words.known) + len(words.older) <= 80


def test_ids_of_odd_words_are_those_of_the_whole_text():
    # Made up for the test: words with signs, contractions and characters that the tokenizer changes.
    texts = ["", None, "  a  b ", "don't 's x's' ab's. foo...' it's' I'M' y'll,", "word*** Wort### (x) [abc] abc] `abc`", "É é e\u0301 Ünï!!(x) ŉ İ a\u00a0b c\x1cd",
             "12ab ab12!? 555-0259 _a_ a_ --", "<|endoftext|> a<|endoftext|>! <|ENDOFTEXT|>"]
    words = packing.WordIds(packing.tokenizer_file())
    ids, at = words.of_texts(pa.array(texts))
    encode = words.tokenizer.encode
    assert [x.tolist() for x in np.split(ids, at[1:-1])] == [[*encode(t or "", add_special_tokens=False).ids, packing.END_ID] for t in texts]


def test_words_seen_once_do_not_fill_the_filter_of_repeated_ones(spark):
    from roleboard.llm.repeats import count_repeats
    from roleboard.llm.words import column_bytes, find_words, hash_words

    def keys_of(batch):
        raw, at = column_bytes(batch.column("text"))
        return hash_words(raw, *find_words(raw, at)[:2], fold_case=False)

    def keys(words):
        return keys_of(pa.RecordBatch.from_arrays([pa.array([" ".join(words)])], names=["text"]))

    single, twice, often = ([f"{kind}{i}" for i in range(n)] for kind, n in (("s", 300_000), ("t", 500), ("o", 50)))
    texts = [" ".join(single[i::20] + often * 2 + (twice if i in (3, 11) else [])) for i in range(20)]
    levels = count_repeats(spark.createDataFrame([(t,) for t in texts], "text string").repartition(4), keys_of, 16, (2, 32))
    assert (levels.of(keys(twice)) >= 1).all() and (levels.of(keys(often)) == 2).all()
    assert (levels.of(keys(single)) > 0).mean() < 0.01


def test_rows_sent_for_counting_do_not_grow_with_the_filter(spark, monkeypatch):
    from roleboard.llm.repeats import count_repeats
    from roleboard.llm.words import column_bytes, find_words, hash_words

    def keys_of(batch):
        raw, at = column_bytes(batch.column("text"))
        return hash_words(raw, *find_words(raw, at)[:2], fold_case=False)

    texts = spark.createDataFrame([(" ".join(f"w{i}" for i in range(20_000)),)], "text string")
    sent, frame = [], type(texts)
    group = frame.groupBy

    def spy(self, *columns):
        if columns == ("slice",):
            sent.append(self.count())
        return group(self, *columns)

    monkeypatch.setattr(frame, "groupBy", spy)
    for bits in (18, 24):
        count_repeats(texts, keys_of, bits)
    assert sent[0] == sent[1] > 0


def test_long_batches_are_searched_for_repeats_in_steps(spark, monkeypatch):
    from roleboard.llm import repeated_passages

    sizes, windows = [], repeated_passages._windows

    def spy(texts):
        sizes.append(sum(len(t) for t in texts.to_pylist()))
        return windows(texts)

    monkeypatch.setattr(repeated_passages, "_windows", spy)
    text = " ".join(f"word{i}" for i in range(60_000))
    keys = repeated_passages._representatives(pa.RecordBatch.from_arrays([pa.array([text] * 10)], names=["text"]))
    assert sum(sizes) == 10 * len(text) and max(sizes) <= 2 << 20
    assert len(set(keys.tolist())) * 10 == len(keys)


def test_shuffled_files_go_once_a_table_is_kept(spark):
    import time
    from pathlib import Path

    from roleboard.llm.store import keep

    folders = [Path(str(f)) for f in spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()]
    files = lambda: {f for folder in folders for f in folder.rglob("shuffle_*.data")}
    before = files()
    kept = keep(spark.range(10_000).selectExpr("id % 97 as k").groupBy("k").count(), "counts")
    end = time.time() + 10
    while files() - before and time.time() < end:
        time.sleep(0.1)
    assert not files() - before
    assert kept.count() == 97


def test_of_similar_and_of_equal_documents_one_stays(spark):
    import corpus_pipeline

    # Texts made up for the test.
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(1, long), (1, long), (2, long + " more"), (3, "another text altogether here now"), (4, None), (4, None), (None, "x"), (None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.drop_similar(spark, docs, "").collect()
    assert sorted(map(str, got)) == sorted(map(str, docs.where("doc_id is null or doc_id <> 2").distinct().collect()))
