"""Corpus operators on small invented rows, against plain brute-force versions."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from candela.llm import (contamination, mixing, near_duplicates, personal_data, quality, sharding,
                         token_counts, tokens, top_k, wordhash)
from candela.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, mix_slot string"
CAPITALS = {i: i + 32 for i in range(65, 91)}


def invented_texts() -> list[str | None]:
    """Texts of random words made up for the test, with near copies, repeats, and odd ones."""
    rng = random.Random(3)
    words = [f"w{i}é" if i % 7 == 0 else f"w{i}" for i in range(400)]
    texts: list[str | None] = [" ".join(rng.choices(words, k=rng.randint(20, 120))) for _ in range(40)]
    for i in range(12):
        copy = texts[i].split()
        copy[rng.randrange(len(copy))] = "Other"
        texts.append(" ".join(copy))
    return [*texts, texts[0], texts[0], None, "", "  \n ", "one", "ONE", "a b c", "in " * 3000, "É" * 200]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", None if i % 9 == 0 else f"s{i % 3}", None, "x", "y") for i, t in enumerate(invented_texts())]
    return spark.createDataFrame([*rows, (None, "text without an id", None, None, None, None, None), rows[5]], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_word_hashes_follow_words():
    texts = pa.array(["A  b\tc", None, "", " a b c ", "é b"])
    words, first = wordhash.word_hashes(texts)
    assert first.tolist() == [0, 3, 3, 3, 6, 8]
    assert words[:3].tolist() == words[3:6].tolist() and words[7] == words[1] and words[6] not in words[:6]


def test_components_of_chain_and_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**dict.fromkeys(range(21), 0), **dict.fromkeys(range(100, 130), 100)}


def test_near_duplicates_equal_brute_force(docs):
    texts = {r.doc_id: r.text for r in docs.collect() if r.doc_id is not None}
    sets = {}
    for i, t in texts.items():
        w = (t or "").translate(CAPITALS).split()
        sets[i] = {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    group = {i: i for i in texts}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = near_duplicates.near_duplicates(docs, shingle_words=4).collect()
    assert len(got) == docs.count()
    for r in got:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), group[r.doc_id],
                                                              group[r.doc_id] == r.doc_id)


def test_columns_of_the_caller_survive(spark):
    names = ["_a", "_bytes", "_bucket", "_parcel", "_source", "_block", "_rank", "_doc", "_words", "_found", "_hits", "_items",
             "_key", "_of", "row", "key", "place", "_size", "_order"]
    rows = [(i, f"text number {i} of ten", "s", *[f"{n}{i}" for n in names]) for i in range(10)]
    docs = spark.createDataFrame(rows, ", ".join(f"{n} {t}" for n, t in [
        ("doc_id", "long"), ("text", "string"), ("source", "string"), *[(n, "string") for n in names]]))
    items = spark.createDataFrame([(1, "text number")], "item_id long, text string")
    for result in (sharding.shard_documents(docs), mixing.mix_sources(docs), contamination.contamination(docs, items),
                   near_duplicates.without_near_duplicates(docs)):
        assert result.columns[:len(docs.columns)] == docs.columns
        assert sorted(map(tuple, result.select(docs.columns).collect())) == rows


def test_shards_hold_equal_texts_and_sizes(docs):
    got = sharding.shard_documents(docs, shards=4).collect()
    assert len(got) == docs.count()
    size, slots, homes = collections.Counter(), collections.defaultdict(list), collections.defaultdict(set)
    for r in got:
        size[r.shard] += len((r.text or "").encode()) + 1
        slots[r.shard].append(r.slot)
        homes[r.text or ""].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())
    others = sorted(size.values())[:-1]
    assert max(others) - min(others) <= 0.02 * max(others)


def test_best_fit_takes_the_tightest_bin():
    assert sharding.best_fit_decreasing([6, 5, 4, 3, 2], 10, 2) == [0, 1, 0, 1, 1]
    assert sharding.best_fit_decreasing([6, 6, 6], 10, 2) is None
    assert sharding.pack([], 3) == []


def test_mixing_stays_within_a_block_of_the_weights(spark):
    rows = [(i, "abc"[min(2, i % 8)]) for i in range(1600)]
    docs = spark.createDataFrame([(i, "t", s) for i, s in rows], "doc_id long, text string, source string")
    weights = {"a": 0.5, "b": 0.3, "c": 0.2}
    got = mixing.mix_sources(docs, weights, block_rows=2).collect()
    assert sorted(r.doc_id for r in got) == list(range(1600))
    served = [r.source for r in got if r.mix_row == 0]
    count = collections.Counter()
    for n, source in enumerate(served[:200], 1):
        count[source] += 1
        assert all(abs(count[s] - w * n) < 1 for s, w in weights.items())


def test_mixing_follows_unrounded_weights(spark):
    rows = {"a": 1340, "b": 2656, "c": 4}
    docs = spark.createDataFrame([(i, s) for i, s in enumerate(s for s, n in rows.items() for _ in range(n))],
                                 "doc_id long, source string")
    weights = {"a": 0.335, "b": 0.664, "c": 0.001}
    got = mixing.mix_sources(docs, weights, block_rows=1).collect()
    assert [r.mix_slot for r in got] == list(range(4000)) and len({r.doc_id for r in got}) == 4000
    count = collections.Counter()
    for n, r in enumerate(got, 1):
        count[r.source] += 1
        assert all(abs(count[s] - w * n) < 1 for s, w in weights.items())


def test_sources_that_run_out_leave_their_slots_to_the_others():
    blocks, weights = [30, 400, 7, 200], [500, 301, 150, 49]
    served, count, ideal = list(mixing.served_sources(blocks, weights)), [0] * 4, [0.0] * 4
    assert [served.count(i) for i in range(4)] == blocks
    for source in served:
        count[source] += 1
        time = 1.0
        while time > 1e-9:  # all sources at once, up to the next one that runs out
            on = [i for i in range(4) if blocks[i] - ideal[i] > 1e-9]
            speed = {i: weights[i] / sum(weights[j] for j in on) for i in on}
            step = min([time, *((blocks[i] - ideal[i]) / speed[i] for i in on)])
            for i in on:
                ideal[i] += step * speed[i]
            time -= step
        assert all(abs(c - x) < 1 + 1e-6 for c, x in zip(count, ideal))


def test_contamination_equals_brute_force(spark, docs):
    texts = {r.doc_id: r.text for r in docs.collect()}
    items = [(1, " ".join(texts[3].split()[2:22])), (2, texts[9]), (3, "one"), (4, None), (5, ""), (10, "W1, w2")]
    got = contamination.contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    words = lambda t: re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(CAPITALS))
    runs = collections.defaultdict(set)
    for i, t in items:
        w = words(t)
        for k in range(max(1, len(w) - 12) if w else 0):
            runs[tuple(w[k:k + 13])].add(str(i))
    for r in got:
        w, hit, found = words(r.text), set(), set()
        for run, ids in runs.items():
            for k in range(len(w) - len(run) + 1):
                if tuple(w[k:k + len(run)]) == run:
                    hit |= set(range(k, k + len(run)))
                    found |= ids
        assert (r.n_words, r.n_hit, r.n_items) == (len(w), len(hit), len(found))
        assert r.items_sha256 == hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(w))


def test_contaminated_rows_that_stand_twice_are_found(spark):
    item = " ".join(f"w{i}" for i in range(15))
    rows = [(1, f"so {item} on"), (1, f"so {item} on"), (None, item), (None, item), (2, item), (3, "w1 w2")]
    got = contamination.contamination(spark.createDataFrame(rows, "doc_id long, text string"),
                                      spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert len(got) == len(rows)
    assert all((r.n_hit, r.n_items, r.contaminated) == ((0, 0, False) if r.doc_id == 3 else (15, 1, True)) for r in got)


def test_proximity_matches_allow_slack(spark):
    docs = spark.createDataFrame([(1, "alpha beta gamma"), (2, "alpha so beta gamma"), (3, "gamma beta")],
                                 "doc long, text string")
    phrases = contamination.benchmark_phrases(spark.createDataFrame([(1, "alpha beta gamma")], "item_id long, text string"))
    index = contamination.word_index(docs, phrases.selectExpr("explode(words) as word"))
    near = lambda slack: {r.doc for r in contamination.phrase_matches(index, phrases, slack).collect()}
    assert near(0) == {1} and near(1) == {1, 2}


def test_personal_data_parsers():
    # Addresses and numbers made up for the test.
    text = ("+1 (555) 010-9999, a.b@c.example.org@d.e 10.0.0.256 1.2.3.4.5, 4111 1111 1111 1111, 4111-1111-1111-1112 "
            "see https://x.example/y?z=1. account no: AB12345678 " + "7" * 50)
    got = personal_data.find_personal_data(text, personal_data.anchors())
    found = {k: [text[a:b] for a, b in v] for k, v in got.items()}
    assert found == {"email": ["a.b@c.example.org"], "ip": ["1.2.3.4"], "card": ["4111 1111 1111 1111"],
                     "phone": ["+1 (555) 010-9999"], "url": ["https://x.example/y?z=1"], "account": ["AB12345678"]}


def test_base_kinds_equal_plain_patterns():
    """Random strings of the characters that matter, made up for the test."""
    base = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
            "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
            "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(re.sub(r"\D", "", m)) <= 19
                     and personal_data.luhn(re.sub(r"\D", "", m))),
            "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub(r"\D", "", m)) <= 15)}
    rng, machine, seen = random.Random(4), personal_data.anchors(), collections.Counter()
    for size in [*range(60)] * 60 + [20_000]:
        text = "".join(rng.choices("0123456789 -.+()@ax\n\u00e9", [9] * 10 + [6, 4, 6, 3, 1, 1, 3, 3, 2, 1, 1], k=size))
        text += rng.choice(["", "4111 1111 1111 1111", " +49 30 901820", "a.b@c-d.example", "10.20.30.40"])
        found = personal_data.find_personal_data(text, machine)
        for kind, (pattern, valid) in base.items():
            want = [m.span() for m in re.finditer(pattern, text) if valid(m.group())]
            got = [tuple(x) for x in found.get(kind, [])]
            assert set(want) <= set(got), (kind, text)
            seen[kind] += len(want)
    assert min(seen[k] for k in base) > 100


def test_token_files_round_trip(spark, docs, tmp_path):
    from tokenizers import Tokenizer
    definition = tokens.tokenizer_definition(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    odd = spark.createDataFrame([(100, "a  b  c\x1c d's \xa0 x\n\n y "), (101, "don't<|endoftext|> 12,5")],
                                "doc_id long, text string")
    rows = docs.select("doc_id", "text").union(odd)
    tokens.write_tokens(rows, definition, str(tmp_path / "t"))
    got = tokens.read_tokens(spark, str(tmp_path / "t")).orderBy("start").collect()
    plain = Tokenizer.from_str(definition)
    texts = {r.doc_id: r.text for r in rows.collect()}
    start = 0
    for r in got:
        assert r.ids == plain.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [2]
        assert (r.start, r.n_tokens) == (start, len(r.ids))
        start += r.n_tokens
    assert len(got) == rows.count()


def test_token_counts_stitch_blocks(spark, tmp_path):
    stream = np.array([5, 6, 0, 7, 0, 0, 8, 9, 9, 9, 0, 4], "<u2")
    for i, (a, b) in enumerate([(0, 2), (2, 2), (2, 7), (7, 9), (9, 12)]):
        (tmp_path / f"block-{i}").write_bytes(stream[a:b].tobytes())
    got = token_counts.token_counts(spark, str(tmp_path), end=0).orderBy("document").collect()
    assert [(r.document, r.start, r.n_tokens) for r in got] == [(0, 0, 3), (1, 3, 2), (2, 5, 1), (3, 6, 5), (4, 11, 1)]


def test_token_counts_of_a_file_of_over_two_gigabytes(spark, tmp_path):
    size, ends = 2**30 + 5000, [5, 2**22 - 1, 2**22, 2**23 + 1, 2**30 + 3]
    with open(tmp_path / "a block", "wb") as file:  # zeros that take no disk, but for the end ids
        file.truncate(2 * size)
        for at in ends:
            file.seek(2 * at)
            file.write(b"\7\0")
    (tmp_path / "b").write_bytes(b"\1\0\7\0")
    got = token_counts.token_counts(spark, str(tmp_path), end=7).orderBy("document").collect()
    starts = [0, *(at + 1 for at in ends)]
    assert [(r.document, r.start, r.n_tokens) for r in got] == [
        (i, a, b - a) for i, (a, b) in enumerate(zip(starts, [*starts[1:], size + 2]))]
    assert [r.row for r in got] == [0, 1, 2, 3, 4, 0]


def test_flat_tokens_find_their_documents_whatever_the_file_splits(spark, docs, tmp_path, monkeypatch):
    rows = docs.filter("doc_id is not null").dropDuplicates(["doc_id"])
    rows.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    encoder = tokens.piece_encoder(tokens.tokenizer_definition())
    want = {r.doc_id: len(encoder.encode([r.text])[0]) // 4 + 1 for r in rows.collect()}
    real, bytes_a_task = token_counts.token_counts, "spark.sql.files.maxPartitionBytes"

    def with_other_splits(*args):
        spark.conf.set(bytes_a_task, "2000")
        return real(*args)

    monkeypatch.setattr(token_counts, "token_counts", with_other_splits)
    try:
        got = token_counts.flat_document_tokens(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset(bytes_a_task)
    assert {r.doc_id: r.n_tokens for r in got} == want and len(got) == len(want)


def test_tables_without_documents_give_no_tokens(spark, empty, tmp_path):
    empty.write.parquet(str(tmp_path / "documents.parquet"))
    assert tokens.token_files(spark, str(tmp_path)).count() == 0
    assert token_counts.flat_document_tokens(spark, str(tmp_path)).count() == 0


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    x = rng.integers(-9, 10, (900, 12))
    x[300:340] = x[7]
    rows = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(x)), (None, [1] * 12), (950, None)],
                                 "id long, weights array<long>")
    got = {tuple(r) for r in top_k.top_k(rows, rows.filter("id % 50 = 0"), 7).collect()}
    ids = np.arange(len(x))
    want = set()
    for q in range(0, len(x), 50):
        scores = np.where(ids == q, -10**6, x @ x[q])
        want |= {(q, k + 1, int(i), int(scores[i])) for k, i in enumerate(np.lexsort((ids, -scores))[:7])}
    assert got == want


def test_quality_learns_from_other_documents(spark):
    rng = random.Random(2)
    rows = []
    for i in range(600):
        text = " ".join(rng.choices(["the", "river", "runs", "under", "old", "trees"], k=30))
        rows.append((i, text if i % 3 else text.upper().replace(" ", "!! "), int(i % 3 > 0)))
    table = spark.createDataFrame([*rows, (600, None, None), (601, "", 1)], "doc_id long, text string, quality int")
    score = quality.quality_score(table.select("doc_id", "text"), table.select("doc_id", "quality"))
    got = table.select("*", quality.held_out().alias("held"), score.alias("score")).collect()
    held = [r for r in got if r.held and r.text]
    assert np.mean([(r.score >= 0.5) == (r.quality == 1) for r in held]) > 0.95
    assert all(0 <= r.score <= 1 for r in got)
    again = quality.quality_score(table.select("doc_id", "text").repartition(7), table.select("doc_id", "quality").repartition(5))
    assert [r.s for r in table.orderBy("doc_id").select(again.alias("s")).collect()] == [
        r.score for r in sorted(got, key=lambda r: r.doc_id)]
    assert [r.held for r in got[:50]] == [zlib.crc32(str(i).encode()) % 5 == 0 for i in range(50)]
