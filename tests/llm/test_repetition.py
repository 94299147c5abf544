"""Passages, lines and near-duplicates against plain Python over every pair, window and line."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import corpora
import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrine.llm import lines, near_duplicates, passages, sketches
from vitrine.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _without_repeated_passages(docs: list[tuple[int, str | None]]) -> dict:
    seen, out = set(), {}
    for doc_id, text in sorted(docs):
        found = WORD.findall(text or "")
        gone = set()
        for start in range(len(found) - passages.WINDOW + 1):
            window = tuple(found[start : start + passages.WINDOW])
            if window in seen:
                gone.update(range(start, start + passages.WINDOW))
            seen.add(window)
        out[doc_id] = (" ".join(w for k, w in enumerate(found) if k not in gone), len(found), len(gone))
    return out


@pytest.mark.parametrize("seed", [0, 1])
def test_repeated_passages_go_wherever_they_start(spark, seed):
    texts = corpora.repeating_texts(seed)
    texts.append("a " * 100)  # one window, over and over
    docs = corpora.documents(spark, texts)
    got = {r.doc_id: (r.text or "", r.n_words, r.n_removed) for r in passages.remove_repeated_passages(docs).collect()}
    want = _without_repeated_passages([(k + 1, t) for k, t in enumerate(texts)])
    assert got == want
    assert sum(x[2] for x in want.values()) > 500


def test_frequent_passages_are_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(passages, "FREQUENT", 5)
    texts = corpora.repeating_texts(2) + ["the same passage of more than twenty words " * 5 + str(k % 3) for k in range(40)]
    got = {r.doc_id: (r.text or "", r.n_words, r.n_removed) for r in passages.remove_repeated_passages(corpora.documents(spark, texts)).collect()}
    assert got == _without_repeated_passages([(k + 1, t) for k, t in enumerate(texts)])


def test_sketches_grow_with_the_corpus_and_go_on_filtering(spark):
    n = 1 << 26  # twice the cells of the smallest sketch
    once = spark.range(0, n, numPartitions=16).select(F.xxhash64("id"))
    twice = spark.range(-1_000, 0).select(F.xxhash64("id"))
    values = lambda batch: [batch.column(0).to_numpy().view(np.uint64)]
    found = sketches.sketch(once.union(twice).union(twice), values, sketches.bits_for(n))
    hashes = lambda df: np.array([r[0] for r in df.collect()], np.int64).view(np.uint64)
    assert found.repeated(hashes(twice)).all()
    assert found.repeated(hashes(once.limit(20_000))).mean() < 0.2
    assert sketches.bits_for(0) == sketches.LEAST_BITS and sketches.bits_for(1 << 40) == sketches.MOST_BITS


def _without_shared_lines(docs: list[tuple[int, str | None]]) -> dict:
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    shared = {k: max(v) for k, v in holders.items() if len(k) >= lines.MIN_LENGTH and len(v) >= lines.MIN_DOCUMENTS}
    out = {}
    for doc_id, text in docs:
        found = (text or "").split("\n")
        kept = [x for x in found if shared.get(key(x), doc_id) == doc_id]
        out[doc_id] = ("\n".join(kept), len(found), len(found) - len(kept))
    return out


def _line_results(index, docs) -> dict:
    return {r.doc_id: (r.text or "", r.n_lines, r.n_dropped) for r in lines.remove_shared_lines(index, docs).collect()}


def test_lines_go_and_come_back_as_documents_are_inserted_and_deleted(spark):
    texts = corpora.repeating_texts(5, 30)
    texts += ["a line that only three texts have\nx"] * 3
    pairs = [(k + 1, t) for k, t in enumerate(texts)]
    docs = corpora.documents(spark, texts)
    first = lines.insert_documents(lines.empty_index(spark), docs.where("doc_id % 2 = 0"))
    both = lines.insert_documents(first, docs.where("doc_id % 2 = 1 or doc_id < 20"))
    want = _without_shared_lines(pairs)
    assert _line_results(both, docs) == want
    assert {r.doc_id: r.n_dropped for r in lines.remove_shared_lines(both, docs, indexed=True).collect()} == {d: x[2] for d, x in want.items()}
    assert sum(x[2] for x in want.values()) > 20

    gone = [len(texts), 20, 21, 22, 23]
    left = docs.where(~F.col("doc_id").isin(gone))
    fewer = lines.delete_documents(both, spark.createDataFrame([(g,) for g in gone], "doc_id long"))
    want = _without_shared_lines([p for p in pairs if p[0] not in gone])
    assert _line_results(fewer, left) == want
    assert want[len(texts) - 1][2] == 0  # two documents are too few to share a line


def test_a_saved_index_goes_on_in_a_later_session(spark, scratch):
    texts = [f"a line that several texts have\n{k} a line of its own {k}" for k in range(6)]
    texts += [f"another line, the number {k % 50} of them" for k in range(1_000)]
    docs = corpora.documents(spark, texts)
    lines.save_index(lines.insert_documents(lines.empty_index(spark), docs.where("doc_id in (1, 2) or doc_id > 500")), f"{scratch}/first")
    later = spark.newSession()
    rest = docs.where("doc_id between 3 and 500")
    lines.save_index(lines.insert_documents(lines.load_index(later, f"{scratch}/first"), rest), f"{scratch}/all")
    pairs = [(k + 1, t) for k, t in enumerate(texts)]
    assert _line_results(lines.load_index(spark, f"{scratch}/all"), docs) == _without_shared_lines(pairs)
    gone = later.range(3, 7).withColumnRenamed("id", "doc_id")
    fewer = lines.delete_documents(lines.load_index(later, f"{scratch}/all"), gone)
    left = [p for p in pairs if not 3 <= p[0] < 7]
    assert _line_results(fewer, docs.where("doc_id not between 3 and 6")) == _without_shared_lines(left)


def test_cuckoo_filter_has_no_false_negatives_and_forgets():
    rng = random.Random(1)
    keys = [rng.randbytes(16) for _ in range(40_000)]
    known = lines.CuckooFilter(len(keys))
    known.add(keys)
    assert known.contains(keys).all() and known.table.size < 8 * len(keys)
    others = [rng.randbytes(16) for _ in range(5_000)]
    assert known.contains(others).mean() < 0.02
    known.remove(keys[:20_000])
    assert known.contains(keys[20_000:]).all() and known.contains(keys[:20_000]).mean() < 0.02
    small = lines.CuckooFilter(10)
    small.add(keys)
    assert small.contains(others).all()  # too full to tell, so it denies nothing


def _shingles(text: str | None) -> frozenset:
    found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    n = near_duplicates.SHINGLE
    if len(found) < n:
        return frozenset([tuple(found)] if found else [])
    return frozenset(tuple(found[k : k + n]) for k in range(len(found) - n + 1))


def _groups(docs: list[tuple[int, str | None]]) -> dict:
    sets = {d: _shingles(t) for d, t in docs}
    least = {d: d for d in sets}

    def root(x):
        while least[x] != x:
            x = least[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                least[y] = x
    return {d: (len(s), root(d), root(d) == d) for d, s in sets.items()}


def _edited(rng: random.Random, text: str, changes: int) -> str:
    out = text.split(" ")
    for _ in range(changes):
        out[rng.randrange(len(out))] = f"edit{rng.randrange(10**6)}"
    return " ".join(out)


def test_near_duplicates_are_those_of_all_pairs(spark):
    rng = random.Random(7)
    texts = corpora.repeating_texts(7, 40)
    for _ in range(12):
        base = corpora.words(rng, rng.choice([4, 6, 60, 200]))
        texts += [base, base.upper(), *(_edited(rng, base, k) for k in (1, 1, 2, 3, 5, 8))]
        chain = base
        for _ in range(4):
            texts.append(chain := _edited(rng, chain, 2))
    rng.shuffle(texts)
    docs = corpora.documents(spark, texts)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    want = _groups([(k + 1, t) for k, t in enumerate(texts)])
    assert got == want
    assert sum(not x[2] for x in want.values()) > 50


def test_a_group_larger_than_a_block_stays_whole(spark):
    rng = random.Random(8)
    base = corpora.words(rng, 150)
    texts = [_edited(rng, base, 2) for _ in range(2 * near_duplicates.BLOCK + 50)]
    found = near_duplicates.near_duplicate_groups(corpora.documents(spark, texts))
    assert [r.component_id for r in found.select("component_id").distinct().collect()] == [1]


def test_rows_sent_grow_with_the_number_of_near_copies(spark):
    sent = []
    for n in (1_000, 10_000):
        members = spark.range(1, n + 1).selectExpr("id as rep", "1L as pivot", "1L as weight")
        # All but ten classes are joined to the first one by then.
        links = spark.range(2, n - 9).selectExpr("1L as a", "id as b")
        sent.append((near_duplicates._first_blocks(members).count(), near_duplicates._later_blocks(members, links).count()))
    assert all(9 < many / few < 11 for few, many in zip(*sent)) and sum(sent[1]) < 2.2 * 10_000


@pytest.mark.parametrize("long", [near_duplicates.LONG, 20])
def test_chains_longer_than_a_block_are_those_of_all_pairs(spark, monkeypatch, long):
    monkeypatch.setattr(near_duplicates, "BLOCK", 6)
    monkeypatch.setattr(near_duplicates, "LONG", long)
    rng = random.Random(10)
    texts = []
    for _ in range(3):
        base = corpora.words(rng, 80)
        texts += [_edited(rng, base, k % 6) for k in range(40)]
        for _ in range(30):
            texts.append(base := _edited(rng, base, 2))
    rng.shuffle(texts)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicate_groups(corpora.documents(spark, texts)).collect()}
    assert got == _groups([(k + 1, t) for k, t in enumerate(texts)])


def test_groups_in_more_text_than_is_read_at_once(spark):
    rng = random.Random(9)
    texts = [corpora.words(rng, 4_000) for _ in range(40)]
    docs = corpora.documents(spark, texts + [_edited(rng, t, 20) for t in texts]).coalesce(1)
    found = near_duplicates.near_duplicate_groups(docs).collect()
    assert {r.doc_id: r.component_id for r in found} == {k + 1: k % 40 + 1 for k in range(80)}


def test_components_of_long_chains_and_stars(spark):
    chain = [(k, k + 1) for k in range(1, 120)]
    star = [(1_000, 1_000 + k) for k in range(1, 80)]
    links = spark.createDataFrame(chain + star + star[:5] + [(7, 7)], "a long, b long")
    got = dict(connected_components(links).collect())
    assert got == {k: 1 for k in range(1, 121)} | {k: 1_000 for k in range(1_000, 1_080)}


def test_odd_and_empty_tables(spark):
    docs = corpora.with_clashing_columns(corpora.odd_rows(spark))
    n = docs.count()
    kept = passages.remove_repeated_passages(docs)
    assert kept.count() == n and kept.where("_id = 'other' and anchor = 'other'").count() == n
    index = lines.insert_documents(lines.empty_index(spark), docs)
    kept = lines.remove_shared_lines(index, docs)
    assert kept.count() == n and kept.where("_doc = 'other' and key = 'other'").count() == n
    assert near_duplicates.near_duplicate_groups(docs).count() == n
    one_each = near_duplicates.keep_one_of_each_group(docs)
    assert one_each.columns == docs.columns and one_each.where("doc_id is null").count() == 2
    assert one_each.where("doc_id is not null").count() < docs.select("doc_id").distinct().count()

    none = corpora.empty(spark)
    assert passages.remove_repeated_passages(none).count() == 0
    assert lines.remove_shared_lines(lines.insert_documents(lines.empty_index(spark), none), none).count() == 0
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    assert near_duplicates.keep_one_of_each_group(none).count() == 0
