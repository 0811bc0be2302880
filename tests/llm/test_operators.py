"""Operators against brute force, round trips or known answers, on rows that the tests build.

All texts, URLs and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import struct
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from blotter.llm import knn_join, ngram_join, warc
from blotter.llm.byte_tokens import ByteTokenizer, vocabulary_path
from blotter.llm.components import connected_components
from blotter.llm.knn_join import top_by_inner_product
from blotter.llm.loser_tree import merge_runs
from blotter.llm.mixing import mix_sources
from blotter.llm.quality_rules import judge_quality
from blotter.llm.section_tokens import section_token_counts, tokens_per_section
from blotter.llm.sentence_pieces import PieceCodec, encoded_documents, model_path, piece_codec, piece_digests
from blotter.llm.text_stats import text_counts
from blotter.llm.token_records import framed, payload_at, record_index, records_at, with_starts, write_records
from blotter.llm.url_filter import filter_urls
from blotter.llm.warc import capture_index, write_archives
from blotter.llm.weak_quality import classify_quality
from blotter.llm.word_cache import WordCache
from blotter.session import work_dir

DOCUMENTS = "doc_id long, text string, lang string, source string, n_words string, label int"
ODD_TEXTS = ["a  b", " a", "a ", "\n a\n b \n\n c", "a \n b", "  ", "", None, "x<|endoftext|> </s> <0x41>", "don't it's 'll",
             "one\ntwo three\n\nfour\nfive \nsix", "a <|endoftext|>\n<|endoftext|> b", "日本語 の　テキスト  x", "é ñ é", "a\r\n  b\t c 12 3  4", "\x00a\x1c b", "▁ x▁▁y", "the" * 200, " " * 40 + "x"]


def words(rng: random.Random, count: int, size: int = 3000) -> list[str]:
    return [f"w{rng.randrange(size)}" for _ in range(count)]


def documents(spark, texts, sources=None):
    """Documents with columns whose names clash with those the operators add."""
    rows = [(i, text, "en" if i % 3 else None, sources[i] if sources else f"s{i % 2}", "clash", i) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


def test_text_counts_of_windows_lines_and_symbols():
    eight = "a b c d e f g h"
    assert text_counts(f"{eight} x {eight}".encode()) == (17, 17, 0, 0, 16)
    assert text_counts("é# ñ\n\né# ñ\n \n".encode()) == (4, 6, 2, 1, 0)
    assert text_counts(b"a " * 9) == (9, 9, 0, 0, 9)
    assert text_counts(None) == text_counts(b"") == (0, 0, 0, 0, 0)


def test_quality_rules_reject_outliers_and_keep_plain_texts(spark):
    rng = random.Random(1)
    texts = [" ".join(words(rng, rng.randrange(40, 200))) for _ in range(120)]
    texts += [" ".join(f"{w}###" for w in words(rng, 60)), "same line of words again\n" * 30, "too short", None, ""]
    result = {row["doc_id"]: row for row in judge_quality(documents(spark, texts)).collect()}
    assert len(result) == len(texts)
    assert all(result[i]["kept"] for i in range(120))
    assert [result[i]["kept"] for i in range(120, 125)] == [False] * 5
    assert [result[i]["base_failed"] for i in range(120, 125)] == [False, True, True, True, True]
    assert judge_quality(documents(spark, [])).count() == 0


def test_outliers_of_tiny_sources_are_rejected(spark):
    rng = random.Random(11)
    plain = lambda: " ".join(words(rng, rng.randrange(60, 120)))
    junk = lambda: " ".join(f"{w}###" for w in words(rng, 60))
    rows = [(i, plain(), "en", "big") for i in range(200)]
    rows += [(200, junk(), "en", "one"), (201, plain(), "en", "other"), (202, junk(), "en", "three"), (203, plain(), "en", "three"),
             (204, plain(), "en", "three"), (205, junk(), None, None), (206, plain(), "xx", None)]
    rows += [(i, junk(), "en", "junk") for i in (207, 208, 209)]
    result = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert [r["doc_id"] for r in result.where("not kept").orderBy("doc_id").collect()] == [200, 202, 205, 207, 208, 209]


def test_stuttering_texts_are_outliers_and_low_quality(spark):
    rng = random.Random(10)
    texts = [" ".join(words(rng, rng.randrange(60, 120))) for _ in range(200)]
    texts += [" ".join(w for w in words(rng, 12) for _ in range(5 + i)) for i in range(3)]
    for operator in (judge_quality, classify_quality):
        assert [r["doc_id"] for r in operator(documents(spark, texts)).where("not kept").orderBy("doc_id").collect()] == [200, 201, 202]


def linked_groups(texts, size, percent):
    """Groups by comparing every two documents."""
    sets = []
    for text in texts:
        found = (text or "").lower().split()
        sets.append({tuple(found[i:i + size]) for i in range(max(len(found) - size + 1, 1))} if found else set())
    group = list(range(len(texts)))
    for i, one in enumerate(sets):
        for j in range(i):
            if one and 100 * len(one & sets[j]) >= percent * len(one | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (len(one), group[i]) for i, one in enumerate(sets)}


@pytest.mark.parametrize("chunk, percent", [(ngram_join.CHUNK_SHINGLES, 85), (300, 85), (ngram_join.CHUNK_SHINGLES, 80)])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, chunk, percent):
    monkeypatch.setattr(ngram_join, "CHUNK_SHINGLES", chunk)
    rng = random.Random(2)
    passage = words(rng, 60)
    texts = ["", None, "one", "ONE", "two words", "a b c d", "a b c d e", " \n "]
    for _ in range(6):
        base = words(rng, rng.choice([12, 40, 90]))
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = f"edit{rng.randrange(50)}"
            texts.append(" ".join(copy))
    texts += [" ".join(words(rng, 30) + passage + words(rng, 30)) for _ in range(20)]
    rows = ngram_join.near_duplicates(documents(spark, texts), 4, percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == linked_groups(texts, 4, percent)
    assert ngram_join.near_duplicates(documents(spark, []).limit(0)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(21)}, **{i: 100 for i in range(100, 130)}}


def test_small_query_groups_travel_together_and_large_ones_are_split():
    assert knn_join.shared_trips({0: 3, 2: 4, 5: 2, 7: 25, 9: 1}, 10) == ({0: 0, 2: 0, 5: 0, 7: 1, 9: 2}, [1, 3, 1])
    assert knn_join.shared_trips({}, 10) == ({}, [])


@pytest.mark.parametrize("block", [knn_join.QUERY_BLOCK, 4])
def test_top_k_equals_brute_force_with_ties_and_odd_vectors(spark, monkeypatch, block):
    monkeypatch.setattr(knn_join, "QUERY_BLOCK", block)
    monkeypatch.setattr(knn_join, "DATA_BLOCK", 20 * block)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(300, 8)).round(1)
    vectors[40:90] = vectors[0]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    rows += [(300, None, 1), (301, [1.0, None] * 4, 1), (302, [float("nan")] * 8, 1), (303, [float("inf")] * 8, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int")
    found = {tuple(r) for r in top_by_inner_product(table, F.col("vec_id") % 10 == 0, 5).collect()}
    whole = np.floor(256 * vectors).astype(np.int64)
    expected = set()
    for query in range(0, 300, 10):
        scores = whole @ whole[query]
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != query][:5]
        expected |= {(query, rank, int(i), int(scores[i])) for rank, i in enumerate(order, 1)}
    assert found == expected
    assert top_by_inner_product(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_vectors_meet_only_queries_of_groups_they_reach():
    queries = pa.table({"vec_id": [1, 2], "vector": [[1], [1]], "cell": pa.array([0, 3], pa.int32())})
    data = pa.table({"vec_id": [7, 8, 9], "vector": [[5], [6], [7]], "reached": pa.array([[0], [0, 3], [3]], pa.list_(pa.int32()))})
    found = knn_join._searching(1, 5)(queries, data).to_pydict()
    assert sorted(zip(found["query_id"], found["vec_id"], found["score"])) == [(1, 7, 5), (1, 8, 6), (2, 8, 6), (2, 9, 7)]


def test_repeated_vectors_count_once(spark):
    rows = [(i, [float(i % 7), float(i % 5)]) for i in range(40)]
    single, repeated = (spark.createDataFrame(r, "vec_id long, embedding array<double>") for r in (rows, rows + rows[:25] + rows[:10]))
    expected, found = (sorted(map(tuple, top_by_inner_product(t, F.col("vec_id") % 10 == 0).collect())) for t in (single, repeated))
    assert len(expected) == 20 and found == expected


def test_mix_meets_targets_within_a_document(spark):
    rng = random.Random(4)
    sources = [["big", "b", "c", None][min(rng.randrange(9), 3)] if i % 3 else "big" for i in range(400)]
    texts = [None if i == 5 else " ".join(words(rng, rng.randrange(1, 80))) for i in range(400)]
    result = mix_sources(documents(spark, texts, sources)).collect()
    assert result and sorted(map(tuple, result), key=str) == sorted(
        map(tuple, mix_sources(documents(spark, texts, sources)).collect()), key=str)
    total, sizes = sum(r["size"] for r in result), {}
    for r in result:
        assert r["taken"] in (0, r["size"], 2 * r["size"])
        sizes.setdefault(r["source"], [0, 0, r["target"]])
        sizes[r["source"]][0] += r["size"]
        sizes[r["source"]][1] += r["taken"]
    assert sum(target for _, _, target in sizes.values()) == pytest.approx(1.5 * total)
    for size, taken, target in sizes.values():
        assert target <= 2 * size + 1e-6 and abs(taken - target) <= 80
    assert mix_sources(documents(spark, [])).count() == 0


def test_byte_tokens_records_and_sections_agree_with_the_library(spark):
    tokenizer = Tokenizer.from_file(vocabulary_path())
    expected = [tokenizer.encode(text or "", add_special_tokens=False).ids + [0] for text in ODD_TEXTS]
    docs, folder = documents(spark, ODD_TEXTS), work_dir(spark, "test-records")
    write_records(docs, folder)
    index = with_starts(record_index(spark, folder)).orderBy("doc_id").collect()
    starts = np.cumsum([0] + [len(ids) for ids in expected]).tolist()
    assert [(r["start"], r["n_tokens"], r["ids_crc32"]) for r in index] == [
        (start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))) for start, ids in zip(starts, expected)]
    wanted = spark.createDataFrame([(r["file"], r["offset"]) for r in index[3:9:2]], "file string, offset long")
    assert {r["doc_id"]: r["ids"] for r in records_at(spark, folder, wanted).collect()} == {i: expected[i] for i in (3, 5, 7)}

    tokenizer.encode_special_tokens = True  # sections count the names of special tokens as text
    expected = [tokenizer.encode(text or "", add_special_tokens=False).ids + [0] for text in ODD_TEXTS]
    sections = section_token_counts(docs).groupBy("doc_id").agg(F.sum("n_tokens"), F.max("end")).collect()
    assert {r[0]: (r[1], r[2]) for r in sections} == {
        i: (len(ids) - 1, len(ODD_TEXTS[i] or "")) for i, ids in enumerate(expected)}


def test_plain_words_skip_the_general_division():
    # Texts made up for this test.
    rng = random.Random(8)
    parts = ["word", "end.", "x.y", "don't", "\n", "\n\n", " ", " ", " ", "  ", "\t", "\x1c", "\u3000", "é", "日", "12", "...", "\u0120a", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(15))) for _ in range(3000)] + ["first plain words, then\nmore."]
    tokenizer, general = ByteTokenizer(vocabulary_path(), special=True), []
    library = tokenizer.tokenizer

    class Recorded:
        def encode_batch_fast(self, texts, **options):
            general.extend(texts)
            return library.encode_batch_fast(texts, **options)

    tokenizer.tokenizer = Recorded()
    found = [np.frombuffer(ids, np.uint32).tolist() for ids in tokenizer.encode(texts)]
    assert found == [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert not any("plain" in text or "words," in text for text in general)


def test_repeated_words_are_looked_up_once():
    tokenizer, asked = ByteTokenizer(vocabulary_path()), []
    find = tokenizer.cache.distinct_values
    tokenizer.cache.distinct_values = lambda words: asked.extend(words) or find(words)
    texts = ["one two one two", "three two\none, two", "", "four"]
    found = [np.frombuffer(ids, np.uint32).tolist() for ids in tokenizer.encode(texts)]
    assert found == [tokenizer.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert sorted(asked) == ["\none,", "one", "two"]


def test_full_cache_still_knows_every_word_of_a_batch():
    cache = WordCache(lambda words: [word.upper() for word in words], limit=4)
    for batch in ["a", "b", "c"], ["b", "d", "e", "a"], ["c", "e", "a", "f", "g", "h"]:
        assert cache.distinct_values(batch) == [word.upper() for word in batch]
        assert [*cache.values([batch, batch[:1]])] == [[word.upper() for word in batch], [batch[0].upper()]]


def test_tokens_across_a_boundary_follow_the_rule():
    tokens, sections = np.array([2, 3, 1]), np.array([3, 3])
    assert tokens_per_section(tokens, sections, "first").tolist() == [2, 1]
    assert tokens_per_section(tokens, sections, "last").tolist() == [1, 2]


def test_damaged_record_is_noticed():
    frame = framed(b"payload")
    assert bytes(payload_at(frame, 0)) == b"payload"
    with pytest.raises(ValueError):
        payload_at(frame.replace(b"pay", b"bay"), 0)


def test_sentence_pieces_equal_the_library(spark):
    from sentencepiece import SentencePieceProcessor

    library, rng = SentencePieceProcessor(model_file=model_path()), random.Random(5)
    texts = ODD_TEXTS + ["".join(rng.choice(" ▁etaoinshr\n.é日") for _ in range(rng.randrange(1, 300))) for _ in range(200)]
    expected = [library.encode(text or "") for text in texts]
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert {r["doc_id"]: tuple(r)[1:] for r in piece_digests(documents(spark, texts)).collect()} == {
        i: (len(ids) + 1, digest(" ".join(map(str, [*ids, 2]))), digest(library.decode(ids))) for i, ids in enumerate(expected)}
    assert {r["doc_id"]: r["ids"] for r in encoded_documents(documents(spark, texts)).collect()} == {
        i: [*ids, 2] for i, ids in enumerate(expected)}
    codec = piece_codec(model_path())
    assert all(codec.decode(ids).decode() == library.decode(ids) for ids in expected)


def test_encoding_for_training_remembers_only_ids():
    codec = PieceCodec(model_path())
    (ids,) = codec.encoded_ids(["some words and some more"])
    assert codec.decode(ids[:-1].tolist()) == b"some words and some more" and ids[-1] == codec.end_id
    assert not codec.cache.known
    assert sum(map(len, codec.id_cache.known.values())) == 4 * (len(ids) - 1 - len(codec.word_ids(["some"])[0]))


def test_workers_forget_words_after_encoding_for_training(spark):
    def remembered(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([len(piece_codec(path).id_cache.known)] * batch.num_rows, pa.int64())], names=["words"])

    path = model_path()
    assert encoded_documents(documents(spark, ["some words", "and more"] * 20)).count() == 40
    encoded_documents(documents(spark, ["some words", "and more"] * 20)).collect()
    assert {row["words"] for row in spark.range(40).mapInArrow(remembered, "words long").collect()} == {0}


def test_search_in_a_large_group_takes_little_memory():
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 2**63, 1000, dtype=np.uint64)) for _ in range(300)]
    sets.append(sets[0][5:])
    tracemalloc.start()
    links = ngram_join.divide_skip_links(sets, np.arange(len(sets)))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert links == [(0, 300)]
    assert peak < 50 * sum(map(len, sets))


def test_url_rules_and_model(spark):
    rng = random.Random(6)
    urls = [f"https://{rng.choice(['news', 'blog'])}{i}.com/read/{i}" for i in range(60)]
    urls += [f"http://spam{i}.net/es/buy/{i}" for i in range(60)]
    known = {"HTTP://A.Example.COM/en/x?q": ("a.example.com", "/en/x", "example.com/en/", "block"),
             "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
             "http://x.com": ("x.com", "", None, None), "http://notcom/": ("notcom", "/", None, None),
             "no scheme": ("", "", None, None), None: ("", "", None, None)}
    held_out = {f"http://spam{i}.org/es/buy/{i}": "block" for i in range(900, 920)} | {
        f"https://news{i}.org/read/{i}": "allow" for i in range(900, 920)}
    every = [*urls, *known, *held_out]
    pages = spark.createDataFrame(list(enumerate(every)), "page_id long, url string").withColumn("text", F.lit("clash"))
    result = {every[r["page_id"]]: r for r in filter_urls(pages).collect()}
    for url, (host, path, rule, verdict) in known.items():
        assert (result[url]["host"], result[url]["path"], result[url]["rule"]) == (host, path, rule)
        assert result[url]["verdict"] == verdict or verdict is None
    assert sum(result[url]["verdict"] == verdict for url, verdict in held_out.items()) >= 38
    assert {r["verdict"] for r in filter_urls(pages.where("url like '%.org%'")).collect()} == {"allow"}
    assert filter_urls(pages.limit(0)).count() == 0


def test_archives_round_trip_and_merged_index(spark):
    page = "<p>" + "text " * 30 + "</p>\r\n\r\nWARC/1.1\r\n"
    rows = [(3, "http://b.com/x", page), (1, "http://a.com/", page), (2, "http://a.com/", page), (4, None, None), (5, "x\r\ny", "é"), (6, "http://a.com/", "é")]
    folder = work_dir(spark, "test-archives")
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3), folder)
    found = capture_index(spark, folder).collect()
    digest = hashlib.sha256(page.encode()).hexdigest()
    by_page = {r["page_id"]: (r["payload_bytes"], r["record_type"], r["refers_to"]) for r in found}
    long = len(page.encode())
    assert by_page == {1: (long, "response", None), 2: (long, "revisit", 1), 3: (long, "revisit", 1),
                       4: (0, "response", None), 5: (2, "response", None), 6: (2, "response", None)}
    assert {r["payload_digest"] for r in found if r["page_id"] <= 3} == {digest}
    assert [r["page_id"] for r in found] == [4, 1, 2, 6, 3, 5]


def test_repeated_pages_are_recorded_each(spark, monkeypatch):
    page = "text " * 30
    rows = [(1, "a", page), (2, "b", page), (2, "b", page), (3, "c", "x"), (3, "c", "x"), (2, "b", "other " * 30)]
    folder = work_dir(spark, "test-repeated")
    monkeypatch.setattr(warc, "rows_per_file", lambda *_: 2)
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(1), folder)
    found = capture_index(spark, folder)
    assert found.select("archive").distinct().count() >= 3
    assert sorted((r["page_id"], r["record_type"], r["refers_to"], r["payload_bytes"]) for r in found.collect()) == [
        (1, "response", None, 150), (2, "response", None, 180), (2, "revisit", 1, 150), (2, "revisit", 1, 150),
        (3, "response", None, 1), (3, "response", None, 1)]


def test_spanning_pairs_connect_the_same_groups():
    rng = random.Random(13)
    pairs = np.array([(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(400, 500)])
    def groups(edges):
        group = {}
        for a, b in edges:
            joined = group.get(a, {a}) | group.get(b, {b})
            group.update(dict.fromkeys(joined, joined))
        return {frozenset(g) for g in group.values() if len(g) > 1}
    found = ngram_join.spanning_pairs(pairs)
    assert groups(found.tolist()) == groups(pairs.tolist()) and len(found) == sum(len(g) - 1 for g in groups(pairs.tolist()))
    assert ngram_join.spanning_pairs(np.empty((0, 2), np.int64)).shape == (0, 2)


def test_copies_are_neighbours_without_pairs():
    texts = [" ".join(f"word{random.Random(seed).randrange(10**6) + i}" for i in range(200)).encode() for seed in range(3)]
    common = np.zeros(ngram_join.COMMON_BUCKETS, bool)
    filed = []
    for copy in range(4):  # each file holds one copy of every text
        batch = pa.record_batch([pa.array(range(3 * copy, 3 * copy + 3), pa.int64()), pa.array(texts, pa.binary())], names=["doc_id", "text"])
        filed += ngram_join._filing(4, 85, 16, common)(iter([batch]))
    rows = pa.Table.from_batches(ngram_join._match(iter(filed))).to_pylist()
    assert sorted(r["doc_id"] for r in rows) == list(range(12))
    assert len({r["label"] for r in rows}) == 3


def test_loser_tree_merges_any_number_of_runs():
    rng = random.Random(7)
    for count in range(9):
        runs = [sorted(rng.randrange(50) for _ in range(rng.randrange(20))) for _ in range(count)]
        assert list(merge_runs(runs, lambda x: x)) == sorted(x for run in runs for x in run)


def test_classifier_finds_held_out_junk(spark):
    rng = random.Random(8)
    good = [" ".join(words(rng, rng.randrange(60, 200))) for _ in range(300)]
    junk = [" ".join(f"{w}%%%" for w in words(rng, 80)) for _ in range(40)] + ["BUY NOW CHEAP!! " * 40 for _ in range(40)]
    result = {r["doc_id"]: r["kept"] for r in classify_quality(documents(spark, good + junk + [None, ""]), training=120).collect()}
    assert sum(result[i] for i in range(300)) >= 297
    assert sum(result[i] for i in range(300, 380)) <= 4
    assert classify_quality(documents(spark, [])).count() == 0


def test_classifier_finds_rare_junk(spark):
    rng = random.Random(9)
    texts = [" ".join(words(rng, rng.randrange(60, 120))) for _ in range(1996)]
    texts += [" ".join(f"{w}%" for w in words(rng, 80)) for _ in range(4)]
    result = {r["doc_id"]: r["kept"] for r in classify_quality(documents(spark, texts)).collect()}
    assert not any(result[i] for i in range(1996, 2000))
    assert sum(result[i] for i in range(1996)) >= 1990
