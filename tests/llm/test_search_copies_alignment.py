"""Lexical search, exact copies and token alignment against SQL or brute force, on rows that the tests build.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from blotter.llm import token_alignment
from blotter.llm.byte_tokens import byte_tokenizer, vocabulary_path
from blotter.llm.exact_dedup import COPIES_SQL, exact_duplicates, hash128
from blotter.llm.lexical_search import BEST_DOCUMENTS_SQL, best_documents
from blotter.llm.sentence_pieces import SPACE, model_path

DOCUMENTS = "doc_id long, text string, m int, digest string, bag long, group_size int, start int"
ODD_TEXTS = [None, "", " ", "a", "A", "É", "é", "a  b", " a", "a ", "\n a\n b \n\n c", "x<|endoftext|> </s> <0x41>", "don't it's 'll",
             "日本語 の　テキスト  x", "a\r\n  b\t c 12 3  4", "\x00a\x1c b", "▁ x▁▁y", "the" * 2000, "a" * 5000, "é" * 3000,
             " " * 1_000_000 + "x"]


def documents(spark, texts):
    """Documents with columns whose names clash with those the operators use."""
    rows = [(i, text, 1, "clash", 2, 3, 4) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


def sql_rows(sql, **tables):
    connection = duckdb.connect()
    for name, rows in tables.items():
        connection.register(f"{name}_rows", pd.DataFrame(rows, columns=["id", "text"]).astype({"id": "int64", "text": "object"}))
        key = "item_id" if name == "benchmark" else "doc_id"
        connection.execute(f"CREATE VIEW {name} AS SELECT id AS {key}, CAST(text AS VARCHAR) AS text FROM {name}_rows")
    return sorted(connection.execute(sql).fetchall())


def shuffled_texts(rng, count):
    """Texts of few different words, so that scores tie and bags repeat."""
    return [" ".join(rng.choice("alpha Beta gamma, delta-echo 42 été".split()) for _ in range(rng.randrange(1, 9))) for _ in range(count)]


@pytest.mark.parametrize("digest", [hash128, lambda text: F.substring(hash128(text), 1, 1)])
def test_copies_equal_sql_also_when_hashes_collide(spark, digest):
    rng = random.Random(1)
    texts = ODD_TEXTS + shuffled_texts(rng, 200) + ["Same Text"] * 150 + ["same text"] * 50
    found = exact_duplicates(documents(spark, texts).repartition(5), "largest", digest)
    assert sorted(map(tuple, found.collect())) == sql_rows(COPIES_SQL, documents=list(enumerate(texts)))


def test_copies_without_id_repeated_rows_and_empty_tables(spark):
    rows = [(None, "x"), (3, "x"), (5, "X"), (None, "y"), (None, "y"), (7, "z"), (7, "z"), (8, "w")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = Counter(tuple(r)[:4] for r in exact_duplicates(table).collect())
    assert found == Counter({(None, 3, 3, False): 1, (3, 3, 3, True): 1, (5, 3, 3, False): 1, (None, None, 2, True): 2,
                             (7, 7, 2, True): 2, (8, 8, 1, True): 1})
    assert exact_duplicates(table.limit(0)).count() == 0


@pytest.mark.parametrize("block_characters", [4_000_000, 60])
def test_search_equals_sql(spark, block_characters):
    rng = random.Random(2)
    texts = ODD_TEXTS + shuffled_texts(rng, 400) + ["alpha beta"] * 60
    items = [*enumerate(shuffled_texts(rng, 12)), (90, None), (91, "unheard"), (92, "?"), (93, "alpha alpha a É 日本語")]
    table = spark.createDataFrame([(i, text, 5) for i, text in items], "item_id long, text string, rank int")
    found = best_documents(documents(spark, texts).repartition(4), table, 20, block_characters)
    assert sorted(map(tuple, found.collect())) == sql_rows(BEST_DOCUMENTS_SQL, documents=list(enumerate(texts)), benchmark=items)


def test_search_of_empty_tables_and_repeated_rows(spark):
    docs, items = (spark.createDataFrame([(4, "one two"), (4, "one two"), (None, "one")], f"{key} long, text string")
                   for key in ("doc_id", "item_id"))
    found = Counter((r["item_id"], r["rank"], r["doc_id"]) for r in best_documents(docs, items).collect())
    assert found == Counter({(4, 1, 4): 2, (4, 2, 4): 2, (None, 1, 4): 1, (None, 2, 4): 1})
    assert best_documents(docs.limit(0), items).count() == best_documents(docs, items.limit(0)).count() == 0


def spelled_bytes():
    """The byte that each character of a byte-level vocabulary stands for."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (byte for byte in range(256) if byte not in plain)
    return {**{chr(byte): byte for byte in plain}, **{chr(256 + i): byte for i, byte in enumerate(others)}}


def aligned_by_brute_force(texts):
    from sentencepiece import SentencePieceProcessor

    tokenizer, library, alphabet = byte_tokenizer(vocabulary_path()).tokenizer, SentencePieceProcessor(model_file=model_path()), spelled_bytes()
    piece = lambda i: bytes([int(library.id_to_piece(i)[3:5], 16)]) if library.is_byte(i) else library.id_to_piece(i).replace(SPACE, " ").encode()
    links, groups, tokens = [], [], []
    for text in texts:
        a = tokenizer.encode(" " + text, add_special_tokens=False).ids if text else []
        b = library.encode(text) if text else []
        spelled = [bytes(alphabet[c] for c in tokenizer.id_to_token(i)) for i in a], [piece(i) for i in b]
        if {b"".join(side) for side in spelled} != {f" {text}".encode()}:
            a, b, spelled = [], [], ([], [])
        ends = [np.cumsum([len(token) for token in side]).tolist() for side in spelled]
        own, i, j = [], 0, 0
        for cut in sorted(set(ends[0]) & set(ends[1])):
            p, q = ends[0].index(cut, i) + 1, ends[1].index(cut, j) + 1
            own.append((a[i:p], b[j:q]))
            i, j = p, q
        found = Counter()
        for left, right in own:
            for x, n in Counter(left).items():
                for y, m in Counter(right).items():
                    found[x, y] += n * m
        links.append(found)
        groups.append(own)
        tokens.append((len(a), len(b)))
    holders = Counter(pair for found in links for pair in found)
    highest = {}
    for (a, _), count in holders.items():
        highest[a] = max(highest.get(a, 0), count)
    for i, (found, own) in enumerate(zip(links, groups)):
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in own)
        yield (i, *tokens[i], len(own), sum(found.values()), sum(n for p, n in found.items() if holders[p] == highest[p[0]]),
               sum(n * holders[p] for p, n in found.items()), hashlib.sha256(written.encode()).hexdigest() if own else "")


@pytest.mark.parametrize("block_characters", [16_000_000, 500])
def test_alignment_equals_brute_force(spark, block_characters):
    rng = random.Random(3)
    texts = ODD_TEXTS + ["".join(rng.choice(" etaoinshr\n.é日") for _ in range(rng.randrange(1, 300))) for _ in range(200)]
    found = token_alignment.align_tokens(documents(spark, texts).repartition(3), block_characters=block_characters)
    assert sorted(map(tuple, found.collect())) == list(aligned_by_brute_force(texts))


def test_alignment_of_repeated_rows_and_empty_tables(spark):
    table = spark.createDataFrame([(1, "one"), (1, "one"), (None, "two")], "doc_id long, text string")
    found = Counter((r["doc_id"], r["count_sum"]) for r in token_alignment.align_tokens(table).collect())
    assert found == Counter({(1, 2): 2, (None, 1): 1})
    assert token_alignment.align_tokens(table.limit(0)).count() == 0


def test_packed_numbers_round_trip():
    for numbers in ([], [0], [0, 255, 256, 3], [2**40, 1]):
        assert token_alignment.unpacked(token_alignment.packed(np.array(numbers, np.int64))).tolist() == numbers
