"""Token counts per section of a document, from one encoding of the whole document.

Encoding each section alone would change tokens at the edges, and the parts would not add up to the
document. Here the document is encoded once, the tokens' spans follow from the bytes they stand for, and an
interval join finds the section of every token.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.byte_tokens import byte_tokenizer, vocabulary_path
from blotter.llm.word_cache import text_batches

SECTION_END = "\n"
SCHEMA = "doc_id long, section int, start long, end long, n_tokens long, doc_tokens long"


def tokens_per_section(token_bytes: np.ndarray, section_bytes: np.ndarray, rule: str = "first") -> np.ndarray:
    """How many of the tokens belong to each section, both given by their lengths in order.

    A token that crosses a boundary belongs to the section that holds its first byte (``rule`` "first")
    or its last byte ("last"). Every token is counted once.
    """
    token_ends = np.cumsum(token_bytes)
    places = token_ends - token_bytes if rule == "first" else token_ends - 1
    return np.bincount(np.searchsorted(np.cumsum(section_bytes), places, side="right"), minlength=len(section_bytes))


def _counting(path: str, section_end: str, rule: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_tokenizer(path)
        lengths = tokenizer.byte_lengths()
        for batch, texts in text_batches(batches):
            rows: list[tuple[np.ndarray, ...]] = []
            for doc_id, text, ids in zip(batch.column("doc_id").to_pylist(), texts, tokenizer.encode(texts)):
                sections = text.split(section_end)
                sections[:-1] = [section + section_end for section in sections[:-1]]
                if not sections[-1] and len(sections) > 1:
                    sections.pop()
                ends = np.cumsum([len(section) for section in sections])
                widths = np.array([len(section.encode()) for section in sections])
                tokens = tokens_per_section(lengths[np.frombuffer(ids, np.uint32)], widths, rule)
                n = len(sections)
                rows.append((np.full(n, -1 if doc_id is None else doc_id), np.arange(n), np.append(0, ends[:-1]), ends, tokens,
                             np.full(n, len(ids) // 4)))
            columns = [np.concatenate(column) for column in zip(*rows)]
            arrays = [pa.array(c, pa.int32() if i == 1 else pa.int64(), mask=c < 0) for i, c in enumerate(columns)]
            yield pa.RecordBatch.from_arrays(arrays, names=[part.split()[0] for part in SCHEMA.split(", ")])

    return count


def section_token_counts(documents: DataFrame, vocabulary: str | None = None, section_end: str = SECTION_END,
                         rule: str = "first") -> DataFrame:
    """One row per section: ``doc_id, section, start, end, n_tokens, doc_tokens``.

    ``start`` and ``end`` are character positions; a section includes the ``section_end`` that closes it. The
    sections' ``n_tokens`` add up to ``doc_tokens``. Takes ``doc_id`` (not negative) and ``text``. An empty or
    NULL text is one empty section without tokens. Repeated rows are counted each. An empty table gives an
    empty result.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_counting(vocabulary or vocabulary_path(), section_end, rule), SCHEMA)
