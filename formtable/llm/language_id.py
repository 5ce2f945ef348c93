"""Tell the language of texts with hyperdimensional profiles of letter triples.

Each letter has a long random vector of signs. A letter triple is the product of
its letters' vectors, each permuted by its place, so that different triples are
nearly orthogonal. A text is the sum of its triples' vectors, a language the sum
of its sample texts' directions, and a text takes the language whose vector lies
closest by cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formtable.llm.samples import sample_per_group
from formtable.llm.shingles import mixed
from formtable.llm.storage import stored
from formtable.sources.tables import read_table

WORDS = 16  # 64 signs each
SAMPLE_PER_LANGUAGE = 2_000  # documents that a language is learned from
TEXTS_AT_ONCE = 128
TRIPLES_AT_ONCE = 4096
_PLACE = np.int64(1) << np.int64(21)  # code points fit in 21 bits
_letters: list[np.ndarray] = []


def _is_letter() -> np.ndarray:
    if not _letters:
        _letters.append(np.array([chr(i).isalpha() for i in range(0x110000)]))
    return _letters[0]


def triples(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of the letter triples of a text; anything between words is one blank."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    points = np.concatenate([[0], np.where(_is_letter()[points], points, 0), [0]])
    points = points[np.concatenate([[True], (points[1:] != 0) | (points[:-1] != 0)])]
    if len(points) < 3:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    codes = (points[:-2] * _PLACE + points[1:-1]) * _PLACE + points[2:]
    return np.unique(codes[points[1:-1] != 0], return_counts=True)


def _signs(codes: np.ndarray) -> np.ndarray:
    """The vectors (+1 and -1) of letter triples, one row per code."""
    bound = np.zeros((len(codes), WORDS), np.uint64)
    for place in range(3):
        points = ((codes >> np.int64(21 * place)) & (_PLACE - 1)).astype(np.uint64)
        letter = mixed(points[:, None] * np.uint64(WORDS) + np.arange(1, WORDS + 1, dtype=np.uint64))
        bound ^= np.roll(letter, place, axis=1)
    return np.unpackbits(bound.view(np.uint8), axis=1).astype(np.float32) * 2 - 1


def text_vectors(texts: list[str | None]) -> np.ndarray:
    """One vector of length 1 per text; all zeros for a text without letters."""
    out = np.zeros((len(texts), WORDS * 64), np.float32)
    for at in range(0, len(texts), TEXTS_AT_ONCE):
        counted = [triples(t) for t in texts[at:at + TEXTS_AT_ONCE]]
        codes = np.unique(np.concatenate([c for c, _ in counted]))
        if not len(codes):
            continue
        # However many different triples there are, the vectors of a few are held at once.
        for some in np.split(codes, range(TRIPLES_AT_ONCE, len(codes), TRIPLES_AT_ONCE)):
            signs = _signs(some)
            for row, (own, counts) in enumerate(counted, at):
                part = slice(np.searchsorted(own, some[0]), np.searchsorted(own, some[-1], "right"))
                out[row] += counts[part].astype(np.float32) @ signs[np.searchsorted(some, own[part])]
    length = np.linalg.norm(out, axis=1, keepdims=True)
    return out / np.where(length > 0, length, 1)


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                    order_by: str = "doc_id") -> dict[str, np.ndarray]:
    """A vector per language, from at most ``SAMPLE_PER_LANGUAGE`` texts each; null languages are left out."""
    known = docs.where(F.col(lang_col).isNotNull())
    chosen = sample_per_group(known, lang_col, order_by, SAMPLE_PER_LANGUAGE).select(
        F.col(order_by).alias("_id")).distinct()
    # A bounded number of ids per language, so every task can have them.
    sample = known.join(F.broadcast(chosen), F.col(order_by) == F.col("_id"))

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = text_vectors(list(batch["text"]))
            for lang, rows in batch.groupby("lang").indices.items():
                yield pd.DataFrame({"lang": [lang], "vector": [vectors[rows].sum(axis=0).tolist()]})

    def joined(parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"lang": parts["lang"].iloc[:1], "vector": [np.stack(parts["vector"]).sum(axis=0).tolist()]})

    rows = sample.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    kinds = "lang string, vector array<float>"
    sums = stored(rows.mapInPandas(summed, kinds).groupBy("lang").applyInPandas(joined, kinds), "languages")
    return {r["lang"]: np.array(r["vector"], np.float32) for r in sums.orderBy("lang").collect()}


def language_of(languages: dict[str, np.ndarray]):
    """A column function from text to ``(lang_pred, score)``.

    ``score`` is the cosine with the closest language, at least 0. A text that
    is null or has no letters is ``und`` with score 0.
    """
    names = sorted(languages)
    table = np.stack([languages[n] / max(np.linalg.norm(languages[n]), 1e-9) for n in names]) if names else None

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        vectors = text_vectors(list(texts))
        if table is None:
            return pd.DataFrame({"lang_pred": ["und"] * len(texts), "score": [0.0] * len(texts)})
        near = vectors @ table.T
        best, some = near.argmax(axis=1), np.abs(vectors).sum(axis=1) > 0
        return pd.DataFrame({"lang_pred": [names[b] if s else "und" for b, s in zip(best, some)],
                             "score": np.clip(np.where(some, near.max(axis=1), 0), 0, 1).astype(float)})
    return predict


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of all documents, learning outside the held-out quarter."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    predict = language_of(learn_languages(docs.where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), predict("text").alias("p")).select(
        "doc_id", "held_out", "p.lang_pred", "p.score")
