"""Language identification with language-bitmask n-gram filters.

Each language has a Bloom filter of the n-grams that are typical of it.  The filters are
stored bit-sliced: one row of the table holds a bit for every language, so combining the
rows of an n-gram's hashes returns all languages that contain it at once.  A text's n-grams
are counted per language, the hits that the filters give by chance are taken off, and the
language with the largest remaining share decides.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertape.llm.batches import append_columns, once_per_worker

UNDETERMINED = "und"
GRAM = 4
_SPACE = np.uint32(32)
_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))
# Characters of a text that are looked at together; texts of any length go through in such pieces.
_PIECE = 1 << 20


def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def grams(text: str) -> np.ndarray:
    """A 64-bit code of every `GRAM` successive characters of the lower-cased words.

    Whatever is not a letter counts as one space; the text starts and ends with one.
    Without a letter there is no n-gram.
    """
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(once_per_worker("letters", _letters)[codes], codes, _SPACE)
    codes = np.concatenate([[_SPACE], codes, [_SPACE]]).astype(np.uint64)
    codes = codes[np.concatenate([[True], (codes[1:] != 32) | (codes[:-1] != 32)])]
    if len(codes) < 3:
        return np.empty(0, np.uint64)
    if len(codes) < GRAM:
        codes = np.concatenate([codes, np.full(GRAM - len(codes), 32, np.uint64)])
    n = len(codes) - GRAM + 1
    out = codes[:n].copy()
    for k in range(1, GRAM):
        out = out * _MIX[0] + codes[k:k + n]
    return out ^ (out >> np.uint64(32))


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters of all languages, bit-sliced: `rows[h]` has one bit for each language."""

    languages: tuple[str, ...]
    rows: np.ndarray      # (2 ** bits, bytes of a mask)
    hashes: int
    false_rate: np.ndarray

    @classmethod
    def build(cls, typical: dict[str, np.ndarray], bits: int = 20, hashes: int = 3) -> LanguageFilters:
        languages = tuple(sorted(typical))
        rows = np.zeros((1 << bits, max(1, -(-len(languages) // 8))), np.uint8)
        false_rate = np.zeros(len(languages))
        for i, language in enumerate(languages):
            for places in cls._places(typical[language], bits, hashes):
                rows[places, i // 8] |= np.uint8(1 << (i % 8))
            false_rate[i] = np.mean((rows[:, i // 8] >> (i % 8)) & 1) ** hashes
        return cls(languages, rows, hashes, false_rate)

    @staticmethod
    def _places(codes: np.ndarray, bits: int, hashes: int) -> Iterator[np.ndarray]:
        first, second = codes * _MIX[0], (codes * _MIX[1]) | np.uint64(1)
        for k in range(hashes):
            yield ((first + np.uint64(k) * second) >> np.uint64(64 - bits)).astype(np.int64)

    def masks(self, codes: np.ndarray) -> np.ndarray:
        """For each n-gram, the bits of all languages whose filter contains it."""
        bits = len(self.rows).bit_length() - 1
        found = None
        for places in self._places(codes, bits, self.hashes):
            found = self.rows[places] if found is None else found & self.rows[places]
        return found

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and its share of the evidence, from 0 to 1."""
        hits, total = np.zeros(len(self.languages)), 0
        for start in range(0, len(text or ""), _PIECE):
            codes = grams(text[start:start + _PIECE])
            total += len(codes)
            for i, column in enumerate(self.masks(codes).T):
                by_mask = np.bincount(column, minlength=256)
                bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
                own = slice(8 * i, min(8 * i + 8, len(hits)))
                hits[own] += (by_mask @ bits)[: own.stop - own.start]
        if not total or not self.languages:
            return UNDETERMINED, 0.0
        real = np.maximum(0, (hits / total - self.false_rate) / (1 - self.false_rate))
        best = int(np.argmax(real))
        return self.languages[best], float(real[best] / real.sum()) if real.any() else 0.0


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = np.array(batch.column("lang").to_pylist(), object)
        texts = batch.column("text").to_pylist()
        for language in sorted(set(languages)):
            own = [grams(texts[i]) for i in np.flatnonzero(languages == language)]
            codes, counts = np.unique(np.concatenate(own), return_counts=True)
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([language] * len(codes), pa.string()), "gram": pa.array(codes.view(np.int64)), "n": pa.array(counts),
            })


def fit(labelled: DataFrame, sample_per_language: int = 2000, grams_per_language: int = 50_000,
        typical_from: float = 0.3) -> LanguageFilters:
    """Filters learned from columns `text` and `lang` (rows without either are skipped).

    About `sample_per_language` documents of each language are read, chosen by a hash of the
    text.  An n-gram is typical of a language if it is at least `typical_from` times as
    frequent there as in any language; the most frequent typical ones enter the filter.
    """
    labelled = labelled.select("text", "lang").where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sizes = {row.lang: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageFilters.build({})
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample_per_language / n))])
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / (1 << 20)
    counts = labelled.where(place < share[F.col("lang")]).mapInArrow(_gram_counts, "lang string, gram long, n long")
    counts = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    by_language = counts.groupBy("lang").agg(F.sum("n").alias("all"))
    rates = counts.join(F.broadcast(by_language), "lang").withColumn("rate", F.col("n") / F.col("all"))
    most = F.max("rate").over(Window.partitionBy("gram"))
    typical = rates.withColumn("most", most).where((F.col("rate") >= typical_from * F.col("most")) & (F.col("n") > 1))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    chosen = typical.withColumn("place", place).where(F.col("place") <= grams_per_language)
    found = chosen.select("lang", "gram").toPandas()
    return LanguageFilters.build({
        language: found.gram[found.lang == language].to_numpy(np.int64).view(np.uint64) for language in sizes
    })


def identify(docs: DataFrame, filters: LanguageFilters, text: str = "text", drop_text: bool = True) -> DataFrame:
    """`docs` with lang_pred and score; `und` and 0 for a text that is null or has no letter."""
    def kernel(texts: pa.Array) -> dict:
        found = [filters.predict(value) for value in texts.to_pylist()]
        return {"lang_pred": pa.array([f[0] for f in found], pa.string()), "score": pa.array([f[1] for f in found], pa.float64())}

    return append_columns(docs, text, kernel, "lang_pred string, score double", drop_text)


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the documents, by CRC-32 of their id, that training never sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))
