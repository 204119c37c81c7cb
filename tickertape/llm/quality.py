"""Document quality: repetition and symbol rules, stricter the more often a host fails them.

Every document is measured over its whole text.  A host's failure rate is shrunk towards
the rate of all hosts with a beta prior fitted to the hosts themselves, so that a host with
three documents is not condemned by one of them.  The rate goes back to the documents as
stricter or looser limits: one without symbols or repeated lines stays, whatever its host.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertape.llm.batches import WHITE_SPACE, append_columns, as_bytes

SYMBOLS = tuple(bytes([c]) for c in b"#*$%&|<>")
WINDOW = 5
MEASURES = "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long"

_MIX = np.uint64(0x9E3779B97F4A7C15)


def window_hashes(words: list[bytes], width: int = WINDOW) -> np.ndarray:
    """A 64-bit hash of every run of `width` words, equal exactly for equal runs (but for hash collisions)."""
    n = len(words) - width + 1
    if n < 1:
        return np.empty(0, np.uint64)
    each = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    each = (each ^ (each >> np.uint64(29))) * _MIX
    out = each[:n].copy()
    for k in range(1, width):
        out *= _MIX
        out ^= out >> np.uint64(32)
        out += each[k:k + n]
    return out


def repeated_words(words: list[bytes], width: int = WINDOW) -> int:
    """How many words lie in a run of `width` words that the text holds twice or more."""
    hashes = window_hashes(words, width)
    ordered = np.sort(hashes)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    found = np.isin(hashes, twice)
    covered = np.zeros(len(words), bool)
    for k in range(width):
        covered[k:k + len(found)] |= found
    return int(covered.sum())


def _measure_batch(texts: pa.Array) -> dict:
    made = {name: [] for name in ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")}
    lengths = pc.fill_null(pc.utf8_length(texts), 0).to_pylist()
    for data, length in zip(as_bytes(texts), lengths, strict=True):
        data = data or b""
        words = data.split()
        lines = [line for line in data.split(b"\n") if line.strip()]
        made["n_words"].append(len(words))
        made["word_chars"].append(length - sum(map(data.count, WHITE_SPACE)))
        made["n_symbols"].append(sum(map(data.count, SYMBOLS)))
        made["n_lines"].append(len(lines))
        made["n_dup_lines"].append(len(lines) - len(set(lines)))
        made["n_repeat_words"].append(repeated_words(words))
    return {name: pa.array(values, pa.int64()) for name, values in made.items()}


def measure(docs: DataFrame, text: str = "text", drop_text: bool = True) -> DataFrame:
    """`docs` with what the rules look at; a null text has no words and no lines."""
    return append_columns(docs, text, _measure_batch, MEASURES, drop_source=drop_text)


def base_failed():
    """Fewer than ten words, or more than a fifth of the words in repeated five-word runs."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def breaks_limits(strictness=1.0):
    """More than one symbol for ten words, or three and over 30% of lines repeated; both shares are divided by `strictness`."""
    return ((10 * strictness * F.col("n_symbols") > F.col("n_words"))
            | ((F.col("n_dup_lines") >= 3) & (10 * strictness * F.col("n_dup_lines") > 3 * F.col("n_lines"))))


def host_rates(measured: DataFrame, host: str = "source") -> DataFrame:
    """Per host, its documents, its failure rate shrunk by an empirical beta prior, and how strict its limits are.

    Strictness is the shrunk rate over the mean rate of all hosts, from a half to two.

    The prior's mean and strength come from the mean and variance of the hosts' own rates
    (method of moments).  Documents without a host form one host of their own.
    """
    failed = (base_failed() | breaks_limits()).cast("long")
    hosts = measured.groupBy(host).agg(F.count(F.lit(1)).alias("host_docs"), F.sum(failed).alias("host_failed"))
    rate = F.col("host_failed") / F.col("host_docs")
    moments = hosts.agg(
        F.avg(rate).alias("mean"), F.var_pop(rate).alias("spread"), F.avg(1 / F.col("host_docs")).alias("noise"),
    ).first()
    mean = moments["mean"] or 0.0
    # The variance that host sizes alone would give is no difference between hosts.
    spread = max((moments["spread"] or 0.0) - mean * (1 - mean) * (moments["noise"] or 0.0), 1e-6)
    strength = max(mean * (1 - mean) / spread - 1, 2.0)
    shrunk = (F.col("host_failed") + F.lit(mean * strength)) / (F.col("host_docs") + F.lit(strength))
    strictness = F.least(F.lit(2.0), F.greatest(F.lit(0.5), shrunk / mean)) if mean else F.lit(1.0)
    return hosts.withColumns({"host_rate": shrunk, "strictness": strictness})


def judge(measured: DataFrame, rates: DataFrame, host: str = "source") -> DataFrame:
    """`measured` with base_failed, host_rate and kept: the worse a document's host, the less it may repeat itself or hold symbols."""
    verdicts = rates.select(F.col(host).alias("_host"), "host_rate", F.col("strictness").alias("_strictness"))
    measured = measured.drop("host_rate", "base_failed", "kept")
    joined = measured.join(verdicts, F.col(host).eqNullSafe(F.col("_host")), "left")
    broken = breaks_limits(F.coalesce("_strictness", F.lit(1.0)))
    return joined.withColumns({"base_failed": base_failed(), "kept": ~(base_failed() | broken)}).drop("_host", "_strictness")
