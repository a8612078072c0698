"""Language proportions of documents by expectation-maximisation.

A model holds, for each language, the likelihood of hashed runs of four bytes.
A document is cut into short units; each unit is taken to be in one language,
and expectation-maximisation estimates the languages' shares. Starting from
all learned languages, the one with the least share is dropped as long as the
likelihood, less a penalty for each language, does not fall.

The prediction is the language with the largest share (the first by name among
equals) and its share is the score. A text that is null or has no letter gets
``und`` with score 0, and so does every text if nothing was learned. Repeated
rows get equal results. An empty table gives an empty result. Only the text is
read for a prediction.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, MapType, StringType, StructType

from loomledger.llm.words import by_bytes
from loomledger.tables import read_table

UNKNOWN = "und"
#: Hash buckets of the byte runs; bytes in a unit.
BUCKETS, UNIT = 1 << 16, 64
#: Rounds of expectation-maximisation for all languages and after each drop.
FIRST_ROUNDS, NEXT_ROUNDS = 12, 6
#: Tasks that count the sample; each sends one table of counts for each language.
FIT_TASKS = 8
#: Bytes of text judged together (a longer text is judged alone), and units whose likelihoods are looked up at once.
TEXT_AT_ONCE, UNITS_AT_ONCE = 1 << 20, 1 << 14

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    log_likelihood: np.ndarray  # buckets by languages


def _runs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all byte runs of ``texts`` laid end to end, and each text's length with its three blanks."""
    line = _FOLD[np.frombuffer(b"   ".join([*texts, b""]) + b"   ", np.uint8)]
    four = line[:-3].astype(np.uint32)
    for k in (1, 2, 3):
        four |= line[k:len(line) - 3 + k].astype(np.uint32) << np.uint32(8 * k)
    return (four * np.uint32(2654435761)) >> np.uint32(16), np.array([len(t) + 3 for t in texts])


def fit_language_model(labelled: DataFrame, per_language: int = 3000) -> LanguageModel:
    """Learn from rows ``(text, lang)``.

    Of each language about ``per_language`` documents are used, picked by a
    hash of their text; rows without text or language are left out.
    """
    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("lang", "text")
    sizes = {r["lang"]: r["count"] for r in labelled.where("lang IS NOT NULL").groupBy("lang").count().collect()}
    languages = tuple(sorted(sizes))
    if not languages:
        return LanguageModel((), np.zeros((BUCKETS, 0), np.float32))
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, per_language / sizes[k]))])[F.col("lang")]
    picked = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share * 1_000_003)

    def count(batches):
        import pyarrow as pa
        counts = {k: np.zeros(BUCKETS, np.int64) for k in languages}
        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                counts[lang] += np.bincount(_runs([text])[0], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(list(counts)), pa.array([c.tobytes() for c in counts.values()])],
                                         names=["lang", "counts"])

    summed = {k: np.zeros(BUCKETS) for k in languages}
    for r in picked.select("lang", F.col("text").cast("binary")).repartition(FIT_TASKS).mapInArrow(
            count, "lang string, counts binary").collect():
        summed[r["lang"]] += np.frombuffer(r["counts"], np.int64)
    table = np.stack([summed[k] for k in languages], axis=1) + 0.5
    return LanguageModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32))


def _mix(units: np.ndarray, starts: np.ndarray, of: np.ndarray, shares: np.ndarray, rounds: int):
    """Shares of each document's languages after ``rounds`` rounds, and the documents' log likelihoods."""
    sizes = np.diff(np.append(starts, len(units)))[:, None]
    for _ in range(rounds):
        weighed = units + np.log(np.maximum(shares, 1e-30))[of]
        top = weighed.max(axis=1, keepdims=True)
        odds = np.exp(weighed - top)
        total = odds.sum(axis=1, keepdims=True)
        likely = np.add.reduceat((np.log(total) + top)[:, 0], starts)
        shares = np.where(shares > 0, np.add.reduceat(odds / total, starts, axis=0) / sizes, 0)
    return shares, likely


def proportions(texts: list[bytes], log_likelihood: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the languages (columns) in non-empty ``texts`` (rows), and each text's gain over evenly drawn byte runs.

    The gain is the mean log likelihood of a run less that of an even draw; below 0 the languages don't explain the text.
    """
    runs, lengths = _runs(texts)
    begins = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    counts = -(-lengths // UNIT)
    of = np.repeat(np.arange(len(texts)), counts)
    starts = np.concatenate([[0], np.cumsum(counts)[:-1]])
    cuts = begins[of] + (np.arange(len(of)) - starts[of]) * UNIT
    units = np.empty((len(cuts), log_likelihood.shape[1]))
    for lo in range(0, len(cuts), UNITS_AT_ONCE):
        part = cuts[lo:lo + UNITS_AT_ONCE + 1]
        end = part[-1] if len(part) > UNITS_AT_ONCE else len(runs)
        own = part[:UNITS_AT_ONCE]
        units[lo:lo + len(own)] = np.add.reduceat(log_likelihood[runs[own[0]:end]], own - own[0], axis=0)
    n = log_likelihood.shape[1]
    shares, likely = _mix(units, starts, of, np.full((len(texts), n), 1 / n), FIRST_ROUNDS)
    penalty = np.log(lengths) / 2
    for _ in range(n - 1):
        fewer = shares.copy()
        fewer[np.arange(len(texts)), np.where(shares > 0, shares, 2).argmin(axis=1)] = 0
        alone = fewer.sum(axis=1) == 0
        fewer = np.where(alone[:, None], shares, fewer / np.maximum(fewer.sum(axis=1, keepdims=True), 1e-30))
        fewer, now = _mix(units, starts, of, fewer, NEXT_ROUNDS)
        better = ~alone & (now + penalty >= likely)
        if not better.any():
            break
        shares = np.where(better[:, None], fewer, shares)
        likely = np.where(better, now, likely)
    return shares, likely / lengths + np.log(BUCKETS)


def identify(docs: DataFrame, model: LanguageModel, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of ``docs`` with ``lang_pred``, ``score``, ``lang_shares`` (shares above 0 by language) and ``gain``."""
    languages, table = model.languages, model.log_likelihood
    source = docs.select(*keep, F.when(F.col("text").rlike(r"\p{L}"), F.col("text").cast("binary")).alias("_text"))

    def run(batches):
        import pyarrow as pa
        for batch in batches:
            for part in by_bytes(batch, batch.num_columns - 1, TEXT_AT_ONCE):
                texts = part.column(part.num_columns - 1).to_pylist()
                known = [i for i, t in enumerate(texts) if t and languages]
                names, scores, mixed, gains = [UNKNOWN] * len(texts), [0.0] * len(texts), [[] for _ in texts], [0.0] * len(texts)
                if known:
                    for i, row, gain in zip(known, *proportions([texts[i] for i in known], table)):
                        best = int(row.argmax())
                        names[i], scores[i] = languages[best], min(1.0, float(row[best]))
                        gains[i] = float(gain)
                        mixed[i] = [(k, float(x)) for k, x in zip(languages, row) if x > 0]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array(names), pa.array(scores, pa.float64()),
                     pa.array(mixed, pa.map_(pa.string(), pa.float64())), pa.array(gains, pa.float64())],
                    names=[*part.schema.names[:-1], "lang_pred", "score", "lang_shares", "gain"])

    found = (StructType(source.schema.fields[:-1]).add("lang_pred", StringType()).add("score", DoubleType())
             .add("lang_shares", MapType(StringType(), DoubleType())).add("gain", DoubleType()))
    return source.mapInArrow(run, found)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: a quarter of all ids, chosen by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document, learning from the labelled documents not held out."""
    docs = read_table(spark, folder, "documents")
    model = fit_language_model(docs.where(~held_out(F.col("doc_id"))).select("text", "lang"))
    return identify(docs.withColumn("held_out", held_out(F.col("doc_id"))), model, ["doc_id", "held_out"]).drop("gain")
