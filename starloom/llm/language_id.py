"""Language identification by the lowest cross-entropy under Kneser-Ney character models.

Spark counts the n-grams of all labelled texts. Only the most frequent ones, up to a fixed limit,
are used, which bounds the model size. A tenth of the texts is initially held out to calibrate the
confidence scores and the threshold for rejecting texts that fit even their best language poorly.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    desc,
    expr,
    lit,
    pmod,
    xxhash64,
)

from starloom.llm.documents import collect_sample, valid_utf8_text
from starloom.llm.kneser_ney import CharacterModel, iter_ngram_blocks
from starloom.llm.workspace import workspace

UNDETERMINED = "und"
MAX_NGRAMS = 1_000_000
MAX_CALIBRATION_TEXTS = 20_000
CALIBRATION_FOLDS = 10
FALSE_REJECTION_RATE = 0.005
# Minimum rejection threshold in excess bits per character, even for very uniform calibration texts.
MIN_TOLERATED_BITS = 0.5
# Text length at which sampling noise affects cross-entropy about as much as the topic does.
NOISY_LENGTH = 200
INVERSE_TEMPERATURE_GRID = np.geomspace(0.25, 64, 33)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language character models with calibration parameters for their cross-entropies."""

    languages: tuple[str, ...]
    models: tuple[CharacterModel, ...]
    typical_bits: np.ndarray
    tolerated_bits: float = np.inf
    sharpness: float = 4.0

    def cross_entropies(self, texts: Sequence[str]) -> np.ndarray:
        """Return each full text's cross-entropy under each language, in bits per character."""
        bits = np.zeros((len(texts), len(self.models)))
        lengths = np.zeros(len(texts))
        for ngrams, text_indices, offsets in iter_ngram_blocks(texts):
            encoded = pa.array(ngrams).dictionary_encode()
            distinct = encoded.dictionary.to_numpy()
            codes = encoded.indices.to_numpy().astype(np.intp)
            np.add.at(lengths, text_indices, np.diff(offsets, append=len(ngrams)))
            for lang_index, model in enumerate(self.models):
                surprisal = -np.log2(model.probabilities(distinct))
                np.add.at(
                    bits[:, lang_index],
                    text_indices,
                    np.add.reduceat(surprisal[codes], offsets),
                )
        return bits / np.maximum(lengths, 1)[:, None]

    def calibrated(
        self,
        bits: np.ndarray,
        lengths: np.ndarray,
        labels: np.ndarray,
        false_rejection_rate: float,
    ) -> "LanguageIdentifier":
        """Calibrate scores and the rejection threshold on labelled holdout cross-entropies."""
        if not len(labels):
            return self
        predicted = bits.argmin(axis=1)
        min_bits = bits.min(axis=1)
        median_bits = [
            np.median(min_bits[predicted == i]) if i in predicted else np.inf
            for i in range(bits.shape[1])
        ]
        fitted = replace(self, typical_bits=np.array(median_bits))
        threshold = np.quantile(
            fitted._excess(bits, lengths), 1 - false_rejection_rate, method="higher"
        )
        # Unlike log loss, the Brier score is not dominated by a few mislabelled texts.
        one_hot = np.eye(len(self.languages))[labels]
        errors = [
            np.square(_posterior(bits, beta) - one_hot).sum()
            for beta in INVERSE_TEMPERATURE_GRID
        ]
        return replace(
            fitted,
            tolerated_bits=max(MIN_TOLERATED_BITS, threshold),
            sharpness=INVERSE_TEMPERATURE_GRID[np.argmin(errors)],
        )

    def predict(self, texts: Sequence[str]) -> pa.StructArray:
        """Return `lang_pred`, `score` and `rejected` for each text."""
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        rejected = np.ones(len(texts), bool)
        valid_indices = [
            i for i, text in enumerate(texts) if any(map(str.isalpha, text))
        ]
        if valid_indices and self.languages:
            bits = self.cross_entropies([texts[i] for i in valid_indices])
            lengths = np.array([len(texts[i]) for i in valid_indices])
            predictions[valid_indices] = np.array(self.languages, object)[
                bits.argmin(axis=1)
            ]
            scores[valid_indices] = _posterior(bits, self.sharpness).max(axis=1)
            rejected[valid_indices] = self._excess(bits, lengths) > self.tolerated_bits
        columns = [pa.array(predictions, pa.string()), scores, rejected]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "rejected"])

    def _excess(self, bits: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each text's cross-entropy above its best language's median, adjusted for length."""
        excess_bits = bits.min(axis=1) - self.typical_bits[bits.argmin(axis=1)]
        return excess_bits / np.sqrt(1 + NOISY_LENGTH / lengths)


def train_identifier(
    labelled_docs: DataFrame,
    max_ngrams: int = MAX_NGRAMS,
    max_calibration_texts: int = MAX_CALIBRATION_TEXTS,
    false_rejection_rate: float = FALSE_REJECTION_RATE,
) -> LanguageIdentifier:
    """Train on the full `text` of every row that contains a letter and has a non-null `lang`.

    `max_ngrams` is split equally across languages. Calibration uses at most `max_calibration_texts`
    holdout texts, and the fraction of them rejected is at most `false_rejection_rate`.
    """
    is_holdout = pmod(xxhash64("text"), lit(CALIBRATION_FOLDS)) == 0
    texts = labelled_docs.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    ).select("lang", valid_utf8_text().alias("text"), is_holdout.alias("held_back"))
    counts = _collect_top_ngrams(texts, max_ngrams)
    trial_model = _fit_identifier(counts, "count_in_trial")
    holdout = texts.filter("held_back").selectExpr(
        "lang", "text", "xxhash64(text) AS content"
    )
    scored = holdout.mapInArrow(
        partial(_score_texts, trial_model),
        "content bigint, lang string, length int, bits array<double>",
    )
    with workspace(labelled_docs.sparkSession) as work:
        sample = collect_sample(work.store(scored), max_calibration_texts)
    sample = sample.filter(
        pc.is_in(sample["lang"], pa.array(trial_model.languages, pa.string()))
    )
    return _fit_identifier(counts, "count").calibrated(
        np.array(sample["bits"].to_pylist()),
        sample["length"].to_numpy(),
        np.array(
            [trial_model.languages.index(lang) for lang in sample["lang"].to_pylist()]
        ),
        false_rejection_rate,
    )


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score` (0 to 1) and `rejected` for each input row.

    Predictions depend only on the full text, so duplicate rows get the same result and ids may be
    null. Rejected texts still report their best language, with ties broken by name. Texts that are
    null or have no letters are rejected as `und` with score 0, as are all texts if the identifier
    has no languages. Empty input produces empty output.
    """
    return docs.select("doc_id", _predict_language(identifier).alias("found")).select(
        "doc_id", "found.*"
    )


def drop_unidentified(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Drop the rows that `identify_languages` rejects, preserving all columns."""
    return docs.filter(~_predict_language(identifier)["rejected"])


def _predict_language(identifier: LanguageIdentifier) -> Column:
    def predict(texts: pa.Array) -> pa.Array:
        return identifier.predict(texts.to_pylist())

    return arrow_udf(predict, "lang_pred string, score double, rejected boolean")(
        valid_utf8_text()
    )


def _collect_top_ngrams(texts: DataFrame, max_ngrams: int) -> pa.Table:
    """Collect each language's most frequent n-grams, counted with and without the holdout set."""
    partial_counts = texts.mapInArrow(
        _count_ngrams, "lang string, held_back boolean, gram bigint, count bigint"
    )
    with workspace(texts.sparkSession) as work:
        counts = work.store(
            partial_counts.groupBy("lang", "gram").agg(
                F.sum("count").alias("count"),
                F.sum(expr("IF(held_back, 0, count)")).alias("count_in_trial"),
            )
        )
        # Rank n-grams using a histogram of their counts, with ties broken by hash.
        binned = counts.withColumn(
            "grade", expr("count * 64 + pmod(xxhash64(gram), 64)")
        )
        histogram = work.store(
            binned.groupBy("lang", "grade").agg(count("*").alias("grams"))
        )
        max_per_language = max_ngrams // max(
            1, histogram.select("lang").distinct().count()
        )
        running_total = F.sum("grams").over(
            Window.partitionBy("lang").orderBy(desc("grade"))
        )
        cutoffs = (
            histogram.withColumn("better", running_total)
            .filter(col("better") <= max_per_language)
            .groupBy("lang")
            .agg(F.min("grade").alias("cut"))
        )
        # Only languages that keep an n-gram have a cutoff, so at most `max_ngrams` are broadcast.
        top_ngrams = binned.join(broadcast(cutoffs), "lang").filter("grade >= cut")
        return top_ngrams.select(counts.columns).toArrow()


def _fit_identifier(counts: pa.Table, count_col: str) -> LanguageIdentifier:
    languages = tuple(sorted(counts["lang"].unique().to_pylist()))
    models = []
    for language in languages:
        lang_counts = counts.filter(pc.equal(counts["lang"], language))
        models.append(
            CharacterModel.estimate(
                lang_counts["gram"].to_numpy().view(np.uint64),
                lang_counts[count_col].to_numpy(),
            )
        )
    return LanguageIdentifier(languages, tuple(models), np.full(len(languages), np.inf))


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for group in (
            pa.table(batch).group_by(["lang", "held_back"]).aggregate([]).to_pylist()
        ):
            mask = pc.and_(
                *(pc.equal(batch[name], value) for name, value in group.items())
            )
            for ngrams, _, _ in iter_ngram_blocks(
                text.as_py() for text in batch["text"].filter(mask)
            ):
                distinct, counts = pc.value_counts(ngrams.view(np.int64)).flatten()
                key_cols = {
                    name: pa.repeat(value, len(counts)) for name, value in group.items()
                }
                yield pa.record_batch(key_cols | {"gram": distinct, "count": counts})


def _score_texts(
    identifier: LanguageIdentifier, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bits = identifier.cross_entropies(batch["text"].to_pylist())
        yield (
            batch.select(["content", "lang"])
            .append_column("length", pc.utf8_length(batch["text"]))
            .append_column("bits", pa.array(list(bits), pa.list_(pa.float64())))
        )


def _posterior(bits: np.ndarray, inverse_temperature: float) -> np.ndarray:
    odds = np.exp2(inverse_temperature * (bits.min(axis=1, keepdims=True) - bits))
    return odds / odds.sum(axis=1, keepdims=True)
