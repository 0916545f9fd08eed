"""Language identification using error-correcting output codes (ECOC).

Each language has a codeword, and each bit has a binary logistic classifier over hashed byte n-grams. Decoding
selects the codeword with the lowest loss, weighting each bit by its classifier's reliability for that language.
See Escalera, Pujol and Radeva, "On the Decoding Process in Ternary Error-Correcting Output Codes" (2010).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from tickerlake.llm.corpus import map_rows, hash_fraction, text_or_empty, utf8_of

UNDETERMINED = "und"
# Maximum number of labelled rows used for training, split evenly across languages.
MAX_TRAINING_ROWS = 4000

_FEATURE_BITS = 13
_MAX_NGRAM_LENGTH = 4
# N-grams use about 60 times the memory of their text, so long texts are processed in chunks.
_SECTION_BYTES = 2**16
_TRAINING_STEPS = 150
_L2_PENALTY = 1e-4
# Maps non-alphabetic ASCII bytes to spaces.
_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """ECOC language classifier.

    ``codewords`` and ``reliability`` have shape (n_languages, n_bits); ``weights`` has shape (n_features, n_bits).
    """

    languages: list[str]
    codewords: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert classifier margins to normalized language scores using the inverse squared weighted loss."""
        losses = (self.reliability * np.logaddexp(0, -self.codewords * margins)).sum(
            axis=1
        )
        scores = 1 / np.square(losses + 1e-12)
        return scores / scores.sum()

    def predict(self, text: bytes) -> tuple[str, float, str | None, float]:
        """Return the top two languages, each followed by its score."""
        decoded = text.decode(errors="replace")
        if not self.languages or not any(map(str.isalpha, decoded)):
            return UNDETERMINED, 0.0, None, 0.0
        if len(self.languages) == 1:
            return self.languages[0], 1.0, None, 0.0
        scores = self.decode(_extract_features(decoded) @ self.weights + self.biases)
        best, second = np.argsort(-scores, kind="stable")[:2]
        return (
            self.languages[best],
            scores[best],
            self.languages[second],
            scores[second],
        )


def fit_language_model(
    labelled_docs: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> LanguageModel:
    """Train on a hash-based stratified sample of at most ``max_rows`` rows.

    Only rows with a ``lang`` and at least one letter in ``text`` are used. The sample is deduplicated.
    """
    valid_docs = labelled_docs.filter(
        col("lang").isNotNull() & text_or_empty().rlike(r"\p{L}")
    ).select(
        col("lang").cast("string"),
        "text",
        hash_fraction("doc_id", text_or_empty()).alias("lot"),
    )
    counts = valid_docs.groupBy("lang").count().limit(max_rows + 1).collect()
    if len(counts) > max_rows:
        raise ValueError(
            f"There are more languages than the {max_rows} rows that the fit may use"
        )
    counts_df = broadcast(
        labelled_docs.sparkSession.createDataFrame(counts, "lang string, count long")
    )
    # Estimate each row's rank within its language as hash fraction * row count. Rare languages keep all their rows.
    ranked = valid_docs.join(counts_df, "lang").withColumn(
        "rank", col("lot") * col("count")
    )
    sampled_docs = ranked.filter(col("rank") <= max_rows / max(len(counts), 1))
    vectors = map_rows(
        sampled_docs,
        ["rank", "lang"],
        _extract_packed_features,
        [utf8_of()],
        "features binary",
    )
    sample = vectors.orderBy("rank", "lang").limit(max_rows).collect()
    return _fit_model(sorted({(row.lang, bytes(row.features)) for row in sample}))


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_score_gap: float = 0.3,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns with ``lang_pred``, its ``score`` from 0 to 1, ``runner_up`` and ``ambiguous``.

    Only the text is used. A prediction is ambiguous if the top two scores differ by less than ``min_score_gap``.
    Ties are broken by language sort order. Null text, text without letters or a model without languages gives
    ``und`` with a score of 0. Long texts are not truncated, and duplicate rows are preserved.
    """
    result_ddl = (
        "lang_pred string, score double, runner_up string, runner_up_score double"
    )
    predictions = map_rows(docs, keep, model.predict, [utf8_of()], result_ddl)
    is_ambiguous = col("score") - col("runner_up_score") < min_score_gap
    return predictions.select(
        *keep, "lang_pred", "score", "runner_up", is_ambiguous.alias("ambiguous")
    )


def codewords(count: int) -> np.ndarray:
    """Build the -1/+1 code matrix: an exhaustive code for up to six languages, otherwise a Hadamard code."""
    language_ids = np.arange(count)[:, None]
    if count <= 6:
        bits = np.arange(1, 2 ** max(count - 1, 0)) >> language_ids & 1
    else:
        bit_width = max(5, (count - 1).bit_length())
        common_bits = language_ids & np.arange(1, 2**bit_width)
        bits = sum(common_bits >> shift for shift in range(bit_width)) & 1
        bits = np.unique(bits[:, bits.any(axis=0)], axis=1)
    return (2 * bits - 1).astype(np.float32)


def _extract_features(text: str) -> np.ndarray:
    """Return the square roots of the hashed n-grams' relative frequencies. The vector always has unit L2 norm."""
    text_bytes = _normalize_text(text)
    counts = sum(
        _count_ngrams(text_bytes, start)
        for start in range(0, len(text_bytes), _SECTION_BYTES)
    )
    return np.sqrt(counts.astype(np.float32) / int(counts.sum()))


def _normalize_text(text: str) -> np.ndarray:
    """Return the lowercased words as a byte array, separated and padded by single spaces."""
    byte_values = np.frombuffer(
        f" {text} ".lower().encode().translate(_LETTERS_ONLY_TABLE), np.uint8
    )
    is_letter = byte_values != 32
    return byte_values[np.append(True, is_letter[1:] | is_letter[:-1])]


def _count_ngrams(text_bytes: np.ndarray, start: int) -> np.ndarray:
    """Count, per hash bucket, the n-grams that begin in the chunk at ``start``. They may end in the next chunk."""
    chunk = ngrams = text_bytes[
        start : start + _SECTION_BYTES + _MAX_NGRAM_LENGTH - 1
    ].astype(np.uint32)
    ngrams_by_length = [ngrams[:_SECTION_BYTES]]
    for length in range(1, _MAX_NGRAM_LENGTH):
        ngrams = ngrams[:-1] << 8 | chunk[length:]
        ngrams_by_length.append(ngrams[:_SECTION_BYTES])
    buckets = (
        np.concatenate(ngrams_by_length) * np.uint32(0x9E3779B1) >> 32 - _FEATURE_BITS
    )
    return np.bincount(buckets, minlength=2**_FEATURE_BITS)


def _extract_packed_features(text: bytes) -> tuple[bytes]:
    return (
        _extract_features(text.decode(errors="replace")).astype(np.float16).tobytes(),
    )


def _fit_model(sample: list[tuple[str, bytes]]) -> LanguageModel:
    languages = sorted({language for language, _ in sample})
    code_matrix = codewords(len(languages))
    if len(languages) < 2:
        return LanguageModel(
            languages,
            code_matrix,
            code_matrix,
            np.empty((2**_FEATURE_BITS, 0)),
            np.empty(0),
        )
    labels = np.array([languages.index(language) for language, _ in sample])
    features = np.array(
        [np.frombuffer(packed, np.float16) for _, packed in sample], np.float32
    )
    feature_means = features.mean(axis=0)
    features -= feature_means
    sample_weights = (1 / len(languages) / np.bincount(labels)[labels]).astype(
        np.float32
    )[:, None]
    weights, biases = _fit_logistic_regressions(
        features, code_matrix[labels], sample_weights
    )
    is_correct = (features @ weights + biases) * code_matrix[labels] > 0
    correct_counts = np.array(
        [
            (is_correct[labels == label].sum(axis=0) + 1)
            for label in range(len(languages))
        ]
    )
    reliability = correct_counts / correct_counts.sum(axis=1, keepdims=True)
    return LanguageModel(
        languages, code_matrix, reliability, weights, biases - feature_means @ weights
    )


def _fit_logistic_regressions(
    features: np.ndarray, targets: np.ndarray, sample_weights: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Fit one classifier per ``targets`` column with Nesterov accelerated gradient. Features must be mean-centred."""
    # The loss curvature is bounded by total variance / 4 for the weights and by 1 / 4 for the bias.
    variance = float(np.einsum("ij,ij->i", features, features) @ sample_weights[:, 0])
    step_sizes = np.append(
        np.full(features.shape[1], 2 / (variance + 4 * _L2_PENALTY)), 2
    ).astype(np.float32)[:, None]
    params = lookahead = np.zeros((features.shape[1] + 1, targets.shape[1]), np.float32)
    for step in range(_TRAINING_STEPS):
        margins = features @ lookahead[:-1] + lookahead[-1]
        errors = sample_weights * (np.tanh(margins / 2) - targets) / 2
        gradient = np.vstack(
            [(errors.T @ features).T + _L2_PENALTY * lookahead[:-1], errors.sum(axis=0)]
        )
        prev_params = params
        params = lookahead - step_sizes * gradient
        lookahead = params + step / (step + 3) * (params - prev_params)
    return params[:-1], params[-1]
