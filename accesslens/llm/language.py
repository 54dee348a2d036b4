"""Language identification with a byte-level CNN applied to sliding windows over each text."""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    length,
    lit,
    map_from_arrays,
    substring,
    when,
)

from accesslens.llm.arrays import concat_ranges, slice_texts, unpack_bytes
from accesslens.llm.byte_cnn import KERNEL_WIDTHS, WINDOW_SIZE, ByteCnn, extract_windows
from accesslens.llm.columns import text_or_empty, uniform, with_struct_fields
from accesslens.operators.ranking import top_per_group

UNDETERMINED = "und"
MAX_LANGUAGES = 500
EXCERPT_CHARS = 1024

# Overlap windows so that every byte n-gram a kernel spans is fully contained in one window.
_STRIDE = WINDOW_SIZE - max(KERNEL_WIDTHS) + 1
_WINDOWS_PER_BATCH = 64


@dataclass
class LanguageModel:
    """A language classifier for lowercased text. Has no labels or network without training data."""

    languages: list[str]
    network: ByteCnn | None

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's top language and probability, or UNDETERMINED and 0 if it is empty."""
        probs = np.hstack([np.zeros((len(texts), 1)), self._chances(texts)])
        labels = pa.array([UNDETERMINED, *self.languages]).take(probs.argmax(axis=1))
        scores = pa.array(np.minimum(probs.max(axis=1), 1))
        return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])

    def _chances(self, texts: pa.Array) -> np.ndarray:
        """Average each text's window probabilities, weighted by the bytes each window adds."""
        text_probs = np.zeros((len(texts), len(self.languages)))
        if self.network is None:
            return text_probs
        data, offsets = unpack_bytes(pc.utf8_lower(texts))
        text_lengths = np.diff(offsets)
        n_windows = -(-text_lengths // _STRIDE)
        text_idx = np.repeat(np.arange(len(texts)), n_windows)
        starts = offsets[text_idx] + _STRIDE * concat_ranges(
            np.zeros_like(n_windows), n_windows
        )
        remaining = offsets[text_idx + 1] - starts
        weights = np.minimum(remaining, _STRIDE) / text_lengths[text_idx]
        for batch_start in range(0, len(starts), _WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            probs = self.network.probabilities(
                extract_windows(data, starts[batch], remaining[batch])
            )
            np.add.at(text_probs, text_idx[batch], probs * weights[batch, None])
        return text_probs


def train_language_model(
    docs: DataFrame,
    max_examples: int = 4000,
    filters: int = 16,
    steps: int = 400,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict `lang` from `text`, ignoring rows with no label or no letters.

    Uses at most `max_examples` excerpts of EXCERPT_CHARS characters, stratified evenly by language.
    Documents and excerpt offsets are sampled by hash. The network has `filters` filters per kernel
    width; increase `filters` and `steps` when training on dozens of languages. Raises ValueError
    if `lang` has more distinct values than MAX_LANGUAGES or `max_examples`.
    """
    examples = _sample_examples(
        docs.filter(col("lang").isNotNull()), max_examples, seed
    )
    if not examples:
        return LanguageModel([], None)
    languages = sorted({example["lang"] for example in examples})
    class_ids = np.array([languages.index(example["lang"]) for example in examples])
    excerpts = [example["excerpt"].lower().encode() for example in examples]
    return LanguageModel(
        languages, ByteCnn.fit(excerpts, class_ids, filters, steps, seed)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its confidence `score` (0 to 1), using the full `text` as the only input.

    Null texts and texts without letters get UNDETERMINED and 0, as do all texts if the model is
    untrained. Ties are broken by language sort order. Identical texts get identical results, and
    empty input yields empty output. Other columns are preserved unless an output column has the
    same name.
    """

    @arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (model.predict(texts[chunk]) for chunk in slice_texts(texts))

    return with_struct_fields(
        docs, predict(when(_has_letter(), text_or_empty()).otherwise(""))
    )


def filter_languages(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.4,
) -> DataFrame:
    """Keep rows predicted to be in `languages` (default: all known) with at least `min_score`."""
    allowed_languages = sorted(model.languages if languages is None else languages)
    is_accepted = col("lang_pred").isin(allowed_languages) & (col("score") >= min_score)
    return identify_languages(docs, model).filter(is_accepted)


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _sample_examples(labelled: DataFrame, max_examples: int, seed: int) -> list[Row]:
    counts = dict(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(counts) > min(MAX_LANGUAGES, max_examples):
        raise ValueError(
            f"lang has more than {min(MAX_LANGUAGES, max_examples)} values."
        )
    if not counts:
        return []
    quota = max_examples // len(counts)
    # Pre-sample twice the quota before ranking to avoid shuffling the text of all other rows.
    rates = map_from_arrays(
        lit(list(counts)), lit([2 * quota / n for n in counts.values()])
    )
    sample_key = uniform(lit(seed), "doc_id", "text")
    start = uniform(sample_key) * greatest(length("text") - EXCERPT_CHARS, lit(0))
    excerpt = substring(text_or_empty(), start.cast("int") + 1, EXCERPT_CHARS)
    sampled = labelled.filter((sample_key < rates[col("lang")]) & _has_letter()).select(
        "lang", sample_key.alias("draw"), excerpt.alias("excerpt")
    )
    return sorted(top_per_group(sampled, ["lang"], "draw", "excerpt", quota).collect())
