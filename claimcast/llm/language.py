"""Word-level and document-level language identification with a linear-chain CRF.

Word features are character n-grams, prefixes, suffixes, and a lookup in a lexicon of each
language's most frequent words. Learned transition scores favour the language of neighbouring words
unless a word's own features outweigh them, so code-switching can occur at any position. Each word
is weighted by the fraction of its letters seen in training, so that an unseen script is not
misclassified as a known language.

The lexicon is built from all labelled documents, and the weights are trained on a bounded sample.
Labels are only available per document, so passages in different languages are concatenated into
synthetic sequences with word-level labels. Prediction is a column expression and needs no shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, starmap

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    regexp_extract_all,
    row_number,
    struct,
    xxhash64,
)

from claimcast.functions.columns import named
from claimcast.llm.batches import (
    limit_arrow_batch_size,
    lengths_to_offsets,
    map_texts,
    concat_ranges,
    iter_row_slices,
)
from claimcast.llm.crf import forward_backward
from claimcast.llm.sampling import sample_groups
from claimcast.llm.words import HASH_BASE, LETTERS, Words
from claimcast.sources.errors import InputError
from claimcast.sources.workspace import staged

UNDETERMINED = "und"
SAMPLE_DOCUMENTS = 500
SAMPLE_PASSAGES = 3000
# Lexicon words need a frequency of at least 1 in this many in a language, which bounds its size.
LEXICON_RARITY = 5000
MAX_LANGUAGES = 256
MIN_SCORE = 0.5

_SLOT_BITS = 17
_AFFIX_LENGTHS = 3, 4, 5
_PASSAGE = r"(?s)\S.{0,159}(?=\s|\z)|\S{1,160}"
_STEPS = 150
_SEQUENCES_PER_STEP = 32
_PASSAGES_PER_SEQUENCE = 3
_WEIGHT_RATE, _TRANSITION_RATE = 0.05, 0.2
# Text bytes per slice times language count. Large slices amortize the sequential steps of the
# longest text over many texts.
_SLICE_MEMORY_BUDGET = 4 << 20
_SLICES_PER_AGGREGATION = 16


@dataclass(frozen=True)
class Lexicon:
    """Sorted word hashes, each tagged with its dominant language and that language's share."""

    words: np.ndarray
    tags: np.ndarray

    def features(self, hashes: np.ndarray) -> list[np.ndarray]:
        """Return each word's hash and tag, both zero for out-of-vocabulary words."""
        indices = np.searchsorted(self.words, hashes, "right") - 1
        in_lexicon = self.words[indices] == hashes
        return [hashes * in_lexicon, self.tags[indices] * in_lexicon]


@dataclass(frozen=True)
class LanguageModel:
    """A fitted CRF whose size depends only on the languages and their ``alphabet``."""

    languages: tuple[str, ...]
    alphabet: np.ndarray
    lexicon: Lexicon
    weights: np.ndarray
    transitions: np.ndarray

    def predict(self, text: Column | str) -> Column:
        """Predict the dominant language (``lang``) and its expected fraction of words (``score``).

        Ties are broken alphabetically. Null texts and texts without letters get ``und`` with score
        0, as do all texts if the training set was empty. Text in an unseen script gets the first
        language with score 0. Rows are scored independently with no length limit: duplicate rows
        get identical results, and empty input produces empty output.
        """
        return self._apply(
            text, self._main_languages, "struct<lang: string, score: double>"
        )

    def coverage(self, text: Column | str, languages: Sequence[str]) -> Column:
        """Return the expected fraction of words correctly labelled as one of ``languages``.

        Coverage stays high under frequent switching among them, and is 0 for a text without words.
        """
        language_mask = np.isin(self.languages, list(languages))
        return self._apply(text, partial(self._coverage, language_mask), "double")

    def segments(self, text: Column | str) -> Column:
        """Split a text into spans of one ``lang``, with ``start`` and ``end`` character offsets.

        Words in an unseen script are labelled ``und``.
        """
        return_type = "array<struct<lang: string, start: bigint, end: bigint>>"
        return self._apply(text, self._runs, return_type)

    def _apply(
        self,
        text: Column | str,
        func: Callable[[Sequence[str]], pa.Array],
        return_type: str,
    ) -> Column:
        slice_bytes = _SLICE_MEMORY_BUDGET // len(self.languages)
        return map_texts(text, partial(map, func), return_type, slice_bytes)

    def _label(self, texts: Sequence[str]) -> tuple[Words, np.ndarray]:
        """Return the words and their language probabilities, scaled by known-letter fraction."""
        words = Words.of(texts, LETTERS)
        features = _Features(words, self.lexicon)
        probs, _ = forward_backward(
            features.scores(self.weights), self.transitions, words.bounds
        )
        probs *= features.share_of_letters(self.alphabet)[:, None]
        return words, probs

    def _coverage(self, language_mask: np.ndarray, texts: Sequence[str]) -> pa.Array:
        words, probs = self._label(texts)
        word_scores = probs.max(axis=1) * language_mask[probs.argmax(axis=1)]
        lengths = np.diff(words.bounds)
        totals = np.bincount(
            np.repeat(np.arange(len(texts)), lengths), word_scores, len(texts)
        )
        return pa.array(totals / np.maximum(lengths, 1))

    def _main_languages(self, texts: Sequence[str]) -> pa.Array:
        words, probs = self._label(texts)
        lengths = np.diff(words.bounds)
        totals = np.zeros((len(texts), len(self.languages)))
        totals[lengths > 0] = np.add.reduceat(probs, words.bounds[:-1][lengths > 0])
        has_letters = [any(map(str.isalpha, text)) for text in texts]
        langs = np.where(
            has_letters, np.array(self.languages)[totals.argmax(axis=1)], UNDETERMINED
        )
        scores = np.minimum(totals.max(axis=1) / np.maximum(lengths, 1), 1)
        scores[langs == UNDETERMINED] = 0
        return pa.StructArray.from_arrays([langs, scores], ["lang", "score"])

    def _runs(self, texts: Sequence[str]) -> pa.Array:
        words, probs = self._label(texts)
        langs = np.array([*self.languages, UNDETERMINED])
        labels = np.where(probs.any(axis=1), probs.argmax(axis=1), len(self.languages))
        text_idx = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
        boundaries = np.flatnonzero(
            np.diff(text_idx * len(langs) + labels, prepend=-1, append=-1)
        )
        first_idx = boundaries[:-1]
        last_idx = boundaries[1:] - 1
        text_offsets = words.origins[text_idx[first_idx]]
        spans = (
            words.starts[first_idx] - text_offsets,
            words.ends[last_idx] - text_offsets,
        )
        runs = pa.StructArray.from_arrays(
            [langs[labels[first_idx]], *spans], ["lang", "start", "end"]
        )
        return pa.ListArray.from_arrays(np.searchsorted(first_idx, words.bounds), runs)


def fit_language_model(
    labelled_docs: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_passages: int = SAMPLE_PASSAGES,
) -> LanguageModel:
    """Fit a model on the rows that have both a text and a label. No other columns are read.

    For each language, the weights are trained on at most ``sample_passages`` passages of up to 160
    characters, taken from anywhere in ``sample_documents`` documents. Sampling is by text hash, so
    the model is independent of partitioning and duplicate texts are sampled once. Empty input
    produces a model with no known languages.
    """
    limit_arrow_batch_size(labelled_docs.sparkSession)
    columns = named(label_column).cast("string").alias("lang"), named(
        text_column
    ).alias("text")
    docs = labelled_docs.select(*columns).where("lang IS NOT NULL")
    if docs.select("lang").distinct().count() > MAX_LANGUAGES:
        raise InputError(f"{label_column} names more than {MAX_LANGUAGES} languages")
    passages = _sample_passages(docs, sample_documents, sample_passages) or {
        UNDETERMINED: [""]
    }
    languages = tuple(sorted(passages))
    lexicon = _build_lexicon(docs, languages)
    examples = [passages[lang] for lang in languages]
    codes = np.concatenate(
        [np.unique(Words.of(texts, LETTERS).codes) for texts in examples]
    )
    return LanguageModel(
        languages, np.setdiff1d(codes, 0), lexicon, *_train(examples, lexicon)
    )


def keep_identified(
    docs: DataFrame,
    model: LanguageModel,
    text_column: str = "text",
    min_score: float = MIN_SCORE,
    languages: Sequence[str] | None = None,
    mixed: bool = False,
) -> DataFrame:
    """Filter to rows that score at least ``min_score`` in one of ``languages`` (default: any).

    With ``mixed``, the threshold applies to the languages' combined coverage, which allows
    code-switching. Texts that are null, have no letters, or are mostly in an unseen script are
    dropped. The remaining rows are returned unchanged.
    """
    target_langs = [
        lang for lang in languages or model.languages if lang != UNDETERMINED
    ]
    if mixed:
        prediction = model.coverage(named(text_column), target_langs)
        is_accepted = (col("found") > 0) & (col("found") >= min_score)
    else:
        prediction = model.predict(named(text_column))
        is_accepted = col("found.lang").isin(target_langs) & (
            col("found.score") >= min_score
        )
    scored_docs = docs.select(struct("*").alias("row"), prediction.alias("found"))
    return scored_docs.where(is_accepted).select("row.*")


class _Features:
    """Hashed feature indices (weight slots) for each distinct word in a slice."""

    def __init__(self, words: Words, lexicon: Lexicon):
        self._distinct, hashes = pd.factorize(words.hashes)
        unique_idx = np.empty(len(hashes), np.intp)
        unique_idx[self._distinct] = np.arange(len(self._distinct))
        starts = words.starts[unique_idx]
        ends = words.ends[unique_idx]
        # The zero padding around each word acts as a word boundary marker in the n-grams.
        self._lengths = ends - starts + 1
        positions = concat_ranges(starts - 1, self._lengths)
        first, second, third = (
            words.codes[positions + i].astype(np.uint64) for i in range(3)
        )
        self._letters = first
        bigrams = first << 21 | second
        ngrams = [first, bigrams, bigrams << 21 | third * (second > 0)]
        word_features = [
            *_hash_affixes(words.codes, starts, ends),
            *lexicon.features(hashes),
        ]
        slots = [_slots(values, i) for i, values in enumerate(ngrams + word_features)]
        self._of_grams = slots[: len(ngrams)]
        self._of_words = slots[len(ngrams) :]

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return emission scores, with one row per word in the slice and one column per label."""
        ngram_scores = sum(weights.take(slots, axis=0) for slots in self._of_grams)
        word_scores = sum(weights.take(slots, axis=0) for slots in self._of_words)
        totals = (
            np.add.reduceat(ngram_scores, lengths_to_offsets(self._lengths)[:-1])
            + word_scores
        )
        return totals.take(self._distinct, axis=0)

    def share_of_letters(self, alphabet: np.ndarray) -> np.ndarray:
        """Return the fraction of each word's letters whose code points are in ``alphabet``."""
        is_known = np.isin(self._letters, alphabet)
        counts = np.add.reduceat(
            is_known, lengths_to_offsets(self._lengths)[:-1], dtype=np.int64
        )
        return (counts / (self._lengths - 1)).take(self._distinct)

    def gradient(self, residuals: np.ndarray) -> np.ndarray:
        """Compute the weight gradient by summing each word's ``residuals`` into its slots."""
        slots = np.concatenate(self._of_grams + self._of_words)
        columns = []
        for label_residuals in residuals.T:
            word_residuals = np.bincount(self._distinct, label_residuals)
            contributions = [np.repeat(word_residuals, self._lengths)] * len(
                self._of_grams
            )
            contributions += [word_residuals] * len(self._of_words)
            columns.append(
                np.bincount(slots, np.concatenate(contributions), 1 << _SLOT_BITS)
            )
        return np.column_stack(columns)


def _hash_affixes(
    codes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Iterator[np.ndarray]:
    prefix = suffix = np.zeros(len(starts), np.uint64)
    for length in range(1, max(_AFFIX_LENGTHS) + 1):
        prefix = (
            prefix * np.uint64(HASH_BASE) + codes[np.minimum(starts + length - 1, ends)]
        )
        suffix = (
            suffix * np.uint64(HASH_BASE) + codes[np.maximum(ends - length, starts - 1)]
        )
        if length in _AFFIX_LENGTHS:
            yield from (prefix, suffix)


def _slots(values: np.ndarray, feature_type: int) -> np.ndarray:
    multiplier = np.uint64(pow(HASH_BASE, feature_type + 1, 1 << 64))
    return ((values + 1) * multiplier >> 64 - _SLOT_BITS).view(np.int64)


def _sample_passages(
    docs: DataFrame, max_docs: int, max_passages: int
) -> dict[str, list[str]]:
    sampled_docs = sample_groups(
        docs, "lang", xxhash64("text"), max_docs, distinct=True
    )
    passage_col = explode(regexp_extract_all("text", lit(_PASSAGE), 0)).alias("passage")
    rank = row_number().over(Window.partitionBy("lang").orderBy(xxhash64("passage")))
    ranked = (
        sampled_docs.select("lang", passage_col).distinct().withColumn("rank", rank)
    )
    by_language = defaultdict(list)
    for lang, passage, _ in sorted(ranked.where(col("rank") <= max_passages).collect()):
        by_language[lang].append(passage)
    return by_language


def _build_lexicon(docs: DataFrame, languages: Sequence[str]) -> Lexicon:
    partial_counts = docs.mapInArrow(
        _count_words, "lang string, word bigint, count bigint"
    )
    with staged(
        partial_counts.groupBy("lang", "word").agg(F.sum("count").alias("n"))
    ) as counts:
        totals = broadcast(counts.groupBy("lang").agg(F.sum("n").alias("total")))
        frequent_words = counts.join(totals, "lang").where(
            f"n * {LEXICON_RARITY} >= total"
        )
        entries = [row for row in frequent_words.collect() if row.lang in languages]
    # Always include hash zero as a sentinel with the out-of-vocabulary tag, so that every binary
    # search lands on an entry.
    hashes = np.array([0, *(row.word for row in entries)], np.int64).view(np.uint64)
    words, word_indices = np.unique(hashes, return_inverse=True)
    freqs = np.zeros((len(words), len(languages)))
    for word_idx, row in zip(word_indices[1:], entries):
        freqs[word_idx, languages.index(row.lang)] = row.n / row.total
    share_bins = np.ceil(
        4 * freqs.max(axis=1) / np.maximum(freqs.sum(axis=1), np.finfo(float).tiny)
    )
    return Lexicon(words, (4 * freqs.argmax(axis=1) + share_bins).astype(np.uint64))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_slice(batch: pa.RecordBatch, texts: list[str]) -> pa.Table:
        words = Words.of(texts, LETTERS)
        langs = batch["lang"].dictionary_encode()
        lang_ids = np.repeat(langs.indices.to_numpy(), np.diff(words.bounds))
        tokens = pa.table({"lang": lang_ids, "word": words.hashes.view(np.int64)})
        counts = tokens.group_by(tokens.column_names, use_threads=False).aggregate(
            [([], "count_all")]
        )
        return counts.set_column(0, "lang", langs.dictionary.take(counts["lang"]))

    for tables in batched(
        starmap(count_slice, iter_row_slices(batches)), _SLICES_PER_AGGREGATION
    ):
        groups = pa.concat_tables(tables).group_by(["lang", "word"], use_threads=False)
        merged = groups.aggregate([("count_all", "sum")])
        yield from merged.rename_columns(["lang", "word", "count"]).to_batches()


def _train(passages: Sequence[Sequence[str]], lexicon: Lexicon) -> list[np.ndarray]:
    """Fit weights and transitions with AdaGrad on synthetic sequences' conditional likelihood."""
    n_labels = len(passages)
    rng = np.random.default_rng(0)
    params = [
        np.zeros((1 << _SLOT_BITS, n_labels), np.float32),
        np.zeros((n_labels, n_labels)),
    ]
    accumulators = [np.ones_like(param) for param in params]
    for _ in range(_STEPS):
        passage_labels = rng.integers(
            n_labels, size=_SEQUENCES_PER_STEP * _PASSAGES_PER_SEQUENCE
        )
        texts = [
            passages[label][rng.integers(len(passages[label]))]
            for label in passage_labels
        ]
        grads = _compute_gradients(
            Words.of(texts, LETTERS), passage_labels, lexicon, *params
        )
        learning_rates = _WEIGHT_RATE, _TRANSITION_RATE
        for param, accumulator, grad, lr in zip(
            params, accumulators, grads, learning_rates
        ):
            accumulator += grad**2
            param += lr * grad / np.sqrt(accumulator)
    return params


def _compute_gradients(
    words: Words,
    passage_labels: np.ndarray,
    lexicon: Lexicon,
    weights: np.ndarray,
    transitions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and transition gradients as observed minus expected counts."""
    one_hot = np.eye(len(transitions))[np.repeat(passage_labels, np.diff(words.bounds))]
    features = _Features(words, lexicon)
    bounds = words.bounds[::_PASSAGES_PER_SEQUENCE]
    probs, expected = forward_backward(features.scores(weights), transitions, bounds)
    next_idx = np.setdiff1d(np.arange(len(one_hot)), bounds)
    return (
        features.gradient(one_hot - probs),
        one_hot[next_idx - 1].T @ one_hot[next_idx] - expected,
    )
