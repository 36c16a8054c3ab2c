"""Toxicity scoring using a support vector machine with a subsequence string kernel.

The kernel between two sentences is the sum of the string kernel over their word pairs. The
Nystrom approximation reduces this to a sentence's similarity to a few landmark words, so scoring
costs one kernel row per distinct word. Labels may apply to sentences or to longer texts: all sentences
in a clean text are treated as clean, and the sentences the model flags in a toxic text as toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_set,
    count_if,
    desc,
    explode,
    length,
    sort_array,
    xxhash64,
)

from parcelworks.functions.sqltext import column
from parcelworks.llm.arrays import (
    flatten_binary_array,
    flatten_list_array,
    to_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
)
from parcelworks.llm.linear_fits import fit_platt, fit_svm, sigmoid
from parcelworks.llm.sentences import SentenceBatch, split_sentences
from parcelworks.llm.staging import stage
from parcelworks.llm.string_kernel import SubsequenceKernel
from parcelworks.llm.tasks import (
    Columns,
    iter_bounded_slices,
    map_batches,
    map_text_slices,
    release_memory,
    sanitize_text,
    select_id_and_text,
)

_SLICE_BYTES = 2 * 2**20
_TRAINING_ROUNDS = 2
_CANDIDATE_MARGIN = -0.5
_CANDIDATES_PER_TEXT = 4
# Number of candidate words fetched at a time. Does not affect which words are selected.
_POOL_WORDS = 2**13
_MAX_LANDMARK_LENGTH = 40
# Minimum marginal gain in toxic text coverage that a landmark must add over earlier landmarks.
_MIN_LANDMARK_SCORE = 0.5
# Fewer than one word in a million reaches this log-likelihood ratio by chance.
_CONCLUSIVE_EVIDENCE = 14.0
_OBFUSCATED_COST_RATIO = 0.1
_WORD_BATCH_SIZE = 2**11
_WORD_CACHE_SIZE = 2**19


@dataclass(frozen=True)
class ToxicityModel:
    """Landmark words, their weights, and the calibration that converts margins to a probability."""

    landmarks: tuple[str, ...]
    weights: tuple[float, ...]
    bias: float
    calibration: tuple[float, ...] = (0.0, 0.0, 0.0)

    def score(self, text_col: str = "text") -> Column:
        """Return the probability that each text is toxic, computed independently from all of its sentences.

        Texts may have any length, and identical texts get the same score. Null and empty texts score
        like a non-toxic sentence. Requires no shuffle and does not affect other columns.
        """

        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            *slopes, intercept = self.calibration
            cache = _WordScoreCache(self)
            for texts in batches:
                slices = iter_bounded_slices(
                    flatten_binary_array(texts)[1], _SLICE_BYTES
                )
                features = [
                    self.judge(self.read(texts[rows]), cache)[1] for rows in slices
                ]
                yield pa.array(
                    sigmoid(
                        np.concatenate([np.zeros((0, 2)), *features]) @ slopes
                        + intercept
                    )
                )
            release_memory()

        return arrow_udf(score, "double")(sanitize_text(text_col))

    def read(self, texts: pa.Array) -> SentenceBatch:
        """Split texts into sentences, matching potentially toxic landmarks even when broken up by spaces."""
        words = pa.array(self.landmarks, pa.string())
        margins = self.bias + SubsequenceKernel(self.landmarks).weighted_sums(
            words, np.array(self.weights)
        )
        return split_sentences(
            texts, words.filter(margins > _CANDIDATE_MARGIN).to_pylist()
        )

    def judge(
        self, sentences: SentenceBatch, cache: _WordScoreCache | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each sentence's margin and two calibration features per text: peak and overall toxicity."""
        word_scores = (cache or _WordScoreCache(self)).of(sentences.vocabulary)
        margins = self.bias + np.add.reduceat(
            word_scores[sentences.words], sentences.first_word[:-1]
        )
        counts = np.diff(sentences.first_sentence)
        features = np.tile([np.tanh(-0.5), 0.0], (len(counts), 1))
        non_empty = np.flatnonzero(counts)
        starts = sentences.first_sentence[non_empty]
        sentence_scores = (margins - _CANDIDATE_MARGIN).clip(0, 1)
        features[non_empty, 0] = np.tanh(np.maximum.reduceat(margins, starts) / 2)
        features[non_empty, 1] = np.sqrt(
            np.add.reduceat(sentence_scores, starts) / counts[non_empty]
        )
        return margins, features


class _WordScoreCache:
    """Per-task cache of each word's margin contribution. Nothing is evicted; words that don't fit are recomputed."""

    def __init__(self, model: ToxicityModel):
        self._kernel = SubsequenceKernel(model.landmarks)
        self._weights = np.array(model.weights)
        self._words = pa.array([], pa.large_string())
        self._values = np.zeros(0)

    def of(self, words: pa.Array) -> np.ndarray:
        indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        uncached_words = words.filter(indices < 0)
        indices[indices < 0] = len(self._words) + np.arange(len(uncached_words))
        scores = np.append(
            self._values, self._kernel.weighted_sums(uncached_words, self._weights)
        )
        if len(scores) <= _WORD_CACHE_SIZE:
            self._words, self._values = (
                pa.concat_arrays([self._words, uncached_words]),
                scores,
            )
        return scores[indices]


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_examples: int = 12_000,
    landmarks: int = 256,
    cost: float = 2.0,
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` labelled texts, sampled by lowest id hash.

    ``labels`` has ``id_col`` and a 0/1 ``label_col``. Rows with a null id or label are ignored. Examples
    are deduplicated by id and by text, and are toxic if any of their labels is. Unless both classes are
    present, every text scores the fraction of toxic examples, which is about 0 if there are none.
    """
    examples = stage(
        _sample_training_examples(
            docs, labels, id_col, text_col, label_col, max_examples
        )
    )
    n_total, n_toxic = examples.agg(F.count("*"), count_if("toxic")).first()
    insults, hard_negatives = (
        _select_landmarks(examples, n_toxic / n_total, landmarks)
        if 0 < n_toxic < n_total
        else ([], [])
    )
    if not insults:
        return ToxicityModel(
            (),
            (),
            -1.0,
            (0.0, 0.0, float(np.log((n_toxic + 1e-3) / (n_total - n_toxic + 1)))),
        )

    landmark_words = (*insults, *hard_negatives)
    kernel = SubsequenceKernel(landmark_words)
    eigvals, eigvecs = np.linalg.eigh(kernel.similarities(pa.array(landmark_words)))
    nystrom_map = eigvecs[:, eigvals > 1e-8] / np.sqrt(eigvals[eigvals > 1e-8])
    # Initialize the weights so that insults make a sentence toxic and hard negatives do not.
    initial_weights = (
        eigvecs
        / (eigvals + 0.1)
        @ eigvecs.T
        @ np.repeat([2.0, 0.0], [len(insults), len(hard_negatives)])
    )
    model = ToxicityModel(landmark_words, tuple(initial_weights.tolist()), -1.0)
    negatives: set[str] = set()
    for _ in range(_TRAINING_ROUNDS):
        candidates = (
            _score_examples(examples, model)
            .select("toxic", explode("sentences"))
            .collect()
        )
        # Accumulate negatives across rounds, since each was once among the hardest sentences in its text.
        negatives.update(sentence for is_toxic, sentence in candidates if not is_toxic)
        positives = sorted({sentence for is_toxic, sentence in candidates if is_toxic})
        features = _embed(
            [
                *positives,
                *_obfuscate_insults(positives, set(insults)),
                *sorted(negatives),
            ],
            kernel,
            nystrom_map,
        )
        sample_types = np.repeat(
            [0, 1, 2], [len(positives), len(positives), len(negatives)]
        )
        weights, bias = fit_svm(
            features,
            sample_types < 2,
            cost * np.where(sample_types == 1, _OBFUSCATED_COST_RATIO, 1.0),
        )
        model = ToxicityModel(
            landmark_words, tuple((nystrom_map @ weights).tolist()), bias
        )
    targets, *text_features = map(
        np.array, _score_examples(examples, model).drop("sentences").toArrow().columns
    )
    return replace(
        model,
        calibration=tuple(fit_platt(np.column_stack(text_features), targets).tolist()),
    )


def _sample_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str,
    text_col: str,
    label_col: str,
    limit: int,
) -> DataFrame:
    texts = select_id_and_text(docs, id_col, text_col)
    valid_labels = (
        labels.select(
            column(id_col).cast("long").alias("id"),
            column(label_col).cast("boolean").alias("toxic"),
        )
        .dropna()
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
        .join(texts.select("id").distinct(), "id", "left_semi")
    )
    sampled_labels = valid_labels.orderBy(xxhash64("id"), "id").limit(limit)
    labelled_texts = (
        texts.join(broadcast(sampled_labels), "id")
        .groupBy("id", "toxic")
        .agg(F.min("text").alias("text"))
    )
    examples = labelled_texts.groupBy("text").agg(F.max("toxic").alias("toxic"))
    return examples.repartition(docs.sparkSession.sparkContext.defaultParallelism)


def _select_landmarks(
    examples: DataFrame, toxic_rate: float, count: int
) -> tuple[list[str], list[str]]:
    """Return words that are predictive of toxicity, and the clean words most similar to them."""

    def extract_distinct_words(batch: pa.RecordBatch) -> Columns:
        tokenized = split_sentences(batch["text"])
        vocab_size = max(len(tokenized.vocabulary), 1)
        pairs = np.unique(
            lengths_to_segment_ids(
                np.diff(tokenized.first_word[tokenized.first_sentence])
            )
            * vocab_size
            + tokenized.words
        )
        offsets = lengths_to_offsets(
            np.bincount(pairs // vocab_size, minlength=batch.num_rows)
        )
        return batch["toxic"], to_list_array(
            tokenized.vocabulary.take(pairs % vocab_size), offsets
        )

    word_sets = map_text_slices(
        examples,
        extract_distinct_words,
        "toxic boolean, words array<string>",
        _SLICE_BYTES,
    )
    occurrences = stage(
        word_sets.withColumn("example", xxhash64(sort_array("words")))
    ).select("example", "toxic", explode("words").alias("word"))
    word_counts = stage(
        occurrences.filter(length("word").between(1, _MAX_LANDMARK_LENGTH))
        .groupBy("word")
        .agg(count_if("toxic").alias("toxic"), count_if(~col("toxic")).alias("clean"))
        .filter("toxic + clean > 1")
    )
    # Log-likelihood ratio of "at least 90% of texts with this word are toxic" against "the word is uninformative".
    alternative_rate = max(0.9, (1 + toxic_rate) / 2)
    toxic_weight = np.log(alternative_rate / toxic_rate)
    clean_weight = np.log((1 - toxic_rate) / (1 - alternative_rate))
    support = col("toxic") * float(toxic_weight)
    penalty = col("clean") * float(clean_weight)
    llr = support - penalty
    confidence = 1 - (penalty + float(toxic_weight)) / support
    candidates = word_counts.filter(llr > 0).select(
        "word", llr.alias("merit"), confidence.alias("trust")
    )
    by_candidate = (
        occurrences.filter("toxic")
        .join(candidates, "word")
        .groupBy(*candidates.columns)
    )
    insults = _greedy_set_cover(
        stage(by_candidate.agg(sort_array(collect_set("example")).alias("texts"))),
        count - count // 4,
    )
    if not insults:
        return [], []
    return insults, _find_hard_negatives(
        word_counts.filter(llr < 0), insults, count // 4
    )


def _greedy_set_cover(candidates: DataFrame, count: int) -> list[str]:
    """Greedily select up to ``count`` words from ``candidates`` to cover the toxic texts.

    The top words are fetched one pool at a time. Selecting a word never increases another's marginal gain,
    so a word that still meets the pool's cutoff outranks all words outside it. Once none does, all are re-ranked.
    """
    selected: list[str] = []
    covered = np.zeros(0, np.int64)
    while (
        len(selected) < count
        and (pool := _fetch_top_candidates(candidates, selected, covered)).num_rows
    ):
        order = pc.sort_indices(
            pool, [("merit", "descending"), ("word", "ascending")]
        ).to_numpy()
        cutoff_gain = pool["worth"][-1].as_py() if pool.num_rows == _POOL_WORDS else 0.0
        pool = pool.take(order)
        cutoff_index = int(order.argmax())
        available = np.ones(pool.num_rows, bool)
        while len(selected) < count:
            gains = _marginal_gains(pool, covered) * available
            best = int(gains.argmax())
            if gains[best] < _MIN_LANDMARK_SCORE or (gains[best], -best) < (
                cutoff_gain,
                -cutoff_index,
            ):
                break
            available[best] = False
            selected.append(pool["word"][best].as_py())
            covered = np.sort(np.append(covered, pool["texts"][best].values))
        if not cutoff_gain:
            break
    return selected


def _fetch_top_candidates(
    candidates: DataFrame, selected: list[str], covered: np.ndarray
) -> pa.Table:
    """Collect the next pool of unselected words, ordered by descending marginal gain."""

    def append_gains(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return ((*batch.columns, _marginal_gains(batch, covered)) for batch in batches)

    scored = map_batches(
        candidates,
        append_gains,
        "word string, merit double, trust double, texts array<long>, worth double",
    )
    eligible = scored.filter(
        (col("worth") >= _MIN_LANDMARK_SCORE) & ~col("word").isin(selected)
    )
    return (
        eligible.orderBy(desc("worth"), desc("merit"), "word")
        .limit(_POOL_WORDS)
        .toArrow()
    )


def _marginal_gains(
    candidates: pa.Table | pa.RecordBatch, covered: np.ndarray
) -> np.ndarray:
    """Compute each word's marginal gain. ``covered`` is sorted and lists a text once per selected word in it.

    A text's weight halves each time it is covered, so near-duplicates cannot dominate the selection. A word
    whose log-likelihood ratio could be due to chance gets credit only for uncovered texts.
    """
    text_ids, offsets = flatten_list_array(candidates["texts"])
    text_ids = text_ids.to_numpy()
    word_ids = lengths_to_segment_ids(np.diff(offsets))
    cover_counts = covered.searchsorted(text_ids, "right") - covered.searchsorted(
        text_ids
    )
    weights = np.where(
        candidates["merit"].to_numpy()[word_ids] >= _CONCLUSIVE_EVIDENCE,
        0.5**cover_counts,
        cover_counts == 0,
    )
    return (
        np.bincount(word_ids, weights, candidates.num_rows)
        * candidates["trust"].to_numpy()
    )


def _find_hard_negatives(
    clean_words: DataFrame, insults: list[str], count: int
) -> list[str]:
    """Return the ``count`` clean words most similar to any insult, breaking ties by higher frequency."""

    def append_similarity(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        kernel = SubsequenceKernel(insults)
        for batch in batches:
            yield *batch.columns, np.concatenate(
                [block.max(axis=1) for block in kernel.blocks(batch["word"])]
            )

    scored = map_batches(
        clean_words.select("word", "clean"),
        append_similarity,
        "word string, clean long, likeness double",
    )
    return [
        row.word
        for row in scored.orderBy(desc("likeness"), desc("clean"), "word").take(count)
    ]


def _score_examples(examples: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each example's label, calibration features, top-scoring sentence and first few flagged sentences."""

    def score_batch(batch: pa.RecordBatch) -> Columns:
        tokenized = model.read(batch["text"])
        margins, features = model.judge(tokenized)
        counts = np.diff(tokenized.first_sentence)
        text_ids = lengths_to_segment_ids(counts)
        selected = margins > _CANDIDATE_MARGIN
        prefix_counts = lengths_to_offsets(selected)
        selected &= (
            prefix_counts[:-1] - prefix_counts[tokenized.first_sentence[text_ids]]
            < _CANDIDATES_PER_TEXT
        )
        selected[
            np.lexsort((-margins, text_ids))[tokenized.first_sentence[:-1][counts > 0]]
        ] = True

        lengths = np.diff(tokenized.first_word)[selected]
        words = tokenized.vocabulary.take(
            tokenized.words[ranges(tokenized.first_word[:-1][selected], lengths)]
        )
        sentences = [
            " ".join(sorted(tokens))
            for tokens in to_list_array(words, lengths_to_offsets(lengths)).to_pylist()
        ]
        by_text = to_list_array(
            pa.array(sentences, pa.string()),
            lengths_to_offsets(selected)[tokenized.first_sentence],
        )
        return batch["toxic"], *features.T, by_text

    schema = "toxic boolean, worst double, overall double, sentences array<string>"
    return map_text_slices(examples, score_batch, schema, _SLICE_BYTES)


def _embed(
    sentences: list[str], kernel: SubsequenceKernel, nystrom_map: np.ndarray
) -> np.ndarray:
    """Compute feature vectors whose inner products approximate the kernel between sentences."""
    words, offsets = flatten_list_array(
        pa.array([sentence.split(" ") for sentence in sentences])
    )
    features = np.empty((len(sentences), nystrom_map.shape[1]))
    for rows in iter_bounded_slices(offsets, _WORD_BATCH_SIZE):
        similarities = kernel.similarities(
            words[offsets[rows.start] : offsets[rows.stop]]
        )
        features[rows] = (
            np.add.reduceat(similarities, offsets[rows] - offsets[rows.start])
            @ nystrom_map
        )
    return features


def _obfuscate_insults(sentences: list[str], insults: set[str]) -> Iterator[str]:
    """Yield the sentences with a random digit inserted in each insult, to make the model robust to obfuscation."""
    rng = np.random.default_rng(0)

    def obfuscate(word: str) -> str:
        position = rng.integers(1, max(len(word), 2))
        return f"{word[:position]}{rng.integers(10)}{word[position:]}"

    for sentence in sentences:
        yield " ".join(
            obfuscate(word) if word in insults else word for word in sentence.split(" ")
        )
