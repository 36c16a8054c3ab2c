"""Paragraph-level licence detection using only built-in Spark functions.

A logistic regression on word unigrams and bigrams assigns every paragraph a licence family or
"unknown". Its probabilities are calibrated on held-out paragraphs. A prediction is confirmed if the
paragraph also contains most of the bigrams of one of that family's templates. Hard wrapping spreads a
notice over several lines, so each block delimited by blank lines is also classified as one paragraph.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_position,
    array_prepend,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    exp,
    explode,
    from_json,
    get,
    greatest,
    inline,
    inline_outer,
    lit,
    lower,
    posexplode_outer,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from parcelworks.functions.sqltext import column
from parcelworks.llm.licence_notices import (
    NOTICES,
    UNKNOWN,
    generate_training_paragraphs,
)
from parcelworks.llm.linear_fits import fit_softmax, softmax

# Licence notices are in English, so anything but ASCII letters and digits is a word separator.
_SEPARATORS = "[^A-Za-z0-9]+"
_WORD_CHARACTER = "[A-Za-z0-9]"
_HOLDOUT_INTERVAL = 4
_L2_PENALTY = 1e-4
_TEMPERATURES = np.geomspace(0.25, 4, 41)


@dataclass(frozen=True)
class LicenceModel:
    """Calibrated weights by n-gram and class, and each family's templates as sets of bigrams."""

    classes: tuple[str, ...]
    """`UNKNOWN`, followed by the licence families."""
    weights: Mapping[str, Sequence[float]]
    biases: Sequence[float]
    min_probability: float
    """Predictions below this probability fall back to `UNKNOWN`."""
    templates: Mapping[str, Sequence[Sequence[str]]]


def train_licence_model(
    examples: DataFrame | None = None,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    max_examples: int = 5_000,
    max_ngrams: int = 4_096,
    false_alarm_rate: float = 0.005,
) -> LicenceModel:
    """Fit the classifier on augmented ``notices`` and at most ``max_examples`` rows of ``examples``.

    ``examples`` holds additional labelled paragraphs: ``text`` and ``family``, which is a key of
    ``notices`` or "unknown"; other rows are ignored. The features are the n-grams of the notices
    plus the ``max_ngrams`` most frequent ones. A quarter of all paragraphs is held out to calibrate
    the temperature and to choose a probability threshold that limits the false positive rate on
    unknown paragraphs to ``false_alarm_rate``.
    """
    classes = (UNKNOWN, *notices)
    labelled = list(generate_training_paragraphs(notices))
    if examples is not None:
        valid_examples = (
            examples.select("text", "family")
            .dropna()
            .filter(col("family").isin(*classes))
        )
        labelled += (
            valid_examples.orderBy(xxhash64("text", "family"))
            .limit(max_examples)
            .collect()
        )
    paragraph_ngrams = [_extract_ngrams(text) for text, _ in labelled]
    top_ngrams = Counter(
        ngram for ngrams in paragraph_ngrams for ngram in ngrams
    ).most_common(max_ngrams)
    notice_ngrams = {
        ngram
        for texts in notices.values()
        for text in texts
        for ngram in _extract_ngrams(text)
    }
    vocabulary = sorted(
        notice_ngrams | {ngram for ngram, count in top_ngrams if count > 2}
    )
    ngram_to_index = {ngram: index for index, ngram in enumerate(vocabulary)}
    features = np.zeros((len(paragraph_ngrams), len(vocabulary)), np.float32)
    for row, ngrams in zip(features, paragraph_ngrams):
        row[[ngram_to_index[ngram] for ngram in ngrams if ngram in ngram_to_index]] = 1

    labels = np.array([classes.index(family) for _, family in labelled])
    is_holdout = np.arange(len(labels)) % _HOLDOUT_INTERVAL == 0
    weights = fit_softmax(
        features[~is_holdout], labels[~is_holdout], len(classes), _L2_PENALTY
    ).astype(float)
    logits, labels = (
        features[is_holdout] @ weights[:-1] + weights[-1],
        labels[is_holdout],
    )
    rows = np.arange(len(labels))
    temperature = max(
        _TEMPERATURES,
        key=lambda value: np.log(softmax(logits / value)[rows, labels]).sum(),
    )
    negative_scores = softmax(logits[labels == 0] / temperature)[:, 1:].max(axis=1)
    *ngram_weights, biases = (weights / temperature).round(3).tolist()
    templates = {
        family: [
            [ngram for ngram in _extract_ngrams(text) if " " in ngram] for text in texts
        ]
        for family, texts in notices.items()
    }
    min_probability = max(
        0.5, float(np.quantile(negative_scores, 1 - false_alarm_rate))
    )
    return LicenceModel(
        classes,
        dict(zip(vocabulary, ngram_weights)),
        biases,
        min_probability,
        templates,
    )


def find_licence_paragraphs(
    docs: DataFrame,
    model: LicenceModel,
    id_col: str = "doc_id",
    text_col: str = "text",
    paragraph_break: str = "\n",
    min_overlap: float = 0.6,
) -> DataFrame:
    """Classify all paragraphs and return those assigned a licence family.

    The columns are the id, ``paragraph`` (zero-based), ``family``, ``probability``, ``overlap`` (the
    largest fraction of a template's bigrams that it contains) and ``confirmed`` (whether that reaches
    ``min_overlap``). ``paragraph_break`` is a regular expression. Duplicate rows are reported once,
    and ties between families go to the first.

    Paragraphs with no words, such as a bare comment marker, split the others into blocks, which are
    also classified. If a family is predicted or confirmed for a block but for none of its paragraphs,
    the block is reported for that family instead, with the index of its first paragraph.
    """
    predictions = _classify_paragraphs(
        _with_row_key(docs, id_col, text_col), model, paragraph_break, min_overlap
    )
    return predictions.select(col("key.id").alias(id_col), "finding.*")


def scan_licences(
    docs: DataFrame,
    model: LicenceModel,
    id_col: str = "doc_id",
    text_col: str = "text",
    paragraph_break: str = "\n",
    min_overlap: float = 0.6,
) -> DataFrame:
    """Aggregate the results of `find_licence_paragraphs` into one row per input row.

    The columns are the id, ``licence`` (the family of the most probable confirmed paragraph, the
    earliest if tied, or "unknown"), its ``probability``, ``families`` (all confirmed ones, sorted)
    and ``findings`` (all predictions, confirmed or not). Null and empty texts are unknown. Null
    ids are passed through, and duplicate rows get identical results. Empty input returns no rows.
    """
    keyed_docs = _with_row_key(docs, id_col, text_col)
    predictions = _classify_paragraphs(keyed_docs, model, paragraph_break, min_overlap)
    findings_by_doc = predictions.groupBy("key").agg(
        sort_array(collect_list("finding")).alias("findings")
    )
    findings = coalesce("findings", array())
    confirmed = F.filter(findings, lambda finding: finding["confirmed"])
    probability = array_max(confirmed["probability"])
    top_finding = try_element_at(
        confirmed, array_position(confirmed["probability"], probability).cast("int")
    )
    return (
        keyed_docs.select("key")
        .join(findings_by_doc, "key", "left")
        .select(
            col("key.id").alias(id_col),
            coalesce(top_finding["family"], lit(UNKNOWN)).alias("licence"),
            probability.alias("probability"),
            sort_array(array_distinct(confirmed["family"])).alias("families"),
            findings.alias("findings"),
        )
    )


def _with_row_key(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Return the texts with a join key that distinguishes them even if ids are null or duplicated."""
    text = column(text_col).cast("string")
    key = struct(column(id_col).alias("id"), xxhash64(text).alias("checksum"))
    return docs.select(key.alias("key"), text.alias("text"))


def _classify_paragraphs(
    keyed_docs: DataFrame, model: LicenceModel, paragraph_break: str, min_overlap: float
) -> DataFrame:
    spark = keyed_docs.sparkSession
    class_indices = range(len(model.classes))
    ngram_to_index = {ngram: index for index, ngram in enumerate(model.weights)}
    weights = _broadcast_literal_table(
        spark, enumerate(model.weights.values()), "ngram int", "weights array<double>"
    )
    template_rows = (
        (
            family,
            [[ngram_to_index[bigram] for bigram in template] for template in templates],
        )
        for family, templates in model.templates.items()
    )
    templates = _broadcast_literal_table(
        spark, template_rows, "family string", "templates array<array<int>>"
    )

    # Round the sums so that they don't depend on row order.
    logits = array(
        *(F.round(F.sum(col("weights")[i]) + model.biases[i], 3) for i in class_indices)
    )
    max_logit = array_max("logits")
    family = element_at(
        lit(list(model.classes)), array_position("logits", max_logit).cast("int")
    )
    probability = 1 / aggregate(
        "logits", lit(0.0), lambda total, logit: total + exp(logit - max_logit)
    )
    overlaps = transform(
        "templates",
        lambda template: try_divide(
            size(array_intersect(template, "ngrams")), size(template)
        ),
    )
    is_single_line = col("line") > 0
    best_match = F.max(struct("confirmed", is_single_line.alias("single")))
    predictions = (
        _extract_paragraph_ngrams(keyed_docs, ngram_to_index, paragraph_break)
        .withColumn("ngram", explode("ngrams"))
        .join(weights, "ngram")
        .groupBy("id", "checksum", "block", "line", "ngrams")
        .agg(logits.alias("logits"))
        .filter(col("logits")[0] < max_logit)
        .withColumns({"family": family, "probability": probability})
        .filter(col("probability") >= model.min_probability)
        .join(templates, "family")
        .withColumn("overlap", coalesce(array_max(overlaps), lit(0.0)))
        .withColumn("confirmed", col("overlap") >= min_overlap)
        .withColumn(
            "surest",
            best_match.over(Window.partitionBy("id", "checksum", "block", "family")),
        )
        .filter(is_single_line == col("surest.single"))
        .withColumn("paragraph", col("block") + greatest(col("line") - 1, lit(0)))
    )
    finding = struct("paragraph", "family", "probability", "overlap", "confirmed")
    return predictions.select(
        struct("id", "checksum").alias("key"), finding.alias("finding")
    )


def _extract_paragraph_ngrams(
    keyed_docs: DataFrame, ngram_to_index: Mapping[str, int], paragraph_break: str
) -> DataFrame:
    """Return each paragraph's sparse features as vocabulary indices in ``ngrams``, omitting paragraphs with none."""
    spark = keyed_docs.sparkSession
    split_ngrams = [
        (ngram.split(" "), index) for ngram, index in ngram_to_index.items()
    ]
    first_words = sorted({words[0] for words, _ in split_ngrams})
    unigrams = _broadcast_literal_table(
        spark,
        ((word, ngram_to_index.get(word)) for word in first_words),
        "word string",
        "unigram int",
    )
    bigram_rows = ((*words, index) for words, index in split_ngrams if len(words) == 2)
    bigrams = _broadcast_literal_table(
        spark, bigram_rows, "word string", "next string", "bigram int"
    )
    return (
        _split_lines_and_blocks(keyed_docs, paragraph_break)
        .select(
            "id", "checksum", "block", "line", split("text", _SEPARATORS).alias("words")
        )
        # posexplode_outer stops the optimizer from inferring a non-empty filter that would repeat the split.
        .select("*", posexplode_outer("words").alias("position", "word"))
        .withColumn("word", lower("word"))
        .join(unigrams, "word")
        .withColumn("next", lower(get("words", col("position") + 1)))
        .join(bigrams, ["word", "next"], "left")
        .groupBy("id", "checksum", "block", "line")
        .agg(concat(collect_set("unigram"), collect_set("bigram")).alias("ngrams"))
    )


def _split_lines_and_blocks(keyed_docs: DataFrame, paragraph_break: str) -> DataFrame:
    """Split documents into one ``text`` row per ``block`` and ``line``.

    ``block`` is the index of the block's first paragraph, and lines are numbered from 1. Line 0
    holds the text of the whole block, or null if the block has only one line.
    """

    def slice_block(prev_blank: Column, next_blank: Column) -> Column:
        return struct(
            (prev_blank + 1).alias("block"),
            F.slice("lines", prev_blank + 2, next_blank - prev_blank - 1).alias(
                "lines"
            ),
        )

    blank_indices = array_compact(
        transform("lines", lambda line, i: when(~line.rlike(_WORD_CHARACTER), i))
    )
    blocks = zip_with(
        array_prepend("blanks", -1), array_append("blanks", size("lines")), slice_block
    )
    block_text = when(size("lines") > 1, array_join("lines", " "))
    texts = concat(array(block_text), "lines")
    return (
        keyed_docs.select("key.*", split("text", paragraph_break).alias("lines"))
        .withColumn("blanks", blank_indices)
        .select("id", "checksum", inline_outer(blocks))
        .select(
            "id", "checksum", "block", posexplode_outer(texts).alias("line", "text")
        )
    )


def _broadcast_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], *fields: str
) -> DataFrame:
    """Build a broadcast table of model data from a literal in the query plan, so it needs no Python worker."""
    column_names = [field.split()[0] for field in fields]
    rows_json = json.dumps(
        [dict(zip(column_names, row)) for row in rows], separators=(",", ":")
    )
    parsed = from_json(lit(rows_json), f"array<struct<{', '.join(fields)}>>")
    return broadcast(spark.range(0, 1, 1, 1).select(inline(parsed)))


def _extract_ngrams(text: str) -> list[str]:
    words = [word.lower() for word in re.split(_SEPARATORS, text) if word]
    return sorted({*words, *map(" ".join, zip(words, words[1:]))})
