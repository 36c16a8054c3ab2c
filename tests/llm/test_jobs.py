"""End-to-end tests for the corpus jobs and pipeline."""

import hashlib
import html
import random
import re
import zlib
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from parcelworks.llm import jobs
from parcelworks.sources.parquet import read_table
from parcelworks.sources.scratch import materialize
from tests.llm import brute_force
from tests.llm.made_up import (
    INSULTS,
    replace_random_words,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, run_sql

JOBS = (
    jobs.embedding_neighbours,
    jobs.near_duplicate_documents,
    jobs.embedding_duplicates,
    jobs.repeated_passages,
    jobs.toxicity_scores,
    jobs.packed_documents,
    jobs.token_round_trip,
    jobs.document_licences,
    jobs.page_texts,
    jobs.sharded_documents,
)


@pytest.fixture(scope="module")
def result(spark, small_dir):
    """Run all jobs concurrently on the small sample and yield a function that returns a job's output rows."""
    with ThreadPoolExecutor(5) as pool:
        futures = {
            job: pool.submit(
                lambda job: job(spark.newSession(), small_dir).collect(), job
            )
            for job in JOBS
        }
        yield lambda job: futures[job].result()


@pytest.fixture(scope="module")
def source(small_dir):
    return lambda sql: [
        tuple(row.values()) for row in run_sql(sql, small_dir).to_pylist()
    ]


@pytest.fixture(scope="module")
def texts(source):
    return dict(source("SELECT doc_id, text FROM documents"))


@pytest.fixture(scope="module")
def encode(tokenizer_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def write_corpus(corpus_dir, rows, labels):
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    columns = {
        "doc_id": ids,
        "text": texts,
        "n_chars": [len(text or "") for text in texts],
    }
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "n_chars": pa.int64()}
    )
    pq.write_table(pa.table(columns, schema), corpus_dir / "documents.parquet")
    schema = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
    pq.write_table(
        pa.table({"doc_id": list(labels), "toxic": list(labels.values())}, schema),
        corpus_dir / "labels.parquet",
    )
    return str(corpus_dir)


def test_neighbours_meet_target_recall(result, source):
    ids, vectors = map(
        np.array, zip(*source("SELECT vec_id, embedding FROM embeddings"))
    )
    scores = vectors @ vectors.T - np.diag(np.full(len(ids), np.inf))
    expected = {
        (ids[row], ids[neighbour])
        for row in np.flatnonzero(ids % 20 == 0)
        for neighbour in np.argsort(-scores[row])[:20]
    }
    actual = [(row.query_id, row.vec_id) for row in result(jobs.embedding_neighbours)]
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.9 * len(expected)


def test_duplicate_embeddings(result, source):
    ids, vectors = zip(*source("SELECT vec_id, embedding FROM embeddings"))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    actual = [
        (row.vec_id, row.component_id, row.n_links, row.kept)
        for row in result(jobs.embedding_duplicates)
    ]
    assert_same_rows(actual, brute_force.classes(ids, lambda a, b: adjacency[a, b]))


def test_duplicate_documents(result, texts):
    assert_same_rows(
        result(jobs.near_duplicate_documents),
        brute_force.jaccard_clusters(list(texts.items())),
    )


def test_repeated_passages(result, texts):
    pairs = zip(texts.items(), brute_force.without_repeats(list(texts.values()), 200))
    expected = [
        (doc_id, len(text.encode()) - len(kept_bytes), sha256(kept_bytes))
        for (doc_id, text), kept_bytes in pairs
    ]
    assert_same_rows(
        [
            (row.doc_id, row.n_removed, row.kept_sha256)
            for row in result(jobs.repeated_passages)
        ],
        expected,
    )


def test_token_digests(result, texts, encode):
    expected = [
        (
            doc_id,
            len(token_ids := encode(text)),
            sha256(" ".join(map(str, token_ids)).encode()),
            sha256(text.encode()),
        )
        for doc_id, text in texts.items()
    ]
    assert_same_rows(result(jobs.token_round_trip), expected)


def test_chunk_checksums(result, texts, encode):
    expected = []
    for doc_id, text in texts.items():
        token_ids = np.array([*encode(text), 0], "<u4")
        chunks = {
            start: token_ids[start : start + 1024]
            for start in range(0, len(token_ids), 1024)
        }
        expected += [
            (doc_id, start, len(chunk), zlib.crc32(chunk), len(token_ids))
            for start, chunk in chunks.items()
        ]
    assert_same_rows([row[:5] for row in result(jobs.packed_documents)], expected)


def test_licences(result, texts):
    keywords = {
        "Apache": "Apache",
        "CC-BY-NC": "BY-NC",
        "GPL": "GNU",
        "MIT": "MIT License",
        "proprietary": "rights",
    }
    expected = {
        doc_id: [family for family, keyword in keywords.items() if keyword in text]
        for doc_id, text in texts.items()
    }
    assert {
        row.doc_id: row.families for row in result(jobs.document_licences)
    } == expected


def test_page_texts(result, source):
    expected = []
    for page_id, url, page_html in source("SELECT page_id, url, html FROM pages"):
        article = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(result(jobs.page_texts), expected)


def test_every_document_is_sharded_and_scored(result, texts):
    assert_same_rows(
        [row[:2] for row in result(jobs.sharded_documents) if 0 <= row.shard < 256],
        texts.items(),
    )
    scored_rows = result(jobs.toxicity_scores)
    assert_same_rows(
        [row[:2] for row in scored_rows],
        [(doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2) for doc_id in texts],
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scored_rows
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    labels = {
        doc_id: int(zlib.crc32(str(doc_id).encode()) % 4 == 2) for doc_id in range(40)
    }
    rows = [
        (doc_id, f"{'blockhead' if toxic else 'friend'} {doc_id}")
        for doc_id, toxic in labels.items()
    ]
    assert not any(
        row.predicted
        for row in jobs.toxicity_scores(
            spark, write_corpus(tmp_path, rows, labels)
        ).collect()
    )


def test_each_stage_transforms_previous_stage_output(spark, tmp_path, encode):
    rng = random.Random(15)
    clean_texts = [generate_text(rng, 100) for _ in range(100)]
    passage = generate_text(rng, 60)
    rows = [
        *enumerate(clean_texts),
        *(
            (100 + n, generate_text(rng, 50, *rng.sample(INSULTS, 2)))
            for n in range(40)
        ),
    ]
    edge_cases = [
        (300, None),
        (301, ""),
        (None, generate_text(rng, 20)),
        (302, generate_text(rng, 20_000)),
    ]
    prefixes = {200: generate_text(rng, 50) + "1", 201: generate_text(rng, 50) + "2"}
    rows += [
        (150, clean_texts[0]),
        (151, replace_random_words(rng, clean_texts[1], 1)),
        rows[2],
        *edge_cases,
    ]
    rows += [
        *((doc_id, prefix + passage) for doc_id, prefix in prefixes.items()),
        (202, passage),
    ]
    corpus_dir = write_corpus(
        tmp_path, rows, {doc_id: int(doc_id >= 100) for doc_id in range(135)}
    )

    docs_df = with_clashing_columns(read_table(spark, corpus_dir, "documents"))
    stage_dfs = [docs_df]
    for _, run_stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(run_stage(spark, stage_dfs[-1], corpus_dir)))
    _, non_toxic_df, deduplicated_df, trimmed_df, packed_df = stage_dfs

    assert (
        non_toxic_df.dtypes
        == deduplicated_df.dtypes
        == trimmed_df.dtypes
        == docs_df.dtypes
    )
    assert_same_rows(
        non_toxic_df.select("doc_id", "text").collect(), rows[:100] + rows[140:]
    )
    assert_same_rows(
        deduplicated_df.select("doc_id", "text").collect(), rows[:100] + rows[143:]
    )
    expected = [*rows[:100], *edge_cases, *prefixes.items()]
    assert_same_rows(
        trimmed_df.select("doc_id", "text", "n_chars").collect(),
        [(*row, len(row[1] or "")) for row in expected],
    )
    token_counts = dict(packed_df.groupBy("doc_id").sum("length").collect())
    assert token_counts == {doc_id: len(encode(text)) + 1 for doc_id, text in expected}


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], {})).collect() == []
