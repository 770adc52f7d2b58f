"""Test the built-in jobs and the corpus pipeline on sample and edge-case tables."""

import hashlib
import re
import zlib
from collections import Counter
from itertools import cycle

import numpy as np
import pytest

import corpus_pipeline
from tableferry.llm import jobs
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_repetitive_corpus
from tests.llm.test_mixing import compute_target_sizes
from tests.llm.test_repeats import without_repeated_bytes
from tests.llm.test_simhash import fingerprint, find_component_roots
from tests.support import assert_matches_sql, collect_multiset


@pytest.fixture(scope="module")
def tables(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="module")
def docs(spark, tables):
    return {
        row.doc_id: row
        for row in jobs.read_table(spark, tables).sort("doc_id").collect()
    }


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def crc32(token_ids):
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())


@pytest.mark.parametrize(
    "name", ["substring_dedup", "exact_dedup", "embedding_neighbours"]
)
def test_job_matches_reference_sql(spark, data_dir, name):
    result = getattr(jobs, name)(spark, data_dir / "sf0.01").toArrow()
    assert_matches_sql(
        result, getattr(jobs, f"{name.upper()}_SQL"), data_dir / "sf0.01"
    )


def test_source_mix(spark, tables, docs):
    sizes, targets = compute_target_sizes(
        [(i, doc.text, doc.source) for i, doc in docs.items()]
    )
    rows = jobs.source_mix(spark, tables).collect()
    assert sorted(row.doc_id for row in rows) == list(docs)
    for row in rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 3 * row.size


def test_suffix_dedup(spark, tables, docs):
    expected = without_repeated_bytes([(i, doc.text) for i, doc in docs.items()], 100)
    assert collect_multiset(jobs.suffix_dedup(spark, tables)) == Counter(
        (i, size, size - len(deduped), len(spans), sha256(deduped))
        for i, size, spans, deduped in expected
    )


def test_token_export(spark, tables, docs, encode):
    expected, offset = Counter(), 0
    for doc_id, doc in docs.items():
        token_ids = [*encode(doc.text), 0]
        expected[doc_id, offset, len(token_ids), crc32(token_ids)] = 1
        offset += len(token_ids)
    assert collect_multiset(jobs.token_export(spark, tables)) == expected


def test_sequence_packing(spark, tables, docs, encode):
    token_ids = {doc_id: [*encode(doc.text), 1] for doc_id, doc in docs.items()}
    segments = jobs.sequence_packing(spark, tables).collect()
    assert all(
        s.ids_crc32 == crc32(token_ids[s.doc_id][s.start :][: s.length])
        for s in segments
    )
    num_tokens = sum(map(len, token_ids.values()))
    assert sum(segment.length for segment in segments) == num_tokens
    assert num_tokens > 0.97 * 2048 * len({segment.sequence_id for segment in segments})


def test_secret_report(spark, data_dir):
    patterns = {
        "assign": r"(?ai)(?:password|passwd|secret|token|api_?key)"
        r"""["']? *[:=] *["']?([\w+/.=-]+)""",
        "access": "(AKIA[A-Z0-9]+)",
        "hex": "([0-9a-f]+)",
    }
    texts = dict(
        jobs.read_table(spark, data_dir / "sf0.01").select("doc_id", "text").collect()
    )
    report = jobs.secret_report(spark, data_dir / "sf0.01").collect()
    assert len(report) == len(texts) and any(row.spans for row in report)
    for row in report:
        matches = sorted(
            (match.start(), order, f"{kind}:{match.start()}:{match.end()}")
            for order, (kind, min_length) in enumerate(zip(patterns, (12, 18, 16)))
            for match in re.finditer(patterns[kind], texts[row.doc_id])
            if len(match[1]) >= min_length
        )
        spans = [span for _, _, span in matches]
        assert row[1:4] == tuple(
            sum(span.startswith(kind) for span in spans) for kind in patterns
        )
        assert row.base_sha256 == sha256(",".join(spans).encode())
        assert set(spans) <= set(row.spans.split(","))


def test_language_report_is_accurate_on_held_out_documents(spark, data_dir):
    labels = dict(
        jobs.read_table(spark, data_dir / "sf0.01").select("doc_id", "lang").collect()
    )
    rows = jobs.language_report(spark, data_dir / "sf0.01").collect()
    held_out = {doc_id: zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in labels}
    assert {row.doc_id: row.held_out for row in rows} == held_out
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.95
    )


def test_simhash_dedup(spark, tables, docs):
    fingerprints = {doc_id: fingerprint(doc.text) for doc_id, doc in docs.items()}
    roots = find_component_roots(set(fingerprints.values()), 3)
    min_id_by_root = {
        roots[value]: doc_id for doc_id, value in reversed(fingerprints.items())
    }
    assert collect_multiset(jobs.simhash_dedup(spark, tables)) == Counter(
        (doc_id, f"{value % 2**64:016x}", min_id_by_root[roots[value]])
        for doc_id, value in fingerprints.items()
    )


def test_each_stage_consumes_previous_stage_output(
    spark, frame, clashing, as_files, encode
):
    texts = (
        make_repetitive_corpus(7)
        + EDGE_CASE_DOCUMENTS
        + [(990, "12 34"), (991, "THE SMALLEST ID")]
    )
    langs = cycle([None, *["aa"] * 8])
    sources = cycle([None, "b", "c"])
    rows = [(*row, next(langs), next(sources)) for row in texts]
    tables = [
        clashing(frame("doc_id long, text string, lang string, source string", *rows))
    ]
    for _, stage in corpus_pipeline.STAGES:
        tables.append(as_files(stage(spark, tables[-1], "")))
    *tables, packed_df = tables
    assert all(df.columns == tables[0].columns for df in tables)
    raw, identified, exact_deduped, near_deduped, mixed = (
        collect_multiset(df["doc_id", "text"]) for df in tables
    )
    assert raw > identified > exact_deduped > near_deduped
    assert (990, "12 34") not in identified and (
        991,
        "THE SMALLEST ID",
    ) in exact_deduped - near_deduped
    assert set(mixed) < set(near_deduped) and 1 < max(mixed.values()) <= 3
    num_tokens = sum(len(encode(text)) + 1 for _, text in mixed.elements())
    assert sum(segment.length for segment in packed_df.collect()) == num_tokens


def test_pipeline_does_not_pack_same_text_under_multiple_ids(spark, tables, docs):
    packed_ids = set(
        collect_multiset(corpus_pipeline.run(spark, tables).select("doc_id"))
    )
    assert (
        len({docs[doc_id].text for doc_id in packed_ids})
        == len(packed_ids)
        > len(docs) / 2
    )


def test_pipeline_handles_empty_input(spark, tables, tmp_path):
    jobs.read_table(spark, tables).limit(0).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
