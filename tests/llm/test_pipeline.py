"""Tests for the corpus pipeline, and for every query on empty and edge-case tables."""

import re
import subprocess
import sys

import pytest
from pyspark import Broadcast, TaskContext
from pyspark.serializers import CloudPickleSerializer
from pyspark.sql.functions import col, lit

import corpus_pipeline
from loadwright.llm import documents as reading
from loadwright.llm import queries
from loadwright.llm.minhash_dedup import near_duplicate_groups
from loadwright.llm.packing import number
from loadwright.llm.quality import classify_quality
from tests.llm.support import EDGE_CASE_TEXTS, index_by_id, sha256
from tests.support import to_multiset

# Column names the operators also use, added to the inputs to check for name collisions.
CONFLICTING_COLUMNS = (
    "id kept count length rank row digest spans ids start score blob place model perplexity "
    "n_tokens language component_id keep_id vector bucket held_out n_rows a.b"
).split()
PER_ROW_QUERIES = [
    queries.exact_duplicates,
    queries.personal_data,
    queries.byte_bpe_round_trip,
    queries.token_counts,
    queries.languages,
    queries.secrets,
]
PER_ID_QUERIES = [
    queries.quality_scores,
    queries.near_duplicate_texts,
    queries.near_duplicate_embeddings,
]
IDS = [*range(len(EDGE_CASE_TEXTS) + 1), 4, 4, None, -(2**63), 2**63 - 1]


@pytest.fixture
def write_tables(frame, tmp_path):
    def write(ids: list) -> str:
        texts = dict(enumerate([*EDGE_CASE_TEXTS, "very long " * 100_000]))
        tables = {
            "documents": frame(
                "doc_id long, text string, lang string, source string, n_chars long",
                *[
                    (n, texts.get(n, "b c"), {4: "x", 5: "y"}.get(n), None, None)
                    for n in ids
                ],
            ),
            "labels": frame(
                "doc_id long, quality int, toxic int",
                *[(n, n and 1, None) for n in ids],
            ),
            "embeddings": frame(
                "vec_id long, embedding array<float>",
                *[(n, [1.0] if n else None) for n in ids],
            ),
        }
        for name, df in tables.items():
            extra_cols = {column: lit("extra") for column in CONFLICTING_COLUMNS}
            df.withColumns(extra_cols).coalesce(2).write.parquet(
                str(tmp_path / f"{name}.parquet")
            )
        return str(tmp_path)

    return write


@pytest.fixture
def portable_tasks(monkeypatch, tmp_path_factory):
    """Check that every task closure the test serializes can be unpickled without loadwright."""
    pickle_dir = tmp_path_factory.mktemp("tasks")
    original_dumps = CloudPickleSerializer.dumps

    def dump_and_record(serializer, task) -> bytes:
        pickled = original_dumps(serializer, task)
        # A large task is pickled twice: once directly, then as the Broadcast that wraps it.
        if not isinstance(task, Broadcast):
            (pickle_dir / sha256(pickled)).write_bytes(pickled)
        return pickled

    monkeypatch.setattr(CloudPickleSerializer, "dumps", dump_and_record)
    yield
    unpickle_script = (
        "import os, pickle, sys; sys.modules['loadwright'] = None; "
        "assert [pickle.load(open(name, 'rb')) for name in os.listdir()]"
    )
    subprocess.run([sys.executable, "-c", unpickle_script], cwd=pickle_dir, check=True)


@pytest.mark.parametrize("ids", [IDS, []], ids=["awkward", "empty"])
def test_queries_cover_all_input_rows(spark, write_tables, portable_tasks, ids):
    input_dir = write_tables(ids)
    for query in PER_ROW_QUERIES:
        assert to_multiset(
            row[:1] for row in query(spark, input_dir).collect()
        ) == to_multiset(zip(ids)), query
    for query in PER_ID_QUERIES:
        assert index_by_id(query(spark, input_dir)).keys() == set(ids) - {None}, query
    first_chunks = queries.packed_sequences(spark, input_dir).where("start = 0")
    assert to_multiset(first_chunks.select("doc_id")) == to_multiset(zip(ids))


@pytest.mark.parametrize("ids", [IDS, []], ids=["awkward", "empty"])
def test_stages_preserve_input_columns(spark, write_tables, ids):
    input_dir = write_tables(ids)
    docs = queries.table(spark, input_dir)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, input_dir)
        assert result.dtypes == docs.dtypes
        if name == "pii":
            assert to_multiset(result.drop("n_chars")) == to_multiset(
                docs.drop("n_chars")
            )
        else:
            rows_by_id = index_by_id(result)
            assert (
                None not in rows_by_id
                and bool(rows_by_id) == bool(ids)
                and to_multiset(rows_by_id.values()) <= to_multiset(docs)
            )


def test_each_stage_affects_only_its_target_documents(spark, frame, sample, tmp_path):
    input_dir = str(sample)
    docs = queries.table(spark, input_dir)
    clean = queries.load_trusted_texts(spark, input_dir).where("length(text) > 3000")
    first, second = (row.text for row in clean.orderBy("doc_id").take(2))
    injected = {
        "quality": (9001, re.sub(" ", "$$$ ", first)),
        "exact_dedup": (9002, first.replace(" ", "  ")),
        "near_dedup": (9003, f"{first} of the"),
        # The email address is synthetic.
        "pii": (9004, f"{second[:700]} ann@example.invalid {second[-700:]}"),
    }
    lang = docs.where(col("text") == first).first().lang
    rows = [
        (doc_id, text, lang, "planted", len(text)) for doc_id, text in injected.values()
    ]
    docs = docs.union(frame(docs.schema, *rows))

    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, input_dir).write.parquet(str(tmp_path / name))
        before, docs = index_by_id(docs), spark.read.parquet(str(tmp_path / name))
        after = index_by_id(docs)
        changed_ids = {
            doc_id for doc_id, row in before.items() if after.get(doc_id) != row
        }
        assert {doc_id for doc_id in changed_ids if doc_id > 9000} == {
            injected[name][0]
        }
        assert len(changed_ids) < 0.2 * len(before)
    assert "<EMAIL>" in after[9004].text and after[9004].n_chars == len(
        after[9004].text
    )
    packed = corpus_pipeline.pack_sequences(spark, docs, input_dir)
    assert index_by_id(packed.where("start = 0")).keys() == after.keys()


def test_pipeline_packs_most_documents_and_removes_duplicates(spark, data_dir):
    input_dir = str(data_dir / "sf0.001")
    packed = corpus_pipeline.run(spark, input_dir)
    texts = (
        queries.table(spark, input_dir)
        .join(packed, "doc_id", "left_semi")
        .select("text")
    )
    assert 140 < texts.count() == texts.distinct().count() < 190


def test_results_are_deterministic_under_task_retries_and_repartitioning(
    spark, data_dir
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made-up loss of a task")

    docs = queries.table(spark, str(data_dir / "sf0.001"))
    flaky_docs = docs.repartition(3).mapInArrow(fail_first_attempt, docs.schema)
    for operator in (
        lambda df: classify_quality(df, trusted=df),
        lambda df: number(queries.build_training_chunks(df)),
        near_duplicate_groups,
    ):
        assert to_multiset(operator(flaky_docs)) == to_multiset(operator(docs))


def test_id_filter_returns_same_rows_with_and_without_broadcast(
    documents, frame, monkeypatch
):
    docs = documents("a", "b", None)
    selected_ids = frame("doc_id int", (1,), (1,), (2,), (None,), (9,))
    for limit in (0, reading.BROADCAST_IDS):
        monkeypatch.setattr(reading, "BROADCAST_IDS", limit)
        assert to_multiset(reading.among(docs, selected_ids)) == to_multiset(
            [(1, "b"), (2, "")]
        )
