"""Test the built-in queries and the pipeline on sample tables, edge-case rows and empty tables."""

import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from reelhouse.llm import queries, queries_sql
from reelhouse.llm.__main__ import main
from reelhouse.llm.language_model import SmoothingConfig
from reelhouse.scratch import materialize
from tests.helpers import assert_same_rows, sorted_column_values, to_dicts
from tests.llm.corpus import CLASHING_COLUMNS, EDGE_CASE_TEXTS
from tests.llm.test_language_model import ReferenceLanguageModel
from tests.llm.test_mixing import assert_valid_plan
from tests.llm.test_near_copies import brute_force_components, shingles

TABLES = ("documents", "labels", "benchmark", "pages")
QUERIES = [corpus_pipeline.run, *queries.QUERIES]


def read(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet")


def run_all_queries(spark, data_dir):
    """Run all queries concurrently, since small queries spend most of their time waiting."""
    with ThreadPoolExecutor(max_workers=6) as pool:
        return dict(
            zip(
                QUERIES,
                pool.map(lambda query: query(spark, data_dir).toArrow(), QUERIES),
            )
        )


@pytest.fixture(scope="module")
def corpus_dir(sample_dir, tmp_path_factory):
    """Copy the sample tables to a temporary directory, adding edge-case texts, nulls and conflicting column names."""
    data_dir = tmp_path_factory.mktemp("corpus")
    for name in TABLES:
        table = read(sample_dir, name)
        edge_case_rows = [
            {table.column_names[0]: -1 - i, "text": text, "html": text}
            for i, text in enumerate(EDGE_CASE_TEXTS[:-1] * 2)
        ]
        table = pa.concat_tables(
            [table, pa.Table.from_pylist(edge_case_rows, table.schema)]
        )
        for column in (
            column for column in CLASHING_COLUMNS if column not in table.column_names
        ):
            table = table.append_column(column, pa.array(["mine"] * len(table)))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def results(spark, corpus_dir):
    return run_all_queries(spark, corpus_dir)


@pytest.fixture(scope="module")
def texts(corpus_dir):
    return {
        row["doc_id"]: row["text"] or ""
        for row in read(corpus_dir, "documents").to_pylist()
    }


def test_empty_tables_return_empty_results_with_same_column_types(
    spark, results, corpus_dir, tmp_path
):
    for name in TABLES:
        pq.write_table(read(corpus_dir, name).slice(0, 0), tmp_path / f"{name}.parquet")
    for query, result in run_all_queries(spark, str(tmp_path)).items():
        assert len(result) == 0 and result.schema.types == results[query].schema.types


def test_queries_return_one_row_per_document(results, texts):
    for query in set(QUERIES) - {corpus_pipeline.run, queries.page_languages}:
        assert sorted(results[query]["doc_id"].to_pylist()) == sorted(texts)


@pytest.mark.parametrize(
    "query, columns",
    [
        (queries.toxicity_scores, "held_out bool, score double, predicted int32"),
        (
            queries.exact_copies,
            "keep_id int64, group_size int64, kept bool, text_sha256 string",
        ),
        (
            queries.language_model_scores,
            "held_out bool, n_tokens int64, n_known int64, train_tokens int64, base_score double, score double",
        ),
        (
            queries.source_mix,
            "size int64, source_size int64, target double, taken int64",
        ),
        (
            queries.document_shards,
            "size int64, text_crc32 int64, law string, shard int32, slot int64, grown_shard int32",
        ),
        (queries.near_copies, "n_shingles int64, component_id int64"),
    ],
)
def test_column_types(results, query, columns):
    actual_schema = ", ".join(
        f"{field.name} {field.type}" for field in results[query].schema
    )
    assert actual_schema.startswith(f"doc_id int64, {columns}")


@pytest.mark.parametrize(
    "query, statement",
    [
        pytest.param(
            queries.exact_copies, queries_sql.EXACT_DUPLICATES_SQL, id="exact_copies"
        ),
        pytest.param(
            queries.near_copies, queries_sql.NEAR_DUPLICATES_SQL, id="near_copies"
        ),
    ],
)
def test_query_matches_reference_sql(results, corpus_dir, query, statement):
    with duckdb.connect() as conn:
        conn.register(
            "documents", read(corpus_dir, "documents").select(["doc_id", "text"])
        )
        expected = conn.sql(statement)
        assert_same_rows(
            results[query].to_pylist(),
            [dict(zip(expected.columns, row)) for row in expected.fetchall()],
        )


def test_cli_writes_query_result(results, corpus_dir, tmp_path):
    main(
        [
            "exact_copies",
            "--inputs",
            corpus_dir,
            "--output",
            str(tmp_path / "copies.parquet"),
        ]
    )
    assert_same_rows(
        read(tmp_path, "copies").to_pylist(), results[queries.exact_copies].to_pylist()
    )


def test_language_model_scores(results, texts):
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    model = ReferenceLanguageModel(
        [text for doc_id, text in texts.items() if doc_id not in held_out_ids],
        SmoothingConfig(),
    )
    for row in results[queries.language_model_scores].to_pylist():
        actual = [
            row[name]
            for name in ("n_tokens", "n_known", "train_tokens", "base_score", "score")
        ]
        assert actual == pytest.approx(
            list(model.scores(texts[row["doc_id"]]).values()), rel=1e-9
        )
        assert row["held_out"] == (row["doc_id"] in held_out_ids)


def test_source_mix(results):
    plan = results[queries.source_mix].to_pylist()
    assert_valid_plan(
        plan, queries.SOURCE_WEIGHTS, queries.MIX_BUDGET, queries.MAX_COPIES
    )


def test_document_shards(results, texts):
    rows = results[queries.document_shards].to_pylist()
    shard_sizes = Counter(row["shard"] for row in rows)
    assert {(row["shard"], row["slot"]) for row in rows} == {
        (shard, slot) for shard in shard_sizes for slot in range(shard_sizes[shard])
    }
    for row in rows:
        text_bytes = texts[row["doc_id"]].encode()
        assert (row["size"], row["text_crc32"]) == (
            len(text_bytes) + 16,
            zlib.crc32(text_bytes),
        )
        assert row["shard"] in range(queries.NUM_SHARDS) and row["grown_shard"] in (
            row["shard"],
            queries.NUM_SHARDS,
        )


def test_page_languages_match_urls(results):
    rows = [row for row in results[queries.page_languages].to_pylist() if row["url"]]
    assert sum(f"/{row['text_language']}/" in row["url"] for row in rows) >= 0.95 * len(
        rows
    )
    assert sum(f"/{row['language']}/" in row["url"] for row in rows) >= 0.95 * len(rows)


def test_toxicity_f1_on_held_out_labels(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    scores_df = queries.toxicity_scores(spark, data_dir).where("held_out")
    labelled_df = scores_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    confusion = Counter(labelled_df.select("toxic", "predicted").collect())
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        >= 0.85
    )


def test_each_stage_processes_previous_stage_output(spark, results, corpus_dir, texts):
    stage_dfs = [queries.read_table(spark, corpus_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], corpus_dir)))
    assert all(
        df.dtypes == stage_dfs[0].dtypes and df.subtract(stage_dfs[0]).isEmpty()
        for df in stage_dfs[1:-1]
    )
    _, non_toxic_ids, deduplicated_ids, decontaminated_ids, mixed_ids, sharded_ids = (
        sorted_column_values(df.select("doc_id"), "doc_id") for df in stage_dfs
    )

    labels = read(corpus_dir, "labels").to_pylist()
    retention_counts = Counter(
        (row["toxic"], row["doc_id"] in non_toxic_ids) for row in labels
    )
    assert (
        retention_counts[1, False] > retention_counts[1, True]
        and retention_counts[0, True] > 20 * retention_counts[0, False]
    )
    component_roots = brute_force_components(
        [shingles(texts[doc_id], 5) for doc_id in non_toxic_ids], 0.8
    )
    assert deduplicated_ids == sorted({non_toxic_ids[root] for root in component_roots})
    benchmark_texts = [
        row["text"]
        for row in read(corpus_dir, "benchmark").to_pylist()
        if row["item_id"] >= 0
    ]
    assert (
        decontaminated_ids
        == [
            doc_id
            for doc_id in deduplicated_ids
            if not any(item in texts[doc_id] for item in benchmark_texts)
        ]
        != deduplicated_ids
    )
    assert (
        set(mixed_ids) < set(decontaminated_ids)
        and max(Counter(mixed_ids).values()) == queries.MAX_COPIES
    )
    assert sharded_ids == mixed_ids
    assert_same_rows(results[corpus_pipeline.run].to_pylist(), to_dicts(stage_dfs[-1]))
