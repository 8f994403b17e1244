import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import DOCS_SCHEMA, EDGE_CASE_TEXTS, generate_text, table_rows
from tests.llm.test_pii import reference_spans
from tests.llm.test_simhash import reference_components, reference_simhash
from tillwise.llm import queries
from tillwise.sources import scratch
from tillwise.sources.scratch import materialize

CONFLICTING_COLUMNS = (
    "row",
    "score",
    "fingerprint",
    "pii_spans",
    "copies",
    "target",
    "length",
    "offset",
)


def collect_stage_results(spark, docs, data_dir: str) -> list[list]:
    results = [docs]
    for name, stage in corpus_pipeline.STAGES:
        assert results[-1].dtypes == docs.dtypes
        results.append(materialize(stage(spark, results[-1], data_dir), name))
    return [result.collect() for result in results]


def test_each_stage_processes_full_output_of_previous_stage(spark, tiny_dir):
    docs = queries.read_table(spark, tiny_dir, "documents")
    edge_case_rows = [
        (10**6 + n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs = docs.union(spark.createDataFrame(edge_case_rows * 2, docs.schema))
    docs = docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))
    raw, non_toxic, deduped, sanitised, mixed, packed = collect_stage_results(
        spark, docs, tiny_dir
    )

    dropped_ids = {row.doc_id for row in raw} - {row.doc_id for row in non_toxic}
    label_rows = table_rows(tiny_dir, "labels")
    confusion_matrix = Counter(
        (row["toxic"], row["doc_id"] in dropped_ids) for row in label_rows
    )
    assert (
        confusion_matrix[1, True] > confusion_matrix[1, False]
        and confusion_matrix[0, True] <= 1
    )

    components = reference_components(
        {row.doc_id: reference_simhash(row.text) for row in non_toxic}
    )
    assert sorted(row.doc_id for row in deduped) == sorted(set(components.values()))

    assert len(sanitised) == len(deduped)
    assert set(sanitised) & set(deduped) == {
        r for r in deduped if not reference_spans(r.text or "")
    }
    for row in set(sanitised) - set(deduped):
        assert not reference_spans(row.text) and row.n_chars == len(row.text)

    copy_counts = Counter(row.doc_id for row in mixed)
    assert set(mixed) < set(sanitised) and 1 < max(copy_counts.values()) <= 3
    assert all(row[name] == "mine" for row in mixed for name in CONFLICTING_COLUMNS)
    assert Counter(chunk.doc_id for chunk in packed if chunk.start == 0) == copy_counts


def test_redacts_unique_name_near_unique_email_after_deduplication(
    spark, frame, tiny_dir
):
    # The name and email address are synthetic.
    rng = random.Random(3)
    texts = ["write to Zyxwood at z@example.org"] * 2
    texts += [f"write to {generate_text(rng, 20)} at home" for _ in range(30)]
    docs = frame(
        f"{DOCS_SCHEMA}, n_chars long",
        [(n, text, len(text)) for n, text in enumerate(texts)],
    )
    deduped = corpus_pipeline.remove_near_duplicates(spark, docs, tiny_dir)
    sanitised = corpus_pipeline.remove_personal_data(spark, deduped, tiny_dir)
    first_row, *other_rows = sorted(sanitised.collect())
    assert first_row == (0, "write to [TERM] at [EMAIL]", 26)
    assert [row.text for row in other_rows] == texts[2:]


@pytest.mark.parametrize("rows", [[], [(None, None, None, None, None)]])
def test_stages_handle_empty_and_all_null_input(spark, tiny_dir, rows):
    docs = spark.createDataFrame(
        rows, queries.read_table(spark, tiny_dir, "documents").schema
    )
    assert list(map(len, collect_stage_results(spark, docs, tiny_dir))) == [
        len(rows)
    ] * 4 + [0, 0]


def test_run_packs_nearly_full_sequences_and_deletes_intermediate_tables(
    spark, tiny_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    lengths = (
        corpus_pipeline.run(spark, tiny_dir)
        .groupBy("sequence_id")
        .sum("length")
        .collect()
    )
    assert sum(length for _, length in lengths) > 0.95 * queries.SEQUENCE_TOKENS * len(
        lengths
    )
    assert [folder.name.split("-")[1] for folder in tmp_path.iterdir()] == ["packing"]


def test_failed_run_resumes_from_last_checkpoint(
    spark, tiny_dir, sample_dir, tmp_path, monkeypatch, capsys
):
    def raise_storage_error(*_):
        raise OSError("the store went away")

    stages = corpus_pipeline.STAGES
    base_args = ["--out", str(tmp_path), "--source"]
    failing_stages = [(name, raise_storage_error) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    assert corpus_pipeline.main([*base_args, tiny_dir]) == 1
    # Simulate partial output from an interrupted write.
    (tmp_path / "pii" / "attempt-1").mkdir(parents=True)
    (tmp_path / "pii" / "attempt-1" / "part-0.parquet").write_text("torn")

    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    assert corpus_pipeline.main([*base_args, tiny_dir]) == 0
    paths = [line.split()[-1] for line in capsys.readouterr().out.splitlines()]
    assert [path[-1] for path in paths] == list("112111")
    chunk_total, sequence_total = (
        spark.read.parquet(path).agg(F.sum("length")) for path in paths[-2:]
    )
    assert chunk_total.first()[0] == sequence_total.first()[0] > 0

    assert corpus_pipeline.main([*base_args, sample_dir]) == 1
    assert "other inputs" in capsys.readouterr().err
