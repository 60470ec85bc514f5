import corpus_pipeline
from tests.llm.corpora import replace_words, generate_text, table
from tests.support import to_multiset
from waybook.llm.token_files import read_tokens


def run_pipeline_on(spark, data_dir, documents, benchmark_items):
    docs_df = table(spark, documents)
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    table(spark, benchmark_items, "item_id BIGINT, text STRING").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    result = corpus_pipeline.run(spark, str(data_dir), data_dir / "out")
    stage_dfs = [
        spark.read.parquet(f"{data_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(stage_df.columns == docs_df.columns for stage_df in stage_dfs)
    return result, stage_dfs


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    benchmark_item = generate_text(99, 30)
    languages = ["north", "south"] * 20
    clean = [
        (n, generate_text(n, 100, lang), lang, "ab"[n // 20])
        for n, lang in enumerate(languages)
    ]
    unlabelled = [(None, generate_text(50, 100), None, None)]
    no_language = [
        (60, None, "north", "a"),
        (61, "", "north", "a"),
        (62, "12 34", "south", "b"),
    ]
    duplicates = [
        clean[1],
        (70, clean[2][1], "north", "b"),
        (71, replace_words(clean[3][1], 9), "south", "b"),
    ]
    contaminated = [(80, f"{generate_text(80, 20_000)} {benchmark_item}", "south", "a")]
    all_docs = clean + unlabelled + no_language + duplicates + contaminated
    result, stage_dfs = run_pipeline_on(
        spark, tmp_path, all_docs, [(1, benchmark_item)]
    )

    identified, deduplicated, decontaminated, mixed = (
        to_multiset(stage_df.select("doc_id")) for stage_df in stage_dfs
    )
    assert identified.total() == len(all_docs) - 3 and not {(60,), (61,), (62,)} & set(
        identified
    )
    assert identified - deduplicated == {(1,): 1, (70,): 1, (71,): 1}
    assert deduplicated - decontaminated == {(80,): 1}
    # The null source is capped at three copies; the other 38 documents are split 1:2 by weight.
    assert to_multiset(stage_dfs[-1].select("source")) == {
        ("a",): 13,
        ("b",): 25,
        (None,): 3,
    }
    assert to_multiset(result.select("doc_id")) == mixed
    assert (
        to_multiset(read_tokens(spark, tmp_path / "out/tokens").select("doc_id"))
        == mixed
    )


def test_interrupted_run_resumes_after_last_completed_stage(spark, tmp_path):
    interrupted_dir = tmp_path / "stopped"
    resumed_dir = tmp_path / "resumed"
    docs_df = table(spark, [(n, generate_text(n, 20), "south", "a") for n in range(6)])
    docs_df.write.parquet(f"{interrupted_dir}/near_duplicates")
    docs_df.filter("doc_id > 1").write.parquet(f"{interrupted_dir}/decontamination")
    # Simulate a partially written stage.
    (interrupted_dir / "mixing").mkdir()
    (interrupted_dir / "mixing/part-0.parquet").write_bytes(b"PAR1")
    paths_before = sorted(interrupted_dir.rglob("*"))

    result = corpus_pipeline.run(
        spark, str(tmp_path), resumed_dir, resume=interrupted_dir
    )
    assert to_multiset(result.select("doc_id")) == {(n,): 1 for n in range(2, 6)}
    assert {path.name for path in resumed_dir.iterdir()} == {
        "mixing",
        "token_output",
        "tokens",
    }
    assert sorted(interrupted_dir.rglob("*")) == paths_before


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    result, _ = run_pipeline_on(spark, tmp_path, [], [])
    assert result.isEmpty()
