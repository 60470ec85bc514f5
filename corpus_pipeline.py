"""From raw documents to token files for training, in five stages.

    spark-submit --conf spark.checkpoint.dir=hdfs:///work corpus_pipeline.py FOLDER OUTPUT

Each stage takes a SparkSession, the previous stage's output and the input table directory. Its
result is materialized as Parquet and read back to avoid recomputation. See the operator each stage
calls for how it handles nulls, empty texts and duplicate rows. Extra columns pass through
unchanged, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from waybook.llm.decontamination import drop_contaminated
from waybook.llm.language import fit_languages, filter_by_language
from waybook.llm.mixing import mix
from waybook.llm.near_duplicates import drop_near_duplicates
from waybook.llm.queries import SOURCE_WEIGHTS, export_tokens, read_table
from waybook.session import build_session
from waybook.sources.files import exists
from waybook.sources.scratch import OutputPath, resolve_output_path


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written mostly in one of the corpus's labelled languages.

    Texts that are null or contain no letters are dropped. Unlabelled documents are classified too.
    """
    return filter_by_language(docs, fit_languages(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate group (five-word shingle Jaccard similarity >= 0.8).

    Duplicate ids are reduced to one row. Rows with a null id or no words are kept ungrouped.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table and keep all other rows."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark", "item_id", "text")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target share of the word count.

    Upsampled documents keep their ids. Texts with no words are dropped.
    """
    return mix(docs, SOURCE_WEIGHTS)


def encode_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: OutputPath = None
) -> DataFrame:
    """Write all rows, including duplicates, to token files and return the read-back results.

    A null or empty text is encoded as just the end-of-document token.
    """
    return export_tokens(docs, output)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("token_output", encode_tokens),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output: OutputPath = None,
    resume: OutputPath = None,
) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final stage's result.

    Stage tables and the `tokens` directory are written to `output`, which defaults to a new shared
    directory. Set `resume` to the output of an interrupted run to continue after its last completed
    stage. The `resume` directory is not modified.
    """
    output = output or resolve_output_path(spark, None, "corpus")
    num_completed, docs = _find_resume_point(spark, sf_dir, resume)
    for name, stage in STAGES[num_completed:]:
        options = {"output": output} if stage is encode_tokens else {}
        stage_path = resolve_output_path(spark, output, name)
        stage(spark, docs, sf_dir, **options).write.parquet(stage_path)
        docs = spark.read.parquet(stage_path)
    return docs


def _find_resume_point(
    spark: SparkSession, sf_dir: str, resume: OutputPath
) -> tuple[int, DataFrame]:
    """Return the number of stages to skip and the next stage's input, using `_SUCCESS` markers."""
    if resume is not None:
        for num_completed, (name, _) in reversed(list(enumerate(STAGES, 1))):
            stage_path = resolve_output_path(spark, resume, name)
            if exists(spark, f"{stage_path}/_SUCCESS"):
                return num_completed, spark.read.parquet(stage_path)
    return 0, read_table(spark, sf_dir, "documents", "doc_id", "text", "lang", "source")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "folder", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="new folder for the stages' tables and the token files"
    )
    parser.add_argument(
        "--resume", help="output of a stopped run, whose finished stages are kept"
    )
    arguments = parser.parse_args()
    written = run(build_session(), arguments.folder, arguments.output, arguments.resume)
    written.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()
