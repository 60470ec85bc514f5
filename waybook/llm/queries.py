"""Jobs that run the operators on full tables with production settings.

Each job takes a session and a source, such as a directory of `<table>.parquet`. The input tables
are `documents` (doc_id, text, lang, source), `pages` (page_id, url, html) and `benchmark`
(item_id, text). A source needs only the tables and columns that the job reads.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybook.llm.decontamination import find_leaks
from waybook.llm.fingerprints import signature_to_hex, order_minhash
from waybook.llm.language import fit_languages, identify_languages
from waybook.llm.lm_scoring import fit_maxent, score_texts
from waybook.llm.mixing import plan_mix
from waybook.llm.near_duplicates import near_duplicate_groups
from waybook.llm.personal_data import PII_PATTERNS, find_personal_data
from waybook.llm.token_files import read_tokens, write_tokens
from waybook.llm.url_filter import classify_urls
from waybook.llm.warc_reader import read_warc
from waybook.llm.warc_writer import write_warc
from waybook.sources.scratch import OutputPath, resolve_output_path
from waybook.sources.tables import Source, as_source, require_columns

# Assigned cyclically to the sources, sorted by name.
SOURCE_WEIGHTS = (1, 2, 3)

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2

# The crawl policy, as (host, path, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def read_table(
    spark: SparkSession, source: Source, table: str, *required_columns: str
) -> DataFrame:
    """Read a table from the source, failing fast if any of `required_columns` is missing."""
    return require_columns(
        as_source(source).read(spark, table), table, list(required_columns)
    )


def source_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Plan a data mix the size of the corpus, sampling each document at most three times."""
    docs = read_table(spark, source, "documents", "doc_id", "text", "source")
    return plan_mix(docs, SOURCE_WEIGHTS)


def token_export(
    spark: SparkSession,
    source: Source,
    output: OutputPath = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files and return each document's offset, length and checksum."""
    docs = read_table(spark, source, "documents", "doc_id", "text")
    return export_tokens(docs, output, tokenizer_dir)


def export_tokens(
    docs: DataFrame, output: OutputPath = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize `docs` into `<output>/tokens`, then read the files back and summarize each document.

    The tokenizer is loaded from `tokenizer_dir`, by default the TOKENIZER_DIR environment variable.
    """
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}")
    output_path = resolve_output_path(docs.sparkSession, output, "tokens")
    write_tokens(
        docs,
        output_path,
        os.path.join(tokenizer_dir, TOKENIZER_FILE),
        END_ID,
        by_word=True,
    )
    tokenized_docs = read_tokens(docs.sparkSession, output_path, packed=True)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def page_archive(
    spark: SparkSession, source: Source, output: OutputPath = None
) -> DataFrame:
    """Write the pages as WARC files to `<output>/archives`, then read back and list the records."""
    output_path = resolve_output_path(spark, output, "archives")
    write_warc(
        read_table(spark, source, "pages", "page_id", "url", "html"), output_path
    )
    # Size and digest come from the payload for response records, and from the headers for revisits.
    is_response = F.col("record_type") == "response"
    declared_size = F.col("http_headers")["content-length"].cast("bigint")
    declared_digest = F.substring_index(
        F.col("headers")["warc-payload-digest"], ":", -1
    )
    size = F.when(is_response, F.length("payload")).otherwise(declared_size)
    digest = F.when(is_response, F.sha2("payload", 256)).otherwise(declared_digest)
    return read_warc(spark, output_path).select(
        F.col("headers")["page-id"].cast("bigint").alias("page_id"),
        size.alias("payload_bytes"),
        digest.alias("payload_digest"),
        "record_type",
        F.col("headers")["refers-to-page-id"].cast("bigint").alias("refers_to"),
    )


def document_languages(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    docs = read_table(spark, source, "documents", "doc_id", "text", "lang")
    held_out = _is_held_out(5)
    predictions = identify_languages(docs, fit_languages(docs.filter(~held_out)))
    num_switches = F.greatest(F.size("segments") - 1, F.lit(0)).alias("n_switches")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", num_switches
    )


def document_likelihoods(spark: SparkSession, source: Source) -> DataFrame:
    """Score each document with a language model trained on 90% of the documents."""
    docs = read_table(spark, source, "documents", "doc_id", "text")
    held_out = _is_held_out(10)
    scored = score_texts(docs, fit_maxent(docs.filter(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def document_fingerprints(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each document's Order MinHash fingerprint, which is sensitive to edit distance."""
    docs = read_table(spark, source, "documents", "doc_id", "text")
    return docs.select(
        "doc_id", signature_to_hex(order_minhash("text")).alias("fingerprint")
    )


def duplicate_groups(
    spark: SparkSession, source: Source, threshold: float = 0.85
) -> DataFrame:
    """Group near-duplicates by five-word shingle similarity and flag each group's smallest id."""
    docs = read_table(spark, source, "documents", "doc_id", "text")
    return near_duplicate_groups(docs, threshold)


def personal_data_report(spark: SparkSession, source: Source) -> DataFrame:
    """List each document's PII spans, with per-kind counts and a digest of the rule-based ones."""
    detections = find_personal_data(
        read_table(spark, source, "documents", "doc_id", "text")
    )
    rule_spans = F.filter("spans", lambda span: span["by_form"])

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(rule_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return detections.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in PII_PATTERNS),
        F.sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, source: Source) -> DataFrame:
    """Flag documents that contain benchmark items, with the item ids and the highest similarity."""
    docs = read_table(spark, source, "documents", "doc_id", "text")
    benchmark = read_table(spark, source, "benchmark", "item_id", "text")
    return find_leaks(docs, benchmark).selectExpr(
        "doc_id",
        "contaminated",
        "bigint(size(leaks)) AS n_items",
        "nvl(array_max(leaks.similarity), 0) AS similarity",
        "array_join(leaks.item_id, ',') AS items",
    )


def url_verdicts(
    spark: SparkSession, source: Source, rules_path: str | None = None
) -> DataFrame:
    """Classify each page's URL by the longest matching rule. Unmatched URLs are allowed.

    Rules come from the Parquet table (host, path, verdict) at `rules_path`, or else `URL_RULES`.
    """
    if rules_path:
        rules = spark.read.parquet(rules_path)
    else:
        rules = spark.createDataFrame(
            list(URL_RULES), "host STRING, path STRING, verdict STRING"
        )
    return classify_urls(read_table(spark, source, "pages", "page_id", "url"), rules)


def _is_held_out(num_folds: int) -> Column:
    """Return whether the document id hashes to the held-out fold, one of `num_folds`."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(0)


JOBS = {
    job.__name__: job
    for job in (
        url_verdicts,
        page_archive,
        document_languages,
        document_likelihoods,
        document_fingerprints,
        duplicate_groups,
        personal_data_report,
        benchmark_leaks,
        source_mix,
        token_export,
    )
}
