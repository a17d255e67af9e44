"""Table-level queries that run the corpus operators with production settings.

Every query takes a SparkSession and the directory containing the input tables.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from cabtally.llm.corpus import in_fold, read_corpus_table
from cabtally.llm.decontamination import flag_contaminated
from cabtally.llm.edit_fingerprints import edit_duplicate_groups
from cabtally.llm.language import fit_language_model
from cabtally.llm.mixing import (
    MarginalTarget,
    MixtureConfig,
    flag_sampled,
    keyword_topic,
    word_count,
)
from cabtally.llm.repeats import remove_repeats
from cabtally.llm.secret_scan import BASE_SECRET_KINDS, SECRET_KINDS, scan_secrets
from cabtally.llm.simhash import near_duplicate_groups
from cabtally.llm.token_shards import TokenShards
from cabtally.llm.toxic_lexicon import fit_lexicon
from cabtally.llm.toxicity import TOXICITY_THRESHOLD, ToxicityScorer
from cabtally.workspace import new_scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2

# Keywords used to infer a document's topic, since the documents have no topic column.
TOPIC_KEYWORDS = {
    "legal": ("copyright", "license", "licensed", "rights"),
    "software": ("function", "import", "password", "token"),
    "web": ("com", "http", "https", "www"),
    "science": ("equation", "experiment", "theorem"),
}


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different values."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return flag_contaminated(_read_documents(spark, data_dir), benchmark)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's languages, holding out a quarter of the documents from training."""
    docs = _read_documents(spark, data_dir)
    is_holdout = in_fold(2, 4)
    prediction = fit_language_model(docs.filter(~is_holdout)).identify("text")
    return docs.select("doc_id", prediction.alias("found")).select(
        "doc_id",
        is_holdout.alias("held_out"),
        col("found.lang").alias("lang_pred"),
        "found.score",
        concat_ws(",", "found.mixture.lang").alias("languages"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list secrets per document, with ``source`` as owner and ``doc_id`` as repository.

    Spans of base kinds cover the full match, so an assignment's span starts at the key name.
    """

    def to_span(finding: Column) -> Column:
        start = when(
            finding.kind.isin(*BASE_SECRET_KINDS), finding.match_start
        ).otherwise(finding.start)
        return struct(
            start.alias("start"),
            array_position(lit(list(SECRET_KINDS)), finding.kind).alias("rule"),
            concat_ws(":", finding.kind, start, finding.end).alias("label"),
        )

    def format_spans(findings: Column | str) -> Column:
        return concat_ws(",", sort_array(transform(findings, to_span))["label"])

    def count_findings(field: str, value: str) -> Column:
        matching = F.filter("findings", lambda finding: finding[field] == value)
        return size(matching).cast("long").alias(f"n_{value}")

    base_findings = F.filter(
        "findings", lambda finding: finding.kind.isin(*BASE_SECRET_KINDS)
    )
    return scan_secrets(
        _read_documents(spark, data_dir), owner="source", repository="doc_id"
    ).select(
        "doc_id",
        *(count_findings("kind", kind) for kind in BASE_SECRET_KINDS),
        sha2(format_spans(base_findings), 256).alias("base_sha256"),
        format_spans("findings").alias("spans"),
        *(
            count_findings("verdict", verdict)
            for verdict in ("live", "example", "placeholder")
        ),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from lexicon training."""
    docs = _read_documents(spark, data_dir)
    assessment = fit_toxicity_scorer(spark, docs, data_dir).assess("text")
    return docs.select("doc_id", assessment.alias("found")).select(
        "doc_id",
        _is_toxicity_holdout().alias("held_out"),
        "found.score",
        (col("found.score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        size("found.clauses").alias("n_clauses"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    groups = near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards and return per-document metadata read back from them."""
    return store_tokens(spark, _read_documents(spark, data_dir))


def mixture_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated sampling probability and whether it was selected."""
    flagged_docs = flag_sampled(_read_documents(spark, data_dir), training_mixture())
    return flagged_docs.select("doc_id", "cell.*", "tokens", "probability", "selected")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and passages across the corpus and list each document's removed spans."""
    return remove_repeats(_read_documents(spark, data_dir))


def edit_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose edit fingerprints indicate a small character edit distance."""
    return edit_duplicate_groups(_read_documents(spark, data_dir))


def fit_toxicity_scorer(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityScorer:
    """Fit a toxicity scorer on the labelled rows of ``docs``, excluding the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~_is_toxicity_holdout()
    )
    return ToxicityScorer(fit_lexicon(docs, labels))


def training_mixture() -> MixtureConfig:
    """Configure a 70% sample by word count, rebalancing sources most, then languages, then topics."""
    marginals = {
        "source": MarginalTarget(col("source"), exponent=0.7),
        "lang": MarginalTarget(col("lang"), exponent=0.85),
        "topic": MarginalTarget(keyword_topic("text", TOPIC_KEYWORDS), exponent=0.95),
    }
    return MixtureConfig(marginals, word_count("text"), keep=0.7)


def store_tokens(
    spark: SparkSession,
    docs: DataFrame,
    folder: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token shards and read back each document's start position, token count and checksum.

    ``folder`` defaults to a new shared scratch directory, ``tokenizer_dir`` to ``$TOKENIZER_DIR``.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    shards = TokenShards(spark, folder or new_scratch_path(spark, "tokens"))
    stored_docs = shards.write(docs, tokenizer_path, END_OF_DOCUMENT_ID).documents(
        packed=True
    )
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _is_toxicity_holdout() -> Column:
    return in_fold(1, 3)
