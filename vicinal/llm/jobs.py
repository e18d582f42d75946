"""Predefined report jobs, each a ``(spark, data_dir)`` function that processes a full table.

Long outputs are reported as SHA-256 digests so that two runs can be compared row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    expr,
    format_string,
    length,
    lit,
    lower,
    replace,
    sha2,
    size,
    struct,
    to_json,
    transform,
)

from vicinal.llm.bpe import encode_documents
from vicinal.llm.chat_template import ChatTemplate
from vicinal.llm.divergence import source_divergence
from vicinal.llm.packing import pack_documents
from vicinal.llm.pii import sanitize
from vicinal.llm.pii_patterns import PII_KINDS
from vicinal.llm.product_codes import encode_vectors, train_codebooks
from vicinal.llm.quality_classifier import Classifier, score_documents, train_classifier
from vicinal.llm.quality_rules import evaluate_quality
from vicinal.llm.reply_trees import to_reply_chains, format_reply_trees
from vicinal.llm.secret_scan import frequent_words, scan_secrets, train_secret_filter
from vicinal.llm.simhash import near_duplicate_groups
from vicinal.llm.tables import read_documents, read_table
from vicinal.llm.token_archive import write_token_archive
from vicinal.llm.tree_search import nearest_neighbours
from vicinal.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    extract_aliases,
    classify_urls,
    create_rules_df,
)
from vicinal.plans.joins import lookup_join
from vicinal.plans.scratch import materialize, resolve_output_dir

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)
QUALITY_THRESHOLD = 0.3
NUM_FOLDS = 5
NEIGHBOURS, QUERY_EVERY = 20, 20
SEPARATOR_ID, SEQUENCE_TOKENS = 1, 2048
ARCHIVE_END_ID = 2


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, resolving aliases declared by the pages."""
    pages = read_table(spark, data_dir, "pages")
    return classify_urls(
        pages, create_rules_df(spark, URL_RULES), extract_aliases(pages)
    )


def detect_leaked_secrets(docs: DataFrame, labelled_findings: DataFrame) -> DataFrame:
    """Train a filter on labelled findings and scan ``docs``, using ``source`` as the file path."""
    secret_filter = train_secret_filter(labelled_findings, frequent_words(docs))
    return scan_secrets(docs, secret_filter, path="source")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both outputs."""
    decoded = encode_documents(read_documents(spark, data_dir), round_trip=True)
    ids_csv = replace(replace(to_json("ids"), lit("[")), lit("]"))
    return decoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(ids_csv, 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
        "reused_bytes",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id among its near-duplicates."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def chat_round_trip(conversations: DataFrame) -> DataFrame:
    """Format each conversation, then parse its turns and loss-masked text from the output."""
    template = ChatTemplate()
    formatted = col("formatted")
    parsed = format_reply_trees(
        to_reply_chains(conversations), template=template
    ).select(
        "conv_id",
        template.turns(formatted).alias("turns"),
        concat_ws("", template.masked_texts(formatted, col("loss_spans"))).alias(
            "trained"
        ),
        length(formatted).cast("long").alias("formatted_chars"),
    )
    serialized_turns = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        _sha256_concat(serialized_turns, "").alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind and all spans to sanitize."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )

    return sanitize(read_documents(spark, data_dir).select("doc_id", "text")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PII_KINDS
        ),
        _sha256_concat(format_spans(filter_spans(*PII_KINDS)), ",").alias(
            "base_sha256"
        ),
        concat_ws(",", format_spans(col("spans"))).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes its language and source thresholds."""
    evaluated = evaluate_quality(read_documents(spark, data_dir))
    return evaluated.withColumn("outliers", concat_ws(",", "outliers"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ``NEIGHBOURS`` nearest other rows for each id divisible by ``QUERY_EVERY``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.where(col("vec_id") % QUERY_EVERY == 0)
    return nearest_neighbours(embeddings, queries, NEIGHBOURS)


def train_quality_model(spark: SparkSession, data_dir: str) -> Classifier:
    """Train a classifier on ``labels.quality``, excluding the held-out fold (a fifth of ids)."""
    train_labels = read_table(spark, data_dir, "labels").where(~_is_held_out())
    return train_classifier(
        read_table(spark, data_dir, "documents"),
        train_labels.selectExpr("doc_id", "quality AS label"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it was held out."""
    scored = score_documents(
        read_documents(spark, data_dir), train_quality_model(spark, data_dir)
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def pack_with_checksums(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into sequences of ``SEQUENCE_TOKENS`` and checksum each piece's token ids."""
    pieces = pack_documents(docs, SEPARATOR_ID, SEQUENCE_TOKENS)
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_with_checksums(read_table(spark, data_dir, "documents")).drop("ids")


def divergence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report distances between sources of the same language and each source's overused terms."""
    return source_divergence(read_documents(spark, data_dir))


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's hex code, its quantization error and its label's total error."""
    embeddings = read_table(spark, data_dir, "embeddings")
    codebooks = train_codebooks(embeddings)
    # Wrap the label in a struct to make the join key null-safe.
    codes = encode_vectors(embeddings, codebooks, "label").withColumn(
        "label", struct("label")
    )
    codes = materialize(codes)
    label_error = expr(
        "if(count(error) = count(*), try_sum(error), NULL) AS label_error"
    )
    label_totals = materialize(codes.groupBy("label").agg(label_error))
    return lookup_join(codes, label_totals, "label", "vec_id").select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(codebooks.digest()).alias("codebooks_sha256"),
    )


def archived_tokens(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all token ids to an archive, then read back each document's offset and checksum."""
    docs = read_table(spark, data_dir, "documents")
    path = resolve_output_dir(spark, out_dir)
    restored = write_token_archive(docs, path, ARCHIVE_END_ID).documents()
    return restored.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _is_held_out() -> Column:
    """Return whether ``doc_id`` is in the held-out fold. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(0)


def _sha256_concat(strings: Column, separator: str) -> Column:
    return sha2(concat_ws(separator, strings), 256)
