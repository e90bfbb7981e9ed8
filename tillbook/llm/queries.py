"""Queries that run the operators with production settings on a directory of corpus tables.

The directory contains ``<table>.parquet`` for ``documents`` (doc_id, text), ``labels`` (doc_id,
toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``conversations``
(conv_id, turn, role, text). Each job requires only the tables it reads.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.chat import format_conversations
from tillbook.llm.decontamination import detect_contamination
from tillbook.llm.exact_dedup import ExactDedupConfig, find_exact_duplicates
from tillbook.llm.licenses import scan_licenses
from tillbook.llm.main_text import (
    extract_main_text,
    label_pages_from_markup,
    train_extractor,
)
from tillbook.llm.near_dedup import find_near_duplicates
from tillbook.llm.packing import tokenize_and_split, pack_pieces
from tillbook.llm.personal_data import DISCOVERED_KIND, RULES, find_personal_data
from tillbook.llm.token_store import read_token_store, write_token_store
from tillbook.llm.tokens import load_tokenizer_definition
from tillbook.llm.toxicity import ToxicityModel, ToxicityTrainingConfig, train_toxicity
from tillbook.storage.workspace import materialize, new_folder_path

EXACT_DEDUP_CONFIG = ExactDedupConfig(fold_ascii_case=True, keep_largest_id=True)
TOXICITY_THRESHOLD = 0.7
SEQUENCE_TOKENS = 4096


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table by name."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a similarity threshold of 0.8 over five-word shingles."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case and keeping the newest (largest) id."""
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents"), EXACT_DEDUP_CONFIG
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece within 4,096-token training sequences."""
    return build_packing_plan(read_table(spark, data_dir, "documents"), tokenizer_dir)


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` into sequences, replacing each piece's token ids with their checksum."""
    tokenizer = load_tokenizer_definition("word_bpe_49k.json", tokenizer_dir)
    pieces = tokenize_and_split(docs, tokenizer, end_id=1, capacity=SEQUENCE_TOKENS)
    return pack_pieces(_with_checksum(pieces), capacity=SEQUENCE_TOKENS)


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store at ``target`` and read them back with checksums."""
    target = target or new_folder_path(spark, "tokens")
    tokenizer = load_tokenizer_definition("byte_bpe_50k.json", tokenizer_dir)
    write_token_store(
        read_table(spark, data_dir, "documents"), target, tokenizer, end_id=0
    )
    return _with_checksum(read_token_store(spark, target))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    model = toxicity_model(spark, data_dir)
    scored = read_table(spark, data_dir, "documents").select(
        "doc_id",
        _is_held_out().alias("held_out"),
        model.score(F.col("text")).alias("score"),
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def toxicity_model(
    spark: SparkSession,
    data_dir: str,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Train with confirmed toxic documents as positives and all documents as unlabelled data.

    A third of the labels are held out for evaluation. The rest are also used to estimate the class
    prior, with add-one smoothing; non-toxic labels are not used for anything else.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic").dropna()
    labels = labels.where(~_is_held_out())
    (prior,) = labels.agg(
        (F.count_if(F.col("toxic") == 1) + 1) / (F.count("*") + 2)
    ).first()
    toxic_ids = labels.where("toxic = 1").select("doc_id").distinct()
    toxic_ids = toxic_ids.orderBy(F.xxhash64("doc_id")).limit(config.max_examples)
    toxic_docs = materialize(
        docs.join(F.broadcast(toxic_ids), "doc_id", "left_semi"), "toxic"
    )
    return train_toxicity(toxic_docs, docs, prior, config)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, plus a summary of rule matches."""
    detections = find_personal_data(read_table(spark, data_dir, "documents"))

    def format_spans(kind: str) -> Column:
        spans = F.filter("spans", lambda span: span["kind"] == kind)
        return F.transform(
            spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
        )

    return detections.select(
        "doc_id",
        *(F.size(format_spans(kind)).cast("long").alias(f"n_{kind}") for kind in RULES),
        F.sha2(F.concat_ws(",", *map(format_spans, RULES)), 256).alias("base_sha256"),
        F.concat_ws(",", *map(format_spans, (*RULES, DISCOVERED_KIND))).alias("spans"),
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the chat template to all conversations and include the spans used to compute loss."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a model trained on the pages with article markup."""
    pages = read_table(spark, data_dir, "pages")
    text = extract_main_text(
        F.col("html"), train_extractor(label_pages_from_markup(pages))
    )
    extracted = pages.select("page_id", "url", text.alias("text"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or re-parameterised."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return detect_contamination(docs, benchmark)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best license match (null if none) and all matched ``licenses``."""
    best_match = F.get("matches", 0)
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(best_match[name].alias(name) for name in ("license", "family", "dice")),
        F.concat_ws(",", F.sort_array(F.array_distinct("matches.license"))).alias(
            "licenses"
        ),
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
