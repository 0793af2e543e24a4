"""Predefined queries that run each operator on a full corpus with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size, when

from rowtide.llm.corpus import Corpus
from rowtide.llm.count_models import score_documents
from rowtide.llm.decontamination import find_contamination
from rowtide.llm.exact_dedup import exact_duplicates
from rowtide.llm.language_id import identify_languages, train_language_id
from rowtide.llm.near_dedup import near_duplicates
from rowtide.llm.packing import pack_pieces
from rowtide.llm.pii import replace_personal_data
from rowtide.llm.ppm import train_ppm
from rowtide.llm.quality import score_quality, train_quality
from rowtide.llm.rows import in_fold
from rowtide.llm.tokens import tokenize_documents, resolve_tokenizer_path
from rowtide.llm.toxicity import score_toxicity, train_toxicity
from rowtide.llm.unigram import train_unigram
from rowtide.llm.url_filter import filter_urls, mine_url_rules
from rowtide.llm.urls import ALLOW, BLOCK, url_host

# This tokenizer encodes each word independently of its context.
WORD_TOKENIZER = "word_bpe_49k.json"
QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.3
SITE_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}
# Hostname keywords that indicate gambling, adult content, drug spam or advertising.
UNWANTED_HOST_WORDS = (
    "ads adult bet bets casino pills poker porn spam viagra xxx".split()
)
# Config entry for the pseudonymisation key. Spark redacts configs named "*secret*" in its logs.
SURROGATE_KEY_SETTING = "spark.rowtide.surrogates.secret"


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack token chunks into 2,048-token sequences and return their positions and checksums."""
    docs = Corpus(spark, data_dir).documents()
    chunks = tokenize_documents(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), by_word=True
    )
    return pack_pieces(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text's PPM and unigram log10 probability, holding out 1/7 from training."""
    docs = Corpus(spark, data_dir).documents()
    held_out = in_fold(7, 2)
    train_docs = docs.where(~held_out)
    models = [train_unigram(train_docs), train_ppm(train_docs)]
    return score_documents(docs.withColumn("held_out", held_out), models).drop("text")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the site rules, falling back to mined association rules.

    The source tables have no URL labels, so labels are derived from a hostname keyword blocklist.
    """
    pages = Corpus(spark, data_dir).table("pages").select("page_id", "url")
    is_unwanted = url_host(col("url")).rlike(
        rf"\b(?:{'|'.join(UNWANTED_HOST_WORDS)})\b"
    )
    labelled = pages.withColumn("verdict", when(is_unwanted, BLOCK).otherwise(ALLOW))
    return filter_urls(pages, mine_url_rules(labelled), SITE_RULES).drop("url")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each text is high quality, holding out 1/4 of the labels."""
    corpus = Corpus(spark, data_dir)
    held_out = in_fold(4, 2)
    docs = corpus.documents()
    model = train_quality(docs, corpus.labels("quality").where(~held_out))
    return _predictions(score_quality(docs, model), held_out, QUALITY_THRESHOLD)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each text's language with a model trained on 2/3 of the documents."""
    corpus = Corpus(spark, data_dir)
    held_out = in_fold(3, 1)
    model = train_language_id(corpus.table("documents").where(~held_out))
    docs = corpus.documents().withColumn("held_out", held_out)
    return identify_languages(docs, model).drop("text")


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII with surrogates. Configure your own secret key before production use."""
    secret_key = spark.conf.get(SURROGATE_KEY_SETTING, "for trying out only")
    replaced = replace_personal_data(Corpus(spark, data_dir).documents(), secret_key)
    return replaced.withColumn("n_replaced", size("spans").cast("long"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each text is toxic, holding out 1/4 of the labels."""
    corpus = Corpus(spark, data_dir)
    held_out = in_fold(4, 2)
    docs = corpus.documents()
    model = train_toxicity(docs, corpus.labels("toxic").where(~held_out))
    return _predictions(score_toxicity(docs, model), held_out, TOXICITY_THRESHOLD)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and the items they match."""
    corpus = Corpus(spark, data_dir)
    return find_contamination(corpus.documents(), corpus.table("benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a similarity of at least 0.8."""
    return near_duplicates(Corpus(spark, data_dir).documents()).drop("text_hash")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first one with the same text, ignoring whitespace differences."""
    return exact_duplicates(Corpus(spark, data_dir).documents()).drop("text_hash")


def _predictions(scored: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)
