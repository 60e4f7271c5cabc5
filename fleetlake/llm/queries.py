"""Queries that run the corpus operators with production settings on a directory of `<name>.parquet` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    crc32,
    format_string,
    get,
    lit,
    when,
    xxhash64,
)

from fleetlake import storage
from fleetlake.llm import (
    language,
    mixing,
    packing,
    quality_ranker,
    quality_rules,
    sharding,
    simhash,
    url_rules,
)
from fleetlake.llm.embedding_dedup import find_embedding_duplicates
from fleetlake.llm.tokens import get_tokenizer_path
from fleetlake.llm.url_rules import ALLOW, BLOCK, UrlRule

TOKENIZER_FILENAME = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1
NUM_SHARDS = 40

# Target fraction of training tokens for each language.
TARGET_WEIGHTS = {"en": 0.50, "de": 0.18, "fr": 0.18, "es": 0.14}

# Site-level rules take precedence over keyword rules.
SITE_PRIORITY = 1
SITE_RULES = (
    UrlRule("net", "/", BLOCK, SITE_PRIORITY),
    UrlRule("example.net", "/en/", ALLOW, SITE_PRIORITY),
    UrlRule("example.com", "/de/", BLOCK, SITE_PRIORITY),
    UrlRule("org", "/fr/", ALLOW, SITE_PRIORITY),
)
# Hostname keywords that indicate adult content, advertising, gambling or spam.
BLOCKED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds


def pack_pieces(docs: DataFrame) -> DataFrame:
    """Pack `docs` into 2,048-token sequences, and return each chunk with its position, token `ids` and checksum."""
    chunks_df = packing.unpack_sequences(
        packing.pack_documents(
            docs, get_tokenizer_path(TOKENIZER_FILENAME), end_id=END_OF_DOCUMENT_ID
        )
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return pack_pieces(read_table(spark, data_dir, "documents")).drop("ids")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a quarter of the documents `held_out` from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _assign_fold(4).eqNullSafe(2)
    )
    model = language.train_language_model(docs.filter(~col("held_out")))
    return language.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its matching site `rule`, falling back to a `keyword_rule` on its host."""
    rules = [
        *SITE_RULES,
        *(UrlRule(f"*^{keyword}^*", "", BLOCK) for keyword in BLOCKED_HOST_WORDS),
    ]
    pages_df = read_table(spark, data_dir, "pages").select("page_id", "url")
    is_site_rule = col("priority") == SITE_PRIORITY
    rule = col("rule")
    return url_rules.apply_url_rules(
        pages_df, url_rules.create_rule_table(spark, rules)
    ).select(
        "page_id",
        "host",
        "path",
        when(is_site_rule, rule).alias("rule"),
        "verdict",
        when(~is_site_rule, rule).alias("keyword_rule"),
    )


URL_VERDICTS_SQL = f"""
WITH located AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), matched AS (
    SELECT *,
           CASE WHEN ends_with('.' || host, '.example.net') AND starts_with(path, '/en/') THEN 'example.net/en/'
                WHEN ends_with('.' || host, '.example.com') AND starts_with(path, '/de/') THEN 'example.com/de/'
                WHEN ends_with('.' || host, '.org') AND starts_with(path, '/fr/') THEN 'org/fr/'
                WHEN ends_with('.' || host, '.net') AND starts_with(path, '/') THEN 'net/' END AS rule,
           (SELECT word FROM unnest({list(BLOCKED_HOST_WORDS)}) AS words(word)
            WHERE list_contains(regexp_extract_all(host, '[a-z0-9]+'), word)
            ORDER BY length(word) DESC, word DESC LIMIT 1) AS word
    FROM located
)
SELECT page_id, host, path, rule,
       CASE WHEN rule IN ('net/', 'example.com/de/') OR rule IS NULL AND word IS NOT NULL THEN 'block'
            ELSE 'allow' END AS verdict,
       CASE WHEN rule IS NULL THEN '*^' || word || '^*' END AS keyword_rule
FROM matched
"""


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the first document in its near-duplicate group."""
    groups_df = simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sampling rates and copy counts that meet the target language weights at the same corpus size."""
    docs = read_table(spark, data_dir, "documents")
    model = mixing.train_domain_model(docs, label="lang")
    classified_df = mixing.with_domain_posteriors(docs, model).withColumn(
        "text_hash", xxhash64("text")
    )
    posteriors_df = storage.materialize(
        classified_df.select("doc_id", "text_hash", "n_tokens", "posterior"), "members"
    )
    rates_df = mixing.with_sampling_rates(
        posteriors_df,
        mixing.fit_mixture(posteriors_df, model.domains, TARGET_WEIGHTS),
        text="text_hash",
    )
    max_posterior = array_max("posterior")
    domain_names = lit(list(model.domains)).cast("array<string>")
    domain = get(
        domain_names, (array_position("posterior", max_posterior) - 1).cast("int")
    )
    return rates_df.select(
        "doc_id",
        "n_tokens",
        domain.alias("domain"),
        max_posterior.alias("membership"),
        "rate",
        "copies",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label matches at cosine similarity >= 0.98, and the first vector in its group."""
    return find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), threshold=0.98, within="label"
    )


def _materialize_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_rules.write_quality_metrics(
        read_table(spark, data_dir, "documents"), storage.scratch_path(spark, "ledger")
    )


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize each document's metrics and failure bitmask, and return them with the standard policy applied."""
    return quality_rules.apply_policy(
        _materialize_quality_metrics(spark, data_dir)
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (~quality_rules.BASE_POLICY.keeps()).alias("base_failed"),
        *("kept", "failed_bits", "policy_version", "reasons"),
    )


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each quality rule, count the documents and words that it alone would reject under the standard policy."""
    return quality_rules.compute_rule_ablations(
        _materialize_quality_metrics(spark, data_dir), quality_rules.STANDARD_POLICY
    )


def train_ranker(spark: SparkSession, data_dir: str) -> quality_ranker.Ranker:
    """Train the quality ranker on the labelled documents in `data_dir`, holding out one of five folds."""
    train_labels_df = read_table(spark, data_dir, "labels").filter(_assign_fold(5) != 0)
    return quality_ranker.train_from_labels(
        read_table(spark, data_dir, "documents"), train_labels_df
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from 0 to 1, calibrated so that 0.3 is the low-quality cutoff."""
    ranker = train_ranker(spark, data_dir)
    ranked_df = read_table(spark, data_dir, "documents").select(
        "doc_id", ranker.strength().alias("strength")
    )
    scored_df = quality_ranker.classify(
        storage.materialize(ranked_df, "strengths"), ranker, pass_mark=0.3
    )
    return scored_df.select(
        "doc_id", _assign_fold(5).eqNullSafe(0).alias("held_out"), "score", "predicted"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards balanced by byte size, co-locating identical texts."""
    return sharding.shard_documents(
        read_table(spark, data_dir, "documents"), NUM_SHARDS
    ).select(
        "doc_id",
        "size",
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
