"""Corpus queries over a folder of tables, each a thin use of one operator."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kudos.llm import byte_pairs, importance, language_model, mixing, packing, perplexity, token_counts, toxicity, url_filter
from kudos.llm.exact_dedup import exact_duplicates
from kudos.llm.personal_data import KINDS, find_personal_data
from kudos.llm.simhash import near_duplicate_groups
from kudos.llm.tokens import VOCABULARY, with_token_counts
from kudos.operators.common import join_small
from kudos.session import checkpoint_dir, cut_lineage
from kudos.sources.tables import read_table

# Target weights among siblings of the domain, language, source tree.
MIX_LEVELS = ("domain", "lang", "source")
MIX_WEIGHTS = {
    ("crawl",): 2.0,
    ("curated",): 3.0,
    ("crawl", "en"): 4.0,
    ("curated", "en"): 4.0,
}
URL_RULES = (
    url_filter.Rule("net", "/", "block"),
    url_filter.Rule("example.net", "/en/", "allow"),
    url_filter.Rule("example.com", "/de/", "block"),
    url_filter.Rule("org", "/fr/", "allow"),
)
CRAWLED_SOURCES = ("src0", "src1", "src2", "src3")

EXACT_COPIES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of identical texts stays, with every text's hash."""
    return exact_duplicates(read_table(spark, folder, "documents"), hash_all=True).withColumnRenamed("text_hash", "text_sha256")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"), shingle_words=3, radius=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def with_domain(docs: DataFrame) -> DataFrame:
    """``docs`` with the domain of each source; sources not listed as crawled are curated."""
    crawled = F.coalesce(F.col("source").isin(*CRAWLED_SOURCES), F.lit(False))
    return docs.withColumn("domain", F.when(crawled, "crawl").otherwise("curated"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Documents drawn to the target weights: half of all tokens, at most four epochs of a source."""
    docs = with_domain(read_table(spark, folder, "documents").select("doc_id", "text", "lang", "source"))
    counted = cut_lineage(with_token_counts(docs))
    plan = mixing.mixture(counted, MIX_LEVELS, MIX_WEIGHTS, share=0.5, max_epochs=4)
    return mixing.draw(counted, plan, MIX_LEVELS)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 2048."""
    return place_documents(read_table(spark, folder, "documents"))


def place_documents(docs: DataFrame) -> DataFrame:
    """Tokenize and pack ``docs``; one row per piece, with a checksum of its ids."""
    pieces = packing.token_pieces(docs, capacity=2048, end_id=0)
    length = (F.octet_length("ids") / 4).cast("long").alias("length")
    placed = packing.pack_pieces(
        pieces.select("doc_id", "piece", "start", length, F.crc32("ids").alias("ids_crc32")), capacity=2048
    )
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens per source, language and tokenizer, in all and without exact copies.

    Documents are committed on arrival with a token for every four bytes.  The exact
    counts follow as a batch of revisions, and the copies that exact deduplication
    drops as a batch of deletes, which only the ``distinct_`` columns take into account.
    """
    docs = read_table(spark, folder, "documents")
    named = docs.select("doc_id", "text", "lang", "source").withColumn("tokenizer", F.lit(VOCABULARY))
    guess = F.floor(F.coalesce(F.octet_length("text"), F.lit(0)) / 4).alias("n_tokens")
    guessed = named.select(*token_counts.GROUP, guess)
    counts = cut_lineage(with_token_counts(named))
    dropped = exact_duplicates(docs).where(~F.col("kept")).select("doc_id")
    table = f"{checkpoint_dir(spark).rstrip('/')}/token-totals/{uuid.uuid4().hex}"
    token_counts.commit(token_counts.inserted(guessed), table, "arrival")
    token_counts.commit(token_counts.revised(guessed, counts), table, "exact counts")
    token_counts.commit(token_counts.deleted(counts.join(dropped, "doc_id", "left_semi")), table, "exact copies")
    every = token_counts.totals(spark, table, without=["exact copies"])
    distinct = token_counts.totals(spark, table).withColumnsRenamed(
        {"documents": "distinct_documents", "tokens": "distinct_tokens"}
    )
    both = every.unionByName(distinct, allowMissingColumns=True).groupBy(*token_counts.GROUP)
    sums = ("documents", "tokens", "distinct_documents", "distinct_tokens")
    return both.agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in sums))


def url_verdicts(pages: DataFrame, labelled: DataFrame) -> DataFrame:
    """Whether each page's address is allowed, by rule or else by a model of ``labelled`` addresses."""
    return url_filter.judge(pages, URL_RULES, url_filter.train(labelled))


def _fold(id_col: str) -> Column:
    """One of five folds, by the CRC-32 of the id written in decimal."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(5))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.FactorizationMachine:
    """Train on the labelled documents outside the held-out fold 0."""
    known = labels.where(_fold("doc_id") != 0).select("doc_id", F.col("toxic").alias("label"))
    return toxicity.train(docs, known)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; fold 0 is held out from training."""
    docs = read_table(spark, folder, "documents")
    scored = toxicity.score(docs, toxicity_model(docs, read_table(spark, folder, "labels")))
    return scored.select(
        "doc_id",
        (_fold("doc_id") == 0).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts and a digest of strict finds, and all spans."""
    found = find_personal_data(read_table(spark, folder, "documents"))

    def written(spans: str | Column) -> Column:
        name = F.array(*map(F.lit, KINDS))
        each = F.transform(spans, lambda s: F.concat_ws(":", F.element_at(name, s["kind"] + 1), s["start"], s["end"]))
        return F.array_join(each, ",")

    def counted(kind: int) -> Column:
        return F.size(F.filter("strict", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    return found.select(
        "doc_id",
        *map(counted, range(len(KINDS))),
        F.sha2(written("strict"), 256).alias("base_sha256"),
        written(F.array_sort(F.concat("strict", "learned"))).alias("spans"),
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality statistics of every document and whether it is kept.

    A document fails outright with fewer than 50 words or more than half of them
    in repeated three-word windows; the others have to lie in the perplexity band
    of their language, which they alone define.  The n-gram model learns from each
    distinct text once, so copies do not make a text more likely.
    """
    docs = read_table(spark, folder, "documents")
    copies = exact_duplicates(docs).where("NOT kept").select("doc_id")
    model = perplexity.train(join_small(docs, copies, "doc_id", "left_anti"))
    measured = cut_lineage(perplexity.measure(docs, model))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    bands = perplexity.perplexity_bands(measured.where(~failed))
    judged = perplexity.within_bands(measured, F.broadcast(bands))
    return judged.select(
        "doc_id", *perplexity.STATISTICS, failed.alias("base_failed"), (~failed & F.col("usual")).alias("kept"), "log_perplexity"
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document; fold 1 is held out from training."""
    docs = read_table(spark, folder, "documents")
    model, counts = language_model.train(docs.where(_fold("doc_id") != 1))
    scored = language_model.score(docs, model, counts)
    return scored.select(
        "doc_id",
        (_fold("doc_id") == 1).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.total).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def target_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents of 20 words or more, drawn to resemble the benchmark texts."""
    docs, target = (read_table(spark, folder, name) for name in ("documents", "benchmark"))
    drawn = importance.resample(docs, target, share=0.25, min_words=20, seed=7)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, with digests of both."""
    pairs = byte_pairs.vocabulary(spark)
    encoded = byte_pairs.encode(read_table(spark, folder, "documents").select("doc_id", "text"), pairs)
    return byte_pairs.decode(encoded, pairs).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Stage: documents with a toxicity below one half."""
    model = toxicity_model(docs, read_table(spark, folder, "labels"))
    return _without(docs, toxicity.score(docs, model).where("toxicity >= 0.5"))


def without_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Stage: one document of each group of identical texts."""
    return _without(docs, exact_duplicates(docs).where("NOT kept"))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Stage: one document, the one with the smallest id, of each near-duplicate group."""
    groups = near_duplicate_groups(docs, shingle_words=3, radius=3)
    return _without(docs, groups.where("component_id != doc_id"))


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return docs.join(dropped.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Stage: documents of each source up to its budget, each at most once.

    The budget is nine tenths of all tokens, so sources above their target weight shrink.
    """
    placed = with_domain(docs.select("doc_id", "text", "lang", "source"))
    counted = cut_lineage(with_token_counts(placed))
    plan = mixing.mixture(counted, MIX_LEVELS, MIX_WEIGHTS, share=0.9, max_epochs=1)
    # The documents travel as a whole, so that columns such as "domain" stay as they are.
    whole = docs.select("doc_id", "lang", "source", F.struct(*docs.columns).alias("document"))
    return mixing.draw(with_domain(whole), plan, MIX_LEVELS).select("document.*")


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Last stage: place of every document's tokens in training sequences."""
    return place_documents(docs)
