"""Document quality filtering by perplexity under a language model trained on trusted text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    exp,
    greatest,
    lit,
    log,
    percentile,
    pmod,
    when,
    xxhash64,
)

from loadwright.llm import kneser_ney
from loadwright.llm.documents import among, doc_id, text_or_empty
from loadwright.llm.minhash_dedup import near_duplicate_groups
from loadwright.operators.joins import lookup_join
from loadwright.scratch import materialize


def _text_hash() -> Column:
    return xxhash64(text_or_empty())


def _fold_id() -> Column:
    return pmod(_text_hash(), lit(2))


def _mean_log_perplexities(
    docs: DataFrame, scores: DataFrame, *group_cols: str
) -> DataFrame:
    """Return `group_cols` and mean log perplexity (`level`) per near-duplicate group in `docs`."""
    # Quantising to 0.001 nat bounds the number of distinct values, so quantiles are computed
    # from small histograms regardless of how many documents a language has.
    mean_log_ppl = ceil(avg(ceil(log("perplexity") * 1000))).alias("level")
    members = scores.where(col("n_tokens") > 0).join(
        near_duplicate_groups(docs), "doc_id"
    )
    return materialize(
        members.groupBy("component_id", *group_cols).agg(mean_log_ppl)
    ).rows.drop("component_id")


def _trusted_log_perplexities(
    trusted: DataFrame, scores: DataFrame, models: kneser_ney.TrigramModels
) -> DataFrame:
    """Return `lang`, `has_lang` and held-out log perplexity (`level`), reusing existing scores."""
    hash_id = _text_hash().alias("doc_id")
    trusted_texts = trusted.select(hash_id, "text")
    scores_by_hash = scores.withColumn("doc_id", col("digest")).where(
        col("doc_id").isNotNull()
    )
    text_scores = scores_by_hash.groupBy("doc_id").agg(
        *[F.min(c).alias(c) for c in ("n_tokens", "perplexity")]
    )
    unscored = materialize(
        trusted_texts.select("doc_id")
        .distinct()
        .join(text_scores, "doc_id", "left_anti")
    )
    if unscored.count:
        text_scores = text_scores.union(
            kneser_ney.compute_perplexities(
                among(trusted_texts, unscored.rows), models, 1 - _fold_id()
            )
        )
    lang_source = (
        trusted.select(hash_id, "lang")
        if "lang" in map(str.lower, trusted.columns)
        else scores_by_hash
    )
    languages = lang_source.select(
        "doc_id", col("lang").cast("string"), lit(True).alias("has_lang")
    )
    return _mean_log_perplexities(
        trusted_texts,
        text_scores.join(languages.distinct(), "doc_id", "left"),
        "lang",
        "has_lang",
    )


def classify_quality(
    docs: DataFrame,
    trusted: DataFrame,
    quantile: float = 0.75,
    tolerance: float = 8.0,
    floor_quantile: float = 0.5,
) -> DataFrame:
    """Return `doc_id`, `lang`, `n_tokens`, `perplexity`, `threshold` and `kept` per document.

    Trusted texts are split by hash into two folds, each of which trains a Kneser-Ney model. Every
    document is scored out of fold, so `trusted` may be a subset of `docs` without data leakage,
    and identical texts get identical scores.

    Each language has its own threshold: `tolerance` times the `quantile` of the perplexities of its
    trusted texts, counting each group of exact or near duplicates once. Documents at or below the
    threshold are kept, and low-quality text in `docs` does not affect it. If `trusted` has no
    `lang` column, its languages are taken from the documents with identical text.

    A language without trusted text falls back to the quantile of its own documents, again counting
    each group once. In that case, low-quality text is rejected as long as it makes up less than a
    quarter of the groups.

    Near duplicates of trusted text have very low perplexity and could pull a low-resource
    language's quantile below all its other texts. Each language's quantile is therefore clamped to
    at least the `floor_quantile` of all trusted groups.

    A null `lang` is treated as a separate language. Null or blank texts are rejected and excluded
    from the thresholds. Rows with a null id are dropped, and rows that share an id are scored
    together under their maximum `lang`. Long texts are not truncated. Other columns are ignored,
    and empty input returns no rows.
    """
    models = kneser_ney.train(trusted, _fold_id(), n_models=2)
    hashed = docs.select(doc_id().alias("doc_id"), "lang", _text_hash().alias("digest"))
    languages = hashed.groupBy("doc_id").agg(
        F.max(col("lang").cast("string")).alias("lang"),
        when(F.min("digest") == F.max("digest"), F.min("digest")).alias("digest"),
    )
    perplexities = kneser_ney.compute_perplexities(docs, models, 1 - _fold_id())
    scores = materialize(perplexities.join(languages, "doc_id"))

    has_text = col("n_tokens") > 0
    held_out = _trusted_log_perplexities(trusted, scores.rows, models)
    log_perplexities = held_out.where("has_lang").select("lang", "level")
    trusted_langs = materialize(log_perplexities.select("lang").distinct()).rows
    fallback_scores = materialize(
        lookup_join(scores.rows.where(has_text), trusted_langs, ["lang"], "left_anti")
    )
    if fallback_scores.count:
        log_perplexities = log_perplexities.union(
            _mean_log_perplexities(
                among(docs, fallback_scores.rows), fallback_scores.rows, "lang"
            )
        )
    floor = held_out.agg(percentile("level", floor_quantile)).scalar()
    lang_quantiles = log_perplexities.groupBy("lang").agg(
        percentile("level", quantile).alias("level")
    )
    threshold = tolerance * exp(greatest("level", floor) / 1000)
    lang_thresholds = materialize(
        lang_quantiles.select("lang", threshold.alias("threshold"))
    ).rows
    return lookup_join(scores.rows, lang_thresholds, ["lang"]).select(
        "doc_id",
        "lang",
        "n_tokens",
        "perplexity",
        "threshold",
        (has_text & (col("perplexity") <= col("threshold"))).alias("kept"),
    )
