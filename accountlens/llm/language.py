"""Language identification for web pages, combining four kinds of evidence with Bayes' rule.

    P(language | page)  ∝  P(language | host, domain, suffix) · P(declared | language) · P(text | language)

The text model is trained on labelled documents. The other factors are estimated from the crawl itself: each page's
text-only probabilities act as a soft vote, and the votes are aggregated to estimate the language distribution per host,
domain and suffix, and the reliability of declared languages. The text likelihood dominates for long texts, while short
texts rely more on the other factors.
"""

import html
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountlens.llm.arrays import matrix_to_list_array, row_sums, chunk_by_weight
from accountlens.llm.texts import CHUNK_BYTES, LETTERS, flatten_text_bytes, text_udf
from accountlens.operators.joins import skew_join
from accountlens.sources.literals import create_small_dataframe
from accountlens.sources.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256
TRIGRAM_BITS = 16
TRIGRAM_SMOOTHING = 0.5

# Country-code suffixes by primary language. Only an initial prior, quickly outweighed by the suffix's observed pages.
SUFFIXES_BY_LANGUAGE = {
    "de": ("at", "de", "li"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr", "mc"),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "sv": ("se",),
    "tr": ("tr",),
    "zh": ("cn", "tw"),
}
# Assumed reliability of a country-code suffix and of a declared language before any pages are observed.
SUFFIX_TRUST = 0.7
DECLARED_TRUST = 0.9

HOST_PATTERN = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
SUFFIX_PATTERN = r"\.([a-z][^.]*)$"
DOMAIN_PATTERN = (
    r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[a-z][^.]*))$"
)
MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[!/?a-z][^<>]*>"
)
# Patterns matching a page's declared language, in order of precedence.
LANG_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*(?:content-language|og:locale["'\s]))[^<>]*\scontent\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
)
URL_LEVELS = ("suffix", "domain", "host")


@dataclass(frozen=True)
class TextModel:
    """Naive Bayes model over hashed byte trigrams, with one row of log probabilities per entry in ``languages``."""

    languages: list[str]
    log_probabilities: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> "TextModel":
        """Train on ``docs`` with non-null ``text`` and ``lang``. With none, the only class is ``UNDETERMINED``."""
        labelled = docs.select("lang", "text").dropna()
        distinct_langs = (
            docs.select("lang").dropna().distinct().limit(MAX_LANGUAGES + 1)
        )
        if distinct_langs.count() > MAX_LANGUAGES:
            raise ValueError(f"the documents name more than {MAX_LANGUAGES} languages")
        partial_counts = labelled.mapInArrow(
            _count_trigrams, "lang string, trigram bigint, count bigint"
        )
        totals = (
            partial_counts.groupBy("lang", "trigram")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )

        languages = sorted(totals["lang"].unique().to_pylist()) or [UNDETERMINED]
        counts = np.zeros((len(languages), 1 << TRIGRAM_BITS))
        lang_indices = pc.index_in(totals["lang"], pa.array(languages)).to_numpy()
        counts[lang_indices, totals["trigram"].to_numpy()] = totals["count"].to_numpy()
        smoothed = counts + TRIGRAM_SMOOTHING
        # Ignore trigrams unseen in every language; smoothing alone would favour the rarest language.
        log_probs = np.log(smoothed / smoothed.sum(axis=1, keepdims=True)) * counts.any(
            axis=0
        )
        return cls(languages, log_probs.astype(np.float32))

    def log_likelihoods(self, text: Column) -> Column:
        """Return an array of per-language log likelihoods for ``text``, after unescaping HTML entities."""
        log_probs = self.log_probabilities

        def score_batch(texts: pa.Array) -> pa.Array:
            trigrams, offsets = _hash_trigrams(
                pa.array([html.unescape(text or "") for text in texts.to_pylist()])
            )
            sums = [
                row_sums(row.astype(np.float64).take(trigrams), offsets)
                for row in log_probs
            ]
            # Overlapping trigrams count every byte three times.
            return matrix_to_list_array(np.column_stack(sums) / 3)

        return text_udf(score_batch, "array<double>")(text)


def identify_languages(
    pages: DataFrame, model: TextModel, *, smoothing: float = 5.0
) -> DataFrame:
    """Predict ``lang`` and its ``confidence`` for each row of ``pages`` (``page_id``, ``url``, ``html``).

    Also returns per-language ``probabilities``, the ``host``, and the separate predictions from the text, markup and
    URL. Each URL level is smoothed towards its parent level with a pseudo-count of ``smoothing`` pages, leaving out the
    page's own vote. Evidence that is null, empty or names an unknown language is ignored, so a page with no evidence
    falls back to the crawl's most common language. Ties are broken alphabetically. Duplicate rows each vote and are
    each returned. Other columns are ignored.
    """
    languages = model.languages
    evidence = materialize(_extract_evidence(pages, model))
    evidence = evidence.withColumn("vote", _text_probabilities(F.col("text_evidence")))
    vote_sums = F.array(*(F.sum(F.col("vote")[i]) for i in range(len(languages))))

    known_declared_lang = F.when(
        F.col("declared_lang").isin(languages), F.col("declared_lang")
    )
    votes_by_declared = dict(
        evidence.groupBy(known_declared_lang).agg(vote_sums).collect()
    )
    global_votes = np.sum(
        [np.ones(len(languages)), *votes_by_declared.values()], axis=0
    )
    likelihood_rows = zip(
        languages,
        _declared_likelihoods(votes_by_declared, languages, smoothing).tolist(),
    )
    markup_evidence = create_small_dataframe(
        pages.sparkSession,
        list(likelihood_rows),
        "declared_lang string, markup_evidence array<double>",
    )

    combined = evidence.join(F.broadcast(markup_evidence), "declared_lang", "left")
    combined = combined.withColumn(
        "prior", _suffix_prior(global_votes / global_votes.sum(), languages)
    )
    combined = skew_join(combined, _aggregate_url_votes(evidence, vote_sums), "host")
    for level in URL_LEVELS:
        other_votes = F.zip_with(
            f"{level}_votes",
            "vote",
            lambda total, own: F.greatest(total - own, F.lit(0.0)),
        )
        pooled = F.zip_with(
            other_votes, "prior", lambda count, prior: count + smoothing * prior
        )
        combined = combined.withColumn(
            "pooled", F.coalesce(pooled, "prior")
        ).withColumn("prior", _normalize(F.col("pooled")))

    log_scores = F.zip_with(
        "text_evidence",
        "prior",
        lambda log_likelihood, prior: log_likelihood + F.log(prior),
    )
    log_scores = F.zip_with(
        log_scores,
        F.coalesce("markup_evidence", F.lit([1.0] * len(languages))),
        lambda x, y: x + F.log(y),
    )
    combined = combined.withColumn("logs", log_scores).withColumn(
        "posterior", _softmax(F.col("logs"))
    )

    def argmax_language(scores_col: str) -> Column:
        return F.element_at(
            F.lit(languages),
            F.array_position(scores_col, F.array_max(scores_col)).cast("int"),
        )

    return combined.select(
        "page_id",
        argmax_language("posterior").alias("lang"),
        F.array_max("posterior").alias("confidence"),
        F.when(F.array_max("vote") > 0, argmax_language("vote")).alias("text_lang"),
        "declared_lang",
        argmax_language("prior").alias("address_lang"),
        "host",
        F.map_from_arrays(F.lit(languages), "posterior").alias("probabilities"),
    )


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed trigram around each byte, and the text offsets. Non-letters are zeroed; all zeros hash to 0."""
    data, offsets = flatten_text_bytes(texts)
    letters = np.frombuffer(
        data.lower().translate(bytes(byte * (byte in LETTERS) for byte in range(256))),
        np.uint8,
    )
    prev_bytes = np.append(np.uint8(0), letters)
    next_bytes = np.append(letters, np.uint8(0))
    prev_bytes[offsets] = next_bytes[offsets] = 0
    trigrams = (
        prev_bytes[:-1].astype(np.uint32) << 16
        | letters.astype(np.uint32) << 8
        | next_bytes[1:]
    )
    return (trigrams * np.uint32(0x9E3779B1) >> 32 - TRIGRAM_BITS).astype(
        np.intp
    ), offsets


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_lang = defaultdict(lambda: np.zeros(1 << TRIGRAM_BITS, np.int64))
    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for chunk in chunk_by_weight(
                pc.binary_length(texts).to_numpy(), CHUNK_BYTES
            ):
                counts_by_lang[lang] += np.bincount(
                    _hash_trigrams(texts[chunk])[0], minlength=1 << TRIGRAM_BITS
                )
    for lang, counts in counts_by_lang.items():
        seen = np.flatnonzero(counts[1:]) + 1
        yield pa.record_batch(
            {"lang": pa.repeat(lang, len(seen)), "trigram": seen, "count": counts[seen]}
        )


def _extract_or_null(text: Column | str, pattern: str) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))


def _extract_evidence(pages: DataFrame, model: TextModel) -> DataFrame:
    visible_text = F.regexp_replace("html", MARKUP_PATTERN, " ")
    return pages.select(
        "page_id",
        _extract_or_null(F.lower("url"), HOST_PATTERN).alias("host"),
        F.lower(
            F.coalesce(
                *(
                    _extract_or_null("html", pattern)
                    for pattern in LANG_DECLARATION_PATTERNS
                )
            )
        ).alias("declared_lang"),
        model.log_likelihoods(visible_text).alias("text_evidence"),
    )


def _normalize(values: Column) -> Column:
    return F.aggregate(
        values,
        F.lit(0.0),
        lambda acc, x: acc + x,
        lambda total: F.transform(values, lambda x: x / total),
    )


def _softmax(logits: Column) -> Column:
    return _normalize(
        F.zip_with(
            logits,
            F.array_repeat(F.array_max(logits), F.size(logits)),
            lambda x, max_logit: F.exp(x - max_logit),
        )
    )


def _text_probabilities(text_evidence: Column) -> Column:
    """Return text-only language probabilities, or all zeros if the text has no known trigrams."""
    return F.when(F.array_min(text_evidence) < 0, _softmax(text_evidence)).otherwise(
        text_evidence
    )


def _aggregate_url_votes(evidence: DataFrame, vote_sums: Column) -> DataFrame:
    """Return one row per host with vote totals at the host, registered domain and suffix levels."""
    hosts = (
        evidence.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(vote_sums.alias("vote"))
    )
    hosts = materialize(
        hosts.withColumns(
            {
                "domain": _extract_or_null("host", DOMAIN_PATTERN),
                "suffix": _extract_or_null("host", SUFFIX_PATTERN),
            }
        )
    )
    result = hosts.withColumnRenamed("vote", "host_votes")
    for level in ("domain", "suffix"):
        level_votes = (
            hosts.filter(F.col(level).isNotNull())
            .groupBy(level)
            .agg(vote_sums.alias(f"{level}_votes"))
        )
        result = skew_join(result, level_votes, level).drop(level)
    return result


def _suffix_prior(global_prior: np.ndarray, languages: list[str]) -> Column:
    """Return the crawl-wide prior, weighted towards the primary language of the host's country-code suffix, if any."""
    lang_by_suffix = {
        suffix: lang
        for lang in languages
        for suffix in SUFFIXES_BY_LANGUAGE.get(lang, ())
    }
    if not lang_by_suffix:
        return F.lit(global_prior.tolist())
    suffix_map = F.map_from_arrays(
        F.lit([*lang_by_suffix]), F.lit([*lang_by_suffix.values()])
    )
    lang = F.try_element_at(suffix_map, _extract_or_null("host", SUFFIX_PATTERN))
    one_hot = F.zip_with(
        F.lit(languages),
        F.array_repeat(lang, len(languages)),
        lambda x, y: (x == y).cast("double"),
    )
    return F.zip_with(
        F.lit(global_prior.tolist()),
        one_hot,
        lambda x, y: F.coalesce(x + SUFFIX_TRUST * (y - x), x),
    )


def _declared_likelihoods(
    votes_by_declared: dict, languages: list[str], smoothing: float
) -> np.ndarray:
    """Estimate P(declared | language) as a matrix with one row per declared language."""
    n_languages = len(languages)
    prior = DECLARED_TRUST * np.eye(n_languages) + (1 - DECLARED_TRUST) / n_languages
    counts = (
        np.array(
            [votes_by_declared.get(lang, [0.0] * n_languages) for lang in languages]
        )
        + smoothing * prior
    )
    return counts / counts.sum(axis=0)
