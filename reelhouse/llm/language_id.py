"""Bayesian language identification for web pages, combining text, URL and markup signals.

    P(language | page)  ~  P(language | URL) * P(text | language) * P(declared language | language)

The text likelihood comes from a byte trigram model. The URL prior is smoothed hierarchically: corpus, TLD, domain,
host. Each level updates its parent's prior with the text-based predictions for its other pages. The reliability of
declared language tags is estimated from the corpus in the same way. As a result, the text dominates for long pages,
while short or empty pages rely on their markup and on pages with related URLs.
"""

import html
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.arrays import (
    to_list_array,
    lengths_to_parent_indices,
    iter_slices,
    make_text_udf,
)
from reelhouse.llm.frames import (
    bounded_sample,
    join_salted,
    pack_original_columns,
    salts_in_use,
    store,
    materialize_for_join,
    restore_original_columns,
    with_group_aggregates,
)
from reelhouse.llm.words import readable, concat_text_bytes

MAX_DOCS_PER_LANGUAGE = 2000

# Primary language of country-code TLDs that differ from their language code. Others, such as "de", map to themselves.
TLD_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "ca": "en",
    "ch": "de",
    "cl": "es",
    "cn": "zh",
    "cz": "cs",
    "dk": "da",
    "ee": "et",
    "gr": "el",
    "ie": "en",
    "il": "he",
    "ir": "fa",
    "jp": "ja",
    "kr": "ko",
    "mx": "es",
    "nz": "en",
    "pe": "es",
    "se": "sv",
    "si": "sl",
    "tw": "zh",
    "ua": "uk",
    "uk": "en",
    "us": "en",
    "vn": "vi",
}

_BUCKET_BITS = 16
# Prior probability that a declared tag and a TLD, respectively, indicate the correct language.
_DECLARATION_TRUST, _SUFFIX_TRUST = 0.9, 0.7
_UNKNOWN_TAG = "?"

_BOILERPLATE_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|[^<>]*>)"
)
_LANGUAGE_TAG_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
)
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
_DOMAIN_PATTERN = (
    r"([^.]+\.(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+\.[^.]*[^.\d][^.]*)$"
)


@dataclass(frozen=True)
class TextModel:
    """Log-probabilities of hashed byte trigrams for each of `languages` (256 KB per language)."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> pa.Array:
        """Return one log-likelihood per language for each text. Texts without letters get all zeros."""
        unescaped = pa.array(
            [html.unescape(text) for text in texts.to_pylist()], texts.type
        )
        buckets, text_indices = _extract_trigrams(unescaped)
        # Each byte appears in three trigrams, so divide by 3 to count it once.
        scores = [
            np.bincount(text_indices, row[buckets], len(texts)) / 3
            for row in self.log_probabilities
        ]
        return to_list_array(
            np.full(len(texts), len(scores)), np.array(scores, float).T.ravel()
        )


def train_text_model(
    docs: DataFrame, max_per_language: int = MAX_DOCS_PER_LANGUAGE
) -> TextModel:
    """Train a trigram model on at most `max_per_language` documents for each language in the `lang` column.

    Rows without an id or a language are skipped, as are languages whose examples contain no letters.
    """
    labelled = docs.select(
        "doc_id", F.lower("lang").alias("lang"), readable().alias("text")
    ).where("lang != ''")
    sampled = bounded_sample(
        labelled.select("doc_id", "lang").dropna(), max_per_language, ["lang"]
    )
    examples = labelled.join(
        materialize_for_join(sampled.select("doc_id")), "doc_id", "left_semi"
    )
    partial_counts = examples.mapInArrow(
        _count_trigrams, "lang string, bucket long, seen long"
    )
    totals = (
        partial_counts.groupBy("lang", "bucket")
        .agg(F.sum("seen").alias("seen"))
        .toArrow()
    )
    languages = sorted(totals["lang"].unique().to_pylist())
    counts = np.zeros((len(languages), 1 << _BUCKET_BITS))
    language_indices = pc.index_in(
        totals["lang"], pa.array(languages, totals["lang"].type)
    )
    counts[language_indices.to_numpy(), totals["bucket"].to_numpy()] = totals[
        "seen"
    ].to_numpy()
    # Use one probability floor for all languages, so an unseen script doesn't favour the one with the fewest examples.
    probs = 0.99 * counts / counts.sum(axis=1, keepdims=True) + 0.01 / counts.shape[1]
    return TextModel(tuple(languages), np.log(probs).astype(np.float32))


def identify_languages(
    pages: DataFrame, model: TextModel, prior_strength: float = 5.0
) -> DataFrame:
    """Add the predicted `language` and its `probability` to `pages` (`url`, `html`), and drop `html`.

    Also adds the per-signal predictions `text_language`, `declared_language` and `address_language`. `prior_strength`
    is the weight of each level's prior, as a pseudo-count of pages. Null or unparseable signals are ignored; a page
    with no signals gets the most common language in the corpus. A page's own text is excluded from its host prior, but
    duplicates of the row are not. Ties are broken alphabetically. If the model has no languages, all added columns
    except `declared_language` are null.
    """
    signals = store(_extract_page_signals(pages, model))
    declared = F.col("declared")
    if not model.languages:
        null_string = F.lit(None).cast("string")
        return restore_original_columns(
            signals,
            language=null_string,
            probability=null_string.cast("double"),
            text_language=null_string,
            declared_language=declared,
            address_language=null_string,
        )

    # Group all tags unknown to the model under one key to bound the data collected to the driver.
    tag = F.when(
        declared.isNull() | declared.isin(*model.languages), declared
    ).otherwise(_UNKNOWN_TAG)
    tag_votes = {
        row[0]: np.array(row[1])
        for row in signals.groupBy(tag).agg(_sum_vectors("vote", model)).collect()
    }
    corpus_votes = sum(tag_votes.values(), np.ones(len(model.languages)))
    scored = _with_url_prior(
        signals,
        model,
        F.lit((corpus_votes / corpus_votes.sum()).tolist()),
        prior_strength,
    )
    tag_log_probs = F.coalesce(
        _tag_log_likelihoods(tag_votes, model, prior_strength)[tag],
        F.lit([0.0] * len(model.languages)),
    )
    logits = _add_vectors(
        _add_vectors(
            F.transform("prior", lambda prob: F.log(prob)), F.col("text_logs")
        ),
        tag_log_probs,
    )
    scored = scored.withColumn("logs", logits).withColumn(
        "posterior", _softmax(F.col("logs"))
    )
    return restore_original_columns(
        scored,
        language=_most_likely_language("posterior", model),
        probability=F.array_max("posterior"),
        text_language=F.when(
            F.array_max("vote") > 0, _most_likely_language("vote", model)
        ),
        declared_language=declared,
        address_language=_most_likely_language("prior", model),
    )


def _extract_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and text index of each trigram centred on a letter byte. Other ASCII bytes become spaces."""
    data, offsets = concat_text_bytes(pc.utf8_lower(texts), before=" ", after=" ")
    is_letter = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    normalized = np.where(is_letter, data, ord(" ")).astype(np.uint32)
    trigrams = (normalized[:-2] << 16 | normalized[1:-1] << 8 | normalized[2:])[
        is_letter[1:-1]
    ]
    text_indices = lengths_to_parent_indices(
        np.add.reduceat(is_letter, offsets[:-1], dtype=np.int64)
    )
    return (trigrams * np.uint32(0x9E3779B1)) >> (32 - _BUCKET_BITS), text_indices


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            buckets, text_indices = _extract_trigrams(batch["text"][row_slice])
            labels = batch["lang"][row_slice].dictionary_encode()
            keys = (
                labels.indices.to_numpy().astype(np.int64)[text_indices] << _BUCKET_BITS
                | buckets
            )
            keys, counts = np.unique(keys, return_counts=True)
            language_ids, bucket_ids = np.divmod(keys, 1 << _BUCKET_BITS)
            yield pa.record_batch(
                {
                    "lang": labels.dictionary.take(language_ids),
                    "bucket": bucket_ids,
                    "seen": counts,
                }
            )


def _extract_page_signals(pages: DataFrame, model: TextModel) -> DataFrame:
    """Extract each page's signals. `vote` holds its text-only language probabilities, or zeros if it has no text."""

    def extract_or_null(column: Column, pattern: str) -> Column:
        return F.nullif(F.regexp_extract(column, pattern, 1), F.lit(""))

    markup = readable("html")
    signals = pack_original_columns(
        pages,
        host=extract_or_null(F.lower("url"), _HOST_PATTERN),
        declared=F.lower(
            F.coalesce(
                *(
                    extract_or_null(markup, pattern)
                    for pattern in _LANGUAGE_TAG_PATTERNS
                )
            )
        ),
        text_logs=make_text_udf(model.log_likelihoods, "array<double>")(
            F.regexp_replace(markup, _BOILERPLATE_PATTERN, " ")
        ),
        page_no=F.monotonically_increasing_id(),
    )
    log_likelihoods = F.col("text_logs")
    return signals.withColumns(
        {
            "original": F.col("original").dropFields("html"),
            "domain": F.coalesce(
                extract_or_null(F.col("host"), _DOMAIN_PATTERN), "host"
            ),
            "suffix": extract_or_null(F.col("host"), r"\.([a-z]+)$"),
            "vote": F.when(
                F.array_min(log_likelihoods) < 0, _softmax(log_likelihoods)
            ).otherwise(log_likelihoods),
        }
    )


def _with_url_prior(
    signals: DataFrame, model: TextModel, corpus_prior: Column, prior_strength: float
) -> DataFrame:
    """Add each page's URL-based `prior`. Each level excludes the votes of the level below to avoid double counting."""

    def smooth_prior(
        votes_col: str, child_votes_col: str, parent_prior: Column
    ) -> Column:
        other_votes = F.zip_with(
            votes_col,
            child_votes_col,
            lambda total, child: F.greatest(total - child, F.lit(0.0)),
        )
        return _normalize_weights(
            F.zip_with(
                other_votes,
                parent_prior,
                lambda count, prob: count + prior_strength * prob,
            )
        )

    levels = ["suffix", "domain", "host"]
    hosts = store(
        signals.groupBy(*levels).agg(
            _sum_vectors("vote", model).alias("host_votes"), salts_in_use(["page_no"])
        )
    )
    domains = hosts.groupBy(*levels[:2]).agg(
        _sum_vectors("host_votes", model).alias("domain_votes"), salts_in_use(["host"])
    )
    domains = with_group_aggregates(
        domains.withColumnRenamed("_salts", "host_salts"),
        ["suffix"],
        ["domain"],
        suffix_votes=_sum_vectors("domain_votes", model),
    ).withColumnRenamed("host_salts", "_salts")

    tld_language = F.create_map(
        *(F.lit(code) for pair in TLD_LANGUAGES.items() for code in pair)
    )[F.col("suffix")]
    tld_prior = _normalize_weights(
        F.zip_with(
            corpus_prior,
            F.lit(list(model.languages)),
            lambda prob, language: (1 - _SUFFIX_TRUST) * prob
            + F.when(
                language == F.coalesce(tld_language, "suffix"), _SUFFIX_TRUST
            ).otherwise(0.0),
        )
    )
    domains = domains.withColumn(
        "above_domain", smooth_prior("suffix_votes", "domain_votes", tld_prior)
    )
    hosts = join_salted(
        hosts.withColumnRenamed("_salts", "page_salts"), domains, levels[:2], ["host"]
    ).select(
        "host",
        "host_votes",
        F.col("page_salts").alias("_salts"),
        smooth_prior("domain_votes", "host_votes", F.col("above_domain")).alias(
            "above_host"
        ),
    )
    prior = F.when(F.col("host").isNull(), corpus_prior).otherwise(
        smooth_prior("host_votes", "vote", F.col("above_host"))
    )
    return join_salted(signals, hosts, ["host"], ["page_no"]).withColumn("prior", prior)


def _tag_log_likelihoods(
    tag_votes: dict[str | None, np.ndarray], model: TextModel, prior_strength: float
) -> Column:
    """Build a map from each tag to log P(tag | language) for every language, given that the page declares a tag."""
    tags = [*model.languages, _UNKNOWN_TAG]
    n_languages = len(model.languages)
    prior = np.where(
        np.eye(n_languages + 1, n_languages),
        _DECLARATION_TRUST,
        (1 - _DECLARATION_TRUST) / n_languages,
    )
    counts = (
        np.array([tag_votes.get(tag, np.zeros(n_languages)) for tag in tags])
        + prior_strength * prior
    )
    log_likelihoods = np.log(counts / counts.sum(axis=0))
    return F.map_from_arrays(
        F.lit(tags),
        F.from_json(F.lit(str(log_likelihoods.tolist())), "array<array<double>>"),
    )


def _sum_vectors(vector_col: str, model: TextModel) -> Column:
    return F.array(
        *(F.sum(F.col(vector_col)[index]) for index in range(len(model.languages)))
    )


def _add_vectors(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda x, y: x + y)


def _normalize_weights(weights: Column) -> Column:
    def normalize(values: Column) -> Column:
        return F.aggregate(
            values,
            F.lit(0.0),
            lambda total, value: total + value,
            lambda total: F.transform(values, lambda value: value / total),
        )

    # Wrap the weights in a single-element array so the expression is evaluated only once.
    return F.transform(F.array(weights), normalize)[0]


def _softmax(logits: Column) -> Column:
    max_logits = F.array_repeat(F.array_max(logits), F.size(logits))
    return _normalize_weights(
        F.zip_with(
            logits, max_logits, lambda logit, max_logit: F.exp(logit - max_logit)
        )
    )


def _most_likely_language(probs_col: str, model: TextModel) -> Column:
    return F.get(
        F.lit(list(model.languages)),
        F.expr(f"int(array_position({probs_col}, array_max({probs_col}))) - 1"),
    )
