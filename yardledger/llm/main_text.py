"""Extract a web page's article text as its maximum-scoring subsequence of tokens.

Based on Pasternack and Roth, "Extracting Article Text from the Web with Maximum Subsequence
Segmentation" (2009). The probability ``p`` that each kind of token is inside the article is
estimated from labelled pages. Words score ``p``, tags score ``log p``, and a single scan finds the
best region.

Weights also depend on a token's *zone*. On pages with semantic article markup, a token is
``inside`` or ``beside`` that element. Otherwise, it is within the main heading's container
(``headed``) or outside it (``apart``). Every labelled page also contributes counts to the last two
zones, so pages with semantic markup train the weights for pages without it.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, make_valid_utf8, pmod, xxhash64

from yardledger.llm.columns import clean_utf8, with_computed
from yardledger.llm.html_tokens import BOILERPLATE, LINK_TEXT, Page, Token, tokenize

# Weight per word or tag, keyed by (zone, token kind).
Weights = Mapping[tuple[str, str], float]

_INSIDE = "inside"
_BESIDE = "beside"
_HEADED = "headed"
_APART = "apart"

# Prior probabilities, and the strength of the prior as a token pseudo-count.
_PRIOR_BY_ZONE = {_INSIDE: 0.99, _BESIDE: 0.01, _APART: 0.1}
_PRIOR_BY_KIND = {
    **dict.fromkeys((LINK_TEXT, "<body>", "</body>"), 0.05),
    **dict.fromkeys((BOILERPLATE, "<a>", "<div>", "</div>"), 0.4),
}
_DEFAULT_PRIOR = 0.9
_PRIOR_TOKEN_COUNT = 20


def fit_weights(
    pages_df: DataFrame,
    *,
    html: str = "html",
    article: str | None = None,
    sample_pages: int = 10_000,
) -> Weights:
    """Fit weights on a hash-based sample of up to roughly ``sample_pages`` distinct pages.

    ``article`` names the column of ground-truth article text. If it is NULL or omitted, a page is
    labelled from its ``article`` or ``main`` element, and skipped if it has neither. With no
    labelled pages the result is empty, and extraction falls back to the priors.
    """
    label = make_valid_utf8(article) if article else lit(None).cast("string")
    train_df = pages_df.select(clean_utf8(html).alias("html"), label.alias("truth"))
    sample_df = train_df.filter(
        pmod(xxhash64("html"), max(train_df.count(), 1)) < sample_pages
    )
    schema = "zone string, kind string, within bigint, total bigint"
    counts_df = (
        sample_df.distinct()
        .mapInArrow(_count_labels, schema)
        .groupBy("zone", "kind")
        .sum()
    )
    return {(row.zone, row.kind): _weight(*row) for row in counts_df.collect()}


def extract(pages_df: DataFrame, weights: Weights, *, html: str = "html") -> DataFrame:
    """Add or replace ``text`` with each page's article blocks, separated by blank lines.

    Character references are decoded and whitespace within a block is collapsed. NULL, empty and
    boilerplate-only pages produce an empty string. Ties resolve to the first region, and long pages
    are not truncated. All rows, including duplicates, and all other columns are preserved. An empty
    input gives an empty output. Does not trigger a shuffle.
    """

    def extract_batch(markups: pa.Array) -> list:
        return [
            [
                extract_article_text(tokenize(markup), weights)
                for markup in markups.to_pylist()
            ]
        ]

    return with_computed(
        pages_df, clean_utf8(html), "text string", lambda: extract_batch
    )


def extract_article_text(page: Page, weights: Weights) -> str:
    """Return the text of the page's highest-scoring region, expanded to block boundaries."""
    tokens = page.tokens
    scores = (
        size and size * (weights.get((zone, token.kind)) or _weight(zone, token.kind))
        for token, size, zone in zip(
            tokens, map(_token_size, tokens), _assign_zones(page)
        )
    )
    region = _expand_to_blocks(find_best_region(scores), tokens)
    return "\n\n".join(filter(None, _blocks(tokens[region.start : region.stop])))


def find_best_region(scores: Iterable[float]) -> range:
    """Return the range of the first, shortest maximum-sum subarray; empty if no sum is positive."""
    best_region, best_sum = range(0), 0.0
    start, running_sum = 0, 0.0
    for stop, score in enumerate(scores, 1):
        running_sum += score
        if running_sum <= 0:
            start, running_sum = stop, 0.0
        elif running_sum > best_sum:
            best_region = range(start, stop)
            best_sum = running_sum
    return best_region


def _weight(
    zone: str, kind: str, article_count: int = 0, total_count: int = 0
) -> float:
    prior = _PRIOR_BY_ZONE.get(zone) or _PRIOR_BY_KIND.get(kind, _DEFAULT_PRIOR)
    probability = (article_count + _PRIOR_TOKEN_COUNT * prior) / (
        total_count + _PRIOR_TOKEN_COUNT
    )
    return math.log(probability) if kind.startswith("<") else probability


def _token_size(token: Token) -> int:
    """Return the token's score multiplier: 1 for a tag, or the word count for text."""
    return 1 if token.text is None else len(token.text.split())


def _assign_zones(page: Page) -> list[str]:
    span = page.marked or page.headed
    inner, outer = (_INSIDE, _BESIDE) if page.marked else (_HEADED, _APART)
    return (
        [outer] * span.start
        + [inner] * len(span)
        + [outer] * (len(page.tokens) - span.stop)
    )


def _expand_to_blocks(region: range, tokens: Sequence[Token]) -> range:
    """Expand a non-empty region to the nearest block boundary on each side."""
    start, stop = region.start, region.stop
    while region and start and not tokens[start].ends_block:
        start -= 1
    while region and stop < len(tokens) and not tokens[stop - 1].ends_block:
        stop += 1
    return range(start, stop)


def _blocks(tokens: Sequence[Token]) -> Iterator[str]:
    """Yield each block's text. A single ``<br>`` becomes a space; two in a row end the block."""
    fragments, after_break = [], False
    for kind, text, ends_block in tokens:
        if ends_block or kind == "<br>" and after_break:
            yield " ".join("".join(fragments).split())
            fragments = []
        elif kind == "<br>":
            fragments.append(" ")
            after_break = True
        elif text:
            fragments.append(text)
            after_break &= text.isspace()
    yield " ".join("".join(fragments).split())


def _count_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    article_counts = Counter()
    total_counts = Counter()
    for batch in batches:
        for markup, label in zip(batch["html"], batch["truth"]):
            page = tokenize(markup.as_py())
            region = (
                _align_to_article(page, label.as_py())
                if label.is_valid
                else _region_from_markup(page)
            )
            if region is None:
                continue
            region = _expand_to_blocks(region, page.tokens)
            token_zones = zip(
                page.tokens,
                _assign_zones(page),
                _assign_zones(page._replace(marked=None)),
            )
            for index, (token, *zones) in enumerate(token_zones):
                for zone in set(zones) if (size := _token_size(token)) else ():
                    total_counts[zone, token.kind] += size
                    article_counts[zone, token.kind] += size * (index in region)
    if total_counts:
        columns = zip(
            *(
                (*feature, article_counts[feature], count)
                for feature, count in total_counts.items()
            )
        )
        yield pa.record_batch(
            list(map(pa.array, columns)), ["zone", "kind", "within", "total"]
        )


def _region_from_markup(page: Page) -> range | None:
    """Return the range from the marked article's first to last non-link text token, if any."""
    text_indices = [
        index
        for index in page.marked or ()
        if (token := page.tokens[index]).text
        and token.kind != LINK_TEXT
        and _token_size(token)
    ]
    return range(text_indices[0], text_indices[-1] + 1) if text_indices else None


def _align_to_article(page: Page, article_text: str) -> range:
    """Return the token range that best matches the ground-truth article text."""
    article_text = " ".join(article_text.split())
    token_words = ((token.text or "").split() for token in page.tokens)
    return find_best_region(
        len(words) * (1 if " ".join(words) in article_text else -1)
        for words in token_words
    )
