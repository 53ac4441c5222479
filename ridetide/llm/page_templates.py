"""Extract articles by inferring each host's page template (based on Arasu and Garcia-Molina, 2003).

A token is an element or a text block, distinguished by its path. Tokens with the same occurrence count on
each page of a host form an equivalence class. Classes that are large, frequent, ordered and nested make up
the template. The remaining content fills its slots, and the article is the group of slots with the most text.

Only hashes and counts are shuffled, keyed by token, so a skewed host is spread across all tasks. Pages are parsed
twice, for inference and for extraction, and are not shuffled if the templates are small enough to broadcast.
Larger templates are joined to the pages by token, so each page receives only the entries for its own tokens.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridetide.llm import corpus
from ridetide.llm.batches import share, text_or_empty, with_computed_columns
from ridetide.llm.corpus import broadcast_if_small, spare_name
from ridetide.llm.page_blocks import TextBlock, Element, Page
from ridetide.runtime import materialize

_TOKENS_SCHEMA = "tokens array<struct<token: bigint, parent: bigint, is_text: boolean, uses: int, weight: int>>"

# Approximate memory used by one template token in a Python dictionary.
_ENTRY_BYTES = 128


@dataclass(frozen=True)
class TemplateConfig:
    """Inference settings. A class is frequent if it is on at least `min_pages` distinct pages, for any host size."""

    min_pages: int = 4


def extract_host(url_col: str) -> Column:
    """Extract the lowercase host from a URL column, or an empty string if there is none."""
    return F.lower(
        F.regexp_extract(
            text_or_empty(url_col), r"^\s*(?:[^/?#]*//)?(?:[^/?#]*@)?([^/?#:]*)", 1
        )
    )


def _tokenise(sources: pa.Array) -> dict[str, list]:
    """List each page's distinct tokens in document order. Pages that differ only in boilerplate get equal lists."""
    page_tokens = []
    for page in map(Page, sources.to_pylist()):
        counts, weights = Counter(block.token for block in page.blocks), Counter()
        for block in page.blocks:
            weights[block.holder] += block.weight
        element_tokens = [
            (
                element.token,
                (element.parent or element).token,
                False,
                element.count,
                weights[element],
            )
            for element in page.elements.values()
            if not element.is_furniture
        ]
        blocks = {block.token: block for block in page.blocks}.items()
        text_tokens = [
            (
                token,
                block.holder.token,
                True,
                counts[token],
                counts[token] * block.weight,
            )
            for token, block in blocks
        ]
        page_tokens.append(element_tokens + text_tokens)
    return {"tokens": page_tokens}


def _explode_token_occurrences(pages: DataFrame) -> DataFrame:
    """Return one row per token of each distinct page."""
    tokenised = with_computed_columns(
        pages.select(extract_host("url").alias("host"), "html"),
        _tokenise,
        _TOKENS_SCHEMA,
        text_or_empty("html"),
    )
    distinct_pages = materialize(tokenised.select("host", "tokens").distinct())
    keyed = distinct_pages.select("host", F.xxhash64("tokens").alias("page"), "tokens")
    exploded = keyed.selectExpr("host", "page", "posexplode(tokens) AS (place, entry)")
    return exploded.select("host", "page", "place", "entry.*")


def _find_frequent_tokens(occurrences: DataFrame, config: TemplateConfig) -> DataFrame:
    """Return the frequent tokens, each with `vector`, a hash of its per-page occurrence counts."""
    tokens = occurrences.groupBy("host", "token", "parent", "is_text").agg(
        F.count("*").alias("pages"),
        F.bit_xor(F.xxhash64("page", "uses")).alias("vector"),
        F.sum("uses").alias("uses"),
        F.sum("weight").alias("weight"),
    )
    return materialize(tokens.where(F.col("pages") >= config.min_pages))


def _find_valid_classes(
    occurrences: DataFrame, frequent_tokens: DataFrame
) -> DataFrame:
    """Return the classes whose token order is the same on every page, excluding those that are a single text token."""
    members = broadcast_if_small(
        frequent_tokens.select("host", "token", "vector"), F.octet_length("host") + 40
    )
    by_page = occurrences.join(members, ["host", "token"]).groupBy(
        "host", "vector", "page"
    )
    order_hash = F.xxhash64(
        F.sort_array(F.collect_list(F.struct("place", "token")))["token"]
    )
    page_orders = by_page.agg(
        order_hash.alias("order"),
        F.expr("count(*) > 1 OR NOT any(is_text) AS is_large"),
    )
    classes = page_orders.groupBy("host", "vector").agg(
        F.expr("min(order) = max(order) AND any(is_large) AS is_valid")
    )
    return classes.where("is_valid").select("host", "vector")


def _find_nested_texts(valid_tokens: DataFrame) -> DataFrame:
    """Return the text tokens that appear on every page containing their parent element.

    This bounds an element's text tokens to those of a single page. A class with most of its text in elements
    whose content differs on other pages is treated as a duplicated article and excluded.
    """
    parents = valid_tokens.where("NOT is_text").selectExpr(
        "host", "token AS parent", "pages", "true AS is_nested"
    )
    parents = broadcast_if_small(parents, F.octet_length("host") + 40)
    texts = valid_tokens.where("is_text").join(
        parents, ["host", "parent", "pages"], "left"
    )
    net_weight = F.sum(F.expr("if(is_nested, weight, -weight)")).over(
        Window.partitionBy("host", "vector")
    )
    return (
        texts.withColumn("balance", net_weight)
        .where("is_nested AND balance >= 0")
        .select(*valid_tokens.columns)
    )


def infer_templates(
    pages: DataFrame, config: TemplateConfig = TemplateConfig()
) -> DataFrame:
    """Infer each host's template, returning one row per token: `host`, `token`, `parent`, `vector` and `slot_weight`.

    Tokens with the same `vector` form a class, and `parent` defines how classes nest. `slot_weight` is null for
    static text; for an element, it is the mean length of its variable text per page. Text is nested, and therefore
    static, if it appears on every page containing its element. If such text makes up most but not all of an
    element's text, the pages are treated as versions of one article and the text is kept as content.
    """
    occurrences = _explode_token_occurrences(pages)
    frequent_tokens = _find_frequent_tokens(occurrences, config)
    valid_tokens = materialize(
        frequent_tokens.join(
            _find_valid_classes(occurrences, frequent_tokens),
            ["host", "vector"],
            "semi",
        )
    )
    members = valid_tokens.where("NOT is_text").unionByName(
        _find_nested_texts(valid_tokens)
    )
    by_element = members.groupBy("host", F.expr("if(is_text, parent, token)")).agg(
        F.expr(
            "max(struct(token, parent, vector, pages, weight)) FILTER (WHERE NOT is_text) AS element"
        ),
        F.expr(
            "collect_list(struct(token, vector, weight)) FILTER (WHERE is_text) AS texts"
        ),
    )
    elements = (
        by_element.where("element IS NOT NULL")
        .withColumn(
            "varying",
            F.expr(
                "aggregate(texts, element.weight, (rest, text) -> rest - text.weight)"
            ),
        )
        .withColumn("is_fixed", F.expr("varying = 0 OR 2 * varying > element.weight"))
    )
    slot_weight_sql = (
        "if(is_fixed, varying, element.weight) / element.pages AS slot_weight"
    )
    slot_sql = (
        f"struct(element.token, element.parent, element.vector, {slot_weight_sql})"
    )
    static_text_sql = "struct(text.token, element.token AS parent, text.vector, double(NULL) AS slot_weight)"
    entries_sql = f"array({slot_sql}) || transform(filter(texts, text -> is_fixed), text -> {static_text_sql})"
    return elements.selectExpr("host", f"inline({entries_sql})")


def _find_main_region(
    page: Page, slots: list[TextBlock], template: Mapping[int, float | None]
) -> Element:
    """Return the container whose own slots have the most text, expanded to its enclosing article.

    Slots use their host-wide weight, so a short article still outranks a long teaser. Slots missing
    from the template fall back to their weight on this page.
    """
    container_of = {None: None}
    article_of = {None: None}
    for element in page.elements.values():
        is_repeated_cell = element.tag == "td" and element.count > 1
        container_of[element] = (
            element
            if element.is_container and not is_repeated_cell
            else container_of[element.parent]
        )
        article_of[element] = (
            element
            if element.tag in ("article", "main")
            else article_of[element.parent]
        )
    element_weights = Counter()
    container_weights = defaultdict(float)
    for block in slots:
        element_weights[block.holder] += block.weight
    for parent, weight in element_weights.items():
        container_weights[container_of[parent]] += (
            template.get(parent.token, weight) / container_of[parent].count
        )
    articles_with_h1 = {
        article_of[parent] for parent in element_weights if parent.tag == "h1"
    } - {None}
    region = max(
        container_weights,
        key=lambda element: (
            article_of[element] in articles_with_h1,
            container_weights[element],
        ),
    )
    if article_of[region]:
        return article_of[region]
    while region.count > 1:
        region = region.parent
    return region


def extract_main_text(source: str, template: Mapping[int, float | None]) -> str:
    """Return the slot text in a page's main region, prepending the closest preceding headline if it has none."""
    page = Page(source)
    slots = [
        block
        for block in page.blocks
        if block.token not in template or block.holder is page.headline
    ]
    if not slots:
        return ""
    region = _find_main_region(page, slots, template)
    in_region = {None: False}
    for element in page.elements.values():
        in_region[element] = element is region or in_region[element.parent]
    # Link-only blocks are treated as navigation unless the region is an `article` element.
    keep_links = region.tag == "article"
    region_blocks = (block for block in slots if in_region[block.holder])
    content_blocks = [
        block
        for block in region_blocks
        if block.weight or keep_links or block.holder.tag == "h1"
    ]
    if content_blocks and all(block.holder.tag != "h1" for block in content_blocks):
        content_blocks[:0] = [
            block
            for block in slots[: slots.index(content_blocks[0])]
            if block.holder.tag == "h1"
        ][-1:]
    return " ".join(block.text for block in content_blocks)


def _extract_by_broadcast(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Extract text by broadcasting all templates once to each Python worker."""
    by_host = defaultdict(dict)
    for host, token, slot_weight in templates.collect():
        by_host[host][token] = slot_weight
    broadcast = share(pages.sparkSession, by_host)

    def extract(sources: pa.Array, hosts: pa.Array) -> dict[str, list[str]]:
        rows = zip(sources.to_pylist(), hosts.to_pylist())
        return {
            "text": [
                extract_main_text(source, broadcast.value.get(host, {}))
                for source, host in rows
            ]
        }

    return with_computed_columns(
        pages, extract, "text string", text_or_empty("html"), extract_host("url")
    )


def _extract_by_join(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Extract text by joining each page to the entries for its own tokens, so no template has to fit in memory."""

    def extract(sources: pa.Array, entries: pa.Array) -> dict[str, list[str]]:
        rows = zip(sources.to_pylist(), entries.to_pylist())
        return {
            "text": [
                extract_main_text(source, dict(page_entries or ()))
                for source, page_entries in rows
            ]
        }

    host_col = spare_name("host")
    page_col = spare_name("page")
    template_col = spare_name("template")
    keyed = pages.withColumns(
        {host_col: extract_host("url"), page_col: F.xxhash64(text_or_empty("html"))}
    )
    tokenised = with_computed_columns(
        keyed.select(host_col, page_col, "html"),
        _tokenise,
        _TOKENS_SCHEMA,
        text_or_empty("html"),
    )
    tokens = tokenised.select(
        host_col, page_col, F.explode("tokens.token").alias("token")
    )
    matched_tokens = tokens.join(
        templates.withColumnRenamed("host", host_col).hint("merge"), [host_col, "token"]
    )
    entries = F.map_from_entries(F.collect_set(F.struct("token", "slot_weight")))
    by_page = materialize(
        matched_tokens.groupBy(host_col, page_col).agg(entries.alias(template_col))
    )
    by_page = broadcast_if_small(
        by_page, F.octet_length(host_col) + 16 * F.size(template_col) + 72
    )
    joined = keyed.join(by_page, [host_col, page_col], "left")
    return with_computed_columns(
        joined, extract, "text string", text_or_empty("html"), F.col(template_col)
    ).drop(host_col, page_col, template_col)


def with_main_text(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Add `text`, the article extracted from each full `html` page using `infer_templates` output for its `url` host.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a single space. Null or
    empty HTML produces empty text. Pages without a URL are grouped under one host. A host with too few distinct
    pages has no static text, so duplicate pages never cause their own article to be removed. All rows are returned,
    including duplicates. Other columns pass through unchanged, including nulls, but an existing `text` column is
    replaced. Empty input produces empty output.
    """
    templates = materialize(templates.select("host", "token", "slot_weight"))
    size_bytes = (
        templates.agg(F.sum(F.octet_length("host") + _ENTRY_BYTES)).first()[0] or 0
    )
    return (
        _extract_by_broadcast
        if size_bytes <= corpus.BROADCAST_BYTES
        else _extract_by_join
    )(pages, templates)
