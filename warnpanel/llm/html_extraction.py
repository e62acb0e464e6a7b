"""Extract the main text of web pages from the main content slot of each host's template."""

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warnpanel.llm.batches import sliced_udf
from warnpanel.llm.html_pages import ROOT, Page
from warnpanel.llm.html_templates import infer_templates
from warnpanel.llm.rows import quoted_col, join_results_by_key

# Layout elements, as opposed to elements that are part of the body text.
_CONTAINERS = frozenset("article center div main section table td tr".split())
_MAIN_TEXT_FRACTION = 0.6
_HOST_PATTERN = r"^\s*(?:(?:[a-zA-Z][\w+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"


def extract_main_text(
    pages: DataFrame,
    url_col: str = "url",
    html_col: str = "html",
    min_share: float = 0.1,
    min_text_pages: int = 5,
) -> DataFrame:
    """Add a ``text`` column with each page's main content, one block per line in document order.

    The host's template identifies boilerplate text and the main content slot (see `infer_templates`
    for the two thresholds). Scripts, forms and elements marked up as menus, adverts, comments and
    so on are removed as well, since they can vary between pages. Character references are decoded,
    and whitespace within a block is collapsed to a single space.

    Extraction falls back to the page's own markup if it has no host, is its host's only page, or
    would be left empty by the template, as when all of a host's pages are duplicates. Null or empty
    HTML gives an empty string. Every row gets a result, and identical rows get identical results.
    """
    url = quoted_col(url_col)
    html = quoted_col(html_col)
    host = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATTERN, 1))
    keyed_pages = pages.select(host, F.xxhash64(url, html), html).toDF(
        "host", "page", "html"
    )
    valid_pages = keyed_pages.filter((F.col("host") != "") & (F.col("html") != ""))
    templates = infer_templates(valid_pages, min_share, min_text_pages)

    def build_output_columns(template: Column) -> dict[str, Column]:
        return {"text": sliced_udf(_extract_batch, "string")(html, template)}

    return join_results_by_key(
        pages, host, templates, build_output_columns, item_bytes=40
    )


def _extract_batch(markups: pa.Array, templates: pa.Array) -> pa.Array:
    texts = []
    for markup, template in zip(markups.to_pylist(), templates):
        page = Page(markup)
        texts.append(
            _extract_page_text(page, template.as_py() or [])
            or _extract_page_text(page, [])
        )
    return pa.array(texts, pa.string())


def _extract_page_text(page: Page, template: list[dict]) -> str:
    """Extract text from the slot selected by the template. Semantic tags can only narrow it."""
    boilerplate_ids = {entry["token"] for entry in template if entry["fixed"]}
    fractions = {entry["token"]: entry["share"] for entry in template}
    blocks = [block for block in page.blocks if block[0] not in boilerplate_ids]
    start = ROOT if template else _find_article_element(page, ROOT)
    slot = _find_article_element(page, _find_main_slot(page, start, blocks, fractions))
    subtree_ids = _collect_subtree(page, slot)
    # Outside an <article> element, treat blocks with high link density as navigation.
    is_article = page.tokens[slot].tag == "article"
    return "\n".join(
        text
        for token_id, text, link_chars in blocks
        if token_id in subtree_ids and (is_article or link_chars < 0.7 * len(text))
    )


def _find_main_slot(
    page: Page, slot: int, blocks: list[tuple], fractions: dict[int, float]
) -> int:
    """Descend from ``slot`` while a single non-repeated child container holds most of its text.

    The template's text ``fractions`` take precedence where available, so short articles resolve to
    the same slot as long ones on the same host. Traversal stops at an ``<article>`` element, or
    before a step that would exclude all of the slot's ``<h1>`` headings.
    """
    tokens = page.tokens
    children, h1_ancestors = defaultdict(list), set()
    for token_id, token in tokens.items():
        if token.tag in _CONTAINERS and token.count == 1 and token.chars:
            children[token.parent].append(token_id)
    for token_id, _, _ in blocks:
        ancestor = tokens[token_id].parent
        if tokens[ancestor].tag == "h1":
            while ancestor not in h1_ancestors:
                h1_ancestors.add(ancestor)
                ancestor = tokens[ancestor].parent

    def get_text_fraction(token_id: int) -> float:
        return fractions.get(
            token_id, tokens[token_id].chars / tokens[tokens[token_id].parent].chars
        )

    while tokens[slot].tag != "article" and children[slot]:
        best = max(children[slot], key=get_text_fraction)
        if get_text_fraction(best) < _MAIN_TEXT_FRACTION or (
            slot in h1_ancestors and best not in h1_ancestors
        ):
            break
        slot = best
    return slot


def _find_article_element(page: Page, slot: int) -> int:
    """Return the slot's unique non-empty ``<article>``, else ``<main>``, else the slot itself."""
    non_empty = [
        token_id
        for token_id in _collect_subtree(page, slot)
        if page.tokens[token_id].chars
    ]
    for tag in ("article", "main"):
        matches = [
            token_id for token_id in non_empty if page.tokens[token_id].tag == tag
        ]
        if len(matches) == 1 and page.tokens[matches[0]].count == 1:
            return matches[0]
    return slot


def _collect_subtree(page: Page, root_id: int) -> set[int]:
    subtree_ids = {root_id}
    for token_id, token in page.tokens.items():
        if token.parent in subtree_ids:
            subtree_ids.add(token_id)
    return subtree_ids
