"""Extract the main text of web pages using site style trees (Yi, Liu and Li 2003).

The DOMs of a host's pages are merged into one tree, where elements with the same path map to one node. A node's
*presentation* is its sequence of children and its *content* is its own text. The entropy of each across pages gives
the effective number of variants, which is scaled to an importance from 0 (a single variant) to 1 (one per page).
Template content repeats, even if it rotates among a few texts, while articles don't, so low-importance branches
are removed from each page. Text that is unique to one page at a given node is always treated as important.

The tree is stored as a table with one row per node and built by aggregating on node keys, so no task holds a whole
site. Entropy alone is not enough: reader comments differ on every page, and a host may have only one page. Elements
that the page's own markup identifies as boilerplate are therefore removed as well.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh32_intdigest

from riskladder.errors import require
from riskladder.functions.frames import aggregate
from riskladder.llm.batches import iter_text_blocks
from riskladder.llm.corpus import text_or_empty
from riskladder.llm.dom import HEADING_TAGS, Element, Page, parse
from riskladder.llm.staging import scratch, materialize
from riskladder.session import ship_package

# A node's children are weighted by ATTENUATION ** n_variants in its importance: more presentations, less weight.
ATTENUATION = 0.9
MAX_LINK_DENSITY = 0.7
PROSE_TAGS = HEADING_TAGS | {"p", "li", "dt", "dd", "pre", "blockquote", "figcaption"}

_HOST_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*://|//)?(?:[^/?#@]*@)?([^/:?#\s]*)"
_OCCURRENCE_TYPES = {
    "node": pa.int64(),
    "is_content": pa.bool_(),
    "variant": pa.int32(),
}
_OCCURRENCES_SCHEMA = "page long, edition long, sightings array<struct<node: long, is_content: boolean, variant: int>>"


@dataclass(frozen=True)
class ExtractionSettings:
    """Settings for main text extraction.

    A node is scored only if it occurs in at least ``min_pages`` distinct pages. If ``use_markup`` is false, only
    the style tree is used.
    """

    min_importance: float = 0.75
    min_pages: int = 3
    use_markup: bool = True

    def __post_init__(self) -> None:
        require(self.min_pages >= 2, "entropy needs at least two pages")


def extract_main_text(
    pages: DataFrame, settings: ExtractionSettings = ExtractionSettings()
) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` and ``n_template_chars`` (removed by the style tree) per page.

    Character references are decoded and whitespace is collapsed to single spaces. Null, empty and textless pages
    yield an empty string. Pages without a host have no style tree. Duplicate pages count once in the tree. If the
    tree finds nothing important in a page, extraction falls back to the page's markup.
    """
    ship_package(pages.sparkSession)
    host = F.lower(F.regexp_extract(text_or_empty("url"), _HOST_PATTERN, 1))
    with_host = pages.select(
        "page_id",
        "url",
        host.alias("host"),
        text_or_empty("html").cast("binary").alias("text"),
    )
    keyed = with_host.withColumn("page", F.xxhash64("host", "text"))
    parsed = (
        keyed.filter("host != ''")
        .select("page", "host", "text")
        .mapInArrow(_emit_node_occurrences, _OCCURRENCES_SCHEMA)
    )
    with scratch(
        parsed.selectExpr("page", "edition", "inline(sightings)")
    ) as occurrences:
        candidates = _find_template_candidates(occurrences, settings).hint("merge")
        matched = occurrences.select("page", "node", "variant").join(
            candidates, ["node", "variant"]
        )
        node_scores = materialize(
            aggregate(
                matched,
                ["page"],
                "collect_set(struct(node, importance, n_variants)) AS nodes",
            )
        )

    @F.arrow_udf("text string, n_template_chars long")
    def extract(hosts: pa.Array, htmls: pa.Array, nodes: pa.Array) -> pa.Array:
        return _extract_texts(settings, hosts, htmls, nodes)

    # Compress the HTML before its only shuffle, which accounts for most of this operator's shuffle volume.
    compressed = keyed.withColumn("text", F.arrow_udf(_compress_html, "binary")("text"))
    scored = compressed.join(node_scores.hint("merge"), "page", "left")
    return scored.withColumn("main", extract("host", "text", "nodes")).select(
        "page_id", "url", "main.*"
    )


def build_style_tree(variants: DataFrame) -> DataFrame:
    """Aggregate per-variant page counts ``n`` into ``n_pages``, ``n_variants`` and ``importance`` per ``node``."""
    entropy = "ln(sum(n)) - sum(n * ln(n)) / sum(n)"
    importance = f"round(try_divide(expm1({entropy}), sum(n) - 1), 9) AS importance"
    return aggregate(
        variants,
        ["node", "is_content"],
        "sum(n) AS n_pages",
        "count(*) AS n_variants",
        importance,
    )


def _find_template_candidates(
    occurrences: DataFrame, settings: ExtractionSettings
) -> DataFrame:
    """Return all presentation variants of scored nodes and the repeated content variants of low-importance nodes."""
    deduplicated = aggregate(
        occurrences, ["node", "is_content", "edition"], "min(variant) AS variant"
    )
    with scratch(
        aggregate(deduplicated, ["node", "is_content", "variant"], "count(*) AS n")
    ) as variants:
        scored = build_style_tree(variants).filter(f"n_pages >= {settings.min_pages}")
        nodes = materialize(
            scored.filter(
                f"NOT is_content OR importance < {settings.min_importance}"
            ).drop("is_content")
        )
        return materialize(
            variants.filter("n > 1 OR NOT is_content").join(nodes, "node")
        )


def find_template_branches(
    page: Page,
    host: str,
    node_scores: dict[int, tuple[float, int]],
    min_importance: float,
) -> set[Element]:
    """Return the elements whose entire subtree has low importance.

    ``node_scores`` maps each node key to its importance and variant count.
    """
    keys = _compute_node_keys(page, host)
    composite_scores = {}
    for element, key in reversed(keys.items()):
        scores = [
            composite_scores.get(child, 1.0)
            for child in element.children
            if child in keys
        ]
        scores += [node_scores.get(key + 1, (1.0, 1))[0]] if element.own_text else []
        if max(scores) < min_importance:
            presentation_score, n_variants = node_scores.get(key, (0.0, 0))
            weight = ATTENUATION**n_variants
            composite_scores[element] = (
                1 - weight
            ) * presentation_score + weight * sum(scores) / len(scores)
    unimportant = {
        element
        for element, importance in composite_scores.items()
        if importance < min_importance
    }
    root = page.elements[0]
    if all(element in unimportant for element in keys if element.own_text):
        return set()

    # Articles can share paragraphs too, so plain prose is removed only with its enclosing branch, and inside an
    # article only named elements are removed.
    bodies = {
        element.parent
        for element in keys
        if element.tag == "p" and element not in unimportant
    } - {root}
    in_article = _with_descendants(
        page, bodies | {element for element in keys if element.tag == "article"}
    )
    return {
        element
        for element in unimportant
        - _with_ancestors({element for element in keys if element.tag == "article"})
        if element.name
        or element.parent is root
        or not (element.tag in PROSE_TAGS or element in in_article)
    }


def select_article_by_markup(page: Page, candidates: set[Element]) -> set[Element]:
    """Select the article's elements from ``candidates`` using the markup, excluding boilerplate and link lists."""
    n_chars = Counter()
    n_link_chars = Counter()
    menus = set()
    candidates = candidates - _find_boilerplate(page)
    by_tag = {
        tag: {element for element in candidates if element.tag == tag}
        for tag in ("article", "main")
    }
    in_article = _with_descendants(page, by_tag["article"]) & candidates
    for element in reversed(page.elements[1:]):
        if element in candidates:
            total = n_chars[element] + element.n_chars
            linked = n_link_chars[element] + element.n_link_chars
            if (
                linked > MAX_LINK_DENSITY * total
                and element.tag not in PROSE_TAGS
                and element not in in_article
            ):
                menus.add(element)
            else:
                n_chars[element.parent] += total
                n_link_chars[element.parent] += 0 if element in in_article else linked
    candidates -= _with_descendants(page, menus)

    has_title = any(element.tag == "h1" for element in in_article)
    if _count_chars(in_article) and (
        has_title or 2 * _count_chars(in_article) >= _count_chars(candidates)
    ):
        return in_article
    in_main = _with_descendants(page, by_tag["main"]) & candidates
    return (
        in_main
        if _count_chars(in_main)
        else _narrow_to_title_container(page, candidates, n_chars)
    )


def _narrow_to_title_container(
    page: Page, candidates: set[Element], n_descendant_chars: Counter
) -> set[Element]:
    """Narrow ``candidates`` to the closest ancestor of the only ``h1`` that contains most of the text.

    Ancestors that have a sibling with the same tag and name are skipped, as they are one section of several.
    """
    titles = [element for element in candidates if element.tag == "h1"]
    n_chars = _count_chars(candidates)
    element = titles[0].parent if len(titles) == 1 else page.elements[0]
    while element.parent:
        n_matching = sum(
            (other.tag, other.name) == (element.tag, element.name)
            for other in element.parent.children
        )
        n_body_chars = n_descendant_chars[element] + element.n_chars - titles[0].n_chars
        if n_matching == 1 and 2 * n_body_chars > n_chars:
            return _with_descendants(page, {element}) & candidates
        element = element.parent
    return candidates


def _find_boilerplate(page: Page) -> set[Element]:
    """Return elements marked as boilerplate, except wrappers around most of the page and article header headings."""
    n_chars = Counter()
    for element in reversed(page.elements):
        n_chars[element] += element.n_chars
        n_chars[element.parent] += n_chars[element]
    main_containers = _with_ancestors(
        {element for element in page.elements if element.tag in ("h1", "main")}
    )
    wrappers = main_containers & _with_ancestors(
        {element for element in page.elements if element.tag == "p"}
    )
    boilerplate = {
        element
        for element in page.elements
        if element.is_furniture
        and not (
            element in wrappers
            and element.tag != "header"
            and 2 * n_chars[element] > n_chars[None]
        )
    }
    headers = {
        element
        for element in boilerplate
        if element.parent.tag == "article" and "header" in element.tag + element.name
    }
    bylines = {
        element
        for element in _with_descendants(page, headers)
        if element.tag not in HEADING_TAGS
    }
    return _with_descendants(page, boilerplate - headers) | bylines


def _compute_node_keys(page: Page, host: str) -> dict[Element, int]:
    """Map each element containing text to an even key hashed from its path. ``key + 1`` identifies its content."""
    with_text = _with_ancestors(
        {element for element in page.elements if element.own_text}
    )
    keys, path_counts = {}, Counter()
    for element in filter(with_text.__contains__, page.elements):
        path = f"{keys.get(element.parent, host)} {element.tag} {element.name}"
        path_counts[path] += 1
        keys[element] = xxh3_64_intdigest(path.encode(), path_counts[path]) >> 2 << 1
    return keys


def _emit_node_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each page's variant at each of its nodes. Pages that differ only in boilerplate share an ``edition``."""
    for block in iter_text_blocks(batches):
        article_hashes, occurrences = [], []
        for host, html in zip(block["host"].to_pylist(), block["text"].to_pylist()):
            page = parse(html.decode(errors="replace"))
            keys = _compute_node_keys(page, host)
            boilerplate = _with_descendants(
                page, {element for element in keys if element.is_furniture}
            )
            content_hashes = {
                element: _hash_parts(element.own_text)
                for element in keys
                if element.own_text
            }
            layout_hashes = {
                element: _hash_parts(
                    [child.tag + child.name for child in element.children]
                )
                for element in keys
                if element.children
            }
            article = [
                digest
                for element, digest in content_hashes.items()
                if element not in boilerplate
            ]
            article_hashes.append(xxh3_64_intdigest(repr(article).encode()) >> 1)
            occurrences.append(
                [
                    (keys[element] + 1, True, digest)
                    for element, digest in content_hashes.items()
                ]
                + [
                    (keys[element], False, digest)
                    for element, digest in layout_hashes.items()
                ]
            )
        columns = [
            block["page"],
            pa.array(article_hashes),
            pa.array(occurrences, pa.list_(pa.struct(_OCCURRENCE_TYPES))),
        ]
        yield pa.record_batch(columns, ["page", "edition", "sightings"])


def _compress_html(htmls: pa.Array) -> pa.Array:
    return pa.array(
        map(zstandard.ZstdCompressor().compress, htmls.to_pylist()), pa.binary()
    )


def _extract_texts(
    settings: ExtractionSettings,
    hosts: pa.Array,
    htmls: pa.Array,
    node_scores: pa.Array,
) -> pa.Array:
    decompress = zstandard.ZstdDecompressor().decompress
    results = []
    keys, importances, variant_counts = (
        column.to_numpy().tolist() for column in node_scores.flatten().flatten()
    )
    nodes = zip(keys, zip(importances, variant_counts))
    for host, html, n_nodes in zip(
        hosts.to_pylist(), htmls.to_pylist(), node_scores.value_lengths().to_pylist()
    ):
        page = parse(decompress(html).decode(errors="replace"))
        branches = find_template_branches(
            page, host, dict(islice(nodes, n_nodes or 0)), settings.min_importance
        )
        template = _with_descendants(page, branches)
        content = set(page.elements) - template
        results.append(
            (
                page.text(
                    select_article_by_markup(page, content)
                    if settings.use_markup
                    else content
                ),
                _count_chars(template),
            )
        )
    return pa.array(
        results, pa.struct({"text": pa.string(), "n_template_chars": pa.int64()})
    )


def _hash_parts(parts: list[str]) -> int:
    return xxh32_intdigest("\0".join(parts).encode()) >> 1


def _count_chars(elements: set[Element]) -> int:
    return sum(element.n_chars for element in elements)


def _with_descendants(page: Page, elements: set[Element]) -> set[Element]:
    result = set(elements)
    for element in page.elements if result else ():
        if element.parent in result:
            result.add(element)
    return result


def _with_ancestors(elements: set[Element]) -> set[Element]:
    result = set()
    for element in elements:
        while element and element not in result:
            result.add(element)
            element = element.parent
    return result
