"""Extract the main text of web pages by inferring a template per host and layout from equivalence classes.

Follows Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages" (2003). A token's occurrence
vector holds its count in each page of a layout. Tokens with the same vector form an equivalence class, and
a frequent class is assumed to come from one part of the template. A class is valid if its tokens are
consistently ordered and it nests properly with the other classes. The gaps between the tokens of valid classes
are the template's slots, which hold page-specific text. The slot with the most prose across all pages is taken
as the article, even on a page whose article is shorter than its comments.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    lit,
    map_from_entries,
    min_by,
    posexplode,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from smeltery.llm.batches import limit_batch_bytes
from smeltery.llm.corpus import materialize_for_join
from smeltery.llm.expressions import url_host
from smeltery.llm.html_pages import PARAGRAPH_TAGS, Block, Page
from smeltery.operators.joins import lookup
from smeltery.sources.scratch import materialize

INT64_LIST = pa.list_(pa.int64())
OUTLINE_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "layouts": INT64_LIST,
        "tokens": INT64_LIST,
        "counts": pa.map_(pa.int64(), pa.int64()),
        "blocks": pa.list_(INT64_LIST),
    }
)
USAGE_METRICS = ("pages", "containers", "chars", "link_chars")
SLOT_USAGE_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        **dict.fromkeys(("layout", "slot", *USAGE_METRICS), pa.int64()),
    }
)
TEMPLATE_KEY = ("host", "layout")
# Catch-all layout that matches every page of a host.
ANY_LAYOUT = 0
# Maximum branching depth of a page's frame (its outer tag paths). Deeper elements vary with the content.
FRAME_FORKS = 2
HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")


def infer_templates(
    pages: DataFrame, min_pages: int = 3, min_support: float = 0.2
) -> DataFrame:
    """Infer a template for each host and layout from all matching rows of ``pages`` (``url``, ``html``).

    Covers each of the :func:`layouts` with at least ``min_pages`` distinct pages, regardless of host size. A class
    or slot must occur in at least ``min_pages`` pages and a ``min_support`` fraction of the layout's pages, which
    also caps a template at the size of ``1 / min_support`` average pages. Returns ``host``, ``layout``, ``classes``
    (token to equivalence class) and ``slots`` (slot to its ``USAGE_METRICS``). No stage collects all of a host's
    pages in one place: each occurrence vector is reduced to a hash that is aggregated like a count.
    """
    host_pages = pages.select(url_host(col("url")).alias("host"), "html").dropna()
    outlines = host_pages.mapInArrow(
        _extract_outlines, from_arrow_schema(OUTLINE_SCHEMA)
    )
    outlines = outlines.withColumn(
        "page", xxhash64("tokens", "layouts")
    ).dropDuplicates(["host", "page"])
    outlines = (
        materialize(outlines)
        .select("*", posexplode("layouts").alias("level", "layout"))
        .drop("layouts")
    )
    layout_sizes = outlines.groupBy(*TEMPLATE_KEY, "level").agg(
        count("*").alias("pages"), bit_xor("page").alias("vector")
    )
    # Deduplicate layouts that cover the same pages, keeping the broadest, since their templates would be identical.
    by_page_set = layout_sizes.where(col("pages") >= min_pages).groupBy(
        "host", "vector"
    )
    cutoff = greatest(F.max("pages") * min_support, lit(min_pages))
    cutoffs = materialize_for_join(
        by_page_set.agg(
            min_by("layout", "level").alias("layout"), cutoff.alias("needed")
        ).drop("vector")
    )
    outlines = outlines.join(cutoffs, list(TEMPLATE_KEY), "left_semi")

    def filter_frequent(counts_df: DataFrame) -> DataFrame:
        return lookup(
            counts_df.where(col("pages") >= min_pages), cutoffs, *TEMPLATE_KEY
        ).where("pages >= needed")

    vectors = (
        outlines.select(
            *TEMPLATE_KEY, "page", explode("counts").alias("token", "times")
        )
        .groupBy(*TEMPLATE_KEY, "token")
        .agg(
            count("*").alias("pages"),
            bit_xor(xxhash64("page", "times")).alias("vector"),
        )
    )
    # Require a markup token in each class: text that merely co-occurs, such as a quoted passage, is not template.
    members = (
        filter_frequent(vectors)
        .groupBy(*TEMPLATE_KEY, "vector")
        .agg(collect_list("token").alias("tokens"))
    )
    members = members.where("exists(tokens, token -> token % 2 = 0)").withColumn(
        "token", explode("tokens")
    )
    class_map = map_from_entries(collect_list(struct("token", "vector")))
    classes = materialize_for_join(
        members.groupBy(*TEMPLATE_KEY).agg(class_map.alias("classes")), "size(classes)"
    )

    outlines_with_classes = outlines.select(*TEMPLATE_KEY, "tokens", "blocks").join(
        classes, list(TEMPLATE_KEY)
    )
    page_usage = outlines_with_classes.mapInArrow(
        _compute_slot_usage, from_arrow_schema(SLOT_USAGE_SCHEMA)
    )
    usage = page_usage.groupBy(*TEMPLATE_KEY, "slot").agg(
        *(F.sum(metric).alias(metric) for metric in USAGE_METRICS)
    )
    slot_map = map_from_entries(collect_list(struct("slot", array(*USAGE_METRICS))))
    return (
        filter_frequent(usage)
        .groupBy(*TEMPLATE_KEY)
        .agg(slot_map.alias("slots"))
        .join(classes, list(TEMPLATE_KEY))
    )


def extract_main_text(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Replace the ``html`` column of ``pages`` (``url``, ``html``) with the extracted article as ``text``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with
    newlines. Template text, link-heavy slots and hidden text are dropped, as are elements whose tag or name
    marks them as boilerplate, such as menus, ads and comments.

    Each page uses the most specific of its :func:`layouts` that has a template. A page with no matching template,
    such as one without a URL, is scored on its own metrics alone. A null or empty page, or one without an
    article, yields an empty string. Duplicate rows and additional columns are preserved.
    """

    @arrow_udf("array<bigint>")
    def compute_layouts(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [layouts(Page(html.as_py())) if html.is_valid else None for html in htmls],
            INT64_LIST,
        )

    @arrow_udf("string")
    def extract_article(
        htmls: pa.Array, classes: pa.Array, slots: pa.Array
    ) -> pa.Array:
        rows = (
            (value.as_py() for value in row)
            for row in zip(htmls, classes, slots, strict=True)
        )
        texts = [
            extract_page_text(
                Page(html or ""), dict(class_map or ()), dict(usage or ())
            )
            for html, class_map, usage in rows
        ]
        return pa.array(texts, pa.string())

    host_pages = pages.drop("text").select(
        struct("*").alias("page"), url_host(col("url")).alias("host")
    )
    templates = materialize_for_join(templates, "size(classes) + size(slots)")
    specific_layouts = materialize_for_join(
        templates.where(col("layout") != ANY_LAYOUT).select(*TEMPLATE_KEY)
    )
    host_pages = host_pages.withColumn("layout", lit(ANY_LAYOUT).cast("long"))
    if not specific_layouts.isEmpty():
        layout_lookup = specific_layouts.selectExpr(
            "host", "layout AS wanted", "layout AS found"
        )
        host_pages = host_pages.withColumn("layouts", compute_layouts("page.html"))
        for level in (1, 2):
            host_pages = lookup(
                host_pages.withColumn("wanted", get("layouts", level)),
                layout_lookup,
                "host",
                "wanted",
            )
            host_pages = host_pages.withColumn(
                "layout", coalesce("found", "layout")
            ).drop("found")
    pages_with_templates = lookup(host_pages, templates, *TEMPLATE_KEY)
    return pages_with_templates.select(
        "page.*", extract_article("page.html", "classes", "slots").alias("text")
    ).drop("html")


def layouts(page: Page) -> list[int]:
    """Return a page's layout ids from least to most specific: catch-all, headline path, headline path plus frame.

    The frame is the set of outer tag paths. Single-child wrappers do not add to its depth, and boilerplate and
    article contents are excluded.
    """
    elements = [
        element
        for element in page.elements[1:]
        if not element.marks and element.tag != "head"
    ]
    headline = min(
        (el for el in elements if el.tag in HEADING_TAGS),
        key=lambda el: el.tag,
        default=page.elements[0],
    )
    prose_containers = {
        el.container
        for el in elements
        if el.tag == "p" and el.container.tag not in ("", "html", "body")
    }
    candidates = [
        el
        for el in elements
        if not (
            el.tag in PARAGRAPH_TAGS
            or el.parent.article
            or el.parent in prose_containers
        )
    ]
    child_counts = Counter(el.parent for el in candidates)
    branch_depths = {page.elements[0]: 0}
    for el in candidates:
        if branch_depths.get(el.parent, FRAME_FORKS) < FRAME_FORKS:
            branch_depths[el] = branch_depths[el.parent] + (child_counts[el.parent] > 1)
    return [
        ANY_LAYOUT,
        headline.role,
        hash((headline.role, *sorted({el.role for el in branch_depths}))),
    ]


def assign_token_slots(
    tokens: list[int], classes: Mapping[int, int]
) -> list[tuple[int, bool]]:
    """Return each token's slot id and whether the token belongs to a valid equivalence class.

    A class is ordered if its tokens appear as repetitions of a single sequence. If two classes overlap without
    nesting, the smaller is discarded. A slot id encodes the token order of, and position within, every enclosing
    class, so pages share a slot only if they agree on all of these.
    """
    sequences = defaultdict(list)
    for token in filter(classes.__contains__, tokens):
        sequences[classes[token]].append(token)
    orders = (
        (tuple(dict.fromkeys(sequence)), tuple(sequence))
        for sequence in sequences.values()
    )
    valid_orders = {
        order
        for order, sequence in orders
        if sequence == order * (len(sequence) // len(order))
    }
    while True:
        token_positions = {
            token: (order, position)
            for order in valid_orders
            for position, token in enumerate(order)
        }
        stack, slots = [((), 0)], []
        for token in tokens:
            order, position = token_positions.get(token, (None, None))
            if position == 0:
                stack.append((order, hash((stack[-1][1], order))))
            elif order is stack[-1][0]:
                stack[-1] = order, stack[-1][1] + 1
            elif order:
                valid_orders.remove(min(stack[-1][0], order, key=len))
                break
            slots.append((stack[-1][1], bool(order)))
            if order and position == len(order) - 1:
                stack.pop()
        else:
            return slots


def extract_page_text(
    page: Page, classes: Mapping[int, int], slots: Mapping[int, list[int]]
) -> str:
    """Return the headline and the text of the article (or else the container) enclosing the highest-scoring slot."""
    blocks = _get_content_blocks(page)
    block_slots, page_usage = _assign_block_slots(
        page.tokens, map(_get_block_metrics, blocks), classes
    )
    usage = {**page_usage, **slots}
    static_slots = {
        slot for slot, is_static in block_slots if is_static and slot in slots
    }
    candidates = [
        (block, slot)
        for block, (slot, _) in zip(blocks, block_slots, strict=True)
        if slot not in static_slots
    ]
    # Fall back to <article> blocks: an article repeated on every page of a host looks like template text.
    candidates = candidates or [
        (block, slot)
        for block, (slot, _) in zip(blocks, block_slots, strict=True)
        if block.element.article
    ]
    if not candidates:
        return ""

    def score_slot(slot: int) -> float:
        """Return non-link characters per page, penalizing text spread over many containers, such as comments."""
        pages, containers, chars, link_chars = usage[slot]
        return (chars - link_chars) / math.sqrt(pages * containers)

    def is_link_heavy(slot: int) -> bool:
        _, _, chars, link_chars = usage[slot]
        return 2 * link_chars > chars and (slot != best_slot or link_chars == chars)

    best_block, best_slot = max(
        candidates, key=lambda candidate: score_slot(candidate[1])
    )
    content_roles = {(best_block.element.article or best_block.element.container).role}
    for element in page.elements[1:]:
        if element.parent.role in content_roles:
            content_roles.add(element.role)
    selected = {
        block
        for block, slot in candidates
        if block.element.role in content_roles and not is_link_heavy(slot)
    }
    selected.update(
        [
            block
            for block, _ in candidates
            if block.element.tag == "h1" and block.place < best_block.place
        ][-1:]
    )
    return "\n".join(block.text for block in blocks if block in selected)


def _get_content_blocks(page: Page) -> list[Block]:
    return [block for block in page.blocks if not block.element.marks]


def _get_block_metrics(block: Block) -> tuple[int, ...]:
    container = block.element.container
    return (
        block.place,
        container.role,
        container.place,
        len(block.text),
        block.link_chars,
    )


def _assign_block_slots(
    tokens: list[int],
    block_metrics: Iterable[tuple[int, ...]],
    classes: Mapping[int, int],
) -> tuple[list[tuple[int, bool]], dict[int, list[int]]]:
    """Return each block's slot and whether it is static template text, plus the page's ``USAGE_METRICS`` per slot.

    Containers with different roles get different slots, so a page is segmented even without a template.
    """
    token_slots = assign_token_slots(tokens, classes)
    block_slots = []
    containers = defaultdict(set)
    chars = Counter()
    link_chars = Counter()
    for position, role, container, length, link_length in block_metrics:
        slot = hash((*token_slots[position], role))
        block_slots.append((slot, token_slots[position][1]))
        containers[slot].add(container)
        chars[slot] += length
        link_chars[slot] += link_length
    return block_slots, {
        slot: [1, len(containers[slot]), chars[slot], link_chars[slot]]
        for slot in chars
    }


def _extract_outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract each page's layouts, tokens and block metrics for template inference, omitting the text itself."""
    for batch in limit_batch_bytes(batches, "html"):
        outlines = []
        for row in batch.to_pylist():
            page = Page(row["html"])
            block_metrics = list(map(_get_block_metrics, _get_content_blocks(page)))
            outline = (
                row["host"],
                layouts(page),
                page.tokens,
                Counter(page.tokens),
                block_metrics,
            )
            outlines.append(dict(zip(OUTLINE_SCHEMA.names, outline, strict=True)))
        yield pa.RecordBatch.from_pylist(outlines, OUTLINE_SCHEMA)


def _compute_slot_usage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        usage_rows = []
        for outline in batch.to_struct_array():
            row = outline.as_py()
            for slot, usage in _assign_block_slots(
                row["tokens"], row["blocks"], dict(row["classes"])
            )[1].items():
                usage_rows.append(
                    dict(
                        zip(
                            SLOT_USAGE_SCHEMA.names,
                            (row["host"], row["layout"], slot, *usage),
                            strict=True,
                        )
                    )
                )
        yield pa.RecordBatch.from_pylist(usage_rows, SLOT_USAGE_SCHEMA)
