"""Extract the main text of web pages by inferring a template for each host.

Tokens that a template emits together occur equally often on every page, so they share an occurrence
vector and form an equivalence class (Arasu and Garcia-Molina, "Extracting structured data from web
pages", 2003). The template consists of the frequent classes that are consistently ordered and
properly nested on every page. Its variable regions are slots, and the article is the container
whose slots hold the most prose across the host.

Occurrence vectors are represented by mergeable hashes, and class validity and slot sizes are
aggregates too. Every page contributes, but a task only needs a host's template in memory, never all
of its pages.

A layout, identified by the set of containers on a page, may be too rare to affect its host's
template. Such a layout is treated as a separate host.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import dropwhile
from math import sqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    avg,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    every,
    inline,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract,
    struct,
    when,
    xxhash64,
)

from travel_mart.llm.arrays import split_batches
from travel_mart.llm.frames import join_lookup, stored, text_or_empty
from travel_mart.llm.html_tokens import Block, Page

OUTLINE_COLUMNS = ("tokens", "distinct", "counts", "roles", "chars", "prose")
# Slots with a lower prose ratio are treated as boilerplate, such as menus.
MIN_PROSE_SHARE = 0.4
# Fraction of the maximum prose weight that a container after the headline needs to be the article.
MIN_WEIGHT_AFTER_HEADLINE = 0.4
# Keep template text as shared content if it has at least this many blocks and is most of the article.
SHARED_ARTICLE_BLOCKS = 3


def extract_main_text(
    pages: DataFrame, min_share: float = 0.1, min_pages: int = 4
) -> DataFrame:
    """Return ``page_id``, ``url`` and the ordered article ``blocks`` of each full ``html`` page.

    Character references are decoded and whitespace within a block is collapsed. A class is frequent
    if it occurs on at least ``min_share`` of the host's pages; text tokens must also occur on at
    least ``min_pages`` pages. Pages are deduplicated by prose for inference, so copies of an article
    are not mistaken for template text. A layout with at least ``min_pages`` pages but less than
    ``min_share`` of its host's pages gets a separate template.

    Null or empty HTML yields no blocks. Rows with no host in their ``url`` are grouped as one host,
    and a single-page host uses that page's statistics alone. Ties between containers go to the
    first. Every input row produces one output row, including duplicates and rows with a null id.
    Other columns are ignored.
    """
    html = make_valid_utf8(text_or_empty("html")).alias("html")
    pages = pages.select("page_id", "url", _host_hash().alias("host"), html)
    outlines = outline_pages(pages)
    rare_layouts = find_rare_layouts(outlines, min_share, min_pages)
    if not rare_layouts.isEmpty():
        rare_df = join_lookup(
            outlines.withColumn("layout", xxhash64("host", "layout")),
            rare_layouts,
            "layout",
        )
        rare_df = rare_df.filter("is_rare").withColumn("host", col("layout"))
        outlines = stored(outlines.unionByName(rare_df.drop("is_rare")))
        layout = xxhash64("host", arrow_udf(_hash_layouts, "long")("html"))
        host = when(col("is_rare"), col("layout")).otherwise(col("host"))
        pages = join_lookup(pages.withColumn("layout", layout), rare_layouts, "layout")
        pages = pages.select("page_id", "url", host.alias("host"), "html")
    templates = infer_templates(outlines.drop("layout"), min_share, min_pages)
    id_type = dict(pages.dtypes)["page_id"]
    return join_lookup(pages, templates, "host").mapInArrow(
        _extract_articles, f"page_id {id_type}, url string, blocks array<string>"
    )


def outline_pages(pages: DataFrame) -> DataFrame:
    """Return each page's outline and ``layout``, deduplicated by prose within each host."""
    array_fields = [f"`{name}` array<long>" for name in OUTLINE_COLUMNS]
    return stored(
        pages.select("host", "html")
        .mapInArrow(
            _extract_outlines,
            ", ".join(["host long, page long, layout long", *array_fields]),
        )
        .groupBy("host", "page")
        .agg(F.min(struct(*OUTLINE_COLUMNS, "layout")).alias("outline"))
        .select("host", "page", "outline.*")
    )


def find_rare_layouts(
    outlines: DataFrame, min_share: float, min_pages: int
) -> DataFrame:
    """Return host-layout hashes that reach ``min_pages`` but not the host's minimum support."""
    layout_counts = (
        outlines.groupBy("host", "layout").count().filter(col("count") >= min_pages)
    )
    rare_df = join_lookup(
        layout_counts, _compute_min_support(outlines, min_share), "host"
    ).filter("count < quorum")
    layout_key = xxhash64("host", "layout").alias("layout")
    return stored(rare_df.select(layout_key, lit(True).alias("is_rare")))


def infer_templates(outlines: DataFrame, min_share: float, min_pages: int) -> DataFrame:
    """Infer the valid token ``classes`` and the mean sizes of the ``slots`` for each ``host``.

    Only frequent classes and slots are kept, which bounds a template's size by the host's mean page
    size divided by ``min_share``.
    """
    min_support = _compute_min_support(outlines, min_share)
    is_frequent = col("support") >= col("quorum")

    is_text = col("token") % 2 == 1
    vectors = (
        outlines.select("host", "page", inline(arrays_zip("distinct", "counts")))
        .groupBy("host", col("distinct").alias("token"))
        .agg(
            count("*").alias("support"),
            bit_xor(xxhash64("page", "counts")).alias("vector"),
        )
    )
    classes = stored(
        join_lookup(
            vectors.filter(~is_text | (col("support") >= min_pages)),
            min_support,
            "host",
        )
        .filter(is_frequent)
        .groupBy("host", "vector")
        .agg(collect_list("token").alias("members"), every(is_text).alias("only_text"))
        # A class with no markup tokens is text shared between articles, not part of the template.
        .filter(~col("only_text"))
    )
    classes_agg = collect_list(struct("vector", "members")).alias("classes")
    candidates = stored(classes.groupBy("host").agg(classes_agg))
    valid_keys = (
        join_lookup(outlines.select("host", "tokens"), candidates, "host")
        .mapInArrow(_validate_classes, "host long, vector long, order long, sound long")
        .groupBy("host", "vector")
        .agg(
            ((F.min("sound") == 1) & (F.min("order") == F.max("order"))).alias("valid")
        )
        .filter("valid")
    )
    valid_classes = stored(
        classes.join(valid_keys, ["host", "vector"]).groupBy("host").agg(classes_agg)
    )
    slots = (
        join_lookup(outlines.drop("distinct", "counts"), valid_classes, "host")
        .mapInArrow(_compute_slot_sizes, "host long, slot long, chars long, prose long")
        .groupBy("host", "slot")
        .agg(
            count("*").alias("support"), *[avg(n).alias(n) for n in ("chars", "prose")]
        )
    )
    slots_agg = collect_list(struct("slot", "chars", "prose")).alias("slots")
    slots = (
        join_lookup(slots, min_support, "host")
        .filter(is_frequent)
        .groupBy("host")
        .agg(slots_agg)
    )
    return stored(slots.join(valid_classes, "host", "left"))


class Template:
    """A host's equivalence classes and slot sizes, indexed for matching against its pages."""

    def __init__(self, classes: list[dict] | None, slots: list[dict] | None = None):
        self.sizes = {entry["vector"]: len(entry["members"]) for entry in classes or ()}
        self.class_of = {
            t: entry["vector"] for entry in classes or () for t in entry["members"]
        }
        self.slots = {
            entry["slot"]: (entry["chars"], entry["prose"]) for entry in slots or ()
        }

    def walk(self, tokens: list[int]) -> tuple[list[int | None], set[int]]:
        """Match a page's tokens against the classes, tracking how they nest.

        Returns the gap of each text block and the classes that overlap an outer class without
        nesting in it. A gap is the latest token of the innermost enclosing class, or None for text
        that belongs to the template.
        """
        gaps, misnested = [], set()
        open_classes: dict[int, tuple[int, int]] = {}
        for token in tokens:
            vector = self.class_of.get(token)
            if token & 1:
                innermost = next(reversed(open_classes.values()), (0, 0))
                gaps.append(innermost[1] if vector is None else None)
            if vector is not None:
                n_seen = 1
                if vector in open_classes:
                    while (inner := open_classes.popitem())[0] != vector:
                        misnested.add(inner[0])
                    n_seen += inner[1][0]
                if n_seen < self.sizes[vector] and vector not in misnested:
                    open_classes[vector] = n_seen, token
        return gaps, misnested

    def slots_of(self, tokens: list[int], roles: list[int]) -> list[int | None]:
        """Return each text block's slot, a hash of its gap and role, or None for template text."""
        gaps, _ = self.walk(tokens)
        return [
            None if gap is None else hash((gap, role)) for gap, role in zip(gaps, roles)
        ]

    def article(self, page: Page) -> list[str]:
        slots = self.slots_of(
            page.tokens, [block.element.role for block in page.blocks]
        )
        lengths = [len(b.text) for b in page.blocks]
        prose = [b.prose for b in page.blocks]
        sizes = {
            s: self.slots.get(s, totals)
            for s, totals in _sum_by_slot(slots, lengths, prose).items()
        }
        prose_by_slot = {
            s: size[1]
            for s, size in sizes.items()
            if size[1] >= MIN_PROSE_SHARE * size[0]
        }
        candidates = [
            (slot, block)
            for slot, block in zip(slots, page.blocks, strict=True)
            if slot in prose_by_slot and (block.prose or not block.element.furniture)
        ]
        if not candidates:
            return []
        weights = Counter()
        token_counts = Counter(page.tokens)
        for slot, container in {
            s: block.element.container for s, block in candidates
        }.items():
            # Downweight repeated containers, such as comments, relative to one of the same total size.
            weights[container] += prose_by_slot[slot] / sqrt(
                token_counts[container] or 1
            )

        blocks = [block for _, block in candidates]
        main_container = _find_main_container(blocks, weights)
        subtree = {main_container}
        for container, parent in page.outer.items():
            if parent in subtree:
                subtree.add(container)
        article = [block for block in blocks if block.element.container in subtree]
        # Drop trailing nested containers, which hold comments, tags and the like, but keep tables.
        while (
            last := article[-1].element
        ).container != main_container and last.block not in ("td", "th"):
            article.pop()

        static_blocks = [
            b for slot, b in zip(slots, page.blocks) if slot is None and b.prose
        ]
        static_blocks = [
            block for block in static_blocks if block.element.container in subtree
        ]
        if len(static_blocks) >= SHARED_ARTICLE_BLOCKS and _prose_length(
            static_blocks
        ) > _prose_length(article):
            article = sorted(article + static_blocks)
        return [
            block.text for block in _find_preceding_headline(article, blocks) + article
        ]


def _find_main_container(blocks: list[Block], weights: Counter) -> int:
    """Select the container that holds the article.

    Prefer the article enclosing the headline, then the first container after the headline that
    meets the weight threshold, then the container with the highest weight.
    """
    top_container = max(weights, key=weights.get)
    from_headline = [
        b.element for b in dropwhile(lambda block: block.element.block != "h1", blocks)
    ]
    if from_headline and from_headline[0].in_article:
        return from_headline[0].container
    containers = (
        element.container for element in from_headline if element.block != "h1"
    )
    min_weight = MIN_WEIGHT_AFTER_HEADLINE * weights[top_container]
    return next(
        (container for container in containers if weights[container] >= min_weight),
        top_container,
    )


def _prose_length(blocks: list[Block]) -> int:
    return sum(block.prose for block in blocks)


def _find_preceding_headline(article: list[Block], blocks: list[Block]) -> list[Block]:
    """Return the last ``h1`` block before the article, unless the article already contains one."""
    if not article or any(block.element.block == "h1" for block in article):
        return []
    return [b for b in blocks if b.element.block == "h1" and b.at < article[0].at][-1:]


def _sum_by_slot(
    slots: list[int | None], chars: list[int], prose: list[int]
) -> dict[int, list[int]]:
    totals = defaultdict(lambda: [0, 0])
    for slot, block_chars, block_prose in zip(slots, chars, prose, strict=True):
        if slot is not None:
            totals[slot][0] += block_chars
            totals[slot][1] += block_prose
    return totals


def _host_hash() -> Column:
    hostname = regexp_extract("url", r"^(?:[^/]*//)?(?:[^/@]*@)?([^/:?#]*)", 1)
    return xxhash64(coalesce(lower(hostname), lit("")))


def _compute_min_support(outlines: DataFrame, min_share: float) -> DataFrame:
    return stored(
        outlines.groupBy("host").agg((count("*") * min_share).alias("quorum"))
    )


def _hash_layout(page: Page) -> int:
    return hash(tuple(sorted(page.outer)))


def _hash_layouts(htmls: pa.Array) -> pa.Array:
    return pa.array([_hash_layout(Page(html.as_py())) for html in htmls], pa.int64())


def _iter_templates(batch: pa.RecordBatch) -> Iterator[tuple[int, Template]]:
    """Yield each row's host and template, deserializing each template only once per batch."""
    template_columns = batch.select(
        [name for name in ("classes", "slots") if name in batch.schema.names]
    )
    cache: dict[int, Template] = {}
    for row, host in enumerate(batch["host"].to_pylist()):
        if host not in cache:
            cache[host] = Template(**template_columns[row : row + 1].to_pylist()[0])
        yield host, cache[host]


def _iter_lists(column: pa.Array) -> Iterator[list[int]]:
    return (values.tolist() for values in column.to_numpy(zero_copy_only=False))


def _to_record_batch(
    rows: list[tuple], int_cols: list[str], list_cols: tuple[str, ...] = ()
) -> pa.RecordBatch:
    fields = [(name, pa.int64()) for name in int_cols] + [
        (n, pa.list_(pa.int64())) for n in list_cols
    ]
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(fields)))


def _extract_outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def build_outline(host: int, page: Page) -> tuple:
        counts, blocks = Counter(page.tokens), page.blocks
        return (
            host,
            hash(tuple(page.tokens[block.at] for block in blocks if block.prose)),
            _hash_layout(page),
            *(page.tokens, list(counts), list(counts.values())),
            *([b.element.role for b in blocks], [len(b.text) for b in blocks]),
            [block.prose for block in blocks],
        )

    for batch in split_batches(batches, "html"):
        rows = map(
            build_outline,
            batch["host"].to_pylist(),
            map(Page, batch["html"].to_pylist()),
        )
        yield _to_record_batch(list(rows), ["host", "page", "layout"], OUTLINE_COLUMNS)


def _validate_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each class's token order per page, and whether it repeats in full and nests properly."""
    for batch in batches:
        rows = []
        for (host, template), tokens in zip(
            _iter_templates(batch), _iter_lists(batch["tokens"])
        ):
            _, misnested = template.walk(tokens)
            sequences = defaultdict(list)
            for token in filter(template.class_of.__contains__, tokens):
                sequences[template.class_of[token]].append(token)
            for vector, sequence in sequences.items():
                order = sequence[: template.sizes[vector]]
                is_periodic = sequence == order * (len(sequence) // len(order))
                is_valid = is_periodic and vector not in misnested
                rows.append((host, vector, hash(tuple(order)), int(is_valid)))
        yield _to_record_batch(rows, ["host", "vector", "order", "sound"])


def _compute_slot_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        columns = [
            _iter_lists(batch[name]) for name in ("tokens", "roles", "chars", "prose")
        ]
        for (host, template), tokens, roles, chars, prose in zip(
            _iter_templates(batch), *columns
        ):
            totals = _sum_by_slot(template.slots_of(tokens, roles), chars, prose)
            rows += [(host, slot, *sizes) for slot, sizes in totals.items()]
        yield _to_record_batch(rows, ["host", "slot", "chars", "prose"])


def _extract_articles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = (Page(html.as_py()) for html in batch["html"])
        articles = (
            t.article(page)
            for (_, t), page in zip(_iter_templates(batch), pages, strict=True)
        )
        for chunk in split_batches([batch], "html"):
            blocks = pa.array(
                [next(articles) for _ in range(len(chunk))], pa.list_(pa.string())
            )
            yield chunk.select(["page_id", "url"]).append_column("blocks", blocks)
