"""Main-text extraction from web pages using a site style tree (Yi, Liu and Li, 2003).

All pages of a host are merged into one tree whose nodes are element paths. Template content repeats
across pages, so a node's importance measures how much it varies: in presentation, by the entropy
of its child sequences, and in content, by the entropy of its phrases across pages. Each page is
reduced to its article, with low-importance branches pruned. Paragraphs have no fixed position in a
template, so they are modelled as leaves keyed by their text. Links have zero weight. Markup that
labels a region as article or boilerplate sets its prior odds, which are the only signal for a
single-page site.

The tree is built by aggregating hashes, so even a large host is distributed across all tasks.
Branches are selected once per distinct page outline.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh64_intdigest

from tallyhouse.llm.expressions import let, text_or_empty, url_host
from tallyhouse.llm.html_regions import HEADLINE, PROSE, Page
from tallyhouse.llm.main_branches import compute_region_keep_mask
from tallyhouse.llm.tasks import split_by_size
from tallyhouse.operators.skew import skew_join
from tallyhouse.sources.scratch import materialize, temporary

# Node observation types, stored in the ``kind`` column.
_STYLE, _PHRASE, _LEAF, _TEXT, _LINKS, _OUTLINE = range(6)

_REGION_FIELDS = {
    "node": pa.int64(),
    "parent": pa.int32(),
    "label": pa.string(),
    "role": pa.int8(),
    "odds": pa.float64(),
    "has_paragraphs": pa.bool_(),
}
_NODE_METRICS = ("importance", "size", "unlinked")
_BLOCK_TYPE = pa.struct({"region": pa.int32(), "leaf": pa.int64(), "text": pa.string()})
_OBSERVATION_TYPE = pa.struct(
    {
        "kind": pa.int8(),
        "node": pa.int64(),
        "feature": pa.int64(),
        "weight": pa.int64(),
        "regions": pa.list_(pa.struct(_REGION_FIELDS)),
    }
)
_PARSED_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "outline": pa.int64(),
        "blocks": pa.list_(_BLOCK_TYPE),
    }
)

_HTML_BYTES_PER_BATCH = 2 << 20
_PHRASE_DELIMITER_TABLE = bytes.maketrans(b"!?:;|", b".....")
# Weight of content, as opposed to presentation, in a node's importance.
_CONTENT_SHARE = 0.9
# Give constant text a small weight, to handle sites whose pages are all identical.
_MIN_IMPORTANCE = 0.01
# Pseudocount added to a node's page count when normalising entropy, since a few pages are weak
# evidence of a template.
_UNSEEN_PAGES = 4
# Only leaves below this importance are stored; the rest default to 1. This caps a node's stored
# leaves at twice its average leaf count per page.
_LISTED_IMPORTANCE = 0.5


def _hash(data: bytes, seed: int = 0) -> int:
    return xxh64_intdigest(data, seed) >> 1


def _get_region_rows(page: Page) -> list[tuple]:
    return list(map(attrgetter(*_REGION_FIELDS), page.regions))


def _hash_outline(page: Page) -> int:
    return _hash(repr(_get_region_rows(page)).encode())


def _iter_pages(batch: pa.RecordBatch) -> Iterator[Page]:
    return map(Page, batch["site"].to_pylist(), batch["html"].to_pylist())


def _iter_leaves(page: Page) -> Iterator[tuple[int, int, bytes]]:
    """Yield the containing node, leaf hash and normalised content of each block.

    Digits are stripped from the content because they vary within templates.
    """
    nodes: list[int] = []
    for region in page.regions:
        nodes.append(
            nodes[region.parent] if region.role in (PROSE, HEADLINE) else region.node
        )
    for index, text in page.blocks:
        content = text.encode().translate(_PHRASE_DELIMITER_TABLE, b"0123456789")
        # Keep the original text of mostly numeric blocks, where the digits are the content.
        content = content if 2 * len(content) > len(text) else text.encode()
        yield nodes[index], _hash(content, nodes[index]), content


def _iter_observations(page: Page) -> Iterator[tuple]:
    """Yield the page's leaves, then each region's style, text and link lengths, and phrases."""
    contents = defaultdict(list)
    text_lengths = Counter()
    leaves = set()
    for (index, text), (node, leaf, content) in zip(
        page.blocks, _iter_leaves(page), strict=True
    ):
        contents[index].append(content)
        text_lengths[index] += len(text)
        leaves.add((_LEAF, node, leaf, 1, None))
    yield from leaves
    for index, region in enumerate(page.regions):
        yield _STYLE, region.node, _hash(" ".join(region.style).encode()), 1, None
        for kind, num_chars in (
            (_TEXT, text_lengths[index]),
            (_LINKS, region.link_chars),
        ):
            if num_chars:
                yield kind, region.node, 0, num_chars, None
        for phrase in set(map(bytes.strip, b".".join(contents[index]).split(b"."))) - {
            b""
        }:
            yield _PHRASE, region.node, _hash(phrase), len(phrase), None


def _extract_observation_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_by_size(batches, "html", _HTML_BYTES_PER_BATCH):
        rows, page_by_outline = [], {}
        for page in _iter_pages(batch):
            rows += _iter_observations(page)
            page_by_outline[_hash_outline(page)] = page
        rows += (
            (_OUTLINE, 0, outline, 0, _get_region_rows(page))
            for outline, page in page_by_outline.items()
        )
        yield pa.RecordBatch.from_struct_array(pa.array(rows, _OBSERVATION_TYPE))


def _blocks(page: Page) -> list[tuple[int, int, str]]:
    blocks_with_leaves = zip(page.blocks, _iter_leaves(page), strict=True)
    return [(index, leaf, text) for (index, text), (_, leaf, _) in blocks_with_leaves]


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_by_size(batches, "html", _HTML_BYTES_PER_BATCH):
        outlines, blocks = zip(
            *((_hash_outline(p), _blocks(p)) for p in _iter_pages(batch)), strict=True
        )
        yield pa.record_batch(
            [batch["page_id"], batch["url"], outlines, blocks], schema=_PARSED_SCHEMA
        )


def _with_site(pages: DataFrame) -> DataFrame:
    html = F.make_valid_utf8(text_or_empty("html")).alias("html")
    return pages.select(
        F.col("page_id").cast("long"), "url", url_host("url").alias("site"), html
    )


def extract_observations(pages: DataFrame) -> DataFrame:
    """Extract each page's feature hashes and sizes for the nodes of its site's style tree."""
    return _with_site(pages).mapInArrow(
        _extract_observation_batches, from_arrow_schema(pa.schema(_OBSERVATION_TYPE))
    )


def style_tree(observations: DataFrame) -> DataFrame:
    """Compute ``importance``, mean ``size``, mean ``unlinked`` size and ``leaves`` per ``node``.

    A feature shared by n of a node's pages has entropy log(n) / log(pages). Node importance is
    1 minus the mean entropy of its phrases and styles. Leaf importance is 1 minus its entropy times
    the fraction of pages containing it, so a passage quoted by only some articles stays important.
    """

    def sum_for_kind(kind: int, value: Column) -> Column:
        return F.sum(F.when(F.col("kind") == kind, value).otherwise(0))

    def compute_diversity(kind: int) -> Column:
        mean_entropy = F.try_divide(
            sum_for_kind(kind, weight * entropy), sum_for_kind(kind, weight)
        )
        return 1 - F.coalesce(mean_entropy, F.lit(0))

    def clamp_importance(importance: Column) -> Column:
        return F.greatest(F.round(importance, 6), F.lit(_MIN_IMPORTANCE)).alias(
            "importance"
        )

    weight = F.col("weight")
    entropy = F.log("sharing") / F.log(F.col("pages") + _UNSEEN_PAGES)
    mean_size, mean_link_size = (
        sum_for_kind(kind, weight) / F.first("pages") for kind in (_TEXT, _LINKS)
    )
    leaf_importance = 1 - entropy * F.col("sharing") / F.col("pages")
    is_common_leaf = (F.col("kind") == _LEAF) & (leaf_importance < _LISTED_IMPORTANCE)
    leaf_entry = F.when(
        is_common_leaf, F.struct("feature", clamp_importance(leaf_importance))
    )
    styles = observations.where(F.col("kind") == _STYLE)
    features = (
        observations.where(F.col("kind") != _OUTLINE)
        .groupBy("node", "kind", "feature")
        .agg(F.count("*").alias("sharing"), F.sum("weight").alias("weight"))
        .withColumn(
            "feature", F.expr(f"if(kind = {_LEAF} AND sharing > 1, feature, NULL)")
        )
        .groupBy("node", "kind", "feature", "sharing")
        .agg(F.sum("weight").alias("weight"))
    )
    return (
        skew_join(
            features, styles.groupBy("node").agg(F.count("*").alias("pages")), ["node"]
        )
        .groupBy("node")
        .agg(
            clamp_importance(
                _CONTENT_SHARE * compute_diversity(_PHRASE)
                + (1 - _CONTENT_SHARE) * compute_diversity(_STYLE)
            ),
            mean_size.alias("size"),
            F.greatest(mean_size - mean_link_size, F.lit(0)).alias("unlinked"),
            F.collect_list(leaf_entry).alias("leaves"),
        )
    )


def _classify_regions(observations: DataFrame, threshold: float) -> DataFrame:
    """Return the region mask (``kept``) and leaf importance map (``leaves``) per ``outline``."""

    @F.arrow_udf("array<boolean>")
    def compute_keep_masks(outlines: pa.Array) -> pa.Array:
        masks = [
            compute_region_keep_mask(regions.as_py(), threshold) for regions in outlines
        ]
        return pa.array(masks, pa.list_(pa.bool_()))

    regions = (
        observations.where(F.col("kind") == _OUTLINE)
        .dropDuplicates(["feature"])
        .selectExpr("feature AS outline", "posexplode(regions) AS (index, region)")
        .select("outline", "index", "region.*")
    )
    branch = F.struct(
        *(name for name in _REGION_FIELDS if name != "node"), *_NODE_METRICS
    ).alias("branch")
    return (
        skew_join(regions, style_tree(observations), ["node"])
        .groupBy("outline")
        .agg(
            F.sort_array(F.collect_list(F.struct("index", branch))).alias("regions"),
            F.map_from_entries(F.flatten(F.collect_list("leaves"))).alias("leaves"),
        )
        .select("outline", compute_keep_masks("regions.branch").alias("kept"), "leaves")
    )


def _filter_boilerplate_blocks(blocks: Column, threshold: float) -> Column:
    """Keep blocks whose importance is at least ``threshold`` times the length-weighted mean."""

    def get_importance(block: Column) -> Column:
        return F.coalesce(F.col("leaves")[block["leaf"]], F.lit(1.0))

    def weighted_sum(value_fn: Callable[[Column], Column]) -> Column:
        weighted = F.transform(
            blocks, lambda block: value_fn(block) * F.octet_length(block["text"])
        )
        return F.aggregate(weighted, F.lit(0.0), lambda acc, x: acc + x)

    min_importance = threshold * F.try_divide(
        weighted_sum(get_importance), weighted_sum(lambda _: F.lit(1))
    )
    return let(
        min_importance,
        lambda cutoff: F.filter(blocks, lambda block: get_importance(block) >= cutoff),
    )


def extract_main_text(pages: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Return the ``page_id``, ``url`` and main ``text`` of each page.

    A branch or paragraph is dropped if nothing in it reaches ``threshold`` times the article's
    importance. This removes lines found in nearly all of a site's articles, but keeps those shared
    by only some. Character references are decoded, whitespace is collapsed to single spaces, and
    blocks are joined with spaces in document order.

    Pages are never truncated. Null or empty HTML produces empty text, and pages without a host are
    grouped as one site. Every input row, including duplicates and null ids, contributes to the
    statistics and produces one output row, so empty input returns an empty DataFrame. Extra columns
    are ignored.
    """
    with temporary(extract_observations(pages)) as (observations, _):
        classified_outlines = materialize(_classify_regions(observations, threshold))
    parsed_pages = _with_site(pages).mapInArrow(
        _parse_batches, from_arrow_schema(_PARSED_SCHEMA)
    )
    main_blocks = F.filter("blocks", lambda block: F.col("kept")[block["region"]])
    text = F.array_join(
        let(main_blocks, lambda blocks: _filter_boilerplate_blocks(blocks, threshold))[
            "text"
        ],
        " ",
    )
    return skew_join(parsed_pages, classified_outlines, ["outline"]).select(
        "page_id", "url", text.alias("text")
    )
