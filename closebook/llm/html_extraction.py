"""Extract the main text of web pages using wrapper induction over all pages of each site.

Pages are reduced to outlines before any shuffle. Each host's distinct layouts are aligned in
cohorts of bounded size, which only assigns a slot path to each block. Template blocks are then
identified from counts by host, slot and text across all pages. No task holds an entire host, and
the page text is re-read only at the end, to extract the selected blocks.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.llm.dom import parse
from closebook.llm.expressions import text_or_empty
from closebook.llm.tasks import map_texts, pickle_module_by_value
from closebook.llm.wrappers import (
    Outline,
    Region,
    SlotStats,
    align_layouts,
    block_texts,
    find_region,
    is_constant,
    is_rotating,
    outline,
)
from closebook.operators.joins import lookup_join
from closebook.runtime import materialize, materialize_steps

pickle_module_by_value(__name__)

COHORT_PAGES = 64
# Seed each cohort's wrapper with this many of the host's most frequent layouts, so that paths are
# consistent across cohorts.
SEED_LAYOUTS = 16

_HOST = r"://(?:[^/?#@]*@)?([^/?#]*)"
_LAYOUT_SCHEMA = "array<struct<parent: int, tag: string, names: array<string>>>"
_OUTLINE_SCHEMA = """struct<layout: string, skeleton: string,
    blocks: array<struct<branch: int, text: bigint, chars: int, link_chars: int,
        is_new_text: boolean, is_new_place: boolean>>,
    sentences: array<struct<branch: int, text: bigint, chars: int>>>"""
_REGION_SCHEMA = (
    "struct<story: int, blocks: array<struct<number: int, is_prose: boolean>>>"
)
_SUM_COLUMNS = ("n_places", "chars", "link_chars", "size", "recurring")


def extract_main_text(pages: DataFrame, cohort_pages: int = COHORT_PAGES) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and the main ``text`` extracted from its ``html``.

    The text consists of the article's blocks in document order, separated by blank lines. Within a
    block, character references are decoded and whitespace is collapsed. Null html and pages with
    only template content and boilerplate produce an empty string. A host with a single page has no
    template, so extraction relies only on markup and the amount of prose. Pages without a host are
    aligned together. Duplicate pages are counted once, but each receives the full text.

    Alignment uses one representative page per layout, in cohorts of about ``cohort_pages``.
    ``pages`` is read twice.
    """
    host = F.lower(F.regexp_extract(text_or_empty("url"), _HOST, 1))
    html = text_or_empty("html")
    page_key = _host_text_digest(host, html).alias("page")
    outlines = (
        pages.select(
            page_key,
            host.alias("host"),
            map_texts(html, lambda: _parse_outline, _OUTLINE_SCHEMA).alias("outline"),
        )
        .select("page", "host", "outline.*")
        .withColumn("signature", _host_text_digest(F.col("host"), F.col("layout")))
    )
    spark = pages.sparkSession
    content_blocks = materialize_steps(
        spark, lambda: _select_content_blocks(materialize(outlines), cohort_pages)
    )
    blocks = map_texts(html, lambda: _parse_block_texts, "array<string>")
    parsed = pages.select(
        "page_id", F.col("url").cast("string"), page_key, blocks.alias("blocks")
    )
    text = F.concat_ws(
        "\n\n", F.transform("kept", lambda index: F.col("blocks")[index])
    )
    return lookup_join(parsed, content_blocks, ["page"]).select(
        "page_id", "url", text.alias("text")
    )


def _select_content_blocks(outlines: DataFrame, cohort_pages: int) -> DataFrame:
    """Return the indices of the non-template blocks in each page's article region as ``kept``."""
    slots = _assign_slots(outlines, cohort_pages)
    pages = lookup_join(outlines.dropDuplicates(["page"]), slots, ["signature"])
    regions = _find_article_regions(pages, slots, _count_slot_texts(pages))

    # Exclude duplicate articles from the counts, or their text would look like part of the template.
    duplicate_articles = _find_duplicate_articles(outlines, regions)
    counts = _count_slot_texts(pages.join(duplicate_articles, "page", "left_anti"))
    by_article_slot = regions.join(duplicate_articles, "page", "left_anti").groupBy(
        "story_slot"
    )
    is_rotating_slot = is_rotating(F.sum("recurring"), F.sum("size")).alias("rotates")
    recurring_texts = counts.where(F.col("text").isNotNull()).select(
        "slot", "text", "n_pages"
    )

    blocks = regions.select("page", "story_slot", F.inline("blocks"))
    blocks = lookup_join(
        blocks,
        materialize(by_article_slot.agg(F.count("*").alias("n_peers"))),
        ["story_slot"],
    )
    blocks = lookup_join(blocks, counts.groupBy("slot").agg(is_rotating_slot), ["slot"])
    blocks = lookup_join(blocks, recurring_texts, ["slot", "text"])
    is_rotating_boilerplate = F.col("rotates") & ~F.col("is_prose")
    is_template = (
        is_constant(F.col("n_pages"), F.col("n_peers")) | is_rotating_boilerplate
    )
    content_by_page = blocks.where(~is_template.eqNullSafe(True)).groupBy("page")
    return materialize(
        content_by_page.agg(F.sort_array(F.collect_list("number")).alias("kept"))
    )


def _assign_slots(outlines: DataFrame, cohort_pages: int) -> DataFrame:
    """Map each layout ``signature`` to its branches' ``slots``, as hashes of host and path."""
    signatures = _normalise_layouts(outlines)
    layouts = signatures.groupBy("host", "layout").agg(
        (-F.sum("n_pages")).alias("rarity")
    )
    layouts_by_frequency = F.sort_array(F.collect_list(F.struct("rarity", "layout")))[
        "layout"
    ]
    rank = F.row_number().over(Window.partitionBy("host").orderBy("rarity", "layout"))
    seed_layouts = layouts.withColumn("rank", rank).where(F.col("rank") <= SEED_LAYOUTS)
    cohort_counts = layouts.groupBy("host").agg(
        F.ceil(F.count("*") / cohort_pages).alias("n_cohorts")
    )
    cohorts = (
        lookup_join(layouts, cohort_counts, ["host"])
        .groupBy("host", F.pmod(F.xxhash64("layout"), "n_cohorts").alias("cohort"))
        .agg(layouts_by_frequency.alias("layout"))
    )
    paths = _map_fields(_align_layout, "array<array<bigint>>", "founders", "layout")
    aligned = (
        lookup_join(
            cohorts,
            seed_layouts.groupBy("host").agg(layouts_by_frequency.alias("founders")),
            ["host"],
        )
        .repartition(
            outlines.sparkSession.sparkContext.defaultParallelism, "host", "cohort"
        )
        .withColumn("paths", paths)
        .select("host", F.inline(F.arrays_zip("layout", "paths")))
    )
    slots = F.transform("paths", lambda path: F.xxhash64("host", path)).alias("slots")
    return materialize(
        lookup_join(signatures, aligned, ["host", "layout"]).select("signature", slots)
    )


def _normalise_layouts(outlines: DataFrame) -> DataFrame:
    """Remove layout name tokens that occur on only one page of a host, such as generated ids."""
    layouts = materialize(
        outlines.groupBy("host", "signature", "layout")
        .agg(F.count_distinct("page").alias("n_pages"))
        .withColumn("layout", F.from_json("layout", _LAYOUT_SCHEMA))
    )
    names = F.explode(F.array_distinct(F.flatten("layout.names"))).alias("name")
    single_page_names = (
        layouts.select("host", "signature", "n_pages", names)
        .groupBy("host", "name")
        .agg(F.sum("n_pages").alias("n_pages"), F.min("signature").alias("signature"))
        .where(F.col("n_pages") == 1)
        .groupBy("signature")
        .agg(F.collect_list("name").alias("unshared"))
    )

    def drop_single_page_names(node: Column) -> Column:
        names_to_drop = F.coalesce("unshared", F.array())
        return node.withField("names", F.array_except(node["names"], names_to_drop))

    layout = F.to_json(F.transform("layout", drop_single_page_names)).alias("layout")
    joined = lookup_join(layouts, single_page_names, ["signature"])
    return materialize(joined.select("host", "signature", "n_pages", layout))


def _count_slot_texts(pages: DataFrame) -> DataFrame:
    """Aggregate page counts and totals by slot and text.

    Within each slot, texts that occur on only one page are merged into a single row with null text.
    """
    is_new_text = F.col("is_new_text")
    is_recurring = F.col("n_pages") > 1
    return materialize(
        pages.select("slots", F.inline("blocks"))
        .groupBy(F.col("slots")[F.col("branch")].alias("slot"), "text")
        .agg(
            F.count_if(is_new_text).alias("n_pages"),
            F.count_if("is_new_place").alias("n_places"),
            F.sum("chars").alias("chars"),
            F.sum("link_chars").alias("link_chars"),
            F.sum(F.when(is_new_text, F.col("chars"))).alias("size"),
        )
        .withColumn("recurring", F.when(is_recurring, F.col("size")).otherwise(0))
        .groupBy("slot", F.when(is_recurring, F.col("text")).alias("text"), "n_pages")
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
    )


def _find_article_regions(
    pages: DataFrame, slots: DataFrame, counts: DataFrame
) -> DataFrame:
    """Return each page's main article branch (``story``), its slot and the article's ``blocks``."""
    totals = counts.groupBy("slot").agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )
    recurring_texts = counts.where(F.col("text").isNotNull()).select(
        "slot", "text", "n_pages"
    )
    majority_texts = (
        lookup_join(recurring_texts, totals, ["slot"])
        .where(2 * F.col("n_pages") > F.col("n_places"))
        .groupBy("slot")
        .agg(F.collect_list(F.array("text", "n_pages")).alias("texts"))
    )
    branches = slots.select("signature", F.posexplode("slots").alias("branch", "slot"))
    layout_stats = materialize(
        lookup_join(
            branches, lookup_join(totals, majority_texts, ["slot"]), ["slot"], "inner"
        )
        .groupBy("signature")
        .agg(F.collect_list(F.struct("branch", *_SUM_COLUMNS, "texts")).alias("totals"))
    )

    def add_slot_and_text(region_block: Column) -> Column:
        block = F.col("blocks")[region_block["number"]]
        slot = F.col("slots")[block["branch"]]
        return region_block.withField("slot", slot).withField("text", block["text"])

    fields = F.col("blocks.branch").alias("branches"), F.col("blocks.text").alias(
        "texts"
    )
    article_branch = F.col("region.story")
    return materialize(
        lookup_join(pages, layout_stats, ["signature"], "inner")
        .withColumn(
            "region",
            _map_fields(
                _find_page_region, _REGION_SCHEMA, "skeleton", "totals", *fields
            ),
        )
        .select(
            "page",
            article_branch.alias("story"),
            F.col("slots")[article_branch].alias("story_slot"),
            F.transform("region.blocks", add_slot_and_text).alias("blocks"),
        )
    )


def _find_duplicate_articles(outlines: DataFrame, regions: DataFrame) -> DataFrame:
    """Return pages whose article text mostly duplicates same-host pages with a smaller page key."""
    # One array per field shuffles less data than an array of structs.
    fields = ("branch", "text", "chars")
    sentences = outlines.select(
        "host", "page", *(f"sentences.{name}" for name in fields)
    )
    article_sentences = F.filter(
        F.arrays_zip(*fields), lambda sentence: sentence["branch"] == F.col("story")
    )
    articles = lookup_join(
        sentences, regions.select("page", "story"), ["page"], "inner"
    )
    # Materialize because articles are read twice below, and each read would reshuffle all sentences.
    articles = materialize(
        articles.select("host", "page", article_sentences.alias("sentences"))
    )
    first_seen_chars = (
        articles.select("host", "page", F.inline("sentences"))
        .groupBy(F.xxhash64("host", "text"), "chars")
        .agg(F.min("page").alias("page"))
        .groupBy("page")
        .agg(F.sum("chars").alias("fresh"))
    )
    n_chars = F.aggregate("sentences.chars", F.lit(0), lambda acc, x: acc + x)
    char_counts = lookup_join(
        articles.select("page", n_chars.alias("chars")).distinct(),
        first_seen_chars,
        ["page"],
    )
    return materialize(
        char_counts.where(2 * F.zeroifnull("fresh") < F.col("chars")).select("page")
    )


def _host_text_digest(host: Column, text: Column) -> Column:
    return F.unhex(F.substring(F.sha2(F.concat_ws("/", host, text), 256), 1, 32))


def _map_fields(func: Callable, return_type: str, *fields: Column | str) -> Column:
    """Apply ``func`` to each row, passing ``fields`` as keyword arguments.

    Fields are serialized as JSON because it is the fastest way to read nested values in Python.
    """
    record_json = F.to_json(F.struct(*fields))
    return map_texts(
        record_json, lambda: lambda text: func(**json.loads(text)), return_type
    )


def _parse_outline(html: str) -> Outline:
    return outline(parse(html))


def _parse_block_texts(html: str) -> list[str]:
    return block_texts(parse(html))


def _align_layout(founders: list[str], layout: list[str]) -> list[list[int]]:
    ordered_layouts = dict.fromkeys(founders + layout)
    paths_by_layout = dict(
        zip(ordered_layouts, align_layouts(map(json.loads, ordered_layouts)))
    )
    return [paths_by_layout[layout_json] for layout_json in layout]


def _find_page_region(
    skeleton: str, totals: list[dict], branches: list[int], texts: list[int]
) -> Region:
    slot_stats = {
        row["branch"]: SlotStats(
            *map(row.get, _SUM_COLUMNS), Counter(dict(row.get("texts", ())))
        )
        for row in totals
    }
    return find_region(skeleton, list(zip(branches, texts)), slot_stats)
