"""Detect benchmark items in documents, either verbatim or with different numbers, names and units.

Items and documents are split into template windows, which are joined on their hashes. Aligned
windows form a passage. A passage is a leak if it covers enough of the item and fills the item's
slots consistently: each name or number in the item maps to a single value in the passage.

A Bloom filter of the item windows removes nearly all document windows before the join. Duplicate
texts are matched only once, and leak detection never shuffles the document text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.llm.bloom import BloomFilter, split_by_bloom_filter
from closebook.llm.expressions import row_struct, text_or_empty
from closebook.llm.tasks import map_texts
from closebook.llm.templates import WINDOWS_SCHEMA, TokenKind, WindowHasher
from closebook.operators.joins import lookup_join
from closebook.runtime import materialize

BITS_PER_WINDOW = 64


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for classifying a passage as a leak of a benchmark item.

    The passage's windows of ``window`` tokens must cover ``share`` of the item's words. That
    threshold is clamped between ``least_words`` and ``most_words`` and capped at the item's length.
    Windows belong to the same passage if at most ``drift`` words are inserted or deleted between
    them. Unless enough words match literally, at least ``consistency`` of the slot values must be
    conflict-free, and at least ``least_fixed`` words must be non-slot words, since slots alone
    would match any table of numbers.
    """

    window: int = 8
    share: float = 0.3
    least_words: int = 13
    most_words: int = 50
    drift: int = 8
    consistency: float = 0.8
    least_fixed: int = 3

    def words_needed(self, n_words: Column) -> Column:
        threshold = F.greatest(F.ceil(self.share * n_words), F.lit(self.least_words))
        return F.least(threshold, F.lit(self.most_words), n_words)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Report each document's ``doc_id``, ``contaminated`` flag and ``benchmark`` matches.

    ``item_ids`` holds the sorted ids of the leaked items, and ``coverage`` is the largest fraction
    of an item's words covered by one passage. ``n_reparameterised`` counts the items that leaked
    with different numbers, names or units. Items with fewer words than a window, including null
    items, never match because a leak would be indistinguishable from chance. Items with duplicate
    ids are matched independently.
    """
    doc_digests, leaks = _match_benchmark(docs, benchmark, rule)
    item_id = F.struct(F.col("item.item_id"))
    summary = leaks.groupBy("digest").agg(
        F.sort_array(F.collect_set(item_id)["item_id"]).alias("item_ids"),
        F.max("coverage").alias("coverage"),
        F.size(F.collect_set(F.when(F.col("reparameterised"), item_id))).alias(
            "n_reparameterised"
        ),
    )
    return lookup_join(doc_digests, summary, ["digest"]).select(
        "doc_id",
        F.col("item_ids").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        *(F.zeroifnull(name).alias(name) for name in ("coverage", "n_reparameterised")),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`find_leaks` does not flag as contaminated."""
    _, leaks = _match_benchmark(docs, benchmark, rule)
    leak_digests = materialize(leaks.select("digest").distinct())
    candidates, clean_docs = split_by_bloom_filter(
        docs.select(row_struct(), _text_digest()), leak_digests, "digest"
    )
    return clean_docs.unionByName(
        candidates.join(leak_digests, "digest", "left_anti")
    ).select("row.*")


def _match_benchmark(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> tuple[DataFrame, DataFrame]:
    """Return the document ids with their text ``digest``, and the leaks keyed by digest."""
    size = rule.window
    item_windows = _build_item_windows(benchmark, rule)
    bloom = BloomFilter.of(item_windows.select("key"), BITS_PER_WINDOW).to_array()
    bloom_broadcast = docs.sparkSession.sparkContext.broadcast(bloom)
    window_sizes = item_windows.agg(F.collect_set(F.size("kinds"))).first()[0]
    short_sizes = sorted(set(window_sizes) - {size})
    windows = map_texts(
        text_or_empty(),
        lambda: WindowHasher(size, bloom_broadcast.value, short_sizes),
        WINDOWS_SCHEMA,
    )
    doc_windows = materialize(
        docs.select("doc_id", _text_digest(), windows.alias("windows"))
    )

    dedup_spec = Window.partitionBy("digest").orderBy("doc_id")
    hits = (
        doc_windows.where(F.size("windows") > 0)
        .withColumn("copy", F.row_number().over(dedup_spec))
        .where(F.col("copy") == 1)
        .select("digest", F.inline("windows"))
        .withColumnsRenamed(
            {"place": "found_place", "start": "found_at", "fills": "found"}
        )
        .select("digest", "key", "found_place", "found_at", "found")
    )
    candidates = (
        hits.join(materialize(_select_seed_windows(item_windows)), "key")
        .select("digest", "item")
        .distinct()
    )
    matches = candidates.join(item_windows, "item").join(hits, ["digest", "key"])
    return doc_windows.select("doc_id", "digest"), _filter_leaked_passages(
        _aggregate_passages(matches, rule.drift), rule
    )


def _text_digest() -> Column:
    return F.unhex(F.substring(F.sha2(text_or_empty(), 256), 1, 32)).alias("digest")


def _build_item_windows(benchmark: DataFrame, rule: ContaminationRule) -> DataFrame:
    size = rule.window
    min_fixed_words = rule.least_fixed
    windows = map_texts(
        F.col("text"),
        lambda: partial(WindowHasher(size).of_item, least_fixed=min_fixed_words),
        WINDOWS_SCHEMA,
    )
    return materialize(
        benchmark.select("item_id", text_or_empty().alias("text"))
        .select(
            F.struct("item_id", F.xxhash64("text").alias("version")).alias("item"),
            "text",
        )
        .select("item", windows.alias("windows"))
        .withColumn("n_words", F.array_max("windows.end"))
        .withColumn("needed", rule.words_needed(F.col("n_words")))
        .select("item", "n_words", "needed", F.inline("windows"))
    )


def _select_seed_windows(item_windows: DataFrame) -> DataFrame:
    """Select seed windows so that every leak of an item contains at least one (prefix filtering).

    An item's most frequent windows are dropped as long as they cannot form a leak on their own.
    This stops an instruction prefix shared by all items from pairing a document with every item.
    """
    key_counts = item_windows.groupBy("key").agg(F.count("*").alias("popularity"))
    word_positions = F.explode(F.sequence("start", F.col("end") - 1)).alias("word")
    windows_with_counts = lookup_join(item_windows, key_counts, ["key"]).repartition(
        "item"
    )
    window_words = windows_with_counts.select(
        "item", "needed", "key", "popularity", word_positions
    )
    max_frequency = F.max("popularity").over(Window.partitionBy("item", "word"))
    rank_spec = Window.partitionBy("item").orderBy(F.desc("word_popularity"), "word")
    frequency_cutoff = F.when(
        F.col("rank") == F.col("needed"), F.col("word_popularity")
    )
    return (
        window_words.withColumn("word_popularity", max_frequency)
        .withColumn("rank", F.dense_rank().over(rank_spec))
        .withColumn("limit", F.max(frequency_cutoff).over(Window.partitionBy("item")))
        .where(F.col("popularity") <= F.col("limit"))
        .select("item", "key")
        .distinct()
    )


def _aggregate_passages(matches: DataFrame, max_drift: int) -> DataFrame:
    """Group matching windows into passages by document-to-item offset and aggregate each passage.

    The word positions and slot values collected per passage are bounded by the size of its item.
    Similar clauses also match each other's windows, which would look like conflicting slot values.
    To avoid this, a window fills slots only at the shift shared by the most windows in the passage.
    """
    offset = F.col("found_at") - F.col("start")
    offset_spec = Window.partitionBy("digest", "item").orderBy("offset")
    is_break = F.col("offset") - F.lag("offset").over(offset_spec) > max_drift
    word_positions = F.sequence("start", F.col("end") - 1)
    tokens = F.arrays_zip("kinds", "fills", "found")
    slots = F.filter(tokens, lambda token: token["kinds"] != TokenKind.WORD.value)
    fixed_positions = F.transform(
        "kinds",
        lambda kind, i: F.when(kind == TokenKind.WORD.value, F.col("place") + i),
    )
    passage_keys = ("digest", "item", "passage")
    shift_spec = Window.partitionBy(
        *passage_keys, "shift", F.array_max("kinds") == TokenKind.WORD.value
    )
    is_literal = F.col("fills") == F.col("found")
    is_aligned = F.col("is_aligned")

    def is_best_match(position_column: str) -> Column:
        rank_spec = Window.partitionBy(*passage_keys, "key", position_column).orderBy(
            F.desc("support"), "shift"
        )
        return F.rank().over(rank_spec) == 1

    def collect_distinct(arrays: Column) -> Column:
        return F.array_distinct(F.flatten(F.collect_set(arrays)))

    return (
        matches.withColumn("offset", offset)
        .withColumn("is_break", is_break)
        .withColumn("passage", F.count_if("is_break").over(offset_spec))
        .withColumn("shift", F.col("found_place") - F.col("place"))
        .withColumn("support", F.count("*").over(shift_spec))
        .withColumn("is_aligned", is_best_match("place") & is_best_match("found_place"))
        .groupBy(*passage_keys, "n_words", "needed")
        .agg(
            F.size(
                collect_distinct(F.when(is_aligned | is_literal, word_positions))
            ).alias("covered"),
            F.size(collect_distinct(F.when(is_literal, word_positions))).alias(
                "literal"
            ),
            F.size(
                collect_distinct(F.when(is_aligned, F.array_compact(fixed_positions)))
            ).alias("fixed"),
            collect_distinct(F.when(is_aligned, slots)).alias("slots"),
        )
    )


def _filter_leaked_passages(passages: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Return the passages that count as leaks under ``rule``.

    A slot value conflicts if the slot also has another value, or if two people get the same name.
    """

    def count_duplicates(values: Column) -> Column:
        return F.size(values) - F.size(F.array_distinct(values))

    slots = F.col("slots")
    required_words = F.col("needed")
    name_slots = F.filter(slots, lambda slot: slot["kinds"] == TokenKind.NAME.value)
    n_conflicts = count_duplicates(slots["fills"]) + count_duplicates(
        name_slots["found"]
    )
    is_consistent = F.size(slots) - n_conflicts >= rule.consistency * F.size(slots)
    is_covered = (F.col("covered") >= required_words) & (
        F.col("fixed") >= rule.least_fixed
    )
    is_leak = (F.col("literal") >= required_words) | (is_consistent & is_covered)
    return passages.where(is_leak).select(
        "digest",
        "item",
        (F.col("covered") / F.col("n_words")).alias("coverage"),
        (F.col("literal") < F.col("covered")).alias("reparameterised"),
    )
