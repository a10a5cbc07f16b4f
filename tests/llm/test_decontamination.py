"""Tests for benchmark decontamination. All benchmark questions are synthetic."""

from closebook.llm import decontamination
from closebook.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_leaks,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_document_rows,
    documents,
    collect_sorted_by_id,
    prose,
)
from tests.support import assert_rows_equal, create_df

QUESTION_TEMPLATE = (
    "{0} walks {5} {7} to the market, while {1} cycles {6} {7} along the river. If {2} gives the "
    "basket to {3} at the bridge, how much further has {4} carried it by the evening?"
)
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(
    "Tom", "Ann", "Tom", "Ann", "Tom", 3, 5, "miles"
)


def benchmark(spark, texts):
    return create_df(spark, list(enumerate(texts)), "item_id bigint, text string")


def amid(passage):
    return f"{prose(1)} {passage} {prose(2)}"


def test_detects_reparameterised_items_with_consistent_slot_values(spark):
    variant = QUESTION_TEMPLATE.format(
        *["Mary Lou", "Li"] * 2, "Mary Lou", "twenty five", "1,200.5", "km"
    )
    second_variant = QUESTION_TEMPLATE.format(*["Bob", "Eve"] * 2, "Bob", 4, 4, "yards")
    cases = {
        BENCHMARK_ITEM: (True, 0),
        BENCHMARK_ITEM.upper().replace(" ", "\n "): (True, 0),
        BENCHMARK_ITEM.title().replace(",", ""): (True, 0),
        " ".join(BENCHMARK_ITEM.split()[4:22]): (True, 0),
        variant: (True, 1),
        f"{variant} {second_variant}": (True, 1),
        QUESTION_TEMPLATE.format("Bob", "Eve", "Sam", "Kim", "Joe", 7, 9, "km"): (
            False,
            0,
        ),
        " ".join(BENCHMARK_ITEM.split()[4:14]): (False, 0),
        " ".join(sorted(BENCHMARK_ITEM.split())): (False, 0),
    }
    result = find_leaks(
        documents(spark, map(amid, cases)),
        benchmark(spark, [prose(9, 30), BENCHMARK_ITEM]),
    )
    rows = collect_sorted_by_id(result)
    assert [(row.contaminated, row.n_reparameterised) for row in rows] == list(
        cases.values()
    )
    assert all(row.item_ids == ([1] if row.contaminated else []) for row in rows)
    assert rows[0].coverage == rows[4].coverage == 1.0


def test_detects_items_with_changed_pronouns_and_ordinal_suffixes(spark):
    savings = (
        "{0} keeps 30 dollars in {2} drawer. {1} lends some to {2} cousin, who pays {3} back with "
        "interest. How much can {1} now spend on {2} holiday?"
    )
    race = "Ann ran the {0} lap slowly, the {1} lap quickly and the {2} lap not at all. Who won?"
    items = [
        savings.format("Tom", "he", "his", "him"),
        race.format("1st", "2nd", "3rd"),
    ]
    leaks = [
        savings.format("Eve", "she", "her", "her"),
        race.format("4th", "fifth", "21st"),
    ]
    docs = documents(spark, map(amid, [*leaks, "She lends her cousin her 2nd drawer."]))
    rows = collect_sorted_by_id(find_leaks(docs, benchmark(spark, items)))
    assert [(row.item_ids, row.n_reparameterised) for row in rows] == [
        ([0], 1),
        ([1], 1),
        ([], 0),
    ]


def test_detects_reparameterised_items_that_are_mostly_slots(spark):
    items = [
        "Tom buys 3 kg for $5, Ann buys 2 kg for $4 and Bob buys 6 kg for $9. Who pays most?",
        "Mary Lou Smith sold twenty five thousand ripe melons.",
        "Tom ran 1 km, Ann ran 2 km, Bob ran 3 km, Joe ran 4 km, Liz ran 5 km. Who won?",
        "Which is heaviest of 1 kg, 2 kg, 3 kg, 4 kg, 5 kg, 6 kg, 7 kg, 8 kg?",
    ]
    cases = {
        "Eve buys 7 lb for €8, Sam buys 1 lb for €2 and Kim buys 4 lb for €6. Who pays most?": [
            0
        ],
        "Eve buys 7 lb for €8, Eve buys 1 oz for £2 and Eve buys 4 mg for ¥6. Who pays most?": [],
        "so Li sold 12 ripe melons.": [1],
        "so Li sold 12 ripe pears.": [],
        "Eve ran 6 ft, Jo Lee ran 7.5 ft, Kim ran 8 ft, Al ran 9 ft, Di ran 2 ft. Who won?": [
            2
        ],
        "11 lb, 12 lb, 13 lb, 14 lb, 15 lb, 16 lb, 17 lb, 18 lb": [],
    }
    docs = documents(spark, [*map(amid, cases), "Li sold 12 ripe melons."])
    rows = collect_sorted_by_id(find_leaks(docs, benchmark(spark, items)))
    assert [row.item_ids for row in rows] == [*cases.values(), [1]]
    assert all(
        row.coverage == row.n_reparameterised == 1 for row in rows if row.contaminated
    )


def test_verbatim_leaks_match_brute_force_comparison(spark):
    def make_words(seed, count):
        return prose(seed, count).lower().replace(".", "").split()

    shared_prefix = make_words(99, 16)
    items = [shared_prefix + make_words(seed, 10 + 9 * seed) for seed in range(12)]
    spans = [(0, 16), (0, 19), (0, 26), (5, 22), (14, 28), (16, 50), (20, 200)]
    passages = [item[start:end] for item in items for start, end in spans]

    def is_leak(passage, item):
        ngrams = {tuple(passage[pos : pos + 8]) for pos in range(len(passage) - 7)}
        starts = [
            pos for pos in range(len(item) - 7) if tuple(item[pos : pos + 8]) in ngrams
        ]
        return len({pos + i for pos in starts for i in range(8)}) >= max(
            13, 0.3 * len(item)
        )

    docs = documents(
        spark, (f"filler {' '.join(passage)} filler" for passage in passages)
    )
    rows = collect_sorted_by_id(
        find_leaks(docs, benchmark(spark, map(" ".join, items)))
    )
    expected = [
        [i for i, item in enumerate(items) if is_leak(passage, item)]
        for passage in passages
    ]
    assert [row.item_ids for row in rows] == expected


def test_seed_windows_exclude_instruction_shared_by_all_items(spark):
    texts = [f"{prose(0, 12)} {prose(seed, 60)}".lower() for seed in range(1, 30)]
    item_windows = decontamination._build_item_windows(
        benchmark(spark, texts), ContaminationRule()
    )
    seed_windows = decontamination._select_seed_windows(item_windows)
    assert (
        max(row["count"] for row in seed_windows.groupBy("key").count().collect()) == 1
    )


def test_drops_only_contaminated_rows(spark):
    clean = make_document_rows([*EDGE_CASE_TEXTS, prose(3), "a very short item"])
    contaminated = [
        (None, BENCHMARK_ITEM, None, None, None),
        *make_document_rows([f"{prose(4, 60_000)} {BENCHMARK_ITEM}", BENCHMARK_ITEM]),
    ]
    docs = create_df(spark, (clean + contaminated) * 2, DOCUMENTS_SCHEMA)
    items = [(None, BENCHMARK_ITEM), (1, None), (1, ""), (2, "a very short item")] * 2
    benchmark_df = create_df(spark, items, "item_id bigint, text string")
    assert_rows_equal(drop_contaminated(docs, benchmark_df), clean * 2)
    assert drop_contaminated(docs, benchmark(spark, [])).count() == docs.count()
