"""Tests for model accuracy on held-out labels."""

import random
from collections import Counter
from string import ascii_lowercase

import pytest

from gridharvest.learning.catalogue import align_names_to_catalogue
from gridharvest.learning.layout import predict_layouts
from gridharvest.learning.text_labels import predict_labels, predict_categories
from gridharvest.operators.grids import build_grids
from gridharvest.plans import learned
from gridharvest.sources.tables import GRID_KEY, read_table
from tests.support import (
    LANDED_AT,
    create_df,
    make_raw_cells,
    to_sorted_tuples,
    write_input_tables,
)


@pytest.fixture(scope="module")
def sample(test_data):
    return str(test_data / "sf0.01")


def error_ratio_to_majority_baseline(label_pairs: list[tuple]) -> float:
    """Return the model's error count divided by that of a majority-class baseline."""
    labelled = [
        (actual, predicted) for actual, predicted in label_pairs if actual is not None
    ]
    ((_, majority_count),) = Counter(actual for actual, _ in labelled).most_common(1)
    return sum(actual != predicted for actual, predicted in labelled) / (
        len(labelled) - majority_count
    )


def test_page_topics_beat_majority_baseline_and_are_deterministic(spark, sample):
    first_run, second_run = (
        to_sorted_tuples(learned.learn_page_topics(spark, sample)) for _ in range(2)
    )
    assert first_run == second_run
    assert error_ratio_to_majority_baseline([row[2:4] for row in first_run]) <= 0.5
    assert all(0 <= row[4] <= 1 for row in first_run)


def test_kpi_categories_beat_majority_baseline(spark, sample):
    rows = to_sorted_tuples(learned.learn_kpi_categories(spark, sample))
    assert error_ratio_to_majority_baseline([row[2:4] for row in rows]) <= 0.25
    assert all(0 <= row[4] <= 1 for row in rows) and len(
        {row[0] for row in rows}
    ) == len(rows)


def test_category_prediction_ignores_held_out_labels_and_tolerates_typos(spark):
    examples = [
        ("2020", "River intake", "Water"),
        ("2020", "Metal scrap", "Waste"),
        ("2022", "Rivr intak", "Leaked"),
        ("2020", "Metal scrap", ""),
    ]
    rows = [
        {
            "row_id": n,
            "issuer_id": 1,
            "year": year,
            "kpi": kpi,
            "category": category,
            "published_at": LANDED_AT,
        }
        for n, (year, kpi, category) in enumerate(examples)
    ]

    def get_predictions(kpi_rows):
        return to_sorted_tuples(
            predict_categories(create_df(spark, "published_kpis", kpi_rows), 2022),
            "row_id",
            "predicted_category",
        )

    assert get_predictions(rows + rows) == [(2, "Water"), (3, "Waste")]
    assert get_predictions(rows[1:]) == [(2, "Waste"), (3, "Waste")]
    assert get_predictions(rows[2:]) == [(2, None), (3, None)]


def test_predicts_every_class_with_high_label_cardinality(spark):
    columns = [
        "array('any', string(id)) AS tokens",
        "string(id) AS label",
        "id + 9 AS weight",
    ]
    train_df = spark.range(600).selectExpr(*columns)
    predictions = predict_labels(
        train_df,
        spark.range(601).selectExpr("id", "array(string(id), 'unseen') AS tokens"),
    )
    assert dict(to_sorted_tuples(predictions, "id", "int(guess)")) == {
        label: label for label in range(600)
    } | {600: 599}


def test_predicts_first_body_row_after_multi_band_header(spark):
    header_sizes = {table_idx: 7 + table_idx % 3 for table_idx in range(12)}
    cells = [
        cell
        for table_idx, n_rows in header_sizes.items()
        for cell in make_raw_cells(
            [["", "Long", "heading"]] * n_rows + [["1", "Wells", "2"]] * 3,
            table_idx=table_idx,
        )
    ]
    reviews = [(n, "a.pdf", "1", "lattice", n, header_sizes[n], 1) for n in range(6)]
    grids = build_grids(create_df(spark, "raw_cells", cells), band_rows=4)
    layouts = predict_layouts(grids, create_df(spark, "grid_reviews", reviews))
    assert set(
        to_sorted_tuples(layouts, "table_idx", "first_body_row", "label_col")
    ) == {(*item, 1) for item in header_sizes.items()}


def test_layouts_match_held_out_reviews_and_are_deterministic(spark, sample):
    first_run, second_run = (
        to_sorted_tuples(learned.learn_grid_layout(spark, sample)) for _ in range(2)
    )
    assert first_run == second_run
    predicted = {row[:4]: row[4:] for row in first_run}
    latest_reports = read_table(spark, sample, "report_files").filter("year = '2024'")
    reviews = to_sorted_tuples(
        read_table(spark, sample, "grid_reviews").join(latest_reports, "doc"),
        *GRID_KEY,
        "first_body_row",
        "label_col",
    )
    for target_idx, min_accuracy in enumerate((0.85, 0.95)):
        hits = [
            row[4 + target_idx] == predicted[row[:4]][target_idx]
            for row in reviews
            if row[4 + target_idx] is not None
        ]
        assert sum(hits) >= min_accuracy * len(hits) > 0


def test_layout_falls_back_to_rules_when_all_reviews_are_held_out(spark, tmp_path):
    input_dir = write_input_tables(
        tmp_path,
        raw_cells=make_raw_cells([["", "", "A"], [], ["1", "Wells", "2"]])
        + make_raw_cells([["", "Heading"]], table_idx=1, first_row=4),
        report_files=[("a.pdf", 1, "2024", "report")],
        grid_reviews=[(1, "a.pdf", "1", "lattice", 0, 0, 2)],
    )
    assert to_sorted_tuples(
        learned.learn_grid_layout(spark, input_dir),
        "table_idx",
        "first_body_row",
        "label_col",
    ) == [(0, 2, 1), (1, 5, 1)]


def test_recurring_tables_form_families_flagged_new_only_with_body_and_no_topic(
    spark, tmp_path
):
    rng = random.Random(7)
    # Generate forty families of random words, all more frequent than the words in the families under test.
    words = ["".join(rng.choices(ascii_lowercase, k=8)) for _ in range(1280)]
    families = {
        f"kind{n}": [" ".join(words[32 * n + i : 32 * n + 32 : 4]) for i in range(4)]
        for n in range(40)
    }
    families["water"] = ["River intake", "Well intake", "Mains intake", "Rain"]
    families["fleet"] = ["Vans", "Lorries", "Barges", "Bikes"]
    families["contents"] = ["Foreword", "Strategy", "Outlook", "Index"]
    sizes = {family: 16 if family.startswith("kind") else 6 for family in families}
    cells = []
    for family, names in families.items():
        for n in range(sizes[family]):
            body = [
                [name, "1", "" if family == "contents" else "2"]
                for name in rng.sample(names, 3)
            ]
            cells += make_raw_cells([["", "A", "B"], *body], f"{family}/{n}.pdf")
    input_dir = write_input_tables(
        tmp_path,
        raw_cells=cells,
        topic_spec=[("freshwater", "P", "C", None, ["intake"])],
    )
    rows = learned.discover_table_families(spark, input_dir).collect()
    actual = Counter(
        (
            row.doc.partition("/")[0],
            row.family_grids,
            row.nearest_topic,
            row.is_new_kind,
        )
        for row in rows
    )
    assert actual == {
        (
            family,
            size,
            "freshwater" if family == "water" else None,
            family not in ("water", "contents"),
        ): size
        for family, size in sizes.items()
    }
    assert all(
        "lorries" in row.family_terms for row in rows if row.doc.startswith("fleet")
    )


def test_alignment_keeps_antonyms_separate_and_excludes_unit_captions(spark, tmp_path):
    expected_entries = {
        "Water to third parties": "Water to third parties",
        "Water to a third party": "Water to third parties",
        "Water from third parties": "Water from third parties",
        "Ratio of women to men": "Ratio of women to men",
        "Ratio of men to women": "Ratio of men to women",
        "in MWh": None,
        "MWh": None,
    }
    published = {
        "kpi": "Water to third parties",
        "unit": "MWh",
        "year": "2020",
        "published_at": LANDED_AT,
    }
    input_dir = write_input_tables(
        tmp_path,
        raw_cells=make_raw_cells(
            [["", "A", "B"], *([name, "1", "2"] for name in expected_entries)]
        ),
        published_kpis=[
            {**published, "row_id": issuer, "issuer_id": issuer} for issuer in range(3)
        ],
    )
    assert set(
        to_sorted_tuples(
            learned.align_kpi_meanings(spark, input_dir),
            "kpi",
            "catalogue_kpi",
            "in_catalogue",
        )
    ) == {
        (name, entry, entry == published["kpi"])
        for name, entry in expected_entries.items()
    }


def test_names_are_aligned_by_wording_spelling_and_shared_values(spark):
    usages = [
        ("Direct carbon releases", source, 0, "t", 1000.25 + source)
        for source in range(20)
    ]
    usages += [
        (name, source, 0, "t", 1000.25 + source)
        for source in range(4)
        for name in ("Scope 1", "Own stacks")
    ]
    usages += [("Scope 2", source, 0, "t", 77.0) for source in range(4)]
    variants = [
        "GHG emissions direct",
        "Direct carbn releses",
        "DIRECT CARBON RELEASES – abroad",
        "Indirect carbon",
    ]
    usages += [(name, 99, 0, "t", None) for name in variants]
    aligned = align_names_to_catalogue(
        create_df(
            spark,
            "kpi string, source bigint, period bigint, unit string, value_num double",
            usages,
        )
    )
    assert to_sorted_tuples(
        aligned, "kpi", "catalogue_kpi", "qualifier", "matched_by", "in_catalogue"
    ) == [
        (
            "DIRECT CARBON RELEASES – abroad",
            "Direct carbon releases",
            "abroad",
            "subject",
            True,
        ),
        ("Direct carbn releses", "Direct carbon releases", "", "spelling", True),
        ("Direct carbon releases", "Direct carbon releases", "", "name", True),
        ("GHG emissions direct", "Direct carbon releases", "", "wording", True),
        ("Indirect carbon", "Indirect carbon", "", "name", False),
        ("Own stacks", "Direct carbon releases", "", "figures", True),
        ("Scope 1", "Direct carbon releases", "", "figures", True),
        ("Scope 2", "Scope 2", "", "name", True),
    ]


def test_two_names_are_linked_by_values_also_shared_with_more_frequent_names(spark):
    linked_names = ["Flue gas", "Own stacks"]
    frequent_names = ["Energy", "Waste", "Water intake"]
    usages = [
        (name, source, 0, "t", 1234.5 + source)
        for source in range(6)
        for name in (*linked_names, frequent_names[source // 2])
    ]
    usages += [
        (name, source, 0, "t", None)
        for name in frequent_names
        for source in range(10, 20)
    ]
    aligned = align_names_to_catalogue(
        create_df(
            spark,
            "kpi string, source bigint, period bigint, unit string, value_num double",
            usages,
        )
    )
    assert dict(to_sorted_tuples(aligned, "kpi", "catalogue_kpi")) == dict.fromkeys(
        linked_names, "Flue gas"
    ) | dict(zip(frequent_names, frequent_names))


KPI_USAGE_SCHEMA = (
    "kpi string, source bigint, period bigint, unit string, value_num double"
)
ANTONYM_LABELS = {
    "Female employees": "Male employees",
    "Direct emissions": "Indirect emissions",
    "Energy imported": "Energy exported",
    "Audits of suppliers": "Audits by suppliers",
    "Onshore wind": "Offshore wind",
    "Maximum wage": "Minimum wage",
    "Paid leave": "Unpaid leave",
    "NOx from stacks": "SOx from stacks",
    "LNG burned": "LPG burned",
    "Tier II vendors": "Tier III vendors",
    "Workers aged <30": "Workers aged >30",
}


def test_typos_merge_into_frequent_name_but_rare_antonyms_do_not(spark):
    typos = {
        "Femle employees": "Female employees",
        "Driect emissions": "Direct emissions",
        "Paidleave": "Paid leave",
    }
    usages = [
        (name, source, 0, "t", None)
        for name in ANTONYM_LABELS
        for source in range(1000)
    ]
    usages += [(name, -1, 0, "t", None) for name in [*ANTONYM_LABELS.values(), *typos]]
    aligned = dict(
        to_sorted_tuples(
            align_names_to_catalogue(create_df(spark, KPI_USAGE_SCHEMA, usages)),
            "kpi",
            "catalogue_kpi",
        )
    )
    assert (
        aligned
        == {name: name for pair in ANTONYM_LABELS.items() for name in pair} | typos
    )


def test_usage_patterns_distinguish_valid_words_from_typos(spark):
    frequent_names = [
        "Employee contributions",
        "Trainee days",
        "Fines reported",
        "Water treated",
        "Vendor spend",
        "Forest fires",
    ]
    usages = [
        (name, source, period, "t", 1.0)
        for name in frequent_names
        for source in range(100)
        for period in (0, 1, 3)
    ]
    non_typos = [
        ("Employer contributions", 0, 0, "t", 2.0),
        ("Supplier expenses", 0, 0, "t", 2.0),
    ]
    non_typos += [("Trainer days", source, 0, "t", 1.0) for source in (200, 201)] + [
        ("Fires reported", 200, 0, "t", 1.0)
    ]
    typos = [("Water treatd", source, 2, "t", 1.0) for source in range(8)] + [
        ("Water reated", 9, 2, "t", 1.0)
    ]
    aligned = dict(
        to_sorted_tuples(
            align_names_to_catalogue(
                create_df(spark, KPI_USAGE_SCHEMA, usages + non_typos + typos)
            ),
            "kpi",
            "catalogue_kpi",
        )
    )
    assert aligned == {name: name for name, *_ in usages + non_typos} | {
        name: "Water treated" for name, *_ in typos
    }


def test_synonyms_are_learned_from_renamed_kpis(spark):
    usages = [
        (f"Lorry {metric}", source, 0, "t", None)
        for metric in ("fuel", "miles", "tyres")
        for source in range(9)
    ]
    usages += [
        (f"{vehicle} {metric}", source, 1, "t", 1000 * len(metric) + source + 0.5)
        for vehicle in ("Lorry", "Truck")
        for metric in ("fuel", "miles")
        for source in range(3)
    ]
    aligned = align_names_to_catalogue(
        create_df(spark, KPI_USAGE_SCHEMA, [*usages, ("Truck tyres", 20, 0, "t", 5.0)])
    )
    assert to_sorted_tuples(
        aligned.filter("kpi LIKE 'Truck%'"), "catalogue_kpi", "matched_by"
    ) == [
        ("Lorry fuel", "figures"),
        ("Lorry miles", "figures"),
        ("Lorry tyres", "synonym"),
    ]


@pytest.mark.parametrize(("n_issuers", "is_new_kind"), [(2, False), (3, True)])
def test_new_table_family_requires_at_least_three_issuers(
    spark, tmp_path, n_issuers, is_new_kind
):
    docs = [f"{i}.pdf" for i in range(8)]
    # The site names are fictional.
    site_rows = [
        ["", "A", "B"],
        *(
            [name, "1", "2"]
            for name in ("Galfenzun", "Askvorsul", "Eskdovkel", "Morpravor")
        ),
    ]
    unrelated_cells = [
        cell
        for i in range(20)
        for cell in make_raw_cells([["Page"], [str(i)]], f"other {i}.pdf")
    ]
    input_dir = write_input_tables(
        tmp_path,
        raw_cells=[cell for doc in docs for cell in make_raw_cells(site_rows, doc)]
        + unrelated_cells,
        report_files=[
            (doc, i % n_issuers, "2024", "report") for i, doc in enumerate(docs)
        ],
    )
    assert (
        learned.discover_table_families(spark, input_dir).filter("is_new_kind").count()
        == 8 * is_new_kind
    )
