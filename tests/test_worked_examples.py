"""Tests for reports against hand-computed results, covering ties, nulls, missing years and threshold boundaries."""

from datetime import timedelta

import pytest

from gridharvest.plans import cells, figures, grids, pages, quality, streams
from tests.support import (
    LANDED_AT,
    assert_same_rows,
    make_raw_cells,
    write_input_tables,
)

UNITS = [
    ("t", "t", 1.0),
    ("kt", "t", 1000.0),
    ("tCO2e", "tCO2e", 1.0),
    ("EUR bn", "EUR m", 1000.0),
]
REPORTS = [(f"{year}.pdf", 1, str(year), "report") for year in (2021, 2022, 2023)]
LATER_LANDED_AT = LANDED_AT + timedelta(days=1)


def make_fact(
    year: int, value, kpi: str = "Scrap", issuer_id: int = 1, **overrides
) -> dict:
    defaults = {
        "table_name": "waste",
        "unit": "t",
        "scope_boundary": "Group",
        "published_at": LANDED_AT,
    }
    return {
        **defaults,
        "year": str(year),
        "value": str(value),
        "kpi": kpi,
        "issuer_id": issuer_id,
        **overrides,
    }


def make_fact_series(kpi: str, *values, first_year: int = 2015) -> list[dict]:
    """Build one fact per consecutive year from first_year, skipping years whose value is None."""
    return [
        make_fact(year, value, kpi)
        for year, value in enumerate(values, first_year)
        if value is not None
    ]


def table(*row_labels: str, **cell_kwargs) -> list[dict]:
    return make_raw_cells(
        [["", "A", "B"], *([label, "1", "2"] for label in row_labels)], **cell_kwargs
    )


@pytest.fixture
def expect(spark, tmp_path):
    def assert_report_rows(
        report,
        columns: str,
        expected: list[tuple],
        facts: list[dict] = (),
        **tables: list,
    ) -> None:
        published_rows = [{"row_id": row_id, **row} for row_id, row in enumerate(facts)]
        input_dir = write_input_tables(
            tmp_path, published_kpis=published_rows * 2, unit_factors=UNITS, **tables
        )
        assert_same_rows(report(spark, input_dir).select(columns.split()), expected)

    return assert_report_rows


def test_year_over_year_requires_numeric_value_in_previous_year(expect):
    nulls = (None, None, None)
    expect(
        figures.kpi_year_over_year,
        "year previous_value change_abs change_pct",
        [
            (2015, *nulls),
            (2016, -4.0, 4.0, 100.0),
            (2017, 0.0, 5.0, None),
            (2019, *nulls),
            (2021, *nulls),
        ],
        make_fact_series("Scrap", -4, 0, 5, None, 7, "n/a", 9),
    )


def test_diff_compares_latest_two_publications_using_last_row_per_key(expect):
    old_facts = [make_fact(2020, 1, kpi) for kpi in ("Same", "Changed", "Removed")]
    new_values = [("Same", 9), ("Same", "1.0"), ("Changed", "n/a"), ("Added", 3)]
    oldest_fact = make_fact(
        2020, 5, "Forgotten", published_at=LANDED_AT - timedelta(days=1)
    )
    expect(
        figures.diff_publications,
        "kpi change_kind old_num new_num new_text",
        [
            ("Added", "added", None, 3.0, None),
            ("Changed", "changed", 1.0, None, "n/a"),
            ("Removed", "removed", 1.0, None, None),
        ],
        [
            *(
                make_fact(2020, value, kpi, published_at=LATER_LANDED_AT)
                for kpi, value in new_values
            ),
            *old_facts,
            oldest_fact,
            make_fact(2021, 1),
        ],
    )


def test_unit_conversion_requires_exactly_one_known_fragment(expect):
    expect(
        figures.convert_kpi_units,
        "unit status base_value",
        [
            ("net; kt; kt", "converted", 2000.0),
            ("kt; t", "ambiguous", None),
            ("KT", "unknown", None),
            ("", "unknown", None),
        ],
        [make_fact(2020, 2, unit=unit) for unit in ("net; kt; kt", "kt; t", "KT", None)]
        + [make_fact(2020, "n/a")],
    )


def test_dropped_disclosures_are_flagged_only_in_years_the_issuer_reports(expect):
    expect(
        figures.dropped_disclosures,
        "kpi year previous_value reason resumed_year",
        [("Scrap", 2016, 1.0, "text", 2017), ("Ash", 2017, 5.0, "absent", None)],
        make_fact_series("Scrap", 1, "n/a", 3, None, 4)
        + make_fact_series("Ash", None, 5),
    )


def test_scale_error_requires_over_100x_deviation_from_median_of_at_least_four_years(
    expect,
):
    expect(
        figures.flag_scale_errors,
        "kpi series_median ratio direction n_years",
        [("Beyond", 2.0, 100.5, "high", 4), ("Low", 200.0, 0.005, "low", 5)],
        make_fact_series("At", 1, 1, 3, 200)
        + make_fact_series("Beyond", 1, 1, 3, 201)
        + make_fact_series("Low", 1, 2, 200, 200, 200)
        + make_fact_series("Short", 1, 1, 0, -1, 9999),
    )


def test_five_year_window_ends_at_latest_issuer_year_even_if_non_numeric(expect):
    expect(
        figures.kpi_five_year_table,
        "kpi last_year value_0 value_1 value_2 value_3 value_4 n_years",
        [("Scrap", 2020, None, 5.0, None, 3.0, 2.0, 3)],
        make_fact_series("Scrap", 1, 2, 3, None, 5, "n/a") + make_fact_series("Old", 1),
    )


def test_forecast_preserves_year_gaps_and_can_be_negative(expect):
    expect(
        figures.forecast_kpi_values,
        "kpi n_years forecast_year slope forecast",
        [("Falling", 3, 2019, -2.0, -1.0), ("Flat", 3, 2018, 0.0, 0.1)],
        make_fact_series("Falling", 7, 5, None, 1, "n/a")
        + make_fact_series("Flat", 0.1, 0.1, 0.1)
        + make_fact_series("Short", 1, 2),
    )


def test_rollup_treats_null_pillar_as_group_not_subtotal(expect):
    expect(
        figures.kpi_rollup,
        "depth year pillar n_facts numeric_facts n_issuers n_kpis",
        [(0, None, None, 3, 2, 2, 2), (1, 2020, None, 3, 2, 2, 2)]
        + [
            (depth, 2020, *group)
            for depth in (2, 3, 4)
            for group in [("", 2, 1, 2, 1), ("P", 1, 1, 1, 1)]
        ],
        [
            make_fact(2020, 1),
            make_fact(2020, "n/a", issuer_id=2),
            make_fact(2020, 1, "Ash", pillar="P"),
        ],
    )


def test_tied_peers_share_rank_after_unit_conversion(expect):
    values = [
        (1, 9, "t"),
        (1, 2, "kt"),
        (2, 2000, "t"),
        (3, 1000, "t"),
        (4, 0, "t"),
        (5, 7, "t"),
    ]
    expect(
        figures.sector_peer_ranks,
        "issuer_id sector n_peers peer_rank peer_median",
        [
            *(
                (issuer, "Steel", 4, rank, 1500.0)
                for issuer, rank in enumerate([1, 1, 3, 4], 1)
            ),
            (5, "unknown", 1, 1, 7.0),
        ],
        [
            make_fact(2020, value, issuer_id=issuer, unit=unit)
            for issuer, value, unit in values
        ],
        issuers=[(issuer, "Name", "Steel") for issuer in range(1, 5)],
    )


def test_gap_requires_both_scopes_and_ratio_requires_nonzero_location_value(expect):
    values_by_year = {2018: (3, 4), 2019: (3, 0), 2020: (3, "n/a"), 2021: ("n/a", 4)}
    scopes = ("market-based", "location-based")
    expect(
        figures.market_location_gap,
        "year sides gap ratio",
        [
            (2018, "both", -1.0, 0.75),
            (2019, "both", 3.0, None),
            (2020, "market_only", None, None),
            (2021, "location_only", None, None),
        ],
        [
            make_fact(year, value, scope_boundary=scope)
            for year, pair in values_by_year.items()
            for scope, value in zip(scopes, pair)
        ],
    )


def test_sector_intensity_is_ratio_of_sums(expect):
    amounts = {1: (0, 3), 2: (2000, 1), 3: (-1, 1), 4: (5, 0)}
    expect(
        figures.carbon_intensity,
        "issuer_id sector intensity sector_intensity",
        [(1, "unknown", 0.0, 0.5), (2, "unknown", 2.0, 0.5)],
        [
            make_fact(2020, emissions, "Direct carbon releases", issuer, unit="tCO2e")
            for issuer, (emissions, _) in amounts.items()
        ]
        + [
            make_fact(2020, revenue, "Net turnover", issuer, unit="EUR bn")
            for issuer, (_, revenue) in amounts.items()
        ],
        issuers=[(1, "Name", None)],
    )


def test_restatement_requires_unambiguous_value_in_next_report(expect):
    rows_by_year = {
        2021: [("Restated", "10"), ("Zero", "0"), ("Same", "3"), ("Twice", "4")],
        2022: [
            ("Restated", "12"),
            ("Zero", "1"),
            ("Same", "3"),
            ("Twice", "5"),
            ("Twice", "6"),
        ],
        2023: [("Same", "99")],
    }
    tables = {
        year: [["", "FY 2021", "Aim"], *([*row, "1"] for row in rows)]
        for year, rows in rows_by_year.items()
    }
    expect(
        grids.find_restated_values,
        "kpi value_year first_value restated_value change_pct",
        [("Restated", 2021, 10.0, 12.0, 20.0), ("Zero", 2021, 0.0, 1.0, None)],
        raw_cells=[
            cell
            for year, rows in tables.items()
            for cell in make_raw_cells(rows, f"{year}.pdf")
        ],
        report_files=REPORTS,
    )


def test_total_check_allows_one_percent_tolerance(expect):
    body = [
        ["Wells", "60", "60", "n/a"],
        ["Rain", "41", "41.01"],
        ["Mains", "n/a"],
        ["TOTAL", "100", "100", "7"],
    ]
    expect(
        grids.check_total_rows,
        "col_no stated_total summed_total n_terms n_text agrees",
        [(1, 100.0, 101.0, 2, 1, True), (2, 100.0, 101.01, 2, 0, False)],
        raw_cells=make_raw_cells(
            [["", "A", "B", "C"], *body, ["Total", "1", "1", "1"]]
        ),
    )


def test_footnote_links_to_first_line_starting_with_exact_marker(expect):
    expect(
        cells.link_footnotes,
        "col_idx mark footnote",
        [(0, "¹", "Rounded up."), (0, "(a)", None), (1, "(IV)", "Estimated.")],
        raw_cells=make_raw_cells([["Wells¹(a)¹", "5 (IV)"]]) * 2,
        page_text=[
            (
                "a.pdf",
                1,
                "¹Glued.\n ¹ Rounded  up.\n¹ Second.\n(A) Capital.\r(IV)\tEstimated.",
            )
        ],
    )


def test_stitching_requires_consecutive_pages_and_matching_column_labels(expect):
    fragments = [
        ("4", ["x", "y"]),
        ("4", []),
        ("5", ["x"]),
        ("6", ["x"]),
        ("8", ["x"]),
        ("ix", ["x"]),
    ]
    expect(
        grids.stitch_continued_tables,
        "table_idx first_table_idx piece_no n_pieces rows_before",
        [
            (0, 0, 1, 3, 0),
            (2, 0, 2, 3, 2),
            (3, 0, 3, 3, 3),
            (4, 4, 1, 1, 0),
            (5, 5, 1, 1, 0),
        ],
        raw_cells=sum(
            (
                table(*labels, table_idx=idx, source_page=page)
                for idx, (page, labels) in enumerate(fragments)
            ),
            [],
        ),
    )


def test_repeated_attempts_do_not_inflate_grid_counts(expect):
    attempts = [
        ("1", "lattice", "error", 10),
        ("1", "lattice", "ok", 25),
        ("2", "lattice", "ok", None),
    ]
    attempts += [("1", "stream", "ok", None)]
    expect(
        quality.engine_yield,
        "engine n_attempts n_errors median_ms n_blocks usable_blocks usable_grids",
        [("lattice", 3, 1, 17.5, 2, 1, 2), ("stream", 1, 0, None, 1, 0, 0)],
        engine_attempts=[
            (attempt_id, "a.pdf", *fields, None, duration_ms, LANDED_AT)
            for attempt_id, (*fields, duration_ms) in enumerate(attempts)
        ]
        * 2,
        raw_cells=table("x")
        + table("x", table_idx=1)
        + table(page_block="2")
        + table("x", page_block="3"),
        report_files=[("a.pdf", 1, "2024", "report")],
    )


def test_pages_are_carried_forward_at_60_percent_similarity_threshold(expect):
    next_year_labels = {"7": "abcde", "8": "abcdef", "9": "ABC"}
    expect(
        grids.carry_manifest_forward,
        "doc page_no table_name similarity earlier_page",
        [("2022.pdf", 7, "water", 0.6, 1)],
        raw_cells=table(*"abc", doc="2021.pdf")
        + [
            cell
            for page, labels in next_year_labels.items()
            for cell in table(*labels, doc="2022.pdf", page_block=page)
        ],
        manifest=[
            (1, "2021", "2021.pdf", "1", "water"),
            (2, "2022", "2022.pdf", "9", "water"),
        ],
        report_files=REPORTS,
    )


def test_flags_values_more_than_10x_outside_published_range(expect):
    expect(
        quality.flag_implausible_values,
        "kpi value_num smallest largest n_facts",
        [("Scrap", -191.0, 10.0, 19.0, 10), ("Scrap", 0.9, 10.0, 19.0, 10)],
        make_fact_series("Scrap", *range(10, 20), first_year=2013)
        + make_fact_series("Ash", *range(10), first_year=2013),
        raw_cells=make_raw_cells(
            [
                ["", *"ABCDE"],
                ["Ash", "1", "1", "999 t"],
                ["Scrap", "190 t", "-191 t", "1t", "0.9t", "0t"],
            ]
        ),
        manifest=[(1, "2024", "a.pdf", "1", "waste")],
        report_files=[("a.pdf", 1, "2024", "report")],
    )


TOPICS = [
    ("water", "Nature", "Water", None, ["wells"]),
    ("waste", "Nature", "Waste", None, ["scrap"]),
]


def test_parse_profile_deduplicates_cells(expect):
    expect(
        cells.cell_parse_profile,
        "n_cells empty_cells no_value_cells text_cells parsed_cells unreadable_cells number_like_cells"
        " numeric_looking_cells",
        [(10, 2, 2, 1, 4, 1, 2, 3)],
        raw_cells=make_raw_cells(
            [
                [None, " ¹", "N/A", "–", "Wells"],
                ["1,234.5", ",5", "12 %", "7", "1.234.567"],
            ]
        )
        * 2,
    )


def test_conflict_requires_different_values_for_same_kpi_and_scope(expect):
    page_9_cells, page_8_cells = (
        make_raw_cells([["", "A", "B"], ["Wells", *pair]], page_block=page)
        for page, *pair in ("910", "820")
    )
    expect(
        quality.conflicting_kpi_values,
        "scope_boundary n_rows n_values min_value max_value source_pages",
        [("A", 3, 2, 1.0, 2.0, ["8", "9"])],
        raw_cells=page_9_cells + page_8_cells,
        manifest=[(1, "2024", "a.pdf", "9;8;9", "water")],
        report_files=[("a.pdf", 1, "2024", "report")],
    )


def test_page_counts_are_one_based_and_report_first_missing_page(expect):
    page_rows = [
        ("2021.pdf", page_no, text)
        for page_no, text in [(0, "x"), (1, "x"), (2, " \n"), (5, None)]
    ]
    expect(
        pages.document_page_counts,
        "doc last_page landed_pages missing_pages blank_pages first_missing_page",
        [
            ("2021.pdf", 5, 3, 2, 2, 3),
            ("2022.pdf", 2, 1, 1, 0, 1),
            ("2023.pdf", 0, 0, 0, 0, None),
        ],
        page_text=[
            *page_rows,
            *page_rows,
            ("2022.pdf", 2, "x"),
            ("unknown.pdf", 1, "x"),
        ],
        report_files=REPORTS,
    )


def test_engine_agreement_compares_text_frequencies_ignoring_position(expect):
    lattice_cells = make_raw_cells([["a", "a", "b¹", ""]])
    stream_cells = make_raw_cells([["b", "a"], ["A", "b"]], engine="stream")
    expect(
        quality.engine_agreement,
        "source_page lattice_cells stream_cells shared_cells agreement",
        [("1", 3, 4, 2, 0.4)],
        raw_cells=2 * lattice_cells
        + stream_cells
        + make_raw_cells([["a"]], page_block="2"),
    )


def test_coverage_status_identifies_stage_where_topic_is_missing(expect):
    manifest_entries = [
        ("a.pdf", "1", "water"),
        ("a.pdf", "?", "water"),
        ("a.pdf", "2", "waste"),
        ("b.pdf", " ? ", "water"),
    ]
    expect(
        quality.topic_coverage,
        "doc table_name manifest_rows kpi_rows numeric_rows status",
        [
            ("a.pdf", "water", 2, 3, 2, "EXTRACTED"),
            ("a.pdf", "waste", 1, 0, 0, "NO_ROWS"),
            ("b.pdf", "water", 1, 0, 0, "PAGES_UNKNOWN"),
            ("b.pdf", "waste", 0, 0, 0, "NOT_LISTED"),
        ],
        raw_cells=make_raw_cells(
            [["", "A", "B"], ["Wells", "1", "2"], ["Rain", "n/a"]]
        ),
        manifest=[
            (position, "2024", *row) for position, row in enumerate(manifest_entries)
        ],
        report_files=[
            ("a.pdf", 1, "2024", "report"),
            ("b.pdf", 2, "2024", "report"),
            ("c.pdf", 2, "2024", "overview"),
        ],
        topic_spec=TOPICS,
    )


def test_unlisted_pages_with_usable_tables_are_suggested_with_topics(expect):
    locations = [{"page_block": block} for block in ("2", "04", "5", "iv")] + [
        {"page_block": "4", "engine": "stream"}
    ]
    expect(
        quality.unlisted_table_pages,
        "page_no n_grids topics",
        [(4, 2, ["waste", "water"]), (5, 1, [])],
        raw_cells=[
            cell for location in locations for cell in table("Wells", **location)
        ]
        + make_raw_cells([["Bare"]], page_block="6"),
        manifest=[(1, "2024", "a.pdf", "3-1"), (2, "2024", "A.pdf", "5")],
        page_text=[("a.pdf", 4, "SCRAP near wells"), ("a.pdf", 2, "wells")],
        topic_spec=TOPICS,
    )


def test_streaming_assigns_all_page_references_to_each_matched_topic(expect):
    page_rows = [
        (1, "Wells, scrap: p. 010, page 9", LANDED_AT),
        (2, "wells p.9", LATER_LANDED_AT),
        (3, "p. 4", LATER_LANDED_AT),
    ]
    expect(
        streams.stream_topic_pages,
        "doc table_name matched_pages pages",
        [
            ("a.pdf", "water", 2, "9;10"),
            ("a.pdf", "waste", 1, "9;10"),
            ("b.pdf", "water", 1, "?"),
        ],
        page_text=[
            (doc, *row) for doc in ("a.pdf", "a.pdf", "2021.pdf") for row in page_rows
        ]
        + [("b.pdf", 1, "wells")],
        report_files=[
            *REPORTS,
            ("a.pdf", 1, "2023", "overview"),
            ("b.pdf", 1, "2023", "overview"),
        ],
        topic_spec=TOPICS,
    )


def test_streaming_counts_deduplicate_rows_and_group_by_raw_year(expect):
    facts = [
        make_fact(2020, 1),
        make_fact(2020, 2, category="", published_at=LATER_LANDED_AT),
        make_fact("FY20", 3, category="Waste"),
    ]
    expected = [("2020", "", 2, LATER_LANDED_AT), ("FY20", "Waste", 1, LANDED_AT)]
    expect(
        streams.stream_qa_counts,
        "year category n_rows last_published_at",
        expected,
        facts,
    )


def test_late_attempt_is_counted_in_its_event_time_hour(expect):
    attempt_specs = [
        ("error", 10, 0, LANDED_AT),
        ("empty", None, 59, LATER_LANDED_AT),
        ("ok", 40, 30, LATER_LANDED_AT),
        ("ok", None, 60, LATER_LANDED_AT),
    ]
    attempts = [
        (
            attempt_id,
            "a.pdf",
            "1",
            "lattice",
            status,
            None,
            duration_ms,
            LANDED_AT + timedelta(minutes=minute),
            landed_at,
        )
        for attempt_id, (status, duration_ms, minute, landed_at) in enumerate(
            attempt_specs
        )
    ]
    expect(
        streams.stream_engine_error_rates,
        "hour_start n_attempts n_errors n_empty error_rate mean_ms",
        [
            (LANDED_AT, 3, 1, 1, 1 / 3, 25.0),
            (LANDED_AT + timedelta(hours=1), 1, 0, 0, 0.0, None),
        ],
        engine_attempts=attempts * 2,
    )
