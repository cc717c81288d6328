"""Tests for how much intermediate data the operators shuffle and materialize."""

from hashlib import sha256

from gridharvest.learning.catalogue import align_names_to_catalogue, with_source_id
from gridharvest.learning.families import cluster_table_families
from gridharvest.learning.text_labels import predict_labels
from gridharvest.operators import scaling
from gridharvest.operators.cascade import sort_in_document_order
from gridharvest.operators.cells import clean_cells
from gridharvest.operators.grids import build_grids
from gridharvest.operators.lost_figures import find_unextracted_numbers
from gridharvest.operators.quality import (
    find_conflicting_values,
    find_duplicate_kpis,
    sample_rows,
)
from gridharvest.operators.table_matching import (
    carry_forward_pages,
    find_matching_tables,
)
from gridharvest.operators.topics import Topics
from gridharvest.plans.cells import parse_cell_values
from gridharvest.plans.inputs import read_landed_tables
from gridharvest.sources.tables import CELL_KEY
from gridharvest.streaming.indexed_log import IndexedLog
from gridharvest.streaming.live_table import LiveTable
from gridharvest.workspace import stored
from tests.support import (
    assert_same_rows,
    create_df,
    make_raw_cells,
    shuffles,
    to_sorted_tuples,
    write_input_tables,
)


def make_incompressible_name(seed: int) -> str:
    """Return a synthetic name that compresses poorly."""
    return sha256(str(seed).encode()).hexdigest()


def table(row_labels: list[str], n_columns: int = 2) -> list[list[str]]:
    return [
        ["", *["Site"] * n_columns],
        *([label, *map(str, range(n_columns))] for label in row_labels),
    ]


def test_family_clustering_avoids_shuffling_every_grid_term(spark, tmp_path):
    # Use a synthetic vocabulary for each family.
    vocabularies = [
        [prefix + first + second for first in "abcdefghij" for second in "abcdefghij"]
        for prefix in "xy"
    ]
    cells = [
        cell
        for n in range(200)
        for cell in make_raw_cells(
            table([" ".join(vocabularies[n % 2])]), f"{n % 8}.pdf", str(n)
        )
    ]
    grids_df = with_source_id(
        build_grids(create_df(spark, "raw_cells", cells)),
        create_df(spark, "report_files", []),
    )
    with shuffles(spark, tmp_path) as metrics:
        results = cluster_table_families(
            grids_df, Topics(create_df(spark, "topic_spec", [])), passes=1
        ).collect()
    assert (
        len(results) == 200
        and len({(int(row.page_block) % 2, row.family_id) for row in results}) == 2
    )
    assert {row.family_grids for row in results} == {100}
    assert metrics.records < 200 * 100


def test_term_repeated_across_grid_bands_is_counted_once(spark):
    label_lists = [
        ["Wells", "Rain", "Wells", "Sea", "Wells"],
        ["Vans", "Rain"],
        ["Heat"],
    ]
    cells_df = create_df(
        spark,
        "raw_cells",
        [
            cell
            for n in range(9)
            for cell in make_raw_cells(table(label_lists[n % 3]), f"{n}.pdf")
        ],
    )
    files_df = create_df(spark, "report_files", [])
    matcher = Topics(create_df(spark, "topic_spec", []))
    single_band_df, multi_band_df = (
        cluster_table_families(
            with_source_id(build_grids(cells_df, height), files_df), matcher, passes=1
        )
        for height in (64, 2)
    )
    assert_same_rows(multi_band_df, single_band_df)


def test_skew_aware_join_matches_non_broadcast_keys(spark, monkeypatch):
    monkeypatch.setattr(scaling, "BROADCAST_ROWS", 8)
    df = spark.range(100).selectExpr("id", "nullif(id % 25, 3) AS key")
    lookup_df = spark.range(40).selectExpr(
        "id div 2 AS key", "id AS value", "IF(id < 4, 100, 1) AS demand"
    )
    assert_same_rows(
        scaling.skew_aware_lookup_join(df, lookup_df, "key"),
        df.join(lookup_df.drop("demand"), "key"),
    )


def test_frequent_tokens_are_scored_map_side(spark, tmp_path):
    tokens_expr = "array_append(transform(sequence(10, 59), n -> string(n)), string(id % 3)) AS tokens"
    training_df = spark.range(30).selectExpr(
        tokens_expr, "string(id % 3) AS label", "1 AS weight"
    )
    with shuffles(spark, tmp_path) as metrics:
        predictions = dict(
            to_sorted_tuples(
                predict_labels(
                    training_df, spark.range(500).selectExpr("id", tokens_expr)
                ),
                "id",
                "int(guess)",
            )
        )
    assert predictions == {row_id: row_id % 3 for row_id in range(500)}
    assert metrics.records < 500 * 50 / 2


def test_document_order_sort_shuffles_fewer_bytes_than_plain_order_by(spark, tmp_path):
    rows_expr = "transform(sequence(1, 12), n -> array('', 'a|b', string(hash(id, n) % 99), string(hash(n, id) % 9999), ''))"
    sort_key_exprs = [
        "id * 7 % 500 AS manifest_pos",
        "1 AS block_pos",
        "1 AS table_no",
        "0 AS rows_before",
    ]
    tables_df = spark.range(500).selectExpr(
        *sort_key_exprs,
        "array('a', 'b', 'c', 'd', 'e') AS labels",
        f"{rows_expr} AS rows",
    )
    with shuffles(spark, tmp_path) as baseline_metrics:
        expected = tables_df.orderBy("manifest_pos").collect()
    with shuffles(spark, tmp_path) as metrics:
        assert (
            sort_in_document_order(tables_df).select(tables_df.columns).collect()
            == expected
        )
    assert metrics.bytes < 0.8 * baseline_metrics.bytes


def test_reading_landed_tables_limits_input_partition_size(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "5m")
    read_landed_tables(session, write_input_tables(tmp_path), "raw_cells")
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "8m"
    assert session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "5m"


def test_unextracted_numbers_resolve_source_pages_without_shuffling_every_cell(
    spark, tmp_path
):
    cells = make_raw_cells(
        [
            *table(["Wells"] * 199, 7),
            ["Rain", "1.2.3", "1", "1", "1", "1", "1", "4.5.6"],
        ]
    )
    cells[-1]["source_page"] = "2"
    raw_cells_df = create_df(spark, "raw_cells", cells + cells[-8:])
    blocks_df = create_df(spark, "doc string, page_block string", [("a.pdf", "1")])
    with shuffles(spark, tmp_path) as metrics:
        unextracted = to_sorted_tuples(
            find_unextracted_numbers(
                build_grids(raw_cells_df), blocks_df, raw_cells_df
            ),
            "source_page",
            "clean_text",
        )
    assert unextracted == [("1", "1.2.3"), ("2", "4.5.6")]
    assert metrics.records < len(cells) / 10


def test_appended_batch_is_read_from_log_without_shuffle(spark, tmp_path):
    spark.range(1000).write.parquet(source_dir := str(tmp_path / "inbox"))
    log = IndexedLog(
        spark.readStream.schema("id bigint").parquet(source_dir),
        str(tmp_path / "log"),
        ["id"],
    )
    appended_dfs = []
    LiveTable(
        log.entries,
        str(tmp_path),
        ["id"],
        lambda _, *batch_args: appended_dfs.append(log.append(*batch_args)[1]),
    ).catch_up()
    (appended_df,) = appended_dfs
    with shuffles(appended_df.sparkSession, tmp_path) as metrics:
        assert len(appended_df.collect()) == 1000
    assert metrics.records == 0


def test_catalogue_alignment_shuffles_name_occurrences_by_value_only_once(
    spark, tmp_path
):
    kpi_expr = "array('Wells', 'Lorries', 'Heat sold')[id % 3] AS kpi"
    measurement_exprs = [
        "id % 5 AS source",
        "id AS period",
        "'t' AS unit",
        "id + 3000.5D AS value_num",
    ]
    with shuffles(spark, tmp_path) as metrics:
        aligned = to_sorted_tuples(
            align_names_to_catalogue(
                spark.range(30_000).selectExpr(kpi_expr, *measurement_exprs)
            ),
            "catalogue_kpi",
            "n_rows",
        )
    assert aligned == [("Heat sold", 10_000), ("Lorries", 10_000), ("Wells", 10_000)]
    assert metrics.records < 3.5 * 30_000


def test_duplicate_kpi_check_shuffles_scopes_once_and_preaggregates_hot_keys(
    spark, tmp_path
):
    kpi_expr = "IF(id < 10000, string(id div 20), 'Total')"
    scope_expr = "string(id % 20)"
    dataset_df = spark.range(40_000).selectExpr(
        "'2024' AS year", f"{kpi_expr} AS kpi", f"{scope_expr} AS scope_boundary"
    )
    with shuffles(spark, tmp_path) as metrics:
        duplicates = to_sorted_tuples(find_duplicate_kpis(dataset_df))
    counts_by_kpi = {str(name): 20 for name in range(500)} | {"Total": 30_000}
    assert_same_rows(
        duplicates,
        [
            ("2024", kpi, str(n), count, count // 20)
            for kpi, count in counts_by_kpi.items()
            for n in range(20)
        ],
    )
    assert metrics.records < 1.5 * 10_000


def make_two_year_dataset(spark, name_length: int) -> tuple:
    """Return the grids and report files for 20 issuers that publish the same long table in two consecutive years."""
    docs = [
        "".join(
            make_incompressible_name(100 * n + part)
            for part in range(name_length // 64)
        )
        for n in range(40)
    ]
    cells = [
        cell
        for doc in docs
        for cell in make_raw_cells(table([f"Site {n}" for n in range(30)]), doc)
    ]
    files = [(doc, n // 2, str(2023 + n % 2), "report") for n, doc in enumerate(docs)]
    return build_grids(create_df(spark, "raw_cells", cells)), create_df(
        spark, "report_files", files
    )


def test_carry_forward_pages_avoids_shuffling_document_name_per_label(spark, tmp_path):
    grids_df, files_df = make_two_year_dataset(spark, 8192)
    manifest_rows = [
        (row.issuer_id, row.year, row.doc, "1", "sites")
        for row in files_df.filter("year = '2023'").collect()
    ]
    with shuffles(spark, tmp_path) as metrics:
        results = carry_forward_pages(
            grids_df, files_df, create_df(spark, "manifest", manifest_rows)
        ).collect()
    assert [(row.table_name, row.similarity) for row in results] == [
        ("sites", 1.0)
    ] * 20
    assert metrics.bytes < 40 * 30 * 8192


def test_table_matching_avoids_shuffling_document_name_per_label(spark, tmp_path):
    def measure_shuffle_bytes(name_length: int) -> int:
        with shuffles(spark, tmp_path) as metrics:
            assert [
                row.similarity
                for row in find_matching_tables(
                    *make_two_year_dataset(spark, name_length)
                ).collect()
            ] == [1.0] * 20
        return metrics.bytes

    copies_per_name = (
        (measure_shuffle_bytes(64 + 4096) - measure_shuffle_bytes(64)) / 4096 / 40
    )
    assert copies_per_name < 12


def test_conflict_detection_shuffles_values_once(spark, tmp_path):
    constant_exprs = [
        f"'' AS {column}"
        for column in ("doc", "year", "table_name", "unit", "scope_boundary")
    ]
    kpi_expr = "string(id div 2) AS kpi"
    value_expr = "CASE id WHEN 1 THEN 5D WHEN 3 THEN -0D ELSE 0D END AS value_num"
    ids_df = spark.range(2000).filter("id < 4 OR id % 2 = 0")
    dataset_df = stored(
        ids_df.selectExpr(
            *constant_exprs, kpi_expr, value_expr, "string(id) AS source_page"
        )
    )
    with shuffles(spark, tmp_path) as metrics:
        conflicts = to_sorted_tuples(find_conflicting_values(dataset_df))
    assert conflicts == [("", "", "", "0", "", "", 2, 2, 0.0, 5.0, ["0", "1"])]
    assert metrics.records <= dataset_df.count()


def test_deduplication_shuffles_cells_in_tiles(spark, tmp_path):
    cells = make_raw_cells([[None, "", "Wells¹", *["1"] * 67]] * 70, first_row=-3)
    with shuffles(spark, tmp_path) as metrics:
        cleaned = to_sorted_tuples(
            clean_cells(create_df(spark, "raw_cells", cells + cells[::7]))
        )
    assert_same_rows(
        cleaned,
        [
            (*map(cell.get, CELL_KEY), (cell["text"] or "").rstrip("¹"))
            for cell in cells
        ],
    )
    assert 6 <= metrics.records < len(cells) / 100


def test_parsing_avoids_shuffling_individual_cells(spark, tmp_path):
    cells = make_raw_cells([["1.234,5 t", "", "†"]] * 1000)
    with shuffles(spark, tmp_path) as metrics:
        parsed = to_sorted_tuples(
            parse_cell_values(spark, write_input_tables(tmp_path, raw_cells=cells * 2)),
            "value_num",
            "unit",
        )
    assert parsed == [(1234.5, "t")] * 1000
    assert metrics.records < 100


def test_parsing_shuffles_only_tiles_with_duplicates(spark, tmp_path):
    grids = [
        make_raw_cells(
            [[make_incompressible_name(50 * n + row), "1,5 t"] for row in range(50)],
            f"{n}.pdf",
        )
        for n in range(100)
    ]
    cells = [cell for grid in grids for cell in grid]
    input_dir = write_input_tables(tmp_path, raw_cells=cells + grids[7] + cells[-1:])
    with shuffles(spark, tmp_path) as metrics:
        parsed = to_sorted_tuples(parse_cell_values(spark, input_dir), *CELL_KEY)
    assert_same_rows(parsed, [tuple(map(cell.get, CELL_KEY)) for cell in cells])
    assert metrics.bytes < sum(len(cell["text"]) for cell in cells) / 10
