"""Edge-case input rows. All data is synthetic, including the garbled text."""

from datetime import datetime, timedelta

from tests.support import make_raw_cells

REPORT = "edge/2022/Bericht ü.pdf"
NEXT_REPORT = "edge/2023/report.pdf"
OVERVIEW = "edge/2023/overview.pdf"
ISSUER_ID = 9001
# This local time does not exist in Central Europe because of the DST transition.
DST_GAP_TIMESTAMP = datetime(2025, 3, 30, 2, 30)

_YEARLY_GRID = [
    ["Measure", "FY 2022", "FY 2021"],
    ["Fuel (GJ)", "10", "12"],
    ["Scrap", "1.234", "0"],
    ["Total", "11", "99"],
]
_EDGE_CASE_CELLS = [
    [
        "",
        "Market (based)",
        "Site (old (t))",
        "Site (old (t))",
        None,
        "Location based (kg)",
    ],
    ["Fuel ( )", "1", "2", "3", "", "4"],
    ["(GJ)", "\N{MINUS SIGN}0", "12,", "1.234.567", " ", "5 market-based"],
    ["Net (a(b))²", "(5 t)", "a 5x 5 b", "1,234,56", "(iv)", "n/a"],
    [
        "X (a(b(c)))",
        "CO2 output",
        "2023 2024 2025 2026 2027",
        "0,00001",
        "†",
        "0.00001",
    ],
    [
        "Heat (kg)",
        "7 kg",
        "based on the MARKET",
        "location-based",
        "",
        "8 location-based",
    ],
    [
        'Say "so", \\',
        "1\N{NARROW NO-BREAK SPACE}234,5",
        "12500000",
        "\N{GRINNING FACE}\x1c1",
        "",
        "Same",
    ],
    ["", "1", "2"],
    ["No values"],
]

RAW_CELLS = [
    *make_raw_cells(_YEARLY_GRID, REPORT, "1"),
    *make_raw_cells(_YEARLY_GRID, REPORT, "1"),
    *make_raw_cells(_YEARLY_GRID[:3], REPORT, "1", "stream"),
    *make_raw_cells(_EDGE_CASE_CELLS, REPORT, "2", table_idx=5),
    # A lattice grid with no body, so the stream grid is selected, and an engine that is never selected.
    *make_raw_cells([["A", "B"], ["x", "y"]], REPORT, "3"),
    *make_raw_cells(
        [["", "Releases", ""], ["in t", "2022", "2021"], ["Tier 1", "3,5", "4,25"]],
        REPORT,
        "3",
        "stream",
    ),
    *make_raw_cells(_YEARLY_GRID, REPORT, "4", "vision"),
    *make_raw_cells([[" ", None], ["(a)", "¹"]], REPORT, "5"),
    # A three-page table interrupted by a grid with no body, and a table with a non-numeric source page.
    *make_raw_cells(_YEARLY_GRID, REPORT, "6-9", table_idx=0, source_page="6"),
    *make_raw_cells([["Chart"]], REPORT, "6-9", table_idx=1, source_page="6"),
    *make_raw_cells(_YEARLY_GRID, REPORT, "6-9", table_idx=2, source_page="007"),
    *make_raw_cells(_YEARLY_GRID, REPORT, "6-9", table_idx=5000, source_page="8"),
    *make_raw_cells(_YEARLY_GRID, REPORT, "6-9", table_idx=5001, source_page="ix"),
    # A single-column grid whose empty cell has a lower source page than the other cells.
    *make_raw_cells(
        [[text] for text in ["a", "b", "a", "c", "d", "Share 45 % (net)", "Words"]],
        REPORT,
        "10",
    ),
    *make_raw_cells([[""]], REPORT, "10", source_page="09", first_row=20),
    *make_raw_cells(
        [
            ["", "FY 2023", "FY 2022"],
            ["Fuel (GJ)", "9", "11"],
            ["SCRAP", "1", "2"],
            ["Total", "3", "11"],
        ],
        NEXT_REPORT,
        "2",
    ),
]

_MULTILINE_TEXT = "Head\r\nHead\vTwo\x85Three\N{LINE SEPARATOR}Four\n \nFuel  12,5 t\t\t7\nFuel  12,5 t\t\t7\n(a)\n"
PAGE_TEXT = [
    (REPORT, 1, "See p. 2 and PAGE\n0002, not pages 9"),
    (
        REPORT,
        2,
        "² First.\n² Second.\n(iv)\N{NO-BREAK SPACE}(b)\n†\n  (t)  Tonnes  here\npage 12345 p.1234",
    ),
    (REPORT, 4, _MULTILINE_TEXT),
    (REPORT, 4, _MULTILINE_TEXT),
    (REPORT, 5, None),
    (REPORT, 11, _MULTILINE_TEXT),
    (REPORT, 12, "\N{IDEOGRAPHIC SPACE}"),
    (REPORT, 30, "p. 31"),
    (REPORT, 31, "p. 30, p. 31 and p. 999"),
    (REPORT, 1234, "p. 0"),
    (REPORT, 0, "cover"),
    (REPORT, 20000, "Back to p. 30 and p. 77"),
    (REPORT, 20001, "p. 12"),
    (OVERVIEW, 2, "REPAIR and Carbon, see p. 02; Corp. 2023"),
    (OVERVIEW, 3, "climate\ngas, solar"),
    (OVERVIEW, 4, "100% of it's ${x}, p. 10"),
    ("edge/unknown.pdf", 1, "carbon"),
]

REPORT_FILES = [
    (REPORT, ISSUER_ID, "2022", "report", None, None),
    (NEXT_REPORT, ISSUER_ID, "2023", "report", OVERVIEW, None),
    (
        "edge/2023/\N{GRINNING FACE}.pdf",
        ISSUER_ID,
        "2023",
        "report",
        OVERVIEW,
        "nowhere.pdf",
    ),
    (
        "edge/2023/\N{FULLWIDTH TILDE}.pdf",
        ISSUER_ID,
        "2023",
        "report",
        "edge/unknown.pdf",
        None,
    ),
    (OVERVIEW, ISSUER_ID, "2023", "overview", None, None),
    ("edge/self.pdf", ISSUER_ID, None, "amendment", None, "edge/self.pdf"),
    ("edge/into-ring.pdf", ISSUER_ID, "2023\n", "report", None, "edge/self.pdf"),
    ("edge/fork-a.pdf", ISSUER_ID, "2022", "amendment", None, REPORT),
    ("edge/fork-b.pdf", ISSUER_ID, "2022", "amendment", None, REPORT),
]

MANIFEST = [
    (
        9001,
        "2022",
        REPORT,
        "1; 2 ;;3;4;5;1",
        "carbon_ledger",
        "Nature",
        "Atmosphere",
        " n/a² ",
    ),
    (
        9002,
        "2022 ",
        REPORT,
        "6-9;10;?;12-11,4",
        "größe/a=b",
        None,
        ' "x",\r\ny\r',
        None,
    ),
    (9003, None, REPORT, "9-7,8-12;3-1;0;20000", None, None, None, "Same"),
    (9004, "", REPORT, "9-7,8-12;3-1;0;20000", "", "", "", "Same"),
    (
        9005,
        "2023\n",
        NEXT_REPORT,
        "\N{NO-BREAK SPACE}? ",
        "carbon_ledger",
        "Nature",
        "Atmosphere",
        "",
    ),
    (
        9006,
        "2022",
        REPORT + " ",
        "4 - 6;1-2-3;-4;iv",
        "carbon_ledger",
        "Nature",
        "Atmosphere",
        "",
    ),
    (9007, "2022", "", "1", "carbon_ledger", "Nature", "Atmosphere", ""),
    (9008, "2022", "", "1-5000", "carbon_ledger", "Nature", "Atmosphere", ""),
    (-1, "2022", REPORT, "2", "freshwater_use", "Nature", "Freshwater", "Same"),
]


def _make_edit(
    edit_id: int,
    manifest_pos: int,
    edit_kind: str,
    offset_minutes: int,
    pages: str | None = None,
) -> dict:
    row = (
        {
            "year": "2022",
            "pdf_path": REPORT,
            "pages": pages,
            "table_name": "carbon_ledger",
        }
        if pages
        else {}
    )
    edited_at = DST_GAP_TIMESTAMP + timedelta(minutes=offset_minutes)
    return {
        "edit_id": edit_id,
        "manifest_pos": manifest_pos,
        "edit_kind": edit_kind,
        "edited_at": edited_at,
        **row,
    }


MANIFEST_EDITS = [
    _make_edit(9001, 9001, "upsert", 0, "1"),
    _make_edit(9002, 9001, "delete", 200),
    _make_edit(9003, 9001, "upsert", 200, "3"),
    _make_edit(9003, 9001, "upsert", 200, "3"),
    {**_make_edit(9004, 9001, "upsert", 5, "2"), "landed_at": datetime(2025, 4, 9)},
    _make_edit(9005, 9002, "DELETE", 0),
    _make_edit(9006, 9003, "delete", 0),
    _make_edit(9007, 9999, "delete", 0),
]


def _make_attempt(
    attempt_id: int,
    block: str,
    engine: str,
    status: str,
    offset_seconds: float,
    landed_day: int = 10,
) -> tuple:
    started_at = DST_GAP_TIMESTAMP + timedelta(seconds=offset_seconds)
    return (
        attempt_id,
        REPORT,
        block,
        engine,
        status,
        None,
        None,
        started_at,
        datetime(2025, 3, landed_day),
    )


ENGINE_ATTEMPTS = [
    _make_attempt(9001, "3", "lattice", "error", 0, landed_day=31),
    _make_attempt(9002, "3", "stream", "ok", 600, landed_day=3),
    _make_attempt(9003, "4", "lattice", "empty", 1),
    _make_attempt(9004, "4", "stream", "error", 601.000001),
    _make_attempt(9005, "5", "lattice", "error", 7),
    _make_attempt(9006, "5", "lattice", "ok", 7),
    _make_attempt(9008, "5", "stream", "error", 7),
    _make_attempt(9007, "5", "stream", "empty", 7, landed_day=31),
    _make_attempt(9007, "5", "stream", "empty", 7, landed_day=31),
]


def _make_published_row(
    row_id: int,
    year: str | None,
    kpi: str | None,
    value: str | None,
    unit="t",
    scope="Group",
    edition=0,
) -> dict:
    kpi_fields = {
        "year": year,
        "kpi": kpi,
        "value": value,
        "unit": unit,
        "scope_boundary": scope,
    }
    return {
        "row_id": 90000 + row_id,
        "issuer_id": ISSUER_ID,
        "published_at": datetime(2023, 1 + edition, 1),
        **kpi_fields,
    }


PUBLISHED_KPIS = [
    *(
        _make_published_row(n, str(2010 + n), "Scrap", value)
        for n, value in enumerate(["0", "-5", "n/a", "5", "6", "7", "7e3", ".5"])
    ),
    _make_published_row(10, "2010", "Scrap", "-0.0", edition=2),
    _make_published_row(11, "2010", "Scrap", "9", edition=1),
    _make_published_row(12, "2010", "Scrap", "0", edition=1),
    _make_published_row(13, "2010", "Gone", "1e999", edition=1),
    _make_published_row(14, "2010", "New", None, unit=None, scope=None, edition=2),
    _make_published_row(15, "2010\n", "Scrap", "1\n"),
    _make_published_row(16, None, None, "NaN"),
    _make_published_row(17, "0001", "", "1"),
    _make_published_row(18, "2020", "Water", "2", unit="ML; x; ML"),
    _make_published_row(19, "2020", "Water", "2", unit="mL; ML"),
    _make_published_row(20, "2020", "Power", "3", scope="market-based"),
    _make_published_row(21, "2020", "Power", "0", scope="location-based"),
    _make_published_row(22, "2020", "Direct carbon releases", "0", unit="ktCO2e"),
    _make_published_row(23, "2020", "Net turnover", "2", unit="EUR bn"),
    _make_published_row(23, "2020", "Net turnover", "2", unit="EUR bn"),
    *(_make_published_row(30 + n, str(2015 + 2 * n), "Flat", "0.1") for n in range(3)),
]

EDGE_CASE_ROWS = {
    "raw_cells": RAW_CELLS,
    "page_text": PAGE_TEXT,
    "report_files": REPORT_FILES,
    "manifest": MANIFEST,
    "manifest_edits": MANIFEST_EDITS,
    "engine_attempts": ENGINE_ATTEMPTS,
    "published_kpis": PUBLISHED_KPIS,
    "topic_spec": [
        (
            "Edge topic",
            "P",
            "C",
            None,
            ["", None, "it's ${x}", "it's ${x}", "Carbon", "%"],
        )
    ],
}
