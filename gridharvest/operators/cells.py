"""Cell-level cleaning, parsing and profiling, independent of a cell's position in its grid."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from gridharvest.functions.expressions import aliased_columns, once, quoted
from gridharvest.functions.labels import (
    LOCATION_BASED,
    MARKET_BASED,
    label_base,
    label_unit,
)
from gridharvest.functions.numbers import (
    extract_first_numeral,
    is_no_value,
    is_number_like,
    looks_numeric,
    parse_numeral,
)
from gridharvest.functions.text import clean_text, full_match
from gridharvest.operators.scaling import attach
from gridharvest.sources.tables import CELL_KEY, GRID_KEY, TILE_HASH_EXPR
from gridharvest.workspace import stored

# A single separator followed by exactly three digits is a thousands or a decimal separator, depending on the locale.
AMBIGUOUS_NUMBER_PATTERN = "[-+]?[1-9][0-9]{0,2}[.,][0-9]{3}"
# Size in 64-bit words of the bitmap that flags tiles with duplicate cells; fixed regardless of input size.
DECIMAL_MARK_BITMAP_WORDS = 1 << 18
# Number of columns per tile that duplicate detection can distinguish; each one adds a per-cell cost.
POSITION_BITMAP_COLUMNS = 16


def clean_cells(raw_cells: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Deduplicate cells and clean their `text`, keeping any `passthrough_columns`.

    Only tiles that may contain duplicates are shuffled. Cells are grouped by tile so that the wide grid key is not
    repeated for every cell.
    """
    unique_cells, possible_duplicates = _split_by_duplicate_risk(
        raw_cells.select(*CELL_KEY, *passthrough_columns, "text")
    )
    tiles = possible_duplicates.groupBy(
        *GRID_KEY, *passthrough_columns, *aliased_columns(patch=TILE_HASH_EXPR)
    )
    cells_per_tile = tiles.agg(
        *aliased_columns(cells="collect_set(struct(row_idx, col_idx, text))")
    )
    deduplicated = cells_per_tile.selectExpr(
        *GRID_KEY, *passthrough_columns, "inline(cells)"
    ).unionByName(unique_cells)
    return deduplicated.selectExpr(
        *CELL_KEY, *passthrough_columns, once(text=clean_text("text"))
    )


def clean_non_empty_cells(raw_cells: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Apply `clean_cells` and drop cells that are empty after cleaning."""
    return clean_cells(raw_cells.filter("text != ''"), *passthrough_columns).filter(
        "text != ''"
    )


def with_parsed_value(cells: DataFrame) -> DataFrame:
    """Parse the cleaned `text` into `value_num`, `value_unit` and `note`, each null if absent.

    The text remaining after the first numeral is removed is the unit, unless it names an accounting method.
    Text without digits is treated as a note.
    """
    remainder_expr = "CASE numeral WHEN text THEN '' WHEN '' THEN text ELSE btrim(replace(text, numeral), ' ;,') END"
    is_note = f"numeral = '' OR rest IN ({quoted(MARKET_BASED, LOCATION_BASED)})"
    return (
        cells.selectExpr("*", f"{extract_first_numeral('text')} AS numeral")
        .selectExpr(
            "*", f"{parse_numeral('numeral')} AS value_num", f"{remainder_expr} AS rest"
        )
        .selectExpr(
            "* EXCEPT (rest)",
            f"IF({is_note} OR rest = '', NULL, rest) AS value_unit",
            f"IF(({is_note}) AND rest != '', rest, NULL) AS note",
        )
    )


def build_label_vocabulary(raw_cells: DataFrame) -> DataFrame:
    """Return each distinct cell text with its base label, trailing unit and cell count."""
    return (
        clean_non_empty_cells(raw_cells)
        .groupBy("text")
        .count()
        .select(
            *aliased_columns(
                label="text",
                base=label_base("text"),
                unit=label_unit("text"),
                n_cells="count",
            )
        )
    )


def profile_cell_parsing(raw_cells: DataFrame) -> DataFrame:
    """Count cells per document by parse outcome: empty, no-value placeholder, text, parsed or unparseable."""
    return (
        with_parsed_value(clean_cells(raw_cells))
        .groupBy("doc")
        .agg(
            *aliased_columns(
                n_cells="count(*)",
                empty_cells="count_if(text = '')",
                no_value_cells=f"count_if(numeral = '' AND {is_no_value('text')})",
                text_cells=f"count_if(numeral = '' AND text != '' AND NOT {is_no_value('text')})",
                parsed_cells="count(value_num)",
                unreadable_cells="count_if(numeral != '' AND value_num IS NULL)",
                number_like_cells=f"count_if(numeral != '' AND {is_number_like('text')})",
                numeric_looking_cells=f"count_if(numeral != '' AND {looks_numeric('text')})",
            )
        )
    )


def resolve_ambiguous_numerals(raw_cells: DataFrame) -> DataFrame:
    """Parse ambiguous numerals like "1.234" using the most common decimal separator among the document's other numbers."""
    numerals = raw_cells.filter(
        "contains(text, ',') OR contains(text, '.')"
    ).selectExpr(*CELL_KEY, once(numeral=extract_first_numeral(clean_text("text"))))
    trimmed_expr = "btrim(numeral, ' ,.')"
    classified = numerals.selectExpr(
        "*",
        once(
            vote=f"regexp_extract({trimmed_expr}, '([.,])[0-9][0-9]?$', 1)",
            ambiguous=full_match(trimmed_expr, AMBIGUOUS_NUMBER_PATTERN),
        ),
    )
    # Both branches below reuse this shuffle, because neither of their filters can be pushed down past it.
    relevant_numerals = (
        classified.filter("doc IS NOT NULL AND (ambiguous OR vote != '')")
        .selectExpr(*CELL_KEY, "IF(ambiguous, numeral, '') AS numeral", "vote")
        .distinct()
        .selectExpr(*CELL_KEY, "numeral", once(vote="vote"))
    )
    majority_expr = "CASE sign(count_if(vote = ',') - count_if(vote = '.')) WHEN 1 THEN ',' WHEN -1 THEN '.' END"
    decimal_separators = relevant_numerals.groupBy("doc").agg(
        *aliased_columns(decimal_mark=majority_expr)
    )
    resolved_expr = f"""CASE
        WHEN decimal_mark IS NULL THEN default_value
        WHEN contains({trimmed_expr}, decimal_mark) THEN double(replace({trimmed_expr}, ',', '.'))
        ELSE double(translate({trimmed_expr}, ',.', '')) END"""
    return (
        attach(relevant_numerals.filter("vote = ''"), decimal_separators, "doc")
        .selectExpr("*", f"{parse_numeral('numeral')} AS default_value")
        .selectExpr(
            *CELL_KEY,
            "decimal_mark",
            "default_value",
            f"{resolved_expr} AS resolved_value",
        )
    )


def find_frequent_units(
    raw_cells: DataFrame, unit_factors: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Return the units found in at least `min_share` of the cells that have a unit, and whether each is convertible.

    Counts come from a fixed-size frequent-items sketch with an error below a tenth of `min_share`,
    so units just under the threshold may also be returned.
    """
    candidate_cells = raw_cells.filter(
        f"NOT {looks_numeric('text')} AND text RLIKE '[0-9]'"
    )
    parsed_cells = with_parsed_value(clean_non_empty_cells(candidate_cells))
    threshold = 0.9 * min_share
    top_k_expr = (
        f"approx_top_k(value_unit, {int(1 / threshold) + 2}, {int(50 / min_share)})"
    )
    frequent_units = (
        parsed_cells.agg(*aliased_columns(top=top_k_expr, n_units="count(value_unit)"))
        .selectExpr("n_units", "inline(top)")
        .filter(f"item IS NOT NULL AND count >= {threshold} * n_units")
        .selectExpr("item AS unit", "count AS est_cells")
    )
    known_units = unit_factors.select("unit", lit(True).alias("is_known"))
    return frequent_units.join(known_units, "unit", "left").fillna({"is_known": False})


def _split_by_duplicate_risk(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split cells into those in guaranteed duplicate-free tiles and all others, without shuffling the cells.

    A tile is flagged if it has more cells than distinct positions. Hash or position collisions only cause false positives.
    """
    tile_hash = f"xxhash64({', '.join(GRID_KEY)}, {TILE_HASH_EXPR})"
    word_index = f"pmod(patch, {DECIMAL_MARK_BITMAP_WORDS})"
    bit_mask = "shiftleft(1L, int(shiftrightunsigned(patch, 58)))"
    positions = cells.selectExpr(
        f"{tile_hash} AS patch",
        f"pmod(col_idx, {POSITION_BITMAP_COLUMNS}) AS col",
        "row_idx",
    )
    position_count = " + ".join(
        f"bit_count(bit_or(IF(col = {n}, shiftleft(1L, row_idx), 0L)))"
        for n in range(POSITION_BITMAP_COLUMNS)
    )
    tile_counts = positions.groupBy("patch").agg(
        *aliased_columns(n_cells="count(*)", n_places=position_count)
    )
    flagged = tile_counts.filter("n_cells IS DISTINCT FROM n_places")
    bitmap = broadcast(
        stored(
            flagged.groupBy(*aliased_columns(word=word_index)).agg(
                *aliased_columns(bits=f"bit_or({bit_mask})")
            )
        )
    )
    hashed_cells = cells.selectExpr("*", f"{tile_hash} AS patch")
    is_flagged = expr(f"word = {word_index} AND (bits & {bit_mask}) != 0")
    return tuple(
        hashed_cells.join(bitmap, is_flagged, how).drop("patch")
        for how in ("left_anti", "left_semi")
    )
