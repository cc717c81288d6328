"""Entity resolution for indicator names: map equivalent names to a single canonical catalogue entry.

A name consists of a *subject* and an optional qualifier: "Fines paid, joint ventures". Two subjects are linked if

  * their words match, ignoring stop words, plurals, `SYNONYMS` and word order between `DIRECTION_WORDS`;
  * one is a typo of a widely used subject, and not a valid name itself;
  * several sources report identical values under both, as happens when an indicator is renamed; or
  * they differ only by a pair of synonyms learned from such renames.

Text-based links are dropped when sources report both names side by side with different values. The remaining links
are clustered into connected components, and each cluster is named after its most widely used subject.
Captions that only give a unit, such as "in MWh", are not indicators and are excluded from the catalogue.
"""

from pyspark.sql import DataFrame

from gridharvest.functions.expressions import aliased_columns, once, over, quoted
from gridharvest.functions.numbers import first_calendar_year
from gridharvest.functions.text import distinct_words
from gridharvest.operators.facts import cast_published_rows
from gridharvest.operators.graphs import find_connected_components
from gridharvest.operators.scaling import attach, prefilter_by_key_hash
from gridharvest.operators.spelling import find_misspellings
from gridharvest.operators.unpivot import unpivot
from gridharvest.workspace import checkpointed, stored

# Synonym groups in sustainability reports; the first word of each group is the canonical form.
SYNONYMS = (
    ("emission", "release", "emitted", "released"),
    ("carbon", "ghg", "co2", "co2e", "co₂", "co₂e"),
    ("revenue", "sale"),
    ("employee", "staff", "workforce", "personnel", "headcount"),
    ("supplier", "vendor"),
    ("purchased", "bought", "procured"),
    ("expenditure", "spending", "spend", "outlay", "expense"),
    ("withdrawal", "intake", "withdrawn", "abstraction"),
    ("consumption", "use", "used", "usage", "consumed"),
    ("injury", "accident"),
    ("share", "proportion", "percentage"),
    ("effluent", "wastewater"),
    ("donation", "giving"),
)
STOP_WORDS = ("a", "an", "and", "number", "of", "the")
# Prepositions that affect meaning: "audits by suppliers" differs from "audits of suppliers".
DIRECTION_WORDS = (
    "at",
    "by",
    "for",
    "from",
    "in",
    "into",
    "on",
    "over",
    "per",
    "to",
    "with",
    "without",
)
# Delimiters between a subject and its qualifier.
QUALIFIER_START = r"(?:, | [-–—] | \(|:)"

# Minimum number of sources that must use a subject for it to be in the catalogue.
MIN_SOURCES = 3
# Values with fewer significant digits are likely to match by chance.
MIN_SIGNIFICANT_DIGITS = 4
# Minimum number of renamed subjects in which one word must replace another for them to count as synonyms.
MIN_RENAME_COUNT = 2
# A name counts as a mistake in a source that uses the correct name at least this many times as often.
RARE_VARIANT_RATIO = 3

# Link types (the `tie` column): equivalent wording, a typo, or an ambiguous typo that could be a different word.
_WORDS, _SLIP, _DOUBTFUL = map(quoted, ["words", "slip", "doubtful"])
_VALUE_COLUMNS = ["unit", "value_num"]


def with_source_id(df: DataFrame, report_files: DataFrame) -> DataFrame:
    """Add a numeric `source` ID: a hash of the document's issuer, or of `doc` itself if the issuer is unknown."""
    with_issuer = df.join(
        report_files.selectExpr("doc", "issuer_id", "year AS report_year"),
        "doc",
        "left",
    )
    return with_issuer.selectExpr(
        "* EXCEPT (issuer_id)",
        "xxhash64(issuer_id, IF(issuer_id IS NULL, doc, NULL)) AS source",
    )


def collect_name_usages(
    published: DataFrame, grids: DataFrame, report_files: DataFrame
) -> DataFrame:
    """Return one row per usage of an indicator name, with its `kpi`, `source`, `period`, `unit` and `value_num`.

    A period is a hash of the year and scope. Grid columns without a year default to the report year.
    """
    published_usages = (
        cast_published_rows(published.filter("kpi != ''"))
        .select(
            "row_id", "kpi", "issuer_id", "year", "scope_boundary", "unit", "value_num"
        )
        .distinct()
        .selectExpr(
            "kpi",
            "xxhash64(issuer_id) AS source",
            "xxhash64(year, scope_boundary) AS period",
            *_VALUE_COLUMNS,
        )
    )
    period = f"xxhash64(scope_boundary, IF({first_calendar_year('scope_boundary')} IS NULL, report_year, NULL))"
    grid_usages = unpivot(
        with_source_id(grids, report_files), "source", "report_year"
    ).selectExpr("kpi", "source", f"{period} AS period", *_VALUE_COLUMNS)
    return published_usages.unionByName(grid_usages)


def align_names_to_catalogue(usages: DataFrame) -> DataFrame:
    """Map each name to its `catalogue_kpi`, with its `qualifier` and the match method (`matched_by`).

    Unmatched names map to themselves; `in_catalogue` indicates whether enough sources use the entry.
    Unit captions have `matched_by` set to "unit" and a null `catalogue_kpi`.
    """
    usages = stored(usages)
    names = stored(_with_caption_flag(_split_name_qualifiers(usages), usages))
    captions = names.filter("is_caption").selectExpr(
        "kpi", "n_rows", "NULL", "qualifier", "'unit'", "false"
    )
    names = names.filter("NOT is_caption")
    forms = names.select("kpi", "form", "qualifier")
    name_sources = stored(usages.select("kpi", "source").distinct().join(forms, "kpi"))
    source_counts = name_sources.groupBy("form").agg(
        *aliased_columns(n_sources="count(DISTINCT source)")
    )
    subjects = stored(
        source_counts.selectExpr("*", f"{_canonical_key('form')} AS gist")
    )
    text_links = stored(
        _link_by_typos(subjects).union(
            _link_by_canonical_key(subjects).selectExpr("*", _WORDS)
        )
    )
    text_links = stored(
        _drop_contradicted_links(text_links, _slots(text_links, usages, name_sources))
    )
    rename_links = stored(_link_by_shared_values(usages, forms, subjects))
    synonym_links = stored(
        _link_by_learned_synonyms(rename_links, subjects).selectExpr(
            "*", f"{_WORDS} AS tie"
        )
    )
    synonym_links = stored(
        _drop_contradicted_links(
            synonym_links, _slots(synonym_links, usages, name_sources)
        ).select("a", "b")
    )
    links = text_links.select("a", "b").union(rename_links).union(synonym_links)
    clustered = checkpointed(
        names.join(subjects, "form")
        .join(find_connected_components(links).toDF("form", "group"), "form", "left")
        .join(
            text_links.filter(f"tie != {_WORDS}").selectExpr(
                "a AS form", "true AS is_slip"
            ),
            "form",
            "left",
        )
        .join(
            synonym_links.selectExpr(
                "explode(array(a, b)) AS form", "true AS has_synonym"
            ).distinct(),
            "form",
            "left",
        )
        .selectExpr("* EXCEPT (group)", "coalesce(group, form) AS group")
    )
    entries = clustered.groupBy("group").agg(
        *aliased_columns(
            entry="min_by(struct(subject, form, gist, n_sources), struct(-n_sources, -n_rows, kpi))"
        )
    )
    matched_by = """CASE
        WHEN form = entry.form THEN IF(qualifier = '', 'name', 'subject')
        WHEN gist = entry.gist THEN 'wording'
        WHEN is_slip THEN 'spelling'
        WHEN has_synonym THEN 'synonym'
        ELSE 'figures' END"""
    aligned = attach(clustered, entries, "group").selectExpr(
        "kpi",
        "n_rows",
        "entry.subject AS catalogue_kpi",
        "qualifier",
        f"{matched_by} AS matched_by",
        f"entry.n_sources >= {MIN_SOURCES} AS in_catalogue",
    )
    return aligned.union(captions)


def _split_name_qualifiers(usages: DataFrame) -> DataFrame:
    return (
        usages.groupBy("kpi")
        .agg(*aliased_columns(n_rows="count(*)"))
        .selectExpr(
            "*", once(subject=f"split(kpi, {quoted('(?<=.)' + QUALIFIER_START)}, 2)[0]")
        )
        .selectExpr(
            "*",
            "btrim(substr(kpi, length(subject) + 1), ' ,:-–—') AS qualifier",
            "trim(regexp_replace(lower(subject), '\\\\s+', ' ')) AS form",
        )
    )


def _with_caption_flag(names: DataFrame, usages: DataFrame) -> DataFrame:
    """Flag unit captions: lowercase "in" plus one or two words, or text used more often as a unit than as a name."""
    units = (
        usages.selectExpr("explode(split(unit, '; ')) AS bare")
        .groupBy("bare")
        .agg(*aliased_columns(unit_rows="count(*)"))
    )
    is_caption = "subject RLIKE '^in( [^ ]+){1,2}$' OR coalesce(unit_rows, 0) > n_rows"
    return (
        names.selectExpr(
            "*", "btrim(regexp_replace(subject, '^(?i)in ', ''), '()') AS bare"
        )
        .join(units, "bare", "left")
        .selectExpr(*names.columns, f"{is_caption} AS is_caption")
    )


def _canonical_key(form: str) -> str:
    """Build a match key: drop stop words, singularize, normalize synonyms and sort words between `DIRECTION_WORDS`."""
    words = f"array_except({_words('part')}, array({quoted(*STOP_WORDS)}))"
    singular = (
        "regexp_replace(regexp_replace(word, '(?<=..)ies$', 'y'), '(?<=..[^s])s$', '')"
    )
    synonym_map = ", ".join(
        quoted(word, canonical)
        for canonical, *variants in SYNONYMS
        for word in variants
    )
    canonical_word = f"coalesce(try_element_at(map({synonym_map}), word), word)"
    normalized = (
        f"transform(transform({words}, word -> {singular}), word -> {canonical_word})"
    )
    parts = f"split({form}, {quoted(rf'\b(?=(?:{"|".join(DIRECTION_WORDS)})\b)')})"
    return f"array_join(transform({parts}, part -> array_join(sort_array(array_distinct({normalized})), ' ')), ' > ')"


def _words(form: str) -> str:
    return distinct_words(form, r"[\p{L}\p{N}]+|[<>≤≥%]")


def _with_word_diff(links: DataFrame) -> DataFrame:
    """Add `only_a` and `only_b`, the words unique to each side of a link."""
    words_a, words_b = _words("a"), _words("b")
    return links.selectExpr(
        "*",
        once(
            only_a=f"array_except({words_a}, {words_b})",
            only_b=f"array_except({words_b}, {words_a})",
        ),
    )


def _link_by_canonical_key(subjects: DataFrame) -> DataFrame:
    """Link each subject (`a`) to the most widely used subject (`b`) with the same canonical key (`gist`)."""
    most_used = (
        subjects.filter("gist != ''")
        .groupBy("gist")
        .agg(*aliased_columns(b="min_by(form, struct(-n_sources, form))"))
    )
    return (
        attach(subjects, most_used, "gist")
        .filter("form != b")
        .selectExpr("form AS a", "b")
    )


def _link_by_typos(subjects: DataFrame) -> DataFrame:
    """Return the `find_misspellings` pairs that are spelling or spacing errors rather than word substitutions.

    Antonyms usually differ at the start of a word (direct/indirect, import/export), where typos are rare. Two edits
    there are never corrected, and one edit marks the link (`tie`) as doubtful. Short names (NOx, SOx) and words that
    appear in a catalogue subject are not corrected either.
    """
    candidates = checkpointed(
        find_misspellings(
            subjects.selectExpr("form", "n_sources AS weight"), MIN_SOURCES
        )
    )
    established = subjects.filter(f"n_sources >= {MIN_SOURCES}").join(
        candidates.toDF("form", "b"), "form", "left_anti"
    )
    vocabulary = established.selectExpr(f"explode({_words('form')}) AS word").distinct()
    word_diffs = _with_word_diff(candidates)
    with_real_word = word_diffs.selectExpr("a", "explode(only_a) AS word").join(
        vocabulary, "word", "left_semi"
    )

    def all_changed_words_match(condition: str) -> str:
        is_typo = f"greatest(length(wrong), length(meant)) > 3 AND ({condition})"
        return f"size(only_a) > 0 AND forall(only_a, wrong -> exists(only_b, meant -> {is_typo}))"

    is_minor_edit = """left(wrong, 2) = left(meant, 2) OR levenshtein(wrong, meant) = 1
        OR sort_array(split(wrong, '')) = sort_array(split(meant, ''))"""
    link_type = f"""CASE
        WHEN array_join({_words('a')}, '') = array_join({_words('b')}, '') THEN {_SLIP}
        WHEN has_real_word OR NOT ({all_changed_words_match(is_minor_edit)}) THEN NULL
        WHEN {all_changed_words_match('left(wrong, 1) = left(meant, 1)')} THEN {_SLIP}
        ELSE {_DOUBTFUL} END"""
    flagged = word_diffs.join(
        with_real_word.selectExpr("a", "true AS has_real_word").distinct(), "a", "left"
    )
    return flagged.selectExpr("a", "b", once(tie=link_type)).dropna()


def _slots(links: DataFrame, usages: DataFrame, name_sources: DataFrame) -> DataFrame:
    """Compute the row count and value range per period for validating links, limited to sources that use an `a`."""
    link_sources = name_sources.join(links.selectExpr("a AS form", "b"), "form")
    linked_forms = link_sources.selectExpr("source", "explode(array(form, b)) AS form")
    relevant_names = stored(
        name_sources.join(linked_forms, ["form", "source"], "left_semi")
    )
    return stored(
        prefilter_by_key_hash(usages, relevant_names, ["kpi", "source"])
        .join(relevant_names, ["kpi", "source"])
        .groupBy(
            "form",
            "source",
            *aliased_columns(period="xxhash64(period, unit, qualifier)"),
        )
        .agg(
            *aliased_columns(n="count(*)", low="min(value_num)", high="max(value_num)")
        )
    )


def _drop_contradicted_links(links: DataFrame, period_stats: DataFrame) -> DataFrame:
    """Drop links contradicted by most sources of `a`, based on usage counts and value ranges per period.

    A source contradicts a link if the two names have disjoint value ranges in most of its periods for `a`. A typo link
    is also dropped if most sources (and at least two) use `a` at least as often as `b`. A doubtful link is kept only
    if `a` is a rare variant in most sources.
    """
    stats_a = period_stats.withColumnRenamed("form", "a").join(links, "a")
    stats_b = period_stats.selectExpr(
        "form AS b", "source", "period", "n AS b_n", "low AS b_low", "high AS b_high"
    )
    per_source = (
        stats_a.join(stats_b, ["b", "source", "period"], "left")
        .groupBy(*links.columns, "source")
        .agg(
            *aliased_columns(
                n="sum(n)",
                differs="2 * count_if(high < b_low OR low > b_high) > count(*)",
            )
        )
        .join(
            stats_b.groupBy("b", "source").agg(*aliased_columns(b_n="sum(b_n)")),
            ["b", "source"],
            "left",
        )
    )
    is_rare_variant = f"coalesce(b_n, 0) >= {RARE_VARIANT_RATIO} * n"
    is_contradicted = f"""2 * count_if(differs) > count(*)
        OR tie != {_WORDS} AND 2 * count_if(n >= coalesce(b_n, 0)) > greatest(count(*), 2)
        OR tie = {_DOUBTFUL} AND 2 * count_if({is_rare_variant}) <= count(*)"""
    return (
        per_source.groupBy(*links.columns)
        .agg(*aliased_columns(opposed=is_contradicted))
        .filter("NOT opposed")
        .drop("opposed")
    )


def _link_by_learned_synonyms(
    rename_links: DataFrame, subjects: DataFrame
) -> DataFrame:
    """Link subjects that differ only by one word substitution, using synonym pairs learned from renames."""
    synonyms = (
        _with_word_diff(rename_links)
        .filter(
            "size(only_a) = 1 AND size(only_b) = 1 AND concat_ws('', only_a, only_b) NOT RLIKE '[0-9]'"
        )
        .groupBy(
            *aliased_columns(
                word="least(only_a[0], only_b[0])",
                synonym="greatest(only_a[0], only_b[0])",
            )
        )
        .count()
        .filter(f"count >= {MIN_RENAME_COUNT}")
    )
    substituted_form = "array_join(transform(split(a, ' '), own -> IF(own = word, synonym, own)), ' ') AS b"
    words = subjects.selectExpr(
        "form AS a", "explode(array_distinct(split(form, ' '))) AS word"
    )
    candidates = attach(words, synonyms, "word").selectExpr("a", substituted_form)
    matched = candidates.join(
        subjects.selectExpr("form AS b"), "b", "left_semi"
    ).select("a", "b")
    return matched.subtract(rename_links.union(rename_links.select("b", "a")))


def _link_by_shared_values(
    usages: DataFrame, forms: DataFrame, subjects: DataFrame
) -> DataFrame:
    """Link subjects that share distinctive values in at least half the sources of the less common subject.

    A similarity join with prefix filtering finds all such pairs. "Total" is excluded because it repeats the value
    of a single-row table without being an alias for that row.
    """
    value_key = ["source", "period", *_VALUE_COLUMNS]
    significant_digits = "length(btrim(translate(substring_index(string(value_num), 'E', 1), '-.', ''), '0'))"
    # Almost all values appear under only one name and are filtered out after the first shuffle.
    distinctive_values = stored(
        usages.filter(
            f"{significant_digits} >= {MIN_SIGNIFICANT_DIGITS} AND value_num NOT BETWEEN 1900 AND 2099"
        )
        .selectExpr(
            "*",
            f"min(kpi) {over(*value_key)} != max(kpi) {over(*value_key)} AS is_shared",
        )
        .filter("is_shared")
        .join(forms.filter("form != 'total'"), "kpi")
        .join(subjects.filter(f"n_sources >= {MIN_SOURCES}"), "form")
        .selectExpr(*value_key, "struct(n_sources, form) AS own")
        .distinct()
    )
    match_counts = (
        distinctive_values.groupBy(*value_key)
        .agg(*aliased_columns(n_others="count(*) - 1"))
        .filter("n_others > 0")
    )
    shared_values = stored(attach(distinctive_values, match_counts, value_key))
    other_subjects = shared_values.selectExpr(*value_key, "own AS wider")
    # A link needs this many matching sources, so skipping fewer of a subject's highest fan-out sources still leaves one.
    min_overlap = f"greatest({MIN_SOURCES}, ceil(own.n_sources / 2))"
    prefix_sources = (
        shared_values.groupBy("own", "source")
        .agg(*aliased_columns(n_pairs="sum(n_others)"))
        .selectExpr(
            "own",
            "source",
            f"row_number() {over('own', order='n_pairs DESC, source')} AS place",
        )
        .filter(f"place >= {min_overlap}")
    )
    candidates = (
        shared_values.join(prefix_sources, ["own", "source"], "left_semi")
        .join(other_subjects, value_key)
        .filter("own < wider")
        .select("own", "wider")
        .distinct()
    )
    return (
        candidates.join(shared_values, "own")
        .join(other_subjects, [*value_key, "wider"])
        .groupBy("own", "wider")
        .agg(
            *aliased_columns(
                n_agreeing="least(count(DISTINCT source), count(DISTINCT value_num))"
            )
        )
        .filter(f"n_agreeing >= {min_overlap}")
        .selectExpr("own.form AS a", "wider.form AS b")
    )
