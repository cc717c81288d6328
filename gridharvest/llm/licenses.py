"""License notice detection with a paragraph classifier and template verification, using only Spark SQL.

Paragraphs are split into statements so that multiple notices are classified independently. The classifier is a
logistic regression on unigrams and bigrams, with one probability per license family and one for unknown licenses.
Its temperature and probability threshold are calibrated on a validation set grouped by wording.

A predicted family is verified in both directions: the statement must contain most of one of the family's templates,
and that template must contain all of the statement's restrictions. A notice with no confirmed family is unknown.
"""

import json
from dataclasses import dataclass
from zlib import crc32

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, inline, lit

from gridharvest.functions.expressions import let, aliased_columns, once, over, quoted
from gridharvest.llm import license_texts as texts
from gridharvest.llm.license_texts import NO_NOTICE, PROPRIETARY, RESERVED, UNKNOWN
from gridharvest.session import tune_session
from gridharvest.workspace import stored

TEMPLATES = {
    name: texts.LICENSE_NAMES.get(name, []) + texts.CLAUSES.get(name, [])
    for name in texts.LICENSE_NAMES | texts.CLAUSES
}
# Minimum fraction of a template's n-grams that a statement must contain to confirm the template's family.
CONFIRMATION_THRESHOLD = 0.75
# Maximum vocabulary size, which bounds the model size regardless of the training data.
MAX_FEATURES = 1 << 18
# Calibration search grid, and the cost of a false positive relative to a false negative.
TEMPERATURES = [0.7, 1.0, 1.4, 2.0, 3.0]
LEAST_PROBABILITIES = [0.3, 0.4, 0.5, 0.6, 0.7, 0.8]
FALSE_NOTICE_COST = 2

# A paragraph ends at a blank line, at a line break after the end of a sentence, or before a line with an SPDX tag.
# This keeps hard-wrapped lines in the same paragraph.
PARAGRAPH_BREAK = r"\n(?:(?<=[.!?]\r?\n)|[ \t\r#*/]*\n|(?=[ \t#*/]*SPDX))"
STATEMENT_BREAK = r"(?<=[.!?])\s++(?=\p{Lu})|\s(?=SPDX)"

_STATEMENT_KEY = ["doc_id", "paragraph", "statement"]
# These families are restrictions themselves, so additional restrictions in a statement don't rule them out.
_RESTRICTIVE_FAMILIES = quoted(PROPRIETARY, RESERVED, "non-commercial")
# Placeholder that preserves a masked word (a standalone "?") while punctuation is stripped.
_GAP_TOKEN = "GAP"


@dataclass(frozen=True)
class LicenseModel:
    """Materialized `weight` per (`family`, `gram`) and n-grams per `template`, plus the calibration parameters."""

    weights: DataFrame
    templates: DataFrame
    temperature: float
    least_probability: float


def train_license_model(
    spark: SparkSession,
    labelled_df: DataFrame | None = None,
    templates: dict[str, list[str]] = TEMPLATES,
) -> LicenseModel:
    """Train a classifier for the families in `templates` on `generate_synthetic_examples` and optional `labelled_df`.

    `labelled_df` has `text` and `family` columns; `family` may also be "unknown" or "none". Rows with nulls are ignored.
    """
    examples = generate_synthetic_examples(tune_session(spark))
    if labelled_df is not None:
        examples = examples.union(
            labelled_df.selectExpr("text", "family", "text AS wording").dropna()
        )
    classes = [UNKNOWN, *templates]
    one_vs_rest_df = stored(
        examples.repartition(spark.sparkContext.defaultParallelism)
        .selectExpr(
            "family AS own",
            "pmod(crc32(wording), 4) <=> 0 AS held_out",
            once(grams=_extract_ngrams("text")),
        )
        .selectExpr("*", f"explode(array({quoted(*classes)})) AS family")
        .selectExpr(
            "monotonically_increasing_id() AS trial",
            "*",
            "double(family = own) AS label",
        )
    )
    calibration = _calibrate(
        _fit_weights(one_vs_rest_df.filter("NOT held_out"), classes),
        one_vs_rest_df.filter("held_out"),
    )
    template_records = [
        {"family": family, "text": text}
        for family, family_templates in templates.items()
        for text in family_templates
    ]
    template_ngrams = (
        _table(spark, template_records, "family: string, text: string")
        .selectExpr(
            "family",
            "text AS template",
            once(
                grams=f"filter({_extract_ngrams('text')}, gram -> gram RLIKE '^[^0]+$')"
            ),
        )
        .selectExpr(
            "family", "template", "size(grams) AS n_grams", "explode(grams) AS gram"
        )
    )
    return LicenseModel(
        _fit_weights(one_vs_rest_df, classes), stored(template_ngrams), *calibration
    )


def generate_synthetic_examples(spark: SparkSession, n_variants: int = 16) -> DataFrame:
    """Generate (`text`, `family`, `wording`) rows from license names and sentence templates, with some words masked."""
    names = [
        (family, name)
        for family, aliases in {
            **texts.LICENSE_NAMES,
            UNKNOWN: texts.OTHER_LICENSE_NAMES,
        }.items()
        for name in aliases
    ]
    records = [
        (template, template, name, family)
        for template in texts.GRANT_TEMPLATES
        for family, name in names
    ]
    records += [
        (template, template, name, NO_NOTICE)
        for template in texts.MENTION_TEMPLATES
        for _, name in names
    ]
    # Single-word names are recognized from context, so they need every template. Sample half for the other names.
    records = [
        record
        for record in records
        if record[2].isalpha() or crc32(repr(record).encode()) % 101 < 50
    ]
    # Titles and clauses have a null wording so they are never held out: they can't be learned from other examples.
    records += 3 * [
        (None, "{}", name, family)
        for family, name in names
        if family != UNKNOWN and "icense" in name
    ]
    full_texts = [
        (family, text)
        for family, clauses in {
            **texts.CLAUSES,
            NO_NOTICE: texts.NON_LICENSE_TEXTS,
        }.items()
        for text in clauses
    ]
    full_texts += 2 * [(NO_NOTICE, word) for word in texts.AMBIGUOUS_WORDS]
    records += n_variants * [(None, text, "", family) for family, text in full_texts]
    fields = ["wording", "frame", "name", "family"]
    indexed_records = [
        {"number": index, **dict(zip(fields, record))}
        for index, record in enumerate(records)
    ]
    records_df = _table(
        spark, indexed_records, f"number: int, {': string, '.join(fields)}: string"
    )
    is_masked = f"pmod(xxhash64(number, place), 100) < 15 AND word NOT RLIKE {quoted('[{]|^no|^longer')}"
    masked_template = f"array_join(transform(split(frame, ' '), (word, place) -> IF({is_masked}, '?', word)), ' ')"
    noise_word = f"get(array({quoted(*texts.AMBIGUOUS_WORDS)}), pmod(hash(number), {4 * len(texts.AMBIGUOUS_WORDS)}))"
    text_expr = f"concat_ws(' ? ', replace({masked_template}, {quoted('{}')}, name), {noise_word}) AS text"
    return records_df.selectExpr(text_expr, "family", "wording")


def find_notices(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """Return one row per statement and detected family: `doc_id`, zero-based `paragraph` and `statement`, `family`,
    `probability`, `similarity` to the closest template, and `strictness` (higher is more restrictive).

    A notice with no confirmed family yields a single `unknown` row with the scores of its most probable class.
    Null texts and empty inputs yield no rows. Texts are never truncated and need a few times their size in memory.
    Rows with a null `doc_id` are dropped. Rows that share one are treated as a single document, and identical statements
    at the same position are deduplicated. Other columns are ignored. Only statements with a cue word are shuffled.
    """
    has_cue = f"RLIKE {quoted(rf'(?i)(?<![a-z])(?:{texts.CUE_PATTERN})')}"
    statements = stored(
        docs.filter("doc_id IS NOT NULL")
        .selectExpr(
            "doc_id",
            f"posexplode_outer(split(text, {quoted(PARAGRAPH_BREAK)})) AS (paragraph, whole)",
        )
        .filter(f"whole {has_cue}")
        .selectExpr(
            "doc_id",
            "paragraph",
            f"posexplode(split(whole, {quoted(STATEMENT_BREAK)})) AS (statement, text)",
        )
        .filter(f"text {has_cue}")
        .distinct()
        .selectExpr(
            *_STATEMENT_KEY,
            "xxhash64(text) AS version",
            once(grams=_extract_ngrams("text")),
        )
        .selectExpr(
            "*",
            f"size(array_intersect(grams, array({quoted(*texts.RESTRICTIONS)}))) AS n_restrictions",
        )
    )
    key_cols = [*_STATEMENT_KEY, "version"]
    ngrams = statements.selectExpr(
        *key_cols, "n_restrictions", "explode(grams) AS gram"
    )
    probability = aliased_columns(
        probability=_sigmoid("sum(weight)", model.temperature)
    )
    predictions = (
        ngrams.join(model.weights, "gram")
        .groupBy(*key_cols, "family")
        .agg(*probability)
    )
    covers_restrictions = f"count_if(gram IN ({quoted(*texts.RESTRICTIONS)})) = n_restrictions OR family IN ({_RESTRICTIVE_FAMILIES})"
    template_matches = (
        ngrams.join(model.templates, "gram")
        .groupBy(*key_cols, "n_restrictions", "family", "template", "n_grams")
        .agg(*aliased_columns(share="count(*) / n_grams", explains=covers_restrictions))
        .groupBy(*key_cols, "family")
        .agg(
            *aliased_columns(
                similarity="max(share)",
                confirmed=f"bool_or(explains AND share >= {CONFIRMATION_THRESHOLD})",
            )
        )
    )
    strictness_ranks = ", ".join(
        f"{quoted(name)}, {rank}"
        for rank, names in enumerate(texts.STRICTNESS_TIERS)
        for name in names
    )
    return (
        predictions.filter(f"probability >= {model.least_probability}")
        .join(template_matches, [*key_cols, "family"], "left")
        .fillna({"similarity": 0.0, "confirmed": False})
        .selectExpr(
            "*",
            f"row_number() {over(*key_cols, order='confirmed DESC, probability DESC, family')} AS place",
        )
        .filter("confirmed OR place = 1")
        .withColumn("family", expr(f"IF(confirmed, family, {quoted(UNKNOWN)})"))
        .withColumn(
            "strictness",
            expr(
                f"coalesce(try_element_at(map({strictness_ranks}), family), {len(texts.STRICTNESS_TIERS)})"
            ),
        )
        .replace(RESERVED, PROPRIETARY, "family")
        .select(*_STATEMENT_KEY, "family", "probability", "similarity", "strictness")
    )


def scan_licenses(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """Return one row per document: `doc_id`, `license`, `probability`, `families` and `n_notices`.

    `license` is the strictest family (ties go to the first occurrence), or `none` with a null probability. `families`
    is a sorted, comma-separated list; an unknown notice alongside a known license appears only there. Null or
    duplicate ids, null or long texts, and empty inputs are handled as in `find_notices`.
    """
    aggregations = aliased_columns(
        chosen="min_by(struct(family, probability), struct(-strictness, paragraph, statement, -probability, family))",
        families="array_join(sort_array(collect_set(family)), ',')",
        n_notices="count(*)",
    )
    notices = find_notices(docs, model).groupBy("doc_id").agg(*aggregations)
    return (
        docs.select("doc_id")
        .dropna()
        .distinct()
        .join(notices, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "chosen.family AS license",
            "chosen.probability",
            "families",
            "n_notices",
        )
        .fillna({"license": NO_NOTICE, "families": "", "n_notices": 0})
    )


def _table(spark: SparkSession, records: list[dict], schema: str) -> DataFrame:
    return spark.range(1).select(
        inline(from_json(lit(json.dumps(records)), f"array<struct<{schema}>>"))
    )


def _extract_ngrams(text_expr: str) -> str:
    """Build a SQL expression for the distinct normalized unigrams and bigrams, plus an empty n-gram as the bias term.

    A standalone question mark is a masked word: it is dropped, and its neighbours don't form a bigram.
    """
    with_gap_tokens = f"regexp_replace(lower({text_expr}), {quoted(r'(?<![^ ])[?](?![^ ])')}, '{_GAP_TOKEN}')"
    normalized = f"regexp_replace({with_gap_tokens}, {quoted(r'[^\p{L}\d]+|(?<=\p{L})(?=\d)')}, ' ')"
    for spelling, pattern in texts.SPELLING_VARIANTS.items():
        normalized = f"regexp_replace({normalized}, {quoted(pattern, spelling)})"
    bigrams = "transform(slice(words, 2, size(words)), (word, place) -> concat(words[place], ' ', word))"
    ngrams = f"filter(array_distinct(concat(array(''), words, {bigrams})), gram -> NOT contains(gram, '{_GAP_TOKEN}'))"
    return let("words", f"split(trim({normalized}), ' ')", ngrams)


def _fit_weights(train_df: DataFrame, classes: list[str]) -> DataFrame:
    """Fit a single logistic regression for all classes, with one shared and one per-class weight for each n-gram."""
    features_expr = "flatten(transform(grams, gram -> array(concat('|', gram), concat(family, '|', gram)))) AS names"
    features_df = train_df.selectExpr("label", features_expr)
    vectorizer = CountVectorizer(
        inputCol="names", outputCol="features", vocabSize=MAX_FEATURES, minDF=2
    ).fit(features_df)
    regression = LogisticRegression(
        regParam=2e-6, standardization=False, fitIntercept=False, maxIter=60, tol=1e-5
    )
    weights = (
        regression.fit(vectorizer.transform(features_df))
        .coefficients.toArray()
        .round(3)
        .tolist()
    )
    records = [
        {"name": name, "weight": weight}
        for name, weight in zip(vectorizer.vocabulary, weights)
        if weight
    ]
    families_expr = f"IF(name LIKE '|%', array({quoted(*classes)}), array(substring_index(name, '|', 1)))"
    family_weights = _table(
        train_df.sparkSession, records, "name: string, weight: decimal(9, 3)"
    ).selectExpr(
        "substring_index(name, '|', -1) AS gram",
        "weight",
        f"explode({families_expr}) AS family",
    )
    return stored(
        family_weights.groupBy("gram", "family").agg(
            *aliased_columns(weight="sum(weight)")
        )
    )


def _sigmoid(logit: str, temperature: float) -> str:
    return f"1 / (1 + exp(-double({logit}) / {temperature}D))"


def _calibrate(weights: DataFrame, validation_df: DataFrame) -> tuple[float, float]:
    """Return the temperature that minimizes log loss on held-out wordings, and the lowest-cost probability threshold."""
    ngrams = validation_df.selectExpr(
        "trial", "family", "label", "explode(grams) AS gram"
    )
    logits = stored(
        ngrams.join(weights, ["gram", "family"])
        .groupBy("trial", "label")
        .agg(*aliased_columns(logit="sum(weight)"))
    )
    losses = (
        f"-sum(ln({_sigmoid('IF(label = 1, logit, -logit)', temperature)}))"
        for temperature in TEMPERATURES
    )
    _, temperature = min(zip(logits.selectExpr(*losses).first(), TEMPERATURES))
    costs = (
        f"sum(IF({_sigmoid('logit', temperature)} >= {threshold}, {FALSE_NOTICE_COST} * (1 - label), label))"
        for threshold in LEAST_PROBABILITIES
    )
    return (
        temperature,
        min(zip(logits.selectExpr(*costs).first(), LEAST_PROBABILITIES))[1],
    )
