"""Test the license scan on notices that are not in its training data."""

import math
import random
import re
from itertools import combinations_with_replacement

import pyarrow.parquet as pq
import pytest

from gridharvest.llm import queries
from gridharvest.llm.license_texts import LICENSE_NAMES
from gridharvest.llm.licenses import (
    TEMPLATES,
    find_notices,
    scan_licenses,
    train_license_model,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    with_duplicate_and_null_id_rows,
)
from tests.support import assert_same_rows, create_df, to_sorted_tuples

# Synthetic notices and sentences; the companies and two of the licenses are fictional.
LICENSE_BY_TEXT = {
    "This little tool is distributed under the MIT licence.": "MIT",
    "# Permission is hereby granted, free of charge, to any person\n# obtaining a copy of this software\n"
    '# and associated documentation files (the "Software"), to deal in it': "MIT",
    "Our SDK is provided under the APACHE LICENSE, VERSION 2.0, like the rest.": "Apache",
    "Widgetlib is licensed under the GNU Lesser General\nPublic License, version 3 or later.": "LGPL",
    "The game is licensed under the GNU General Public License version 2 only.": "GPL",
    "The server is licensed under the GNU Affero General Public License.": "AGPL",
    "Photos are licensed under CC BY-NC 3.0.": "CC-BY-NC",
    "Maps are licensed under CC BY-SA 3.0.": "CC-BY-SA",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "Copyright 2020 Example Ltd. All Rights Reserved.": "proprietary",
    "Released under the Frobnitz License.": "unknown",
    "This work is licensed under the Quux Public License, version 7.": "unknown",
    "He lost his fishing license at the lake.": "none",
    "An Apache helicopter flew over MIT.": "none",
    "Sie fährt mit dem Rad.": "none",
    "This work is licensed under a Creative Commons Attribution Non-Commercial 4.0 International License.": "CC-BY-NC",
    "This work is licensed under a Creative Commons Attribution-NoDerivs 3.0 Unported License.": "CC-BY-ND",
    "This work is licensed under a Creative Commons Attribution-Share Alike 3.0 License.": "CC-BY-SA",
    "This project is not licensed under the MIT License.": "none",
    "License: MIT": "MIT",
    "Apache License 2.0": "Apache",
    "Permission to use, copy, modify, and distribute this software for any\npurpose with or without fee is hereby "
    "granted, provided that the above\ncopyright notice and this permission notice appear in all copies.": "ISC",
    "Licensed under GPLv3.": "GPL",
    "// Copyright 2020 Example Ltd. All rights reserved.\n// Use of this source code is governed by a BSD-style\n"
    "// license that can be found in the LICENSE file.": "BSD",
    "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\nYou may convey it under the GNU GPL.": "LGPL",
}
# Synthetic license grant templates and license aliases, none of which appear in the training data.
UNSEEN_GRANT_TEMPLATES = [
    "Everything in this repository falls under {}.",
    "Our dataset can be reused under {} terms.",
    "Feel free to adapt these slides, which I release under {}.",
    "The font ships under the {}, a copy of which is enclosed.",
    "Blog posts here are made public under a {} unless stated otherwise.",
    "You can modify and distribute this plugin in accordance with the {}.",
    "@license {}",
    "(C) 2019 Example Ltd - open-sourced software under {}",
    "Contributions are accepted, and the whole is distributed, under {}.",
    "The licence for this manual is {}.",
]
UNSEEN_LICENSE_ALIASES = {
    "Affero GPL v3": "AGPL",
    "Apache Licence v2": "Apache",
    "simplified BSD licence": "BSD",
    "https://creativecommons.org/licenses/by/3.0/": "CC-BY",
    "Creative Commons Attribution - Non Commercial 2.5": "CC-BY-NC",
    "https://creativecommons.org/licenses/by-nc-nd/4.0/": "CC-BY-NC-ND",
    "Creative Commons Attribution-Noncommercial-Share Alike 3.0 United States": "CC-BY-NC-SA",
    "Creative Commons Attribution-No Derivative Works 3.0": "CC-BY-ND",
    "cc-by-sa": "CC-BY-SA",
    "GPLv2+": "GPL",
    "GNU Library General Public License": "LGPL",
    "MIT open source licence": "MIT",
    "MPL 1.1": "MPL",
    "Creative Commons Zero": "public-domain",
}
# Synthetic notices that name a permissive license but restrict or negate it.
RESTRICTED_LICENSE_TEXTS = [
    "Licensed under the MIT License for non-commercial use only.",
    "Licensed under the Apache License 2.0 with the Commons Clause.",
    "Released under the BSD license, for research purposes only.",
    "Licensed under CC BY 4.0, but not for commercial use.",
    "Licensed under CC BY 4.0 NC.",
    "Licensed under CC BY-SA-NC.",
    "Licence Creative Commons Attribution - Pas d'Utilisation Commerciale 4.0.",
    "These files aren't MIT licensed.",
    "This photo is not in the public domain.",
    "The code is released under the MIT License. The artwork may not be reproduced or sold.",
]


@pytest.fixture(scope="module")
def model(spark):
    return train_license_model(spark)


def test_unseen_notices_are_classified_or_rejected(spark, model):
    predictions_df = scan_licenses(
        make_documents_df(spark, enumerate(LICENSE_BY_TEXT)), model
    ).select("doc_id", "license")
    assert dict(predictions_df.collect()) == dict(enumerate(LICENSE_BY_TEXT.values()))


def test_held_out_notices_reach_90_percent_recall_with_no_wrong_family(spark, model):
    notices = {
        template.format(alias): family
        for template in UNSEEN_GRANT_TEMPLATES
        for alias, family in UNSEEN_LICENSE_ALIASES.items()
    }
    predictions = dict(
        scan_licenses(make_documents_df(spark, enumerate(notices)), model)
        .select("doc_id", "license")
        .collect()
    )
    missed = {
        text: predictions[doc_id]
        for doc_id, (text, family) in enumerate(notices.items())
        if predictions[doc_id] != family
    }
    assert len(missed) <= len(notices) / 10 and set(missed.values()) <= {
        "none",
        "unknown",
    }, missed


def test_restricted_license_is_never_classified_as_permissive(spark, model):
    predictions = dict(
        scan_licenses(
            make_documents_df(spark, enumerate(RESTRICTED_LICENSE_TEXTS)), model
        )
        .select("doc_id", "license")
        .collect()
    )
    permissive_families = {"Apache", "BSD", "CC-BY", "CC-BY-SA", "MIT", "public-domain"}
    assert [
        text
        for doc_id, text in enumerate(RESTRICTED_LICENSE_TEXTS)
        if predictions[doc_id] in permissive_families
    ] == []


def test_probability_is_temperature_scaled_sigmoid_of_summed_weights(spark, model):
    ngrams = [
        "",
        "released",
        "under",
        "the",
        "mit",
        "license",
        "released under",
        "under the",
        "the mit",
        "mit license",
    ]
    weights = dict(
        to_sorted_tuples(
            model.weights.where("family = 'MIT'"), "gram", "double(weight)"
        )
    )
    expected = 1 / (
        1
        + math.exp(-sum(weights.get(ngram, 0) for ngram in ngrams) / model.temperature)
    )
    docs_df = make_documents_df(
        spark, [(1, "Released under the MIT License."), (1, "Released under the GPL.")]
    )
    assert dict(
        to_sorted_tuples(find_notices(docs_df, model), "family", "probability")
    )["MIT"] == pytest.approx(expected)


def test_learns_new_family_from_labelled_rows(spark):
    # This license is fictional.
    rows = [
        (template.format("Frobnitz License"), "Frobnitz")
        for template in UNSEEN_GRANT_TEMPLATES
    ] * 10 + [(None, None)]
    labelled_df = create_df(spark, "text string, family string", rows)
    model = train_license_model(
        spark, labelled_df, TEMPLATES | {"Frobnitz": ["Frobnitz"]}
    )
    docs_df = make_documents_df(spark, [(1, "Released under the Frobnitz License.")])
    assert to_sorted_tuples(scan_licenses(docs_df, model), "license") == [("Frobnitz",)]


def test_detects_multiple_families_on_one_line(spark, model):
    # These combinations of notices are synthetic.
    notices = [
        (family, f"Parts are under the {names[1]}.")
        for family, names in LICENSE_NAMES.items()
    ]
    notices.append(
        (
            "proprietary",
            "No part of this publication may be reproduced without permission.",
        )
    )
    families_by_line = {
        " ".join(text for _, text in combination): ",".join(
            sorted({family for family, _ in combination})
        )
        for combination in [*combinations_with_replacement(notices, 2), notices]
    }
    families_by_line[
        "Licensed under the Apache License, Version 2.0. Released under the MIT License."
    ] = "Apache,MIT"
    families_by_line[
        "Licensed under the MIT License or the Apache License, Version 2.0"
    ] = "Apache,MIT"
    families_by_line[
        "Released under the MIT License. The font is released under the Frobnitz License."
    ] = "MIT,unknown"
    families_by_line["Stray cc, sa or nd. Licensed under CC BY-NC 4.0."] = "CC-BY-NC"
    predictions_df = scan_licenses(
        make_documents_df(spark, enumerate(families_by_line)), model
    ).select("doc_id", "families")
    assert dict(predictions_df.collect()) == dict(enumerate(families_by_line.values()))


def test_detects_expected_families_in_sample_documents(spark, test_data):
    path = test_data / "sf0.01" / "documents.parquet"
    family_by_keyword = {
        "Apache": "Apache",
        "CC BY-NC": "CC-BY-NC",
        "GNU": "GPL",
        "the MIT": "MIT",
        "All rights": "proprietary",
    }
    expected = [
        (
            row["doc_id"],
            ",".join(
                family
                for keyword, family in family_by_keyword.items()
                if keyword in row["text"]
            ),
        )
        for row in pq.read_table(path).to_pylist()
    ]
    assert len({families for _, families in expected}) > 5
    assert_same_rows(
        queries.license_scan(spark, str(path.parent)).select("doc_id", "families"),
        expected,
    )


def test_handles_edge_case_rows_and_notices_at_end_of_long_text(spark, model):
    long_text = f"{random_text(random.Random(1), 40_000)}.\nAll rights reserved.\nReleased under the MIT License."
    rows = list(enumerate([*EDGE_CASE_TEXTS, long_text]))
    docs_df = make_documents_df(spark, with_duplicate_and_null_id_rows(rows))
    assert to_sorted_tuples(find_notices(docs_df, model), "paragraph", "family") == [
        (1, "proprietary"),
        (2, "MIT"),
    ]
    expected = [
        (doc_id, *(("MIT,proprietary", 2) if text == long_text else ("", 0)))
        for doc_id, text in rows
    ]
    assert_same_rows(
        scan_licenses(docs_df, model).select("doc_id", "families", "n_notices"),
        expected,
    )
    assert scan_licenses(make_documents_df(spark, []), model).collect() == []


def test_query_plan_has_no_python_udfs_or_cross_joins(
    spark, model, test_data, capsys, monkeypatch
):
    monkeypatch.setattr("gridharvest.llm.licenses.stored", lambda df: df)
    scan_licenses(
        spark.read.parquet(str(test_data / "sf0.001" / "documents.parquet")), model
    ).explain()
    assert not re.search(
        "Python|Arrow|Pandas|UDF|RDD|Cartesian|NestedLoop", capsys.readouterr().out
    )
