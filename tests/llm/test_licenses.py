from itertools import product

from custory.llm.license_rules import RULES
from custory.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_no_python_udfs,
    documents,
    generate_text,
    sort_rows,
    with_conflicting_columns,
)

# Public license clauses with fictional copyright notices.
MIT_GRANT = """Copyright (c) 2021 Example Inc. and others
Permission is hereby granted, free of charge, to any person
obtaining a copy of this software, to deal in it without restriction, subject to the following conditions:

"""
MIT_CONDITION = "The above copyright notice and this permission notice shall be included in all copies.\n\n"
WARRANTY_DISCLAIMER = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.\n'
)
BSD_GRANT = """Copyright 1999 Example. All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE_CLAUSE = "1. Redistributions of source code must retain the above copyright\n   notice and this list.\n"
BSD_BINARY_CLAUSE = (
    "2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_ENDORSEMENT_CLAUSE = """3. Neither the name of Example nor the names of its contributors may be used to endorse or promote
   products derived from this software without specific prior written permission.
"""
GPL = """This program is free software; you can redistribute it and/or modify it under the terms of the GNU General
Public License as published by the Free Software Foundation; either version 2 of the License, or any later version."""


def comment_out(text, prefix):
    return "\n".join(f"{prefix} {line}" for line in text.split("\n"))


CASES = [
    (MIT_GRANT + MIT_CONDITION + WARRANTY_DISCLAIMER, ["MIT"]),
    (comment_out(MIT_GRANT + MIT_CONDITION, "#").replace("\n", "\r\n"), ["MIT"]),
    ((MIT_GRANT + MIT_CONDITION).replace("\n", " "), ["MIT"]),
    (MIT_GRANT + WARRANTY_DISCLAIMER, ["MIT-0"]),
    (MIT_GRANT + "No licence is given for military use. " + MIT_CONDITION, []),
    (MIT_CONDITION + MIT_GRANT, []),
    (
        comment_out(
            BSD_GRANT
            + BSD_SOURCE_CLAUSE
            + BSD_BINARY_CLAUSE
            + BSD_ENDORSEMENT_CLAUSE
            + WARRANTY_DISCLAIMER,
            " *",
        ),
        ["BSD-3-Clause"],
    ),
    (
        BSD_GRANT + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE + WARRANTY_DISCLAIMER,
        ["BSD-2-Clause"],
    ),
    (BSD_GRANT + BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE, ["all-rights-reserved"]),
    (comment_out(GPL, "//"), ["GPL-2.0"]),
    (
        GPL.replace("GNU", "GNU Lesser").replace("version 2", "version 2.1"),
        ["LGPL-2.1"],
    ),
    ("Distributed under GPLv3", ["GPL-3.0"]),
    ("Released under the GPL.", ["GPL"]),
    (
        "It is subject to the terms of the Mozilla Public\nLicense, v. 2.0. Enjoy.",
        ["MPL-2.0"],
    ),
    (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file.',
        ["Apache-2.0"],
    ),
    ("import os\n# SPDX-License-Identifier: AGPL-3.0-only\nimport re", ["AGPL-3.0"]),
    (
        "Licenced under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 licence.",
        ["CC-BY-NC-SA-3.0"],
    ),
    (
        "Released under the MIT License.\nPhotos licensed under CC BY-NC 4.0.",
        ["CC-BY-NC-4.0", "MIT"],
    ),
    (
        generate_text(1, 20_000) + "\nThis work is in the public domain.",
        ["public-domain"],
    ),
    ("This file is not licensed under the MIT License.", []),
    ("She studied at MIT and wrote about the GPL and her driving licence.", []),
]


def test_detects_licenses_from_ordered_sentences(spark):
    result = scan_licenses(documents(spark, enumerate(text for text, _ in CASES)))
    actual = sorted(result.collect())
    assert [row.licenses for row in actual] == [licenses for _, licenses in CASES]
    assert actual[0].sentence_ids == ["mit_grant", "mit_condition", "no_warranty"]
    assert_no_python_udfs(result)


def test_detects_every_named_license_after_every_grant_phrase(spark):
    verbs = (
        "Licensed",
        "Released",
        "Distributed",
        "Published",
        "Available",
        "Provided",
        "Offered",
        "Shared",
    )
    phrases = [
        f"{verb} under"
        for verb in (*verbs, "Modify it", "Redistribute it", "# Released\n#")
    ]
    phrases += ["Governed by", "Covered by the", "Subject to the\nterms of"]
    cases = list(
        product(
            phrases,
            (rule.license for rule in RULES if rule.sentences[0].startswith("under_")),
        )
    )
    actual = sorted(
        scan_licenses(
            documents(spark, enumerate(f"{phrase} {name}." for phrase, name in cases))
        ).collect()
    )
    assert [row.licenses for row in actual] == [[name] for _, name in cases]


def test_ignores_grant_phrase_without_license_name(spark):
    texts = [
        MIT_GRANT + "The hill is covered by snow. " + MIT_CONDITION,
        "Komm mit.",
        "It is not released under MIT.",
    ]
    actual = sorted(scan_licenses(documents(spark, enumerate(texts))).collect())
    assert [row.sentence_ids for row in actual] == [
        ["mit_grant", "mit_condition"],
        [],
        ["denial"],
    ]


def test_most_restrictive_license_determines_usage(spark):
    text = "Licensed under the Apache License 2.0. The data is shared under CC BY-SA 4.0. All rights reserved."
    row = scan_licenses(documents(spark, [(1, text)])).first()
    assert (row.licenses, row.license, row.usage) == (
        ["Apache-2.0", "CC-BY-SA-4.0"],
        "CC-BY-SA-4.0",
        "copyleft",
    )


def test_edge_case_docs_have_no_license(spark):
    actual = scan_licenses(
        with_conflicting_columns(documents(spark, EDGE_CASE_DOCS))
    ).collect()
    assert sort_rows(row[:4] for row in actual) == sort_rows(
        (doc_id, None, None, []) for doc_id, _ in EDGE_CASE_DOCS
    )
    assert {sentence_id for row in actual for sentence_id in row.sentence_ids} <= {
        "unknown"
    }
