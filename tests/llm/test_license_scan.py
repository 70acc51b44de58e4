"""Tests for license detection. Notices use standard wording with fictional copyright holders."""

from pyspark.sql import functions as F

from opslake.llm import jobs
from opslake.llm.license_scan import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    get_physical_plan,
    uses_python_worker,
)

BSD = [
    "Copyright (c) 2019 Example Works. All rights reserved.",
    "Redistribution and use in source and binary forms, with or without\n * modification, are"
    " permitted provided that the following conditions are met:",
    "1. Redistributions of source code must retain the above copyright\n * notice, this list.",
    "2. Redistributions in binary form must reproduce the above\n * copyright notice, this list.",
    "3. The name may not be used to endorse or promote products derived from this software"
    " without specific prior written permission.",
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS "AS IS" WITHOUT ANY WARRANTIES.',
]
ADVERTISING_CLAUSE = "All advertising materials mentioning features or use of this software must name us."
MIT = [
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this.",
    "The above copyright notice and this permission notice shall be included in all copies.",
]
GNU_TEMPLATE = (
    "You can redistribute it and/or modify\n# it under the terms of the GNU {}General Public"
    " License as published by\n# the Free Software Foundation; either version {} of the License,"
    " or\n# (at your option) any later version."
)
SINGLE_LINE_CASES = {
    "Licensed under CC BY-NC 4.0.": (["CC-BY-NC-4.0"], "restricted"),
    "This work is licensed under the GNU General Public License, version 3.": (
        ["GPL-3.0"],
        "copyleft",
    ),
    "Licensed under the Apache License, Version 2.0.": (["Apache-2.0"], "permissive"),
    "Released under the MIT License.": (["MIT"], "permissive"),
    "All rights reserved.": (["All-Rights-Reserved"], "proprietary"),
}
CASES = {
    **SINGLE_LINE_CASES,
    "\n * ".join(BSD): (["BSD-3-Clause"], "permissive"),
    "\n".join(BSD[:4] + BSD[5:]): (["BSD-2-Clause"], "permissive"),
    "\n".join([*BSD[:4], ADVERTISING_CLAUSE, *BSD[4:]]): (
        ["BSD-4-Clause"],
        "permissive",
    ),
    "\n".join(MIT): (["MIT"], "permissive"),
    "\n".join(reversed(MIT)): ([], "unknown"),
    GNU_TEMPLATE.format("", 2): (["GPL-2.0-or-later"], "copyleft"),
    GNU_TEMPLATE.format("Lesser ", 2.1): (["LGPL-2.1-or-later"], "copyleft"),
    "// SPDX-License-Identifier: AGPL-3.0-only": (["AGPL-3.0"], "copyleft"),
    "Distributed under GPLv2": (["GPL-2.0"], "copyleft"),
    "Released under the GPL.": (["GPL"], "copyleft"),
    "It is subject to the terms of the Mozilla Public Licence, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 License": (
        ["CC-BY-NC-SA-3.0"],
        "restricted",
    ),
    "Dual-licensed under MIT or Apache 2.0.": (["Apache-2.0", "MIT"], "permissive"),
    "Released under the MIT License.\nAll rights reserved.": (
        ["MIT", "All-Rights-Reserved"],
        "proprietary",
    ),
    "word " * 100_000 + "RELEASED UNDER THE MIT LICENCE": (["MIT"], "permissive"),
    "Released under MIT": (["MIT"], "permissive"),
    "Released under the Apache 2.0 terms": (["Apache-2.0"], "permissive"),
    "License: ISC": (["ISC"], "permissive"),
    "This file is subject to the GPL.": (["GPL"], "copyleft"),
    "See https://creativecommons.org/licenses/by-nc/4.0/": (
        ["CC-BY-NC-4.0"],
        "restricted",
    ),
    "creativecommons.org/publicdomain/zero/1.0": (["CC0-1.0"], "public-domain"),
    "GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007": (["GPL-3.0"], "copyleft"),
    "GNU LESSER GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007": (
        ["LGPL-3.0"],
        "copyleft",
    ),
    "Apache License\n  Version 2.0, January 2004": (["Apache-2.0"], "permissive"),
    "The study was published under the supervision of MIT.": ([], "none"),
    "The land is governed by the Apache nation, as is their right.": ([], "none"),
    "This is not licensed under the MIT License.": ([], "unknown"),
    "Licensed under the Example Works Licence.": ([], "unknown"),
    "They studied at MIT, have a driving licence and were right.": ([], "none"),
    **dict.fromkeys(EDGE_CASE_TEXTS, ([], "none")),
}


def test_detects_licenses_from_ordered_sentences(spark):
    docs = make_documents(spark, [*CASES, None], [None] * (len(CASES) + 1))
    docs = docs.withColumns(
        dict.fromkeys(["licenses", "sentence_ids", "rest"], F.lit("mine"))
    )
    rows = scan_licenses(docs).collect()
    assert len(rows) == len(CASES) + 1
    for row in rows:
        assert (row.licenses, row.category) == CASES[row.text], row.sentence_ids
    assert scan_licenses(docs.limit(0)).count() == 0


def test_sentence_ids_are_in_document_order(spark):
    (row,) = scan_licenses(make_documents(spark, ["\n".join(BSD)])).collect()
    expected = "copyright all-rights-reserved bsd-permission bsd-source bsd-binary bsd-endorsement"
    assert row.sentence_ids == [*expected.split(), "as-is"]


def test_job_detects_all_license_lines_without_shuffle_or_python_worker(spark, feeds):
    docs = jobs.read_table(spark, feeds, "documents")
    rows = collect_by_id(jobs.find_licenses(spark, feeds))
    for doc in docs.collect():
        expected = {
            SINGLE_LINE_CASES[line][0][0]
            for line in SINGLE_LINE_CASES
            if line in (doc.text or "")
        }
        assert set(rows[doc.doc_id].licenses) == expected
    assert "Exchange" not in get_physical_plan(scan_licenses(docs))
    assert not uses_python_worker(scan_licenses(docs))
