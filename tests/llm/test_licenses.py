"""Test license detection on synthetic or abridged notices."""

from rowsieve.llm.license_rules import LicenseRule
from rowsieve.llm.licenses import keep_licensed, scan_licenses
from tests.llm.corpus import create_documents_df, generate_text
from tests.support import collect_sorted_rows

BSD = [
    "Redistribution and use in source and binary forms, with or without\n * modification, are"
    " permitted provided that the following conditions are met:\n * 1.",
    "Redistributions of source code must retain the above copyright\n *    notice.\n * 2.",
    "Redistributions in binary form must\n *    reproduce the above copyright notice.\n * 3.",
    "Neither the name of Example Inc. nor the names of its contributors may be used to endorse or"
    " promote products derived from this software without specific prior written permission.",
]
MIT = [
    "Permission is hereby granted, free of charge, to any person\n# obtaining a copy of this.",
    "The above copyright notice and this permission notice shall be included in all copies.",
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.',
]
GNU = (
    "This program is free software; you can redistribute it and/or modify it under the terms of the"
    " GNU {} Public License as published by the Free Software Foundation; either version {} of the"
    " License, or (at your option) any later version."
)

NOTICES = {
    "Licensed under the Apache License, Version 2.0.": ("Apache-2.0", "permissive"),
    "RELEASED!! UNDER!! THE!! MIT!! LICENCE.!!": ("MIT", "permissive"),
    "It is licensed under the GNU General Public License, version 3.": (
        "GPL-3.0-only",
        "copyleft",
    ),
    "Distributed under GPLv2.": ("GPL-2.0-only", "copyleft"),
    "License: GPLv3+": ("GPL-3.0-or-later", "copyleft"),
    "Available under the GPL.": ("GPL", "copyleft"),
    GNU.format("General", 2): ("GPL-2.0-or-later", "copyleft"),
    GNU.format("Lesser General", 2.1): ("LGPL-2.1-or-later", "copyleft"),
    "// SPDX-License-Identifier: AGPL-3.0-or-later": ("AGPL-3.0-or-later", "copyleft"),
    "# SPDX-License-Identifier: BSD-3-Clause": ("BSD-3-Clause", "permissive"),
    "This is subject to the terms of the Mozilla Public License, v. 2.0.": (
        "MPL-2.0",
        "copyleft",
    ),
    "Licensed under CC BY-NC 4.0.": ("CC-BY-NC-4.0", "restricted"),
    "A Creative Commons Attribution-ShareAlike 3.0 work.": ("CC-BY-SA-3.0", "copyleft"),
    "This text is dedicated to the public domain.": ("Public-Domain", "permissive"),
    "All rights reserved.": ("All-Rights-Reserved", "reserved"),
    "Licensed under the Example Corp. terms.": ("Unknown", "unknown"),
    "Licensed under the MIT license or the Apache License v2.": (
        "Apache-2.0 MIT",
        "permissive",
    ),
    " ".join(["(c) 2020 Mara. All rights reserved.", *BSD]): (
        "BSD-3-Clause",
        "permissive",
    ),
    " ".join(BSD[:3]): ("BSD-2-Clause", "permissive"),
    " ".join([BSD[0], BSD[2], BSD[1]]): ("Unknown", "unknown"),
    "\n#\n# ".join(MIT): ("MIT", "permissive"),
    " ".join(MIT[::2]): ("MIT-0", "permissive"),
    " ".join([MIT[0], generate_text(0, 40), MIT[1]]): ("Unknown", "unknown"),
    "This is not licensed under the MIT License.": ("", "none"),
    "Mara studied at MIT and holds a driving licence. Wir kommen mit.": ("", "none"),
    "The book was published by MIT Press under a new title.": ("", "none"),
}


def test_detects_notices_embedded_in_text(spark):
    texts = [
        f"{generate_text(1, 40)}\n{notice}\n\n{generate_text(2, 40)}"
        for notice in NOTICES
    ]
    results = collect_sorted_rows(
        scan_licenses(create_documents_df(spark, enumerate(texts)))
    )
    detected = [(" ".join(licenses), terms) for _, licenses, terms, _ in results]
    assert dict(zip(NOTICES, detected)) == NOTICES


def test_handles_edge_case_rows(spark):
    long_text = f"All rights reserved. {generate_text(0, 60_000)} {' '.join(MIT)}"
    rows = [(1, None), (2, ""), *[(None, "Marked CC0")] * 2, (3, long_text)]
    evidence = ("rights-reserved", "mit-grant", "mit-notice", "no-warranty")
    assert collect_sorted_rows(scan_licenses(create_documents_df(spark, rows))) == [
        *[(None, ("CC0-1.0",), "permissive", ("cc0-statement",))] * 2,
        (1, (), "none", ()),
        (2, (), "none", ()),
        (3, ("All-Rights-Reserved", "MIT"), "reserved", evidence),
    ]


def test_first_matching_rule_takes_precedence(spark):
    rules = [
        LicenseRule("Short", ("mit-grant",)),
        LicenseRule("Long", ("mit-grant", "mit-notice")),
    ]
    docs_df = create_documents_df(spark, [(1, " ".join(MIT))])
    assert collect_sorted_rows(scan_licenses(docs_df, rules), "licenses") == [
        (("Short",),)
    ]
    assert collect_sorted_rows(scan_licenses(docs_df, rules[::-1]), "licenses") == [
        (("Long",),)
    ]


def test_filtering_by_license_terms_preserves_columns(spark):
    docs_df = create_documents_df(
        spark, [(1, " ".join(MIT)), (2, "All rights reserved."), (3, None)]
    )
    filtered_df = keep_licensed(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(filtered_df, "doc_id", "terms") == [
        (1, "terms"),
        (3, "terms"),
    ]
