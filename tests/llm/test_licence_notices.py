"""Licences named in the ways that notices, headers, SPDX lines and titles name them."""

from starmart.llm.licences import NAMES, scan_licences

GNU = """This {} is free software; you can redistribute it and/or
modify it under the terms of the GNU {}General Public License as published
by the Free Software Foundation; {}version {} of the License{}."""
LATER = ", or\n(at your option) any later version"
NOTICES = [
    ("This software is released under the MIT License.", ["MIT"]),
    ("This file is licensed under the MIT License.", ["MIT"]),
    (GNU.format("library", "Lesser ", "either ", "2.1", LATER), ["LGPL-2.1-or-later"]),
    (GNU.format("program", "Affero ", "either ", "3", LATER).replace(";", ":", 1), ["AGPL-3.0-or-later"]),
    (GNU.format("program", "", "", "2", ""), ["GPL-2.0"]),
    ("foo is free software; you can redistribute it and/or modify\nit under the terms of the GNU General Public License version 2 as\n"
     "published by the Free Software Foundation.", ["GPL-2.0"]),
    ("      Apache License\n   Version 2.0, January 2004\n  http://www.apache.org/licenses/\n\n TERMS AND CONDITIONS", ["Apache-2.0"]),
    ("GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\nCopyright (C) 2007", ["GPL-3.0"]),
    ("Boost Software License - Version 1.0 - August 17th, 2003\n\nPermission is hereby granted", ["BSL-1.0"]),
    ("This is free and unencumbered software released into the public domain.", ["Unlicense"]),
    ("// SPDX-License-Identifier: BSD-3-Clause", ["BSD-3-Clause"]),
    ("# SPDX-License-Identifier: MIT OR Apache-2.0\nimport x", ["Apache-2.0", "MIT"]),
    ("/* SPDX-License-Identifier: GPL-2.0-or-later */", ["GPL-2.0-or-later"]),
    ("This work is licensed under the Creative Commons Attribution 4.0 International License.", ["CC-BY-4.0"]),
    ("All code in this repository is made available under the terms of the Mozilla Public License, v. 2.0.", ["MPL-2.0"]),
    ("The project is distributed under the GNU LGPL v3 or later.", ["LGPL-3.0-or-later"]),
]
OTHERS = [
    "This software is released under the MIT License terms that we agreed on.", "The MIT License is short.", "licensed under the",
    "He was licensed under the old rules.", "Apache License", "GNU software, version 3, June 2007.", "SPDX-License-Identifier:",
    "This program is free software; you can redistribute it.", "Released under a new name in 2004.", "public domain",
]


def test_notices_name_their_licence(spark):
    spdx = [(f"x = 1  \n-- SPDX-License-Identifier: {name}\n", [name]) for name in NAMES]
    cases = [*NOTICES, *spdx, *[(text, []) for text in OTHERS]]
    rows = scan_licences(spark.createDataFrame([(k, c[0]) for k, c in enumerate(cases)], "doc_id bigint, text string")).collect()
    found = {cases[r.doc_id][0]: r.licences for r in rows}
    assert {t: f for t, f in found.items() if f != dict(cases)[t]} == {}
    assert len(NAMES) > 40
