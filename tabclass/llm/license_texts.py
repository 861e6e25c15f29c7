"""Text templates for detecting common licenses."""

from __future__ import annotations

from importlib.resources import files

# Reserving all rights is the default, so this notice also appears alongside licenses that grant rights.
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# License names as they appear in one-line notices, keyed by SPDX identifier.
_LICENSE_NAMES = {
    "AGPL-3.0": ("the GNU Affero General Public License, version 3", "the GNU AGPL v3"),
    "Apache-2.0": ("the Apache License, Version 2.0",),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "CC-BY-4.0": (
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "GPL-2.0": ("the GNU General Public License, version 2", "the GNU GPL v2"),
    "GPL-3.0": ("the GNU General Public License, version 3", "the GNU GPL v3"),
    "ISC": ("the ISC License",),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3", "the GNU LGPL v3"),
    "MIT": ("the MIT License",),
    "MPL-2.0": ("the Mozilla Public License, version 2.0",),
}
_NOTICE_TEMPLATES = (
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
)

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of
    the GNU {} Public License as published by the Free Software Foundation, either version {} of the
    License, or (at your option) any later version."""
_BSD_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are
    permitted provided that the following conditions are met: Redistributions of source code must retain
    the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
    binary form must reproduce the above copyright notice, this list of conditions and the following
    disclaimer in the documentation and/or other materials provided with the distribution."""

# The standard header or grant clauses of each license, in the publisher's wording.
_LICENSE_GRANTS = {
    "AGPL-3.0": (
        _GNU_HEADER.format("Affero General", 3),
        "GNU Affero General Public License Version 3, 19 November 2007",
    ),
    "Apache-2.0": (
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ),
    "BSD-2-Clause": (_BSD_CLAUSES,),
    "BSD-3-Clause": (
        f"""{_BSD_CLAUSES} Neither the name of the copyright holder nor the names of its contributors may be
        used to endorse or promote products derived from this software without specific prior written
        permission.""",
    ),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0 International Public License",),
    "CC-BY-NC-4.0": (
        "Creative Commons Attribution-NonCommercial 4.0 International Public License",
    ),
    "CC-BY-SA-4.0": (
        "Creative Commons Attribution-ShareAlike 4.0 International Public License",
    ),
    "GPL-2.0": (
        _GNU_HEADER.format("General", 2),
        "GNU General Public License Version 2, June 1991",
    ),
    "GPL-3.0": (
        _GNU_HEADER.format("General", 3),
        "GNU General Public License Version 3, 29 June 2007",
    ),
    "ISC": (
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without
        fee is hereby granted, provided that the above copyright notice and this permission notice appear in
        all copies.""",
    ),
    "LGPL-3.0": (
        _GNU_HEADER.format("Lesser General", 3),
        "GNU Lesser General Public License Version 3, 29 June 2007",
    ),
    "MIT": (
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction,
        including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,
        and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
        subject to the following conditions:""",
    ),
    "MPL-2.0": (
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
        the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
    ALL_RIGHTS_RESERVED: ("All rights reserved.",),
}

# Full license texts, loaded from files named by SPDX identifier.
FULL_LICENSE_TEXTS = {
    file.name.removesuffix(".txt"): file.read_text(encoding="utf-8")
    for file in (files("tabclass.llm") / "whole_licenses").iterdir()
    if file.name.endswith(".txt")
}

# Maps licenses with no bundled full text to the most similar bundled one. They are distinguished by title.
SIMILAR_LICENSES = {
    "AGPL-3.0": "GPL-3.0",
    "CC-BY-4.0": "CC-BY-SA-4.0",
    "CC-BY-NC-4.0": "CC-BY-SA-4.0",
}

# (SPDX identifier, template text) pairs.
TEMPLATES = (
    *(
        (spdx, notice.format(name))
        for spdx, names in _LICENSE_NAMES.items()
        for name in names
        for notice in _NOTICE_TEMPLATES
    ),
    *((spdx, f"SPDX-License-Identifier: {spdx}") for spdx in _LICENSE_NAMES),
    *sorted(FULL_LICENSE_TEXTS.items()),
    *((spdx, text) for spdx, texts in _LICENSE_GRANTS.items() for text in texts),
)
