"""Notice templates for common licences, labelled with their SPDX identifiers."""

from importlib.resources import files

# A copyright notice that grants no rights. Any licence in the same file takes precedence over it.
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Common names for each licence, in addition to its identifier.
_LICENSE_NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU AGPL v3"],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "Apache License Version 2.0, January 2004",
    ],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": [
        "Creative Commons Attribution-NonCommercial 4.0 International License"
    ],
    "CC-BY-NC-ND-4.0": [
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"
    ],
    "CC-BY-NC-SA-4.0": [
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"
    ],
    "CC-BY-ND-4.0": [
        "Creative Commons Attribution-NoDerivatives 4.0 International License"
    ],
    "CC-BY-SA-4.0": [
        "Creative Commons Attribution-ShareAlike 4.0 International License"
    ],
    "CC0-1.0": ["CC0 1.0 Universal Public Domain Dedication"],
    "EPL-2.0": ["Eclipse Public License, version 2.0"],
    "GFDL-1.3": ["GNU Free Documentation License, Version 1.3"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL v2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL v3"],
    "ISC": ["ISC License"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "MIT": ["MIT License"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0"],
}

# Common phrases that reference a licence by name.
_CITATIONS = [
    "Licensed under {}",
    "Released under the {}",
    "This work is licensed under the {}",
]

_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU {} Public License as published by the Free Software Foundation, either version {} of "
    "the License, or (at your option) any later version."
)
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code must "
    "retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)

# Standard file headers, and the grant clauses of licences that are quoted in full.
_NOTICES = [
    ("AGPL-3.0", _GNU_HEADER.format("Affero General", "3")),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
    ),
    ("BSD-2-Clause", _BSD_CONDITIONS),
    (
        "BSD-3-Clause",
        f"{_BSD_CONDITIONS} Neither the name of the copyright holder nor the names of its "
        "contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission.",
    ),
    ("GPL-2.0", _GNU_HEADER.format("General", "2")),
    ("GPL-3.0", _GNU_HEADER.format("General", "3")),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    ("LGPL-2.1", _GNU_HEADER.format("Lesser General", "2.1")),
    ("LGPL-3.0", _GNU_HEADER.format("Lesser General", "3")),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions: "
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    (ALL_RIGHTS_RESERVED, "All rights reserved."),
]

# (SPDX identifier, template text) pairs.
TEMPLATES = (
    *((spdx, f"SPDX-License-Identifier: {spdx}") for spdx in _LICENSE_NAMES),
    *((spdx, name) for spdx, names in _LICENSE_NAMES.items() for name in names),
    *(
        (spdx, citation.format(name))
        for spdx, names in _LICENSE_NAMES.items()
        for name in (spdx, *names)
        for citation in _CITATIONS
    ),
    *_NOTICES,
)


def load_license_texts() -> dict[str, str]:
    """Load the bundled full texts of long licences, keyed by identifier.

    Older versions are included so that they are not misclassified as newer ones.
    """
    resources = (files(__package__) / "license_texts").iterdir()
    return dict(
        sorted(
            (path.name.removesuffix(".txt"), path.read_text("utf-8"))
            for path in resources
        )
    )
