"""Default templates for the licence scanner."""

from pathlib import Path
from typing import NamedTuple


class LicenceTemplate(NamedTuple):
    """Reference text for a licence. A licence can have multiple templates."""

    licence: str
    text: str


def read_templates(directory: str | Path) -> list[LicenceTemplate]:
    """Read one template per ``<licence>.txt`` in a local directory (the SPDX licence list layout)."""
    files = sorted(Path(directory).glob("*.txt"))
    if not files:
        raise FileNotFoundError(f"{directory} holds no licence texts")
    return [
        LicenceTemplate(file.stem, file.read_text(encoding="utf-8")) for file in files
    ]


# Maps each SPDX identifier to the names used for it in one-line notices.
_LICENCE_NAMES = {
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "CC-BY-4.0": [
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-NC-ND-4.0": [
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    ],
    "CC-BY-NC-SA-4.0": [
        "CC BY-NC-SA 4.0",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ],
    "CC-BY-ND-4.0": [
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "ISC": ["the ISC License"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "MIT": ["the MIT License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
}
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
)

# Standard grant paragraphs, as published by each licence's steward for use in source files.
_GNU_GRANT = """This program is free software: you can redistribute it and/or modify it under the
    terms of the GNU {name} as published by the Free Software Foundation, either version {version}
    of the License, or (at your option) any later version."""
_GRANTS = {
    "AGPL-3.0": _GNU_GRANT.format(name="Affero General Public License", version=3),
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0""",
    "BSD": """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met:""",
    "GPL-2.0": _GNU_GRANT.format(name="General Public License", version=2),
    "GPL-3.0": _GNU_GRANT.format(name="General Public License", version=3),
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "LGPL-2.1": _GNU_GRANT.format(name="Lesser General Public License", version=2.1),
    "LGPL-3.0": _GNU_GRANT.format(name="Lesser General Public License", version=3),
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions:""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License,
        v. 2.0.""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "all-rights-reserved": "All rights reserved.",
}

COMMON_TEMPLATES = (
    *(LicenceTemplate(licence, text) for licence, text in _GRANTS.items()),
    *(
        LicenceTemplate(licence, f"SPDX-License-Identifier: {licence}")
        for licence in _LICENCE_NAMES
    ),
    *(
        LicenceTemplate(licence, f"{prefix} {name}.")
        for licence, names in _LICENCE_NAMES.items()
        for name in names
        for prefix in _NOTICE_PREFIXES
    ),
)
