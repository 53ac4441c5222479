"""Known licence notice sentences, and the rules that map sentence sequences to licences.

Sentences are listed verbatim and normalised in the same way as the scanned text. Any grant
phrase, such as "This work is released under the terms of", is treated as "Licensed under".
"""

from typing import NamedTuple


class LicenseRule(NamedTuple):
    license: str
    category: str
    sentences: tuple[str, ...]


_GNU_LICENSES = {
    ("AGPL", "GNU Affero General Public License", "copyleft"): ("3.0",),
    ("LGPL", "GNU Lesser General Public License", "weak_copyleft"): ("3.0", "2.1"),
    ("GPL", "GNU General Public License", "copyleft"): ("3.0", "2.0"),
}

_CREATIVE_COMMONS_LICENSES = {
    "BY-NC-ND": ("Attribution-NonCommercial-NoDerivatives", "non_commercial"),
    "BY-NC-SA": ("Attribution-NonCommercial-ShareAlike", "non_commercial"),
    "BY-NC": ("Attribution-NonCommercial", "non_commercial"),
    "BY-ND": ("Attribution-NoDerivatives", "no_derivatives"),
    "BY-SA": ("Attribution-ShareAlike", "copyleft"),
    "BY": ("Attribution", "permissive"),
}

# Maps each SPDX identifier to its category and aliases, ordered roughly from most to least restrictive.
_NAMED_LICENSES = {
    **{
        f"CC-{terms}-{version}": (
            category,
            [f"Creative Commons {name} {version}" for name in (terms, title)],
        )
        for terms, (title, category) in _CREATIVE_COMMONS_LICENSES.items()
        for version in ("4.0", "3.0")
    },
    **{
        f"{abbrev}-{version}": (
            category,
            [f"{title} {version}", f"GNU {abbrev} {version}"],
        )
        for (abbrev, title, category), versions in _GNU_LICENSES.items()
        for version in versions
    },
    "MPL-2.0": ("weak_copyleft", ["Mozilla Public License 2.0"]),
    "EPL-2.0": ("weak_copyleft", ["Eclipse Public License 2.0"]),
    "Apache-2.0": ("permissive", ["Apache Software License 2.0"]),
    "BSD-3-Clause": ("permissive", ["3-Clause BSD", "New BSD"]),
    "BSD-2-Clause": ("permissive", ["2-Clause BSD", "Simplified BSD"]),
    "MIT": ("permissive", []),
    "ISC": ("permissive", []),
    "CC0-1.0": ("public_domain", ["CC0", "Creative Commons Zero"]),
    "Unlicense": ("public_domain", []),
}

_FSF_NOTICE_TEMPLATE = "You can redistribute it and/or modify it under the terms of the {} as published by the Free Software Foundation"

# Prefilter: every known sentence and its paraphrases contain one of these, so other sentences can be skipped.
KEYWORDS = ("licen", "under", "subject", "right", "warrant", "public", "endorse")

# Variants of each known sentence, keyed by sentence id. A semicolon also counts as a sentence boundary.
SENTENCES: dict[str, list[str]] = {
    **{
        f"under:{spdx}": [f"Licensed under {name}" for name in (spdx, *aliases)]
        for spdx, (_, aliases) in _NAMED_LICENSES.items()
    },
    **{
        f"redistribute:{abbrev}": [_FSF_NOTICE_TEMPLATE.format(title)]
        for abbrev, title, _ in _GNU_LICENSES
    },
    **{
        f"or-later:{version}": [
            f"either version {version} of the License, or (at your option) any later version"
        ]
        for version in ("3.0", "2.1", "2.0")
    },
    "apache:compliance": [
        "You may not use this file except in compliance with the License"
    ],
    "apache:copy": ["You may obtain a copy of the License at"],
    "apache:address": [
        "http://www.apache.org/licenses/LICENSE-2.0",
        "https://www.apache.org/licenses/LICENSE-2.0",
    ],
    "bsd:source": [
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the"
        " following disclaimer"
    ],
    "bsd:binary": [
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the"
        " following disclaimer in the documentation and/or other materials provided with the distribution"
    ],
    "bsd:endorsement": [
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote"
        " products derived from this software without specific prior written permission"
    ],
    "bsd:as-is": [
        'This software is provided by the copyright holders and contributors "as is" and any express or implied'
        " warranties, including, but not limited to, the implied warranties of merchantability and fitness for a"
        " particular purpose are disclaimed"
    ],
    "mit:notice": [
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions"
        " of the Software"
    ],
    "mit:as-is": [
        'The software is provided "as is", without warranty of any kind, express or implied, including but not limited'
        " to the warranties of merchantability, fitness for a particular purpose and noninfringement"
    ],
    "isc:permission": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted, provided that the above copyright notice and this permission notice appear in all copies"
    ],
    "unlicense:release": [
        "This is free and unencumbered software released into the public domain"
    ],
    "public-domain": [
        "This work is in the public domain",
        "Released into the public domain",
    ],
    "rights-reserved": ["All rights reserved"],
}

# The first matching rule sets the licence. A grant takes priority over the "All rights reserved" that often precedes it.
RULES = (
    *(
        LicenseRule(
            f"{abbrev}-{version}",
            category,
            (f"redistribute:{abbrev}", f"or-later:{version}"),
        )
        for (abbrev, _, category), versions in _GNU_LICENSES.items()
        for version in versions
    ),
    *(
        LicenseRule(spdx, category, (f"under:{spdx}",))
        for spdx, (category, _) in _NAMED_LICENSES.items()
    ),
    LicenseRule(
        "Apache-2.0",
        "permissive",
        ("apache:compliance", "apache:copy", "apache:address"),
    ),
    LicenseRule(
        "BSD-3-Clause", "permissive", ("bsd:source", "bsd:binary", "bsd:endorsement")
    ),
    LicenseRule(
        "BSD-2-Clause", "permissive", ("bsd:source", "bsd:binary", "bsd:as-is")
    ),
    LicenseRule("MIT", "permissive", ("mit:notice", "mit:as-is")),
    LicenseRule("ISC", "permissive", ("isc:permission",)),
    LicenseRule("Unlicense", "public_domain", ("unlicense:release",)),
    LicenseRule("Public-Domain", "public_domain", ("public-domain",)),
    LicenseRule("All-Rights-Reserved", "proprietary", ("rights-reserved",)),
)
