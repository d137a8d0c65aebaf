"""Templates for detecting common licenses: their names and the distinctive clauses of their standard notices."""

from __future__ import annotations

from itertools import product
from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "proprietary",
)


class LicenseTemplate(NamedTuple):
    """Text that identifies a `license`. Templates in a `family` are near duplicates, so only the best match counts."""

    license: str
    category: str
    text: str
    family: str | None = None


def _build_name_templates(
    identifier: str, category: str, version: str | None, *names: str
) -> list[LicenseTemplate]:
    """Build templates for a license's SPDX tag and for each of its `names` with the common `version` formats."""
    suffixes = (
        [f" {version}", f", Version {version}", f" v{version}", f", v. {version}"]
        if version
        else [""]
    )
    texts = [
        f"SPDX-License-Identifier: {identifier}",
        *(name + suffix for name in names for suffix in suffixes),
    ]
    return [LicenseTemplate(identifier, category, text) for text in texts]


def _build_gnu_templates(code: str, name: str, version: str) -> list[LicenseTemplate]:
    identifier = f"{code}-{float(version)}"
    notice = (
        f"you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software "
        f"Foundation, either version {version} of the License"
    )
    short_forms = (
        f"{prefix} {code}v{version}"
        for prefix in ("licensed under", "released under", "under the", "the GNU")
    )
    return [
        *_build_name_templates(identifier, "copyleft", version, name, f"GNU {code}"),
        *(LicenseTemplate(identifier, "copyleft", text) for text in short_forms),
        LicenseTemplate(identifier, "copyleft", notice, "GNU"),
    ]


def _build_cc_templates(code: str, category: str, *names: str) -> list[LicenseTemplate]:
    variants = (
        f"CC {code}",
        f"creativecommons.org/licenses/{code}",
        *(f"Creative Commons {name}" for name in names),
    )
    versioned = product(("2.0", "2.5", "3.0", "4.0"), variants)
    return [
        LicenseTemplate(f"CC-{code}-{version}", category, f"{text} {version}")
        for version, text in versioned
    ]


def _build_cc_no_derivatives_templates(
    code: str, category: str, name: str
) -> list[LicenseTemplate]:
    return _build_cc_templates(
        code, category, f"{name}-NoDerivatives", f"{name}-NoDerivs"
    )


# The standard wording of the BSD licenses.
_BSD_2_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above "
    "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)
_BSD_THIRD_CLAUSE = (
    "nor the names of its contributors may be used to endorse or promote products derived from this software without "
    "specific prior written permission."
)

# The names, identifiers and standard notices of common licenses, by category.
TEMPLATES = (
    *_build_name_templates(
        "CC0-1.0",
        "public_domain",
        None,
        "CC0 1.0",
        "creativecommons.org/publicdomain/zero/1.0",
    ),
    *_build_name_templates("Unlicense", "public_domain", None, "under the Unlicense"),
    LicenseTemplate(
        "Unlicense",
        "public_domain",
        "This is free and unencumbered software released into the public domain.",
    ),
    *_build_name_templates(
        "MIT",
        "permissive",
        None,
        "the MIT License",
        "the MIT Licence",
        "licensed under MIT",
    ),
    LicenseTemplate(
        "MIT",
        "permissive",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software",
    ),
    *_build_name_templates("ISC", "permissive", None, "the ISC License"),
    LicenseTemplate(
        "ISC",
        "permissive",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    *_build_name_templates(
        "BSD-2-Clause",
        "permissive",
        None,
        "BSD 2-Clause",
        "2-Clause BSD",
        "Simplified BSD License",
    ),
    *_build_name_templates(
        "BSD-3-Clause",
        "permissive",
        None,
        "BSD 3-Clause",
        "3-Clause BSD",
        "New BSD License",
    ),
    LicenseTemplate("BSD-2-Clause", "permissive", _BSD_2_CLAUSES, "BSD"),
    LicenseTemplate(
        "BSD-3-Clause", "permissive", f"{_BSD_2_CLAUSES} {_BSD_THIRD_CLAUSE}", "BSD"
    ),
    *_build_name_templates(
        "Apache-2.0", "permissive", "2.0", "Apache License", "Apache Software License"
    ),
    LicenseTemplate("Apache-2.0", "permissive", "Apache 2.0 License"),
    LicenseTemplate("Apache-2.0", "permissive", "apache.org/licenses/LICENSE-2.0"),
    LicenseTemplate(
        "Apache-2.0",
        "permissive",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ),
    *_build_name_templates("BSL-1.0", "permissive", "1.0", "Boost Software License"),
    LicenseTemplate(
        "BSL-1.0",
        "permissive",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software "
        'and accompanying documentation covered by this license (the "Software") to use, reproduce, display, '
        "distribute, execute, and transmit the Software",
    ),
    *_build_name_templates("Zlib", "permissive", None, "the zlib License"),
    LicenseTemplate(
        "Zlib",
        "permissive",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and "
        "to alter it and redistribute it freely, subject to the following restrictions",
    ),
    *_build_name_templates("Artistic-2.0", "permissive", "2.0", "Artistic License"),
    *_build_cc_templates("BY", "permissive", "Attribution"),
    *_build_name_templates("MPL-1.1", "copyleft", "1.1", "Mozilla Public License"),
    *_build_name_templates("MPL-2.0", "copyleft", "2.0", "Mozilla Public License"),
    LicenseTemplate(
        "MPL-2.0",
        "copyleft",
        "If a copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    *_build_name_templates("EPL-1.0", "copyleft", "1.0", "Eclipse Public License"),
    *_build_name_templates("EPL-2.0", "copyleft", "2.0", "Eclipse Public License"),
    *_build_name_templates(
        "EUPL-1.2", "copyleft", "1.2", "European Union Public Licence"
    ),
    *_build_name_templates(
        "GFDL-1.3", "copyleft", "1.3", "GNU Free Documentation License"
    ),
    *_build_name_templates("ODbL-1.0", "copyleft", None, "Open Database License"),
    *_build_gnu_templates("GPL", "GNU General Public License", "2"),
    *_build_gnu_templates("GPL", "GNU General Public License", "3"),
    *_build_gnu_templates("LGPL", "GNU Lesser General Public License", "2.1"),
    *_build_gnu_templates("LGPL", "GNU Lesser General Public License", "3"),
    *_build_gnu_templates("AGPL", "GNU Affero General Public License", "3"),
    *_build_cc_templates("BY-SA", "copyleft", "Attribution-ShareAlike"),
    *_build_cc_no_derivatives_templates("BY-ND", "no_derivatives", "Attribution"),
    *_build_cc_templates("BY-NC", "non_commercial", "Attribution-NonCommercial"),
    *_build_cc_templates(
        "BY-NC-SA", "non_commercial", "Attribution-NonCommercial-ShareAlike"
    ),
    *_build_cc_no_derivatives_templates(
        "BY-NC-ND", "non_commercial", "Attribution-NonCommercial"
    ),
    LicenseTemplate("All-Rights-Reserved", "proprietary", "All rights reserved."),
)
# Two-word license names are shorter than a shingle, so document tokenization prefixes them with "the".
BARE_NAME_PATTERN = r"\b(?:mit|isc|zlib) licen[sc]e\b"
