"""Reference data for licence detection: common names and standard notice excerpts for each licence family."""

from typing import NamedTuple


class LicenseFamily(NamedTuple):
    """A licence family's common ``names``, SPDX ``identifiers``, and ``passages`` from its published text."""

    names: tuple[str, ...]
    identifiers: tuple[str, ...]
    passages: tuple[str, ...]


FAMILIES = {
    "Apache": LicenseFamily(
        (
            "the Apache License",
            "the Apache License, Version 2.0",
            "Apache 2.0",
            "the Apache Software License",
        ),
        ("Apache-2.0",),
        (
            "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        ),
    ),
    "MIT": LicenseFamily(
        ("the MIT License", "an MIT-style license", "the Expat License"),
        ("MIT",),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files",
        ),
    ),
    "BSD": LicenseFamily(
        (
            "the BSD License",
            "a BSD-style license",
            "the BSD 3-Clause License",
            "the 2-clause BSD License",
        ),
        ("BSD-2-Clause", "BSD-3-Clause"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted",
        ),
    ),
    "GPL": LicenseFamily(
        (
            "the GNU General Public License",
            "the GNU General Public License, version 3",
            "the GNU GPL",
            "the GPL",
        ),
        ("GPL-2.0-only", "GPL-3.0-or-later"),
        ("You should have received a copy of the GNU General Public License",),
    ),
    "LGPL": LicenseFamily(
        (
            "the GNU Lesser General Public License",
            "the GNU Library General Public License",
            "the GNU LGPL",
            "the LGPL",
        ),
        ("LGPL-2.1-only", "LGPL-3.0-or-later"),
        ("You should have received a copy of the GNU Lesser General Public License",),
    ),
    "AGPL": LicenseFamily(
        ("the GNU Affero General Public License", "the GNU AGPL", "the AGPL"),
        ("AGPL-3.0-only", "AGPL-3.0-or-later"),
        ("You should have received a copy of the GNU Affero General Public License",),
    ),
    "MPL": LicenseFamily(
        ("the Mozilla Public License", "the Mozilla Public License, v. 2.0", "the MPL"),
        ("MPL-2.0",),
        (
            "If a copy of the MPL was not distributed with this file, You can obtain one",
        ),
    ),
    "CC-BY": LicenseFamily(
        (
            "CC BY",
            "CC BY 4.0",
            "a Creative Commons Attribution 4.0 International License",
        ),
        ("CC-BY-4.0",),
        ("https://creativecommons.org/licenses/by/4.0/",),
    ),
    "CC-BY-SA": LicenseFamily(
        (
            "CC BY-SA",
            "CC BY-SA 4.0",
            "a Creative Commons Attribution-ShareAlike 4.0 International License",
        ),
        ("CC-BY-SA-4.0",),
        ("https://creativecommons.org/licenses/by-sa/4.0/",),
    ),
    "CC-BY-ND": LicenseFamily(
        (
            "CC BY-ND",
            "CC BY-ND 4.0",
            "a Creative Commons Attribution-NoDerivatives 4.0 International License",
        ),
        ("CC-BY-ND-4.0",),
        ("https://creativecommons.org/licenses/by-nd/4.0/",),
    ),
    "CC-BY-NC": LicenseFamily(
        (
            "CC BY-NC",
            "CC BY-NC-SA 4.0",
            "CC BY-NC-ND 4.0",
            "a Creative Commons Attribution-NonCommercial 4.0 International License",
            "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
            "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
        ),
        ("CC-BY-NC-4.0",),
        ("https://creativecommons.org/licenses/by-nc/4.0/",),
    ),
    "public-domain": LicenseFamily(
        ("CC0", "CC0 1.0 Universal", "the Unlicense"),
        ("CC0-1.0", "Unlicense"),
        (
            "released into the public domain",
            "dedicated to the public domain",
            "This work is in the public domain",
        ),
    ),
    "proprietary": LicenseFamily(
        (),
        (),
        (
            "All rights reserved",
            "No part of this publication may be reproduced without prior written permission",
            "Unauthorized copying of this file is strictly prohibited",
        ),
    ),
}

# Sentence templates that grant a licence by name.
GRANT_TEMPLATES = (
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under {}.",
    "This work is licensed under {}.",
    "Text is available under {}.",
    "Use of this source code is governed by {}.",
    "This file is subject to the terms of {}.",
    "This program is free software: you can redistribute it and/or modify it under the terms of {}.",
)

# Minimal phrases that indicate a grant. Each is formatted with a licence name to build a template for matching.
GRANT_KEY_PHRASES = ("under {}", "terms of {}", "governed by {}")
IDENTIFIER_LINE = "SPDX-License-Identifier: {}"

# Boilerplate that often precedes a grant, in which case it does not make the text proprietary.
COPYRIGHT_LINE = "Copyright the authors. All rights reserved."

# Synthetic examples for the unknown class: licences outside these families, and hard negatives that grant no licence.
OTHER_LICENSE_NAMES = (
    "the Artistic License",
    "the Eclipse Public License",
    "the European Union Public License",
    "the Boost Software License",
    "the GNU Free Documentation License",
    "the Open Database License",
    "a commercial license",
    "a separate agreement",
)
NEGATIVE_EXAMPLES = (
    "She renewed her driving license last week.",
    "The general public was not informed.",
    "They studied at MIT and worked under a well-known chemist.",
    "The Apache web server runs on BSD and on GNU systems.",
    "All seats are reserved, and the rights of the tenants are protected.",
    "The prisoner was released under supervision.",
    "Mozilla published a new version of its browser.",
    "Creative work needs attribution, says the international library.",
    "Permission was granted to copy the file free of charge.",
    "The domain is open to the public.",
    "Send it by mail and put me in cc.",
)
