"""Training data for the licence classifier: public licence excerpts, licence names and statement templates."""

# Maps each licence family to its common names and SPDX identifiers.
LICENSE_NAMES = {
    "Apache": (
        ["Apache License", "Apache License, Version 2.0", "Apache 2.0 license"],
        ["Apache-2.0"],
    ),
    "MIT": (["MIT License", "MIT licence", "Expat License"], ["MIT"]),
    "BSD": (
        [
            "BSD License",
            "BSD 3-Clause License",
            "2-clause BSD license",
            "BSD-style license",
        ],
        ["BSD-2-Clause", "BSD-3-Clause"],
    ),
    "ISC": (["ISC License", "ISC licence"], ["ISC"]),
    "GPL": (
        ["GNU General Public License", "GNU GPL", "GPLv2", "GPLv3"],
        ["GPL-2.0-only", "GPL-3.0-or-later"],
    ),
    "LGPL": (
        [
            "GNU Lesser General Public License",
            "GNU Library General Public License",
            "GNU LGPL",
        ],
        ["LGPL-2.1-only", "LGPL-3.0-or-later"],
    ),
    "AGPL": (
        ["GNU Affero General Public License", "GNU AGPL"],
        ["AGPL-3.0-only", "AGPL-3.0-or-later"],
    ),
    "MPL": (["Mozilla Public License", "MPL 2.0"], ["MPL-2.0"]),
    "EPL": (["Eclipse Public License", "EPL 2.0"], ["EPL-1.0", "EPL-2.0"]),
    "CC-BY": (
        [
            "Creative Commons Attribution License",
            "Creative Commons Attribution 4.0 International License",
            "CC BY 3.0",
            "CC BY 4.0",
        ],
        ["CC-BY-4.0"],
    ),
    "CC-BY-SA": (
        ["Creative Commons Attribution-ShareAlike", "CC BY-SA"],
        ["CC-BY-SA-3.0", "CC-BY-SA-4.0"],
    ),
    "CC-BY-ND": (
        ["Creative Commons Attribution-NoDerivatives", "CC BY-ND"],
        ["CC-BY-ND-3.0", "CC-BY-ND-4.0"],
    ),
    "CC-BY-NC": (
        [
            "Creative Commons Attribution-NonCommercial",
            "Creative Commons Attribution-NonCommercial-ShareAlike",
            "CC BY-NC",
            "CC BY-NC-SA",
            "CC BY-NC-ND",
        ],
        ["CC-BY-NC-4.0", "CC-BY-NC-SA-4.0"],
    ),
    "public-domain": (
        ["CC0", "CC0 1.0 Universal Public Domain Dedication", "Unlicense"],
        ["CC0-1.0", "Unlicense"],
    ),
}

# Statement templates for licence names, optional version suffixes, and tag templates for SPDX identifiers.
STATEMENT_TEMPLATES = [
    "Licensed under {}",
    "Licensed under the {}",
    "Released under {}",
    "Available under {}",
    "under the {}",
    "under a {}",
    "under the terms of the {}",
    "This work is licensed under a {}",
    "This project is released under the {}",
    "Use of this source code is governed by a {}",
]
VERSIONS = ["", "", "version 2", "version 3", "3 0", "4 0", "4 0 international license"]
TAG_TEMPLATES = ["SPDX-License-Identifier: {}", "License: {}"]

# Excerpts from the licence texts and their standard notices.
GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {} as "
    "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
)
LICENSE_EXCERPTS = {
    "Apache": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software",
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software.",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer.",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ],
    "GPL": [GNU_NOTICE.format("GNU General Public License")],
    "LGPL": [GNU_NOTICE.format("GNU Lesser General Public License")],
    "AGPL": [GNU_NOTICE.format("GNU Affero General Public License")],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    ],
    "EPL": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License"
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
        "This work is in the public domain.",
    ],
    "proprietary": [
        "All rights reserved.",
        "No part of this publication may be reproduced or transmitted in any form or by any means without the "
        "prior written permission of the publisher.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited. Proprietary and confidential.",
    ],
}

# Negative examples: licences outside the listed families, and unrelated sentences that use licence vocabulary.
OTHER_LICENSE_NAMES = [
    "Artistic License",
    "Open Font License",
    "Common Public License",
    "same license",
    "following conditions",
]
HARD_NEGATIVES = [
    "The professor taught at MIT for ten years.",
    "The Apache web server was updated to version 2.0 last night.",
    "A gnu is a large antelope.",
    "You need a license to drive on a public road.",
    "The garden is open to the general public.",
    "All seats are reserved, and all guests have equal rights.",
    "The eclipse was visible from the commons.",
    "Please cc me and reply by Friday.",
    "Mozilla released a new version of the browser for BSD.",
    "The library has a creative writing group.",
    "The name of the domain is public.",
]


def templates() -> list[tuple[str, str]]:
    """Return a ``(family, paragraph)`` pair for every built-in licence template."""
    examples = [
        (family, text) for family, texts in LICENSE_EXCERPTS.items() for text in texts
    ]
    for family, (names, identifiers) in LICENSE_NAMES.items():
        examples += [
            (family, statement.format(name))
            for statement in STATEMENT_TEMPLATES
            for name in names
        ]
        examples += [
            (family, tag.format(identifier))
            for tag in TAG_TEMPLATES
            for identifier in identifiers
        ]
    return examples


def build_negative_examples() -> list[str]:
    """Return hard negatives: paragraphs that resemble the templates but belong to no listed licence family."""
    return [
        *HARD_NEGATIVES,
        *(
            template.format(name)
            for template in (*STATEMENT_TEMPLATES, *TAG_TEMPLATES)
            for name in OTHER_LICENSE_NAMES
        ),
    ]
