"""Text templates for common license and all-rights-reserved notices."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One text variant of a license. Similar templates share a ``family``, in which the best match takes precedence."""

    license: str
    text: str
    family: str | None = None


# Standard notices and distinctive license excerpts, labelled with their SPDX identifiers.
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer."
)
_BSD_THIRD_CLAUSE = (
    "nor the names of its contributors may be used to endorse or promote products derived from this software "
    "without specific prior written permission."
)
_LICENSE_TEXTS = [
    ("All-Rights-Reserved", "All rights reserved."),
    ("All-Rights-Reserved", "Alle Rechte vorbehalten."),
    ("All-Rights-Reserved", "Tous droits réservés."),
    ("All-Rights-Reserved", "Todos los derechos reservados."),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License 2.0"),
    ("BSD-2-Clause", _BSD_CONDITIONS, "BSD"),
    ("BSD-3-Clause", f"{_BSD_CONDITIONS} {_BSD_THIRD_CLAUSE}", "BSD"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("MIT", "under the MIT License"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
]

_GNU_LICENSES = [
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
]
_GNU_TEMPLATES = {
    "GNU title": "GNU {} Public License, version {}",
    "GNU notice": "GNU {} Public License as published by the Free Software Foundation, either version {} of the",
}

_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def standard_templates() -> list[LicenseTemplate]:
    templates = [LicenseTemplate(*entry) for entry in _LICENSE_TEXTS]
    for spdx_id, variant, version in _GNU_LICENSES:
        templates += [
            LicenseTemplate(spdx_id, text.format(variant, version), family)
            for family, text in _GNU_TEMPLATES.items()
        ]
    for code, terms in _CREATIVE_COMMONS_TERMS.items():
        for text in (f"CC {code} 4.0", f"Creative Commons {terms} 4.0"):
            templates.append(LicenseTemplate(f"CC-{code}-4.0", text))
    spdx_ids = sorted(
        {template.license for template in templates} - {"All-Rights-Reserved"}
    )
    return templates + [
        LicenseTemplate(spdx_id, f"SPDX-License-Identifier: {spdx_id}", "SPDX")
        for spdx_id in spdx_ids
    ]
