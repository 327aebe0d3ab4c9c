"""Text templates for detecting common licenses."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license's reference text (`wording`) and its required marker phrases (`marks`).

    Matching is based on template coverage. `marks` only resolve what coverage cannot: which license
    a one-line notice names, and which of several similar variants a text is. A match must contain
    every marker as a contiguous phrase; `|` separates alternatives, any one of which is sufficient.
    """

    license: str
    wording: str
    marks: tuple[str, ...] = ()


def _build_gnu_templates() -> list[LicenseTemplate]:
    variants = [("GPL", "", "2"), ("GPL", "", "3"), ("LGPL", "Lesser", "2.1")]
    variants += [("LGPL", "Lesser", "3"), ("AGPL", "Affero", "3")]
    templates = []
    for family, qualifier, version in variants:
        license_id, name = (
            f"{family}-{float(version)}",
            f"GNU {qualifier} General Public License",
        )
        markers = (qualifier or "GNU General|GNU Public|the General", version)
        header = (
            "is free software: you can redistribute it and/or modify it under the terms of the "
            f"{name} as published by the Free Software Foundation, either version {version}"
        )
        notice = f"Licensed under the {name}, version {version}"
        templates += [
            LicenseTemplate(license_id, text, markers) for text in (notice, header)
        ]
    return templates


def _build_creative_commons_templates() -> list[LicenseTemplate]:
    names = {
        "BY": "Attribution",
        "NC": "NonCommercial",
        "ND": "NoDerivatives",
        "SA": "ShareAlike",
    }
    templates = []
    for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"):
        expanded_terms = "-".join(names[term] for term in terms.split("-"))
        for version in ("3.0", "4.0"):
            short = f"CC {terms} {version}"
            long = f"{expanded_terms} {version}"
            for name, marker in ((short, short), (f"Creative Commons {long}", long)):
                notice = f"Licensed under {name}"
                templates.append(
                    LicenseTemplate(f"CC-{terms}-{version}", notice, (marker,))
                )
    return templates


_BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

# Standard one-line notices and the operative clauses of short licenses, identified by SPDX ID.
TEMPLATES = (
    LicenseTemplate(
        "LicenseRef-Proprietary", "All rights reserved", ("rights", "reserved")
    ),
    LicenseTemplate("MIT", "Licensed under the MIT License", ("MIT",)),
    LicenseTemplate(
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software""",
    ),
    LicenseTemplate(
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache", "2.0"),
    ),
    LicenseTemplate(
        "MPL-2.0",
        "is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla", "2.0"),
    ),
    LicenseTemplate("BSD-2-Clause", _BSD_TERMS),
    LicenseTemplate(
        "BSD-3-Clause",
        f"""{_BSD_TERMS} Neither the name of the copyright holder nor the names of its contributors
        may be used to endorse or promote products derived from this software without specific prior
        written permission.""",
        ("endorse|promote",),
    ),
    LicenseTemplate(
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
        # Without the notice requirement, this text is the Zero-Clause BSD license.
        ("notice|appear|copies",),
    ),
    LicenseTemplate(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
        ("unencumbered",),
    ),
    LicenseTemplate("CC0-1.0", "Licensed under CC0 1.0", ("CC0",)),
    *_build_gnu_templates(),
    *_build_creative_commons_templates(),
)
