"""Templates for detecting common licences, keyed by SPDX identifier.

Each licence has a one-line notice and, where customary, its title or standard header. The
``license_texts`` directory holds the published full texts as ``<name>[_<variant>].txt``.
"""

from importlib import resources


class FullText(str):
    """A template holding a full licence text. It is only matched against whole licence files."""


def _gnu_notices(
    title: str, version: str, release_date: str, work_type: str = "program"
) -> tuple[str, ...]:
    return (
        f"Licensed under the GNU {title}, version {version}.",
        f"GNU {title.upper()} Version {version}, {release_date}",
        f"""This {work_type} is free software: you can redistribute it and/or modify it under the terms
        of the GNU {title} as published by the Free Software Foundation, either version {version}
        of the License, or (at your option) any later version.""",
    )


def _gfdl_notices(version: str) -> tuple[str, ...]:
    return (
        f"Licensed under the GNU Free Documentation License, version {version}.",
        f"""Permission is granted to copy, distribute and/or modify this document under the terms
        of the GNU Free Documentation License, Version {version} or any later version published by
        the Free Software Foundation""",
    )


def _creative_commons_notices(short_name: str, long_name: str) -> tuple[str, ...]:
    return (
        f"Licensed under CC {short_name} 4.0.",
        f"This work is licensed under a Creative Commons {long_name} 4.0 International License.",
    )


def _load_full_texts(name: str) -> list[FullText]:
    paths = sorted(
        resources.files(__package__).joinpath("license_texts").iterdir(), key=str
    )
    matching_paths = [
        path
        for path in paths
        if path.name.removesuffix(".txt").partition("_")[0] == name
    ]
    return [FullText(path.read_text(encoding="utf-8")) for path in matching_paths]


_NOTICES = {
    "0BSD": ("Licensed under the BSD Zero Clause License (0BSD).",),
    "AGPL-3.0": _gnu_notices("Affero General Public License", "3", "19 November 2007"),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Apache License Version 2.0, January 2004",
        """Licensed to the Apache Software Foundation (ASF) under one or more contributor license
        agreements. See the NOTICE file distributed with this work for additional information
        regarding copyright ownership. The ASF licenses this file to You under the Apache License,
        Version 2.0""",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
    ),
    "Artistic-1.0-Perl": ("Licensed under the Artistic License 1.0, as Perl itself.",),
    "BSD-2-Clause": ("Licensed under the BSD 2-Clause License.",),
    "BSD-3-Clause": (
        "Licensed under the BSD 3-Clause License.",
        """Neither the name of the copyright holder nor the names of its contributors may be used to
        endorse or promote products derived from this software without specific prior written
        permission.""",
    ),
    "CC-BY-4.0": _creative_commons_notices("BY", "Attribution"),
    "CC-BY-NC-4.0": _creative_commons_notices("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-ND-4.0": _creative_commons_notices(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "CC-BY-NC-SA-4.0": _creative_commons_notices(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-ND-4.0": _creative_commons_notices("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-SA-4.0": _creative_commons_notices("BY-SA", "Attribution-ShareAlike"),
    "CC0-1.0": (
        "Dedicated to the public domain under CC0 1.0.",
        "Creative Commons CC0 1.0 Universal Public Domain Dedication",
    ),
    "GFDL-1.2": _gfdl_notices("1.2"),
    "GFDL-1.3": _gfdl_notices("1.3"),
    "GPL-1.0": _gnu_notices("General Public License", "1", "February 1989"),
    "GPL-2.0": _gnu_notices("General Public License", "2", "June 1991"),
    "GPL-3.0": _gnu_notices("General Public License", "3", "29 June 2007"),
    "ISC": (
        "Licensed under the ISC License.",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    "LGPL-2.0": _gnu_notices(
        "Library General Public License", "2", "June 1991", "library"
    ),
    "LGPL-2.1": _gnu_notices(
        "Lesser General Public License", "2.1", "February 1999", "library"
    ),
    "LGPL-3.0": _gnu_notices(
        "Lesser General Public License", "3", "29 June 2007", "library"
    ),
    "LicenseRef-Proprietary": (
        "All rights reserved.",
        "Proprietary and confidential. Copying without written permission is strictly prohibited.",
    ),
    "MIT": (
        "Licensed under the MIT License.",
        "Released under the MIT License.",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions:""",
    ),
    "MPL-1.1": (
        "Licensed under the Mozilla Public License, Version 1.1.",
        """The contents of this file are subject to the Mozilla Public License Version 1.1 (the
        "License"); you may not use this file except in compliance with the License. You may obtain
        a copy of the License at""",
    ),
    "MPL-2.0": (
        "Licensed under the Mozilla Public License, Version 2.0.",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at""",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
}
TEMPLATES = {
    name: (*_load_full_texts(name), *notices) for name, notices in _NOTICES.items()
}

# Name and version patterns that distinguish licences with otherwise near-identical notices.
LICENSE_NAME_WORDS = (
    *(
        "0bsd",
        "affero",
        "agpl",
        "apache",
        "artistic",
        "bsd",
        "cc0",
        "gfdl",
        "gpl",
        "isc",
        "lesser",
    ),
    *(
        "lgpl",
        r"library(?=\W++general)",
        "mit",
        "mozilla",
        "nc",
        "nd",
        r"no\W?deriv\w*+",
    ),
    *(r"non\W?commercial", "sa", r"share\W?alike"),
)
VERSION_PATTERN = r"(?<![\w.])v?(\d(?:\.[1-9])?+)(?:\.0)?+(?!\w|\.\d)"

# Assigned to text that resembles a licence but matches none of the templates.
UNKNOWN_LICENSE = "LicenseRef-Unknown"
# Open licences often include "All rights reserved" too, so this applies only if no other matches.
FALLBACK_LICENSE = "LicenseRef-Proprietary"
